"""Queries for suggestion and KPI history across exports, and for incremental table updates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heedwise.operators import history, linkage, periods
from heedwise.operators.cleaning import clean_suggestions
from heedwise.operators.dedup import LAST_STATUS_COLUMN
from heedwise.plans import incremental, ingest
from heedwise.queries.folder import DataFolder, resolve_output

# First export date of the incremental batch in queries that run an initial load followed by an incremental load.
MID_YEAR = date(2025, 7, 1)


def suggestion_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each suggestion's outcome states in order, with the export date range in which each was valid."""
    return history.build_status_history(DataFolder(spark, data_dir).snapshots)


def kpi_restatement_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's monthly KPIs as of every month end, to show the effect of late-arriving outcomes."""
    inputs = DataFolder(spark, data_dir)
    return periods.compute_restatements(inputs.snapshots, inputs.type_map)


def reissue_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster suggestions linked by shared external IDs, to show where the two candidate keys disagree."""
    return linkage.find_reissue_clusters(DataFolder(spark, data_dir).snapshots)


def merge_new_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_from: date = MID_YEAR,
) -> DataFrame:
    """Load the earlier exports, upsert the new ones and return the latest snapshot of each suggestion."""
    output = resolve_output(spark, output_dir)
    initial_batch, new_batch = _split(DataFolder(spark, data_dir).snapshots, new_from)
    incremental.merge_snapshots(initial_batch, output)
    merged = incremental.merge_snapshots(new_batch, output)
    return merged.select(
        "guid",
        "generated_date",
        "source_file",
        "row_no",
        LAST_STATUS_COLUMN,
        "merge_action",
    )


def refresh_kpi_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_from: date = MID_YEAR,
) -> DataFrame:
    """Store KPI counts from the earlier exports and return them before and after applying the new exports."""
    inputs = DataFolder(spark, data_dir)
    output = resolve_output(spark, output_dir)
    initial_batch, new_batch = _split(inputs.snapshots, new_from)
    incremental.refresh_counts(initial_batch, inputs.type_map, output)
    return incremental.refresh_counts(new_batch, inputs.type_map, output)


def republish_one_market(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    new_from: date = MID_YEAR,
    country: str = "GB",
) -> DataFrame:
    """Publish country partitions from the earlier exports, refresh only ``country`` and summarise the result."""
    inputs = DataFolder(spark, data_dir)
    output = resolve_output(spark, output_dir)
    initial_batch, _ = _split(inputs.snapshots, new_from)
    ingest.publish(clean_suggestions(initial_batch, inputs.type_map), output)
    ingest.republish(inputs.clean, output, country)
    return ingest.summarize_published(output)


def _split(snapshots: DataFrame, new_from: date) -> tuple[DataFrame, DataFrame]:
    is_new = F.col("generated_date") >= new_from
    return snapshots.filter(~is_new), snapshots.filter(is_new)
