"""Queries for the cleaning pipeline, its individual steps and audits of its inputs."""

from pyspark.sql import DataFrame, SparkSession

from heedwise.config import Cleaning, UsecaseRules
from heedwise.functions.fields import customer_type, usecase
from heedwise.operators import audits, cleaning, dedup, inventory, type_map
from heedwise.operators.kpis import OUTCOMES
from heedwise.plans.ingest import INGEST_REPORT, ingest
from heedwise.queries.folder import DataFolder, resolve_output
from heedwise.sources.delimited import TextExtracts
from heedwise.sources.parquet import read_parquet

_SNAPSHOT_KEYS = ("guid", "generated_date", "source_file", "row_no")


def ingest_clean_suggestions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean table as Parquet and CSV, with one row per actionable suggestion in its latest state."""
    return ingest(DataFolder(spark, data_dir), resolve_output(spark, output_dir))


def parse_snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each snapshot's five date columns as timezone-naive timestamps and add the latest as a column."""
    parsed = dedup.with_parsed_dates(DataFolder(spark, data_dir).snapshots)
    return parsed.select(*_SNAPSHOT_KEYS, *Cleaning.dates, dedup.LAST_STATUS_COLUMN)


def normalize_snapshot_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot's trimmed IDs, country, medicine, use case, customer type and dismissal reason."""
    normalized = cleaning.with_dismissal_reason(
        cleaning.with_normalized_text(DataFolder(spark, data_dir).snapshots)
    )
    return normalized.select(
        *_SNAPSHOT_KEYS,
        *Cleaning.stripped,
        "country",
        "medicine",
        usecase("sugg_name", UsecaseRules.families).alias("usecase"),
        customer_type().alias("customer_type"),
        "dismissal_reason_clean",
    )


def derive_outcome_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each snapshot's raw flags to integers and derive the five outcome flags used by all KPIs."""
    outcomes = cleaning.with_outcomes(DataFolder(spark, data_dir).snapshots)
    return outcomes.select(
        *_SNAPSHOT_KEYS, *Cleaning().flags, *(f"is_{outcome}" for outcome in OUTCOMES)
    )


def dedup_latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest raw snapshot per suggestion, breaking date ties by taking the last in input order."""
    return dedup.get_latest_snapshots(DataFolder(spark, data_dir).snapshots)


def dedup_last_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each suggestion's last snapshot in input order, flagging where date-based deduplication differs."""
    return dedup.get_last_seen(DataFolder(spark, data_dir).snapshots)


def type_map_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify metric keys as actionable, excluded, missing from the type map or unused."""
    inputs = DataFolder(spark, data_dir)
    return type_map.compute_mapping_coverage(
        dedup.get_latest_snapshots(inputs.snapshots), inputs.type_map
    )


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts per source file, through deduplication and the type filter, and per country."""
    inputs = DataFolder(spark, data_dir)
    return audits.step_counts(inputs.snapshots, inputs.type_map)


def ingest_run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ingestion and return the audit counts collected while writing the clean table."""
    output = resolve_output(spark, output_dir)
    ingest(DataFolder(spark, data_dir), output)
    return read_parquet(spark, [output.table_path(INGEST_REPORT, "parquet")])


def snapshot_quality_issues(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw values that cannot be cleaned, so they can be corrected in the source system."""
    inputs = DataFolder(spark, data_dir)
    issues = audits.quality_issues(inputs.snapshots, inputs.type_map)
    return resolve_output(spark, output_dir).parquet("quality_issues", issues)


def extract_load_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report header drift and line counts for each text extract, and quarantine overlong lines."""
    extracts = TextExtracts.from_table(DataFolder(spark, data_dir).extract_lines)
    resolve_output(spark, output_dir).parquet("quarantined_lines", extracts.skipped())
    return extracts.audit()


def file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the extract files in the landing zone, numbered in load order."""
    return inventory.build_manifest(DataFolder(spark, data_dir).store_objects)


def lake_folder_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lake's date partitions in the default period with their data files, including empty partitions."""
    return inventory.list_lake_partitions(DataFolder(spark, data_dir).store_objects)


def delivery_reconciliation(
    spark: SparkSession, data_dir: str, store: str | None = None
) -> DataFrame:
    """Reconcile each delivered file with its loaded rows. A ``store`` directory overrides the saved file listing."""
    inputs = DataFolder(spark, data_dir, store)
    extracts = TextExtracts.from_table(inputs.extract_lines)
    return inventory.reconcile_files(
        inputs.store_objects, extracts.audit(), inputs.snapshots
    )
