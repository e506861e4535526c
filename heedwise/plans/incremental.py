"""Incrementally update the stored latest snapshots and KPI counts without reloading history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heedwise.config import Cleaning
from heedwise.operators.cleaning import apply_row_cleaning, is_counted
from heedwise.operators.dedup import (
    LAST_STATUS_COLUMN,
    precedence,
    with_last_status,
    with_parsed_dates,
)
from heedwise.operators.kpis import COUNT_COLUMNS, to_outcome_counts
from heedwise.sinks.output import Output
from heedwise.sinks.upserts import IncrementalTotals, UpsertTable

COUNT_KEYS = ("country", "medicine", "month")


def get_latest_snapshots_table(
    spark: SparkSession, root: str, cleaning: Cleaning = Cleaning()
) -> UpsertTable:
    """Return the upsert table that keeps one row per suggestion, chosen by the deduplication rules."""
    return UpsertTable(
        spark, root, cleaning.key, [LAST_STATUS_COLUMN, *cleaning.input_order]
    )


def merge_snapshots(
    snapshots: DataFrame, output: Output, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Upsert snapshots into the latest-snapshots table, which keeps full raw rows of every suggestion type.

    Returns the stored rows, each with its ``merge_action`` for this merge: inserted, updated or kept.
    """
    table = get_latest_snapshots_table(
        output.spark, output.path("winning_snapshots"), cleaning
    )
    table.merge(with_last_status(snapshots, cleaning))
    action = F.when(F.col("changed_in") == table.version, F.col("change")).otherwise(
        "kept"
    )
    return (
        table.current_with_changes()
        .withColumn("merge_action", action)
        .drop("change", "changed_in")
    )


def get_kpi_counts_table(
    spark: SparkSession, root: str, cleaning: Cleaning = Cleaning()
) -> IncrementalTotals:
    """Return the stored counts table by country, medicine and month, populated from :func:`build_count_entries`."""
    return IncrementalTotals(
        spark,
        root,
        cleaning.key,
        [LAST_STATUS_COLUMN, *cleaning.input_order],
        COUNT_KEYS,
        COUNT_COLUMNS,
    )


def build_count_entries(
    snapshots: DataFrame, type_map: DataFrame | None, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Compute each snapshot's contribution to the counts while it is the latest (zero if not actionable).

    The latest snapshots are stored in this form, so an update retracts exactly what was added, even if the
    type map changes.
    """
    counts = to_outcome_counts(
        apply_row_cleaning(with_parsed_dates(snapshots, cleaning), type_map, cleaning)
    )
    count_exprs = (f"if(is_counted, {name}, 0L) AS {name}" for name in COUNT_COLUMNS)
    return counts.withColumn("is_counted", is_counted(type_map, cleaning)).selectExpr(
        cleaning.key, *precedence(snapshots, cleaning), *COUNT_KEYS, *count_exprs
    )


def refresh_counts(
    snapshots: DataFrame,
    type_map: DataFrame | None,
    output: Output,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Apply new snapshots to the stored KPI counts, and return each group's counts before and after."""
    table = get_kpi_counts_table(output.spark, output.path("kpi_counts"), cleaning)
    previous_version = table.version
    table.merge(build_count_entries(snapshots, type_map, cleaning))
    versions = {"before": previous_version, "after": table.version}
    agg_exprs = (
        F.expr(f"sum(if(version = {version}, {name}, 0)) AS {name}_{suffix}")
        for suffix, version in versions.items()
        for name in ("total", "accepted", "dismissed", "ignored")
    )
    return (
        table.read([version for version in versions.values() if version])
        .groupBy(*COUNT_KEYS)
        .agg(*agg_exprs)
    )
