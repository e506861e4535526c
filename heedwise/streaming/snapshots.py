"""Streaming jobs that incrementally update the clean table, monthly KPIs and alerts from snapshots."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heedwise.config import Config
from heedwise.filesystem import Location
from heedwise.operators.anomalies import get_latest_month_alerts
from heedwise.operators.cleaning import apply_row_cleaning
from heedwise.operators.dedup import LAST_STATUS_COLUMN, precedence, with_parsed_dates
from heedwise.operators.kpis import COUNT_COLUMNS, kpi_table
from heedwise.operators.type_map import is_actionable
from heedwise.plans.incremental import (
    COUNT_KEYS,
    build_count_entries,
    get_latest_snapshots_table,
)
from heedwise.schemas import EXTRACT_COLUMNS, LINEAGE_COLUMN_TYPES
from heedwise.session import get_shuffle_partitions
from heedwise.sinks.output import Output
from heedwise.sinks.upserts import GroupedTotals, VersionedTable
from heedwise.streaming.retractions import deduplicate_with_retractions
from heedwise.streaming.watch import Watch

LIVE_SUGGESTIONS = "live_suggestions"
STATE_BUCKETS_PER_PARTITION = 256

_ALERT_KEY = ["level", "dimension", "metric", "reference_value", "severity"]


def follow_clean_table(
    watch: Watch, type_map: DataFrame | None, output: Output, config: Config = Config()
) -> DataFrame:
    """Upsert the cleaned snapshots from each micro-batch and return the resulting clean table.

    The table is the only state. Each batch is compared with the stored keys and precedence values, so replays are
    idempotent. If the latest record for a key is not actionable, it is stored but filtered out on read, so a
    late-arriving, lower-precedence record cannot make the key reappear.
    """
    cleaning = config.cleaning
    root = output.path(LIVE_SUGGESTIONS)
    table = get_latest_snapshots_table(output.spark, root, cleaning)
    columns = [
        *EXTRACT_COLUMNS,
        *cleaning.counted,
        *cleaning.stripped,
        *config.stream_columns,
    ]

    def upsert_batch(batch_df: DataFrame, _: int) -> None:
        table.merge(
            with_parsed_dates(batch_df, cleaning),
            lambda latest_df: apply_row_cleaning(latest_df, type_map, cleaning),
        )

    watch.run(
        _read_snapshot_stream(output.spark, watch, config, columns),
        f"{root}/files_read",
        upsert_batch,
    )
    return read_live_clean_table(output, config)


def read_live_clean_table(output: Output, config: Config = Config()) -> DataFrame:
    """Read the :func:`follow_clean_table` output as of the last committed batch. Safe to call while the stream runs."""
    latest_df = (
        get_latest_snapshots_table(
            output.spark, output.path(LIVE_SUGGESTIONS), config.cleaning
        )
        .current()
        .drop(LAST_STATUS_COLUMN)
    )
    return (
        latest_df.filter(is_actionable(config.cleaning))
        if "suggestion_type" in latest_df.columns
        else latest_df
    )


def follow_monthly_kpis(
    watch: Watch, type_map: DataFrame | None, output: Output, config: Config = Config()
) -> DataFrame:
    """Write the KPIs by country and month after each micro-batch and return the latest version."""
    root = output.path("live_kpis")
    table = VersionedTable(output.spark, f"{root}/by_country_month")
    _stream_kpi_counts(
        watch,
        type_map,
        root,
        config,
        table,
        lambda counts_df: kpi_table(counts_df, "country", "month"),
    )
    return table.latest()


def follow_alerts(
    watch: Watch, type_map: DataFrame | None, output: Output, config: Config = Config()
) -> DataFrame:
    """Write the alerts as ``raised``, ``open`` or ``cleared`` after each micro-batch and return the active ones."""
    root = output.path("live_alerts")
    table = VersionedTable(output.spark, f"{root}/alerts")

    def get_active_alerts() -> DataFrame:
        return table.latest().filter("state != 'cleared'").drop("state")

    def build_alerts(counts_df: DataFrame) -> DataFrame:
        current_df = get_latest_month_alerts(counts_df, config.anomalies)
        return (
            _derive_alert_states(get_active_alerts(), current_df)
            if table.version
            else current_df.withColumn("state", F.lit("raised"))
        )

    _stream_kpi_counts(watch, type_map, root, config, table, build_alerts)
    return get_active_alerts()


def _read_snapshot_stream(
    spark: SparkSession, watch: Watch, config: Config, columns: Iterable[str]
) -> DataFrame:
    """Stream ``columns`` as strings, plus the lineage columns, applying any type overrides in ``stream_columns``."""
    default_types = {
        name: "string" for name in columns if name not in LINEAGE_COLUMN_TYPES
    } | LINEAGE_COLUMN_TYPES
    return watch.snapshots(
        spark,
        {
            name: config.stream_columns.get(name, dtype)
            for name, dtype in default_types.items()
        },
    )


def _derive_alert_states(previous_df: DataFrame, current_df: DataFrame) -> DataFrame:
    keyed_previous_df = previous_df.select(*_ALERT_KEY, F.struct("*").alias("before"))
    joined_df = current_df.select(*_ALERT_KEY, F.struct("*").alias("now")).join(
        keyed_previous_df, _ALERT_KEY, "full"
    )
    state_expr = "CASE WHEN before IS NULL THEN 'raised' WHEN now IS NULL THEN 'cleared' ELSE 'open' END AS state"
    return joined_df.selectExpr("coalesce(now, before) AS alert", state_expr).select(
        "alert.*", "state"
    )


def _stream_kpi_counts(
    watch: Watch,
    type_map: DataFrame | None,
    root: str,
    config: Config,
    target_table: VersionedTable,
    transform: Callable[[DataFrame], DataFrame],
) -> None:
    """Update the KPI counts under ``root`` and commit their ``transform`` to ``target_table`` after each micro-batch.

    Both tables get one version per batch, so a replayed batch starts from the same counts as its first attempt.
    The stream uses a snapshot of the type map taken at startup.
    """
    spark = target_table.spark
    cleaning = config.cleaning
    totals = GroupedTotals(spark, f"{root}/totals", COUNT_KEYS, COUNT_COLUMNS)
    type_map = type_map and Output(spark, root).parquet("type_map", type_map)
    extra_order_columns = [
        name for name in config.stream_columns if name in cleaning.input_order
    ]
    snapshots_df = _read_snapshot_stream(
        spark, watch, config, [*cleaning.counted, *extra_order_columns]
    )
    changes_df = deduplicate_with_retractions(
        build_count_entries(snapshots_df, type_map, cleaning),
        cleaning.key,
        precedence(snapshots_df, cleaning),
        [*COUNT_KEYS, *COUNT_COLUMNS],
        _get_state_bucket_count(spark, root, config),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        totals.add(batch_df, F.col("sign"), onto=batch_id)
        if target_table.version <= batch_id:
            target_table.commit(transform(totals.latest()))

    watch.run(changes_df, f"{root}/progress", process_batch)


def _get_state_bucket_count(spark: SparkSession, root: str, config: Config) -> int:
    """Return the state bucket count, which is persisted on the first run and reused on restarts."""
    count_file = Location(spark, f"{root}/_state_cells")
    if not count_file.exists() or not count_file.size():
        count_file.write_text(
            str(
                config.stream_cells
                or STATE_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)
            )
        )
    return int(count_file.read_text())
