"""Deduplicate snapshots to one row per suggestion.

The snapshot with the most recent status date is kept. Ties go to the later row in input order, which is
derived from columns, so results do not depend on partitioning or arrival order.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heedwise.config import Cleaning
from heedwise.errors import InputError
from heedwise.functions.dates import parse_timestamp, to_utc_wall_clock
from heedwise.functions.reuse import built_once, isolate_codegen
from heedwise.operators.groups import KeyedRows, max_row_per_group

LAST_STATUS_COLUMN = "last_status_ts"


def get_existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the ``names`` that exist as columns in ``df``."""
    columns = set(df.columns)
    return [name for name in names if name in columns]


def parse_date_columns(
    snapshots: DataFrame, cleaning: Cleaning = Cleaning()
) -> dict[str, Column]:
    """Map each date column present to an expression that parses it as a wall-clock timestamp."""
    dtypes = dict(snapshots.dtypes)
    return {
        name: _as_timestamp(name, dtypes[name], cleaning.more_date_formats)
        for name in cleaning.dates
        if name in dtypes
    }


@built_once
def _as_timestamp(name: str, data_type: str, more_formats: tuple[str, ...]) -> Column:
    if data_type == "string":
        return isolate_codegen(parse_timestamp(F.col(name), more_formats))
    if data_type == "timestamp":
        return to_utc_wall_clock(F.col(name))
    # Some writers give all-null columns a numeric type.
    is_temporal = data_type.startswith(("date", "timestamp"))
    return (F.col(name) if is_temporal else F.lit(None)).cast("timestamp_ntz")


def _latest_date(dates: list[Column | str]) -> Column:
    null_timestamp = F.expr("CAST(NULL AS timestamp_ntz)")
    return F.greatest(*dates, null_timestamp) if dates else null_timestamp


def with_last_status(
    snapshots: DataFrame, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Add ``last_status_ts``, the latest of a snapshot's dates, leaving the date columns unchanged."""
    return snapshots.withColumn(
        LAST_STATUS_COLUMN,
        _latest_date(list(parse_date_columns(snapshots, cleaning).values())),
    )


def with_parsed_dates(
    snapshots: DataFrame, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Replace the date columns with their parsed values and add ``last_status_ts``."""
    dates = parse_date_columns(snapshots, cleaning)
    return snapshots.withColumns(dates).withColumn(
        LAST_STATUS_COLUMN, _latest_date(list(dates))
    )


def input_order(snapshots: DataFrame, cleaning: Cleaning = Cleaning()) -> list[str]:
    """Return the columns that define input order. Raise ``InputError`` if none exist or the key column is missing."""
    order_cols = get_existing_columns(snapshots, cleaning.input_order)
    if cleaning.key not in snapshots.columns or not order_cols:
        raise InputError(
            f"Snapshots need the column {cleaning.key} and one of {list(cleaning.input_order)}"
        )
    return order_cols


def precedence(snapshots: DataFrame, cleaning: Cleaning = Cleaning()) -> list[str]:
    """Return the sort columns for deduplication; the row with the highest values is kept."""
    return [LAST_STATUS_COLUMN, *input_order(snapshots, cleaning)]


def deduplicate_snapshots(
    snapshots: DataFrame, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Return the latest snapshot of each suggestion. Requires the ``last_status_ts`` column."""
    return max_row_per_group(snapshots, [cleaning.key], precedence(snapshots, cleaning))


def get_latest_snapshots(
    snapshots: DataFrame, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Return each suggestion's latest raw snapshot with its ``last_status_ts``. Eagerly counts keys to detect skew."""
    order_cols = precedence(snapshots, cleaning)
    return KeyedRows.of(with_last_status(snapshots, cleaning), cleaning.key).greatest(
        order_cols
    )


def get_last_seen(snapshots: DataFrame, cleaning: Cleaning = Cleaning()) -> DataFrame:
    """Return each suggestion's last row in input order, its snapshot count, and whether another has a later status.

    Eagerly counts keys to detect skew. Non-skewed keys then need one shuffle and a window.
    """
    order_cols = input_order(snapshots, cleaning)
    keyed = KeyedRows.of(snapshots, cleaning.key)
    desc_window = Window.partitionBy(cleaning.key).orderBy(
        *map(F.desc, [*order_cols, "_status"])
    )
    full_window = desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    history_cols = {
        "snapshots": F.max("_place").over(full_window).cast("long"),
        "differs_from_latest": ~F.col("_status").eqNullSafe(
            F.max("_status").over(full_window)
        ),
    }
    last_seen = (
        keyed.spread()
        .withColumn(
            "_status",
            _latest_date(list(parse_date_columns(snapshots, cleaning).values())),
        )
        .withColumns(
            {
                "_row": F.row_number().over(desc_window),
                "_place": F.dense_rank().over(desc_window),
            }
        )
        .withColumns(history_cols)
        .filter("_row = 1")
        .drop("_status", "_row", "_place")
    )
    return (
        last_seen.union(
            _get_last_seen_by_aggregation(keyed.crowded, order_cols, cleaning)
        )
        if keyed.crowded
        else last_seen
    )


def _get_last_seen_by_aggregation(
    snapshots: DataFrame, order_cols: list[str], cleaning: Cleaning
) -> DataFrame:
    """Compute :func:`get_last_seen` for skewed keys, using partial aggregation before the shuffle."""
    # A null-safe join would reshuffle both sides. Non-null join keys preserve the existing partitioning.
    key = F.col(cleaning.key)
    join_keys = {
        "_key": F.ifnull(key.cast("string"), F.lit("")),
        "_has_key": key.isNotNull(),
    }
    keyed = snapshots.withColumns(join_keys)
    position = F.struct(*order_cols)
    latest_status_position = F.max_by(
        position, F.struct(LAST_STATUS_COLUMN, *order_cols)
    )
    history_stats = (
        with_last_status(keyed, cleaning)
        .select(*join_keys, *order_cols, LAST_STATUS_COLUMN)
        .distinct()
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("snapshots"),
            (latest_status_position != F.max(position)).alias("differs_from_latest"),
        )
    )
    return (
        max_row_per_group(keyed, list(join_keys), order_cols)
        .join(history_stats, list(join_keys))
        .drop(*join_keys)
    )


def compute_validity_spans(
    snapshots: DataFrame, seen_on: Column, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Compute the date bounds that identify a suggestion's latest snapshot for any period.

    Returns the highest-precedence snapshot per suggestion and ``seen_on`` day. ``beaten_before`` and
    ``beaten_after`` are the nearest earlier and later days with a higher-precedence snapshot, or null. A row
    is the latest for exactly those periods that include its own day and neither bound.

    Deduplicating by day first bounds each window partition by the number of calendar days.
    """
    daily = max_row_per_group(
        snapshots.withColumn("seen_on", seen_on),
        [cleaning.key, "seen_on"],
        precedence(snapshots, cleaning),
    )
    higher_precedence_window = (
        Window.partitionBy(cleaning.key)
        .orderBy(F.desc(LAST_STATUS_COLUMN), F.desc("seen_on"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bounds = {
        "beaten_before": F.expr(
            "array_max(filter(_better_days, day -> day < seen_on))"
        ),
        "beaten_after": F.expr("array_min(filter(_better_days, day -> day > seen_on))"),
    }
    ranked = daily.withColumn(
        "_better_days", F.collect_list("seen_on").over(higher_precedence_window)
    )
    return ranked.withColumns(bounds).drop("_better_days")
