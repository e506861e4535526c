"""Skew-tolerant ranking, row numbering and aggregation within groups.

A plain window sends all rows of a group to one task. These helpers return the same results while each task
processes only a slice of a group, or one summary row per slice.
"""

import math
from collections.abc import Callable, Sequence
from statistics import median
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heedwise.operators.joins import prepare_lookup
from heedwise.workspace import checkpoint, spill

SLICES_PER_GROUP = 4096
KEY_CELLS = 4096
ROWS_PER_TASK = 200_000

# A key with more rows than this, such as a placeholder ID, is treated as skewed: too large for one task to sort.
MAX_ROWS_PER_WINDOW = 100_000

SortOrder = Sequence[Column | str]


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: SortOrder,
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``limit`` rows per group, numbered in ``rank_col``. Spark limits them before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
    return rows.withColumn(rank_col, row_number).filter(f"{rank_col} <= {limit}")


def max_row_per_group(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return each group's row with the highest ``order_cols`` values. Nulls rank lowest, and null keys form a group."""
    return top_n_per_group(
        rows, keys, [F.desc(name) for name in order_cols], 1, "_rank"
    ).drop("_rank")


class KeyedRows(NamedTuple):
    """Rows split into non-skewed keys (``ordinary``) and any skewed keys (``crowded``), with the ``total`` row count."""

    key: str
    ordinary: DataFrame
    crowded: DataFrame | None
    total: int

    @classmethod
    def of(
        cls, rows: DataFrame, key: str, max_rows_per_window: int | None = None
    ) -> "KeyedRows":
        """Split out skewed keys by eagerly counting the rows per key. Null is treated as a regular key."""
        key_counts = rows.groupBy(key).count()
        is_skewed = F.col("count") > (
            MAX_ROWS_PER_WINDOW if max_rows_per_window is None else max_rows_per_window
        )
        total, has_skew = key_counts.select(
            F.zeroifnull(F.sum("count")), F.bool_or(is_skewed)
        ).first()
        if not has_skew:
            return cls(key, rows, None, total)
        skewed_keys = prepare_lookup(
            spill(key_counts.filter(is_skewed).select(F.col(key).alias("_crowded")))
        )
        join_condition = F.col(key).eqNullSafe(F.col("_crowded"))
        return cls(
            key,
            rows.join(skewed_keys, join_condition, "anti"),
            rows.join(skewed_keys, join_condition, "semi"),
            total,
        )

    @classmethod
    def by_cells(cls, rows: DataFrame, key: str) -> "KeyedRows":
        """Split like :meth:`of`, but count rows in a fixed number of hash buckets to avoid shuffling the keys.

        A skewed key makes its bucket much larger than the median. All other keys in that bucket count as skewed too.
        """
        bucket = F.pmod(F.xxhash64(key), F.lit(KEY_CELLS))
        bucket_sizes = dict(rows.groupBy(bucket).count().collect())
        total = sum(bucket_sizes.values())
        median_size = median(
            bucket_sizes.get(bucket_id, 0) for bucket_id in range(KEY_CELLS)
        )
        if skewed_buckets := [
            bucket_id
            for bucket_id, size in bucket_sizes.items()
            if size > median_size + MAX_ROWS_PER_WINDOW
        ]:
            return cls(
                key,
                rows.filter(~bucket.isin(skewed_buckets)),
                rows.filter(bucket.isin(skewed_buckets)),
                total,
            )
        return cls(key, rows, None, total)

    @property
    def tasks(self) -> int:
        """The number of tasks needed for the row count, and at least the default parallelism."""
        return max(
            math.ceil(self.total / ROWS_PER_TASK),
            self.ordinary.sparkSession.sparkContext.defaultParallelism,
        )

    def spread(self) -> DataFrame:
        """Repartition the non-skewed rows by key so that partition size does not grow with the table."""
        return self.ordinary.repartition(self.tasks, self.key)

    def greatest(
        self, order_cols: Sequence[str], num_partitions: int | None = None
    ) -> DataFrame:
        """Apply :func:`max_row_per_group` to wide rows, sorting and deduplicating only skewed keys before the shuffle.

        Doing so for all keys would make each task sort its entire input split, at many times its on-disk size.
        """
        rows = self.ordinary
        if self.crowded:
            rows = rows.union(max_row_per_group(self.crowded, [self.key], order_cols))
        return max_row_per_group(
            rows.repartition(num_partitions or self.tasks, self.key),
            [self.key],
            order_cols,
        )


def with_group_totals(
    rows: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    /,
    **aggregations: tuple[Callable[[Column | str], Column], Column | str],
) -> DataFrame:
    """Add group-level aggregates to every row, such as ``total_people=(F.sum, "people")``.

    Each function must be able to merge its own partial results, as sum, min and max can. Groups are salted
    with the hash of ``salt_by``, which should vary within a group. Keys must not be null, and ``rows`` is
    read twice.
    """
    salted = rows.withColumn(
        "_slice", F.pmod(F.xxhash64(salt_by), F.lit(SLICES_PER_GROUP))
    )
    group_window = Window.partitionBy(*keys)
    group_totals = (
        salted.groupBy(*keys, "_slice")
        .agg(
            *(
                agg_func(value).alias(name)
                for name, (agg_func, value) in aggregations.items()
            )
        )
        .withColumns(
            {
                name: agg_func(name).over(group_window)
                for name, (agg_func, _) in aggregations.items()
            }
        )
    )
    return salted.join(group_totals, [*keys, "_slice"]).drop("_slice")


def with_row_number(
    rows: DataFrame, name: str, order_cols: SortOrder, keys: Sequence[str] = ()
) -> DataFrame:
    """Number the rows of each group from 1, using a distributed sort and per-partition offsets."""
    partitioned = checkpoint(
        rows.repartitionByRange(*keys, *order_cols)
        .sortWithinPartitions(*keys, *order_cols)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_id": F.monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy(*keys, "_slice").agg(
        F.count("*").alias("rows"), F.max("_id").alias("last_id")
    )
    last_row_number = F.sum("rows").over(Window.partitionBy(*keys).orderBy("_slice"))
    offsets = partition_stats.select(
        *keys, "_slice", (last_row_number - F.col("last_id")).alias("_offset")
    )
    return (
        partitioned.join(offsets, [*keys, "_slice"])
        .withColumn(name, F.col("_id") + F.col("_offset"))
        .drop("_slice", "_id", "_offset")
    )


def with_running_sum(
    rows: DataFrame, name: str, value: str, order_cols: SortOrder
) -> DataFrame:
    """Add the running sum of ``value``, excluding the current row. ``order_cols`` must not produce ties."""
    partitioned = spill(
        rows.repartitionByRange(*order_cols).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_totals = partitioned.groupBy("_slice").agg(F.sum(value).alias("total"))
    partition_offset = F.sum("total").over(Window.orderBy("_slice")) - F.col("total")
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.join(
            partition_totals.select("_slice", partition_offset.alias("_offset")),
            "_slice",
        )
        .withColumn(
            name, F.col("_offset") + F.sum(value).over(running_window) - F.col(value)
        )
        .drop("_slice", "_offset")
    )
