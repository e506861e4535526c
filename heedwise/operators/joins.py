"""Lookup joins for tables that may have skewed join keys."""

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedwise.filesystem import Location, count_input_files
from heedwise.workspace import checkpoint, spill

MAX_BROADCAST_BYTES = 8 * 1024 * 1024
MAX_MEASURED_FILES = 256
ROWS_PER_SLICE = 10_000
MAX_SALTED_KEYS = 100_000


def prepare_lookup(table: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """Broadcast a table if its input files are small. The table must not be larger than those files.

    A larger table is checkpointed instead. Spark can split skewed join partitions, but only if there is no
    aggregation between the join and the shuffle on either side.
    """
    if not count_input_files(table):
        return table
    return F.broadcast(table) if _is_small(table, max_bytes) else checkpoint(table)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    size: str | None = None,
) -> DataFrame:
    """Inner or left join to a materialized lookup without sending all rows of a skewed key to one task.

    A small lookup is broadcast. Otherwise the most frequent keys are salted with the hash of ``salt_by``, and only
    their lookup rows are replicated. ``size`` names a lookup column holding the row count per key; if it is omitted,
    ``rows`` is materialized and counted.
    """
    if _is_small(lookup, MAX_BROADCAST_BYTES):
        return rows.join(F.broadcast(lookup), list(join_keys), how)
    if size:
        key_counts = lookup.select(*join_keys, F.col(size).alias("count"))
    else:
        rows = spill(rows)
        key_counts = rows.groupBy(*join_keys).count()
    skewed_keys = spill(
        key_counts.filter(F.col("count") > ROWS_PER_SLICE)
        .orderBy(F.desc("count"))
        .limit(MAX_SALTED_KEYS)
    )
    salt_counts = F.broadcast(
        skewed_keys.select(
            *join_keys, F.ceil(F.col("count") / ROWS_PER_SLICE).alias("_slices")
        )
    )
    num_salts = F.ifnull("_slices", F.lit(1))

    def add_salt(table: DataFrame, salt: Column) -> DataFrame:
        return (
            table.join(salt_counts, list(join_keys), "left")
            .withColumn("_salt", salt)
            .drop("_slices")
        )

    row_salt = F.pmod(F.xxhash64(salt_by), num_salts)
    all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    return (
        add_salt(rows, row_salt)
        .join(add_salt(lookup, all_salts), [*join_keys, "_salt"], how)
        .drop("_salt")
    )


def _is_small(table: DataFrame, max_bytes: int) -> bool:
    if not 0 < count_input_files(table) <= MAX_MEASURED_FILES:
        return False
    return (
        sum(
            Location(table.sparkSession, unquote(uri)).size()
            for uri in table.inputFiles()
        )
        <= max_bytes
    )
