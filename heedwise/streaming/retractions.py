"""Stateful streaming deduplication that emits a changelog of the top-ranked row per key.

Spark's streaming aggregations emit a key's new top row, but not the row it replaces, which downstream totals need to
retract. This operator emits both. Current rows are kept in Spark's state store, so a micro-batch reads no stored
table, and a replayed batch starts from the same state and emits the same changes.

One call into Python costs as much as deserializing a few thousand rows of state. Keys are therefore hashed into
buckets (``cells``) of one state entry each, and a batch only loads the buckets for its own keys. Each task also
deduplicates before the shuffle, a few megabytes at a time, so even a hot key with a third of the stream causes no skew.
"""

import json
from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from heedwise.errors import InputError
from heedwise.functions.text import null_safe_key

# Deduplication uses several times the size of the buffered rows in memory.
DEDUP_BUFFER_BYTES = 8 * 1024 * 1024

# An entry is a sort key followed by its values. Each sort key column ends in a delimiter that sorts before all digits.
_END_OF_COLUMN, _END_OF_RANK = ",", " "

# Order-preserving conversion of each type to an integer.
_ORDINAL_SQL_TEMPLATES = {
    "tinyint": "{}",
    "smallint": "{}",
    "int": "{}",
    "bigint": "{}",
    "date": "unix_date({})",
    "timestamp": "unix_micros({})",
    "timestamp_ntz": "CAST({} - TIMESTAMP_NTZ '1970-01-01' AS decimal(19, 6)) * 1000000",
}


def deduplicate_with_retractions(
    df: DataFrame,
    key_col: str,
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    cells: int,
) -> DataFrame:
    """Emit ``value_cols`` with ``sign`` 1 for each key's new top-ranked row, and with -1 for the row it replaces.

    The row with the greatest ``order_cols`` is kept; nulls rank lowest, and null keys form one group. Ties keep the
    existing row, so duplicates emit nothing. There is no cutoff for late data. Values must round-trip through a cast
    to string, and the bucket count ``cells`` must not change for the lifetime of the state.
    """
    dtypes = dict(df.dtypes)
    sort_key = F.concat(
        *(_encode_sort_key(name, dtypes[name]) for name in order_cols),
        F.lit(_END_OF_RANK),
    )
    entries_df = df.select(
        F.pmod(F.xxhash64(key_col), F.lit(cells)).alias("cell"),
        null_safe_key(key_col).alias("key"),
        F.concat(
            sort_key,
            F.to_json(F.array(*(F.col(name).cast("string") for name in value_cols))),
        ).alias("entry"),
    )
    grouped = entries_df.mapInArrow(
        _deduplicate_within_partition, entries_df.schema
    ).groupBy("cell")
    changes_df = grouped.applyInPandasWithState(
        _update_dedup_state,
        "entry string, sign int",
        "winners string",
        "append",
        GroupStateTimeout.NoTimeout,
    )
    values_json = F.substr("entry", F.instr("entry", _END_OF_RANK) + 1)
    parsed_df = changes_df.select(
        F.from_json(values_json, "array<string>").alias("texts"), "sign"
    )
    typed_cols = (
        F.get("texts", i).cast(dtypes[name]).alias(name)
        for i, name in enumerate(value_cols)
    )
    return parsed_df.select(*typed_cols, "sign")


def _encode_sort_key(name: str, data_type: str) -> Column:
    """Encode a column as a string that preserves its sort order, regardless of any appended suffix."""
    if data_type == "string":
        digits = F.concat(F.lit("0"), F.hex(name))
    elif data_type in _ORDINAL_SQL_TEMPLATES:
        unsigned = (
            F.expr(_ORDINAL_SQL_TEMPLATES[data_type].format(name))
            .cast("long")
            .bitwiseXOR(F.lit(-(1 << 63)))
        )
        digits = F.lpad(F.hex(unsigned), 16, "0")
    else:
        raise InputError(
            f"A stream cannot rank its rows by {name}, which is of the type {data_type}"
        )
    return F.concat(F.ifnull(digits, F.lit("")), F.lit(_END_OF_COLUMN))


def _deduplicate_within_partition(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffer = [first_batch]
        buffer_bytes = first_batch.nbytes
        while (
            buffer_bytes < DEDUP_BUFFER_BYTES
            and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
            buffer_bytes += batch.nbytes
        deduped = (
            pa.Table.from_batches(buffer)
            .group_by(["cell", "key"], use_threads=False)
            .aggregate([("entry", "max")])
        )
        yield from deduped.rename_columns({"entry_max": "entry"}).select(
            first_batch.schema.names
        ).to_batches()


def _update_dedup_state(
    _: tuple, arriving: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    top_entries = json.loads(state.get[0]) if state.exists else {}
    replaced = {}
    for pdf in arriving:
        for key, entry in zip(pdf["key"], pdf["entry"]):
            current = top_entries.get(key, "")
            if entry.partition(_END_OF_RANK)[0] > current.partition(_END_OF_RANK)[0]:
                replaced.setdefault(key, current)
                top_entries[key] = entry
    if replaced:
        state.update((json.dumps(top_entries),))
        changes = [(top_entries[key], 1) for key in replaced] + [
            (old, -1) for old in replaced.values() if old
        ]
        yield pd.DataFrame(changes, columns=["entry", "sign"])
