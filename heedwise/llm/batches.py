"""Helpers for running Python UDFs on size-limited Arrow batches. Columns not passed to a UDF stay in the JVM."""

from collections.abc import Callable, Iterable, Iterator, Sequence, Sized
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

BATCH_BYTES = 2 * 1024 * 1024
BATCH_ROWS = 10_000
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def whole_text(column: str) -> Column:
    """Normalize a text column for all operators: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def apply_batch_udf(
    func: Callable[..., pa.Array], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` as a vectorized UDF that receives one Arrow array for each of ``columns``."""
    _limit_batch_size(SparkSession.active())

    def batch_udf(*arrays: pa.Array) -> pa.Array:
        return func(*arrays)

    return F.arrow_udf(batch_udf, DataType.fromDDL(return_type))(*columns)


def apply_row_udf(
    func: Callable[..., Any], return_type: str, *columns: Column | str
) -> Column:
    """Apply ``func`` to the values of ``columns`` one row at a time. It should return structs as tuples."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def map_rows(*arrays: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(array.to_pylist() for array in arrays))), arrow_type
        )

    return apply_batch_udf(map_rows, return_type, *columns)


def with_computed_columns(
    df: DataFrame, func: Callable[..., tuple], schema: str, *columns: Column | str
) -> DataFrame:
    """Add the columns in ``schema``, computed per row by ``func``, replacing any with the same names."""
    result = apply_row_udf(func, schema, *columns)
    return df.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema).names}
    )


def map_partitions(
    df: DataFrame, func: Callable[[Iterator[tuple]], Iterable[tuple]], schema: str
) -> DataFrame:
    """Stream each partition's rows as tuples through ``func``, which yields any number of rows matching ``schema``."""
    _limit_batch_size(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    row_type = to_arrow_type(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        input_rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        for output_rows in batch_rows(func(input_rows)):
            yield pa.RecordBatch.from_struct_array(pa.array(output_rows, row_type))

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Stream each partition's batches through ``func``, which yields batches as one array per ``schema`` field."""
    _limit_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.mapInArrow(
        lambda batches: _to_record_batches(func(batches), arrow_schema), schema
    )


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[tuple, Batches], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_batches`, but call ``func`` with each group's key and batches. Groups need not fit in memory."""
    _limit_batch_size(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(key: tuple[pa.Scalar, ...], batches: Batches) -> Batches:
        return _to_record_batches(
            func(tuple(value.as_py() for value in key), batches), arrow_schema
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def batch_rows(
    rows: Iterable[tuple], max_bytes: int = BATCH_BYTES
) -> Iterator[list[tuple]]:
    """Group rows into batches, flushing at ``BATCH_ROWS`` rows or ``max_bytes`` of string and binary data."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(len(value) for value in row if isinstance(value, (bytes, str)))
        if size >= max_bytes or len(batch) >= BATCH_ROWS:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


class BoundedCache(dict):
    """A dict that memoizes a function. Only short keys are cached, and all entries are evicted when it is full."""

    def __init__(
        self,
        func: Callable[[Any], Any],
        capacity: int = 500_000,
        max_key_length: int = 64,
    ) -> None:
        self.compute = func
        self.capacity = capacity
        self.longest_key = max_key_length

    def __missing__(self, key: Sized) -> Any:
        value = self.compute(key)
        if len(key) <= self.longest_key:
            if len(self) >= self.capacity:
                self.clear()
            self[key] = value
        return value


def _to_record_batches(results: Iterable[Sequence], schema: pa.Schema) -> Batches:
    for arrays in results:
        yield from pa.Table.from_arrays(arrays, schema=schema).to_batches()


def _limit_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size if unset. Spark's default is too large for memory-intensive text processing."""
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)
