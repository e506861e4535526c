"""Conforms Parquet files with varying schemas to one declared schema, from a batch or stream of file names.

Spark's Parquet streaming source fails on files whose types differ from the declared schema. Here the input stream
contains only file names. Tasks read each file's schema from its footer and cast the columns, so the result is still a
stream that can feed stateful operators. Large files are split across tasks by row group.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import accumulate
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heedwise.errors import InputError
from heedwise.filesystem import get_max_partition_bytes
from heedwise.functions.text import decode_uri
from heedwise.schemas import build_ddl_schema
from heedwise.session import get_shuffle_partitions
from heedwise.sources import stores

ROWS_PER_BATCH = 16_384


def read_conformed(
    files_df: DataFrame, column_types: Mapping[str, str], **per_file: Column
) -> DataFrame:
    """Read the files listed in ``files_df`` (``uri``, ``size_bytes``), casting to the Spark ``column_types``.

    Only the declared columns are read. Missing columns are null, and ``per_file`` columns are computed from the
    file's row in ``files_df``. Any value can be cast to string: timestamps are formatted in UTC and booleans as 0 or 1.
    A missing ``source_file`` or ``row_no`` defaults to the file name or the row's position in the file.
    """
    spark = files_df.sparkSession
    schema = StructType.fromDDL(build_ddl_schema(column_types))
    file_info_df = files_df.select(
        "uri",
        decode_uri(F.substring_index("uri", "/", -1)).alias("name"),
        F.greatest(
            F.ceil(F.col("size_bytes") / get_max_partition_bytes(spark)), F.lit(1)
        ).alias("shares"),
        *(value.alias(name) for name, value in per_file.items()),
    )
    splits_df = file_info_df.withColumn(
        "share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
    )
    read_fn = partial(_read_splits, to_arrow_schema(schema), list(per_file))
    return splits_df.repartition(get_shuffle_partitions(spark)).mapInArrow(
        read_fn, schema
    )


def _read_splits(
    schema: pa.Schema, per_file: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        try:
            yield from _read_split(
                schema, split, {name: split[name] for name in per_file}
            )
        except pa.ArrowException as error:
            raise InputError(
                f"Cannot read {split['uri']} in the declared types: {error}"
            ) from error


def _read_split(
    schema: pa.Schema, split: dict[str, Any], constants: dict[str, Any]
) -> Iterator[pa.RecordBatch]:
    filesystem, path = stores.resolve_filesystem(split["uri"])
    with pq.ParquetFile(
        path, filesystem=filesystem, coerce_int96_timestamp_unit="us"
    ) as file:
        file_cols = {name.lower(): name for name in file.schema_arrow.names}
        col_map = {
            name: file_cols[name.lower()]
            for name in schema.names
            if name.lower() in file_cols.keys() - constants
        }
        row_counts = [
            file.metadata.row_group(row_group).num_rows
            for row_group in range(file.num_row_groups)
        ]
        row_group_starts = list(enumerate(accumulate(row_counts, initial=1)))[:-1]
        for row_group, row_no in row_group_starts[split["share"] :: split["shares"]]:
            for batch in file.iter_batches(
                ROWS_PER_BATCH, [row_group], list(col_map.values()), use_threads=False
            ):
                lineage = {
                    "source_file": split["name"],
                    "row_no": pa.array(np.arange(row_no, row_no + len(batch))),
                }
                defaults, columns, row_no = lineage | constants, [], row_no + len(batch)
                for name, dtype in zip(schema.names, schema.types):
                    values = (
                        _cast_array(batch[col_map[name]], dtype)
                        if name in col_map
                        else pa.nulls(len(batch), dtype)
                    )
                    columns.append(
                        values.fill_null(defaults[name]) if name in defaults else values
                    )
                yield pa.record_batch(columns, schema)


def _cast_array(values: pa.Array, target_type: pa.DataType) -> pa.Array:
    if values.null_count == len(values):
        return pa.nulls(len(values), target_type)
    if pa.types.is_timestamp(values.type):
        values = values.cast(pa.timestamp("us"), safe=False)
    elif pa.types.is_boolean(values.type):
        values = values.cast(pa.int8())
    return values.cast(target_type)
