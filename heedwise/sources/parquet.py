"""Read Parquet tables and extracts, and union DataFrames with different schemas."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heedwise.errors import InputError, NoFilesError
from heedwise.filesystem import Location, count_input_files, input_files, literal_path
from heedwise.functions.dates import to_utc_wall_clock
from heedwise.functions.text import column, decode_uri
from heedwise.sources import stores
from heedwise.sources.conformed import read_conformed
from heedwise.workspace import spill

PARQUET_SUFFIX = ".parquet"

# Maximum number of explicit paths passed to Spark's reader. Larger listings stay in a DataFrame for tasks to read.
MAX_NAMED_FILES = 50_000
MAX_LAYOUTS = 1_000

Options = Mapping[str, str | bool]


def read_parquet(
    spark: SparkSession, paths: Sequence[str], **options: str | bool
) -> DataFrame:
    """Read Parquet files or folders as is, raising a clear error if a path is missing or no files are found."""
    try:
        return spark.read.options(**options).parquet(*map(literal_path, paths))
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            raise InputError(
                f"{error.getMessageParameters()['path']} does not exist"
            ) from error
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise NoFilesError(f"No Parquet files in {', '.join(paths)}") from error
        raise


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a snapshot table, merging the schemas of its files and adding lineage columns if missing."""
    options = {"basePath": path} if Location(spark, path).is_folder() else {}
    df = _merged(spark, [path], options) or _read_with_schema_drift(
        spark, [path], options, {}
    )
    return (
        df if {"source_file", "row_no"} <= set(df.columns) else with_lineage_columns(df)
    )


def read_extracts(
    spark: SparkSession,
    paths: Sequence[str],
    pattern: str = f"*{PARQUET_SUFFIX}",
    recursive: bool = True,
    **origin: Column,
) -> DataFrame:
    """Read the matching Parquet files at or under ``paths`` into one DataFrame, tolerating schema drift.

    Columns are matched by name and keep their types; missing columns are filled with nulls. A column whose type
    differs between files is cast to string.
    """
    options = {"recursiveFileLookup": recursive, "pathGlobFilter": pattern}
    df = _merged(spark, paths, options)
    return (
        with_lineage_columns(df, **origin)
        if df
        else _read_with_schema_drift(spark, paths, options, origin)
    )


def read_listed_files(files_df: DataFrame, **origin: Column) -> DataFrame:
    """Like :func:`read_extracts`, but for a file listing of any size with ``uri`` and ``size_bytes`` columns."""
    uri_rows = files_df.select("uri").take(MAX_NAMED_FILES + 1)
    if len(uri_rows) > MAX_NAMED_FILES:
        return _read_on_executors(files_df, origin)
    return read_extracts(
        files_df.sparkSession, [unquote(uri) for (uri,) in uri_rows], **origin
    )


def _merged(
    spark: SparkSession, paths: Sequence[str], options: Options
) -> DataFrame | None:
    """Read all files in one scan with ``mergeSchema``, or return ``None`` if their column types conflict."""
    try:
        return read_parquet(spark, paths, mergeSchema=True, **options)
    except Py4JJavaError as error:
        if "CANNOT_MERGE_SCHEMAS" not in str(error):
            raise
    return None


def _read_with_schema_drift(
    spark: SparkSession,
    paths: Sequence[str],
    options: Options,
    origin: dict[str, Column],
) -> DataFrame:
    """Group files by schema, read each group with its own types, and union the results."""
    index_df = spark.read.options(**options).load(
        list(map(literal_path, paths)), "binaryFile"
    )
    if count_input_files(index_df) <= MAX_NAMED_FILES:
        dfs = (
            read_parquet(spark, group, **options)
            for group in _group_paths_by_schema(input_files(index_df))
        )
        return union_by_name([with_lineage_columns(df, **origin) for df in dfs])
    partition_cols = {
        name: column(name)
        for name in index_df.columns[index_df.columns.index("content") + 1 :]
    }
    files_df = index_df.select(
        F.expr("_metadata.file_path AS uri"),
        F.expr("length AS size_bytes"),
        *partition_cols.values(),
    )
    return _read_on_executors(files_df, partition_cols | origin)


def _group_paths_by_schema(files_df: DataFrame) -> Iterable[list[str]]:
    """Group up to ``MAX_NAMED_FILES`` file paths by the schema Spark infers for them."""
    paths_by_fingerprint = defaultdict(list)
    paths_by_schema = defaultdict(list)
    for fingerprint, uri in files_df.select(_layout(), "uri").collect():
        paths_by_fingerprint[fingerprint].append(unquote(uri))
    for _, paths in sorted(paths_by_fingerprint.items()):
        paths_by_schema[read_parquet(files_df.sparkSession, paths[:1]).schema] += paths
    return paths_by_schema.values()


def _read_on_executors(files_df: DataFrame, file_cols: dict[str, Column]) -> DataFrame:
    """Read files on the executors, matching Spark's native reader. Only one URI per schema reaches the driver."""
    manifest_df = spill(files_df.withColumn("_layout", _layout()))
    samples = manifest_df.groupBy("_layout").agg(F.min("uri")).take(MAX_LAYOUTS + 1)
    if len(samples) > MAX_LAYOUTS:
        raise InputError(
            f"The Parquet files have over {MAX_LAYOUTS} layouts, or lie on a store that Arrow cannot reach. "
            f"Divide them into sources of one layout each, or of up to {MAX_NAMED_FILES} files"
        )
    fingerprints_by_dtypes = defaultdict(list)
    for fingerprint, uri in sorted(samples):
        fingerprints_by_dtypes[
            tuple(read_parquet(files_df.sparkSession, [unquote(uri)]).dtypes)
        ].append(fingerprint)

    manifest_df = manifest_df.withColumn(
        "_metadata", F.struct(F.col("uri").alias("file_path"))
    )
    lineage_types = dict(
        manifest_df.select(
            *(value.alias(name) for name, value in file_cols.items())
        ).dtypes
    )
    lineage_types |= {"source_file": "string", "row_no": "bigint"}
    dfs = []
    for dtypes, fingerprints in fingerprints_by_dtypes.items():
        data_types = {
            name: data_type for name, data_type in dtypes if name not in lineage_types
        }
        dfs.append(
            read_conformed(
                manifest_df.filter(F.col("_layout").isin(fingerprints)),
                data_types | lineage_types,
                **file_cols,
            )
        )
    return union_by_name(dfs)


def _layout() -> Column:
    """Fingerprint the schema in the Parquet footer of each ``uri``. A file Arrow cannot open gets a unique value."""

    def describe_schema(uri: str) -> str:
        try:
            store, path = stores.resolve_filesystem(uri)
            return repr(list(pq.read_metadata(path, filesystem=store).schema))
        except (OSError, pa.ArrowException):
            return uri

    @F.arrow_udf("string")
    def describe_schema_udf(uris: pa.Array) -> pa.Array:
        return pa.array(map(describe_schema, uris.to_pylist()), pa.string())

    return F.md5(describe_schema_udf("uri"))


def with_lineage_columns(df: DataFrame, **origin: Column) -> DataFrame:
    """Append the ``origin`` columns, ``source_file`` and ``row_no`` to a file scan.

    Existing ``source_file`` and ``row_no`` values are kept, so input order is preserved across rewrites.
    """
    defaults = {
        "source_file": decode_uri("_metadata.file_name"),
        "row_no": F.col("_metadata.row_index") + 1,
    }
    origin |= {
        name: F.coalesce(name, value) if name in df.columns else value
        for name, value in defaults.items()
    }
    data_cols = [column(name) for name in df.columns if name not in origin]
    return df.select(*data_cols, *(value.alias(name) for name, value in origin.items()))


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. Columns whose types differ, other than in integer width, are cast to string."""
    types_by_col: dict[str, set[str]] = {}
    for df in dfs:
        for name, data_type in df.dtypes:
            types_by_col.setdefault(name, set()).add(
                "bigint" if data_type.endswith("int") else data_type
            )

    def align_types(df: DataFrame) -> DataFrame:
        casts = {
            name: _cast_to_string(name, data_type)
            for name, data_type in df.dtypes
            if len(types_by_col[name]) > 1
        }
        return df.withColumns(casts) if casts else df

    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(align_types, dfs),
    )


def _cast_to_string(name: str, data_type: str) -> Column:
    """Cast a column to string, with booleans as 0/1 and timestamps in UTC regardless of the session time zone."""
    value = column(name)
    return (
        {"boolean": value.cast("int"), "timestamp": to_utc_wall_clock(value)}
        .get(data_type, value)
        .cast("string")
    )
