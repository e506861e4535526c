"""Distributed, breadth-first file listing on the executors.

Spark's built-in listing collects every file name on the driver. Here each folder level is a DataFrame: its folders are
distributed across tasks, and their entries are materialized as the next level. Only the folder count is collected.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from heedwise.filesystem import Location, input_files, literal_path
from heedwise.functions.dates import to_utc_wall_clock
from heedwise.functions.text import decode_uri, matches_glob
from heedwise.session import get_task_count
from heedwise.sources import stores
from heedwise.workspace import spill

ENTRIES_PER_BATCH = 10_000

_ENTRY_SCHEMA = pa.schema(
    {
        "uri": pa.string(),
        "object_key": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "is_folder": pa.bool_(),
    }
)


def list_objects(
    spark: SparkSession, root: str, pattern: str = "*", recursive: bool = True
) -> DataFrame:
    """Return the output of :func:`list_files` with the schema of a store inventory table."""
    return list_files(spark, root, pattern, recursive).drop("uri")


def list_files(
    spark: SparkSession, root: str, pattern: str = "*", recursive: bool = True
) -> DataFrame:
    """List matching files with ``uri``, ``object_key`` (relative to ``root``), ``size_bytes`` and UTC ``modified_at``.

    Files are not opened, and paths that Spark treats as hidden, such as ``_temporary``, are skipped. Each folder is
    listed by one task. If Arrow cannot access the store, this falls back to Spark's listing, which leaves
    ``modified_at`` null for empty files.
    """
    walk = (
        _walk_on_executors if stores.is_reachable(spark, root) else _walk_by_file_index
    )
    df = walk(spark, root, recursive).where(
        matches_glob(F.substring_index("object_key", "/", -1), pattern)
    )
    return df.select(
        "uri",
        "object_key",
        "size_bytes",
        to_utc_wall_clock(F.col("modified_at")).alias("modified_at"),
    )


def _walk_on_executors(spark: SparkSession, root: str, recursive: bool) -> DataFrame:
    list_level = partial(_list_folders, Location(spark, root).uri())
    folders_df = spark.range(1, numPartitions=1).select(F.lit(""))
    level_dfs = []
    while True:
        level_dfs.append(
            spill(folders_df.mapInArrow(list_level, from_arrow_schema(_ENTRY_SCHEMA)))
        )
        folders_df = (
            level_dfs[-1].where("is_folder").select(F.concat("object_key", F.lit("/")))
        )
        if not recursive or not (folder_count := folders_df.count()):
            return reduce(DataFrame.union, level_dfs).where("NOT is_folder")
        folders_df = folders_df.repartition(get_task_count(spark, folder_count))


def _list_folders(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    store, root_path = stores.resolve_filesystem(root)

    def list_entries(folder: str) -> Iterator[tuple]:
        if not folder and (root_info := store.get_file_info(root_path)).is_file:
            yield root, root_info.base_name, root_info.size, root_info.mtime, False
            return
        for entry in store.get_file_info(
            fs.FileSelector(f"{root_path.rstrip('/')}/{folder}", allow_not_found=True)
        ):
            if _is_visible(entry.base_name) and entry.type in (
                fs.FileType.File,
                fs.FileType.Directory,
            ):
                key = folder + entry.base_name
                yield f"{root.rstrip('/')}/{quote(key)}", key, entry.size, entry.mtime, not entry.is_file

    entries = (
        entry
        for batch in batches
        for folder in batch[0].to_pylist()
        for entry in list_entries(folder)
    )
    while chunk := list(islice(entries, ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(
            pa.array(chunk, pa.struct(_ENTRY_SCHEMA))
        )


def _is_visible(name: str) -> bool:
    """Return False for markers, checksums and in-progress copies. Partition folders may start with an underscore."""
    return not (
        name.startswith(".")
        or name.endswith("._COPYING_")
        or (name.startswith("_") and "=" not in name)
    )


def _walk_by_file_index(spark: SparkSession, root: str, recursive: bool) -> DataFrame:
    scan_df = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", recursive)
        .load(literal_path(root))
    )
    location = Location(spark, root)
    path = location.absolute_path()
    base_path = path.rstrip("/") if location.is_folder() else path.rpartition("/")[0]

    def with_key(df: DataFrame) -> DataFrame:
        absolute_path = decode_uri(
            F.regexp_replace("uri", r"\A[^:/]+:(?://[^/]*)?", "")
        )
        return df.withColumn(
            "object_key", F.substr(absolute_path, F.lit(len(base_path) + 2))
        )

    non_empty_df = with_key(
        scan_df.selectExpr(
            "_metadata.file_path AS uri", "length", "modificationTime AS modified_at"
        )
    )
    files_df = with_key(input_files(scan_df)).join(
        non_empty_df.drop("uri"), "object_key", "left"
    )
    return files_df.withColumn("size_bytes", F.zeroifnull("length"))
