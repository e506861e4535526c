"""Reads a folder of extracts, inferring each file's format from its extension."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heedwise.config import Dialect, Source
from heedwise.errors import NoFilesError
from heedwise.filesystem import literal_path
from heedwise.functions.text import get_parent_dir
from heedwise.sources import parquet
from heedwise.sources.delimited import (
    TextExtracts,
    should_use_text_scan,
    extract_raw_lines,
)
from heedwise.sources.listing import list_files


def read_files(
    spark: SparkSession, source: Source, dialect: Dialect = Dialect()
) -> DataFrame:
    """Read all matching files into one DataFrame: ``.parquet`` files as Parquet, the rest as delimited text.

    ``source.dialect``, if set, overrides ``dialect``.
    """
    files_df = list_files(spark, source.path, source.pattern, source.recursive)
    dialect = source.dialect or dialect
    is_parquet = F.col("uri").endswith(parquet.PARQUET_SUFFIX)
    has_parquet, has_text = files_df.select(
        F.bool_or(is_parquet), F.bool_or(~is_parquet)
    ).first()

    dfs = []
    if has_text:
        extracts = open_text_files(spark, source, dialect, files_df)
        extracts.report_bad_lines()
        dfs.append(extracts.records(dialect.columns, with_folder=source.recursive))
    if has_parquet:
        extra_cols = (
            {"source_folder": get_parent_dir("_metadata.file_path")}
            if source.recursive
            else {}
        )
        # Reading from the file listing is only necessary when the pattern matches both formats.
        if has_text:
            dfs.append(
                parquet.read_listed_files(files_df.filter(is_parquet), **extra_cols)
            )
        else:
            dfs.append(
                parquet.read_extracts(
                    spark, [source.path], source.pattern, source.recursive, **extra_cols
                )
            )
    if not dfs:
        raise NoFilesError(f"No file in {source.path} matches {source.pattern}")
    return parquet.union_by_name(dfs)


def open_text_files(
    spark: SparkSession,
    source: Source,
    dialect: Dialect = Dialect(),
    files_df: DataFrame | None = None,
) -> TextExtracts:
    """Open any matching non-Parquet files as text extracts. Pass ``files_df`` to avoid listing them again."""
    dialect = source.dialect or dialect
    if should_use_text_scan(spark, source.path, dialect):
        reader = spark.read.options(
            pathGlobFilter=source.pattern, recursiveFileLookup=source.recursive
        )
        text_df = reader.text(literal_path(source.path)).filter(
            ~F.col("_metadata.file_name").endswith(parquet.PARQUET_SUFFIX)
        )
        return TextExtracts.from_scan(extract_raw_lines(text_df), dialect)
    files_df = files_df or list_files(
        spark, source.path, source.pattern, source.recursive
    )
    return TextExtracts.from_files(
        files_df.filter(~F.col("uri").endswith(parquet.PARQUET_SUFFIX)), dialect
    )
