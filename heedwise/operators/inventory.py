"""Queries over an object store listing with the columns ``object_key``, ``size_bytes`` and ``modified_at``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedwise.config import Period, Source
from heedwise.functions.text import matches_glob
from heedwise.operators.groups import with_row_number


def build_manifest(
    objects: DataFrame, prefix: str = "landing/", pattern: str = Source.pattern
) -> DataFrame:
    """Recursively list the files under ``prefix`` whose base name matches ``pattern``, numbered in load order."""
    key = F.col("object_key")
    matching_files = objects.filter(_is_extract(prefix, pattern)).withColumn(
        "file_name", F.substring_index(key, "/", -1)
    )
    return with_row_number(
        matching_files, "load_order", ["file_name", "object_key"]
    ).select(
        key,
        "file_name",
        "size_bytes",
        "modified_at",
        (key == F.concat(F.lit(prefix), "file_name")).alias("top_level"),
        "load_order",
    )


def list_lake_partitions(
    objects: DataFrame, prefix: str = "lake/", period: Period = Period()
) -> DataFrame:
    """List the lake's date partitions in a period, with file statistics. Partitions without data report zero files."""
    key = F.col("object_key")
    partition_prefix = f"{prefix}generated_date="
    key_suffix = F.substr(key, F.lit(len(partition_prefix) + 1))
    is_data_file = key.endswith(".parquet")
    return (
        objects.filter(key.startswith(partition_prefix) & key_suffix.contains("/"))
        .withColumn("folder_date", F.substring_index(key_suffix, "/", 1))
        .filter(
            F.col("folder_date").between(
                period.start.isoformat(), period.end.isoformat()
            )
        )
        .groupBy("folder_date")
        .agg(
            F.count_if(is_data_file).alias("data_files"),
            F.sum(F.when(is_data_file, F.col("size_bytes")).otherwise(0)).alias(
                "data_bytes"
            ),
            F.max(F.when(is_data_file, F.col("modified_at"))).alias("last_modified"),
            F.count_if(~is_data_file).alias("other_objects"),
        )
    )


def reconcile_files(
    objects: DataFrame,
    extract_audit: DataFrame,
    snapshots: DataFrame,
    landing_prefix: str = "landing/",
    lake_prefix: str = "lake/",
    pattern: str = Source.pattern,
) -> DataFrame:
    """Return every data file that is listed, loaded or both, with its record count and reconciliation ``status``.

    Duplicate rows with the same row number in a lake file are counted as ``redelivered``.
    """
    key = F.col("object_key")
    partition_prefix = f"{lake_prefix}generated_date="
    is_export = (
        key.startswith(partition_prefix)
        & F.substr(key, F.lit(len(partition_prefix) + 1)).contains("/")
        & key.endswith(".parquet")
    )
    listed_files = objects.filter(
        _is_extract(landing_prefix, pattern) | is_export
    ).select(key, "size_bytes")

    exports = snapshots.groupBy("generated_date", "source_file").agg(
        F.concat(
            F.lit(partition_prefix),
            F.col("generated_date").cast("string"),
            F.lit("/"),
            "source_file",
        ).alias("object_key"),
        F.count_distinct("row_no").alias("records"),
        F.count("*").alias("rows"),
    )
    extracts = extract_audit.select(
        F.concat(F.lit(landing_prefix), "file_name"), "loaded_lines", "loaded_lines"
    )
    status = (
        F.when(F.col("size_bytes").isNull(), "unlisted")
        .when(F.col("size_bytes") == 0, "empty_file")
        .when(F.col("records").isNull(), "not_loaded")
        .when(F.col("records") == 0, "no_records")
        .otherwise("ok")
    )
    return listed_files.join(
        exports.drop("generated_date", "source_file").union(extracts),
        "object_key",
        "full",
    ).select(
        key,
        F.substring_index(key, "/", 1).alias("area"),
        "size_bytes",
        F.zeroifnull("records").alias("records"),
        F.zeroifnull(F.col("rows") - F.col("records")).alias("redelivered"),
        status.alias("status"),
    )


def _is_extract(prefix: str, pattern: str) -> Column:
    key = F.col("object_key")
    return key.startswith(prefix) & matches_glob(
        F.substring_index(key, "/", -1), pattern
    )
