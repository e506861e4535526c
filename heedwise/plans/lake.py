"""Data lake maintenance. Both jobs leave the source lake unmodified and preserve every row and its lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heedwise.config import Period
from heedwise.errors import NoFilesError
from heedwise.filesystem import literal_path
from heedwise.schemas import SNAPSHOTS_SCHEMA
from heedwise.sinks.markets import build_partitioned_writer
from heedwise.sinks.output import Output
from heedwise.sources.lake import read_lake

STAGED_EXTRACT = "staged_extract"
COMPACTED_LAKE = "compacted_lake"


def stage(
    lake_path: str, output: Output, period: Period | None = Period()
) -> DataFrame:
    """Copy a period's snapshots into one raw extract, and return it as read back."""
    return output.parquet(
        STAGED_EXTRACT, _read_snapshots_or_empty(output.spark, lake_path, period)
    )


def compact(lake_path: str, output: Output, period: Period | None = None) -> DataFrame:
    """Compact each date partition into one file (or several, if it is large) in a separate lake.

    Previously compacted partitions outside the period are untouched. Returns statistics per compacted partition.
    """
    snapshots = _read_snapshots_or_empty(output.spark, lake_path, period)
    target_path = output.path(COMPACTED_LAKE)
    build_partitioned_writer(snapshots, "generated_date").parquet(target_path)

    compacted = output.spark.read.schema(snapshots.schema).parquet(
        literal_path(target_path)
    )
    file_stats = compacted.groupBy(
        "generated_date", "source_file", F.col("_metadata.file_name").alias("file")
    ).agg(
        F.count("*").alias("rows"),
        F.count("guid").alias("guids"),
        F.max("row_no").alias("max_row_no"),
    )
    partition_stats = file_stats.groupBy("generated_date").agg(
        F.expr("count(DISTINCT source_file) AS source_files"),
        F.expr("sum(rows) AS row_count"),
        F.expr("sum(rows - guids) AS null_guids"),
        F.expr("max(max_row_no) AS max_row_no"),
        F.expr("count(DISTINCT file) AS files_after"),
    )
    guid_counts = compacted.groupBy("generated_date").agg(
        F.count_distinct("guid").alias("distinct_guids")
    )
    return partition_stats.join(guid_counts, "generated_date").select(
        "generated_date",
        "source_files",
        "row_count",
        "distinct_guids",
        "null_guids",
        "max_row_no",
        "files_after",
    )


def _read_snapshots_or_empty(
    spark: SparkSession, lake_path: str, period: Period | None
) -> DataFrame:
    """Read snapshots, returning an empty DataFrame if the period has no exports. A missing lake still raises."""
    try:
        return (
            read_lake(spark, lake_path, period)
            if period
            else read_lake(spark, lake_path)
        )
    except NoFilesError:
        return spark.createDataFrame([], SNAPSHOTS_SCHEMA)
