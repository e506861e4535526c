"""The lake: one ``generated_date=yyyy-MM-dd`` folder of Parquet files per export."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heedwise.config import Period
from heedwise.errors import NoFilesError
from heedwise.filesystem import Location
from heedwise.sources.parquet import read_extracts

FOLDER_PREFIX = "generated_date="


def list_date_folders(spark: SparkSession, root: str, *periods: Period) -> list[str]:
    """List the date partition folders directly under ``root`` in order, ignoring backups and other entries."""
    days = filter(None, map(_parse_folder_date, Location(spark, root).children()))
    selected = (
        day
        for day in days
        if not periods or any(period.start <= day <= period.end for period in periods)
    )
    return [f"{root}/{FOLDER_PREFIX}{day}" for day in selected]


def _parse_folder_date(name: str) -> date | None:
    try:
        day = date.fromisoformat(name.removeprefix(FOLDER_PREFIX))
    except ValueError:
        return None
    return day if name == f"{FOLDER_PREFIX}{day}" else None


def read_lake(spark: SparkSession, root: str, *periods: Period) -> DataFrame:
    """Read snapshots in ``periods`` (default: all) with their partition date. Pruned partitions are not listed."""
    Location(spark, root).require()
    folders = list_date_folders(spark, root, *periods)
    if not folders:
        raise NoFilesError(
            f"The lake {root} has no date folders"
            + ",".join(f" from {period}" for period in periods)
        )
    # Spark's built-in partition discovery would miss files in subfolders of a date partition.
    return read_extracts(
        spark, folders, generated_date=extract_export_date("_metadata.file_path")
    )


def extract_export_date(uri_col: str) -> Column:
    """Parse the export date from the ``generated_date=`` segment of a file URI."""
    return F.substring(
        F.split_part(uri_col, F.lit(f"/{FOLDER_PREFIX}"), F.lit(2)), 1, 10
    ).cast("date")
