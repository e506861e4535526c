"""Read small, manually maintained CSV lookups: the type map, market names and owner directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heedwise.errors import InputError
from heedwise.filesystem import Location, literal_path
from heedwise.sinks.output import CSV_READ_OPTIONS
from heedwise.sources.text_files import BYTE_ORDER_MARK


def read_lookup(
    spark: SparkSession,
    path: str,
    required: Sequence[str],
    optional: Sequence[str] = (),
) -> DataFrame:
    """Read a UTF-8 CSV file with a header, returning ``line_no`` followed by the requested columns as strings.

    Types are not inferred, so the key ``0042`` keeps its leading zeros and the country code ``NA`` is not read as null.
    Rows are numbered from 1 in file order, unless the file has its own ``line_no`` column.
    Missing ``optional`` columns are filled with nulls.
    """
    Location(spark, path).require()
    df = spark.read.options(**CSV_READ_OPTIONS).csv(literal_path(path))
    df = df.toDF(*(name.strip(f'{BYTE_ORDER_MARK}" ') for name in df.columns))
    if missing := [name for name in required if name not in df.columns]:
        raise InputError(f"The file {path} lacks the columns {missing}")
    has_line_no = "line_no" in df.columns
    line_no = (
        F.col("line_no").cast("bigint")
        if has_line_no
        else F.monotonically_increasing_id() + 1
    )
    null_cols = {
        name: F.lit(None).cast("string") for name in optional if name not in df.columns
    }
    return df.withColumns(null_cols).select(
        line_no.alias("line_no"), *required, *optional
    )
