"""Writes named tables to a job's output folder."""

from pyspark.sql import DataFrame, SparkSession

from heedwise.filesystem import Location, literal_path

# RFC 4180 CSV that round-trips exactly, preserving whitespace, line breaks, microseconds and empty strings.
# Spark reads "" as null by default, so nullValue is a sentinel absent from the data; unquoted empty fields stay null.
_COMMON_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}
CSV_WRITE_OPTIONS = _COMMON_CSV_OPTIONS | {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
CSV_READ_OPTIONS = _COMMON_CSV_OPTIONS | {"multiLine": True, "nullValue": "\uffff"}


class Output:
    """Writes tables to a folder, overwriting any table of the same name and leaving the rest untouched.

    Each write method returns the table read back from its files.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def table_path(self, name: str, file_format: str) -> str:
        return self.path(f"{name}.{file_format}")

    def parquet(self, name: str, df: DataFrame) -> DataFrame:
        path = self.table_path(name, "parquet")
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(literal_path(path))

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        path = self.table_path(name, "csv")
        df.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)
        return (
            self.spark.read.schema(df.schema)
            .options(**CSV_READ_OPTIONS)
            .csv(literal_path(path))
        )

    def json(self, name: str, df: DataFrame) -> DataFrame:
        """Write one JSON object per line."""
        path = self.table_path(name, "json")
        df.write.mode("overwrite").json(path)
        return self.spark.read.schema(df.schema).json(literal_path(path))

    def result(self, name: str, df: DataFrame, is_empty: bool) -> DataFrame:
        """Write a table as CSV. If ``is_empty``, only truncate any output left by a previous run."""
        df = df.limit(0) if is_empty else df
        if is_empty and not Location(self.spark, self.table_path(name, "csv")).exists():
            return df
        return self.csv(name, df)
