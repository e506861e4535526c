"""Structured Streaming file sources that watch a folder for new files."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from heedwise.filesystem import Location, literal_path
from heedwise.schemas import build_ddl_schema
from heedwise.sources import stores
from heedwise.sources.conformed import read_conformed
from heedwise.sources.lake import FOLDER_PREFIX, list_date_folders, extract_export_date
from heedwise.sources.parquet import with_lineage_columns

# By default Spark ignores files more than a week older than the newest, but late-arriving exports must be processed.
_MAX_FILE_AGE = "36500d"

_DATE_FOLDER_GLOB = f"{FOLDER_PREFIX}????-??-??"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class Watch:
    """A streaming source folder. Without a trigger ``interval``, such as ``"5 minutes"``, a job stops once caught up.

    Set ``fixed_types`` only if all incoming snapshots have the declared types, so that Spark can scan them natively.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None
    fixed_types: bool = False

    def snapshots(
        self, spark: SparkSession, column_types: Mapping[str, str]
    ) -> DataFrame:
        """Stream Parquet rows with their lineage, conformed to ``column_types`` regardless of each file's schema.

        On storage that Arrow cannot access, the files must already have these types.
        """
        if self.fixed_types or not stores.is_reachable(spark, self.folder):
            return with_lineage_columns(
                self.parquet(spark, build_ddl_schema(column_types))
            ).select(*column_types)
        if list_date_folders(spark, self.folder):
            files_df = self.files(spark, "*.parquet", _DATE_FOLDER_GLOB)
            return read_conformed(
                files_df, column_types, generated_date=extract_export_date("uri")
            )
        return read_conformed(self.files(spark, "*.parquet"), column_types)

    def files(
        self, spark: SparkSession, pattern: str, subfolder_glob: str = ""
    ) -> DataFrame:
        """Stream the ``uri`` and ``size_bytes`` of matching files in the folder, or under ``subfolder_glob`` if set."""
        reader = self._reader(spark, pattern).option(
            "recursiveFileLookup", bool(subfolder_glob)
        )
        files_df = reader.load(
            f"{literal_path(self.folder)}/{subfolder_glob}",
            "binaryFile",
            _BINARY_FILE_SCHEMA,
        )
        return files_df.selectExpr("_metadata.file_path AS uri", "length AS size_bytes")

    def parquet(self, spark: SparkSession, schema: str) -> DataFrame:
        """Stream rows from the Parquet files. In a data lake, only the date partitions are watched."""
        reader = self._reader(spark, "*.parquet").schema(schema)
        path = literal_path(self.folder)
        if list_date_folders(spark, self.folder):
            return reader.option("basePath", self.folder).parquet(
                f"{path}/{_DATE_FOLDER_GLOB}"
            )
        return reader.parquet(path)

    def text(self, spark: SparkSession, pattern: str) -> DataFrame:
        """Stream lines from the files whose names match ``pattern``."""
        return self._reader(spark, pattern).text(literal_path(self.folder))

    def run(
        self,
        stream_df: DataFrame,
        checkpoint_location: str,
        on_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append",
    ) -> None:
        """Call ``on_batch`` with each micro-batch and its ID, resuming from ``checkpoint_location``."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = stream_df.writeStream.foreachBatch(on_batch).option(
            "checkpointLocation", checkpoint_location
        )
        query = writer.outputMode(output_mode).trigger(**trigger).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _reader(self, spark: SparkSession, pattern: str) -> DataStreamReader:
        Location(spark, self.folder).require()
        return spark.readStream.options(
            pathGlobFilter=pattern,
            maxFilesPerTrigger=self.files_per_batch,
            maxFileAge=_MAX_FILE_AGE,
        )
