"""Streaming ingestion of text extracts into a raw table."""

from pyspark.sql import DataFrame

from heedwise.config import Dialect, Source
from heedwise.schemas import EXTRACT_COLUMNS, build_string_ddl_schema
from heedwise.session import run_concurrently
from heedwise.sinks.output import Output
from heedwise.sinks.upserts import VersionedTable
from heedwise.sources.delimited import (
    TextExtracts,
    should_use_text_scan,
    extract_raw_lines,
)
from heedwise.streaming.watch import Watch
from heedwise.workspace import scratch_folder


def follow_landed_extracts(
    watch: Watch,
    output: Output,
    dialect: Dialect = Dialect(),
    pattern: str = Source.pattern,
) -> DataFrame:
    """Append each matching file's records to the raw table exactly once, and return that table.

    Files must land atomically. Over-long lines go to the sibling ``quarantine`` table. Each micro-batch writes
    the table version that corresponds to its batch ID, so replays are idempotent.
    """
    spark = output.spark
    root = output.path("landed_extracts")
    columns = dialect.columns or EXTRACT_COLUMNS
    raw = VersionedTable(spark, f"{root}/raw")
    quarantine = VersionedTable(spark, f"{root}/quarantine")

    if should_use_text_scan(spark, watch.folder, dialect):
        stream_df, open_batch = (
            extract_raw_lines(watch.text(spark, pattern)),
            TextExtracts.from_scan,
        )
    else:
        stream_df, open_batch = watch.files(spark, pattern), TextExtracts.from_files

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_folder(spark, "landed") as work_folder:
            extracts = open_batch(batch_df, dialect, work_folder)
            if dialect.on_bad_lines != "skip":
                extracts.report_bad_lines()
            dfs_by_table = {
                raw: extracts.records(columns),
                quarantine: extracts.skipped(),
            }
            pending_tables = [
                table for table in dfs_by_table if table.version <= batch_id
            ]
            run_concurrently(
                spark, lambda table: table.commit(dfs_by_table[table]), pending_tables
            )

    watch.run(stream_df, f"{root}/progress", process_batch)
    if not raw.version:
        return spark.createDataFrame(
            [], f"{build_string_ddl_schema(columns)}, source_file string, row_no bigint"
        )
    return raw.read(range(1, raw.version + 1)).drop("version")
