"""Output writers that use one folder per market."""

import hashlib
import re

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from heedwise.filesystem import Location, literal_path
from heedwise.sinks.output import CSV_WRITE_OPTIONS, Output

MARKETS_DIR = "markets"

# Market codes matching this pattern are used as folder names. Other values may be too long, so they are hashed.
_SAFE_MARKET_CODE_PATTERN = "[A-Za-z0-9][A-Za-z0-9_-]{0,62}"


def market_folder_name(market: str) -> str:
    return (
        market
        if re.fullmatch(_SAFE_MARKET_CODE_PATTERN, market)
        else hashlib.sha256(market.encode()).hexdigest()
    )


def market_folder_name_expr(market: Column) -> Column:
    """Column expression equivalent of :func:`market_folder_name`."""
    return F.when(market.rlike(rf"\A{_SAFE_MARKET_CODE_PATTERN}\z"), market).otherwise(
        F.sha2(market, 256)
    )


def build_partitioned_writer(
    rows: DataFrame, partition_col: str, dynamic_overwrite: bool = True
) -> DataFrameWriter:
    """Return a writer partitioned by ``partition_col``. Small partitions get one file; large ones span many tasks.

    With ``dynamic_overwrite``, only the partitions that receive rows are overwritten; otherwise the whole table is.
    """
    return _with_overwrite_mode(
        rows.hint("rebalance", partition_col).write.partitionBy(partition_col),
        dynamic_overwrite,
    )


def _with_overwrite_mode(
    writer: DataFrameWriter, dynamic_overwrite: bool = True
) -> DataFrameWriter:
    return writer.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic" if dynamic_overwrite else "static"
    )


class MarketOutput(Output):
    """Writes a single market's tables to ``markets/market=<code>/output=<name>``."""

    def __init__(self, output: Output, market: str) -> None:
        super().__init__(
            output.spark,
            output.path(f"{MARKETS_DIR}/market={market_folder_name(market)}"),
        )

    def table_path(self, name: str, file_format: str) -> str:
        return self.path(f"output={name.replace('/', '_')}")

    def parquet_if_any(self, name: str, rows: DataFrame) -> DataFrame | None:
        """Like :meth:`parquet`, but keep the existing table and return ``None`` if ``rows`` is empty."""
        path = self.table_path(name, "parquet")
        previous_files = Location(self.spark, path).children()
        _with_overwrite_mode(
            rows.withColumn("output", F.lit(name)).write.partitionBy("output")
        ).parquet(self.folder)
        if Location(self.spark, path).children() == previous_files:
            return None
        return self.spark.read.schema(rows.schema).parquet(literal_path(path))


class PartitionedMarketOutput:
    """Writes the :class:`MarketOutput` layout for all markets at once, partitioning by the ``market`` column.

    No partition is created for a market with no rows in a table; a stale one from a previous run is truncated.
    The rest of a market's folder is left untouched. Multiple tables can be written concurrently.
    """

    def __init__(self, output: Output) -> None:
        self.spark = output.spark
        self.root = output.path(MARKETS_DIR)

    def parquet(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a large table as evenly sized files and read it back, with the folder name as ``market``."""
        self._write(name, rows.hint("rebalance", "market"), format="parquet")
        folders = map(literal_path, self.folders(name).values())
        reader = self.spark.read.schema(rows.schema).option("basePath", self.root)
        return reader.parquet(*folders).to(rows.schema.toNullable())

    def csv(self, name: str, rows: DataFrame) -> None:
        self._write(name, rows, format="csv", **CSV_WRITE_OPTIONS)

    def folders(self, name: str) -> dict[str, str]:
        """Return a table's existing partition paths, keyed by :func:`market_folder_name`."""
        paths = Location(
            self.spark, f"{literal_path(self.root)}/market=*/output={name}"
        ).matches()
        return {path.split("/")[-2].removeprefix("market="): path for path in paths}

    def _write(self, name: str, rows: DataFrame, **options: str | bool) -> None:
        previous_files = {
            path: Location(self.spark, path).children()
            for path in self.folders(name).values()
        }
        output_df = rows.withColumns(
            {"market": market_folder_name_expr(F.col("market")), "output": F.lit(name)}
        )
        _with_overwrite_mode(output_df.write.partitionBy("market", "output")).save(
            self.root, **options
        )
        for path, files in previous_files.items():
            if Location(self.spark, path).children() == files:
                rows.drop("market").limit(0).write.save(
                    path, mode="overwrite", **options
                )
