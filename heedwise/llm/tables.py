"""Reader for the Parquet input tables used by the corpus jobs."""

from pyspark.sql import DataFrame, SparkSession

from heedwise.sources.parquet import read_parquet


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_parquet(spark, [f"{data_dir}/{name}.parquet"])
