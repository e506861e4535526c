"""Save the clean table and publish it partitioned by country."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedwise.filesystem import literal_path
from heedwise.operators.cleaning import clean_suggestions
from heedwise.operators.metering import MeteredCleaning
from heedwise.plans.runs import CLEAN_TABLE, Scope, mark_latest, save_scope
from heedwise.session import run_concurrently
from heedwise.sinks.markets import build_partitioned_writer, market_folder_name_expr
from heedwise.sinks.output import Output
from heedwise.sources.inputs import Inputs

INGEST_REPORT = "ingest_report"
PUBLISHED_TABLE = "suggestions_by_country"


def build_clean_table(inputs: Inputs) -> DataFrame:
    """Lazily build the clean table from the configured sources."""
    return clean_suggestions(inputs.snapshots, inputs.type_map, inputs.config.cleaning)


def clean_with_metrics(inputs: Inputs) -> MeteredCleaning:
    """Build the clean table like :func:`build_clean_table`, with row count metrics for each cleaning step."""
    return MeteredCleaning(inputs.snapshots, inputs.type_map, inputs.config.cleaning)


def ingest(inputs: Inputs, output: Output) -> DataFrame:
    """Save the clean table as Parquet with the period it covers, copy it to CSV, and return the saved rows.

    Row counts for each step are collected during the Parquet write and saved as ``ingest_report``.
    """
    cleaning = clean_with_metrics(inputs)
    saved = output.parquet(CLEAN_TABLE, cleaning.clean)
    steps = {
        "copy": lambda: output.csv(CLEAN_TABLE, saved),
        "report": lambda: output.parquet(INGEST_REPORT, cleaning.report()),
        "scope": lambda: Scope.of(inputs),
    }
    save_scope(
        output,
        run_concurrently(output.spark, lambda step: steps[step](), steps)["scope"],
    )
    mark_latest(output)
    return saved


def publish(clean: DataFrame, output: Output) -> None:
    """Write the clean table partitioned by country. Rows without a country are not published."""
    _publish(clean.filter("country != ''"), output, keep_others=False)


def republish(clean: DataFrame, output: Output, country: str) -> None:
    """Overwrite one country's published partition, unless it has no rows. Other partitions are untouched."""
    _publish(clean.filter(F.col("country") == country), output, keep_others=True)


def _publish(df: DataFrame, output: Output, keep_others: bool) -> None:
    with_partition_key = df.withColumn(
        "market", market_folder_name_expr(F.col("country"))
    )
    build_partitioned_writer(with_partition_key, "market", keep_others).parquet(
        output.path(PUBLISHED_TABLE)
    )


def summarize_published(output: Output) -> DataFrame:
    """Return row and outcome counts and the latest generated date for each published country."""
    read_schema = (
        "country string, is_accepted int, is_dismissed int, generated_date date"
    )
    published = output.spark.read.schema(read_schema).parquet(
        literal_path(output.path(PUBLISHED_TABLE))
    )
    return published.groupBy("country").agg(
        F.count("*").alias("row_count"),
        F.sum("is_accepted").alias("accept_count"),
        F.sum("is_dismissed").alias("dismiss_count"),
        F.max("generated_date").alias("newest_generated_date"),
    )
