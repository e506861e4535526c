"""Queries for end-to-end analysis runs and the requests users submit through the report form."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heedwise.config import Period
from heedwise.operators import periods
from heedwise.operators.markets import resolve_market
from heedwise.plans import analysis, deck
from heedwise.plans.requests import process_requests
from heedwise.plans.runs import saved_run
from heedwise.queries.folder import DataFolder, resolve_output

FIRST_QUARTER = Period(date(2025, 1, 1), date(2025, 3, 31))


def analysis_run_all_markets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = Period(),
) -> DataFrame:
    """Run the full analysis over all markets combined and return the row count of each output."""
    outputs = analysis.analyze(
        DataFolder(spark, data_dir, period=period), resolve_output(spark, output_dir)
    )
    return analysis.count_output_rows(outputs)


def analysis_run_one_market(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = FIRST_QUARTER,
    country: str = "gb",
) -> DataFrame:
    """Run the full analysis for one market and period, and return the KPI groupings written to its directory."""
    outputs = analysis.analyze(
        DataFolder(spark, data_dir, period=period),
        resolve_output(spark, output_dir),
        country,
    )
    return analysis.union_kpi_groupings(outputs).select(
        F.lit(resolve_market(country)).alias("market"), "*"
    )


def market_report_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    period: Period = FIRST_QUARTER,
    country: str | None = "gb",
) -> DataFrame:
    """Run the analysis for one market and period, and return every report figure with its slide."""
    inputs = DataFolder(spark, data_dir, period=period)
    output = resolve_output(spark, output_dir)
    analysis.analyze(inputs, output, country)
    return deck.build_figures_table(
        deck.save_deck_datasets(
            saved_run(output, resolve_market(country)), inputs.market_names
        )
    )


def analysis_run_each_market(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every market's output directory in a single run and return a run summary per market."""
    return analysis.analyze_each_market(
        DataFolder(spark, data_dir), resolve_output(spark, output_dir)
    )


def validate_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each report request and add its market name and period labels."""
    inputs = DataFolder(spark, data_dir)
    return periods.label_requests(inputs.requests, inputs.market_names)


def requested_reports_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute KPIs for all report requests in a single pass, each scoped to its own market and period."""
    return process_requests(
        DataFolder(spark, data_dir), resolve_output(spark, output_dir)
    )
