"""Queries that build the datasets for each market's slide deck."""

from pyspark.sql import DataFrame, SparkSession

from heedwise.operators import callouts, reach, scorecards
from heedwise.plans.deck import save_deck_datasets
from heedwise.plans.messages import explain_callouts
from heedwise.plans.runs import CLEAN_TABLE, Run, Scope
from heedwise.queries.folder import DataFolder, resolve_output
from heedwise.workspace import checkpoint


def report_deck_datasets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the clean table and every slide's dataset, and return each market's deck outline."""
    inputs = DataFolder(spark, data_dir)
    output = resolve_output(spark, output_dir)
    run = Run(output, Scope.of(inputs), output.parquet(CLEAN_TABLE, inputs.clean))
    return save_deck_datasets(run, inputs.market_names)["outline"].drop(
        "brand_rank", "page_no"
    )


def customer_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count suggestions, customers and reps per market and customer type (professional or organisation)."""
    return reach.compute_reach_by_customer_type(DataFolder(spark, data_dir).clean)


def team_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's top ten combinations of sales team, customer type and brand by volume."""
    return reach.get_top_teams(DataFolder(spark, data_dir).clean)


def brand_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each market's brands by volume, with adherence split into acceptance and dismissal."""
    return scorecards.rank_brands(DataFolder(spark, data_dir).counts)


def top_usecases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's top ten use cases by volume across brands."""
    return scorecards.get_top_usecases(DataFolder(spark, data_dir).usecase_kpis)


def acceptance_heatmap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each market's acceptance by brand and top use case in long format, and write the pivoted matrix."""
    cells = _build_heatmap_cells(spark, data_dir)
    resolve_output(spark, output_dir).parquet(
        "heatmap_matrix", scorecards.pivot_heatmap(cells)
    )
    return cells


def acceptance_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each market's acceptance heatmap to wide format: one row per brand, one column per use case rank."""
    return scorecards.pivot_heatmap(_build_heatmap_cells(spark, data_dir))


def usecase_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each brand's use cases by volume, eight per page, with rates, colour bands and labels."""
    return scorecards.build_scorecard(DataFolder(spark, data_dir).usecase_kpis)


def threshold_callouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every rule violation per use case, flagging the first six on each page as shown."""
    return DataFolder(spark, data_dir).callouts


def callout_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build one request for likely reasons per page of callouts, and write the requests as JSON Lines."""
    requests = callouts.build_reason_requests(DataFolder(spark, data_dir).callouts)
    return resolve_output(spark, output_dir).json("callout_requests", requests)


def callouts_with_reasons(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the displayed callouts with their generated reasons, which are blank on pages whose reply failed."""
    inputs = DataFolder(spark, data_dir)
    return explain_callouts(
        inputs.callouts, inputs.replies, resolve_output(spark, output_dir)
    )


def _build_heatmap_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return scorecards.build_heatmap(
        checkpoint(DataFolder(spark, data_dir).usecase_kpis)
    )
