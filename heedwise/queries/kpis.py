"""Queries for the fourteen KPIs at every standard grain, the outcome funnel and dismissal reasons."""

from pyspark.sql import DataFrame, SparkSession

from heedwise.config import Themes
from heedwise.operators import dismissals, kpis, trends
from heedwise.operators.markets import MARKET_SCOPE, with_market
from heedwise.plans.results import save_kpis
from heedwise.plans.themes import rank_themes
from heedwise.queries.folder import DataFolder, resolve_output


def kpi_overall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs over all clean suggestions as a single row."""
    return kpis.kpi_table(DataFolder(spark, data_dir).counts)


def kpi_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per country."""
    return kpis.kpi_table(DataFolder(spark, data_dir).counts, "country")


def kpi_by_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per brand."""
    return kpis.kpi_table(DataFolder(spark, data_dir).counts, "medicine")


def kpi_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per posting month. Suggestions without a posting date are grouped under a null month."""
    return kpis.kpi_table(DataFolder(spark, data_dir).counts, "month")


def kpi_by_country_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per country and brand, showing each market's uptake of each brand's suggestions."""
    return kpis.kpi_table(DataFolder(spark, data_dir).counts, "country", "medicine")


def kpi_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per country and posting month."""
    return kpis.kpi_table(DataFolder(spark, data_dir).counts, "country", "month")


def kpi_by_brand_usecase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per brand and use case."""
    return kpis.kpi_table(DataFolder(spark, data_dir).counts, "medicine", "usecase")


def kpi_by_usecase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per use case, including suggestions without a brand."""
    return kpis.kpi_table(DataFolder(spark, data_dir).counts, "usecase")


def kpi_by_market_usecase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute KPIs per market, brand and use case, as used by scorecards and briefings."""
    return DataFolder(spark, data_dir).usecase_kpis


def kpi_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the eight standard groupings as one table, and write them with the dismissal reasons and funnel."""
    return save_kpis(
        DataFolder(spark, data_dir).clean, resolve_output(spark, output_dir)
    )


def kpi_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each market's monthly adherence and acceptance with the previous month and trailing three months."""
    return trends.compute_monthly_trend(
        with_market(DataFolder(spark, data_dir).counts), MARKET_SCOPE
    )


def kpi_display_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the KPIs per country and brand as display labels."""
    return kpis.format_kpi_labels(
        kpi_by_country_brand(spark, data_dir), "country", "medicine"
    )


def outcome_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each market's funnel of total, adhered, accepted and executed suggestions."""
    return kpis.funnel(
        with_market(kpis.with_zero_row(DataFolder(spark, data_dir).counts)),
        MARKET_SCOPE,
    )


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the clean table's rows, countries, brands and outcomes in a single row."""
    return kpis.summarize_run(
        kpis.roll_up(DataFolder(spark, data_dir).counts, "country", "medicine")
    )


def dismissal_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's fifteen most frequent dismissal reasons with their share and cumulative share."""
    return dismissals.pareto(
        with_market(_get_answered_dismissals(spark, data_dir)), MARKET_SCOPE
    )


def top_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's five most frequent dismissal reasons with chart labels and headlines."""
    return dismissals.charted_reasons(
        with_market(_get_answered_dismissals(spark, data_dir)), MARKET_SCOPE
    )


def dismissal_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each dismissal reason's share within each country and within each brand."""
    return dismissals.compute_shares_by_dimension(
        _get_answered_dismissals(spark, data_dir), "country", "medicine"
    )


def dismissal_reason_themes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    held_out_survey: int = 5,
) -> DataFrame:
    """Classify each market's dismissal reasons into themes learned only from labels, to cover the long tail."""
    labels = DataFolder(spark, data_dir).reason_labels
    settings = Themes(cues={}, held_out_survey=held_out_survey)
    return rank_themes(
        with_market(_get_answered_dismissals(spark, data_dir)),
        labels,
        resolve_output(spark, output_dir),
        settings,
    )


def _get_answered_dismissals(spark: SparkSession, data_dir: str) -> DataFrame:
    return dismissals.get_answered_dismissals(
        dismissals.with_reason(DataFolder(spark, data_dir).counts),
        "country",
        "medicine",
    )
