"""Queries for monitoring KPI rates: trend anomalies, threshold breaches and forecasts."""

from pyspark.sql import DataFrame, SparkSession

from heedwise.operators import anomalies, contributions, trends
from heedwise.operators.markets import MARKET_SCOPE, with_market
from heedwise.plans.results import save_anomalies
from heedwise.queries.folder import DataFolder, resolve_output

_MONITORED_DIMENSIONS = ("country", "medicine", "month")


def anomaly_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect rates, overall and per country, whose latest month is a z-score outlier against their history."""
    return anomalies.detect_trend_anomalies(DataFolder(spark, data_dir).counts)


def anomaly_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect countries and brands whose adherence, no-action or dismissal rate breaches a business threshold."""
    return anomalies.detect_threshold_anomalies(DataFolder(spark, data_dir).counts)


def anomaly_suite(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all twelve default rules and write the findings as CSV, most severe first."""
    return save_anomalies(
        DataFolder(spark, data_dir).stored_counts(*_MONITORED_DIMENSIONS),
        resolve_output(spark, output_dir),
    )


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count critical and warning findings, evaluating each market separately and including zero counts."""
    counts = with_market(
        DataFolder(spark, data_dir).stored_counts(*_MONITORED_DIMENSIONS)
    )
    findings = anomalies.findings(counts, scope=MARKET_SCOPE)
    findings_with_all_markets = findings.unionByName(
        counts.select("market"), allowMissingColumns=True
    )
    return anomalies.count_by_severity(findings_with_all_markets, MARKET_SCOPE)


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each market separately and return its top twelve findings, formatted for a slide."""
    counts = with_market(
        DataFolder(spark, data_dir).stored_counts(*_MONITORED_DIMENSIONS)
    )
    return anomalies.get_top_findings(
        anomalies.findings(counts, scope=MARKET_SCOPE), MARKET_SCOPE
    )


def anomaly_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each trend anomaly into rate and mix effects per brand and use case."""
    return contributions.compute_trend_contributions(
        DataFolder(spark, data_dir).stored_counts(*_MONITORED_DIMENSIONS, "usecase")
    )


def anomaly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every past month in which a trend rule would have fired, to assess how noisy the rules are."""
    return anomalies.compute_trend_scores(
        DataFolder(spark, data_dir).counts, latest_only=False
    )


def usecase_acceptance_drops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect use cases, per country and brand, whose acceptance dropped sharply in their latest month."""
    return trends.detect_acceptance_drops(DataFolder(spark, data_dir).counts)


def usecase_standing_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect use cases whose classification (flagged, neutral or strong) changed quarter over quarter."""
    return trends.detect_standing_changes(DataFolder(spark, data_dir).counts)


def adherence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next month's adherence per country and brand using a volume-weighted linear trend."""
    return trends.forecast_adherence(DataFolder(spark, data_dir).counts)
