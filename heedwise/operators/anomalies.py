"""Anomaly detection for rates, using z-scores against their history and business thresholds.

Rules are applied as data: each counts row is exploded into one row per rule of its level, so any number of
rules and markets costs one aggregation per method. With a ``scope``, rules are applied separately per group.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heedwise.config import AnomalyRules, BoundRule, Layout, TrendRule
from heedwise.functions.numbers import (
    FLOAT_TOLERANCE,
    format_percent,
    round_with_tolerance,
)
from heedwise.functions.text import render_template, truncate_text
from heedwise.operators.groups import max_row_per_group
from heedwise.operators.kpis import measure, roll_up

# The SQL grouping expression for each rule level.
LEVELS = {
    "overall": "'overall'",
    "country": "country",
    "brand": "medicine",
    "usecase": "usecase",
}
SEVERITIES = ("critical", "warning")
METHODS = ("zscore", "threshold")
DETAILS_WIDTH = 85

SERIES_KEYS = ("level", "dimension", "metric")
_SCORE_COLUMNS = ("current_value", "reference_value", "z", "severity", "direction")
_BREACH_COLUMNS = ("current_value", "reference_value", "severity", "direction")
_RULE_SCHEMA = (
    "struct<current_value double, rule_level string, metric string, "
    "watched string, minimum double, maximum double, severity string>"
)


def detect_outliers(
    series: DataFrame,
    keys: Sequence[str],
    rules: AnomalyRules = AnomalyRules(),
    period: str = "month",
    latest_only: bool = True,
) -> DataFrame:
    """Compute the z-score of ``current_value`` against earlier periods of its series and keep the outliers.

    Adds ``history`` (the number of earlier periods), ``reference_value`` (their mean), ``z``,
    ``severity`` and ``direction``. A constant history is not scored: its standard deviation would be
    floating-point noise.
    """
    series_window = Window.partitionBy(*keys).orderBy(period)
    history_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    value = F.expr("nanvl(current_value, NULL)")
    mean = F.avg(value).over(history_window)
    stddev = F.stddev_samp(value).over(history_window)
    has_variance = F.min(value).over(history_window) < F.max(value).over(history_window)
    scored = series.filter(F.col(period).isNotNull()).withColumns(
        {
            "history": F.count("*").over(history_window).cast("int"),
            "reference_value": mean,
            "z": F.when(has_variance, F.try_divide(value - mean, stddev)),
            "_is_scored": (
                F.lead(period).over(series_window).isNull()
                if latest_only
                else F.lit(True)
            ),
        }
    )
    abs_z = F.abs("z") + FLOAT_TOLERANCE
    severity = F.when(abs_z >= rules.critical_z, "critical").when(
        abs_z >= rules.warning_z, "warning"
    )
    return (
        scored.withColumns(
            {"severity": severity, "direction": F.expr("if(z > 0, 'spike', 'drop')")}
        )
        .filter(
            f"_is_scored AND history >= {rules.min_history} AND severity IS NOT NULL"
        )
        .drop("_is_scored")
    )


def detect_threshold_breaches(df: DataFrame) -> DataFrame:
    """Keep rows whose ``current_value`` is below ``minimum`` or above ``maximum``; either bound may be null.

    Adds ``direction`` and ``reference_value`` (the breached threshold).
    """
    value = F.expr("nanvl(current_value, NULL)")
    too_low = value < F.col("minimum")
    too_high = value > F.col("maximum")
    return df.filter(too_low | too_high).withColumns(
        {
            "reference_value": F.when(too_low, F.col("minimum")).otherwise(
                F.col("maximum")
            ),
            "direction": F.when(too_low, "drop").otherwise("spike"),
        }
    )


def compute_trend_scores(
    counts: DataFrame,
    rules: AnomalyRules = AnomalyRules(),
    scope: Sequence[str] = (),
    latest_only: bool = True,
) -> DataFrame:
    """Apply the trend rules to the latest month of each series, or to every month if ``latest_only`` is false."""
    series = _explode_by_rule(
        aggregate_by_level(counts, rules.trends, *scope, "month"), rules.trends
    )
    return (
        detect_outliers(
            series, [*scope, *SERIES_KEYS, "watched"], rules, latest_only=latest_only
        )
        .filter("watched IN ('both', direction)")
        .select(*scope, *SERIES_KEYS, "month", *_SCORE_COLUMNS)
    )


def detect_trend_anomalies(
    counts: DataFrame, rules: AnomalyRules = AnomalyRules(), scope: Sequence[str] = ()
) -> DataFrame:
    """Run :func:`compute_trend_scores` for the latest month and add an ``explanation``."""
    current = F.col("current_value")
    mean = F.col("reference_value")
    relative_change = F.zeroifnull(F.abs(F.try_divide(current - mean, mean)))
    explanation = F.format_string(
        "%s for %s in %s: %.1f%% (%s of %.0f%% vs historical avg %.1f%%). Z-score: %+.1f",
        "metric",
        "dimension",
        "month",
        round_with_tolerance(current * 100, 1),
        "direction",
        round_with_tolerance(relative_change * 100, 0),
        round_with_tolerance(mean * 100, 1),
        round_with_tolerance(F.col("z"), 1),
    )
    return compute_trend_scores(counts, rules, scope).withColumn(
        "explanation", explanation
    )


def detect_threshold_anomalies(
    counts: DataFrame, rules: AnomalyRules = AnomalyRules(), scope: Sequence[str] = ()
) -> DataFrame:
    """Apply the threshold rules to rates aggregated over all months and add an ``explanation``."""
    explanation = render_template(
        "{metric} for {dimension}: {value} {breach} threshold of {bound}",
        value=format_percent(F.col("current_value"), 1),
        breach=F.when(F.col("direction") == "drop", "is below the minimum").otherwise(
            "exceeds the maximum"
        ),
        bound=format_percent(F.col("reference_value"), 1),
    )
    breaches = detect_threshold_breaches(
        _explode_by_rule(aggregate_by_level(counts, rules.bounds, *scope), rules.bounds)
    )
    return breaches.select(
        *scope, *SERIES_KEYS, *_BREACH_COLUMNS, explanation.alias("explanation")
    )


def get_latest_month_alerts(
    counts: DataFrame, rules: AnomalyRules = AnomalyRules()
) -> DataFrame:
    """Apply the threshold rules to only the latest posting month of each dimension, such as a country or brand."""
    monthly = aggregate_by_level(
        counts.filter("month IS NOT NULL"), rules.bounds, "month"
    )
    latest = max_row_per_group(monthly, ["level", "dimension"], ["month"])
    breaches = detect_threshold_breaches(_explode_by_rule(latest, rules.bounds))
    return breaches.select(
        *SERIES_KEYS,
        "month",
        F.col("total").alias("total_suggestions"),
        *_BREACH_COLUMNS,
    )


def findings(
    counts: DataFrame, rules: AnomalyRules = AnomalyRules(), scope: Sequence[str] = ()
) -> DataFrame:
    """Return trend and threshold anomalies, ranked most severe first. ``counts`` is read twice."""
    trend_df = (
        detect_trend_anomalies(counts, rules, scope)
        .drop("month", "z")
        .withColumn("method", F.lit("zscore"))
    )
    threshold_df = detect_threshold_anomalies(counts, rules, scope).withColumn(
        "method", F.lit("threshold")
    )
    severity_window = Window.partitionBy(*scope).orderBy(
        _custom_sort_key("severity", SEVERITIES),
        "metric",
        "dimension",
        _custom_sort_key("method", METHODS),
        _custom_sort_key("level", tuple(LEVELS)),
        "explanation",
    )
    return trend_df.unionByName(threshold_df).select(
        *scope,
        F.row_number().over(severity_window).alias("position"),
        "severity",
        "metric",
        "dimension",
        "level",
        "method",
        round_with_tolerance(F.col("current_value"), 4).alias("current_value"),
        round_with_tolerance(F.col("reference_value"), 4).alias("reference_value"),
        "direction",
        "explanation",
    )


def count_by_severity(findings_df: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Aggregate findings into ``critical_count`` and ``warning_count``."""
    count_exprs = (
        F.count_if(F.col("severity") == severity).alias(f"{severity}_count")
        for severity in SEVERITIES
    )
    return findings_df.groupBy(*scope).agg(*count_exprs)


def get_top_findings(
    findings_df: DataFrame, scope: Sequence[str] = (), layout: Layout = Layout()
) -> DataFrame:
    """Return the top :func:`findings` that fit on one slide, formatted for display."""
    return findings_df.filter(F.col("position") <= layout.anomalies).select(
        *scope,
        "position",
        F.upper("severity").alias("severity"),
        "dimension",
        "metric",
        truncate_text(F.col("explanation"), DETAILS_WIDTH).alias("details"),
    )


def aggregate_by_level(
    counts: DataFrame, rules: Sequence[TrendRule | BoundRule], *keys: str
) -> DataFrame:
    """Aggregate counts by ``keys``, ``level`` and ``dimension`` for the levels that the rules use."""
    rule_levels = sorted({rule.level for rule in rules}) or ["overall"]
    level_structs = (
        F.expr(f"struct('{level}' AS level, {LEVELS[level]} AS dimension)")
        for level in rule_levels
    )
    exploded = counts.select("*", F.inline(F.array(*level_structs))).filter(
        "dimension IS NOT NULL"
    )
    return roll_up(exploded, *keys, "level", "dimension")


def _explode_by_rule(
    counts: DataFrame, rules: Sequence[TrendRule | BoundRule]
) -> DataFrame:
    """Explode each :func:`aggregate_by_level` row into one row per rule of its level, with the rule's rate."""
    rule_structs = F.array(*map(_rule_to_struct, dict.fromkeys(rules))).cast(
        f"array<{_RULE_SCHEMA}>"
    )
    return counts.select("*", F.inline(rule_structs)).filter("level = rule_level")


def _rule_to_struct(rule: TrendRule | BoundRule) -> Column:
    if isinstance(rule, TrendRule):
        settings = (rule.direction, None, None, None)
    else:
        settings = (None, rule.minimum, rule.maximum, rule.severity)
    return F.struct(
        measure(rule.metric).alias("value"),
        *map(F.lit, (rule.level, rule.metric, *settings)),
    )


def _custom_sort_key(col_name: str, order: Sequence[str]) -> Column:
    """Build a sort key that follows ``order``, with unlisted values last."""
    return F.nullifzero(
        F.array_position(F.lit(list(order)), F.col(col_name))
    ).asc_nulls_last()
