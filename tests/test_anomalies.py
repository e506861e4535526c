import pytest

from heedwise.config import AnomalyRules, BoundRule, TrendRule
from heedwise.errors import ConfigError
from heedwise.operators import anomalies
from tests.support import make_counts_row, counts, table, collect_sorted_tuples

SERIES = {
    "at the critical bound": [0.25, 0.5, 0.75, 1.0],
    "at the warning bound": [0.25, 0.5, 0.75, 0.125],
    "within noise of the bound": [0.1, 0.2, 0.3, 0.35],
    "gap in history": [0.25, float("nan"), 0.5, None, 0.75, 0.0],
    "ordinary": [0.25, 0.5, 0.75, 0.75],
    "constant history": [0.1, 0.1, 0.1, 1.0],
    "too short": [0.25, 1.0],
    "one known value": [0.25, None, 1.0],
    "latest unknown": [0.25, 0.75, None],
}


def make_monthly_counts(*accepted_counts: int):
    return [
        make_counts_row(n, ignored=8 - n, month=f"2025-0{month}")
        for month, n in enumerate(accepted_counts, start=1)
    ]


def test_flags_latest_value_only_with_high_z_score_and_nonzero_variance(spark):
    rows = [
        (name, week, value)
        for name, values in SERIES.items()
        for week, value in enumerate(values)
    ]
    outliers_df = anomalies.detect_outliers(
        table(spark, "name string, week int, current_value double", rows),
        ["name"],
        period="week",
    )
    assert collect_sorted_tuples(outliers_df, "name", "severity", "direction") == [
        ("at the critical bound", "critical", "spike"),
        ("at the warning bound", "warning", "drop"),
        ("gap in history", "critical", "drop"),
        ("within noise of the bound", "warning", "spike"),
    ]


def test_trend_anomaly_includes_explanation_and_ignores_null_month(spark):
    rules = AnomalyRules(trends=(TrendRule("brand", "adherence_rate"),))
    findings_df = anomalies.detect_trend_anomalies(
        counts(spark, *make_monthly_counts(2, 4, 6, 1), make_counts_row(8, month=None)),
        rules,
    )
    assert collect_sorted_tuples(findings_df, "explanation") == [
        (
            "adherence_rate for ALPHA in 2025-04: 12.5% (drop of 75% vs historical avg 50.0%). Z-score: -1.5",
        )
    ]


def test_trend_rule_filters_by_direction(spark):
    spike_rules = (
        TrendRule("overall", "adherence_rate", "spike"),
        TrendRule("overall", "no_action_rate", "spike"),
    )
    findings_df = anomalies.findings(
        counts(spark, *make_monthly_counts(2, 4, 6, 1)),
        AnomalyRules(trends=spike_rules, bounds=()),
    )
    assert collect_sorted_tuples(findings_df, "metric", "direction") == [
        ("no_action_rate", "spike")
    ]


def test_bounds_use_strict_comparison_and_critical_findings_sort_first(spark):
    boundary_row = make_counts_row(25, 40, 35, country="OK", medicine=None)
    out_of_bounds_row = make_counts_row(8, 41, 51, country="NO", medicine=None)
    assert collect_sorted_tuples(
        anomalies.findings(counts(spark, boundary_row, out_of_bounds_row)),
        "position",
        "severity",
        "explanation",
    ) == [
        (
            1,
            "critical",
            "dismissal_rate_total for NO: 41.0% exceeds the maximum threshold of 40.0%",
        ),
        (
            2,
            "warning",
            "adherence_rate for NO: 49.0% is below the minimum threshold of 50.0%",
        ),
        (
            3,
            "warning",
            "no_action_rate for NO: 51.0% exceeds the maximum threshold of 35.0%",
        ),
    ]


def test_custom_rules_replace_defaults(spark):
    bound_rules = (
        BoundRule(
            "usecase", "acceptance_rate", minimum=0.2, maximum=0.8, severity="advice"
        ),
        BoundRule("overall", "no_action_rate", maximum=0.1),
    )
    counts_df = counts(
        spark,
        make_counts_row(9, 1, usecase="high"),
        make_counts_row(1, 9, usecase="low"),
        make_counts_row(ignored=5, usecase="undefined"),
    )
    findings_df = anomalies.findings(
        counts_df, AnomalyRules(trends=(), bounds=bound_rules)
    )
    assert collect_sorted_tuples(
        findings_df, "position", "dimension", "reference_value"
    ) == [(1, "overall", 0.1), (2, "high", 0.8), (3, "low", 0.2)]


def test_rule_with_unknown_metric_raises_config_error(spark):
    with pytest.raises(ConfigError, match="happiness"):
        anomalies.compute_trend_scores(
            counts(spark), AnomalyRules(trends=(TrendRule("overall", "happiness"),))
        )
