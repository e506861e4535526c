import pytest

from heedwise.config import AnomalyRules, TrendRule
from heedwise.operators.anomalies import SERIES_KEYS, compute_trend_scores
from heedwise.operators.contributions import compute_trend_contributions
from heedwise.operators.kpis import (
    DIMENSIONS,
    MEASURES,
    RATIOS,
    to_outcome_counts,
    roll_up,
)
from tests.support import (
    assert_same_rows,
    make_counts_row,
    counts,
    collect_sorted_tuples,
)


def test_drop_decomposes_into_rate_and_mix_effects(spark):
    counts_df = counts(
        spark,
        *(
            make_counts_row(accepted, 50 - accepted, month=month)
            for month, accepted in (("2025-01", 41), ("2025-02", 39))
        ),
        *(
            make_counts_row(20, 30, month=month, usecase="Retired")
            for month in ("2025-01", "2025-02")
        ),
        make_counts_row(10, 15, month="2025-03"),
        make_counts_row(15, 60, month="2025-03", medicine=None),
        make_counts_row(500, month=None),
    )
    contributions_df = compute_trend_contributions(
        counts_df, AnomalyRules(trends=(TrendRule("overall", "acceptance_rate_total"),))
    )
    assert_same_rows(
        contributions_df.drop(*SERIES_KEYS),
        [
            (None, "Visit", "2025-03", "drop", 0.75, 0.0, 0.2, None, 0.0, -0.3, 1),
            ("ALPHA", "Visit", "2025-03", "drop", 0.25, 0.5, 0.4, 0.8, -0.1, -0.05, 2),
            ("ALPHA", "Retired", "2025-03", "drop", 0.0, 0.5, None, 0.4, 0.0, 0.1, 3),
        ],
    )


def test_effects_sum_to_total_change_for_every_rate(clean):
    counts_df = roll_up(to_outcome_counts(clean), *DIMENSIONS).checkpoint()
    rules = AnomalyRules(
        warning_z=0.1, trends=tuple(TrendRule("brand", metric) for metric in MEASURES)
    )
    deltas_df = compute_trend_scores(counts_df, rules).selectExpr(
        "(dimension, metric)", "current_value - reference_value"
    )
    effects_df = compute_trend_contributions(counts_df, rules).selectExpr(
        "(dimension, metric) AS finding", "rate_effect + mix_effect"
    )
    expected = {
        finding: delta
        for finding, delta in collect_sorted_tuples(deltas_df)
        if finding[1] in RATIOS
    }
    assert {metric for _, metric in expected} == RATIOS.keys()
    assert dict(
        collect_sorted_tuples(effects_df.groupBy("finding").sum())
    ) == pytest.approx(expected, abs=1e-12)
