import pytest

from heedwise.errors import InputError
from heedwise.operators import dismissals, kpis, trends
from tests.support import (
    ACCEPTED,
    DISMISSED,
    assert_same_rows,
    make_counts_row,
    make_clean_df,
    counts,
    make_snapshot_row,
    table,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def six(spark):
    """Six suggestions: one is both accepted and dismissed, and one has no brand and no month."""
    clean_df = make_clean_df(
        spark,
        make_snapshot_row("1", **ACCEPTED, sugg_name="CEI_1"),
        make_snapshot_row(
            "2", **DISMISSED, sugg_name="CEI_2", survey_dismissal_answer_1="1. Planned."
        ),
        make_snapshot_row("3", marked_as_complete_vod__c="1", prod_name="FR_DELTA_XR"),
        make_snapshot_row(
            "4",
            **ACCEPTED,
            **DISMISSED,
            prod_name="FR_DELTA_XR",
            survey_dismissal_answer_1="12."
        ),
        make_snapshot_row(
            "5",
            prod_name="FR",
            sugg_posted_date="bad",
            survey_dismissal_answer_1="Not dismissed",
        ),
        make_snapshot_row("6", **DISMISSED, survey_dismissal_answer_1="3. Planned"),
    )
    return dismissals.with_reason(kpis.to_outcome_counts(clean_df))


def test_kpi_table_computes_all_measures(six):
    expected = (
        6,
        5 / 6,
        3 / 6,
        3 / 6,
        2 / 3,
        3 / 6,
        3 / 6,
        1 / 6,
        1,
        3,
        3,
        2,
        3 / 5,
        3 / 5,
    )
    assert collect_sorted_tuples(kpis.kpi_table(six)) == [expected]


def test_rates_with_zero_denominator_are_null(spark):
    ignored_only_df = kpis.kpi_table(counts(spark, make_counts_row(ignored=2)))
    assert collect_sorted_tuples(
        ignored_only_df, "acceptance_rate", "execution_rate", "no_action_rate"
    ) == [(None, None, 1.0)]


def test_grouping_keeps_null_month_and_drops_null_brand(six):
    assert collect_sorted_tuples(
        kpis.kpi_table(six, "month"), "month", "total_suggestions"
    ) == [(None, 1), ("2025-01", 5)]
    assert collect_sorted_tuples(
        kpis.kpi_table(six, "medicine"), "medicine", "total_suggestions"
    ) == [("ALPHA", 3), ("DELTA_XR", 2)]


def test_combined_groupings_match_individual_aggregations(six):
    combined_df = kpis.aggregate_kpi_groupings(six).checkpoint()
    for name, keys in kpis.GROUPINGS.items():
        expected_df = kpis.kpi_table(six, *keys)
        assert_same_rows(
            combined_df.filter(combined_df.kpi_table == name).select(
                *expected_df.columns
            ),
            expected_df,
        )


def test_funnel(six):
    stages = collect_sorted_tuples(
        kpis.funnel(six), "stage_no", "suggestions", "drop_off_pct"
    )
    assert stages == [(1, 6, 0.0), (2, 5, 1 / 6), (3, 3, 2 / 5), (4, 2, 1 / 3)]


def test_answer_empty_after_cleaning_is_counted_as_empty_reason(six):
    ranked_df = dismissals.pareto(dismissals.get_answered_dismissals(six))
    assert collect_sorted_tuples(ranked_df) == [
        (1, "Planned", 2, 2 / 3, 2 / 3),
        (2, "", 1, 1 / 3, 1.0),
    ]


def test_pareto_computes_shares_before_applying_limit(spark):
    rows = [("A", "z", 2), ("A", "y", 1), ("A", "x", 1), ("B", "only", 3)]
    ranked_df = dismissals.pareto(
        table(spark, "market string, reason string, dismissals bigint", rows),
        ["market"],
        2,
    )
    assert collect_sorted_tuples(ranked_df) == [
        ("A", 1, "z", 2, 0.5, 0.5),
        ("A", 2, "x", 1, 0.25, 0.75),
        ("B", 1, "only", 3, 1.0, 1.0),
    ]


def test_grouping_dismissals_by_unknown_column_raises(six):
    with pytest.raises(InputError, match="planet"):
        dismissals.get_answered_dismissals(six, "planet")


def test_monthly_trend_lags_by_calendar_month(spark):
    monthly_df = counts(
        spark,
        make_counts_row(1, month="2024-12"),
        make_counts_row(ignored=3, month="2025-01"),
        make_counts_row(1, month="2025-03"),
    )
    assert collect_sorted_tuples(
        trends.compute_monthly_trend(monthly_df),
        "month",
        "previous_adherence_rate",
        "trailing_adherence_rate",
    ) == [
        ("2024-12", None, 1.0),
        ("2025-01", 1.0, 0.25),
        ("2025-03", None, 0.25),
    ]


def test_forecast_accounts_for_month_gaps_and_clamps_rate(spark):
    rising_series = [
        make_counts_row(1, ignored=9, month="2025-08"),
        make_counts_row(3, ignored=7, month="2025-09"),
        make_counts_row(9, ignored=1, month="2025-12"),
    ]
    short_series = [
        make_counts_row(1, month=month, country="FR")
        for month in ("2025-01", "2025-02")
    ]
    forecast_df = trends.forecast_adherence(
        counts(spark, *rising_series, *short_series)
    )
    assert_same_rows(forecast_df, [("GB", "ALPHA", 3, "2026-01", 0.9, 1.0)])
