"""Compare sketch estimates with exact results, on the sample data and on data that exceeds sketch capacity."""

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from heedwise.operators import sketches
from heedwise.queries import field_force
from tests.support import table, collect_sorted_tuples

COLUMNS = (
    "country",
    "suggestion_type",
    "hcp_id",
    "rep_id",
    "sugg_posted_date",
    "response_date",
    "is_adhered",
)


@pytest.fixture(scope="module")
def crowded(spark, clean):
    posted_at = datetime(2025, 3, 9)
    customers = (
        ["large"] * 20_000
        + ["just over"] * 700
        + ["small"] * 300
        + [f"c{n}" for n in range(45_000)]
    )
    delays = [
        timedelta(seconds=n * 7919 % 60_013, microseconds=5)
        for n in range(len(customers))
    ]
    rows = [
        ("ZZ", "Call", customer, f"r{n % 5000}", posted_at, posted_at + delays[n], 1)
        for n, customer in enumerate(customers)
    ]
    edge_case_rows = [
        ("NO", "Call", "", None, None, posted_at, 1),
        ("NO", "Call", None, "", posted_at, posted_at - timedelta(1), 1),
    ]
    return (
        table(spark, clean.select(*COLUMNS).schema.toDDL(), rows + edge_case_rows)
        .repartition(4)
        .checkpoint()
    )


def assert_reach_is_close(estimates_df, clean):
    ids_by_group = defaultdict(list)
    for country, _, customer, rep, posted_at, *_ in collect_sorted_tuples(
        clean.dropna(subset="country"), *COLUMNS
    ):
        month = posted_at and f"{posted_at:%Y-%m}"
        for group in (
            ("country_month", country, month),
            ("country", country, None),
            ("overall", None, None),
        ):
            ids_by_group[group].append((customer, rep))
    actual = {row[:3]: row[3:] for row in collect_sorted_tuples(estimates_df)}
    assert actual.keys() == ids_by_group.keys()
    for group, (suggestion_count, *distinct_estimates) in actual.items():
        assert suggestion_count == len(ids_by_group[group])
        for estimate, ids in zip(distinct_estimates, zip(*ids_by_group[group])):
            exact_count = len(set(filter(None, ids)))
            assert abs(estimate - exact_count) <= (
                max(2, 0.05 * exact_count) if exact_count else 0
            )


def assert_quantiles_are_close(estimates_df, clean):
    delays = defaultdict(list)
    for (
        country,
        suggestion_type,
        _,
        _,
        posted_at,
        responded_at,
        is_adhered,
    ) in collect_sorted_tuples(clean.dropna(subset="country"), *COLUMNS):
        if is_adhered and posted_at and responded_at and responded_at >= posted_at:
            delays[country, suggestion_type].append(
                (responded_at - posted_at).total_seconds() / 3600
            )
    actual = {row[:2]: row[2:] for row in collect_sorted_tuples(estimates_df)}
    assert actual.keys() == delays.keys()
    for group, (count, *estimated_hours) in actual.items():
        assert count == len(delays[group])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimated_hours):
            min_rank = math.floor((quantile - 0.005) * count)
            max_rank = math.ceil((quantile + 0.005) * count)
            assert estimate in sorted(delays[group])[max(min_rank, 1) - 1 : max_rank]


def assert_heavy_hitters_are_found(estimates_df, clean):
    pairs = [
        (country, customer)
        for country, customer in collect_sorted_tuples(clean, "country", "hcp_id")
        if customer
    ]
    exact_counts = Counter(pair for pair in pairs if pair[0] is not None)
    country_totals = Counter(country for country, _ in pairs)
    actual = {row[:2]: row[2:] for row in collect_sorted_tuples(estimates_df)}
    assert {
        pair
        for pair, count in exact_counts.items()
        if count > 0.01 * country_totals[pair[0]]
    } <= actual.keys()
    for pair, (estimate, total) in actual.items():
        assert total == country_totals[pair[0]]
        assert exact_counts[pair] >= 0.005 * total >= abs(estimate - exact_counts[pair])


def test_reach_estimates_are_within_tolerance(spark, data_dir, clean, crowded):
    assert_reach_is_close(field_force.approx_reach_rollup(spark, str(data_dir)), clean)
    assert_reach_is_close(
        sketches.roll_up_reach(sketches.build_reach_sketches(crowded)), crowded
    )


def test_response_time_quantiles_are_within_tolerance(spark, data_dir, clean, crowded):
    assert_quantiles_are_close(
        field_force.approx_response_time_quantiles(spark, str(data_dir)), clean
    )
    assert_quantiles_are_close(
        sketches.estimate_response_time_quantiles(crowded), crowded
    )


def test_finds_heavy_hitter_customers(spark, data_dir, clean, crowded):
    assert_heavy_hitters_are_found(
        field_force.approx_heavy_customers(spark, str(data_dir)), clean
    )
    assert_heavy_hitters_are_found(
        sketches.find_heavy_hitter_customers(crowded), crowded
    )
