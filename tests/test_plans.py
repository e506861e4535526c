"""Tests for the physical plan properties that queries need to scale to large tables."""

import re
from datetime import date, datetime

import pytest

from heedwise.config import Period
from heedwise.operators import periods
from heedwise.operators.joins import prepare_lookup
from heedwise.queries.catalog import QUERIES
from heedwise.queries.folder import DataFolder
from heedwise.schemas import REPORT_REQUESTS_SCHEMA
from heedwise.workspace import spill
from tests.support import settings, table


def capture_plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def find_plan_nodes(plan, name):
    return re.findall(rf"^\(\d+\) {name}\b.*?\n\n", plan, re.MULTILINE | re.DOTALL)


def find_snapshot_scans(plan):
    return [
        scan
        for scan in find_plan_nodes(plan, "Scan parquet")
        if "suggestion_snapshots" in scan
    ]


def test_kpis_prune_columns_and_shuffle_snapshots_once(spark, data_dir, capsys):
    plan = capture_plan(QUERIES["kpi_by_country_brand"](spark, str(data_dir)), capsys)
    (scan,) = find_snapshot_scans(plan)
    assert not re.search(
        "survey_dismissal_answer_1|hcp_id|sugg_name|adopted_vod__c", scan
    )
    assert (
        sum(
            "hashpartitioning(guid" in exchange
            for exchange in find_plan_nodes(plan, "Exchange")
        )
        == 1
    )
    assert any(
        "Partial" in limit for limit in find_plan_nodes(plan, "WindowGroupLimit")
    )
    assert find_plan_nodes(plan, "BroadcastHashJoin") and not find_plan_nodes(
        plan, "SortMergeJoin"
    )


@pytest.mark.parametrize(
    "name",
    [
        "anomaly_zscore",
        "customer_fatigue",
        "customer_reach",
        "dismissal_pareto",
        "team_coverage",
        "threshold_callouts",
    ],
)
def test_queries_scan_once_and_avoid_expensive_operators(spark, data_dir, capsys, name):
    plan = capture_plan(QUERIES[name](spark, str(data_dir)), capsys)
    assert len(find_snapshot_scans(plan)) == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition", plan)


def test_request_kpis_push_down_date_filters_and_apply_partial_window_limit(
    spark, data_dir, capsys
):
    date_ranges = [
        ("01-01", "01-31"),
        ("01-15", "02-09"),
        ("02-10", "02-20"),
        ("06-02", "06-08"),
        ("12-31", "01-01"),
    ]
    rows = [
        (1, datetime(2026, 1, 1), "gb", f"2025-{start}", f"2025-{end}")
        for start, end in date_ranges
    ]
    requests_df = table(spark, REPORT_REQUESTS_SCHEMA, rows)
    calendar = periods.build_request_calendar(requests_df)
    assert calendar.covered == [
        Period(date(2025, 1, 1), date(2025, 2, 20)),
        Period(date(2025, 6, 2), date(2025, 6, 8)),
    ]
    assert len(calendar.borders) == 7

    snapshots_df = DataFolder(spark, str(data_dir)).snapshots_in(calendar.covered)
    with settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = capture_plan(
            periods.compute_request_kpis(requests_df, calendar, snapshots_df, None),
            capsys,
        )
    (scan,) = find_snapshot_scans(plan)
    assert re.findall(r"\(generated_date,2025-(.+?)\)", scan) == [
        "01-01",
        "02-20",
        "06-02",
        "06-08",
    ]
    assert any(
        "seen_on" in limit and "Partial" in limit
        for limit in find_plan_nodes(plan, "WindowGroupLimit")
    )


def test_full_run_has_bounded_job_count(spark, data_dir):
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "whole run")
    try:
        QUERIES["analysis_run_all_markets"](spark, str(data_dir)).collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert (
        14 < len(sc.statusTracker().getJobIdsForGroup("whole run")) <= 36
    )  # 14 of the jobs are writes


def test_lookup_is_broadcast_only_below_file_size_threshold(spark, capsys):
    lookup_df = spill(spark.range(100))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        broadcast_join_df, shuffle_join_df = (
            spark.range(1000).join(prepare_lookup(lookup_df, max_bytes), "id")
            for max_bytes in (10**6, 10)
        )
        assert find_plan_nodes(
            capture_plan(broadcast_join_df, capsys), "BroadcastHashJoin"
        )
        assert not find_plan_nodes(
            capture_plan(shuffle_join_df, capsys), "BroadcastHashJoin"
        )
        assert broadcast_join_df.count() == shuffle_join_df.count() == 100


def test_codegen_parses_each_date_once_outside_scan_loop(spark, data_dir, capsys):
    QUERIES["parse_snapshot_dates"](spark, str(data_dir)).explain("codegen")
    code = capsys.readouterr().out
    assert code.count("stringToTimestampWithoutTimeZone") == 5
    assert max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", code))) < 2000


def test_dismissal_pareto_applies_top_n_limit_before_shuffle(spark, data_dir, capsys):
    plan = capture_plan(QUERIES["dismissal_pareto"](spark, str(data_dir)), capsys)
    assert any(
        "[market" in limit and "Partial" in limit
        for limit in find_plan_nodes(plan, "WindowGroupLimit")
    )


def test_lake_listing_pushes_down_key_prefix_filter(spark, data_dir, capsys):
    plan = capture_plan(QUERIES["lake_folder_listing"](spark, str(data_dir)), capsys)
    assert "StringStartsWith(object_key,lake/generated_date=)" in plan
