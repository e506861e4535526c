"""Tests against hand-calculated results, covering the boundary values and tie-breakers of each rule."""

from datetime import date, datetime

from heedwise.operators import (
    anomalies,
    dedup,
    dismissals,
    inventory,
    periods,
    reach,
    routing,
    scorecards,
    trends,
    usecases,
    workload,
)
from heedwise.operators.kpis import to_outcome_counts
from heedwise.schemas import (
    EXTRACT_LINES_SCHEMA,
    OWNER_COLUMNS,
    STORE_OBJECTS_SCHEMA,
    build_string_ddl_schema,
)
from heedwise.sources.delimited import TextExtracts
from heedwise.sources.listing import list_objects
from tests.support import (
    ACCEPTED,
    assert_same_rows,
    make_counts_row,
    make_clean_df,
    counts,
    make_snapshot_row,
    snapshots,
    table,
    collect_sorted_tuples,
    type_map,
)

GB_MARKET_FILTER = "market = 'GB'"


def make_store_objects_df(spark, *keys):
    """Build an object listing, using each key's 1-based position as its size and its modification day in January."""
    return table(
        spark,
        STORE_OBJECTS_SCHEMA,
        [(key, index, datetime(2025, 1, index)) for index, key in enumerate(keys, 1)],
    )


def make_monthly_counts(acceptance_pcts, **dimensions):
    return [
        make_counts_row(
            accepted, 100 - accepted, month=f"2025-{month:02}", **dimensions
        )
        for month, accepted in enumerate(acceptance_pcts, 1)
    ]


def test_top_ten_teams_are_ranked_by_volume_then_name_type_and_brand(spark):
    high_volume = [("ORG_FIELD_z", "ALPHA", customer) for customer in "aabbb"]
    tied = [
        ("a", "BETA", "1"),
        ("a", "ALPHA", "1"),
        ("a", "BETA", "1HCO"),
        ("Z", "BETA", "1"),
    ]
    rows = [
        make_snapshot_row(
            str(index), salesforce_sk=team, prod_name=f"GB_{brand}", hcp_id=customer
        )
        for index, (team, brand, customer) in enumerate(
            [*high_volume, *tied, *((team, "X", "1") for team in "bcdefg")]
        )
    ]
    teams_df = reach.get_top_teams(make_clean_df(spark, *rows)).filter(GB_MARKET_FILTER)
    assert collect_sorted_tuples(
        teams_df,
        "team_rank",
        "team",
        "customer_type",
        "medicine",
        "per_customer",
        "per_rep",
    ) == [
        (1, "z", "HCP", "ALPHA", 2, 0),
        (2, "Z", "HCP", "BETA", 1, 0),
        (3, "a", "HCO", "BETA", 1, 0),
        (4, "a", "HCP", "ALPHA", 1, 0),
        (5, "a", "HCP", "BETA", 1, 0),
        *((rank, team, "HCP", "X", 1, 0) for rank, team in enumerate("bcdef", 6)),
    ]


def test_brands_are_ranked_by_volume_then_code_point_order(spark):
    count_rows = [
        make_counts_row(3, 1, 1, medicine="a"),
        make_counts_row(ignored=5, medicine="B"),
        make_counts_row(6, medicine="c"),
        make_counts_row(9, medicine=None),
    ]
    assert collect_sorted_tuples(
        scorecards.rank_brands(counts(spark, *count_rows))
        .filter(GB_MARKET_FILTER)
        .drop("market")
    ) == [
        (1, "c", 6, 1.0, 1.0, 0.0, 6),
        (2, "B", 5, 0.0, None, None, 0),
        (3, "a", 5, 0.8, 0.75, 0.25, 4),
    ]


def test_scorecard_assigns_pages_bands_and_labels(spark):
    count_rows = [
        make_counts_row(40, 10, 50, usecase="a"),
        make_counts_row(80, 1, 19, usecase="B"),
        make_counts_row(59, 39, 2, usecase="c"),
    ]
    count_rows += [make_counts_row(1, usecase=name) for name in "defghi"]
    scorecard_df = scorecards.build_scorecard(
        usecases.usecase_kpis(counts(spark, *count_rows))
    ).filter(GB_MARKET_FILTER)
    display_columns = (
        "acceptance_band",
        "dismissal_band",
        "no_action_band",
        "dismissal_label",
        "no_action_label",
    )
    rows = collect_sorted_tuples(
        scorecard_df, "usecase_rank", "usecase", "page_no", *display_columns
    )
    assert rows[:3] == [
        (1, "B", 1, 3, 0, 0, "0%", "19%"),
        (2, "a", 1, 1, 1, 2, "10%", "50%"),
        (3, "c", 1, 1, 3, 0, "39%", "2%"),
    ]
    assert [row[:3] for row in rows[7:]] == [(8, "h", 1), (9, "i", 2)]


def test_charted_reasons_keeps_top_five_and_truncates_labels_to_50_characters(spark):
    reason_counts = [
        ("a" * 50, 3),
        ("B" * 61, 3),
        ("c" * 51, 2),
        *((name, 1) for name in "defghijk"),
    ]
    charted_df = dismissals.charted_reasons(
        table(spark, "reason string, dismissals bigint", reason_counts)
    )
    assert collect_sorted_tuples(
        charted_df, "reason_rank", "pct", "label", "headline"
    ) == [
        (1, 0.1875, "B" * 47 + "...", f"1. {'B' * 60} (18.8%)"),
        (2, 0.1875, "a" * 50, f"2. {'a' * 50} (18.8%)"),
        (3, 0.125, "c" * 47 + "...", None),
        (4, 0.0625, "d", None),
        (5, 0.0625, "e", None),
    ]


def test_top_findings_keeps_twelve_and_truncates_details_to_85_characters(spark):
    count_rows = [
        make_counts_row(64, ignored=36, country=name, medicine=None)
        for name in ["A" * 20, "B" * 21, *"CDEFGHIJKL"]
    ]
    count_rows += [
        make_counts_row(59, 41, country="Z", medicine=None),
        make_counts_row(25, 40, 35, country="0", medicine=None),
    ]
    top_findings_df = anomalies.get_top_findings(
        anomalies.findings(counts(spark, *count_rows))
    )
    rows = collect_sorted_tuples(
        top_findings_df, "position", "severity", "dimension", "details"
    )
    assert [row[1:3] for row in (rows[0], rows[-1])] == [
        ("CRITICAL", "Z"),
        ("WARNING", "K"),
    ] and len(rows) == 12
    assert [row[3] for row in rows[1:3]] == [
        f"no_action_rate for {'A' * 20}: 36.0% exceeds the maximum threshold of 35.0%",
        f"no_action_rate for {'B' * 21}: 36.0% exceeds the maximum threshold of 3...",
    ]


def test_last_seen_keeps_last_input_row_and_flags_mismatch_with_latest(spark):
    rows = [
        make_snapshot_row("a", source_file="B", row_no=9, response_date="2025-02-01"),
        *[make_snapshot_row("a", source_file="a", row_no=1)] * 2,
        make_snapshot_row(None, row_no=10),
        make_snapshot_row(None, row_no=9),
        make_snapshot_row(None, row_no=99, generated_date=date(2025, 1, 5)),
    ]
    last_seen_df = dedup.get_last_seen(snapshots(spark, *rows)).select(
        "guid", "row_no", "snapshots", "differs_from_latest"
    )
    assert collect_sorted_tuples(last_seen_df) == [
        (None, 10, 3, False),
        ("a", 1, 2, True),
    ]


def test_manifest_orders_files_by_name_then_object_key(spark):
    file_name = "REPORTING_EXTRACT_{}.txt".format
    matching_keys = [
        f"landing/{file_name(2)}",
        f"landing/2024/{file_name(2)}",
        f"landing/old/{file_name(10)}",
    ]
    excluded_keys = [
        f"landing/{file_name(1)}.bak",
        f"landing/{file_name(1).lower()}",
        f"landing/{file_name(1)}/notes",
        f"logs/{file_name(1)}",
    ]
    manifest_df = inventory.build_manifest(
        make_store_objects_df(spark, *matching_keys, *excluded_keys)
    )
    assert collect_sorted_tuples(
        manifest_df, "load_order", "size_bytes", "top_level"
    ) == [(1, 3, False), (2, 2, False), (3, 1, True)]


def test_lake_partition_date_range_is_inclusive(spark):
    in_range = [
        "2025-01-01/a.parquet",
        "2025-01-01/late/b.parquet",
        "2025-01-01/c.PARQUET",
        "2025-12-31/",
    ]
    out_of_range = ["2024-12-31/a.parquet", "2026-01-01/a.parquet", "2025-06-02"]
    partitions_df = inventory.list_lake_partitions(
        make_store_objects_df(
            spark, *(f"lake/generated_date={key}" for key in in_range + out_of_range)
        )
    )
    assert collect_sorted_tuples(partitions_df) == [
        ("2025-01-01", 2, 3, datetime(2025, 1, 2), 1),
        ("2025-12-31", 0, 0, None, 1),
    ]


def test_reconciles_files_on_disk_with_loaded_records(spark, tmp_path):
    export_key = "lake/generated_date=2025-01-06/{}.parquet".format
    extract_key = "landing/REPORTING_EXTRACT_{}.txt".format
    for key, content in {
        export_key("a"): "x",
        export_key("b"): "x",
        extract_key(1): "",
        extract_key(2): "guid",
        "notes": "",
    }.items():
        (tmp_path / key).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / key).write_text(content)
    loaded_records = [("a", 1), ("a", 1), ("a", 2), ("c", 1)]
    rows = [
        make_snapshot_row("x", source_file=f"{name}.parquet", row_no=row_no)
        for name, row_no in loaded_records
    ]
    audit_df = table(
        spark, "file_name string, loaded_lines bigint", [("REPORTING_EXTRACT_2.txt", 0)]
    )
    reconciled_df = inventory.reconcile_files(
        list_objects(spark, str(tmp_path)), audit_df, snapshots(spark, *rows)
    )
    assert collect_sorted_tuples(reconciled_df) == [
        (export_key("a"), "lake", 1, 2, 1, "ok"),
        (export_key("b"), "lake", 1, 0, 0, "not_loaded"),
        (export_key("c"), "lake", None, 1, 0, "unlisted"),
        (extract_key(1), "landing", 0, 0, 0, "empty_file"),
        (extract_key(2), "landing", 4, 0, 0, "no_records"),
    ]


def test_owner_audit_flags_duplicates_even_when_emails_match(spark):
    entries = [
        (7, " gb", "a@b.example"),
        (3, "GB", "a@b.example"),
        (4, "FR", "<TBD>"),
        (5, "IT", "c@d.example"),
    ]
    rows = [
        {"line_no": line_no, "country_code": code, "owner_email": email}
        for line_no, code, email in entries
    ]
    owners_df = table(
        spark,
        f"line_no bigint, {build_string_ddl_schema(OWNER_COLUMNS)}",
        [*rows, {"line_no": 9}],
    )
    assert collect_sorted_tuples(
        routing.audit(routing.clean_owner_directory(owners_df))
    ) == [
        ("FR", "unresolved", 1, 0, 4, 4),
        ("GB", "duplicate", 2, 2, 3, 7),
        ("IT", "resolved", 1, 1, 5, 5),
    ]


def test_extract_audit_accounts_for_every_line(spark):
    lines = ["guid|note|Guid", "1|2|3", '1|"2|2"|3', "||", "1|2", "1|2|3|", "", " \t"]
    rows = [
        ("REPORTING_EXTRACT_1.txt", 10 + index, line)
        for index, line in enumerate(lines)
    ]
    audit_df = TextExtracts.from_table(
        table(spark, EXTRACT_LINES_SCHEMA, rows[::-1])
    ).audit(["rep_id", "guid", "hcp_id"])
    assert collect_sorted_tuples(audit_df) == [
        ("REPORTING_EXTRACT_1.txt", 3, "hcp_id,rep_id", "Guid,note", 4, 1, 1, 2)
    ]


def test_open_backlog_includes_posting_time_and_excludes_closing_time(spark):
    midnight = "2025-01-06 00:00"
    after_midnight = "2025-01-06 00:00:00.000001"
    rows = [
        make_snapshot_row("posted then", sugg_posted_date=midnight, rep_id="open"),
        make_snapshot_row("closes later", response_date=after_midnight, rep_id="open"),
        make_snapshot_row(
            "posted later", sugg_posted_date=after_midnight, rep_id="not yet"
        ),
        make_snapshot_row(
            "closes then",
            sugg_expiry_date="2099-12-31",
            dismissal_date=midnight,
            rep_id="closed",
        ),
    ]
    backlog_df = workload.compute_open_backlog(
        make_clean_df(spark, *rows), table(spark, "day date", [(date(2025, 1, 6),)])
    )
    assert collect_sorted_tuples(backlog_df) == [
        ("open", date(2025, 1, 6), 2, datetime(2025, 1, 5))
    ]


def test_fatigue_uses_one_to_thirty_day_lookback_across_countries(spark):
    days_by_country = {
        "FR": ["01-01 00:00"] * 15 + ["01-02 00:00"] * 5,
        "A": ["01-01 23:59"],
        "B": ["01-31 23:59"],
    }
    days_by_country |= {
        "C": ["02-01 00:00"],
        "D": ["02-02 00:00"],
        "E": ["03-04 00:00"],
    }
    rows = [
        make_snapshot_row(
            f"{country}{index}",
            prod_name=country,
            hcp_id="same",
            sugg_posted_date=f"2025-{day}",
        )
        for country, posted_days in days_by_country.items()
        for index, day in enumerate(posted_days)
    ]
    fatigue_df = workload.customer_fatigue(
        to_outcome_counts(make_clean_df(spark, *rows))
    ).filter("country != 'FR'")
    assert collect_sorted_tuples(fatigue_df, "country", "prior_band") == list(
        zip("ABCDE", ["0", "20+", "5-19", "2-4", "1"])
    )


def test_restatements_use_snapshots_as_of_each_month_end(spark):
    rows = [
        make_snapshot_row("moves", generated_date=date(2025, 1, 31)),
        make_snapshot_row(
            "moves", generated_date=date(2025, 2, 1), prod_name="FR_ALPHA", **ACCEPTED
        ),
        make_snapshot_row("falls back", response_date="2025-01-06", **ACCEPTED),
        make_snapshot_row("falls back", generated_date=date(2025, 4, 7)),
    ]
    restatements_df = periods.compute_restatements(
        snapshots(spark, *rows), type_map(spark)
    )
    assert collect_sorted_tuples(
        restatements_df, "as_of_month", "country", "total_suggestions", "adherence_rate"
    ) == [
        ("2025-01", "GB", 2, 0.5),
        *(
            (month, country, 1, 1.0)
            for month in ("2025-02", "2025-04")
            for country in ("FR", "GB")
        ),
    ]


def test_backtest_scores_each_month_against_prior_months_only(spark):
    # The baseline of 40, 60 and 50 has a mean of 50 and a sample standard deviation of 10.
    count_rows = [
        *make_monthly_counts([40, 60, 50, 65, 54], country="A"),
        *make_monthly_counts([40, 60, 50, 30], country="B"),
    ]
    scores_df = anomalies.compute_trend_scores(
        counts(spark, *count_rows, *make_monthly_counts([40, 60, 50, 64], country="C")),
        latest_only=False,
    )
    acceptance_df = scores_df.filter(
        "level = 'country' AND metric = 'acceptance_rate_total'"
    ).drop("level", "metric")
    assert_same_rows(
        acceptance_df,
        [
            ("A", "2025-04", 0.65, 0.5, 1.5, "warning", "spike"),
            ("B", "2025-04", 0.3, 0.5, -2.0, "critical", "drop"),
        ],
    )


def test_reports_only_acceptance_drops_that_reach_z_score_threshold(spark):
    latest_pcts = {"on the bound": 35, "inside": 36, "spike": 90}
    count_rows = [
        row
        for name, pct in latest_pcts.items()
        for row in make_monthly_counts([40, 60, 50, pct], usecase=name)
    ]
    drops_df = trends.detect_acceptance_drops(
        counts(
            spark,
            *count_rows,
            *make_monthly_counts([50, 50, 0], usecase="flat history"),
        )
    )
    assert_same_rows(
        drops_df,
        [
            (
                "GB",
                "ALPHA",
                "on the bound",
                "2025-04",
                100,
                3,
                0.35,
                0.5,
                -1.5,
                "warning",
            )
        ],
    )


def test_standing_changes_compare_consecutive_quarters_only(spark):
    outcomes_by_month = {
        "2024-12": (35, 10, 5),
        "2025-01": (34, 10, 6),
        "2025-06": (39, 10, 0),
        "2025-10": (50, 0, 0),
    }
    changes_df = trends.detect_standing_changes(
        counts(
            spark,
            *(
                make_counts_row(*outcomes, month=month)
                for month, outcomes in outcomes_by_month.items()
            ),
        )
    )
    assert collect_sorted_tuples(
        changes_df,
        "quarter",
        "previous_standing",
        "standing",
        "suggestions",
        "low_volume",
    ) == [
        ("2025-Q1", "strong", "neutral", 50, False),
        ("2025-Q2", "neutral", "flagged", 49, True),
    ]


def test_peer_benchmark_pools_counts_and_excludes_own_country(spark):
    count_rows = [
        make_counts_row(50, country="A"),
        make_counts_row(100, country="B"),
        make_counts_row(ignored=25, country="C"),
        make_counts_row(999, country=None),
    ]
    count_rows += [
        make_counts_row(10, 40, country=country, usecase="Weak") for country in "AB"
    ] + [make_counts_row(60, usecase="Alone")]
    benchmark_df = usecases.compute_peer_benchmark(counts(spark, *count_rows))
    assert collect_sorted_tuples(
        benchmark_df,
        "usecase",
        "market",
        "peer_markets",
        "peer_acceptance",
        "best_peer",
        "pattern",
    ) == [
        ("Alone", "GB", 0, None, None, "low_volume"),
        ("Visit", "A", 2, 0.8, "B", "sound"),
        ("Visit", "B", 2, 2 / 3, "A", "weak_elsewhere"),
        ("Visit", "C", 2, 1.0, "A", "low_volume"),
        ("Weak", "A", 1, 0.2, "B", "weak_both"),
        ("Weak", "B", 1, 0.2, "A", "weak_both"),
    ]
