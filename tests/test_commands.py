"""End-to-end CLI tests that run in a small, isolated environment."""

import json
import logging
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from heedwise.cli import main
from heedwise.schemas import REPLIES_SCHEMA, REPORT_REQUESTS_SCHEMA, SNAPSHOTS_SCHEMA
from tests.support import (
    ACCEPTED,
    DISMISSED,
    get_file_mtimes,
    add_row_numbers,
    make_snapshot_row,
    collect_sorted_tuples,
    write_parquet,
)

EXPORTS = {
    date(2025, 1, 6): [
        make_snapshot_row("a"),
        make_snapshot_row("b", prod_name="FR_ALPHA"),
        make_snapshot_row("moves to France"),
    ],
    date(2025, 2, 3): [
        make_snapshot_row("a", **ACCEPTED),
        make_snapshot_row("b", **ACCEPTED, prod_name="FR_ALPHA"),
        make_snapshot_row("moves to France", **ACCEPTED, prod_name="FR_ALPHA"),
        make_snapshot_row(
            "c",
            **DISMISSED,
            prod_name="FR_ALPHA",
            survey_dismissal_answer_1="1. Two\nlines.",
        ),
    ],
}


class CliEnvironment:
    def __init__(self, root: Path) -> None:
        self.root, self.output = root, root / "output"
        for export_date, rows in EXPORTS.items():
            partition_rows = [
                row | {"generated_date": export_date} for row in add_row_numbers(rows)
            ]
            write_parquet(
                root / "lake" / f"generated_date={export_date}" / "export.parquet",
                SNAPSHOTS_SCHEMA,
                partition_rows,
            )
        (root / "types.csv").write_text(
            "metric_sk,suggestion_type\nCALL,Schedule a Call\n"
        )
        (root / "owners.csv").write_text(
            "country_code,owner_name,owner_email,cc_emails,role\ngb,Sam,s@example.com,,\n"
        )
        relative_paths = {
            "output": "output",
            "type_map": "types.csv",
            "owners": "owners.csv",
            "store": "store",
        }
        relative_paths |= {"replies": "replies.parquet", "requests": "requests.parquet"}
        config = {
            "sources": {"lake": {"type": "lake", "path": str(root / "lake")}},
            "paths": {key: str(root / path) for key, path in relative_paths.items()},
        }
        (root / "config.json").write_text(json.dumps(config))

    def run(self, command: str, *options: str) -> int:
        return main([command, "--config", str(self.root / "config.json"), *options])

    def lines(self, subdir: str) -> list[str]:
        """Return the sorted lines of all CSV part files under an output subdirectory, excluding headers."""
        part_files = (self.output / subdir).rglob("part-*.csv")
        return sorted(
            line for path in part_files for line in path.read_text().splitlines()[1:]
        )


@pytest.fixture
def site(spark, tmp_path):
    return CliEnvironment(tmp_path)


def test_rerun_overwrites_all_previous_results(spark, site, caplog):
    assert site.run("analyze", "--end", "2025-01-31") == 0
    assert any("below the minimum" in line for line in site.lines("kpi_anomalies.csv"))
    assert not (site.output / "kpi_dismissal_reasons.csv").exists()

    (site.output / "notes.txt").write_text("not the job's own")
    with caplog.at_level(logging.INFO, "heedwise"):
        assert site.run("analyze", "--country", "All", "--source", "lake") == 0
    assert (
        "'countries': 'FR,GB'" in caplog.text and "0 critical, 0 warning" in caplog.text
    )
    assert not any(
        "below the minimum" in line for line in site.lines("kpi_anomalies.csv")
    )
    assert len(list(site.output.glob("kpi_*.csv"))) == 12
    exported_df = spark.read.csv(
        str(site.output / "actionable_suggestions.csv"), header=True, multiLine=True
    )
    assert collect_sorted_tuples(exported_df, "guid") == [
        ("a",),
        ("b",),
        ("c",),
        ("moves to France",),
    ]
    assert (site.output / "notes.txt").exists()


def test_single_market_run_writes_same_partition_as_analyze_each(site):
    assert site.run("analyze-each") == 0
    expected_fr_lines = site.lines("markets/market=FR")
    gb_mtimes = get_file_mtimes(site.output / "markets/market=GB")
    assert not (site.output / "markets/market=FR/output=kpi_anomalies").exists()
    (site.output / "markets/market=FR/deck.pptx").write_text("not the job's own")

    assert site.run("analyze", "--country", "fr", "--end", "2025-01-31") == 0
    assert site.lines("markets/market=FR/output=kpi_anomalies")
    assert site.run("analyze", "--country", "fr") == 0
    assert expected_fr_lines and site.lines("markets/market=FR") == expected_fr_lines
    assert gb_mtimes and get_file_mtimes(site.output / "markets/market=GB") == gb_mtimes
    assert (site.output / "markets/market=FR/deck.pptx").exists()


@pytest.mark.parametrize(
    ("options", "message"),
    [
        (["--config", "absent.yaml"], "Configuration file not found"),
        (["--source", "pond"], "Unknown source 'pond'"),
        (["--start", "2025-06-01"], "has no date folders"),
        (["--country", "xx"], "no actionable suggestions for the country XX"),
    ],
)
def test_failed_run_reports_error_and_writes_no_output(site, capsys, options, message):
    assert site.run("analyze", *options) == 1
    assert message in capsys.readouterr().err
    assert not site.output.exists()


def test_republish_overwrites_only_selected_partition(spark, site):
    published_dir = site.output / "suggestions_by_country"
    assert site.run("publish", "--end", "2025-01-31") == 0
    fr_mtimes = get_file_mtimes(published_dir / "market=FR")
    for country in ("gb", "gb", "xx"):
        assert site.run("publish", "--country", country) == 0
    published_df = spark.read.parquet(str(published_dir))
    assert collect_sorted_tuples(published_df, "country", "guid", "is_accepted") == [
        ("FR", "b", 0),
        ("GB", "a", 1),
    ]
    assert fr_mtimes and get_file_mtimes(published_dir / "market=FR") == fr_mtimes


def test_end_to_end_from_ingest_to_email_draft(spark, site):
    deck_path = site.root / "store/reports/GB/performance_report_GB.pptx"
    deck_path.parent.mkdir(parents=True)
    deck_path.write_text("stands in for a deck")
    for command in (
        "ingest",
        "deck",
        "texts --append-to-log",
        "callouts",
        "cards",
        "outbox",
    ):
        assert site.run(*command.split()) == 0

    def read_output(name):
        return spark.read.parquet(str(site.output / f"{name}.parquet"))

    assert ("All markets", "Jan 2025 – Dec 2025") in collect_sorted_tuples(
        read_output("deck/covers"), "market_name", "period"
    )
    for name in ("callouts_with_reasons", "dashboard_cards"):
        assert set(collect_sorted_tuples(read_output(name), "status")) == {("ok",)}
    (draft,) = spark.read.json(str(site.output / "outbox.json")).collect()
    assert draft.body.startswith(
        "Hello Sam,\n\nOverview\nReps in GB accepted 100 percent"
    )

    # Simulate newer replies by copying three valid ones and injecting a hallucinated figure into each.
    reply_log_path = str(site.root / "replies.parquet")
    replies_df = spark.read.parquet(reply_log_path).filter(
        "concat(market, reply_kind) IN ('GBemail', 'GBpanel', 'FRreasons')"
    )
    column_updates = {
        "reply_id": F.expr("bigint(ascii(reply_kind))"),
        "received_at": F.expr("received_at + INTERVAL 1 DAY"),
        "reply_text": F.regexp_replace(
            "reply_text", "100 percent|Most often", "140 percent"
        ),
    }
    replies_df.withColumns(column_updates).checkpoint().write.mode("append").parquet(
        reply_log_path
    )
    for command in ("screen", "callouts", "cards", "outbox"):
        assert site.run(command) == 0
    assert (
        collect_sorted_tuples(read_output("quarantined_figures"), "invented_figures")
        == [(("140%",),)] * 3
    )
    assert site.lines("summaries_to_retry.csv") == ["GB,unavailable"]
    assert collect_sorted_tuples(
        read_output("callouts_with_reasons").filter("status != 'ok'"),
        "market",
        "reason",
    ) == [("FR", "")]
    assert spark.read.json(str(site.output / "outbox.json")).collect() == [draft]


def test_downstream_outputs_inherit_market_and_period_from_run(spark, site, capsys):
    assert site.run("ingest") == 0
    all_markets_mtimes = get_file_mtimes(site.output / "actionable_suggestions.parquet")
    assert (
        site.run(
            "analyze", "--country", "gb", "--start", "2025-01-01", "--end", "2025-01-31"
        )
        == 0
    )
    write_parquet(site.root / "replies.parquet", REPLIES_SCHEMA, [])
    assert site.run("deck") == site.run("cards") == 0

    def collect_output(name, *columns):
        return collect_sorted_tuples(
            spark.read.parquet(str(site.output / f"markets/market=GB/output={name}")),
            *columns,
        )

    assert collect_output(
        "deck_covers", "market", "total_suggestions", "period", "period_long"
    ) == [("GB", 2, "Jan 2025 – Jan 2025", "January 2025 – January 2025")]
    assert collect_output("dashboard_cards", "market") == [("GB",)]
    assert (
        get_file_mtimes(site.output / "actionable_suggestions.parquet")
        == all_markets_mtimes
    )
    assert not (site.output / "deck").exists()
    assert (
        site.run("deck", "--country", "fr") == 1
        and "no finished run" in capsys.readouterr().err
    )


def test_country_report_computes_metrics_and_validates_replies(spark, site):
    # Synthetic replies. France has three suggestions: two accepted and one dismissed.
    texts = ["Reps accepted 67% of 3. Good.", "Reps accepted 76% of 3. Good."]
    replies = [
        {"reply_id": n, "reply_kind": "narrative", "market": "FR", "reply_text": t}
        for n, t in enumerate(texts)
    ]
    write_parquet(site.root / "replies.parquet", REPLIES_SCHEMA, replies)
    assert site.run("report", "--country", "fr", "--end", "2025-02-28") == 0
    assert site.run("screen") == site.run("explain") == 0

    def collect_output(name, *columns):
        return collect_sorted_tuples(
            spark.read.parquet(str(site.output / f"markets/market=FR/output={name}")),
            *columns,
        )

    assert collect_output("deck_covers", "total_suggestions", "period") == [
        (3, "Jan 2025 – Feb 2025")
    ]
    assert collect_output("deck_brand_ranking", "medicine", "adherence_rate") == [
        ("ALPHA", 1.0)
    ]
    assert collect_output("deck_top_reasons", "reason", "pct") == [("Two\nlines", 1.0)]
    assert collect_output("deck_callouts", "label") == [("33% (Dismissal Rate)",)]
    assert {("rows", "loaded", 7), ("rows", "duplicates_removed", 3)} <= set(
        collect_output("ingest_report")
    )
    assert collect_output("quarantined_figures", "reply_id", "invented_figures") == [
        (1, ("76%",))
    ]


def test_preserves_previous_output_when_all_suggestions_change_market(site, capsys):
    for day, product in ((3, "IT_ALPHA"), (10, "FR_ALPHA")):
        rows = add_row_numbers([make_snapshot_row("d", prod_name=product)])
        write_parquet(
            site.root / f"lake/generated_date=2025-03-{day:02}/export.parquet",
            SNAPSHOTS_SCHEMA,
            rows,
        )
    previous_output_dir = (
        site.output / "markets/market=IT/output=actionable_suggestions"
    )
    write_parquet(previous_output_dir / "part-0.parquet", "guid string", [("d",)])
    assert (
        site.run("analyze", "--country", "it") == 1
        and "no actionable suggestions" in capsys.readouterr().err
    )
    assert list(get_file_mtimes(previous_output_dir)) == [
        previous_output_dir / "part-0.parquet"
    ]


def test_requests_ignore_configured_date_range(spark, site):
    request_params = [
        ("gb", "2025-01-01", "2025-01-31"),
        ("gb", "2025-01-01", "2025-02-03"),
        ("xx", "2025-01-01", "2025-02-03"),
    ]
    requests = [
        (request_id, datetime(2025, 3, 1), *params)
        for request_id, params in enumerate([*request_params, (None, "", "")])
    ]
    write_parquet(site.root / "requests.parquet", REPORT_REQUESTS_SCHEMA, requests)
    assert site.run("requests", "--start", "2025-06-01") == 0
    reports_df = spark.read.parquet(str(site.output / "requested_reports.parquet"))
    assert collect_sorted_tuples(
        reports_df.dropna(subset="accept_count"),
        "request_id",
        "total_suggestions",
        "accept_count",
    ) == [
        (0, 2, 0),
        (1, 1, 1),
    ]
    assert {"2,XX,no_data", "3,ALL_MARKETS,missing_date"} <= set(
        site.lines("rejected_requests.csv")
    )


def test_maintenance_commands_write_expected_outputs(spark, site):
    for command in (
        ["audit"],
        ["merge"],
        ["stage"],
        ["compact"],
        ["stream-kpis", "--watch", str(site.root / "lake")],
    ):
        assert site.run(*command) == 0
    assert "rows,duplicates_removed,3" in site.lines("ingest_audit.csv")
    for table in ("kpi_counts/totals", "live_kpis/totals"):
        assert collect_sorted_tuples(
            spark.read.parquet(str(site.output / table)), "country", "total"
        ) == [("FR", 3), ("GB", 1)]
    for table in ("staged_extract.parquet", "compacted_lake"):
        assert spark.read.parquet(str(site.output / table)).count() == 7
