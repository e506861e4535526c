import random
import re
from collections import Counter
from datetime import date, datetime
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from heedwise.errors import InputError, NoFilesError
from heedwise.filesystem import Location
from heedwise.sinks import upserts
from heedwise.sinks.markets import PartitionedMarketOutput, MarketOutput
from heedwise.sinks.upserts import IncrementalTotals, UpsertTable
from heedwise.workspace import spill
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    settings,
    table,
    collect_sorted_tuples,
)

ENTRIES_SCHEMA = "id string, rank int, team string, people bigint"


def make_incremental_totals(spark, folder, **table_options):
    return IncrementalTotals(
        spark, str(folder), "id", ["rank"], ["team"], ["people"], **table_options
    )


def test_csv_round_trip_is_lossless(spark, output):
    texts = [
        None,
        "",
        " padded\t",
        'a "b", c',
        "line\nbreak",
        "dos\r\nbreak",
        "lone\rreturn",
        "back\\",
        "#hash",
        "NA",
        '"',
    ]
    rows = [
        (text, 1 / 3, date(2025, 1, 2), datetime(2025, 3, 9, 2, 30, 0, 123_456))
        for text in texts
    ]
    written_df = output.csv(
        "odd",
        table(
            spark, "text string, rate double, day date, moment timestamp_ntz", rows
        ).coalesce(1),
    )
    assert Counter(map(tuple, written_df.collect())) == Counter(rows)


def test_empty_result_skips_write_and_clears_stale_rows(spark, output):
    assert output.result("numbers", spark.range(0), is_empty=True).isEmpty()
    assert not Path(output.path("numbers.csv")).exists()
    assert output.result("numbers", spark.range(3), is_empty=False).count() == 3
    output.result("numbers", spark.range(0), is_empty=True)
    assert spark.read.csv(
        output.path("numbers.csv"), "id bigint", header=True
    ).isEmpty()


def test_overwrite_clears_stale_market_partitions(spark, output):
    partitioned_output = PartitionedMarketOutput(output)
    schema = "market string, number int"
    edge_case_rows = [("01", 1), ("a/b=%*", 2), (" GB", 3), ("é" * 300, 4)]

    def read_saved_rows(file_format):
        reader = (
            spark.read.schema("number int").option("header", True).format(file_format)
        )
        paths = {
            market: MarketOutput(output, market).table_path(file_format, file_format)
            for market, _ in edge_case_rows
        }
        return [
            (market, *row)
            for market, path in paths.items()
            for row in collect_sorted_tuples(reader.load(path))
        ]

    for file_format in ("parquet", "csv"):
        for rows in (edge_case_rows, [("01", 5)]):
            getattr(partitioned_output, file_format)(
                file_format, table(spark, schema, rows)
            )
            assert read_saved_rows(file_format) == rows


def test_merges_across_compactions_match_full_recompute(spark, tmp_path):
    rng = random.Random(2)
    ranks = rng.sample(range(1000), 150)
    ids = [None, "", *"abcdefghijklmnop"]
    teams = [None, "x", "y"]
    entries = [(rng.choice(ids), rank, rng.choice(teams), rank % 2) for rank in ranks]
    totals = make_incremental_totals(spark, tmp_path, buckets=4, max_pieces=2)
    for end in range(30, 151, 30):
        totals.merge(table(spark, ENTRIES_SCHEMA, entries[max(0, end - 40) : end]))
        latest_by_key = {
            entry[0]: entry
            for entry in sorted(entries[:end], key=lambda entry: entry[1])
        }
        assert_same_rows(totals.rows.current(), latest_by_key.values())
        assert_same_rows(
            totals.latest(),
            Counter(
                team for _, _, team, people in latest_by_key.values() if people
            ).items(),
        )


def test_small_batch_merge_prunes_buckets(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), "id", ["rank"])
    target.merge(spark.range(50_000).selectExpr("id", "1 AS rank"))
    stored_df = spark.read.parquet(str(tmp_path / "changes/version=1")).selectExpr(
        "id", "_metadata.file_name AS bucket"
    )
    required_buckets = [
        bucket
        for (bucket,) in collect_sorted_tuples(stored_df.filter("id < 10"), "bucket")
    ]
    assert stored_df.filter(stored_df.bucket.isin(required_buckets)).count() < 10_000

    # Corrupt all other buckets so that the merge fails if it reads one.
    for path in tmp_path.glob("changes/version=1/part-*"):
        if path.name not in required_buckets:
            path.write_text("no Parquet")
    target.merge(spark.range(10).selectExpr("id", "int(id) AS rank"))
    assert collect_sorted_tuples(target.changes_after(1), "id", "change") == [
        (key, "updated") for key in range(2, 10)
    ]


def test_batch_spanning_all_buckets_does_not_shuffle_stored_rows(
    spark, tmp_path, capsys
):
    target = UpsertTable(
        spark, str(tmp_path / "it's {odd} [here]"), "id", ["rank"], buckets=5
    )

    def make_batch(start, end, rank):
        return spark.range(start, end).selectExpr(
            "nullif(id, 950) AS id", f"{rank} AS rank", "'wide' AS note"
        )

    target.merge(make_batch(0, 1000, 1))
    target.merge(make_batch(500, 600, 3))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        changes_df = target.changes_by(spill(make_batch(400, 1100, 2)))
        changes_df.explain()
        plan = capsys.readouterr().out
        target.current().explain()
        assert "Exchange" not in capsys.readouterr().out
        assert collect_sorted_tuples(changes_df.groupBy("change").count()) == [
            ("inserted", 100),
            ("updated", 500),
        ]

    (stored_scan,) = re.findall(r"FileScan parquet (\S+) .*Bucketed: true", plan)
    assert "note" not in stored_scan
    shuffled_scans = re.findall(r"(?s)Exchange hash.*?FileScan parquet (\S+)", plan)
    assert shuffled_scans and stored_scan not in shuffled_scans
    assert not spark.catalog.listTables()


@pytest.mark.parametrize(("size", "key_lists"), [(1000, 0), (100, 1), (4, 1)])
def test_batch_keys_are_materialized_only_when_batch_is_much_smaller_than_table(
    spark, tmp_path, monkeypatch, size, key_lists
):
    monkeypatch.setattr(upserts, "spill", Mock(wraps=spill))
    target = UpsertTable(spark, str(tmp_path), "id", ["rank"], buckets=2)
    stored_rows = [(key or None, 1, "stored", 1) for key in range(1000)]
    batch_rows = [
        (key or None, (key + 2) % 3, "arrived", 1)
        for key in range(-size // 2, size // 2)
    ]
    for entries in (stored_rows, batch_rows):
        target.merge(
            table(spark, "id int, rank int, team string, people bigint", entries)
        )
    latest_by_key = {
        entry[0]: entry
        for entry in sorted(batch_rows + stored_rows, key=lambda entry: entry[1])
    }
    assert_same_rows(target.current(), latest_by_key.values())
    assert upserts.spill.call_count == key_lists


def test_stored_rows_are_compressed_with_zstd_and_never_broadcast(
    spark, tmp_path, capsys
):
    target = UpsertTable(spark, str(tmp_path), "id", ["rank"], buckets=1)
    batch_df = spark.range(100).selectExpr("id", "1 AS rank")
    target.merge(batch_df)
    (path,) = tmp_path.glob("changes/version=1/part-*")
    assert pq.read_metadata(path).row_group(0).column(0).compression == "ZSTD"
    target.changes_by(batch_df).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_compacting_small_deltas_does_not_rewrite_unchanged_keys(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), "id", ["rank"], buckets=1, max_pieces=2)
    target.merge(spark.range(1000).selectExpr("id", "0 AS rank"))
    initial_mtimes = get_file_mtimes(tmp_path / "changes/version=1")
    for rank in (1, 2):
        target.merge(spark.range(rank, rank + 2).selectExpr("id", f"{rank} AS rank"))
    assert set(
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path / "changes/version=3")), "id"
        )
    ) == {(1,), (2,), (3,)}
    assert not any("version=2" in uri for uri in target.current().inputFiles())
    assert collect_sorted_tuples(target.current()) == [
        (key, {1: 1, 2: 2, 3: 2}.get(key, 0)) for key in range(1000)
    ]
    assert get_file_mtimes(tmp_path / "changes/version=1") == initial_mtimes


def test_merge_is_idempotent_and_drops_empty_groups(spark, tmp_path):
    totals = make_incremental_totals(spark, tmp_path)
    for entry in [("a", None, "old", 1), ("a", 2, "new", 1), ("a", 2, "new", 1)]:
        totals.merge(table(spark, ENTRIES_SCHEMA, [entry]))
    assert totals.rows.changes_after(2).isEmpty()
    assert collect_sorted_tuples(totals.latest()) == [("new", 1)]


@pytest.mark.parametrize("interrupted", ["rows/changes", "totals"])
def test_interrupted_merge_preserves_previous_state_and_recovers_on_restart(
    spark, tmp_path, monkeypatch, interrupted
):
    totals = make_incremental_totals(spark, tmp_path)
    original_touch = Location.touch
    totals.merge(table(spark, ENTRIES_SCHEMA, [("a", 1, "old", 1), ("b", 1, "old", 1)]))
    update_df = table(spark, ENTRIES_SCHEMA, [("a", 2, "new", 1)])

    def fail_before_commit(marker):
        if f"{interrupted}/_commits" in marker.absolute_path():
            raise InterruptedError
        original_touch(marker)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "touch", fail_before_commit)
        totals.merge(update_df)
    assert collect_sorted_tuples(totals.latest()) == [("old", 2)]
    assert totals.rows.current().count() == 2

    restarted_totals = make_incremental_totals(spark, tmp_path)
    restarted_totals.merge(update_df)
    assert collect_sorted_tuples(restarted_totals.latest()) == [("new", 1), ("old", 1)]


def test_merge_allows_new_columns_but_rejects_incompatible_ones(spark, tmp_path):
    target = UpsertTable(spark, str(tmp_path), "id", ["rank"])
    with pytest.raises(NoFilesError):
        target.current()
    target.merge(table(spark, "id string, rank int", [("a", 1), ("b", 1)]))
    target.merge(table(spark, "note string, id string, rank int", [("new", "b", 2)]))
    assert collect_sorted_tuples(target.current(), "id", "rank", "note") == [
        ("a", 1, None),
        ("b", 2, "new"),
    ]
    for invalid_column in ("note int", "version int"):
        with pytest.raises(InputError, match=invalid_column.split()[0]):
            target.merge(
                table(spark, f"id string, rank int, {invalid_column}", [("c", 1, 1)])
            )
    assert target.version == 2
