"""Tests that force skew-handling operators to split small groups and compare them with reference implementations."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from heedwise.operators import components, dedup, groups, history, joins, workload
from heedwise.queries.field_force import rep_coverage_groups
from heedwise.queries.folder import DataFolder
from heedwise.queries.history import reissue_clusters
from heedwise.sinks import upserts
from heedwise.workspace import spill
from tests.support import (
    ACCEPTED,
    DISMISSED,
    assert_same_rows,
    make_counts_row,
    counts,
    settings,
    make_snapshot_row,
    snapshots,
    table,
    collect_sorted_tuples,
)

PAIRS_SCHEMA = "member string, link string"


@pytest.fixture
def like_a_cluster(spark):
    """Disable partition coalescing and automatic broadcast joins to simulate large tables."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with settings(spark, overrides):
        yield


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(groups, "ROWS_PER_TASK", 100)
    monkeypatch.setattr(groups, "MAX_ROWS_PER_WINDOW", 50)


@pytest.fixture
def sightings(spark):
    """Snapshots with many low-frequency GUIDs, two hot keys and some duplicate rows."""
    rng = random.Random(7)
    guids = [None, ""] * 100 + [str(rng.randrange(2000)) for _ in range(3000)]
    rows = [
        make_snapshot_row(
            guid, sugg_posted_date=rng.choice([None, "2025-01-05", "2/1/2025"])
        )
        for guid in guids
    ]
    snapshots_df = snapshots(spark, *rows)
    return spill(snapshots_df.union(snapshots_df.filter("row_no % 10 = 0")).coalesce(1))


def max_partition_size(df, partition_col):
    return max(collect_sorted_tuples(df.groupBy(partition_col).count(), "count"))[0]


def reference_connected_components(pairs):
    """Compute the expected output of ``group_linked_members`` using breadth-first search."""
    links_by_member = defaultdict(list)
    members_by_link = defaultdict(set)
    for member, link in pairs:
        links_by_member[member].append(link)
        members_by_link[link].add(member)
    result = {}
    for root in sorted(links_by_member):
        if root in result:
            continue
        members, links, frontier = set(), set(), {root}
        while frontier:
            members |= frontier
            new_links = (
                {link for member in frontier for link in links_by_member[member]}
                - links
                - {None}
            )
            links |= new_links
            frontier = {
                member for link in new_links for member in members_by_link[link]
            } - members
        row_count = sum(len(links_by_member[member]) for member in members)
        result |= {
            member: (member, root, len(members), len(links), row_count)
            for member in members
        }
    return result.values()


def test_row_numbers_and_totals_match_window_functions(spark, like_a_cluster):
    df = spark.range(3000).selectExpr(
        "if(id % 2 = 0, 0, id % 50) AS key", "id * 7919 % 3001 AS value"
    )
    window = Window.partitionBy("key")
    assert_same_rows(
        groups.with_row_number(df, "number", [F.desc("value")], ["key"]),
        df.withColumn("number", F.row_number().over(window.orderBy(F.desc("value")))),
    )
    assert_same_rows(
        groups.with_group_totals(
            df, ["key"], "value", total=(F.sum, "value"), least=(F.min, "value")
        ),
        df.select("*", F.sum("value").over(window), F.min("value").over(window)),
    )


def test_status_history_is_unchanged_by_skew_handling(spark, like_a_cluster):
    rng = random.Random(3)
    rows = [
        make_snapshot_row(
            rng.choice(["", "", "busy", None, f"quiet {rng.randrange(40)}"]),
            generated_date=date(2025, 1, 6) + timedelta(weeks=rng.randrange(5)),
            **rng.choice([{}, ACCEPTED, DISMISSED]),
        )
        for _ in range(600)
    ]
    snapshots_df = snapshots(
        spark, *rows, *[make_snapshot_row("copies", row_no=0)] * 300
    )
    assert_same_rows(
        history.build_status_history(snapshots_df, max_rows_per_window=50),
        history.build_status_history(snapshots_df),
    )


def test_tied_reps_share_rank_and_low_volume_reps_are_unranked(spark):
    reps = {
        "best": (10_000, 1),
        "a hair behind": (9_999, 1),
        "tied": (25, 25),
        "tied too": (50, 50),
        "small": (1, 1),
    }
    rows = [
        make_counts_row(accepted, ignored=ignored, rep_id=rep)
        for rep, (accepted, ignored) in (reps | {"last": (0, 50)}).items()
    ]
    ranks = dict(
        collect_sorted_tuples(
            workload.build_rep_scorecard(counts(spark, *rows)),
            "rep_id",
            "adherence_rank",
        )
    )
    assert ranks == {
        "best": 1,
        "a hair behind": 2,
        "tied": 3,
        "tied too": 3,
        "last": 5,
        "small": None,
    }


def test_connected_components_handle_long_chains_and_hubs_across_tasks(
    spark, like_a_cluster
):
    rng = random.Random(4)
    names = [f"m{number}" for number in rng.sample(range(5000), 900)]
    chain = [
        (name, f"step {step + offset}")
        for step, name in enumerate(names[:400])
        for offset in (0, 1)
    ]
    hub = [(name, "hub") for name in names[400:700]]
    random_pairs = [
        (rng.choice(names[690:]), rng.choice(names[:250])) for _ in range(250)
    ]
    pairs = [
        *chain,
        *hub,
        *hub,
        *random_pairs,
        ("alone", None),
        ("\U0001f642", "x"),
        ("～", "x"),
        ("～", None),
    ]
    assert_same_rows(
        components.group_linked_members(
            table(spark, PAIRS_SCHEMA, pairs), edges_per_task=200
        ),
        reference_connected_components(pairs),
    )


@pytest.mark.parametrize("pairs", [[], [("a", None), ("b", "a")]])
def test_connected_components_without_shared_links(spark, pairs):
    assert_same_rows(
        components.group_linked_members(table(spark, PAIRS_SCHEMA, pairs)),
        reference_connected_components(pairs),
    )


def test_reissue_clusters_match_reference_components(spark, data_dir):
    snapshot_rows = collect_sorted_tuples(
        DataFolder(spark, str(data_dir)).snapshots,
        "guid",
        "suggestion_external_id_vod__c",
    )
    pairs = [
        (guid, (external_id or "").strip() or None)
        for guid, external_id in snapshot_rows
        if guid
    ]
    assert_same_rows(
        reissue_clusters(spark, str(data_dir)),
        [row[:4] for row in reference_connected_components(pairs)],
    )


def test_coverage_groups_match_reference_components(spark, data_dir, clean):
    pairs = [
        pair for pair in collect_sorted_tuples(clean, "rep_id", "hcp_id") if all(pair)
    ]
    assert_same_rows(
        rep_coverage_groups(spark, str(data_dir)), reference_connected_components(pairs)
    )


@pytest.mark.parametrize(("how", "size"), [("left", "count"), ("inner", None)])
def test_salted_join_spreads_hot_key_across_partitions(spark, monkeypatch, how, size):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 20)
    skewed_df = spark.range(4000).selectExpr(
        "if(id % 2 = 0, 0, nullif(id % 500, 1)) AS key", "id"
    )
    lookup_df = spill(skewed_df.filter("key != 3").groupBy("key").count())
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], "id", how, size)
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            skewed_df.join(lookup_df, "key", how)
        )
        assert max(
            collect_sorted_tuples(
                joined_df.groupBy(F.spark_partition_id()).count(), "count"
            )
        ) < (1000,)


def test_upsert_scales_buckets_to_initial_load_and_keeps_latest_row_for_hot_keys(
    spark, tmp_path, monkeypatch, small_tasks
):
    monkeypatch.setattr(upserts, "MIN_BUCKETS", 1)
    upsert_table = upserts.UpsertTable(spark, str(tmp_path), "key", ["id"])
    df = spark.range(2400).selectExpr("if(id % 4 = 0, NULL, id % 2200) AS key", "id")
    upsert_table.merge(df.filter("id < 2000"))
    assert (
        max_partition_size(
            spark.read.parquet(str(tmp_path / "changes/version=1")), F.input_file_name()
        )
        < 120
    )
    upsert_table.merge(df.filter("id >= 2000"))
    assert_same_rows(upsert_table.current(), df.groupBy("key").agg(F.max("id")))
    assert collect_sorted_tuples(
        upsert_table.changes_after(1).groupBy("change").count()
    ) == [("inserted", 150), ("updated", 151)]


@pytest.mark.parametrize("crowded_key", [None, -1])
def test_by_cells_detects_hot_key_when_all_buckets_are_large(
    spark, monkeypatch, crowded_key
):
    monkeypatch.setattr(groups, "KEY_CELLS", 16)
    monkeypatch.setattr(groups, "MAX_ROWS_PER_WINDOW", 200)
    uniform_df = spark.range(8000).toDF("key")
    assert groups.KeyedRows.by_cells(uniform_df, "key").crowded is None

    skewed_df = uniform_df.union(table(spark, "key bigint", [(crowded_key,)] * 300))
    keyed_rows = groups.KeyedRows.by_cells(skewed_df, "key")
    hot_rows = collect_sorted_tuples(keyed_rows.crowded)
    assert keyed_rows.total == 8300
    assert hot_rows.count((crowded_key,)) == 300 and len(hot_rows) < 1000
    assert_same_rows(keyed_rows.ordinary.union(keyed_rows.crowded), skewed_df)


def test_latest_snapshots_have_bounded_partition_size(sightings, small_tasks):
    latest_df = dedup.get_latest_snapshots(sightings)
    assert_same_rows(
        latest_df, dedup.deduplicate_snapshots(dedup.with_last_status(sightings))
    )
    assert max_partition_size(latest_df, F.spark_partition_id()) < 100


def test_last_seen_shuffles_once_without_hot_keys(sightings, capsys):
    dedup.get_last_seen(sightings).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_last_seen_matches_reference_for_hot_and_regular_keys(sightings, small_tasks):
    histories = defaultdict(dict)
    for guid, row_no, status in collect_sorted_tuples(
        dedup.with_last_status(sightings), "guid", "row_no", dedup.LAST_STATUS_COLUMN
    ):
        histories[guid][row_no] = (status is not None, status, row_no)
    expected = [
        (
            guid,
            max(sort_keys),
            len(sort_keys),
            max(sort_keys, key=sort_keys.get) != max(sort_keys),
        )
        for guid, sort_keys in histories.items()
    ]
    assert_same_rows(
        dedup.get_last_seen(sightings).select(
            "guid", "row_no", "snapshots", "differs_from_latest"
        ),
        expected,
    )


def test_status_history_has_bounded_partition_size(sightings, small_tasks):
    assert (
        max_partition_size(
            history.build_status_history(sightings), F.spark_partition_id()
        )
        < 100
    )
