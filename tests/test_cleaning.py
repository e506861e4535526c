from datetime import date, datetime

import pytest

from heedwise.config import Cleaning
from heedwise.errors import InputError
from heedwise.operators import dedup, type_map
from heedwise.operators.cleaning import clean_suggestions
from tests import support
from tests.support import (
    ACCEPTED,
    DISMISSED,
    assert_same_rows,
    make_clean_df,
    make_snapshot_row,
    snapshots,
    table,
    collect_sorted_tuples,
)


def test_dedup_keeps_latest_snapshot_and_breaks_ties_by_input_order(spark):
    snapshots_df = snapshots(
        spark,
        make_snapshot_row("by date", response_date="02/01/2025"),
        make_snapshot_row("by date"),
        make_snapshot_row(
            "tied on expiry", sugg_expiry_date="2025-03-01", response_date="2025-02-01"
        ),
        make_snapshot_row("tied on expiry", sugg_expiry_date="2025-03-01"),
        make_snapshot_row(
            "by export", generated_date=date(2025, 2, 3), source_file="a"
        ),
        make_snapshot_row("by export", source_file="z"),
        make_snapshot_row("dated"),
        make_snapshot_row("dated", sugg_posted_date="junk"),
        make_snapshot_row(None, sugg_posted_date=None),
        make_snapshot_row(None, sugg_posted_date=None),
    )
    expected = [
        (None, 10),
        ("by date", 1),
        ("by export", 5),
        ("dated", 7),
        ("tied on expiry", 4),
    ]
    latest_df = dedup.get_latest_snapshots(snapshots_df)
    assert collect_sorted_tuples(latest_df, "guid", "row_no") == expected
    assert_same_rows(
        dedup.get_latest_snapshots(snapshots_df.union(snapshots_df).repartition(5)),
        latest_df,
    )
    assert_same_rows(dedup.get_latest_snapshots(latest_df), latest_df)


def test_filtering_out_latest_snapshot_does_not_restore_older_one(spark):
    clean_df = make_clean_df(
        spark,
        make_snapshot_row("now an insight"),
        make_snapshot_row("now an insight", metric_group_sk="INFO"),
        make_snapshot_row("unmapped", metric_group_sk="call"),
        make_snapshot_row("no key", metric_group_sk=None),
        make_snapshot_row("padded", metric_group_sk="\xa0MAIL\t"),
    )
    assert collect_sorted_tuples(clean_df, "guid", "metric_group_sk", "metric_sk") == [
        ("padded", "MAIL", "MAIL")
    ]


def test_outcome_flags_can_overlap_and_only_numeric_one_is_true(spark):
    clean_df = make_clean_df(
        spark,
        make_snapshot_row("a", **ACCEPTED, **DISMISSED),
        make_snapshot_row("b", marked_as_complete_vod__c="1.0"),
        make_snapshot_row(
            "c", adopted_vod__c="1", actioned_vod__c="2", dismissed_vod__c="Y"
        ),
    )
    assert collect_sorted_tuples(
        clean_df,
        "guid",
        "is_accepted",
        "is_dismissed",
        "is_adhered",
        "is_executed",
        "is_ignored",
    ) == [
        ("a", 1, 1, 1, 1, 0),
        ("b", 1, 0, 1, 0, 0),
        ("c", 0, 0, 0, 0, 1),
    ]


def test_accepts_non_string_column_types(spark):
    schema = (
        "guid bigint, row_no bigint, sugg_posted_date date, response_date timestamp_ntz, dismissal_date int, "
        "actioned_vod__c boolean, dismissed_vod__c double"
    )
    snapshots_df = table(
        spark,
        schema,
        [
            (
                7,
                1,
                date(2025, 1, 2),
                datetime(2025, 3, 9, 2, 30),
                None,
                True,
                float("nan"),
            )
        ],
    )
    clean_df = clean_suggestions(snapshots_df, None)
    assert collect_sorted_tuples(
        clean_df, "sugg_posted_date", "response_date", "is_accepted", "is_dismissed"
    ) == [(datetime(2025, 1, 2), datetime(2025, 3, 9, 2, 30), 1, 0)]


def test_column_mapping_and_actionable_types_are_configurable(spark):
    config = Cleaning(
        key="id",
        dates=("seen",),
        actioned="done",
        type_key="metric_sk",
        actionable_types=("Insight",),
    )
    snapshots_df = table(
        spark,
        "id string, seen string, done string, metric_sk string, row_no bigint",
        [
            ("a", "2025-02-01", "1", "INFO", 1),
            ("a", "2025-01-01", "0", "INFO", 2),
            ("b", None, "1", "CALL", 3),
        ],
    )
    assert collect_sorted_tuples(
        clean_suggestions(snapshots_df, support.type_map(spark), config),
        "id",
        "is_executed",
    ) == [("a", 1)]


def test_snapshots_require_key_and_ordering_columns(spark):
    for schema in ("guid string", "row_no bigint"):
        with pytest.raises(InputError, match="Snapshots need"):
            clean_suggestions(table(spark, schema, []), None)


def test_type_map_dedup_keeps_first_entry_per_trimmed_key(spark):
    entries = [
        (3, "42", "late"),
        (1, " 42", None),
        (2, "0042", "zeros"),
        (4, " ", "blank"),
        (5, None, "null"),
    ]
    deduplicated_df = type_map.deduplicate_entries(
        table(spark, support.TYPE_MAP_SCHEMA, entries)
    )
    assert collect_sorted_tuples(deduplicated_df) == [
        ("0042", "zeros", 2, 0),
        ("42", None, 1, 1),
    ]
