import os
import random
from collections import Counter
from datetime import date, datetime

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from heedwise.config import Cleaning, Config, Source
from heedwise.operators.kpis import kpi_table, to_outcome_counts
from heedwise.plans.ingest import build_clean_table
from heedwise.queries.folder import DataFolder
from heedwise.schemas import REPLIES_SCHEMA, SNAPSHOTS_SCHEMA, build_ddl_schema
from heedwise.sources.inputs import Inputs
from heedwise.streaming.extracts import follow_landed_extracts
from heedwise.streaming.replies import follow_reply_health
from heedwise.streaming.retractions import (
    _deduplicate_within_partition,
    deduplicate_with_retractions,
)
from heedwise.streaming.snapshots import (
    follow_alerts,
    follow_clean_table,
    follow_monthly_kpis,
)
from heedwise.streaming.watch import Watch
from tests.support import (
    ACCEPTED,
    assert_same_rows,
    get_file_mtimes,
    settings,
    make_snapshot_row,
    collect_sorted_tuples,
    type_map,
    write_parquet,
)


class FailBeforeCommit(Watch):
    """Fails after writing a micro-batch but before committing it, forcing the next run to replay it."""

    def run(self, stream, checkpoint_dir, on_batch, **options):
        def write_then_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            raise InterruptedError("stopped by the test")

        super().run(stream, checkpoint_dir, write_then_fail, **options)


@pytest.fixture
def arrivals(tmp_path):
    (tmp_path / "arrivals").mkdir()
    return tmp_path / "arrivals"


def resume_stream(run_stream, folder, *args):
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        run_stream(FailBeforeCommit(str(folder), files_per_batch=1), *args)
    return run_stream(Watch(str(folder), files_per_batch=1), *args)


def test_out_of_order_stream_with_restart_matches_batch_results(
    spark, data_dir, clean, arrivals, output
):
    data = DataFolder(spark, str(data_dir))
    data.snapshots.repartition(3).write.mode("append").parquet(str(arrivals))
    assert_same_rows(
        resume_stream(follow_clean_table, arrivals, data.type_map, output), clean
    )
    expected_df = kpi_table(to_outcome_counts(clean), "country", "month")
    assert_same_rows(
        resume_stream(follow_monthly_kpis, arrivals, data.type_map, output), expected_df
    )


def test_late_stale_record_does_not_restore_removed_suggestion(spark, arrivals, output):
    steps = [
        (make_snapshot_row(None, row_no=2), [(2,)]),
        (make_snapshot_row(None, row_no=3, metric_group_sk="INFO"), []),
        (make_snapshot_row(None, row_no=1), []),
    ]
    for batch_id, (row, expected) in enumerate(steps):
        write_parquet(arrivals / f"{batch_id}.parquet", SNAPSHOTS_SCHEMA, [row])
        assert (
            collect_sorted_tuples(
                follow_clean_table(Watch(str(arrivals)), type_map(spark), output),
                "row_no",
            )
            == expected
        )


def test_clean_stream_stores_latest_records_once_and_discards_stale_ones(
    spark, arrivals, output
):
    for batch_id, row_no in enumerate([2, 1]):
        write_parquet(
            arrivals / f"{batch_id}.parquet",
            SNAPSHOTS_SCHEMA,
            [make_snapshot_row("a", row_no=row_no)],
        )
        assert collect_sorted_tuples(
            follow_clean_table(Watch(str(arrivals)), type_map(spark), output), "row_no"
        ) == [(2,)]
    assert not any("state" in path.parts for path in get_file_mtimes(output.folder))
    assert collect_sorted_tuples(
        spark.read.parquet(output.path("live_suggestions/changes")), "row_no"
    ) == [(2,)]


def test_lake_stream_ignores_backup_folders(spark, arrivals, output):
    folders = {
        "generated_date=2025-01-06": ["first", "last"],
        "backup/generated_date=2025-02-03": ["copy"],
    }
    for folder, reps in folders.items():
        write_parquet(
            arrivals / folder / "a.parquet",
            "guid string, rep_id string",
            [("same", rep) for rep in reps],
        )
    clean_df = follow_clean_table(Watch(str(arrivals)), None, output)
    assert collect_sorted_tuples(clean_df, "rep_id", "generated_date", "row_no") == [
        ("last", date(2025, 1, 6), 2)
    ]


def test_streams_read_typed_and_extra_columns(spark, arrivals, output):
    column_types = {
        "sugg_posted_date": "timestamp",
        "actioned_vod__c": "double",
        "channel": "int",
    }
    config = Config(stream_columns=column_types, cleaning=Cleaning(key="own_id"))
    posted_at = datetime(2025, 2, 1, 0, 30)
    schema = f"own_id string, prod_name string, {build_ddl_schema(column_types)}"
    write_parquet(
        arrivals / "1.parquet", schema, [("a", "GB_ALPHA", posted_at, 1.0, 7)]
    )
    clean_df = follow_clean_table(Watch(str(arrivals)), None, output, config)
    assert collect_sorted_tuples(
        clean_df, "own_id", "sugg_posted_date", "is_accepted", "channel"
    ) == [("a", posted_at, 1, 7)]
    monthly_df = follow_monthly_kpis(Watch(str(arrivals)), None, output, config)
    assert collect_sorted_tuples(monthly_df, "country", "month", "accept_count") == [
        ("GB", "2025-02", 1)
    ]


@pytest.mark.usefixtures("not_installed")
def test_lake_stream_with_type_drift_matches_batch_results(spark, arrivals, output):
    # This local time falls in a daylight saving gap in the session time zone.
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123_456)
    partition_dir = arrivals / "generated_date=2025-03-10"
    schema_variants = {
        "string": ("string", "03/09/2025", "1"),
        "timestamp": ("double", timestamp, 1.0),
    }
    schema_variants |= {
        "timestamp_ntz": ("bigint", timestamp, 0),
        "date": ("boolean", date(9999, 12, 31), True),
    }
    for date_type, (flag_type, *values) in schema_variants.items():
        schema = f"guid string, prod_name string, sugg_posted_date {date_type}, actioned_vod__c {flag_type}"
        write_parquet(
            partition_dir / f"{date_type} 1.parquet",
            schema,
            [(key, "GB_A", *values) for key in (date_type, None)],
        )
    large_df = spark.range(1000, numPartitions=1).selectExpr(
        "id % 300 AS guid", "timestamp_seconds(id) AS response_date"
    )
    large_df.write.option("parquet.block.size", 1000).parquet(
        str(partition_dir / "late upload")
    )

    expected_df = build_clean_table(
        Inputs(spark, Config(sources={"lake": Source("lake", str(arrivals))}))
    ).checkpoint()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4000}):
        streamed_df = follow_clean_table(
            Watch(str(arrivals), files_per_batch=3), None, output
        )
    assert_same_rows(streamed_df.select(expected_df.columns), expected_df)
    monthly_df = follow_monthly_kpis(
        Watch(str(arrivals), files_per_batch=3), None, output
    )
    assert_same_rows(
        monthly_df, kpi_table(to_outcome_counts(expected_df), "country", "month")
    )


def test_each_batch_retracts_exactly_the_superseded_records(spark, arrivals, tmp_path):
    rng = random.Random(6)
    schema = "key string, at timestamp_ntz, file string, place bigint, note string"
    timestamps = [
        None,
        datetime(1, 1, 1),
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 3, 9, 3),
        datetime(9999, 12, 31),
    ]
    keys = [None, "", *map(str, range(40))]
    files = [None, "", "a", "a ", "ab", "～", "🙂"]
    notes = [None, "", 'a "b", c\n', "null"]
    rows = [
        (*map(rng.choice, (keys, timestamps, files)), position, rng.choice(notes))
        for position in range(-150, 150)
    ]
    rng.shuffle(rows)

    latest_by_key, expected = {}, []
    for batch_id, batch in enumerate([rows[:100], rows[50:], rows]):
        write_parquet(arrivals / f"{batch_id}.parquet", schema, batch)
        os.utime(arrivals / f"{batch_id}.parquet", (1e9 + batch_id,) * 2)
        sorted_rows = sorted(
            [*latest_by_key.values(), *batch],
            key=lambda row: [(value is not None, value) for value in row[1:4]],
        )
        before, latest_by_key = set(latest_by_key.values()), {
            row[0]: row for row in sorted_rows
        }
        after = set(latest_by_key.values())
        expected.append(
            Counter(
                [(*row, 1) for row in after - before]
                + [(*row, -1) for row in before - after]
            )
        )

    source = Watch(str(arrivals), files_per_batch=1)
    actual = []
    stream_df = source.parquet(spark, schema)
    changes_df = deduplicate_with_retractions(
        stream_df, "key", ["at", "file", "place"], stream_df.columns, cells=7
    )
    source.run(
        changes_df,
        str(tmp_path / "progress"),
        lambda batch_df, _: actual.append(Counter(collect_sorted_tuples(batch_df))),
    )
    assert actual == expected and not actual[-1]


def test_partition_deduplication_buffers_only_a_few_megabytes():
    entries = [f"{position:04}".ljust(1000) for position in range(1000)]
    one_mb_batch = pa.record_batch(
        {"cell": [0] * 1000, "key": ["a", "b"] * 500, "entry": entries}
    )
    input_batches = iter([one_mb_batch] * 100)
    deduplicated_batches = _deduplicate_within_partition(input_batches)
    assert sorted(next(deduplicated_batches)["entry"].to_pylist()) == entries[-2:]
    assert len(list(input_batches)) >= 90


def test_alerts_are_raised_kept_open_and_cleared(spark, arrivals, output):
    write_parquet(
        arrivals / "1.parquet",
        SNAPSHOTS_SCHEMA,
        [make_snapshot_row(code, prod_name=code, row_no=1) for code in ("GB", "FR")],
    )
    resume_stream(
        follow_alerts, arrivals, type_map(spark), output, Config(stream_cells=3)
    )
    second_batch = [
        make_snapshot_row("GB", prod_name="GB", row_no=2, **ACCEPTED),
        make_snapshot_row("IT", prod_name="IT", row_no=3),
    ]
    write_parquet(arrivals / "2.parquet", SNAPSHOTS_SCHEMA, second_batch)
    assert set(
        collect_sorted_tuples(
            follow_alerts(Watch(str(arrivals)), type_map(spark), output), "dimension"
        )
    ) == {("FR",), ("IT",)}
    stored_df = spark.read.parquet(output.path("live_alerts/alerts")).filter(
        "version = 2 AND metric = 'adherence_rate'"
    )
    assert collect_sorted_tuples(stored_df, "dimension", "state") == [
        ("FR", "open"),
        ("GB", "cleared"),
        ("IT", "raised"),
    ]


def test_extracts_are_ingested_exactly_once_regardless_of_file_age(
    spark, arrivals, output
):
    assert follow_landed_extracts(Watch(str(arrivals)), output).isEmpty()
    (arrivals / "REPORTING_EXTRACT_2.txt").write_text(
        "guid|rep_id\na|1\na|1\ntoo|many|fields\n"
    )
    (arrivals / "notes.txt").write_text("guid\nno extract\n")
    assert resume_stream(follow_landed_extracts, arrivals, output).count() == 2

    late_file = arrivals / "REPORTING_EXTRACT_1.txt"
    late_file.write_text("rep_id|guid\n2|b\n")
    os.utime(late_file, (1e9, 1e9))
    raw_df = follow_landed_extracts(Watch(str(arrivals)), output)
    assert collect_sorted_tuples(raw_df, "guid", "rep_id", "row_no") == [
        ("a", "1", 2),
        ("a", "1", 3),
        ("b", "2", 2),
    ]
    quarantine_df = spark.read.parquet(output.path("landed_extracts/quarantine"))
    assert collect_sorted_tuples(quarantine_df.drop("version")) == [
        ("REPORTING_EXTRACT_2.txt", 4, "too|many|fields")
    ]


def test_replies_are_deduplicated_within_and_across_batches(spark, arrivals, output):
    # Synthetic replies, timestamped just before midnight so that a time zone shift would change their date.
    ok, missing, failed = (
        {
            "reply_id": reply_id,
            "received_at": datetime(2025, 1, 1, 23, 59),
            "reply_kind": "email",
            "reply_text": text,
        }
        for reply_id, text in enumerate(["", None, "⚠ down"])
    )
    write_parquet(arrivals / "1.parquet", REPLIES_SCHEMA, [ok, ok, missing])
    write_parquet(arrivals / "2.parquet", REPLIES_SCHEMA, [missing, failed])
    assert collect_sorted_tuples(
        resume_stream(follow_reply_health, arrivals, output)
    ) == [(date(2025, 1, 1), "email", 3, 1, 1, 1, 2 / 3)]
