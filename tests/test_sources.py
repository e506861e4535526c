import csv
import gzip
import io
import logging
import os
import random
from datetime import date, datetime

import pytest

from heedwise.config import Config, Dialect, Paths, Period, Source
from heedwise.errors import ConfigError, InputError, NoFilesError
from heedwise.plans import lake
from heedwise.plans.ingest import build_clean_table
from heedwise.sources import parquet, stores
from heedwise.sources.delimited import NULL_TOKENS
from heedwise.sources.files import read_files
from heedwise.sources.inputs import Inputs
from heedwise.sources.lake import read_lake
from heedwise.sources.listing import list_objects
from heedwise.sources.lookups import read_lookup
from heedwise.sources.parquet import read_extracts, read_table
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    settings,
    collect_sorted_tuples,
    write_parquet,
)

JANUARY = Period(date(2025, 1, 1), date(2025, 1, 31))
PARAMETRIZE_SCAN_MODES = pytest.mark.parametrize(
    "multiline", [True, False], ids=["by records", "by lines"]
)


def read_folder(spark, folder, dialect=Dialect(), pattern="*", recursive=False):
    return read_files(spark, Source("files", str(folder), pattern, recursive), dialect)


@pytest.fixture
def lake_dir(spark, tmp_path):
    root = tmp_path / "the [lake]"
    files = {
        "generated_date=2024-12-31/a.parquet": ["early"],
        "generated_date=2025-01-01/a.parquet": ["first", None, "first"],
        "generated_date=2025-01-01/late upload/b 1.parquet": ["nested"],
        "generated_date=2025-01-31/a.parquet": ["last"],
        "generated_date=2025-01-31/_temporary/a.parquet": ["unfinished"],
        "generated_date=2025-01-31/a.parquet.tmp": ["unfinished"],
        "generated_date=2025-01-15.bak/a.parquet": ["copy"],
        "generated_date=latest/a.parquet": ["copy"],
        "backup/generated_date=2025-01-01/a.parquet": ["copy"],
    }
    for name, guids in files.items():
        write_parquet(root / name, "guid string", [(guid,) for guid in guids])
    (root / "generated_date=2025-06-02").mkdir()
    return str(root)


@PARAMETRIZE_SCAN_MODES
def test_each_text_file_is_parsed_with_its_own_header(spark, tmp_path, multiline):
    (tmp_path / "a b.txt").write_bytes(
        'guid|rep_id\r\né|"x|""y"""\r\n\r\nshort\r\n1|2|\r\n"NA"| NA\r\n'.encode(
            "latin-1"
        )
    )
    (tmp_path / "b.txt").write_text("rep_id|note.1|guid\nr|n|g\nrep_id|note.1|guid")
    (tmp_path / "c.txt").write_text("guid\n")
    (tmp_path / "d.txt").write_text("")
    (tmp_path / "e.TXT").write_text("guid\nwrong case")
    df = read_folder(spark, tmp_path, Dialect(multiline=multiline), "*.{txt,csv}")
    assert df.columns == ["guid", "rep_id", "note.1", "source_file", "row_no"]
    assert collect_sorted_tuples(df) == [
        (None, " NA", None, "a b.txt", 6),
        ("g", "r", "n", "b.txt", 2),
        ("guid", "rep_id", "note.1", "b.txt", 3),
        ("short", None, None, "a b.txt", 4),
        ("é", 'x|"y"', None, "a b.txt", 2),
    ]


@PARAMETRIZE_SCAN_MODES
def test_multi_block_read_matches_csv_module(spark, tmp_path, multiline):
    rng = random.Random(1)
    values = ["", "a", "é", " ", ";", "'", "it's", "a;'b'", "NULL", "\\", "x" * 300]
    rows = [["line", *rng.choices(values, k=rng.randint(1, 3))] for _ in range(3000)]
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=";", quotechar="'").writerows([["a", "b", "c"], *rows])
    (tmp_path / "big.txt").write_bytes(buffer.getvalue().encode("utf-8-sig"))

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 9000}):
        df = read_folder(
            spark,
            tmp_path,
            Dialect(separator=";", quote="'", encoding="utf-8", multiline=multiline),
        )
    expected = [
        (
            *(None if value in NULL_TOKENS else value for value in [*row, ""][:3]),
            "big.txt",
            line_no,
        )
        for line_no, row in enumerate(rows, start=2)
        if len(row) <= 3
    ]
    assert_same_rows(df, expected)


def test_quoted_line_breaks_are_preserved_across_blocks(spark, tmp_path):
    rng = random.Random(7)
    rows = [
        tuple(rng.choices(["plain", "two\nlines", '"\n\n|"', "end\n"], k=2))
        for _ in range(2000)
    ]
    with (tmp_path / "notes.txt").open("w", newline="") as file:
        csv.writer(file, delimiter="|").writerows([("a", "b"), *rows])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 3000}):
        df = read_folder(spark, tmp_path, Dialect(multiline=True))
    assert [
        record[1:] for record in collect_sorted_tuples(df, "row_no", "a", "b")
    ] == rows


def test_quoted_field_can_span_many_lines(spark, tmp_path):
    long_text = "line\n" * 20_000
    (tmp_path / "notes.txt").write_text(f'a|b\n"{long_text}"|end\nnext|row\n')
    assert collect_sorted_tuples(
        read_folder(spark, tmp_path, Dialect(multiline=True)), "a", "b"
    ) == [(long_text, "end"), ("next", "row")]


@PARAMETRIZE_SCAN_MODES
def test_lines_are_split_once_and_not_materialized(spark, tmp_path, capsys, multiline):
    (tmp_path / "a.txt").write_text(
        "guid|rep_id\n" + "".join(f"{i}|x\n" for i in range(50_000)) + "1|2|3"
    )
    df = read_folder(spark, tmp_path, Dialect(multiline=multiline))
    df.explain()
    assert capsys.readouterr().out.count("split(") == 1
    assert spark.read.parquet(*df.inputFiles()).count() == 1
    assert df.count() == 50_000


@PARAMETRIZE_SCAN_MODES
def test_reads_compressed_file_with_non_default_encoding(spark, tmp_path, multiline):
    (tmp_path / "a.txt.gz").write_bytes(
        gzip.compress("guid\n5 € – café".encode("cp1252"))
    )
    df = read_folder(spark, tmp_path, Dialect(encoding="cp1252", multiline=multiline))
    assert collect_sorted_tuples(df, "guid") == [("5 € – café",)]


def test_hadoop_only_store_falls_back_to_line_scan_or_raises(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stores, "is_reachable", lambda *_: False)
    (tmp_path / "a.txt").write_text('guid\n5" tall\n"quoted"')
    assert collect_sorted_tuples(read_folder(spark, tmp_path), "guid") == [
        ('5" tall',),
        ("quoted",),
    ]
    with pytest.raises(ConfigError, match="utf-16"):
        read_folder(spark, tmp_path, Dialect(encoding="utf-16"))
    (tmp_path / "b.txt").write_text('guid\n"two\nlines"')
    with pytest.raises(InputError, match="b.txt has a quoted line break"):
        read_folder(spark, tmp_path)


@PARAMETRIZE_SCAN_MODES
def test_on_bad_lines_policy_applies_to_lines_with_extra_fields(
    spark, tmp_path, caplog, multiline
):
    (tmp_path / "a.txt").write_text("guid\nfine\none|too many\n")
    with caplog.at_level(logging.WARNING):
        assert (
            read_folder(
                spark, tmp_path, Dialect(on_bad_lines="warn", multiline=multiline)
            ).count()
            == 1
        )
    assert "Skipped 1 lines" in caplog.text
    with pytest.raises(InputError, match="line 3 of a.txt"):
        read_folder(spark, tmp_path, Dialect(on_bad_lines="error", multiline=multiline))


def test_all_sources_must_exist_and_at_least_one_must_have_files(spark, tmp_path):
    (tmp_path / "a.txt").write_text("guid\nloaded")
    sources = {
        "filled": Source("files", str(tmp_path), "*.txt"),
        "empty": Source("files", str(tmp_path), "*.csv"),
        "mistyped": Source("table", str(tmp_path / "mistyped")),
    }

    def count_rows(*source_names):
        return Inputs(
            spark, Config(sources=sources, use=source_names)
        ).snapshots.count()

    assert count_rows("filled", "empty") == 1
    with pytest.raises(NoFilesError, match="matches"):
        count_rows("empty")
    with pytest.raises(InputError, match="mistyped does not exist"):
        count_rows("mistyped", "filled")


def test_text_and_typed_parquet_extracts_are_deduplicated_together(spark, tmp_path):
    (tmp_path / "a.txt").write_text(
        "guid|response_date|actioned_vod__c\n1|02/01/2025|0\n2|junk|0\n"
    )
    typed_rows = [(guid, datetime(2025, 1, 15, 8), True) for guid in (1, 2)]
    write_parquet(
        tmp_path / "b c.parquet",
        "guid bigint, response_date timestamp_ntz, actioned_vod__c boolean",
        typed_rows,
    )
    clean_df = build_clean_table(
        Inputs(spark, Config(sources={"landing": Source("files", str(tmp_path), "*")}))
    )
    deduplicated_rows = collect_sorted_tuples(
        clean_df, "guid", "source_file", "row_no", "is_accepted"
    )
    assert deduplicated_rows == [("1", "a.txt", 2, 0), ("2", "b c.parquet", 2, 1)]


def test_subfolders_are_read_in_path_order_only_when_recursive(spark, tmp_path):
    for folder in (".", "2024", "2025"):
        (tmp_path / folder).mkdir(exist_ok=True)
        (tmp_path / folder / "a.txt").write_text(f"guid|rep_id\nsame|{folder}\n")
    for recursive, expected_folder in ((False, "."), (True, "2025")):
        config = Config(
            sources={"landing": Source("files", str(tmp_path), "*.txt", recursive)}
        )
        assert collect_sorted_tuples(
            build_clean_table(Inputs(spark, config)), "rep_id"
        ) == [(expected_folder,)]


def test_path_order_is_preserved_across_file_formats(spark, tmp_path):
    write_parquet(
        tmp_path / "2024/a.parquet", "guid string, rep_id string", [("same", "2024")]
    )
    (tmp_path / "2025").mkdir()
    (tmp_path / "2025/a.txt").write_text("guid|rep_id\nsame|2025\n")
    config = Config(
        sources={"landing": Source("files", str(tmp_path), "*", recursive=True)}
    )
    assert collect_sorted_tuples(
        build_clean_table(Inputs(spark, config)), "rep_id"
    ) == [("2025",)]


def test_parquet_columns_are_matched_by_name_and_keep_their_types(spark, tmp_path):
    write_parquet(
        tmp_path / "old.parquet", "guid string, seen date", [("", date(2025, 1, 1))]
    )
    write_parquet(
        tmp_path / "new.parquet",
        "row_no bigint, layout int, guid string",
        [(9, 2, None)],
    )
    assert collect_sorted_tuples(
        read_extracts(spark, [str(tmp_path)]),
        "guid",
        "seen",
        "layout",
        "source_file",
        "row_no",
    ) == [
        (None, None, 2, "new.parquet", 9),
        ("", date(2025, 1, 1), None, "old.parquet", 1),
    ]


def test_lake_column_with_type_drift_is_cast_to_string(spark, tmp_path):
    values = [
        ("string", "01/02/2025"),
        ("string", "junk"),
        ("timestamp_ntz", datetime(2025, 1, 3, 4)),
    ]
    for day, (data_type, value) in enumerate(values, start=1):
        write_parquet(
            tmp_path / f"generated_date=2025-01-0{day}/a.parquet",
            f"response_date {data_type}",
            [(value,)],
        )
    df = read_lake(spark, str(tmp_path))
    assert collect_sorted_tuples(df, "response_date") == [
        ("01/02/2025",),
        ("2025-01-03 04:00:00",),
        ("junk",),
    ]


def test_files_in_same_partition_can_have_different_column_types(spark, tmp_path):
    # This local time falls in a daylight saving gap in the session time zone.
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123_456)
    schema_variants = {
        "string": ("string", str(timestamp), "1"),
        "timestamp": ("double", timestamp, 1.0),
    }
    schema_variants |= {"timestamp_ntz": ("bigint", timestamp, 1)}
    for date_type, (flag_type, *values) in schema_variants.items():
        schema = f"guid string, response_date {date_type}, actioned_vod__c {flag_type}"
        for suffix in "ab":
            path = (
                tmp_path / "generated_date=2025-01-06" / f"{date_type} {suffix}.parquet"
            )
            write_parquet(path, schema, [(date_type, *values)])
    clean_df = build_clean_table(
        Inputs(spark, Config(sources={"lake": Source("lake", str(tmp_path))}))
    )
    assert collect_sorted_tuples(
        clean_df, "guid", "response_date", "is_accepted", "source_file"
    ) == [(name, timestamp, 1, f"{name} b.parquet") for name in schema_variants]


@pytest.mark.parametrize(("key_type", "key"), [("string", "2"), ("int", 2)])
def test_read_table_includes_column_added_in_later_file(spark, tmp_path, key_type, key):
    write_parquet(tmp_path / "week=1/a.parquet", "guid string", [("1",)])
    write_parquet(
        tmp_path / "week=2/a.parquet",
        f"guid {key_type}, actioned_vod__c string",
        [(key, "1")],
    )
    df = read_table(spark, str(tmp_path))
    assert collect_sorted_tuples(df, "guid", "week", "actioned_vod__c") == [
        ("1", 1, None),
        ("2", 2, "1"),
    ]


@pytest.mark.parametrize("kind", ["lake", "table", "mixed folder"])
def test_task_based_read_above_file_limit_matches_direct_scan(
    spark, tmp_path, monkeypatch, kind
):
    timestamp = datetime(2025, 3, 9, 2, 30, 0, 123_456)
    rows_by_schema = {
        "guid string, seen timestamp, flag boolean, `note.1` array<int>": [
            ("a", timestamp, True, [1]),
            (None,) * 4,
        ],
        "seen timestamp_ntz, flag double, guid int, row_no int": [
            (timestamp, 1.0, 7, 40),
            (timestamp, 1e10, 8, None),
        ],
    }
    for day in ("2025-01-06", "2025-01-13"):
        for i, (schema, rows) in enumerate(rows_by_schema.items()):
            write_parquet(
                tmp_path / f"generated_date={day}/100% é{i}.parquet", schema, rows
            )
    if kind == "mixed folder":
        (tmp_path / "a.txt").write_text("guid|flag\ntext|1\n")

    def read_source():
        if kind == "mixed folder":
            return read_folder(spark, tmp_path, recursive=True)
        return {"lake": read_lake, "table": read_table}[kind](spark, str(tmp_path))

    direct_scan_df = read_source()
    monkeypatch.setattr(parquet, "MAX_NAMED_FILES", 3)
    task_read_df = read_source()
    assert not any(tmp_path.name in uri for uri in task_read_df.inputFiles())
    assert task_read_df.dtypes == direct_scan_df.dtypes
    assert_same_rows(task_read_df, direct_scan_df)


def test_rejects_too_many_distinct_schemas(spark, tmp_path, monkeypatch):
    write_parquet(tmp_path / "a.parquet", "guid string", [("1",)])
    write_parquet(tmp_path / "b.parquet", "guid int", [(2,)])
    for limit_name in ("MAX_NAMED_FILES", "MAX_LAYOUTS"):
        monkeypatch.setattr(parquet, limit_name, 1)
    with pytest.raises(InputError, match="over 1 layouts"):
        read_extracts(spark, [str(tmp_path)])


def test_read_lake_includes_only_data_files_in_period(spark, lake_dir):
    assert collect_sorted_tuples(read_lake(spark, lake_dir, JANUARY)) == [
        (None, date(2025, 1, 1), "a.parquet", 2),
        ("first", date(2025, 1, 1), "a.parquet", 1),
        ("first", date(2025, 1, 1), "a.parquet", 3),
        ("last", date(2025, 1, 31), "a.parquet", 1),
        ("nested", date(2025, 1, 1), "b 1.parquet", 1),
    ]


def test_period_without_files_raises_on_read_but_stages_empty_result(
    spark, lake_dir, output
):
    for month in (5, 6):
        period = Period(date(2025, month, 1), date(2025, month, 28))
        with pytest.raises(NoFilesError):
            read_lake(spark, lake_dir, period)
        assert lake.stage(lake_dir, output, period).isEmpty()
    with pytest.raises(InputError, match="does not exist"):
        lake.stage(f"{lake_dir}/mistyped", output)


def test_staging_and_compaction_preserve_rows_without_modifying_lake(
    spark, lake_dir, output
):
    initial_mtimes = get_file_mtimes(lake_dir)
    assert_same_rows(
        lake.stage(lake_dir, output, JANUARY), read_lake(spark, lake_dir, JANUARY)
    )
    lake.compact(lake_dir, output)
    assert collect_sorted_tuples(lake.compact(lake_dir, output, JANUARY)) == [
        (date(2024, 12, 31), 1, 1, 1, 0, 1, 1),
        (date(2025, 1, 1), 2, 4, 2, 1, 3, 1),
        (date(2025, 1, 31), 1, 1, 1, 0, 1, 1),
    ]
    assert_same_rows(
        read_lake(spark, output.path(lake.COMPACTED_LAKE)), read_lake(spark, lake_dir)
    )
    assert get_file_mtimes(lake_dir) == initial_mtimes


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_lookups_are_read_as_strings_in_file_order(spark, tmp_path, encoding):
    path = tmp_path / "lookup.csv"
    path.write_bytes(
        '"code",unused,name\r\n0042,x,"Türkiye, ""TR"""\r\nNA,x,\r\n 7 ,x,""\r\n'.encode(
            encoding
        )
    )
    lookup_df = read_lookup(spark, str(path), ["code", "name"])
    assert collect_sorted_tuples(lookup_df) == [
        (1, "0042", 'Türkiye, "TR"'),
        (2, "NA", None),
        (3, " 7 ", ""),
    ]


def test_missing_lookup_or_column_raises_descriptive_error(spark, tmp_path):
    path = tmp_path / "owners.csv"
    config = Config(
        paths=Paths(owners=str(path), type_map=str(tmp_path / "absent.csv"))
    )
    assert Inputs(spark, config).type_map is None
    with pytest.raises(InputError, match="owners.csv does not exist"):
        Inputs(spark, config).owners.collect()
    path.write_text("country_code,owner_name,owner_email,cc_emails\n")
    with pytest.raises(InputError, match="role"):
        Inputs(spark, config).owners.collect()


def test_distributed_listing_matches_spark_file_index(spark, tmp_path, monkeypatch):
    sizes = {
        "empty é.txt": 0,
        "reports/G B/deck+1 100%.pptx": 5,
        "_day=1/a/b/c/[deep]": 1,
    }
    sizes |= {f"wide/{i}/file": i for i in range(1, 30)}
    for name, size in (
        sizes | {"_temporary/a": 1, "wide/.crc": 1, "_SUCCESS": 0}
    ).items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(bytes(size))
        os.utime(tmp_path / name, (1e9, 1e9))
    expected = sorted(
        (name, size, datetime(2001, 9, 9, 1, 46, 40)) for name, size in sizes.items()
    )
    listing_df = list_objects(spark, f"{tmp_path}/")
    assert collect_sorted_tuples(listing_df) == expected
    assert not any(tmp_path.name in uri for uri in listing_df.inputFiles())
    assert collect_sorted_tuples(
        list_objects(spark, str(tmp_path), recursive=False), "object_key"
    ) == [("empty é.txt",)]

    monkeypatch.setattr(stores, "is_reachable", lambda *_: False)
    expected_from_file_index = [
        (name, size, mtime if size else None) for name, size, mtime in expected
    ]
    assert (
        collect_sorted_tuples(list_objects(spark, str(tmp_path)))
        == expected_from_file_index
    )
