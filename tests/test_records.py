"""Test quoting, encodings and delimiters against pandas and the csv module, using synthetic edge-case files."""

import codecs
import csv
import io
import logging
import random
from itertools import pairwise

import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import settings as examples
from hypothesis import strategies as st

from heedwise.config import Config, Dialect, Source
from heedwise.errors import InputError
from heedwise.sources import text_files
from heedwise.sources.files import read_files
from heedwise.sources.inputs import Inputs
from heedwise.sources.records import compute_quote_states
from tests.support import settings, collect_sorted_tuples

# Characters whose bytes include a line feed, carriage return, quote or pipe in one of the encodings.
EDGE_CASE_CHARS = "ポ表上不ਊ਀ഀĢ😊\U00012800"
ENCODINGS = [
    "utf-8-sig",
    "utf-16",
    "utf-16-be",
    "utf-32",
    "shift_jis",
    "gb18030",
    "cp500",
]


def read(spark, folder, dialect=Dialect(), block_bytes=1 << 20):
    with settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        return read_files(spark, Source("files", str(folder), "*"), dialect)


def collect_in_source_order(df, *columns):
    return [
        record[2:]
        for record in collect_sorted_tuples(df, "source_file", "row_no", *columns)
    ]


def drop_unencodable_chars(text, encoding):
    return text.encode(encoding, "ignore").decode(encoding)


@examples(max_examples=500, deadline=None, database=None)
@given(st.lists(st.text('a|"', max_size=7), min_size=1, max_size=8), st.booleans())
def test_record_boundaries_match_csv_module(lines, starts_in_quotes):
    reader = csv.reader(
        ['"' * starts_in_quotes + lines[0], *lines[1:], "last"], delimiter="|"
    )
    end_lines = {reader.line_num for _ in reader}
    in_quotes = compute_quote_states(
        pa.array(f"{line}\n" for line in lines), Dialect()
    )[int(starts_in_quotes)]
    assert in_quotes.tolist() == [
        line_no not in end_lines for line_no in range(1, len(lines) + 1)
    ]


@examples(max_examples=300, deadline=None, database=None)
@given(
    st.text(f"a\r\n{EDGE_CASE_CHARS}"),
    st.sampled_from(ENCODINGS),
    st.sampled_from([4, 12]),
    st.sampled_from([5, 64]),
)
def test_file_blocks_contain_each_line_exactly_once(
    tmp_path_factory, text, encoding, block_bytes, chunk_bytes
):
    path = tmp_path_factory.getbasetemp() / "lines.txt"
    text = drop_unencodable_chars(text, encoding)
    size = path.write_bytes(text.encode(encoding))
    file = text_files.TextFile(path.as_uri(), encoding)
    blocks = pairwise([*map(file.line_start, range(0, size, block_bytes)), size])
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(text_files, "CHUNK_BYTES", chunk_bytes)
        actual = [
            line
            for block in blocks
            for lines in file.lines(*block)
            for line in lines.to_pylist()
        ]
    assert actual == io.StringIO(text, newline="").readlines()


@pytest.mark.parametrize("block_bytes", [1, 28, 1 << 20])
def test_unescaped_quotes_with_multiline_fields_match_pandas(
    spark, tmp_path, block_bytes
):
    rng = random.Random(8)
    fields = [
        '5" tall',
        "ok",
        '"two\nlines"',
        '"\r\n|""\r"',
        'a""b"',
        '"closed"early"',
        '"\n"',
        '"|\n|"',
        "NA",
        '""',
    ]
    lines = [
        "|".join(["key", *rng.choices(fields, k=rng.randint(1, 3))]) for _ in range(150)
    ]
    text = 'id|reason|note\n1|5" tall\n2|ok\n3|6" wide\n4|"two\nlines"\n'
    text += "".join(line + rng.choice(["\n", "\r\n", "\r", "\n\n"]) for line in lines)
    (tmp_path / "a.txt").write_bytes(text.encode())
    expected = pd.read_csv(
        tmp_path / "a.txt", sep="|", dtype=str, on_bad_lines="skip"
    ).replace({float("nan"): None})
    actual = collect_in_source_order(
        read(spark, tmp_path, block_bytes=block_bytes), *expected.columns
    )
    assert [reason for _, reason, _ in actual[:4]] == [
        '5" tall',
        "ok",
        '6" wide',
        "two\nlines",
    ]
    assert actual == list(expected.itertuples(index=False))


def test_per_source_encodings_and_separators_round_trip(spark, tmp_path):
    rng, sources, expected = random.Random(9), {}, []
    separators = {
        "gb18030": "<|>",
        "iso2022_jp": ",",
        "shift_jis": "|",
        "utf-16": "\t",
        "utf-32": "¦",
        "utf-8": ";;",
    }
    for encoding, separator in separators.items():
        alphabet = drop_unencodable_chars(f"{EDGE_CASE_CHARS}x;|<>\t\r\n'", encoding)
        rows = [
            ("key", *("".join(rng.choices(alphabet, k=4)) for _ in "ab"))
            for _ in range(60)
        ]
        expected += rows

        def quote_if_needed(value):
            needs_quotes = value[0] == "'" or {*value} & {*separator, "\r", "\n"}
            return "'{}'".format(value.replace("'", "''")) if needs_quotes else value

        text = "\r\n".join(
            separator.join(map(quote_if_needed, row))
            for row in [("the\nkey", "a", "b"), *rows]
        )
        data = (
            codecs.BOM_UTF16_BE + text.encode("utf-16-be")
            if encoding == "utf-16"
            else text.encode(encoding)
        )
        (tmp_path / encoding).write_bytes(data)
        sources[encoding] = Source(
            "files", str(tmp_path), encoding, dialect=Dialect(separator, "'", encoding)
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 50}):
        df = Inputs(spark, Config(sources=sources)).snapshots
    assert collect_in_source_order(df, "the\nkey", "a", "b") == expected


def test_field_can_span_many_chunks(spark, tmp_path):
    long_text = 'a "" in every line\r\n' * 200_000
    (tmp_path / "a.txt").write_bytes(
        f'a|b\nfirst|row\n"{long_text}"|{"x" * 10**6}\nlast|row'.encode("utf-16")
    )
    actual = collect_in_source_order(
        read(spark, tmp_path, Dialect(encoding="utf-16")), "a", "b"
    )
    assert actual == [
        ("first", "row"),
        (long_text.replace('""', '"'), "x" * 10**6),
        ("last", "row"),
    ]


def test_unclosed_quote_does_not_consume_subsequent_rows(spark, tmp_path, caplog):
    (tmp_path / "a.txt").write_text('a|b\n"two\nlines"|1\n"cut off|2\nnext|3\nlast|4')
    with caplog.at_level(logging.WARNING):
        actual = collect_sorted_tuples(
            read(spark, tmp_path, block_bytes=8), "row_no", "a"
        )
    assert actual == [(2, "two\nlines"), (4, '"cut off'), (5, "next"), (6, "last")]
    assert "never closed, the first in line 4 of a.txt" in caplog.text
    with pytest.raises(InputError, match="never closed"):
        read(spark, tmp_path, Dialect(on_bad_lines="error"))


@pytest.mark.usefixtures("not_installed")
def test_text_export_preserves_lineage_columns(spark, tmp_path):
    (tmp_path / "a.txt").write_text(
        "row_no|guid|source_file|generated_date\n10|kept|NA|2025-01-06\n"
    )
    (tmp_path / "b.txt").write_text("guid\nnew\n")
    assert collect_sorted_tuples(
        read(spark, tmp_path).selectExpr(
            "guid", "year(generated_date)", "source_file", "row_no"
        )
    ) == [
        ("kept", 2025, "NA", 10),
        ("new", None, "b.txt", 2),
    ]


@examples(max_examples=300, deadline=None, database=None)
@given(
    st.binary(max_size=30),
    st.sampled_from(["utf-8", "utf-16-le", "shift_jis", "gb18030", "cp1252"]),
)
def test_file_is_garbled_iff_strict_decoding_fails(
    tmp_path_factory, random_bytes, encoding
):
    path = tmp_path_factory.getbasetemp() / "noise.txt"
    data = "a".encode(encoding) + random_bytes
    path.write_bytes(data)
    file = text_files.TextFile(path.as_uri(), encoding)
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(text_files, "CHUNK_BYTES", 5)
        actual = "".join(line for lines in file.lines() for line in lines.to_pylist())
    assert actual == data.decode(encoding, "replace")
    assert file.is_garbled == (actual != data.decode(encoding, "ignore"))


@pytest.mark.parametrize(
    ("encoding", "multiline"),
    [("utf-8", False), ("cp1252", False), ("shift_jis", True)],
)
def test_undecodable_bytes_are_logged_without_dropping_records(
    spark, tmp_path, caplog, encoding, multiline
):
    (tmp_path / "a.txt").write_bytes(
        "guid\nalready replaced: \ufffd\n".encode(encoding, "ignore")
    )
    (tmp_path / "b.txt").write_bytes(b"guid\n" + (b"fine\n" * 30 + b"caf\x81 \n") * 2)
    with caplog.at_level(logging.WARNING):
        actual = collect_in_source_order(
            read(spark, tmp_path, Dialect(encoding=encoding, multiline=multiline), 100),
            "guid",
        )
    assert actual[1:] == ([("fine",)] * 30 + [("caf\ufffd ",)]) * 2
    assert (
        f"1 files have bytes that are not {encoding}, the first in line 32 of b.txt"
        in caplog.text
    )


def test_strict_dialect_rejects_undecodable_bytes(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("guid\ncafé\n".encode("latin-1"))
    with pytest.raises(InputError, match="not utf-8, the first in line 2 of a.txt"):
        read(spark, tmp_path, Dialect(encoding="utf-8", on_bad_lines="error"))
