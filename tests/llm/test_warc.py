"""Tests for reading and writing WARC files, using synthetic pages and deliberately corrupted archives."""

import base64
import gzip
import hashlib
import random
from http.client import parse_headers
from itertools import accumulate, pairwise
from pathlib import Path

import pytest

from heedwise.llm import queries, warc, warc_format
from heedwise.llm.warc_format import CHUNK_BYTES, compress_record, recover_records
from tests.llm.support import generate_text, with_extra_columns
from tests.support import assert_matches_sql, table, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"
BLOCKS = [generate_text(30, seed).encode() for seed in range(4)]


def member(block):
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:example:1>",
        "WARC-Date": "2025-01-01T00:00:00Z",
    }
    return compress_record(headers, block, 6)


def plain(block):
    return gzip.decompress(member(block))


def read_warc_entries(data, max_record_bytes=10**6):
    return list(
        recover_records(
            lambda size, offset: data[offset : offset + size], max_record_bytes
        )
    )


def read_blocks_or_errors(data, **options):
    return [
        entry.problem or entry.block for entry in read_warc_entries(data, **options)
    ]


@pytest.mark.parametrize("written", [member, plain])
def test_corruption_is_isolated_to_one_record_and_entries_cover_all_bytes(written):
    records = list(map(written, BLOCKS))
    archive = b"".join(records)
    for index, (start, end) in enumerate(
        pairwise(accumulate(map(len, records), initial=0))
    ):
        other_blocks = BLOCKS[:index] + BLOCKS[index + 1 :]
        for pos in range(start, end):
            flipped = archive[:pos] + bytes([archive[pos] ^ 0x55]) + archive[pos + 1 :]
            truncated = archive[:pos] + archive[end:]
            for corrupted in (flipped, truncated):
                entries = read_warc_entries(corrupted)
                assert [entry.block for entry in entries if not entry.problem] in (
                    BLOCKS,
                    other_blocks,
                )
                boundaries = list(
                    accumulate((entry.length for entry in entries), initial=0)
                )
                assert boundaries == [
                    *(entry.offset for entry in entries),
                    len(corrupted),
                ]


def test_reports_reason_for_each_validation_failure():
    valid_block, record = BLOCKS[0], plain(b"payload")
    records_by_error = {
        "bad header": record.replace(b"WARC-Date", b"Date"),
        "bad length": record.replace(b"Content-Length: 7", b"Content-Length: 9"),
        "bad digest": record.replace(b"payload", b"PAYLOAD"),
        "too large": record.replace(
            b"Content-Length: 7", b"Content-Length: 99999999999"
        ),
        "bad compression": member(b"payload")[:-8] + bytes(8),
    }
    for error, corrupted in records_by_error.items():
        assert read_blocks_or_errors(corrupted + member(valid_block)) == [
            error,
            valid_block,
        ]
    for serialize in (member, plain):
        assert read_blocks_or_errors(
            serialize(valid_block) + serialize(valid_block)[:-9]
        ) == [valid_block, "truncated"]
    assert read_blocks_or_errors(b"") == []


@pytest.mark.parametrize("written", [member, plain])
def test_resyncs_across_chunk_boundaries_and_false_record_markers(written):
    for size in range(CHUNK_BYTES - 12, CHUNK_BYTES + 2):
        garbage = b"\x1f\x8b\x08 WARC/1.1\r\n" + random.Random(size).randbytes(size - 8)
        skipped_range, record = read_warc_entries(garbage + written(b"found"))
        assert (skipped_range.offset, skipped_range.length, record.block) == (
            0,
            len(garbage),
            b"found",
        )


def test_does_not_parse_records_nested_in_payload():
    nested_records = plain(b"inner") + member(b"inner")
    assert read_blocks_or_errors(plain(nested_records) + member(nested_records)) == [
        nested_records,
        nested_records,
    ]


def test_reads_archives_from_other_writers():
    digest = base64.b32encode(hashlib.sha1(b"old").digest())
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n\t<urn:example:2>\r\nWARC-Date: 2009-01-01\r\n"
    (entry,) = read_warc_entries(
        header
        + b"WARC-Block-Digest: sha1:%s\r\nContent-Length: 3\r\n\r\nold\r\n\r\n" % digest
    )
    assert (entry.block, entry.fields["warc-record-id"]) == (b"old", "<urn:example:2>")

    single_member_gzip = gzip.compress(b"".join(map(plain, BLOCKS * 50)))
    assert (
        read_blocks_or_errors(single_member_gzip, max_record_bytes=1000) == BLOCKS * 50
    )


@pytest.mark.parametrize("level", [0, 6])
def test_recovers_records_before_corruption_in_single_member_gzip(monkeypatch, level):
    monkeypatch.setattr(warc_format, "KEPT_CONTENT_BYTES", 1000)
    blocks = [generate_text(30, seed).encode() for seed in range(300)]
    archive = gzip.compress(b"".join(map(plain, blocks)), level)
    for corrupted in (archive[:-20], archive[:-8] + bytes(8)):
        entries = read_warc_entries(corrupted)
        assert [entry.block for entry in entries if not entry.problem] in (
            blocks[:-1],
            blocks,
        )
        assert sum(entry.length for entry in entries) == len(corrupted)


def test_reports_range_of_invalid_bytes_within_gzip_member():
    valid_records = b"".join(map(plain, BLOCKS))
    entries = read_warc_entries(gzip.compress(valid_records + b"junk" + valid_records))
    assert [entry.block for entry in entries] == [*BLOCKS, None, *BLOCKS]
    assert entries[len(BLOCKS)].within == (len(valid_records), 4)


def test_reader_matches_independent_parser(spark, tmp_path):
    pages = [
        (page_id, f"https://example.com/{page_id}", generate_text(40, page_id % 3))
        for page_id in range(7)
    ]
    entries_df = warc.read_archives(
        warc.write_archives(table(spark, PAGES_SCHEMA, pages), str(tmp_path))
    )
    expected = []
    for path in tmp_path.glob("*.warc.gz"):
        with gzip.open(path) as stream:
            while stream.readline() == b"WARC/1.1\r\n":
                headers = parse_headers(stream)
                payload = stream.read(int(headers["Content-Length"])).partition(
                    b"\r\n\r\n"
                )[2]
                assert stream.read(4) == b"\r\n\r\n"
                expected.append(
                    (
                        headers["WARC-Target-URI"],
                        headers["WARC-Type"],
                        headers["WARC-Refers-To"],
                        payload,
                    )
                )
    assert len(expected) == len(pages)
    assert collect_sorted_tuples(
        entries_df, "target_uri", "record_type", "refers_to_record", "payload"
    ) == sorted(expected)


def test_edge_case_pages_round_trip(spark, tmp_path):
    small_html = "é" * 49 + "x"
    large_html = "é" * 50
    long_html = generate_text(200_000, "long") + "\r\n\r\nWARC/1.1\r\n"
    pages = [
        (None, "https://example.com/no id", "unique", "response", None),
        (1, None, None, "response", None),
        (2, "https://example.com/\r\nWARC-Type: forged", "", "response", None),
        (3, "", small_html, "response", None),
        (4, "", small_html, "response", None),
        (5, "", large_html, "response", None),
        (6, "", large_html, "revisit", 5),
        (6, "", large_html, "revisit", 5),
        (7, "https://example.com/" + "long/" * 300_000, long_html, "response", None),
    ]
    pages_df = with_extra_columns(
        table(spark, PAGES_SCHEMA, [page[:3] for page in pages[::-1]]),
        "payload",
        "digest",
        "original",
    )
    entries_df = warc.read_archives(
        warc.write_archives(pages_df, str(tmp_path), archive_bytes=1000)
    )
    assert collect_sorted_tuples(
        warc.resolve_revisits(warc.build_catalog(entries_df))
    ) == [
        (
            page_id,
            len(payload := (html or "").encode()),
            hashlib.sha256(payload).hexdigest(),
            *expected_fields,
        )
        for page_id, _, html, *expected_fields in pages
    ]
    archives = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("*.warc.gz")
    ]
    assert len(archives) > 1 and b"".join(archives).count(large_html.encode()) == 1


def test_corrupt_response_is_quarantined_and_its_revisit_is_unresolved(spark, tmp_path):
    pages_df = table(
        spark, PAGES_SCHEMA, [(1, "", "x" * 100), (2, "", "x" * 100), (3, "", "later")]
    ).coalesce(1)
    archive_path = Path(
        warc.write_archives(pages_df, str(tmp_path / "my crawl")).first().archive
    )
    archive_path.write_bytes(archive_path.read_bytes()[20:])

    catalog_df = warc.build_catalog(
        warc.read_archives(warc.find_archives(spark, str(tmp_path)))
    )
    assert collect_sorted_tuples(
        warc.get_quarantined_ranges(catalog_df), "offset", "problem"
    ) == [(0, "bad header")]
    assert collect_sorted_tuples(
        warc.resolve_revisits(catalog_df), "page_id", "payload_bytes"
    ) == [(2, None), (3, 5)]


def test_archived_sample_pages_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.archived_pages(spark, str(data_dir)),
        queries.ARCHIVED_PAGES_SQL,
        data_dir,
    )
