"""Write web pages to WARC archives, deduplicating payloads with revisit records, and read possibly corrupt archives."""

import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heedwise.filesystem import literal_path
from heedwise.llm import store
from heedwise.llm.batches import map_partitions, whole_text
from heedwise.llm.warc_format import (
    Entry,
    RangeReader,
    compress_record,
    recover_records,
)
from heedwise.operators.groups import max_row_per_group
from heedwise.operators.joins import salted_join
from heedwise.session import get_shuffle_partitions
from heedwise.workspace import spill

MIN_REVISIT_BYTES = 100
ARCHIVE_BYTES = 256 * 1024 * 1024
READ_AHEAD_BYTES = 4 * 1024 * 1024
COMPRESSION_LEVEL = 4

# Spark's size limit for a single value.
MAX_RECORD_BYTES = (1 << 31) - 16

QUARANTINED = "quarantined"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

ARCHIVE_SCHEMA = "archive string, records long, bytes long"
ENTRY_SCHEMA = (
    "archive string, offset long, length long, record_type string, problem string, "
    "within_member struct<offset: long, length: long>, record_id string, "
    "refers_to_record string, target_uri string, date string, page_id long, payload binary"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to a new or empty folder and return the manifest.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written
    as the response and the rest as revisits. Duplicates are found by aggregating digests only, so a heavily
    duplicated page costs one row per task.

    Null html is written as empty and a null url as ``about:blank``. Duplicate rows produce duplicate records, a
    page with a null id is never a revisit target, other columns are ignored, and empty input produces no archives.
    Pages of any size can be written and read back, using a few times their size in memory.

    The manifest is also saved under ``_archives`` and is the source of truth: an executor lost mid-write may
    leave an orphan file that the manifest does not list.
    """
    folder = store.to_absolute_location(folder)
    store.require_empty_dir(folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    captures = pages.select(
        F.col("page_id").cast("long"),
        whole_text("url").alias("url"),
        whole_text("html").cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))

    duplicates = (
        captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original"), F.count("*").alias("pages"))
        .filter("pages > 1")
    )
    records = salted_join(
        captures, spill(duplicates), ["digest"], "page_id", "left", size="pages"
    ).select("page_id", "url", "payload", "digest", F.nullif("original", "page_id"))
    manifest = map_partitions(
        records, partial(_write_partition, folder, date, archive_bytes), ARCHIVE_SCHEMA
    )
    manifest.write.parquet(f"{folder}/_archives/list")
    return load_archive_manifest(pages.sparkSession, folder)


def load_archive_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Load the manifest of archives written to a folder by :func:`write_archives`."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(
        literal_path(f"{folder}/_archives/list")
    )


def find_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list ``.warc`` and ``.warc.gz`` paths in an ``archive`` column, without opening the files."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )
    return reader.load(literal_path(folder)).select(F.col("path").alias("archive"))


def read_archives(
    archives: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read each ``archive`` into one row per valid record and one per corrupt byte range.

    Corrupt ranges have the ``record_type`` ``quarantined``; see :func:`get_quarantined_ranges`. ``payload`` is the
    raw record block without its HTTP header. Each file is streamed by a single task, and empty files produce no rows.
    """
    num_tasks = get_shuffle_partitions(archives.sparkSession)
    return map_partitions(
        archives.select("archive").repartition(num_tasks),
        partial(_read, max_record_bytes),
        ENTRY_SCHEMA,
    )


def build_catalog(entries: DataFrame) -> DataFrame:
    """Materialize the output of :func:`read_archives`, replacing each payload with its size and SHA-256 digest."""
    metadata_cols = {
        "payload_bytes": F.length("payload").cast("long"),
        "payload_digest": F.sha2("payload", 256),
    }
    return spill(entries.withColumns(metadata_cols).drop("payload"))


def get_quarantined_ranges(entries: DataFrame) -> DataFrame:
    """Return the skipped byte ranges, each with its first validation error.

    For corrupt content inside a valid gzip member, ``within_member`` gives the range in the decompressed content.
    """
    return entries.filter(F.col("problem").isNotNull()).select(
        "archive", "offset", "length", "within_member", "problem"
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return the responses and revisits from :func:`build_catalog`, resolving each revisit to its original response.

    Revisits get the original's payload size, digest and page id (``refers_to``), or nulls if it is missing.
    """
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type")
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'").select(
        "page_id", "record_type", "refers_to_record"
    )

    referenced = responses.selectExpr(
        "record_id AS refers_to_record",
        "page_id AS refers_to",
        "payload_bytes",
        "payload_digest",
    ).join(revisits.groupBy("refers_to_record").count(), "refers_to_record")
    originals = spill(
        max_row_per_group(
            referenced, ["refers_to_record"], ["payload_digest", "refers_to"]
        )
    )
    resolved = salted_join(
        revisits, originals, ["refers_to_record"], "page_id", "left", size="count"
    )
    return responses.select(
        *columns, F.lit(None).cast("long").alias("refers_to")
    ).union(resolved.select(*columns, "refers_to"))


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}').urn}>"


def _build_gzip_member(
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    digest: str,
    original_id: int | None,
) -> bytes:
    fields = {
        "WARC-Type": "response" if original_id is None else "revisit",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="%/:?#[]@!$&'()*+,;=") or "about:blank",
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if original_id is None:
        return compress_record(fields, http_header + payload, COMPRESSION_LEVEL)
    fields |= {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(original_id, digest),
    }
    return compress_record(fields, http_header, COMPRESSION_LEVEL)


def _write_partition(
    folder: str, date: str, archive_bytes: int, records: Iterator[tuple]
) -> Iterator[tuple]:
    task = TaskContext.get()
    members = (_build_gzip_member(date, *record) for record in records)
    for file_index, first_member in zip(count(), members):
        archive = f"{folder}/pages-{task.partitionId():06d}-{task.taskAttemptId()}-{file_index:04d}.warc.gz"
        num_records = num_bytes = 0
        with store.open_output(archive) as output:
            for member in chain([first_member], members):
                num_records, num_bytes = num_records + 1, num_bytes + output.write(
                    member
                )
                if num_bytes >= archive_bytes:
                    break
        yield archive, num_records, num_bytes


def _read(max_record_bytes: int, archives: Iterator[tuple]) -> Iterator[tuple]:
    for (archive,) in archives:
        with store.open_input(archive) as file:
            for entry in recover_records(_make_buffered_reader(file), max_record_bytes):
                yield archive, *_entry_to_row(entry)


def _make_buffered_reader(file: pa.NativeFile) -> RangeReader:
    """Return a reader with a read-ahead buffer, to avoid many small requests to an object store."""
    start, buffer, file_size = 0, b"", file.size()

    def read(size: int, offset: int) -> bytes:
        nonlocal start, buffer
        if offset < start or min(offset + size, file_size) > start + len(buffer):
            start = min(offset, file_size)
            buffer = file.read_at(
                min(max(size, READ_AHEAD_BYTES), file_size - start), start
            )
        return buffer[offset - start : offset - start + size]

    return read


def _entry_to_row(entry: Entry) -> tuple:
    get_field, payload = entry.fields.get, entry.block
    if get_field("content-type", "").lower().startswith("application/http"):
        separator = re.search(rb"\r?\n\r?\n", payload)
        payload = payload[separator.end() :] if separator else b""
    page_id = (
        int(get_field("warc-page-id"))
        if re.fullmatch("-?[0-9]{1,19}", get_field("warc-page-id", ""))
        else None
    )
    return (
        entry.offset,
        entry.length,
        get_field("warc-type", QUARANTINED),
        entry.problem,
        entry.within,
        *map(
            get_field,
            ("warc-record-id", "warc-refers-to", "warc-target-uri", "warc-date"),
        ),
        page_id if page_id is not None and -(1 << 63) <= page_id < 1 << 63 else None,
        payload,
    )
