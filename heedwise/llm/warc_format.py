"""Serialize WARC 1.1 records (ISO 28500) and recover valid records from corrupt files."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from functools import partial
from typing import NamedTuple

CHUNK_BYTES = 1 << 16

# Gzip members with more content than this are decompressed a second time instead of being buffered.
KEPT_CONTENT_BYTES = 1 << 25

_GZIP_MAGIC = b"\x1f\x8b\x08"
_START_MARKER_PATTERN = re.compile(re.escape(_GZIP_MAGIC) + rb"|WARC/\d\.\d\d?\r\n")
_MAX_START_MARKER_BYTES = len(b"WARC/0.18\r\n")
_HEADER_FIELDS_PATTERN = rb"WARC/\d\.\d\d?\r\n((?:[!-9;-~]++:[^\x00-\x08\r\n]*+\r\n(?:[ \t][^\r\n]*+\r\n)*+)*+)"
_HEAD = re.compile(_HEADER_FIELDS_PATTERN + rb"\r\n")
_UNFINISHED_HEAD = re.compile(_HEADER_FIELDS_PATTERN + rb"[^\x00-\x08\r\n]*+\r?\Z")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")

# read(size, offset) returns `size` bytes starting at `offset`, or fewer at EOF.
RangeReader = Callable[[int, int], bytes]


class Entry(NamedTuple):
    """A record with lowercase field names, or a skipped byte range (gap) with the reason in ``problem``.

    For compressed entries, ``offset`` and ``length`` cover the whole gzip member, and ``within`` is the entry's
    range in the decompressed content. A record recovered from a corrupt member has length 0, because its bytes
    belong to the gap that follows it.
    """

    offset: int
    length: int
    fields: Mapping[str, str] = {}
    block: bytes | None = None
    problem: str | None = None
    within: tuple[int, int] | None = None


class CorruptRecordError(Exception):
    """A validation failure, identified by the message. ``rescued`` holds records recovered before the corruption."""

    def __init__(self, problem: str, recovered: Iterable[Entry] = ()) -> None:
        super().__init__(problem)
        self.rescued = recovered


def compress_record(fields: Mapping[str, object], block: bytes, level: int) -> bytes:
    """Compress a record as a separate gzip member to isolate corruption. Fields set to None are omitted."""
    block_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, **block_fields}.items()
        if value is not None
    ]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        b"".join([header, _BLANK_LINE, block, _BLANK_LINE]), level, wbits=31
    )


def recover_records(read: RangeReader, max_record_bytes: int) -> Iterator[Entry]:
    """Yield the valid records of a plain or compressed file, and the gaps between them, in order.

    After a validation failure, scanning resumes at the next byte and looks for a gzip member or version line that
    passes all checks. Adjacent failures are merged into one gap that reports the first error. Every byte belongs
    to a gap or a record. Memory usage scales with the largest record; records whose block exceeds
    ``max_record_bytes`` are reported as gaps.
    """
    # Deflate stores some data uncompressed, so the scan may find an already recovered record again.
    recovered_ids = set()
    for entry in _scan_entries(
        read, partial(_parse_member_or_record, max_record_bytes)
    ):
        if not entry.length:
            recovered_ids.add(entry.fields["warc-record-id"])
        if entry.within or entry.fields.get("warc-record-id") not in recovered_ids:
            yield entry
        else:
            yield Entry(entry.offset, entry.length, problem="already rescued")


def _scan_entries(read: RangeReader, parse: Callable) -> Iterator[Entry]:
    offset, gap_start, problem = 0, 0, None
    while read(1, offset):
        try:
            length, entries = parse(read, offset)
        except CorruptRecordError as error:
            yield from error.rescued
            if problem is None:
                gap_start, problem = offset, str(error)
            offset = _find_next_start(read, offset + 1)
            continue
        if problem:
            yield Entry(gap_start, offset - gap_start, problem=problem)
        yield from entries
        offset, problem = offset + length, None
    if problem:
        yield Entry(gap_start, offset - gap_start, problem=problem)


def _find_next_start(read: RangeReader, offset: int) -> int:
    while True:
        chunk = read(CHUNK_BYTES, offset)
        if marker := _START_MARKER_PATTERN.search(chunk):
            return offset + marker.start()
        if len(chunk) < CHUNK_BYTES:
            return offset + len(chunk)
        offset += CHUNK_BYTES - _MAX_START_MARKER_BYTES


def _parse_member_or_record(
    max_record_bytes: int, read: RangeReader, offset: int
) -> tuple[int, Iterable[Entry]]:
    """Parse a plain record, or check a gzip member's checksum and then scan its content like a plain file."""
    if read(len(_GZIP_MAGIC), offset) != _GZIP_MAGIC:
        return _parse_record(max_record_bytes, read, offset)
    chunks, size, length, problem = [], 0, 0, None
    try:
        for length, chunk in _inflate(read, offset):
            size += len(chunk)
            chunks += [chunk] * (size <= KEPT_CONTENT_BYTES)
    except CorruptRecordError as error:
        problem = str(error)
    content = _SeekableStream(
        (
            iter(chunks)
            if size <= KEPT_CONTENT_BYTES
            else _inflate_until_error(read, offset)
        ),
        size,
    )
    entries = (
        entry._replace(
            offset=offset,
            length=0 if problem else length,
            within=(entry.offset, entry.length),
        )
        for entry in _scan_entries(
            content.read, partial(content.next_record, max_record_bytes)
        )
    )
    if problem or not size:
        raise CorruptRecordError(
            problem or "empty member",
            filter(partial(_is_recoverable, problem, size), entries),
        )
    return length, entries


def _is_recoverable(problem: str, content_bytes: int, entry: Entry) -> bool:
    """Return whether a record from a corrupt gzip member can be trusted.

    It must be valid and followed by more content. Unless the member is only truncated, it also needs a verified digest.
    """
    has_digest = _parse_block_digest(entry.fields)[0] in _DIGEST_ALGORITHMS
    return (
        not entry.problem
        and sum(entry.within) < content_bytes
        and (has_digest or problem == "truncated")
    )


def _inflate(read: RangeReader, offset: int) -> Iterator[tuple[int, bytes]]:
    """Decompress a gzip member, yielding (compressed bytes consumed so far, chunk) pairs."""
    inflater, consumed = zlib.decompressobj(wbits=31), 0
    while not inflater.eof:
        data, snapshot = read(CHUNK_BYTES // 4, offset + consumed), inflater.copy()
        try:
            chunk = inflater.decompress(data, 16 * CHUNK_BYTES)
        except zlib.error as error:
            # A failed call discards its partial output, so replay the input one byte at a time to recover it.
            with suppress(zlib.error):
                yield from (
                    (consumed, snapshot.decompress(data[i : i + 1]))
                    for i in range(len(data))
                )
            raise CorruptRecordError("bad compression") from error
        if not data and not chunk:
            raise CorruptRecordError("truncated")
        consumed += len(data) - len(
            inflater.unused_data if inflater.eof else inflater.unconsumed_tail
        )
        yield consumed, chunk


def _inflate_until_error(read: RangeReader, offset: int) -> Iterator[bytes]:
    with suppress(CorruptRecordError):
        yield from (chunk for _, chunk in _inflate(read, offset))


class _SeekableStream:
    """Buffered random access to a stream of known size. Callers must not seek back past the current record's start."""

    def __init__(self, chunks: Iterator[bytes], size: int) -> None:
        self._chunks = chunks
        self._size = size
        self._held = bytearray()
        self._dropped = 0

    def read(self, size: int, offset: int) -> bytes:
        while offset < self._size and self._dropped + len(self._held) < min(
            offset + size, self._size
        ):
            self._held.extend(next(self._chunks))
        return bytes(self._held[offset - self._dropped : offset - self._dropped + size])

    def next_record(
        self, max_record_bytes: int, read: RangeReader, offset: int
    ) -> tuple[int, list[Entry]]:
        del self._held[: offset - self._dropped]
        self._dropped = offset
        return _parse_record(max_record_bytes, read, offset)


def _read_header(read: RangeReader, offset: int) -> re.Match:
    """Read a header of any length, fetching more data only while the bytes so far are a valid header prefix."""
    size = 4096
    while not (header := _HEAD.match(data := read(size, offset))):
        if len(data) < size or not _UNFINISHED_HEAD.match(data):
            raise CorruptRecordError("bad header")
        size *= 4
    return header


def _parse_record(
    max_record_bytes: int, read: RangeReader, offset: int
) -> tuple[int, list[Entry]]:
    header = _read_header(read, offset)
    lines = re.sub(r"\r\n[ \t]+", " ", header[1].decode(errors="replace")).split(
        "\r\n"
    )[:-1]
    field_pairs = [
        (name.lower(), value.strip())
        for name, _, value in (line.partition(":") for line in lines)
    ]
    fields = dict(field_pairs)
    names = [name for name, _ in field_pairs]
    if any(names.count(name) != 1 for name in _REQUIRED_FIELDS) or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptRecordError("bad header")
    size = int(fields["content-length"])
    if size > max_record_bytes:
        raise CorruptRecordError("too large")

    # Check the trailer first to avoid fetching the block when Content-Length is wrong.
    if (trailer := read(len(_BLANK_LINE), offset + header.end() + size)) != _BLANK_LINE:
        raise CorruptRecordError(
            "truncated" if len(trailer) < len(_BLANK_LINE) else "bad length"
        )
    block = read(size, offset + header.end())
    length = header.end() + size + len(_BLANK_LINE)
    if not _digest_matches(*_parse_block_digest(fields), block):
        raise CorruptRecordError("bad digest")
    return length, [Entry(offset, length, fields, block)]


def _parse_block_digest(fields: Mapping[str, str]) -> tuple[str, str]:
    return (
        fields.get("warc-block-digest", "").lower().replace("-", "").partition(":")[::2]
    )


def _digest_matches(algorithm: str, expected: str, data: bytes) -> bool:
    """Verify a hex or base32 digest. Return True if the digest is missing or its algorithm is unsupported."""
    if algorithm not in _DIGEST_ALGORITHMS:
        return True
    digest = hashlib.new(algorithm, data).digest()
    return expected == digest.hex() or expected.rstrip("=") == base64.b32encode(
        digest
    ).decode().lower().rstrip("=")
