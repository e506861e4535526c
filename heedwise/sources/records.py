"""Split delimited files into records in parallel, allowing line breaks inside quoted fields.

Whether a line break is quoted depends on all preceding text. Counting quotes is not enough: a quote only opens a
field at the start of that field, so the one in ``5" tall`` is a literal. At a line boundary, however, the parser is
either inside or outside a quoted field, so any sequence of lines is a transition function over those two states:

1. Scan each block from both initial states at once, recording the end state for each.
2. Compose these transitions in file order with a window to get each block's actual initial state and first line number.
3. Re-read each block from that state and emit the records that start in it, reading past its end to finish the last.

The text is neither shuffled nor copied, and results are independent of the block size.
"""

import codecs
import sys
from collections.abc import Iterator
from functools import partial
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type
from pyspark.sql.types import StructField, StructType

from heedwise.config import Dialect
from heedwise.filesystem import get_max_partition_bytes
from heedwise.session import get_task_count
from heedwise.sources.text_files import (
    CHUNK_BYTES,
    COMPRESSED_SUFFIXES,
    REPLACEMENT_CHAR,
    MAX_BYTES_PER_CHAR,
    TextFile,
)

_BLOCK_STATS_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "start": pa.int64(),
        "lines": pa.int64(),
        "header_text": pa.string(),
        "ends_inside": pa.list_(pa.bool_()),
        "lines_closed": pa.list_(pa.int64()),
        "lines_intact": pa.int64(),
    }
)
_RECORD_LIST_TYPE = pa.list_(
    pa.struct({"row_no": pa.int64(), "line_text": pa.string()})
)


class RecordScan:
    """Parallel record reader for the files listed in ``files_df``, which has ``uri`` and ``size_bytes`` columns."""

    def __init__(self, files_df: DataFrame, dialect: Dialect) -> None:
        spark = files_df.sparkSession
        file_count, total_bytes = files_df.selectExpr(
            "count(*)", "zeroifnull(sum(size_bytes))"
        ).first()
        target_bytes = min(
            get_max_partition_bytes(spark),
            max(total_bytes // spark.sparkContext.defaultParallelism, CHUNK_BYTES),
        )
        self._files, self._dialect = files_df, dialect
        self._block_bytes = target_bytes + -target_bytes % MAX_BYTES_PER_CHAR
        # Give each task about one block of text to keep per-partition sorts small.
        full_blocks = total_bytes // self._block_bytes
        self._tasks = max(
            get_task_count(spark, file_count + full_blocks),
            total_bytes // max(self._block_bytes, CHUNK_BYTES),
        )

    def blocks(self) -> DataFrame:
        """Return one row per line-aligned block: its ``file``, ``start`` offset, ``first_line`` and count of ``lines``.

        Each row also has the file's ``header_text``, whether the block ``starts_inside`` a quoted field, and
        ``unclosed``, the first line of the file's record with an unterminated quote, if any. If the block has
        undecodable bytes, ``garbled`` is the number of the first affected line.
        """
        # Compressed files and stateful encodings (ISO-2022) are not splittable and must be read from the start.
        is_stateful = codecs.lookup(self._dialect.encoding).name.startswith("iso2022")
        is_unsplittable = F.lit(is_stateful) | F.regexp_extract(
            "uri", r"\.\w+\z", 0
        ).isin(*COMPRESSED_SUFFIXES)
        split_bytes = F.when(is_unsplittable, F.col("size_bytes")).otherwise(
            self._block_bytes
        )
        ranges_df = (
            self._files.where("size_bytes > 0")
            .withColumn(
                "start",
                F.explode(F.sequence(F.lit(0), F.col("size_bytes") - 1, split_bytes)),
            )
            .withColumn("end", F.col("start") + split_bytes)
            .selectExpr(
                "uri AS file", "start", "if(end < size_bytes, end, NULL) AS end"
            )
        )
        profile = partial(_profile_byte_ranges, self._dialect)
        return _compose_block_states(
            ranges_df.repartition(self._tasks).mapInArrow(
                profile, from_arrow_schema(_BLOCK_STATS_SCHEMA)
            )
        )

    def records(self, blocks_df: DataFrame) -> DataFrame:
        """Return one row per record with its block's columns, ``row_no`` (starting line number) and ``line_text``.

        After an unterminated quote, each line is its own record, so the quote cannot consume the rest of the file.
        """
        schema = StructType(
            [
                *blocks_df.schema,
                StructField("records", from_arrow_type(_RECORD_LIST_TYPE)),
            ]
        )
        chunks_df = blocks_df.repartition(self._tasks).mapInArrow(
            partial(_read, self._dialect), schema
        )
        return chunks_df.select(*blocks_df.columns, F.inline("records"))


def compute_quote_states(lines: pa.Array, dialect: Dialect) -> np.ndarray:
    """Return whether each line ends inside a quoted field, for an initial state of outside (row 0) or inside (row 1)."""
    from_outside = np.zeros(len(lines), bool)
    from_inside = np.full(len(lines), dialect.multiline)
    if dialect.multiline:
        quoted_idx = np.flatnonzero(pc.match_substring(lines, dialect.quote))
        # A line feed only occurs at the end of a line, so it is a safe placeholder for a separator of any length.
        normalized = pc.replace_substring(
            lines.take(quoted_idx), dialect.separator, "\n"
        )
        quote = rf"\x{{{ord(dialect.quote):x}}}"
        content = f"(?:[^{quote}]|{quote}{quote})*"
        unquoted = rf"(?:[^{quote}\n][^\n]*)?\n"
        opening = f"(?:(?:{quote}{content}{quote})?{unquoted})*{quote}"
        from_outside[quoted_idx] = pc.match_substring_regex(
            normalized, rf"\A{opening}{content}\z"
        )
        from_inside[quoted_idx] = pc.match_substring_regex(
            normalized, rf"\A(?:{content}{quote}{unquoted}{opening})?{content}\z"
        )

    # Each line preserves, flips or resets the state. Only the last reset and the flips after it matter.
    flip_parity = np.logical_xor.accumulate(from_outside & ~from_inside)
    last_reset = np.maximum.accumulate(
        np.where(from_outside == from_inside, np.arange(len(lines)), -1)
    )
    return (
        np.where(
            last_reset < 0, [[False], [True]], (from_outside ^ flip_parity)[last_reset]
        )
        ^ flip_parity
    )


def _compose_block_states(stats_df: DataFrame) -> DataFrame:
    """Compose state transitions across a file's blocks, as :func:`compute_quote_states` does across lines."""
    file_window = Window.partitionBy("file")
    preceding = file_window.orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    from_outside = F.col("ends_inside")[0]
    from_inside = F.col("ends_inside")[1]
    flip_parity = F.col("flipped")
    last_reset = F.last(
        F.when(from_outside == from_inside, from_outside != flip_parity),
        ignorenulls=True,
    ).over(preceding)
    lines_closed = F.nullifzero(
        F.get("lines_closed", F.col("starts_inside").cast("int"))
    )
    after_last_record = F.ifnull(
        F.max(F.col("first_line") + lines_closed).over(file_window), F.lit(1)
    )
    return (
        stats_df.withColumn(
            "flipped", F.count_if(from_outside & ~from_inside).over(preceding) % 2 == 1
        )
        .withColumn("first_line", F.zeroifnull(F.sum("lines").over(preceding)) + 1)
        .withColumn("starts_inside", F.ifnull(last_reset, F.lit(False)) != flip_parity)
        .withColumn(
            "unclosed",
            F.when(
                after_last_record <= F.sum("lines").over(file_window), after_last_record
            ),
        )
        .withColumn("header_text", F.max("header_text").over(file_window))
        .withColumn("garbled", F.col("first_line") + F.col("lines_intact"))
        .drop("ends_inside", "lines_closed", "lines_intact", "flipped")
    )


def _profile_byte_ranges(
    dialect: Dialect, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stats = (
            _profile_byte_range(dialect, **byte_range)
            for byte_range in batch.to_pylist()
        )
        yield pa.RecordBatch.from_struct_array(
            pa.array(filter(None, stats), pa.struct(_BLOCK_STATS_SCHEMA))
        )


def _profile_byte_range(
    dialect: Dialect, file: str, start: int, end: int | None
) -> tuple | None:
    """Return block statistics for the lines that start in a byte range, or ``None`` if there are none.

    For each initial quote state, these include the end state and the line count through the last complete record.
    """
    reader = TextFile(file, dialect.encoding)
    start = reader.line_start(start)
    end = reader.line_start(end) if end else sys.maxsize
    line_count = 0
    header = None
    states = [False, True]
    lines_closed = np.zeros(2, int)
    lines_intact = None
    for lines in reader.lines(start, end):
        inside = compute_quote_states(lines, dialect).take(states, axis=0)
        if start == line_count == 0:
            header = "".join(lines[: inside[0].argmin() + 1].to_pylist()).rstrip("\r\n")
        if (
            reader.is_garbled
            and lines_intact is None
            and len(
                bad_idx := np.flatnonzero(pc.match_substring(lines, REPLACEMENT_CHAR))
            )
        ):
            lines_intact = line_count + int(bad_idx[0])
        lines_closed = np.where(
            inside.all(axis=1),
            lines_closed,
            line_count + len(lines) - inside[:, ::-1].argmin(axis=1),
        )
        line_count = line_count + len(lines)
        states = inside[:, -1].tolist()
    return (
        (file, start, line_count, header, states, lines_closed, lines_intact)
        if line_count
        else None
    )


def _read(
    dialect: Dialect, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, block in enumerate(batch.to_pylist()):
            for records in _read_block_records(dialect, block):
                chunk = pa.ListArray.from_arrays([0, len(records)], records)
                yield batch.take([i]).append_column("records", chunk)


def _read_block_records(
    dialect: Dialect, block: dict[str, Any]
) -> Iterator[pa.StructArray]:
    """Yield the records that start in a block, in chunks.

    ``starts`` holds the starting line numbers of pending records, and ``buffer`` the lines read for them so far.
    """
    line_no = block["first_line"]
    is_inside = block["starts_inside"]
    unclosed_line = block["unclosed"] or sys.maxsize
    next_block_line = line_no + block["lines"]
    buffer = []
    starts = np.array(
        [line_no] if not is_inside or line_no >= unclosed_line else [], np.int64
    )
    for lines in TextFile(block["file"], dialect.encoding).lines(block["start"]):
        inside = compute_quote_states(lines, dialect)[int(is_inside)]
        next_line_nos = line_no + 1 + np.arange(len(lines))
        starts = np.append(
            starts, next_line_nos[~inside | (next_line_nos >= unclosed_line)]
        )
        line_no = next_line_nos[-1]
        is_inside = inside[-1]
        buffer = [*buffer, lines] if len(starts) else []
        if len(starts) > 1:
            text = pa.concat_arrays(buffer)
            offsets = starts - (line_no - len(text))
            record_count = starts[:-1].searchsorted(next_block_line)
            joined = pc.binary_join(
                pa.LargeListArray.from_arrays(offsets[: record_count + 1], text),
                pa.scalar("", text.type),
            )
            columns = [
                pa.array(starts[:record_count]),
                pc.ascii_rtrim(joined, "\r\n").cast(pa.string()),
            ]
            yield pa.StructArray.from_arrays(
                columns, fields=_RECORD_LIST_TYPE.value_type
            )
            buffer = [text[offsets[-1] :]]
            starts = starts[-1:]
        if starts.min(initial=line_no) >= next_block_line:
            return
