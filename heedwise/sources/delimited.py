"""Reads delimited text extracts, resolving columns from each file's own header.

Spark's CSV reader is unsuitable: it matches columns by position, so a reordered header would swap them; it cannot
detect an extra empty field; it does not provide line numbers; and it reads a file with quoted line breaks in a single
task. Files are therefore split into records first, which are then parsed into fields with column expressions.

Large files are read as parallel blocks in two passes: the first counts each block's lines and captures the headers,
and the second emits the records. :mod:`heedwise.sources.records` implements this for any dialect. Spark's text scan
is used instead for single-line records in UTF-8 or a single-byte extension of ASCII. No copy of the text is made.
"""

import codecs
import logging
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heedwise.config import Dialect, Source
from heedwise.errors import ConfigError, InputError
from heedwise.filesystem import with_fixed_partitions
from heedwise.functions.text import decode_uri, get_parent_dir, is_blank, matches_glob
from heedwise.operators.joins import prepare_lookup
from heedwise.schemas import EXTRACT_COLUMNS
from heedwise.sources import stores
from heedwise.sources.records import RecordScan
from heedwise.sources.text_files import BYTE_ORDER_MARK, REPLACEMENT_CHAR
from heedwise.workspace import spill

log = logging.getLogger(__name__)

# Placeholders that export tools write for missing values, matched against the entire field.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "-NaN",
    "nan",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
LINES_PER_BLOCK = 250_000
MAX_COLUMNS = 10_000


def extract_raw_lines(text_df: DataFrame) -> DataFrame:
    """Select each line's raw bytes, file path and block offset from a batch or streaming ``text`` scan."""
    return text_df.select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.col("value").cast("binary").alias("line_bytes"),
    )


def should_use_text_scan(spark: SparkSession, folder: str, dialect: Dialect) -> bool:
    """Return whether to use Spark's text scan: either it supports the dialect or only Hadoop can access the folder."""
    is_supported = codecs.lookup(dialect.encoding).name.startswith("utf-8") or bool(
        _get_high_byte_chars(dialect.encoding)
    )
    if stores.is_reachable(spark, folder):
        return is_supported and not dialect.multiline
    if not is_supported:
        raise ConfigError(
            f"Extracts in {dialect.encoding} must lie on a store that Arrow can reach, unlike {folder}"
        )
    return True


def _get_high_byte_chars(encoding: str) -> str | None:
    """Return the characters for bytes 128-255, or ``None`` if the encoding is not a single-byte ASCII extension."""
    chars = [
        codecs.getincrementaldecoder(encoding)("replace").decode(bytes([byte]))
        for byte in range(256)
    ]
    extends_ascii = chars[:128] == list(map(chr, range(128)))
    return (
        "".join(chars[128:])
        if extends_ascii and all(len(char) == 1 for char in chars)
        else None
    )


def _decode(raw: Column, encoding: str) -> Column:
    # Spark supports few charsets, but any single-byte encoding can be decoded as Latin-1 and then translated.
    latin_1_chars = _get_high_byte_chars("latin-1")
    target_chars = _get_high_byte_chars(encoding)
    if target_chars is None:
        return F.make_valid_utf8(raw)
    decoded = F.decode(raw.cast("binary"), "ISO-8859-1")
    return (
        decoded
        if target_chars == latin_1_chars
        else F.translate(decoded, latin_1_chars, target_chars)
    )


def _decodes_all_bytes(encoding: str) -> bool:
    return REPLACEMENT_CHAR not in (_get_high_byte_chars(encoding) or REPLACEMENT_CHAR)


def _has_invalid_bytes(raw: Column, encoding: str) -> Column:
    """Return whether :func:`_decode` would replace any invalid bytes."""
    if _decodes_all_bytes(encoding):
        return F.lit(False)
    return (
        _decode(raw, encoding).contains(REPLACEMENT_CHAR)
        if _get_high_byte_chars(encoding)
        else ~F.is_valid_utf8(raw)
    )


def _build_field_patterns(dialect: Dialect) -> tuple[str, str]:
    """Return regexes for the content of a quoted field and for any field with its leading separator."""
    separator = re.escape(dialect.separator)
    quote = re.escape(dialect.quote)
    content = f"[^{quote}]*+(?:{quote}{quote}[^{quote}]*+)*+"
    unquoted = (
        f"[^{separator}]*+"
        if len(dialect.separator) == 1
        else f"(?s:(?!{separator}).)*+"
    )
    return content, f"{separator}((?:{quote}{content}{quote})?+{unquoted})"


def count_fields(line: Column, dialect: Dialect = Dialect()) -> Column:
    """Count the fields that :func:`split_fields` would return, without building the array."""
    match_count = F.regexp_count(
        F.concat(F.lit(dialect.separator), line),
        F.lit(_build_field_patterns(dialect)[1]),
    )
    separator_char_count = F.length(line) - F.length(
        F.replace(line, F.lit(dialect.separator))
    )
    separator_count = (separator_char_count / len(dialect.separator)).cast("int")
    return F.when(line.contains(dialect.quote), match_count).otherwise(
        separator_count + 1
    )


def split_fields(line: Column, dialect: Dialect = Dialect()) -> Column:
    """Split a record into fields, including empty ones.

    A field that starts with a quote may contain separators, line breaks and doubled quotes up to its closing quote.
    Any text after the closing quote is appended to the field. Other quotes, including unclosed ones, are literal.
    """
    quote = re.escape(dialect.quote)
    quoted_pattern = rf"(?s)\A{quote}({_build_field_patterns(dialect)[0]}){quote}(.*)"

    def unquote(field: Column) -> Column:
        content = F.replace(
            F.regexp_extract(field, quoted_pattern, 1),
            F.lit(dialect.quote * 2),
            F.lit(dialect.quote),
        )
        value = F.concat(content, F.regexp_extract(field, quoted_pattern, 2))
        return F.when(
            field.startswith(dialect.quote) & field.rlike(quoted_pattern), value
        ).otherwise(field)

    unquoted = F.transform(_extract_raw_fields(line, dialect), unquote)
    return F.when(line.contains(dialect.quote), unquoted).otherwise(
        F.split(line, re.escape(dialect.separator))
    )


def _extract_raw_fields(line: Column, dialect: Dialect) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(dialect.separator), line),
        F.lit(_build_field_patterns(dialect)[1]),
    )


def _has_unclosed_quote(line: Column, dialect: Dialect) -> Column:
    pattern = rf"\A{re.escape(dialect.quote)}{_build_field_patterns(dialect)[0]}\z"
    return line.contains(dialect.quote) & F.exists(
        _extract_raw_fields(line, dialect), lambda field: field.rlike(pattern)
    )


def _source_path_columns() -> tuple[Column, Column]:
    return decode_uri(F.substring_index("file", "/", -1)).alias(
        "source_file"
    ), get_parent_dir("file").alias("source_folder")


def _assign_blocks(numbered_lines_df: DataFrame) -> DataFrame:
    return numbered_lines_df.selectExpr(
        "file",
        f"line_no DIV {LINES_PER_BLOCK} AS block",
        "line_no AS position",
        "line_no",
        "line_text",
    ).withColumn("is_garbled", F.lit(False))


def _summarize_blocks(lines_df: DataFrame, dialect: Dialect) -> DataFrame:
    """Compute each block's ``header``, position-to-line-number ``offset`` and malformed line statistics."""
    line = F.col("line_text")
    stats_df = lines_df.groupBy(
        "file",
        "block",
        F.when(~is_blank(line), count_fields(line, dialect)).alias("width"),
    ).agg(
        F.count("*").alias("lines"),
        F.min("position").alias("first_position"),
        F.min_by(line, "position").alias("first_line"),
        F.min(F.when(F.col("is_garbled"), F.col("position"))).alias("first_garbled"),
        # Including mode() makes Spark use hash-based aggregation, which avoids sorting the lines.
        F.mode("block").alias("start"),
    )
    file_window = Window.partitionBy("file").orderBy("start")
    lines_before = F.zeroifnull(
        F.sum("lines").over(file_window.rangeBetween(Window.unboundedPreceding, -1))
    )
    offsets_df = stats_df.withColumns(
        {
            "header_text": F.first("first_line").over(
                Window.partitionBy("file").orderBy("start", "first_position")
            ),
            "offset": lines_before
            - F.min("first_position").over(file_window.rangeBetween(0, 0))
            + 1,
        }
    ).withColumn(
        "header", split_fields(F.ltrim("header_text", F.lit(BYTE_ORDER_MARK)), dialect)
    )
    has_extra_fields = F.col("width") > F.size("header")
    return offsets_df.groupBy("file", "block", "offset", "header").agg(
        *_source_path_columns(),
        F.sum(F.when(has_extra_fields, F.col("lines"))).alias("skipped"),
        F.min(
            F.when(has_extra_fields, F.col("first_position") + F.col("offset"))
        ).alias("first_skipped"),
        F.min(F.col("first_garbled") + F.col("offset")).alias("garbled"),
    )


class TextExtracts:
    """Parses a set of text extracts, mapping fields to columns using each file's first record as its header.

    The files must not change until the records have been consumed.
    """

    def __init__(
        self,
        blocks_df: DataFrame,
        parse_blocks: Callable[[DataFrame], DataFrame],
        dialect: Dialect,
    ) -> None:
        """``blocks_df`` has one row per block: ``file`` (a URI), ``source_file``, ``source_folder`` and ``header``.

        ``parse_blocks`` expands it to a row per record, adding ``row_no``, ``line_text``, ``fields`` and ``is_header``.
        """
        self.dialect = dialect
        self._blocks = blocks_df
        self._split = parse_blocks

    @classmethod
    def from_files(
        cls,
        files_df: DataFrame,
        dialect: Dialect = Dialect(),
        work_folder: str | None = None,
    ) -> "TextExtracts":
        """Build from a file listing with ``uri`` and ``size_bytes``. Supports any dialect."""
        scan = RecordScan(files_df, dialect)
        header = split_fields(F.col("header_text"), dialect).alias("header")

        def parse_blocks(blocks_df: DataFrame) -> DataFrame:
            records_df = scan.records(blocks_df).withColumn(
                "is_header", F.col("row_no") == 1
            )
            # The explode blocks predicate pushdown, which would otherwise parse every record twice.
            parsed_df = records_df.withColumn(
                "fields", split_fields(F.col("line_text"), dialect)
            )
            return parsed_df.withColumn("fields", F.explode(F.array("fields")))

        blocks_df = (
            scan.blocks()
            .select("*", header, *_source_path_columns())
            .drop("header_text")
        )
        return cls(spill(blocks_df, work_folder), parse_blocks, dialect)

    @classmethod
    def from_scan(
        cls,
        raw_lines_df: DataFrame,
        dialect: Dialect = Dialect(),
        work_folder: str | None = None,
    ) -> "TextExtracts":
        """Build from :func:`extract_raw_lines` output. For multiline dialects, raise on any quoted line break."""
        lines_df = with_fixed_partitions(
            raw_lines_df.withColumn("position", F.monotonically_increasing_id())
        ).select(
            "file",
            "block",
            "position",
            _decode(F.col("line_bytes"), dialect.encoding).alias("line_text"),
            _has_invalid_bytes(F.col("line_bytes"), dialect.encoding).alias(
                "is_garbled"
            ),
        )
        if dialect.multiline and (
            bad_line := lines_df.filter(
                _has_unclosed_quote(F.col("line_text"), dialect)
            ).first()
        ):
            raise InputError(
                f"{bad_line.file} has a quoted line break, so it must lie on a store that Arrow can reach"
            )
        return cls._from_lines(lines_df, dialect, work_folder)

    @classmethod
    def from_table(
        cls,
        lines_df: DataFrame,
        dialect: Dialect = Dialect(),
        pattern: str = Source.pattern,
    ) -> "TextExtracts":
        """Build from the matching files in a table of records with ``file_name``, ``line_no`` and ``line_text``."""
        matched_df = lines_df.filter(matches_glob(F.col("file_name"), pattern))
        block_lines_df = _assign_blocks(
            matched_df.withColumn(
                "file", F.expr("replace(url_encode(file_name), '+', '%20')")
            )
        )
        return cls._from_lines(block_lines_df, dialect)

    @classmethod
    def _from_lines(
        cls, lines_df: DataFrame, dialect: Dialect, work_folder: str | None = None
    ) -> "TextExtracts":
        """Build from lines with ``file``, ``block``, ``position`` (within the block) and ``line_text``."""
        position_in_file = F.col("position") + F.col("offset")
        row_no = F.col("line_no") if "line_no" in lines_df.columns else position_in_file
        parsed_df = lines_df.withColumn(
            "fields", split_fields(F.col("line_text"), dialect)
        )

        def parse_blocks(blocks_df: DataFrame) -> DataFrame:
            joined_df = parsed_df.join(prepare_lookup(blocks_df), ["file", "block"])
            return joined_df.withColumns(
                {"row_no": row_no, "is_header": position_in_file == 1}
            )

        return cls(
            spill(_summarize_blocks(lines_df, dialect), work_folder),
            parse_blocks,
            dialect,
        )

    def column_names(self) -> list[str]:
        """Return the distinct header names: standard extract columns in order, then any others sorted by name."""
        names_df = (
            self._blocks.select(F.explode("header").alias("name"))
            .distinct()
            .limit(MAX_COLUMNS + 1)
        )
        names = {row.name for row in names_df.collect()}
        if len(names) > MAX_COLUMNS:
            raise InputError(
                f"The first lines hold over {MAX_COLUMNS} names. Are they headers? See dialect.columns"
            )
        extra_names = names - {*EXTRACT_COLUMNS, "", "source_folder"}
        return [
            *(name for name in EXTRACT_COLUMNS if name in names),
            *sorted(extra_names),
        ]

    def records(
        self, columns: Sequence[str] | None = None, with_folder: bool = False
    ) -> DataFrame:
        """Return one row per loaded record, with ``columns`` as strings followed by ``source_file`` and ``row_no``.

        Blank records and those with extra fields are dropped. Missing fields and columns are null. If a record
        has its own ``generated_date``, ``source_file`` or ``row_no``, the value is kept and cast to its proper type,
        so that input order is preserved across an export to text.
        """
        columns = list(columns or self.column_names())
        field_indices = F.transform(
            F.lit(columns),
            lambda name: F.array_position("header", name).cast("int") - 1,
        )
        valid_df = self._judged(
            self._blocks.withColumn("places", field_indices)
        ).filter("verdict IN ('whole', 'padded')")
        normalized_fields = F.transform(
            "fields", lambda field: F.when(~field.isin(*NULL_TOKENS), field)
        )

        def get_field(name: str, array_col: str = "cells") -> Column:
            return F.expr(
                f"get({array_col}, get(places, {columns.index(name)}))"
                if name in columns
                else "string(NULL)"
            )

        lineage_cols = {
            "source_file": F.coalesce(get_field("source_file", "fields"), "source_file")
        }
        lineage_cols |= {"source_folder": F.col("source_folder")} if with_folder else {}
        lineage_cols["row_no"] = F.coalesce(
            get_field("row_no").try_cast("bigint"), "row_no"
        )
        data_cols = {
            name: get_field(name) for name in columns if name not in lineage_cols
        }
        if "generated_date" in data_cols:
            data_cols["generated_date"] = data_cols["generated_date"].try_cast("date")
        output_cols = (
            expr.alias(name) for name, expr in (data_cols | lineage_cols).items()
        )
        return valid_df.withColumn("cells", normalized_fields).select(*output_cols)

    def skipped(self) -> DataFrame:
        """Return the raw records that have more fields than their header."""
        skipped_df = self._judged(self._blocks).filter("verdict = 'too_long'")
        return skipped_df.select("source_file", "row_no", "line_text")

    def report_bad_lines(self) -> None:
        """Log or raise on invalid bytes, unclosed quotes and :meth:`skipped` records, per ``dialect.on_bad_lines``.

        Line-based scans have already counted skipped records. Other scans need an extra pass, which ``skip`` avoids.
        """
        policy = self.dialect.on_bad_lines
        encoding = self.dialect.encoding

        def log_or_raise(errors_df: DataFrame, message: str, level: int) -> None:
            count, first_error = errors_df.selectExpr(
                "sum(faults)", "min(struct(source_file, row_no))"
            ).first()
            if count and policy == "error":
                raise InputError(
                    message.format(
                        count, f"line {first_error.row_no} of {first_error.source_file}"
                    )
                )
            if count:
                log.log(
                    level,
                    "%s",
                    message.format(
                        count, f"line {first_error.row_no} of {first_error.source_file}"
                    ),
                )

        if not _decodes_all_bytes(encoding):
            invalid_blocks_by_file = self._blocks.filter("garbled IS NOT NULL").groupBy(
                "file", "source_file"
            )
            errors_df = invalid_blocks_by_file.agg(
                F.lit(1).alias("faults"), F.min("garbled").alias("row_no")
            )
            log_or_raise(
                errors_df,
                f"{{}} files have bytes that are not {encoding}, the first in {{}}",
                logging.WARNING,
            )
        if "unclosed" in self._blocks.columns:
            unclosed_df = self._blocks.filter("first_line = 1 AND unclosed IS NOT NULL")
            errors_df = unclosed_df.selectExpr(
                "1 AS faults", "source_file", "unclosed AS row_no"
            )
            log_or_raise(
                errors_df,
                "{} files have a quote that is never closed, the first in {}",
                logging.WARNING,
            )
            if policy == "skip":
                return
            skipped_df = self.skipped().withColumn("faults", F.lit(1))
        else:
            skip_counts_df = self._blocks.filter("skipped > 0")
            skipped_df = skip_counts_df.selectExpr(
                "skipped AS faults", "source_file", "first_skipped AS row_no"
            )
        level = logging.INFO if policy == "skip" else logging.WARNING
        log_or_raise(
            skipped_df,
            "Skipped {} lines with more fields than their header, starting with {}",
            level,
        )

    def audit(self, expected_columns: Sequence[str] = EXTRACT_COLUMNS) -> DataFrame:
        """Return each file's missing and unknown columns, and its loaded, padded, skipped and blank line counts."""
        expected_names = F.lit(list(expected_columns))
        records_by_file = self._judged(self._blocks).groupBy(
            "file", "source_file", "header"
        )
        audit_df = records_by_file.agg(
            F.size("header").alias("header_columns"),
            F.array_join(
                F.sort_array(F.array_except(expected_names, "header")), ","
            ).alias("missing_columns"),
            F.array_join(
                F.sort_array(F.array_except("header", expected_names)), ","
            ).alias("unknown_columns"),
            F.expr("count_if(verdict IN ('whole', 'padded')) AS loaded_lines"),
            F.expr("count_if(verdict = 'padded') AS padded_lines"),
            F.expr("count_if(verdict = 'too_long') AS skipped_lines"),
            F.expr("count_if(verdict = 'blank') AS blank_lines"),
        )
        return audit_df.drop("file", "header").withColumnRenamed(
            "source_file", "file_name"
        )

    def _judged(self, blocks_df: DataFrame) -> DataFrame:
        field_count_diff = F.size("fields") - F.col("width")
        status = (
            F.when(F.col("is_header"), "header")
            .when(is_blank(F.col("line_text")), "blank")
            .when(field_count_diff > 0, "too_long")
            .when(field_count_diff < 0, "padded")
            .otherwise("whole")
        )
        return self._split(blocks_df.withColumn("width", F.size("header"))).withColumn(
            "verdict", status
        )
