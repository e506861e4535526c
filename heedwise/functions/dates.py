"""Parse the mixed date formats of the exports, and format months and periods."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from heedwise.functions.text import SPACE, strip

_YEAR = r"(?!0000)\d\d\d\d"
_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME = rf"[ T]{_HOUR_MINUTE}(?::[0-5]\d(?:\.\d{{1,6}})?)?"
_ZONE = rf"(?:Z|[+-]{_HOUR_MINUTE})?"
_ISO_DATE = rf"{_YEAR}-\d\d-\d\d"
_MIN_DATE_LENGTH = len("1/1/2025")

# Year first (groups 1 to 4), month first (5 to 7) and day first (8 to 10), then the time (11). A date is
# parsed as day first only if its first number is not a valid month.
_DATE_PATTERNS = (
    rf"({_YEAR})([-/])(\d\d?)\2(\d\d?)",
    rf"(0?[1-9]|1[0-2])/(\d\d?)/({_YEAR})",
    rf"(\d\d)/(\d\d?)/({_YEAR})",
)
_TIMESTAMP_PATTERN = rf"(?s)\A(?:{SPACE}*+(?:{'|'.join(_DATE_PATTERNS)})(?:({_TIME}){_ZONE})?{SPACE}*+\z|.*)"

# Unmatched capture groups are empty, so a single replacement handles every format.
_ISO_REPLACEMENT = "$1$7$10-$3$5$9-$4$6$8$11"

PERIOD_SEPARATOR = " – "
LONG_MONTH_FORMAT = "MMMM yyyy"


def parse_timestamp(text: Column, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse a string as ``timestamp_ntz``, ignoring any zone offset. Unparseable values become null.

    Tries ``yyyy-M-d``, ``yyyy/M/d``, ``M/d/yyyy`` and ``d/M/yyyy``, each with an optional time, and then
    any ``fallback_formats``. Most values are too short to be a date or already in ISO format, and skip
    the regex replacement.
    """
    iso_text = (
        F.when(F.octet_length(text) < _MIN_DATE_LENGTH, None)
        .when(text.rlike(rf"\A{_ISO_DATE}(?:\z|{_TIME}\z)"), text)
        .otherwise(F.regexp_replace(text, _TIMESTAMP_PATTERN, _ISO_REPLACEMENT))
    )
    fallbacks = (
        F.try_to_timestamp(strip(text), F.lit(pattern)).cast("timestamp_ntz")
        for pattern in fallback_formats
    )
    return F.coalesce(iso_text.try_cast("timestamp_ntz"), *fallbacks)


def to_utc_wall_clock(timestamp: Column) -> Column:
    """Convert a timestamp to ``timestamp_ntz`` in UTC, regardless of the session time zone."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + F.expr(
        "INTERVAL 1 MICROSECOND"
    ) * F.unix_micros(timestamp)


def parse_iso_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date. Any other value becomes null."""
    return F.when(text.rlike(rf"\A{_ISO_DATE}\z"), text).try_cast("date")


def to_year_month(timestamp: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.substring(F.to_date(timestamp).cast("string"), 1, 7)


def to_month_index(month: Column | str) -> Column:
    """Convert ``yyyy-MM`` to a sequential index, so that subtracting two indexes gives the months between them."""
    return (
        F.substring(month, 1, 4).cast("int") * 12
        + F.substring(month, 6, 2).cast("int")
        - 1
    )


def format_month_index(month_index: Column) -> Column:
    """Format a month index as ``yyyy-MM``. Inverse of :func:`to_month_index`."""
    return F.format_string("%04d-%02d", F.floor(month_index / 12), month_index % 12 + 1)


def to_quarter_index(month: Column | str) -> Column:
    """Convert ``yyyy-MM`` to a sequential calendar quarter index."""
    return F.floor(to_month_index(month) / 3)


def format_quarter_index(quarter_index: Column) -> Column:
    """Format an index from :func:`to_quarter_index` as a label such as ``2025-Q3``."""
    return F.format_string(
        "%04d-Q%d", F.floor(quarter_index / 4), quarter_index % 4 + 1
    )


def period_label(start: Column, end: Column, month_format: str = "MMM yyyy") -> Column:
    """Format two dates as a month range, such as ``Jan 2025 – Mar 2025``."""
    return F.concat(
        F.date_format(start, month_format),
        F.lit(PERIOD_SEPARATOR),
        F.date_format(end, month_format),
    )
