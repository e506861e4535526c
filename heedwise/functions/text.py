"""Column functions for trimming, splitting, truncating and formatting text."""

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property, and the equivalent regex character class.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
SPACE = r"\p{IsWhite_Space}"


def column(name: str) -> Column:
    """Reference a column by its literal name, quoting it because file headers may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace. Spark's ``trim`` would leave tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Return true if the text is null, empty or only whitespace."""
    return text.isNull() | text.rlike(rf"\A{SPACE}*+\z")


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def null_safe_key(key: Column | str) -> Column:
    """Encode a nullable key as a non-null string, so that null keys match under ordinary equality."""
    return F.ifnull(F.concat(F.lit("="), key), F.lit(""))


def pieces(text: Column | str, separator: str) -> Column:
    """Split on a regular expression, strip each part and drop the empty ones."""
    return F.array_remove(F.transform(F.split(text, separator), strip), "")


def truncate_text(text: Column, max_length: int) -> Column:
    """Truncate text longer than ``max_length`` characters to that length, including a trailing ellipsis."""
    truncated = F.concat(F.substring(text, 1, max_length - 3), F.lit("..."))
    return F.when(F.length(text) > max_length, truncated).otherwise(text)


def slugify(text: Column, max_length: int = 60) -> Column:
    """Convert text to a slug that is safe to use in a file name."""
    sanitized = F.regexp_replace(text, "[^A-Za-z0-9._-]+", "_")
    return F.btrim(F.substring(sanitized, 1, max_length), F.lit("_"))


def render_template(template: str, **values: Column) -> Column:
    """Replace each ``{name}`` with the given value, or else the column of that name. Any null input yields null."""
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            parts.append(values[name] if name in values else F.col(name))
    return F.concat(*parts)


def decode_uri(text: Column | str) -> Column:
    """Decode the percent-encoded file names and paths that Spark reports, preserving plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def get_parent_dir(uri: Column | str) -> Column:
    """Return the decoded parent directory of a file URI reported by Spark."""
    return decode_uri(F.regexp_replace(uri, r"/[^/]*\z", ""))


def escape_regex(text: Column) -> Column:
    """Escape text so that it matches literally in a regular expression."""
    return F.regexp_replace(text, r"\p{Punct}", r"\\$0")


def matches_glob(name: Column, pattern: str) -> Column:
    """Match the full name against a case-sensitive glob that supports ``*``, ``?``, ``[...]`` and ``{a,b}``."""
    return name.rlike(rf"(?s)\A{_glob_to_regex(pattern)}\z")


def _glob_to_regex(pattern: str) -> str:
    wildcards = {"*": ".*", "?": "."}
    parts = []
    for token in re.findall(r"\[[^\]]+\]|\{[^{}]*\}|.", pattern, re.DOTALL):
        if len(token) > 1 and token[0] == "{":
            parts.append(f"(?:{'|'.join(map(_glob_to_regex, token[1:-1].split(',')))})")
        elif len(token) > 1:
            parts.append(token.replace("[!", "[^", 1))
        else:
            parts.append(wildcards.get(token) or re.escape(token))
    return "".join(parts)
