"""Credential detection and redaction in text, including multi-part credentials.

Base findings (``assign``, ``access`` and ``hex``) are always reported. All other findings are weak: a username,
host or short password is harmless on its own. A weak finding is reported only if an interval join matches it
to a nearby finding with a complementary role in the same scope (a paragraph or a config file section).
Credentials never span documents, so the join runs on each text's sorted intervals without a shuffle.
"""

import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedwise.llm.batches import apply_row_udf, whole_text

MAX_LINK_DISTANCE = 300
PLACEHOLDER = "[REDACTED]"
MIN_ENTROPY_BITS = 3.9

# A token is an unlabelled high-entropy value. It could be a checksum, so a nearby endpoint does not confirm it.
IDENTIFIER = "identifier"
SECRET = "secret"
TOKEN = "token"
ENDPOINT = "endpoint"
COMPLEMENTARY_ROLES = {
    IDENTIFIER: (SECRET, TOKEN),
    SECRET: (IDENTIFIER, ENDPOINT),
    TOKEN: (IDENTIFIER,),
    ENDPOINT: (SECRET,),
}

FINDINGS_SCHEMA = "array<struct<kind: string, role: string, start: long, value_start: long, end: long, credential: int>>"


class Finding(NamedTuple):
    """A matched span in code points, with an exclusive end. Linked findings share a ``credential`` id."""

    kind: str
    role: str
    start: int
    value_start: int
    end: int
    credential: int | None = None


class Rule(NamedTuple):
    """A regex detection rule that runs only on texts containing one of its ``hints``.

    The last group of ``pattern`` captures the value. If ``has_label`` is set, the span includes the matched prefix.
    """

    kind: str
    role: str
    pattern: str
    accepts: Callable[[str], bool] = bool
    hints: Sequence[str] = ("",)
    has_label: bool = True


def _is_literal(value: str) -> bool:
    """Return whether a value is neither a variable reference nor an obvious placeholder."""
    return not re.fullmatch(
        r"(?i)[$<{%\[].*|.*[(\[]|(.)\1*|none|null|true|false|string|required|your[_-].*",
        value,
    )


def _looks_random(value: str) -> bool:
    entropy = -sum(
        count / len(value) * math.log2(count / len(value))
        for count in Counter(value).values()
    )
    return entropy >= MIN_ENTROPY_BITS and all(
        re.search(pattern, value) for pattern in ("[a-z]", "[A-Z]", "[0-9]")
    )


def _build_assignment_pattern(key_pattern: str, value: str) -> str:
    return rf"""(?i)(?:{key_pattern})["']?[ \t]*[:=][ \t]*["']?({value})"""


BASE_RULES = (
    Rule(
        "assign",
        SECRET,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        lambda value: len(value) >= 12,
        ":=",
    ),
    Rule("access", IDENTIFIER, r"(AKIA[A-Z0-9]+)", lambda value: len(value) >= 18),
    Rule("hex", TOKEN, r"([0-9a-f]{16,})"),
)
WEAK_RULES = (
    Rule(
        "account",
        IDENTIFIER,
        _build_assignment_pattern(
            r"user(?:_?name|[_ ]?id)?|login|\buid|(?:client|app|key|tenant|account)[_-]?s?id",
            r"[\w.@+-]{2,}",
        ),
        _is_literal,
        ":=",
    ),
    Rule("session_access", IDENTIFIER, r"\b(ASIA[A-Z0-9]{16})\b", hints=["ASIA"]),
    Rule(
        "url_account", IDENTIFIER, r"(?<=://)([^\s:/@]+)(?=:[^\s/@]+@)", hints=["://"]
    ),
    Rule(
        "password",
        SECRET,
        _build_assignment_pattern(
            r"pass(?:word|wd|phrase)|(?<![a-z])pass|pwd|secret|token|(?:api|access|secret|private|account)[_-]?key",
            r"""(?<=")[^"\n]{4,}|(?<=')[^'\n]{4,}|[^\s"';,]{4,}""",
        ),
        _is_literal,
        ":=",
    ),
    Rule("url_password", SECRET, r"(?<=:)([^\s:/@]+)(?=@[\w-])", _is_literal, ["://"]),
    Rule("random", TOKEN, r"([A-Za-z0-9+/_-]{24,}={0,2})", _looks_random),
    Rule("url", ENDPOINT, r"(?<=://)([\w.-]++(?::\d+)?+)(?![:@\w])", hints=["://"]),
    Rule(
        "url_host",
        ENDPOINT,
        r"://[^\s/@]++@([\w-]++(?:\.[\w-]+)*+(?::\d+)?)",
        hints=["://"],
        has_label=False,
    ),
    Rule(
        "host",
        ENDPOINT,
        _build_assignment_pattern(
            r"host(?:name)?|server|endpoint", r"[\w.-]{3,}+(?::\d+)?+(?!:)"
        ),
        _is_literal,
        ":=",
    ),
)
BASE_KINDS = tuple(rule.kind for rule in BASE_RULES)

# An assigned value may extend past its finding's span. Match up to the closing quote or, if unquoted, up to
# whitespace, trailing punctuation or the next assignment.
_ASSIGNMENT_KINDS = ("assign", "password")
_WHOLE_VALUE = re.compile(
    r"""(?<=")(?:\\.|""|[^"\r\n])*+|(?<=')(?:\\.|''|[^'\r\n])*+|(?:(?![;,&]\w+=|["';,]{1,3}(?!\S))\S)*+"""
)

# A scope ends at a blank line, a `[section]` heading, a `---` line or a code fence.
_SCOPE_BOUNDARY = re.compile(r"\n[ \t]*+(?:\[[^\]\n]+\]|---+|```\w*)?[ \t\r]*+(?=\n)")


def scan(
    docs: DataFrame,
    reach: int = MAX_LINK_DISTANCE,
    text: str = "text",
    output: str = "secrets",
) -> DataFrame:
    """Scan each text in full and add its findings as an array column; see :func:`find_secrets`.

    Null or empty texts have no findings, and very long texts need little memory beyond their own size. All rows are
    preserved, empty input is supported, and an existing ``output`` column is overwritten.
    """
    return docs.withColumn(
        output,
        apply_row_udf(
            partial(find_secrets, reach=reach), FINDINGS_SCHEMA, whole_text(text)
        ),
    )


def redact(
    docs: DataFrame,
    reach: int = MAX_LINK_DISTANCE,
    text: str = "text",
    length: str | None = None,
) -> DataFrame:
    """Replace each finding's full value with a placeholder and update the ``length`` column of modified rows.

    No rows are dropped. Null texts and other columns are left unchanged.
    """

    def redact_text(original: str) -> str | None:
        findings = sorted(
            find_secrets(original, reach), key=lambda finding: finding.value_start
        )
        segments, cursor = [], 0
        for finding in findings:
            if finding.value_start >= cursor:
                segments.append(original[cursor : finding.value_start])
            is_quoted = original[finding.value_start - 1] in "\"'"
            if finding.kind in _ASSIGNMENT_KINDS and (
                is_quoted or finding.end >= cursor
            ):
                cursor = max(
                    cursor, _WHOLE_VALUE.match(original, finding.value_start).end()
                )
            cursor = max(cursor, finding.end)
        return PLACEHOLDER.join([*segments, original[cursor:]]) if findings else None

    redacted = apply_row_udf(redact_text, "string", whole_text(text))
    updates = {text: redacted, length: F.length(redacted)}
    return docs.withColumns(
        {
            name: F.coalesce(expr, name)
            for name, expr in updates.items()
            if name in docs.columns
        }
    )


def find_secrets(text: str, reach: int = MAX_LINK_DISTANCE) -> list[Finding]:
    """Return all base findings, plus weak findings within ``reach`` characters of a complementary finding.

    Results are ordered by start offset, then by rule.
    """
    base = list(_find_rule_matches(text, BASE_RULES))
    base_keys = {(finding.role, finding.end) for finding in base}
    weak = [
        finding
        for finding in _find_rule_matches(text, WEAK_RULES)
        if (finding.role, finding.end) not in base_keys
    ]
    labelled_ends = {finding.end for finding in base + weak if finding.role != TOKEN}
    candidates = base + [
        finding
        for finding in weak
        if finding.role != TOKEN or finding.end not in labelled_ends
    ]
    if len(candidates) < 2:
        return base
    candidates.sort(key=lambda candidate: candidate.start)

    scope_bounds = [
        0,
        *(match.end() for match in _SCOPE_BOUNDARY.finditer(text)),
        len(text),
    ]
    linked = set()
    for role, complementary_roles in COMPLEMENTARY_ROLES.items():
        # A token already linked to an identifier counts as a secret for the remaining roles.
        complements = [
            c
            for c in candidates
            if c.role in complementary_roles or (c.role == TOKEN and c in linked)
        ]
        linked.update(
            _semi_join(
                [c for c in candidates if c.role == role],
                complements,
                scope_bounds,
                reach,
            )
        )

    findings, credential_id, group_end = [], 0, -1
    for candidate in candidates:
        if candidate in linked:
            credential_id += candidate.start > group_end
            group_end = max(
                group_end, _get_search_window(candidate, scope_bounds, reach)[1]
            )
            findings.append(candidate._replace(credential=credential_id))
        elif candidate.kind in BASE_KINDS:
            findings.append(candidate)
    return findings


def _find_rule_matches(text: str, rules: Sequence[Rule]) -> Iterator[Finding]:
    for rule in rules:
        if any(hint in text for hint in rule.hints):
            for match in re.finditer(rule.pattern, text, re.ASCII):
                if rule.accepts(match[match.lastindex]):
                    start = match.start(0 if rule.has_label else match.lastindex)
                    yield Finding(
                        rule.kind,
                        rule.role,
                        start,
                        match.start(match.lastindex),
                        match.end(),
                    )


def _get_search_window(
    finding: Finding, scope_bounds: list[int], reach: int
) -> tuple[int, int]:
    """Return the finding's span, extended by ``reach`` on both sides and clamped to its scope."""
    scope = bisect_right(scope_bounds, finding.start)
    return max(finding.start - reach, scope_bounds[scope - 1] + 1), min(
        finding.end + reach, scope_bounds[scope] - 1
    )


def _semi_join(
    left: list[Finding], right: list[Finding], scope_bounds: list[int], reach: int
) -> Iterator[Finding]:
    """Yield each ``left`` finding with a ``right`` finding shortly before or after it, without materializing pairs."""
    starts = [other.start for other in right]
    ends = sorted(other.end for other in right)
    for finding in left:
        low, high = _get_search_window(finding, scope_bounds, reach)
        num_before = bisect_right(ends, finding.start) - bisect_left(ends, low)
        num_after = bisect_right(starts, high) - bisect_left(starts, finding.end)
        if num_before > 0 or num_after > 0:
            yield finding
