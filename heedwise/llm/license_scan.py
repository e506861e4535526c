"""Detect license texts and notices using conditional compression.

The words around license keywords (``cues``) form candidate blocks. Each block is compressed once on its own and once
with each template as a raw zstandard dictionary; a block that contains the template compresses much better. Templates
are ranked by bytes saved, and the top candidates are verified with a word-level diff, which also reports exactly where
the text differs from the template. There is no shuffle.

Full licenses are hundreds of times longer than notices, so the two groups use different block sizes, and only texts
with enough keyword matches are searched for full licenses.
"""

import re
from array import array
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import Match, SequenceMatcher
from itertools import chain
from typing import NamedTuple

import numpy as np
import xxhash
import zstandard
from pyspark.sql import DataFrame

from heedwise.llm.batches import apply_row_udf, whole_text
from heedwise.llm.license_templates import (
    GENERIC_SPDX_TEMPLATE,
    SPDX_TAG,
    Template,
    build_standard_templates,
    load_full_licenses,
)

LICENSE_KEYWORDS = "licen copyright reserved permission redistribut warrant liab unencumbered gpl commons cc0".split() + [
    "cc by"
]
MARGIN_WORDS = 40
MAX_NOTICE_WORDS = 400

# Ranking by bytes saved favors long templates, so short notices qualify by savings relative to their own size.
MAX_CANDIDATES = 6
MIN_CANDIDATE_RATIO = 0.4

# Faster strategies skip ahead through non-matching input and can miss a short notice.
_ZSTD_SEARCH_PARAMS = {
    "strategy": zstandard.STRATEGY_BTOPT,
    "min_match": 6,
    "search_log": 3,
}
_WORD_BYTES = 8

# Ignore words that vary between copies of the same license text, and normalize spelling variants.
_STOP_WORDS = frozenset("a the version v terms of".split())
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "https": "http",
    "noderivs": "noderivatives",
    "gplv": "gpl",
    "lgplv": "lgpl",
    "agplv": "agpl",
}
_WORD = re.compile(r"\d+(?:\.\d+)*|[^\W\d_]+")

# An SPDX tag contains one license identifier, or several joined by operators.
_OPERAND = r"\(*+[A-Za-z0-9](?:[\w.:-]*[A-Za-z0-9])?\+?\)*+"
_SPDX_TAG_PATTERN = re.compile(
    rf"(?i:{SPDX_TAG})[ \t]*+({_OPERAND}(?: (?:AND|OR|WITH) {_OPERAND})*+)", re.ASCII
)

FINDINGS_SCHEMA = (
    "array<struct<license: string, start: long, end: long, saved_bytes: int, similarity: double, "
    "differences: array<struct<expected: string, found: string>>>>"
)


class Finding(NamedTuple):
    """A license match spanning code points ``[start, end)``. Empty ``differences`` means an exact template match."""

    license: str
    start: int
    end: int
    saved_bytes: int
    similarity: float
    differences: list[tuple[str, str]]


def scan(
    docs: DataFrame,
    scanner: "LicenseScanner | None" = None,
    text: str = "text",
    output: str = "licenses",
) -> DataFrame:
    """Scan each text in full and add a column listing its license findings, ordered by position.

    Null and empty texts have no findings. Ties between templates are broken by list order. A very long text containing
    a keyword needs about ten times its size in memory. All rows are preserved, empty input is supported, and an
    existing ``output`` column is replaced.
    """
    return docs.withColumn(
        output,
        apply_row_udf(
            (scanner or LicenseScanner()).find, FINDINGS_SCHEMA, whole_text(text)
        ),
    )


class LicenseScanner:
    """Match text against license templates.

    A template matches if its word-level similarity is at least ``min_similarity`` and none of its numbers is replaced
    by another. Case, punctuation, line breaks and comment markers are ignored. Every template must contain one of the
    ``cues``, which are keyword prefixes. For an SPDX tag, the full license expression is reported as the license.
    """

    def __init__(
        self,
        templates: Sequence[Template] | None = None,
        min_similarity: float = 0.9,
        cues: Sequence[str] = LICENSE_KEYWORDS,
    ) -> None:
        self.templates = list(
            templates
            or [
                *build_standard_templates(),
                GENERIC_SPDX_TEMPLATE,
                *load_full_licenses(),
            ]
        )
        self._cues = tuple(cues)
        self._cue = re.compile(
            "|".join(re.escape(cue).replace(r"\ ", "[ -]") for cue in cues),
            re.IGNORECASE,
        )
        compiled = [
            _CompiledTemplate(template.license, *self._read(template.text)[::2])
            for template in self.templates
        ]
        notices = [
            template for template in compiled if len(template.words) <= MAX_NOTICE_WORDS
        ]
        full_licenses = [
            template for template in compiled if len(template.words) > MAX_NOTICE_WORDS
        ]
        self._shelves = [
            _TemplateGroup(group, min_similarity)
            for group in (notices, full_licenses)
            if group
        ]

    def find(self, text: str) -> list[Finding]:
        normalized = text.lower().replace("-", " ")
        if not any(cue in normalized for cue in self._cues):
            return []
        words, spans, cues = self._read(text)
        findings = [
            finding for group in self._shelves for finding in group.find(words, cues)
        ]

        # Overlapping blocks can produce duplicate or partial matches, so keep the longest.
        deduplicated = []
        is_covered = np.zeros(len(words), bool)
        for finding in sorted(
            findings, key=lambda finding: finding.start - finding.end
        ):
            if not is_covered[finding.start : finding.end].any():
                is_covered[finding.start : finding.end] = True
                remapped = finding._replace(
                    start=int(spans[finding.start, 0]),
                    end=int(spans[finding.end - 1, 1]),
                )
                spdx_match = _SPDX_TAG_PATTERN.match(text, remapped.start)
                deduplicated.append(
                    remapped._replace(license=spdx_match[1], end=spdx_match.end())
                    if spdx_match
                    else remapped
                )
        return sorted(deduplicated, key=lambda finding: finding.start)

    def _read(self, text: str) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Tokenize a text and return its words, their spans and the word indices of keyword matches."""
        words, spans = _tokenize(text)
        return (
            words,
            spans,
            np.searchsorted(
                spans[:, 1], [match.start() for match in self._cue.finditer(text)]
            ),
        )


class _CompiledTemplate(NamedTuple):
    license: str
    words: list[str]
    cues: np.ndarray

    def reach(self) -> int:
        """Return the maximum distance from any template word to its nearest keyword."""
        if not len(self.cues):
            raise ValueError(f"A template of {self.license} contains none of the cues")
        return max(
            self.cues[0],
            len(self.words) - self.cues[-1],
            np.diff(self.cues).max(initial=0) // 2,
        )


class _TemplateGroup:
    """Templates of similar length that are matched against the same candidate blocks."""

    def __init__(
        self, templates: Sequence[_CompiledTemplate], min_similarity: float
    ) -> None:
        self.min_similarity = min_similarity
        self._licenses, self._wordings, cues = zip(*templates)
        self._bags = list(map(Counter, self._wordings))
        self._sizes = _WORD_BYTES * np.array(list(map(len, self._wordings)))
        self._shortest = min_similarity * min(map(len, self._wordings))
        self._longest = 2 * max(map(len, self._wordings))
        self._margin = max(
            MARGIN_WORDS, *(template.reach() * 5 // 4 for template in templates)
        )
        self._least_cues = min(map(len, cues)) // 2
        self._compressors: list[zstandard.ZstdCompressor] = []

    def find(self, words: list[str], cues: np.ndarray) -> Iterator[Finding]:
        """Yield findings with spans expressed as word offsets."""
        if len(cues) >= self._least_cues:
            for start, end in self._blocks(len(words), cues):
                yield from self._findings(words, start, end)

    def reductions(self, block: Sequence[str]) -> np.ndarray:
        """Return the bytes saved by compressing the block with each template as the dictionary."""
        if not self._compressors:
            self._compressors = [
                _build_compressor(template_words)
                for template_words in [[], *self._wordings]
            ]
        data = _encode_words(block)
        baseline_size, *conditional_sizes = (
            len(compressor.compress(data)) for compressor in self._compressors
        )
        return baseline_size - np.array(conditional_sizes)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_compressors": []}

    def _blocks(self, num_words: int, cues: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield word ranges around keywords, splitting long ones with enough overlap that any match fits in one block."""
        near_cue = np.zeros(num_words, bool)
        for word_index in cues:
            near_cue[
                max(word_index - self._margin, 0) : word_index + self._margin + 1
            ] = True
        for start, end in (
            np.flatnonzero(np.diff(near_cue, prepend=False, append=False))
            .reshape(-1, 2)
            .tolist()
        ):
            for block_start in range(
                start, max(end - self._longest, start + 1), self._longest
            ):
                yield block_start, min(block_start + 2 * self._longest, end)

    def _findings(self, words: list[str], start: int, end: int) -> Iterator[Finding]:
        """Yield every occurrence of the best verified match in a word range, then repeat on the unmatched gaps."""
        pending_ranges = [(start, end)]
        while pending_ranges:
            start, end = pending_ranges.pop()
            if end - start < self._shortest:
                continue
            block = words[start:end]
            saved_bytes = self.reductions(block)
            rank = np.argsort(-saved_bytes, kind="stable").argsort()
            is_candidate = (saved_bytes > 0) & (
                (rank < MAX_CANDIDATES)
                | (saved_bytes >= MIN_CANDIDATE_RATIO * self._sizes)
            )
            matches = [
                self._confirm(index, block, int(saved_bytes[index]))
                for index in np.flatnonzero(is_candidate)
            ]
            best_match = max(filter(None, matches), key=_net_match_score, default=None)
            if best_match:
                occurrences = list(
                    _find_occurrences(
                        block[best_match.start : best_match.end], words, start, end
                    )
                )
                yield from (
                    best_match._replace(start=match_start, end=match_end)
                    for match_start, match_end in occurrences
                )
                boundaries = [start, *chain.from_iterable(occurrences), end]
                pending_ranges += zip(boundaries[::2], boundaries[1::2])

    def _confirm(
        self, template_index: int, block: list[str], saved_bytes: int
    ) -> Finding | None:
        """Diff a template against the block and return a finding with block-relative word offsets, or None."""
        expected = self._wordings[template_index]
        if (
            self._bags[template_index] & Counter(block)
        ).total() < self.min_similarity * len(expected):
            return None
        start, end = _find_densest_span(
            SequenceMatcher(
                None, expected, block, autojunk=False
            ).get_matching_blocks()[:-1]
        )
        actual = block[start:end]
        opcodes = SequenceMatcher(None, expected, actual, autojunk=False).get_opcodes()
        match_count = sum(i2 - i1 for tag, i1, i2, _, _ in opcodes if tag == "equal")
        differences = [
            (" ".join(expected[i1:i2]), " ".join(actual[j1:j2]))
            for tag, i1, i2, j1, j2 in opcodes
            if tag != "equal"
        ]
        similarity = match_count / max(len(expected), len(actual))
        has_number_mismatch = any(
            all(re.search(r"\d", side) for side in difference)
            for difference in differences
        )
        if similarity < self.min_similarity or has_number_mismatch:
            return None
        return Finding(
            self._licenses[template_index],
            start,
            end,
            saved_bytes,
            similarity,
            differences,
        )


def _tokenize(text: str) -> tuple[list[str], np.ndarray]:
    """Return normalized words and their spans, excluding stop words. Repeated words are interned to save memory."""
    words, spans, interned = [], array("q"), {}
    for match in _WORD.finditer(text):
        if (word := match[0].lower()) not in _STOP_WORDS:
            words.append(
                interned.get(word)
                or interned.setdefault(
                    word, _CANONICAL_SPELLINGS.get(word, word).removesuffix(".0")
                )
            )
            spans.extend(match.span())
    return words, np.frombuffer(spans, np.int64).reshape(-1, 2)


def _encode_words(words: Sequence[str]) -> bytes:
    """Encode words as fixed-width hashes, so only whole words match and entropy coding cannot mask small savings."""
    return b"".join(
        xxhash.xxh3_64_digest(word.encode()) for word in ["", *words]
    ) + bytes(_WORD_BYTES)


def _build_compressor(template_words: Sequence[str]) -> zstandard.ZstdCompressor:
    """Build a compressor that uses the template as its dictionary.

    The dictionary is zero-padded because zstandard does not index its last bytes.
    """
    dictionary = zstandard.ZstdCompressionDict(
        _encode_words(template_words) + bytes(16),
        dict_type=zstandard.DICT_TYPE_RAWCONTENT,
    )
    table_log = max(12, (2 * _WORD_BYTES * len(template_words)).bit_length())
    params = zstandard.ZstdCompressionParameters(
        hash_log=table_log, chain_log=table_log, **_ZSTD_SEARCH_PARAMS
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _find_occurrences(
    phrase: list[str], words: list[str], start: int, end: int
) -> Iterator[tuple[int, int]]:
    """Yield the spans of non-overlapping occurrences of ``phrase`` within a word range, from left to right."""
    while (match_end := start + len(phrase)) <= end:
        if words[start:match_end] == phrase:
            yield start, match_end
            start = match_end
        else:
            start += 1


def _net_match_score(finding: Finding) -> int:
    mismatch_count = sum(
        len(side.split()) for difference in finding.differences for side in difference
    )
    return finding.end - finding.start - 2 * mismatch_count


def _find_densest_span(matching_runs: Sequence[Match]) -> tuple[int, int]:
    """Return the word span of the block's highest-scoring chain of matching runs, excluding isolated matches."""
    best_score = 0
    best_span = (0, 0)
    score = 0
    start = 0
    end = 0
    for _, run_start, run_length in matching_runs:
        score -= run_start - end
        if score <= 0:
            score, start = 0, run_start
        score = score + run_length
        end = run_start + run_length
        if score > best_score:
            best_score, best_span = score, (start, end)
    return best_span
