"""Dense feature extraction for the toxicity model, and word and stem extraction for its lexicon."""

import math
import re
from collections.abc import Iterator, Mapping

import numpy as np

from heedwise.llm.batches import BoundedCache

FEATURE_NAMES = (
    "log_words",
    "insult_density",
    "insult_count",
    "weak_density",
    "likely_density",
    "likely_variety",
    "strong_density",
    "strong_variety",
    "second_person_density",
    "second_person_proximity",
    "addressed_share",
    "shouted_density",
    "obfuscated_density",
    "capital_rate",
    "exclamation_rate",
    "punctuation_rate",
)
WEAK, LIKELY, STRONG = 1, 2, 3
STEM_LENGTHS = (3, 4, 5, 6, 7, 8)
SECOND_PERSON_WINDOW = 5
CHARACTERS_AT_ONCE = 1 << 18

# Predefined insults (independent of the labels) and second-person words in English, German, French and Spanish.
INSULTS = frozenset(
    """asshole bastard bitch cretin dickhead dumbass fuck fucker fucking idiot idiots imbecile jerk loser losers moron
    morons motherfucker scum scumbag shit stupid arschloch dummkopf scheiße vollidiot wichser abruti connard connasse
    crétin imbécile merde salaud cabrón estúpido gilipollas idiota imbécil mierda pendejo""".split()
)
SECOND_PERSON = frozenset(
    """you your yours yourself yourselves u ur du dich dir dein deine euch euer tu toi ton tes vous votre tú tus usted
    ustedes vosotros""".split()
)

# Matches letters separated by dots or dashes, or a word with optional embedded symbols.
_WORD = re.compile(r"\w(?:(?:[.-]\w){3,}\b|\w*+(?:[*@$!]++\w++)*+)")
_WORD_DELIMITER = re.compile(r"[^\w.*@$!-]|\Z")
_OBFUSCATION_PATTERN = re.compile(r"[^\W\d_][\d*@$!.-]+[^\W\d_]|^[013457][^\W\d_]{3}")
_DEOBFUSCATION_TABLE = str.maketrans("013457@$!", "oieastasi", ".-")

_TIER_BITS = 3
_INSULT = 4
_PRONOUN = 8
_SHOUTED = 16
_OBFUSCATED = 32
_CAPITALS = np.arange(ord("A"), ord("Z") + 1)
_PUNCTUATION = np.array(
    [code for code in range(ord("!"), ord("~") + 1) if not chr(code).isalnum()]
)


def extract_terms(text: str) -> set[str]:
    """Return the distinct terms (normalized words and their prefixes) in a text."""
    return {
        term
        for chunk in _chunk_text(text)
        for word in set(_WORD.findall(chunk))
        for term in _expand_word_terms(_normalize_word(word))
    }


class Featurizer:
    """Computes ``FEATURE_NAMES`` for a full text. ``lexicon`` maps terms to ``WEAK``, ``LIKELY`` or ``STRONG``."""

    def __init__(self, lexicon: Mapping[str, int]) -> None:
        self.lexicon = dict(lexicon)
        self._marks = BoundedCache(self._mark)

    def __reduce__(self) -> tuple:
        return type(self), (self.lexicon,)

    def __call__(self, text: str) -> list[float]:
        flags, indicator_tiers, byte_counts = self._read(text)
        tiers = flags & _TIER_BITS
        insults = flags & _INSULT
        char_rates = byte_counts / max(len(text), 1)

        def density(mask: np.ndarray) -> float:
            return np.count_nonzero(mask) / max(len(flags), 1)

        def count_distinct(min_tier: int) -> int:
            return sum(tier >= min_tier for tier in indicator_tiers.values())

        distances = _nearest_distances(
            np.flatnonzero(tiers >= LIKELY), np.flatnonzero(flags & _PRONOUN)
        )
        return [
            math.log1p(len(flags)),
            density(insults),
            np.count_nonzero(insults),
            density(tiers >= WEAK),
            density(tiers >= LIKELY),
            count_distinct(LIKELY),
            density(tiers >= STRONG),
            count_distinct(STRONG),
            density(flags & _PRONOUN),
            1 / (1 + distances.min(initial=np.inf)),
            np.count_nonzero(distances <= SECOND_PERSON_WINDOW)
            / max(len(distances), 1),
            density(flags & _SHOUTED),
            density(flags & _OBFUSCATED),
            char_rates[_CAPITALS].sum(),
            char_rates[ord("!")],
            char_rates[_PUNCTUATION].sum(),
        ]

    def _read(self, text: str) -> tuple[np.ndarray, dict[str, int], np.ndarray]:
        """Return per-word bit flags, the tiers of distinct words rated ``LIKELY`` or higher, and a byte histogram."""
        flags = bytearray()
        indicator_tiers = {}
        byte_counts = np.zeros(256, np.int64)
        for chunk in _chunk_text(text):
            words = _WORD.findall(chunk)
            chunk_flags = bytes(map(self._marks.__getitem__, words))
            likely_indices = np.flatnonzero(
                (np.frombuffer(chunk_flags, np.uint8) & _TIER_BITS) >= LIKELY
            )
            flags += chunk_flags
            indicator_tiers |= {
                words[i]: chunk_flags[i] & _TIER_BITS for i in likely_indices.tolist()
            }
            byte_counts += np.bincount(
                np.frombuffer(chunk.encode(), np.uint8), minlength=256
            )
        return np.frombuffer(flags, np.uint8), indicator_tiers, byte_counts

    def _mark(self, word: str) -> int:
        normalized = _normalize_word(word)
        tier = max(
            filter(None, map(self.lexicon.get, _expand_word_terms(normalized))),
            default=0,
        )
        return (
            (STRONG | _INSULT if normalized in INSULTS else tier)
            | _PRONOUN * (normalized in SECOND_PERSON)
            | _SHOUTED * (len(word) > 1 and word.isupper())
            | _OBFUSCATED * _is_obfuscated(word)
        )


def _chunk_text(text: str) -> Iterator[str]:
    """Split a long text at word boundaries so that only one chunk's words are in memory at a time."""
    end = 0
    while (start := end) < len(text):
        end = _WORD_DELIMITER.search(text, start + CHARACTERS_AT_ONCE).start()
        yield text[start:end]


def _is_obfuscated(word: str) -> bool:
    return not word.isalpha() and bool(_OBFUSCATION_PATTERN.search(word))


def _normalize_word(word: str) -> str:
    return (
        word.lower().translate(_DEOBFUSCATION_TABLE)
        if _is_obfuscated(word)
        else word.lower()
    )


def _expand_word_terms(word: str) -> list[str]:
    """Return the space-terminated word and its prefixes, which also match inflections and compounds."""
    terminated = f"{word} "
    return [terminated, *[terminated[:length] for length in STEM_LENGTHS]]


def _nearest_distances(positions: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return the distance from each position to the nearest target."""
    padded = np.concatenate([[-np.inf], targets, [np.inf]])
    next_indices = np.searchsorted(padded, positions)
    return np.minimum(
        padded[next_indices] - positions, positions - padded[next_indices - 1]
    )
