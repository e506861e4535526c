"""Order MinHash sketches and similarity checks for near-duplicate detection.

Texts are lowercased and split into words on whitespace; in scripts without spaces, each character is a word. Shingles
are labelled with their occurrence index, so repetition counts. Each sketch takes the few shingles with the smallest
hashes, in text order, so the sketches of two texts match only if they share both content
*and* order (Marçais et al., "Locality-Sensitive Hashing for the Edit Distance", 2019).
"""

from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from heedwise.llm.alignment import banded_distance
from heedwise.llm.hashing import GOLDEN_GAMMA, derive_seeds, mix64, hash_words
from heedwise.llm.ragged import Ragged
from heedwise.llm.scripts import UNSPACED_SCRIPT_RANGES

SKETCH_SCHEMA = "digest binary, buckets array<long>"
PROFILE_SCHEMA = "words binary, length long, parity binary, finer_buckets array<long>"
PARITY_BITS_PER_WORD = 2

# Oversampling factor: about this many times the required number of minima pass the cutoff and need sorting.
_SHORTLIST = 6
_RANKS_PER_BATCH = 1 << 20
_ROUNDING_TOLERANCE = 1e-9


class Outline(NamedTuple):
    """A text's ``length`` in words and a parity bitmap of ``width`` bits, where each word occurrence flips one bit.

    The Hamming distance of two bitmaps never exceeds the number of differing words, even after XOR-folding one in half.
    """

    length: int
    width: int
    bits: int

    @classmethod
    def of(cls, length: int, parity: bytes) -> "Outline":
        return cls(length, 8 * len(parity), int.from_bytes(parity))

    def least_edits(self, longer: "Outline") -> int:
        """Return a lower bound on the edit distance: each edit removes at most one word and adds at most one."""
        _, width, bits = longer
        while width > self.width:
            width //= 2
            bits = bits >> width ^ bits & (1 << width) - 1
        length_diff = longer.length - self.length
        return max(length_diff, ((bits ^ self.bits).bit_count() + length_diff) // 2)


class OrderMinHash:
    """Detect near duplicates: texts where ``1 - word edit distance / longer word count`` is at least ``similarity``.

    Sketches only generate candidate pairs, which banded alignment verifies. A pair whose shingles have Jaccard index J
    matches on each of the ``sketches`` with a probability of about J ** ``sampled``. Scattered edits change the most
    shingles; with the defaults, their recall is still 86% at similarity 0.8, 98% at 0.85 and nearly 100% from 0.9.
    """

    def __init__(
        self,
        similarity: float = 0.8,
        shingle_words: int = 5,
        sampled: int = 2,
        sketches: int = 48,
    ) -> None:
        if not 0 < similarity <= 1 or min(shingle_words, sampled, sketches) < 1:
            raise ValueError(
                "The similarity must lie above 0 and up to 1, and the sizes must be positive"
            )
        self.similarity = similarity
        self.shingle_words = shingle_words
        self.sampled = sampled
        self.sketches = sketches
        self._multipliers = (
            derive_seeds("order minhash", sketches).astype(np.uint32) | 1
        )

    def sketch_all(self, texts: pa.Array) -> pa.StructArray:
        """Return ``SKETCH_SCHEMA`` rows: a text's 128-bit word digest and, if it has shingles, a bucket per sketch."""
        words, word_bytes = _tokenize_and_hash(texts)
        digests = [
            xxhash.xxh3_128_digest(b"".join(parts))
            for parts in zip(words.rows(), word_bytes.rows())
        ]
        shingles, bounds = self.shingles(words)
        non_empty = Ragged(shingles, np.unique(bounds))
        buckets = pa.ListArray.from_arrays(
            (non_empty.bounds.searchsorted(bounds) * self.sketches).astype(np.int32),
            self._buckets(non_empty).ravel().view(np.int64),
        )
        return pa.StructArray.from_arrays(
            [pa.array(digests, pa.binary()), buckets], ["digest", "buckets"]
        )

    def profile_all(self, texts: pa.Array, skewed_sketches: pa.Array) -> pa.StructArray:
        """Return ``PROFILE_SCHEMA`` rows: word hashes, :class:`Outline` and sub-buckets for ``skewed_sketches``."""
        words, _ = _tokenize_and_hash(texts)
        sub_buckets = map(
            self._finer_buckets,
            self.shingles(words).rows(),
            Ragged.of_lists(skewed_sketches).rows(),
        )
        columns = [
            pa.array((row.tobytes() for row in words.rows()), pa.binary()),
            pa.array(words.lengths, pa.int64()),
            pa.array(
                map(_compute_parity_bitmap, hash_word_occurrences(words).rows()),
                pa.binary(),
            ),
            pa.array(sub_buckets, pa.list_(pa.int64())),
        ]
        return pa.StructArray.from_arrays(
            columns, ["words", "length", "parity", "finer_buckets"]
        )

    def shingles(self, words: Ragged) -> Ragged:
        """Hash each row's shingle occurrences in text order. Both ends are padded so short texts have shingles too."""
        pad_width = self.shingle_words - 1
        padded = np.insert(words.values, words.bounds.repeat(pad_width), 0)
        hashes = np.full(len(padded) - pad_width, GOLDEN_GAMMA)
        for offset in range(self.shingle_words):
            hashes += padded[offset : offset + len(hashes)]
            hashes *= GOLDEN_GAMMA
        return _hash_occurrences(
            Ragged(hashes, words.bounds + pad_width * np.arange(len(words.bounds)))
        )

    def most_edits(self, longer_length: int) -> int:
        return int((1 - self.similarity) * longer_length + _ROUNDING_TOLERANCE)

    def are_near_copies(self, left: bytes, right: bytes) -> bool:
        """Run the exact similarity check on two profiles' word hashes. Each word only in the longer costs an edit."""
        shorter, longer = sorted(
            (np.frombuffer(words, np.uint32) for words in (left, right)), key=len
        )
        max_edits = self.most_edits(len(longer))
        sorted_shorter = np.sort(shorter)
        distinct, counts = np.unique(longer, return_counts=True)
        missing = counts - (
            sorted_shorter.searchsorted(distinct, "right")
            - sorted_shorter.searchsorted(distinct)
        )
        return (
            bool(missing.clip(0).sum() <= max_edits)
            and banded_distance(shorter, longer, max_edits) is not None
        )

    def _finer_buckets(self, shingles: np.ndarray, sketches: np.ndarray) -> np.ndarray:
        """Hash a text's first k minima for each given sketch, with k starting at ``sampled + 1`` and doubling."""
        depths = (self.sampled + 1) << np.arange(
            (len(shingles) // (self.sampled + 1)).bit_length()
        )
        buckets = [np.empty(0, np.uint64)]
        batch_size = max(_RANKS_PER_BATCH // max(len(shingles), 1), 1)
        for start in range(0, len(sketches), batch_size):
            multipliers = self._multipliers[sketches[start : start + batch_size], None]
            positions = (shingles.astype(np.uint32) * multipliers).argsort(axis=1)
            minima = mix64(
                shingles[positions]
                + (np.diff(positions, prepend=-1) > 0)
                + multipliers * GOLDEN_GAMMA
            )
            buckets.append(minima.cumsum(axis=1)[:, depths - 1].ravel())
        return np.concatenate(buckets).view(np.int64)

    def _buckets(self, shingles: Ragged) -> np.ndarray:
        """For each row and sketch, hash the row's lowest-ranked shingles in text order."""
        row_ids = shingles.owners()
        keys = shingles.values.astype(np.uint32)
        sample_sizes = np.minimum(shingles.lengths, self.sampled)
        rows = np.arange(len(sample_sizes))
        fractions = np.minimum(_SHORTLIST * self.sampled / shingles.lengths, 1)
        cutoff = (fractions * np.iinfo(np.uint32).max).astype(np.uint32)[row_ids]

        def compute_sketch(multiplier: np.uint32) -> np.ndarray:
            ranks = keys * multiplier
            candidates = np.flatnonzero(ranks <= cutoff)
            if (
                undersampled := np.bincount(
                    row_ids[candidates], minlength=len(sample_sizes)
                )
                < sample_sizes
            ).any():
                candidates = np.flatnonzero((ranks <= cutoff) | undersampled[row_ids])
            sort_keys = row_ids[candidates] << 32 | ranks[candidates]
            thresholds = np.sort(sort_keys)[
                row_ids[candidates].searchsorted(rows) + sample_sizes - 1
            ]
            minima = candidates[sort_keys <= thresholds[row_ids[candidates]]]
            hashes = mix64(
                shingles.values[minima]
                + _index_within_runs(row_ids[minima]) * GOLDEN_GAMMA
                + multiplier
            )
            return np.add.reduceat(hashes, row_ids[minima].searchsorted(rows))

        return np.column_stack(list(map(compute_sketch, self._multipliers)))


def hash_word_occurrences(words: Ragged) -> Ragged:
    """Hash each row's words so that repeated occurrences of a word get distinct hashes."""
    return _hash_occurrences(Ragged(words.values * GOLDEN_GAMMA, words.bounds))


def _hash_occurrences(hashes: Ragged) -> Ragged:
    """Hash each value together with its occurrence index within its row. Modifies the input values in place."""
    row_keys = hashes.values + hashes.owners().astype(np.uint64)
    repeats = np.flatnonzero(pd.Series(row_keys).duplicated())
    repeats = repeats[row_keys[repeats].argsort(kind="stable")]
    hashes.values[repeats] += 1 + _index_within_runs(row_keys[repeats])
    return Ragged(mix64(hashes.values), hashes.bounds)


def _compute_parity_bitmap(words: np.ndarray) -> bytes:
    num_bits = max(1 << (PARITY_BITS_PER_WORD * len(words)).bit_length(), 64)
    return np.packbits(
        np.bincount((words % num_bits).astype(np.intp), minlength=num_bits) & 1
    ).tobytes()


def _index_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its run of equal values."""
    positions = np.arange(len(sorted_values), dtype=np.uint64)
    return positions - np.maximum.accumulate(
        positions * (sorted_values != np.roll(sorted_values, 1))
    )


def _tokenize_and_hash(texts: pa.Array) -> tuple[Ragged, Ragged]:
    """Return each text's 32-bit word hashes and the bytes of its words, concatenated without whitespace."""
    spaced = pc.replace_substring_regex(
        pc.utf8_lower(texts), f"[{UNSPACED_SCRIPT_RANGES}]", r" \0 "
    )
    # Trim first: Arrow does not reliably split on trailing whitespace at the end of an array.
    token_lists = pc.utf8_split_whitespace(pc.utf8_rtrim_whitespace(spaced))
    tokens = Ragged.of_bytes(token_lists.values)
    list_offsets = token_lists.offsets.to_numpy()
    starts = tokens.bounds[:-1][tokens.lengths > 0]
    text_bounds = tokens.bounds[list_offsets]
    return Ragged(hash_words(tokens), starts.searchsorted(text_bounds)), Ragged(
        tokens.values, text_bounds
    )
