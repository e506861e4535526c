"""Byte-level BPE as a tree reduction over a monoid.

The elements of the monoid are encodings, and the product of two is the encoding of their joined bytes. A
row of tokens is the encoding of its bytes exactly if each two neighbours, encoded by themselves, stay as
they are: the first merge across a border between two tokens would also happen with only those two present.
So a product re-encodes just a window around the seam, and doubles it until the window's outermost tokens
come out unchanged. Every pair of neighbours is then known from a valid encoding, and nothing outside moves.

All pieces of a batch of texts climb their trees together, level by level, and on each level equal halves
and equal windows are encoded only once.
"""

import base64
import heapq
import os
import re
import string
import sys
from collections.abc import Mapping, Sequence
from itertools import accumulate
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from heedwise.llm.batches import apply_batch_udf, whole_text
from heedwise.llm.ragged import Ragged

# The pieces that no token may span, as the public rank files expect them.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANK_FILE = "byte_bpe_50k.tiktoken"

LEAF_BYTES = 8
LEAF_TOKENS = 256
LONG_WINDOW_BYTES = 128

_ASCII_SPLIT = re.compile(
    SPLIT_PATTERN.replace(r"\p{L}\p{N}", "A-Za-z0-9")
    .replace(r"\p{L}", "[A-Za-z]")
    .replace(r"\p{N}", "[0-9]")
    .encode()
)
_NO_TOKEN = (1 << 30) - 1
_BYTES = np.arange(256)
_IS_LETTER = np.isin(_BYTES, list(string.ascii_letters.encode()))
_IS_OTHER_ASCII = (_BYTES < 128) & ~_IS_LETTER
# In UTF-8, all white space above U+0020 starts with one of these four bytes.
_IS_NON_SPACE_START = (_BYTES > 0x20) & ~np.isin(_BYTES, [0xC2, 0xE1, 0xE2, 0xE3])

# Filled on first use. A function under `functools.cache` could not travel with a task.
_ASCII_EQUIVALENTS_CACHE: list[np.ndarray] = []


def encode(
    docs: DataFrame,
    tokenizer: "Tokenizer",
    text: str = "text",
    output: str = "token_ids",
) -> DataFrame:
    """Add each whole text's token ids, without special tokens. Nothing is shuffled.

    A null or empty text gives no ids, and a very long one needs about ten times its size in memory. Every row stays,
    repeated or not, an empty table stays empty, and a column named like ``output`` is replaced.
    """
    return docs.withColumn(
        output, apply_batch_udf(tokenizer.encode_all, "array<int>", whole_text(text))
    )


def decode(
    rows: DataFrame,
    tokenizer: "Tokenizer",
    ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Add the bytes that each row's ids stand for. They need not be whole UTF-8 if the ids were cut.

    A null or empty list gives no bytes, and a list with a null or unknown id gives null. Every row stays,
    and a column named like ``output`` is replaced.
    """
    return rows.withColumn(output, apply_batch_udf(tokenizer.decode_all, "binary", ids))


def round_trip(
    docs: DataFrame, tokenizer: "Tokenizer", text: str = "text"
) -> DataFrame:
    """:func:`encode` and then :func:`decode`, with one Python worker for each task instead of two."""

    def both_ways(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode_all(texts)
        return pa.StructArray.from_arrays(
            [ids, tokenizer.decode_all(ids)], ["token_ids", "decoded"]
        )

    coded = apply_batch_udf(
        both_ways, "token_ids array<int>, decoded binary", whole_text(text)
    )
    return docs.withColumns(
        {"token_ids": coded["token_ids"], "decoded": coded["decoded"]}
    )


def resolve_vocabulary_path(path: str | Path | None, default_name: str) -> Path:
    """The given file, or else the one of the default name in the folder ``$TOKENIZER_DIR``."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name the tokenizer's file, or set TOKENIZER_DIR to the folder of {default_name}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], default_name))


class Tokenizer:
    """A vocabulary in which each token's id is also its rank: the pair that spells the lowest merges first."""

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        self.ranks = dict(ranks)
        self.size = max(ranks.values()) + 1
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._vocabulary = pa.array(
            map(self._spellings.get, range(self.size)), pa.large_binary()
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:cut]] << 32 | ranks[token[cut:]]: rank
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        }
        self._pairs = pd.Index(merges, np.int64)
        self._merged = np.array([*merges.values(), _NO_TOKEN])
        self._stand_ins = _get_ascii_equivalents()

    @classmethod
    def from_file(cls, path: str | Path | None = None) -> "Tokenizer":
        """Read lines of a base64 token and its rank. The default file lies in the folder ``$TOKENIZER_DIR``."""
        fields = resolve_vocabulary_path(path, DEFAULT_RANK_FILE).read_bytes().split()
        return cls(
            dict(
                zip(
                    map(base64.b64decode, fields[::2]),
                    map(int, fields[1::2]),
                    strict=True,
                )
            )
        )

    def encode_all(self, texts: pa.Array) -> pa.ListArray:
        """The ids of each of the texts, none of which may be null."""
        data = Ragged.of_bytes(texts)
        ids, bounds = data.map_parts(find_safe_boundaries(data), self._encode_chunks)
        return pa.ListArray.from_arrays(
            bounds.astype(np.int32), ids.astype(np.int32, copy=False)
        )

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        """The bytes of each list of ids; see :func:`decode` for the odd ones."""

        def attempt(ids: pa.Array | None) -> bytes | None:
            try:
                return b"" if ids is None else self.decode(ids.to_numpy(False).tolist())
            except KeyError:
                return None

        return pa.array([attempt(ids.values) for ids in id_lists], pa.binary())

    def decode(self, ids: Sequence[int]) -> bytes:
        """Concatenate the tokens' bytes up a tree of halves."""
        if len(ids) <= LEAF_TOKENS:
            return b"".join(map(self._spellings.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])

    def reduce(self, pieces: Ragged) -> Ragged:
        """Encode each row of bytes as the product of its halves. A leaf is its own half, beside an empty one."""
        lengths = np.diff(pieces.bounds)
        if lengths.max(initial=0) <= LEAF_BYTES:
            return self._merge(pieces)
        cuts = np.repeat(pieces.bounds, 2)[:-1]
        cuts[1::2] += np.where(lengths > LEAF_BYTES, lengths // 2, 0)
        return self.join(Ragged(pieces.values, cuts).map_distinct(self.reduce))

    def join(self, halves: Ragged) -> Ragged:
        """The products of encodings 0 and 1, 2 and 3, and so on."""
        ids = halves.values
        start = halves.bounds[:-1:2]
        seam = halves.bounds[1::2]
        end = halves.bounds[2::2]

        # A product is three slices of the pool: what precedes its window, the window anew, and what follows.
        pool = [ids]
        starts = np.stack([start, seam, seam], 1)
        ends = np.stack([seam, seam, end], 1)
        unsettled = np.flatnonzero((start < seam) & (seam < end))
        reach = 1
        while len(unsettled):
            low = np.maximum(seam[unsettled] - reach, start[unsettled])
            high = np.minimum(seam[unsettled] + reach, end[unsettled])
            anew, bounds = self._spell(Ragged.of_slices(ids, low, high)).map_distinct(
                self._merge
            )
            pooled = bounds + sum(map(len, pool))
            pool.append(anew)
            ends[unsettled, 0], starts[unsettled, 2] = low, high
            starts[unsettled, 1], ends[unsettled, 1] = pooled[:-1], pooled[1:]

            left_holds = (low == start[unsettled]) | (anew[bounds[:-1]] == ids[low])
            right_holds = (high == end[unsettled]) | (
                anew[bounds[1:] - 1] == ids[high - 1]
            )
            unsettled = unsettled[~(left_holds & right_holds)]
            reach = 2 * reach
        products, bounds = Ragged.of_slices(
            np.concatenate(pool), starts.ravel(), ends.ravel()
        )
        return Ragged(products, bounds[::3])

    def _encode_chunks(self, chunks: Ragged) -> Ragged:
        return chunks.map_parts(
            _find_pretoken_boundaries(chunks, self._stand_ins), self._encode_pieces
        )

    def _encode_pieces(self, pieces: Ragged) -> Ragged:
        """A piece that is itself in the vocabulary is that token, whether or not merges lead to it."""
        ids, bounds = self.reduce(pieces)
        token = (
            pc.index_in(pieces.as_binary(), self._vocabulary).fill_null(-1).to_numpy()
        )
        place = len(ids) + np.arange(len(token))
        starts, ends = np.where(
            token < 0, [bounds[:-1], bounds[1:]], [place, place + 1]
        )
        return Ragged.of_slices(np.concatenate([ids, token]), starts, ends)

    def _spell(self, encodings: Ragged) -> Ragged:
        data, token_bounds = Ragged.of_bytes(self._vocabulary.take(encodings.values))
        return Ragged(data, token_bounds[encodings.bounds])

    def _merge(self, windows: Ragged) -> Ragged:
        """Encode by the definition: each step merges every row's lowest-ranked pair, the leftmost among equals."""
        ids = np.insert(self._byte_ids[windows.values], windows.bounds, _NO_TOKEN)
        fences = windows.bounds + np.arange(len(windows.bounds))
        before = np.arange(-1, len(ids) - 1)
        after = np.arange(1, len(ids) + 1)

        def offer(places: np.ndarray) -> np.ndarray:
            """The rank of the pair that starts at each place, above the place itself."""
            return (
                self._merged[
                    self._pairs.get_indexer(ids[places] << 32 | ids[after[places]])
                ]
                << 32
                | places
            )

        offers = offer(before[1:])
        for row in np.flatnonzero(np.diff(windows.bounds) > LONG_WINDOW_BYTES):
            merged = self._merge_long(
                windows.values[windows.bounds[row] : windows.bounds[row + 1]].tobytes()
            )
            inside = slice(fences[row] + 1, fences[row + 1])
            ids[inside], offers[inside] = merged, _NO_TOKEN << 32

        merging = fences[:-1]
        while len(merging):
            best = np.minimum.reduceat(offers, merging)
            merging = merging[best >> 32 < _NO_TOKEN]
            best = best[best >> 32 < _NO_TOKEN]
            place = best & 0xFFFFFFFF
            absorbed = after[place]
            ids[place], ids[absorbed], offers[absorbed] = (
                best >> 32,
                _NO_TOKEN,
                _NO_TOKEN << 32,
            )
            after[place], before[after[absorbed]] = after[absorbed], place
            changed = np.concatenate([before[place], place])
            offers[changed] = offer(changed)

        is_token = ids != _NO_TOKEN
        return Ragged(ids[is_token].astype(np.int32), np.cumsum(is_token)[fences])

    def _merge_long(self, data: bytes) -> list[int]:
        """The same merges for one long row, from a heap. Gives the id of the token that starts at each byte."""
        ranks, size = self.ranks, len(data)
        end_of = list(range(1, size + 2))
        start_of = list(range(-1, size))
        pairs = [
            (ranks[pair], at, at + 1, at + 2)
            for at in range(size - 1)
            if (pair := data[at : at + 2]) in ranks
        ]
        heapq.heapify(pairs)
        while pairs:
            _, start, middle, end = heapq.heappop(pairs)
            if end_of[start] != middle or end_of[middle] != end:
                continue
            end_of[start], start_of[end], end_of[middle] = end, start, 0
            if start and (pair := data[start_of[start] : end]) in ranks:
                heapq.heappush(pairs, (ranks[pair], start_of[start], start, end))
            if end < size and (pair := data[start : end_of[end]]) in ranks:
                heapq.heappush(pairs, (ranks[pair], start, end, end_of[end]))
        return [
            ranks[data[start : end_of[start]]] if end_of[start] else _NO_TOKEN
            for start in range(size)
        ]


def find_safe_boundaries(texts: Ragged) -> np.ndarray:
    """Mark where the split pattern parts two bytes whatever surrounds them: after a word, and before its space."""
    this = texts.values[:-1]
    following = texts.values[1:]
    is_border = np.zeros(len(texts.values) + 1, bool)
    is_border[1:-1] = _IS_LETTER[this] & _IS_OTHER_ASCII[following]
    is_border[:-2] |= (this == ord(" ")) & _IS_NON_SPACE_START[following]
    return is_border


def _get_ascii_equivalents() -> np.ndarray:
    """For every code point, an ASCII character that the split pattern treats alike.

    Each library for regular expressions knows the letters of another Unicode version. Rank files are meant for
    tiktoken, so it is asked for its classes, through a vocabulary of single bytes that keeps just what matches.
    """
    if _ASCII_EQUIVALENTS_CACHE:
        return _ASCII_EQUIVALENTS_CACHE[0]
    everything = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    stand_ins = np.full(sys.maxunicode + 1, ord("!"), np.uint8)
    ranks = {bytes([byte]): byte for byte in range(256)}
    for members, stand_in in {r"\p{L}": "x", r"\p{N}": "0", r"\s": "\t"}.items():
        sieve = tiktoken.Encoding(
            "sieve", pat_str=members, mergeable_ranks=ranks, special_tokens={}
        )
        kept = bytes(sieve.encode_ordinary(everything)).decode()
        stand_ins[np.frombuffer(kept.encode("utf-32-le"), "<u4")] = ord(stand_in)
    stand_ins[:128] = range(128)
    _ASCII_EQUIVALENTS_CACHE.append(stand_ins)
    return stand_ins


def _find_pretoken_boundaries(chunks: Ragged, stand_ins: np.ndarray) -> np.ndarray:
    """Mark where each match of the split pattern starts. It has to be run only on chunks that are no plain word."""
    codes = np.frombuffer(chunks.values.tobytes().decode().encode("utf-32-le"), "<u4")
    offsets = np.append(np.flatnonzero(chunks.values >> 6 != 0b10), len(chunks.values))
    bounds = offsets.searchsorted(chunks.bounds)
    texts = Ragged(stand_ins[codes], bounds).as_binary()
    mixed = np.flatnonzero(
        ~pc.match_substring_regex(texts, r"^ ?[A-Za-z]+$").to_numpy(False)
    )
    borders = []
    for start, text in zip(bounds[mixed].tolist(), texts.take(mixed).to_numpy(False)):
        borders += accumulate(map(len, _ASCII_SPLIT.findall(text)), initial=start)
    is_border = np.zeros(len(chunks.values) + 1, bool)
    is_border[offsets[borders]] = True
    return is_border
