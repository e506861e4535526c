"""Pack documents into training sequences using best-fit decreasing (Ding et al., "Fewer Truncations Improve
Language Modeling", 2024).

Only documents longer than the window are split, into full-window chunks and a remainder. Chunks are processed
longest first, and each is assigned to the open sequence that it fits most tightly. A segment tree over the
remaining capacities finds that sequence in logarithmic time, regardless of how many are open.

Chunks are hash-partitioned into groups of bounded size that are packed independently. Each group is a random
sample of the corpus, so it packs as tightly as the full corpus would, except for its last sequences. A single shuffle
moves the chunks to their groups, Spark sorts them there, and only their lengths are sent back to Python.
"""

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedwise.llm.batches import map_batches, whole_text
from heedwise.llm.ragged import Ragged
from heedwise.llm.tokenizer_files import LibraryTokenizer
from heedwise.session import get_shuffle_partitions

CHUNK_SCHEMA = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, token_ids array<int>"


@dataclass(frozen=True)
class PackingConfig:
    """Packing settings. Every document ends with ``end_of_document``, and a sequence holds at most ``window`` tokens.

    Shorter sequences are padded with ``pad``, unless their length is a power of two and ``keep_powers_of_two`` is set:
    a trainer can batch such sequences by length instead.
    """

    end_of_document: int
    window: int = 2048
    pad: int = 0
    keep_powers_of_two: bool = True
    documents_per_group: int = 4096

    def __post_init__(self) -> None:
        if min(self.window, self.documents_per_group) < 1:
            raise ValueError("Windows and groups cannot be empty")


def pack(
    docs: DataFrame,
    tokenizer: LibraryTokenizer,
    packing: PackingConfig,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per chunk (:data:`CHUNK_SCHEMA`), with its ``sequence_id`` and its ``offset`` in that sequence.

    ``start`` is the chunk's token offset in its document, ``doc_tokens`` is the document's token count, and
    ``ids_crc32`` is the checksum of the chunk's token ids as little-endian 32-bit integers. Sequence ids are
    interleaved across groups, so the highest ids have gaps. The result is independent of input order and partitioning.

    A null or empty text yields only the end-of-document token. A very long text needs about ten times its size in
    memory. Rows with a null or duplicate id are packed like any other, and equal-length chunks are ordered by id and
    start. Other columns are ignored, and empty input returns no chunks.
    """
    texts = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), whole_text(text).alias("text")
    )
    num_groups = max(1, math.ceil(texts.count() / packing.documents_per_group))
    key_cols = ("doc_id", "start", "doc_tokens", "ids_crc32")
    per_worker = docs.sparkSession.sparkContext.broadcast({})
    chunks = map_batches(
        texts,
        partial(_tokenize_and_chunk, tokenizer, per_worker, packing),
        CHUNK_SCHEMA,
    )
    sorted_chunks = (
        chunks.withColumn("group", F.pmod(F.xxhash64(*key_cols), F.lit(num_groups)))
        .repartitionById(
            min(num_groups, get_shuffle_partitions(docs.sparkSession)),
            F.col("group").cast("int"),
        )
        .sortWithinPartitions("group", F.desc("length"), *key_cols)
    )
    sequence_id = F.col("place.sequence") * num_groups + F.col("group")
    packed = sorted_chunks.withColumn("place", _pack_best_fit(packing.window))
    return packed.select(
        *chunks.columns, sequence_id.alias("sequence_id"), "place.offset"
    )


def sequences(chunks: DataFrame, packing: PackingConfig) -> DataFrame:
    """Assemble the output of :func:`pack` into one row per ``sequence_id``, with ``token_ids`` including ``padding``.

    ``doc_ids``, ``starts`` and ``lengths`` describe the chunks in order, so every token can be traced to its position
    in a document. ``position_ids`` restart at 0 for each chunk and for the padding, which marks the boundaries for an
    attention kernel. Empty input returns no sequences.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "token_ids"))
    )
    grouped = chunks.groupBy("sequence_id").agg(
        sorted_chunks.alias("pieces"), F.sum("length").alias("filled")
    )
    skip_padding = F.lit(packing.keep_powers_of_two) & (F.bit_count("filled") == 1)
    padding = (
        F.when(skip_padding, 0).otherwise(packing.window - F.col("filled")).cast("int")
    )
    segment_lengths = F.array_remove(
        F.array_append(F.col("pieces.length").cast("array<int>"), padding), 0
    )
    return grouped.select(
        "sequence_id",
        F.concat(
            F.flatten("pieces.token_ids"), F.array_repeat(F.lit(packing.pad), padding)
        ).alias("token_ids"),
        F.flatten(
            F.transform(
                segment_lengths, lambda length: F.sequence(F.lit(0), length - 1)
            )
        ).alias("position_ids"),
        padding.alias("padding"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.start").alias("starts"),
        F.col("pieces.length").alias("lengths"),
    )


class CapacityTree:
    """A segment tree that indexes open sequences by remaining capacity.

    Leaf ``c`` holds ``c`` if some sequence has exactly that capacity left, and 0 otherwise. Each internal node
    holds the maximum of its children, so the leftmost leaf with enough capacity is found by descending from the root.
    """

    def __init__(self, window: int) -> None:
        self.window, self.opened = window, 0
        self._leaves = 1 << (window - 1).bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = {}

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk by best fit and return ``(sequence, offset)``. Ties go to the last updated sequence."""
        if capacity := self._tightest(length):
            sequence = self._with_room[capacity].pop()
            if not self._with_room[capacity]:
                self._set_leaf(capacity, 0)
        else:
            capacity, sequence, self.opened = self.window, self.opened, self.opened + 1
        if remaining := capacity - length:
            self._with_room.setdefault(remaining, []).append(sequence)
            self._set_leaf(remaining, remaining)
        return sequence, self.window - capacity

    def _tightest(self, length: int) -> int:
        tree, node = self._most_room, 1
        if tree[node] < length:
            return 0
        while node < self._leaves:
            node = 2 * node + (tree[2 * node] < length)
        return tree[node]

    def _set_leaf(self, capacity: int, value: int) -> None:
        tree = self._most_room
        node = self._leaves + capacity
        while node and tree[node] != value:
            tree[node] = value
            value = max(value, tree[node ^ 1])
            node = node // 2


def _tokenize_and_chunk(
    tokenizer: LibraryTokenizer,
    per_worker: Broadcast,
    packing: PackingConfig,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    # Broadcast values persist across tasks, so each worker reuses its first tokenizer and that tokenizer's word cache.
    tokenizer = per_worker.value.setdefault("tokenizer", tokenizer)
    for batch in batches:
        encoded = tokenizer.encode_all(batch["text"])
        ids = np.insert(encoded.values, encoded.bounds[1:], packing.end_of_document)
        doc_tokens = encoded.lengths + 1
        chunk_counts = -(-doc_tokens // packing.window)
        doc_index = np.arange(len(batch)).repeat(chunk_counts)
        start = (
            np.arange(len(doc_index))
            - (chunk_counts.cumsum() - chunk_counts)[doc_index]
        ) * packing.window
        length = np.minimum(doc_tokens[doc_index] - start, packing.window)
        chunks = Ragged(ids.astype("<i4", copy=False), np.append(0, length.cumsum()))
        checksums = list(map(zlib.crc32, chunks.rows()))
        yield [
            batch["doc_id"].take(doc_index),
            start,
            length,
            checksums,
            doc_tokens[doc_index],
            chunks.as_lists(),
        ]


def _pack_best_fit(window: int) -> Column:
    """Compute each chunk's ``sequence`` within its group and its ``offset``. Rows must be sorted by group."""

    @F.arrow_udf("sequence long, offset long")
    def assign_chunks(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        current_group, tree = None, None
        for groups, lengths in batches:
            placements = []
            for group, length in zip(groups.to_pylist(), lengths.to_pylist()):
                if group != current_group:
                    current_group, tree = group, CapacityTree(window)
                placements.append(tree.place(length))
            yield pa.array(
                placements, pa.struct({"sequence": pa.int64(), "offset": pa.int64()})
            )

    # Each placement depends on the preceding rows, so Spark must not drop the sort or push a filter below the UDF.
    return assign_chunks.asNondeterministic()("group", "length")
