"""Exact near-duplicate comparison for skewed buckets that are too large to enumerate all candidate pairs.

Texts are ordered by bucket and split into sections with a bounded word count. Each pair of sections is compared once,
using only the texts that share a bucket with a different class in the other section. Candidate pairs are never
shuffled: each task filters them by word overlap, aligns the remaining pairs and emits a link for each match.

A bucket with a single class needs no comparisons, and one dominant class with a few outliers has linear cost. Run time
and shuffle size are quadratic only in the number of sections that one bucket fills with texts from many classes.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedwise.llm.batches import map_partitions
from heedwise.llm.order_minhash import OrderMinHash, hash_word_occurrences
from heedwise.llm.ragged import Ragged
from heedwise.operators.groups import with_running_sum
from heedwise.operators.joins import prepare_lookup, salted_join
from heedwise.session import get_shuffle_partitions
from heedwise.workspace import spill

WORDS_PER_SECTION = 200_000

# Number of most frequent words to index with bitmaps. All other words use posting lists.
_MAX_MAPPED_WORDS = 512


def link_skewed_buckets(
    members: DataFrame, profiles: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return ``child`` to ``parent`` links connecting any two classes with near-duplicates in the same bucket.

    ``members`` has a row per ``doc_id`` and ``bucket``, with the document's ``class_id`` and the bucket's ``size``.
    """
    doc_buckets = members.groupBy("doc_id", "class_id").agg(
        F.collect_set("bucket").alias("buckets"),
        F.max(F.struct("size", "bucket"))["bucket"].alias("home"),
    )
    doc_lengths = spill(
        doc_buckets.join(
            profiles.groupBy("doc_id").agg(F.sum("length").alias("length")), "doc_id"
        )
    )
    offsets = with_running_sum(
        doc_lengths, "before", "length", ["home", "class_id", "doc_id"]
    )
    assigned = spill(
        offsets.selectExpr(
            "doc_id",
            "class_id",
            "buckets",
            f"before DIV {WORDS_PER_SECTION} AS section",
        )
    )

    memberships = assigned.select(
        "doc_id", "class_id", "section", F.explode("buckets").alias("bucket")
    )
    sections = memberships.groupBy("bucket", F.col("section").alias("host")).agg(
        F.expr("if(min(class_id) = max(class_id), min(class_id), NULL) AS only_class")
    )
    per_bucket = spill(
        sections.groupBy("bucket").agg(
            F.collect_list(F.struct("host", "only_class")).alias("hosts")
        )
    )
    target_sections = F.expr(
        "filter(hosts, entry -> NOT entry.only_class <=> class_id).host"
    )
    doc_targets = (
        salted_join(memberships, per_bucket, ["bucket"], "doc_id")
        .groupBy("doc_id", "class_id", "section")
        .agg(
            F.array_distinct(
                F.flatten(F.collect_set(F.sort_array(target_sections)))
            ).alias("hosts")
        )
    )
    words = profiles.select("doc_id", "words").join(
        prepare_lookup(assigned), "doc_id", "semi"
    )
    rows = (
        doc_targets.join(words.repartition("doc_id").distinct().hint("merge"), "doc_id")
        .withColumn("host", F.explode("hosts"))
        .selectExpr(
            "least(section, host) AS low",
            "greatest(section, host) AS high",
            "section",
            "doc_id",
            "class_id",
            "words",
        )
    )
    partitioned_rows = rows.repartition(
        get_shuffle_partitions(rows.sparkSession), "low", "high"
    )
    sorted_rows = partitioned_rows.sortWithinPartitions("low", "high")
    return map_partitions(
        sorted_rows, partial(_link_section_pairs, method), "child long, parent long"
    )


class _WordIndex:
    """An inverted index for counting the exact word overlap, including repeats, of a text with each indexed text."""

    def __init__(self, texts: Ragged, indexed_ids: np.ndarray) -> None:
        _, word_ids, counts = np.unique(
            hash_word_occurrences(texts).values, return_inverse=True, return_counts=True
        )
        ranks = (-counts).argsort().argsort()[word_ids]
        text_ids = texts.owners()
        in_bitmap = ranks < _MAX_MAPPED_WORDS
        self._bitmaps = np.zeros(
            (_MAX_MAPPED_WORDS // 64, len(texts.lengths)), np.uint64
        )
        bits = np.uint64(1) << (ranks[in_bitmap] % 64).astype(np.uint64)
        np.bitwise_or.at(
            self._bitmaps, (ranks[in_bitmap] // 64, text_ids[in_bitmap]), bits
        )
        self._indexed_bitmaps = np.ascontiguousarray(self._bitmaps[:, indexed_ids])

        in_postings = ~in_bitmap & np.isin(text_ids, indexed_ids)
        self._holders = indexed_ids.searchsorted(
            text_ids[in_postings][ranks[in_postings].argsort()]
        )
        self._sizes = np.bincount(ranks[in_postings], minlength=len(counts))
        self._ends = self._sizes.cumsum()
        self._ranks = ranks
        self._bounds = texts.bounds

    def shared_with(self, text: int) -> np.ndarray:
        ranks = self._ranks[self._bounds[text] : self._bounds[text + 1]]
        sizes = self._sizes[ranks]
        postings = self._holders[
            np.arange(sizes.sum()) + (self._ends[ranks] - sizes.cumsum()).repeat(sizes)
        ]
        bit_counts = np.bitwise_count(
            self._indexed_bitmaps & self._bitmaps[:, text, None]
        ).sum(axis=0, dtype=np.int16)
        return bit_counts + np.bincount(postings, minlength=len(bit_counts))


def _link_section_pairs(
    method: OrderMinHash, rows: Iterator[tuple]
) -> Iterator[tuple[int, int]]:
    """Yield near-duplicate links for each section pair, skipping comparisons between classes already linked."""
    for (low, high), group in groupby(rows, itemgetter(0, 1)):
        _, _, sections, doc_ids, classes, words = zip(*group)
        texts = Ragged(
            np.frombuffer(b"".join(words), np.uint32),
            np.cumsum([0, *map(len, words)]) // 4,
        )
        probes, indexed = (
            np.flatnonzero(np.equal(sections, section)) for section in (low, high)
        )
        index = _WordIndex(texts, indexed)
        classes = np.array(classes)
        min_overlap = np.array(
            [length - method.most_edits(length) for length in texts.lengths.tolist()]
        )
        indexed_min_overlap = min_overlap[indexed]
        for probe in probes:
            overlap_margin = index.shared_with(probe) - np.maximum(
                indexed_min_overlap, min_overlap[probe]
            )
            hits = np.flatnonzero(overlap_margin >= 0)
            hits = hits[
                (classes[indexed[hits]] != classes[probe])
                & ((indexed[hits] < probe) | (low < high))
            ]
            candidates = indexed[hits[(-overlap_margin[hits]).argsort()]]
            while len(candidates):
                candidate = candidates[0]
                candidates = candidates[1:]
                if method.are_near_copies(words[probe], words[candidate]):
                    yield max(doc_ids[probe], doc_ids[candidate]), min(
                        doc_ids[probe], doc_ids[candidate]
                    )
                    classes[classes == classes[candidate]] = classes[probe]
                    candidates = candidates[classes[candidates] != classes[probe]]
