"""Measure vocabulary divergence between sources of the same language.

The job runs in three columnar stages and never materializes individual tokens as Spark rows or Python strings:

1. Each task lowercases and tokenizes its texts, dictionary-encodes the terms and counts them with Arrow's hash
   aggregation. It emits the partial counts in columnar form, one row per vocabulary shard.
2. Each shard's partial counts are merged, and terms below the minimum document frequency are dropped.
3. The remaining terms are resharded, with each language's per-source totals replicated to all of its shards. Each
   shard converts its counts to shares (scaled relative frequencies) and computes its contribution to every divergence.

Work is partitioned by term rather than by source or language, so even a source with a third of the corpus causes no
skew. Shares are integers, so sums are exact and independent of the sharding.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heedwise.llm.batches import map_batches, map_groups, whole_text
from heedwise.llm.hashing import hash_words
from heedwise.llm.ragged import Ragged
from heedwise.operators.groups import top_n_per_group
from heedwise.operators.joins import salted_join
from heedwise.session import get_shuffle_partitions
from heedwise.workspace import spill

# Every non-letter ASCII character is a term separator.
SEPARATORS = r"\x00-\x40\x5B-\x60\x7B-\x7F"

MIN_SHARDS = 32
SHARD_REDUCTION = 10

_KEYS = ("lang", "source", "term")
_PARTIAL_COUNTS_SCHEMA = (
    "shard int, langs array<string>, sources array<string>, run_lengths array<int>, "
    "terms binary, occurrences array<long>, documents array<long>"
)
_VOCAB_COUNTS_SCHEMA = (
    "lang string, source string, term string, occurrences long, is_first boolean"
)
_PARTIAL_RESULTS_SCHEMA = (
    "lang string, source string, part string, item string, value long"
)


@dataclass(frozen=True)
class DivergenceConfig:
    """Configuration for the vocabulary divergence audit.

    A language's vocabulary is the V terms that appear in at least ``min_documents`` of its documents. Given N total
    occurrences of those terms, a term that occurs ``count`` times has the share
    ``1 + floor(scale * (count + smoothing) / (N + smoothing * V))``. ``counts_per_task`` and ``shares_per_shard``
    limit task memory and do not affect the results.
    """

    min_documents: int = 30
    smoothing: int = 5
    scale: int = 1_000_000_000
    terms_per_source: int = 50
    counts_per_task: int = 1_000_000
    shares_per_shard: int = 500_000

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1:
            raise ValueError("All settings of the audit must be positive")

    def shares(self, counts: np.ndarray, total: int, vocab_size: int) -> np.ndarray:
        """Compute exact shares from term counts, using Python integers where very frequent terms overflow int64."""
        smoothed = counts + self.smoothing
        denominator = total + self.smoothing * vocab_size
        shares = smoothed * self.scale // denominator
        overflows = smoothed > np.iinfo(np.int64).max // self.scale
        shares[overflows] = (
            smoothed[overflows].astype(object) * self.scale // denominator
        )
        return shares + 1


def source_divergences(
    docs: DataFrame,
    audit: DivergenceConfig = DivergenceConfig(),
    text: str = "text",
    lang: str = "lang",
    source: str = "source",
) -> DataFrame:
    """Return two rankings of ``item`` by ``value`` for each ``lang`` and ``source``, identified by ``part``.

    - ``pair``: the language's other sources, ranked by the L1 distance between their shares and this source's.
    - ``term``: the source's most overrepresented terms, ranked by how far their share exceeds the language-wide share.

    ``rank`` starts at 1, and ties are broken by ``item`` in UTF-8 byte order. Nulls are treated as empty strings,
    sources with no terms are still compared, and duplicate rows are counted each time. Very long prose needs about
    six times its size in memory. Other columns are ignored, and empty input gives an empty result.
    """
    texts = docs.select(*map(whole_text, (lang, source, text))).toDF(
        "lang", "source", "text"
    )
    vocab_counts = spill(term_counts(texts, audit))
    partials = spill(
        map_groups(
            _shard_counts(vocab_counts, texts, audit),
            ["lang", "shard"],
            partial(_compute_shard_divergences, audit),
            _PARTIAL_RESULTS_SCHEMA,
        )
    )

    group_cols = ["lang", "source", "part"]
    order_by = [F.desc("value"), "item"]
    pairs = (
        partials.filter("part = 'pair'")
        .groupBy(*group_cols, "item")
        .agg(F.sum("value").alias("value"))
    )
    pairs = pairs.withColumn(
        "rank", F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    )
    return pairs.unionByName(
        top_n_per_group(
            partials.filter("part = 'term'"),
            group_cols,
            order_by,
            audit.terms_per_source,
            "rank",
        )
    )


def term_counts(
    texts: DataFrame, audit: DivergenceConfig = DivergenceConfig()
) -> DataFrame:
    """Count the ``occurrences`` of each vocabulary ``term`` by ``lang`` and ``source``, omitting zero counts.

    ``texts`` must have non-null ``lang``, ``source`` and ``text`` columns. ``is_first`` is true for exactly one row
    per language and term.
    """
    shards = max(get_shuffle_partitions(texts.sparkSession), MIN_SHARDS)
    partial_counts = map_batches(
        texts, partial(_count_partition, audit, shards), _PARTIAL_COUNTS_SCHEMA
    )
    return map_groups(
        partial_counts, ["shard"], partial(_merge_shard, audit), _VOCAB_COUNTS_SCHEMA
    )


def _shard_counts(
    vocab_counts: DataFrame, texts: DataFrame, audit: DivergenceConfig
) -> DataFrame:
    """Assign each term count a ``shard``, and replicate per-source totals to every shard as rows with a null term."""
    source_totals = spill(
        vocab_counts.unionByName(
            texts.select("lang", "source"), allowMissingColumns=True
        )
        .groupBy("lang", "source")
        .agg(
            F.zeroifnull(F.sum("occurrences")).alias("occurrences"),
            F.count("term").alias("counts"),
            F.count_if("is_first").alias("firsts"),
        )
    )
    # Each shard outputs pairs and top terms for every source, so it needs far more terms than that to justify a task.
    vocab_size = F.sum("firsts")
    num_sources = F.count("*")
    min_shard_terms = SHARD_REDUCTION * (num_sources + audit.terms_per_source)
    target_parallelism = F.least(
        F.ceil(vocab_size / min_shard_terms),
        F.lit(get_shuffle_partitions(vocab_counts.sparkSession)),
    )
    shards = F.greatest(
        F.ceil(vocab_size * num_sources / audit.shares_per_shard),
        target_parallelism,
        F.lit(1),
    )
    language_stats = spill(
        source_totals.groupBy("lang").agg(
            vocab_size.alias("vocabulary"),
            F.sum("counts").alias("size"),
            shards.alias("shards"),
        )
    )
    combined = vocab_counts.drop("is_first").unionByName(
        source_totals.select("lang", "source", "occurrences"), allowMissingColumns=True
    )
    term_shard = F.array(F.pmod(F.xxhash64("term"), "shards"))
    all_shards = F.sequence(F.lit(0), F.col("shards") - 1)
    return salted_join(combined, language_stats, ["lang"], "term", size="size").select(
        *combined.columns,
        "vocabulary",
        F.explode(
            F.when(F.col("term").isNull(), all_shards).otherwise(term_shard)
        ).alias("shard"),
    )


def _count_batch(batch: pa.RecordBatch) -> pa.Table:
    """Count ``occurrences`` and ``documents`` by language, source and term."""
    tokenized = pc.split_pattern_regex(
        pc.ascii_lower(batch["text"]).cast(pa.binary()), f"[{SEPARATORS}]+"
    )
    terms = tokenized.flatten().dictionary_encode()
    doc_indices = pc.list_parent_indices(tokenized)
    group_ids = pa.array(_factorize_pairs(batch, "lang", "source"))
    tokens = pa.table({"document": doc_indices.cast(pa.int32()), "term": terms.indices})
    per_document = tokens.group_by(["document", "term"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    counts = (
        per_document.append_column("group", group_ids.take(per_document["document"]))
        .group_by(["group", "term"], use_threads=False)
        .aggregate([("count_all", "sum"), ("document", "count"), ("document", "min")])
    )
    columns = {
        name: batch[name].take(counts["document_min"]) for name in ("lang", "source")
    }
    columns["term"] = terms.dictionary.take(counts["term"])
    columns |= {
        "occurrences": counts["count_all_sum"],
        "documents": counts["document_count"],
    }
    return pa.table(columns).filter(pc.not_equal(columns["term"], b""))


def _factorize_pairs(
    table: pa.Table | pa.RecordBatch, first_col: str, second_col: str
) -> np.ndarray:
    """Encode each distinct pair of column values as an integer ID, in order of first appearance."""
    high, low = (
        pc.index_in(table[name], pc.unique(table[name])).to_numpy()
        for name in (first_col, second_col)
    )
    return (
        pa.array(high.astype(np.int64) << 32 | low)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _sum_counts(tables: list[pa.Table]) -> pa.Table:
    aggregations = [("occurrences", "sum"), ("documents", "sum")]
    totals = (
        pa.concat_tables(tables)
        .group_by(_KEYS, use_threads=False)
        .aggregate(aggregations)
    )
    return totals.rename_columns(
        [name.removesuffix("_sum") for name in totals.column_names]
    )


def _count_partition(
    audit: DivergenceConfig, shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    buffer = []
    for batch in batches:
        buffer.append(_count_batch(batch))
        if sum(map(len, buffer)) >= audit.counts_per_task:
            yield _pack_by_shard(_sum_counts(buffer), shards)
            buffer = []
    if buffer:
        yield _pack_by_shard(_sum_counts(buffer), shards)


def _pack_by_shard(counts: pa.Table, shards: int) -> list[pa.Array]:
    """Pack counts into one row per shard, run-length encoding the language and source.

    Terms never contain spaces, so a space is a safe delimiter.
    """
    shard_ids = hash_words(Ragged.of_bytes(counts["term"].combine_chunks())) % shards
    run_keys = shard_ids.astype(np.int64) << 32 | _factorize_pairs(
        counts, "lang", "source"
    )
    order = run_keys.argsort()
    sorted_counts, (_, run_starts, run_lengths) = counts.take(order), np.unique(
        run_keys[order], True, return_counts=True
    )
    unique_shards, first_runs = np.unique(
        shard_ids[order[run_starts]], return_index=True
    )

    def to_list_array(values: pa.ChunkedArray, starts: np.ndarray) -> pa.Array:
        return pa.LargeListArray.from_arrays(
            np.append(starts, len(values)), values.combine_chunks()
        )

    runs = (
        sorted_counts.select(["lang", "source"])
        .take(run_starts)
        .append_column("length", pa.array(run_lengths))
    )
    terms, *count_arrays = (
        to_list_array(sorted_counts[name], run_starts[first_runs])
        for name in ("term", "occurrences", "documents")
    )
    return [
        unique_shards,
        *(to_list_array(column, first_runs) for column in runs.columns),
        pc.binary_join(terms, b" "),
        *count_arrays,
    ]


def _merge_shard(
    audit: DivergenceConfig, _: tuple[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Merge a shard's partial counts and drop terms below the minimum document frequency.

    The buffer is compacted once it has as many new rows as merged rows (and at least ``counts_per_task``), so memory
    scales with the number of distinct keys.
    """
    buffer = []
    for batch in batches:
        run_lengths = batch["run_lengths"].flatten().to_numpy()
        run_indices = np.arange(len(run_lengths)).repeat(run_lengths)
        columns = {
            name: batch[f"{name}s"].flatten().take(run_indices)
            for name in ("lang", "source")
        }
        columns["term"] = pc.split_pattern(batch["terms"], " ").flatten()
        buffer.append(
            pa.table(
                columns
                | {name: batch[name].flatten() for name in ("occurrences", "documents")}
            )
        )
        if sum(map(len, buffer[1:])) >= max(len(buffer[0]), audit.counts_per_task):
            buffer = [_sum_counts(buffer)]
    merged = _sum_counts(buffer)
    term_ids = _factorize_pairs(merged, "lang", "term")
    in_vocab = (
        np.bincount(term_ids, merged["documents"].to_numpy()) >= audit.min_documents
    )[term_ids]
    is_first = np.diff(np.maximum.accumulate(term_ids), prepend=-1) > 0
    yield [
        *merged.select([*_KEYS, "occurrences"]).filter(in_vocab).columns,
        is_first[in_vocab],
    ]


def _compute_shard_divergences(
    audit: DivergenceConfig, key: tuple[str, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield one shard's partial pairwise distances and its top-term candidates for each source."""
    table = pa.Table.from_batches(batches)
    source_totals = table.filter(table["term"].is_null())
    vocab_counts = table.filter(table["term"].is_valid())
    sources = source_totals["source"].combine_chunks()
    terms = pc.unique(vocab_counts["term"]).sort()
    indices = (
        pc.index_in(vocab_counts["source"], sources).to_numpy(),
        pc.index_in(vocab_counts["term"], terms).to_numpy(),
    )
    counts = np.zeros((len(sources), len(terms)), np.int64)
    counts[indices] = vocab_counts["occurrences"].to_numpy()

    totals = source_totals["occurrences"].to_pylist()
    vocab_size = table["vocabulary"][0].as_py()
    shares = np.array(
        [
            audit.shares(source_counts, total, vocab_size)
            for source_counts, total in zip(counts, totals)
        ]
    )
    language_shares = audit.shares(counts.sum(axis=0), sum(totals), vocab_size)
    for source_index, source in enumerate(sources):
        other_indices = np.delete(np.arange(len(sources)), source_index)
        excess = (shares[source_index] - language_shares) * (counts[source_index] > 0)
        top_indices = (-excess).argsort(kind="stable")[
            : min(audit.terms_per_source, np.count_nonzero(excess > 0))
        ]
        parts = {
            "pair": (
                sources.take(other_indices),
                np.abs(shares - shares[source_index]).sum(axis=1)[other_indices],
            ),
            "term": (terms.take(top_indices), excess[top_indices]),
        }
        for part, (items, values) in parts.items():
            yield [
                *(pa.repeat(label, len(items)) for label in (key[0], source, part)),
                items,
                values,
            ]
