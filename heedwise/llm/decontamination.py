"""Finding benchmark passages in training text, even where some words were replaced. Built-in functions only.

Texts are compared as lower-case words, without punctuation; in scripts without spaces, each character is a word.
A spaced seed hashes the words under the ones of a mask and ignores those under its zeros. The masks are chosen so that
any window with few enough substitutions leaves some seed intact, so joining on seeds loses no overlap (Kucherov, Noé
and Roytberg, "Multiseed Lossless Filtration", 2005). The words around each hit are then compared one by one.

The corpus is never shuffled. Its seeds are first tested against a Bloom filter of bounded size, and only those
that pass go on to the join, each with its few surrounding words.
"""

import logging
from dataclasses import dataclass, replace
from functools import reduce
from itertools import combinations, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedwise.llm.batches import whole_text
from heedwise.llm.scripts import UNSPACED_SCRIPT_RANGES
from heedwise.operators.joins import prepare_lookup, salted_join
from heedwise.workspace import spill

log = logging.getLogger(__name__)

# Plain letters come first only because they are quicker to test.
WORD = rf"(?:[a-z]++|[\p{{L}}\p{{N}}\p{{M}}&&[^{UNSPACED_SCRIPT_RANGES}]])++|[\p{{L}}\p{{N}}]\p{{M}}*+"


def _get_mask_offsets(mask: str) -> list[int]:
    return [offset for offset, kept in enumerate(mask) if kept == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """An overlap is ``window`` consecutive words of an item that a document repeats with at most ``substitutions``.

    A shorter item must be repeated whole, with as large a share of substitutions, provided that these leave a ``run``
    of words intact wherever they fall. One of fewer words than that run is too common a phrase to prove anything; see
    :func:`unchecked_items`. The filter has at most ``filter_cells`` rows of 16 bytes, which suit about five million
    seeds; with more it only lets more through to the join.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11111101", "11110111", "11001001111")
    run: int = 4
    filter_cells: int = 1 << 20

    def __post_init__(self) -> None:
        masks = (*self.masks, "1" * self.run)
        if any(
            set(mask) - set("01")
            or mask[:1] + mask[-1:] != "11"
            or len(mask) > self.window
            for mask in masks
        ):
            raise ValueError(
                "A mask consists of ones and zeros, starts and ends with a one, and fits the window"
            )
        placed = [
            {shift + offset for offset in _get_mask_offsets(mask)}
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(replaced) for seed in placed):
                raise ValueError(
                    f"No mask survives substitutions at {replaced}, so overlaps would be missed"
                )

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """How many words before a seed a window that contains it can start."""
        return self.window - self.shortest_mask


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SpacedSeeds = SpacedSeeds(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """One row for each alignment of a benchmark item (``item_id``, ``text``) with a document.

    It gives the ``doc_id`` and ``text_hash``, the ``item_id``, where the overlap starts in each (``doc_word``
    and ``item_word``, from 0) and how many ``words`` it spans. A word beyond the edge of the document counts
    as substituted. Null and empty texts overlap nothing, and repeated rows on either side count once. A very long
    text needs about twenty times its size in memory. Other columns are ignored, whatever their names, and an empty
    table on either side gives no rows.
    """
    length = F.regexp_count(F.lower(whole_text("text")), F.lit(WORD))
    tallies = F.count_if(length.between(1, seeds.run - 1)), F.count_if(
        length.between(seeds.run, seeds.window - 1)
    )
    unchecked, short = benchmark.select(*tallies).first()
    if unchecked:
        log.warning(
            "%d benchmark items have fewer than %d words and are not looked for",
            unchecked,
            seeds.run,
        )

    # Only short items need runs as seeds, so without any the corpus is spared that mask.
    spaced = len(seeds.masks)
    seeds = replace(seeds, masks=(*seeds.masks, "1" * seeds.run)) if short else seeds
    items = _extract_seeds(
        benchmark.select("item_id", _hash_padded_words("text", seeds)), seeds
    )
    items = items.filter(
        (F.col("mask") < spaced) == (F.col("length") >= seeds.window)
    ).drop("mask")
    item_seeds = spill(
        items.toDF(
            "item_id", "seed", "item_at", "item_length", "item_context"
        ).distinct()
    )
    bloom_filter = item_seeds.groupBy(_bloom_filter_cell(seeds).alias("cell")).agg(
        F.bit_or(_bloom_filter_bits()).alias("bits")
    )

    keyed = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.xxhash64(text).alias("text_hash"),
        _hash_padded_words(text, seeds),
    )
    passes = (_bloom_filter_cell(seeds) == F.col("cell")) & (
        _bloom_filter_bits().bitwiseAND(F.bitwise_not("bits")) == 0
    )
    likely = _extract_seeds(keyed, seeds).join(
        F.broadcast(bloom_filter), passes, "left_semi"
    )
    hits = salted_join(likely, item_seeds, ["seed"], "doc_id")

    return (
        _verify_windows(hits, seeds)
        .groupBy(
            "doc_id",
            "text_hash",
            "item_id",
            (F.col("at") - F.col("item_at")).alias("diagonal"),
        )
        .agg(
            F.min("start").alias("start"),
            F.max(F.col("start") + F.col("width")).alias("end"),
        )
        .withColumn("item_word", F.greatest("start", -F.col("diagonal")))
        .selectExpr(
            "doc_id",
            "text_hash",
            "item_id",
            "item_word + diagonal AS doc_word",
            "item_word",
            "end - item_word AS words",
        )
    )


def find_skipped_items(
    benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """The items with too few words to be looked for. A ``run`` of 1 leaves only those without any."""
    return benchmark.filter(
        F.size(_hash_padded_words("text", seeds)) - seeds.lead < seeds.run
    )


def flag_contaminated(
    docs: DataFrame, overlaps: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """For every row: ``doc_id``, ``contaminated``, ``n_items``, and ``item_id`` and ``words`` of the longest overlap.

    ``overlaps`` comes from :func:`find_overlaps`. Ties go to the smaller item. Rows with a null or shared id
    are judged by their own text.
    """
    longest = F.min(F.struct((-F.col("words")).alias("rank"), "item_id"))
    found = spill(
        overlaps.groupBy("doc_id", "text_hash").agg(
            F.count_distinct(F.struct("item_id")).alias("n_items"),
            longest["item_id"].alias("item_id"),
            F.max("words").alias("words"),
        )
    )
    return docs.join(
        prepare_lookup(found),
        _document_join_condition(docs, found, doc_id, text),
        "left",
    ).select(
        docs[doc_id].alias("doc_id"),
        found["n_items"].isNotNull().alias("contaminated"),
        F.coalesce(found["n_items"], F.lit(0)).alias("n_items"),
        found["item_id"],
        F.coalesce(found["words"], F.lit(0)).alias("words"),
    )


def drop_contaminated(
    docs: DataFrame, overlaps: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The rows that :func:`flag_contaminated` calls clean, with all their columns."""
    found = spill(overlaps.select("doc_id", "text_hash").distinct())
    return docs.join(
        prepare_lookup(found),
        _document_join_condition(docs, found, doc_id, text),
        "left_anti",
    )


def _document_join_condition(
    docs: DataFrame, found: DataFrame, doc_id: str, text: str
) -> Column:
    return docs[doc_id].eqNullSafe(found["doc_id"]) & (
        F.xxhash64(docs[text]) == found["text_hash"]
    )


def _hash_padded_words(text: str, seeds: SpacedSeeds) -> Column:
    """The hashes of a text's words, after enough nulls that every seed has a full lead."""
    hashes = F.transform(
        F.regexp_extract_all(F.lower(whole_text(text)), F.lit(WORD), 0),
        lambda word: F.xxhash64(word),
    )
    return F.concat(F.array_repeat(F.lit(None).cast("long"), seeds.lead), hashes).alias(
        "padded"
    )


def _extract_seeds(texts: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Replace ``padded`` by each ``mask``'s ``seed``, where it is ``at``, the text's ``length`` and a ``context``."""
    length = F.size("padded") - seeds.lead
    starts = F.when(
        length >= seeds.shortest_mask,
        F.sequence(F.lit(0), length - seeds.shortest_mask),
    )

    def seed(number: int, mask: str) -> Column:
        words = (
            F.get("padded", F.col("at") + (seeds.lead + offset))
            for offset in _get_mask_offsets(mask)
        )
        return F.when(
            F.col("at") + len(mask) <= length, F.xxhash64(F.lit(number), *words)
        )

    return (
        texts.withColumn("at", F.explode(starts))
        .select(
            "*",
            F.posexplode(F.array(*starmap(seed, enumerate(seeds.masks)))).alias(
                "mask", "seed"
            ),
        )
        .filter("seed IS NOT NULL")
        .withColumns(
            {
                "length": length,
                "context": F.slice(
                    "padded", F.col("at") + 1, seeds.lead + seeds.window
                ),
            }
        )
        .select(
            *texts.drop("padded").columns, "mask", "seed", "at", "length", "context"
        )
    )


def _bloom_filter_cell(seeds: SpacedSeeds) -> Column:
    return F.pmod("seed", F.lit(seeds.filter_cells))


def _bloom_filter_bits() -> Column:
    """Four of a cell's 64 bits, picked by the top of the seed."""
    bits = (
        F.expr(f"shiftleft(1L, int(shiftright(seed, {shift}) & 63))")
        for shift in (40, 46, 52, 58)
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _verify_windows(hits: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """A row for each window around a hit that matches well enough, with its ``start`` in the item and ``width``."""
    agrees = F.zip_with(
        "context",
        "item_context",
        lambda ours, theirs: F.when(ours == theirs, "1").otherwise("0"),
    )
    matching = F.length(
        F.replace(
            F.substring("agreement", F.col("shift") + 1, F.col("width")), F.lit("0")
        )
    )
    in_short_item = f"least(width * {seeds.substitutions} DIV {seeds.window}, width DIV {seeds.run} - 1)"
    return (
        hits.withColumn("agreement", F.array_join(agrees, ""))
        .withColumn("shift", F.explode(F.lit(list(range(seeds.lead + 1)))))
        .withColumn("start", F.col("item_at") - seeds.lead + F.col("shift"))
        .withColumn("width", F.least("item_length", F.lit(seeds.window)))
        .filter("start >= 0 AND start + width <= item_length")
        .filter(
            matching
            >= F.expr(
                f"width - if(width < {seeds.window}, {in_short_item}, {seeds.substitutions})"
            )
        )
    )
