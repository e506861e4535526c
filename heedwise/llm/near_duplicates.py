"""Group exact and near duplicates into classes using Order MinHash, verified by banded alignment.

Exact duplicates are first collapsed to their smallest id. Remaining texts that share a bucket are candidates, but a
single bucket may hold a third of the corpus, so they are compared in three passes. The first two have linear cost:

1. Each text is aligned with one other: the text that has the smallest id in the largest number of its buckets. This
   connects even very large duplicate groups, and texts in the same class are never compared again.
2. In buckets of at most ``block_size`` texts, all cross-class pairs are compared. Larger (skewed) buckets are split on
   additional minimum hashes as often as needed, and the sub-buckets are handled the same way. They are also split into
   random blocks, whose closest cross-class pairs are compared; this finds groups of roughly equidistant texts.
3. In skewed buckets that still contain multiple classes, :mod:`heedwise.llm.crowded_buckets` compares all cross-class
   pairs. Near duplicates that share a bucket of any size therefore always end up in the same class.

The second pass prefilters pairs with compact bitmaps that give a lower bound on the edit distance. Word hashes are
fetched only for the pairs that pass this filter.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, groupby
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedwise.llm.batches import (
    apply_batch_udf,
    map_partitions,
    apply_row_udf,
    whole_text,
)
from heedwise.llm.crowded_buckets import link_skewed_buckets
from heedwise.llm.order_minhash import (
    PROFILE_SCHEMA,
    SKETCH_SCHEMA,
    OrderMinHash,
    Outline,
)
from heedwise.operators.components import find_connected_components
from heedwise.operators.groups import top_n_per_group
from heedwise.operators.joins import prepare_lookup, salted_join
from heedwise.workspace import spill

BLOCK_SIZE = 32

# Defer a text to the second pass unless its parent has the smallest id in at least this fraction of its buckets.
_MIN_LEAD_MARGIN = 0.1


class _Member(NamedTuple):
    outline: Outline
    doc_id: int
    class_id: int


def find_duplicate_classes(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    block_size: int = BLOCK_SIZE,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per ``doc_id``, with the smallest id in its near-duplicate connected component as ``class_id``.

    Null, empty and blank texts are duplicates of each other. Rows with a null id are skipped, and rows that share an
    id count as one document. A very long text needs about 20 times its size in memory, and alignment time is quadratic
    in the edit distance. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), whole_text(text).alias("text")
    ).dropna()
    sketches = spill(
        _replace_text_with_fields(
            texts, apply_batch_udf(method.sketch_all, SKETCH_SCHEMA, "text")
        )
    )
    digest_counts = sketches.groupBy("digest").agg(
        F.min("doc_id").alias("original"), F.count("*").alias("copies")
    )
    matched = salted_join(
        sketches,
        spill(digest_counts.filter("copies > 1")),
        ["digest"],
        "doc_id",
        "left",
        size="copies",
    )
    with_original = matched.withColumn("original", F.coalesce("original", "doc_id"))

    profiles = _build_profiles(
        texts,
        _find_candidates(with_original.filter("doc_id = original"), method, block_size),
        method,
    )
    first_pass_pairs = profiles.selectExpr("doc_id AS child", "parent").dropna()
    components = find_connected_components(
        spill(_verified(first_pass_pairs, profiles, method))
    )
    unresolved_pairs = _find_unresolved_pairs(profiles, components, method, block_size)
    components = find_connected_components(
        spill(_verified(unresolved_pairs, profiles, method).union(components))
    )
    if unresolved := _find_unresolved_members(profiles, components):
        components = find_connected_components(
            spill(link_skewed_buckets(unresolved, profiles, method).union(components))
        )

    original_ids = with_original.select("doc_id", "original")
    components = components.toDF("original", "leader")
    with_leader = salted_join(original_ids, components, ["original"], "doc_id", "left")
    return with_leader.groupBy("doc_id").agg(
        F.min(F.coalesce("leader", "original")).alias("class_id")
    )


def deduplicate_by_class(
    docs: DataFrame, classes: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Keep the document with the smallest id in each class from :func:`find_duplicate_classes`, with all its columns.

    If several rows share that id, ties are broken by text and then by the other columns. Rows with a null id are kept.
    """
    rows_per_id = docs.groupBy(F.col(doc_id).cast("long").alias("doc_id")).count()
    duplicate_ids = spill(
        classes.join(rows_per_id, "doc_id").filter("doc_id != class_id OR count > 1")
    )
    unique_docs = docs.join(
        prepare_lookup(duplicate_ids),
        docs[doc_id] == duplicate_ids["doc_id"],
        "left_anti",
    )
    tied_ids = duplicate_ids.filter("doc_id = class_id")
    if tied_ids.isEmpty():
        return unique_docs

    rows = docs.join(
        prepare_lookup(tied_ids), docs[doc_id] == tied_ids["doc_id"], "left_semi"
    )
    packed = rows.select(
        F.col(doc_id).alias("id"), F.col(text).alias("text"), F.struct("*").alias("row")
    )
    return unique_docs.union(
        top_n_per_group(packed, ["id"], ["text", F.to_json("row")], 1, "rank").select(
            "row.*"
        )
    )


def _replace_text_with_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    return rows.withColumn("text", struct_col).select("*", "text.*").drop("text")


def _find_candidates(
    sketches: DataFrame, method: OrderMinHash, block_size: int
) -> DataFrame:
    """Return the documents that share at least one bucket, each with its likely ``parent``.

    Each row also lists its small ``buckets`` and its skewed buckets (``crowded_buckets``), along with the ``blocks``
    and sketch indices (``crowded``) of the skewed ones.
    """
    members = sketches.select(
        "doc_id", F.posexplode("buckets").alias("sketch", "bucket")
    )
    shared = (
        members.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.min("doc_id").alias("first"))
        .filter("size > 1")
    )
    block = F.pmod(F.xxhash64("bucket", "doc_id"), F.ceil(F.col("size") / block_size))
    is_skewed = F.col("size") > block_size
    candidate_parent = F.nullif("first", "doc_id")
    parent_bucket_count = F.size("firsts") - F.size(
        F.array_remove("firsts", F.col("parent"))
    )
    return spill(
        salted_join(members, spill(shared), ["bucket"], "doc_id", size="size")
        .groupBy("doc_id")
        .agg(
            F.collect_set(F.when(~is_skewed, F.col("bucket"))).alias("buckets"),
            F.collect_set(F.when(is_skewed, F.col("bucket"))).alias("crowded_buckets"),
            F.collect_set(F.when(is_skewed, F.xxhash64("bucket", block))).alias(
                "blocks"
            ),
            F.collect_set(F.when(is_skewed, F.col("sketch"))).alias("crowded"),
            F.collect_list(candidate_parent).alias("firsts"),
            F.mode(candidate_parent, deterministic=True).alias("parent"),
        )
        .withColumn(
            "parent",
            F.when(
                parent_bucket_count >= _MIN_LEAD_MARGIN * method.sketches,
                F.col("parent"),
            ),
        )
        .drop("firsts")
    )


def _build_profiles(
    texts: DataFrame, candidates: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Add each candidate's profile. Other texts are not shuffled as long as the candidate ids can be broadcast."""
    candidate_texts = texts.join(
        prepare_lookup(spill(candidates.select("doc_id"))), "doc_id", "semi"
    )
    joined = candidate_texts.join(candidates.hint("merge"), "doc_id")
    return spill(
        _replace_text_with_fields(
            joined,
            apply_batch_udf(method.profile_all, PROFILE_SCHEMA, "text", "crowded"),
        )
    )


def _with_class_ids(profiles: DataFrame, components: DataFrame) -> DataFrame:
    with_leader = profiles.join(
        prepare_lookup(components.toDF("doc_id", "leader")), "doc_id", "left"
    )
    return with_leader.withColumn("class_id", F.coalesce("leader", "doc_id"))


def _find_unresolved_members(
    profiles: DataFrame, components: DataFrame
) -> DataFrame | None:
    """Return the members of skewed buckets that contain multiple classes, or ``None`` if there are none."""
    with_class = _with_class_ids(profiles, components)
    members = with_class.select(
        "doc_id", "class_id", F.explode("crowded_buckets").alias("bucket")
    )
    mixed_buckets = _find_multi_class_groups(members, "bucket")
    return (
        None
        if mixed_buckets.isEmpty()
        else salted_join(members, mixed_buckets, ["bucket"], "doc_id", size="size")
    )


def _find_multi_class_groups(members: DataFrame, group_col: str) -> DataFrame:
    """Return the groups that contain multiple classes, each with its ``size``."""
    is_multi_class = F.expr("min(class_id) < max(class_id) AS is_divided")
    return spill(
        members.groupBy(group_col)
        .agg(F.count("*").alias("size"), is_multi_class)
        .filter("is_divided")
    )


def _find_unresolved_pairs(
    profiles: DataFrame, components: DataFrame, method: OrderMinHash, block_size: int
) -> DataFrame:
    """Return the pairs to align in the second pass, with the larger id as ``child``. A tile is a bucket or a block.

    Sub-buckets that are still too large are skipped: each lies within a skewed bucket, which the third pass handles.
    """
    members = (
        _with_class_ids(profiles, components)
        .selectExpr(
            "doc_id",
            "class_id",
            "stack(2, true, blocks, false, concat(buckets, finer_buckets)) AS (is_block, tiles)",
        )
        .selectExpr("doc_id", "class_id", "is_block", "explode(tiles) AS tile")
    )
    tiles = (
        salted_join(
            members,
            _find_multi_class_groups(members, "tile"),
            ["tile"],
            "doc_id",
            size="size",
        )
        .filter(f"is_block OR size <= {block_size}")
        .groupBy("doc_id", "class_id")
        .agg(F.collect_set(F.struct("tile", "is_block")).alias("tiles"))
    )
    with_outline = tiles.join(
        profiles.select("doc_id", "length", "parity").distinct(), "doc_id"
    )
    rows = with_outline.select(
        F.inline("tiles"), "doc_id", "class_id", "length", "parity"
    )
    by_tile = rows.repartition("tile").sortWithinPartitions("tile")
    return map_partitions(
        by_tile, partial(_generate_candidate_links, method), "child long, parent long"
    )


def _generate_candidate_links(
    method: OrderMinHash, rows: Iterator[tuple]
) -> Iterator[tuple[int, int]]:
    """Yield each tile's candidate links between classes. For blocks, yield only a minimum spanning forest."""
    for (_, is_block), tile_rows in groupby(rows, itemgetter(0, 1)):
        members = sorted(_Member(Outline.of(*row[4:]), *row[2:4]) for row in tile_rows)
        candidate_pairs = sorted(
            (min_edits, shorter, longer)
            for shorter, longer in combinations(members, 2)
            if shorter.class_id != longer.class_id
            and method.similarity * longer.outline.length < shorter.outline.length + 1
            and (min_edits := shorter.outline.least_edits(longer.outline))
            <= method.most_edits(longer.outline.length)
        )
        roots = {member.class_id: member.class_id for member in members}
        for _, left, right in candidate_pairs:
            left_root, right_root = roots[left.class_id], roots[right.class_id]
            if left_root != right_root:
                yield max(left.doc_id, right.doc_id), min(left.doc_id, right.doc_id)
                if is_block:
                    roots = {
                        class_id: left_root if root == right_root else root
                        for class_id, root in roots.items()
                    }


def _verified(pairs: DataFrame, profiles: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the pairs confirmed by alignment. A salted join spreads texts that occur in many pairs across tasks."""
    pairs = spill(pairs.distinct())
    pair_counts = spill(
        pairs.select(F.explode(F.array("child", "parent")).alias("doc_id"))
        .groupBy("doc_id")
        .count()
    )
    words = spill(
        profiles.select("doc_id", "words")
        .join(prepare_lookup(pair_counts), "doc_id")
        .distinct()
    )
    with_parent = salted_join(
        pairs,
        words.toDF("parent", "parent_words", "count"),
        ["parent"],
        "child",
        size="count",
    )
    with_words = with_parent.join(
        words.selectExpr("doc_id AS child", "words").hint("merge"), "child"
    )
    return with_words.filter(
        apply_row_udf(method.are_near_copies, "boolean", "words", "parent_words")
    ).select("child", "parent")
