"""Size-limited stratified sampling of labelled texts for classifier training."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heedwise.operators.joins import prepare_lookup
from heedwise.workspace import spill

_NUM_HASH_BUCKETS = 1024


def sample_per_label(examples: DataFrame, size: int) -> DataFrame:
    """Sample up to ``size`` distinct texts per ``label``, with their 1-based rank in ``draw``.

    Selecting the smallest text hashes makes the sample independent of ids, row order and partitioning.
    Hashes are first counted per range bucket, so only buckets that contribute to the sample are ranked.
    """
    hashed = examples.select("label", "text", F.xxhash64("text").alias("hash"))
    bucket = F.shiftright("hash", 64 - (_NUM_HASH_BUCKETS - 1).bit_length()).alias(
        "range"
    )
    hashes = spill(
        hashed.select("label", "hash").distinct().select("label", "hash", bucket)
    )

    offset = F.sum("count").over(Window.partitionBy("label").orderBy("range")) - F.col(
        "count"
    )
    buckets = (
        hashes.groupBy("label", "range")
        .count()
        .withColumn("earlier", offset)
        .filter(F.col("earlier") < size)
    )
    rank = F.col("earlier") + F.row_number().over(
        Window.partitionBy("label", "range").orderBy("hash")
    )
    ranked = hashes.join(buckets, ["label", "range"]).select(
        "label", "hash", rank.alias("draw")
    )

    sampled = hashed.join(
        prepare_lookup(spill(ranked.filter(F.col("draw") <= size))), ["label", "hash"]
    )
    return sampled.select("label", "draw", "text").distinct()
