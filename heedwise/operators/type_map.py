"""The manually maintained lookup table that maps metric keys to suggestion types."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedwise.config import Cleaning
from heedwise.errors import InputError
from heedwise.functions.text import empty_to_null, strip
from heedwise.operators.joins import prepare_lookup


def deduplicate_entries(
    type_map: DataFrame, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Keep the first entry for each stripped key, so that the lookup join cannot duplicate suggestions."""
    key = cleaning.map_key
    return (
        type_map.groupBy(empty_to_null(strip(key)).alias(key))
        .agg(
            F.expr("min_by(suggestion_type, line_no) AS suggestion_type"),
            F.expr("min(line_no) AS line_no"),
            F.expr("count(*) - 1 AS ignored_rows"),
        )
        .filter(F.isnotnull(key))
    )


def with_suggestion_type(
    df: DataFrame, type_map: DataFrame, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Strip the type key and left-join the type map to add its key and ``suggestion_type``, null if unmapped."""
    if cleaning.type_key not in df.columns:
        raise InputError(
            f"Snapshots need the column {cleaning.type_key} to be looked up in the type map"
        )
    lookup = prepare_lookup(
        deduplicate_entries(type_map, cleaning).select(
            cleaning.map_key, "suggestion_type"
        )
    )
    stripped = df.drop("suggestion_type").withColumn(
        cleaning.type_key, strip(cleaning.type_key)
    )
    if cleaning.type_key == cleaning.map_key:
        return stripped.join(lookup, cleaning.map_key, "left")
    join_condition = F.col(cleaning.type_key) == F.col(cleaning.map_key)
    return stripped.drop(cleaning.map_key).join(lookup, join_condition, "left")


def is_actionable(cleaning: Cleaning = Cleaning()) -> Column:
    return F.col("suggestion_type").isin(*cleaning.actionable_types)


def compute_mapping_coverage(
    deduped_df: DataFrame, type_map: DataFrame, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Classify every key in the data or the type map as unmapped, unused, actionable or not actionable."""
    join_key = cleaning.map_key
    key_counts = deduped_df.groupBy(strip(cleaning.type_key).alias(join_key)).agg(
        F.count("*").alias("suggestions")
    )
    status = (
        F.when(F.col("line_no").isNull(), "unmapped")
        .when(F.col("suggestions").isNull(), "unused")
        .when(is_actionable(cleaning), "actionable")
        .otherwise("not_actionable")
    )
    return key_counts.join(
        deduplicate_entries(type_map, cleaning), join_key, "full"
    ).select(
        join_key,
        "suggestion_type",
        status.alias("status"),
        F.zeroifnull("suggestions").alias("suggestions"),
    )
