"""Approximate aggregations using bounded-size sketches, which merge map-side to avoid shuffling IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedwise.functions.dates import to_year_month
from heedwise.functions.text import empty_to_null
from heedwise.schemas import POSTED_DATE_COLUMN

# 2**14 registers give distinct counts a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# The rank error of a quantile is at most 1 / QUANTILE_ACCURACY of the group's row count.
QUANTILE_ACCURACY = 10_000
QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

# With this many counters, the error in a customer's count is below 0.1% of the country's total.
MAX_TRACKED_CUSTOMERS = 10_000
HEAVY_HITTER_MIN_SHARE = 0.0075


def build_reach_sketches(clean_df: DataFrame) -> DataFrame:
    """Count suggestions and build HyperLogLog sketches of customers and reps per country and posting month."""
    by_month = clean_df.filter("country IS NOT NULL").groupBy(
        "country", to_year_month(POSTED_DATE_COLUMN).alias("month")
    )
    return by_month.agg(
        F.count("*").alias("suggestions"),
        F.hll_sketch_agg(empty_to_null("hcp_id"), HLL_LG_CONFIG_K).alias("customers"),
        F.hll_sketch_agg(empty_to_null("rep_id"), HLL_LG_CONFIG_K).alias("reps"),
    )


def roll_up_reach(sketches: DataFrame) -> DataFrame:
    """Merge the output of :func:`build_reach_sketches` to estimate reach per country-month, per country and overall."""
    level = F.when(F.grouping("country") == 1, "overall").when(
        F.grouping("month") == 1, "country"
    )
    merged = sketches.rollup("country", "month").agg(
        level.otherwise("country_month").alias("level"),
        F.sum("suggestions").alias("suggestions"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("approx_customers"),
        F.hll_sketch_estimate(F.hll_union_agg("reps")).alias("approx_reps"),
    )
    return merged.select(
        "level", "country", "month", "suggestions", "approx_customers", "approx_reps"
    )


def estimate_response_time_quantiles(clean_df: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 hours from posting to response, per country and suggestion type."""
    responses = clean_df.filter(
        f"is_adhered = 1 AND country IS NOT NULL AND response_date >= {POSTED_DATE_COLUMN}"
    )
    hours = (F.col("response_date") - F.col(POSTED_DATE_COLUMN)).cast(
        "decimal(18, 6)"
    ).cast("double") / 3600
    quantiles = responses.groupBy("country", "suggestion_type").agg(
        F.count("*").alias("responses"),
        F.percentile_approx(hours, list(QUANTILES.values()), QUANTILE_ACCURACY).alias(
            "hours"
        ),
    )
    return quantiles.withColumns(
        {name: F.get("hours", i) for i, name in enumerate(QUANTILES)}
    ).drop("hours")


def find_heavy_hitter_customers(
    clean_df: DataFrame, min_share: float = HEAVY_HITTER_MIN_SHARE
) -> DataFrame:
    """Return customers whose estimated share of their country's suggestions exceeds ``min_share``.

    The default allows for estimation error: all customers above 1% are returned, and none below 0.5%.
    At most ``1 / min_share`` customers can actually exceed the share; twice as many candidates are checked.
    """
    num_candidates = int(2 / min_share)
    max_items_tracked = max(MAX_TRACKED_CUSTOMERS, 10 * num_candidates)
    by_country = clean_df.filter("country IS NOT NULL AND hcp_id != ''").groupBy(
        "country"
    )
    top_k = by_country.agg(
        F.count("*").alias("country_suggestions"),
        F.expr(
            f"approx_top_k(hcp_id, {num_candidates}, {max_items_tracked}) AS leaders"
        ),
    )
    candidates = top_k.select(
        "country",
        F.inline("leaders").alias("hcp_id", "approx_suggestions"),
        "country_suggestions",
    )
    return candidates.filter(
        F.col("approx_suggestions") > F.col("country_suggestions") * min_share
    )
