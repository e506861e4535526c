"""Suggestion workload per rep and customer, and the resulting response rates."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heedwise.operators.groups import SLICES_PER_GROUP, with_group_totals
from heedwise.operators.kpis import (
    COUNT_COLUMNS,
    HEADLINE_RATES,
    measure,
    measures,
    roll_up,
    summed,
)
from heedwise.operators.spans import explode_spans_by_day
from heedwise.schemas import POSTED_DATE_COLUMN
from heedwise.workspace import checkpoint

MIN_SUGGESTIONS_TO_RANK = 50
CLOSING_DATE_COLUMNS = (
    "sugg_expiry_date",
    "dismissal_date",
    "response_date",
    "sugg_completion_date",
)
FATIGUE_DAYS = 30

# Maps each band label to its inclusive lower bound on the number of prior suggestions.
FATIGUE_BANDS = {"0": 0, "1": 1, "2-4": 2, "5-19": 5, "20+": 20}


def build_rep_scorecard(
    counts: DataFrame, min_suggestions: int = MIN_SUGGESTIONS_TO_RANK
) -> DataFrame:
    """Return KPIs and customer counts per country and rep, ranking reps with enough suggestions by adherence."""
    per_rep = checkpoint(
        counts.dropna(subset=["country", "rep_id"])
        .groupBy("country", "rep_id")
        .agg(*summed(*COUNT_COLUMNS), F.count_distinct("hcp_id").alias("customers"))
        .withColumn("rate", measure("adherence_rate"))
    )
    is_ranked = F.col("total") >= min_suggestions
    with_totals = with_group_totals(
        per_rep,
        ["country"],
        "rep_id",
        all_adhered=(F.sum, "adhered"),
        all_total=(F.sum, "total"),
    )
    # Exclude the many low-volume reps from the join: their rates cluster at 0 and 1, which would skew it.
    ranked = with_totals.filter(is_ranked).join(
        _ranks(per_rep.filter(is_ranked)), ["country", "rate"]
    )
    return ranked.unionByName(
        with_totals.filter(~is_ranked), allowMissingColumns=True
    ).select(
        "country",
        "rep_id",
        *measures("total_suggestions"),
        "customers",
        *measures("adherence_rate", *HEADLINE_RATES),
        F.col("rank").alias("adherence_rank"),
        F.expr("all_adhered / all_total AS country_adherence_rate"),
    )


def _ranks(reps: DataFrame) -> DataFrame:
    """Rank each ``rate`` within its country without sorting all of a country's reps in one task.

    Rates are bucketed into narrow slices. The rank is one plus the number of reps in higher slices, plus the
    number with a higher rate in the same slice.
    """

    def count_higher(order_column: str, *keys: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*keys).orderBy(F.desc(order_column))
        ) - F.col("count")

    rate_counts = reps.groupBy(
        "country", F.floor(F.col("rate") * SLICES_PER_GROUP).alias("slice"), "rate"
    ).count()
    slice_counts = rate_counts.groupBy("country", "slice").agg(
        F.sum("count").alias("count")
    )
    slice_offsets = slice_counts.select(
        "country", "slice", count_higher("slice", "country").alias("far_above")
    )
    return (
        rate_counts.withColumn("just_above", count_higher("rate", "country", "slice"))
        .join(slice_offsets, ["country", "slice"])
        .selectExpr("country", "rate", "int(far_above + just_above + 1) AS rank")
    )


def compute_open_backlog(clean: DataFrame, days: DataFrame) -> DataFrame:
    """Count each rep's open suggestions as of midnight at the start of each ``day``.

    A suggestion is open from its posted date until the earliest of its closing dates.
    """

    def date_just_before(timestamp: Column) -> Column:
        return F.to_date(timestamp - F.expr("INTERVAL 1 MICROSECOND"))

    first_day = F.date_add(date_just_before(F.col(POSTED_DATE_COLUMN)), 1)
    last_day = date_just_before(F.least(*CLOSING_DATE_COLUMNS))
    return (
        explode_spans_by_day(
            clean.dropna(subset=["rep_id", POSTED_DATE_COLUMN]),
            days,
            first_day,
            last_day,
        )
        .groupBy("rep_id", F.col("day").alias("check_date"))
        .agg(
            F.count("*").alias("open_suggestions"),
            F.min(POSTED_DATE_COLUMN).alias("oldest_posted"),
        )
    )


def customer_fatigue(counts: DataFrame, lookback_days: int = FATIGUE_DAYS) -> DataFrame:
    """Aggregate outcomes per country, banded by the customer's suggestion count in the prior ``lookback_days``.

    Suggestions are pre-aggregated by day, so even the highest-volume customer contributes only one row per
    day and country to the window.
    """
    valid_counts = counts.filter(f"{POSTED_DATE_COLUMN} IS NOT NULL AND hcp_id != ''")
    daily = roll_up(
        valid_counts,
        "hcp_id",
        "country",
        F.unix_date(F.to_date(POSTED_DATE_COLUMN)).alias("day_no"),
    )
    prior_count = F.sum("total").over(
        Window.partitionBy("hcp_id").orderBy("day_no").rangeBetween(-lookback_days, -1)
    )
    bands = (
        F.when(F.col("earlier") >= lower_bound, label)
        for label, lower_bound in reversed(FATIGUE_BANDS.items())
    )
    per_band = (
        daily.withColumn("earlier", F.zeroifnull(prior_count))
        .filter("country IS NOT NULL")
        .groupBy("country", F.coalesce(*bands).alias("prior_band"))
        .agg(*summed(*COUNT_COLUMNS), F.count_distinct("hcp_id").alias("customers"))
    )
    return per_band.select(
        "country",
        "prior_band",
        *measures("total_suggestions"),
        "customers",
        *measures(*HEADLINE_RATES),
    )
