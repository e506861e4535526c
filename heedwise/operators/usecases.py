"""Classification of use cases as underperforming, strong or too low in volume to assess.

The expressions here work on any table with the headline measures.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heedwise.config import UsecaseRules
from heedwise.operators.kpis import (
    COUNT_COLUMNS,
    HEADLINE_MEASURES,
    kpi_table,
    measures,
    roll_up,
)
from heedwise.operators.markets import with_market


class Check(NamedTuple):
    """A threshold check on a use case, with its labels for briefings (``flag``) and slides (``callout``)."""

    flag: str
    callout: str
    rate: Column
    is_broken: Column


def build_checks(rules: UsecaseRules = UsecaseRules()) -> list[Check]:
    """Build the checks in priority order. A rate equal to its threshold passes."""
    acceptance = F.col("acceptance_rate_total")
    dismissal = F.col("dismissal_rate_total")
    no_action = F.col("no_action_rate")
    return [
        Check(
            "low acceptance",
            "acceptance rate",
            acceptance,
            acceptance < rules.min_acceptance,
        ),
        Check(
            "dismissal", "dismissal rate", dismissal, dismissal > rules.max_dismissal
        ),
        Check(
            "no action", "no action rate", no_action, no_action > rules.max_no_action
        ),
    ]


def first_breach(rules: UsecaseRules = UsecaseRules()) -> Column:
    """Return the ``metric`` and ``value`` of the first failed check, or null if all pass."""
    return F.coalesce(
        *(
            F.when(
                check.is_broken,
                F.struct(F.lit(check.flag).alias("metric"), check.rate.alias("value")),
            )
            for check in build_checks(rules)
        )
    )


def is_flagged(rules: UsecaseRules = UsecaseRules()) -> Column:
    return F.greatest(*(check.is_broken for check in build_checks(rules)))


def is_low_volume(rules: UsecaseRules = UsecaseRules()) -> Column:
    return F.col("total_suggestions") < rules.min_volume


def is_strong(rules: UsecaseRules = UsecaseRules()) -> Column:
    """Check for sufficient volume, high acceptance and no failed checks, so a flagged use case is never strong."""
    has_good_acceptance = F.col("acceptance_rate_total") >= rules.good_acceptance
    return has_good_acceptance & ~is_low_volume(rules) & ~is_flagged(rules)


def performance_tier(rules: UsecaseRules = UsecaseRules()) -> Column:
    return F.when(
        F.col("acceptance_rate_total") >= rules.very_good_acceptance, "very good"
    ).otherwise("good")


def classify_standing(rules: UsecaseRules = UsecaseRules()) -> Column:
    return (
        F.when(is_flagged(rules), "flagged")
        .when(is_strong(rules), "strong")
        .otherwise("neutral")
    )


def usecase_kpis(counts: DataFrame) -> DataFrame:
    """Compute the measures per market, brand and use case. Output size is bounded by the catalogue, not data volume."""
    return kpi_table(with_market(counts), "market", "medicine", "usecase")


def get_flagged_usecases(
    kpis: DataFrame, rules: UsecaseRules = UsecaseRules()
) -> DataFrame:
    """Return the flagged rows of :func:`usecase_kpis`, each with its first failed check."""
    flagged = kpis.filter(is_flagged(rules)).withColumn("breach", first_breach(rules))
    return flagged.select(
        "market",
        F.col("medicine").alias("brand"),
        "usecase",
        "breach.*",
        F.col("total_suggestions").alias("suggestions"),
        is_low_volume(rules).alias("low_volume"),
    )


def get_strong_usecases(
    kpis: DataFrame, rules: UsecaseRules = UsecaseRules()
) -> DataFrame:
    """Return the strong rows of :func:`usecase_kpis`, ranked by descending acceptance within each market."""
    rank_window = Window.partitionBy("market").orderBy(
        F.desc("acceptance_rate_total"), "medicine", "usecase"
    )
    return kpis.filter(is_strong(rules)).select(
        "market",
        F.row_number().over(rank_window).alias("position"),
        F.col("medicine").alias("brand"),
        "usecase",
        F.col("acceptance_rate_total").alias("acceptance"),
        F.col("total_suggestions").alias("suggestions"),
        performance_tier(rules).alias("tier"),
    )


def compute_peer_benchmark(
    counts: DataFrame, rules: UsecaseRules = UsecaseRules()
) -> DataFrame:
    """Compare each country's use cases with the same brand and use case aggregated over all other countries.

    Peer counts are the totals minus the country's own counts, which avoids a self-join.
    """
    keys = ["market", "medicine", "usecase"]
    market_counts = roll_up(
        counts.withColumnRenamed("country", "market").dropna(subset=keys), *keys
    )
    peer_window = (
        Window.partitionBy("medicine", "usecase")
        .orderBy(F.desc("acceptance_rate_total"), "market")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    eligible_market = F.when(~is_low_volume(rules), F.col("market"))
    best, second_best = (
        F.nth_value(eligible_market, rank, ignoreNulls=True).over(peer_window)
        for rank in (1, 2)
    )
    market_kpis = F.struct(
        *HEADLINE_MEASURES,
        is_flagged(rules).alias("weak"),
        is_low_volume(rules).alias("small"),
    )
    peer_counts = market_counts.select("*", *measures(*HEADLINE_MEASURES)).select(
        *keys,
        market_kpis.alias("here"),
        (F.count("*").over(peer_window) - 1).alias("peer_markets"),
        F.when(best == F.col("market"), second_best).otherwise(best).alias("best_peer"),
        *(
            (F.sum(name).over(peer_window) - F.col(name)).alias(name)
            for name in COUNT_COLUMNS
        ),
    )
    pattern = (
        F.when(F.col("here.small") | is_low_volume(rules), "low_volume")
        .when(F.col("here.weak") & is_flagged(rules), "weak_both")
        .when(F.col("here.weak"), "weak_here")
        .when(is_flagged(rules), "weak_elsewhere")
        .otherwise("sound")
    )
    return peer_counts.select("*", *measures(*HEADLINE_MEASURES)).select(
        *keys,
        "here.total_suggestions",
        "here.acceptance_rate_total",
        "peer_markets",
        F.col("total_suggestions").alias("peer_suggestions"),
        F.col("acceptance_rate_total").alias("peer_acceptance"),
        "best_peer",
        pattern.alias("pattern"),
    )
