"""Attribute trend anomalies to the brands and use cases that drove the change in a rate.

A rate is the weighted average of its segments' rates, where a segment is a brand and use case (``CELL_KEYS``) and its
weight is its share of suggestions. The deviation from the historical mean therefore decomposes exactly into
*rate effects* (reps treated the same suggestions differently) and *mix effects* (volume shifted between segments
that usually perform above or below the overall rate).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heedwise.config import AnomalyRules
from heedwise.functions.numbers import FLOAT_TOLERANCE
from heedwise.operators.anomalies import (
    SERIES_KEYS,
    aggregate_by_level,
    compute_trend_scores,
)
from heedwise.operators.kpis import RATIOS

CELL_KEYS = ("medicine", "usecase")


def compute_trend_contributions(
    counts: DataFrame, rules: AnomalyRules = AnomalyRules()
) -> DataFrame:
    """Return one row per trend finding on a rate and segment of its series. ``counts`` is read twice.

    ``share`` and ``rate`` are the segment's values in the finding's month, and their references are means over the
    earlier months. A segment missing either rate has no rate effect. ``driver_rank`` is 1 for the segments with the
    largest contribution in the finding's direction.
    """
    findings = compute_trend_scores(counts, rules).selectExpr(
        *SERIES_KEYS, "month AS latest", "direction", "reference_value"
    )
    segments = aggregate_by_level(
        counts.filter("month IS NOT NULL"), rules.trends, "month", *CELL_KEYS
    )
    monthly = segments.join(findings.distinct(), ["level", "dimension"]).withColumns(
        {"counted": _get_ratio_term(0), "base": _get_ratio_term(1)}
    )

    month_window = Window.partitionBy(*SERIES_KEYS, "month")
    series_window = Window.partitionBy(*SERIES_KEYS)
    monthly_total = F.sum("base").over(month_window)
    weighted = (
        monthly.filter("base > 0")
        .repartition(*SERIES_KEYS)
        .withColumns(
            {
                "weight": F.col("base") / monthly_total,
                "part": F.col("counted") / monthly_total,
                "history": F.size(F.collect_set("month").over(series_window)) - 1,
            }
        )
    )
    segment_stats = weighted.groupBy(
        *SERIES_KEYS, *CELL_KEYS, "latest", "direction", "reference_value"
    ).agg(
        F.expr("sum(if(month = latest, weight, 0)) AS share"),
        F.expr("sum(if(month = latest, 0, weight / history)) AS reference_share"),
        F.expr("max(if(month = latest, counted / base, NULL)) AS rate"),
        F.expr(
            "sum(part) FILTER (WHERE month < latest) / sum(weight) FILTER (WHERE month < latest) AS reference_rate"
        ),
    )
    effects = {
        "rate_effect": F.expr("zeroifnull(share * (rate - reference_rate))"),
        "mix_effect": F.expr(
            "(share - reference_share) * (ifnull(reference_rate, rate) - reference_value)"
        ),
    }
    contribution_expr = "if(direction = 'spike', 1, -1) * (rate_effect + mix_effect)"
    count_at_or_below = F.expr(
        f"count(*) OVER (PARTITION BY {', '.join(SERIES_KEYS)} ORDER BY {contribution_expr} "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {FLOAT_TOLERANCE}D FOLLOWING)"
    )
    rank = (F.count("*").over(series_window) - count_at_or_below + 1).cast("int")
    ranked = segment_stats.withColumns(effects).withColumn("driver_rank", rank)
    return ranked.withColumnRenamed("latest", "month").drop("reference_value")


def _get_ratio_term(index: int) -> Column:
    """Return the numerator (index 0) or denominator (index 1) of each row's ``metric``, or null for count metrics."""
    return F.coalesce(
        *(
            F.when(F.col("metric") == name, F.expr(terms[index]))
            for name, terms in RATIOS.items()
        )
    )
