"""KPI time series. Every window function here runs after aggregation, over one monthly or quarterly series."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heedwise.config import AnomalyRules, UsecaseRules
from heedwise.functions.dates import (
    format_month_index,
    to_month_index,
    format_quarter_index,
    to_quarter_index,
)
from heedwise.functions.numbers import FLOAT_TOLERANCE
from heedwise.operators.anomalies import detect_outliers
from heedwise.operators.kpis import HEADLINE_MEASURES, measure, measures, roll_up
from heedwise.operators.usecases import is_low_volume, classify_standing

TRAILING_MONTHS = 3
MIN_MONTHS_TO_FORECAST = 3

_USECASE_SERIES_KEYS = ("country", "medicine", "usecase")


def _roll_up_monthly(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    return roll_up(counts.dropna(subset=[*keys, "month"]), *keys, "month")


def compute_monthly_trend(counts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute monthly adherence and acceptance, with previous-calendar-month and trailing three-month rates."""
    month_window = Window.partitionBy(*scope).orderBy("month_no")
    frames = {
        "previous": month_window.rangeBetween(-1, -1),
        "trailing": month_window.rangeBetween(1 - TRAILING_MONTHS, 0),
    }
    windowed_rates = [
        (F.sum(count_col).over(frame) / F.sum("total").over(frame)).alias(
            f"{frame_name}_{rate_name}_rate"
        )
        for frame_name, frame in frames.items()
        for rate_name, count_col in (
            ("adherence", "adhered"),
            ("acceptance", "accepted"),
        )
    ]
    current_measures = measures(
        "total_suggestions", "adherence_rate", "acceptance_rate_total"
    )
    monthly = _roll_up_monthly(counts, scope).withColumn(
        "month_no", to_month_index("month")
    )
    return monthly.select(*scope, "month", *current_measures, *windowed_rates)


def detect_acceptance_drops(
    counts: DataFrame, rules: AnomalyRules = AnomalyRules()
) -> DataFrame:
    """Find use cases, per country and brand, whose latest monthly acceptance is a low outlier against their history."""
    series = _roll_up_monthly(counts, _USECASE_SERIES_KEYS).withColumn(
        "current_value", measure("acceptance_rate_total")
    )
    drops = detect_outliers(series, _USECASE_SERIES_KEYS, rules).filter(
        "direction = 'drop'"
    )
    return drops.selectExpr(
        *_USECASE_SERIES_KEYS,
        "month",
        "total AS suggestions",
        "history AS history_months",
        "current_value",
        "reference_value",
        "z",
        "severity",
    )


def detect_standing_changes(
    counts: DataFrame, rules: UsecaseRules = UsecaseRules()
) -> DataFrame:
    """Find use cases whose standing changed from the immediately preceding calendar quarter."""
    valid_counts = counts.dropna(subset=[*_USECASE_SERIES_KEYS, "month"])
    quarterly = roll_up(
        valid_counts,
        *_USECASE_SERIES_KEYS,
        to_quarter_index("month").alias("quarter_no"),
    )
    quarter_state = F.struct(
        "quarter_no",
        "total_suggestions",
        "acceptance_rate_total",
        classify_standing(rules).alias("standing"),
        is_low_volume(rules).alias("low_volume"),
    )
    return (
        quarterly.select(
            *_USECASE_SERIES_KEYS, "quarter_no", *measures(*HEADLINE_MEASURES)
        )
        .withColumn("this", quarter_state)
        .withColumn(
            "prior",
            F.lag("this").over(
                Window.partitionBy(*_USECASE_SERIES_KEYS).orderBy("quarter_no")
            ),
        )
        .filter("prior.quarter_no = quarter_no - 1 AND prior.standing != this.standing")
        .withColumn("quarter", format_quarter_index(F.col("quarter_no")))
        .selectExpr(
            *_USECASE_SERIES_KEYS,
            "quarter",
            "this.standing",
            "prior.standing AS previous_standing",
            "total_suggestions AS suggestions",
            "prior.total_suggestions AS previous_suggestions",
            "acceptance_rate_total",
            "prior.acceptance_rate_total AS previous_acceptance_rate_total",
            "this.low_volume OR prior.low_volume AS low_volume",
        )
    )


def forecast_adherence(
    counts: DataFrame, keys: Sequence[str] = ("country", "medicine")
) -> DataFrame:
    """Forecast each series' adherence one month ahead using volume-weighted linear regression.

    ``x`` is the offset from the series' latest month, so the intercept is that month's fitted rate. A
    month's weight ``w`` times its rate ``y`` equals its adhered count, which keeps every sum integer-valued.
    """
    month_no = to_month_index("month")
    latest_month_no = F.max(month_no).over(Window.partitionBy(*keys))
    weighted_sums = (
        _roll_up_monthly(counts, keys)
        .withColumns(
            {
                "latest": latest_month_no,
                "x": (month_no - latest_month_no).cast("double"),
            }
        )
        .groupBy(*keys, "latest")
        .agg(
            F.expr("int(count(*)) AS months"),
            F.expr("double(sum(total)) AS w"),
            F.expr("sum(total * x) AS wx"),
            F.expr("sum(total * x * x) AS wxx"),
            F.expr("sum(adhered) AS wy"),
            F.expr("sum(adhered * x) AS wxy"),
        )
        .filter(F.col("months") >= MIN_MONTHS_TO_FORECAST)
    )
    slope = F.expr("(w * wxy - wx * wy) / (w * wxx - wx * wx)")
    intercept = F.expr("(wy * wxx - wx * wxy) / (w * wxx - wx * wx)")
    return weighted_sums.select(
        *keys,
        "months",
        format_month_index(F.col("latest") + 1).alias("forecast_month"),
        _clamp_rate(intercept).alias("fitted_rate"),
        _clamp_rate(intercept + slope).alias("forecast_rate"),
    )


def _clamp_rate(value: Column) -> Column:
    return F.when(value < FLOAT_TOLERANCE, 0.0).otherwise(F.least(value, F.lit(1.0)))
