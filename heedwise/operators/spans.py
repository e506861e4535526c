"""Range joins between date spans and the export days they contain."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedwise.operators.joins import prepare_lookup
from heedwise.workspace import spill


def get_export_days(snapshots: DataFrame, day: Column) -> DataFrame:
    """Return the distinct values of ``day``, materialized so that their size is known."""
    return spill(snapshots.select(day.alias("day")).distinct())


def explode_spans_by_day(
    spans: DataFrame, days: DataFrame, start: Column, end: Column
) -> DataFrame:
    """Emit one row per span and ``day`` from ``start`` to ``end`` inclusive; a null bound is open-ended.

    Each span is clamped to the range of ``days`` and binned by calendar month, so the range join becomes an
    equi-join on the month, and a span is only compared with days in the months it overlaps.
    """
    min_day, max_day = (
        F.lit(day).cast("date") for day in days.agg(F.min("day"), F.max("day")).first()
    )
    clamped = spans.withColumns(
        {"_first": F.greatest(start, min_day), "_last": F.least(end, max_day)}
    )
    months = F.expr(
        "sequence(trunc(_first, 'month'), trunc(_last, 'month'), INTERVAL 1 MONTH)"
    )
    return (
        clamped.filter("_first <= _last")
        .withColumn("_month", F.explode(months))
        .join(
            prepare_lookup(days.withColumn("_month", F.trunc("day", "month"))), "_month"
        )
        .filter("day BETWEEN _first AND _last")
        .drop("_first", "_last", "_month")
    )
