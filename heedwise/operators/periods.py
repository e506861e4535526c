"""KPIs for many export periods at once: report requests and point-in-time results as of each month end.

Deduplication keeps different snapshots in each period. Rather than deduplicating once per period, each
snapshot is tagged with the range of periods in which it is kept, and the counts are pre-aggregated by that
range before being joined to periods. The cost in raw rows is the same for one period as for thousands.
"""

import math
from datetime import date, timedelta
from itertools import accumulate
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedwise.config import Cleaning, Period
from heedwise.functions.dates import (
    LONG_MONTH_FORMAT,
    PERIOD_SEPARATOR,
    to_year_month,
    parse_iso_date,
    period_label,
)
from heedwise.operators.cleaning import apply_row_cleaning, is_counted
from heedwise.operators.dedup import compute_validity_spans, with_parsed_dates
from heedwise.operators.kpis import measures, to_outcome_counts, roll_up
from heedwise.operators.markets import (
    resolve_market_column,
    with_market,
    with_market_names,
)
from heedwise.operators.spans import get_export_days, explode_spans_by_day

_REPORT_KEYS = ["market", "first_interval", "last_interval"]
_EPOCH = date(1970, 1, 1)


class RequestCalendar(NamedTuple):
    """The date ranges covered by requests, and the request boundaries (start and exclusive end) in epoch days.

    All days in an interval between consecutive ``borders`` belong to the same set of requests.
    """

    covered: list[Period]
    borders: list[int]

    def with_interval(self, df: DataFrame, output_col: str, day: Column) -> DataFrame:
        """Add the index of the interval containing ``day`` as ``output_col``."""
        splits = [-math.inf, *(self.borders or [0]), math.inf]
        bucketizer = Bucketizer(
            splits=splits, inputCol="_day", outputCol=output_col, handleInvalid="keep"
        )
        bucketized = bucketizer.transform(
            df.withColumn("_day", F.unix_date(day.cast("date")))
        ).drop("_day")
        return bucketized.withColumn(output_col, F.col(output_col).cast("int"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add each request's ``market``, ``first_day``, ``last_day`` and validation ``status``."""
    parsed_columns = {
        "market": resolve_market_column(F.col("country")),
        "first_day": parse_iso_date(F.col("start_date")),
        "last_day": parse_iso_date(F.col("end_date")),
    }
    status = (
        F.when(
            F.expr("ifnull(start_date, '') = '' OR ifnull(end_date, '') = ''"),
            "missing_date",
        )
        .when(F.expr("first_day IS NULL OR last_day IS NULL"), "bad_date")
        .when(F.expr("last_day <= first_day"), "bad_range")
        .otherwise("ok")
    )
    return requests.withColumns(parsed_columns).withColumn("status", status)


def label_requests(requests: DataFrame, country_names: DataFrame) -> DataFrame:
    """Return each request's status, market name and period labels; unparseable dates are shown as entered."""
    raw_label = F.when(
        F.col("status") == "bad_date",
        F.concat_ws(PERIOD_SEPARATOR, "start_date", "end_date"),
    )
    date_range = F.col("first_day"), F.col("last_day")
    return with_market_names(validate_requests(requests), country_names).select(
        "request_id",
        "market",
        "market_name",
        "market_label",
        "status",
        raw_label.otherwise(period_label(*date_range)).alias("period_label"),
        raw_label.otherwise(period_label(*date_range, LONG_MONTH_FORMAT)).alias(
            "period_long"
        ),
    )


def build_request_calendar(requests: DataFrame) -> RequestCalendar:
    """Build the calendar of valid requests, collecting at most one row per day regardless of the request count."""
    events = "stack(2, unix_date(first_day), 1, unix_date(last_day) + 1, -1) AS (border, change)"
    by_boundary = (
        validate_requests(requests)
        .filter("status = 'ok'")
        .selectExpr(events)
        .groupBy("border")
        .sum("change")
    )
    deltas = dict(sorted(by_boundary.collect()))
    covered, start = [], None
    for boundary, active_requests in zip(deltas, accumulate(deltas.values())):
        start = start or _EPOCH + timedelta(boundary)
        if not active_requests:
            covered.append(Period(start, _EPOCH + timedelta(boundary - 1)))
            start = None
    return RequestCalendar(covered, list(deltas))


def compute_request_kpis(
    requests: DataFrame,
    calendar: RequestCalendar,
    snapshots: DataFrame,
    type_map: DataFrame | None,
    cleaning: Cleaning = Cleaning(),
) -> DataFrame:
    """Compute the measures for each request's market and period; they are null if it is invalid or has no data.

    Each task deduplicates snapshots to one per suggestion and calendar interval before the shuffle.
    """
    validated = validate_requests(requests)
    is_valid = F.col("status") == "ok"
    for bound in ("first", "last"):
        validated = calendar.with_interval(
            validated, f"{bound}_interval", F.when(is_valid, F.col(f"{bound}_day"))
        )
    reports = validated.filter(is_valid).select(*_REPORT_KEYS).distinct()
    bucketized = calendar.with_interval(snapshots, "_interval", F.col("generated_date"))
    candidate_counts = _build_candidate_counts(
        bucketized, type_map, F.col("_interval"), cleaning
    )
    spans = roll_up(
        with_market(candidate_counts),
        "market",
        "beaten_before",
        "seen_on",
        "beaten_after",
    )
    matched_spans = reports.join(spans, "market").filter(
        "seen_on BETWEEN first_interval AND last_interval "
        "AND (beaten_before IS NULL OR beaten_before < first_interval) "
        "AND (beaten_after IS NULL OR beaten_after > last_interval)"
    )
    status = F.expr("if(status = 'ok' AND total IS NULL, 'no_data', status) AS status")
    request_counts = validated.join(
        roll_up(matched_spans, *_REPORT_KEYS), _REPORT_KEYS, "left"
    )
    return request_counts.select("request_id", "market", status, *measures())


def compute_restatements(
    snapshots: DataFrame, type_map: DataFrame | None, cleaning: Cleaning = Cleaning()
) -> DataFrame:
    """Compute each country's monthly KPIs as of the end of every month that has an export."""
    export_month = F.trunc("generated_date", "month")
    effective_counts = _build_candidate_counts(
        snapshots, type_map, export_month, cleaning
    ).filter("beaten_before IS NULL AND country IS NOT NULL AND month IS NOT NULL")
    spans = roll_up(effective_counts, "country", "month", "seen_on", "beaten_after")
    as_of_counts = explode_spans_by_day(
        spans,
        get_export_days(snapshots, export_month),
        F.col("seen_on"),
        F.date_sub("beaten_after", 1),
    )
    return roll_up(
        as_of_counts, to_year_month("day").alias("as_of_month"), "country", "month"
    ).select(
        "as_of_month",
        "country",
        "month",
        *measures(
            "total_suggestions",
            "accept_count",
            "dismiss_count",
            "ignored_cnt",
            "adherence_rate",
        ),
    )


def _build_candidate_counts(
    snapshots: DataFrame,
    type_map: DataFrame | None,
    seen_on: Column,
    cleaning: Cleaning,
) -> DataFrame:
    """Build a counts table of the actionable snapshots that survive deduplication in at least one period."""
    spans = compute_validity_spans(
        with_parsed_dates(snapshots, cleaning), seen_on, cleaning
    )
    return to_outcome_counts(
        apply_row_cleaning(spans, type_map, cleaning).filter(
            is_counted(type_map, cleaning)
        )
    )
