"""Outcome counts and the fourteen measures derived from them.

Most operators take a *counts* table: dimension columns plus the six additive :data:`COUNT_COLUMNS`, at any
grain. :func:`to_outcome_counts` produces the finest grain and :func:`roll_up` any coarser one, so a job with many
outputs aggregates the clean table once. Rates are always computed from summed counts, never from other rates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedwise.config import UsecaseRules
from heedwise.errors import ConfigError
from heedwise.functions.dates import to_year_month
from heedwise.functions.fields import usecase
from heedwise.functions.numbers import (
    format_percent,
    format_percent_value,
    format_thousands,
)
from heedwise.functions.reuse import built_once
from heedwise.schemas import POSTED_DATE_COLUMN

OUTCOMES = ("accepted", "dismissed", "adhered", "executed", "ignored")
COUNT_COLUMNS = ("total", *OUTCOMES)
DIMENSIONS = ("country", "medicine", "month", "usecase")

# The measures in report order, each a count or a (numerator, denominator) pair. A suggestion can be both accepted
# and dismissed, so the sum of those two counts may exceed the adhered count.
_MEASURE_DEFINITIONS = {
    "total_suggestions": "total",
    "adherence_rate": ("adhered", "total"),
    "acceptance_rate": ("accepted", "accepted + dismissed"),
    "acceptance_rate_total": ("accepted", "total"),
    "execution_rate": ("executed", "accepted"),
    "dismissal_rate_total": ("dismissed", "total"),
    "dismissal_rate": ("dismissed", "accepted + dismissed"),
    "no_action_rate": ("ignored", "total"),
    "ignored_cnt": "ignored",
    "accept_count": "accepted",
    "dismiss_count": "dismissed",
    "exec_count": "executed",
    "adherence_due_to_acceptance": ("accepted", "adhered"),
    "adherence_due_to_dismissal": ("dismissed", "adhered"),
}
RATIOS = {
    name: definition
    for name, definition in _MEASURE_DEFINITIONS.items()
    if isinstance(definition, tuple)
}
MEASURES = _MEASURE_DEFINITIONS | {
    name: f"try_divide({num}, {denom})" for name, (num, denom) in RATIOS.items()
}
HEADLINE_RATES = ("acceptance_rate_total", "dismissal_rate_total", "no_action_rate")
HEADLINE_MEASURES = ("total_suggestions", *HEADLINE_RATES)

# The standard KPI tables and their grouping keys.
GROUPINGS = {
    "overall": (),
    "by_country": ("country",),
    "by_brand": ("medicine",),
    "by_month": ("month",),
    "by_country_brand": ("country", "medicine"),
    "by_country_month": ("country", "month"),
    "by_brand_usecase": ("medicine", "usecase"),
    "by_usecase": ("usecase",),
}

# Maps each funnel stage to its count column.
FUNNEL_STAGES = {
    "Total Suggestions": "total",
    "Adhered": "adhered",
    "Accepted": "accepted",
    "Executed": "executed",
}


def measure(name: str) -> Column:
    """Return the expression for one of :data:`MEASURES`, to be evaluated on a counts table."""
    if name not in MEASURES:
        raise ConfigError(f"Unknown measure {name!r}; choose from {list(MEASURES)}")
    return F.expr(MEASURES[name])


@built_once
def measures(*names: str) -> tuple[Column, ...]:
    """Return the named measures as aliased columns, defaulting to all fourteen."""
    return tuple(measure(name).alias(name) for name in names or MEASURES)


@built_once
def summed(*names: str) -> tuple[Column, ...]:
    """Return a sum aggregate for each column that keeps its name and yields 0 on empty input."""
    return tuple(F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in names)


def to_outcome_counts(
    clean_df: DataFrame, rules: UsecaseRules = UsecaseRules()
) -> DataFrame:
    """Convert the clean table to a counts table. A dimension is null if its source column is missing."""
    columns = set(clean_df.columns)
    null_string = F.expr("string(NULL)")
    new_columns = {
        name: null_string for name in ("country", "medicine") if name not in columns
    }
    new_columns["month"] = (
        to_year_month(POSTED_DATE_COLUMN)
        if POSTED_DATE_COLUMN in columns
        else null_string
    )
    new_columns["usecase"] = (
        usecase("sugg_name", rules.families) if "sugg_name" in columns else null_string
    )
    new_columns["total"] = F.expr("1L")
    return clean_df.withColumns(
        new_columns | {name: F.expr(f"bigint(is_{name})") for name in OUTCOMES}
    )


def roll_up(counts: DataFrame, *keys: Column | str) -> DataFrame:
    """Sum the counts by ``keys``, keeping groups with null keys."""
    return counts.groupBy(*keys).agg(*summed(*COUNT_COLUMNS))


def with_zero_row(counts: DataFrame) -> DataFrame:
    """Append a row of zeros with a null country, so that grand totals exist even for empty input."""
    zero_row = counts.sparkSession.range(1, numPartitions=1).selectExpr(
        *(f"0L AS {name}" for name in COUNT_COLUMNS)
    )
    return counts.unionByName(zero_row, allowMissingColumns=True)


def _has_keys(keys: Sequence[str]) -> Column:
    """Check that all keys are non-null, except ``month``, where null is a valid group."""
    return F.expr(
        " AND ".join(
            ["true", *(f"{key} IS NOT NULL" for key in keys if key != "month")]
        )
    )


def kpi_table(counts: DataFrame, *keys: str) -> DataFrame:
    """Compute all fourteen measures by ``keys``, or as a single row if no keys are given."""
    return roll_up(counts.filter(_has_keys(keys)), *keys).select(*keys, *measures())


def aggregate_kpi_groupings(counts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute all :data:`GROUPINGS` in one aggregation; ``kpi_table`` identifies each row's grouping set."""
    grouped = counts.groupingSets(
        [[*scope, *keys] for keys in GROUPINGS.values()], *scope, *DIMENSIONS
    )
    table_name_exprs = (
        F.when((F.col("grouping") == _grouping_id(keys)) & _has_keys(keys), name)
        for name, keys in GROUPINGS.items()
    )
    return (
        grouped.agg(F.grouping_id().alias("grouping"), *summed(*COUNT_COLUMNS))
        .withColumn("kpi_table", F.coalesce(*table_name_exprs))
        .filter("kpi_table = 'overall' OR (kpi_table IS NOT NULL AND total > 0)")
        .select(*scope, "kpi_table", *DIMENSIONS, *measures())
    )


def _grouping_id(keys: Sequence[str]) -> int:
    """Return Spark's ``grouping_id`` for a grouping set: a bitmask of the excluded dimensions."""
    return sum(
        1 << bit for bit, name in enumerate(reversed(DIMENSIONS)) if name not in keys
    )


def funnel(counts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute the count, share of total and drop-off from the previous stage for each of :data:`FUNNEL_STAGES`."""
    stages, prev_col = [], None
    for stage_no, (stage, count_col) in enumerate(FUNNEL_STAGES.items(), start=1):
        share = f"zeroifnull(try_divide({count_col}, total))" if prev_col else "1D"
        drop_off = (
            f"zeroifnull(try_divide({prev_col} - {count_col}, {prev_col}))"
            if prev_col
            else "0D"
        )
        stages.append(
            F.expr(
                f"struct({stage_no} AS stage_no, '{stage}' AS stage, {count_col} AS suggestions, "
                f"{share} AS pct_of_total, {drop_off} AS drop_off_pct)"
            )
        )
        prev_col = count_col
    return roll_up(counts, *scope).select(*scope, F.inline(F.array(*stages)))


def summarize_run(counts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Summarize a run's row count, countries, brands and suggestion outcomes."""
    outcomes = ("accepted", "dismissed", "ignored")
    totals = counts.groupBy(*scope).agg(
        F.expr("coalesce(sum(total), 0) AS total_rows"),
        F.expr("array_join(sort_array(collect_set(country)), ',') AS countries"),
        F.expr("array_join(sort_array(collect_set(medicine)), ',') AS medicines"),
        *summed(*outcomes),
    )
    return totals.withColumns(
        {f"{name}_share": F.try_divide(name, "total_rows") for name in outcomes}
    )


def format_kpi_labels(kpis: DataFrame, *keys: str) -> DataFrame:
    """Format the measures of a KPI table as labels for slides and briefings."""
    return kpis.select(
        *keys,
        format_thousands(F.col("total_suggestions")).alias("total_label"),
        format_percent(F.col("adherence_rate")).alias("adherence_label"),
        format_percent(F.col("acceptance_rate")).alias("acceptance_label"),
        format_percent(F.col("execution_rate")).alias("execution_label"),
        format_percent_value(F.col("acceptance_rate_total")).alias(
            "acceptance_total_text"
        ),
        format_percent_value(F.col("no_action_rate")).alias("no_action_text"),
    )
