"""Aggregate the reasons reps give for dismissals. Reasons are free text, so their cardinality grows with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heedwise.config import Layout
from heedwise.errors import InputError
from heedwise.functions.numbers import format_percent
from heedwise.functions.text import render_template, truncate_text
from heedwise.operators.groups import top_n_per_group, with_group_totals
from heedwise.schemas import DISMISSAL_ANSWER_COLUMN
from heedwise.workspace import checkpoint

LABEL_WIDTH = 50
HEADLINE_WIDTH = 60
MAX_HEADLINES = 2


def with_reason(counts: DataFrame) -> DataFrame:
    """Add the ``reason`` for each answered dismissal; null for all other suggestions.

    If cleaning removes the whole answer, as it does for a bare number, the reason is an empty string.
    """
    if DISMISSAL_ANSWER_COLUMN not in counts.columns:
        return counts.withColumn("reason", F.expr("string(NULL)"))
    is_answered = F.expr(f"is_dismissed = 1 AND {DISMISSAL_ANSWER_COLUMN} IS NOT NULL")
    return counts.withColumn(
        "reason", F.when(is_answered, F.expr("ifnull(dismissal_reason_clean, '')"))
    )


def get_answered_dismissals(counts: DataFrame, *keys: str) -> DataFrame:
    """Select the ``keys``, ``reason`` and ``dismissals`` count from the rows of ``counts`` that have a reason."""
    if missing_cols := [key for key in keys if key not in counts.columns]:
        raise InputError(
            f"Cannot group dismissals by the unknown columns {missing_cols}"
        )
    return counts.filter("reason IS NOT NULL").selectExpr(
        *keys, "reason", "total AS dismissals"
    )


def pareto(
    dismissals: DataFrame, scope: Sequence[str] = (), limit: int = Layout.pareto_reasons
) -> DataFrame:
    """Return the top reasons with their share and cumulative share of all answered dismissals.

    The total is computed as an extra row with a null reason. It ranks first, so the top-N filter keeps it,
    which avoids shuffling the long tail of reasons to a single task.
    """
    reason_counts = dismissals.groupingSets(
        [[*scope, "reason"], [*scope]], *scope, "reason"
    ).agg(F.sum("dismissals").alias("dismissals"))
    order_cols = [F.desc("dismissals"), F.asc_nulls_first("reason")]
    running_window = Window.partitionBy(*scope).orderBy("place")
    total = F.first("dismissals").over(running_window)
    top_reasons = top_n_per_group(
        reason_counts, scope, order_cols, limit + 1, "place"
    ).select(
        *scope,
        (F.col("place") - 1).alias("reason_rank"),
        "reason",
        "dismissals",
        (F.col("dismissals") / total).alias("pct"),
        ((F.sum("dismissals").over(running_window) - total) / total).alias(
            "cumulative_pct"
        ),
    )
    return top_reasons.filter("reason_rank > 0")


def charted_reasons(
    dismissals: DataFrame, scope: Sequence[str] = (), layout: Layout = Layout()
) -> DataFrame:
    """Return the top :func:`pareto` rows with chart labels, and headlines if there are enough reasons."""
    has_headlines = F.count("*").over(Window.partitionBy(*scope)) >= MAX_HEADLINES
    headline = render_template(
        "{reason_rank}. {reason} ({share})",
        reason=F.substring("reason", 1, HEADLINE_WIDTH),
        share=format_percent(F.col("pct"), 1),
    )
    captions = {
        "label": truncate_text(F.col("reason"), LABEL_WIDTH),
        "headline": F.when(
            has_headlines & (F.col("reason_rank") <= MAX_HEADLINES), headline
        ),
    }
    return (
        pareto(dismissals, scope, layout.charted_reasons)
        .drop("cumulative_pct")
        .withColumns(captions)
    )


def shares(dismissals: DataFrame, *keys: str) -> DataFrame:
    """Compute each reason's count and share within each group of ``keys``, excluding groups with a null key."""
    grouped = dismissals.dropna(subset=list(keys)).groupBy(*keys, "reason")
    return compute_shares_from_counts(
        checkpoint(grouped.agg(F.sum("dismissals").alias("dismissals"))), *keys
    )


def compute_shares_from_counts(reason_counts: DataFrame, *keys: str) -> DataFrame:
    """Compute :func:`shares` from materialized counts that already have one row per group and reason."""
    with_totals = with_group_totals(
        reason_counts, keys, "reason", answered=(F.sum, "dismissals")
    )
    return with_totals.selectExpr(
        *keys, "reason AS reason_clean", "dismissals", "dismissals / answered AS pct"
    )


def compute_shares_by_dimension(dismissals: DataFrame, *dimensions: str) -> DataFrame:
    """Compute :func:`shares` separately for each dimension column, identified by ``grouped_by``."""
    unpivoted = dismissals.unpivot(
        ["reason", "dismissals"], list(dimensions), "grouped_by", "group_value"
    )
    return shares(unpivoted, "grouped_by", "group_value")
