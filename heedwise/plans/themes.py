"""Train and save the dismissal theme model, evaluate it on a held-out survey, and rank themes by market."""

import json
import logging
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedwise.config import Themes
from heedwise.filesystem import Location
from heedwise.functions.fields import dismissal_reason
from heedwise.models import themes
from heedwise.operators.joins import prepare_lookup
from heedwise.operators.markets import MARKET_SCOPE
from heedwise.sinks.output import Output
from heedwise.sources.parquet import read_parquet
from heedwise.workspace import spill

log = logging.getLogger(__name__)

MODEL_NAME = "theme_model"

# Sentinel market code for the held-out survey. Country codes never contain an underscore, so it cannot collide.
HELD_OUT = "HELD_OUT"


def rank_themes(
    dismissals: DataFrame,
    labels: DataFrame | None,
    output: Output,
    settings: Themes = Themes(),
) -> DataFrame:
    """Return each ``market`` and ``reason`` in ``dismissals`` with its theme and that theme's ranking in the market.

    Writes the ``theme_model``, the ranking as ``reason_themes`` and, if a survey is held out, ``theme_accuracy``.
    """
    dismissals = dismissals.select("market", "reason", "dismissals")
    held_out = None
    if labels is not None and settings.held_out_survey is not None:
        is_held_out = F.col("survey_round").eqNullSafe(settings.held_out_survey)
        reason = F.ifnull(dismissal_reason("reason_text"), F.lit("")).alias("reason")
        held_out = (
            labels.filter(is_held_out)
            .dropna(subset="reason_text")
            .select(reason, F.col("theme").alias("label"))
        )
        dismissals = dismissals.union(
            held_out.select(F.lit(HELD_OUT), "reason", F.lit(1))
        )
        labels = labels.filter(~is_held_out)
    save_model(labels, output, settings)

    reason_counts = spill(
        dismissals.groupBy("market", "reason").agg(
            F.sum("dismissals").alias("reason_dismissals")
        )
    )
    predictions = spill(
        reason_counts.join(
            themes.assign_themes(reason_counts, *load_model(output)), "reason"
        )
    )
    if held_out is not None:
        _report_accuracy(
            held_out, predictions.filter(F.col("market") == HELD_OUT), output
        )
    ranking = spill(themes.build_theme_ranking(predictions, MARKET_SCOPE))
    output.csv("reason_themes", ranking.filter(F.col("market") != HELD_OUT))
    ranking_columns = ranking.drop("market", "theme").columns
    return predictions.join(prepare_lookup(ranking), ["market", "theme"]).select(
        *reason_counts.columns, "theme", *ranking_columns
    )


def save_model(
    labels: DataFrame | None, output: Output, settings: Themes = Themes()
) -> None:
    """Fit and save the term weights. If any answers are labelled, the model predicts only themes in those labels."""
    labelled = labels and labels.dropna(subset=["reason_text", "theme"])
    weights = themes.fit_term_weights(output.spark, labelled, settings)
    rules = {"min_evidence": settings.min_evidence}
    fallbacks = {"unplaced": settings.unplaced, "unanswered": settings.unanswered}
    if labelled is not None:
        theme_counts = labelled.groupBy("theme").count()
        theme = F.col("theme")
        fallback_exprs = (
            F.max_by(
                theme,
                F.struct(
                    theme == preferred_theme, theme == settings.unplaced, "count", theme
                ),
            ).alias(name)
            for name, preferred_theme in fallbacks.items()
        )
        if None not in (fallback_row := theme_counts.agg(*fallback_exprs).first()):
            weights, fallbacks = (
                weights.join(theme_counts, "theme", "semi"),
                fallback_row.asDict(),
            )
    output.parquet(MODEL_NAME, weights)
    _rules_file(output).write_text(json.dumps(rules | fallbacks, indent=2))


def load_model(output: Output) -> tuple[DataFrame, Themes]:
    """Load the saved term weights and the scoring settings for :func:`assign_themes`."""
    weights = read_parquet(output.spark, [output.table_path(MODEL_NAME, "parquet")])
    return weights, replace(Themes(), **json.loads(_rules_file(output).read_text()))


def _rules_file(output: Output) -> Location:
    return Location(
        output.spark, f"{output.table_path(MODEL_NAME, 'parquet')}/_rules.json"
    )


def _report_accuracy(
    held_out: DataFrame, predictions: DataFrame, output: Output
) -> None:
    """Write held-out accuracy per label and log the overall result, which is the rollup row with a null label."""
    scored = (
        held_out.dropna().groupBy("reason", "label").count().join(predictions, "reason")
    )
    correct_count = F.expr("sum(count * int(theme = label)) AS right")
    label_counts = scored.rollup("label").agg(
        F.sum("count").alias("answers"), correct_count
    )
    accuracy = output.csv(
        "theme_accuracy",
        label_counts.withColumn("accuracy", F.col("right") / F.col("answers")),
    )
    if overall := accuracy.filter("label IS NULL").first():
        log.info(
            "%d of %d held-out answers got their labelled theme",
            overall.right,
            overall.answers,
        )
