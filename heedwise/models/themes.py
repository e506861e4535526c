"""Theme classification of dismissal reasons, so free-text and multilingual answers are counted with standard ones.

The classifier is trained on answers labelled by analysts. Each term (word, stem or bigram) gets a weight per
theme that grows with how often and how exclusively they co-occur. A reason is assigned the theme with the
highest total weight, so its other terms can outweigh an ambiguous one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heedwise.config import Themes
from heedwise.functions.fields import is_missing_reason
from heedwise.operators.joins import salted_join

# Weights are squared shares, so this drops a term's weight for any theme with under 10% of its answers.
MIN_TERM_WEIGHT = 0.01

# Smoothing pseudo-count added to the denominator of a term's share in a theme.
DOUBT = 2

# Words, word bigrams, five-character stems, and Chinese or Japanese character bigrams.
_TERM_PATTERNS = (
    r"(?<= )(\S{1,40} )",
    r"(?<= )(?=(\S{1,40} \S{1,40} ))",
    r"(?<= )(\S{5})",
    r"(?=([\p{IsHan}\p{IsHiragana}\p{IsKatakana}]{2}))",
)
_EXAMPLE_SCHEMA = "reason_text: string, theme: string, answers: int"


def fit_term_weights(
    spark: SparkSession, labels: DataFrame | None, settings: Themes = Themes()
) -> DataFrame:
    """Learn a ``weight`` per ``term`` and ``theme`` from the configured cues and labelled ``reason_text`` values."""
    cues = [
        (cue, theme, settings.cue_weight)
        for theme, theme_cues in settings.cues.items()
        for cue in theme_cues
    ]
    examples = spark.range(1).select(
        F.inline(
            F.array(*(F.struct(*map(F.lit, cue)) for cue in cues)).cast(
                f"array<struct<{_EXAMPLE_SCHEMA}>>"
            )
        )
    )
    if labels is not None:
        examples = examples.union(
            labels.filter("theme != ''").select("reason_text", "theme", F.lit(1))
        )
    terms = examples.select(
        "theme", "answers", F.explode(_extract_terms("reason_text")).alias("term")
    )
    share = F.col("answers") / (
        F.sum("answers").over(Window.partitionBy("term")) + DOUBT
    )
    weights = (
        terms.groupBy("term", "theme")
        .agg(F.sum("answers").alias("answers"))
        .withColumn("weight", share**2)
    )
    pruned_weights = weights.filter(F.col("weight") >= MIN_TERM_WEIGHT)
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    return pruned_weights.select("term", "theme", F.col("weight").cast("decimal(8, 6)"))


def assign_themes(
    reasons: DataFrame, term_weights: DataFrame, settings: Themes = Themes()
) -> DataFrame:
    """Assign a ``theme`` to each distinct ``reason``, breaking ties by ascending theme name."""
    terms = (
        reasons.select("reason")
        .distinct()
        .withColumn("term", F.explode_outer(_extract_terms("reason")))
    )
    weighted_terms = salted_join(terms, term_weights, ["term"], "reason", "left")
    theme_scores = weighted_terms.groupBy("reason", "theme").agg(
        F.sum("weight").alias("votes")
    )
    theme = (
        F.when(is_missing_reason(F.col("reason")), settings.unanswered)
        .when(
            F.max("votes") >= settings.min_evidence,
            F.expr("min_by(theme, (-zeroifnull(votes), theme))"),
        )
        .otherwise(settings.unplaced)
    )
    return theme_scores.groupBy("reason").agg(theme.alias("theme"))


def build_theme_ranking(
    themed_reasons: DataFrame, scope: Sequence[str] = ()
) -> DataFrame:
    """Rank themes by dismissals, with each theme's share, distinct reason count and most frequent reason.

    ``themed_reasons`` must have one row per ``reason``, with its ``theme`` and ``reason_dismissals``.
    """
    totals = themed_reasons.groupBy(*scope, "theme").agg(
        F.sum("reason_dismissals").alias("dismissals"),
        F.count("*").alias("wordings"),
        F.expr("min(struct(-reason_dismissals, reason)).reason AS leading_reason"),
    )
    scope_window = Window.partitionBy(*scope)
    return totals.select(
        *scope,
        F.row_number()
        .over(scope_window.orderBy(F.desc("dismissals"), "theme"))
        .alias("theme_rank"),
        "theme",
        "dismissals",
        (F.col("dismissals") / F.sum("dismissals").over(scope_window)).alias("pct"),
        "wordings",
        "leading_reason",
    )


def _extract_terms(text_col: str) -> Column:
    words = F.regexp_replace(
        F.concat(F.lit(" "), F.lower(text_col), F.lit(" ")), r"[^\p{L}\p{M}]+", " "
    )
    return F.array_distinct(
        F.concat(
            *(F.regexp_extract_all(words, F.lit(pattern)) for pattern in _TERM_PATTERNS)
        )
    )
