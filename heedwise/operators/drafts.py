"""Rule-based text generation for deployments without a language model.

Drafts use only figures from their request and pass the same validation as model replies.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedwise.config import UsecaseRules
from heedwise.functions.fields import is_missing_reason
from heedwise.functions.numbers import format_percent_value
from heedwise.functions.text import render_template, truncate_text
from heedwise.operators.callouts import PAGE_KEYS
from heedwise.operators.figures import FIGURE_PATTERN
from heedwise.operators.summaries import (
    EARLY_SIGNALS,
    MAX_REVIEW_BULLETS,
    NEXT_STEP,
    OVERVIEW,
    REVIEW,
    WORKING,
)

MAX_STRONG_EXAMPLES = 3
QUOTED_WIDTH = 80

# Fallback recommendation for each rule a use case can violate, used when reps gave no dismissal reasons.
RECOMMENDED_ACTIONS = {
    "acceptance rate": "Check whether it is aimed at the right customers",
    "dismissal rate": "Ask reps whether its content and channel fit",
    "no action rate": "Check whether reps see it early enough to act",
}


def draft_narrative() -> Column:
    """Summarize a market's briefing record in two sentences."""
    return render_template(
        "{outcomes} Use cases analyzed: {total_ucs}.", outcomes=_format_outcomes()
    )


def draft_email_body(rules: UsecaseRules = UsecaseRules()) -> Column:
    """Render a market's briefing record as an email with labelled sections, omitting empty ones."""
    strong, to_review, low_volume = _select_examples(rules)
    sections = {
        WORKING: F.transform(
            strong,
            lambda item: render_template(
                "{name}: well accepted on solid volume.",
                name=_format_usecase_name(item),
            ),
        ),
        REVIEW: F.transform(
            to_review,
            lambda item: render_template(
                "{name}: flagged for {rule}.",
                name=_format_usecase_name(item),
                rule=item["metric"],
            ),
        ),
        EARLY_SIGNALS: F.array_compact(
            F.array(
                _format_usecase_list(
                    "{names}: too few suggestions to judge yet.", low_volume
                )
            )
        ),
    }
    formatted_sections = (
        F.when(
            F.size(bullets) > 0,
            F.concat(F.lit(f"{label}\n- "), F.array_join(bullets, "\n- ")),
        )
        for label, bullets in sections.items()
    )
    closing = F.lit(
        f"{NEXT_STEP}\n- Go through these results with the market's team and agree on changes."
    )
    overview = render_template(
        "{outcomes} Use cases flagged for review: {weak}; performing strongly: {good}.",
        outcomes=_format_outcomes(),
        weak=_format_item_count("flagged"),
        good=_format_item_count("strong"),
    )
    return F.concat_ws(
        "\n\n", F.concat(F.lit(f"{OVERVIEW}\n"), overview), *formatted_sections, closing
    )


def draft_panel(rules: UsecaseRules = UsecaseRules()) -> Column:
    """Render a market's briefing record as a headline and three bullets."""
    strong, to_review, low_volume = _select_examples(rules)
    takeaway = render_template(
        "{rate} percent of suggestions accepted",
        rate=format_percent_value(F.col("acceptance_rate")),
    )
    return F.concat_ws(
        "\n",
        F.concat_ws(" | ", "market_name", "period", takeaway),
        F.ifnull(
            _format_usecase_list("- Working well: {names}.", strong),
            F.lit("- No use case stands out as strong."),
        ),
        F.ifnull(
            _format_usecase_list("- To review: {names}.", to_review),
            F.lit("- No sizeable use case needs a review."),
        ),
        F.ifnull(
            _format_usecase_list("- Too early to judge: {names}.", low_volume),
            F.lit("- No small use case gives a warning."),
        ),
    )


def draft_reasons(callouts: DataFrame, dismissals: DataFrame) -> DataFrame:
    """Build each page's ``draft``: a JSON array with the most frequent dismissal reason for each callout's use case.

    ``dismissals`` holds dismissal counts by market, medicine, use case and reason. Figures in a quoted reason are
    masked, because readers could mistake them for measured values.
    """
    usecase_keys = ["market", "medicine", "usecase"]
    per_reason = dismissals.filter(~is_missing_reason(F.col("reason"))).groupBy(
        *usecase_keys, "reason"
    )
    per_usecase = per_reason.agg(F.sum("dismissals").alias("times")).groupBy(
        *usecase_keys
    )
    top_reasons = per_usecase.agg(F.expr("min_by(reason, (-times, reason)) AS reason"))
    masked_reason = truncate_text(
        F.regexp_replace("reason", FIGURE_PATTERN, "…"), QUOTED_WIDTH
    )
    reason_text = render_template("Most often dismissed as: {text}", text=masked_reason)
    fallback_text = F.create_map(
        *(F.lit(text) for entry in RECOMMENDED_ACTIONS.items() for text in entry)
    )[F.col("metric")]
    sorted_texts = F.sort_array(
        F.collect_list(
            F.struct("position", F.ifnull(reason_text, fallback_text).alias("text"))
        )
    )["text"]
    shown_callouts = callouts.filter("shown").join(top_reasons, usecase_keys, "left")
    return shown_callouts.groupBy(*PAGE_KEYS).agg(
        F.to_json(sorted_texts).alias("draft")
    )


def _format_outcomes() -> Column:
    return render_template(
        "Reps in {market_name} accepted {accepted} percent of {total_suggestions} suggestions, dismissed "
        "{dismissed} percent and left {ignored} percent untouched.",
        accepted=format_percent_value(F.col("acceptance_rate")),
        dismissed=format_percent_value(F.col("dismissal_rate")),
        ignored=format_percent_value(F.col("no_action_rate")),
    )


def _format_item_count(array_col: str) -> Column:
    """Format an array's size, or "none" if it is empty, because briefings only include counts for non-empty lists."""
    return F.when(F.size(array_col) > 0, F.size(array_col).cast("string")).otherwise(
        "none"
    )


def _select_examples(rules: UsecaseRules) -> tuple[Column, Column, Column]:
    """Return the top strong use cases, the largest flagged ones, and all flagged ones below the minimum volume."""
    flagged_by_volume = F.array_sort(
        "flagged",
        lambda left, right: F.signum(right["suggestions"] - left["suggestions"]).cast(
            "int"
        ),
    )
    to_review = F.filter(
        flagged_by_volume, lambda item: item["suggestions"] >= rules.min_volume
    )
    low_volume = F.filter(
        flagged_by_volume, lambda item: item["suggestions"] < rules.min_volume
    )
    return (
        F.slice("strong", 1, MAX_STRONG_EXAMPLES),
        F.slice(to_review, 1, MAX_REVIEW_BULLETS),
        low_volume,
    )


def _format_usecase_name(item: Column) -> Column:
    return F.concat_ws(" ", item["brand"], item["usecase"])


def _format_usecase_list(template: str, items: Column) -> Column:
    return F.when(
        F.size(items) > 0,
        render_template(
            template, names=F.array_join(F.transform(items, _format_usecase_name), "; ")
        ),
    )
