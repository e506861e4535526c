"""Per-market briefings with headline KPIs and the flagged and strong-performing use cases."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedwise.config import UsecaseRules
from heedwise.functions.numbers import format_percent_value
from heedwise.functions.text import render_template
from heedwise.operators.kpis import HEADLINE_MEASURES, measures, roll_up
from heedwise.operators.markets import with_market, with_market_names
from heedwise.operators.usecases import first_breach, is_strong, performance_tier

KPIS = (
    "total_suggestions",
    "acceptance_rate",
    "dismissal_rate",
    "no_action_rate",
    "total_ucs",
)

# Briefing text templates, in the format the summary generator expects.
_METRICS_TEMPLATE = """
Overall metrics:
  Total suggestions analyzed: {total_suggestions}
  Acceptance rate: {acceptance_rate} percent
  Dismissal rate: {dismissal_rate} percent
  No-action rate: {no_action_rate} percent
  Total use cases analyzed: {total_ucs}"""
_NONE_FLAGGED_TEXT = "\nNo use cases flagged for review this period."
_FLAGGED_TEMPLATE = "\nUse cases flagged for review ({count}):\n{items}"
_FLAGGED_ITEM_TEMPLATE = (
    "  - {brand} / {usecase}: {metric} rate {rate} percent (n={suggestions}){tag}"
)
_LOW_VOLUME_TAG = "  [LOW VOLUME — apply caveat]"
_STRONG_TEMPLATE = (
    "\nStrong-performing use cases ({count}) — sufficient volume, "
    "acceptance {bound} percent or above, friction within thresholds:\n{items}"
)
_STRONG_ITEM_TEMPLATE = (
    "  - {brand} / {usecase}: acceptance {rate} percent (n={suggestions})  [{tag}]"
)


def contexts(
    counts: DataFrame,
    market_names: DataFrame,
    period: Column,
    rules: UsecaseRules = UsecaseRules(),
) -> DataFrame:
    """Build one nested record per market. Its two arrays hold at most one entry per brand and use case."""
    usecase_counts = roll_up(with_market(counts), "market", "medicine", "usecase")
    classified = usecase_counts.select("*", *measures(*HEADLINE_MEASURES)).withColumns(
        {
            "brand": F.col("medicine"),
            "suggestions": F.col("total"),
            "acceptance": F.col("acceptance_rate_total"),
            "breach": first_breach(rules),
            "tier": F.when(is_strong(rules), performance_tier(rules)),
        }
    )
    has_brand_and_usecase = F.expr("brand IS NOT NULL AND usecase IS NOT NULL")
    flagged_item = F.when(
        has_brand_and_usecase & F.col("breach").isNotNull(),
        F.struct("brand", "usecase", "breach.metric", "breach.value", "suggestions"),
    )
    strong_item = F.when(
        has_brand_and_usecase & F.col("tier").isNotNull(),
        F.expr(
            "struct(-acceptance AS rank, struct(brand, usecase, acceptance, suggestions, tier) AS item)"
        ),
    )
    per_market = classified.groupBy("market").agg(
        F.expr("sum(total) AS total_suggestions"),
        F.expr("sum(accepted) / sum(total) AS acceptance_rate"),
        F.expr("sum(dismissed) / sum(total) AS dismissal_rate"),
        F.expr("sum(ignored) / sum(total) AS no_action_rate"),
        F.expr("bigint(size(collect_set(usecase))) AS total_ucs"),
        F.sort_array(F.collect_list(flagged_item)).alias("flagged"),
        F.sort_array(F.collect_list(strong_item))["item"].alias("strong"),
    )
    return with_market_names(per_market, market_names).select(
        "market",
        "market_name",
        "market_label",
        period.alias("period"),
        *KPIS,
        "flagged",
        "strong"
    )


def build_narrative_request() -> Column:
    """Serialize a market's name and KPIs as the JSON request for its narrative."""
    return F.to_json(
        F.struct(F.col("market_name").alias("country"), F.struct(*KPIS).alias("kpis"))
    )


def format_briefing_text(rules: UsecaseRules = UsecaseRules()) -> Column:
    """Format a market's record as plain text. The period line is omitted if there is no period."""

    def format_item(template: str, item: Column, **values: Column) -> Column:
        return render_template(
            template,
            **{name: item[name] for name in ("brand", "usecase", "suggestions")},
            **values
        )

    def format_flagged(item: Column) -> Column:
        tag = F.when(item["suggestions"] < rules.min_volume, _LOW_VOLUME_TAG).otherwise(
            ""
        )
        return format_item(
            _FLAGGED_ITEM_TEMPLATE,
            item,
            metric=item["metric"],
            rate=format_percent_value(item["value"]),
            tag=tag,
        )

    def format_strong(item: Column) -> Column:
        return format_item(
            _STRONG_ITEM_TEMPLATE,
            item,
            rate=format_percent_value(item["acceptance"]),
            tag=F.upper(item["tier"]),
        )

    rates = {
        name: format_percent_value(F.col(name))
        for name in KPIS
        if name.endswith("_rate")
    }
    flagged_section = render_template(
        _FLAGGED_TEMPLATE,
        count=F.size("flagged"),
        items=F.array_join(F.transform("flagged", format_flagged), "\n"),
    )
    strong_section = render_template(
        _STRONG_TEMPLATE,
        count=F.size("strong"),
        bound=format_percent_value(F.lit(rules.good_acceptance)),
        items=F.array_join(F.transform("strong", format_strong), "\n"),
    )
    return F.concat_ws(
        "\n",
        render_template("Market: {market_name}"),
        render_template("Period: {period}"),
        render_template(_METRICS_TEMPLATE, **rates),
        F.when(F.size("flagged") > 0, flagged_section).otherwise(_NONE_FLAGGED_TEXT),
        F.when(F.size("strong") > 0, strong_section),
    )
