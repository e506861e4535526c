"""Callouts: the rule violations shown beside each scorecard page, and their likely reasons."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heedwise.config import Layout, UsecaseRules
from heedwise.functions.numbers import format_percent, round_to_thousandths
from heedwise.operators.replies import latest_replies, with_reason_arrays
from heedwise.operators.scorecards import paginate_usecases
from heedwise.operators.usecases import build_checks

PAGE_KEYS = ("market", "medicine", "page_no")


def callouts(
    usecase_kpis: DataFrame,
    rules: UsecaseRules = UsecaseRules(),
    layout: Layout = Layout(),
) -> DataFrame:
    """Return one row per use case and violated rule, marking those within the per-page limit as ``shown``."""
    results = (
        F.struct(
            F.lit(rule_no).alias("rule_no"),
            F.lit(check.callout).alias("metric"),
            F.lit(f" ({check.callout.title()})").alias("caption"),
            check.rate.alias("rate"),
            check.is_broken.alias("is_broken"),
        )
        for rule_no, check in enumerate(build_checks(rules))
    )
    position = F.row_number().over(
        Window.partitionBy(*PAGE_KEYS).orderBy("usecase_rank", "rule_no")
    )
    violations = (
        paginate_usecases(usecase_kpis, layout)
        .select("*", F.inline(F.array(*results)))
        .filter("is_broken")
    )
    return violations.withColumn("position", position).select(
        "market",
        "medicine",
        "usecase",
        "metric",
        "page_no",
        "position",
        (F.col("position") <= layout.callouts_per_page).alias("shown"),
        F.concat(format_percent(F.col("rate")), "caption").alias("label"),
        round_to_thousandths(F.col("acceptance_rate_total")).alias("acceptance_rate"),
        round_to_thousandths(F.col("dismissal_rate_total")).alias("dismissal_rate"),
        round_to_thousandths(F.col("no_action_rate")).alias("no_action_rate"),
        "total_suggestions",
    )


def group_shown_callouts_by_page(callouts_df: DataFrame) -> DataFrame:
    """Group shown callouts into one row per page, with ordered ``items`` and the JSON request for reasons."""
    item = F.struct(
        F.col("usecase").alias("use_case"),
        "metric",
        "acceptance_rate",
        "dismissal_rate",
        "no_action_rate",
        "total_suggestions",
    )
    sorted_items = F.sort_array(
        F.collect_list(F.struct("position", item.alias("item")))
    )["item"]
    request = F.struct(
        F.col("medicine").alias("brand"),
        F.col("items").alias("underperforming_use_cases"),
    )
    by_page = (
        callouts_df.filter("shown").groupBy(*PAGE_KEYS).agg(sorted_items.alias("items"))
    )
    return by_page.withColumns(
        {"expected_count": F.size("items"), "request_json": F.to_json(request)}
    )


def build_reason_requests(callouts_df: DataFrame) -> DataFrame:
    """Build one request per page, batching its callouts into a single call to the text service."""
    return group_shown_callouts_by_page(callouts_df).drop("items")


def with_reasons(callouts_df: DataFrame, replies: DataFrame) -> DataFrame:
    """Return the shown callouts, each matched by position to a reason in the page's latest reply.

    If that reply is invalid, all reasons on the page are left blank: an older reply may describe other callouts.
    """
    page_size = F.count("*").over(Window.partitionBy(*PAGE_KEYS))
    shown = callouts_df.filter("shown").withColumn("expected_count", page_size)
    latest = latest_replies(
        replies.withColumnRenamed("brand", "medicine"), "reasons", *PAGE_KEYS
    )
    validated = with_reason_arrays(
        shown.join(latest.drop("expected_count"), list(PAGE_KEYS), "left")
    )
    reason = F.when(
        F.col("status") == "ok", F.try_element_at("reasons", "position")
    ).otherwise("")
    return validated.select(
        *PAGE_KEYS,
        "position",
        "usecase",
        "label",
        "reply_id",
        F.when(F.col("reply_id").isNull(), "no_reply")
        .otherwise(F.col("status"))
        .alias("status"),
        reason.alias("reason"),
    )
