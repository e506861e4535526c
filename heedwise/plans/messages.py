"""Combine generated text with KPIs to build the outbox, dashboard cards and callout reasons.

These jobs only write tables. They do not call external services or send messages.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedwise.config import Mail, TextService
from heedwise.errors import ReplyError
from heedwise.functions.generated import plain_text, reply_status
from heedwise.functions.text import empty_to_null, render_template, slugify
from heedwise.operators import callouts
from heedwise.operators.kpis import HEADLINE_MEASURES, kpi_table
from heedwise.operators.markets import ALL_MARKETS
from heedwise.operators.replies import latest_replies
from heedwise.operators.routing import with_owner
from heedwise.operators.summaries import with_panel_layout
from heedwise.sinks.output import Output
from heedwise.workspace import checkpoint


def prepare_outbox(
    contexts: DataFrame,
    owners: DataFrame,
    replies: DataFrame,
    store_objects: DataFrame,
    output: Output,
    mail: Mail = Mail(),
) -> DataFrame:
    """Draft a briefing email for each country with a valid owner, summary and deck; return all countries.

    Drafts are written to ``outbox``, and the remaining countries to ``held_back`` with their first failed check.
    """
    text = F.col("reply_text")
    latest_emails = latest_replies(
        replies.filter(reply_status(text) == "ok"), "email", "market"
    )
    summaries = latest_emails.select("market", plain_text(text).alias("summary"))
    deck_prefix = mail.attachment_key.partition("{")[0]
    decks = store_objects.filter(F.col("object_key").startswith(deck_prefix)).select(
        "object_key", "size_bytes"
    )
    joined = (
        with_owner(contexts.filter(F.col("market") != ALL_MARKETS), owners)
        .join(summaries, "market", "left")
        .withColumn("attachment_key", render_template(mail.attachment_key))
        .join(decks, F.col("attachment_key") == F.col("object_key"), "left")
    )

    status = (
        F.when(F.col("status") != "resolved", F.col("status"))
        .when(F.col("summary").isNull(), "no_summary")
        .when(F.col("object_key").isNull(), "no_attachment")
        .when(F.col("size_bytes") > mail.max_attachment_bytes, "attachment_too_large")
        .otherwise("ready")
    )
    is_ready = F.col("status") == "ready"
    subject = render_template(mail.subject)
    draft_columns = {
        "recipient": F.col("owner_email"),
        "cc": F.col("cc"),
        "subject": subject,
        "body": render_template(mail.body),
        "slug": slugify(subject),
    }
    messages = checkpoint(
        joined.withColumn("status", status).select(
            "market",
            "status",
            F.size("flagged").cast("bigint").alias("flagged_count"),
            "attachment_key",
            *(
                F.when(is_ready, value).alias(name)
                for name, value in draft_columns.items()
            ),
        )
    )
    output.json("outbox", messages.filter(is_ready).drop("status"))
    output.csv("held_back", messages.filter(~is_ready).select("market", "status"))
    return messages


def build_dashboard_cards(
    counts: DataFrame, replies: DataFrame, output: Output
) -> DataFrame:
    """Write a card for each ``market`` in ``counts``, and list the markets whose summary needs a retry.

    KPIs are included even when the summary is unavailable.
    """
    text = F.col("reply_text")
    latest_panels = latest_replies(replies, "panel", "market").select(
        "market",
        "reply_id",
        F.when(reply_status(text) == "ok", plain_text(text)).alias("clean_text"),
    )
    status = (
        F.when(F.col("reply_id").isNull(), "no_reply")
        .when(F.array_size("lines") > 0, "ok")
        .otherwise("unavailable")
    )
    market_kpis = kpi_table(counts, "market")
    cards = market_kpis.join(with_panel_layout(latest_panels), "market", "left").select(
        "market",
        *HEADLINE_MEASURES,
        "reply_id",
        status.alias("status"),
        "kicker",
        "headline",
        empty_to_null(F.array_join("bullets", "\n")).alias("bullets"),
        F.zeroifnull(F.array_size("bullets")).alias("bullet_count"),
    )
    saved = output.parquet("dashboard_cards", cards)
    output.csv(
        "summaries_to_retry", saved.filter("status != 'ok'").select("market", "status")
    )
    return saved


def explain_callouts(
    callouts_df: DataFrame,
    replies: DataFrame,
    output: Output,
    service: TextService = TextService(),
) -> DataFrame:
    """Write the reason requests, the pages without a usable reply, and the callouts with their reasons."""
    shown_callouts = checkpoint(callouts_df.filter("shown"))
    output.json("callout_requests", callouts.build_reason_requests(shown_callouts))
    with_reasons = checkpoint(callouts.with_reasons(shown_callouts, replies))
    failed_pages = with_reasons.filter("status != 'ok' AND position = 1").select(
        *callouts.PAGE_KEYS, "reply_id", "status"
    )
    saved_failures = output.csv("failed_callout_pages", failed_pages)
    if service.fail_on_error and not saved_failures.isEmpty():
        raise ReplyError(
            f"{saved_failures.count()} pages have no usable reasons; see failed_callout_pages"
        )
    return output.parquet("callouts_with_reasons", with_reasons)
