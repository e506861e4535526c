"""Generate each market's texts, validate the replies and retry failed requests.

The language model is called through a ``client(instructions, request) -> text`` function provided by the
deployment. Without a client, the job falls back to the rule-based drafts and records that in ``author``.
"""

import pkgutil
import time
from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedwise.config import Config, TextService, UsecaseRules
from heedwise.errors import ConfigError, ReplyError
from heedwise.functions.generated import ERROR_SIGN, plain_text, reply_status
from heedwise.operators import (
    briefings,
    callouts,
    content,
    dismissals,
    drafts,
    figures,
    kpis,
    summaries,
    usecases,
)
from heedwise.operators.markets import with_market
from heedwise.operators.replies import with_reason_arrays
from heedwise.plans.runs import Run
from heedwise.sinks.output import Output
from heedwise.workspace import checkpoint, spill

Client = Callable[[str, str], str | None]

_GROUNDING_INSTRUCTIONS = (
    "Use plain text, and state no fact or number that the input lacks. Name only listed use cases, each at most once, "
    "and always as the brand followed by the use case exactly as given. Praise only those that are listed as strong."
)
INSTRUCTIONS = {
    "email": (
        "Turn this briefing into an email body without greeting or signature. Put these labels on lines of "
        f"their own, in this order, leaving out empty middle sections: {'; '.join(summaries.SECTIONS)}. "
        f"Under {summaries.REVIEW} give at most {summaries.MAX_REVIEW_BULLETS} hyphen bullets of at most "
        f"{summaries.MAX_BULLET_WORDS} words. Low-volume items belong under {summaries.EARLY_SIGNALS} only. "
        f"Offer causes as possibilities, and avoid the word {summaries.VERDICT_WORD}. {_GROUNDING_INSTRUCTIONS}"
    ),
    "panel": f"Turn this briefing into one headline and three to five short hyphen bullets. {_GROUNDING_INSTRUCTIONS}",
    "narrative": f"Describe these KPIs for a slide in two to four sentences. {_GROUNDING_INSTRUCTIONS}",
    "reasons": (
        "Suggest one short possible cause for each listed use case. Answer with a JSON array of strings, "
        f"one per entry and in the same order. {_GROUNDING_INSTRUCTIONS}"
    ),
}

_REQUEST_COLUMNS = (
    "market",
    "reply_kind",
    "brand",
    "page_no",
    "expected_count",
    "request",
)


def generate_market_texts(
    run: Run,
    market_names: DataFrame,
    config: Config = Config(),
    client: Client | None = None,
) -> DataFrame:
    """Generate all texts for a run's markets from a single pass over its clean table."""
    keys = ("country", "medicine", "usecase")
    with_reasons = dismissals.with_reason(
        kpis.to_outcome_counts(run.clean, config.usecases)
    )
    counts = checkpoint(kpis.roll_up(with_reasons, *keys, "reason"))
    by_usecase = checkpoint(usecases.usecase_kpis(counts))
    requests = build_text_requests(
        briefings.contexts(
            counts, market_names, run.scope.label("period_label"), config.usecases
        ),
        callouts.callouts(by_usecase, config.usecases, config.layout),
        with_market(dismissals.get_answered_dismissals(counts, *keys)),
        config.usecases,
    )
    return generate_replies(
        run.scope.own_rows(requests), by_usecase, run.output, config, client
    )


def build_text_requests(
    contexts: DataFrame,
    callouts_df: DataFrame,
    answered_dismissals: DataFrame,
    rules: UsecaseRules = UsecaseRules(),
) -> DataFrame:
    """Build three requests per market and one per callout page, each with a rule-based ``draft``."""
    briefing = briefings.format_briefing_text(rules)
    texts_by_kind = {
        "email": (briefing, drafts.draft_email_body(rules)),
        "panel": (briefing, drafts.draft_panel(rules)),
        "narrative": (briefings.build_narrative_request(), drafts.draft_narrative()),
    }
    values = (
        value
        for kind, texts in texts_by_kind.items()
        for value in (F.lit(kind), *texts)
    )
    stacked = F.stack(F.lit(len(texts_by_kind)), *values).alias(
        "reply_kind", "request", "draft"
    )
    page_drafts = callouts.group_shown_callouts_by_page(callouts_df).join(
        drafts.draft_reasons(callouts_df, answered_dismissals), list(callouts.PAGE_KEYS)
    )
    page_requests = page_drafts.select(
        "market",
        F.lit("reasons").alias("reply_kind"),
        F.col("medicine").alias("brand"),
        "page_no",
        "expected_count",
        F.col("request_json").alias("request"),
        "draft",
    )
    return page_requests.unionByName(
        contexts.select("market", stacked), allowMissingColumns=True
    )


def generate_replies(
    requests: DataFrame,
    by_usecase: DataFrame,
    output: Output,
    config: Config = Config(),
    client: Client | None = None,
) -> DataFrame:
    """Generate replies to the requests from :func:`build_text_requests` and write each request's final reply.

    Each reply is written with its ``status`` and ``broken_rules``. A reply also fails validation if it has
    ``invented_figures``: numbers that do not appear in its request, even after rounding.
    Each attempt's replies are persisted before validation, so losing an executor repeats only that executor's
    calls, and the next attempt retries only the failed requests.
    """
    service = config.text_service
    client = client or _load_client(service)
    max_attempts = service.attempts if client else 1
    pending, completed = requests, []
    for attempt in range(1, max_attempts + 1):
        if client:
            with_replies = pending.repartition(service.parallel_calls).withColumn(
                "reply_text", _ask(client)
            )
        else:
            with_replies = pending.withColumn("reply_text", F.col("draft"))
        replies = spill(with_replies.select(*_REQUEST_COLUMNS, "reply_text"))
        validated = checkpoint(_validate_replies(replies, by_usecase, config.usecases))
        validated = validated.withColumn("attempts", F.lit(attempt))
        pending = validated.where("status != 'ok'")
        if attempt == max_attempts or pending.isEmpty():
            completed.append(validated)
            break
        completed.append(validated.where("status = 'ok'"))
        time.sleep(service.pause_seconds * 2 ** (attempt - 1))

    author = F.lit("model" if client else "rules")
    saved = output.parquet(
        "generated_texts",
        reduce(DataFrame.union, completed).withColumn("author", author),
    )
    if service.fail_on_error and not pending.isEmpty():
        raise ReplyError(
            f"{pending.count()} requests got no usable reply; see generated_texts"
        )
    return saved


def as_log_rows(generated: DataFrame) -> DataFrame:
    """Convert the valid replies from :func:`generate_replies` to the reply log schema, ready to append."""
    return generated.where("status = 'ok'").select(
        F.xxhash64(*_REQUEST_COLUMNS, F.current_timestamp()).alias("reply_id"),
        F.localtimestamp().alias("received_at"),
        "reply_kind",
        "market",
        "brand",
        "page_no",
        "expected_count",
        "reply_text",
    )


def _load_client(service: TextService) -> Client | None:
    try:
        return pkgutil.resolve_name(service.client) if service.client else None
    except (ImportError, AttributeError, ValueError) as error:
        raise ConfigError(
            f"Cannot load text_service.client {service.client!r}: {error}"
        ) from error


def _ask(client: Client) -> Column:
    """Call the client for each row. Exceptions become error replies, so one failed call cannot abort the rest."""

    def call_client(kind: str, request: str) -> str | None:
        try:
            text = client(INSTRUCTIONS[kind], request)
        except Exception as error:
            return f"{ERROR_SIGN} {type(error).__name__}: {error}"
        return text if isinstance(text, str) else None

    @F.pandas_udf("string")
    def call_client_udf(kinds: pd.Series, requests: pd.Series) -> pd.Series:
        return pd.Series(list(map(call_client, kinds, requests)), dtype=object)

    return call_client_udf.asNondeterministic()("reply_kind", "request")


def _validate_replies(
    replies: DataFrame, by_usecase: DataFrame, rules: UsecaseRules
) -> DataFrame:
    """Validate each reply according to its kind, adding ``status``, ``broken_rules`` and ``invented_figures``."""
    text = F.col("reply_text")
    base_status = reply_status(F.col("reply_text"))
    with_ids = replies.withColumn("reply_id", F.xxhash64(*_REQUEST_COLUMNS))
    audited = content.audit(with_ids, by_usecase, rules).select(
        "reply_id", "passed", "broken_rules"
    )
    unsupported_figures = figures.get_unsupported_figures(
        figures.fact_check_answers(with_ids, by_usecase)
    )
    joined = (
        with_reason_arrays(with_ids)
        .join(audited, "reply_id", "left")
        .join(unsupported_figures, "reply_id", "left")
    )
    invented_figures = F.concat_ws("; ", "invented_figures")
    kind_status = (
        F.when(F.col("reply_kind") == "reasons", F.col("status"))
        .when(base_status != "ok", base_status)
        .when(plain_text(text) == "", "blank")
        .when(F.col("passed"), "ok")
        .otherwise("breaks_rules")
    )
    status = F.when(
        (kind_status == "ok") & (invented_figures != ""), "invents_figures"
    ).otherwise(kind_status)
    return joined.select(
        *replies.columns,
        status.alias("status"),
        "broken_rules",
        invented_figures.alias("invented_figures"),
    )
