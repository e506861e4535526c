"""Tests for text generation, using stub LLM clients with canned replies."""

import json
from functools import reduce
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedwise.config import Config, TextService
from heedwise.errors import ConfigError, ReplyError
from heedwise.operators import briefings, callouts, usecases
from heedwise.operators.kpis import to_outcome_counts
from heedwise.plans import generation
from heedwise.queries.briefings import generate_market_summaries
from heedwise.schemas import MARKET_NAME_COLUMNS, build_string_ddl_schema
from tests.support import make_counts_row, counts, table, collect_sorted_tuples

SMALL_GROUP_NAMES = [f"Small {number}" for number in range(12)]


def make_email_text(working="", review="", early_signals=""):
    sections = {
        "Overview": "",
        "What's working": working,
        "Items to review": review,
        "Early signals": early_signals,
    }
    return (
        "".join(f"{label}\n- {text}.\n" for label, text in sections.items())
        + "Recommended next step"
    )


@pytest.fixture(scope="module")
def rows(spark):
    """Outcome counts for low-, high- and average-performing use cases, plus many below the minimum sample size."""
    high_volume_rows = (
        make_counts_row(ignored=60),
        make_counts_row(60, usecase="Visit again"),
        make_counts_row(39, 11, 10, usecase="Call"),
    )
    return counts(
        spark,
        *high_volume_rows,
        *(
            make_counts_row(ignored=1, medicine="BETA", usecase=name)
            for name in SMALL_GROUP_NAMES
        ),
    )


@pytest.fixture(scope="module")
def by_usecase(rows):
    return usecases.usecase_kpis(rows).checkpoint()


@pytest.fixture(scope="module")
def requests(spark, rows, by_usecase):
    contexts_df = briefings.contexts(
        rows,
        table(spark, build_string_ddl_schema(MARKET_NAME_COLUMNS), []),
        F.lit("2025"),
    )
    answers = [
        ("Visit", "Seen 12 days ago", 3),
        ("Visit", "Away", 1),
        ("Visit", "N/A", 9),
        ("Call", "Another's", 9),
    ]
    schema = "market string, medicine string, usecase string, reason string, dismissals bigint"
    dismissals_df = table(
        spark, schema, [("GB", "ALPHA", *answer) for answer in answers]
    )
    requests_df = generation.build_text_requests(
        contexts_df, callouts.callouts(by_usecase), dismissals_df
    )
    return requests_df.filter("market = 'GB' AND NOT brand <=> 'BETA'").checkpoint()


def test_drafts_list_all_low_volume_use_cases_and_quote_matching_reasons(requests):
    drafts = dict(collect_sorted_tuples(requests, "reply_kind", "draft"))
    assert (
        drafts["email"].count("BETA Small")
        == drafts["panel"].count("BETA Small")
        == len(SMALL_GROUP_NAMES)
    )
    assert (
        json.loads(drafts["reasons"])
        == ["Most often dismissed as: Seen … days ago"] * 2
    )


def test_retries_only_failed_requests(requests, by_usecase, output, tmp_path):
    kind_by_instructions = {
        text: kind for kind, text in generation.INSTRUCTIONS.items()
    }
    stub_replies = {
        "panel": ["A headline\n- one\n- two\n- three"],
        "email": [
            make_email_text(working="ALPHA Visit"),
            "Overview\nFine.\nRecommended next step\n- Meet.",
        ],
        "reasons": [
            TimeoutError("too slow"),
            '["too few"]',
            json.dumps(["one", "two"]),
        ],
        "narrative": [None, "  ", "⚠ overloaded"],
    }

    def stub_client(instructions, request):
        kind = kind_by_instructions[instructions]
        with Path(tmp_path, f"{kind}.calls").open("a") as call_log:
            reply = stub_replies[kind][call_log.tell()]
            call_log.write("x")
        if isinstance(reply, Exception):
            raise reply
        return reply

    config = Config(text_service=TextService(pause_seconds=0))
    replies_df = generation.generate_replies(
        requests, by_usecase, output, config, stub_client
    )
    call_counts = {path.stem: path.stat().st_size for path in tmp_path.glob("*.calls")}
    assert call_counts == {"email": 2, "narrative": 3, "panel": 1, "reasons": 3}
    assert (
        dict(
            collect_sorted_tuples(
                replies_df.filter("author = 'model'"), "reply_kind", "attempts"
            )
        )
        == call_counts
    )
    assert collect_sorted_tuples(
        replies_df.filter("status != 'ok'"), "reply_kind", "status"
    ) == [("narrative", "error")]
    assert replies_df.count() == 4


def test_retries_hallucinated_numbers_and_accepts_rounded_ones(
    requests, by_usecase, output, tmp_path
):
    kind_by_instructions = {
        text: kind for kind, text in generation.INSTRUCTIONS.items()
    }
    drafts = dict(collect_sorted_tuples(requests, "reply_kind", "draft"))
    # The market has 192 suggestions, of which 99 were accepted.
    first_replies = drafts | {
        "narrative": "Reps accepted 140 percent of 9,999,999 suggestions. That is good."
    }
    retry_replies = {
        "narrative": "Reps accepted 52% of 192 suggestions. That is 51.56 percent, or 0.516."
    }

    def stub_client(instructions, _):
        call_marker = Path(tmp_path, kind_by_instructions[instructions])
        replies = (retry_replies if call_marker.exists() else first_replies) | {
            "reasons": '["All 60 lie idle: 100%", "Up 7% in 3 weeks"]'
        }
        call_marker.touch()
        return replies[call_marker.name]

    config = Config(text_service=TextService(attempts=2, pause_seconds=0))
    replies_df = generation.generate_replies(
        requests, by_usecase, output, config, stub_client
    )
    assert collect_sorted_tuples(
        replies_df, "reply_kind", "attempts", "status", "invented_figures"
    ) == [
        ("email", 1, "ok", ""),
        ("narrative", 2, "ok", ""),
        ("panel", 1, "ok", ""),
        ("reasons", 2, "invents_figures", "7%; 3"),
    ]


def test_fail_on_error_raises_when_attempts_are_exhausted(requests, by_usecase, output):
    strict_config = Config(
        text_service=TextService(client="operator:add", attempts=1, fail_on_error=True)
    )
    with pytest.raises(ReplyError, match="no usable reply"):
        generation.generate_replies(requests, by_usecase, output, strict_config)


def test_unknown_client_raises_config_error(requests, by_usecase, output):
    config = Config(text_service=TextService(client="no_such_module:ask"))
    with pytest.raises(ConfigError, match="no_such_module"):
        generation.generate_replies(requests, by_usecase, output, config)
