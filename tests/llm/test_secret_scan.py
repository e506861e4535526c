"""Tests for secret scanning and redaction. All keys, passwords and hosts are fake."""

import hashlib
import random
import re

import pytest

from heedwise.llm import queries
from heedwise.llm.secret_scan import MAX_LINK_DISTANCE, find_secrets, redact, scan
from tests.llm.support import (
    make_keyed_documents_df,
    generate_text,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import collect_sorted_tuples, write_parquet

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
FAKE_RANDOM_SECRET = "madeUp0Zq8Lw3Xr7Kt1Vb5Nc9Hj2Gf6Ys4"
HEX_DIGITS = "0123456789abcdef"

BASE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]+)", 16),
}


def find_baseline_spans(text):
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, min_length)) in enumerate(
            BASE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text)
        if len(match[1]) >= min_length
    ]
    return [span for _, _, span in sorted(matches)]


def extract_secret_findings(text):
    return [
        (finding.kind, text[finding.value_start : finding.end], finding.credential)
        for finding in find_secrets(text)
    ]


def test_base_spans_match_regex_baseline(spark, data_dir, tmp_path):
    rng = random.Random(4)
    fragments = [
        "password",
        "TOKEN",
        "Api_Key",
        "ſecret",
        "toKen",
        "user",
        "=",
        " : ",
        '"',
        " ",
        "\n",
        "🙂",
    ]
    fragments += [
        "AKIA",
        "A" * 13,
        "7",
        "abcdef01234",
        HEX_DIGITS,
        HEX_DIGITS[1:],
        FAKE_RANDOM_SECRET,
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(500)]
    texts += [
        None,
        "",
        *(doc["text"] for doc in read_sample_rows(data_dir, "documents")),
    ]
    write_parquet(
        tmp_path / "documents.parquet", "doc_id long, text string", enumerate(texts)
    )

    rows = queries.document_secrets(spark, str(tmp_path)).orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        spans = find_baseline_spans(text or "")
        assert [row[f"n_{kind}"] for kind in BASE_PATTERNS] == [
            "".join(spans).count(kind) for kind in BASE_PATTERNS
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [
            span for span in row.spans.split(",") if span.split(":")[0] in BASE_PATTERNS
        ] == spans


@pytest.mark.parametrize(
    "text",
    [
        "user = sam",
        "pwd: hunter2",
        FAKE_RANDOM_SECRET,
        "user = sam\nhost = db.example.com",
        f"https://example.com/download {FAKE_RANDOM_SECRET}",
        "user = sam\npassword = ${DB_PASSWORD}",
    ],
)
def test_ignores_unpaired_low_confidence_matches(text):
    assert extract_secret_findings(text) == []


def test_links_access_key_to_secret_and_endpoint_transitively():
    assert extract_secret_findings(FAKE_ACCESS_KEY) == [
        ("access", FAKE_ACCESS_KEY, None)
    ]
    assert extract_secret_findings(
        f"{FAKE_ACCESS_KEY} {FAKE_RANDOM_SECRET} https://store.example.com/bucket"
    ) == [
        ("access", FAKE_ACCESS_KEY, 1),
        ("random", FAKE_RANDOM_SECRET, 1),
        ("url", "store.example.com", 1),
    ]


def test_connection_string_is_one_credential():
    assert extract_secret_findings(
        "postgres://sam:hunter2@db.example.com:5432/shop"
    ) == [
        ("url_account", "sam", 1),
        ("url_password", "hunter2", 1),
        ("url_host", "db.example.com:5432", 1),
    ]
    assert extract_secret_findings("postgres://sam:hunter2@db.example.com")[-1] == (
        "url_host",
        "db.example.com",
        1,
    )


def test_credential_linking_matches_brute_force():
    rng = random.Random(6)
    user = "user=sam"
    password = "pwd=hunter2"
    host = "host=db.test"
    complements = {user: [password], password: [user, host], host: [password]}
    for _ in range(300):
        fragments = rng.choices([*complements, "\n\n", "." * 140, "." * 290], k=12)
        text = " ".join(fragments)
        matches = [
            match for pattern in complements for match in re.finditer(pattern, text)
        ]

        def can_link(left, right):
            gap_text = text[
                min(left.end(), right.end()) : max(left.start(), right.start())
            ]
            return (
                right[0] in complements[left[0]]
                and len(gap_text) <= MAX_LINK_DISTANCE
                and "\n\n" not in gap_text
            )

        expected = sorted(
            match.span()
            for match in matches
            if any(can_link(match, other) for other in matches)
        )
        assert [
            (finding.start, finding.end) for finding in find_secrets(text)
        ] == expected


@pytest.mark.parametrize(
    "border", ["\n\n", "\r\n \r\n", "\n[staging]\n", "\n---\n", "\n```\n"]
)
def test_does_not_link_across_scope_boundaries(border):
    assert extract_secret_findings(f"user = sam{border}pwd = hunter2") == []
    repeated_text = border.join(["user = sam\npwd = hunter2"] * 2)
    assert [
        credential for _, _, credential in extract_secret_findings(repeated_text)
    ] == [1, 1, 2, 2]


def test_max_link_distance_is_inclusive():
    assert [
        len(extract_secret_findings(f"user=sam{' ' * gap}pwd=hunter2"))
        for gap in (MAX_LINK_DISTANCE, MAX_LINK_DISTANCE + 1)
    ] == [2, 0]


def test_scans_large_credential_dump_without_enumerating_pairs():
    assert len(find_secrets("user=sam pwd=hunter2\n" * 20_000)) == 40_000


def test_redaction_replaces_only_secret_values(spark):
    long_text = generate_text(200_000, "long")
    expected_by_input = {
        None: None,
        "": "",
        "user = sam": "user = sam",
        f'🙂 token="{HEX_DIGITS}zz" end': '🙂 token="[REDACTED]" end',
        'user=sam password="my horse \\" staple" end': 'user=[REDACTED] password="[REDACTED]" end',
        "password=Abcdefghijkl!Tail#99, then": "password=[REDACTED], then",
        "secret: 'Abcdefghijkl and more\nnext line": "secret: '[REDACTED]\nnext line",
        "Uid=sam;Pwd=hunt;er'2;Timeout=5": "Uid=[REDACTED];Pwd=[REDACTED];Timeout=5",
        f"{long_text} {FAKE_ACCESS_KEY}, {FAKE_RANDOM_SECRET}": f"{long_text} [REDACTED], [REDACTED]",
    }
    rows = [
        (None, "no id"),
        *enumerate(expected_by_input),
        *enumerate(expected_by_input),
    ]
    docs_df = with_extra_columns(
        make_keyed_documents_df(spark, rows), "secrets"
    ).selectExpr("*", "bigint(length(text)) AS size")
    redacted_df = redact(docs_df, length="size")
    assert redacted_df.dtypes == docs_df.dtypes and redacted_df.count() == len(rows)
    assert set(collect_sorted_tuples(redacted_df)) == {
        (doc_id, text, "secrets", None if text is None else len(text))
        for doc_id, text in [(None, "no id"), *enumerate(expected_by_input.values())]
    }
    assert set(collect_sorted_tuples(scan(redacted_df), "secrets")) == {((),)}
