import random
import re
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest

from heedwise.llm import queries
from heedwise.llm.divergence import DivergenceConfig, source_divergences
from tests.llm.support import generate_text, with_extra_columns
from tests.support import assert_matches_sql, settings, table, collect_sorted_tuples

TEXTS_SCHEMA = "lang string, source string, text string"
SMALL_AUDIT_CONFIG = DivergenceConfig(min_documents=3, terms_per_source=4)


def reference_audit(rows, config):
    term_counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(rb"[a-z\x80-\xff]+", text.encode().lower())
        term_counts[lang, source].update(terms)
        doc_freqs[lang].update(set(terms))

    def compute_shares(lang, counts):
        smoothed = {
            term: counts[term] + config.smoothing
            for term, n in doc_freqs[lang].items()
            if n >= config.min_documents
        }
        total = sum(smoothed.values())
        return {
            term: 1 + config.scale * count // total for term, count in smoothed.items()
        }

    for (lang, source), counts in term_counts.items():
        other_sources = {
            other: other_counts
            for (other_lang, other), other_counts in term_counts.items()
            if other_lang == lang and other != source
        }
        source_shares, overall_shares = compute_shares(lang, counts), compute_shares(
            lang, sum(other_sources.values(), counts)
        )
        pairs = [
            (
                -sum(
                    abs(source_shares[term] - share)
                    for term, share in compute_shares(lang, other_counts).items()
                ),
                other.encode(),
            )
            for other, other_counts in other_sources.items()
        ]
        terms = [
            (overall_shares[term] - source_shares[term], term)
            for term in source_shares
            if counts[term] and source_shares[term] > overall_shares[term]
        ]
        for part, items in (
            ("pair", sorted(pairs)),
            ("term", sorted(terms)[: config.terms_per_source]),
        ):
            for rank, (value, item) in enumerate(items, 1):
                yield lang, source, part, item.decode(), -value, rank


@pytest.mark.parametrize(
    "audit",
    [
        SMALL_AUDIT_CONFIG,
        replace(SMALL_AUDIT_CONFIG, counts_per_task=5, shares_per_shard=7),
    ],
)
def test_edge_case_rows_match_reference_regardless_of_sharding(spark, audit):
    rng = random.Random(4)
    fragments = ["ab", "AB", "É", "é", "～", "🙂", "\xa0", "z", *" 1_\n\x00[@`{\x7f"]
    rows = [
        (
            rng.choice(["en", "", None]),
            rng.choice(["hot", "hot", "～", "🙂", "", None]),
            "".join(parts),
        )
        for parts in (rng.choices(fragments, k=rng.randrange(40)) for _ in range(200))
    ]
    rows += [
        ("en", "silent", None),
        ("rare", "a", "once"),
        ("rare", "b", "42"),
        ("alone", "a", "x"),
    ]
    rows += [
        ("tied", "a", "f e d c b ～ 🙂"),
        ("tied", "b", "z"),
        ("tied", "c", "z"),
    ] * 3
    docs_df = with_extra_columns(
        table(spark, TEXTS_SCHEMA, rows), "term", "shard", "value", "rank"
    ).repartition(3)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 9}):
        assert collect_sorted_tuples(source_divergences(docs_df, audit)) == sorted(
            reference_audit(rows, audit)
        )


def test_very_long_text_counts_as_one_document(spark):
    rows = [
        ("en", "long", f"{generate_text(500, 1)} only " * 2000),
        *(("en", "short", generate_text(200, seed)) for seed in range(5)),
    ]
    actual = collect_sorted_tuples(
        source_divergences(table(spark, TEXTS_SCHEMA, rows), SMALL_AUDIT_CONFIG)
    )
    assert actual == sorted(reference_audit(rows, SMALL_AUDIT_CONFIG))


def test_handles_tables_without_terms(spark):
    assert source_divergences(table(spark, TEXTS_SCHEMA, [])).isEmpty()
    result_df = source_divergences(
        table(spark, TEXTS_SCHEMA, [(None, "a", None), (None, "b", "")])
    )
    assert collect_sorted_tuples(result_df) == [
        ("", "a", "pair", "b", 0, 1),
        ("", "b", "pair", "a", 0, 1),
    ]


def test_shares_do_not_overflow_for_large_counts():
    counts = [0, 9_223_372_031, 9_223_372_032, 10**13 + 1]
    total = 3 * 10**13
    expected = [1 + 10**9 * (count + 5) // (total + 5 * 10**8) for count in counts]
    assert (
        DivergenceConfig().shares(np.array(counts), total, 10**8).tolist() == expected
    )


def test_sample_divergences_match_reference_sql(spark, data_dir):
    assert_matches_sql(
        queries.source_divergences(spark, str(data_dir)),
        queries.SOURCE_DIVERGENCES_SQL,
        data_dir,
    )
