"""Results must not change when lookup tables are too large to broadcast and skewed join keys are salted."""

import pytest

from heedwise.llm import queries
from heedwise.operators import joins
from tests.llm.support import generate_text, replace_words, words
from tests.support import collect_sorted_tuples, write_parquet


@pytest.mark.parametrize(
    "query",
    [
        queries.benchmark_contamination,
        queries.near_duplicate_classes,
        queries.archived_pages,
    ],
)
def test_salted_joins_match_broadcast_joins(spark, tmp_path, monkeypatch, query):
    near_duplicates = [
        " ".join(replace_words(words(100, "common"), [i, i * 7 % 100], i))
        for i in range(40)
    ]
    texts = (
        [generate_text(100, "common")] * 40
        + near_duplicates
        + [generate_text(100, seed) for seed in range(10)]
    )
    write_parquet(
        tmp_path / "documents.parquet", "doc_id long, text string", enumerate(texts)
    )
    write_parquet(
        tmp_path / "benchmark.parquet",
        "item_id long, text string",
        [(1, generate_text(15, "common"))],
    )
    pages = [(page_id, None, html) for page_id, html in enumerate(texts)]
    write_parquet(
        tmp_path / "pages.parquet", "page_id long, url string, html string", pages
    )

    broadcast_result = collect_sorted_tuples(query(spark, str(tmp_path)))
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SLICE", 5)
    assert collect_sorted_tuples(query(spark, str(tmp_path))) == broadcast_result
