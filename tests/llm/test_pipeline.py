import pytest

import corpus_pipeline
from heedwise.workspace import spill
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    generate_text,
    replace_words,
    read_sample_rows,
    make_near_duplicates_with_boilerplate,
    with_extra_columns,
    words,
)
from tests.support import table, collect_sorted_tuples, write_parquet

BENCHMARK_TEXT = generate_text(25, "item")
CLEAN_TEXTS = {doc_id: generate_text(120, doc_id) for doc_id in range(40)} | {
    40: generate_text(50_000, "long")
}

# The password is made up for the test.
BAD_TEXTS_BY_STAGE = {
    "language_id": {
        100: None,
        101: "",
        102: "1234 5678",
        103: generate_text(120, 0, "greek"),
    },
    "near_dedup": {
        110: CLEAN_TEXTS[0],
        111: " ".join(replace_words(words(120, 1), [60])),
    },
    "decontamination": {120: f"{generate_text(80, 'leak')} {BENCHMARK_TEXT}"},
    "secret_scan": {130: f"{generate_text(120, 'secret')} password=madeUpForTheTest"},
}


def make_document_row(doc_id, text):
    return (
        doc_id,
        text,
        "open" if doc_id in CLEAN_TEXTS else None,
        None,
        None if text is None else len(text),
    )


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Return the input DataFrame and each stage's output, keyed by stage name."""
    tables_dir = tmp_path_factory.mktemp("tables")
    write_parquet(
        tables_dir / "benchmark.parquet",
        "item_id long, text string",
        [(1, BENCHMARK_TEXT), (None, None)],
    )
    rows = [
        make_document_row(*row)
        for texts in (CLEAN_TEXTS, *BAD_TEXTS_BY_STAGE.values())
        for row in texts.items()
    ]
    docs_df = table(spark, DOCUMENTS_SCHEMA, [*rows, rows[5]])
    results = {
        "input": with_extra_columns(
            docs_df, "score", "rejected", "class_id", "item_id", "secrets", "token_ids"
        )
    }
    docs_df = results["input"]
    for name, stage in corpus_pipeline.STAGES:
        docs_df = results[name] = spill(stage(spark, docs_df, str(tables_dir)))
    return results


def test_each_filter_stage_drops_exactly_its_bad_documents(stages):
    remaining_ids = {
        doc_id for (doc_id,) in collect_sorted_tuples(stages["input"], "doc_id")
    }
    for name in ("language_id", "near_dedup", "decontamination"):
        remaining_ids -= BAD_TEXTS_BY_STAGE[name].keys()
        assert {
            doc_id for (doc_id,) in collect_sorted_tuples(stages[name], "doc_id")
        } == remaining_ids
        assert stages[name].exceptAll(stages["input"]).isEmpty()


def test_secret_scan_redacts_only_secrets(stages):
    assert stages["secret_scan"].dtypes == stages["input"].dtypes
    (redacted_row,) = (
        stages["secret_scan"].exceptAll(stages["decontamination"]).collect()
    )
    assert redacted_row.text.endswith(
        " password=[REDACTED]"
    ) and redacted_row.n_chars == len(redacted_row.text)


def test_bpe_stage_encodes_each_remaining_document_once(stages, library):
    remaining_docs = collect_sorted_tuples(stages["secret_scan"], "doc_id", "text")
    assert [doc_id for doc_id, _ in remaining_docs] == [*CLEAN_TEXTS, 130]
    expected = [
        (doc_id, tuple(library.encode_ordinary(text)), True)
        for doc_id, text in remaining_docs
    ]
    assert (
        collect_sorted_tuples(
            stages["bpe_encoding"], "doc_id", "token_ids", "round_trips"
        )
        == expected
    )


def test_pipeline_retains_most_sample_documents(spark, data_dir):
    doc_ids, round_trips = zip(
        *collect_sorted_tuples(
            corpus_pipeline.run(spark, str(data_dir)), "doc_id", "round_trips"
        )
    )
    assert 0.7 < len(doc_ids) / len(read_sample_rows(data_dir, "documents")) < 1
    assert len(set(doc_ids)) == len(doc_ids) and all(round_trips)


def test_drops_near_duplicates_among_texts_with_shared_boilerplate(spark):
    docs_df = make_documents_df(
        spark, map(" ".join, make_near_duplicates_with_boilerplate(150))
    )
    deduplicated_df = corpus_pipeline.drop_near_duplicates(spark, docs_df, "")
    assert collect_sorted_tuples(deduplicated_df, "doc_id") == [
        (doc_id,) for doc_id in range(0, 300, 2)
    ]
