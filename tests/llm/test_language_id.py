import math
import re
import zlib
from collections import Counter
from functools import reduce

import numpy as np
import pytest

from heedwise.llm import language_id, queries
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_keyed_documents_df,
    generate_text,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import table, collect_sorted_tuples, write_parquet

# The second language is written in two scripts.
TRAINING_EXAMPLES = [
    (lang, generate_text(20 + 3 * seed, seed, syllables))
    for lang, syllables in [("one", "open"), ("two", "closed"), ("two", "cyrillic")]
    for seed in range(60)
]


def fit_language_model(spark, examples, **config_overrides):
    return language_id.fit(
        table(spark, "lang string, text string", examples),
        language_id.TrainingConfig(**config_overrides),
    )


def is_held_out(doc):
    return zlib.crc32(str(doc["doc_id"]).encode()) % 4 == 2


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        spark,
        [
            *TRAINING_EXAMPLES,
            (None, generate_text(90, 0, "greek")),
            ("empty", None),
            ("digits", "123"),
        ],
        sample_size=50,
    )


@pytest.fixture(scope="module")
def predictions(spark, data_dir):
    return collect_sorted_tuples(queries.document_languages(spark, str(data_dir)))


def test_fits_separate_centroids_per_script(model):
    assert set(model.languages) == {"one", "two"} and model.languages.count("two") > 1
    assert np.linalg.norm(model.centroids, axis=0) == pytest.approx(1, abs=1e-4)
    for syllables, expected in [
        ("open", "one"),
        ("closed", "two"),
        ("cyrillic", "two"),
    ]:
        language, cosine, rejected = model.classify(
            generate_text(150, "unseen", syllables).upper()
        )
        assert (language, rejected) == (expected, False) and cosine > 0.7


@pytest.mark.parametrize("characters_at_once", [1, 7, 10_000])
def test_scores_match_tf_idf_cosine_similarity_regardless_of_chunk_size(
    model, monkeypatch, characters_at_once
):
    def extract_features(text):
        normalized = re.sub(r"[\W\d_]+", " ", f" {text.lower()} ")
        ngrams = (
            normalized[i : i + size]
            for size in (1, 2, 3)
            for i in range(len(normalized) - size + 1)
        )
        return Counter(
            reduce(lambda h, c: (h + ord(c)) * 0x9E3779B1 % 2**32, ngram, 0) >> 16
            for ngram in ngrams
        )

    monkeypatch.setattr(language_id, "CHARACTERS_AT_ONCE", characters_at_once)
    doc_freqs = Counter(
        feature for _, text in TRAINING_EXAMPLES for feature in extract_features(text)
    )
    for text in (
        generate_text(30, "plain"),
        f"12 {generate_text(9, 1, 'closed').title()}...   {generate_text(9, 2, 'cyrillic')}!",
        "a",
    ):
        weights = {
            feature: (1 + math.log(count))
            * (1 + math.log((1 + len(TRAINING_EXAMPLES)) / (1 + doc_freqs[feature])))
            for feature, count in extract_features(text).items()
        }
        dot_products = sum(
            weight * model.centroids[feature].astype(float)
            for feature, weight in weights.items()
        )
        expected = model.languages[np.argmax(dot_products)], max(
            dot_products
        ) / math.hypot(*weights.values())
        assert model.classify(text)[:2] == pytest.approx(expected, abs=1e-5)


def test_rejects_outliers_but_not_short_texts(model):
    for outlier_text in (generate_text(150, 1, "greek"), "xqj vvxq jjq " * 40):
        language, _, rejected = model.classify(outlier_text)
        assert rejected and language in model.languages
    assert not any(
        model.classify(generate_text(count, count))[2] for count in range(1, 30)
    )


def test_classification_uses_full_text(model):
    assert (
        model.classify(f"{generate_text(30, 1, 'closed')} {generate_text(200_000, 2)}")[
            0
        ]
        == "one"
    )


def test_handles_edge_case_rows(spark, model):
    text = generate_text(40, "text")
    rows = [(None, text), (1, None), (2, ""), (3, "12 + 3 … ́🙂"), (4, text), (4, text)]
    docs_df = with_extra_columns(
        make_keyed_documents_df(spark, rows), "score", "rejected", "label"
    )
    predictions_df = language_id.identify_languages(docs_df, model)
    assert collect_sorted_tuples(
        predictions_df.selectExpr(
            "doc_id", "lang_pred", "score > 0", "rejected", "label"
        )
    ) == [
        (
            doc_id,
            *(("one", True, False) if doc_text == text else ("und", False, True)),
            "label",
        )
        for doc_id, doc_text in rows
    ]
    accepted_rows = [
        (doc_id, text, "score", "rejected", "label") for doc_id in (None, 4, 4)
    ]
    assert (
        collect_sorted_tuples(language_id.drop_rejected(docs_df, model))
        == accepted_rows
    )


def test_breaks_language_ties_alphabetically(spark):
    assert (
        fit_language_model(spark, [("b", "same words"), ("a", "same words")]).classify(
            "same words"
        )[0]
        == "a"
    )


def test_model_without_training_data_rejects_only_texts_without_letters(spark):
    model = fit_language_model(spark, [])
    assert [model.classify(text) for text in ("words", "123")] == [
        ("und", 0, False),
        ("und", 0, True),
    ]


def test_raises_when_max_languages_exceeded(spark):
    with pytest.raises(ValueError, match="more than 1 values"):
        fit_language_model(spark, TRAINING_EXAMPLES, max_languages=1)


def test_held_out_accuracy_on_sample_documents(data_dir, predictions):
    docs = sorted(
        read_sample_rows(data_dir, "documents"), key=lambda doc: doc["doc_id"]
    )
    doc_ids, held_out, languages, scores, rejected = zip(*predictions)
    assert list(zip(doc_ids, held_out)) == [
        (doc["doc_id"], is_held_out(doc)) for doc in docs
    ]
    assert (
        np.mean(
            [
                language == doc["lang"]
                for language, doc in zip(languages, docs)
                if is_held_out(doc)
            ]
        )
        > 0.93
    )
    assert 0 <= min(scores) <= max(scores) <= 1 and np.mean(rejected) < 0.06


def test_held_out_labels_do_not_affect_predictions(
    spark, data_dir, predictions, tmp_path
):
    docs = [
        doc | {"lang": "xx"} if is_held_out(doc) else doc
        for doc in read_sample_rows(data_dir, "documents")
    ]
    write_parquet(
        tmp_path / "documents.parquet",
        DOCUMENTS_SCHEMA,
        [doc | {"source": None} for doc in reversed(docs)],
    )
    assert (
        collect_sorted_tuples(queries.document_languages(spark, str(tmp_path)))
        == predictions
    )
