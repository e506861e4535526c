"""Tests for toxicity scoring. The insults used here are synthetic."""

import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pytest

from heedwise.llm import queries, toxicity, toxicity_features
from heedwise.llm.boosting import BoostingTrainer, Calibration
from heedwise.llm.toxicity_features import (
    FEATURE_NAMES,
    LIKELY,
    Featurizer,
    extract_terms,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    make_keyed_documents_df,
    generate_text,
    read_sample_rows,
    with_extra_columns,
)
from tests.support import table, collect_sorted_tuples, write_parquet

EXAMPLES_SCHEMA = "toxic int, text string"


def clean(seed):
    return generate_text(20 + seed % 40, seed)


def rude(seed):
    return f"{clean(seed)} you zorblug {clean(seed + 1000)[:20]} snarfhead"


def extract_features(text):
    return dict(zip(FEATURE_NAMES, Featurizer({"zorb": LIKELY})(text), strict=True))


def is_held_out(row):
    return zlib.crc32(str(row["doc_id"]).encode()) % 3 == 1


@pytest.fixture(scope="module")
def model(spark):
    # 10% of the toxic texts are labelled clean, and the training sample includes only some of the clean texts.
    examples = [(0, clean(seed)) for seed in range(1500)] + [
        (int(seed % 10 > 0), rude(seed)) for seed in range(300)
    ]
    training_df = table(
        spark,
        EXAMPLES_SCHEMA,
        [*examples, (None, "unlabelled"), (7, "mislabelled"), (0, None)],
    )
    return toxicity.fit(
        with_extra_columns(training_df, "label", "features"),
        toxicity.TrainingConfig(sample_size=600),
    )


@pytest.fixture(scope="module")
def scores(spark, data_dir):
    return collect_sorted_tuples(queries.document_toxicity(spark, str(data_dir)))


def test_extracts_features_from_short_text():
    features = extract_features("You ZORBLUG, what an 1d10t!!")
    assert (
        features["insult_density"]
        == features["shouted_density"]
        == features["obfuscated_density"]
        == 1 / 5
    )
    assert (
        features["likely_density"],
        features["second_person_proximity"],
        features["addressed_share"],
    ) == (2 / 5, 1 / 2, 1)
    rates = [
        features[f"{name}_rate"] for name in ("capital", "exclamation", "punctuation")
    ]
    assert rates == pytest.approx([8 / 28, 2 / 28, 3 / 28])
    assert set(extract_features("").values()) == {0}


@pytest.mark.parametrize(
    "disguised", ["1d10t", "i.d.i.o.t", "stup!d", "m0r0n", "LOSER"]
)
def test_counts_obfuscated_insults(disguised):
    assert extract_features(f"such a {disguised}.")["insult_count"] == 1


@pytest.mark.parametrize("characters_at_once", [1, 3, 17])
def test_features_are_independent_of_chunk_size(monkeypatch, characters_at_once):
    text = f"YOU i.d.i.o.t, m0r*n!!! {generate_text(30, 1)}\ndu dolt… crétin-dolt;tu f-o-o-l. Dolt stup!d"
    featurizer = Featurizer({"dolt": LIKELY})
    expected = featurizer(text), extract_terms(text)
    monkeypatch.setattr(toxicity_features, "CHARACTERS_AT_ONCE", characters_at_once)
    assert (featurizer(text), extract_terms(text)) == expected


def test_peak_memory_stays_below_twice_the_text_size(monkeypatch):
    monkeypatch.setattr(toxicity_features, "CHARACTERS_AT_ONCE", 4096)
    text = f"{generate_text(500, 1)} you idiot " * 200
    tracemalloc.start()
    try:
        features = dict(zip(FEATURE_NAMES, Featurizer({})(text)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert features["insult_count"] == 200 and peak_bytes < 2 * len(text)


def test_tree_selects_split_with_highest_gain():
    rng = np.random.default_rng(3)
    features = rng.integers(0, 20, (300, 4)).astype(float)
    labels = (features @ [1, -2, 0, 1] + rng.normal(0, 9, 300) > 0).astype(int)
    prior = (labels.sum() + 1) / 302
    trainer = BoostingTrainer(trees=1, depth=1)

    def compute_gain(split):
        left_mask = features[:, split[0]] <= split[1]
        leaves = (labels[left_mask], labels[~left_mask])
        return sum(
            (leaf - prior).sum() ** 2
            / (len(leaf) * prior * (1 - prior) + trainer.shrinkage)
            for leaf in leaves
        )

    (tree,) = trainer.fit(features, labels).trees
    assert (tree.features[0], tree.thresholds[0]) == max(
        np.ndindex(4, 19), key=compute_gain
    )


def test_calibration_matches_isotonic_regression_min_max_formula():
    rng = np.random.default_rng(4)
    scores = np.arange(40)
    weights = rng.uniform(1, 5, 40)
    labels = rng.random(40) < scores / 40
    intervals = combinations(range(41), 2)
    means = {
        (low, high): np.average(labels[low:high], weights=weights[low:high])
        for low, high in intervals
    }
    expected = [
        max(min(means[low, high] for high in range(i + 1, 41)) for low in range(i + 1))
        for i in scores
    ]
    assert Calibration.fit(scores, labels, weights).apply(scores) == pytest.approx(
        expected
    )


def test_trees_learn_feature_interactions():
    features = np.random.default_rng(7).random((4000, 4))
    labels = ((features[:, 0] > 0.7) != (features[:, 2] > 0.4)).astype(int)
    ensemble = BoostingTrainer().fit(features[:2000], labels[:2000])
    assert np.mean((ensemble.log_odds(features[2000:]) > 0) == labels[2000:]) > 0.98


def test_calibration_pools_ties_and_adjacent_violators():
    calibration = Calibration.fit(
        np.array([4, 1, 2, 2, 3]), np.array([1, 0, 1, 0, 0]), np.array([1, 1, 1, 1, 2])
    )
    assert calibration.apply(np.array([0, 1, 2, 3, 3.5, 9])).tolist() == [
        0,
        0,
        0.25,
        0.25,
        0.625,
        1,
    ]


def test_learns_unknown_insults_and_calibrates_scores(spark, model):
    unseen_seeds = range(5000, 5050)
    texts = [*map(clean, unseen_seeds), *map(rude, unseen_seeds)]
    predictions = [
        score
        for _, score in collect_sorted_tuples(
            toxicity.score(make_documents_df(spark, texts), model), "doc_id", "score"
        )
    ]
    assert max(predictions[:50]) < 0.1
    assert np.mean(predictions[50:]) == pytest.approx(0.9, abs=0.07)


def test_scores_edge_case_rows_and_preserves_extra_columns(spark, model):
    rows = [
        (None, rude(1)),
        (1, None),
        (2, ""),
        (3, rude(1)),
        (3, rude(1)),
        (4, generate_text(200_000, "long")),
    ]
    extra_columns = ("features", "row", "prediction", "margin", "sum")
    scored_df = toxicity.score(
        with_extra_columns(
            make_keyed_documents_df(spark, rows), "score", *extra_columns
        ),
        model,
    )
    assert scored_df.columns == ["doc_id", "text", "score", *extra_columns] and set(
        collect_sorted_tuples(scored_df, *extra_columns)
    ) == {extra_columns}
    null_id, null_text, empty_text, original, duplicate, long_text = (
        score for _, score in collect_sorted_tuples(scored_df, "doc_id", "score")
    )
    assert (
        0 <= null_text == empty_text < 0.5 < null_id == original == duplicate <= 1
        and 0 <= long_text <= 1
    )


@pytest.mark.parametrize(
    ("examples", "share"),
    [([], 0), ([(1, "a"), (1, "b")], 1), ([(1, "a"), (0, "b")], 0.5)],
)
def test_falls_back_to_base_rate_with_too_few_examples(spark, examples, share):
    model = toxicity.fit(table(spark, EXAMPLES_SCHEMA, examples))
    assert collect_sorted_tuples(
        toxicity.score(make_documents_df(spark, ["text"]), model), "score"
    ) == [(share,)]


def test_held_out_accuracy_on_sample_documents(data_dir, scores):
    for doc_id, held_out, score, predicted in scores:
        assert (held_out, predicted) == (
            is_held_out({"doc_id": doc_id}),
            int(score >= 0.7),
        )
    flagged_ids = {doc_id for doc_id, _, _, predicted in scores if predicted}
    labels = list(filter(is_held_out, read_sample_rows(data_dir, "labels")))
    assert (
        np.mean([label["toxic"] for label in labels if label["doc_id"] in flagged_ids])
        >= 0.8
    )
    assert (
        np.mean([label["doc_id"] in flagged_ids for label in labels if label["toxic"]])
        >= 0.5
    )
    assert (
        np.mean(
            [(label["doc_id"] in flagged_ids) == label["toxic"] for label in labels]
        )
        >= 0.93
    )


def test_held_out_labels_do_not_leak_into_scores(spark, data_dir, scores, tmp_path):
    labels = [
        label | {"toxic": 1} if is_held_out(label) else label
        for label in read_sample_rows(data_dir, "labels")
    ]
    docs = [
        doc | {"lang": None, "source": None}
        for doc in reversed(read_sample_rows(data_dir, "documents"))
    ]
    write_parquet(tmp_path / "labels.parquet", "doc_id long, toxic int", labels)
    write_parquet(tmp_path / "documents.parquet", DOCUMENTS_SCHEMA, docs)
    assert (
        collect_sorted_tuples(queries.document_toxicity(spark, str(tmp_path))) == scores
    )
