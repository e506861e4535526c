import itertools
import random
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from heedwise.config import Themes
from heedwise.models import mix_adjustment, propensity, segments, themes
from heedwise.operators.kpis import HEADLINE_RATES, to_outcome_counts
from heedwise.plans.themes import rank_themes
from heedwise.queries import field_force, kpis
from tests.support import (
    ACCEPTED,
    assert_same_rows,
    make_counts_row,
    make_clean_df,
    counts,
    make_snapshot_row,
    table,
    collect_sorted_tuples,
)

OCTOBER = date(2025, 10, 1)


def assert_equals_dense_ridge(adjusted_df, counts_df):
    counts_pdf = (
        counts_df.dropna(subset=["rep_id", "usecase"])
        .select("rep_id", "usecase", "total", "accepted")
        .toPandas()
    )
    design = pd.get_dummies(
        counts_pdf[["rep_id", "usecase"]], prefix=["rep", "usecase"], dtype=float
    )
    mean = counts_pdf.accepted.sum() / counts_pdf.total.sum()
    gram = design.T @ design.mul(counts_pdf.total, axis=0) + 50 * np.eye(
        design.shape[1]
    )
    exact_rates = mean + np.linalg.solve(
        gram, design.T @ (counts_pdf.accepted - mean * counts_pdf.total)
    )
    volume = design.T @ counts_pdf.total
    actual = {f"{row.level}_{row.dimension}": row[2:] for row in adjusted_df.collect()}
    assert actual.keys() == set(design.columns)
    for name, *expected in zip(
        design.columns, volume, design.T @ counts_pdf.accepted / volume, exact_rates
    ):
        assert actual[name] == pytest.approx(expected, abs=1e-6)


def test_mix_adjustment_on_sample_data(spark, data_dir, clean):
    assert_equals_dense_ridge(
        field_force.mix_adjusted_acceptance(spark, str(data_dir)),
        to_outcome_counts(clean),
    )


def test_mix_adjustment_with_large_sparsely_connected_groups(spark):
    rng = random.Random(5)
    sizes = {
        (rep, usecase): 10**7 if rep % 4 == usecase else rng.randrange(3)
        for rep in range(12)
        for usecase in range(4)
    }
    rows = [
        make_counts_row(
            rng.randrange(size + 1), ignored=size, rep_id=str(rep), usecase=str(usecase)
        )
        for (rep, usecase), size in sizes.items()
        if size
    ]
    counts_df = counts(
        spark,
        *rows,
        make_counts_row(1, rep_id="", usecase=""),
        make_counts_row(5, rep_id=None),
        make_counts_row(5, rep_id="1", usecase=None),
    )
    assert_equals_dense_ridge(mix_adjustment.fit_adjusted_rates(counts_df), counts_df)
    assert mix_adjustment.fit_adjusted_rates(counts(spark)).isEmpty()


def test_propensity_beats_base_rate_on_holdout(spark, data_dir, clean, output):
    scored_pdf = field_force.acceptance_propensity(
        spark, str(data_dir), output.folder
    ).toPandas()
    is_holdout = F.col("sugg_posted_date") >= F.lit("2025-10-01").cast("timestamp_ntz")
    assert len(scored_pdf) == clean.where(is_holdout).count()

    def log_loss(probability):
        return -np.log(
            np.where(scored_pdf.is_accepted == 1, probability, 1 - probability)
        ).mean()

    positive_scores, negative_scores = (
        scored_pdf.probability[scored_pdf.is_accepted == label].to_numpy()
        for label in (1, 0)
    )
    auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert auc >= 0.75
    assert log_loss(scored_pdf.probability) < log_loss(
        clean.where(~is_holdout).agg(F.avg("is_accepted")).first()[0]
    )
    reported_metrics = spark.read.csv(
        output.path("propensity_quality.csv"), header=True, inferSchema=True
    ).first()
    assert tuple(reported_metrics) == pytest.approx(
        (len(scored_pdf), auc, log_loss(scored_pdf.probability)), abs=1e-12
    )


def test_propensity_fits_in_session_with_observed_metrics(spark, output):
    observation = Observation()
    spark.range(1).observe(observation, F.count("*").alias("rows")).collect()
    assert observation.get == {"rows": 1}
    training = [
        make_snapshot_row(str(n), rep_id="1", **(ACCEPTED if n % 2 else {}))
        for n in range(4)
    ]
    clean_df = make_clean_df(
        spark,
        *training,
        make_snapshot_row("new", sugg_posted_date="2025-11-01", rep_id="1"),
    )
    assert collect_sorted_tuples(propensity.backtest(clean_df, output, OCTOBER)) == [
        ("new", 0, pytest.approx(0.5, abs=1e-3))
    ]


def test_auc_distinguishes_nearly_equal_scores(spark):
    scored_df = table(
        spark,
        "is_accepted int, probability double",
        [(0, 0.5), (1, 0.5), (1, 0.5 + 1e-12), (0, 0.1)],
    )
    assert collect_sorted_tuples(propensity.evaluate(scored_df), "area_under_roc") == [
        (3.5 / 4,)
    ]


def test_holdout_labels_do_not_leak_into_scores(spark, output):
    training = [
        make_snapshot_row(str(n), rep_id=str(n % 2), **(ACCEPTED if n % 4 else {}))
        for n in range(20)
    ]
    unseen_features = {"prod_name": None, "sugg_name": "new", "rep_id": None}

    def score_holdout(outcome):
        holdout = [
            make_snapshot_row("known", rep_id="1", **outcome),
            make_snapshot_row("unseen", **unseen_features, **outcome),
        ]
        rows = [
            *training,
            *(row | {"sugg_posted_date": "2025-10-01"} for row in holdout),
            make_snapshot_row("x", sugg_posted_date=""),
        ]
        return collect_sorted_tuples(
            propensity.backtest(make_clean_df(spark, *rows), output, OCTOBER),
            "guid",
            "probability",
        )

    accepted_scores = score_holdout(ACCEPTED)
    assert_same_rows(accepted_scores, score_holdout({}))
    assert [guid for guid, probability in accepted_scores if 0 < probability < 1] == [
        "known",
        "unseen",
    ]


@pytest.mark.parametrize(
    ("training", "share"),
    [([], 0.5), ([make_snapshot_row("old", **ACCEPTED, rep_id="1")], 1.0)],
)
def test_propensity_falls_back_to_base_rate_without_both_classes(
    spark, output, training, share
):
    clean_df = make_clean_df(
        spark,
        *training,
        make_snapshot_row("new", sugg_posted_date="2025-11-01", rep_id="1"),
    )
    assert collect_sorted_tuples(propensity.backtest(clean_df, output, OCTOBER)) == [
        ("new", 0, share)
    ]


def assert_converged_and_get_inertia(segmented_df):
    """Assert that each rep is assigned to the nearest centroid and return the within-cluster sum of squares."""
    reps_pdf = segmented_df.toPandas()
    centroids = reps_pdf.groupby("segment")[list(HEADLINE_RATES)].mean()
    assert list(centroids.index) == list(range(1, len(centroids) + 1))
    assert centroids.round(12).values.tolist() == sorted(
        centroids.round(12).values.tolist(), reverse=True
    )
    distances = np.linalg.norm(
        reps_pdf[list(HEADLINE_RATES)].to_numpy()[:, None] - centroids.to_numpy(),
        axis=2,
    )
    assigned_distances = distances[reps_pdf.index, reps_pdf.segment - 1]
    assert (assigned_distances <= distances.min(axis=1) + 0.01).all()
    return (assigned_distances**2).sum()


def test_segmentation_on_sample_data(spark, data_dir, clean, output):
    segmented_df = field_force.rep_behavior_segments(
        spark, str(data_dir), output.folder
    )
    assert_converged_and_get_inertia(segmented_df)
    volumes_df = (
        clean.dropna(subset="rep_id").groupBy("rep_id").count().where("count >= 20")
    )
    assert collect_sorted_tuples(
        segmented_df, "rep_id", "total_suggestions"
    ) == collect_sorted_tuples(volumes_df)
    centroids_df = spark.read.csv(
        output.path("segment_centres.csv"), header=True, inferSchema=True
    )
    assert collect_sorted_tuples(
        centroids_df, "segment", "reps"
    ) == collect_sorted_tuples(segmented_df.groupBy("segment").count())
    assert centroids_df.count() == 4


def test_segmentation_inertia_matches_brute_force_optimum(spark):
    rng = random.Random(6)
    outcomes = [[rng.randrange(7, 100) for _ in range(3)] for _ in range(7)]
    points = np.array(
        [np.divide(rep_counts, sum(rep_counts)) for rep_counts in outcomes]
    )
    assignments = map(np.array, itertools.product(range(4), repeat=len(points)))
    min_inertia = min(
        sum(
            points[labels == k].var(axis=0).sum() * (labels == k).sum()
            for k in set(labels)
        )
        for labels in assignments
    )
    counts_df = counts(
        spark,
        *(
            make_counts_row(*rep_counts, rep_id=str(rep))
            for rep, rep_counts in enumerate(outcomes)
        ),
    )
    assert assert_converged_and_get_inertia(
        segments.segment_reps(counts_df)
    ) == pytest.approx(min_inertia)


def test_segmentation_separates_close_clusters_despite_outliers(spark):
    outcomes = [
        (accepted + rep % 2, 2000)
        for accepted in (5010, 5050, 5090, 5130)
        for rep in range(200)
    ]
    outcomes += [(5120, 1880), (5005, 2180), (5300, 1880)]
    points = np.array(
        [(*rep_counts, 10_000 - sum(rep_counts)) for rep_counts in outcomes]
    )
    labels = np.append(np.repeat(range(4), 200), [3, 0, 3])
    reference_inertia = (
        sum(
            points[labels == k].var(axis=0).sum() * (labels == k).sum()
            for k in range(4)
        )
        / 10**8
    )
    counts_df = counts(
        spark,
        *(
            make_counts_row(*rep_counts, rep_id=str(rep))
            for rep, rep_counts in enumerate(points.tolist())
        ),
    )
    assert (
        assert_converged_and_get_inertia(segments.segment_reps(counts_df))
        <= 1.5 * reference_inertia
    )


@pytest.mark.parametrize(
    ("outcomes", "expected"),
    [
        ([(19, 0, 0)], []),
        ([(10, 0, 10), (10, 10, 0), (20, 0, 20)], [2, 1, 2]),
        ([(1000, 0, ignored) for ignored in (1, 2, 3, 4, 4)], [1, 2, 3, 4, 4]),
    ],
)
def test_segmentation_with_few_or_nearly_identical_reps(spark, outcomes, expected):
    counts_df = counts(
        spark,
        *(
            make_counts_row(*rep_counts, rep_id=str(rep))
            for rep, rep_counts in enumerate(outcomes)
        ),
    )
    assert [
        segment
        for _, segment in collect_sorted_tuples(
            segments.segment_reps(counts_df), "rep_id", "segment"
        )
    ] == expected


def predict_themes(spark, reasons, labels_df, settings=Themes()):
    reasons_df = table(spark, "reason string", [(reason,) for reason in [*reasons] * 2])
    return dict(
        collect_sorted_tuples(
            themes.assign_themes(
                reasons_df,
                themes.fit_term_weights(spark, labels_df, settings),
                settings,
            )
        )
    )


def test_keywords_match_whole_words_and_are_outweighed_by_labelled_answers(spark):
    answers = [("Meeting postponed until next month", "timing")] * 9 + [
        ("The doctor", theme) for theme in "abc"
    ]
    expected = {
        "Has MOVED": "address",
        "Meeting moved to next month": "timing",
        "x " * 5000 + "postponing it": "timing",
        "removed": "other",
        "the doctor": "other",
        "": "no answer",
        "N/A": "no answer",
    }
    labels_df = table(
        spark,
        "reason_text string, theme string",
        [*answers, (None, "timing"), ("moved", None)],
    )
    assert (
        predict_themes(spark, expected, labels_df, Themes(cues={"address": ("moved",)}))
        == expected
    )


def test_theme_precision_and_coverage_on_holdout_survey(spark, data_dir):
    labels_df = spark.read.parquet(str(data_dir / "reason_labels.parquet"))
    holdout = collect_sorted_tuples(
        labels_df.where("survey_round = 5").dropna(), "reason_text", "theme"
    )
    predictions = predict_themes(
        spark, dict(holdout), labels_df.where("survey_round < 5"), Themes(cues={})
    )
    fallback_themes = (Themes.unplaced, Themes.unanswered)
    is_correct = [
        predictions[text] == theme
        for text, theme in holdout
        if predictions[text] not in fallback_themes
    ]
    assert np.mean(is_correct) >= 0.88
    assert len(is_correct) >= 0.9 * len(holdout)


def test_classifies_common_phrases_in_multiple_languages(spark, data_dir):
    expected = {
        "Already addressed at the last visit": "already covered",
        "Cannot get an appointment": "no access",
        "On vacation": "bad timing",
        "Wrong phone number": "wrong contact data",
        "Termin ist schon geplant": "already planned",
        "Médecin en congé": "bad timing",
        "Lo segue un collega": "territory or workload",
        "門診暂停接待": "no access",
    }
    assert (
        predict_themes(
            spark, expected, spark.read.parquet(str(data_dir / "reason_labels.parquet"))
        )
        == expected
    )


def test_fitted_model_predicts_only_training_themes_without_holdout_leakage(
    spark, output
):
    training = (
        [("On leave", "away", 1)] * 9
        + [("No stock", "supply", 2)] * 8
        + [(None, "unseen", 1), ("x", None, 1)]
    )
    holdout = [
        ("2. on LEAVE.", "away", 5),
        ("7.", None, 5),
        (None, "away", 5),
        *[("Fresh wording", "fresh", 5)] * 9,
    ]
    labels_df = table(
        spark, "reason_text string, theme string, survey_round int", training + holdout
    )
    answers = [
        ("NO STOCK", 2),
        ("no stock", 2),
        ("no stock", 1),
        ("Fresh wording", 1),
        ("Booked", 3),
        ("", 1),
    ]
    dismissals_df = table(
        spark,
        "market string, reason string, dismissals long",
        [("GB", *row) for row in answers],
    )
    ranked_df = rank_themes(dismissals_df, labels_df, output, Themes(held_out_survey=5))
    away = ("away", 1, 5, 0.5, 3, "Booked")
    supply = ("supply", 2, 5, 0.5, 2, "no stock")
    assert collect_sorted_tuples(ranked_df.where("market = 'GB'").drop("market")) == [
        ("", 1, *away),
        ("Booked", 3, *away),
        ("Fresh wording", 1, *away),
        ("NO STOCK", 2, *supply),
        ("no stock", 3, *supply),
    ]
    assert collect_sorted_tuples(ranked_df.where("market = 'HELD_OUT'"), "reason") == [
        ("",),
        ("Fresh wording",),
        ("on LEAVE",),
    ]
    names = ("reason_themes", "theme_accuracy")
    saved_dfs = {
        name: spark.read.csv(output.path(f"{name}.csv"), header=True) for name in names
    }
    assert collect_sorted_tuples(saved_dfs["reason_themes"], "market", "theme") == [
        ("GB", "away"),
        ("GB", "supply"),
    ]
    assert collect_sorted_tuples(saved_dfs["theme_accuracy"], "label", "accuracy") == [
        (None, "0.1"),
        ("away", "1.0"),
        ("fresh", "0.0"),
    ]


def test_themes_account_for_every_answered_dismissal(spark, data_dir, clean, output):
    ranked_df = kpis.dismissal_reason_themes(spark, str(data_dir), output.folder)
    reasons_pdf = ranked_df.where("market = 'ALL_MARKETS'").toPandas()
    accuracy = (
        spark.read.csv(output.path("theme_accuracy.csv"), header=True)
        .where("label IS NULL")
        .first()
        .accuracy
    )
    assert float(accuracy) >= 0.85
    themes_pdf = reasons_pdf.drop_duplicates("theme")
    assert reasons_pdf.reason_dismissals.sum() == themes_pdf.dismissals.sum()
    assert (
        themes_pdf.dismissals.sum()
        == clean.where(
            "is_dismissed = 1 AND survey_dismissal_answer_1 IS NOT NULL"
        ).count()
    )
    assert themes_pdf.pct.sum() == pytest.approx(1)
    assert themes_pdf.pct[themes_pdf.theme == "other"].sum() < 0.05
    assert themes_pdf.sort_values("theme_rank").dismissals.is_monotonic_decreasing
