"""Toxicity scores from gradient-boosted trees over dense features, calibrated by isotonic regression.

The lexicon used for the density features is learned from the labels, so any labelled language is covered. Two
safeguards prevent target leakage. Training texts are featurized with a leave-one-out lexicon, so the trees
learn how well the lexicon generalizes to unseen text. Calibration uses out-of-fold predictions, so each
example is scored only by trees that were not trained on it.
"""

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedwise.llm.batches import (
    apply_batch_udf,
    map_partitions,
    apply_row_udf,
    whole_text,
)
from heedwise.llm.boosting import BoostingTrainer, Calibration, Ensemble
from heedwise.llm.sampling import sample_per_label
from heedwise.llm.toxicity_features import Featurizer, extract_terms
from heedwise.workspace import spill

TERMS_PER_TASK = 500_000

# z-score for the confidence bound on a term's toxicity rate.
_CONFIDENCE = 2.0


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters. The lexicon and trees are fitted on up to ``sample_size`` distinct texts per class.

    ``tiers`` holds the minimum increase in the log odds of toxicity, at the lower confidence bound, for a term
    to be a weak, likely or strong indicator. All qualifying terms in the sample are kept.
    """

    sample_size: int = 20_000
    tiers: tuple[float, float, float] = (0.7, 1.4, 2.5)
    folds: int = 3
    boosting: BoostingTrainer = BoostingTrainer()


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model. Predicts ``prior`` if it has no ``ensembles``, which require examples of both classes."""

    prior: float
    lexicon: dict[str, int] = field(default_factory=dict)
    ensembles: tuple[Ensemble, ...] = ()
    calibration: Calibration | None = None


def score(
    docs: DataFrame,
    model: ToxicityModel,
    text_col: str = "text",
    output_col: str = "score",
) -> DataFrame:
    """Add the toxicity probability of each full text, without a shuffle.

    Null text is scored as empty. Very long texts are processed in chunks, using about twice their size in
    additional memory. All rows are preserved, empty input is allowed, and an existing ``output_col`` is replaced.
    """
    if not model.ensembles:
        return docs.withColumn(output_col, F.lit(model.prior))
    featurizer = Featurizer(model.lexicon)

    def predict_proba(texts: pa.Array) -> pa.Array:
        features = np.array(list(map(featurizer, texts.to_pylist())))
        log_odds = np.mean(
            [ensemble.log_odds(features) for ensemble in model.ensembles], axis=0
        )
        return pa.array(model.calibration.apply(log_odds).round(6))

    return docs.withColumn(
        output_col, apply_batch_udf(predict_proba, "double", whole_text(text_col))
    )


def fit(
    examples: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    label_col: str = "toxic",
    text_col: str = "text",
) -> ToxicityModel:
    """Fit a model on rows labelled 0 or 1. Calibration reweights the sample to the original class distribution."""
    labelled = examples.select(
        F.col(label_col).try_cast("int").alias("label"),
        whole_text(text_col).alias("text"),
    )
    labelled = labelled.filter("label IN (0, 1)")
    class_counts = Counter(dict(labelled.groupBy("label").count().collect()))
    prior = class_counts[1] / max(class_counts.total(), 1)

    sample = spill(sample_per_label(labelled, config.sample_size))
    sample_counts = Counter(dict(sample.groupBy("label").count().collect()))
    if min(sample_counts[0], sample_counts[1]) < 2:
        return ToxicityModel(prior)

    lexicon, *leave_one_out_lexicons = _build_lexicons(sample, sample_counts, config)
    featurizers = [Featurizer(terms) for terms in leave_one_out_lexicons]
    features_expr = apply_row_udf(
        lambda label, text: featurizers[label](text), "array<double>", "label", "text"
    )
    feature_rows = sorted(sample.select("label", "draw", features_expr).collect())
    labels, draws, features = map(np.array, zip(*feature_rows))

    ensembles = []
    out_of_fold_log_odds = np.empty(len(labels))
    for fold in range(config.folds):
        is_held_out = draws % config.folds == fold
        ensembles.append(
            config.boosting.fit(features[~is_held_out], labels[~is_held_out])
        )
        out_of_fold_log_odds[is_held_out] = ensembles[-1].log_odds(
            features[is_held_out]
        )
    weights = np.where(
        labels == 1,
        class_counts[1] / sample_counts[1],
        class_counts[0] / sample_counts[0],
    )
    return ToxicityModel(
        prior,
        lexicon,
        tuple(ensembles),
        Calibration.fit(out_of_fold_log_odds, labels, weights),
    )


def _build_lexicons(
    sample: DataFrame, sample_counts: Counter, config: TrainingConfig
) -> list[dict[str, int]]:
    """Build three term-to-tier lexicons: from all texts, leaving out one clean text, and leaving out one toxic text."""
    term_counts = (
        map_partitions(
            sample.select("label", "text"),
            _count_terms,
            "term string, clean long, toxic long",
        )
        .groupBy("term")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    )

    def log_odds_ratio(clean: Column, toxic: Column) -> Column:
        """Return the log odds of the toxicity rate's Wilson lower bound, minus the sample's log odds.

        Terms found in fewer than two toxic texts score 0.
        """
        total, z_squared = clean + toxic, _CONFIDENCE**2
        bound = (
            toxic
            + z_squared / 2
            - _CONFIDENCE * F.sqrt(toxic * clean / total + z_squared / 4)
        ) / (total + z_squared)
        return F.when(
            (toxic > 1) & (clean >= 0),
            F.log(bound / (1 - bound) * sample_counts[0] / sample_counts[1]),
        ).otherwise(0.0)

    clean, toxic = F.col("clean"), F.col("toxic")
    variants = F.array(
        log_odds_ratio(clean, toxic),
        log_odds_ratio(clean - 1, toxic),
        log_odds_ratio(clean, toxic - 1),
    )
    scored_df = term_counts.select("term", variants.alias("variants")).filter(
        F.array_max("variants") >= config.tiers[0]
    )
    term_scores = sorted(scored_df.collect())
    return [
        {
            term: tier
            for term, scores in term_scores
            if (tier := sum(scores[variant] >= threshold for threshold in config.tiers))
        }
        for variant in range(3)
    ]


def _count_terms(examples: Iterator[tuple[int, str]]) -> Iterator[tuple[str, int, int]]:
    """Yield partial clean and toxic document frequencies per term, flushing periodically to bound task memory."""
    exhausted = False
    while not exhausted:
        clean, toxic = Counter(), Counter()
        for label, text in examples:
            (toxic if label else clean).update(extract_terms(text))
            if len(clean) + len(toxic) >= TERMS_PER_TASK:
                break
        else:
            exhausted = True
        yield from (
            (term, clean.get(term, 0), toxic.get(term, 0))
            for term in clean.keys() | toxic.keys()
        )
