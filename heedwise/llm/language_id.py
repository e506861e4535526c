"""Language identification using a nearest-centroid classifier with multiple centroids per language.

Each text is encoded as an L2-normalized TF-IDF vector of hashed character n-grams. Each language's examples are
clustered, so different scripts or registers of a language can have separate centroids. The prediction is the language
of the centroid with the highest cosine similarity. It is rejected if the similarity is far below that of the
language's training texts of similar size.
"""

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import cache, partial
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heedwise.llm.batches import (
    map_partitions,
    apply_row_udf,
    whole_text,
    with_computed_columns,
)
from heedwise.llm.sampling import sample_per_label

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 3
NUM_FEATURES = 1 << 16
NUM_SIZE_CLASSES = NUM_FEATURES.bit_length() + 1
CHARACTERS_AT_ONCE = 1 << 19

_MULTIPLIER = np.uint32(0x9E3779B1)
_LETTER_CODE_POINT_LIMIT = 0x40000
_OTHER, _MARK, _LETTER = range(3)

Vector = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. Only clustering uses a sample, of ``sample_size`` distinct texts per language.

    The model holds up to ``max_languages * centroids`` vectors of 256 KB each. Clusters with less than
    ``min_cluster_share`` of a language's sample are dropped, as they are mostly noise or mislabeled. A text is
    rejected if its cosine similarity is both below ``rejection_ratio`` times the mean and ``rejection_deviations``
    standard deviations below the mean, or if it is below ``hopeless_ratio`` times the mean.
    """

    centroids: int = 4
    sample_size: int = 2000
    iterations: int = 8
    min_cluster_share: float = 0.1
    rejection_ratio: float = 0.6
    rejection_deviations: float = 4.0
    hopeless_ratio: float = 0.05
    min_texts_per_size: int = 10
    max_languages: int = 256


@dataclass(frozen=True)
class LanguageModel:
    """A fitted nearest-centroid language classifier.

    Column ``c`` of ``centroids`` belongs to ``languages[c]``. ``floors`` holds each language's cosine similarity
    rejection thresholds, indexed by size class.
    """

    kinds: np.ndarray
    idf: np.ndarray
    languages: tuple[str, ...]
    centroids: np.ndarray
    floors: dict[str, np.ndarray]

    def nearest(self, text: str) -> tuple[str, float, int]:
        """Return the nearest centroid's language and cosine similarity, and the text's size class (0 if no letters)."""
        features, weights = _compute_tfidf_vector(self.kinds, self.idf, text)
        size_class = len(features).bit_length()
        if not size_class or not self.languages:
            return UNDETERMINED, 0.0, size_class
        similarities = weights @ self.centroids.take(features, axis=0)
        return (
            self.languages[similarities.argmax()],
            min(round(float(similarities.max()), 6), 1.0),
            size_class,
        )

    def classify(self, text: str) -> tuple[str, float, bool]:
        language, similarity, size_class = self.nearest(text)
        is_outlier = (
            language in self.floors and similarity <= self.floors[language][size_class]
        )
        return language, similarity, bool(is_outlier or not size_class)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add or replace the ``lang_pred``, ``score`` (cosine similarity) and ``rejected`` columns.

    Rejected texts still report their nearest language; ties are broken by language sort order. Null texts and texts
    without letters are labeled ``und``, score 0 and are rejected. A model fitted on no examples labels every text
    ``und`` and rejects only those that are null or have no letters. A very long text needs at most about fifteen times
    its size in memory. All rows are preserved, empty input is supported, and there is no shuffle.
    """
    return with_computed_columns(
        docs,
        model.classify,
        "lang_pred string, score double, rejected boolean",
        whole_text(text),
    )


def drop_rejected(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Drop the rows that :func:`identify_languages` would reject, leaving the columns unchanged."""
    return docs.filter(
        ~apply_row_udf(
            lambda value: model.classify(value)[2], "boolean", whole_text(text)
        )
    )


def fit(
    examples: DataFrame,
    training: TrainingConfig = TrainingConfig(),
    lang: str = "lang",
    text: str = "text",
) -> LanguageModel:
    """Fit a model on the labeled rows that contain letters. IDF weights and rejection thresholds use all such rows."""
    labeled = examples.select(
        F.col(lang).cast("string").alias("label"), whole_text(text).alias("text")
    ).dropna()
    kinds = _build_char_class_table()

    partial_counts = map_partitions(
        labeled.select("text"),
        partial(_count_document_frequencies, kinds),
        "feature int, texts long",
    )
    doc_freqs = np.zeros(NUM_FEATURES + 1)
    for feature, num_texts in partial_counts.groupBy("feature").sum("texts").collect():
        doc_freqs[feature] = num_texts
    idf = (
        1 + np.log((1 + doc_freqs[NUM_FEATURES]) / (1 + doc_freqs[:NUM_FEATURES]))
    ).astype(np.float32)

    sample = (
        sample_per_label(labeled, training.sample_size)
        .repartition("label")
        .sortWithinPartitions("label", "draw")
    )
    cluster_partition = partial(_cluster_languages, kinds, idf, training)
    clusters = map_partitions(
        sample, cluster_partition, "label string, centroids binary"
    )
    language_rows = sorted(clusters.limit(training.max_languages + 1).collect())
    if len(language_rows) > training.max_languages:
        raise ValueError(f"{lang} has more than {training.max_languages} values")
    centroids = [
        (label, row)
        for label, packed in language_rows
        for row in np.frombuffer(packed, "<f4").reshape(-1, NUM_FEATURES)
    ]
    centroid_matrix = (
        np.array([row for _, row in centroids], np.float32)
        .reshape(-1, NUM_FEATURES)
        .T.copy()
    )

    model = LanguageModel(
        kinds, idf, tuple(label for label, _ in centroids), centroid_matrix, {}
    )
    return replace(model, floors=_fit_rejection_thresholds(labeled, model, training))


def _fit_rejection_thresholds(
    labeled: DataFrame, model: LanguageModel, training: TrainingConfig
) -> dict[str, np.ndarray]:
    """Fit a rejection threshold per language and size class, since cosine similarity increases with text size.

    A size class with too few examples inherits the threshold of the next smaller class. Classes below the smallest
    fitted class use only the ``hopeless_ratio`` threshold.
    """
    similarity_stats = (
        with_computed_columns(
            labeled,
            model.nearest,
            "nearest string, cosine double, size_class int",
            "text",
        )
        .withColumn(
            "cosine", F.when(F.col("nearest") == F.col("label"), F.col("cosine"))
        )
        .groupBy("nearest", "size_class")
        .agg(F.count("cosine"), F.avg("cosine"), F.stddev_pop("cosine"))
    )
    thresholds = {language: np.zeros(NUM_SIZE_CLASSES) for language in model.languages}
    for language, size_class, num_texts, mean, stddev in sorted(
        similarity_stats.collect()
    ):
        if language in thresholds and num_texts >= training.min_texts_per_size:
            outlier_threshold = min(
                training.rejection_ratio * mean,
                mean - training.rejection_deviations * stddev,
            )
            min_threshold = round(training.hopeless_ratio * mean, 4)
            thresholds[language][thresholds[language] == 0] = min_threshold
            thresholds[language][size_class:] = max(
                round(outlier_threshold, 4), min_threshold
            )
    return thresholds


@cache
def _build_char_class_table() -> np.ndarray:
    class_by_category = {"L": _LETTER, "M": _MARK}
    categories = map(unicodedata.category, map(chr, range(_LETTER_CODE_POINT_LIMIT)))
    return np.array(
        [class_by_category.get(category[0], _OTHER) for category in categories],
        np.uint8,
    )


def _count_ngrams(kinds: np.ndarray, text: str) -> Vector:
    """Return the distinct hashed n-grams and their counts, over lowercase words surrounded by single spaces.

    Long texts are processed in chunks, each prefixed with the last characters of the previous chunk.
    """
    text = f" {unicodedata.normalize('NFC', text).lower()} "
    overlap, chunk_counts, has_letter = np.empty(0, np.uint32), [], False
    for start in range(0, len(text), CHARACTERS_AT_ONCE):
        code_points = np.append(
            overlap,
            np.frombuffer(
                text[start : start + CHARACTERS_AT_ONCE].encode("utf-32-le"), "<u4"
            ),
        )
        char_classes = kinds.take(code_points, mode="clip")
        in_word = char_classes != _OTHER
        has_letter = has_letter or char_classes.max() == _LETTER
        code_points = np.where(in_word, code_points, np.uint32(ord(" ")))[
            np.append(True, in_word[1:] | in_word[:-1])
        ]
        hashes = [code_points * _MULTIPLIER]
        for offset in range(1, MAX_NGRAM_LENGTH):
            hashes.append((hashes[-1][:-1] + code_points[offset:]) * _MULTIPLIER)
        new_hashes = np.concatenate(
            [
                ngrams[max(len(overlap) - offset, 0) :]
                for offset, ngrams in enumerate(hashes)
            ]
        )
        chunk_counts.append(
            np.unique(new_hashes // ((1 << 32) // NUM_FEATURES), return_counts=True)
        )
        overlap = code_points[1 - MAX_NGRAM_LENGTH :]
    if not has_letter:
        return np.empty(0, np.uint32), np.empty(0, np.int64)
    if len(chunk_counts) == 1:
        return chunk_counts[0]
    totals = sum(
        np.bincount(features, counts, NUM_FEATURES) for features, counts in chunk_counts
    )
    return np.flatnonzero(totals), totals[totals > 0].astype(np.int64)


def _compute_tfidf_vector(kinds: np.ndarray, idf: np.ndarray, text: str) -> Vector:
    features, counts = _count_ngrams(kinds, text)
    weights = (1 + np.log(counts, dtype=np.float32)) * idf.take(features)
    return features, weights / np.linalg.norm(weights)


def _count_document_frequencies(
    kinds: np.ndarray, texts: Iterable[tuple[str]]
) -> Iterator[tuple[int, int]]:
    """Count the texts containing each feature. Index ``NUM_FEATURES`` holds the number of texts with any feature."""
    doc_freqs = np.zeros(NUM_FEATURES + 1, np.int64)
    for (text,) in texts:
        features, _ = _count_ngrams(kinds, text)
        doc_freqs[features] += 1
        doc_freqs[NUM_FEATURES] += len(features) > 0
    nonzero_indices = np.flatnonzero(doc_freqs)
    return zip(nonzero_indices.tolist(), doc_freqs[nonzero_indices].tolist())


def _cluster_languages(
    kinds: np.ndarray,
    idf: np.ndarray,
    training: TrainingConfig,
    sample: Iterable[tuple[str, int, str]],
) -> Iterator[tuple[str, bytes]]:
    for language, rows in groupby(sample, itemgetter(0)):
        vectors = [
            vector
            for _, _, text in rows
            if len((vector := _compute_tfidf_vector(kinds, idf, text))[0])
        ]
        if vectors:
            yield language, _spherical_kmeans(vectors, training).astype("<f4").tobytes()


def _spherical_kmeans(vectors: list[Vector], training: TrainingConfig) -> np.ndarray:
    """Cluster sparse unit vectors and return unit centroids. Initial clusters are equal-sized bins by feature count."""
    sizes = np.array([len(features) for features, _ in vectors])
    vector_indices = np.repeat(np.arange(len(vectors)), sizes)
    features, weights = (np.concatenate(arrays) for arrays in zip(*vectors))
    assignments = (
        sizes.argsort(kind="stable").argsort() * training.centroids // len(vectors)
    )
    for _ in range(training.iterations):
        cluster_sizes = np.bincount(assignments)
        sums = np.bincount(
            assignments[vector_indices] * NUM_FEATURES + features,
            weights,
            len(cluster_sizes) * NUM_FEATURES,
        )
        meets_min_size = cluster_sizes >= np.clip(
            training.min_cluster_share * len(vectors), 1, cluster_sizes.max()
        )
        sums = sums.reshape(-1, NUM_FEATURES)[meets_min_size]
        centroids = sums / np.linalg.norm(sums, axis=1, keepdims=True)
        assignments = np.argmax(
            [
                np.bincount(vector_indices, weights * centroid[features])
                for centroid in centroids
            ],
            axis=0,
        )
    return centroids
