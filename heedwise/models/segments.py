"""Rep segmentation by k-means clustering on acceptance, dismissal and no-action rates.

K-means is sensitive to initialization, so multiple sets of initial centroids are sampled from the reps with
k-means++. These runs are optimized together: one aggregation over all reps updates the centroids of every run.
"""

import json

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heedwise.errors import ConvergenceError
from heedwise.operators.kpis import HEADLINE_MEASURES, HEADLINE_RATES, measures, roll_up
from heedwise.workspace import checkpoint

NUM_SEGMENTS = 4
MIN_SUGGESTIONS = 20
NUM_INITS = 32

# The best run has converged when no centroid moves by more than this fraction of the RMS rep-to-centroid distance.
TOLERANCE = 0.01
MAX_ITERATIONS = 300

Centroids = list[list[float]]


def segment_reps(
    counts: DataFrame, k: int = NUM_SEGMENTS, min_suggestions: int = MIN_SUGGESTIONS
) -> DataFrame:
    """Assign a ``segment`` to each rep with enough suggestions, numbered by descending mean acceptance rate."""
    per_rep = roll_up(counts.filter("rep_id IS NOT NULL"), "rep_id").filter(
        F.col("total") >= min_suggestions
    )
    reps = checkpoint(per_rep.select("rep_id", *measures(*HEADLINE_MEASURES)))
    runs = _init_centroids(reps, k)
    if not runs[0]:
        return reps.withColumn("segment", F.lit(None).cast("int"))

    for _ in range(MAX_ITERATIONS):
        updated_runs, rms_distances = _update_centroids(reps, runs)
        centroids, means = (
            runs[rms_distances.argmin()],
            updated_runs[rms_distances.argmin()],
        )
        if (
            np.linalg.norm(np.subtract(means, centroids), axis=1).max()
            <= TOLERANCE * rms_distances.min() + 1e-12
        ):
            order = sorted(
                range(len(means)),
                key=lambda i: np.round(means[i], 12).tolist(),
                reverse=True,
            )
            segment = F.array_position(F.lit(order), F.col("centre")).cast("int")
            return _with_nearest_centroid(reps, [centroids]).select(
                *reps.columns, segment.alias("segment")
            )
        runs = updated_runs
    raise ConvergenceError(
        f"The segments did not settle in {MAX_ITERATIONS} iterations"
    )


def compute_segment_centroids(segmented: DataFrame) -> DataFrame:
    """Return the size and mean rates of each segment."""
    means = (F.avg(rate).alias(rate) for rate in HEADLINE_RATES)
    return segmented.groupBy("segment").agg(F.count("*").alias("reps"), *means)


def _init_centroids(reps: DataFrame, k: int) -> list[Centroids]:
    """Sample ``k`` centroids per run, weighted by squared distance, or fewer if distinct points run out."""
    runs: list[Centroids] = [[] for _ in range(NUM_INITS)]
    for draw in range(k):
        uniform = (
            F.pmod(F.xxhash64("rep_id", "start", F.lit(draw)), F.lit(2**52)) + 0.5
        ) / 2**52
        sample = F.min_by(F.array(*HEADLINE_RATES), -F.log(uniform) / F.col("distance"))
        for run_id, point in (
            _with_nearest_centroid(reps, runs)
            .filter("distance > 0")
            .groupBy("start")
            .agg(sample)
            .collect()
        ):
            runs[run_id].append(point)
    return runs


def _update_centroids(
    reps: DataFrame, runs: list[Centroids]
) -> tuple[list[Centroids], np.ndarray]:
    """Return each run's updated centroids and the RMS distance of the reps to its previous ones.

    An empty cluster is reseeded with the rep farthest from its assigned centroid.
    """
    by_cluster = _with_nearest_centroid(reps, runs).groupBy("start", "centre")
    cluster_stats = by_cluster.agg(
        F.array(*map(F.avg, HEADLINE_RATES)).alias("mean"),
        F.count("*").alias("reps"),
        F.sum("distance").alias("cost"),
        F.max(F.array("distance", *HEADLINE_RATES)).alias("farthest"),
    ).collect()
    updated_runs, mean_costs = [], []
    for run_id, centroids in enumerate(runs):
        clusters = {
            row.centre: row for row in sorted(cluster_stats) if row.start == run_id
        }
        _, *farthest_point = max(row.farthest for row in clusters.values())
        updated_runs.append(
            [
                clusters[i].mean if i in clusters else farthest_point
                for i in range(len(centroids))
            ]
        )
        mean_costs.append(
            sum(row.cost for row in clusters.values())
            / sum(row.reps for row in clusters.values())
        )
    return updated_runs, np.sqrt(mean_costs)


def _with_nearest_centroid(reps: DataFrame, runs: list[Centroids]) -> DataFrame:
    """Return a row per rep and run (``start``) with the nearest centroid index (``centre``) and squared distance."""
    runs_array = F.from_json(F.lit(json.dumps(runs)), "array<array<array<double>>>")

    def squared_distance(index: int) -> Column:
        return sum(
            (F.col(rate) - F.col("centres")[index][axis]) ** 2
            for axis, rate in enumerate(HEADLINE_RATES)
        )

    # There are no centroids before the first draw, so a constant distance makes it uniform.
    distances = (
        F.array(*map(squared_distance, range(len(runs[0]))))
        if runs[0]
        else F.array(F.lit(1.0))
    )
    return (
        reps.select("*", F.posexplode(runs_array).alias("start", "centres"))
        .withColumn("distances", distances)
        .withColumn("distance", F.array_min("distances"))
        .withColumn(
            "centre", F.array_position("distances", F.col("distance")).cast("int") - 1
        )
    )
