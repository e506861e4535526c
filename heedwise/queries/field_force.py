"""Queries on rep and customer workload, behaviour and shared coverage."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heedwise.models import mix_adjustment, propensity, segments
from heedwise.operators import linkage, sketches, spans, workload
from heedwise.queries.folder import DataFolder, resolve_output

LAST_QUARTER = date(2025, 10, 1)


def rep_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rep's KPIs, customer count and adherence rank within the country."""
    return workload.build_rep_scorecard(DataFolder(spark, data_dir).counts)


def open_suggestion_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count open suggestions per rep and export date."""
    inputs = DataFolder(spark, data_dir)
    return workload.compute_open_backlog(
        inputs.clean, spans.get_export_days(inputs.snapshots, F.col("generated_date"))
    )


def customer_fatigue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outcomes by the number of suggestions for the same customer in the preceding thirty days."""
    return workload.customer_fatigue(DataFolder(spark, data_dir).counts)


def rep_coverage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of reps linked by shared customers, directly or transitively."""
    return linkage.find_coverage_groups(DataFolder(spark, data_dir).clean)


def approx_reach_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save sketches and use them to estimate distinct customers and reps per country-month, country and overall."""
    monthly_sketches = sketches.build_reach_sketches(DataFolder(spark, data_dir).clean)
    return sketches.roll_up_reach(
        resolve_output(spark, output_dir).parquet("reach_sketches", monthly_sketches)
    )


def approx_response_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of rep response time per country and suggestion type."""
    return sketches.estimate_response_time_quantiles(DataFolder(spark, data_dir).clean)


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: customers whose share of a country's suggestions is large enough to skew its averages."""
    return sketches.find_heavy_hitter_customers(DataFolder(spark, data_dir).clean)


def mix_adjusted_acceptance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate acceptance per rep adjusted for use case mix, and per use case adjusted for rep mix."""
    return mix_adjustment.fit_adjusted_rates(DataFolder(spark, data_dir).counts)


def acceptance_propensity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_scored_day: date = LAST_QUARTER,
) -> DataFrame:
    """Train and save a model on earlier suggestions, then predict the acceptance probability of recent ones."""
    return propensity.backtest(
        DataFolder(spark, data_dir).clean,
        resolve_output(spark, output_dir),
        first_scored_day,
    )


def rep_behavior_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster reps into four coaching segments by response behaviour, and write each segment's centroid and size."""
    rep_segments = segments.segment_reps(DataFolder(spark, data_dir).counts)
    resolve_output(spark, output_dir).csv(
        "segment_centres", segments.compute_segment_centroids(rep_segments)
    )
    return rep_segments
