"""Named jobs for approximate rating summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockfactor.jobs.model import current
from blockfactor.operators import approx
from blockfactor.sources.tables import training_ratings


def approx_distinct_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters per movie (1% standard error)."""
    return approx.distinct_raters(training_ratings(spark, tables_dir))


def approx_rating_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each movie's ratings."""
    return approx.rating_quantiles(training_ratings(spark, tables_dir))


def sampled_reconstruction_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current model's training error estimated on a random sample."""
    return approx.sampled_mse(training_ratings(spark, tables_dir), current(spark, tables_dir))


def approx_heavy_hitter_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies holding at least 1% of the training ratings, with their counts."""
    return approx.heavy_hitters(training_ratings(spark, tables_dir), 0.01)
