"""Approximate summaries with stated error bounds.

All are single-pass aggregates that merge partial per-partition states, so a
hot movie is summarized inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfactor.operators.scoring import squared_error


def distinct_raters(ratings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """(movie_id, n_users_est): HyperLogLog++ distinct users per movie.

    With ``rsd=0.01`` the standard error is 1%, so 5% holds for almost all
    movies.
    """
    return ratings.groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd=rsd).cast("long").alias("n_users_est")
    )


def rating_quantiles(ratings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """(movie_id, n, p50, p90): Greenwald-Khanna style quantile summaries whose
    rank error is at most n / accuracy; the answers are observed ratings."""
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "movie_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")
    )


def sampled_mse(
    ratings: DataFrame, model: DataFrame, fraction: float = 0.5, seed: int = 42
) -> DataFrame:
    """(n_sampled, mse_est): the model's mean squared error on a Bernoulli
    sample that takes each rating with a chance of ``fraction``.

    The relative standard error is about cv / sqrt(fraction * rows).  One half
    keeps it within 2% from some 80,000 ratings on; larger tables allow less.
    """
    return squared_error(ratings.sample(False, float(fraction), seed), model).agg(
        F.count(F.lit(1)).alias("n_sampled"), F.avg("se").alias("mse_est")
    )


def heavy_hitters(ratings: DataFrame, share: float = 0.01) -> DataFrame:
    """(movie_id, n_est): movies holding at least ``share`` of all ratings.

    The per-movie counts are exact: a partial aggregate emits at most one
    row per movie and partition, and the catalog is bounded, so exact counts
    cost no more than a sketch would.
    """
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_est"))
    total = ratings.count()
    return counts.where(F.col("n_est") >= F.lit(share * total))
