"""How well top-k lists contain the movies that users turned out to like."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfactor.operators.recommend import recommend_unrated


def popular_unrated(users: DataFrame, catalog: DataFrame, rated: DataFrame, top: int) -> DataFrame:
    """Each user's ``top`` most rated movies among those the user has not rated.

    A movie's number of ratings acts as a model with one factor.
    """
    counts = rated.groupBy(F.col("movie_id").alias("id")).agg(F.count(F.lit(1)).cast("double").alias("n"))
    movies = catalog.select("id").join(counts, "id", "left").select("id", F.array(F.coalesce("n", F.lit(0.0))).alias("vec"))
    ones = users.select(F.col("user_id").alias("id"), F.array(F.lit(1.0)).alias("vec"))
    return recommend_unrated(users, ones, movies, rated, top)


def ranking_measures(lists: DataFrame, liked: DataFrame, top: int) -> DataFrame:
    """One row (n_users, n_liked, n_hits, recall, ndcg) for ranked ``lists``
    (user_id, rank, movie_id) against the distinct ``liked`` (user_id, movie_id).

    Recall and NDCG are means over the users of ``liked``.
    """
    gain = 1 / F.log2(F.col("rank") + 1.0)
    per_user = (
        liked.join(lists.select("user_id", "movie_id", "rank"), ["user_id", "movie_id"], "left")
        .groupBy("user_id")
        .agg(F.count(F.lit(1)).alias("liked"), F.count("rank").alias("hits"), F.coalesce(F.sum(gain), F.lit(0.0)).alias("gain"))
    )
    places = F.sequence(F.lit(1), F.least(F.lit(top), F.col("liked")).cast("int"))
    best = F.aggregate(places, F.lit(0.0), lambda total, place: total + 1 / F.log2(place + 1.0))
    return per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.coalesce(F.sum("liked"), F.lit(0)).alias("n_liked"),
        F.coalesce(F.sum("hits"), F.lit(0)).alias("n_hits"),
        F.avg(F.col("hits") / F.col("liked")).alias("recall"),
        F.avg(F.col("gain") / best).alias("ndcg"),
    )


def recommendation_quality(
    holdout: DataFrame, rated: DataFrame, user_vectors: DataFrame, catalog: DataFrame, top: int = 10, liked_from: float = 4.0
) -> DataFrame:
    """The measures of the model's lists and of most-rated-movies lists.

    A user likes the held-out movies rated ``liked_from`` or more that ``rated``
    (user_id, movie_id) lacks.  Users without a vector are left out.
    """
    liked = (
        holdout.where(F.col("rating") >= liked_from)
        .select("user_id", "movie_id")
        .distinct()
        .join(rated, ["user_id", "movie_id"], "left_anti")
        .join(user_vectors.select(F.col("id").alias("user_id")), "user_id", "left_semi")
    )
    users = liked.select("user_id").distinct()
    rankings = {
        "model": recommend_unrated(users, user_vectors, catalog, rated, top),
        "popular": popular_unrated(users, catalog, rated, top),
    }
    model, popular = (
        ranking_measures(lists, liked, top).select(F.lit(name).alias("ranking"), "*") for name, lists in rankings.items()
    )
    return model.union(popular)
