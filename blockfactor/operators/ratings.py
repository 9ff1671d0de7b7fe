"""Counting and summary operators over rating tables.

All of them are hash aggregates with a partial (map-side) phase, so a hot
movie or a heavy rater is pre-aggregated inside each input partition before
anything is shuffled.  Distinct counts use Spark's two-level plan, which
shuffles on (key, distinct column) first and so spreads a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockfactor.functions.text import strip_unicode
from blockfactor.sources.tables import RATING_COLUMNS


def rating_counts(ratings: DataFrame) -> DataFrame:
    """(side, id, n): training rows per user ('user') and movie ('movie').

    These are the N_i and N_j that scale the L2 penalty; every repeat counts.
    """
    users = ratings.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    movies = ratings.groupBy(F.col("movie_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return users.select(F.lit("user").alias("side"), "id", "n").unionByName(
        movies.select(F.lit("movie").alias("side"), "id", "n")
    )


def distinct_ids(ratings: DataFrame) -> DataFrame:
    """(side, id): distinct users and movies with training rows."""
    users = ratings.select(F.lit("user").alias("side"), F.col("user_id").alias("id")).distinct()
    movies = ratings.select(F.lit("movie").alias("side"), F.col("movie_id").alias("id")).distinct()
    return users.unionByName(movies)


def sparse_matrix(ratings: DataFrame) -> DataFrame:
    """0-based coordinate form: one row per observed cell.

    ``value`` sums the ratings of a repeated cell and ``n_obs`` counts them;
    ``n_rows``/``n_cols`` (the largest ids) are two driver-side scalars.
    """
    shape = ratings.agg(F.max("user_id").alias("r"), F.max("movie_id").alias("c")).first()
    return ratings.groupBy("user_id", "movie_id").agg(
        F.sum("rating").alias("value"), F.count(F.lit(1)).alias("n_obs")
    ).select(
        (F.col("user_id") - 1).alias("row_idx"),
        (F.col("movie_id") - 1).alias("col_idx"),
        "value",
        "n_obs",
        F.lit(shape["r"]).cast("long").alias("n_rows"),
        F.lit(shape["c"]).cast("long").alias("n_cols"),
    )


def duplicate_cells(ratings: DataFrame) -> DataFrame:
    """Cells rated more than once, by exact repeats or by re-ratings.

    ``exact`` is the number of rows that repeat another row in all five
    columns.  First level: distinct full rows with their multiplicity.
    """
    rows = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("k"))
    return (
        rows.groupBy("user_id", "movie_id")
        .agg(
            F.sum("k").alias("n_rows"),
            F.count(F.lit(1)).alias("n_distinct_rows"),
            F.countDistinct("rating").alias("n_values"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .where(F.col("n_rows") >= 2)
        .select(
            "user_id",
            "movie_id",
            F.col("n_rows").cast("long").alias("n_rows"),
            F.col("n_values").cast("long").alias("n_values"),
            "min_rating",
            "max_rating",
            (F.col("n_rows") - F.col("n_distinct_rows")).cast("long").alias("exact"),
        )
    )


def movie_rating_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per catalog movie: rating count, distinct raters, mean and population variance."""
    stats = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_users"),
        F.avg("rating").alias("mean_rating"),
        F.var_pop("rating").alias("var_rating"),
    )
    return movies.select("movie_id", "title").join(stats, "movie_id", "left").select(
        "movie_id",
        "title",
        F.coalesce("n_ratings", F.lit(0)).cast("long").alias("n_ratings"),
        F.coalesce("n_users", F.lit(0)).cast("long").alias("n_users"),
        "mean_rating",
        "var_rating",
    )


def user_activity_stats(ratings: DataFrame) -> DataFrame:
    """Per user: count, distinct movies, mean rating, first and last rating day."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
        F.min("rated_on").alias("first_rated_on"),
        F.max("rated_on").alias("last_rated_on"),
    )


def rating_value_label(col="rating"):
    """Rating as text: shortest decimal ('4.0', '4.5'), 'NaN' or 'null'."""
    c = F.col(col)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(F.isnan(c), F.lit("NaN"))
        .otherwise(c.cast("string"))
    )


def rating_histogram(all_ratings: DataFrame) -> DataFrame:
    """Rows per rating value over every loaded row, unusable values apart."""
    return all_ratings.groupBy(rating_value_label("rating").alias("value")).agg(
        F.count(F.lit(1)).alias("n_rows")
    )


def late_arrival_report(all_ratings: DataFrame, late_days: int = 7) -> DataFrame:
    """Per load day: rows, rows loaded more than ``late_days`` after their
    rating day began, undated rows and the largest lag in whole days."""
    load_day = F.to_date("loaded_at")
    day_start = F.col("rated_on").cast("timestamp_ntz")
    late = F.col("loaded_at") > day_start + F.make_dt_interval(F.lit(int(late_days)))
    return all_ratings.groupBy(load_day.alias("load_day")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(late, F.lit(1))).alias("n_late"),
        F.count(F.when(F.col("rated_on").isNull(), F.lit(1))).alias("n_undated"),
        F.max(F.datediff(load_day, F.col("rated_on"))).cast("int").alias("max_lag_days"),
    )


def latest_rating_per_pair(ratings: DataFrame) -> DataFrame:
    """One current rating per (user, movie).

    The winner has the latest rated_on (null is earliest), then the latest
    loaded_at, then the higher rating.  ``max`` over a struct compares field
    by field with nulls lowest and aggregates partially before the shuffle.
    """
    best = F.max(F.struct("rated_on", "loaded_at", "rating")).alias("best")
    return ratings.groupBy("user_id", "movie_id").agg(best).select(
        "user_id",
        "movie_id",
        F.col("best.rating").alias("rating"),
        F.col("best.rated_on").alias("rated_on"),
        F.col("best.loaded_at").alias("loaded_at"),
    )


def daily_rating_volume(ratings: DataFrame) -> DataFrame:
    """Per rating day: ratings, distinct users and movies, mean rating."""
    return ratings.where(F.col("rated_on").isNotNull()).groupBy("rated_on").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.countDistinct("user_id").alias("n_users"),
        F.countDistinct("movie_id").alias("n_movies"),
        F.avg("rating").alias("mean_rating"),
    )


def popular_movies_by_month(ratings: DataFrame, movies: DataFrame, top: int = 10) -> DataFrame:
    """Top ``top`` catalog movies by ratings per month ('YYYY-MM').

    The window ranks the (month, movie) counts, at most one row per movie
    and month, so no month's raw ratings meet in one task.
    """
    counts = (
        ratings.where(F.col("rated_on").isNotNull())
        .groupBy(F.date_format("rated_on", "yyyy-MM").alias("month"), "movie_id")
        .agg(F.count(F.lit(1)).alias("n_ratings"))
        .join(movies.select("movie_id", "title"), "movie_id")
    )
    order = Window.partitionBy("month").orderBy(F.desc("n_ratings"), F.asc("movie_id"))
    return (
        counts.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= int(top))
        .select(
            "month",
            F.col("rank").cast("int").alias("rank"),
            "movie_id",
            strip_unicode(F.col("title")).alias("title"),
            "n_ratings",
        )
    )


def holdout_overlap_check(holdout: DataFrame, ratings: DataFrame) -> DataFrame:
    """Held-out rows that share a pair with training, and rows of unseen ids."""
    pairs = ratings.select("user_id", "movie_id").distinct().withColumn("_pair", F.lit(True))
    users = ratings.select("user_id").distinct().withColumn("_user", F.lit(True))
    movies = ratings.select("movie_id").distinct().withColumn("_movie", F.lit(True))
    rows = holdout.groupBy("user_id", "movie_id", "rating", "rated_on").agg(
        F.count(F.lit(1)).alias("k")
    )
    flagged = (
        rows.join(pairs, ["user_id", "movie_id"], "left")
        .join(users, "user_id", "left")
        .join(movies, "movie_id", "left")
    )
    return flagged.agg(
        F.sum("k").cast("long").alias("n_holdout"),
        F.coalesce(F.sum(F.when(F.col("_pair"), F.col("k"))), F.lit(0)).cast("long").alias("n_pairs_in_training"),
        F.coalesce(F.sum(F.when(F.col("_user").isNull(), F.col("k"))), F.lit(0)).cast("long").alias("n_new_users"),
        F.coalesce(F.sum(F.when(F.col("_movie").isNull(), F.col("k"))), F.lit(0)).cast("long").alias("n_new_movies"),
        F.coalesce(F.sum(F.col("k") - 1), F.lit(0)).cast("long").alias("n_exact_repeats"),
    )
