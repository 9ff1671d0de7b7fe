"""Named jobs that score the current model against the movie catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfactor.jobs.files import merge_rating_sources
from blockfactor.jobs.model import RANK, SNAPSHOT_CTE, current, last_run, snapshots
from blockfactor.jobs.training import L2
from blockfactor.operators import quality, recommend
from blockfactor.operators.model import current_model, side_vectors
from blockfactor.plans.model_runs import publish
from blockfactor.plans.training import fit
from blockfactor.session import new_work_dir, written
from blockfactor.sources.tables import load_table

TOP = 10


def top_k_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best unrated catalog movies for every requesting user with a vector."""
    model = current(spark, tables_dir)
    movies = load_table(spark, tables_dir, "movies", ["movie_id"]).withColumnRenamed("movie_id", "id")
    catalog = side_vectors(model, "H").join(movies, "id")
    users = load_table(spark, tables_dir, "score_requests", ["user_id"])
    rated = load_table(spark, tables_dir, "movie_ratings", ["user_id", "movie_id"])
    return recommend.recommend_unrated(users, side_vectors(model, "W"), catalog, rated, TOP)


def similar_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most similar other movies of every movie, by cosine of current vectors."""
    return recommend.similar_items(side_vectors(current(spark, tables_dir), "H"), TOP)


def recommendation_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recall and NDCG of the model's top-ten lists on held-out likes, next to
    those of most-rated-movies lists."""
    model = current(spark, tables_dir)
    movies = load_table(spark, tables_dir, "movies", ["movie_id"]).withColumnRenamed("movie_id", "id")
    holdout = load_table(spark, tables_dir, "holdout_ratings", ["user_id", "movie_id", "rating"])
    rated = load_table(spark, tables_dir, "movie_ratings", ["user_id", "movie_id"])
    catalog = side_vectors(model, "H").join(movies, "id")
    return quality.recommendation_quality(holdout, rated, side_vectors(model, "W"), catalog, TOP)


def lists_for_all(spark: SparkSession, tables_dir: str, model: DataFrame, rated: DataFrame) -> DataFrame:
    """Ten best unrated catalog movies for every user with a vector in ``model``."""
    movies = load_table(spark, tables_dir, "movies", ["movie_id"]).withColumnRenamed("movie_id", "id")
    users = side_vectors(model, "W")
    catalog = side_vectors(model, "H").join(movies, "id", "left_semi")
    return recommend.recommend_unrated(users.select(F.col("id").alias("user_id")), users, catalog, rated, TOP)


def recommendation_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the last training run changes in the users' top-ten lists.

    Applying the rows to the lists of the model without that run gives the new lists.
    """
    saved = snapshots(spark, tables_dir)
    before = saved.where(F.col("run_id") < last_run(saved))
    rated = load_table(spark, tables_dir, "movie_ratings", ["user_id", "movie_id"])
    old, new = (lists_for_all(spark, tables_dir, written(current_model(rows, RANK), "model"), rated) for rows in (before, saved))
    return recommend.list_changes(old, new)


def files_to_recommendations(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """From delivered rating files to new top-ten lists for every user.

    Merges uploads and movie files with the loaded ratings, trains on each pair's
    current rating, publishes the model in ``out_dir``/runs and writes the lists to
    ``out_dir``/lists.  Movies that a user has rated in any source are left out.
    """
    out_dir = out_dir or new_work_dir(spark, "recommendations")
    ratings = merge_rating_sources(spark, tables_dir)
    model = fit(ratings, L2).factors
    loaded = load_table(spark, tables_dir, "movie_ratings", ["user_id", "movie_id"])
    lists = lists_for_all(spark, tables_dir, model, loaded.union(ratings.select("user_id", "movie_id")))
    lists.write.parquet(f"{out_dir}/lists")
    publish(model, f"{out_dir}/runs", last_run(snapshots(spark, tables_dir)))
    return spark.read.schema(lists.schema).parquet(f"{out_dir}/lists")


RECOMMENDATION_CHANGES_SQL = SNAPSHOT_CTE + """,
v AS (SELECT * FROM (
        SELECT m, side, id, vec, row_number() OVER (PARTITION BY m, side, id ORDER BY run_id DESC) AS k
        FROM usable CROSS JOIN (VALUES ('old'), ('new')) x(m)
        WHERE m = 'new' OR run_id < (SELECT max(run_id) FROM snap)) WHERE k = 1),
c AS (SELECT w.m, w.id AS user_id, h.id AS movie_id,
             row_number() OVER (PARTITION BY w.m, w.id ORDER BY list_dot_product(w.vec, h.vec) DESC, h.id) AS rank
      FROM v w JOIN v h ON w.m = h.m AND w.side = 'W' AND h.side = 'H'
      WHERE h.id IN (SELECT movie_id FROM movies)
        AND NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.user_id = w.id AND r.movie_id = h.id)),
p AS (SELECT user_id, movie_id, CAST(max(rank) FILTER (WHERE m = 'old') AS INTEGER) AS old_rank,
             CAST(max(rank) FILTER (WHERE m = 'new') AS INTEGER) AS new_rank
      FROM c WHERE rank <= 10 GROUP BY ALL)
SELECT * FROM p WHERE old_rank IS DISTINCT FROM new_rank"""

TOP_K_RECOMMENDATIONS_SQL = SNAPSHOT_CTE + """,
u AS (SELECT DISTINCT user_id FROM score_requests WHERE user_id IN (SELECT user_id FROM cw)),
c AS (SELECT u.user_id, ch.movie_id, list_dot_product(cw.w, ch.h) AS score
      FROM u JOIN cw USING (user_id) CROSS JOIN ch
      WHERE ch.movie_id IN (SELECT movie_id FROM movies)
        AND NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.user_id = u.user_id AND r.movie_id = ch.movie_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM c)
SELECT user_id, CAST(rank AS INTEGER) AS rank, movie_id, score FROM r WHERE rank <= 10"""

SIMILAR_MOVIES_SQL = SNAPSHOT_CTE + """,
v AS (SELECT movie_id, h, sqrt(list_dot_product(h, h)) AS len FROM ch WHERE list_dot_product(h, h) > 0),
c AS (SELECT a.movie_id, b.movie_id AS other_id,
             list_dot_product(a.h, b.h) / (a.len * b.len) AS cosine
      FROM v a JOIN v b ON a.movie_id <> b.movie_id),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY cosine DESC, other_id) AS rank FROM c)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, other_id, cosine FROM r WHERE rank <= 10"""

RECOMMENDATION_QUALITY_SQL = SNAPSHOT_CTE + """,
liked AS (SELECT DISTINCT user_id, movie_id FROM holdout_ratings h WHERE rating >= 4 AND user_id IN (SELECT user_id FROM cw)
          AND NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.user_id = h.user_id AND r.movie_id = h.movie_id)),
counts AS (SELECT movie_id, count(*) AS c FROM movie_ratings GROUP BY movie_id),
c AS (SELECT u.user_id, ch.movie_id, list_dot_product(cw.w, ch.h) AS score, coalesce(counts.c, 0) AS c
      FROM (SELECT DISTINCT user_id FROM liked) u JOIN cw USING (user_id) CROSS JOIN ch LEFT JOIN counts USING (movie_id)
      WHERE ch.movie_id IN (SELECT movie_id FROM movies)
        AND NOT EXISTS (SELECT 1 FROM movie_ratings r WHERE r.user_id = u.user_id AND r.movie_id = ch.movie_id)),
lists AS (SELECT 'model' AS ranking, user_id, movie_id,
                 row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS rank FROM c
          UNION ALL
          SELECT 'popular', user_id, movie_id, row_number() OVER (PARTITION BY user_id ORDER BY c DESC, movie_id) FROM c),
per_user AS (SELECT k.ranking, l.user_id, count(*) AS liked, count(rank) AS hits, coalesce(sum(1 / log2(rank + 1)), 0) AS gain
             FROM (VALUES ('model'), ('popular')) k(ranking) CROSS JOIN liked l
             LEFT JOIN (SELECT * FROM lists WHERE rank <= 10) t
               ON t.ranking = k.ranking AND t.user_id = l.user_id AND t.movie_id = l.movie_id
             GROUP BY k.ranking, l.user_id)
SELECT k.ranking, count(user_id) AS n_users, CAST(coalesce(sum(liked), 0) AS BIGINT) AS n_liked,
       CAST(coalesce(sum(hits), 0) AS BIGINT) AS n_hits, avg(hits / liked) AS recall,
       avg(gain / list_sum(list_transform(range(1, least(10, liked) + 1), lambda r: 1 / log2(r + 1)))) AS ndcg
FROM (VALUES ('model'), ('popular')) k(ranking) LEFT JOIN per_user USING (ranking) GROUP BY k.ranking"""
