"""Named jobs over saved factor runs: the current model, its layouts and scores.

The current model is, per side and id, the usable vector (8 finite
components) of the highest saved run; an id without one scores as a zero
vector.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfactor.operators import model as fm
from blockfactor.operators import scoring
from blockfactor.operators.fold_in import fold_in
from blockfactor.plans.model_runs import publish, published_vectors
from blockfactor.plans.training import initial_factors, rating_count_table
from blockfactor.session import new_work_dir, written
from blockfactor.sources.tables import load_table, training_ratings

RANK = 8
SEED = 42

SNAPSHOT_CTE = """WITH snap AS (
  SELECT 'W' AS side, run_id, user_id AS id, n, vec FROM user_vectors
  UNION ALL
  SELECT 'H' AS side, run_id, movie_id AS id, n, vec FROM movie_vectors),
usable AS (SELECT * FROM snap WHERE vec IS NOT NULL AND len(vec) = 8
           AND len(list_filter(vec, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
cur AS (SELECT side, id, run_id, n, vec FROM (
          SELECT *, row_number() OVER (PARTITION BY side, id ORDER BY run_id DESC) AS k
          FROM usable) WHERE k = 1),
cw AS (SELECT id AS user_id, vec AS w FROM cur WHERE side = 'W'),
ch AS (SELECT id AS movie_id, vec AS h FROM cur WHERE side = 'H')"""

TRAINING = "t AS (SELECT * FROM movie_ratings WHERE rating IS NOT NULL AND isfinite(rating))"

SEEDED_W = ("list_transform(range(8), lambda d: CAST(('0x' || substr(md5('42:W:' || CAST(user_id AS VARCHAR)"
            " || ':' || CAST(d AS VARCHAR)), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0)")
SEEDED_H = ("list_transform(range(8), lambda d: CAST(('0x' || substr(md5('42:H:' || CAST(movie_id AS VARCHAR)"
            " || ':' || CAST(d AS VARCHAR)), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0)")


def snapshots(spark: SparkSession, tables_dir: str, runs_dir: str | None = None) -> DataFrame:
    """Rows of the saved vector tables, and of the runs published in ``runs_dir``."""
    cols = ["run_id", "n", "vec"]
    saved = fm.snapshot_rows(
        load_table(spark, tables_dir, "user_vectors", ["user_id", *cols]),
        load_table(spark, tables_dir, "movie_vectors", ["movie_id", *cols]),
    )
    return saved if runs_dir is None else saved.unionByName(published_vectors(spark, runs_dir))


def current(spark: SparkSession, tables_dir: str, runs_dir: str | None = None) -> DataFrame:
    return fm.current_model(snapshots(spark, tables_dir, runs_dir), RANK)


def last_run(rows: DataFrame) -> int:
    return rows.agg(F.max("run_id")).first()[0] or 0


def factor_snapshot_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many runs saved each id, how many of them usably, and the current one."""
    return fm.snapshot_history(snapshots(spark, tables_dir), RANK)


FACTOR_SNAPSHOT_HISTORY_SQL = SNAPSHOT_CTE + """
SELECT s.side, s.id, count(DISTINCT s.run_id) AS n_saved, count(DISTINCT u.run_id) AS n_usable,
       max(u.run_id) AS current_run
FROM snap s LEFT JOIN usable u ON u.side = s.side AND u.id = s.id AND u.run_id = s.run_id
GROUP BY s.side, s.id"""


def fold_in_users(spark: SparkSession, tables_dir: str, runs_dir: str | None = None) -> DataFrame:
    """Give rated but unmodelled users a vector, so that they can be served.

    The vectors are published as a run of their own in ``runs_dir`` (a new
    folder if there is none), where ``current`` finds them.  No other vector changes.
    """
    runs_dir = runs_dir or new_work_dir(spark, "model-runs")
    saved = snapshots(spark, tables_dir, runs_dir)
    model = fm.current_model(saved, RANK)
    known = fm.side_vectors(model, "W").select(F.col("id").alias("user_id"))
    new = training_ratings(spark, tables_dir).join(known, "user_id", "left_anti")
    folded = written(fold_in(new, fm.side_vectors(model, "H"), RANK), "folded-users")
    users = folded.select(F.lit("W").alias("side"), F.col("user_id").alias("id"), "n", "vec")
    publish(users, runs_dir, last_run(saved))
    return folded


def merge_factor_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert all saved runs into one current model, written as a table."""
    out = os.path.join(new_work_dir(spark, "current-model"), "model")
    current(spark, tables_dir).repartition("side", "id").write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


MERGE_FACTOR_SNAPSHOTS_SQL = SNAPSHOT_CTE + "\nSELECT side, id, run_id, n, vec FROM cur"


def validate_factor_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved factor rows that cannot be used, with the first problem found."""
    return fm.snapshot_problems(snapshots(spark, tables_dir), RANK)


VALIDATE_FACTOR_SNAPSHOTS_SQL = """WITH snap AS (
  SELECT 'W' AS side, run_id, user_id AS id, vec FROM user_vectors
  UNION ALL
  SELECT 'H' AS side, run_id, movie_id AS id, vec FROM movie_vectors),
g AS (SELECT side, run_id, id, count(*) AS copies, first(vec) AS vec FROM snap GROUP BY ALL),
p AS (SELECT *, CASE WHEN vec IS NULL THEN 'null_vector'
                     WHEN len(vec) <> 8 THEN 'wrong_length'
                     WHEN len(list_filter(vec, lambda x: x IS NULL OR NOT isfinite(x))) > 0 THEN 'non_finite'
                     WHEN copies > 1 THEN 'repeated' END AS problem FROM g)
SELECT side, run_id, id, problem, CAST(copies AS BIGINT) AS copies FROM p WHERE problem IS NOT NULL"""


def factor_norm_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per saved run and side: rows, usable ids, mean and largest vector length."""
    return fm.norm_stats(snapshots(spark, tables_dir), RANK)


FACTOR_NORM_STATS_SQL = """WITH snap AS (
  SELECT 'W' AS side, run_id, user_id AS id, vec FROM user_vectors
  UNION ALL
  SELECT 'H' AS side, run_id, movie_id AS id, vec FROM movie_vectors),
g AS (SELECT side, run_id, id, count(*) AS k,
        max(CASE WHEN vec IS NOT NULL AND len(vec) = 8
                  AND len(list_filter(vec, lambda x: x IS NULL OR NOT isfinite(x))) = 0
                 THEN sqrt(list_sum(list_transform(vec, lambda x: x * x))) END) AS l
      FROM snap GROUP BY ALL)
SELECT side, run_id, CAST(sum(k) AS BIGINT) AS n_rows, count(l) AS n_usable,
       avg(l) AS mean_norm, max(l) AS max_norm
FROM g GROUP BY side, run_id"""


def factor_drift_between_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distance and cosine of each id's vectors in runs 101 and 102."""
    return fm.drift_between_runs(snapshots(spark, tables_dir), 101, 102, RANK)


FACTOR_DRIFT_BETWEEN_RUNS_SQL = SNAPSHOT_CTE + """,
a AS (SELECT DISTINCT side, id, vec FROM usable WHERE run_id = 101),
b AS (SELECT DISTINCT side, id, vec FROM usable WHERE run_id = 102)
SELECT side, id,
  sqrt(list_sum(list_transform(list_zip(a.vec, b.vec), lambda p: (p[1] - p[2]) * (p[1] - p[2])))) AS distance,
  CASE WHEN list_dot_product(a.vec, a.vec) > 0 AND list_dot_product(b.vec, b.vec) > 0
       THEN list_dot_product(a.vec, b.vec) / (sqrt(list_dot_product(a.vec, a.vec)) * sqrt(list_dot_product(b.vec, b.vec)))
  END AS cosine
FROM a JOIN b USING (side, id)"""


def densify_user_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense user matrix: a row for every id 1..max, zeros for gaps."""
    return fm.densify(fm.side_vectors(current(spark, tables_dir), "W"), RANK)


DENSIFY_USER_FACTORS_SQL = SNAPSHOT_CTE + """
SELECT CAST(r.range AS BIGINT) AS row_id, coalesce(cw.w, [0.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0]::DOUBLE[]) AS vec
FROM range(1, (SELECT max(user_id) FROM cw) + 1) r LEFT JOIN cw ON cw.user_id = r.range"""


def transpose_movie_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The factors-by-movies layout of H: one row per factor over movie ids 1..max."""
    dense = fm.densify(fm.side_vectors(current(spark, tables_dir), "H"), RANK)
    return fm.transpose_dense(dense, RANK)


TRANSPOSE_MOVIE_FACTORS_SQL = SNAPSHOT_CTE + """,
d AS (SELECT r.range AS row_id, coalesce(ch.h, [0.0,0.0,0.0,0.0,0.0,0.0,0.0,0.0]::DOUBLE[]) AS vec
      FROM range(1, (SELECT max(movie_id) FROM ch) + 1) r LEFT JOIN ch ON ch.movie_id = r.range)
SELECT CAST(f.range AS INTEGER) AS factor, list(vec[f.range + 1] ORDER BY row_id) AS vals
FROM d, range(8) f GROUP BY f.range"""


def init_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeded start vector and rating count of every user and movie with ratings."""
    return initial_factors(training_ratings(spark, tables_dir), RANK, SEED)


INIT_FACTORS_SQL = f"""WITH {TRAINING}
SELECT 'W' AS side, user_id AS id, count(*) AS n, {SEEDED_W} AS vec FROM t GROUP BY user_id
UNION ALL
SELECT 'H' AS side, movie_id AS id, count(*) AS n, {SEEDED_H} AS vec FROM t GROUP BY movie_id"""


def attach_factors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training ratings paired with saved vectors, seeded where the model has none."""
    return fm.with_model_vectors(
        training_ratings(spark, tables_dir), current(spark, tables_dir), True, RANK, SEED
    ).select("user_id", "movie_id", "rating", "w", "h", "w_seeded", "h_seeded")


ATTACH_FACTORS_SQL = SNAPSHOT_CTE + f""", {TRAINING}
SELECT user_id, movie_id, rating, coalesce(w, {SEEDED_W}) AS w, coalesce(h, {SEEDED_H}) AS h,
       w IS NULL AS w_seeded, h IS NULL AS h_seeded
FROM t LEFT JOIN cw USING (user_id) LEFT JOIN ch USING (movie_id)"""


def predict_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every score request with the current model (unknown ids score 0)."""
    requests = load_table(spark, tables_dir, "score_requests", ["request_id", "user_id", "movie_id"])
    return scoring.predict_pairs(requests, current(spark, tables_dir)).select(
        "request_id", "user_id", "movie_id", "score", "known_user", "known_movie"
    )


PREDICT_PAIRS_SQL = SNAPSHOT_CTE + """
SELECT request_id, user_id, movie_id, coalesce(list_dot_product(w, h), 0.0) AS score,
       w IS NOT NULL AS known_user, h IS NOT NULL AS known_movie
FROM score_requests LEFT JOIN cw USING (user_id) LEFT JOIN ch USING (movie_id)"""


def reconstruction_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error of the current model over all training ratings."""
    return scoring.mean_squared_error(training_ratings(spark, tables_dir), current(spark, tables_dir))


RECONSTRUCTION_ERROR_SQL = SNAPSHOT_CTE + f""", {TRAINING}
SELECT count(*) AS n, avg(pow(rating - coalesce(list_dot_product(w, h), 0.0), 2)) AS mse
FROM t LEFT JOIN cw USING (user_id) LEFT JOIN ch USING (movie_id)"""


def reconstruction_error_summed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error over observed cells, repeated cells' ratings summed."""
    return scoring.summed_cell_error(training_ratings(spark, tables_dir), current(spark, tables_dir))


RECONSTRUCTION_ERROR_SUMMED_SQL = SNAPSHOT_CTE + f""", {TRAINING},
c AS (SELECT user_id, movie_id, sum(rating) AS v FROM t GROUP BY ALL)
SELECT count(*) AS n_cells, avg(pow(v - coalesce(list_dot_product(w, h), 0.0), 2)) AS mse
FROM c LEFT JOIN cw USING (user_id) LEFT JOIN ch USING (movie_id)"""


def holdout_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the current model and the rows hitting unknown ids."""
    holdout = load_table(spark, tables_dir, "holdout_ratings", ["user_id", "movie_id", "rating"])
    return scoring.holdout_error(holdout, current(spark, tables_dir))


HOLDOUT_ERROR_SQL = SNAPSHOT_CTE + """
SELECT count(*) AS n, avg(pow(rating - coalesce(list_dot_product(w, h), 0.0), 2)) AS mse,
       sqrt(avg(pow(rating - coalesce(list_dot_product(w, h), 0.0), 2))) AS rmse,
       count(*) FILTER (WHERE w IS NULL OR h IS NULL) AS n_cold
FROM holdout_ratings LEFT JOIN cw USING (user_id) LEFT JOIN ch USING (movie_id)"""


def per_user_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user error of the current model on the user's training ratings."""
    return scoring.per_user_error(training_ratings(spark, tables_dir), current(spark, tables_dir))


PER_USER_ERROR_SQL = SNAPSHOT_CTE + f""", {TRAINING}
SELECT user_id, count(*) AS n, avg(pow(rating - coalesce(list_dot_product(w, h), 0.0), 2)) AS mse,
       bool_or(w IS NOT NULL) AS has_vector
FROM t LEFT JOIN cw USING (user_id) LEFT JOIN ch USING (movie_id) GROUP BY user_id"""


def _rating_updates(spark, tables_dir, reg):
    ratings = training_ratings(spark, tables_dir)
    counts = rating_count_table(ratings) if reg else None
    return scoring.rating_updates(ratings, current(spark, tables_dir), counts, 0.01, reg, RANK, SEED)


def rating_updates_l2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One L2 SGD update per training rating from the current model (eps=0.01, lambda=1)."""
    return _rating_updates(spark, tables_dir, 1.0)


def rating_updates_nzsl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One unregularized SGD update per training rating from the current model (eps=0.01)."""
    return _rating_updates(spark, tables_dir, 0.0)


_UPDATES_BASE = SNAPSHOT_CTE + f""", {TRAINING},
nu AS (SELECT user_id, count(*) AS ni FROM t GROUP BY user_id),
nm AS (SELECT movie_id, count(*) AS nj FROM t GROUP BY movie_id),
a AS (SELECT user_id, movie_id, rating, coalesce(w, {SEEDED_W}) AS w, coalesce(h, {SEEDED_H}) AS h, ni, nj
      FROM t LEFT JOIN cw USING (user_id) LEFT JOIN ch USING (movie_id)
      LEFT JOIN nu USING (user_id) LEFT JOIN nm USING (movie_id)),
b AS (SELECT *, -2.0 * (rating - list_dot_product(w, h)) AS g FROM a)"""

RATING_UPDATES_L2_SQL = _UPDATES_BASE + """
SELECT user_id, movie_id, rating, g,
  list_transform(list_zip(w, h), lambda p: p[1] - 0.01 * (g * p[2] + 2.0 * 1.0 / ni * p[1])) AS w_new,
  list_transform(list_zip(w, h), lambda p: p[2] - 0.01 * (g * p[1] + 2.0 * 1.0 / nj * p[2])) AS h_new
FROM b"""

RATING_UPDATES_NZSL_SQL = _UPDATES_BASE + """
SELECT user_id, movie_id, rating, g,
  list_transform(list_zip(w, h), lambda p: p[1] - 0.01 * (g * p[2])) AS w_new,
  list_transform(list_zip(w, h), lambda p: p[2] - 0.01 * (g * p[1])) AS h_new
FROM b"""


def cold_start_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of score requests the current model cannot serve."""
    requests = load_table(spark, tables_dir, "score_requests", ["user_id", "movie_id", "requested_at"])
    return scoring.cold_start_coverage(requests, current(spark, tables_dir))


COLD_START_COVERAGE_SQL = SNAPSHOT_CTE + """
SELECT CAST(requested_at AS DATE) AS day, count(*) AS n_requests,
       count(*) FILTER (WHERE w IS NULL) AS n_unknown_user,
       count(*) FILTER (WHERE h IS NULL) AS n_unknown_movie,
       count(*) FILTER (WHERE w IS NULL AND h IS NULL) AS n_unknown_both
FROM score_requests LEFT JOIN cw USING (user_id) LEFT JOIN ch USING (movie_id) GROUP BY 1"""
