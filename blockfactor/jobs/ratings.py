"""Named jobs over the rating tables of one folder.

Each job takes ``(spark, tables_dir)``, reads the Parquet tables it needs
from that folder and returns a DataFrame.  The ``*_SQL`` constants state the
same result in plain SQL over views named after the tables; the tests run
them in DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfactor.operators import blocks, co_likes, core, scoring
from blockfactor.operators import ratings as rstats
from blockfactor.operators.rebalance import rebalance
from blockfactor.session import new_work_dir
from blockfactor.sources.tables import RATING_COLUMNS, load_table, training_ratings, training_rows

NUM_BLOCKS = 10
BETA = 0.6
TAU0 = 100.0

TRAINING_CTE = (
    "WITH t AS (SELECT * FROM movie_ratings WHERE rating IS NOT NULL AND isfinite(rating))"
)


def _training(spark, tables_dir, extra=()):
    return training_ratings(spark, tables_dir, extra)


def rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training rows per user and per movie: the N_i, N_j of the L2 penalty."""
    return rstats.rating_counts(_training(spark, tables_dir))


RATING_COUNTS_SQL = f"""{TRAINING_CTE}
SELECT 'user' AS side, user_id AS id, count(*) AS n FROM t GROUP BY user_id
UNION ALL
SELECT 'movie' AS side, movie_id AS id, count(*) AS n FROM t GROUP BY movie_id"""


def distinct_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users and movies that have training ratings."""
    return rstats.distinct_ids(_training(spark, tables_dir))


DISTINCT_IDS_SQL = f"""{TRAINING_CTE}
SELECT DISTINCT 'user' AS side, user_id AS id FROM t
UNION ALL
SELECT DISTINCT 'movie' AS side, movie_id AS id FROM t"""


def assign_blocks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every loaded rating (nulls and repeats too) with block and stratum, B=10."""
    return blocks.assign_blocks(load_table(spark, tables_dir, "movie_ratings"), NUM_BLOCKS)


ASSIGN_BLOCKS_SQL = """SELECT user_id, movie_id, rating, rated_on, loaded_at,
  CAST(((user_id % 10) + 10) % 10 AS INTEGER) AS block,
  CAST((((user_id - movie_id) % 10) + 10) % 10 AS INTEGER) AS stratum
FROM movie_ratings"""


def select_stratum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training ratings of stratum 3 of a 10-block schedule, with their block."""
    return blocks.select_stratum(_training(spark, tables_dir), NUM_BLOCKS, 3)


SELECT_STRATUM_SQL = f"""{TRAINING_CTE}
SELECT user_id, movie_id, rating, CAST(((user_id % 10) + 10) % 10 AS INTEGER) AS block
FROM t WHERE (((movie_id + 3) % 10) + 10) % 10 = ((user_id % 10) + 10) % 10"""


def update_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Updates per stratum and block in one epoch (100 rows) and each stratum's offset."""
    return blocks.update_counts(_training(spark, tables_dir), NUM_BLOCKS)


UPDATE_COUNTS_SQL = f"""{TRAINING_CTE},
g AS (SELECT CAST(s.range AS INTEGER) AS stratum, CAST(b.range AS INTEGER) AS block
      FROM range(10) s, range(10) b),
c AS (SELECT CAST((((user_id - movie_id) % 10) + 10) % 10 AS INTEGER) AS stratum,
             CAST(((user_id % 10) + 10) % 10 AS INTEGER) AS block, count(*) AS n
      FROM t GROUP BY ALL),
f AS (SELECT g.stratum, g.block, coalesce(c.n, 0) AS n FROM g LEFT JOIN c USING (stratum, block)),
o AS (SELECT stratum, coalesce(sum(sum(n)) OVER (ORDER BY stratum
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n0 FROM f GROUP BY stratum)
SELECT f.stratum, f.block, CAST(f.n AS BIGINT) AS n, CAST(o.n0 AS BIGINT) AS n0
FROM f JOIN o USING (stratum)"""


def learning_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-epoch step size of every training rating (B=10, beta=0.6, tau0=100)."""
    return blocks.learning_rates(_training(spark, tables_dir), NUM_BLOCKS, BETA, TAU0)


LEARNING_RATES_SQL = f"""{TRAINING_CTE},
r AS (SELECT user_id, movie_id, rating,
        CAST((((user_id - movie_id) % 10) + 10) % 10 AS INTEGER) AS stratum,
        CAST(((user_id % 10) + 10) % 10 AS INTEGER) AS block FROM t),
p AS (SELECT *, row_number() OVER (PARTITION BY stratum, block
        ORDER BY user_id, movie_id, rating) - 1 AS p FROM r),
o AS (SELECT stratum, coalesce(sum(count(*)) OVER (ORDER BY stratum
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS n0 FROM r GROUP BY stratum)
SELECT user_id, movie_id, rating, stratum, block, CAST(p AS BIGINT) AS p,
       pow(100.0 + n0 + p, -0.6) AS eps
FROM p JOIN o USING (stratum)"""


def block_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stratum: rows, the largest block and the skew max_block*B/n."""
    return blocks.block_skew_report(_training(spark, tables_dir), NUM_BLOCKS)


BLOCK_SKEW_REPORT_SQL = f"""{TRAINING_CTE},
g AS (SELECT CAST(s.range AS INTEGER) AS stratum, CAST(b.range AS INTEGER) AS block
      FROM range(10) s, range(10) b),
c AS (SELECT CAST((((user_id - movie_id) % 10) + 10) % 10 AS INTEGER) AS stratum,
             CAST(((user_id % 10) + 10) % 10 AS INTEGER) AS block, count(*) AS n
      FROM t GROUP BY ALL),
f AS (SELECT g.stratum, coalesce(c.n, 0) AS n FROM g LEFT JOIN c USING (stratum, block))
SELECT stratum, CAST(sum(n) AS BIGINT) AS n, CAST(max(n) AS BIGINT) AS max_block,
       CASE WHEN sum(n) > 0 THEN max(n) * 10.0 / sum(n) END AS skew
FROM f GROUP BY stratum"""


def block_rebalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labels for all users and movies under which no training block is much
    larger than it must be.

    The labels are written next to a table of each stratum's largest block
    before and after.
    """
    out = new_work_dir(spark, "relabelling")
    found = rebalance(_training(spark, tables_dir))
    found.strata.write.parquet(f"{out}/strata")
    found.labels.withColumn("num_blocks", F.lit(found.num_blocks)).write.parquet(f"{out}/labels")
    return spark.read.schema("side string, id long, label long, num_blocks int").parquet(f"{out}/labels")


def sort_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training ratings with their position in the order blocked SGD visits them."""
    return blocks.sort_ratings(_training(spark, tables_dir))


SORT_RATINGS_SQL = f"""{TRAINING_CTE}
SELECT user_id, movie_id, rating,
       CAST(row_number() OVER (ORDER BY user_id, movie_id, rating) AS BIGINT) AS pos
FROM t"""


def sparse_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """0-based coordinate form of the rating matrix, repeated cells summed."""
    return rstats.sparse_matrix(_training(spark, tables_dir))


SPARSE_MATRIX_SQL = f"""{TRAINING_CTE}
SELECT user_id - 1 AS row_idx, movie_id - 1 AS col_idx, sum(rating) AS value,
       count(*) AS n_obs,
       (SELECT max(user_id) FROM t) AS n_rows, (SELECT max(movie_id) FROM t) AS n_cols
FROM t GROUP BY user_id, movie_id"""


def duplicate_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User-movie cells with two or more training rows."""
    return rstats.duplicate_cells(_training(spark, tables_dir, ("rated_on", "loaded_at")))


DUPLICATE_CELLS_SQL = f"""{TRAINING_CTE},
d AS (SELECT user_id, movie_id, rating, rated_on, loaded_at, count(*) AS k FROM t GROUP BY ALL)
SELECT user_id, movie_id, CAST(sum(k) AS BIGINT) AS n_rows,
       CAST(count(DISTINCT rating) AS BIGINT) AS n_values,
       min(rating) AS min_rating, max(rating) AS max_rating,
       CAST(sum(k) - count(*) AS BIGINT) AS exact
FROM d GROUP BY user_id, movie_id HAVING sum(k) >= 2"""


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per catalog movie: ratings, distinct raters, mean and population variance."""
    movies = load_table(spark, tables_dir, "movies", ["movie_id", "title"])
    return rstats.movie_rating_stats(_training(spark, tables_dir), movies)


MOVIE_RATING_STATS_SQL = f"""{TRAINING_CTE},
s AS (SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS u,
             avg(rating) AS m, var_pop(rating) AS v FROM t GROUP BY movie_id)
SELECT movies.movie_id, movies.title, CAST(coalesce(s.n, 0) AS BIGINT) AS n_ratings,
       CAST(coalesce(s.u, 0) AS BIGINT) AS n_users, s.m AS mean_rating, s.v AS var_rating
FROM movies LEFT JOIN s USING (movie_id)"""


def user_activity_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: ratings, distinct movies, mean, first and last rating day."""
    return rstats.user_activity_stats(_training(spark, tables_dir, ("rated_on",)))


USER_ACTIVITY_STATS_SQL = f"""{TRAINING_CTE}
SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
       avg(rating) AS mean_rating, min(rated_on) AS first_rated_on, max(rated_on) AS last_rated_on
FROM t GROUP BY user_id"""


def rating_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per rating value over all loaded rows, 'NaN' and 'null' apart."""
    return rstats.rating_histogram(load_table(spark, tables_dir, "movie_ratings", ["rating"]))


RATING_HISTOGRAM_SQL = """SELECT CASE WHEN rating IS NULL THEN 'null'
            WHEN isnan(rating) THEN 'NaN'
            ELSE CAST(rating AS VARCHAR) END AS value,
       count(*) AS n_rows
FROM movie_ratings GROUP BY 1"""


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per load day: rows, rows more than 7 days late, undated rows, largest lag."""
    return rstats.late_arrival_report(
        load_table(spark, tables_dir, "movie_ratings", ["rated_on", "loaded_at"])
    )


LATE_ARRIVAL_REPORT_SQL = """SELECT CAST(loaded_at AS DATE) AS load_day, count(*) AS n_rows,
       count(*) FILTER (WHERE loaded_at > CAST(rated_on AS TIMESTAMP) + INTERVAL 7 DAY) AS n_late,
       count(*) FILTER (WHERE rated_on IS NULL) AS n_undated,
       CAST(max(datediff('day', rated_on, CAST(loaded_at AS DATE))) AS INTEGER) AS max_lag_days
FROM movie_ratings GROUP BY 1"""


def latest_rating_per_pair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current rating per user and movie: latest rating day, then load."""
    return rstats.latest_rating_per_pair(_training(spark, tables_dir, ("rated_on", "loaded_at")))


LATEST_RATING_PER_PAIR_SQL = f"""{TRAINING_CTE},
r AS (SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
        ORDER BY rated_on DESC NULLS LAST, loaded_at DESC, rating DESC) AS k FROM t)
SELECT user_id, movie_id, rating, rated_on, loaded_at FROM r WHERE k = 1"""


def daily_rating_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rating day: ratings, distinct users and movies, mean rating."""
    return rstats.daily_rating_volume(_training(spark, tables_dir, ("rated_on",)))


DAILY_RATING_VOLUME_SQL = f"""{TRAINING_CTE}
SELECT rated_on, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT movie_id) AS n_movies, avg(rating) AS mean_rating
FROM t WHERE rated_on IS NOT NULL GROUP BY rated_on"""


def popular_movies_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten most-rated catalog movies of each rating month."""
    movies = load_table(spark, tables_dir, "movies", ["movie_id", "title"])
    return rstats.popular_movies_by_month(_training(spark, tables_dir, ("rated_on",)), movies)


POPULAR_MOVIES_BY_MONTH_SQL = f"""{TRAINING_CTE},
c AS (SELECT strftime(rated_on, '%Y-%m') AS month, movie_id, count(*) AS n_ratings
      FROM t WHERE rated_on IS NOT NULL GROUP BY ALL),
r AS (SELECT c.*, movies.title, row_number() OVER (PARTITION BY month
        ORDER BY n_ratings DESC, movie_id) AS rank FROM c JOIN movies USING (movie_id))
SELECT month, CAST(rank AS INTEGER) AS rank, movie_id,
       regexp_replace(title, '^\\s+|\\s+$', '', 'g') AS title, n_ratings
FROM r WHERE rank <= 10"""


def holdout_overlap_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out rows also in training, rows of unseen users or movies, exact repeats."""
    holdout = load_table(spark, tables_dir, "holdout_ratings",
                         ["user_id", "movie_id", "rating", "rated_on"])
    return rstats.holdout_overlap_check(holdout, _training(spark, tables_dir))


HOLDOUT_OVERLAP_CHECK_SQL = f"""{TRAINING_CTE}
SELECT count(*) AS n_holdout,
  count(*) FILTER (WHERE (user_id, movie_id) IN (SELECT (user_id, movie_id) FROM t)) AS n_pairs_in_training,
  count(*) FILTER (WHERE user_id NOT IN (SELECT user_id FROM t)) AS n_new_users,
  count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM t)) AS n_new_movies,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM holdout_ratings)) AS n_exact_repeats
FROM holdout_ratings"""


def baseline_holdout_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out error of the global-mean and movie-mean predictors."""
    holdout = load_table(spark, tables_dir, "holdout_ratings", ["movie_id", "rating"])
    return scoring.baseline_holdout_error(_training(spark, tables_dir), holdout)


BASELINE_HOLDOUT_ERROR_SQL = f"""{TRAINING_CTE},
mu AS (SELECT avg(rating) AS mu FROM t),
mm AS (SELECT movie_id, avg(rating) AS m FROM t GROUP BY movie_id),
e AS (SELECT h.rating - mu.mu AS eg, h.rating - coalesce(mm.m, mu.mu) AS em
      FROM holdout_ratings h CROSS JOIN mu LEFT JOIN mm USING (movie_id))
SELECT 'global_mean' AS predictor, count(*) AS n, avg(eg * eg) AS mse, sqrt(avg(eg * eg)) AS rmse FROM e
UNION ALL
SELECT 'movie_mean' AS predictor, count(*) AS n, avg(em * em) AS mse, sqrt(avg(em * em)) AS rmse FROM e"""


def trainable_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training ratings whose users and movies all have eight others or more, as
    many as a vector has factors."""
    return core.trainable_core(training_rows(load_table(spark, tables_dir, "movie_ratings", RATING_COLUMNS)))


def also_liked_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten movies that the users who like a movie like as well, for every movie."""
    rated = training_rows(load_table(spark, tables_dir, "movie_ratings", ["user_id", "movie_id", "rating"]))
    return co_likes.also_liked(rated.where(F.col("rating") >= 4))


ALSO_LIKED_MOVIES_SQL = f"""{TRAINING_CTE},
l AS (SELECT DISTINCT user_id, movie_id FROM t WHERE rating >= 4),
n AS (SELECT movie_id, count(*) AS n FROM l GROUP BY movie_id),
b AS (SELECT x.movie_id, y.movie_id AS other_id, count(*) AS n_both
      FROM l x JOIN l y ON x.user_id = y.user_id AND x.movie_id <> y.movie_id GROUP BY ALL),
s AS (SELECT b.*, n_both / (p.n + q.n - n_both) AS share
      FROM b JOIN n p ON p.movie_id = b.movie_id JOIN n q ON q.movie_id = b.other_id),
r AS (SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY share DESC, other_id) AS rank FROM s)
SELECT movie_id, CAST(rank AS INTEGER) AS rank, other_id, n_both, share FROM r WHERE rank <= 10"""
