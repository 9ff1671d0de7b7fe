"""Named training jobs over the rating tables of one folder.

Defaults follow the service's standard run: rank 8, 10 blocks, beta 0.6,
tau0 100, seed 42; one epoch is 10 steps.  Results are long rows
(side, id, dim, value) of the trained vectors unless stated otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfactor.jobs.model import current, last_run, snapshots
from blockfactor.operators.model import current_model
from blockfactor.operators.ratings import latest_rating_per_pair
from blockfactor.operators.scoring import mean_squared_error
from blockfactor.params import SGDParams
from blockfactor.plans import evaluation
from blockfactor.plans.export import export_fixed5
from blockfactor.plans.model_runs import publish
from blockfactor.plans.training import (
    fit,
    long_factors,
    rating_count_table,
    trace_frame,
    with_seeded_vectors,
)
from blockfactor.session import new_work_dir, written
from blockfactor.sources.tables import RATING_COLUMNS, load_table, training_ratings, training_rows

L2 = SGDParams(rank=8, num_blocks=10, num_steps=10, beta=0.6, reg=1.0, tau0=100.0, seed=42, loss="l2")
NZSL = L2.with_(reg=0.0, loss="nzsl")


def _fit_long(spark, tables_dir, params, **kw) -> DataFrame:
    res = fit(training_ratings(spark, tables_dir), params, **kw)
    return long_factors(res.factors)


def sgd_stratum_l2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One L2 step (stratum 0, n0 = 0) from the seeded start."""
    return _fit_long(spark, tables_dir, L2.with_(num_steps=1))


def sgd_stratum_nzsl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One unregularized step (stratum 0) from the seeded start."""
    return _fit_long(spark, tables_dir, NZSL.with_(num_steps=1))


def fit_l2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten L2 steps from the seeded start; the factor table is kept in the run folder."""
    return _fit_long(spark, tables_dir, L2)


def fit_nzsl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten unregularized steps from the seeded start."""
    return _fit_long(spark, tables_dir, NZSL)


def factorize_with_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unregularized training with the error after every step.

    Writes W and H in the five-decimal one-line-per-id layout and the trace
    as Parquet below a new run folder; returns the trace.
    """
    out = new_work_dir(spark, "factorize-trace")
    res = fit(training_ratings(spark, tables_dir), NZSL, trace=True, run_dir=os.path.join(out, "run"))
    export_fixed5(res.factors, os.path.join(out, "factors"), NZSL.rank)
    trace = trace_frame(spark, res.trace)
    trace.write.mode("overwrite").parquet(os.path.join(out, "trace"))
    return spark.read.parquet(os.path.join(out, "trace"))


def train_and_evaluate_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three L2 epochs; training and held-out error before and after each."""
    holdout = load_table(spark, tables_dir, "holdout_ratings", ["user_id", "movie_id", "rating"])
    return evaluation.train_and_evaluate(training_ratings(spark, tables_dir), holdout, L2, 3)


def resume_training(spark: SparkSession, tables_dir: str, stop_at: int = 4) -> DataFrame:
    """An L2 run stopped after ``stop_at`` steps and restarted from its run
    folder; the result equals an uninterrupted ten-step run."""
    ratings = training_ratings(spark, tables_dir)
    run_dir = new_work_dir(spark, "resume")
    fit(ratings, L2, run_dir=run_dir, stop_after=stop_at)
    res = fit(ratings, L2, run_dir=run_dir)
    return long_factors(res.factors)


def warm_start_training(spark: SparkSession, tables_dir: str, runs_dir: str | None = None) -> DataFrame:
    """Ten L2 steps starting from the saved model (seeded where it has no
    vector); the result is published as a new run in ``runs_dir``."""
    ratings = training_ratings(spark, tables_dir)
    saved = current(spark, tables_dir, runs_dir)
    counts = rating_count_table(ratings)
    seeded = with_seeded_vectors(counts, L2.rank, L2.seed)
    start = (
        counts.join(saved.select("side", "id", F.col("vec").alias("_saved")), ["side", "id"], "full")
        .join(seeded.select("side", "id", F.col("vec").alias("_seeded")), ["side", "id"], "left")
        .select("side", "id", "n", F.coalesce("_saved", "_seeded").alias("vec"))
    )
    res = fit(ratings, L2, start=start)
    publish(res.factors, runs_dir or new_work_dir(spark, "model-runs"), last_run(snapshots(spark, tables_dir, runs_dir)))
    return long_factors(res.factors)


def retrain_and_publish(spark: SparkSession, tables_dir: str, runs_dir: str | None = None) -> DataFrame:
    """Train a candidate on each pair's current rating, compare it with the served
    model on the held-out ratings, and publish it only if it predicts better.

    Pairs in the held-out table do not train.  The served model is that of the
    saved tables and of the runs published in ``runs_dir``.
    """
    runs_dir = runs_dir or new_work_dir(spark, "model-runs")
    holdout = load_table(spark, tables_dir, "holdout_ratings", ["user_id", "movie_id", "rating"])
    rated = training_rows(load_table(spark, tables_dir, "movie_ratings", RATING_COLUMNS))
    ratings = latest_rating_per_pair(rated.join(holdout, ["user_id", "movie_id"], "left_anti"))
    saved = snapshots(spark, tables_dir, runs_dir)
    models = {"candidate": fit(ratings, L2).factors, "served": written(current_model(saved, L2.rank), "served")}
    rows = {}
    for name, model in models.items():
        sizes = {r["side"]: r["count"] for r in model.groupBy("side").count().collect()}
        rows[name] = [sizes.get("W", 0), sizes.get("H", 0), mean_squared_error(holdout, model).first()["mse"]]
    errors = [rows[name][2] for name in ("candidate", "served")]
    better = errors[0] is not None and errors[0] < errors[1]
    if better:
        publish(models["candidate"], runs_dir, last_run(saved))
    return spark.createDataFrame(
        [(name, *row, (name == "candidate") == better) for name, row in rows.items()],
        "model string, n_users long, n_movies long, holdout_mse double, published boolean",
    )


def hyperparameter_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grid of rank (4, 8, 16) by lambda (0.1, 1), 20 steps each, ranked by held-out error."""
    holdout = load_table(spark, tables_dir, "holdout_ratings", ["user_id", "movie_id", "rating"])
    ratings = training_ratings(spark, tables_dir)
    return evaluation.grid_search(ratings, holdout, L2.with_(num_steps=20), (4, 8, 16), (0.1, 1.0))


def als_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out RMSE of a rank-8 alternating least squares baseline (10 sweeps)."""
    holdout = load_table(spark, tables_dir, "holdout_ratings", ["user_id", "movie_id", "rating"])
    return evaluation.als_holdout_rmse(training_ratings(spark, tables_dir), holdout)



def model_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the models trained up to each year's end on the ratings that later years loaded."""
    ratings = training_ratings(spark, tables_dir, ["loaded_at"]).withColumn("year", F.year("loaded_at"))
    return evaluation.staleness(ratings.drop("loaded_at"), L2)
