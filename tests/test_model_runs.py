"""Folded-in users, published runs and retraining."""

import numpy as np
import pytest
import serial_model
from pyspark.sql import functions as F

from blockfactor.jobs import model as model_jobs
from blockfactor.jobs import training as training_jobs
from blockfactor.operators.fold_in import fold_in
from blockfactor.operators.ratings import latest_rating_per_pair
from blockfactor.plans.model_runs import publish, published_runs, published_vectors
from blockfactor.sources.tables import RATING_COLUMNS, load_table, training_rows
from datapaths import tables

RATINGS = "user_id long, movie_id long, rating double"
VEC = "id long, vec array<double>"


def test_fold_in_equals_a_dense_solve(spark):
    rng = np.random.default_rng(1)
    movies = {j: rng.normal(size=3) for j in range(20)}
    rows = [(int(u), int(m), float(r)) for u, m, r in zip(rng.integers(0, 9, 200), rng.integers(0, 25, 200), rng.integers(1, 6, 200))]
    rows += rows[:20] + [(99, 24, 5.0)]
    vectors = spark.createDataFrame([(j, v.tolist()) for j, v in movies.items()], VEC)
    got = {r.user_id: r for r in fold_in(spark.createDataFrame(rows, RATINGS), vectors, 3, 0.5).collect()}
    for user in {u for u, _, _ in rows}:
        used = [(movies[m], r) for u, m, r in rows if u == user and m in movies]
        H, r = np.array([h for h, _ in used]).reshape(-1, 3), np.array([r for _, r in used])
        assert got[user].n == len(used)
        assert got[user].vec == pytest.approx(np.linalg.solve(H.T @ H + 0.5 * np.eye(3), H.T @ r).tolist() if used else [0.0] * 3)
    assert fold_in(spark.createDataFrame([], RATINGS), vectors, 3).collect() == []


def test_folded_users_are_served_and_others_stay(spark, scratch_dir):
    folder = tables("sf0.001")
    before = {(r.side, r.id): r.vec for r in model_jobs.current(spark, folder).collect()}
    folded = {("W", r.user_id): r.vec for r in model_jobs.fold_in_users(spark, folder, scratch_dir).collect()}
    after = {(r.side, r.id): r.vec for r in model_jobs.current(spark, folder, scratch_dir).collect()}
    assert folded and not folded.keys() & before.keys()
    assert after == before | folded
    # A second run finds nobody without a vector.
    assert model_jobs.fold_in_users(spark, folder, scratch_dir).collect() == []


def test_a_run_without_its_record_is_not_seen(spark, scratch_dir):
    rows = spark.createDataFrame([("W", 1, 2, [1.0]), ("H", 1, None, [2.0])], "side string, id long, n long, vec array<double>")
    assert published_vectors(spark, scratch_dir).collect() == []
    assert publish(rows, scratch_dir, 103) == 104
    # A job that stopped after it wrote its vectors.
    rows.write.parquet(f"{scratch_dir}/vectors/run_id=105")
    assert published_runs(spark, scratch_dir) == [104]
    assert sorted(map(tuple, published_vectors(spark, scratch_dir).collect())) == [("H", 1, 104, None, [2.0]), ("W", 1, 104, 2, [1.0])]
    assert publish(rows, scratch_dir) == 106


def test_retraining_publishes_a_better_model_only(spark, scratch_dir):
    folder = tables("sf0.001")
    holdout = [tuple(r) for r in load_table(spark, folder, "holdout_ratings", ["user_id", "movie_id", "rating"]).collect()]
    held = {r[:2] for r in holdout}
    current = latest_rating_per_pair(training_rows(load_table(spark, folder, "movie_ratings", RATING_COLUMNS)))
    rows = [(r.user_id, r.movie_id, r.rating) for r in current.collect() if (r.user_id, r.movie_id) not in held]
    W, H, _ = serial_model.train(rows, 8, 10, 10, 0.6, 1.0)
    served = {(r.side, r.id): r.vec for r in model_jobs.current(spark, folder).collect()}

    def mse(w, h):
        zero = [0.0] * 8
        return float(np.mean([(r - np.dot(w.get(u, zero), h.get(m, zero))) ** 2 for u, m, r in holdout]))

    sides = [{i: v for (s, i), v in served.items() if s == side} for side in "WH"]
    got = {r.model: r for r in training_jobs.retrain_and_publish(spark, folder, scratch_dir).collect()}
    errors = {"candidate": mse(W, H), "served": mse(*sides)}
    for name, (w, h) in {"candidate": (W, H), "served": sides}.items():
        assert (got[name].n_users, got[name].n_movies) == (len(w), len(h))
        assert got[name].holdout_mse == pytest.approx(errors[name])
    assert got["candidate"].published == (errors["candidate"] < errors["served"]) != got["served"].published
    assert bool(published_runs(spark, scratch_dir)) == got["candidate"].published

    # The same candidate is no better than itself, so a second run changes nothing.
    if got["candidate"].published:
        again = {r.model: r.published for r in training_jobs.retrain_and_publish(spark, folder, scratch_dir).collect()}
        assert again == {"candidate": False, "served": True}
        assert len(published_runs(spark, scratch_dir)) == 1


def test_warm_start_goes_on_from_the_saved_model(spark, scratch_dir):
    folder = tables("sf0.001")
    ratings = [tuple(r) for r in training_rows(load_table(spark, folder, "movie_ratings", ["user_id", "movie_id", "rating"])).collect()]
    saved = {(r.side, r.id): r.vec for r in model_jobs.current(spark, folder).collect()}
    W, H, _ = serial_model.train(ratings, 8, 10, 10, 0.6, 1.0, start=saved)
    training_jobs.warm_start_training(spark, folder, scratch_dir)
    got = {(r.side, r.id): r.vec for r in published_vectors(spark, scratch_dir).collect()}
    for side, vectors in (("W", W), ("H", H)):
        for key, vec in vectors.items():
            assert got[side, key] == pytest.approx(vec, abs=1e-9)
    assert got.keys() >= saved.keys()
    assert published_vectors(spark, scratch_dir).agg(F.min("run_id")).first()[0] == 104
