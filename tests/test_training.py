"""Blocked SGD against hand-computed values and a serial Python model."""

import os
import pytest
from pyspark.sql import functions as F

from blockfactor.params import SGDParams
from blockfactor.plans import training
from blockfactor.plans.training import (
    fit,
    fit_many,
    initial_factors,
    model_mse,
    prepare_ratings,
    rating_count_table,
    squared_errors,
    training_stream,
)
from blockfactor.sources.tables import training_ratings
from datapaths import tables
import serial_model

TINY = [(1, 1, 5.0), (1, 2, 3.0), (1, 3, 4.0), (2, 1, 4.0), (2, 3, 1.0), (4, 2, 2.0), (4, 5, 5.0)]
SCHEMA = "user_id long, movie_id long, rating double"


def constant_start(spark, rows, value=0.5, rank=2):
    counts = rating_count_table(spark.createDataFrame(rows, SCHEMA))
    return counts.withColumn("vec", F.array_repeat(F.lit(value), rank))


def vectors(res):
    return {(r.side, r.id): r.vec for r in res.factors.collect()}


@pytest.mark.parametrize(
    "steps,expected,mse",
    [
        (1, {("W", 1): 1.162662, ("W", 2): 0.5, ("W", 4): 0.6, ("H", 1): 0.9, ("H", 2): 0.6,
             ("H", 3): 1.012721, ("H", 5): 0.5}, 6.334595),
        (2, {("W", 1): 1.276040, ("W", 2): 0.698552, ("W", 4): 0.970842, ("H", 1): 1.116772,
             ("H", 2): 0.908575, ("H", 3): 0.711982, ("H", 5): 0.917685}, 3.745148),
    ],
)
def test_seven_ratings_by_hand(spark, steps, expected, mse):
    ratings = spark.createDataFrame(TINY, SCHEMA)
    params = SGDParams(rank=2, num_blocks=2, num_steps=steps, beta=0.5, reg=1.0, tau0=100.0)
    res = fit(ratings, params, start=constant_start(spark, TINY), trace=True)
    got = vectors(res)
    for key, value in expected.items():
        assert got[key] == pytest.approx([value, value], abs=1e-6)
    assert res.trace[0]["mse"] == pytest.approx(10.535714, abs=1e-6)
    assert res.trace[-1]["mse"] == pytest.approx(mse, abs=1e-6)
    assert res.n_updates == [3, 7][steps - 1]


def test_sf0001_matches_serial_model(spark):
    ratings = training_ratings(spark, tables("sf0.001"))
    rows = [(r.user_id, r.movie_id, r.rating) for r in ratings.collect()]
    params = SGDParams(rank=8, num_blocks=10, num_steps=12, beta=0.6, reg=1.0)
    res = fit(ratings, params, trace=True)
    W, H, trace = serial_model.train(rows, 8, 10, 12, 0.6, 1.0)
    got = vectors(res)
    for side, table in (("W", W), ("H", H)):
        for ident, vec in table.items():
            assert got[(side, ident)] == pytest.approx(vec, abs=1e-9)
    assert [t["mse"] for t in res.trace] == pytest.approx(trace, abs=1e-9)


def test_plain_squared_loss_matches_serial_model(spark):
    # Odd input: a repeated row and a re-rated cell, which train separately.
    rows = TINY + [(1, 1, 5.0), (1, 1, 2.0), (7, 9, 4.5)]
    ratings = spark.createDataFrame(rows, SCHEMA)
    params = SGDParams(rank=3, num_blocks=3, num_steps=5, beta=0.6, reg=0.0, loss="nzsl")
    res = fit(ratings, params)
    W, H, _ = serial_model.train(rows, 3, 3, 5, 0.6, 0.0)
    got = vectors(res)
    for side, table in (("W", W), ("H", H)):
        for ident, vec in table.items():
            assert got[(side, ident)] == pytest.approx(vec, abs=1e-12)


def test_result_ignores_input_partitioning(spark):
    ratings = training_ratings(spark, tables("sf0.001"))
    params = SGDParams(rank=4, num_blocks=4, num_steps=4, beta=0.6, reg=0.1)
    a = vectors(fit(ratings, params))
    b = vectors(fit(ratings.repartition(7).orderBy(F.rand(3)), params))
    assert a.keys() == b.keys()
    for k in a:
        assert a[k] == pytest.approx(b[k], abs=1e-12)


def test_resume_ignores_a_half_written_step(spark, scratch_dir):
    ratings = spark.createDataFrame([(i, j, float((i * j) % 5 + 1)) for i in range(8) for j in range(6)], "user_id long, movie_id long, rating double")
    params = SGDParams(rank=2, num_blocks=2, num_steps=3, beta=0.6, reg=0.1)
    whole = vectors(fit(ratings, params, run_dir=scratch_dir + "/whole"))
    fit(ratings, params, run_dir=scratch_dir + "/cut")
    last = os.path.join(scratch_dir, "cut", "factors", "step=000003")
    os.remove(os.path.join(last, "_SUCCESS"))  # written last, so a crash leaves it out
    os.remove(next(os.path.join(last, x) for x in sorted(os.listdir(last)) if x.startswith("part-")))
    assert vectors(fit(ratings, params, run_dir=scratch_dir + "/cut")) == whole


def test_resume_equals_uninterrupted_run(spark, scratch_dir):
    ratings = spark.createDataFrame(TINY * 3, SCHEMA)
    params = SGDParams(rank=2, num_blocks=2, num_steps=5, beta=0.5, reg=1.0)
    whole = vectors(fit(ratings, params))
    run_dir = scratch_dir + "/run"
    first = fit(ratings, params, run_dir=run_dir, stop_after=3)
    assert first.steps_done == 3
    resumed = fit(ratings, params, run_dir=run_dir)
    assert resumed.steps_done == 5
    assert vectors(resumed) == whole


def test_single_block_is_sequential_sgd(spark):
    ratings = spark.createDataFrame(TINY, SCHEMA)
    params = SGDParams(rank=2, num_blocks=1, num_steps=2, beta=0.5, reg=1.0)
    W, H, _ = serial_model.train(TINY, 2, 1, 2, 0.5, 1.0)
    got = vectors(fit(ratings, params))
    assert got[("W", 1)] == pytest.approx(W[1], abs=1e-12)


def test_more_blocks_than_ids_and_zero_steps(spark):
    ratings = spark.createDataFrame(TINY, SCHEMA)
    start = {(r.side, r.id): r.vec for r in initial_factors(ratings, 2).collect()}
    assert vectors(fit(ratings, SGDParams(rank=2, num_blocks=4, num_steps=0))) == start
    W, H, _ = serial_model.train(TINY, 2, 9, 9, 0.6, 1.0)
    got = vectors(fit(ratings, SGDParams(rank=2, num_blocks=9, num_steps=9)))
    assert got[("H", 5)] == pytest.approx(H[5], abs=1e-12)


def test_divergence_raises(spark):
    ratings = spark.createDataFrame([(u, m, 5.0) for u in range(1, 30) for m in range(1, 20)], SCHEMA)
    params = SGDParams(rank=100, num_blocks=2, num_steps=4, beta=0.1, reg=1.0)
    with pytest.raises(Exception, match="diverged"):
        fit(ratings, params)


def test_invalid_parameters():
    with pytest.raises(ValueError):
        SGDParams(num_blocks=0)
    with pytest.raises(ValueError):
        SGDParams(num_steps=-1)
    with pytest.raises(ValueError):
        SGDParams(loss="hinge")


def test_grid_models_equal_separate_runs(spark):
    ratings = spark.createDataFrame(TINY * 2, SCHEMA)
    base = SGDParams(rank=2, num_blocks=2, num_steps=3, beta=0.5, reg=1.0)
    grid = [base, base.with_(rank=3, reg=0.1)]
    together = fit_many(ratings, grid).factors
    for m, p in enumerate(grid):
        alone = vectors(fit(ratings, p))
        got = {(r.side, r.id): r.vec for r in together.where(F.col("model") == m).collect()}
        assert got == alone


def test_model_mse_counts_missing_vectors_as_zero(spark):
    ratings = spark.createDataFrame([(1, 1, 2.0), (3, 1, 4.0)], SCHEMA)
    factors = spark.createDataFrame(
        [("W", 1, 1, [1.0, 0.0]), ("H", 1, 2, [1.5, 2.0])], "side string, id long, n long, vec array<double>"
    )
    row = model_mse(ratings, factors).first()
    assert row["n"] == 2
    assert row["mse"] == pytest.approx(((2 - 1.5) ** 2 + 16) / 2)


def test_each_block_is_a_partition_of_its_own(spark):
    ratings = training_ratings(spark, tables("sf0.001"))
    prepared = prepare_ratings(ratings, 7)
    factors = initial_factors(ratings, 2).withColumn("model", F.lit(0))
    stream = training_stream(prepared.df.where("stratum = 3"), factors, 7, 3)
    found = stream.select("block", F.spark_partition_id().alias("part")).distinct().collect()
    assert sorted((r["block"], r["part"]) for r in found) == [(k, k) for k in range(7)]


def test_users_and_movies_that_span_batches(spark):
    ratings = training_ratings(spark, tables("sf0.001"))
    params = [SGDParams(rank=4, num_blocks=4, num_steps=4, reg=0.1), SGDParams(rank=3, num_blocks=4, num_steps=4, loss="nzsl")]
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    whole = fit_many(ratings, params).factors.collect()
    try:
        spark.conf.set(name, "5")
        cut = fit_many(ratings, params).factors.collect()
    finally:
        spark.conf.set(name, before)
    assert sorted(map(tuple, cut), key=lambda r: r[:3]) == sorted(map(tuple, whole), key=lambda r: r[:3])


def test_resumed_trace_computes_a_lost_error(spark, scratch_dir):
    ratings = spark.createDataFrame(TINY * 3, SCHEMA)
    params = SGDParams(rank=2, num_blocks=2, num_steps=2, beta=0.5, reg=1.0)
    whole = fit(ratings, params, trace=True).trace
    # A run that stopped after the factors of its first step, before any error was written.
    fit(ratings, params, run_dir=scratch_dir + "/run", stop_after=1)
    resumed = fit(ratings, params, run_dir=scratch_dir + "/run", trace=True).trace
    assert [t["mse"] for t in resumed] == pytest.approx([t["mse"] for t in whole])


def test_squared_errors_of_several_models_and_parts(spark):
    vectors = {(0, "W", 1): [1.0, 2.0], (0, "W", 12): [0.5, 0.5], (0, "H", 3): [2.0, 1.0], (1, "W", 1): [3.0], (1, "H", 4): [1.0]}
    factors = spark.createDataFrame([(*k, 1, v) for k, v in vectors.items()], "model int, side string, id long, n long, vec array<double>")
    rows = [(1, 3, 5.0, 2020), (1, 3, 5.0, 2020), (1, 4, 1.0, 2021), (12, 3, 2.0, 2021), (99, 3, 4.0, 2021)]
    ratings = spark.createDataFrame(rows, SCHEMA + ", year int")
    expected = {}
    for m in (0, 1):
        for u, i, r, year in rows:
            w, h = vectors.get((m, "W", u)), vectors.get((m, "H", i))
            score = sum(x * y for x, y in zip(w, h)) if w and h else 0.0
            n, cold, sse = expected.get((m, year), (0, 0, 0.0))
            expected[m, year] = (n + 1, cold + (not (w and h)), sse + (r - score) ** 2)
    sums = squared_errors(ratings, factors, F.col("year"))
    assert {(r.model, r.part): (r.n, r.n_cold, r.sse) for r in sums.collect()} == expected
    # Vectors meet the ratings by block, not by a join that copies them to each rating.
    assert "Join" not in sums._jdf.queryExecution().optimizedPlan().toString()


def test_errors_do_not_depend_on_groups_of_movies(spark):
    ratings = training_ratings(spark, tables("sf0.001"))
    factors = initial_factors(ratings, 3)
    (whole,), (dealt,) = (squared_errors(ratings, factors, movies_at_once=n).collect() for n in (500_000, 7))
    assert (whole.n, whole.n_cold, whole.sse) == (dealt.n, dealt.n_cold, pytest.approx(dealt.sse))


def test_errors_of_all_steps_take_one_pass(spark, monkeypatch):
    passes = []
    monkeypatch.setattr(training, "squared_errors", lambda *args: passes.append(1) or squared_errors(*args))
    params = SGDParams(rank=2, num_blocks=2, num_steps=4, beta=0.5, reg=1.0)
    res = fit(spark.createDataFrame(TINY, SCHEMA), params, trace=True)
    assert [t["step"] for t in res.trace if t["mse"] > 0] == [0, 1, 2, 3, 4]
    assert len(passes) == 1
