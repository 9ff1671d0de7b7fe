"""Catalog scoring against brute force, and approximate summaries against
exact answers."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from blockfactor.jobs import approx as approx_jobs
from blockfactor.jobs import model as model_jobs
from blockfactor.operators import approx, recommend
from blockfactor.sources.tables import training_ratings
from datapaths import tables

VEC = "id long, vec array<double>"


def small_model(spark, seed=5, users=40, movies=30, rank=3):
    rng = np.random.default_rng(seed)
    u = [(i, rng.normal(size=rank).round(1).tolist()) for i in range(1, users + 1)]
    # Odd rows: a zero vector and two movies with identical vectors (ties).
    m = [(j, rng.normal(size=rank).round(1).tolist()) for j in range(1, movies + 1)]
    m[0] = (1, [0.0] * rank)
    m[5] = (6, list(m[4][1]))
    return spark.createDataFrame(u, VEC), spark.createDataFrame(m, VEC), dict(u), dict(m)


def score_in_order(w, h):
    """w.h summed component by component, so that ties do not depend on the processor."""
    total = 0.0
    for a, b in zip(w, h):
        total += a * b
    return total


def test_recommend_unrated_matches_brute_force(spark):
    users, movies, U, M = small_model(spark)
    rated = [(i, j) for i in U for j in M if (i * 7 + j) % 5 == 0]
    rated_df = spark.createDataFrame(rated + rated[:10], "user_id long, movie_id long")
    req = spark.createDataFrame([(i,) for i in list(U)[:25]] + [(999,)], "user_id long")
    got = recommend.recommend_unrated(req, users, movies, rated_df, 10)
    rated_set = set(rated)
    expected = []
    for i in list(U)[:25]:
        cands = [(-score_in_order(U[i], M[j]), j) for j in M if (i, j) not in rated_set]
        for rank, (neg, j) in enumerate(sorted(cands)[:10], 1):
            expected.append((i, rank, j, -neg))
    rows = sorted((r.user_id, r.rank, r.movie_id, r.score) for r in got.collect())
    assert [r[:3] for r in rows] == [e[:3] for e in sorted(expected)]
    assert [r[3] for r in rows] == pytest.approx([e[3] for e in sorted(expected)])


@pytest.mark.parametrize("first_blocks", [1, 100])
def test_matches_over_many_blocks_and_parts(spark, first_blocks):
    rng = np.random.default_rng(3)
    # Vectors of very different lengths, many of them equal, and a zero query.
    catalog = {j: (rng.integers(-2, 3, 3) * rng.choice([0.125, 1.0, 8.0])).tolist() for j in range(1, 300)}
    asked = {i: rng.integers(-2, 3, 3).astype(float).tolist() for i in range(1, 90)} | {90: [0.0] * 3, 91: [1.0, 0.0, 0.0]}
    skip = {i: sorted(rng.choice(299, rng.choice([0, 3, 120, 295]), replace=False).tolist()) for i in asked}
    queries = spark.createDataFrame([(i, v, skip[i]) for i, v in asked.items()], "qid long, vec array<double>, skip array<long>")
    got = recommend.top_matches(
        queries, spark.createDataFrame(list(catalog.items()), VEC), 5, block_rows=16, queries_per_part=20, first_blocks=first_blocks
    )
    want = []
    for i, v in asked.items():
        best = sorted((-sum(a * b for a, b in zip(v, h)), j) for j, h in catalog.items() if j not in skip[i])
        want += [(i, k + 1, j, -s) for k, (s, j) in enumerate(best[:5])]
    assert sorted(map(tuple, got.collect())) == sorted(want)


def test_short_vectors_are_skipped_by_their_bound():
    from blockfactor.operators.catalog_kernels import Matcher

    matcher = Matcher(np.array([1]), np.array([[1.0, 1.0]]), np.array([-np.inf]), [np.array([], int)], 1, False)
    matcher.see(np.array([7]), np.array([[3.0, 3.0]]))
    matcher._keep = None  # would fail if it were called
    matcher.see(np.array([8]), np.array([[1.0, 1.0]]))
    assert matcher.rows().to_pylist() == [{"qid": 1, "cid": 7, "score": 6.0}]


def test_recommendations_from_empty_tables(spark):
    users, movies, _, _ = small_model(spark)
    rated, asked = spark.createDataFrame([], "user_id long, movie_id long"), spark.createDataFrame([(1,)], "user_id long")
    assert recommend.recommend_unrated(asked, users, movies.limit(0), rated).collect() == []
    assert recommend.recommend_unrated(asked.limit(0), users, movies, rated).collect() == []


def test_similar_items(spark):
    users, movies, U, M = small_model(spark)
    got = {(r.movie_id, r.rank): (r.other_id, r.cosine) for r in recommend.similar_items(movies, 3).collect()}
    assert all(k[0] != 1 for k in got)
    for a in [j for j in M if any(M[j])]:
        cands = []
        for b in M:
            if b != a and any(M[b]):
                cos = np.dot(M[a], M[b]) / (np.linalg.norm(M[a]) * np.linalg.norm(M[b]))
                cands.append((-cos, b))
        for rank, (neg, b) in enumerate(sorted(cands)[:3], 1):
            assert got[(a, rank)][0] == b
            assert got[(a, rank)][1] == pytest.approx(-neg)


def test_approximate_summaries_within_bounds(spark):
    folder = tables("sf0.001")
    ratings = training_ratings(spark, folder)
    exact = {r.movie_id: r.n for r in ratings.groupBy("movie_id").agg(F.countDistinct("user_id").alias("n")).collect()}
    est = {r.movie_id: r.n_users_est for r in approx.distinct_raters(ratings).collect()}
    errs = [abs(est[m] - n) / n for m, n in exact.items()]
    assert max(errs) <= 0.15 and sum(e <= 0.05 for e in errs) >= 0.95 * len(errs)

    values = {}
    for r in ratings.select("movie_id", "rating").collect():
        values.setdefault(r.movie_id, []).append(r.rating)
    for r in approx.rating_quantiles(ratings).collect():
        vals = sorted(values[r.movie_id])
        n = len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90)):
            ks = [k for k, v in enumerate(vals, 1) if v == got]
            assert ks and min(abs(k - q * n) for k in ks) <= 0.01 * n + 1

    total = ratings.count()
    heavy = {r.movie_id: r.n_est for r in approx.heavy_hitters(ratings, 0.01).collect()}
    counts = {r.movie_id: r["count"] for r in ratings.groupBy("movie_id").count().collect()}
    assert set(heavy) == {m for m, c in counts.items() if c >= 0.01 * total}


def test_sampled_error_close_to_exact(spark):
    folder = tables("sf0.01")
    exact = model_jobs.reconstruction_error(spark, folder).first()["mse"]
    est = approx_jobs.sampled_reconstruction_error(spark, folder).first()
    assert est["n_sampled"] > 0
    assert est["mse_est"] == pytest.approx(exact, rel=0.02)


def test_all_sample_sizes_are_whole(spark):
    ratings = spark.createDataFrame(
        list(itertools.product(range(1, 11), range(1, 11), [3.0])), "user_id long, movie_id long, rating double"
    )
    model = spark.createDataFrame([], "side string, id long, run_id long, n long, vec array<double>")
    row = approx.sampled_mse(ratings, model, fraction=1.0).first()
    assert row["n_sampled"] == 100 and row["mse_est"] == pytest.approx(9.0)
