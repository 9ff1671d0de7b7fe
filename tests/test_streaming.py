"""Streaming jobs over arrival folders built here, including restarts."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from blockfactor.params import SGDParams
from blockfactor.streaming import jobs as streams

SCHEMA = streams.RATING_SCHEMA
T0 = dt.datetime(2020, 1, 1, 10, 0, 0)


def rows(day_offsets):
    out = []
    for i, (days_late, rating) in enumerate(day_offsets):
        rated_on = dt.date(2020, 1, 1) + dt.timedelta(days=i % 3)
        loaded = dt.datetime.combine(rated_on, dt.time(12)) + dt.timedelta(days=days_late)
        out.append((i % 4 + 1, i % 3 + 1, rating, rated_on, loaded))
    return out


def land(spark, root, batch, data):
    spark.createDataFrame(data, SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(root, f"arrival={batch:03d}")
    )


def test_ingest_once_across_batches_and_restarts(spark, scratch_dir):
    src, table, q, ck = (os.path.join(scratch_dir, x) for x in ("src", "table", "q", "ck"))
    first = rows([(0, 4.0), (0, 5.0), (1, None), (0, float("nan")), (2, 3.0)])
    land(spark, src, 0, first)
    land(spark, src, 1, first[:2] + [first[0]])  # a reloaded batch: exact repeats
    streams.ingest_ratings(spark, src, table, q, ck)
    land(spark, src, 2, [first[1], (9, 9, 2.0, dt.date(2020, 1, 5), dt.datetime(2020, 1, 5, 13))])
    out = streams.ingest_ratings(spark, src, table, q, ck)  # restart on the same checkpoint
    got = sorted(tuple(r) for r in out.collect())
    expected = sorted({r for r in first if r[2] is not None and r[2] == r[2]} |
                      {(9, 9, 2.0, dt.date(2020, 1, 5), dt.datetime(2020, 1, 5, 13))})
    assert got == expected
    assert spark.read.parquet(q).count() == 2


def test_rows_weeks_out_of_order_count(spark, scratch_dir):
    src = scratch_dir + "/src"
    new = (1, 1, 3.0, dt.date(2020, 3, 1), dt.datetime(2020, 3, 1, 10))
    old = (1, 1, 1.0, dt.date(2020, 1, 1), dt.datetime(2020, 1, 1, 10))
    land(spark, src, 0, [new])
    land(spark, src, 1, [old])
    land(spark, src, 2, [new, old])
    out = streams.ingest_ratings(spark, src, *(scratch_dir + x for x in ("/t", "/q", "/c1")))
    assert sorted(map(tuple, out.collect())) == sorted([new, old])
    days = streams.movie_daily_counts(spark, src, scratch_dir + "/d", scratch_dir + "/c2")
    assert sorted(map(tuple, days.collect())) == [(old[3], 1, 2, 0), (new[3], 1, 2, 0)]
    hours = streams.hourly_model_error(spark, src, model(spark), scratch_dir + "/h", scratch_dir + "/c3")
    assert sorted(map(tuple, hours.collect())) == [(old[4], 2, 1.0), (new[4], 2, 1.0)]


def test_replayed_batch_trains_once(spark, scratch_dir):
    """Without its commit record, the last batch runs again after a restart."""
    land(spark, scratch_dir + "/src", 0, rows([(0, 5.0)] * 6))
    start = model(spark).select("side", "id", "n", "vec")
    args = (spark, scratch_dir + "/src", start, scratch_dir + "/m", scratch_dir + "/ck", SGDParams(rank=2, num_blocks=2, num_steps=2, beta=0.6, reg=0.0))
    once = sorted(map(tuple, streams.incremental_sgd(*args).collect()))
    for name in ("0", ".0.crc"):
        if os.path.exists(f"{scratch_dir}/ck/commits/{name}"):
            os.remove(f"{scratch_dir}/ck/commits/{name}")
    assert sorted(map(tuple, streams.incremental_sgd(*args).collect())) == once


def test_daily_counts_match_batch_rule(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    data = rows([(0, 4.0), (5, 3.0), (1, 2.0), (30, 5.0), (3, 1.0), (0, 2.0), (10, 4.0), (0, None)])
    data.append((1, 1, 3.0, None, T0))
    for b, chunk in enumerate([data[:3], data[3:6], data[6:]]):
        land(spark, src, b, chunk)
    got = streams.movie_daily_counts(
        spark, src, scratch_dir + "/out", scratch_dir + "/ck"
    )
    batch = spark.createDataFrame(data, SCHEMA).where(F.col("rating").isNotNull() & F.col("rated_on").isNotNull())
    on_time = F.col("loaded_at") < F.col("rated_on").cast("timestamp_ntz") + F.expr("INTERVAL 4 DAYS")
    expected = batch.groupBy("rated_on", "movie_id").agg(
        F.count(F.when(on_time, 1)).alias("n_on_time"), F.count(F.when(~on_time, 1)).alias("n_late")
    )
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())


def test_a_closed_day_is_counted_once(spark, scratch_dir):
    src, out = scratch_dir + "/src", scratch_dir + "/out"
    day = dt.date(2020, 1, 1)

    def rating(user, days):
        return (user, 7, 3.0, day, dt.datetime(2020, 1, 1, 9) + dt.timedelta(days=days))

    def closed():
        return [(r.movie_id, r.n, r.batch) for r in streams.read_batches(spark, out + "/closed", "movie_id long, n long, batch int").collect()]

    land(spark, src, 0, [rating(1, 0), rating(2, 3)])
    streams.movie_daily_counts(spark, src, out, scratch_dir + "/ck")
    assert closed() == []  # more ratings may come in time
    land(spark, src, 1, [rating(3, 3), rating(4, 6)])
    streams.movie_daily_counts(spark, src, out, scratch_dir + "/ck")
    assert closed() == [(7, 3, 1)]
    # One more late rating, and one that was loaded in time but arrives after the close.
    land(spark, src, 2, [rating(5, 30), rating(6, 1)])
    days = streams.movie_daily_counts(spark, src, out, scratch_dir + "/ck")
    assert closed() == [(7, 3, 1)]
    assert [tuple(r) for r in days.collect()] == [(day, 7, 4, 2)]
    late = spark.read.parquet(out + "/late").select("user_id", "in_time").collect()
    assert sorted(map(tuple, late)) == [(4, False), (5, False), (6, True)]


def test_an_unreadable_batch_is_an_error(spark, scratch_dir):
    os.makedirs(scratch_dir + "/t/batch=0")
    with open(scratch_dir + "/t/batch=0/part-0.parquet", "w") as file:
        file.write("no table")
    assert streams.read_batches(spark, scratch_dir + "/none", "a long").collect() == []
    with pytest.raises(Exception, match="parquet"):
        streams.read_batches(spark, scratch_dir + "/t", "a long").collect()


def model(spark):
    return spark.createDataFrame(
        [("W", 1, 1, 1, [1.0, 0.0]), ("H", 1, 1, 1, [2.0, 1.0]), ("H", 2, 1, 1, [0.5, 0.5])],
        "side string, id long, run_id long, n long, vec array<double>",
    )


def test_hourly_error_and_request_scoring(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    data = [
        (1, 1, 3.0, dt.date(2020, 1, 1), dt.datetime(2020, 1, 1, 10, 5)),
        (1, 2, 1.0, dt.date(2020, 1, 1), dt.datetime(2020, 1, 1, 10, 50)),
        (7, 1, 2.0, dt.date(2020, 1, 1), dt.datetime(2020, 1, 1, 12, 0)),
    ]
    land(spark, src, 0, data[:2])
    land(spark, src, 1, data[2:])
    got = {r.hour_start: (r.n, r.mse) for r in streams.hourly_model_error(
        spark, src, model(spark), scratch_dir + "/out", scratch_dir + "/ck").collect()}
    assert got[dt.datetime(2020, 1, 1, 10)] == (2, pytest.approx(((3 - 2) ** 2 + (1 - 0.5) ** 2) / 2))
    assert got[dt.datetime(2020, 1, 1, 12)] == (1, pytest.approx(4.0))

    req_src = os.path.join(scratch_dir, "req")
    reqs = [(10, 1, 2, dt.datetime(2025, 1, 1)), (11, 5, 1, dt.datetime(2025, 1, 2))]
    spark.createDataFrame(reqs, streams.REQUEST_SCHEMA).write.parquet(req_src + "/a=0")
    out = streams.score_requests(spark, req_src, model(spark), scratch_dir + "/scores", scratch_dir + "/ck2")
    assert sorted(tuple(r) for r in out.collect()) == [(10, 1, 2, 0.5), (11, 5, 1, 0.0)]


def test_movie_files_picked_up_once(spark, scratch_dir):
    src = os.path.join(scratch_dir, "drop")
    os.makedirs(src)
    with open(os.path.join(src, "mv_1.txt"), "w") as fh:
        fh.write("1:\n1,5,2005-09-06\n2,4,2005-05-13\n")
    args = (spark, src, scratch_dir + "/t", scratch_dir + "/q", scratch_dir + "/ck")
    streams.ingest_movie_files(*args)
    with open(os.path.join(src, "mv_2.txt"), "w") as fh:
        fh.write("2:\r\n3,1,2005-01-01\r\n")
    got = sorted(tuple(r) for r in streams.ingest_movie_files(*args).collect())
    assert got == [("mv_1.txt", 2, 1, 1, 5.0), ("mv_1.txt", 3, 2, 1, 4.0), ("mv_2.txt", 2, 3, 2, 1.0)]


def test_many_small_movie_files_take_one_batch(spark, scratch_dir):
    os.makedirs(scratch_dir + "/drop")
    for i in range(1, 26):
        with open(f"{scratch_dir}/drop/mv_{i}.txt", "w") as fh:
            fh.write(f"{i}:\n1,5,2005-09-06\n")
    out = streams.ingest_movie_files(spark, scratch_dir + "/drop", *(scratch_dir + x for x in ("/t", "/q", "/ck")))
    assert sorted(r.movie_id for r in out.collect()) == list(range(1, 26))
    assert [x for x in os.listdir(scratch_dir + "/t") if x.startswith("batch=")] == ["batch=0"]


def test_incremental_sgd_updates_model(spark, scratch_dir):
    src = os.path.join(scratch_dir, "src")
    land(spark, src, 0, rows([(0, 5.0)] * 6))
    land(spark, src, 1, rows([(0, 1.0)] * 6))
    start = model(spark).select("side", "id", "n", "vec")
    params = SGDParams(rank=2, num_blocks=2, num_steps=2, beta=0.6, reg=0.0, loss="nzsl")
    out = streams.incremental_sgd(spark, src, start, scratch_dir + "/m", scratch_dir + "/ck", params)
    got = {(r.side, r.id): r.vec for r in out.collect()}
    assert ("W", 4) in got and ("H", 3) in got
    assert got[("W", 1)] != [1.0, 0.0]
    assert all(len(v) == 2 for v in got.values())
