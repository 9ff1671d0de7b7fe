"""Co-liked movies, the trainable core, changed lists and ageing models
against plain versions on small tables."""

import os
import random
from collections import Counter

import pytest

import serial_model
from blockfactor.jobs.recommend import files_to_recommendations
from blockfactor.operators.co_likes import also_liked
from blockfactor.operators.core import trainable_core
from blockfactor.operators.recommend import list_changes
from datapaths import tables


def plain_also_liked(pairs, top):
    fans = {}
    for user, movie in pairs:
        fans.setdefault(movie, set()).add(user)
    out = set()
    for a, users in fans.items():
        best = sorted((-len(users & fans[b]) / len(users | fans[b]), b) for b in fans if b != a and users & fans[b])
        out |= {(a, k + 1, b, len(users & fans[b]), -share) for k, (share, b) in enumerate(best[:top])}
    return out


@pytest.mark.parametrize("cells,per_slice", [(1, 50), (120, 100), (1 << 20, 10**6)])
def test_also_liked_in_blocks_and_slices(spark, cells, per_slice):
    pick = random.Random(1)
    pairs = [(pick.randrange(40), 5 + 7 * int(pick.random() ** 2 * 30)) for _ in range(300)]
    pairs += [(99, 5 + 7 * k) for k in range(30)] + [(98, 1000)]  # one user likes every movie
    got = also_liked(spark.createDataFrame(pairs + pairs[:50], "user_id long, movie_id long"), 4, cells, per_slice).collect()
    assert len(got) == len(set(got)) and {tuple(r) for r in got} == plain_also_liked(pairs, 4)


def test_also_liked_of_nothing(spark):
    assert also_liked(spark.createDataFrame([], "user_id long, movie_id long")).count() == 0


def plain_core(rows, least):
    while True:
        pairs = {r[:2] for r in rows}
        users, movies = Counter(u for u, _ in pairs), Counter(m for _, m in pairs)
        kept = [r for r in rows if users[r[0]] >= least and movies[r[1]] >= least]
        if len(kept) == len(rows):
            return kept
        rows = kept


def test_trainable_core(spark):
    pick = random.Random(2)
    rows = [(int(pick.random() ** 2 * 60), int(pick.random() ** 2 * 60), float(pick.randrange(5))) for _ in range(700)]
    rows += [(200 + k, 200 + k + d, 1.0) for k in range(12) for d in range(3)]  # a band that unravels from its ends
    frame = spark.createDataFrame(rows, "user_id long, movie_id long, rating double")
    core = trainable_core(frame, 3)
    expected = plain_core(rows, 3)
    assert 0 < len(expected) < len(rows)
    assert Counter(map(tuple, core.collect())) == Counter(expected)
    assert trainable_core(core, 3).count() == len(expected)
    assert trainable_core(frame, 50).count() == 0


def test_changes_turn_old_lists_into_new_ones(spark):
    old = {(1, 10): 1, (1, 11): 2, (1, 12): 3, (2, 10): 1}
    new = {(1, 11): 1, (1, 10): 2, (1, 12): 3, (3, 10): 1}
    frames = [spark.createDataFrame([(*k, r) for k, r in x.items()], "user_id long, movie_id long, rank int") for x in (old, new)]
    changes = {(r.user_id, r.movie_id): (r.old_rank, r.new_rank) for r in list_changes(*frames).collect()}
    assert changes == {(1, 10): (1, 2), (1, 11): (2, 1), (2, 10): (1, None), (3, 10): (None, 1)}


def test_files_become_lists_without_rated_movies(spark, scratch_dir):
    lists = files_to_recommendations(spark, tables(), os.path.join(scratch_dir, "out"))
    rows = lists.collect()
    assert len(rows) == len({(r.user_id, r.rank) for r in rows}) and {r.rank for r in rows} == set(range(1, 11))
    rated = spark.read.parquet(os.path.join(tables(), "movie_ratings.parquet"))
    assert lists.join(rated, ["user_id", "movie_id"], "left_semi").count() == 0
    runs = os.listdir(os.path.join(scratch_dir, "out", "runs", "published"))
    assert len([x for x in runs if x.isdigit()]) == 1
