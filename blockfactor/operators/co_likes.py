"""Movies liked by the same users, without a trained model.

For every pair of movies this counts the users who like both.  Pairs are counted
in tables, never sent one by one: movies are dealt into blocks, and a task keeps
one row of counts for each movie of its block.  It gets the list of each user who
likes a movie of the block, and adds the list to the rows of those movies.  Users
are dealt into slices as well, so that no task reads all users of a popular movie.
A second pass adds up the slices of a block and picks the best of each row.

A task holds ``CELLS`` counts, or one for each movie if there are more movies.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfactor.operators.blocks import with_global_position
from blockfactor.session import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CELLS = 1 << 22
LIKES_PER_SLICE = 5_000_000
#: Movies whose number of likes travels in one row.
SIZES_TOGETHER = 65_536


def lists_of(column: pa.Array):
    """The lists of a column as numpy arrays."""
    values, ends = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [values[a:b] for a, b in zip(ends[:-1], ends[1:])]


def count_slices(n_movies: int, n_blocks: int):
    """Turn (block, liked) rows of one block and slice into rows of counts.

    Movie ``i`` is row ``i // n_blocks`` of block ``i % n_blocks``.
    """

    def run(batches):
        counts, block = None, None
        for batch in batches:
            for block, liked in zip(batch.column(0).to_pylist(), lists_of(batch.column(1))):
                if counts is None:
                    counts = np.zeros((-(-n_movies // n_blocks), n_movies), np.int32)
                own = liked[liked % n_blocks == block] // n_blocks
                counts[np.ix_(own, liked)] += 1  # no movie is twice in a list
        for row in [] if counts is None else np.flatnonzero(counts.any(axis=1)):
            others = np.flatnonzero(counts[row])
            yield pa.RecordBatch.from_pydict(
                {
                    "block": pa.array([block], pa.int32()),
                    "movie": pa.array([row * n_blocks + block], pa.int64()),
                    "others": pa.array([others], pa.list_(pa.int64())),
                    "n": pa.array([counts[row, others].astype(np.int64)], pa.list_(pa.int64())),
                }
            )

    return run


def best_of_rows(n_movies: int, top: int):
    """Add up the rows of counts of each movie and yield its best others.

    Rows come sorted by movie.  Those without a movie come first and hold the
    number of likes of every movie.
    """

    def best(movie, counts, sizes):
        counts[movie] = 0
        others = np.flatnonzero(counts)
        both = counts[others]
        share = both / (sizes[movie] + sizes[others] - both)
        first = np.lexsort((others, -share))[:top]
        ranks = np.arange(1, len(first) + 1, dtype=np.int32)
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(len(first), movie)), pa.array(ranks), pa.array(others[first]), pa.array(both[first]), pa.array(share[first])],
            ["movie", "rank", "other", "n_both", "share"],
        )

    def run(batches):
        sizes, counts, current = np.zeros(n_movies, np.int64), np.zeros(n_movies, np.int64), None
        for batch in batches:
            for movie, others, n in zip(batch.column(0).to_pylist(), lists_of(batch.column(1)), lists_of(batch.column(2))):
                if movie is None:
                    sizes[others] = n
                    continue
                if movie != current:
                    if current is not None:
                        yield best(current, counts, sizes)
                    counts[:] = 0
                    current = movie
                counts[others] += n
        if current is not None:
            yield best(current, counts, sizes)

    return run


def also_liked(
    likes: DataFrame, top: int = 10, cells: int = CELLS, likes_per_slice: int = LIKES_PER_SLICE
) -> DataFrame:
    """(movie_id, rank, other_id, n_both, share) from (user_id, movie_id) likes.

    ``share`` is the part of the users who like at least one of both movies that
    likes both.  Higher shares come first, equal ones by smaller id.  Repeated
    likes count once; movies that share no user are not listed.
    """
    likes = written(likes.select("user_id", "movie_id").distinct(), "likes")
    sizes = likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    # Places follow the ids, so that ties by place are ties by id.
    movies = written(with_global_position(sizes, ["movie_id"], "place").withColumn("place", F.col("place") - 1), "liked-movies")
    n_movies = movies.count()
    n_blocks = -(-n_movies // max(1, cells // max(1, n_movies))) or 1
    n_slices = 1 + likes.count() // likes_per_slice

    lists = likes.join(movies, "movie_id").groupBy("user_id").agg(F.collect_list("place").alias("liked"))
    blocks = F.array_distinct(F.transform("liked", lambda place: (place % n_blocks).cast("int")))
    dealt = lists.select("liked", F.pmod(F.xxhash64("user_id"), F.lit(n_slices)).alias("slice"), F.explode(blocks).alias("block"))
    counted = (
        dealt.repartitionById(n_blocks * n_slices, (F.col("block") * n_slices + F.col("slice")).cast("int"))
        .select("block", "liked")
        .mapInArrow(count_slices(n_movies, n_blocks), "block int, movie long, others array<long>, n array<long>")
    )
    packed = movies.groupBy(F.floor(F.col("place") / SIZES_TOGETHER)).agg(F.collect_list(F.struct("place", "n")).alias("sizes"))
    for_all = packed.select(
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
        F.lit(None).cast("long").alias("movie"),
        F.col("sizes.place").alias("others"),
        F.col("sizes.n").alias("n"),
    )
    found = (
        counted.union(for_all)
        .repartitionById(n_blocks, F.col("block"))
        .sortWithinPartitions(F.asc_nulls_first("movie"))
        .select("movie", "others", "n")
        .mapInArrow(best_of_rows(n_movies, top), "movie long, rank int, other long, n_both long, share double")
    )
    ids = movies.select("movie_id", "place")
    return (
        found.join(ids.withColumnRenamed("place", "movie"), "movie")
        .join(ids.select(F.col("movie_id").alias("other_id"), F.col("place").alias("other")), "other")
        .select("movie_id", "rank", "other_id", "n_both", "share")
    )
