"""Vectors for users that training has not seen, from fixed movie vectors.

The vector w of a user minimises the sum of (r - w.h)^2 over the user's ratings
plus ``reg`` |w|^2.  It solves (sum of h h' + reg I) w = sum of r h.  Spark sums
both sides for each user, in part before the shuffle, so a user may have any
number of ratings.  Tasks then solve the small systems in batches.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def solve(rank: int, reg: float):
    """``mapInArrow`` function from the sums of (user_id, n, sums) to (user_id, n, vec)."""
    upper = np.triu_indices(rank)

    def run(batches):
        for batch in batches:
            size = batch.num_rows
            sums = batch.column(2).flatten().to_numpy(zero_copy_only=False).reshape(size, -1)
            left = np.zeros((size, rank, rank))
            left[:, upper[0], upper[1]] = left[:, upper[1], upper[0]] = sums[:, :-rank]
            left += reg * np.eye(rank)
            vectors = np.linalg.solve(left, sums[:, -rank:, None])
            cuts = pa.array(np.arange(size + 1, dtype=np.int32) * rank)
            lists = pa.ListArray.from_arrays(cuts, pa.array(vectors.ravel()))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), lists], ["user_id", "n", "vec"])

    return run


def fold_in(ratings: DataFrame, movie_vectors: DataFrame, rank: int, reg: float = 1.0) -> DataFrame:
    """(user_id, n, vec) of every user of ``ratings`` (user_id, movie_id, rating).

    ``movie_vectors`` is (id, vec).  ``n`` counts the ratings of movies that have
    a vector, repeats included; without any, the vector is zero.
    """
    h = movie_vectors.select(F.col("id").alias("movie_id"), F.col("vec").alias("h"))
    rated = ratings.select("user_id", "movie_id", "rating").join(h, "movie_id", "left")
    part = [F.get("h", F.lit(d)) for d in range(rank)]
    cells = [part[i] * part[j] for i in range(rank) for j in range(i, rank)]
    sums = [F.coalesce(F.sum(x), F.lit(0.0)) for x in cells + [F.col("rating") * x for x in part]]
    summed = rated.groupBy("user_id").agg(F.count("h").alias("n"), F.array(*sums).alias("sums"))
    return summed.mapInArrow(solve(rank, float(reg)), "user_id long, n long, vec array<double>")
