"""Factor model tables: saved snapshots, the current model and its layouts.

A snapshot row is ``(side, run_id, id, n, vec)`` with side 'W' for users and
'H' for movies.  A row is *usable* when its vector is present, of the
model's rank and finite.  The *current model* keeps, per side and id, the
usable row of the highest run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfactor.functions.vectors import (
    cosine,
    is_finite,
    is_usable_vector,
    norm,
    seeded_vector,
    sub_vectors,
    zero_vector,
)

MODEL_COLUMNS = ["side", "id", "run_id", "n", "vec"]


def snapshot_rows(user_vectors: DataFrame, movie_vectors: DataFrame) -> DataFrame:
    """Both saved vector tables as one (side, run_id, id, n, vec) table."""
    w = user_vectors.select(F.lit("W").alias("side"), "run_id", F.col("user_id").alias("id"), "n", "vec")
    h = movie_vectors.select(F.lit("H").alias("side"), "run_id", F.col("movie_id").alias("id"), "n", "vec")
    return w.unionByName(h)


def current_model(snapshots: DataFrame, rank: int = 8) -> DataFrame:
    """Upsert of saved runs: per (side, id) the usable row of the highest run.

    Later runs replace earlier vectors id by id; ids untouched by a later run
    keep their vector.  Exact repeats collapse.  The max over a struct led by
    run_id aggregates partially before the shuffle.
    """
    best = F.max(F.struct("run_id", "n", "vec")).alias("best")
    return (
        snapshots.where(is_usable_vector("vec", rank))
        .groupBy("side", "id")
        .agg(best)
        .select("side", "id", "best.run_id", "best.n", "best.vec")
    )


def snapshot_problems(snapshots: DataFrame, rank: int = 8) -> DataFrame:
    """Saved rows that cannot be used, with the first problem that applies:
    'null_vector', 'wrong_length', 'non_finite' or 'repeated'.

    Where the rows of one id and run differ, a problem of any of them counts.
    """
    v = F.col("vec")
    grouped = snapshots.groupBy("side", "run_id", "id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(v.isNull()).alias("any_null"),
        F.max(F.size(v) != F.lit(int(rank))).alias("any_length"),
        F.max(~F.forall(v, lambda x: is_finite(x))).alias("any_non_finite"),
    )
    problem = (
        F.when(F.col("any_null"), F.lit("null_vector"))
        .when(F.col("any_length"), F.lit("wrong_length"))
        .when(F.col("any_non_finite"), F.lit("non_finite"))
        .when(F.col("copies") > 1, F.lit("repeated"))
    )
    return (
        grouped.withColumn("problem", problem)
        .where(F.col("problem").isNotNull())
        .select("side", "run_id", "id", "problem", F.col("copies").cast("long"))
    )


def snapshot_history(snapshots: DataFrame, rank: int = 8) -> DataFrame:
    """Per (side, id): runs that saved a row, runs with a usable one, and the
    highest of these, which is the id's current run (null without any)."""
    usable = F.when(is_usable_vector("vec", rank), F.col("run_id"))
    return snapshots.groupBy("side", "id").agg(
        F.countDistinct("run_id").alias("n_saved"),
        F.countDistinct(usable).alias("n_usable"),
        F.max(usable).alias("current_run"),
    )


def norm_stats(snapshots: DataFrame, rank: int = 8) -> DataFrame:
    """Per (side, run): all rows, distinct ids with a usable row, mean and
    largest vector length among them."""
    per_id = snapshots.groupBy("side", "run_id", "id").agg(
        F.count(F.lit(1)).alias("k"),
        F.max(F.when(is_usable_vector("vec", rank), norm("vec"))).alias("len"),
    )
    return per_id.groupBy("side", "run_id").agg(
        F.sum("k").cast("long").alias("n_rows"),
        F.count("len").alias("n_usable"),
        F.avg("len").alias("mean_norm"),
        F.max("len").alias("max_norm"),
    )


def drift_between_runs(snapshots: DataFrame, run_a: int, run_b: int, rank: int = 8) -> DataFrame:
    """Distance and cosine between an id's usable vectors in two runs."""
    usable = snapshots.where(is_usable_vector("vec", rank))

    def one(run, name):
        return (
            usable.where(F.col("run_id") == F.lit(int(run)))
            .groupBy("side", "id")
            .agg(F.max("vec").alias(name))
        )

    both = one(run_a, "a").join(one(run_b, "b"), ["side", "id"])
    return both.select(
        "side",
        "id",
        norm(sub_vectors("a", "b")).alias("distance"),
        cosine("a", "b").alias("cosine"),
    )


def side_vectors(model: DataFrame, side: str) -> DataFrame:
    return model.where(F.col("side") == F.lit(side)).select("id", "vec")


def densify(vectors: DataFrame, rank: int) -> DataFrame:
    """(row_id, vec) for every id from 1 to the largest; zeros for gaps.

    ``vectors`` is (id, vec).  An id below 1 has no row and is an error.
    """
    bounds = vectors.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    if bounds["hi"] is None:
        return vectors.sparkSession.range(0).select(
            F.col("id").alias("row_id"), zero_vector(rank).alias("vec")
        )
    if bounds["lo"] < 1:
        raise ValueError(f"ids must be >= 1 for a dense matrix, found {bounds['lo']}")
    rows = vectors.sparkSession.range(1, int(bounds["hi"]) + 1).withColumnRenamed("id", "row_id")
    return rows.join(vectors.withColumnRenamed("id", "row_id"), "row_id", "left").select(
        "row_id", F.coalesce(F.col("vec"), zero_vector(rank)).alias("vec")
    )


def transpose_dense(dense: DataFrame, rank: int) -> DataFrame:
    """(factor, vals): one row per component d holding it for every row id.

    This is the factors-by-movies layout of H.  A row holds one value per
    movie id.
    """
    cells = dense.select("row_id", F.posexplode("vec").alias("factor", "value"))
    return cells.groupBy(F.col("factor").cast("int").alias("factor")).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("row_id", "value"))), lambda s: s["value"]
        ).alias("vals")
    )


def with_model_vectors(
    ratings: DataFrame, model: DataFrame, seed_missing: bool, rank: int, seed: int = 42
) -> DataFrame:
    """Attach ``w`` and ``h`` from ``model`` to each rating row.

    With ``seed_missing`` an id without a model vector gets its seeded start
    vector (flags ``w_seeded``/``h_seeded``); otherwise it stays null.
    """
    w = side_vectors(model, "W").select(F.col("id").alias("user_id"), F.col("vec").alias("_w"))
    h = side_vectors(model, "H").select(F.col("id").alias("movie_id"), F.col("vec").alias("_h"))
    joined = ratings.join(w, "user_id", "left").join(h, "movie_id", "left")
    if seed_missing:
        return joined.withColumns(
            {
                "w": F.coalesce("_w", seeded_vector("W", "user_id", rank, seed)),
                "h": F.coalesce("_h", seeded_vector("H", "movie_id", rank, seed)),
                "w_seeded": F.col("_w").isNull(),
                "h_seeded": F.col("_h").isNull(),
            }
        ).drop("_w", "_h")
    return joined.withColumnsRenamed({"_w": "w", "_h": "h"})
