"""Distributed SGD training over a B-by-B block schedule.

Plan of one run:

1. ``prepare_ratings``: tag every training rating with its user block
   ``pmod(user, B)`` and stratum ``pmod(user - movie, B)`` and keep the rows
   cached (memory and disk), sorted by stratum so that a step reads its own.
2. ``initial_factors``: one row per user ('W') and movie ('H') with its rating
   count and md5-seeded start vector.
3. For step t, stratum ``s = t mod B``: the vectors get block ``pmod(id, B)``
   (users) or ``pmod(id + s, B)`` (movies) and are merged with the stratum's
   ratings.  Each block is one partition, sorted so that the kernel can train
   it as a stream: a task never holds a block's ratings or user vectors.
4. Each step's factor table is written to the run folder below the shared
   checkpoint directory together with the updates so far.  That cuts lineage,
   survives executor loss and lets a stopped run resume at the next step.
5. If errors are asked for, those of all steps are added up from these tables
   at the end, in one pass over the ratings.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from functools import reduce

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blockfactor.functions.vectors import seeded_vector
from blockfactor.params import SGDParams
from blockfactor.plans.kernel import (
    ERROR_SCHEMA,
    FACTOR_COLUMNS,
    FACTOR_SCHEMA,
    MOVIE_VECTOR,
    RATING,
    STREAM_COLUMNS,
    USER_VECTOR,
    make_error_kernel,
    make_stream_kernel,
)
from blockfactor.session import new_work_dir

PROGRESS_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("stratum", T.IntegerType()),
        T.StructField("n_updates", T.LongType()),
        T.StructField("mse", T.DoubleType()),
    ]
)


#: Users whose ratings one task scores, and the least number of such groups.
USERS_PER_GROUP, LEAST_USER_GROUPS = 50_000, 12
#: Movie vectors, of all models, that a task holds while it adds up errors.
MOVIES_AT_ONCE = 500_000
#: Steps whose errors are added up in one pass over the ratings.
STEPS_PER_PASS = 16


def with_blocks(ratings: DataFrame, num_blocks: int) -> DataFrame:
    """Add ``block = pmod(user_id, B)`` and ``stratum = pmod(user_id - movie_id, B)``.

    A rating is trained in step t when ``stratum == t mod B``; equivalently
    ``pmod(movie_id + s, B) == pmod(user_id, B)``.
    """
    b = F.lit(int(num_blocks))
    return ratings.withColumns(
        {
            "block": F.pmod(F.col("user_id"), b).cast("int"),
            "stratum": F.pmod(F.col("user_id") - F.col("movie_id"), b).cast("int"),
        }
    )


def factor_blocks(factors: DataFrame, num_blocks: int, stratum: int) -> DataFrame:
    """Block of every factor row for one stratum."""
    b = F.lit(int(num_blocks))
    return factors.withColumn(
        "block",
        F.when(F.col("side") == "W", F.pmod(F.col("id"), b))
        .otherwise(F.pmod(F.col("id") + F.lit(int(stratum)), b))
        .cast("int"),
    )


@dataclass
class PreparedRatings:
    """Training ratings tagged with block and stratum, and cached."""

    df: DataFrame
    num_blocks: int
    stratum_counts: list = field(default_factory=list)

    @property
    def total(self) -> int:
        return int(sum(self.stratum_counts))

    def updates_before(self, step: int) -> int:
        """Updates made by steps 0..step-1 (the n0 of ``step``)."""
        b = self.num_blocks
        full, rest = divmod(int(step), b)
        return full * self.total + int(sum(self.stratum_counts[:rest]))

    def release(self) -> None:
        self.df.unpersist()


def prepare_ratings(ratings: DataFrame, num_blocks: int) -> PreparedRatings:
    """Tag and cache the training ratings.

    The rows stay in the partitions of their source.  The cache keeps the range
    of strata of each of its batches, so a step skips nearly all others.  The
    per-stratum counts (B numbers) set every step's step-size offset.
    """
    df = (
        with_blocks(ratings.select("user_id", "movie_id", "rating"), num_blocks)
        .sortWithinPartitions("stratum")
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    counts = {r["stratum"]: r["n"] for r in df.groupBy("stratum").agg(F.count(F.lit(1)).alias("n")).collect()}
    return PreparedRatings(df, int(num_blocks), [int(counts.get(s, 0)) for s in range(num_blocks)])


def rating_count_table(ratings: DataFrame) -> DataFrame:
    """(side, id, n): training rows per user ('W') and per movie ('H')."""
    users = ratings.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    movies = ratings.groupBy(F.col("movie_id").alias("id")).agg(F.count(F.lit(1)).alias("n"))
    return users.select(F.lit("W").alias("side"), "id", "n").unionByName(
        movies.select(F.lit("H").alias("side"), "id", "n")
    )


def with_seeded_vectors(counts: DataFrame, rank: int, seed: int) -> DataFrame:
    """Attach the md5-seeded start vector to (side, id, n) rows."""
    return counts.withColumn(
        "vec",
        F.when(F.col("side") == "W", seeded_vector("W", "id", rank, seed)).otherwise(
            seeded_vector("H", "id", rank, seed)
        ),
    ).select("side", "id", "n", "vec")


def initial_factors(ratings: DataFrame, rank: int, seed: int = 42) -> DataFrame:
    """Every user and movie with training rows: its rating count and start vector."""
    return with_seeded_vectors(rating_count_table(ratings), rank, seed)


def sgd_step(
    prepared: PreparedRatings, factors: DataFrame, settings: dict, step: int
) -> DataFrame:
    """One step: train stratum ``step mod B`` from ``factors``.

    ``factors`` is (model, side, id, n, vec) and ``settings`` maps each model
    number to (reg, beta, tau0).  Returns the full factor table after the
    step; vectors of ids without a rating in the stratum are carried over.
    """
    s = int(step) % prepared.num_blocks
    stream = training_stream(prepared.df.where(F.col("stratum") == s), factors, prepared.num_blocks, s)
    return stream.mapInArrow(make_stream_kernel(settings, prepared.updates_before(step)), FACTOR_SCHEMA)


def training_stream(ratings: DataFrame, factors: DataFrame, num_blocks: int, stratum: int) -> DataFrame:
    """The vectors and ratings of one stratum, block by block in training order.

    Block b is partition b.  It starts with the movie vectors; then each user's
    vectors come before the user's ratings, in ascending (movie_id, rating).
    """
    return block_stream(ratings, factor_blocks(factors, num_blocks, stratum), num_blocks)


def block_stream(ratings: DataFrame, factors: DataFrame, partitions: int | None, part=None) -> DataFrame:
    """Vectors and ratings that have a ``block``, sorted, each block whole in one partition.

    With ``partitions``, block b is partition b; otherwise small blocks share partitions.

    ``part`` is an optional number of each rating, which goes with it as ``n``.
    """
    is_user = F.col("side") == "W"
    none = F.lit(None)
    vectors = factors.select(
        "block",
        F.when(is_user, USER_VECTOR).otherwise(MOVIE_VECTOR).alias("kind"),
        F.when(is_user, F.col("id")).alias("user_id"),
        F.when(~is_user, F.col("id")).alias("movie_id"),
        none.cast("double").alias("rating"),
        "model",
        "n",
        "vec",
    )
    rated = ratings.select(
        "block",
        F.lit(RATING).alias("kind"),
        "user_id",
        "movie_id",
        "rating",
        none.cast("int").alias("model"),
        (none if part is None else part).cast("long").alias("n"),
        none.cast("array<double>").alias("vec"),
    )
    rows = vectors.union(rated)
    rows = rows.repartition("block") if partitions is None else rows.repartitionById(int(partitions), F.col("block"))
    # Movie vectors have no user and so come first.
    return (
        rows.sortWithinPartitions("block", F.asc_nulls_first("user_id"), "kind", "movie_id", "rating")
        .select(*STREAM_COLUMNS)
    )


def settings_of(params: SGDParams) -> tuple:
    return (params.effective_reg, float(params.beta), float(params.tau0))


def squared_errors(ratings: DataFrame, factors: DataFrame, part=None, movies_at_once: int = MOVIES_AT_ONCE) -> DataFrame:
    """(model, part, n, n_cold, sse): ratings, those with an id that the model lacks,
    and the sum of (rating - w.h)^2, per model and value of ``part``.

    Ids without a vector count as zero vectors.  Users are dealt into groups, and a
    task holds the movie vectors while the users of a group and their ratings stream
    past.  So ratings and user vectors move once, whatever the number of models.
    Only if there are more than ``movies_at_once`` movie vectors, they are dealt out too.
    """
    if "model" not in factors.columns:
        factors = factors.withColumn("model", F.lit(0))
    is_user = F.col("side") == "W"
    sizes = factors.groupBy("model").agg(F.count_if(is_user).alias("users"), F.count_if(~is_user).alias("movies")).collect()
    user_groups = max([LEAST_USER_GROUPS, *(-(-r["users"] // USERS_PER_GROUP) for r in sizes)])
    movie_groups = 1 + sum(r["movies"] for r in sizes) // int(movies_at_once)

    def group(col, groups):
        return F.pmod(F.xxhash64(col), F.lit(groups))

    def each(groups):
        return F.sequence(F.lit(0), F.lit(groups - 1)).cast("array<long>")

    own = group("id", F.when(is_user, user_groups).otherwise(movie_groups))
    others = F.when(is_user, each(movie_groups)).otherwise(each(user_groups))
    vectors = factors.withColumn("other", F.explode(others)).withColumn(
        "block", F.when(is_user, own * movie_groups + F.col("other")).otherwise(F.col("other") * movie_groups + own).cast("int")
    )
    rated = ratings.withColumn("block", (group("user_id", user_groups) * movie_groups + group("movie_id", movie_groups)).cast("int"))
    stream = block_stream(rated, vectors, user_groups * movie_groups, F.lit(0) if part is None else part)
    return stream.mapInArrow(make_error_kernel([r["model"] for r in sizes]), ERROR_SCHEMA).groupBy("model", "part").agg(
        *(F.sum(c).alias(c) for c in ("n", "n_cold", "sse"))
    )


def model_mse(ratings: DataFrame, factors: DataFrame) -> DataFrame:
    """One row (n, mse): mean of (rating - w.h)^2 over ``ratings``.

    Ids without a vector count as zero vectors.  Each rating row counts
    separately.
    """
    sums = squared_errors(ratings, factors)
    return sums.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), (F.sum("sse") / F.sum("n")).alias("mse"))


@dataclass
class FitResult:
    """Outcome of a run: ``factors`` is (side, id, n, vec) for a single model
    and (model, side, id, n, vec) for several."""

    factors: DataFrame
    steps_done: int
    n_updates: int
    run_dir: str
    trace: list = field(default_factory=list)


def _read_progress(spark: SparkSession, run_dir: str):
    try:
        rows = spark.read.schema(PROGRESS_SCHEMA).parquet(os.path.join(run_dir, "progress")).collect()
    except AnalysisException:
        return []
    latest = {}
    for r in rows:
        latest[r["step"]] = r
    return [latest[k] for k in sorted(latest)]


def completed_steps(spark: SparkSession, run_dir: str) -> list:
    """Steps whose factor table was committed in ``run_dir``, ascending.

    Spark writes ``_SUCCESS`` after all files of a table are in place.  A step
    without it was cut short and is computed again.
    """
    jvm = spark.sparkContext._jvm
    marks = jvm.org.apache.hadoop.fs.Path(os.path.join(run_dir, "factors", "step=*", "_SUCCESS"))
    found = marks.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marks) or []
    return sorted(int(x.getPath().getParent().getName().removeprefix("step=")) for x in found)


def _factors_path(run_dir: str, step: int) -> str:
    return os.path.join(run_dir, "factors", f"step={int(step):06d}")


def fit(
    ratings: DataFrame,
    params: SGDParams,
    start: DataFrame | None = None,
    run_dir: str | None = None,
    trace: bool = False,
    stop_after: int | None = None,
    prepared: PreparedRatings | None = None,
) -> FitResult:
    """Train ``params.num_steps`` steps of blocked SGD for one model.

    ratings     training rows (user_id, movie_id, rating).
    start       optional start model (side, id, n, vec); defaults to the
                seeded vectors of :func:`initial_factors`.
    run_dir     folder for per-step factor tables and progress; a run found
                there resumes after its last completed step.  Defaults to a
                new folder below ``spark.checkpoint.dir``.
    trace       compute the training MSE after every step (and before the
                first one) at the end, and store it in the progress table.
    stop_after  stop once this many steps are complete (an interrupted run;
                call again with the same ``run_dir`` to finish it).
    """
    res = fit_many(ratings, [params], [start] if start is not None else None, run_dir,
                   trace, stop_after, prepared)
    res.factors = res.factors.drop("model")
    return res


def fit_many(
    ratings: DataFrame,
    params_list: list,
    starts: list | None = None,
    run_dir: str | None = None,
    trace: bool = False,
    stop_after: int | None = None,
    prepared: PreparedRatings | None = None,
) -> FitResult:
    """Train several models on the same ratings and schedule in one pass.

    All models share ``num_blocks`` and ``num_steps``; rank, reg, beta, tau0,
    seed and loss may differ.  Model m is ``params_list[m]``.  With ``trace``
    the recorded error is that of model 0.
    """
    spark = ratings.sparkSession
    first = params_list[0]
    for p in params_list:
        if p.num_blocks != first.num_blocks or p.num_steps != first.num_steps:
            raise ValueError("models trained together need the same num_blocks and num_steps")
    settings = {m: settings_of(p) for m, p in enumerate(params_list)}
    run_dir = run_dir or new_work_dir(spark, "fit")
    own_prepared = prepared is None
    if own_prepared:
        prepared = prepare_ratings(ratings, first.num_blocks)

    done = completed_steps(spark, run_dir)
    if done:
        step0 = done[-1]
        factors = _read_factors(spark, run_dir, step0)
        recorded = factors.select("n_updates").first()
        if recorded is not None and recorded[0] != prepared.updates_before(step0):
            raise RuntimeError(f"run {run_dir} was made from different ratings")
        factors = factors.select(*FACTOR_COLUMNS)
        traced = {r["step"]: r.asDict() for r in _read_progress(spark, run_dir)} if trace else {}
        history = [
            traced.get(t, dict(step=t, stratum=None if t == 0 else (t - 1) % first.num_blocks,
                               n_updates=prepared.updates_before(t), mse=None))
            for t in done
        ]
    else:
        step0 = 0
        counts = rating_count_table(prepared.df)
        inits = []
        for m, p in enumerate(params_list):
            init = starts[m] if starts is not None and starts[m] is not None else with_seeded_vectors(
                counts, p.rank, p.seed)
            inits.append(init.select(F.lit(m).alias("model"), "side", "id", "n", "vec"))
        init_all = inits[0]
        for extra in inits[1:]:
            init_all = init_all.unionByName(extra)
        _write_factors(init_all, run_dir, 0, 0)
        factors = _read_factors(spark, run_dir, 0).select(*FACTOR_COLUMNS)
        history = [dict(step=0, stratum=None, n_updates=0, mse=None)]

    last = first.num_steps if stop_after is None else min(first.num_steps, int(stop_after))
    for step in range(step0, last):
        nxt = sgd_step(prepared, factors, settings, step)
        _write_factors(nxt, run_dir, step + 1, prepared.updates_before(step + 1))
        factors = _read_factors(spark, run_dir, step + 1).select(*FACTOR_COLUMNS)
        history.append(
            dict(
                step=step + 1,
                stratum=step % first.num_blocks,
                n_updates=prepared.updates_before(step + 1),
                mse=None,
            )
        )
    if trace:
        _add_errors(prepared.df, run_dir, history)

    steps_done = max(step0, last)
    n_updates = prepared.updates_before(steps_done)
    if own_prepared:
        prepared.release()
    return FitResult(factors, steps_done, n_updates, run_dir, history)


def _write_factors(factors: DataFrame, run_dir: str, step: int, n_updates: int) -> None:
    """Commit one step: its factor table together with the update count."""
    factors.select(*FACTOR_COLUMNS).withColumn("n_updates", F.lit(int(n_updates)).cast("long")).write.mode(
        "overwrite"
    ).parquet(_factors_path(run_dir, step))


def _read_factors(spark: SparkSession, run_dir: str, step: int) -> DataFrame:
    return spark.read.parquet(_factors_path(run_dir, step))


def step_errors(ratings: DataFrame, run_dir: str, steps: list) -> dict:
    """The mean squared error of model 0 over ``ratings`` after each of some steps of a run.

    The factors of many steps are scored in one pass, as so many models.
    """
    found = {}
    for k in range(0, len(steps), STEPS_PER_PASS):
        tables = [
            _read_factors(ratings.sparkSession, run_dir, t).where(F.col("model") == 0).select(F.lit(t).alias("model"), "side", "id", "n", "vec")
            for t in steps[k : k + STEPS_PER_PASS]
        ]
        sums = squared_errors(ratings, reduce(DataFrame.union, tables))
        found |= {r["model"]: r["sse"] / r["n"] for r in sums.collect()}
    return found


def _add_errors(ratings: DataFrame, run_dir: str, history: list) -> None:
    """Fill in and save the errors that ``history`` lacks."""
    missing = [rec for rec in history if rec["mse"] is None]
    errors = step_errors(ratings, run_dir, [rec["step"] for rec in missing])
    for rec in missing:
        rec["mse"] = errors[rec["step"]]
    if missing:
        trace_frame(ratings.sparkSession, missing).coalesce(1).write.mode("append").parquet(os.path.join(run_dir, "progress"))


def trace_frame(spark: SparkSession, history: list) -> DataFrame:
    """The error trace as a DataFrame (step, stratum, n_updates, mse)."""
    rows = [
        (int(r["step"]), r["stratum"], int(r["n_updates"]), r["mse"]) for r in history
    ]
    return spark.createDataFrame(rows, PROGRESS_SCHEMA)


def long_factors(factors: DataFrame, side_names=("W", "H")) -> DataFrame:
    """(side, id, dim, value): one row per vector component."""
    return factors.where(F.col("side").isin(*side_names)).select(
        "side", "id", F.posexplode("vec").alias("dim", "value")
    ).select("side", "id", F.col("dim").cast("int").alias("dim"), "value")
