"""Structured Streaming jobs of the rating service.

Every job reads a folder that receives new files, keeps its progress in a
checkpoint folder and writes through ``foreachBatch`` into per-batch
folders (``batch=<id>``) with overwrite.  A micro-batch that is replayed
after a failure or restart rewrites exactly its own folder, so sinks hold
each input once.  Aggregations write the partial sums of each batch, and the
readers add them up, so a row counts however late it arrives.

``run_available`` drives a query over everything that has arrived (the
``availableNow`` trigger) and returns when it is done.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfactor.functions.text import where_parsed
from blockfactor.functions.vectors import dot, is_finite
from blockfactor.operators.model import side_vectors
from blockfactor.params import SGDParams
from blockfactor.plans.training import fit, with_seeded_vectors
from blockfactor.session import hadoop_path
from blockfactor.sources.movie_files import classify_movie_content

RATING_SCHEMA = "user_id long, movie_id long, rating double, rated_on date, loaded_at timestamp_ntz"
REQUEST_SCHEMA = "request_id long, user_id long, movie_id long, requested_at timestamp_ntz"


def run_available(query_builder, checkpoint: str):
    """Start a streaming write over all available input and wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def _batch_writer(outputs: dict):
    """foreachBatch function writing named frames to ``<path>/batch=<id>``.

    ``outputs`` maps a path to a function of the batch DataFrame.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        for path, make in outputs.items():
            make(batch).write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    return write


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by a batch writer (empty when nothing arrived)."""
    files, folder = hadoop_path(spark, path)
    if not files.exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def ingest_ratings(
    spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
    max_files: int = 1,
) -> DataFrame:
    """Append each usable rating row once to ``table``; rows with a null or
    non-finite rating go to ``quarantine``.

    A repeat equals an earlier row in all five columns.  Repeats are dropped
    within the batch and against the rows that other batches have stored for
    the same load times, at any distance in time.
    """
    stream = (
        spark.readStream.schema(RATING_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(source)
    )
    usable = F.col("rating").isNotNull() & is_finite(F.col("rating"))

    columns = ["user_id", "movie_id", "rating", "rated_on", "loaded_at"]

    def write(batch: DataFrame, batch_id: int) -> None:
        first, last = batch.agg(F.min("loaded_at"), F.max("loaded_at")).first()
        for path, wanted in ((table, usable), (quarantine, ~usable)):
            rows = batch.where(wanted).select(*columns).distinct()
            stored = read_batches(batch.sparkSession, path, RATING_SCHEMA + ", batch int").where(
                (F.col("batch") < batch_id) & F.col("loaded_at").between(F.lit(first), F.lit(last))
            )
            same = [rows[c].eqNullSafe(stored[c]) for c in columns]
            rows.join(stored, same, "left_anti").write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    run_available(stream.writeStream.foreachBatch(write), checkpoint)
    return read_batches(spark, table, RATING_SCHEMA + ", batch int").drop("batch")


def movie_daily_counts(
    spark: SparkSession, source: str, out: str, checkpoint: str, grace_days: int = 4, max_files: int = 1,
) -> DataFrame:
    """Per (rated_on, movie_id): ratings loaded before ``rated_on + grace_days``
    (on time) and the others (late).

    A day closes when the stream has seen a load from after its grace days.  Its
    on-time counts then go to ``out/closed``, once.  Ratings loaded too late, and
    those that arrive after their day has closed, go to ``out/late`` with a mark of
    which it was.  They never change a closed count; the returned table adds them up.
    """
    open_counts, closed_counts, late_rows, ledger = (f"{out}/{x}" for x in ("open", "closed", "late", "ledger"))
    count_schema = "rated_on date, movie_id long, n long, batch int"
    stream = (
        spark.readStream.schema(RATING_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(source)
        .where(F.col("rating").isNotNull() & is_finite(F.col("rating")) & F.col("rated_on").isNotNull())
    )
    closes = F.col("rated_on").cast("timestamp_ntz") + F.make_dt_interval(F.lit(int(grace_days)))
    in_time = F.col("loaded_at") < closes

    def seen_before(session: SparkSession, batch_id: int):
        """The latest load time of all earlier batches."""
        kept = read_batches(session, ledger, "seen timestamp_ntz, batch int")
        return kept.where(F.col("batch") < batch_id).agg(F.max("seen")).first()[0]

    def write(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession

        def save(rows: DataFrame, path: str) -> None:
            rows.write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

        before = seen_before(session, batch_id)
        latest = batch.agg(F.max("loaded_at")).first()[0]
        seen = max((x for x in (before, latest) if x is not None), default=None)
        still_open = F.lit(True) if before is None else closes > F.lit(before)
        counted = in_time & still_open
        save(batch.where(counted).groupBy("rated_on", "movie_id").agg(F.count(F.lit(1)).alias("n")), open_counts)
        save(batch.where(~counted).withColumn("in_time", in_time), late_rows)
        parts = read_batches(session, open_counts, count_schema).where(F.col("batch") <= batch_id)
        done = parts.where(still_open & (closes <= F.lit(seen))).groupBy("rated_on", "movie_id")
        save(done.agg(F.sum("n").alias("n")), closed_counts)
        # Written last: a batch that was cut short starts again from the same state.
        save(session.createDataFrame([(seen,)], "seen timestamp_ntz"), ledger)

    run_available(stream.writeStream.foreachBatch(write), checkpoint)
    seen = seen_before(spark, 1 << 31)
    waiting = read_batches(spark, open_counts, count_schema)
    if seen is not None:
        waiting = waiting.where(closes > F.lit(seen))
    none = F.lit(0).cast("long")
    on_time = read_batches(spark, closed_counts, count_schema).union(waiting).select(
        "rated_on", "movie_id", F.col("n").alias("n_on_time"), none.alias("n_late")
    )
    late = read_batches(spark, late_rows, RATING_SCHEMA + ", in_time boolean, batch int").select(
        "rated_on", "movie_id", F.col("in_time").cast("long"), (~F.col("in_time")).cast("long")
    )
    return on_time.union(late).groupBy("rated_on", "movie_id").agg(
        F.sum("n_on_time").alias("n_on_time"), F.sum("n_late").alias("n_late")
    )


def hourly_model_error(
    spark: SparkSession, source: str, model: DataFrame, out: str, checkpoint: str,
    max_files: int = 1,
) -> DataFrame:
    """Per hour of arrival: ratings and the model's mean squared error.

    The model is a static table joined to every micro-batch.
    """
    w = side_vectors(model, "W").select(F.col("id").alias("user_id"), F.col("vec").alias("w"))
    h = side_vectors(model, "H").select(F.col("id").alias("movie_id"), F.col("vec").alias("h"))
    stream = (
        spark.readStream.schema(RATING_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(source)
        .where(F.col("rating").isNotNull() & is_finite(F.col("rating")))
    )
    err = F.col("rating") - F.coalesce(dot("w", "h"), F.lit(0.0))
    scored = stream.join(w, "user_id", "left").join(h, "movie_id", "left").select(
        F.date_trunc("hour", "loaded_at").cast("timestamp_ntz").alias("hour_start"), (err * err).alias("se")
    )

    def add_up(batch: DataFrame) -> DataFrame:
        return batch.groupBy("hour_start").agg(F.count(F.lit(1)).alias("n"), F.sum("se").alias("sse"))

    run_available(scored.writeStream.foreachBatch(_batch_writer({out: add_up})), checkpoint)
    parts = read_batches(spark, out, "hour_start timestamp_ntz, n long, sse double, batch int")
    return parts.groupBy("hour_start").agg(F.sum("n").alias("n"), (F.sum("sse") / F.sum("n")).alias("mse"))


def score_requests(
    spark: SparkSession, source: str, model: DataFrame, out: str, checkpoint: str, max_files: int = 1,
) -> DataFrame:
    """Score each arriving request once with the (static) current model."""
    w = side_vectors(model, "W").select(F.col("id").alias("user_id"), F.col("vec").alias("w"))
    h = side_vectors(model, "H").select(F.col("id").alias("movie_id"), F.col("vec").alias("h"))
    stream = spark.readStream.schema(REQUEST_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(source)
    scored = stream.join(w, "user_id", "left").join(h, "movie_id", "left").select(
        "request_id", "user_id", "movie_id", F.coalesce(dot("w", "h"), F.lit(0.0)).alias("score")
    )
    run_available(scored.writeStream.foreachBatch(_batch_writer({out: lambda b: b})), checkpoint)
    return read_batches(
        spark, out, "request_id long, user_id long, movie_id long, score double, batch int"
    ).drop("batch")


def ingest_movie_files(
    spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str, max_bytes: int = 256 << 20,
) -> DataFrame:
    """Pick up movie files as they land; append their good lines' triples
    and quarantine bad lines.  The file source records processed files in
    the checkpoint, so each file is read once across restarts.

    A batch takes files up to ``max_bytes``, so many small files need few batches."""
    root = re.escape(source.rstrip("/"))
    files = (
        spark.readStream.option("maxBytesPerTrigger", max_bytes)
        .option("recursiveFileLookup", "true").text(source, wholetext=True)
        .select(
            F.regexp_extract(F.col("_metadata.file_path"), rf"^.*?{root}/(.*)$", 1).alias("file_name"),
            F.col("value").alias("content"),
        )
    )

    def triples(batch):
        return where_parsed(classify_movie_content(batch), F.col("kind") == "good").select(
            "file_name", F.col("line_no").cast("int").alias("line_no"), "user_id", "movie_id", "rating"
        )

    def bad(batch):
        return where_parsed(classify_movie_content(batch), F.col("kind") == "bad").select(
            "file_name", F.col("line_no").cast("int").alias("line_no"), "line", "reason"
        )

    run_available(files.writeStream.foreachBatch(_batch_writer({table: triples, quarantine: bad})), checkpoint)
    return read_batches(
        spark, table, "file_name string, line_no int, user_id long, movie_id long, rating double, batch int"
    ).drop("batch")


def incremental_sgd(
    spark: SparkSession, source: str, start_model: DataFrame, model_dir: str, checkpoint: str,
    params: SGDParams, max_files: int = 1,
) -> DataFrame:
    """Keep a model current with one SGD update per arriving rating.

    Each micro-batch's usable ratings are trained for one epoch of the
    blocked schedule from the model left by the previous batch (the saved
    current model for the first); ids new to the model start seeded.  The
    model after batch b is written to ``model_dir/batch=b``.
    """
    stream = (
        spark.readStream.schema(RATING_SCHEMA).option("maxFilesPerTrigger", max_files).parquet(source)
        .where(F.col("rating").isNotNull() & is_finite(F.col("rating")))
        .select("user_id", "movie_id", "rating")
    )
    start_path = model_dir.rstrip("/") + "-start"
    start_model.select("side", "id", "n", "vec").write.mode("overwrite").parquet(start_path)

    def train(batch: DataFrame, batch_id: int) -> None:
        # The model of the batch before, never this batch's own: a replay starts
        # from where the first attempt did.
        prior = spark.read.parquet(os.path.join(model_dir, f"batch={batch_id - 1}") if batch_id else start_path)
        counts = batch.groupBy(F.col("user_id").alias("id")).agg(F.count(F.lit(1)).alias("n_new")).select(
            F.lit("W").alias("side"), "id", "n_new"
        ).unionByName(
            batch.groupBy(F.col("movie_id").alias("id")).agg(F.count(F.lit(1)).alias("n_new")).select(
                F.lit("H").alias("side"), "id", "n_new"
            )
        )
        seeded = with_seeded_vectors(counts.withColumnRenamed("n_new", "n"), params.rank, params.seed)
        start = (
            counts.join(prior.select("side", "id", F.col("n").alias("n_old"), F.col("vec").alias("_p")),
                        ["side", "id"], "full")
            .join(seeded.select("side", "id", F.col("vec").alias("_s")), ["side", "id"], "left")
            .select(
                "side", "id",
                (F.coalesce("n_old", F.lit(0)) + F.coalesce("n_new", F.lit(0))).alias("n"),
                F.coalesce("_p", "_s").alias("vec"),
            )
        )
        res = fit(batch, params.with_(num_steps=params.num_blocks), start=start)
        res.factors.write.mode("overwrite").parquet(os.path.join(model_dir, f"batch={batch_id}"))

    run_available(stream.writeStream.foreachBatch(train), checkpoint)
    models = read_batches(spark, model_dir, "side string, id long, n long, vec array<double>, batch int")
    last = models.agg(F.max("batch")).first()[0]
    return models.where(F.col("batch") == last).drop("batch")
