"""Published training runs: vectors that scoring uses from one moment to the next.

A run's vectors are written first, below ``vectors/run_id=N``.  An empty file
``published/N`` makes them visible, and creating it is one atomic step.  Readers
only see runs that have this record, so a run that crashed, or that nobody chose
to publish, leaves the served model as it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfactor.operators.model import MODEL_COLUMNS
from blockfactor.session import hadoop_path

RUN_SCHEMA = "side string, id long, n long, vec array<double>, saved_at timestamp_ntz, run_id long"


def _numbers(spark: SparkSession, folder: str, prefix: str = "") -> list[int]:
    files, path = hadoop_path(spark, folder)
    if not files.exists(path):
        return []
    names = [x.getPath().getName().removeprefix(prefix) for x in files.listStatus(path)]
    return sorted(int(x) for x in names if x.isdigit())


def published_runs(spark: SparkSession, runs_dir: str) -> list[int]:
    return _numbers(spark, f"{runs_dir}/published")


def published_vectors(spark: SparkSession, runs_dir: str) -> DataFrame:
    """Snapshot rows (side, id, run_id, n, vec) of all published runs."""
    paths = [f"{runs_dir}/vectors/run_id={run}" for run in published_runs(spark, runs_dir)]
    if not paths:
        return spark.createDataFrame([], RUN_SCHEMA).select(*MODEL_COLUMNS)
    reader = spark.read.schema(RUN_SCHEMA).option("basePath", f"{runs_dir}/vectors")
    return reader.parquet(*paths).select(*MODEL_COLUMNS)


def publish(vectors: DataFrame, runs_dir: str, after_run: int = 0) -> int:
    """Save (side, id, n, vec) as a new run and publish it; returns its number.

    The number is above ``after_run`` and above those of all runs in the
    folder, also unpublished ones.  Of two jobs that choose the same number at
    once, one fails.
    """
    spark = vectors.sparkSession
    run = 1 + max([after_run, *_numbers(spark, f"{runs_dir}/vectors", "run_id=")])
    rows = vectors.select("side", "id", "n", "vec", F.current_timestamp().cast("timestamp_ntz").alias("saved_at"))
    rows.write.parquet(f"{runs_dir}/vectors/run_id={run}")
    files, record = hadoop_path(spark, f"{runs_dir}/published/{run}")
    files.mkdirs(record.getParent())
    if not files.createNewFile(record):
        raise FileExistsError(f"run {run} is already published in {runs_dir}")
    return run
