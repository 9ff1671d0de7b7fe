"""Tables that a job writes to shared storage to cut its lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfactor.session import new_work_dir

#: Spark removes a query's shuffle files when the query ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """Writes intermediate tables below the shared checkpoint folder.

    A written table survives the loss of executors, and no task computes it
    twice.  The shuffles behind it are then of no more use, and Spark frees their
    disk.  ``drop`` removes a table that this object has written.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = new_work_dir(spark, name)
        self.paths: dict[int, str] = {}
        self.count = 0

    def write(self, df: DataFrame, name: str) -> DataFrame:
        self.count += 1
        path = f"{self.root}/{self.count:03d}-{name}"
        before = self.spark.conf.get(FREE_SHUFFLES)
        self.spark.conf.set(FREE_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(FREE_SHUFFLES, before)
        # The schema is known, so an empty table reads back as well.
        table = self.spark.read.schema(df.schema).parquet(path)
        self.paths[id(table)] = path
        return table

    def drop(self, table: DataFrame) -> None:
        path = self.paths.pop(id(table))
        jvm = self.spark.sparkContext._jvm
        target = jvm.org.apache.hadoop.fs.Path(path)
        target.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def broadcast_if_small(table: DataFrame, most_rows: int = 2_000_000) -> DataFrame:
    """``table``, marked for a broadcast join if it has no more than ``most_rows``.

    For narrow written tables that select documents: joining them does not move
    the texts then.  Larger ones are joined by a shuffle, with the same result.
    """
    return F.broadcast(table) if table.count() <= most_rows else table
