"""Shared storage for intermediate tables.

Jobs that cut lineage (per-step factor tables, prepared ratings) or write
their outputs without a caller-supplied path put them below the cluster's
shared checkpoint folder, ``spark.checkpoint.dir``, read from the session.
Only when that is unset does the library use a folder below the SQL
warehouse directory, never a machine-local scratch location.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
            root = sc.getCheckpointDir() or root
    if not root:
        # Without a checkpoint folder, fall back to the warehouse folder,
        # which is shared storage on a cluster as well.
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        sc.setCheckpointDir(os.path.join(warehouse, "_blockfactor_checkpoints"))
        root = sc.getCheckpointDir()
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), "blockfactor", f"{name}-{uuid.uuid4().hex[:12]}")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table below the checkpoint root.

    It is computed once, cuts lineage and survives the loss of executors.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def hadoop_path(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path for its calls."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), found
