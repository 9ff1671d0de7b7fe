"""Parquet tables of the rating service and the canonical cleaning rules.

Every job reads its inputs through :func:`load_table`, which selects only
the columns the job needs so that the Parquet scan prunes the rest.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfactor.functions.vectors import is_finite

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_on", "loaded_at"]


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load_table(spark: SparkSession, tables_dir: str, name: str, columns=None) -> DataFrame:
    """Read one Parquet table, optionally projecting ``columns``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if columns:
        df = df.select(*columns)
    return df


def usable_rating(col="rating"):
    """A rating is usable for training when it is present and finite."""
    return is_finite(F.col(col) if isinstance(col, str) else col)


def training_rows(ratings: DataFrame) -> DataFrame:
    """Rows that train: non-null, finite rating.

    Repeated rows and re-ratings of a pair are kept; each is a separate
    sample of the loss.
    """
    return ratings.where(F.col("rating").isNotNull() & usable_rating("rating"))


def training_ratings(spark: SparkSession, tables_dir: str, extra=()) -> DataFrame:
    """``movie_ratings`` reduced to training rows of (user_id, movie_id, rating)."""
    cols = ["user_id", "movie_id", "rating", *extra]
    return training_rows(load_table(spark, tables_dir, "movie_ratings", cols))
