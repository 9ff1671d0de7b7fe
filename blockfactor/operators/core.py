"""The part of a rating table that determines its vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfactor.session import written


def trainable_core(ratings: DataFrame, least: int = 8) -> DataFrame:
    """The largest set of rows in which every user has rated ``least`` different
    movies or more, and every movie has as many different users.

    Leaving out a user can bring a movie below ``least``, and the other way
    round, so both are repeated until nothing changes.  Only distinct pairs take
    part in that, and each pass works on those that the last one kept.
    """
    pairs = written(ratings.select("user_id", "movie_id").distinct(), "pairs")
    before, left = None, pairs.count()
    while left != before:
        before = left
        for side in ("user_id", "movie_id"):
            enough = pairs.groupBy(side).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least)
            pairs = pairs.join(enough.select(side), side, "left_semi")
        pairs = written(pairs, "core-pairs")
        left = pairs.count()
    return ratings.join(pairs, ["user_id", "movie_id"], "left_semi").select(*ratings.columns)
