"""Block schedule operators: blocks, strata, update counts and step sizes.

User i is in block ``pmod(i, B)``; in stratum s, movie j is in block
``pmod(j + s, B)``.  A rating (i, j) therefore belongs to stratum
``pmod(i - j, B)`` and block ``pmod(i, B)``.  The B blocks of one stratum
share no user and no movie.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockfactor.plans.training import with_blocks
from blockfactor.session import checkpoint_root


def assign_blocks(ratings: DataFrame, num_blocks: int) -> DataFrame:
    """Every rating row with its ``block`` and ``stratum`` (both int)."""
    return with_blocks(ratings, num_blocks)


def select_stratum(ratings: DataFrame, num_blocks: int, stratum: int) -> DataFrame:
    """Training ratings of one stratum, with their block."""
    b = F.lit(int(num_blocks))
    return ratings.where(
        F.pmod(F.col("movie_id") + F.lit(int(stratum)), b) == F.pmod(F.col("user_id"), b)
    ).select("user_id", "movie_id", "rating", F.pmod(F.col("user_id"), b).cast("int").alias("block"))


def stratum_block_grid(spark, num_blocks: int) -> DataFrame:
    """All (stratum, block) pairs of a B-by-B schedule (B^2 rows)."""
    b = int(num_blocks)
    return spark.range(0, b * b).select(
        (F.col("id") / F.lit(b)).cast("int").alias("stratum"),
        F.pmod(F.col("id"), F.lit(b)).cast("int").alias("block"),
    )


def update_counts(ratings: DataFrame, num_blocks: int) -> DataFrame:
    """Updates per (stratum, block) in one epoch, empty pairs included.

    ``n0`` is the number of updates of all lower strata, the step-size
    offset of the first rating of that stratum.  The aggregate is partial
    per partition, so only B^2 counts are shuffled.
    """
    counts = (
        with_blocks(ratings.select("user_id", "movie_id"), num_blocks)
        .groupBy("stratum", "block")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    full = stratum_block_grid(ratings.sparkSession, num_blocks).join(
        F.broadcast(counts), ["stratum", "block"], "left"
    ).select("stratum", "block", F.coalesce("n", F.lit(0)).cast("long").alias("n"))
    per_stratum = full.groupBy("stratum").agg(F.sum("n").alias("ns"))
    offsets = per_stratum.select(
        "stratum",
        F.coalesce(
            F.sum("ns").over(Window.orderBy("stratum").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).cast("long").alias("n0"),
    )
    return full.join(offsets, "stratum").select("stratum", "block", "n", "n0")


def learning_rates(
    ratings: DataFrame, num_blocks: int, beta: float, tau0: float = 100.0
) -> DataFrame:
    """Step size of every training rating in the first epoch.

    p is the 0-based position inside its (stratum, block) in ascending
    (user_id, movie_id, rating) order and ``eps = (tau0 + n0 + p)^-beta``.
    All rows are numbered in one distributed sort, and the B^2 block sizes
    tell where each block starts, so a large block is no task of its own.
    """
    tagged = with_blocks(ratings.select("user_id", "movie_id", "rating"), num_blocks)
    earlier = Window.partitionBy("stratum").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = update_counts(ratings, num_blocks).select(
        "stratum", "block", "n0", (F.col("n0") + F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("first")
    )
    numbered = with_global_position(tagged, ["stratum", "block", "user_id", "movie_id", "rating"], "place")
    return (
        numbered.join(F.broadcast(starts), ["stratum", "block"])
        .withColumn("p", F.col("place") - 1 - F.col("first"))
        .select(
            "user_id",
            "movie_id",
            "rating",
            "stratum",
            "block",
            "p",
            F.pow(F.lit(float(tau0)) + F.col("n0") + F.col("p"), F.lit(-float(beta))).alias("eps"),
        )
    )


def block_skew_report(ratings: DataFrame, num_blocks: int) -> DataFrame:
    """Per stratum: rows, the largest block, and ``max_block * B / n``.

    A step lasts as long as its largest block, so skew close to 1 means the
    stratum's work is evenly spread.
    """
    counts = update_counts(ratings, num_blocks)
    return counts.groupBy("stratum").agg(
        F.sum("n").cast("long").alias("n"), F.max("n").cast("long").alias("max_block")
    ).select(
        "stratum",
        "n",
        "max_block",
        F.when(F.col("n") > 0, F.col("max_block") * F.lit(int(num_blocks)) / F.col("n")).alias("skew"),
    )


def sort_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings with their 1-based position in (user_id, movie_id, rating) order.

    Range partitioning sorts in parallel.  After a checkpoint pins the
    partitioning, a row's position is the sizes of all earlier partitions
    (one count per partition) plus its index inside its own partition.
    """
    return with_global_position(ratings.select("user_id", "movie_id", "rating"),
                                ["user_id", "movie_id", "rating"], "pos")


def with_global_position(df: DataFrame, order_cols, name: str) -> DataFrame:
    """Add a 1-based global position in ``order_cols`` order without a
    single-partition window."""
    checkpoint_root(df.sparkSession)  # sets a shared folder where the session has none
    sorted_df = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint()
    )
    part = F.shiftright(F.col("_mid"), 33)
    local = F.col("_mid") - F.shiftleft(part, 33)
    sizes = sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    return (
        sorted_df.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(name, (F.col("_offset") + local + 1).cast("long"))
        .drop("_part", "_offset", "_mid")
    )
