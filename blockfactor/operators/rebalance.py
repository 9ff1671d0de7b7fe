"""New labels for users and movies that keep every training block small.

A label's remainder by the number of blocks B is its class, and a block holds the
ratings between one class of users and one of movies.  Ids with a large share of
the ratings are placed one by one.  All others fall into a fixed number of
buckets by hash, which are placed as a whole.  The counts between these groups
are small whatever the number of ratings.  Groups go, largest first, to the class
whose blocks have the least in common with them: movies by their size, then
users by their ratings of each class of movies, and so on in turn.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockfactor.operators.blocks import update_counts, with_global_position
from blockfactor.plans.training import rating_count_table
from blockfactor.session import written

#: No block may hold more than this times what its ids make unavoidable.
SLACK = Fraction(3, 2)
#: An id is placed on its own from this share of a class on.
LARGE_SHARE = 100
BUCKETS_PER_CLASS = 64
ROUNDS = 8

SIDES = {"user": ("W", "user_id"), "movie": ("H", "movie_id")}


class UnbalancedError(ValueError):
    """Raised when a block stays above its bound."""


@dataclass
class Relabelling:
    """``labels`` (side, id, label), and ``strata`` (stratum, before, after) with
    the ratings in each stratum's largest block."""

    num_blocks: int
    labels: DataFrame
    strata: DataFrame


def least_largest_block(blocks: int, total: int, user: int, movie: int, pair: int) -> Fraction:
    """No labels make the largest of the B * B blocks smaller than this, where
    ``user``, ``movie`` and ``pair`` are the most ratings that one of them has."""
    return max(Fraction(total, blocks * blocks), Fraction(user, blocks), Fraction(movie, blocks), Fraction(pair))


def choose_num_blocks(total: int, user: int, movie: int, pair: int, share: int = 50) -> int:
    """The fewest blocks whose largest can be 1/``share`` of all ratings (or one pair)."""
    goal, blocks = max(Fraction(total, share), Fraction(pair)), 1
    while least_largest_block(blocks, total, user, movie, pair) > goal:
        blocks += 1
    return blocks


def place(sizes: np.ndarray, classes: int) -> np.ndarray:
    """A class for each row of ``sizes`` (groups by classes of the other side)."""
    loads = np.zeros((classes, sizes.shape[1]))
    out = np.empty(len(sizes), np.int64)
    for k in np.argsort(-sizes.sum(axis=1), kind="stable"):
        # Least growth of the sum of squares over all blocks.
        out[k] = np.argmin(loads @ sizes[k])
        loads[out[k]] += sizes[k]
    return out


def _groups(ids: DataFrame, side: str, total: int, blocks: int) -> DataFrame:
    """(id, n, grp) of one side: large ids have a group each."""
    own = ids.where(F.col("side") == SIDES[side][0]).select("id", "n")
    buckets = BUCKETS_PER_CLASS * blocks
    large = own.where(F.col("n") * LARGE_SHARE * blocks >= total).select("id")  # LARGE_SHARE * blocks rows at most
    numbered = large.select("id", (F.row_number().over(Window.orderBy("id")) + (buckets - 1)).alias("own_grp"))
    bucket = F.pmod(F.xxhash64("id"), F.lit(buckets)).cast("int")
    return own.join(F.broadcast(numbered), "id", "left").select("id", "n", F.coalesce("own_grp", bucket).alias("grp"))


def rebalance(ratings: DataFrame, num_blocks: int | None = None) -> Relabelling:
    """Relabel the users and movies of ``ratings`` (user_id, movie_id, rating)."""
    spark = ratings.sparkSession
    ids = written(rating_count_table(ratings), "rating-counts")
    most = {r["side"]: r for r in ids.groupBy("side").agg(F.max("n").alias("most"), F.sum("n").alias("n")).collect()}
    if not most:
        empty = spark.createDataFrame([], "side string, id long, label long")
        return Relabelling(1, empty, spark.createDataFrame([], "stratum int, before long, after long"))
    pair = ratings.groupBy("user_id", "movie_id").count().agg(F.max("count")).first()[0]
    limits = (most["W"]["n"], most["W"]["most"], most["H"]["most"], pair)
    blocks = num_blocks or choose_num_blocks(*limits)
    bound = SLACK * least_largest_block(blocks, *limits)

    groups = {side: written(_groups(ids, side, limits[0], blocks), f"{side}-groups") for side in SIDES}
    named = ratings.select("user_id", "movie_id")
    for side, (_, key) in SIDES.items():
        named = named.join(groups[side].select(F.col("id").alias(key), F.col("grp").alias(side)), key)
    cells = written(named.groupBy("user", "movie").count(), "group-cells")

    classes = _place_all(cells, blocks, bound)
    tables = {side: spark.createDataFrame(list(enumerate(found.tolist())), f"{side} int, {side}_class int") for side, found in classes.items()}
    placed = cells.join(F.broadcast(tables["user"]), "user").join(F.broadcast(tables["movie"]), "movie")
    sizes = placed.groupBy("user_class", "movie_class").agg(F.sum("count").alias("n"))
    sizes = written(sizes, "blocks")
    largest = sizes.agg(F.max("n")).first()[0]
    if largest > bound:
        raise UnbalancedError(f"a block holds {largest} ratings, more than {float(bound):.1f}")

    members = None
    for side in SIDES:
        part = groups[side].join(F.broadcast(tables[side]), F.col("grp") == F.col(side))
        part = part.select(F.lit(side).alias("side"), F.col(f"{side}_class").alias("class"), "id")
        members = part if members is None else members.union(part)
    members = written(members, "members")
    # Within a class, ids are numbered from 1.
    before = Window.orderBy("side", "class").rowsBetween(Window.unboundedPreceding, -1)
    starts = members.groupBy("side", "class").count().select(
        "side", "class", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    numbered = with_global_position(members, ["side", "class", "id"], "place").join(F.broadcast(starts), ["side", "class"])
    labels = numbered.select("side", "id", ((F.col("place") - F.col("start")) * blocks + F.col("class")).alias("label"))

    stratum = F.pmod(F.col("user_class") - F.col("movie_class"), F.lit(blocks)).alias("stratum")
    after = sizes.groupBy(stratum).agg(F.max("n").alias("after"))
    strata = update_counts(ratings, blocks).groupBy("stratum").agg(F.max("n").alias("before")).join(after, "stratum", "left")
    return Relabelling(blocks, labels, strata.fillna(0, ["after"]))


def _place_all(cells: DataFrame, blocks: int, bound: Fraction) -> dict[str, np.ndarray]:
    """The class of every group of both sides, the best that some rounds find."""
    n_groups = {
        side: 1 + max(BUCKETS_PER_CLASS * blocks, cells.agg(F.max(side)).first()[0]) for side in SIDES
    }
    spark = cells.sparkSession
    totals = np.zeros((n_groups["movie"], 1))
    for row in cells.groupBy("movie").agg(F.sum("count").alias("n")).collect():
        totals[row["movie"], 0] = row["n"]
    classes = {"movie": place(totals, blocks)}
    best, least = None, None
    for k in range(ROUNDS):
        side, other = ("user", "movie") if k % 2 == 0 else ("movie", "user")
        known = spark.createDataFrame(list(enumerate(classes[other].tolist())), f"{other} int, class int")
        sizes = np.zeros((n_groups[side], blocks))
        # No more rows than groups times classes.
        for row in cells.join(F.broadcast(known), other).groupBy(side, "class").agg(F.sum("count").alias("n")).collect():
            sizes[row[side], row["class"]] = row["n"]
        classes[side] = place(sizes, blocks)
        loads = np.zeros((blocks, blocks))
        np.add.at(loads, classes[side], sizes)
        if least is None or loads.max() < least:
            best, least = dict(classes), loads.max()
        if least <= bound * Fraction(4, 5):  # well below the bound
            break
    return best
