"""Best matches in the movie catalog: recommendations and similar movies.

The catalog is packed into blocks of vectors of similar length, and queries are
dealt into parts that fit a task.  A part's queries and the blocks meet in one
partition by a shuffle, so neither side passes through the driver, and either
may have any size.  Parts first see the blocks of the longest vectors.  No score
is above the product of two vectors' lengths, so the scores found there tell
which of the other blocks each part still needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockfactor.functions.vectors import norm
from blockfactor.operators.catalog_kernels import BLOCK, MATCH_SCHEMA, QUERY, match_stream, pack_blocks
from blockfactor.session import written

BLOCK_ROWS = 4096
QUERIES_PER_PART = 20_000
#: Blocks that every part sees before bounds decide on the others.
FIRST_BLOCKS = 8


def catalog_blocks(catalog: DataFrame, block_rows: int) -> DataFrame:
    """(number, longest, ids, vec) of the blocks of an (id, vec) catalog.

    Block 0 has the longest vectors; ``vec`` holds those of a block end to end.
    """
    ordered = written(catalog.select("id", "vec", norm("vec").alias("length")), "catalog").repartitionByRange(
        F.desc("length")
    )
    packed = ordered.sortWithinPartitions(F.desc("length")).select("id", "vec").mapInArrow(
        pack_blocks(block_rows), "longest double, ids array<long>, vec array<double>"
    )
    packed = written(packed.withColumn("mark", F.monotonically_increasing_id()), "catalog-blocks")
    # One narrow row for every ``block_rows`` vectors.
    order = Window.orderBy(F.desc("longest"), "mark")
    numbers = packed.select("mark", (F.row_number().over(order) - 1).alias("number"))
    return written(packed.join(numbers, "mark").select("number", "longest", "ids", "vec"), "numbered-blocks")


def _match(queries: DataFrame, blocks: DataFrame, n_parts: int, top: int, cosine: bool) -> DataFrame:
    """(qid, cid, score) candidates: ``queries`` (part, qid, vec, floor, ids) meet
    the ``blocks`` (part, longest, ids, vec) of their part."""
    asked = queries.select(
        "part", F.lit(QUERY).alias("kind"), "qid", "floor", F.lit(None).cast("double").alias("longest"), "ids", "vec"
    )
    offered = blocks.select(
        "part", F.lit(BLOCK).alias("kind"), F.lit(None).cast("long").alias("qid"),
        F.lit(None).cast("double").alias("floor"), "longest", "ids", "vec",
    )
    stream = asked.union(offered).repartitionById(n_parts, F.col("part"))
    return stream.sortWithinPartitions("part", "kind", F.desc("longest")).mapInArrow(match_stream(top, cosine), MATCH_SCHEMA)


def top_matches(
    queries: DataFrame,
    catalog: DataFrame,
    top: int,
    cosine: bool = False,
    block_rows: int = BLOCK_ROWS,
    queries_per_part: int = QUERIES_PER_PART,
    first_blocks: int = FIRST_BLOCKS,
) -> DataFrame:
    """(qid, rank, cid, score): for every query (qid, vec, skip) its ``top`` best
    catalog entries (id, vec), higher score first and ties by smaller id.

    ``skip`` lists the entries that a query must not get.  All vectors have the
    same number of finite components; with ``cosine`` none is zero.
    """
    blocks = catalog_blocks(catalog, block_rows)
    queries = written(queries.select("qid", "vec", F.col("skip").alias("ids")), "queries")
    n_parts = 1 + queries.count() // queries_per_part
    queries = queries.withColumn("part", F.pmod(F.xxhash64("qid"), F.lit(n_parts)).cast("int"))
    every_part = F.explode(F.sequence(F.lit(0), F.lit(n_parts - 1)))

    # Lengths tell nothing about a cosine, so all blocks come at once then.
    first = blocks if cosine else blocks.where(F.col("number") < first_blocks)
    floorless = queries.withColumn("floor", F.lit(float("-inf")))
    found = _match(floorless, first.withColumn("part", every_part), n_parts, top, cosine)
    if not cosine and not blocks.where(F.col("number") >= first_blocks).isEmpty():
        found = written(found, "first-matches")
        full = found.groupBy("qid").agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("worst")).where(F.col("n") == top)
        floored = queries.join(full.select("qid", F.col("worst").alias("floor")), "qid", "left").fillna(float("-inf"), ["floor"])
        floored = written(floored, "floored-queries")
        length = norm("vec")
        need = F.when(length > 0, F.col("floor") / length).otherwise(float("-inf"))
        needs = floored.groupBy("part").agg(F.min(need).alias("need"))  # one row for each part
        rest = blocks.where(F.col("number") >= first_blocks)
        rest = rest.join(F.broadcast(needs), F.col("longest") * (1 + 1e-9) >= F.col("need"))
        found = found.union(_match(floored, rest, n_parts, top, cosine))
    return rank_candidates(found, top)


def rank_candidates(cands: DataFrame, top: int) -> DataFrame:
    """Keep ranks 1..top per query: higher score first, ties by smaller id."""
    order = Window.partitionBy("qid").orderBy(F.desc("score"), F.asc("cid"))
    ranked = cands.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= int(top))
    return ranked.select("qid", F.col("rank").cast("int").alias("rank"), "cid", "score")


def recommend_unrated(
    users: DataFrame, user_vectors: DataFrame, movie_vectors: DataFrame, rated: DataFrame, top: int = 10
) -> DataFrame:
    """(user_id, rank, movie_id, score): each user's ``top`` best catalog
    movies among those the user has not rated.

    users          (user_id) to recommend for.
    user_vectors   (id, vec); movie_vectors (id, vec) is the catalog.
    rated          (user_id, movie_id) pairs to exclude.
    """
    asked = users.select("user_id").distinct().join(
        user_vectors.select(F.col("id").alias("user_id"), "vec"), "user_id"
    )
    # A user's set is no larger than the catalog.
    seen = rated.join(asked.select("user_id"), "user_id", "left_semi").groupBy("user_id").agg(
        F.collect_set("movie_id").alias("skip")
    )
    queries = asked.join(seen, "user_id", "left").select(
        F.col("user_id").alias("qid"), "vec", F.coalesce("skip", F.array().cast("array<long>")).alias("skip")
    )
    return top_matches(queries, movie_vectors, top).select(
        F.col("qid").alias("user_id"), "rank", F.col("cid").alias("movie_id"), "score"
    )


def similar_items(vectors: DataFrame, top: int = 10) -> DataFrame:
    """(movie_id, rank, other_id, cosine) over vectors of non-zero length."""
    nonzero = vectors.where(F.exists("vec", lambda x: x != 0.0))
    queries = nonzero.select(F.col("id").alias("qid"), "vec", F.array("id").alias("skip"))
    return top_matches(queries, nonzero, top, cosine=True).select(
        F.col("qid").alias("movie_id"), "rank", F.col("cid").alias("other_id"), F.col("score").alias("cosine")
    )


def list_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(user_id, movie_id, old_rank, new_rank) of every movie whose rank differs
    between two sets of lists; a rank is null where the movie is not listed."""
    pair = ["user_id", "movie_id"]
    before, after = (x.select(*pair, F.col("rank").alias(name)) for x, name in ((old, "old_rank"), (new, "new_rank")))
    return before.join(after, pair, "full").where(~F.col("old_rank").eqNullSafe(F.col("new_rank")))
