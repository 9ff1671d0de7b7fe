"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words.  Its longer documents are taken more often
than its short ones: the expected number of copies grows with the logarithm of the
size, at a rate that meets the target.  A document expected 2.4 times is taken
twice for certain, and a sample takes it once more with a chance of 0.4.  The
sample has a fixed size: documents are ranked by random odds divided by their
own inclusion odds (Rosen, 1997), and taken in that order up to the words that
the source still lacks.

The cut in that order comes from sums over ranges of the rank, refined twice,
so no task ever sorts all documents of a source.  The random odds are a hash of
the document id, so that reruns agree.

Defined results: a null text has size 0 and takes no words; documents with a
null source form a source of their own, the last one; repeated rows of one id
share their rank and are taken together; columns with other names pass through
``take_copies`` untouched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blockfactor.llm.scratch import Scratch, broadcast_if_small

WORD = r"[^\x20\x09-\x0D]+"
RANGES = 4096


def word_count(text):
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], most_copies: int = 3) -> DataFrame:
    """(source, source_size, target) from a table of (source, size).

    Sources in code point order, null last, take the ``weights`` in turn,
    repeating, and share all words by them.  A target stops at ``most_copies``
    times its source's size.  What is left goes to the others by weight, until
    none is above its limit.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))))
        .withColumn("limit", (most_copies * F.col("source_size")).cast("double"))
    )
    # The sources at their limit are those with the lowest limit for their
    # weight.  The others share the rest at one rate.
    by_limit = Window.orderBy((F.col("limit") / F.col("weight")), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    rate = (F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    rated = sources.withColumn("rate", rate).withColumn("place", F.row_number().over(by_limit))
    below = F.when(F.col("rate") * F.col("weight") <= F.col("limit"), F.struct("place", "rate"))
    free = F.min(below).over(everything)["rate"]
    return rated.select(
        "source", "source_size", F.least("limit", F.coalesce(free * F.col("weight"), F.col("limit"))).alias("target")
    )


def expected_copies(sizes: DataFrame, targets: DataFrame, most_copies: int) -> DataFrame:
    """(source, magnitude, source_size, target, expected, words): how often a document of
    each magnitude is taken on average, so that its source meets the target.

    A source has a row for each magnitude, which is some dozens at most.
    """
    words = _with_source(sizes.groupBy("source", "magnitude").agg(F.sum("size").alias("words")), targets)
    # The largest documents reach the most copies first; the others share the rest at one rate.
    order = Window.partitionBy("source").orderBy(F.desc("magnitude"))
    full = F.coalesce(F.sum("words").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * most_copies
    shares = F.sum(F.col("words") * F.col("magnitude")).over(order.rowsBetween(0, Window.unboundedFollowing))
    rated = words.withColumn("rate", F.try_divide(F.col("target") - full, shares.cast("double")))
    fits = F.when(F.col("rate") * F.col("magnitude") <= most_copies, F.struct(-F.col("magnitude"), "rate"))
    rate = F.min(fits).over(Window.partitionBy("source"))["rate"]
    copies = F.least(F.lit(float(most_copies)), F.coalesce(rate * F.col("magnitude"), F.lit(float(most_copies))))
    return rated.select("source", "magnitude", "source_size", "target", F.round(copies, 12).alias("expected"), "words")


def _with_source(left: DataFrame, right: DataFrame, how: str = "inner", also: str | None = None) -> DataFrame:
    """Join on the source, a null source being equal to itself, and on the column ``also``."""
    right = right.withColumnRenamed("source", "_of")
    same = left["source"].eqNullSafe(right["_of"])
    if also:
        right = right.withColumnRenamed(also, "_also")
        same &= left[also] == right["_also"]
    return left.join(right, same, how).drop("_of", "_also")


def plan_mix(
    docs: DataFrame, weights: list[float], most_copies: int = 3, seed: int = 0, id_col="doc_id", source_col="source", text_col="text"
) -> DataFrame:
    """One row per document: (id, source, size, source_size, target, copies).

    ``copies`` is how often the mix takes the document.  The words taken from
    a source differ from its target by half the document at the cut, at most.
    """
    scratch = Scratch(docs.sparkSession, "source-mix")
    uniform = (F.xxhash64(F.lit(seed), docs[id_col].cast("string")).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / F.lit(float(1 << 52))
    sizes = scratch.write(
        docs.select(
            docs[id_col].alias("id"), docs[source_col].alias("source"), word_count(docs[text_col]).alias("size"), uniform.alias("u")
        ).withColumn("magnitude", F.length(F.bin("size"))),
        "sizes",
    )
    targets = scratch.write(source_targets(sizes, weights, most_copies), "targets")
    whole = F.floor("expected")
    plans = expected_copies(sizes, targets, most_copies).withColumn("whole", whole).withColumn("chance", F.col("expected") - whole)
    lacking = F.sum(F.col("chance") * F.col("words")).over(Window.partitionBy("source"))
    plans = scratch.write(plans.withColumn("lacking", lacking), "plans")

    # Random odds over inclusion odds, on a scale from 0 to 1.
    late, early = F.col("u") * (1 - F.col("chance")), (1 - F.col("u")) * F.col("chance")
    rank = late / (late + early)
    ranked = scratch.write(
        _with_source(sizes, plans.where("chance > 0").select("source", "magnitude", "chance", "lacking"), also="magnitude")
        .withColumn("rank", rank)
        .select("source", "size", "rank", "lacking"),
        "ranked",
    )
    # The range of ranks in which the words reach what the source lacks.
    rest, width = ranked.withColumn("low", F.lit(0.0)), 1.0
    for level in range(2):
        width /= RANGES
        part = F.floor((F.col("rank") - F.col("low")) / width)
        sums = rest.groupBy("source", part.alias("part")).agg(
            F.sum("size").alias("words"), F.first("lacking").alias("lacking"), F.first("low").alias("low")
        )
        order = Window.partitionBy("source").orderBy("part")
        reached = F.sum("words").over(order)
        cut = scratch.write(
            sums.withColumn("reached", reached)
            .where("reached + 1e-6 >= lacking")
            .groupBy("source")
            .agg(F.min_by(F.struct("part", "words", "reached", "lacking", "low"), "part").alias("c"))
            .select(
                "source",
                F.col("c.part").alias("part"),
                (F.col("c.low") + F.col("c.part") * width).alias("low"),
                (F.col("c.lacking") - F.col("c.reached") + F.col("c.words")).alias("lacking"),
            ),
            f"range-{level}",
        )
        inside = _with_source(
            rest.withColumn("part", part).drop("lacking", "low").withColumnRenamed("part", "_part"), cut
        ).where("_part = part")
        rest = scratch.write(inside.select("source", "size", "rank", "lacking", "low"), f"inside-{level}")
    # Among the few documents of the last range, the cut nearest to the target.
    ties = rest.groupBy("source", "rank").agg(F.sum("size").alias("words"), F.first("lacking").alias("lacking"))
    order = Window.partitionBy("source").orderBy("rank")
    nearest = (
        ties.withColumn("reached", F.sum("words").over(order))
        .withColumn("takes", (F.col("reached") - F.col("lacking")) <= (F.col("lacking") - F.col("reached") + F.col("words")))
        .groupBy("source")
        .agg(F.max(F.when(F.col("takes"), F.col("rank"))).alias("last"), F.min("rank").alias("first"))
    )
    cuts = scratch.write(_with_source(plans, nearest, "left"), "cuts")
    taken = F.when(F.col("last").isNull(), rank < F.col("first")).otherwise(rank <= F.col("last"))
    planned = _with_source(sizes, cuts, also="magnitude")
    copies = F.col("whole") + F.when((F.col("chance") > 0) & taken, 1).otherwise(0)
    return planned.select(
        F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target", copies.cast("long").alias("copies")
    )


def take_copies(docs: DataFrame, plan: DataFrame, id_col="doc_id") -> DataFrame:
    """The rows of ``docs`` as often as ``plan`` takes them, in no set order.

    Rows without an id are taken once."""
    copies = plan.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("_id")).agg(F.max("copies").alias("_copies"))
    copies = Scratch(docs.sparkSession, "copies").write(copies.where("_copies > 0"), "copies")
    kept = docs.join(broadcast_if_small(copies), docs[id_col] == F.col("_id")).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    return kept.select(*(docs[c] for c in docs.columns)).unionByName(docs.where(docs[id_col].isNull()))
