"""SimHash near-duplicates, found by pigeonring filtering.

A fingerprint bit is the majority of that bit over the XXH64 hashes of a
text's word shingles.  Documents are linked when their fingerprints differ in
at most ``max_bits`` bits, and a group is everything linked directly or
through others.

Fingerprints are cut into m = 4 * max_bits + 1 segments on a ring.  If two of
them differ in at most ``max_bits`` bits, some chain of consecutive segments
keeps within its share of the budget at every length: the first l segments
differ in at most l * max_bits / m bits.  So the chain's first four segments
are equal, and they are the key under which candidates meet.  The chain's
remaining lengths are then tested, and the full distance last.

Many different fingerprints may share a key, as in a large group of edited
copies.  Pairing them all would grow with the square of the group.  Members of
such crowded keys meet at midpoints instead: two fingerprints are within two
bits of each other exactly if some third value is within one bit of both.  More
bits take more steps of this kind.  No link is lost, and the work stays in
proportion to the number of fingerprints.

Defined results: a null or empty text has fingerprint zero, and is linked like
any other; repeated rows get equal results; a null id is never the name of a
group unless all its members lack an id; columns other than the id and the
text play no part.
"""

from __future__ import annotations

import sys
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfactor.llm import words as w
from blockfactor.llm.components import connected_components
from blockfactor.llm.scratch import Scratch, broadcast_if_small

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Keys with more distinct fingerprints than this link them by midpoints.
CROWDED = 16


def fingerprint(text: str, length: int) -> int:
    """The SimHash of one lower-case text, as an unsigned number."""
    tokens = text.encode().split()
    if not tokens:
        return 0
    runs = map(b" ".join, zip(*(tokens[k:] for k in range(length)))) if len(tokens) >= length else [b" ".join(tokens)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(x, 42) for x in runs), np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):  # bounds the memory of a long text
        part = hashes[start : start + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int64)
    return int("".join("1" if x else "0" for x in 2 * ones > len(hashes)), 2)


def fingerprints(docs: DataFrame, shingle: int = 3, id_col="doc_id", text_col="text") -> DataFrame:
    """(id, bits long) for every document; ``bits`` holds the fingerprint's 64 bits."""
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for part in w.text_slices(batch):
                texts = pc.ascii_lower(pc.fill_null(part.column(1), ""))
                bits = np.array([fingerprint(x, shingle) for x in texts.to_pylist()], np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(bits)], ["id", "bits"])

    two = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return two.mapInArrow(run, f"id {id_type}, bits long")


def signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def ring_masks(max_bits: int) -> list[list[int]]:
    """For each segment, the masks of the chains of 1, 2, ... segments from it."""
    m = 4 * max_bits + 1
    cuts = [64 * k // m for k in range(m + 1)]
    segments = [((1 << cuts[k + 1]) - 1) ^ ((1 << cuts[k]) - 1) for k in range(m)]
    return [list(accumulate((segments[(k + i) % m] for i in range(m)), int.__or__)) for k in range(m)]


def links(values: DataFrame, max_bits: int, scratch: Scratch) -> DataFrame:
    """Edges (a, b) that connect the distinct ``bits`` of ``values`` exactly as
    pairs at ``max_bits`` or fewer differing bits do."""
    if max_bits == 0:
        return values.select(F.col("bits").alias("a"), F.col("bits").alias("b")).limit(0)
    masks = ring_masks(max_bits)
    m = len(masks)
    chains = F.array(*(F.lit(signed(x)) for row in masks for x in row))
    keyed = scratch.write(
        values.select(
            "bits",
            F.posexplode(F.array(*(F.col("bits").bitwiseAND(F.lit(signed(row[3]))) for row in masks))).alias("start", "key"),
        ),
        "keys",
    )
    sizes = scratch.write(keyed.groupBy("start", "key").count().where("count > 1"), "key-sizes")
    met = scratch.write(keyed.join(sizes, ["start", "key"]), "candidates")

    few = met.where(F.col("count") <= CROWDED).drop("count")
    other = few.select("start", "key", F.col("bits").alias("other"))
    differ = F.col("bits").bitwiseXOR(F.col("other"))
    within = F.lit(True)
    for length in range(5, m + 1):
        chain = F.get(chains, F.col("start") * m + (length - 1))
        within &= F.bit_count(differ.bitwiseAND(chain)) <= length * max_bits // m
    pairs = (
        few.join(other, ["start", "key"])
        .where(F.col("bits") < F.col("other"))
        .where(within)
        .where(F.bit_count(differ) <= max_bits)
        .select(F.col("bits").alias("a"), F.col("other").alias("b"))
    )
    crowd = met.where(F.col("count") > CROWDED).select("bits").distinct()
    return pairs.union(midpoint_links(crowd, max_bits))


def midpoint_links(values: DataFrame, max_bits: int) -> DataFrame:
    """Edges that join all ``bits`` at most ``max_bits`` apart, one for each value and midpoint.

    For an even budget, values meet at every point half of it away.  For an odd
    one, they meet at the points of the smaller half and, for the bit left over,
    at the pair of points that differ in it.
    """
    steps = [0, *(1 << k for k in range(64))]
    near = {0}
    for _ in range(max_bits // 2):
        near = {x ^ step for x in near for step in steps}
    near = F.array(*(F.lit(signed(x)) for x in sorted(near)))
    points = values.select("bits", F.explode(F.transform(near, lambda x: x.bitwiseXOR(F.col("bits")))).alias("point"))
    points = points.withColumn("free", F.lit(0).cast("long"))
    if max_bits % 2:
        single = F.array(*(F.lit(signed(1 << k)) for k in range(64)))
        points = points.withColumn("free", F.explode(single))
        points = points.withColumn("point", F.col("point").bitwiseAND(F.bitwise_not("free")))
    meeting = points.groupBy("point", "free").agg(F.min("bits").alias("a"), F.max("bits").alias("b"))
    # The smallest value of each point links all that meet there.
    return (
        points.join(meeting.where("a < b").select("point", "free", "a"), ["point", "free"])
        .where("a < bits")
        .select("a", F.col("bits").alias("b"))
        .distinct()
    )


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 3, max_bits: int = 2, id_col="doc_id", text_col="text"
) -> DataFrame:
    """One row per document: (id, fingerprint, component_id).

    ``fingerprint`` has 16 lower-case hex digits.  ``component_id`` is the
    smallest id in the document's group, its own included.
    """
    scratch = Scratch(docs.sparkSession, "simhash")
    prints = scratch.write(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    values = scratch.write(prints.groupBy("bits").agg(F.min("id").alias("first_id")), "values")
    parts = scratch.write(connected_components(links(values, max_bits, scratch), scratch), "components")
    grouped = values.join(parts.withColumnRenamed("node", "bits"), "bits", "left").withColumn(
        "component", F.coalesce("component", "bits")
    )
    grouped = scratch.write(grouped, "grouped")
    names = scratch.write(grouped.groupBy("component").agg(F.min("first_id").alias("component_id")), "names")
    named = scratch.write(grouped.join(names, "component").select("bits", "component_id"), "named")
    return prints.join(named, "bits").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_first_of_groups(docs: DataFrame, groups: DataFrame, id_col="doc_id") -> DataFrame:
    """The documents that name their group in ``groups``, with all their columns.

    Of repeated rows of one id one stays.  Documents without an id stay, as no
    group can name them.
    """
    ids = groups.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.col(id_col) == F.col("component_id")).alias("_first")
    )
    first = Scratch(docs.sparkSession, "first-of-groups").write(
        ids.where("_first").select(F.col(id_col).alias("_id"), "_rows"), "first"
    )
    same = docs[id_col] == F.col("_id")
    once = docs.join(broadcast_if_small(first.where("_rows = 1")), same, "left_semi")
    again = docs.join(broadcast_if_small(first.where("_rows > 1")), same, "left_semi").dropDuplicates([id_col])
    return once.unionByName(again).unionByName(docs.where(docs[id_col].isNull()))
