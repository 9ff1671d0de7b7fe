"""Benchmark decontamination: test items that occur inside longer documents.

An item counts as contained in a document if at least ``containment`` of its
five-word shingles occur in it.  Items are short and documents are long, so
signatures of whole documents would say little about an item.  Instead, each
item is sampled: its bottom-k MinHash signature is a random choice of its own
shingles, and the part of them found in a document estimates containment at any
document length.  Items are partitioned by size; each partition has its own
signature length and the number of hits that a contained item gets with a
chance of 99.9 % or more.  Items that reach it are candidates, and their exact
containment is then computed from the texts.

Documents are read once to find signature shingles.  A bit table of fixed size
tells a task which shingles may be in a signature; only those leave the task.

Defined results: an item with fewer than five words is one shingle of all its
words; an item or document without words never matches; null texts are empty;
repeated items and repeated rows give equal results; documents without an id are not reported; letters
A-Z count as a-z; columns other than ids and texts play no part.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfactor.llm import words as w
from blockfactor.llm.bit_table import bit_table, may_hold
from blockfactor.llm.scratch import Scratch, broadcast_if_small

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Shingles sampled from an item by the upper end of its size partition.
SAMPLED = {64: 32, 512: 48, 4096: 64, None: 96}
#: Items that are compared with one copy of a document's text, about.
ITEMS_TOGETHER = 1000


def hits_needed(size: int, sampled: int, containment: float) -> int:
    """The most hits that an item of ``size`` shingles, of which the least
    allowed number occurs in a document, gets with a chance of 99.9 %."""
    inside = math.ceil(containment * size - 1e-9)
    ways = [math.comb(inside, k) * math.comb(size - inside, sampled - k) for k in range(sampled + 1)]
    missed, total = 0, sum(ways)
    for k, n in enumerate(ways):
        missed += n
        if missed > 0.001 * total:
            return max(k, 1)
    return sampled


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of each word of the texts in order, and the index of its text."""
    words, rows = w.split_words(pc.ascii_lower(texts))
    codes, distinct = w.encode_words(words)
    return w.hash_words(distinct)[codes] if len(codes) else np.empty(0, np.uint64), rows


def item_shingles(texts: pa.Array, length: int):
    """(index, words in a shingle, distinct shingle hashes) of each item with a word."""
    hashes, rows = hashed_words(texts)
    words = np.minimum(np.bincount(rows, minlength=len(texts)), length)[rows]
    for n in range(1, length + 1):
        own = words == n
        runs, first = w.shingle_hashes(hashes[own], rows[own], n)
        items, starts = np.unique(rows[own][first], return_index=True)
        for item, part in zip(items, np.split(runs, starts[1:])):
            yield item, n, np.unique(part)


def signatures(items: DataFrame, length: int, containment: float, id_col: str, text_col: str) -> DataFrame:
    """(item, words, needed, shingle): the sampled shingles of each item."""
    id_type = items.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for i, n, own in item_shingles(batch.column(1), length):
                most = next(k for top, k in SAMPLED.items() if top is None or len(own) <= top)
                sample = own[np.argsort(w.mix(own), kind="stable")[:most]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.repeat(batch.column(0)[int(i)], len(sample)),
                        pa.array(np.full(len(sample), n, np.int32)),
                        pa.array(np.full(len(sample), hits_needed(len(own), len(sample), containment), np.int32)),
                        pa.array(sample.view(np.int64)),
                    ],
                    ["item", "words", "needed", "shingle"],
                )

    two = items.select(items[id_col].alias("item"), items[text_col].alias("text"))
    return two.mapInArrow(run, f"item {id_type}, words int, needed int, shingle long")


def shares_inside(text: str | None, items: list[str | None], length: int) -> list[float]:
    """The part of each item's shingles that the text holds, by comparing words."""

    def words(x):
        return pc.ascii_lower(pa.scalar(x or "")).as_py().encode().split()

    def runs(tokens, n):
        return set(zip(*(tokens[k:] for k in range(n))))

    tokens, inside, shares = words(text), {}, []
    for item in map(words, items):
        n = min(length, len(item))
        if n not in inside:
            inside[n] = runs(tokens, n)
        own = runs(item, n)
        shares.append(len(own & inside[n]) / max(1, len(own)))
    return shares


def contained_items(
    docs: DataFrame,
    items: DataFrame,
    containment: float = 0.8,
    shingle: int = 5,
    id_col="doc_id",
    text_col="text",
    item_col="item_id",
    item_text_col="text",
) -> DataFrame:
    """(id, item id, containment) for every document and item it contains."""
    spark = docs.sparkSession
    scratch = Scratch(spark, "benchmark-overlap")
    id_type = docs.schema[id_col].dataType.simpleString()
    item_type = items.schema[item_col].dataType.simpleString()
    sampled = scratch.write(signatures(items, shingle, containment, item_col, item_text_col), "signatures")
    table = bit_table(sampled, "shingle")
    lengths = [row.words for row in sampled.select("words").distinct().collect()]  # 1 to ``shingle``

    def find(batches):
        for batch in batches:
            for part in w.text_slices(batch):
                hashes, rows = hashed_words(part.column(1))
                hits = [np.empty((0, 2), np.uint64)]
                for n in lengths:
                    runs, first = w.shingle_hashes(hashes, rows, n)
                    hit = may_hold(table.value, runs)
                    hits.append(np.stack([rows[first[hit]].astype(np.uint64), runs[hit]], axis=1))
                found = np.unique(np.concatenate(hits), axis=0)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(found[:, 0].astype(np.int64))), pa.array(found[:, 1].copy().view(np.int64))],
                    ["id", "shingle"],
                )

    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where("id is not null")
    hits = texts.mapInArrow(find, f"id {id_type}, shingle long")
    candidates = scratch.write(
        hits.join(sampled, "shingle")
        .groupBy("id", "item")
        .agg(F.count_distinct("shingle").alias("hits"), F.max("needed").alias("needed"))
        .where("hits >= needed")
        .select(F.col("id").alias("doc"), "item"),
        "candidates",
    )

    def verify(batches):
        for batch in batches:
            for part in w.text_slices(batch):
                for doc, text, wanted in zip(*(part.column(k) for k in range(3))):
                    own = wanted.values
                    shares = shares_inside(text.as_py(), own.field("item_text").to_pylist(), shingle)
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(doc, len(own)), own.field("item"), pa.array(shares, pa.float64())], ["id", "item", "containment"]
                    )

    # A document's text moves once for about a thousand items, not for each.
    parts = 1 + items.count() // ITEMS_TOGETHER
    wanted = (
        candidates.join(items.select(items[item_col].alias("item"), items[item_text_col].alias("item_text")), "item")
        .groupBy("doc", F.pmod(F.xxhash64("item"), F.lit(parts)).alias("part"))
        .agg(F.collect_list(F.struct("item", "item_text")).alias("wanted"))
        .select("doc", "wanted")
    )
    pairs = texts.join(broadcast_if_small(scratch.write(wanted, "wanted"), 100_000), F.col("id") == F.col("doc")).select(
        "id", "text", "wanted"
    )
    return (
        pairs.mapInArrow(verify, f"id {id_type}, item {item_type}, containment double")
        .where(F.col("containment") >= containment)
        .groupBy("id", "item")
        .agg(F.max("containment").alias("containment"))
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "containment")
    )
