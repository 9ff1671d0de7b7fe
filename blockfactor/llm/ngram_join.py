"""Join documents whose sets of word n-grams overlap, by prefix trees.

A document's set holds its distinct runs of three words; a shorter text is one
run.  Documents with equal sets are one node of the graph from the start.

Trees search small groups of sets, so sets that may be similar have to meet
first.  Two sets that differ in d elements and are cut into more than d
segments by hash value have an equal segment.  Sets of a similar size use the
same number of segments, enough for the most elements that a linked pair can
differ in, so each linked pair meets in a segment.  Sets that meet, directly or
through others, are a group.  One tree holds a group, and a group too large for
one task is dealt into blocks:

1. The first block is joined with every other one.  In a group of near copies,
   this links nearly all sets.
2. Sets outside the largest part so far are joined with every block.

No pairs are listed, no link is lost, and no task holds more than two blocks.

Defined results: texts without words and null texts have an empty set and link
with nothing; A-Z count as a-z; repeated rows count each time; a null id never
names a component while another id can; an empty table gives no rows; columns
other than the id and the text play no part.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blockfactor.llm import words as w
from blockfactor.llm.components import connected_components
from blockfactor.llm.prefix_tree import PrefixTree
from blockfactor.llm.scratch import Scratch, broadcast_if_small

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Elements of the sets in one block of a group.
BLOCK_ELEMENTS = 2_000_000
LARGEST_SET = 1 << 31


def size_classes(percent: int) -> np.ndarray:
    """Smallest set size of each class.  Linked sets are in one class or in neighbouring ones."""
    starts = [1]
    while starts[-1] < LARGEST_SET:
        starts.append(max(starts[-1] + 1, -(-starts[-1] * 100 // percent)))
    return np.array(starts)


def shingle_sets(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, hashes) of the distinct shingles of each text, by row and hash."""
    return word_sets(*w.split_words(pc.ascii_lower(pc.fill_null(texts, ""))), len(texts), length)


def word_sets(words: pa.Array, rows: np.ndarray, n_texts: int, length: int) -> tuple[np.ndarray, np.ndarray]:
    """:func:`shingle_sets` from the lower-case words of the texts and the text of each word."""
    codes, distinct = w.encode_words(words)
    hashes = w.hash_words(distinct)[codes] if len(codes) else np.empty(0, np.uint64)
    runs, first = w.shingle_hashes(hashes, rows, length)
    of = rows[first]
    # A text with fewer words is one run, which differs from all runs of full length.
    sizes = np.bincount(rows, minlength=n_texts)[rows]
    for n_words in range(1, length):
        whole = np.flatnonzero(sizes == n_words)
        if len(whole):
            short, first = w.shingle_hashes(hashes[whole], rows[whole], n_words)
            runs = np.concatenate([runs, w.mix(short + np.uint64(n_words))])
            of = np.concatenate([of, rows[whole][first]])
    # Almost always in order by row and hash; else sort by both.
    keys = (of.astype(np.uint64) << np.uint64(44)) | (runs >> np.uint64(20))
    order = np.argsort(keys)
    keys, of, runs = keys[order], of[order], runs[order]
    if n_texts > 1 << 20 or ((keys[1:] == keys[:-1]) & (runs[1:] != runs[:-1])).any():
        order = np.lexsort((runs, of))
        of, runs = of[order], runs[order]
    new = np.ones(len(runs), bool)
    new[1:] = (runs[1:] != runs[:-1]) | (of[1:] != of[:-1])
    return of[new], runs[new]


def set_hashes(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> np.ndarray:
    """One hash for each set, 0 for an empty one."""
    out = np.zeros(n_rows, np.uint64)
    heads = np.flatnonzero(np.diff(rows, prepend=-1))
    if len(heads):
        sizes = np.diff(np.append(heads, len(rows))).astype(np.uint64)
        out[rows[heads]] = w.mix(np.add.reduceat(w.mix(hashes), heads) + sizes)
    return out.view(np.int64)


def segment_keys(rows: np.ndarray, hashes: np.ndarray, n_rows: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """(rows, keys) of the segments of each set, for its size class and the one below.

    There are two segments more than a linked pair can differ in, so two agree.
    A set with one empty segment need not name it, as another one agrees then.
    """
    starts = size_classes(percent)
    sizes = np.bincount(rows, minlength=n_rows)
    own = np.searchsorted(starts, sizes, side="right") - 1
    out_rows, out_keys = [], []
    for back in (0, 1):
        kind = own - back
        most = (100 - percent) * (starts[np.maximum(kind, 0) + 1] - 1) // percent  # elements that a pair can differ in
        parts = np.where((kind >= 0) & (most > 0) & (sizes > 0), most + 2, 0)
        used = parts[rows] > 0
        of, values = rows[used], hashes[used]
        segment = ((values >> np.uint64(32)) * parts[of].astype(np.uint64) >> np.uint64(32)).astype(np.int64)
        before = np.cumsum(parts) - parts
        slot = before[of] + segment  # ascending, as sets are in order of their hashes
        heads = np.flatnonzero(np.diff(slot, prepend=-1))
        keys = np.zeros(parts.sum(), np.uint64)
        if len(heads):
            keys[slot[heads]] = np.add.reduceat(w.mix(values), heads)
        filled = np.zeros(len(keys), bool)
        filled[slot[heads]] = True
        of_slot = np.repeat(np.arange(n_rows), parts)
        empty = np.bincount(of_slot[~filled], minlength=n_rows)
        named = filled | (empty > 1)[of_slot]
        number = np.arange(len(keys)) - before[of_slot]
        label = w.mix(((kind[of_slot] + 1) << 32 | number).astype(np.uint64))
        out_rows.append(of_slot[named])
        out_keys.append(w.mix(keys + label)[named])
    return np.concatenate(out_rows), np.concatenate(out_keys)


def _lists(rows: np.ndarray, values: np.ndarray, n_rows: int) -> pa.Array:
    """One list of longs for each row; ``values`` are in order of their rows."""
    return pa.ListArray.from_arrays(
        pa.array(np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)), pa.array(values.view(np.int64))
    )


def describe_sets(texts: DataFrame, length: int, percent: int, id_type: str) -> DataFrame:
    """(id, n_shingles, node, keys) of each text; ``node`` is the same for equal sets only."""

    def run(batches):
        for batch in batches:
            for part in w.text_slices(batch):
                n = part.num_rows
                rows, hashes = shingle_sets(part.column(1), length)
                sizes = np.bincount(rows, minlength=n)
                of, keys = segment_keys(rows, hashes, n, percent)
                order = np.argsort(of, kind="stable")
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(set_hashes(rows, hashes, n), mask=sizes == 0),
                        _lists(of[order], keys[order], n),
                    ],
                    ["id", "n_shingles", "node", "keys"],
                )

    return texts.mapInArrow(run, f"id {id_type}, n_shingles long, node long, keys array<long>")


def meeting_groups(described: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, component) of the sets that meet others in a segment."""
    keyed = described.select("node", F.explode("keys").alias("key"))
    meeting = keyed.groupBy("key").agg(F.min("node").alias("a"), F.max("node").alias("z")).where("a < z")
    meeting = scratch.write(meeting.select("key", "a"), "meeting")
    edges = keyed.join(broadcast_if_small(meeting), "key").select("a", F.col("node").alias("b")).distinct()
    return connected_components(edges, scratch)


def with_blocks(chosen: DataFrame, block_elements: int, scratch: Scratch) -> DataFrame:
    """``chosen`` with the number of blocks for each ``component``, by the sum of its set sizes ``n``."""
    blocks = chosen.groupBy("component").agg((1 + F.floor(F.sum("n") / block_elements)).alias("n_blocks"))
    return scratch.write(chosen.join(blocks, "component"), "dealt")


def tree_links(sets: DataFrame, percent: int) -> DataFrame:
    """Edges (a, b) between similar sets (node, elements) of each ``part``."""

    def run(batches):
        part, nodes, lists = None, [], []

        def search():
            # A node may come twice, from two copies of a text.
            chosen = list({node: k for k, node in enumerate(nodes)}.values())
            if len(chosen) < 2:
                return
            held = [lists[k] for k in chosen]
            tree = PrefixTree(np.concatenate(held), np.array([len(x) for x in held]))
            links = [(nodes[chosen[a]], nodes[chosen[b]]) for a, b in tree.links(percent)]
            if links:
                a, b = zip(*links)
                yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            column = batch.column(2)
            values, cuts = column.values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
            for k, (now, node) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                if now != part:
                    yield from search()
                    part, nodes, lists = now, [], []
                nodes.append(node)
                lists.append(values[cuts[k] : cuts[k + 1]].copy())
        yield from search()

    laid_out = sets.select("part", "node", "elements").repartition("part").sortWithinPartitions("part")
    return laid_out.mapInArrow(run, "a long, b long")


def _numbers(count) -> Column:
    """0, 1, ... below ``count``, one row each."""
    return F.explode(F.sequence(F.lit(0).cast("long"), count - 1))


def linked_sets(sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """(node, component) of linked sets, from (grp, n_blocks, node, elements)."""
    sets = sets.withColumn("block", F.pmod(F.xxhash64("node"), F.col("n_blocks")))
    # The first block goes with each other one; the only block of a group stays alone.
    others = F.sequence(F.lit(1).cast("long"), F.col("n_blocks") - 1)
    met = F.when((F.col("block") == 0) & (F.col("n_blocks") > 1), others).otherwise(F.array("block"))
    first = sets.select("grp", "node", "elements", F.explode(met).alias("with"))
    links = scratch.write(tree_links(first.withColumn("part", F.xxhash64("grp", "with")), percent), "links")
    large = sets.where("n_blocks > 1")
    if large.isEmpty():
        return connected_components(links, scratch)

    joined = scratch.write(connected_components(links, scratch), "joined")
    members = large.select("grp", "n_blocks", "node").distinct().join(joined, "node", "left")
    members = scratch.write(members.withColumn("component", F.coalesce("component", "node")), "members")
    parts = scratch.write(members.groupBy("grp", "n_blocks", "component").count(), "parts")
    # The rest of a group gets blocks in proportion to its number of sets.
    n_rest = F.sum("count") - F.max("count")
    rests = parts.groupBy("grp", "n_blocks").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"),
        F.ceil(n_rest * F.col("n_blocks") / F.sum("count")).alias("n_rests"),
    )
    rests = scratch.write(rests.where("n_rests > 0").drop("n_blocks"), "rests")
    apart = members.join(rests, "grp").select("node", (F.col("component") != F.col("largest")).alias("apart"), "n_rests")
    held = large.join(scratch.write(apart, "apart"), "node")
    every = held.select("grp", "node", "elements", "block", _numbers(F.col("n_rests")).alias("rest"))
    rest = F.pmod(F.xxhash64("node", F.lit(1)), F.col("n_rests")).alias("rest")
    moved = held.where("apart").select("grp", "node", "elements", _numbers(F.col("n_blocks")).alias("block"), rest)
    second = every.union(moved).withColumn("part", F.xxhash64("grp", "block", "rest"))
    return connected_components(links.union(tree_links(second, percent)), scratch)


def linked_documents(
    docs: DataFrame, length: int = 3, percent: int = 90, id_col="doc_id", text_col="text", block_elements: int = BLOCK_ELEMENTS
) -> DataFrame:
    """One row per document: (id, n_shingles, component_id).

    Sets link when their Jaccard similarity is ``percent`` or more.
    ``component_id`` is the smallest id that links reach, its own included.
    """
    scratch = Scratch(docs.sparkSession, "ngram-join")
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    described = scratch.write(describe_sets(texts, length, percent, id_type), "sets")
    groups = scratch.write(meeting_groups(described, scratch), "groups")

    # One document stands for all with its set; only these texts are read again.
    chosen = described.groupBy("node").agg(F.min("id").alias("id"), F.first("n_shingles").alias("n")).join(
        broadcast_if_small(groups), "node"
    )
    chosen = with_blocks(scratch.write(chosen, "chosen"), block_elements, scratch)

    def rebuild(batches):
        for batch in batches:
            for part in w.text_slices(batch):
                rows, hashes = shingle_sets(part.column(0), length)
                found = pa.RecordBatch.from_arrays(
                    [part.column(1), part.column(2), part.column(3), _lists(rows, hashes, part.num_rows)],
                    ["node", "grp", "n_blocks", "elements"],
                )
                # Another text may have the same id.
                right = set_hashes(rows, hashes, part.num_rows) == part.column(1).to_numpy()
                yield found.filter(pa.array(right))

    wanted = chosen.select(F.col("id").alias("_id"), "node", F.col("component").alias("grp"), "n_blocks")
    picked = texts.join(broadcast_if_small(wanted), F.col("id").eqNullSafe(F.col("_id"))).select("text", "node", "grp", "n_blocks")
    sets = scratch.write(picked.mapInArrow(rebuild, "node long, grp long, n_blocks long, elements array<long>"), "elements")
    linked = scratch.write(linked_sets(sets, percent, scratch), "linked")

    nodes = described.groupBy("node").agg(F.min("id").alias("first_id")).where("node is not null")
    named = nodes.join(broadcast_if_small(linked), "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = scratch.write(named, "named")
    smallest = named.groupBy("component").agg(F.min("first_id").alias("component_id"))
    names = scratch.write(named.join(smallest, "component").select("node", "component_id"), "names")
    return described.select("id", "n_shingles", "node").join(broadcast_if_small(names), "node", "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )
