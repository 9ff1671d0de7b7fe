"""Repeated stretches: windows of words that occur more than once.

Texts repeat each other in the middle of a line as often as in whole lines, so
the windows compared here do not begin at line ends but where the words
themselves say so.  Of every 5 neighbouring five-word shingles the smallest
hash marks a start, and a window is the 16 shingles from there on, 20 words.
Any run of 24 words thus has at least one whole window inside, cut in the same
way wherever the run stands.

Passages that are edited copies of each other meet in the runs between the
edits.  A changed word inside a passage alters 5 shingles.  At a Jaccard
similarity of 0.8 at most a ninth of a passage's shingles are altered, so two
such passages of 27 words or more always have a run of 24 words in common.  No
pairs are compared, and a passage may have any number of variants.  The places of
one window are a group, and the first place of each group is kept.

Defined results: texts of fewer than 20 words and null texts have no windows;
letters A-Z count as a-z; repeated rows of one id are one place; a null id comes
last in its group; columns other than the id and the text play no part.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfactor.llm import words as w
from blockfactor.llm.bit_table import bit_table, may_hold
from blockfactor.llm.scratch import Scratch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE, REACH, SPAN = 5, 5, 16


def sliding_min(values: np.ndarray, length: int) -> np.ndarray:
    """The minimum of every run of ``length`` values."""
    size = 1
    while 2 * size <= length:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    rest = length - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def windows(texts: pa.Array):
    """(row, first word, shingle hashes (n, SPAN)) of the windows of some texts."""
    words, rows = w.split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    codes, distinct = w.encode_words(words)
    hashes = w.hash_words(distinct)[codes] if len(codes) else np.empty(0, np.uint64)
    runs, first = w.shingle_hashes(hashes, rows, SHINGLE)
    of = rows[first]
    starts = np.zeros(len(runs), bool)
    if len(runs) >= REACH:
        smallest = sliding_min(runs, REACH)
        # A run over two texts marks nothing; its place in the maximum is empty.
        smallest[of[: len(smallest)] != of[REACH - 1 :]] = 0
        padded = np.concatenate([np.zeros(REACH - 1, np.uint64), smallest, np.zeros(REACH - 1, np.uint64)])
        starts = ~sliding_min(~padded, REACH) == runs
    # Texts that may be too short for a marked window have one at their start.
    begins = np.flatnonzero(np.r_[True, of[1:] != of[:-1]]) if len(of) else np.empty(0, np.int64)
    sizes = np.diff(np.r_[begins, len(of)])
    starts[begins[sizes < SPAN + REACH - 1]] = True
    at = np.flatnonzero(starts)
    at = at[at + SPAN <= len(runs)]
    at = at[of[at] == of[at + SPAN - 1]]
    return of[at], (first - np.searchsorted(rows, of))[at], runs[at[:, None] + np.arange(SPAN)]


def content_hash(shingles: np.ndarray) -> np.ndarray:
    total = np.zeros(len(shingles), np.uint64)
    for k in range(SPAN):
        total = w.mix(total + shingles[:, k])
    return total.view(np.int64)


def repeated_stretches(docs: DataFrame, id_col="doc_id", text_col="text") -> DataFrame:
    """One row per place of a window that occurs more than once:
    (id, first_word, n_words, group_id, group_doc, removed).

    ``group_doc`` is the id of the group's first place, which is not ``removed``.  Words count from 0.
    """
    scratch = Scratch(docs.sparkSession, "passages")
    id_type = docs.schema[id_col].dataType.simpleString()

    def sign(batches):
        for batch in batches:
            for part in w.text_slices(batch):
                of, first, shingles = windows(part.column(1))
                columns = [part.column(0).take(pa.array(of)), pa.array(first), pa.array(content_hash(shingles))]
                yield pa.RecordBatch.from_arrays(columns, ["id", "first_word", "group_id"])

    two = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    schema = f"id {id_type}, first_word long, group_id long"
    signed = scratch.write(two.mapInArrow(sign, schema), "windows")
    repeated = signed.groupBy("group_id").agg(F.count(F.lit(1)).alias("places")).where("places > 1")
    repeated = scratch.write(repeated.select(F.col("group_id").alias("key")), "repeated")
    may_repeat = bit_table(repeated, "key")

    def pick(batches):
        for batch in batches:
            yield batch.filter(pa.array(may_hold(may_repeat.value, batch.column(2).to_numpy())))

    grouped = signed.mapInArrow(pick, schema).join(repeated, F.col("group_id") == F.col("key")).drop("key")
    # Written before repeated rows go, so that Spark can split the places of a common window over tasks.
    places = scratch.write(grouped, "places")
    scratch.drop(signed)
    grouped = scratch.write(places.distinct(), "grouped")
    order = F.struct(F.col("id").isNull().alias("unknown"), "id", "first_word")
    # Neighbouring windows of one document overlap, and do not repeat each other.
    apart = (
        (F.min("id") != F.max("id"))
        | (F.count("id").between(1, F.count(F.lit(1)) - 1))
        | (F.max("first_word") - F.min("first_word") >= SPAN + SHINGLE - 1)
    )
    heads = grouped.groupBy("group_id").agg(F.min(order).alias("head"), apart.alias("apart")).where("apart")
    heads = scratch.write(heads.drop("apart"), "heads")
    # What overlaps the first place in its own document stays with it.
    near = F.col("first_word") - F.col("head.first_word") < SPAN + SHINGLE - 1
    kept = F.col("id").eqNullSafe(F.col("head.id")) & near
    return grouped.join(heads, "group_id").select(
        F.col("id").alias(id_col),
        "first_word",
        F.lit(SPAN + SHINGLE - 1).alias("n_words"),
        "group_id",
        F.col("head.id").alias("group_doc"),
        (~kept).alias("removed"),
    )
