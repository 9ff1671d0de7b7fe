"""Repeated paragraphs, copies with edits included.

A paragraph is a line of five words or more, and its set holds its runs of five
words.  MinHash bands bring paragraphs together: six bands of three values find
98 of 100 pairs with a similarity of 0.8, and more above it.  Paragraphs that
share a band, directly or through others, are searched with a prefix tree, which
compares whole sets exactly and joins those with a Jaccard similarity of 0.8 or
more.  It lists no pairs, so a paragraph may have any number of variants.
Each component keeps its first place, and the others are to be removed.

Defined results: null texts and shorter lines have no paragraphs; letters A-Z
count as a-z; repeated rows of one id are one place; a null id comes last in its
component; columns other than the id and the text play no part.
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
from blockfactor.llm.ngram_join import BLOCK_ELEMENTS, linked_sets, meeting_groups, set_hashes, with_blocks, word_sets
from blockfactor.llm.scratch import Scratch, broadcast_if_small

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE = 5
BANDS, VALUES = 6, 3
#: Odd factors, one for each MinHash value.
FACTORS = w.mix(np.arange(1, BANDS * VALUES + 1).astype(np.uint64)) | np.uint64(1)


def paragraphs_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, first word, words) of each paragraph, and (paragraph, hash) of the elements of their sets."""
    lists = pc.split_pattern(pc.ascii_lower(pc.fill_null(texts, "")), "\n")
    lines = lists.flatten()
    text_of = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    words, line_of = w.split_words(lines)
    n_words = np.bincount(line_of, minlength=len(lines))
    before = np.cumsum(n_words) - n_words
    first = before - before[np.searchsorted(text_of, text_of)]
    is_long = n_words >= SHINGLE
    in_long = is_long[line_of]
    number = np.cumsum(is_long) - 1
    of, hashes = word_sets(words.filter(pa.array(in_long)), number[line_of[in_long]], int(is_long.sum()), SHINGLE)
    return text_of[is_long], first[is_long], n_words[is_long], of, hashes


def band_keys(of: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The keys of each paragraph's bands, one row each."""
    heads = np.flatnonzero(np.diff(of, prepend=-1))
    keys = np.empty((len(heads), BANDS), np.uint64)
    for band in range(BANDS if len(heads) else 0):
        key = np.full(len(heads), band, np.uint64)
        for factor in FACTORS[band * VALUES : (band + 1) * VALUES]:
            key = w.mix(key + np.minimum.reduceat(w.mix(hashes * factor), heads))
        keys[:, band] = key
    return keys


def repeated_paragraphs(
    docs: DataFrame, percent: int = 80, id_col="doc_id", text_col="text", block_elements: int = BLOCK_ELEMENTS
) -> DataFrame:
    """One row per place of a paragraph that occurs more than once, edits included:
    (id, first_word, n_words, group_id, group_doc, removed).

    ``group_doc`` is the id of the group's first place, which is not ``removed``.  Words count from 0.
    """
    scratch = Scratch(docs.sparkSession, "paragraphs")
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))

    def sign(batches):
        for batch in batches:
            for part in w.text_slices(batch):
                rows, first, n_words, of, hashes = paragraphs_of(part.column(1))
                keys = band_keys(of, hashes)
                cuts = pa.array(np.arange(len(keys) + 1, dtype=np.int32) * BANDS)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(rows)),
                        pa.array(first),
                        pa.array(n_words),
                        pa.array(np.bincount(of, minlength=len(rows))),
                        pa.array(set_hashes(of, hashes, len(rows))),
                        pa.ListArray.from_arrays(cuts, pa.array(keys.ravel().view(np.int64))),
                    ],
                    ["id", "first_word", "n_words", "n", "node", "keys"],
                )

    schema = f"id {id_type}, first_word long, n_words long, n long, node long, keys array<long>"
    signed = scratch.write(texts.mapInArrow(sign, schema), "signed")
    groups = scratch.write(meeting_groups(signed, scratch), "groups")

    # One place stands for all with its set; only these texts are read again.
    place = F.min(F.struct("id", "first_word")).alias("place")
    chosen = signed.join(broadcast_if_small(groups), "node").groupBy("node", "component").agg(place, F.first("n").alias("n"))
    chosen = with_blocks(scratch.write(chosen, "chosen"), block_elements, scratch)
    wanted = chosen.groupBy(F.col("place.id").alias("_id")).agg(
        F.collect_list("node").alias("nodes"),
        F.collect_list("component").alias("groups"),
        F.collect_list("n_blocks").alias("blocks"),
    )
    wanted = scratch.write(wanted, "wanted")

    def rebuild(batches):
        for batch in batches:
            for part in w.text_slices(batch):
                rows, _, _, of, hashes = paragraphs_of(part.column(0))
                nodes = set_hashes(of, hashes, len(rows))
                held = {x: k for k, x in enumerate(zip(rows.tolist(), nodes.tolist()))}
                picks = part.column(1)
                owner = np.repeat(np.arange(part.num_rows), pc.list_value_length(picks).to_numpy(zero_copy_only=False))
                # Another text may have the same id and lack the paragraph.
                at = [held.get(x, -1) for x in zip(owner.tolist(), picks.flatten().to_pylist())]
                found = pa.array([k >= 0 for k in at], pa.bool_())
                cuts = np.searchsorted(of, np.arange(len(rows) + 1))
                sets = [hashes[cuts[k] : cuts[k + 1]].view(np.int64) for k in at if k >= 0]
                columns = [part.column(c).flatten().filter(found) for c in (1, 2, 3)]
                yield pa.RecordBatch.from_arrays(
                    [*columns, pa.array(sets, pa.list_(pa.int64()))], ["node", "grp", "n_blocks", "elements"]
                )

    picked = texts.join(broadcast_if_small(wanted), F.col("id").eqNullSafe(F.col("_id")))
    sets = picked.select("text", "nodes", "groups", "blocks").mapInArrow(
        rebuild, "node long, grp long, n_blocks long, elements array<long>"
    )
    linked = scratch.write(linked_sets(scratch.write(sets, "elements"), percent, scratch), "linked")

    places = signed.select("id", "first_word", "n_words", "node").distinct().join(broadcast_if_small(linked), "node", "left")
    places = scratch.write(places.withColumn("group_id", F.coalesce("component", "node")).drop("node", "component"), "places")
    order = F.struct(F.col("id").isNull().alias("unknown"), "id", "first_word")
    heads = places.groupBy("group_id").agg(F.min(order).alias("head"), F.count(F.lit(1)).alias("places")).where("places > 1")
    heads = scratch.write(heads.drop("places"), "heads")
    is_head = F.col("id").eqNullSafe(F.col("head.id")) & (F.col("first_word") == F.col("head.first_word"))
    return places.join(broadcast_if_small(heads), "group_id").select(
        F.col("id").alias(id_col), "first_word", "n_words", "group_id", F.col("head.id").alias("group_doc"), (~is_head).alias("removed")
    )
