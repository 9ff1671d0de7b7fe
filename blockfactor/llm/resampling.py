"""Draw the documents that look most like a target corpus.

Every run of one to three terms of a text is a feature and falls into a bucket
by its CRC-32.  A bucket's gain is the logarithm of how much more often the
target corpus uses it than the documents do.  The sum of gains is a document's
importance weight; with Gumbel noise added, the highest scores are a sample
without replacement in proportion to the weights (Xie et al., 2023).

The bytes of all features of one length form a matrix, and one pass over its
columns computes all their checksums.  Only the bucket counts leave the tasks,
so neither features nor texts are shuffled.

Defined results: a null text has no features and weight 0; repeated rows are
documents of their own and count each time; a null id is hashed like an empty
one and comes first among ties; without a target or without documents, counts
are 0 and the gains follow from that; columns other than the id and the text
play no part.
"""

from __future__ import annotations

import math
import sys
import zlib

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfactor.llm import words as w
from blockfactor.llm.scratch import Scratch
from blockfactor.llm.terms import Terms, terms_of
from blockfactor.operators.blocks import with_global_position

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOST_TERMS = 3
SLICE_BYTES = 4 << 20
#: Terms whose features are held at once, also when one text has more.
BLOCK_TERMS = 1 << 20
#: A longer feature, of which there are few, would take a matrix of its own.
LONGEST_ROW = 1024


def _crc_table() -> np.ndarray:
    table = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        table = (table >> np.uint32(1)) ^ np.where(table & np.uint32(1), np.uint32(0xEDB88320), np.uint32(0))
    return table


CRC_TABLE = _crc_table()


def checksums(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of every slice ``data[start : start + length]``."""
    out = np.empty(len(starts), np.uint32)
    order = np.argsort(lengths, kind="stable")
    cuts = np.flatnonzero(np.diff(lengths[order], prepend=-1))
    for bucket in np.split(order, cuts[1:]) if len(order) else ():
        length = int(lengths[bucket[0]])
        if length > LONGEST_ROW:
            out[bucket] = [zlib.crc32(data[s : s + length]) for s in starts[bucket]]
            continue
        matrix = np.lib.stride_tricks.sliding_window_view(data, length)[starts[bucket]]
        sums = np.full(len(bucket), 0xFFFFFFFF, np.uint32)
        for column in np.ascontiguousarray(matrix.T):
            sums = CRC_TABLE[(sums ^ column) & np.uint32(0xFF)] ^ (sums >> np.uint32(8))
        out[bucket] = ~sums
    return out


def feature_buckets(terms: Terms, n_buckets: int):
    """Yield (row, bucket) of all features, some at a time.

    Each distinct feature of a block of terms is hashed once.
    """
    codes, distinct = terms.encode()
    for start in range(0, len(codes), BLOCK_TERMS):
        run = codes[start : start + BLOCK_TERMS]
        for length in range(1, MOST_TERMS + 1):
            if length > 1:
                following = codes[start + length - 1 : start + length - 1 + len(run)]
                run = run[: len(following)] * len(distinct) + following
            encoded = pa.array(run).dictionary_encode()
            run = encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
            first = np.arange(start, start + len(run))
            # A run over two texts is no feature.
            inside = terms.rows[first] == terms.rows[first + length - 1]
            place = np.full(len(encoded.dictionary), -1)
            place[run[inside]] = first[inside]
            found = np.flatnonzero(place >= 0)
            at = place[found]
            sums = checksums(terms.data, terms.starts[at], terms.ends[at + length - 1] - terms.starts[at])
            buckets = np.zeros(len(place), np.int64)
            buckets[found] = sums % n_buckets
            yield terms.rows[first[inside]], buckets[run[inside]]


def bucket_counts(docs: DataFrame, n_buckets: int, text_col="text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches):
        total = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for part in w.text_slices(batch, limit=SLICE_BYTES):
                for _, buckets in feature_buckets(terms_of(part.column(0)), n_buckets):
                    total += np.bincount(buckets, minlength=n_buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = docs.select(docs[text_col].alias("text")).mapInArrow(count, "bucket long, n long")
    out = np.zeros(n_buckets, np.int64)
    for row in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect():  # n_buckets rows at most
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Gain of each bucket in thousandths of a natural logarithm, rounded down."""
    n_buckets, s_all, t_all = len(source), int(source.sum()), int(target.sum())
    return np.array(
        [
            math.floor(1000 * math.log((t + 1.0) * (s_all + n_buckets) / ((s + 1.0) * (t_all + n_buckets))))
            for s, t in zip(source.tolist(), target.tolist())
        ],
        np.int64,
    )


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 5,
    min_terms: int = 20,
    n_buckets: int = 10_000,
    seed: int = 42,
    id_col="doc_id",
    text_col="text",
) -> DataFrame:
    """(id, n_features, weight, score, rank) of every document.

    ``rank`` counts the drawn documents from 1, best first, ties by id.  They are
    ``percent`` of those with at least ``min_terms`` terms.  Others have no rank.
    ``target`` has the texts to resemble in a column of the same name.
    """
    scratch = Scratch(docs.sparkSession, "resampling")
    id_type = docs.schema[id_col].dataType.simpleString()
    source = bucket_counts(docs, n_buckets, text_col)
    gains = bucket_gains(source, bucket_counts(target, n_buckets, text_col))

    def weigh(batches):
        for batch in batches:
            for part in w.text_slices(batch, limit=SLICE_BYTES):
                terms = terms_of(part.column(1))
                size, weight = np.zeros((2, part.num_rows), np.int64)
                for rows, buckets in feature_buckets(terms, n_buckets):
                    size += np.bincount(rows, minlength=part.num_rows)
                    # Sums of whole numbers far below 2^53 are exact in doubles.
                    weight += np.bincount(rows, gains[buckets], part.num_rows).astype(np.int64)
                n_terms = np.bincount(terms.rows, minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(n_terms), pa.array(size), pa.array(weight)],
                    ["id", "n_terms", "n_features", "weight"],
                )

    weighed = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).mapInArrow(
        weigh, f"id {id_type}, n_terms long, n_features long, weight long"
    )
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    uniform = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = weighed.select(
        "id", "n_features", "weight", (F.col("weight") + noise).alias("score"), (F.col("n_terms") < min_terms).alias("short")
    )
    scored = scratch.write(scored, "scored")
    drawn = scored.where("not short").count() * percent // 100
    order = [F.col("short"), F.desc("score"), F.col("id")]
    ranked = with_global_position(scored, order, "place")
    rank = F.when(~F.col("short") & (F.col("place") <= drawn), F.col("place"))
    return ranked.select(F.col("id").alias(id_col), "n_features", "weight", "score", rank.alias("rank"))
