"""Search documents by the words of many queries at once: Block-Max MaxScore.

All documents are searched.  Each task indexes its documents shard by shard
and searches a shard before it reads the next, so no index outlives its shard.
A posting list is cut into blocks that stay packed until they are needed, and
carries an upper bound of the scores in each block.

The best documents found so far set the score that others must reach.  Lists
are sorted by their bounds, and the weakest ones, which cannot reach that score
together, are not essential: no document is a candidate for them alone.  A
candidate goes when its sum and the bounds of its blocks in the remaining lists
stay below the score, and only the blocks of the others are unpacked.  The best
documents of all tasks are merged at the end.

Defined results: a null text has no terms, so it is not found, and a query
without terms finds nothing; repeated rows are documents or queries of their
own; equal scores come in order of the id, a null id last; an empty table gives
no rows; columns other than the ids and texts play no part.
"""

from __future__ import annotations

import math
import sys
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from blockfactor.llm import words as w
from blockfactor.llm.terms import terms_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 64
#: Text of the queries that one scan of the documents answers.
QUERY_BYTES = 8 << 20


class Query(NamedTuple):
    item: object
    terms: np.ndarray  # places in the vocabulary
    times: np.ndarray  # how often the query has each


class Shard:
    """Packed posting lists of the query terms in some documents."""

    def __init__(self, codes: np.ndarray, docs: np.ndarray, lengths: np.ndarray, norm: np.ndarray, n_codes: int):
        """``codes`` and ``docs`` are the term and the document of every occurrence."""
        keys = np.sort(codes * len(lengths) + docs)
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        times = np.diff(np.append(first, len(keys)))
        codes, docs = np.divmod(keys[first], len(lengths))
        self.norm = norm

        # Every list starts a block of its own.
        lists = np.flatnonzero(np.diff(codes, prepend=-1))
        in_list = np.arange(len(codes)) - np.repeat(lists, np.diff(np.append(lists, len(codes))))
        self.starts = np.append(np.flatnonzero(in_list % BLOCK == 0), len(codes))
        heads = self.starts[:-1]
        self.blocks_of = np.searchsorted(codes[heads], np.arange(n_codes + 1))

        # Packed: the first document of a block, gaps and times in few bytes.
        self.first = docs[heads]
        gaps = np.diff(docs, prepend=0)
        gaps[heads] = 0
        self.gaps = gaps.astype(np.min_scalar_type(gaps.max(initial=0)))
        self.times = times.astype(np.min_scalar_type(times.max(initial=0)))
        if len(heads):
            self.bounds = impact(np.maximum.reduceat(times, heads), np.minimum.reduceat(norm[docs], heads))
        else:
            self.bounds = np.empty(0, np.int64)

    def unpack(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and impacts of the postings in some blocks."""
        sizes = self.starts[blocks + 1] - self.starts[blocks]
        ends = np.cumsum(sizes)
        at = np.repeat(self.starts[blocks] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)
        run = np.cumsum(self.gaps[at].astype(np.int64))
        docs = run + np.repeat(self.first[blocks] - run[ends - sizes], sizes)
        return docs, impact(self.times[at].astype(np.int64), self.norm[docs])

    def search(self, query: Query, weights: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents whose score may be ``reach`` or more, and their scores.

        Every document that reaches it is among them, with its whole score.
        """
        factors = weights[query.terms] * query.times
        from_, to = self.blocks_of[query.terms], self.blocks_of[query.terms + 1]
        used = np.flatnonzero((to > from_) & (factors > 0))
        if not len(used):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        factors, from_, to = factors[used], from_[used], to[used]
        bounds = factors * [self.bounds[a:b].max() for a, b in zip(from_, to)]
        order = np.argsort(bounds)
        factors, from_, to = factors[order], from_[order], to[order]
        up_to = np.cumsum(bounds[order])  # most that the lists up to here add together
        essential = int(np.searchsorted(up_to, reach))
        if essential == len(order):
            return np.empty(0, np.int64), np.empty(0, np.int64)

        blocks = [np.arange(a, b) for a, b in zip(from_[essential:], to[essential:])]
        docs, impacts = self.unpack(np.concatenate(blocks))
        sizes = [self.starts[b] - self.starts[a] for a, b in zip(from_[essential:], to[essential:])]
        totals = np.zeros(len(self.norm), np.int64)
        np.add.at(totals, docs, impacts * np.repeat(factors[essential:], sizes))
        found = np.flatnonzero(totals)
        scores = totals[found]
        for k in range(essential - 1, -1, -1):
            near = scores + up_to[k] >= reach
            found, scores = found[near], scores[near]
            if not len(found):
                break
            # The block that would hold each candidate; before the first one there is none.
            block = from_[k] + np.searchsorted(self.first[from_[k] : to[k]], found, side="right") - 1
            most = np.where(block >= from_[k], factors[k] * self.bounds[block], 0)
            near = scores + most + (up_to[k - 1] if k else 0) >= reach
            found, scores, block = found[near], scores[near], block[near]
            block = np.unique(block[block >= from_[k]])
            docs, impacts = self.unpack(block)
            totals[found] = 0
            totals[docs] = impacts * factors[k]
            scores = scores + totals[found]
            totals[docs] = 0
        return found, scores


def impact(times: np.ndarray, norm: np.ndarray) -> np.ndarray:
    """What a term adds to a score, before its weight: more for more ``times``
    in the document, less for a longer document (a higher ``norm``)."""
    return 1_000_000_000 * times // (1000 * times + 8 * norm)


def _query_terms(texts: pa.Array, vocabulary: pa.Array):
    """Text and code of every occurrence of a vocabulary term, and the number of all terms by text."""
    terms = terms_of(texts)
    lengths = np.bincount(terms.rows, minlength=len(texts))
    codes, distinct = terms.encode()
    known = pc.fill_null(pc.index_in(distinct, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
    codes = known.astype(np.int64)[codes]
    return terms.rows[codes >= 0], codes[codes >= 0], lengths


def _statistics(texts: DataFrame, vocabulary) -> tuple[int, int, np.ndarray]:
    """Documents with terms, all their terms, and the documents of each vocabulary term."""

    def count(batches):
        words = vocabulary.value
        holding, n_docs, n_terms = np.zeros(len(words), np.int64), 0, 0
        for batch in batches:
            for part in w.text_slices(batch):
                rows, codes, lengths = _query_terms(part.column(0), words)
                keys = np.sort(codes * part.num_rows + rows)
                keys = keys[np.diff(keys, prepend=-1) > 0]
                holding += np.bincount(keys // max(1, part.num_rows), minlength=len(words))
                n_docs += int((lengths > 0).sum())
                n_terms += int(lengths.sum())
        used = np.flatnonzero(holding)
        terms = np.concatenate([used, [-1, -2]])
        yield pa.RecordBatch.from_arrays(
            [pa.array(terms), pa.array(np.concatenate([holding[used], [n_docs, n_terms]]))], ["term", "n"]
        )

    counted = texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = {r["term"]: r["n"] for r in counted.collect()}  # no more rows than the vocabulary has terms
    return found.get(-1, 0), found.get(-2, 0), np.array([found.get(k, 0) for k in range(len(vocabulary.value))], np.int64)


def _read_queries(rows: list) -> tuple[list[Query], pa.Array]:
    terms = terms_of(pa.array([r["text"] for r in rows], pa.string()))
    codes, vocabulary = terms.encode()
    cuts = np.searchsorted(terms.rows, np.arange(len(rows) + 1))
    queries = []
    for row, a, b in zip(rows, cuts[:-1], cuts[1:]):
        counts = Counter(codes[a:b].tolist())
        queries.append(Query(row["item"], np.array(list(counts), np.int64), np.array(list(counts.values()), np.int64)))
    return queries, vocabulary


def search(
    docs: DataFrame, items: DataFrame, top: int = 10, id_col="doc_id", text_col="text", item_col="item_id", query_col="text"
) -> DataFrame:
    """(item, rank, id, score): the ``top`` documents of every row of ``items``
    with a score above 0, best first.

    Items are searched in batches of bounded size, so there may be any number.
    """
    spark = docs.sparkSession
    asked = items.select(items[item_col].alias("item"), items[query_col].alias("text"))
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_batches = 1 + size // QUERY_BYTES
    batch_of = F.pmod(F.xxhash64("item", "text"), F.lit(n_batches))
    parts = [_search_batch(docs, asked.where(batch_of == k), top, id_col, text_col) for k in range(n_batches)]
    found = parts[0]
    for part in parts[1:]:
        found = found.union(part)
    return found.select(F.col("item").alias(item_col), "rank", F.col("id").alias(id_col), "score")


def _search_batch(docs: DataFrame, asked: DataFrame, top: int, id_col: str, text_col: str) -> DataFrame:
    context = docs.sparkSession.sparkContext
    texts = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    id_field, item_field = texts.schema["id"], asked.schema["item"]
    queries, words = _read_queries(asked.collect())  # QUERY_BYTES of text on average
    vocabulary = context.broadcast(words)
    n_docs, n_terms, holding = _statistics(texts.select("text"), vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in holding.tolist()], np.int64)
    plan = context.broadcast((queries, weights))

    kinds = [pa.int64(), to_arrow_type(item_field.dataType), to_arrow_type(id_field.dataType), pa.int64()]

    def run(batches):
        asked_here, weight = plan.value
        words_here = vocabulary.value
        best = [[] for _ in asked_here]
        for batch in batches:
            for part in w.text_slices(batch):
                rows, codes, lengths = _query_terms(part.column(1), words_here)
                norm = 25 + 75 * lengths * n_docs // max(1, n_terms)
                shard = Shard(codes, rows, lengths, norm, len(words_here))
                ids = part.column(0)
                place = np.empty(len(ids), np.int64)
                place[pc.sort_indices(ids, null_placement="at_end").to_numpy()] = np.arange(len(ids))
                for k, query in enumerate(asked_here):
                    reach = best[k][-1][0] if len(best[k]) == top else 1
                    found, scores = shard.search(query, weight, reach)
                    for i in np.lexsort((place[found], -scores))[:top]:
                        best[k].append((int(scores[i]), ids[int(found[i])].as_py()))
                    best[k].sort(key=lambda x: (-x[0], x[1] is None, x[1]))
                    del best[k][top:]
        hits = [(k, asked_here[k].item, doc, score) for k, heap in enumerate(best) for score, doc in heap]
        columns = zip(*hits) if hits else [()] * 4
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns, kinds)), ["query", "item", "id", "score"])

    schema = f"query long, item {item_field.dataType.simpleString()}, id {id_field.dataType.simpleString()}, score long"
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = texts.mapInArrow(run, schema).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= top).select("item", "rank", "id", "score")
