"""Numpy kernels that match query vectors with blocks of catalog vectors.

A task holds its queries and their best entries so far, while the blocks of the
catalog stream past, longest vectors first.  Self-contained and shipped by value.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

QUERY, BLOCK = 0, 1
MATCH_SCHEMA = "qid long, cid long, score double"
#: Scores computed at once: this many times the vectors of a block.
SUB_BATCH = 512
#: Share of |q||c| by which a matrix product may differ from a sum in order.
SLACK = 1e-12


def row_matrix(column: pa.Array) -> np.ndarray:
    """A list column as a matrix; all lists have one length."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt(ordered_dot(vectors, vectors))


def ordered_dot(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Row by row, the products summed in the order of the components, so that
    equal vectors have equal scores wherever they stand."""
    total = np.zeros(len(a))
    for k in range(a.shape[1]):
        total += a[:, k] * b[:, k]
    return total


def pack_blocks(block_rows: int):
    """``mapInArrow`` function from (id, vec) rows, sorted by descending length,
    to (longest, ids, values) rows of up to ``block_rows`` vectors."""

    def block(ids, values):
        ids, values = np.concatenate(ids), np.concatenate(values)
        return pa.RecordBatch.from_arrays(
            [pa.array([lengths(values).max()]), pa.array([ids]), pa.array([values.ravel()])], ["longest", "ids", "vec"]
        )

    def run(batches):
        ids, values, held = [], [], 0
        for batch in batches:
            new_ids, new_values = batch.column(0).to_numpy(), row_matrix(batch.column(1))
            while len(new_ids):
                room = block_rows - held
                ids.append(new_ids[:room])
                values.append(new_values[:room])
                held += len(ids[-1])
                new_ids, new_values = new_ids[room:], new_values[room:]
                if held == block_rows:
                    yield block(ids, values)
                    ids, values, held = [], [], 0
        if held:
            yield block(ids, values)

    return run


class Matcher:
    """The queries of one task and the best catalog entries of each."""

    def __init__(self, ids, vectors, floors, skipped, top: int, cosine: bool):
        self.ids, self.vectors, self.floors = ids, vectors, floors
        self.lengths = lengths(vectors)
        self.top, self.cosine = top, cosine
        # Entries that a query must not get, in order of the entry.
        owner = np.repeat(np.arange(len(ids)), [len(x) for x in skipped])
        entries = np.concatenate(skipped) if len(skipped) else np.empty(0, np.int64)
        order = np.argsort(entries, kind="stable")
        self.skip_entry, self.skip_owner = entries[order], owner[order]
        self.best_id = np.zeros((len(ids), top), np.int64)
        self.best_score = np.full((len(ids), top), -np.inf)

    def reach(self) -> np.ndarray:
        """The score that an entry needs to be among the best of each query."""
        return np.maximum(self.floors, self.best_score[:, -1])

    def see(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Match one block."""
        sizes = lengths(vectors)
        if self.cosine:
            asked = np.arange(len(self.ids))
        else:
            # No score is above the product of the lengths.
            asked = np.flatnonzero(self.lengths * sizes.max() * (1 + SLACK) >= self.reach())
        # The cells to leave out: for each entry of the block, its run in the list of skips.
        first, last = (np.searchsorted(self.skip_entry, ids, side=s) for s in ("left", "right"))
        runs = last - first
        ends = np.cumsum(runs)
        at = np.repeat(first - ends + runs, runs) + np.arange(ends[-1] if len(ends) else 0)
        owners, columns = self.skip_owner[at], np.repeat(np.arange(len(ids)), runs)
        order = np.argsort(owners, kind="stable")
        owners, columns = owners[order], columns[order]
        for start in range(0, len(asked), SUB_BATCH):
            rows = asked[start : start + SUB_BATCH]
            scale = self.lengths[rows][:, None] * sizes[None, :]
            scores = self.vectors[rows] @ vectors.T
            if self.cosine:
                scores /= scale
                scale = np.ones_like(scale)
            a, b = np.searchsorted(owners, [rows[0], rows[-1] + 1])
            place = np.searchsorted(rows, owners[a:b])
            hit = rows[np.minimum(place, len(rows) - 1)] == owners[a:b]
            scores[place[hit], columns[a:b][hit]] = -np.inf
            self._keep(rows, scores, SLACK * scale, ids, vectors, sizes)

    def _keep(self, rows, scores, slack, ids, vectors, sizes) -> None:
        reach = self.reach()[rows]
        if scores.shape[1] > self.top:
            kth = np.partition(scores, -self.top, axis=1)[:, -self.top]
            reach = np.maximum(reach, kth)
        r, c = np.nonzero((scores >= reach[:, None] - 2 * slack) & (scores > -np.inf))
        exact = ordered_dot(self.vectors[rows[r]], vectors[c])
        if self.cosine:
            exact /= self.lengths[rows[r]] * sizes[c]
        # With the best so far; higher scores first, then smaller ids.
        old_r, old_k = np.nonzero(self.best_score[rows] > -np.inf)
        r = np.concatenate([r, old_r])
        found = np.concatenate([ids[c], self.best_id[rows[old_r], old_k]])
        exact = np.concatenate([exact, self.best_score[rows[old_r], old_k]])
        order = np.lexsort((found, -exact, r))
        r, found, exact = r[order], found[order], exact[order]
        place = np.arange(len(r)) - np.searchsorted(r, r)
        kept = place < self.top
        self.best_id[rows[r[kept]], place[kept]] = found[kept]
        self.best_score[rows[r[kept]], place[kept]] = exact[kept]

    def rows(self) -> pa.RecordBatch:
        q, k = np.nonzero((self.best_score > -np.inf) & (self.best_score >= self.floors[:, None]))
        columns = [self.ids[q], self.best_id[q, k], self.best_score[q, k]]
        return pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["qid", "cid", "score"])


def match_stream(top: int, cosine: bool):
    """``mapInArrow`` function over the sorted stream of one or more parts:
    the queries of a part (kind QUERY), then the catalog blocks that it needs."""

    def run(batches):
        part, arriving, matcher = None, [], None

        def close():
            if arriving and matcher is None:
                return Matcher(*gather(arriving), top, cosine)
            return matcher

        for batch in batches:
            parts, kinds = batch.column("part").to_numpy(), batch.column("kind").to_numpy()
            cuts = np.flatnonzero((np.diff(parts) != 0) | (np.diff(kinds) != 0)) + 1
            for start, stop in zip([0, *cuts], [*cuts, len(parts)]):
                if start == stop:
                    continue
                if parts[start] != part:
                    matcher = close()
                    if matcher is not None:
                        yield matcher.rows()
                    part, arriving, matcher = parts[start], [], None
                piece = batch.slice(start, stop - start)
                if kinds[start] == QUERY:
                    arriving.append(piece)
                    continue
                matcher = close()
                if matcher is None:
                    continue
                for ids, values in zip(piece.column("ids"), piece.column("vec")):
                    ids = ids.values.to_numpy()
                    matcher.see(ids, values.values.to_numpy().reshape(len(ids), -1))
        matcher = close()
        if matcher is not None:
            yield matcher.rows()

    return run


def gather(pieces: list) -> tuple:
    """Ids, vectors, floors and skipped entries of some query rows."""
    ids = np.concatenate([x.column("qid").to_numpy() for x in pieces])
    vectors = np.concatenate([row_matrix(x.column("vec")) for x in pieces])
    floors = np.concatenate([x.column("floor").to_numpy() for x in pieces])
    skipped = [row.values.to_numpy() for x in pieces for row in x.column("ids")]
    return ids, vectors, floors, skipped
