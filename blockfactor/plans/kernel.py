"""The SGD kernel: trains the blocks of one stratum from a sorted stream of rows.

The rows of a block come in this order: the vectors of its movies; then, user
by user, the user's vector and ratings.  No other block of the same stratum
touches these vectors, so blocks run in parallel while the updates inside a
block run in sequence.  A task holds the block's movie vectors and one batch of
rows.  A user's vector leaves with the batch that ends the user's ratings, and
the movie vectors leave at the end of the block.

Several models (for example the settings of a parameter grid) can share one
pass: their vectors are told apart by the ``model`` column and each is trained
on the same ratings in turn.

This module is self-contained (numpy and pyarrow only) and ships to Python
workers by value.
"""

from __future__ import annotations

import sys
from operator import mul
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Ship this module's functions by value, so executors need not have the
# package installed to run the kernel.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FACTOR_SCHEMA = "model int, side string, id long, n long, vec array<double>"
FACTOR_COLUMNS = ["model", "side", "id", "n", "vec"]

ERROR_SCHEMA = "model int, part long, n long, n_cold long, sse double"
ERROR_COLUMNS = ["model", "part", "n", "n_cold", "sse"]

#: What a row of the stream holds, in the order of the stream.
MOVIE_VECTOR, USER_VECTOR, RATING = 0, 1, 2
STREAM_COLUMNS = ["block", "kind", "user_id", "movie_id", "rating", "model", "n", "vec"]


class DivergenceError(ArithmeticError):
    """Raised when an update produces a non-finite factor component."""


class Vectors(NamedTuple):
    """Vectors of one model and side, in ascending order of their ids."""

    ids: np.ndarray
    n: pa.Array
    values: np.ndarray

    def part(self, start: int, stop: int) -> "Vectors":
        return Vectors(self.ids[start:stop], self.n.slice(start, stop - start), self.values[start:stop])

    def look_up(self, ids: np.ndarray) -> tuple:
        """Places of ``ids``, and which of them are here."""
        at = np.minimum(np.searchsorted(self.ids, ids), len(self.ids) - 1)
        return at, self.ids[at] == ids

    def find(self, ids: np.ndarray, block: int) -> np.ndarray:
        """Places of ``ids``, all of which must be here."""
        at = np.searchsorted(self.ids, ids)
        if len(ids) and (not len(self.ids) or (self.ids[np.minimum(at, len(self.ids) - 1)] != ids).any()):
            raise ValueError(f"block {block}: a rating has no user or movie vector")
        return at

    def penalties(self, reg: float) -> list:
        """2 * reg / N per vector; vectors without ratings never use it."""
        counts = pc.fill_null(self.n, 0).to_numpy(zero_copy_only=False).astype(np.float64)
        return (2.0 * reg / np.maximum(counts, 1.0)).tolist()

    def rows(self, model: int, side: str, block: int) -> pa.RecordBatch:
        if not np.isfinite(self.values).all():
            raise DivergenceError(
                f"block {block}: SGD diverged (non-finite factor); use smaller "
                "step sizes (larger tau0 or beta) or a lower rank"
            )
        size, rank = self.values.shape
        cuts = pa.array(np.arange(size + 1, dtype=np.int32) * rank)
        columns = [
            pa.array(np.full(size, model, np.int32)),
            pa.array([side] * size, pa.string()),
            pa.array(self.ids),
            self.n,
            pa.ListArray.from_arrays(cuts, pa.array(self.values.ravel())),
        ]
        return pa.RecordBatch.from_arrays(columns, FACTOR_COLUMNS)


def join_vectors(parts: list) -> Vectors:
    ids, n, values = zip(*parts)
    return Vectors(np.concatenate(ids), pa.concat_arrays(n), np.concatenate(values))


class BlockTrainer:
    """Trains one block as its rows arrive."""

    def __init__(self, block: int, settings: dict, n0: int):
        self.block, self.settings, self.n0 = block, settings, n0
        self.arriving = {m: [] for m in settings}
        self.movies: dict[int, Vectors] = {}
        self.movie_penalties: dict[int, list] = {}
        self.last_user: dict[int, Vectors] = {}
        self.position = 0

    def take(self, rows: pa.RecordBatch):
        """Use the next rows; yields the vectors of users that are done."""
        kind = rows.column("kind").to_numpy()
        first_user, n_rows = int(np.searchsorted(kind > MOVIE_VECTOR, True)), len(kind)
        for m, vectors in self._vectors(rows.slice(0, first_user), "movie_id"):
            self.arriving[m].append(vectors)
        if first_user == n_rows:
            return
        self._close_movies()
        rows, kind = rows.slice(first_user), kind[first_user:]
        ratings = rows.filter(pa.array(kind == RATING))
        users, movies, values = (ratings.column(c).to_numpy() for c in ("user_id", "movie_id", "rating"))
        positions = self.n0 + self.position + np.arange(len(values), dtype=np.float64)
        self.position += len(values)
        new = dict(self._vectors(rows.filter(pa.array(kind == USER_VECTOR)), "user_id"))
        for m, (reg, beta, tau0) in self.settings.items():
            held = [x[m] for x in (self.last_user, new) if m in x]
            if len(values) and not (held and m in self.movies):
                raise ValueError(f"block {self.block}: ratings without factor vectors")
            if not held:
                continue
            held = join_vectors(held)
            if len(values):
                w_at = held.find(users, self.block)
                h_at = self.movies[m].find(movies, self.block)
                penalties = (held.penalties(reg), self.movie_penalties[m]) if reg else None
                steps = (tau0 + positions) ** (-beta)
                train(held.values, self.movies[m].values, w_at, h_at, values, steps, penalties)
            # The next batch may go on with the last user.
            self.last_user[m] = held.part(len(held.ids) - 1, len(held.ids))
            yield held.part(0, len(held.ids) - 1).rows(m, "W", self.block)

    def finish(self):
        """Yields the vectors of the last user and of the movies."""
        self._close_movies()
        for side, vectors in (("W", self.last_user), ("H", self.movies)):
            for m, held in vectors.items():
                yield held.rows(m, side, self.block)

    def _vectors(self, rows: pa.RecordBatch, id_col: str):
        """(model, vectors) of the rows of one side."""
        models = rows.column("model").to_numpy(zero_copy_only=False)
        for m in np.unique(models).tolist():
            own = rows.filter(pa.array(models == m))
            ids, lists = own.column(id_col).to_numpy(), own.column("vec")
            sizes = pc.list_value_length(lists)
            if sizes.null_count or pc.min(sizes).as_py() != pc.max(sizes).as_py():
                raise ValueError(f"block {self.block}: factor vectors of unequal length")
            # A writable copy, which training changes in place.
            values = np.array(lists.flatten().to_numpy(zero_copy_only=False)).reshape(len(ids), -1)
            yield int(m), Vectors(ids, own.column("n"), values)

    def _close_movies(self) -> None:
        for m, parts in self.arriving.items():
            if parts:
                self.movies[m] = join_vectors(parts)
                self.movie_penalties[m] = self.movies[m].penalties(self.settings[m][0])
        self.arriving = {m: [] for m in self.settings}


class BlockScorer(BlockTrainer):
    """Adds up the squared errors of a block's ratings as its rows arrive.

    The ``n`` of a rating is the group that its error counts for.  An id without
    a vector scores 0 and makes the rating a cold one.
    """

    def take(self, rows: pa.RecordBatch):
        kind = rows.column("kind").to_numpy()
        first_user = int(np.searchsorted(kind > MOVIE_VECTOR, True))
        for m, vectors in self._vectors(rows.slice(0, first_user), "movie_id"):
            self.arriving[m].append(vectors)
        if first_user == len(kind):
            return
        if any(self.arriving.values()):
            self._close_movies()
        rows, kind = rows.slice(first_user), kind[first_user:]
        ratings = rows.filter(pa.array(kind == RATING))
        users, movies, values, groups = (ratings.column(c).to_numpy() for c in ("user_id", "movie_id", "rating", "n"))
        labels, group_at = np.unique(groups, return_inverse=True)
        new = dict(self._vectors(rows.filter(pa.array(kind == USER_VECTOR)), "user_id"))
        for m in self.settings:
            held = [x[m] for x in (self.last_user, new) if m in x]
            held = join_vectors(held) if held else None
            scores, known = np.zeros(len(values)), np.zeros(len(values), bool)
            if held is not None and m in self.movies:
                (w_at, has_w), (h_at, has_h) = held.look_up(users), self.movies[m].look_up(movies)
                known = has_w & has_h
                scores[known] = np.einsum("ij,ij->i", held.values[w_at[known]], self.movies[m].values[h_at[known]])
            if held is not None:
                self.last_user[m] = held.part(len(held.ids) - 1, len(held.ids))
            if len(values):
                sums = [np.bincount(group_at, x, len(labels)) for x in (np.ones(len(values)), ~known, (values - scores) ** 2)]
                columns = [np.full(len(labels), m, np.int32), labels, sums[0].astype(np.int64), sums[1].astype(np.int64), sums[2]]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ERROR_COLUMNS)

    def finish(self):
        """The sums have left with their batches."""
        return ()


def make_stream_kernel(settings: dict, n0: int):
    """Build the ``mapInArrow`` function of one step.

    ``settings`` maps a model number to (reg, beta, tau0).  ``n0`` is the
    number of updates made by all earlier steps; the rating at 0-based
    position p of a block gets the step size ``(tau0 + n0 + p)^-beta``.
    """
    settings = {int(m): (float(r), float(b), float(t)) for m, (r, b, t) in settings.items()}
    return per_block(lambda block: BlockTrainer(block, settings, int(n0)))


def make_error_kernel(models: list):
    """Build the ``mapInArrow`` function that adds up the errors of some models."""
    settings = {int(m): (0.0, 1.0, 0.0) for m in models}
    return per_block(lambda block: BlockScorer(block, settings, 0))


def per_block(start):
    """A ``mapInArrow`` function that gives each block's rows to ``start(block)``."""

    def run(batches):
        worker = None
        for batch in batches:
            blocks = batch.column("block").to_numpy()
            cuts = np.flatnonzero(np.diff(blocks)) + 1
            for first, stop in zip([0, *cuts], [*cuts, len(blocks)]):
                if first == stop:
                    continue
                if worker is None or worker.block != blocks[first]:
                    if worker is not None:
                        yield from worker.finish()
                    worker = start(int(blocks[first]))
                yield from worker.take(batch.slice(first, stop - first))
        if worker is not None:
            yield from worker.finish()

    return run


def train(W, H, w_at, h_at, values, steps, penalties) -> None:
    """Sequential SGD over some ratings of a block, in place.

    Per rating, from the current w and h:
        g  = -2 (r - w.h)
        w' = w - eps (g h + (2 lambda / N_i) w)
        h' = h - eps (g w + (2 lambda / N_j) h)
    The next rating sees the new vectors.  On vectors this short, lists of floats
    take less than half the time of array operations.
    """
    used, h_at = np.unique(h_at, return_inverse=True)
    users, movies = W.tolist(), H[used].tolist()
    if penalties:
        user_penalties, movie_penalties = penalties[0], [penalties[1][j] for j in used.tolist()]
    else:
        user_penalties, movie_penalties = [0.0] * len(users), [0.0] * len(movies)
    for u, m, r, e in zip(w_at.tolist(), h_at.tolist(), values.tolist(), steps.tolist()):
        w, h = users[u], movies[m]
        g = -2.0 * e * (r - sum(map(mul, w, h)))
        keep_w, keep_h = 1.0 - e * user_penalties[u], 1.0 - e * movie_penalties[m]
        users[u] = [keep_w * x - g * y for x, y in zip(w, h)]
        movies[m] = [keep_h * y - g * x for x, y in zip(w, h)]
    W[:], H[used] = users, movies
