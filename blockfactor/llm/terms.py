"""Terms of texts: runs of digits, letters and all characters beyond ASCII.

A-Z count as a-z.  A batch of texts becomes one buffer of bytes that holds
every term followed by a space, so a run of neighbouring terms is a slice of
it.  A null text has no terms.  The module ships to Python workers by value.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SPACE = 0x20


def _folded() -> np.ndarray:
    """For each byte, its lower case if it belongs to terms, else a space."""
    table = np.full(256, SPACE, np.uint8)
    table[0x80:] = np.arange(0x80, 0x100)
    for first, last in (b"09", b"az"):
        table[first : last + 1] = np.arange(first, last + 1)
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return table


FOLDED = _folded()


class Terms(NamedTuple):
    """Terms of some texts: ``data[starts[k] : ends[k]]`` is one, of text ``rows[k]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray

    def encode(self) -> tuple[np.ndarray, pa.Array]:
        """The code of every term, and the distinct terms that codes stand for."""
        # A term is stored with the space behind it, as the pieces have to be adjacent.
        offsets = pa.py_buffer(np.append(0, self.ends + 1).astype(np.int32))
        pieces = pa.Array.from_buffers(pa.binary(), len(self.ends), [None, offsets, pa.py_buffer(self.data)])
        encoded = pieces.dictionary_encode()
        distinct = pc.binary_slice(encoded.dictionary, 0, -1)
        return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), distinct


def terms_of(texts: pa.Array) -> Terms:
    closed = pc.binary_join_element_wise(pc.fill_null(texts, ""), "", " ")
    if isinstance(closed, pa.ChunkedArray):
        closed = closed.combine_chunks()
    _, offsets, data = closed.buffers()
    if not len(closed) or data is None:
        empty = np.empty(0, np.int64)
        return Terms(np.empty(0, np.uint8), empty, empty, empty)
    offsets = np.frombuffer(offsets, np.int32, len(closed) + 1, closed.offset * 4)
    folded = FOLDED[np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]]
    space = folded == SPACE
    # One space stays behind each term, none elsewhere.
    kept = ~space
    kept[1:] |= ~space[:-1]
    text_ends = np.cumsum(kept)[offsets[1:] - offsets[0] - 1]
    folded = folded[kept]
    ends = np.flatnonzero(folded == SPACE)
    starts = np.append(0, ends + 1)[:-1]
    return Terms(folded, starts, ends, np.searchsorted(text_ends, ends, side="right"))
