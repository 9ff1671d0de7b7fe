"""Splitting batches of texts into words, and hashing word sequences.

Words are maximal runs of characters other than space and \\x09-\\x0D.  All
functions take Arrow or numpy columns of one batch and treat a null text as
an empty one.  The module ships to Python workers by value.
"""

from __future__ import annotations

import ctypes
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SLICE_BYTES = 4 << 20
MIXED_AT_ONCE = 1 << 14
#: The primes of XXH64.
P1, P2, P3, P4, P5 = (
    np.uint64(x)
    for x in (0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5)
)


def text_slices(batch: pa.RecordBatch, text: str = "text", limit: int = SLICE_BYTES):
    """Cut a batch into runs of rows of about ``limit`` bytes of text each.

    A single text is never cut, so a run holds one text at least.
    """
    column = batch.column(batch.schema.get_field_index(text))
    ends = np.cumsum(pc.fill_null(pc.binary_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield batch.slice(start, stop - start)
        start = stop
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system.

    Spark keeps its Python workers, and what the allocators of each hold back
    adds up over the stages of a job.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts in order, and the index of each word's text."""
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    words = lists.flatten()
    rows = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    full = pc.greater(pc.binary_length(words), 0)
    return words.filter(full), rows[full.to_numpy(zero_copy_only=False)]


def encode_words(words: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Codes of the words and the distinct words they stand for."""
    encoded = words.dictionary_encode()
    return encoded.indices.to_numpy(zero_copy_only=False).astype(np.int64), encoded.dictionary


def hash_words(distinct: pa.Array) -> np.ndarray:
    """The XXH64 of every distinct word, the same in every task.

    Words under 32 bytes, nearly all, are hashed together: first their runs of
    eight bytes, then one of four, then the last bytes.
    """
    distinct = distinct.cast(pa.string())
    _, offsets, data = distinct.buffers()
    if not len(distinct):
        return np.empty(0, np.uint64)
    cuts = np.frombuffer(offsets, np.int32)[distinct.offset : distinct.offset + len(distinct) + 1].astype(np.int64)
    at, left = cuts[:-1] - cuts[0], np.diff(cuts)
    data = np.append(np.frombuffer(data, np.uint8)[cuts[0] : cuts[-1]], np.zeros(8, np.uint8))
    # What begins at each byte, read as one number.
    eights = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    fours = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    long = np.flatnonzero(left >= 32)
    out = P5 + left.astype(np.uint64)
    left[long] = 0
    while len(some := np.flatnonzero(left >= 8)):
        out[some] = _rotate(out[some] ^ _rotate(eights[at[some]] * P2, 31) * P1, 27) * P1 + P4
        at[some] += 8
        left[some] -= 8
    some = np.flatnonzero(left >= 4)
    out[some] = _rotate(out[some] ^ fours[at[some]].astype(np.uint64) * P1, 23) * P2 + P3
    at[some] += 4
    left[some] -= 4
    while len(some := np.flatnonzero(left)):
        out[some] = _rotate(out[some] ^ data[at[some]].astype(np.uint64) * P5, 11) * P1
        at[some] += 1
        left[some] -= 1
    for shift, factor in ((33, P2), (29, P3), (32, np.uint64(1))):
        out ^= out >> np.uint64(shift)
        out *= factor
    if len(long):
        out[long] = np.fromiter(map(xxhash.xxh64_intdigest, distinct.take(pa.array(long)).to_pylist()), np.uint64, len(long))
    return out


def _rotate(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finalizer of SplitMix64)."""
    out = values.astype(np.uint64, copy=True)
    # Piece by piece, so that the steps work in the processor's cache.
    for start in range(0, len(out), MIXED_AT_ONCE):
        x = out[start : start + MIXED_AT_ONCE]
        x ^= x >> np.uint64(30)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x *= np.uint64(0x94D049BB133111EB)
        x ^= x >> np.uint64(31)
    return out


def shingle_hashes(hashes: np.ndarray, rows: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``length`` words within one text, and the index
    of each run's first word."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    rolled = np.zeros(n, np.uint64)
    for k in range(length):
        rolled *= np.uint64(0x9E3779B97F4A7C15)
        rolled += hashes[k : k + n]
    first = np.flatnonzero(rows[:n] == rows[length - 1 :])
    return mix(rolled[first]), first


def row_sums(rows: np.ndarray, values, n_rows: int) -> np.ndarray:
    """Integer sums of ``values`` by text."""
    return np.bincount(rows, weights=values, minlength=n_rows).astype(np.int64)
