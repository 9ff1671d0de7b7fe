"""Quality rules: how much of a text repeats itself.

For several n-gram lengths, rolling hashes find the n-grams of a text that
also occur earlier in it, and the characters of the words they cover are
measured.  The same is done for whole lines.  A text that is too short, or
repeats too much, is rejected.

Defined results: a null or empty text has no words and is rejected; repeated
documents are judged one by one; columns other than the id and the text play
no part.  Texts are read whole; a task holds a few megabytes of them at once,
or one longer text.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from blockfactor.llm import words as w

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Measuring takes dozens of times the memory of the texts.
SLICE_BYTES = 2 << 20


@dataclass(frozen=True)
class RepetitionRules:
    """Limits above which a text is rejected.

    ``max_gram_share`` maps an n-gram length to the largest share of word
    characters that repeated n-grams of this length may cover.  The values
    are those of Rae et al., 2021, table A1.
    """

    min_words: int = 50
    max_repeat_word_percent: int = 50
    repeat_window: int = 3
    max_line_share: float = 0.2
    max_gram_share: dict = field(
        default_factory=lambda: {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
    )


REPORT_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_chars long, gram_chars array<long>, base_failed boolean, kept boolean"
)


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur more than once, and which of them occurred before."""
    often, later = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    if len(keys):
        order = np.argsort(keys)
        ordered = keys[order]
        starts = np.flatnonzero(np.r_[True, ordered[1:] != ordered[:-1]])
        counts = np.diff(np.r_[starts, len(keys)])
        often[order] = np.repeat(counts > 1, counts)
        later[:] = often
        later[np.minimum.reduceat(order, starts)] = False
    return often, later


def covered(first: np.ndarray, length: int, n_words: int) -> np.ndarray:
    """Words that lie in a run of ``length`` words starting at ``first``."""
    edges = np.bincount(first, minlength=n_words + 1) - np.bincount(first + length, minlength=n_words + length + 1)[: n_words + 1]
    return np.cumsum(edges[:n_words]) > 0


def measure(texts: pa.Array, rules: RepetitionRules) -> dict:
    """The columns of REPORT_SCHEMA for one run of texts, as numpy arrays."""
    texts, n = pc.fill_null(texts, ""), len(texts)
    words, rows = w.split_words(texts)
    codes, _ = w.encode_words(words)
    chars = pc.utf8_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    hashes = w.mix(codes.astype(np.uint64) + np.uint64(1))
    per_row = w.mix(np.arange(1, n + 1).astype(np.uint64) << np.uint64(32))
    n_words, word_chars = np.bincount(rows, minlength=n), w.row_sums(rows, chars, n)

    def repeated_runs(length, candidates):
        runs, first = w.shingle_hashes(hashes, rows, length)
        if candidates is not None:
            chosen = candidates[first]
            runs, first = runs[chosen], first[chosen]
        often, later = repeats(runs ^ per_row[rows[first]])
        return first[often], first[later]

    often, _ = repeated_runs(rules.repeat_window, None)
    n_repeat = w.row_sums(rows, covered(often, rules.repeat_window, len(rows)), n)
    # A run can only repeat if the shorter run at its start does.
    known, known_length, gram_chars = np.zeros(len(rows), bool), rules.repeat_window, []
    known[often] = True
    for length in sorted(rules.max_gram_share):
        often, later = repeated_runs(length, known if length >= known_length else None)
        gram_chars.append(w.row_sums(rows, covered(later, length, len(rows)) * chars, n))
        known, known_length = np.zeros(len(rows), bool), length
        known[often] = True

    lists = pc.split_pattern(texts, "\n")
    lines = lists.flatten()
    line_rows = np.repeat(np.arange(n), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    full = pc.greater(pc.binary_length(pc.ascii_trim_whitespace(lines)), 0)
    lines, line_rows = lines.filter(full), line_rows[full.to_numpy(zero_copy_only=False)]
    line_codes, _ = w.encode_words(lines)
    _, later = repeats(line_codes * n + line_rows)
    line_chars = w.row_sums(line_rows, pc.utf8_length(lines).to_numpy(zero_copy_only=False) * later, n)
    text_chars = pc.utf8_length(texts).to_numpy(zero_copy_only=False)

    base_failed = (n_words < rules.min_words) | (100 * n_repeat > rules.max_repeat_word_percent * n_words)
    too_much = line_chars > rules.max_line_share * text_chars
    for length, covered_chars in zip(sorted(rules.max_gram_share), gram_chars):
        too_much |= covered_chars > rules.max_gram_share[length] * word_chars
    grams = np.stack(gram_chars, axis=1) if gram_chars else np.empty((n, 0), np.int64)
    return {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": pc.count_substring_regex(texts, "[#*$%&|<>]").to_numpy(zero_copy_only=False).astype(np.int64),
        "n_dup_lines": w.row_sums(line_rows, later, n),
        "n_repeat_words": n_repeat,
        "dup_line_chars": line_chars,
        "gram_chars": pa.ListArray.from_arrays(
            pa.array(np.arange(n + 1) * grams.shape[1], pa.int32()), pa.array(grams.ravel())
        ),
        "base_failed": base_failed,
        "kept": ~(base_failed | too_much),
    }


def measured_slices(batch: pa.RecordBatch, text_col: str, rules: RepetitionRules):
    """The rows of a batch, a few at a time, with their measures."""
    for part in w.text_slices(batch, text_col, SLICE_BYTES):
        yield part, measure(part.column(part.schema.get_field_index(text_col)), rules)


def repetition_report(docs: DataFrame, rules: RepetitionRules = RepetitionRules(), id_col="doc_id", text_col="text") -> DataFrame:
    """One row per document: its id and what the rules measured and decided.

    ``gram_chars`` holds the characters covered for each n-gram length of the
    rules, shortest first.
    """
    id_type = docs.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            for part, measures in measured_slices(batch, "text", rules):
                yield pa.RecordBatch.from_pydict({"id": part.column(0)} | measures)

    two = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    return two.mapInArrow(run, f"id {id_type}, {REPORT_SCHEMA}").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, rules: RepetitionRules = RepetitionRules(), text_col="text") -> DataFrame:
    """The documents that pass the rules, with all their columns."""

    def run(batches):
        for batch in batches:
            for part, measures in measured_slices(batch, text_col, rules):
                yield part.filter(pa.array(measures["kept"]))

    return docs.mapInArrow(run, docs.schema)
