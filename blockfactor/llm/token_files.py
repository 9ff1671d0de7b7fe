"""Token ids in ORC files, in the order of the document ids.

Each document is one row: its id, its token ids and where they start within
the file.  ORC stores the ids with integer run-length encoding in stripes that
can be read in parallel.  Row indexes and a Bloom filter on the document id let
a reader skip stripes and row groups that cannot hold a document.

Documents are range-partitioned by id, so every file holds one range of ids
and the files follow each other by their number.  Nothing but the token count of
each file is needed to place every document in the whole sequence.

Defined results: a null or empty text gives the end id alone; documents
without an id come first; repeated rows are written each time; an empty table
gives no rows; columns other than the id and the text are not written.
"""

from __future__ import annotations

import os
import sys
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blockfactor.llm import words as w

cloudpickle.register_pickle_by_value(sys.modules[__name__])

class WordEncoder:
    """Token ids of texts, for tokenizers that drop white space.

    With such a tokenizer the ids of a text are those of its words, one after
    the other, so each distinct word is encoded once.  A full stop or comma
    after a letter is a token of its own and is encoded apart, which leaves
    fewer distinct words.  A letter that the tokenizer's lower case turns into
    several characters could join the mark, so words with it stay whole.
    """

    def __init__(self, definition: str, most_known: int = 1_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        (self.stop_id,) = self.tokenizer.encode(".", add_special_tokens=False).ids
        self.known: dict[str, int] = {}
        self.most_known, self.at_once = most_known, 20_000
        self.forget()

    def forget(self) -> None:
        self.known.clear()
        self.ids = np.empty(0, np.int32)
        self.starts = np.zeros(1, np.int64)
        self.learn([".", ","])

    def learn(self, new: list[str]) -> None:
        """Encode new words, many in one call with full stops between them."""
        # An encoding takes far more memory than the ids in it, so few exist at once.
        for start in range(0, len(new), self.at_once):
            self._learn(new[start : start + self.at_once])

    def _learn(self, new: list[str]) -> None:
        plain = [x for x in new if "." not in x and "<|" not in x]
        rest = [x for x in new if "." in x or "<|" in x]
        calls = [plain[i : i + 100] for i in range(0, len(plain), 100)]
        found, sizes = [], []
        encoded = self.tokenizer.encode_batch_fast([" . ".join(x) for x in calls] + rest, add_special_tokens=False)
        for part, ids in zip(calls, encoded):
            ids = np.array(ids.ids, np.int32)
            stops = np.flatnonzero(ids == self.stop_id)
            if len(stops) != len(part) - 1:
                raise ValueError("the tokenizer does not keep full stops apart")
            sizes.append(np.diff(np.r_[-1, stops, len(ids)]) - 1)
            found.append(np.delete(ids, stops))
        for ids in encoded[len(calls) :]:
            sizes.append(np.array([len(ids)]))
            found.append(np.array(ids.ids, np.int32))
        for word in plain + rest:
            self.known[word] = len(self.known)
        if found:
            self.ids = np.concatenate([self.ids, *found])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(np.concatenate(sizes))])

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts, ``end_id`` after each, and their number by text."""
        if len(self.known) > self.most_known:
            self.forget()
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.ascii_lower(texts)  # the tokenizer does so too; special tokens need their case
        words, rows = w.split_words(texts)
        codes, distinct = w.encode_words(words)
        distinct = distinct.to_pylist()
        marks = {x: self.known[x] for x in ".,"}
        parted = (len(x) > 1 and x[-2].isalpha() and len(x[-2].lower()) == 1 for x in distinct)
        tails = np.array([marks.get(x[-1], -1) if apart else -1 for x, apart in zip(distinct, parted)], np.int64)
        cores = [x if tail < 0 else x[:-1] for x, tail in zip(distinct, tails)]
        self.learn(list(dict.fromkeys(x for x in cores if x not in self.known)))
        core = np.fromiter((self.known[x] for x in cores), np.int64, len(cores))

        # Each word gives two pieces, its core and its mark, and each text an
        # end; a piece is a run of self.ids.
        ids = np.concatenate([self.ids, np.array([end_id], np.int32)])
        from_, size = np.append(self.starts[:-1], len(self.ids)), np.append(np.diff(self.starts), 1)
        end = len(size) - 1
        tail = tails[codes]
        at = np.arange(len(codes)) + np.cumsum(tail >= 0) - (tail >= 0) + rows
        per_text = np.bincount(rows, minlength=len(texts)) + np.bincount(rows[tail >= 0], minlength=len(texts)) + 1
        pieces = np.full(per_text.sum(), end, np.int64)
        pieces[at] = core[codes]
        pieces[at[tail >= 0] + 1] = tail[tail >= 0]
        sizes = size[pieces]
        ends = np.cumsum(sizes)
        out = ids[np.repeat(from_[pieces] - ends + sizes, sizes) + np.arange(ends[-1] if len(ends) else 0)]
        return out, np.add.reduceat(sizes, np.cumsum(per_text) - per_text) if len(texts) else np.empty(0, np.int64)


def worker_encoder(definition: str) -> WordEncoder:
    """The encoder of this worker process.

    Spark uses its Python workers for many tasks, and words that one task has
    encoded serve the next.  This module ships by value, so the encoder is kept
    with the tokenizers library, which each process imports once.
    """
    import tokenizers

    kept = tokenizers.__dict__.setdefault("_word_encoders", {})
    if definition not in kept:
        kept.clear()
        kept[definition] = WordEncoder(definition)
    return kept[definition]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col="doc_id", text_col="text"
) -> None:
    """Encode all texts and write (id, first_token, n_tokens, token_ids) as ORC
    below ``path``.

    ``first_token`` counts the ids of all documents before it in the same
    file.  ``tokenizer_file`` is a tokenizer definition that drops white space.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches):
        encoder, before = worker_encoder(definition.value), 0
        for batch in batches:
            for part in w.text_slices(batch):
                ids, sizes = encoder.encode(pc.fill_null(part.column(1), ""), end_id)
                ends = np.cumsum(sizes)
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(before + ends - sizes), pa.array(sizes), lists],
                    ["id", "first_token", "n_tokens", "token_ids"],
                )
                before += int(ends[-1])

    ordered = (
        docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
        .repartitionByRange("id")
        .sortWithinPartitions("id", "text")
    )
    (
        ordered.mapInArrow(run, f"id {id_type}, first_token long, n_tokens long, token_ids array<int>")
        .withColumnRenamed("id", id_col)
        .write.option("orc.bloom.filter.columns", id_col)
        .option("orc.bloom.filter.fpp", "0.01")
        .option("orc.row.index.stride", "1000")
        .option("compression", "zstd")
        .orc(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the token files, each with the name of its file."""
    return spark.read.orc(path).withColumn("file_name", F.col("_metadata.file_name"))


def with_start(rows: DataFrame, token_rows: DataFrame) -> DataFrame:
    """``rows`` with ``start``, the number of ids of all documents before.

    ``rows`` has the ``file_name`` and ``first_token`` of documents of
    ``token_rows``, from :func:`read_token_files`.
    """
    files = token_rows.groupBy("file_name").agg(F.sum("n_tokens").alias("_size"))
    # By number: names stop being in order at part-100000.
    number = F.regexp_extract("file_name", r"part-(\d+)", 1).cast("long")
    before = Window.orderBy(number).rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select(F.col("file_name").alias("_name"), F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_before"))
    return (
        rows.join(offsets, F.col("file_name") == F.col("_name"))
        .withColumn("start", F.col("_before") + F.col("first_token"))
        .drop("_name", "_before")
    )


def token_checksums(token_rows: DataFrame, id_col="doc_id") -> DataFrame:
    """(id, start, n_tokens, ids_crc32): the CRC-32 of each document's ids as
    little-endian unsigned 32-bit integers, read from the token files."""
    id_type = token_rows.schema[id_col].dataType.simpleString()

    def run(batches):
        for batch in batches:
            lists = batch.column(3)
            ids = lists.values.to_numpy(zero_copy_only=False).astype("<i4", copy=False)  # never negative
            cuts = lists.offsets.to_numpy()
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(cuts[:-1], cuts[1:])]
            sizes = pa.array(np.diff(cuts).astype(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), sizes, pa.array(sums, pa.int64())],
                ["id", "file_name", "first_token", "n_tokens", "ids_crc32"],
            )
            del batch, lists, ids
            w.release_memory()

    summed = token_rows.select(F.col(id_col).alias("id"), "file_name", "first_token", "token_ids").mapInArrow(
        run, f"id {id_type}, file_name string, first_token long, n_tokens long, ids_crc32 long"
    )
    return with_start(summed, token_rows).select(F.col("id").alias(id_col), "start", "n_tokens", "ids_crc32")
