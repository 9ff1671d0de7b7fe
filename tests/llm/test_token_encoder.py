"""The word encoder against the tokenizer itself, on made-up texts of many scripts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from blockfactor.llm import token_files
from blockfactor.llm.jobs import default_tokenizer

PIECES = [*"aAzZeEIiİıKΣσßÅåéÉñŒǅﬁ한中क", "İ", "é", "̇", "́", " ", " ", "'s", "'T", "<|endoftext|>", "<|",
          *".,;:'\"-!7٣½", " ", " ", "\n", "\t", "😀", "‍", "ŉ", "ẞ", "İ.", "İ,"]


@pytest.mark.parametrize("most_known", [50, 100_000])
def test_ids_equal_the_tokenizer(most_known):
    rng = random.Random(most_known)
    with open(default_tokenizer(), encoding="utf-8") as file:
        encoder = token_files.WordEncoder(file.read(), most_known)
    encoder.at_once = 30
    whole = Tokenizer.from_file(default_tokenizer())
    for _ in range(40):
        texts = ["".join(rng.choices(PIECES, k=rng.randrange(40))) for _ in range(50)]
        ids, sizes = encoder.encode(pa.array(texts), 2)
        for text, own in zip(texts, np.split(ids, np.cumsum(sizes)[:-1])):
            assert own.tolist() == whole.encode(text, add_special_tokens=False).ids + [2], ascii(text)


def test_files_are_placed_by_number(spark):
    rows = spark.createDataFrame([(f"part-{k}-x.orc", 0, k) for k in (99999, 100000, 7)], "file_name string, first_token long, n_tokens long")
    starts = token_files.with_start(rows, rows).select("n_tokens", "start").orderBy(F.col("n_tokens")).collect()
    assert [tuple(r) for r in starts] == [(7, 0), (99999, 7), (100000, 100006)]


def test_an_empty_table_gives_no_rows(spark, scratch_dir):
    token_files.write_token_files(spark.createDataFrame([], "doc_id long, text string"), scratch_dir + "/ids", default_tokenizer(), 2)
    schema = "doc_id long, first_token long, n_tokens long, token_ids array<int>"
    assert spark.read.schema(schema).orc(scratch_dir + "/ids").collect() == []
