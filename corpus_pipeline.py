"""From raw documents to token files, one stage after the other.

Each stage takes (spark, docs, tables_dir) and returns the documents that the
next one works on, with their columns.  Stages are written and read again
between, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from blockfactor.llm import benchmark_overlap, repetition, simhash, source_mix, token_files
from blockfactor.llm.jobs import END_ID, SOURCE_WEIGHTS, default_tokenizer
from blockfactor.llm.scratch import Scratch, broadcast_if_small
from blockfactor.session import new_work_dir
from blockfactor.sources.tables import load_table


def drop_repetitive(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts that are too short or repeat themselves too much."""
    return repetition.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_first_of_groups(docs, simhash.near_duplicate_groups(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    leaks = benchmark_overlap.contained_items(docs, load_table(spark, tables_dir, "benchmark"))
    leaks = Scratch(spark, "benchmark-leaks").write(leaks.select("doc_id").distinct(), "documents")
    return docs.join(broadcast_if_small(leaks), "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source has its share of words."""
    return source_mix.take_copies(docs, source_mix.plan_mix(docs, SOURCE_WEIGHTS))


def write_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Write the token ids as ORC and describe each document in the files."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(docs, path, default_tokenizer(), END_ID)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


STAGES = [
    ("quality rules", drop_repetitive),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; returns the last one's result."""
    scratch = Scratch(spark, "corpus-pipeline")
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.write(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
