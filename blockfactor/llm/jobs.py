"""Named corpus jobs, (spark, tables_dir) -> DataFrame, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blockfactor.llm import (
    benchmark_overlap,
    byte_model,
    chat_format,
    lexical_search,
    ngram_join,
    paragraphs,
    passages,
    repetition,
    resampling,
    secret_scan,
    simhash,
    source_mix,
    token_files,
    url_filter,
)
from blockfactor.session import new_work_dir
from blockfactor.sources.tables import load_table

SOURCE_WEIGHTS = [5, 2, 1]
END_ID = 2
URL_RULES = [
    ("allow", "com/"),
    ("block", "example.com/en/"),
    ("allow", "www.example.com/en/"),
    ("block", "net/es/"),
    ("block", "net/fr/"),
]


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def find_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the passages that occur more than once, and which of them to remove.

    Whole paragraphs count with their edited copies.  Stretches of words count
    wherever they stand, also in the middle of different paragraphs.
    """
    docs = load_table(spark, tables_dir, "documents", ["doc_id", "text"])
    found = {"paragraph": paragraphs.repeated_paragraphs(docs), "stretch": passages.repeated_stretches(docs)}
    whole, part = (rows.withColumn("kind", F.lit(kind)) for kind, rows in found.items())
    return whole.unionByName(part)


def score_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document by the byte model, which learns from four fifths of them."""
    docs = load_table(spark, tables_dir, "documents", ["doc_id", "text"])
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(0)) % 5
    scored = byte_model.score_documents(docs, fold != 1)
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), *scored.columns[2:])


def judge_repetition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure how much each document repeats itself, and say which to keep."""
    return repetition.repetition_report(load_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations and describe the turns and the loss mask read back
    from the formatted text, so that they can be compared with their source."""
    formatted = chat_format.format_conversations(turns)
    read = formatted.select(
        "conv_id",
        "formatted",
        chat_format.parse(F.col("formatted")).alias("turns"),
        chat_format.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    )
    lines = F.transform("turns", lambda x: F.concat(x["role"], F.lit("\n"), x["text"], F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def write_token_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents as ORC, and describe what the files hold."""
    docs = load_table(spark, tables_dir, "documents", ["doc_id", "text"])
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(docs, path, default_tokenizer(), END_ID)
    return token_files.token_checksums(token_files.read_token_files(spark, path))


def judge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every page by its url.

    Rules are mined from the pages whose document has labels.  The last number in
    a page's path is its document's id.  Toxic and low-quality documents are
    unwanted.
    """
    pages = load_table(spark, tables_dir, "pages", ["page_id", "url"])
    labels = load_table(spark, tables_dir, "labels", ["doc_id", "quality", "toxic"])
    number = F.regexp_extract(url_filter.path_of(F.col("url")), r"(\d{1,18})[^/\d]*/?$", 1)
    labelled = pages.withColumn("doc_id", F.try_to_number(number, F.lit("9" * 18)).cast("long")).join(labels, "doc_id")
    unwanted = (F.col("quality") == 0) | (F.col("toxic") == 1)
    return url_filter.judge_urls(pages, URL_RULES, labelled.select("url", unwanted.alias("unwanted")))


def mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Say how many words the training mix takes from every document."""
    docs = load_table(spark, tables_dir, "documents", ["doc_id", "source", "text"])
    plan = source_mix.plan_mix(docs, SOURCE_WEIGHTS)
    return plan.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies"
    )


def find_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the documents that contain a benchmark item, and the items."""
    docs = load_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return benchmark_overlap.contained_items(docs, load_table(spark, tables_dir, "benchmark", ["item_id", "text"]))


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the near-duplicate group of every document."""
    return simhash.near_duplicate_groups(load_table(spark, tables_dir, "documents", ["doc_id", "text"]))


def scan_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the spans of secrets in every document."""
    found = secret_scan.find_secrets(load_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    plain = F.filter("spans", lambda x: x["kind"].isin("assign", "access", "hex"))

    def written(spans):
        return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")

    def number(kind):
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, ("assign", "access", "hex")), F.sha2(written(plain), 256).alias("base_sha256"), written("spans").alias("spans")
    )


def draw_benchmark_like(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weigh every document by its likeness to the benchmark, and draw a twentieth."""
    docs = load_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return resampling.resample(docs, load_table(spark, tables_dir, "benchmark", ["text"]))


def search_benchmark_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List the ten documents that match each benchmark item best."""
    docs = load_table(spark, tables_dir, "documents", ["doc_id", "text"])
    return lexical_search.search(docs, load_table(spark, tables_dir, "benchmark", ["item_id", "text"]))


def link_similar_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name the group of every document that shares nine tenths of its word triples."""
    return ngram_join.linked_documents(load_table(spark, tables_dir, "documents", ["doc_id", "text"]))
