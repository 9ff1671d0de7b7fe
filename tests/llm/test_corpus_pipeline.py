"""The stages from documents to token files on a small corpus made for the test."""

import os
import random

import pytest

import corpus_pipeline


def prose(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choices(["ba", "no", "ti", "re", "lu"], k=pick.randint(1, 5))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = prose(500, 30)
    texts = {k: prose(k, 120) for k in range(40)}
    texts |= {40: texts[3], 41: texts[3], 42: "too short", 43: "again and again " * 60, 44: None}
    texts |= {45: f"{prose(600, 80)} {item} {prose(601, 80)}", 46: f"{item} {prose(602, 90)}"}
    rows = [(k, t, "ab"[k % 2], 7) for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string, size long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None), (3, prose(700, 40))], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_leaks_go_and_all_else_stays(spark, corpus):
    docs = spark.read.parquet(os.path.join(corpus, "documents.parquet"))
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, corpus)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [k for k in range(47) if k not in (45, 46)]


def test_whole_pipeline(spark, corpus):
    rows = corpus_pipeline.run(spark, corpus).orderBy("start").collect()
    ids = [r.doc_id for r in rows]
    assert ids == sorted(ids) and len(set(ids) & {3, 40, 41}) <= 1
    assert not set(ids) & {42, 43, 44, 45, 46}
    # The mix may leave out some clean documents, but not most of them.
    assert len(set(ids)) > 20
    start = 0
    for row in rows:
        assert row.start == start and row.n_tokens > 100
        start += row.n_tokens
