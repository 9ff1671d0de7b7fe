"""Importance resampling and lexical search against plain Python versions."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import plain
import pyarrow as pa
import pytest

from blockfactor.llm import lexical_search, resampling
from blockfactor.llm.terms import terms_of

SCHEMA = "doc_id long, text string"
TERM = re.compile(r"[0-9a-z\u0080-\U0010ffff]+")
#: Made up for the test: odd white space, punctuation, other scripts, no terms.
ODD = [None, "", " \n\t", "...", "a", "A b", "é É-x Ünï y", "x" * 3000, "Top-10 a.b a b A B a b 7", "日本 語"]


def terms(text):
    return TERM.findall(plain.lower(text or ""))


def made_up(seed, n):
    rng = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(60)]
    texts = [" ".join(rng.choices(vocabulary, range(60, 0, -1), k=rng.choice([3, 25, 90]))) for _ in range(n)]
    return texts + texts[:5] + ODD


def features(text):
    found = terms(text)
    return [" ".join(found[i : i + k]).encode() for k in (1, 2, 3) for i in range(len(found) - k + 1)]


@pytest.mark.parametrize("block", [4, 1 << 20])
def test_features_fall_into_the_buckets_of_their_crc(monkeypatch, block):
    monkeypatch.setattr(resampling, "BLOCK_TERMS", block)
    texts = made_up(1, 20)
    found = [[] for _ in texts]
    for rows, buckets in resampling.feature_buckets(terms_of(pa.array(texts)), 997):
        for row, bucket in zip(rows, buckets):
            found[row].append(bucket)
    assert [sorted(x) for x in found] == [sorted(zlib.crc32(f) % 997 for f in features(x)) for x in texts]


def plain_resample(docs, target, n_buckets):
    counts = [Counter(zlib.crc32(f) % n_buckets for x in texts for f in features(x)) for texts in (docs.values(), target)]
    s, t = counts
    gain = lambda b: math.floor(
        1000 * math.log((t[b] + 1) * (s.total() + n_buckets) / ((s[b] + 1) * (t.total() + n_buckets)))
    )
    rows = {}
    for key, text in docs.items():
        found = features(text)
        weight = sum(gain(zlib.crc32(f) % n_buckets) for f in found)
        h = int(hashlib.sha256(f"42:{key}".encode()).hexdigest()[:8], 16)
        noise = math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[key] = [len(found), weight, weight + noise, None]
    able = sorted((k for k in docs if len(terms(docs[k])) >= 20), key=lambda k: (-rows[k][2], k))
    for place, key in enumerate(able[: 30 * len(able) // 100]):
        rows[key][3] = place + 1
    return {k: tuple(v) for k, v in rows.items()}


def test_resampling_equals_a_plain_version(spark):
    docs, target = dict(enumerate(made_up(2, 80))), made_up(3, 10)
    table = spark.createDataFrame([(k, x, 1) for k, x in docs.items()], SCHEMA + ", score int").repartition(3)
    other = spark.createDataFrame([(x,) for x in target], "text string")
    got = resampling.resample(table, other, percent=30, n_buckets=50)
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == plain_resample(docs, target, 50)


def test_resampling_of_empty_tables_and_null_ids(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert resampling.resample(none, none).collect() == []
    text = " ".join(map(str, range(30)))
    rows = resampling.resample(spark.createDataFrame([(None, text), (None, text), (1, None)], SCHEMA), none, percent=100)
    assert sorted(r["rank"] or 0 for r in rows.collect()) == [0, 1, 2]


def plain_search(docs, items, top):
    """(item, rank, doc, score) by scoring every document for every item."""
    counted = {k: Counter(terms(x)) for k, x in docs}
    n = sum(bool(c) for c in counted.values())
    total = sum(c.total() for c in counted.values())
    out = []
    for item, text in items:
        scores = Counter()
        for term in terms(text):
            df = sum(term in c for c in counted.values())
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
            for doc, c in counted.items():
                if c[term]:
                    m = 100 - 75 + 75 * c.total() * n // total
                    scores[doc] += weight * (1000000000 * c[term] // (1000 * c[term] + 8 * m))
        best = sorted((-s, d) for d, s in scores.items() if s > 0)[:top]
        out += [(item, k + 1, d, -s) for k, (s, d) in enumerate(best)]
    return out


def test_search_equals_scoring_all_documents(spark, monkeypatch):
    # Small shards and blocks, so that thresholds rise and blocks are rejected.
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    monkeypatch.setattr(lexical_search.w.text_slices, "__defaults__", ("text", 2000))
    docs = list(enumerate(made_up(4, 400)))
    items = list(enumerate(["w1 w40 w59 w59", "w0 w1 w2 w3", "W50, w51 é", "nowhere", None, "", *made_up(5, 20)]))
    table = spark.createDataFrame([(k, x, 1) for k, x in docs], SCHEMA + ", rank int").repartition(2)
    found = lexical_search.search(table, spark.createDataFrame(items, "item_id long, text string"), top=4)
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(docs, items, 4))


def test_search_rejects_blocks_without_unpacking_them():
    rng = np.random.default_rng(1)
    n = 5000
    common, rare = np.arange(n), rng.choice(n, 20, replace=False)
    codes = np.concatenate([np.zeros(n, np.int64), np.ones(20, np.int64)])
    shard = lexical_search.Shard(codes, np.concatenate([common, rare]), np.full(n, 9), np.full(n, 100), 2)
    unpacked = []
    unpack = shard.unpack
    shard.unpack = lambda blocks: unpacked.append(len(blocks)) or unpack(blocks)
    query = lexical_search.Query(0, np.array([0, 1]), np.array([1, 1]))
    weights = np.array([1, 5000])
    docs, scores = shard.search(query, weights, int(5000 * lexical_search.impact(1, 100)))
    assert sorted(docs) == sorted(rare) and len(set(scores)) == 1
    assert sum(unpacked) < 30 < len(shard.bounds)


def test_search_in_empty_tables_and_repeated_rows(spark):
    none, items = spark.createDataFrame([], SCHEMA), spark.createDataFrame([(7, "a b"), (7, "a b")], "item_id long, text string")
    assert lexical_search.search(none, items).collect() == []
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (2, "c"), (3, "d")], SCHEMA)
    assert lexical_search.search(docs, items.limit(0)).collect() == []
    found = lexical_search.search(docs, items).collect()
    assert sorted((r["rank"], r["doc_id"]) for r in found) == [(1, 1), (1, 1), (2, 1), (2, 1), (3, None), (3, None)]
