"""Repeated paragraphs against brute force over all pairs.  All texts are made up for the test."""

import random
import time
from collections import defaultdict

import plain
import pyarrow as pa
import xxhash

from blockfactor.llm import paragraphs
from blockfactor.llm.bit_table import bit_table, may_hold
from blockfactor.llm.words import hash_words

import numpy as np


def words(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def paragraph_sets(texts):
    """{(text, first word): set of five-word runs} of all lines of five words or more."""
    out = {}
    for k, text in enumerate(texts):
        at = 0
        for line in (text or "").split("\n"):
            found = plain.WORD.findall(plain.lower(line))
            if len(found) >= 5:
                out[k, at] = {tuple(found[i : i + 5]) for i in range(len(found) - 4)}
            at += len(found)
    return out


def test_paragraphs_equal_brute_force(spark):
    rng = random.Random(7)
    lines = []
    for n in [5, 8, 9, 12, 20, 30, 55, 80, 150] * 6:
        line = words(rng, n)
        lines += [line, list(line), line[: n // 2] + ["edit"] + line[n // 2 + 1 :], line + ["end"], ["A", *line]]
    rng.shuffle(lines)
    texts = [None, "", "\n\n", "too few words\nhere"]
    while lines:
        texts.append("\n".join(" ".join(lines.pop()) for _ in range(min(len(lines), rng.randrange(1, 5)))) + "\n \n")
    sets = paragraph_sets(texts)
    names = plain.groups(sets, lambda a, b: 10 * len(a & b) >= 8 * len(a | b))
    members = defaultdict(set)
    for place, name in names.items():
        members[name].add(place)
    want = {frozenset(x) for x in members.values() if len(x) > 1}
    rows = spark.createDataFrame([(k, x, 0) for k, x in enumerate(texts)], "doc_id long, text string, node int").repartition(3)
    got = defaultdict(set)
    found = paragraphs.repeated_paragraphs(rows).collect()
    for r in found:
        got[r.group_id].add((r.doc_id, r.first_word))
        assert r.removed == ((r.doc_id, r.first_word) != min(p for p in names if names[p] == names[r.doc_id, r.first_word]))
    got = {frozenset(x) for x in got.values()}
    # Bands may miss a few links at the limit, and never join paragraphs that are not linked.
    assert all(any(x <= y for y in want) for x in got)
    assert len(got & want) >= 0.95 * len(want) and len(want) > 40


def test_a_crowd_of_variants_is_one_group(spark):
    rng = random.Random(8)
    base = words(rng, 60)
    texts = []
    for _ in range(150):
        edited = list(base)
        edited[rng.randrange(60)] = f"x{rng.random()}"
        texts.append(" ".join(edited))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = paragraphs.repeated_paragraphs(rows, block_elements=2000).collect()
    names = plain.groups(paragraph_sets(texts), lambda a, b: 10 * len(a & b) >= 8 * len(a | b))
    assert len({r.group_id for r in found}) == len(set(names.values())) == 1 and len(found) == 150
    assert [r.doc_id for r in found if not r.removed] == [0]


def test_empty_table_and_repeated_rows(spark):
    schema = "doc_id long, text string"
    assert paragraphs.repeated_paragraphs(spark.createDataFrame([], schema)).collect() == []
    rows = [(1, "one two three four five six")] * 2 + [(None, "One two three four five SIX")]
    found = paragraphs.repeated_paragraphs(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.doc_id or 0, r.group_doc, r.removed) for r in found) == [(0, 1, True), (1, 1, False)]


def test_bit_table_holds_all_its_values(spark):
    values = np.random.default_rng(1).integers(-(2**63), 2**63 - 1, 3000)
    values[:4] = [0, -1, 2**63 - 1, -(2**63)]
    table = bit_table(spark.createDataFrame([(int(x),) for x in values], "key long"), "key").value
    assert may_hold(table, values).all()
    assert may_hold(table, np.random.default_rng(2).integers(-(2**63), 2**63 - 1, 10000)).mean() < 0.01


def test_words_are_hashed_together():
    rng = random.Random(9)
    texts = ["".join(rng.choices("abcdeéß中😀", k=k % 40)) for k in range(2000)]
    assert hash_words(pa.array(["x", *texts])[1:]).tolist() == [xxhash.xxh64_intdigest(x) for x in texts]
    assert len(hash_words(pa.array([], pa.string()))) == 0

    def seconds(run):
        started = time.process_time()
        run()
        return time.process_time() - started

    many = pa.array([f"word{k}" for k in range(300_000)])
    one_by_one = min(seconds(lambda: list(map(xxhash.xxh64_intdigest, many.to_pylist()))) for _ in range(3))
    assert min(seconds(lambda: hash_words(many)) for _ in range(3)) < 0.7 * one_by_one
