"""The n-gram join against brute force over all pairs.  All texts are made up for the test."""

import random

import numpy as np
import plain
import pyarrow as pa
import pytest

from blockfactor.llm import ngram_join
from blockfactor.llm.prefix_tree import PrefixTree


def shingles(text, length=3):
    words = plain.WORD.findall(plain.lower(text or ""))
    runs = {tuple(words[k : k + length]) for k in range(len(words) - length + 1)}
    return runs or ({tuple(words)} if words else set())


def alike(a, b, percent=90):
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def edited(rng, text, changes):
    words = text.split()
    for _ in range(changes):
        at = rng.randrange(len(words))
        words[at : at + 1] = rng.choice([[], [f"n{rng.random()}"], [words[at], f"n{rng.random()}"]])
    return " ".join(words)


def family(rng, copies, lengths=(12, 20, 45, 130, 400), most=3):
    texts = []
    for n in lengths:
        texts.append(" ".join(f"v{rng.randrange(300)}" for _ in range(n)))
        texts += [edited(rng, rng.choice(texts[-5:]), rng.randrange(most + 1)) for _ in range(copies)]
    return texts


def components(spark, texts, **options):
    rows = [(k, x, 0) for k, x in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, node int").repartition(3)
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.linked_documents(table, **options).collect()}


def brute_force(texts):
    sets = {k: shingles(x) for k, x in enumerate(texts)}
    names = plain.groups(sets, alike)
    return {k: (len(sets[k]), names[k]) for k in sets}


def test_components_equal_brute_force(spark):
    rng = random.Random(1)
    odd = [None, "", " \n", "a", "A", "a b", "b a", "a b c", "x " * 500, "x x x", "a b\tc", "É é"]
    texts = odd + family(rng, 12) + ["same text of some words"] * 4
    rng.shuffle(texts)
    assert components(spark, texts) == brute_force(texts)


@pytest.mark.parametrize("most", [2, 8])
def test_large_groups_are_joined_block_by_block(spark, most):
    texts = family(random.Random(most), 40, (60, 61), most)
    want = brute_force(texts)
    assert components(spark, texts, block_elements=500) == want
    assert len({x[1] for x in want.values()}) > (1 if most == 2 else 10)


def test_linked_sets_meet_in_a_segment():
    rng = random.Random(3)
    met = 0
    for _ in range(150):
        texts = family(rng, 3, (rng.randrange(3, 200),), 4)
        rows, hashes = ngram_join.shingle_sets(pa.array(texts), 3)
        of, keys = ngram_join.segment_keys(rows, hashes, len(texts), 90)
        keys = [set(keys[of == k].tolist()) for k in range(len(texts))]
        sets = [shingles(x) for x in texts]
        for a in range(len(texts)):
            for b in range(a):
                if sets[a] != sets[b] and alike(sets[a], sets[b]):
                    met += 1
                    assert keys[a] & keys[b]
    assert met > 50


def test_tree_finds_all_similar_sets():
    rng = random.Random(4)
    for _ in range(60):
        sets = {frozenset(rng.sample(range(40), rng.randint(1, 35))) for _ in range(4)}
        for _ in range(20):
            sets.add(rng.choice(sorted(sets, key=sorted)) ^ {rng.randrange(40)} or frozenset({1}))
        sets = sorted(sets, key=sorted)
        tree = PrefixTree(np.array([x for s in sets for x in s]), np.array(list(map(len, sets))))
        for k in range(len(sets)):
            found = {tree.order[x] for x in tree.similar(k, 80, np.ones(len(sets), bool))}
            assert found == {j for j, other in enumerate(sets) if alike(other, sets[tree.order[k]], 80)}


def test_empty_table_null_ids_and_one_id_with_two_texts(spark):
    schema = "doc_id long, text string"
    assert ngram_join.linked_documents(spark.createDataFrame([], schema)).collect() == []
    text = " ".join(f"w{k}" for k in range(80))
    rows = [(None, text), (4, text + " end"), (4, "other words here"), (4, text + " end"), (9, text + " end of it"), (None, None)]
    got = ngram_join.linked_documents(spark.createDataFrame(rows, schema)).collect()
    key = lambda r: tuple((x is None, x) for x in r)
    want = [(None, 78, 4), (4, 79, 4), (4, 1, 4), (4, 79, 4), (9, 81, 4), (None, 0, None)]
    assert sorted(map(tuple, got), key=key) == sorted(want, key=key)
