"""Corpus operators on small tables with odd rows, against plain versions."""

import math
import os
import random
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import plain
from blockfactor.llm import benchmark_overlap, byte_model, components, passages, repetition, simhash, source_mix, token_files
from blockfactor.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, source string, id string, n_words long, size long, count long"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ba", "no", "ti", "re", "lu"]) for _ in range(rng.randint(1, 5))) for _ in range(n))


def odd_texts():
    """Texts with and without words, copies, near copies, repeats and one long text."""
    long_text = prose(1, 300)
    edited = long_text.split()
    edited[150] = "changed"
    return [
        None, "", " \n\t ", "one", "two words", "A b\x0bC\x1cd e  f", "x " * 200, "same line here\n" * 40, "ſecret K é漢字 " * 20,
        long_text, long_text, " ".join(edited), prose(2, 60), prose(3, 80) + "\n" + prose(3, 80), prose(4, 30000), "<|endoftext|> Don't. <|startoftext|>x,",
    ]


def table(spark, texts, ids=None):
    """Documents with more columns, whose names the operators use themselves."""
    ids = ids or range(len(texts))
    rows = [(i, t, [None, "a", "b", "é"][k % 4], "x", 1, 2, 3) for k, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def docs(spark):
    return table(spark, odd_texts()).repartition(3).cache()


def test_repetition_report_matches_plain(docs):
    for row in repetition.repetition_report(docs).collect():
        assert tuple(row)[1:6] == plain.repetition(odd_texts()[row.doc_id])


def test_repetition_verdicts(spark, docs):
    kept = {r.doc_id for r in repetition.keep_good(docs).collect()}
    assert kept == {9, 10, 11, 12, 14}
    assert repetition.keep_good(docs).columns == docs.columns
    report = repetition.repetition_report(docs.where("doc_id = 13")).first()
    assert not report.kept and report.gram_chars[0] > 0


def test_simhash_groups_match_plain(docs):
    values = {k: plain.simhash(t) for k, t in enumerate(odd_texts())}
    names = plain.groups(values, lambda a, b: (a ^ b).bit_count() <= 2)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(docs).collect()}
    assert got == {k: (f"{v:016x}", names[k]) for k, v in values.items()}


@pytest.mark.parametrize("max_bits", [1, 2, 3])
def test_links_of_sparse_and_crowded_fingerprints(spark, max_bits):
    rng = random.Random(max_bits)
    centre, values = rng.getrandbits(64), set()
    for _ in range(60):  # a crowd around one value
        values.add(centre ^ sum(1 << b for b in rng.sample(range(20), rng.randint(0, 4))))
    for _ in range(40):  # pairs far from all others
        one = rng.getrandbits(64)
        values |= {one, one ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 4)))}
    frame = spark.createDataFrame([(simhash.signed(v),) for v in values], "bits long")
    scratch = Scratch(spark, "test-links")
    parts = {r.node: r.component for r in components.connected_components(simhash.links(frame, max_bits, scratch), scratch).collect()}
    names = plain.groups({simhash.signed(v): v for v in values}, lambda a, b: (a ^ b).bit_count() <= max_bits)
    assert {v: parts.get(v, v) for v in names} == names


def test_components_of_a_path_and_a_hub(spark):
    edges = [(k, k + 1) for k in range(30)] + [(100, k) for k in range(101, 160)] + [(7, 7), (None, 3)]
    frame = spark.createDataFrame(edges, "a long, b long")
    got = dict(map(tuple, components.connected_components(frame, Scratch(spark, "test")).collect()))
    assert got == {k: 0 for k in range(31)} | {k: 100 for k in range(100, 160)}


def test_one_of_each_group_stays(spark):
    text = prose(5, 100)
    frame = table(spark, [text, text, text, prose(6, 100), None, text], [3, 1, 1, 4, 5, None])
    kept = simhash.keep_first_of_groups(frame, simhash.near_duplicate_groups(frame))
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 5]
    assert kept.columns == frame.columns


def test_token_files_round_trip(spark, docs, scratch_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(docs, scratch_dir + "/ids", path, 2)
    rows = token_files.read_token_files(spark, scratch_dir + "/ids")
    whole, start = Tokenizer.from_file(path), 0
    sums = {r.doc_id: r.ids_crc32 for r in token_files.token_checksums(rows).collect()}
    placed = token_files.with_start(rows, rows).orderBy("doc_id").collect()
    for row, text in zip(placed, odd_texts(), strict=True):
        expected = whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert row.token_ids == expected and row.start == start and row.n_tokens == len(expected)
        assert sums[row.doc_id] == zlib.crc32(np.array(expected, "<u4").tobytes())
        start += len(expected)


def test_benchmark_items_match_exact_containment(spark):
    items = [prose(20, 30), prose(21, 60), "too short", None, "", prose(20, 30), prose(22, 400)]
    part = prose(21, 60).split()
    texts = [
        prose(30, 900) + " " + items[0].upper() + " " + prose(31, 900),
        " ".join(part[:55]),
        " ".join(part[:40]),
        None,
        "",
        "too short",
        prose(32, 500),
        items[6],
        items[0],
    ]
    frame = table(spark, texts + [texts[0]], [*range(9), 0])
    bench = spark.createDataFrame([(k, t, 1) for k, t in enumerate(items)], "item_id long, text string, id long")
    got = {(r.doc_id, r.item_id) for r in benchmark_overlap.contained_items(frame, bench).collect()}
    assert got == {(0, 0), (0, 5), (8, 0), (8, 5), (1, 1), (7, 6), (5, 2)}


def test_containment_matches_brute_force(spark):
    """Random short texts over few words, so that many pairs are near the bound."""
    pick = random.Random(5)
    some = [" ".join(pick.choices("abcdef", k=k % 14)) for k in range(60)]
    texts = [" ".join(pick.sample(some, 3)) for _ in range(40)] + ["", "a"]
    grams = lambda x, n: {tuple(x[k : k + n]) for k in range(len(x) - n + 1)}
    expected = set()
    for item, words in enumerate(x.split() for x in some):
        own = grams(words, min(5, len(words))) if words else set()
        expected |= {(d, item) for d, t in enumerate(texts) if own and len(own & grams(t.split(), min(5, len(words)))) >= 0.8 * len(own)}
    bench = spark.createDataFrame(list(enumerate(some)), "item_id long, text string")
    got = [(r.doc_id, r.item_id) for r in benchmark_overlap.contained_items(table(spark, texts), bench).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and len(expected) > 100


def test_mix_meets_targets(spark):
    rng = random.Random(0)
    rows = [(k, "w " * rng.randint(0, 60), rng.choice(["a", "a", "a", "b", "c", None]), "x", 1, 2, 3) for k in range(4000)]
    frame = spark.createDataFrame(rows, SCHEMA)
    plan = source_mix.plan_mix(frame, [5, 2, 1]).collect()
    assert plan == source_mix.plan_mix(frame.repartition(5), [5, 2, 1]).collect() or sorted(plan) == sorted(
        source_mix.plan_mix(frame.repartition(5), [5, 2, 1]).collect()
    )
    taken, target, size = Counter(), {}, {}
    for r in plan:
        taken[r.source] += r.copies * r["size"]
        target[r.source], size[r.source] = r.target, r.source_size
    assert math.isclose(sum(target.values()), sum(size.values()))
    for source in target:
        assert target[source] <= 3 * size[source] + 1e-6
        assert abs(taken[source] - target[source]) <= 60
    copies = {r.doc_id: r.copies for r in plan}
    mixed = source_mix.take_copies(frame, source_mix.plan_mix(frame, [5, 2, 1]))
    assert mixed.columns == frame.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({k: n for k, n in copies.items() if n})


def test_inclusion_follows_the_chance_of_each_document(spark):
    """Longer documents are taken more often, each size as often as planned."""
    lengths = [3, 6, 12, 100]
    rows = [(k, "word " * lengths[k % 4], "ab"[k % 8 // 4]) for k in range(16000)]
    plan = source_mix.plan_mix(spark.createDataFrame(rows, "doc_id long, text string, source string"), [5, 2], seed=3).collect()
    for source in "ab":
        own = [r for r in plan if r.source == source]
        mean = {n: np.mean([r.copies for r in own if r["size"] == n]) for n in lengths}
        rate = mean[100] / 7  # 100 has seven binary digits
        assert [mean[n] / rate for n in lengths] == pytest.approx([2, 3, 4, 7], rel=0.08)
        assert sum(r.copies * r["size"] for r in own) == pytest.approx(own[0].target, abs=100)


def test_byte_model_base_and_probabilities(spark, docs):
    scored = {r.doc_id: r for r in byte_model.score_documents(docs, F.col("doc_id") % 2 == 0).collect()}
    tokens = [plain.WORD.findall(plain.lower(t or "")) + [None] for t in odd_texts()]
    counts = Counter(x for k, t in enumerate(tokens) if k % 2 == 0 for x in t)
    total, different = sum(counts.values()), len(counts)
    for k, own in enumerate(tokens):
        base = sum(math.log10((counts[x] + 0.5) / (total + 0.5 * (different + 1))) for x in own)
        assert math.isclose(scored[k].base_score, base)
        assert (scored[k].n_tokens, scored[k].n_known) == (len(own), sum(counts[x] > 0 for x in own))
        assert scored[k].score < 0
    # A learned text of repeated words costs less than long prose, and that less than strange words.
    assert 2 * scored[8].bits_per_byte < scored[14].bits_per_byte < 0.5 * scored[15].bits_per_byte


def test_word_numbers_survive_packing():
    for codes in ([], [0], [5, 70_000, 2**31 - 1, 0]):
        packed = byte_model.pack_codes(np.array(codes, np.int64))
        assert byte_model.unpack_codes(packed, len(codes)).tolist() == codes
    usual = np.random.default_rng(3).zipf(1.3, 100_000) % 50_000
    assert len(byte_model.pack_codes(usual)) < 2 * len(usual)


def test_written_tables_free_their_shuffles(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    before = disk.getAllFiles().size()
    Scratch(spark, "test-shuffles").write(spark.range(1000).groupBy(F.col("id") % 7).count(), "counts")
    # Spark removes the files in the background.
    deadline = time.monotonic() + 20
    while disk.getAllFiles().size() > before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert disk.getAllFiles().size() <= before


def test_byte_model_is_a_distribution(spark):
    """The chances of all bytes at a word's start add up to one."""
    no_byte = byte_model.NO_BYTE
    first = [0x202020 << 24 | byte << 16 | no_byte << 8 | no_byte for byte in range(no_byte)]
    counts = {ord("a"): 57, ord("b"): 3, ord("\n"): 9}
    rows = [(None, head, counts.get(byte, 0)) for byte, head in enumerate(first)] + [("ab", None, 50), ("abcd", None, 7), ("b", None, 3)]
    items = spark.createDataFrame([(k, *row) for k, row in enumerate(rows)], "item long, word string, head long, count long")
    scored = byte_model.score_items(items, Scratch(spark, "test-model")).where("head is not null").orderBy("head").collect()
    chances = np.array([10**r.score for r in scored])
    assert 0.99 < chances.sum() < 1
    assert chances.argmax() == ord("a")


def test_byte_model_keeps_every_context(spark):
    texts = [*odd_texts()[:13], "a stranger's words", prose(7, 900)]
    scored = byte_model.score_documents(table(spark, texts).repartition(3), F.col("doc_id") % 3 != 1).orderBy("doc_id").collect()
    expected = plain.byte_model([t for k, t in enumerate(texts) if k % 3 != 1], texts)
    assert [r.score for r in scored] == pytest.approx(expected, rel=1e-7)


def test_byte_model_scores_do_not_depend_on_partitions(spark):
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=7)) for _ in range(400)) for _ in range(12)]
    before, scores = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for parts in (1, 6):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            scored = byte_model.score_documents(table(spark, texts).repartition(parts), F.col("doc_id") % 4 != 1)
            scores.append([r.score for r in scored.orderBy("doc_id").collect()])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert scores[0] == pytest.approx(scores[1], rel=1e-9)


def test_byte_model_learns_which_words_follow_each_other(spark):
    cycle = "amber birch cedar dahlia elder fir gorse hazel".split()
    texts = [" ".join((cycle * 9)[k % 8 : k % 8 + 40]) for k in range(40)]
    scored = byte_model.score_documents(table(spark, texts), F.col("doc_id") % 5 != 1)
    assert all(r.score > 0.5 * r.base_score for r in scored.where("not learned").collect())


def test_repeated_passages(spark):
    passage = prose(40, 55)
    near = passage.split()
    near[54] = "other"
    texts = [prose(k, 200) for k in range(50, 58)]
    texts[0] = prose(60, 90) + " " + passage + " " + prose(61, 50)
    texts[3] = prose(62, 33) + " " + passage + "\n" + prose(63, 70)
    texts[5] = prose(64, 41) + " " + " ".join(near) + " " + prose(65, 70)
    frame = table(spark, texts + [None, "", "short"])
    found = passages.repeated_stretches(frame).collect()
    assert {r.doc_id for r in found} == {0, 3, 5}
    assert all(r.removed == (r.doc_id != 0) for r in found)


def test_repeated_passages_with_edits_inside(spark):
    """Copies of 30 words, and of 55 words with another one in the middle, are found wherever they stand."""
    texts = []
    for k in range(40):
        passage = prose(1000 + k, 30 if k % 2 else 55).split()
        edited = passage if k % 2 else [*passage[:27], "other", *passage[28:]]
        texts += [f"{prose(2000 + 2 * k + j, 90)} {' '.join(x)} {prose(3000 + 2 * k + j, 60)}" for j, x in enumerate((passage, edited))]
    found = passages.repeated_stretches(table(spark, texts)).collect()
    assert {r.doc_id for r in found if r.removed} == set(range(1, 80, 2))
    assert {(r.doc_id // 2, r.group_doc // 2) for r in found} == {(k, k) for k in range(40)}


def test_repeated_passage_with_many_variants(spark):
    """Each variant of a passage has one copy, which is found in the crowd."""
    common = prose(70, 19)
    texts = [f"{common} {prose(4000 + k // 2, 24)} {prose(5000 + k, 40)}" for k in range(120)]
    found = passages.repeated_stretches(table(spark, texts)).collect()
    assert {(r.doc_id, r.group_doc) for r in found if r.removed} >= {(k + 1, k) for k in range(0, 120, 2)}


def test_empty_tables(spark):
    none = table(spark, [])
    bench = spark.createDataFrame([], "item_id long, text string")
    assert repetition.repetition_report(none).count() == 0
    assert simhash.near_duplicate_groups(none).count() == 0
    assert source_mix.plan_mix(none, [1]).count() == 0
    assert benchmark_overlap.contained_items(none, bench).count() == 0
    assert passages.repeated_stretches(none).count() == 0
    assert byte_model.score_documents(none, F.lit(True)).count() == 0


def test_rules_hold_few_texts_at_once():
    """Measuring a large batch takes little more memory than measuring a small one."""
    texts = pa.array([" ".join(f"w{k * j % 977}" for j in range(200)) for k in range(8000)])
    tracemalloc.start()
    kept = sum(len(x["kept"]) for _, x in repetition.measured_slices(pa.record_batch([texts], ["text"]), "text", repetition.RepetitionRules()))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert kept == 8000 and peak < 80 << 20, peak
