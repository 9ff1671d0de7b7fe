"""A byte language model by context-tree weighting, and document scores.

Text is seen as words with a byte that ends each, and one more that ends the
text.  A byte is eight binary decisions.  For each decision there is a context
tree over the bytes before it: a node at depth d knows the last d bytes.  Every
node has a Krichevsky-Trofimov estimate of its decision.  Context-tree weighting
(Willems et al., 1995) mixes the estimates of all depths, each by how well it
would have coded the training text.  Where a text has a context that training
has not, the next shorter one decides.

The first three bytes of a word, its head, are seen after the last three of the
word before.  The contexts of the other bytes, its tail, end at the start of the
word.  So the corpus is counted by distinct tail and by distinct head with the
bytes before it, and each of these is scored once, however often it occurs.
A gram is a byte with the six before it.  The table of all distinct grams and
their counts holds every node of the trees, as a node's counts are sums over the
grams below it.  The table is dealt out by the last three bytes of the context,
so a task has whole subtrees.  The nodes above them are as many as the short
contexts that bytes can form, whatever the corpus, and every task has them all.

Texts are cut into blocks of some megabytes.  A block keeps its distinct words
and heads once and its texts as numbers of them.  Counts and scores come back to
a block by joins, so neither the vocabulary nor the grams are held in one place.

Defined results: a null or empty text is the end of text alone; repeated rows
are counted and scored each time; without training texts every decision has
a chance of one half; columns other than the id and the text play no part.
"""

from __future__ import annotations

import math
import sys
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockfactor.llm import words as w
from blockfactor.llm.scratch import Scratch

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: The end of text among the words; no word is empty.
END = ""


#: Bytes of a word that are seen after the word before, and bytes seen of that one.
HEAD = 3
#: Stands where a short word has no byte; UTF-8 never uses it.
NO_BYTE = 0xFF
#: The bytes of context in a gram; with the byte itself they fit a 64-bit number.
DEPTH = 6
#: The bytes of context that all grams of a subtree share.
ROOT = 3
#: Grams that a task weighs at once, if no subtree has more.
CHUNK = 200_000
#: Large blocks repeat fewer words.
BLOCK_BYTES = 32 << 20


def word_edges(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The head of each word, with its end, and its last bytes, as 24-bit numbers."""
    binary = words.cast(pa.binary())

    def packed(pieces: pa.Array) -> np.ndarray:
        data = b"".join(pieces.to_pylist())
        return np.frombuffer(data, np.uint8).reshape(-1, HEAD).astype(np.int64) @ np.array([1 << 16, 1 << 8, 1])

    joined = pc.binary_join_element_wise
    no_byte = pa.scalar(bytes([NO_BYTE]) * HEAD, pa.binary())
    ended = pc.if_else(pc.equal(words, END), pa.scalar(b"\n"), joined(binary, pa.scalar(b" "), pa.scalar(b"")))
    heads = pc.binary_slice(joined(ended, no_byte, pa.scalar(b"")), 0, HEAD)
    lasts = pc.binary_slice(joined(pa.scalar(b" " * HEAD), binary, pa.scalar(b"")), -HEAD)
    return packed(heads), packed(lasts)


def pack_codes(codes: np.ndarray) -> bytes:
    """The numbers of words, compressed.  Most are small, so their high bytes are kept together."""
    return pa.compress(codes.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def unpack_codes(packed: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed, 4 * size, "zstd", asbytes=True), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<i4").ravel()


def heads_in_order(heads: np.ndarray, lasts: np.ndarray, codes: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The head of every word and end of some texts after the bytes before it, and the index of its text.

    ``heads`` and ``lasts`` are those of the distinct words, then of the end.
    """
    ends = np.cumsum(sizes)
    tokens = np.insert(codes, ends, len(heads) - 1)
    before = np.append(len(heads) - 1, tokens[:-1]) if len(tokens) else tokens
    return lasts[before] << 24 | heads[tokens], np.repeat(np.arange(len(sizes)), sizes + 1)


def spell_tails(words: pa.Array):
    """The bytes of the words, the index of each byte's word, and its place."""
    spelled = pc.if_else(pc.equal(words, END), "", pc.binary_join_element_wise(words, " ", ""))
    offsets = np.frombuffer(spelled.buffers()[1], np.int32)[spelled.offset : spelled.offset + len(spelled) + 1]
    text = np.frombuffer(spelled.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    owner = np.repeat(np.arange(len(words)), np.diff(offsets))
    return text, owner, np.arange(len(text)) - (offsets[:-1] - offsets[0])[owner], HEAD


def spell_heads(heads: np.ndarray):
    """As ``spell_tails``, for heads after the last bytes of the word before and a space."""
    shifts = np.array([40, 32, 24, 0, 16, 8, 0])
    text = (heads[:, None] >> shifts & 0xFF).astype(np.uint8)
    text[:, HEAD] = 0x20
    return text.ravel(), np.repeat(np.arange(len(heads)), 2 * HEAD + 1), np.tile(np.arange(2 * HEAD + 1), len(heads)), HEAD + 1


def spell_grams(spelled: tuple) -> tuple[np.ndarray, np.ndarray]:
    """The gram of every byte in some spelled words, and the index of the byte's word.

    Bytes that are context only have none.  The byte is the lowest of its gram,
    the one before it the highest, so sorted grams have their contexts together.
    """
    text, owner, place, lead = spelled
    at = np.flatnonzero((place >= lead) & (text != NO_BYTE))
    grams = text[at].astype(np.int64)
    for d in range(1, DEPTH + 1):
        before = np.where(place[at] >= d, text[np.maximum(at - d, 0)], 0x20)
        grams |= before.astype(np.int64) << 8 * (DEPTH + 1 - d)
    return grams, owner[at]


def item_grams(items: DataFrame) -> DataFrame:
    """(gram, item, count) for every gram of the words and heads in ``items``."""

    def run(batches):
        for batch in batches:
            whole = batch.column(1).is_valid()
            for part, spell in ((batch.filter(whole), lambda x: spell_heads(x.column(1).to_numpy())),
                                (batch.filter(pc.invert(whole)), lambda x: spell_tails(x.column(0)))):
                if part.num_rows:
                    grams, owner = spell_grams(spell(part))
                    owner = pa.array(owner)
                    yield pa.RecordBatch.from_arrays([pa.array(grams), part.column(2).take(owner), part.column(3).take(owner)], ["gram", "item", "count"])

    return items.select("word", "head", "item", "count").mapInArrow(run, "gram long, item long, count long")


def log_gamma(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function for x > 0, by Stirling's series at x + 6."""
    product = x * (x + 1) * (x + 2) * (x + 3) * (x + 4) * (x + 5)
    y = x + 6
    series = 1 / (12 * y) - 1 / (360 * y**3) + 1 / (1260 * y**5)
    return (y - 0.5) * np.log(y) - y + 0.5 * math.log(2 * math.pi) + series - np.log(product)


def weigh(zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For some nodes of one depth, the chance of a one (NaN where nothing was counted), the
    weight of this estimate against those of deeper contexts, and the log of the mixture.

    ``below`` is the sum of the mixtures of each node's children.
    """
    own = log_gamma(zeros + 0.5) + log_gamma(ones + 0.5) - log_gamma(zeros + ones + 1) - math.log(math.pi)
    chance = np.where(zeros + ones > 0, (ones + 0.5) / (zeros + ones + 1), np.nan)
    if below is None:
        return chance, np.ones(len(own)), own
    return chance, 1 / (1 + np.exp(np.clip(below - own, -700, 700))), np.logaddexp(own, below) - math.log(2)


def mix_chances(here: np.ndarray, share: np.ndarray, deeper: np.ndarray) -> np.ndarray:
    """The chance of a one by a context and all deeper ones; a context not seen has no say."""
    mixed = np.where(np.isnan(deeper), here, share * here + (1 - share) * deeper)
    return np.where(np.isnan(here), deeper, mixed)


def binary_steps(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bits of each gram's byte (8, grams), and the bits before each after a leading one."""
    byte, k = grams & 0xFF, np.arange(8)[:, None]
    return byte >> (7 - k) & 1, 1 << k | byte >> (8 - k)


def weigh_subtrees(grams: np.ndarray, counts: np.ndarray):
    """Weigh all nodes from DEPTH up to ROOT over sorted grams that make up whole subtrees.

    Returns the chances of a one (8, grams), and for each root its context and
    bits, its zeros and ones, and the log of its mixture.
    """
    bits, prefix = binary_steps(grams)
    weights = np.broadcast_to(counts.astype(float), bits.shape).ravel()
    chances, below, first = np.full(bits.size, np.nan), None, None
    for d in range(DEPTH, ROOT - 1, -1):
        context = grams >> 8 * (DEPTH + 1 - d)
        rank = np.cumsum(np.r_[False, context[1:] != context[:-1]])
        _, start, node = np.unique((rank << 8 | prefix).ravel(), return_index=True, return_inverse=True)
        if first is not None:
            below = np.bincount(node[first], weights=mixed, minlength=len(start))
        total = np.bincount(node, weights=weights)
        ones = np.bincount(node, weights=weights * bits.ravel())
        chance, share, mixed = weigh(total - ones, ones, below)
        chances, first = mix_chances(chance[node], share[node], chances), start
    roots = (np.broadcast_to(context << 8, prefix.shape) | prefix).ravel()[first]
    return chances.reshape(bits.shape), (roots, total - ones, ones, mixed)


def whole_subtrees(batches):
    """(grams, counts) of whole subtrees, from batches in which each subtree is in one piece."""
    kept = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        kept = tuple(np.concatenate([x, batch.column(k).to_numpy()]) for k, x in enumerate(kept))
        root = kept[0] >> 8 * (DEPTH + 1 - ROOT)
        last = np.flatnonzero(root != root[-1])[-1] + 1 if len(root) >= CHUNK and root[0] != root[-1] else 0
        if last:
            yield tuple(x[:last] for x in kept)
            kept = tuple(x[last:] for x in kept)
    if len(kept[0]):
        yield kept


def weigh_top(nodes: pa.Table) -> list[tuple]:
    """(context and bits, chance of a one, weight) of all nodes above the subtrees, deepest first.

    ``nodes`` are those next above the subtrees, with sums over their children.
    """
    key, zeros, ones, below = (nodes[x].to_numpy() for x in ("node", "zeros", "ones", "below"))
    order, levels = np.argsort(key), []
    key, zeros, ones, below = key[order], zeros[order], ones[order], below[order]
    for _ in range(ROOT):
        chance, share, mixed = weigh(zeros, ones, below)
        levels.append((key, chance, share))
        key, parent = np.unique(key >> 16 << 8 | key & 0xFF, return_inverse=True)
        zeros, ones, below = (np.bincount(parent, weights=x, minlength=len(key)) for x in (zeros, ones, mixed))
    return levels


def score_grams(grams: DataFrame) -> DataFrame:
    """(gram, score) with log10 of the chance of each gram's byte after its context.

    ``grams`` has each (gram, count) once.  Those that are only to be scored
    have a count of 0.
    """
    subtrees = grams.select("gram", "count").repartition(F.shiftright("gram", 8 * (DEPTH + 1 - ROOT))).sortWithinPartitions("gram")

    def sum_roots(batches):
        for keys, counts in whole_subtrees(batches):
            roots, *sums = weigh_subtrees(keys, counts)[1]
            node, parent = np.unique(roots >> 16 << 8 | roots & 0xFF, return_inverse=True)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (node, *(np.bincount(parent, weights=x) for x in sums))], ["node", "zeros", "ones", "below"])

    roots = subtrees.mapInArrow(sum_roots, "node long, zeros double, ones double, below double")
    # Contexts of two bytes at most: their number has a bound that no corpus moves.
    top = roots.groupBy("node").agg(*(F.sum(x).alias(x) for x in ("zeros", "ones", "below"))).toArrow()
    top = grams.sparkSession.sparkContext.broadcast(weigh_top(top))

    def score(batches):
        for keys, counts in whole_subtrees(batches):
            one, (bits, prefix) = weigh_subtrees(keys, counts)[0], binary_steps(keys)
            for d, (nodes, chance, share) in zip(range(ROOT - 1, -1, -1), top.value, strict=True):
                at = np.searchsorted(nodes, keys >> 8 * (DEPTH + 1 - d) << 8 | prefix)
                one = mix_chances(chance[at], share[at], one)
            one = np.nan_to_num(one, nan=0.5)
            scores = np.log10(np.where(bits == 1, one, 1 - one)).sum(axis=0)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(scores)], ["gram", "score"])

    return subtrees.mapInArrow(score, "gram long, score double")


def score_items(items: DataFrame, scratch: Scratch) -> DataFrame:
    """``items`` (item, word, head, count) with the ``score`` of each word's tail or of each head."""
    spelled = item_grams(items)
    grams = scratch.write(spelled.groupBy("gram").agg(F.sum("count").alias("count")), "grams")
    scores = spelled.select("gram", "item").join(score_grams(grams), "gram").groupBy("item").agg(F.sum("score").alias("score"))
    # Short words have no tail.
    return items.join(scores, "item", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))


def score_documents(docs: DataFrame, learn, id_col="doc_id", text_col="text") -> DataFrame:
    """One row per document: (id, learned, n_tokens, n_known, train_tokens,
    base_score, score, bits_per_byte).

    The model learns from the rows where the column ``learn`` is true.
    ``base_score`` is that of a plain model of single words, smoothed by one
    half, over the same tokens.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "byte-model")
    id_type = docs.schema[id_col].dataType

    def cut(batches):
        for batch in batches:
            for part in w.text_slices(batch, limit=BLOCK_BYTES):
                words, rows = w.split_words(pc.ascii_lower(pc.fill_null(part.column(1), "")))
                codes, distinct = w.encode_words(words)
                learned = part.column(2).to_numpy(zero_copy_only=False)
                sizes = np.bincount(rows, minlength=part.num_rows)
                counts = np.bincount(codes, weights=learned[rows], minlength=len(distinct)).astype(np.int64)
                heads, lasts = word_edges(pa.concat_arrays([distinct, pa.array([END])]))
                seen, texts = heads_in_order(heads, lasts, codes, sizes)
                seen, which = np.unique(seen, return_inverse=True)
                times = np.bincount(which, weights=learned[texts], minlength=len(seen)).astype(np.int64)
                spelled = pc.binary_length(distinct).to_numpy(zero_copy_only=False)[codes]
                row = {
                    "block": [uuid.uuid4().int >> 65],
                    "ids": [part.column(0).to_pylist()],
                    "learned": [learned.tolist()],
                    "sizes": [sizes],
                    "n_bytes": [w.row_sums(rows, spelled + 1, part.num_rows) + 1],
                    "words": pa.ListArray.from_arrays([0, len(distinct)], distinct),
                    "counts": [counts],
                    "codes": [pack_codes(codes)],
                    "edges": [np.stack([heads, lasts]).astype(np.int32).tobytes()],
                    "heads": pa.ListArray.from_arrays([0, len(seen)], pa.array(seen)),
                    "head_counts": pa.ListArray.from_arrays([0, len(seen)], pa.array(times)),
                }
                yield pa.RecordBatch.from_pydict(row)

    three = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    blocks = scratch.write(
        three.mapInArrow(
            cut,
            f"block long, ids array<{id_type.simpleString()}>, learned array<boolean>, sizes array<long>, n_bytes array<long>, "
            "words array<string>, counts array<long>, codes binary, edges binary, heads array<long>, head_counts array<long>",
        ),
        "blocks",
    )

    def listed(kind, counts, skip):
        zipped = F.arrays_zip(F.col(kind + "s").alias(kind), F.col(counts).alias("count"))
        each = blocks.select("block", skip.alias("skip"), F.posexplode(zipped).alias("place", "x"))
        return each.select("block", (F.col("skip") + F.col("place")).alias("code"), "x.*")

    # In a block, the codes of heads come after those of words.
    words, heads = listed("word", "counts", F.lit(0)), listed("head", "head_counts", F.size("words"))
    total = F.sum("count").alias("count")
    items = (
        words.groupBy("word").agg(total).select("word", F.lit(None).cast("long").alias("head"), "count")
        .union(heads.groupBy("head").agg(total).select(F.lit(None).cast("string"), "head", "count"))
        .withColumn("item", F.monotonically_increasing_id())
    )
    items = scratch.write(items, "items")
    n_learned = blocks.select(F.sum(F.size(F.filter("learned", lambda x: x)))).first()[0] or 0
    known = items.where("word is not null").agg(F.sum("count"), F.count_if(F.col("count") > 0)).first()
    n_train, n_distinct = (known[0] or 0) + n_learned, known[1] + (n_learned > 0)
    scored = scratch.write(score_items(items, scratch), "scores")
    scratch.drop(items)

    def base(count):
        return np.log10((count + 0.5) / (n_train + 0.5 * (n_distinct + 1)))

    def add_up(texts: pa.Table, found: pa.Table) -> pa.Table:
        out = []
        for row in texts.to_batches():
            for k in range(row.num_rows):
                get = lambda name: row.column(name)[k]
                sizes = get("sizes").values.to_numpy()
                codes = unpack_codes(get("codes").as_py(), int(sizes.sum()))
                rows = np.repeat(np.arange(len(sizes)), sizes)
                edges = np.frombuffer(get("edges").as_py(), np.int32).reshape(2, -1).astype(np.int64)
                seen, texts = heads_in_order(*edges, codes, sizes)
                seen, which = np.unique(seen, return_inverse=True)
                n_words = edges.shape[1] - 1
                order = found["code"].to_numpy()
                count, points = np.zeros(n_words + len(seen)), np.zeros(n_words + len(seen))
                count[order], points[order] = found["count"].to_numpy(), found["score"].to_numpy()
                sums = lambda values: np.bincount(rows, weights=values[codes], minlength=len(sizes)).astype(float)
                total = sums(points) + np.bincount(texts, weights=points[n_words + which], minlength=len(sizes))
                out.append(
                    pa.table(
                        {
                            "id": get("ids").values,
                            "learned": get("learned").values,
                            "n_tokens": sizes + 1,
                            "n_known": sums(count > 0).astype(np.int64) + (n_learned > 0),
                            "train_tokens": np.full(len(sizes), n_train),
                            "base_score": sums(base(count)) + base(n_learned),
                            "score": total,
                            "bits_per_byte": -total * math.log2(10) / get("n_bytes").values.to_numpy(),
                        }
                    )
                )
        return pa.concat_tables(out)

    def found(listed, kind):
        return listed.join(scored.where(f"{kind} is not null").select(kind, "count", "score"), kind).drop(kind)

    points = found(words.drop("count"), "word").union(found(heads.drop("count"), "head")).withColumnRenamed("block", "of_block")
    texts = blocks.select("block", "ids", "learned", "sizes", "n_bytes", "codes", "edges")
    return (
        texts.groupBy("block")
        .cogroup(points.groupBy("of_block"))
        .applyInArrow(
            add_up,
            f"id {id_type.simpleString()}, learned boolean, n_tokens long, n_known long, train_tokens long, "
            "base_score double, score double, bits_per_byte double",
        )
        .withColumnRenamed("id", id_col)
    )
