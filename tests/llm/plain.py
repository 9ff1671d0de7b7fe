"""Plain Python versions of corpus operators, for small tables."""

import math
import re
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import xxhash

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return text.translate({i: i + 32 for i in range(65, 91)})


def repetition(text):
    words = WORD.findall(text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    inside = {k + j for k in range(len(words) - 2) for j in range(3) if windows[tuple(words[k : k + 3])] > 1}
    seen, lines = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            lines += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), lines, len(inside)


def simhash(text, length=3):
    words = WORD.findall(lower(text or ""))
    runs = [" ".join(words[k : k + length]) for k in range(len(words) - length + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(x.encode(), 42) for x in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, linked):
    """The smallest key reachable from each key of ``values``."""
    names = {k: k for k in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if names[b] < names[a] and linked(values[a], values[b]):
                    names[a], changed = names[b], True
    return names


def jaccard(a, b, length=5):
    x, y = ({tuple(t[k : k + length]) for k in range(len(t) - length + 1)} for t in (a, b))
    return len(x & y) / max(1, len(x | y))


def byte_contexts(text):
    """(the six bytes before, byte) for every byte that the byte model sees in a text."""
    last = b""
    for word in [*WORD.findall(lower(text or "")), None]:
        spelled = b"\n" if word is None else word.encode() + b" "
        for k in range(len(spelled)):
            before = spelled[:k] if k >= 3 else (b"   " + last)[-3:] + b" " + spelled[:k]
            yield (b" " * 6 + before)[-6:], spelled[k]
        last = (word or "").encode()


def byte_model(learned, texts):
    """log10 of the chance of each text, by context-tree weighting over all contexts of ``learned``."""
    counts, children = defaultdict(lambda: [0, 0]), defaultdict(set)
    steps = lambda byte: [((1 << k) | (byte >> (8 - k)), byte >> (7 - k) & 1) for k in range(8)]
    for text in learned:
        for context, byte in byte_contexts(text):
            for prefix, bit in steps(byte):
                for d in range(7):
                    counts[context[6 - d :], prefix][bit] += 1
                    if d:
                        children[context[7 - d :], prefix].add(context[6 - d :])

    def own(node):
        a, b = counts[node]
        return math.lgamma(a + 0.5) + math.lgamma(b + 0.5) - math.lgamma(a + b + 1) - math.log(math.pi)

    @cache
    def below(node):
        return sum(mixture((x, node[1])) for x in children[node])

    @cache
    def mixture(node):
        return own(node) if len(node[0]) == 6 else float(np.logaddexp(own(node), below(node))) - math.log(2)

    def one(context, prefix):
        chance = None
        for d in range(6, -1, -1):
            node = context[6 - d :], prefix
            if node in counts:
                a, b = counts[node]
                share = 1 if chance is None else 1 / (1 + math.exp(min(700, below(node) - own(node))))
                chance = share * (b + 0.5) / (a + b + 1) + (1 - share) * (chance or 0)
        return 0.5 if chance is None else chance

    def score(text):
        chances = ((one(c, prefix), bit) for c, byte in byte_contexts(text) for prefix, bit in steps(byte))
        return sum(math.log10(p if bit else 1 - p) for p, bit in chances)

    return [score(text) for text in texts]
