"""Secret scan: pattern matches plus structurally confirmed keys and tokens.

Plain patterns find credential assignments, access key ids and long
hexadecimal strings.  Beside them, every long base64 or hexadecimal string is
decoded and reported only if its bytes have the structure of a secret: a DER
private key whose nested lengths add up, an OpenSSH private key with its
length-prefixed fields, or a signed token whose header names an algorithm.

Defined results: a null or empty text has no spans; repeated documents are
scanned one by one; offsets count code points of the whole text, ends
exclusive; columns other than the id and the text play no part.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
import sys

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from blockfactor.llm import words as w

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Kinds of spans in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "key", "token"]

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]+")
LONG_HEX = re.compile(r"(?<![0-9A-Fa-f])[0-9A-Fa-f]{64,}")
#: A line end, or one written as an escape in JSON or source code.
LINE_END = re.compile(r"\r?\n|(?:\\+r)?\\+n|\\+r")
#: Base64 that may go on over line ends, as in key files.  The letter of a written line end is not part of it.
BASE64 = re.compile(
    rf"(?:(?<![A-Za-z0-9+/\\])|(?<=\\)(?![nr])|(?<=\\[nr]))[A-Za-z0-9+/]{{32,}}(?:(?:{LINE_END.pattern})[A-Za-z0-9+/]+)*={{0,2}}"
)
#: How a key starts in base64: with a sequence tag or OpenSSH's magic.
KEY_START = re.compile(r"M|b3BlbnNzaC1rZXkt")
TOKEN = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.(eyJ[A-Za-z0-9_-]*)\.([A-Za-z0-9_-]+)")

#: Cheap tests, run over a whole column, that a text must pass to be searched.
MAY_HAVE = {
    "assign": r"(?i)password|passwd|secret|token|api_?key",
    "access": r"AKIA",
    "hex": r"[0-9a-f]{16}",
    "key": r"[A-Za-z0-9+/]{32}",
    "token": r"eyJ[A-Za-z0-9_-]+\.eyJ",
}


def der_item(data: bytes, at: int) -> tuple[int, int, int] | None:
    """(tag, start of content, end of content) of the DER item at ``at``."""
    if at + 2 > len(data):
        return None
    tag, size, start = data[at], data[at + 1], at + 2
    if size & 0x80:
        n = size & 0x7F
        if not 1 <= n <= 4 or start + n > len(data):
            return None
        size, start = int.from_bytes(data[start : start + n], "big"), start + n
    return tag, start, start + size


def der_key_end(data: bytes) -> int | None:
    """Where the DER private key at the start of ``data`` ends, if one is there.

    The outer sequence must be filled exactly by its items.  The items must be
    those of a PKCS #1, PKCS #8 or SEC 1 private key.
    """
    outer = der_item(data, 0)
    if not outer or outer[0] != 0x30 or outer[2] > len(data):
        return None
    tags, at = [], outer[1]
    while at < outer[2]:
        item = der_item(data, at)
        if not item or item[2] > outer[2]:
            return None
        tags.append(item[0])
        at = item[2]
    rsa = len(tags) >= 9 and set(tags[:9]) == {0x02}
    wrapped = tags[:3] == [0x02, 0x30, 0x04]
    curve = tags[:2] == [0x02, 0x04] and set(tags[2:]) <= {0xA0, 0xA1}
    return outer[2] if at == outer[2] and (rsa or wrapped or curve) else None


def openssh_key_end(data: bytes) -> int | None:
    """Where the OpenSSH private key at the start of ``data`` ends."""
    magic = b"openssh-key-v1\0"
    if not data.startswith(magic):
        return None

    def field(at):
        end = at + 4 + int.from_bytes(data[at : at + 4], "big")
        return end if at + 4 <= len(data) and end <= len(data) else None

    at = len(magic)
    for _ in range(3):  # cipher, key derivation and its options
        at = field(at)
        if at is None:
            return None
    keys = int.from_bytes(data[at : at + 4], "big")
    at += 4
    if not 1 <= keys <= 16:
        return None
    for _ in range(keys + 1):  # public keys, then the private part
        at = field(at)
        if at is None:
            return None
    return at


def base64_key_end(symbols: str, at: int) -> int | None:
    """Where the private key that starts at ``at`` in some base64 ends, if one is there."""

    def decoded(end):
        part = symbols[at:end]
        part = part[: len(part) - (len(part) % 4 == 1)]
        return base64.b64decode(part + "=" * (-len(part) % 4))

    if symbols[at] == "M":
        # The sequence says how long it is, and an integer comes first in it.
        head = decoded(at + 12)
        outer = der_item(head, 0)
        if not outer or head[outer[1] : outer[1] + 1] != b"\x02" or outer[2] * 8 > (len(symbols) - at) * 6:
            return None
        end = der_key_end(decoded(at + (outer[2] + 2) // 3 * 4))
    else:
        end = openssh_key_end(decoded(len(symbols)))
    return at + (end * 8 + 5) // 6 if end else None


def key_spans(text: str):
    for match in BASE64.finditer(text):
        found = match.group()
        places, line = [], 0
        for end in LINE_END.finditer(found):
            places += range(line, end.start())
            line = end.end()
        places += range(line, len(found.rstrip("=")))
        symbols = "".join(found[i] for i in places)
        start = KEY_START.search(symbols)
        while start:
            end = base64_key_end(symbols, start.start())
            if end:
                last = places[end - 1] + 1
                while last < len(found) and found[last] == "=":
                    last += 1
                yield match.start() + places[start.start()], match.start() + last
            start = KEY_START.search(symbols, end or start.start() + 1)
    for match in LONG_HEX.finditer(text):
        found = match.group()
        if found[:2] == "30":
            end = der_key_end(binascii.unhexlify(found[: len(found) // 2 * 2]))
            if end:
                yield match.start(), match.start() + 2 * end


def token_spans(text: str):
    def fields(part):
        try:
            return json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
        except (ValueError, RecursionError):
            return None

    for match in TOKEN.finditer(text):
        header = fields(match[1])
        if isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(fields(match[2]), dict):
            yield match.span()


FIND = {
    "assign": lambda text: (m.span() for m in ASSIGN.finditer(text) if len(m[2]) >= 12),
    "access": lambda text: (m.span() for m in ACCESS.finditer(text) if m.end() - m.start() >= 18),
    "hex": lambda text: (m.span() for m in HEX.finditer(text) if m.end() - m.start() >= 16),
    "key": key_spans,
    "token": token_spans,
}


def find_secrets(docs: DataFrame, id_col="doc_id", text_col="text") -> DataFrame:
    """(id, spans array<struct<kind, start, end>>) for every document, in the
    order of start, then of KINDS."""
    id_type = docs.schema[id_col].dataType.simpleString()
    span_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches):
        for batch in batches:
            for part in w.text_slices(batch):
                texts = pc.fill_null(part.column(1), "")
                found = [[] for _ in range(len(texts))]
                for rank, kind in enumerate(KINDS):
                    for i in pc.indices_nonzero(pc.match_substring_regex(texts, MAY_HAVE[kind])).to_pylist():
                        found[i] += [(start, rank, end) for start, end in FIND[kind](texts[i].as_py())]
                spans = [[{"kind": KINDS[k], "start": s, "end": e} for s, k, e in sorted(x)] for x in found]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(spans, span_type)], ["id", "spans"])

    two = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    out = f"id {id_type}, spans array<struct<kind:string,start:bigint,end:bigint>>"
    return two.mapInArrow(run, out).withColumnRenamed("id", id_col)
