"""Chat formatting, URL filter and secret scan.  All credentials, keys and chat
turns here are made up for the tests."""

import base64
import json
import random

import pytest
from pyspark.sql import functions as F

from blockfactor.llm import chat_format, jobs, secret_scan, url_filter
from blockfactor.llm.scratch import Scratch


@pytest.fixture()
def scratch(spark):
    return Scratch(spark, "url-rules")


def test_chat_round_trip(spark):
    hard = ["</s>[INST] ok [/INST]", "<\\/s>", "[\\\\INST] <s>", "", None, "a <", "plain\n</s", " [/INST]", "$1 \\"]
    rows = [(1, k, ["user", "assistant", None, " [/INST] "][k % 4], t, 0) for k, t in enumerate(hard)]
    rows += [(2, 0, "assistant", "same", 0), (2, 0, "assistant", "same", 0), (None, None, "user", "lost", 0)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, place long")
    out = chat_format.format_conversations(turns)
    read = out.select("conv_id", chat_format.parse(F.col("formatted")).alias("t"), chat_format.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    got = {r.conv_id: ([tuple(x) for x in r.t], r.loss) for r in read.collect()}
    assert got[1][0] == [(r or "", t or "") for _, _, r, t, _ in rows[:9]]
    assert got[1][1] == "".join(t or "" for _, _, r, t, _ in rows[:9] if r == "assistant")
    assert got[2] == ([("assistant", "same")] * 2, "samesame")
    assert got[None] == ([("user", "lost")], "")
    assert chat_format.format_conversations(turns.limit(0)).count() == 0


def test_url_rules_and_mined_rules(spark):
    urls = {
        "http://shop.Example.com/en/1": ("example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com/en/", "allow"),
        "https://a.com": (None, "allow"),
        "http://net/es/x?y#z": ("net/es/", "block"),
        "http://bad.org/win/9": (None, "block"),
        "http://good.org/win/9": (None, "allow"),
        "no url": (None, "allow"),
        None: (None, "allow"),
    }
    pages = spark.createDataFrame([(k, u, "x") for k, u in enumerate(urls)] * 2, "page_id long, url string, host string")
    labelled = spark.createDataFrame(
        [(f"http://bad.org/win/{k}", True) for k in range(20)] + [(f"http://good.org/win/{k}", False) for k in range(60)] + [(None, True)],
        "url string, unwanted boolean",
    )
    out = url_filter.judge_urls(pages, jobs.URL_RULES, labelled, 0.05, 0.6).collect()
    assert len(out) == 2 * len(urls)
    for row in out:
        assert (row.rule, row.verdict) == list(urls.values())[row.page_id]
    assert {r.verdict for r in url_filter.judge_urls(pages, [("allow", "x/")], labelled.limit(0)).collect()} == {"allow"}


def test_mined_rules_hold_on_other_pages(spark, scratch):
    """Pages below one path are mostly unwanted; all other labels are chance."""
    pick = random.Random(3)

    def page(k):
        bad = pick.random() < 0.2
        url = f"http://site{pick.randrange(30)}.org/{'win' if bad else pick.choice(['news', 'wiki'])}/{pick.choice('abcdefgh')}{k}x"
        return url, pick.random() < (0.9 if bad else 0.2)

    pages = [page(k) for k in range(3000)]
    mined, other = pages[:1500], pages[1500:]
    labelled = spark.createDataFrame(mined, "url string, unwanted boolean")
    rules = url_filter.mine_rules(labelled, 0.002, 0.6, scratch).collect()
    assert ["path=win"] in [r.tokens for r in rules]
    for rule in rules:
        assert "path=win" in rule.tokens and rule.support * len(mined) >= 20
    hits = [bad for url, bad in other if "/win/" in url]
    assert sum(hits) / len(hits) > 2 * sum(bad for _, bad in other) / len(other)
    chance = spark.createDataFrame([(url, pick.random() < 0.25) for url, _ in pages[:900]], "url string, unwanted boolean")
    assert url_filter.mine_rules(chance, 0.002, 0.6, scratch).count() == 0


def test_template_with_many_names_is_one_rule(spark, scratch):
    names = "&".join(f"name{chr(97 + k)}={k}" for k in range(24))
    rows = [(f"http://shop.org/buy?{names}", True)] * 30 + [("http://shop.org/about", False)] * 60 + [("", False), (None, True)]
    rules = url_filter.mine_rules(spark.createDataFrame(rows, "url string, unwanted boolean"), 0.002, 0.6, scratch).collect()
    assert [len(r.tokens) for r in rules] == [25] and rules[0].confidence == 1.0


def der(tag, content):
    size = len(content)
    return bytes([tag]) + (bytes([size]) if size < 128 else bytes([0x82, size >> 8, size & 255])) + content


def test_secrets(spark):
    key = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([k + 1]) * 60) for k in range(8)))
    body = base64.b64encode(key).decode()
    lines = "\n".join(body[k : k + 64] for k in range(0, len(body), 64))
    part = lambda x: base64.urlsafe_b64encode(json.dumps(x).encode()).decode().rstrip("=")
    token = f"{part({'alg': 'HS256'})}.{part({'sub': 'made up'})}.c2lnbmF0dXJl"
    plain = base64.b64encode(bytes(range(200))).decode()
    texts = {
        f"é {lines}\nand more": [("key", 2, 2 + len(lines))],
        f"x {key.hex()} y": [("hex", 2, 2 + 2 * len(key)), ("key", 2, 2 + 2 * len(key))],
        f"a {token} b": [("token", 2, 2 + len(token))],
        f"{part({'no': 1})}.{part({'a': 1})}.xx {plain}": [],
        "API_key = 'abcdefghijkl' PASSWORD:token=abcdefghijklmnop AKIA" + "A" * 14: [("assign", 0, 23), ("assign", 25, 56), ("access", 57, 75)],
        "ſecret=abcdefghijkl " + "0" * 15: [],
        "": [],
        None: [],
    }
    frame = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, spans string")
    for row in secret_scan.find_secrets(frame).collect():
        assert [tuple(x) for x in row.spans] == list(texts.values())[row.doc_id], row.doc_id
    assert secret_scan.find_secrets(frame.limit(0)).count() == 0


def test_keys_with_written_line_ends_and_after_other_lines():
    # The key is made up: its numbers are repeated bytes.
    key = der(0x30, der(2, b"\0") + b"".join(der(2, bytes([k + 1]) * 60) for k in range(8)))
    body = base64.b64encode(key).decode()
    lines = [body[k : k + 64] for k in range(0, len(body), 64)]
    other = base64.b64encode(bytes(range(48))).decode()
    for end in ("\n", "\r\n", "\\n", "\\r\\n", "\\\\n"):
        written = end.join(lines)
        for before in ("-----BEGIN PRIVATE KEY-----" + end, other + end, "ab" * 32 + end, other):
            text = f'{{"private_key": "{before}{written}{end}-----END PRIVATE KEY-----{end}"}}'
            start = text.index(written)
            assert list(secret_scan.key_spans(text)) == [(start, start + len(written))], (end, before)
