"""Tokenizer, quality rules, language models, URL filter and tool calls, on small rows made up for the tests."""

from __future__ import annotations

import base64
import json
import math
import os
import random
import re
from collections import Counter
from urllib.parse import urljoin

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from freightlake.llm import bpe, language, quality, tool_calls, url_filter

DOCS = "doc_id long, text string"
SAMPLES = {"en": "the house of the old man was near the river and they went there with him ",
           "de": "das haus des alten mannes war nahe am fluss und sie gingen mit ihm dorthin "}


@pytest.fixture(scope="module")
def ranks() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS)


def test_bpe_equals_the_public_library_and_round_trips(spark, ranks):
    tiktoken = pytest.importorskip("tiktoken")
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    with open(ranks, "rb") as file:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    other = tiktoken.Encoding("own", pat_str=pattern, mergeable_ranks=table, special_tokens={})
    rng, letters = random.Random(2), [*map(chr, range(256)), *"  \n''stredvmlая漢字½Ⅷ٣　​👍"]
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(60))) for _ in range(300)] + ["", None, "<|endoftext|>", "a" * 5000]
    coded = bpe.encode(spark.createDataFrame(list(enumerate(texts)), DOCS), ranks)
    for row in bpe.decode(coded, ranks).collect():
        assert row.ids == other.encode_ordinary(row.text or "")
        assert row.decoded.decode() == (row.text or "")


def test_perfect_hash_fills_every_slot_once():
    keys = [str(i).encode() for i in range(3000)]
    index = bpe.PerfectHash(keys)
    assert sorted(map(index.slot, keys)) == list(range(3000))


def test_quality_counts(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choice(["ab", "é", "c#", "\n", "d\x0b", "x|y", "\x1f"]) for _ in range(n)) for n in range(0, 90, 3)]
    texts += [None, "", "a a a a", "l\nl\n \n \nl"]
    found = quality.measure(spark.createDataFrame(list(enumerate(texts)), DOCS), "q").select("doc_id", "q.*").collect()
    for row in found:
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen, hit = Counter(zip(words, words[1:], words[2:], strict=False)), set()
        for i in range(len(words) - 2):
            if seen[tuple(words[i:i + 3])] > 1:
                hit.update((i, i + 1, i + 2))
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert tuple(row)[1:] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def test_quality_rejects_outliers_only(spark):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9)))
    rows = [(i, None if i % 50 == 0 else "en", f"s{i % 3}", " ".join(word() for _ in range(80)), 0) for i in range(400)]
    rows += [(1000 + i, "en", "s1", " ".join(word() + "###$$$" for _ in range(80)), 0) for i in range(5)] + [(2000, "en", "s1", None, 0)]
    kept = quality.keep_good(spark.createDataFrame(rows, "doc_id long, lang string, source string, text string, words int"))
    assert kept.columns == ["doc_id", "lang", "source", "text", "words"]
    assert sorted(r.doc_id for r in kept.collect()) == list(range(400))


def test_network_gradient():
    rng = np.random.default_rng(0)
    w = {k: v.astype(np.float64) for k, v in language._start(3).items()}
    data, label = rng.integers(97, 105, (6, 5)), rng.integers(0, 3, 5)

    def loss(w: dict) -> float:
        scores = np.zeros((6, 5, 3)) + w["bias"]
        for side, order in (("f", range(6)), ("b", range(5, -1, -1))):
            state = np.zeros((5, language.WIDTH))
            for t in order:
                state = language._step(w, side, data[t], state)[0]
                scores[t] += state @ w[f"{side}_out"]
        p = np.exp(scores)
        return -np.log((p / p.sum(axis=2, keepdims=True))[:, np.arange(5), label]).mean()

    for name, grad in language._gradient(w, data, label).items():
        at = (int(data[2, 1]), 3) if name.endswith("_in") else tuple(n - 1 for n in w[name].shape)
        up, down = ({k: v.copy() for k, v in w.items()} for _ in range(2))
        up[name][at] += 1e-5
        down[name][at] -= 1e-5
        assert abs((loss(up) - loss(down)) / 2e-5 - grad[at]) < 1e-7


def test_language_of_unseen_texts(spark):
    rng, rows = random.Random(6), []
    for i in range(300):
        lang = ("en", "de")[i % 2]
        words = SAMPLES[lang].split()
        rows.append((i, " ".join(rng.choice(words) for _ in range(60)), lang))
    rows += [(900, None, "en"), (901, "12 !", "de"), (902, "", None)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("held_out", language.held_out(4))
    found = {r.doc_id: r for r in language.label(frame, language.fit(frame.filter("not held_out"))).collect()}
    assert all(found[i].lang_pred == language.UNKNOWN and found[i].score == 0 for i in (900, 901, 902))
    unseen = [(found[i].lang_pred == lang) for i, _, lang in rows[:300] if found[i].held_out]
    assert sum(unseen) >= 0.95 * len(unseen) > 0


def test_url_verdicts_follow_links(spark):
    page = '<html><link rel="canonical" href="{}"><body>'.format
    rows = [(1, "https://A.example.org/x", page("http://b.net/es/1")), (2, "http://b.org/q?utm_x=1", page("https://a.example.org/x/")),
            (3, "http://c.org/z", None), (4, None, None), (5, "nothing", ""), (6, "http://d.org/1", '<meta http-equiv="refresh" content="0; url=http://e.com/ok">'),
            (7, "http://d.org/2", page("http://d.org/1")), (8, "http://d.org/2#x", page("http://k.net/fr/1")), (9, "http://x.Example.com/en/a", page("http://e.com/ok"))]
    found = url_filter.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), url_filter.RULES)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
    assert got == {1: ("a.example.org", "/x", None, "block"), 2: ("b.org", "/q", None, "block"), 3: ("c.org", "/z", None, "allow"),
                   4: ("", "", None, "allow"), 5: ("", "", None, "allow"), 6: ("d.org", "/1", None, "allow"), 7: ("d.org", "/2", None, "allow"),
                   8: ("d.org", "/2", None, "allow"), 9: ("x.example.com", "/en/a", "example.com/en/", "block")}


def test_relative_links_are_resolved_as_browsers_do(spark):
    links = ["//b.net/es/1", "z.html", "/es/1", "?p=1", "#top", "../up/./x", "../../../x", "..", "http://o.org/a", "mailto:me@o.org", "a?u=http://o.org/", "./"]
    pages = ["https://b.net:80/es/y/page.htm?q=/r/s#t", "http://c.org", "nothing"]
    rows = [(p, x) for p in pages for x in links]
    found = spark.createDataFrame(rows, "page string, link string").select("page", "link", url_filter.resolve(F.col("link"), F.col("page")).alias("url"))
    for row in found.collect():
        lost = row.link.startswith("mailto") or (row.page == "nothing" and not row.link.startswith("http"))
        joined = "http://c.org#top" if (row.page, row.link) == (pages[1], "#top") else urljoin(row.page, row.link)
        assert row.url == (None if lost else joined.replace("?q=/r/s#top", "#top")), row


def test_relative_canonical_links_carry_block_decisions(spark):
    page = '<link href={} rel=canonical>'.format
    rows = [(1, "http://a.org/1", page("//b.net/es/1")), (2, "http://b.net/x/y", page("../es/z.html")), (3, "http://a.org/d/3", page("4")),
            (4, "http://a.org/d/4", page("http://k.net/es/")), (5, "http://a.org/5", page("mailto:x")), (6, "http://b.net/x/y", None), (6, "http://b.net/x/y", None)]
    found = url_filter.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), url_filter.RULES).collect()
    assert sorted((r.page_id, r.verdict) for r in found) == [(1, "block"), (2, "block"), (3, "block"), (4, "block"), (5, "allow"), (6, "block"), (6, "block")]


def test_url_verdicts_equal_a_search_over_the_graph(spark):
    """Random pages on few addresses, compared with a breadth-first search."""
    rng = random.Random(7)
    names = [f"http://h{i}.org/p" for i in range(60)] + [f"http://h{i}.{x}/" for i in range(4) for x in ("net/es", "com")]
    rows = [(i, rng.choice(names), "".join(f'<link rel="canonical" href="{rng.choice(names)}">' for _ in range(rng.choice((0, 0, 0, 1, 1))))) for i in range(60)]
    near = {x: {x} for x in names}
    for _, url, html in rows:
        for other in re.findall('href="([^"]*)"', html):
            near[url].add(other)
            near[other].add(url)

    def verdict(url: str) -> str:
        own = lambda x: "block" if "net/es" in x else "allow" if ".com" in x else None
        seen, todo = {url}, [url]
        while todo:
            new = near[todo.pop()] - seen
            seen |= new
            todo += new
        return own(url) or min(filter(None, map(own, seen)), default="allow")

    found = url_filter.judge(spark.createDataFrame(rows, "page_id long, url string, html string"), url_filter.RULES).collect()
    assert {r.page_id: r.verdict for r in found} == {i: verdict(url) for i, url, _ in rows}
    assert url_filter.judge(spark.createDataFrame([], "page_id long, url string, html string"), url_filter.RULES).count() == 0


def test_tool_calls(spark):
    """Invented calls: a chain, a cycle, a repeated identifier, wrong arguments and lone results."""
    calls = [(1, 1, "a", "add", '{"y": 2, "x": 1.5}', None), (1, 3, "b", "add", '{"x": "1", "z": 0}', ["a", "none"]), (1, 5, "c", "add", "[1]", ["b"]),
             (1, 6, "d", "lost", "{}", ["e"]), (1, 7, "e", "add", "{bad", ["d"]), (1, 9, "a", "add", "{}", None), (2, 1, None, "add", "{}", None)]
    results = [(1, 4, "a", "late"), (1, 2, "a", "3.5"), (1, 8, "q", "lone")]
    found = tool_calls.link(
        spark.createDataFrame(calls, "conv_id long, turn long, call_id string, name string, arguments string, uses array<string>"),
        spark.createDataFrame(results, "conv_id long, turn long, call_id string, content string"),
        spark.createDataFrame([("add", "x", "number", True), ("add", "y", "number", False)], "name string, parameter string, type string, required boolean"))
    got = {r.call_id: r for r in found.collect()}
    assert {k: (r.step, r.errors) for k, r in got.items()} == {
        "a": (1, []), "b": (2, ["unknown z", "type of x"]), "c": (3, ["no JSON object"]), "d": (None, ["no schema"]),
        "e": (None, ["no JSON object"]), "q": (None, ["no call"])}
    assert got["a"].json == '{"arguments":{"x":1.5,"y":2},"id":"a","name":"add","result":"3.5"}'
    assert json.loads(got["q"].json) == {"id": "q", "result": "lone"}
