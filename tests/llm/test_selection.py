"""Packing, importance resampling and ranked search against brute force, on small texts made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from freightlake.llm import packing, ranked_search, resampling
from freightlake.llm.wordhash import blocks

DOCS = "doc_id long, text string"


def fold(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int, str | None]]:
    """Invented texts with repeated rows, equal texts, long ones and odd ones."""
    rng = random.Random(8)
    words = [a + b for a in ("Re", "to", "é", "漢", "x7", "'s", "-") for b in ("", "na", "No", "  ", "\n", "!", "st")]
    texts = [" ".join(rng.choice(words) for _ in range(rng.choice((3, 30, 60, 400)))) for _ in range(150)]
    texts += texts[:20] * 2 + ["", None, " ", "!?", "One", "<|endoftext|>", "re " * 3000, " " * 4000 + "x", "one\x00two\x7fthree"]
    rng.shuffle(texts)
    return list(enumerate(texts)) + [(3, texts[3]), (3, texts[3])]


@pytest.fixture(scope="module")
def ranks() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.RANKS)


def check_sequences(pieces: list, capacity: int) -> int:
    """Sequences are gapless and within capacity; returns the padding of all."""
    sequences = defaultdict(list)
    for p in pieces:
        assert p.length == len(p.ids) // 4 > 0
        sequences[p.sequence_id].append((p.offset, p.length))
    padding = 0
    for parts in sequences.values():
        total = 0
        for offset, length in sorted(parts):
            assert offset == total
            total += length
        assert total <= capacity
        padding += 0 if total & (total - 1) == 0 else capacity - total
    return padding


@pytest.mark.parametrize("windows", [4, 256])
def test_packed_pieces_are_the_documents(spark, corpus, ranks, monkeypatch, windows):
    tokenizers = pytest.importorskip("tokenizers")
    public = tokenizers.Tokenizer.from_file(ranks.replace(".tiktoken", ".json"))
    public.encode_special_tokens = True
    monkeypatch.setattr(packing, "GROUP_WINDOWS", windows)
    pieces = packing.pack(spark.createDataFrame(corpus, DOCS).repartition(3), ranks).collect()
    assert check_sequences(pieces, 1024) == 0
    found, times = defaultdict(list), Counter(i for i, _ in corpus)
    for p in pieces:
        found[p.doc_id].append((p.start, np.frombuffer(p.ids, "<u4").tolist(), p.doc_tokens))
    assert set(found) == set(times)
    for doc_id, text in corpus:
        ids = [*public.encode(text or "", add_special_tokens=False).ids, 0]
        assert {t for _, _, t in found[doc_id]} == {len(ids)}
        seen = Counter()
        for start, part, _ in found[doc_id]:
            assert ids[start:start + len(part)] == part
            seen.update(range(start, start + len(part)))
        assert seen == dict.fromkeys(range(len(ids)), times[doc_id])


def test_very_long_white_space_is_packed(spark, ranks):
    text = " " * 2_000_000 + "x"
    rows = packing.pack(spark.createDataFrame([(1, text)], DOCS), ranks).collect()
    assert sum(r.length for r in rows) == rows[0].doc_tokens
    assert packing.pack(spark.createDataFrame([], DOCS), ranks).count() == 0


def test_differencing_deals_every_item_once_and_evenly():
    rng = random.Random(1)
    for n, windows in [(1, 1), (1, 5), (7, 3), (60, 4), (300, 40)]:
        sizes = [rng.randrange(1, 1000) for _ in range(n)]
        dealt = packing.differencing(sizes, windows)
        assert sorted(i for w in dealt for i in w) == list(range(n))
        assert len(dealt) <= windows
        if n > 5 * windows:
            sums = [sum(sizes[i] for i in w) for w in dealt]
            assert max(sums) - min(sums) < 60
    sizes = [8, 7, 6, 5, 4]  # 8 - 7 = 1, 6 - 5 = 1, 4 - 1 = 3, 3 - 1 = 2
    assert sorted(sum(sizes[i] for i in w) for w in packing.differencing(sizes, 2)) == [14, 16]


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_draw(spark, corpus, longest):
    def features(text: str | None) -> tuple[int, list[int]]:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))
        runs = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(x.encode()) % 10000 for x in runs]

    target = [text for _, text in corpus[:30]] + [None]
    s = Counter(b for _, text in corpus for b in features(text)[1])
    t = Counter(b for text in target for b in features(text)[1])
    all_s, all_t, rows = sum(s.values()), sum(t.values()), []
    for doc_id, text in corpus:
        n_words, mine = features(text)
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * (all_s + 10000) / ((s[b] + 1) * (all_t + 10000)))) for b in mine)
        h = int(hashlib.sha256(f"2024:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, n_words, len(mine), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))))
    able = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    expected = [(*r, i + 1) for i, r in enumerate(able[:10 * len(able) // 100])]
    documents = spark.createDataFrame(corpus, DOCS).repartition(5)
    found = resampling.resample(documents, spark.createDataFrame([(x,) for x in target], "text string"), longest=longest).collect()
    columns = ("doc_id", "n_words", "n_features", "weight", "score", "rank")
    assert Counter(tuple(r[c] for c in columns[:5]) for r in found) == Counter(rows)
    assert sorted((tuple(r[c] for c in columns) for r in found if r["rank"]), key=lambda r: r[5]) == expected
    assert len(expected) > 5


def test_features_do_not_depend_on_blocks(corpus):
    column = pa.array([text for _, text in corpus])
    whole = resampling.hashed_features(next(blocks(column)), 2)[1]
    parts = [(b.first, resampling.hashed_features(b, 2)[1]) for b in blocks(column, 300)]
    assert len(parts) > 20
    for size in range(2):
        joined = np.concatenate([np.stack([text + first, bucket]) for first, found in parts for text, bucket in found[size:size + 1]], axis=1)
        assert np.array_equal(joined, np.stack(whole[size]))


def test_draw_from_nothing_and_with_null_ids(spark):
    none = spark.createDataFrame([], DOCS)
    assert resampling.resample(none, none.select("text")).count() == 0
    rows = resampling.resample(spark.createDataFrame([(None, "a " * 30)] * 20, DOCS), none, percent=50).collect()
    assert sorted(r["rank"] or 0 for r in rows) == [0] * 10 + list(range(1, 11))


@pytest.mark.parametrize("query_bytes", [1 << 22, 100])
def test_ranked_search(spark, corpus, monkeypatch, query_bytes):
    """The same results, whether the queries are sent at once or in parts."""
    monkeypatch.setattr(ranked_search, "QUERY_BYTES", query_bytes)
    monkeypatch.setattr(ranked_search, "CELLS", 500)
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    bags = [(i, Counter(map(fold, split(text)))) for i, text in corpus]
    bags = [(i, b) for i, b in bags if b]
    n_docs, n_terms = len(bags), sum(sum(b.values()) for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    queries = [(i, " ".join(split(text)[:12])) for i, text in corpus[:25]] + [(70, "nowhere"), (71, None), (72, "!?"), (None, "One two"), (5, "re re RE")]
    expected = []
    for item, text in queries:
        scores = []
        for doc_id, bag in bags:
            m = 10 + 90 * sum(bag.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in set(map(fold, split(text))) if t in bag)
            if score > 0:
                scores.append((-score, doc_id))
        expected += [(item, i + 1, doc_id, -score) for i, (score, doc_id) in enumerate(sorted(scores)[:10])]
    found = ranked_search.search(spark.createDataFrame(corpus, DOCS).repartition(4), spark.createDataFrame(queries, "item_id long, text string"))
    assert Counter(map(tuple, found.collect())) == Counter(expected)
    assert len(expected) > 200


def test_search_of_nothing(spark):
    none, some = spark.createDataFrame([], DOCS), spark.createDataFrame([(1, "a b"), (None, "a")], DOCS)
    asked = some.withColumnRenamed("doc_id", "item_id")
    assert ranked_search.search(none, asked).count() == 0
    assert ranked_search.search(some, asked.limit(0)).count() == 0
    assert {r.doc_id for r in ranked_search.search(some, asked).collect()} <= {1}
