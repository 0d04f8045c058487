"""Deduplication and decontamination against brute force, on small texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from freightlake.llm import components as graph
from freightlake.llm import contamination, lines, near_duplicates, passages
from freightlake.llm.components import components
from freightlake.llm.tables import split_by_keys

DOCS = "doc_id long, text string"


def fold(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def corpus() -> list[tuple[int, str | None]]:
    """Invented texts with copies, edited copies, shared passages, periodic texts and odd rows."""
    rng = random.Random(5)
    vocabulary = [a + b for a in ("ka", "Lo", "mi", "é", "ß7") for b in ("", "ra", "tu", "zen", "o-k")]
    say = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage, docs = say(40), []
    for _ in range(40):
        words = say(rng.randrange(1, 120))
        if rng.random() < 0.4:
            at = rng.randrange(len(words))
            words[at:at] = passage[rng.randrange(10):]
        docs.append(words)
    for i in range(25):
        words = list(docs[i % 8])
        for _ in range(i % 3):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        docs.append(words)
    texts = [" ".join(w if k % 9 else w + "\n" for k, w in enumerate(x)) for x in docs]
    texts += ["a b c " * 30, "x " * 50, "", " \t\n", None, "one", "One", "one two", "same line\nsame line\nsame line\nsame line\nsame line"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_repeated_passages(spark, corpus):
    seen, expected = set(), {}
    for doc_id, text in corpus:
        words, gone = (text or "").encode().split(), set()
        for i in range(len(words) - 19):
            window = tuple(words[i:i + 20])
            if window in seen:
                gone.update(range(i, i + 20))
            seen.add(window)
        expected[doc_id] = (b" ".join(w for i, w in enumerate(words) if i not in gone).decode(), len(words), len(gone))
    frame = spark.createDataFrame(corpus, DOCS)
    assert {r[0]: tuple(r)[1:] for r in passages.cut_repeated_passages(frame).collect()} == expected
    assert any(x[2] for x in expected.values())


def test_frequent_minimisers_give_the_same_passages(spark, corpus, monkeypatch):
    frame = spark.createDataFrame(corpus, DOCS)
    plain = sorted(map(tuple, passages.cut_repeated_passages(frame).collect()))
    monkeypatch.setattr(passages, "HOT", 2)
    assert sorted(map(tuple, passages.cut_repeated_passages(frame).collect())) == plain


def near_copy_classes(texts: list[tuple[int, str | None]], width: int, percent: int) -> dict[int, tuple[int, int]]:
    """Set size and least doc_id of the class of near copies of each text, from all pairs."""
    sets = {}
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
        sets[doc_id] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (5, 80)])
def test_near_copies(spark, corpus, width, percent):
    expected = near_copy_classes(corpus, width, percent)
    found = near_duplicates.near_copies(spark.createDataFrame(corpus, DOCS), width, percent).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == expected
    assert len({x[1] for x in expected.values()}) < len(expected) - 10


@pytest.mark.parametrize("share", [0, 0.5])
def test_steps_between_only_save_moves(spark, corpus, monkeypatch, share):
    """The classes are the same with the steps between the groups and the last step, and without them when little is left."""
    seen, met = [], near_duplicates._meet
    monkeypatch.setattr(near_duplicates, "LAST_STEP_SHARE", share)
    monkeypatch.setattr(near_duplicates, "_meet", lambda *args: seen.append(args) or met(*args))
    found = near_duplicates.near_copies(spark.createDataFrame(corpus, DOCS), 5, 80).collect()
    assert {r[0]: (r[1], r[2]) for r in found} == near_copy_classes(corpus, 5, 80)
    assert len(seen) <= 2 or share == 0


@pytest.mark.parametrize(("percent", "group_bytes"), [(90, 15_000), (40, 5_000)])
def test_large_groups_are_compared_in_blocks(spark, monkeypatch, percent, group_bytes):
    """The same classes from groups in blocks, whether all sets of a group are alike (at 90%) or many are not (at 40%)."""
    rng, width = random.Random(3), 3 if percent == 90 else 1
    if percent == 90:
        texts = [(i, " ".join([*(f"w{k}" for k in range(60)), f"end{i}"])) for i in range(120)]
    else:
        sets = [rng.sample(range(150), 20) for _ in range(60)]
        sets += [x[:15] + rng.sample(range(150), 5) for x in sets[:30]]
        texts = [(i, " ".join(f"w{k}" for k in x)) for i, x in enumerate(sets)]
    monkeypatch.setattr(near_duplicates, "GROUP_BYTES", group_bytes)
    seen, compared = [], near_duplicates._links
    monkeypatch.setattr(near_duplicates, "_links", lambda docs, visits, *limits: seen.append(visits) or compared(docs, visits, *limits))
    found = near_duplicates.near_copies(spark.createDataFrame(texts, DOCS), width, percent).collect()
    expected = near_copy_classes(texts, width, percent)
    assert {r[0]: (r[1], r[2]) for r in found} == expected
    assert len({x[1] for x in expected.values()}) < len(texts) - 20
    sizes = [[r["count"] for r in visits.groupBy("group", "block").count().collect()] for visits in seen]
    assert max(sizes[0]) < 45
    assert bool(sizes[1]) == (percent == 40)


def test_corpus_loses_copies_with_a_fifth_appended(spark, corpus):
    """Copies between the limits of the report and those of the corpus go too."""
    longer = [(100 + i, f"{text} " + " ".join(f"new{i}x{k}" for k in range(len(text.split()) // 5))) for i, text in corpus if len((text or "").split()) > 60]
    texts = corpus + longer
    expected = {i for i, (_, first) in near_copy_classes(texts, 5, 80).items() if i == first}
    assert {r.doc_id for r in near_duplicates.keep_one_of_each(spark.createDataFrame(texts, DOCS)).collect()} == expected
    assert expected < {i for i, (_, first) in near_copy_classes(texts, 3, 90).items() if i == first}


def test_one_of_repeated_rows_stays(spark):
    rows = [(1, "a b c d e f g"), (1, "a b c d e f g"), (2, "A b c d e f g"), (3, ""), (3, ""), (3, "other words"), (4, None)]
    left = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted(map(tuple, left), key=str) == [(1, "a b c d e f g"), (3, ""), (3, "other words"), (4, None)]


def test_repeated_lines(spark, corpus):
    seen, expected = set(), {}
    for doc_id, text in corpus:
        parts, gone = text.split("\n") if text is not None else [], set()
        for i in range(len(parts) - 2):
            window = tuple(parts[i:i + 3])
            if not "".join(window).strip():
                continue
            if window in seen:
                gone.update(range(i, i + 3))
            seen.add(window)
        expected[doc_id] = (None if text is None else "\n".join(x for i, x in enumerate(parts) if i not in gone), len(gone))
    frame = spark.createDataFrame(corpus, DOCS)
    found = lines.drop_repeated_lines(frame, "lines").select("doc_id", "text", "lines.n_removed").collect()
    assert {r[0]: (r[1], r[2]) for r in found} == expected
    assert any(x[1] for x in expected.values())


def test_window_set_stays_small():
    rng = random.Random(5)
    items = [(i, " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 8))) for _ in range(500))) for i in range(400)]
    known = contamination.WindowSet(items)
    arrays = [*known.sorted.values(), *(x for places in known.places.values() for x in places)]
    assert len(known.text) + sum(x.nbytes for x in arrays) < 6 * sum(len(text) for _, text in items)


@pytest.mark.parametrize("part_bytes", [1 << 25, 200])
def test_decontamination(spark, corpus, monkeypatch, part_bytes):
    """The same hits, whether the benchmark is sent whole or in parts."""
    monkeypatch.setattr(contamination, "BROADCAST_BYTES", part_bytes)
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))
    items = [(i, " ".join(split(text)[3:20])) for i, text in corpus[:12]] + [(90, "one two"), (91, None), (92, "!?"), (90, "one two")]
    windows = defaultdict(set)
    for item, text in items:
        words = split(text)
        size = min(10, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            windows[tuple(words[i:i + size])].add(str(item))
    expected = {}
    for doc_id, text in corpus:
        words, hit, names = split(text), set(), set()
        for size in {len(w) for w in windows}:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    names |= found
        expected[doc_id] = (len(words), len(hit), names)
    found = contamination.find_windows(spark.createDataFrame(corpus, DOCS), spark.createDataFrame(items, "item_id long, text string"), "found")
    got = {r["doc_id"]: (r["found"]["n_words"], sum(b - a for a, b in contamination.covered((m[0], m[1]) for m in r["found"]["marks"])),
                         {m[2] for m in r["found"]["marks"]}) for r in found.collect()}
    assert got == expected


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(100, 130)] + [(500, i) for i in range(501, 540)] + [(7, 7), (3, 9), (9, 3)]
    found = {r[0]: r[1] for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(100, 131)}, **{i: 500 for i in range(500, 540)}, 7: 7, 3: 3, 9: 3}


def test_components_over_several_pieces(spark, monkeypatch):
    """Chains whose edges lie in different pieces are joined as a whole, with names as nodes too."""
    edges = [(i, i + 3) for i in range(100, 124)] + [(124, 7)]
    random.Random(5).shuffle(edges)
    monkeypatch.setattr(graph, "PIECE_BYTES", 100)
    names = [tuple(f"é{x:05}" for x in edge) for edge in edges]
    found = {r[0]: r[1] for r in components(spark.createDataFrame(names, "a string, b string")).collect()}
    assert found == {f"é{i:05}": f"é{(7, 101, 102)[(i - 100) % 3]:05}" for i in range(100, 127)} | {"é00007": "é00007"}


def test_small_graphs_take_few_jobs(spark):
    """A graph of one piece needs no rounds, however long its chains are."""
    tracker, context = spark.sparkContext.statusTracker(), spark.sparkContext
    context.setJobGroup("small-graph", "components of a chain")
    try:
        assert components(spark.createDataFrame([(i, i + 1) for i in range(50)], "a long, b long")).count() == 51
        assert len(tracker.getJobIdsForGroup("small-graph")) < 10
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)


def test_empty_tables_and_clashing_columns(spark):
    """Extra columns named like helper columns survive, and empty input gives empty output."""
    kind = "doc_id long, text string, lines string, found string, copy_id string, version int"
    rows = [(1, "a\nb\nc", "x", "y", "z", 1), (2, "a\nb\nc", "x", "y", "z", 2)]
    benchmark = spark.createDataFrame([], "item_id long, text string")
    steps = (lines.keep_new_lines, near_duplicates.keep_one_of_each, lambda d: contamination.drop_contaminated(d, benchmark))
    for step, left in zip(steps, ([1], [1], [1, 2]), strict=True):
        full = step(spark.createDataFrame(rows, kind))
        assert full.columns == ["doc_id", "text", "lines", "found", "copy_id", "version"]
        assert sorted(r.doc_id for r in full.collect()) == left
        assert step(spark.createDataFrame([], kind)).count() == 0


def test_few_rows_are_joined_with_listed_keys(spark):
    """Rows that are surely not listed stay out of the join, so their texts are not shuffled."""
    rows = spark.createDataFrame([(i, f"text {i}") for i in range(20_000)] + [(None, "no id")], DOCS)
    listed = spark.createDataFrame([(7 * i,) for i in range(1000)] + [(-5,)], "copy long")
    some, others = split_by_keys(rows, F.col("doc_id"), listed, "copy")
    near = {r.doc_id for r in some.collect()}
    assert {7 * i for i in range(1000)} <= near and len(near) < 1100
    assert some.columns == others.columns == rows.columns
    assert some.union(others).exceptAll(rows).isEmpty() and some.count() + others.count() == 20_001
