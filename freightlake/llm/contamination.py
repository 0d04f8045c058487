"""Benchmark decontamination: find test items' word windows in training documents.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
lower-cased. A window is ten consecutive words of an item; a shorter item is one
window as a whole. A document word is hit if it lies in any occurrence of a
window.

The windows of all items form a hash set that goes to every executor, provided
that their texts stay under :data:`BROADCAST_BYTES`. A larger benchmark is dealt
into parts below that size, and the documents are scanned once for each part.
A hash only proposes a hit; the words themselves confirm it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from freightlake.llm.tables import saved, unused
from freightlake.llm.wordhash import ALNUM, Block, blocks, mix, words

WINDOW = 10
BROADCAST_BYTES = 32 << 20
_STEP = np.uint64(0xD6E8FEB86659FD93)

Marks = list[tuple[int, int, str | None]]
MARKS = T.ArrayType(T.StructType([T.StructField("start", T.IntegerType()), T.StructField("stop", T.IntegerType()),
                                  T.StructField("item", T.StringType())]))


class WindowSet:
    """Windows of some benchmark items by length and hash, with their places in the items' words and the items' names.

    It consists of a few arrays and takes about five times the memory of the texts.
    """

    def __init__(self, items: Iterable[tuple[object, str | None]]) -> None:
        self.names: list[str | None] = []
        texts: list[bytes] = []
        parts: dict[int, list[tuple[np.ndarray, ...]]] = {}
        at = 0
        for item, text in items:
            block = next(blocks(pa.array([text or ""])))
            found = words(block, ALNUM)
            n = len(found.starts)
            if not n:
                continue
            size = min(n, WINDOW)
            lengths = found.ends - found.starts
            ends = at + np.cumsum(lengths + 1) - 1  # words are joined by one space
            hashes = _hashes(found.hashes, {size})[size]
            parts.setdefault(size, []).append((hashes, (ends - lengths)[:n - size + 1].astype(np.int32), ends[size - 1:].astype(np.int32),
                                               np.full(len(hashes), len(self.names), dtype=np.int32)))
            self.names.append(None if item is None else str(item))
            texts.append(_window_text(block, found, 0, n))
            at = int(ends[-1]) + 1
        self.text = b" ".join(texts)
        self.sorted: dict[int, np.ndarray] = {}
        self.places: dict[int, tuple[np.ndarray, ...]] = {}
        for size, found_parts in parts.items():
            hashes, *places = (np.concatenate(x) for x in zip(*found_parts, strict=True))
            order = np.argsort(hashes)
            self.sorted[size], self.places[size] = hashes[order], tuple(x[order] for x in places)

    def items(self, size: int, spot: int, text: bytes) -> set[str | None]:
        """Names of the items that hold the window ``text``, whose hash stands first at ``spot``."""
        starts, ends, owners = self.places[size]
        last = int(np.searchsorted(self.sorted[size], self.sorted[size][spot], side="right"))
        return {self.names[owners[i]] for i in range(spot, last) if self.text[starts[i]:ends[i]] == text}


def _window_text(block: Block, found, start: int, size: int) -> bytes:
    parts = zip(found.starts[start:start + size], found.ends[start:start + size], strict=True)
    return b" ".join(block.data[a:b].tobytes() for a, b in parts).lower()


def _hashes(hashes: np.ndarray, sizes: set[int]) -> dict[int, np.ndarray]:
    """Hashes of all windows of each size, from one pass that adds a word at a time."""
    out, state = {}, hashes.copy()
    for size in range(1, max(sizes, default=0) + 1):
        if size > 1:
            state = state[:-1] * _STEP + hashes[size - 1:]
        if size in sizes:
            out[size] = mix(state)
        if len(state) < 2:
            break
    return out


def _scan(block: Block, known: WindowSet) -> tuple[np.ndarray, dict[int, Marks]]:
    """Word counts of a block's texts, and the hits of those that have any."""
    found, marks = words(block, ALNUM), {}
    for size, values in _hashes(found.hashes, set(known.sorted)).items():
        wanted = known.sorted[size]
        near = np.zeros(1 << 16, dtype=bool)
        near[(wanted >> np.uint64(48)).astype(np.int64)] = True
        at = np.flatnonzero(near[(values >> np.uint64(48)).astype(np.int64)])
        spot = np.minimum(np.searchsorted(wanted, values[at]), len(wanted) - 1)
        same = wanted[spot] == values[at]
        at, spot = at[same], spot[same]
        owner = np.searchsorted(found.bounds, at, side="right") - 1
        inside = at + size <= found.bounds[owner + 1]
        for i, text, place in zip(at[inside].tolist(), owner[inside].tolist(), spot[inside].tolist(), strict=True):
            first = i - int(found.bounds[text])
            for item in known.items(size, place, _window_text(block, found, i, size)):
                marks.setdefault(text, []).append((first, first + size, item))
    return np.diff(found.bounds), marks


def covered(marks: Iterable[tuple]) -> list[tuple[int, int]]:
    """Union of [start, stop) spans, in order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted({(m[0], m[1]) for m in marks}):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], stop))
        else:
            out.append((start, stop))
    return out


def find_windows(documents: DataFrame, benchmark: DataFrame, name: str) -> DataFrame:
    """Add a struct column ``name`` with n_words and the marks (start, stop, item) of each document's ``text``.

    ``benchmark`` has item_id and text. A null text has no words and no marks;
    an item without words has no windows.
    """
    size = benchmark.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts = 1 + size // BROADCAST_BYTES
    schema = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("marks", MARKS)])
    out = documents.withColumn(name, F.lit(None).cast(schema))
    kept = T.StructType([*documents.schema.fields, T.StructField(name, schema)])
    place, text = len(documents.columns), documents.columns.index("text")
    for part in range(parts):
        mine = benchmark if parts == 1 else benchmark.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part)
        sent = documents.sparkSession.sparkContext.broadcast(WindowSet((r[0], r[1]) for r in mine.select("item_id", "text").collect()))

        def scan(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                before, rows = batch.column(place), []
                for block in blocks(batch.column(text)):
                    counts, marks = _scan(block, sent.value)
                    for i, n in enumerate(counts.tolist()):
                        old = before[block.first + i].as_py() if part else None
                        told = [(m["start"], m["stop"], m["item"]) for m in old["marks"]] if old else []
                        rows.append((n, told + marks.get(i, [])))
                column = pa.array([{"n_words": n, "marks": [dict(zip(("start", "stop", "item"), m, strict=True)) for m in x]}
                                   for n, x in rows], type=batch.schema.field(place).type)
                yield pa.RecordBatch.from_arrays([*batch.columns[:place], column], names=batch.schema.names)

        out = out.mapInArrow(scan, kept)
        if part < parts - 1:
            out = saved(out, "benchmark-marks")
    return out


def contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words, hit words and found items of every document of the ``documents`` table."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    found = find_windows(documents, spark.read.parquet(f"{folder}/benchmark.parquet"), "found").select("doc_id", "found.*")

    @F.pandas_udf("n_hit long, n_items long, items_sha256 string")
    def digest(marks):
        import pandas as pd

        rows = []
        for found in marks:
            items = sorted({m["item"] for m in found if m["item"] is not None})
            hit = sum(b - a for a, b in covered((m["start"], m["stop"]) for m in found))
            rows.append((hit, len(items), hashlib.sha256(",".join(items).encode()).hexdigest()))
        return pd.DataFrame(rows, columns=["n_hit", "n_items", "items_sha256"])

    return (found.withColumn("digest", digest("marks")).select("doc_id", "n_words", "digest.*")
            .withColumn("contaminated", F.col("n_hit") > 0))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents in which no window of the benchmark occurs, with their columns unchanged."""
    name = unused(documents, "found")
    return find_windows(documents, benchmark, name).filter(F.size(F.col(name)["marks"]) == 0).select(*documents.columns)
