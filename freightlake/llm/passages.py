"""Substring deduplication: remove passages of 20 or more words that appeared before.

Words are runs of characters other than white space. A window is 20 consecutive
words of one document. A word goes if it lies in a window whose word sequence
also starts earlier (in a smaller doc_id, or before it in the same document).
Windows are judged on the input, not on what is left. A null text has no words.

The minimiser of a window is the least hash of its four-word groups. Consecutive
windows that share a minimiser form a run, and equal windows always have equal
minimisers. So:

1. Minimisers are counted. A run whose minimiser occurs once cannot hold a
   repeated window and stays where it is, unless its own words repeat at once.
2. Each other run travels as one packed string of words to the bucket of its
   minimiser. There, rows sorted by minimiser, document and position show every
   window first where it starts first; all later sights are repetitions.
3. Repetitions are merged per document and cut from its words.

A minimiser shared by more than :data:`HOT` runs would fill one bucket. Its runs
travel as single windows, dealt by the window's own hash, and of equal strings
in one batch only the first travels: the others are known to be repetitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.llm.wordhash import blocks, window_hashes, words

WINDOW = 20
GROUP = 4
HOT = 5_000

_RUN = "minimiser long, doc_id long, start int, size int, echo boolean"
_PACKED = "bucket long, doc_id long, start int, size int, packed binary"


def _least(values: np.ndarray, span: int) -> np.ndarray:
    """Minimum over each ``span`` consecutive values, by doubling the span."""
    done = 1
    while done < span:
        step = min(done, span - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _echoes(groups: np.ndarray) -> np.ndarray:
    """Running count of word groups that occur again within the next window."""
    again = np.zeros(len(groups), dtype=bool)
    for step in range(1, min(WINDOW, len(groups))):
        again[:-step] |= groups[:-step] == groups[step:]
    return np.concatenate([np.zeros(1, dtype=np.int64), np.cumsum(again)])


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of consecutive windows with one minimiser, from batches of doc_id and text."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for block in blocks(batch.column(1)):
            found = words(block, fold_case=False)
            if len(found.starts) < WINDOW:
                continue
            groups = window_hashes(found.hashes, GROUP)
            least = _least(groups, WINDOW - GROUP + 1)
            echoes = _echoes(groups)
            at = np.arange(len(least))
            owner = np.searchsorted(found.bounds, at, side="right") - 1
            inside = at + WINDOW <= found.bounds[owner + 1]
            at, owner, least = at[inside], owner[inside], least[inside]
            if not len(at):
                continue
            new = np.ones(len(at), dtype=bool)
            new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
            first = np.flatnonzero(new)
            size = np.diff(np.append(first, len(at)))
            yield pa.RecordBatch.from_arrays([
                pa.array(least[first].view(np.int64)), pa.array(ids[block.first + owner[first]], pa.int64()),
                pa.array((at[first] - found.bounds[owner[first]]).astype(np.int32)), pa.array(size.astype(np.int32)),
                pa.array(echoes[at[first] + size + WINDOW - GROUP] > echoes[at[first]]),
            ], names=["minimiser", "doc_id", "start", "size", "echo"])


def _key(packed: bytes) -> int:
    return int.from_bytes(hashlib.blake2b(packed, digest_size=8).digest(), "little", signed=True)


def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Packed strings of the marked runs, from batches of doc_id, text and marks (minimiser, start, size, hot).

    A row without a packed string is a repetition that the batch itself proves.
    """
    for batch in batches:
        rows, firsts = [], {}
        order = np.argsort(batch.column(0).to_numpy(zero_copy_only=False), kind="stable")
        ids, texts, marks = batch.columns
        for i in order.tolist():
            found = marks[i].as_py()
            if not found:
                continue
            doc_id, tokens = ids[i].as_py(), texts[i].as_py().encode().split()
            for mark in sorted(found, key=lambda m: m["start"]):
                start, size = mark["start"], mark["size"]
                pieces = [(start + k, 1) for k in range(size)] if mark["hot"] else [(start, size)]
                for first, n in pieces:
                    packed = b" ".join(tokens[first:first + n + WINDOW - 1])
                    if mark["hot"] and packed in firsts:
                        rows.append((doc_id, doc_id, first, n, None))
                        continue
                    if mark["hot"]:
                        firsts[packed] = True
                    rows.append((_key(packed) if mark["hot"] else mark["minimiser"], doc_id, first, n, packed))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)],
                                         names=["bucket", "doc_id", "start", "size", "packed"])


def repetitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word spans covered by repeated windows, from packed runs sorted by bucket, document and position."""
    bucket, seen = None, set()
    for batch in batches:
        out = []
        for key, doc_id, start, size, packed in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if packed is None:
                out.append((doc_id, start, start + size + WINDOW - 1))
                continue
            if key != bucket:
                bucket, seen = key, set()
            edges, at = [0], packed.find(b" ")
            while at >= 0:
                edges.append(at + 1)
                at = packed.find(b" ", at + 1)
            edges.append(len(packed) + 1)
            last = -1
            for i in range(size):
                window = packed[edges[i]:edges[i + WINDOW] - 1]
                if window not in seen:
                    seen.add(window)
                elif last == i - 1 and last >= 0:
                    out[-1], last = (doc_id, out[-1][1], start + i + WINDOW), i
                else:
                    out.append((doc_id, start + i, start + i + WINDOW))
                    last = i
        columns = list(zip(*out, strict=True)) or [()] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int32(), pa.int32()), strict=True)],
                                         names=["doc_id", "start", "stop"])


def repeated_spans(documents: DataFrame) -> DataFrame:
    """doc_id and spans (start, stop) of words to remove, for documents with repeated windows. doc_id must be unique."""
    found = documents.mapInArrow(runs, _RUN)
    often = (found.groupBy("minimiser").agg(F.count(F.lit(1)).alias("n"), F.max("echo").alias("echo"))
             .filter("n > 1 or echo").drop("echo"))
    marks = (found.drop("echo").join(often, "minimiser").groupBy("doc_id").agg(F.collect_list(
        F.struct("minimiser", "start", "size", (F.col("n") > HOT).alias("hot"))).alias("marks"))
        .withColumnRenamed("doc_id", "marked_id"))
    packed = (documents.join(marks, F.col("doc_id") == F.col("marked_id"), "left")
              .select("doc_id", "text", "marks").mapInArrow(pack, _PACKED))
    return (packed.repartition("bucket").sortWithinPartitions("bucket", "doc_id", "start")
            .mapInArrow(repetitions, "doc_id long, start int, stop int")
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans")))


def cut_repeated_passages(documents: DataFrame) -> DataFrame:
    """doc_id, the kept words joined by one space, n_words and n_removed of every row of doc_id and text."""
    documents = documents.select("doc_id", "text")
    spans = repeated_spans(documents).withColumnRenamed("doc_id", "span_id")
    joined = documents.join(spans, F.col("doc_id") == F.col("span_id"), "left").select("doc_id", "text", "spans")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_words, n_removed = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                tokens, left, at = (text or "").encode().split(), [], 0
                for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                    left += tokens[at:start]
                    at = max(at, stop)
                left = left + tokens[at:] if at else tokens
                kept.append(b" ".join(left).decode())
                n_words.append(len(tokens))
                n_removed.append(len(tokens) - len(left))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.string()), pa.array(n_words, pa.int64()),
                                              pa.array(n_removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])

    return joined.mapInArrow(cut, "doc_id long, text string, n_words long, n_removed long")


def passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Words, removed words and a digest of the kept text of every document of the ``documents`` table."""
    kept = cut_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
