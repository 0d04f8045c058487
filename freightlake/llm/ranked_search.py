"""Ranked lexical search: the best documents of a whole corpus for each query text.

Terms are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
lower-cased. A document scores the sum of weight times damped frequency over the
query's distinct terms; long documents are damped more. All of it is integer
arithmetic, so results do not depend on the order of work.

Documents that look alike to the queries are scored once:

1. Documents are reduced to the terms that queries have, as term numbers and frequencies.
2. Those with equal numbers, frequencies and length factor form a class. Spark
   groups them by hash and compares the values themselves. As equal scores go by ascending doc_id, no more
   than the first ``top`` members of a class can be in a result; others leave before the shuffle.
3. Each task scores its classes in blocks and keeps the best ``top`` for each query.
   Classes are then expanded to their members, and the best of all tasks are ranked.

Queries are sent to all tasks. If their texts exceed :data:`QUERY_BYTES`, they are dealt
into parts below that size, and the documents are read once for each part.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlake.llm.tables import saved
from freightlake.llm.wordhash import ALNUM, blocks, words

TOP = 10
#: Text of the queries that are sent to the tasks at once.
QUERY_BYTES = 4 << 20
#: Percent of the damping that follows a document's length.
LENGTH_SHARE = 90
#: Scores that a task works on at a time.
CELLS = 1 << 21


@dataclass
class Queries:
    """Distinct terms of some queries (sorted hashes), and the queries that hold each."""

    terms: np.ndarray
    bounds: np.ndarray
    holders: np.ndarray
    count: int

    @classmethod
    def of(cls, texts: list[str | None]) -> Queries:
        owner, value = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for block in blocks(pa.array(texts, pa.large_string())):
            found = words(block, ALNUM)
            owner.append(block.first + np.repeat(np.arange(len(block)), np.diff(found.bounds)))
            value.append(found.hashes)
        terms, number = np.unique(np.concatenate(value), return_inverse=True)
        pairs = np.unique(number * max(1, len(texts)) + np.concatenate(owner))
        number, holders = np.divmod(pairs, max(1, len(texts)))
        return cls(terms, np.searchsorted(number, np.arange(len(terms) + 1)), holders, len(texts))


def query_terms(documents: DataFrame, queries: Queries) -> DataFrame:
    """doc_id, number of terms, and the query terms with their frequencies, for documents that have a term.

    ``found`` holds 32-bit term numbers in ascending order, then their frequencies.
    """
    sent = documents.sparkSession.sparkContext.broadcast(queries.terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = sent.value
        for batch in batches:
            for block in blocks(batch.column(1)):
                seen = words(block, ALNUM)
                n, found = np.diff(seen.bounds), [b""] * len(block)
                if len(terms):
                    spot = np.minimum(np.searchsorted(terms, seen.hashes), len(terms) - 1)
                    known = terms[spot] == seen.hashes
                    owner = np.repeat(np.arange(len(block)), n)[known]
                    cells, times = np.unique(owner * len(terms) + spot[known], return_counts=True)
                    owner, number = np.divmod(cells, len(terms))
                    ends = np.searchsorted(owner, np.arange(len(block) + 1))
                    both = number.astype("<u4"), times.astype("<u4")
                    found = [both[0][a:b].tobytes() + both[1][a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
                some = pa.array(n > 0)
                yield pa.RecordBatch.from_arrays([c.filter(some) for c in (
                    batch.column(0).slice(block.first, len(block)), pa.array(n), pa.array(found, pa.binary()))], names=["doc_id", "n", "found"])

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n long, found binary")


def holding_documents(found: DataFrame, terms: int) -> np.ndarray:
    """Number of documents that hold each term."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(terms, dtype=np.int64)
        for batch in batches:
            for x in batch.column(0):
                both = np.frombuffer(x.as_py(), dtype="<u4")
                total[both[:len(both) // 2]] += 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["term", "n"])

    out = np.zeros(terms, dtype=np.int64)
    for term, n in found.select("found").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        out[term] = n
    return out


def bag_classes(found: DataFrame, documents: int, terms: int, top: int) -> DataFrame:
    """Classes of documents with equal query terms, frequencies and length factor, and their first members.

    ``documents`` and ``terms`` count the documents that have a term and all their terms.
    """
    length = F.expr(f"CAST((CAST({LENGTH_SHARE} * n AS DECIMAL(20, 0)) * {documents}) div {max(1, terms)} AS BIGINT)")
    rows = found.filter(F.octet_length("found") > 0).select("doc_id", "found", (100 - LENGTH_SHARE + length).alias("m"))
    place = F.row_number().over(Window.partitionBy("found", "m").orderBy(F.asc_nulls_last("doc_id")))
    first = rows.withColumn("place", place).filter(F.col("place") <= top)
    return first.groupBy("found", "m").agg(F.sort_array(F.collect_list("doc_id")).alias("members"))


class _Best:
    """The ``top`` best classes of each query so far, by score and then by least member."""

    def __init__(self, queries: int, top: int) -> None:
        self.top, self.bar = top, np.zeros(queries, dtype=np.int64)
        self.rows = np.zeros((4, 0), dtype=np.int64)  # query, score, least member, number of the class
        self.members: dict[int, list[int]] = {}
        self.seen = 0

    def add(self, scores: np.ndarray, members: list[list[int]]) -> None:
        """Take in a table of scores, one row for each class and one column for each query."""
        row, query = np.nonzero((scores > 0) & (scores >= self.bar))
        new = np.stack([query, scores[row, query], np.array([m[0] for m in members], dtype=np.int64)[row], row + self.seen])
        for i in np.unique(row).tolist():
            self.members[self.seen + i] = members[i]
        self.seen += len(members)
        rows = np.concatenate([self.rows, new], axis=1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.bar[rows[0][place == self.top - 1]] = rows[1][place == self.top - 1]
        self.rows = rows[:, place < self.top]
        self.members = {i: self.members[i] for i in np.unique(self.rows[3]).tolist()}


def best_classes(classes: DataFrame, queries: Queries, weight: np.ndarray, top: int) -> DataFrame:
    """The best classes of each task for each query: query, score, members."""
    sent = classes.sparkSession.sparkContext.broadcast((queries, weight))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, value = sent.value
        best, rows = _Best(asked.count, top), max(1, CELLS // max(1, asked.count))
        fanout = np.diff(asked.bounds)
        for batch in batches:
            for first in range(0, len(batch), rows):
                part = batch.slice(first, rows)
                both = [np.frombuffer(x.as_py(), dtype="<u4").reshape(2, -1).astype(np.int64) for x in part.column(0)]
                term, times = np.concatenate(both, axis=1)
                owner = np.repeat(np.arange(len(part)), [x.shape[1] for x in both])
                gain = value[term] * (1_000_000_000 * times // (1000 * times + 8 * part.column(1).to_numpy()[owner]))
                scores = np.zeros((len(part), asked.count), dtype=np.int64)
                ends = np.cumsum(fanout[term])
                cuts = np.searchsorted(ends, np.arange(CELLS, ends[-1], CELLS), side="right")
                for a, b in pairwise([0, *cuts.tolist(), len(term)]):
                    spread = fanout[term[a:b]]
                    at = np.arange(spread.sum()) + np.repeat(asked.bounds[term[a:b]] - np.cumsum(spread) + spread, spread)
                    np.add.at(scores.reshape(-1), np.repeat(owner[a:b], spread) * asked.count + asked.holders[at], np.repeat(gain[a:b], spread))
                best.add(scores, part.column(2).to_pylist())
        query, score, _, number = best.rows
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(score), pa.array([best.members[i] for i in number.tolist()], pa.list_(pa.int64()))],
                                         names=["query", "score", "members"])

    return classes.select("found", "m", "members").mapInArrow(run, "query long, score long, members array<long>")


def search(documents: DataFrame, queries: DataFrame, top: int = TOP) -> DataFrame:
    """item_id, rank, doc_id and score of the ``top`` best documents (doc_id, text) for each row of item_id and text.

    Only scores above 0 count; equal scores rank by ascending doc_id. A query without terms
    has no result. Repeated queries are answered one by one, and repeated documents rank one by one; a
    document without doc_id is left out of results, but counts in the statistics.
    """
    spark = documents.sparkSession
    size = queries.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    parts, out = 1 + size // QUERY_BYTES, []
    for part in range(parts):
        rows = queries.select("item_id", "text").filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).collect()
        asked = Queries.of([r[1] for r in rows])
        found = saved(query_terms(documents, asked), "query-terms")
        n_docs, n_terms = found.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = holding_documents(found, len(asked.terms))
        weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], dtype=np.int64)
        classes = bag_classes(found.filter("doc_id IS NOT NULL"), n_docs, n_terms, top)
        best = best_classes(classes, asked, weight, top).select("query", "score", F.explode("members").alias("doc_id"))
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        names = spark.createDataFrame([(i, r[0]) for i, r in enumerate(rows)], f"query long, item_id {queries.schema['item_id'].dataType.simpleString()}")
        out.append(best.join(names, "query").select("item_id", "rank", "doc_id", "score"))
    return reduce(DataFrame.union, out)


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best rows of ``documents`` for each row of ``benchmark``."""
    documents, items = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return search(documents, items)
