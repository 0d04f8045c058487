"""Connected components of a graph given as a table of edges.

At first each task joins the edges that it reads, in pieces of bounded size, so
that only one edge per node and piece is left. A graph that fits into one piece
is done then, without a shuffle. For larger ones rounds follow. Each round links every node to the least node around it, first on the side of
its larger neighbours, then on the side of its smaller ones, until all nodes of
a component hang on its least node. The number of rounds grows with the
logarithm of a component's size. A round is two aggregations and two joins on
the node, in which Spark splits a node with very many edges; its result is
written to the shared work folder, so that lineage stays short.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlake.llm.tables import saved

#: Bytes of node ids, written as text, that a task joins at once.
PIECE_BYTES = 32 << 20


def least_reached(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """The least node that each of the nodes 0 to n - 1 reaches over the edges between ``a`` and ``b``."""
    least = np.arange(n)
    while (least[a] != least[b]).any():
        lower = np.minimum(least[a], least[b])
        np.minimum.at(least, least[a], lower)
        np.minimum.at(least, least[b], lower)
        while (least[least] != least).any():
            least = least[least]
    return least


def _joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One edge from each node of some edges to the least one that it reaches over them."""
    ends = pa.chunked_array([x.column(i) for i in range(2) for x in batches]).combine_chunks().dictionary_encode()
    order = pc.sort_indices(ends.dictionary).to_numpy()
    place = np.argsort(order)[ends.indices.to_numpy()]
    half, nodes = len(place) // 2, ends.dictionary.take(pa.array(order))
    return pa.RecordBatch.from_arrays([nodes, nodes.take(pa.array(least_reached(place[:half], place[half:], len(nodes))))], names=["high", "low"])


def _join_pieces(edges: DataFrame) -> tuple[DataFrame, bool]:
    """Join the edges (high, low) inside tasks, a piece at a time; and whether one piece held them all."""
    size = sum(F.octet_length(F.col(c).cast("string")) for c in edges.columns)
    pieces = 1 + edges.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0] // PIECE_BYTES

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if held and pieces > 1 and sum(x.nbytes for x in held) + batch.nbytes > PIECE_BYTES:
                yield _joined(held)
                held = []
            held.append(batch)
        if held:
            yield _joined(held)

    return saved(edges.coalesce(pieces).mapInArrow(join, edges.schema), "joined-edges"), pieces == 1


def _link(edges: DataFrame, at: str, to: str, least_of_all: bool) -> DataFrame:
    """Link the neighbours ``to`` of each ``at`` (and ``at`` itself) to the least of them."""
    near = edges.select(F.col(at).alias("node"), F.col(to).alias("near"))
    least = near.groupBy("node").agg(F.min("near").alias("least"))
    if least_of_all:
        least = least.select("node", F.least("node", "least").alias("least"))
    linked = near.join(least, "node")
    if least_of_all:
        return linked.filter("near > node").select(F.col("near").alias("high"), F.col("least").alias("low"))
    return linked.select(F.col("near").alias("high"), F.col("least").alias("low")).union(
        least.select(F.col("node").alias("high"), F.col("least").alias("low")))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its least node.

    Edges may repeat, point either way or join a node with itself; an edge with a
    null end is ignored.
    """
    a, b = edges.columns[:2]
    edges = edges.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter(
        F.col(a).isNotNull() & F.col(b).isNotNull())
    nodes, whole = _join_pieces(saved(edges, "edges"))
    if whole:
        return nodes.select(F.col("high").alias("node"), F.col("low").alias("component"))
    current, before = nodes.filter("high > low"), None
    while True:
        both = current.union(current.select(F.col("low").alias("high"), F.col("high").alias("low")))
        large = _link(both, "high", "low", True).distinct()
        small = _link(large, "high", "low", False).filter("high > low").distinct()
        current = saved(small, "links")
        mark = current.agg(F.count(F.lit(1)), F.coalesce(F.bit_xor(F.xxhash64("high", "low")), F.lit(0))).first()
        if mark == before:
            break
        before = mark
    alone = nodes.select(F.col("low").alias("node")).join(current.select(F.col("high").alias("node")), "node", "left_anti")
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        alone.distinct().select("node", F.col("node").alias("component")))
