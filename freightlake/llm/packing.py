"""Packing: documents as token sequences of one length, with next to no padding.

A document is its token ids and one end id (0). Documents may be cut anywhere.

1. What fills whole windows is cut off a document at once; its rest stays in one piece.
2. The rests of a bounded number of tokens form a group. Karmarkar-Karp differencing
   deals them into as many windows as the group needs at least. It always joins the two
   partial partitions with the greatest imbalance, so that the fullest window of one
   meets the emptiest of the other. If a window exceeds the capacity, the number of
   windows rises and the group is dealt again.
3. Windows are nearly equal by then. The emptiest ones are cut up to fill the gaps of the others.
4. What is left waits for the next group. At the end of a Spark partition it becomes
   windows whose lengths are powers of two, which need no padding.

A window never spans Spark partitions, so nothing is shuffled, and a lost task is
simply run again with the same result. A task holds one group and one document.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.llm import bpe

RANKS = "byte_bpe_50k.tiktoken"
END = 0
CAPACITY = 1024
#: Windows that a group of rests fills.
GROUP_WINDOWS = 256
#: Bytes of ids in one output batch.
BATCH_BYTES = 8 << 20

#: doc_id, position in the document, ids, and the document's number of tokens.
Piece = tuple[object, int, np.ndarray, int]
_SCHEMA = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class _Tokens:
    """Token ids of texts by a rank file; one for each Python worker."""

    by_name: dict[str, _Tokens] = {}

    def __init__(self, name: str) -> None:
        self.name = name
        with open(SparkFiles.get(name), "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self.coding = tiktoken.Encoding(name, pat_str=bpe.SPLIT, mergeable_ranks=ranks, special_tokens={})

    @classmethod
    def get(cls, name: str) -> _Tokens:
        if name not in cls.by_name:
            cls.by_name[name] = cls(name)
        return cls.by_name[name]

    def ids(self, text: str) -> np.ndarray:
        try:
            found = self.coding.encode_to_numpy(text)
        except ValueError:  # its splitter gives up on very long runs of white space
            found = bpe.coder(self.name).ids(text)
        return np.append(np.asarray(found, dtype="<u4"), np.uint32(END))


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Deal items into windows of nearly equal sums; returns the items of each window that has any.

    A partial partition is its sums, largest first, and the first and last item of
    each; the items of one window form a linked list. Empty windows are not stored.
    """
    after = np.full(len(sizes), -1)
    heap = [(-size, i, np.array([size]), np.array([i]), np.array([i])) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, turn, sums, first, last = heapq.heappop(heap)
        _, _, sums2, first2, last2 = heapq.heappop(heap)
        free, free2 = windows - len(sums2), windows - len(sums)
        after[last[free:]] = first2[free2:][::-1]
        merged = np.concatenate([sums[:free], sums[free:] + sums2[free2:][::-1], sums2[:free2]])
        first = np.concatenate([first, first2[:free2]])
        last = np.concatenate([last[:free], last2[free2:][::-1], last2[:free2]])
        order = np.argsort(-merged, kind="stable")
        merged = merged[order]
        spread = merged[0] - (merged[-1] if len(merged) == windows else 0)
        heapq.heappush(heap, (-int(spread), turn, merged, first[order], last[order]))
    out = []
    for item in heap[0][3].tolist() if heap else []:
        out.append([])
        while item >= 0:
            out[-1].append(item)
            item = int(after[item])
    return out


def _split(piece: Piece, at: int) -> tuple[Piece, Piece]:
    doc_id, start, ids, total = piece
    return (doc_id, start, ids[:at], total), (doc_id, start + at, ids[at:], total)


def _take(pieces: list[Piece], wanted: int) -> list[Piece]:
    """Take ``wanted`` tokens off the end of a list of pieces that has as many."""
    out = []
    while wanted:
        piece = pieces.pop()
        if len(piece[2]) > wanted:
            rest, piece = _split(piece, len(piece[2]) - wanted)
            pieces.append(rest)
        out.append(piece)
        wanted -= len(piece[2])
    return out


def fill(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Full windows made of pieces of at most ``capacity`` tokens, and the pieces left over (less than one window)."""
    sizes = [len(p[2]) for p in pieces]
    windows = least = max(1, -(-sum(sizes) // capacity))
    while True:
        dealt = differencing(sizes, windows)
        excess = sum(max(0, sum(sizes[i] for i in w) - capacity) for w in dealt)
        if not excess:
            break
        windows += -(-excess // capacity)
    room = sorted(([pieces[i] for i in w] for w in dealt), key=lambda w: -sum(len(p[2]) for p in w))
    full, spare = [], [p for w in room[least:] for p in w]
    room = room[:least]
    for i, window in enumerate(room):
        gap = capacity - sum(len(p[2]) for p in window)
        while gap > sum(len(p[2]) for p in spare) and len(room) > i + 1:
            spare = room.pop() + spare
        if gap > sum(len(p[2]) for p in spare):
            return full, window + spare
        full.append(window + _take(spare, gap))
    return full, spare


def pack(documents: DataFrame, ranks: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of the documents with their place in a sequence of at most ``capacity`` tokens.

    Takes doc_id and text and returns one row per piece: doc_id, start (ids of the
    document before it), length, ids (little-endian 32-bit numbers), doc_tokens,
    sequence_id and offset (position in the sequence). ``ranks`` is a rank file. A null
    or empty text is the end id alone. Repeated rows and null ids are packed like any other.
    """
    name = bpe.ship(documents.sparkSession, ranks)
    kind = documents.select("doc_id").schema.fields[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, sequence = _Tokens.get(name), TaskContext.get().partitionId() << 40
        waiting: list[Piece] = []
        size = weight = 0
        rows: list[tuple] = []

        def put(window: list[Piece]) -> None:
            nonlocal sequence, weight
            offset = 0
            for doc_id, start, ids, total in window:
                rows.append((doc_id, start, len(ids), ids.tobytes(), total, sequence, offset))
                offset += len(ids)
            sequence, weight = sequence + 1, weight + 4 * offset

        def batch() -> pa.RecordBatch:
            nonlocal weight
            kinds = (id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)]
            rows.clear()
            weight = 0
            return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        id_type = pa.int64()
        for table in batches:
            id_type = table.column(0).type
            for doc_id, text in zip(table.column(0), table.column(1), strict=True):
                ids = tokens.ids(text.as_py() or "")
                piece = (doc_id.as_py(), 0, ids, len(ids))
                while len(piece[2]) >= capacity:
                    whole, piece = _split(piece, capacity)
                    put([whole])
                    if weight > BATCH_BYTES:
                        yield batch()
                if len(piece[2]):
                    waiting.append((*piece[:2], piece[2].copy(), piece[3]))
                    size += len(piece[2])
                if size >= GROUP_WINDOWS * capacity:
                    full, waiting = fill(waiting, capacity)
                    size = sum(len(p[2]) for p in waiting)
                    for window in full:
                        put(window)
                if weight > BATCH_BYTES:
                    yield batch()
        full, waiting = fill(waiting, capacity)
        for window in full:
            put(window)
        size = sum(len(p[2]) for p in waiting)
        while size:
            part = 1 << (size.bit_length() - 1)
            put(_take(waiting, part))
            size -= part
        if rows:
            yield batch()

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind.dataType.simpleString()}, {_SCHEMA}")


def packed_pieces(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Every piece of the ``documents`` table with the checksum of its ids.

    ``ranks`` is a rank file; by default the English one in the folder TOKENIZER_DIR.
    """
    pieces = pack(spark.read.parquet(f"{folder}/documents.parquet"), ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
