"""Byte-level BPE encoding and decoding with a public tokenizer's ranks.

A text is split into pre-tokens, and each is encoded on its own:

1. A minimal perfect hash of the vocabulary gives a pre-token the only slot that
   it could have. If the entry there is the pre-token, its id is the result.
2. Otherwise its bytes form a linked list, and a heap hands out the adjacent pair
   with the lowest rank until no pair is in the vocabulary.

Tasks keep what they encoded in a table of bounded size, as words repeat.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.llm.tables import unused

RANKS = "byte_bpe_multi_50k.tiktoken"
#: The split pattern of the rank files. ``\\s`` is spelled out, because libraries differ on control characters.
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
         r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
_SPACE = r"\t-\r \x85\xa0"
_LETTER = r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\xff"
_NUMBER = r"0-9\xb2\xb3\xb9\xbc-\xbe"
#: The same pattern for texts within U+0000 to U+00FF, where its classes are short.
_LATIN_SPLIT = re.compile(rf"'(?:s|t|re|ve|m|ll|d)| ?[{_LETTER}]+| ?[{_NUMBER}]+| ?[^{_SPACE}{_LETTER}{_NUMBER}]+"
                          rf"|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
_BEYOND_LATIN = re.compile(r"[^\x00-\xff]")
_SPLIT = regex.compile(SPLIT)
#: Pre-tokens whose ids a task remembers before it starts a new table.
REMEMBERED = 400_000


def pre_tokens(text: str) -> list[str]:
    """Matches of the split pattern; together they are the text."""
    return (_SPLIT if _BEYOND_LATIN.search(text) else _LATIN_SPLIT).findall(text)


def _hash(key: bytes, seed: int = 0) -> int:
    return int.from_bytes(hashlib.blake2b(key, digest_size=8, salt=seed.to_bytes(8, "little")).digest(), "little")


class PerfectHash:
    """Minimal perfect hash by displacement: n keys fill the slots 0 to n - 1.

    Keys are dealt into small buckets. From the largest bucket on, each looks for
    a displacement that sends its keys to free slots. Buckets of one key come last
    and simply name one of the slots left, as a negative number.
    """

    def __init__(self, keys: list[bytes]) -> None:
        self.n = len(keys)
        self.buckets = max(1, self.n // 2)
        self.shift = [0] * self.buckets
        dealt: dict[int, list[int]] = {}
        for key in keys:
            value = _hash(key)
            dealt.setdefault(value % self.buckets, []).append(value)
        taken = bytearray(self.n)
        for bucket, values in sorted(((b, v) for b, v in dealt.items() if len(v) > 1), key=lambda x: -len(x[1])):
            shift = 0
            while True:
                slots = {self._slot(v, shift) for v in values}
                if len(slots) == len(values) and not any(taken[s] for s in slots):
                    break
                shift += 1
            self.shift[bucket] = shift
            for s in slots:
                taken[s] = 1
        left = (s for s in range(self.n) if not taken[s])
        for bucket in (b for b, v in dealt.items() if len(v) == 1):
            self.shift[bucket] = -1 - next(left)

    def _slot(self, value: int, shift: int) -> int:
        if shift < 0:
            return -1 - shift
        x = (value ^ (shift * 0x9E3779B97F4A7C15)) & 0xFFFFFFFFFFFFFFFF
        x = ((x ^ (x >> 31)) * 0xBF58476D1CE4E5B9) & 0xFFFFFFFFFFFFFFFF
        return (x ^ (x >> 29)) % self.n

    def slot(self, key: bytes) -> int:
        """The slot of a key; any other bytes get some slot too."""
        value = _hash(key)
        return self._slot(value, self.shift[value % self.buckets])


class Encoder:
    """Ids of pre-tokens for a list of (token, id)."""

    def __init__(self, vocabulary: list[tuple[bytes, int]]) -> None:
        self.ranks = dict(vocabulary)
        self.tokens = {i: t for t, i in vocabulary}
        self.index = PerfectHash([t for t, _ in vocabulary])
        self.slots: list[tuple[bytes, int]] = [(b"", 0)] * len(vocabulary)
        for token, i in vocabulary:
            self.slots[self.index.slot(token)] = (token, i)

    def encode(self, piece: bytes) -> list[int]:
        """Ids of one pre-token."""
        token, i = self.slots[self.index.slot(piece)]
        return [i] if token == piece else self.merge(piece)

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a pre-token by merging its bytes, lowest rank first, leftmost of equals."""
        n, ranks = len(piece), self.ranks
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        parts: list[bytes | None] = [piece[i:i + 1] for i in range(n)]
        heap = [(ranks[piece[i:i + 2]], i, 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, left, size = heapq.heappop(heap)
            right = after[left]
            if parts[left] is None or right >= n or len(parts[left]) + len(parts[right]) != size:
                continue
            parts[left], parts[right] = parts[left] + parts[right], None
            after[left] = right = after[right]
            if right < n:
                before[right] = left
                joined = parts[left] + parts[right]
                if joined in ranks:
                    heapq.heappush(heap, (ranks[joined], left, len(joined)))
            back = before[left]
            if back >= 0:
                joined = parts[back] + parts[left]
                if joined in ranks:
                    heapq.heappush(heap, (ranks[joined], back, len(joined)))
        return [ranks[p] for p in parts if p is not None]


class _Task:
    """An encoder with its table of remembered pre-tokens, one for each Python worker."""

    by_name: dict[str, _Task] = {}

    def __init__(self, name: str) -> None:
        with open(SparkFiles.get(name), "rb") as lines:
            self.encoder = Encoder([(base64.b64decode(a), int(b)) for a, b in map(bytes.split, lines)])
        self.known: dict[str, tuple[int, ...]] = {}
        self.digits = {i: str(i) for i in self.encoder.tokens}

    @classmethod
    def get(cls, name: str) -> _Task:
        if name not in cls.by_name:
            cls.by_name[name] = cls(name)
        return cls.by_name[name]

    def ids(self, text: str) -> list[int]:
        pieces, known = pre_tokens(text), self.known
        for piece in set(pieces).difference(known):
            known[piece] = tuple(self.encoder.encode(piece.encode()))
        out = list(chain.from_iterable(map(known.__getitem__, pieces)))
        if len(known) > REMEMBERED:
            self.known = {}
        return out

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.encoder.tokens.__getitem__, ids))


def coder(name: str) -> _Task:
    """The encoder of a Python worker for a rank file that was shipped under this name."""
    return _Task.get(name)


def ship(spark: SparkSession, ranks: str) -> str:
    """Give the rank file to every executor; returns its name there."""
    spark.sparkContext.addFile(ranks)
    return os.path.basename(ranks)


def encode(documents: DataFrame, ranks: str, ids: str = "ids") -> DataFrame:
    """Add an array column ``ids`` with the token ids of ``text``; a null text has none."""
    name, at = ship(documents.sparkSession, ranks), documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = _Task.get(name)
        for batch in batches:
            column = pa.array([np.array(task.ids(x or ""), dtype=np.int32) for x in batch.column(at).to_pylist()], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], names=[*batch.schema.names, ids])

    schema = documents.select("*", F.array().cast("array<int>").alias(ids)).schema
    return documents.mapInArrow(run, schema)


def decode(encoded: DataFrame, ranks: str, ids: str = "ids", out: str = "decoded") -> DataFrame:
    """Add a binary column ``out`` with the bytes of the token ids; null for null ids."""
    name, at = ship(encoded.sparkSession, ranks), encoded.columns.index(ids)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = _Task.get(name)
        for batch in batches:
            column = [None if x is None else task.decode(x) for x in batch.column(at).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(column, pa.binary())], names=[*batch.schema.names, out])

    return encoded.mapInArrow(run, encoded.select("*", F.lit(b"").alias(out)).schema)


def token_report(spark: SparkSession, folder: str, ranks: str | None = None) -> DataFrame:
    """Token count, digest of the ids and digest of the decoded bytes for every document.

    ``ranks`` is a rank file; by default the multilingual one in the folder TOKENIZER_DIR.
    """
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    name = ship(spark, ranks)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = _Task.get(name)
        for batch in batches:
            rows = []
            for text in batch.column(1):
                ids = task.ids(text.as_py() or "")
                listed = ",".join(map(task.digits.__getitem__, ids)).encode()
                rows.append((len(ids), hashlib.sha256(listed).hexdigest(), hashlib.sha256(task.decode(ids)).hexdigest()))
            columns = [pa.array(c, k) for c, k in zip(zip(*rows, strict=True), (pa.int64(), pa.string(), pa.string()), strict=True)]
            if rows:
                yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def add_tokens(documents: DataFrame, ranks: str) -> DataFrame:
    """The documents with their token ids in a column ``tokens``, or ``tokens_`` if that name is taken."""
    return encode(documents, ranks, unused(documents, "tokens"))
