"""Importance resampling: draw documents whose word mix is like that of a target text collection.

Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z
lower-cased. A feature is a run of 1 to ``longest`` words, and features are
counted in :data:`BUCKETS` hashed buckets, once for all documents and once for the
target. The log ratio of both shares is a bucket's gain, and a document's weight
is the sum over its features. Noise that depends only on the seed and doc_id is
added to the weights; the highest sums are then a random draw in proportion to
the importance of each document, without repeats.

Texts are cut into words by Arrow kernels. Each distinct word gets a number, and
shifted columns of these numbers are the longer features. Only distinct features
are hashed; their gains are taken by number and summed per document.

Ranks come from a range partitioned sort: each partition numbers its own rows, and
a table with one row per partition says how many rows lie before it.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from freightlake.llm.tables import saved
from freightlake.llm.wordhash import Block, blocks

BUCKETS = 10_000
SEED = 2024
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
PERCENT = 10
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def hashed_features(block: Block, longest: int) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Words of each text, and for each feature length the text and the bucket of every feature."""
    # An array of its own, as the kernel for lower case misreads slices.
    texts = pa.LargeStringArray.from_buffers(len(block), pa.py_buffer(block.bounds), pa.py_buffer(block.data))
    split = pc.split_pattern_regex(pc.ascii_lower(texts), pattern=_BETWEEN_WORDS)
    word, text = pc.list_flatten(split), pc.list_parent_indices(split)
    real = pc.not_equal(word, "")  # a text that begins or ends between words has empty parts there
    coded, text = word.filter(real).dictionary_encode(), text.filter(real).to_numpy().astype(np.int64)
    number = coded.indices.to_numpy().astype(np.int64)
    words = [w.encode() for w in coded.dictionary.to_pylist()]
    check = np.array([zlib.crc32(w) for w in words], dtype=np.int64)
    feature, out = number, []
    for size in range(1, longest + 1):
        if size > 1:  # a feature is the one that starts there and is a word shorter, and the next word
            n = max(0, len(number) - size + 1)
            pairs, feature = np.unique(feature[:n] * len(words) + number[len(number) - n:], return_inverse=True)
            check = np.array([zlib.crc32(b" " + words[p % len(words)], int(check[p // len(words)])) for p in pairs.tolist()], dtype=np.int64)
        inside = text[:len(feature)] == text[len(text) - len(feature):]
        out.append((text[:len(feature)][inside], (check % BUCKETS)[feature[inside]]))
    return np.bincount(text, minlength=len(texts)), out


def bucket_counts(texts: DataFrame, longest: int = 1) -> np.ndarray:
    """Features of all rows of ``text`` in each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, dtype=np.int64)
        for batch in batches:
            for block in blocks(batch.column(0)):
                for _, bucket in hashed_features(block, longest)[1]:
                    total += np.bincount(bucket, minlength=BUCKETS)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["bucket", "n"])

    out = np.zeros(BUCKETS, dtype=np.int64)
    for bucket, n in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold log ratio of each bucket's smoothed shares in the target and the corpus, rounded down."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist(), strict=True)], dtype=np.int64)


def weigh(documents: DataFrame, gain: np.ndarray, longest: int = 1) -> DataFrame:
    """doc_id, n_words, n_features and weight for each row of doc_id and text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                n_words, found = hashed_features(block, longest)
                n, weight = np.zeros((2, len(block)), dtype=np.int64)
                for text, bucket in found:
                    ends = np.searchsorted(text, np.arange(len(block) + 1))
                    total = np.concatenate([[0], np.cumsum(gain[bucket])])
                    n, weight = n + np.diff(ends), weight + np.diff(total[ends])
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(block.first, len(block)), pa.array(n_words), pa.array(n), pa.array(weight)],
                                                 names=["doc_id", "n_words", "n_features", "weight"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words long, n_features long, weight long")


def with_score(weighed: DataFrame, seed: int) -> DataFrame:
    """Add the score: the weight plus Gumbel noise made from the seed and doc_id (a null one counts as empty)."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    return weighed.withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(share))))


def drawn(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Add the rank of each drawn row, null for others: the highest scores among rows with enough words."""
    enough = F.col("n_words") >= least_words
    ordered = saved(scored.withColumn("out", ~enough).orderBy("out", F.desc("score"), "doc_id")
                    .withColumn("place", F.monotonically_increasing_id()), "scored-documents")
    part = F.shiftright("place", 33)
    parts = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"), F.count_if(enough).alias("able"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    parts = parts.select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("before"),
                         F.floor(F.sum("able").over(Window.partitionBy()) * percent / 100).alias("wanted"))
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return (ordered.withColumn("part", part).join(F.broadcast(parts), "part")
            .withColumn("rank", F.when(rank <= F.col("wanted"), rank)).drop("part", "place", "before", "wanted", "out"))


def resample(documents: DataFrame, target: DataFrame, percent: int = PERCENT, longest: int = 1, least_words: int = LEAST_WORDS,
             seed: int = SEED) -> DataFrame:
    """doc_id, n_words, n_features, weight, score and rank for rows of doc_id and text; ``target`` has text.

    ``percent`` of the documents with ``least_words`` words or more are drawn and ranked from
    1; ties go to the smaller doc_id. A null or empty text has no features and weight 0.
    Repeated rows count and rank one by one.
    """
    gain = gains(bucket_counts(documents, longest), bucket_counts(target, longest))
    weighed = saved(weigh(documents, gain, longest), "document-weights")  # the sort reads its input twice
    return drawn(with_score(weighed, seed), percent, least_words)


def importance_draw(spark: SparkSession, folder: str) -> DataFrame:
    """Weight, score and rank of every row of ``documents`` for a draw of a tenth that is like ``benchmark``."""
    documents, target = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(documents, target).select("doc_id", "n_features", "weight", "score", "rank")
