"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads UTF-8 bytes in windows of :data:`SPAN`, once forwards and once
backwards, and gives every position a probability for each language. A
document's probabilities are the mean over all positions of its whole text.

Training runs in numpy by backpropagation through time. Its data are the whole texts of
about :data:`SAMPLE` documents per language, chosen by a hash of their id from
the labelled rows outside the held-out part.
The model has a few thousand numbers, so it goes to every task as it is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from freightlake.llm.wordhash import blocks

SPAN = 64
WIDTH = 8
SAMPLE = 100
BATCH = 256
PASSES = 2
UNKNOWN = "und"

Weights = dict[str, np.ndarray]


GATES = ("keep", "reset", "new")


def _start(classes: int, seed: int = 7) -> Weights:
    rng = np.random.default_rng(seed)
    w: Weights = {"bias": np.zeros(classes)}
    for side in "fb":  # forwards and backwards
        for gate in GATES:
            w[f"{side}_{gate}_in"] = rng.normal(0, 0.3, (256, WIDTH))
            w[f"{side}_{gate}"] = rng.normal(0, 0.3, (WIDTH, WIDTH))
        w[f"{side}_out"] = rng.normal(0, 0.3, (WIDTH, classes))
    return {k: v.astype(np.float32) for k, v in w.items()}


def _step(w: Weights, side: str, byte: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, ...]:
    """One step of a gated recurrent unit: the new state, and what its gradient needs."""
    keep, reset, new = (np.take(w[f"{side}_{gate}_in"], byte, axis=0) for gate in GATES)
    for gate, x in (("keep", keep), ("reset", reset)):
        x += state @ w[f"{side}_{gate}"]
        x *= 0.5
        np.tanh(x, out=x)
        x += 1
        x *= 0.5
    inner = state @ w[f"{side}_new"]
    new += reset * inner
    np.tanh(new, out=new)
    after = state - new
    after *= keep
    after += new
    return after, keep, reset, inner, new


def probabilities(w: Weights, data: np.ndarray, real: np.ndarray) -> np.ndarray:
    """Sum of the class probabilities over the real positions of each window; both inputs are (span, windows)."""
    span, n = data.shape
    full = bool(real.all())
    scores = np.zeros((span, n, len(w["bias"])), dtype=np.float32)
    for side, order in (("f", range(span)), ("b", range(span - 1, -1, -1))):
        state = np.zeros((n, WIDTH), dtype=np.float32)
        for t in order:
            state = _step(w, side, data[t], state)[0]
            if side == "b" and not full:
                state *= real[t][:, None]
            scores[t] += state @ w[f"{side}_out"]
    total = np.zeros((n, len(w["bias"])), dtype=np.float32)
    for t in range(span):
        x = np.exp(scores[t] + w["bias"])
        total += x * (real[t] / x.sum(axis=1))[:, None]
    return total


def _gradient(w: Weights, data: np.ndarray, label: np.ndarray) -> Weights:
    """Gradient of the mean cross entropy over all positions, by backpropagation through time."""
    span, n = data.shape
    states, kept = {}, {}
    for side, order in (("f", range(span)), ("b", range(span - 1, -1, -1))):
        state = np.zeros((n, WIDTH), dtype=np.float32)
        for t in order:
            kept[side, t] = (state, *(out := _step(w, side, data[t], state))[1:])
            states[side, t] = state = out[0]
    grad = {k: np.zeros_like(v) for k, v in w.items()}
    errors = []
    for t in range(span):
        x = states["f", t] @ w["f_out"] + states["b", t] @ w["b_out"] + w["bias"]
        x = np.exp(x - x.max(axis=1, keepdims=True))
        x /= x.sum(axis=1, keepdims=True)
        x[np.arange(n), label] -= 1
        errors.append(x / (n * span))
        grad["bias"] += errors[-1].sum(axis=0)
    for side, order in (("f", range(span - 1, -1, -1)), ("b", range(span))):
        later = np.zeros((n, WIDTH), dtype=np.float32)
        for t in order:
            before, keep, reset, inner, new = kept[side, t]
            grad[f"{side}_out"] += states[side, t].T @ errors[t]
            d = errors[t] @ w[f"{side}_out"].T + later
            d_new = d * (1 - keep) * (1 - new * new)
            inputs = (d * (before - new) * keep * (1 - keep), d_new * inner * reset * (1 - reset), d_new)
            later = d * keep
            for gate, x in zip(GATES, inputs, strict=True):
                np.add.at(grad[f"{side}_{gate}_in"], data[t], x)
                x = x * reset if gate == "new" else x
                grad[f"{side}_{gate}"] += before.T @ x
                later += x @ w[f"{side}_{gate}"].T
    return grad


def train(windows: np.ndarray, labels: np.ndarray, classes: int) -> Weights:
    """Fit the network to windows (n, span) of bytes with one label each, by the Adam method."""
    w, rng = _start(classes), np.random.default_rng(11)
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    step = 0
    for _ in range(PASSES):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), BATCH):
            chosen = order[at:at + BATCH]
            step += 1
            for k, g in _gradient(w, np.ascontiguousarray(windows[chosen].T, dtype=np.int64), labels[chosen]).items():
                first[k] += 0.1 * (g - first[k])
                second[k] += 0.01 * (g * g - second[k])
                w[k] -= (0.02 * (first[k] / (1 - 0.9 ** step)) / (np.sqrt(second[k] / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return w


def sample(labelled: DataFrame) -> DataFrame:
    """lang and text of about :data:`SAMPLE` documents of each language, from rows of doc_id, text and lang."""
    labelled = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = {r[0]: r[1] for r in labelled.groupBy("lang").count().collect()}
    share = F.lit(0.0)
    for lang, n in counts.items():
        share = F.when(F.col("lang") == lang, SAMPLE / n).otherwise(share)
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < share * (1 << 30)
    return labelled.filter(chosen).select("lang", "text")


def fit(labelled: DataFrame) -> tuple[Weights, list[str]]:
    """Train on labelled rows (doc_id, text, lang); returns the weights and the languages in order."""
    rows = sorted((r[0], r[1].encode()) for r in sample(labelled).collect())
    names = sorted({lang for lang, _ in rows})
    windows, labels = [], []
    for lang, text in rows:
        for at in range(0, len(text), SPAN):
            windows.append(np.frombuffer(text[at:at + SPAN].ljust(SPAN), dtype=np.uint8))
            labels.append(names.index(lang))
    if not rows:
        return {}, []
    return train(np.stack(windows), np.array(labels), len(names)), names


def _pooled(w: Weights, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Mean class probabilities of each text between ``bounds``; zeros for an empty one."""
    size = np.diff(bounds)
    parts = -(-size // SPAN)
    first = np.cumsum(parts) - parts
    owner = np.repeat(np.arange(len(size)), parts)
    start = bounds[owner] + SPAN * (np.arange(len(owner)) - first[owner])
    out = np.zeros((len(size), len(w["bias"])), dtype=np.float64)
    for at in range(0, len(owner), 4096):
        mine = slice(at, at + 4096)
        place = start[mine] + np.arange(SPAN)[:, None]
        real = place < bounds[owner[mine] + 1]
        np.add.at(out, owner[mine], probabilities(w, data[np.where(real, place, 0)].astype(np.int64), real.astype(np.float32)))
    return out / np.maximum(size, 1)[:, None]


def label(documents: DataFrame, model: tuple[Weights, list[str]]) -> DataFrame:
    """Add lang_pred and score to doc_id, text and held_out, and drop the text.

    A text that is null or has no letter is ``und`` with score 0, and so are all texts if the model knows no language.
    """
    weights, names = model
    sent = documents.sparkSession.sparkContext.broadcast(weights)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = [], []
            for block in blocks(batch.column(1)):
                pooled = _pooled(sent.value, block.data, block.bounds) if names else np.zeros((len(block), 1))
                best += [names[i] if names else UNKNOWN for i in pooled.argmax(axis=1)]
                score += np.minimum(pooled.max(axis=1), 1.0).tolist()
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), batch.column(3), pa.array(best, pa.string()), pa.array(score, pa.float64())],
                names=["doc_id", "held_out", "lettered", "lang_pred", "score"])

    found = documents.select("doc_id", "text", "held_out", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    found = found.mapInArrow(run, "doc_id long, held_out boolean, lettered boolean, lang_pred string, score double")
    return found.select("doc_id", "held_out", F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))


def held_out(parts: int) -> Column:
    """True for the documents kept from training: one of ``parts`` parts by a checksum of doc_id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2


def language_report(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the labelled ones outside the held-out quarter."""
    documents = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang", held_out(4).alias("held_out"))
    return label(documents.drop("lang"), fit(documents.filter(~F.col("held_out"))))
