"""Text quality scores from random-indexing word vectors.

Every token has a sparse random index vector.  The vector of a token is the sum
of the index vectors of its neighbours over the whole corpus, so tokens used
alike have like vectors.  A text is pooled to the mean and the spread of the
vectors of its words and of their shapes (letter case, digits, marks).  A
two-layer network turns that into a probability, whose temperature is set on
texts it has not learned from.

Tokens are hashed to a fixed number of buckets, so the vectors of any corpus
take a few megabytes.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandcast.llm.common import read_columns, sample_labelled

BUCKETS = 1 << 13
SHAPES = 1 << 9
DIMENSIONS = 24
CHUNKS = 32
MERGE_GROUPS = 256
# Labelled texts used for training at most; a larger set is sampled by hash.
MAX_LABELLED = 20_000
HIDDEN = 24
SEED = 7
THRESHOLD = 0.3
MEMO_WORDS = 400_000
DIGITS, CAPITALS = re.compile(r"\d+"), re.compile(r"[^\W\d_]{2,}")
LOWER_RUN = re.compile(r"[^\W\d_]*[a-zà-ÿ][^\W\d_]*")


class TokenBuckets(dict):
    """Maps a token to its word bucket and shape bucket, and remembers them."""

    def __missing__(self, token: str) -> int:
        if token.isascii() and token.isalpha() and not token.isupper():
            shape = "a"  # what the patterns below make of most words
        else:
            shape = LOWER_RUN.sub("a", DIGITS.sub("0", token))
            shape = CAPITALS.sub("A", shape)[:24]
        word = zlib.crc32(token.lower().encode()) % BUCKETS
        found = word * SHAPES + zlib.crc32(shape.encode()) % SHAPES
        if len(self) >= MEMO_WORDS:
            self.clear()
        self[token] = found
        return found

    def read(self, text: str | None) -> np.ndarray:
        """Row numbers in the vector table: words, then shapes, of a text."""
        tokens = (text or "").split()
        both = np.fromiter(map(self.__getitem__, tokens), np.int64, len(tokens))
        return np.stack([both // SHAPES, BUCKETS + both % SHAPES])


def index_vectors() -> np.ndarray:
    """Sparse random vectors of -1, 0 and 1, the same in every process."""
    draw = np.random.default_rng(SEED).random((BUCKETS + SHAPES, DIMENSIONS))
    return ((draw < 1 / 6).astype(np.float32) - (draw > 5 / 6).astype(np.float32))


def word_vectors(docs: DataFrame) -> np.ndarray:
    """Vectors of all buckets, from the neighbours of every token of ``docs``
    (text).  Tasks add up their texts; the tables of the tasks are added by
    chunks of rows, first within ``MERGE_GROUPS`` groups of tasks and then over the
    groups, so that no task holds the chunks of all others."""
    rows = BUCKETS + SHAPES
    size = -(-rows // CHUNKS)

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets, index = TokenBuckets(), index_vectors()
        total, held, count = np.zeros((rows, DIMENSIONS)), [], 0

        def add() -> None:
            at = np.concatenate(held, axis=1)
            for level in at:
                beside = np.zeros((len(level), DIMENSIONS), np.float32)
                beside[1:] += index[level[:-1]]
                beside[:-1] += index[level[1:]]
                for k in range(DIMENSIONS):
                    total[:, k] += np.bincount(level, weights=beside[:, k], minlength=rows)

        for batch in batches:
            for text in batch["text"]:
                at = buckets.read(text)
                held.append(at)
                count += at.shape[1]
                if count > 200_000:
                    add()
                    held, count = [], 0
        if held:
            add()
        yield pd.DataFrame({"chunk": range(CHUNKS), "part": TaskContext.get().partitionId() % MERGE_GROUPS, "total": [
            total[i * size:(i + 1) * size].astype("<f4").tobytes() for i in range(CHUNKS)]})

    def merge(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x, "<f4").astype(np.float64) for x in part["total"])
        return pd.DataFrame({"chunk": [key[0]], "part": [0], "total": [total.astype("<f4").tobytes()]})

    schema = "chunk int, part int, total binary"
    parts = docs.select("text").mapInPandas(collect, schema)
    for keys in (["chunk", "part"], ["chunk"]):
        parts = parts.groupBy(*keys).applyInPandas(merge, schema)
    parts = parts.toPandas()
    table = np.zeros((rows, DIMENSIONS), np.float32)
    for chunk, total in zip(parts["chunk"], parts["total"]):
        table[chunk * size:(chunk + 1) * size] = np.frombuffer(total, "<f4").reshape(-1, DIMENSIONS)
    return table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-6)


def pool(vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Mean and spread of a text's word and shape vectors, and its length."""
    if not rows.shape[1]:
        return np.zeros(4 * DIMENSIONS + 1)
    parts = []
    for level in rows:
        found = vectors[level]
        mean = found.mean(axis=0)
        parts += [mean, np.sqrt(np.maximum(0, np.einsum("ij,ij->j", found, found) / len(found) - mean ** 2))]
    return np.concatenate([*parts, [np.log1p(rows.shape[1]) / 10]])


@dataclass
class QualityModel:
    """Word vectors, input scale, two layers and the temperature."""

    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def logits(self, pooled: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.tanh((pooled - self.centre) / self.scale @ w1 + b1) @ w2 + b2)[:, 0]

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(pooled) / self.temperature, -30, 30)))


def fit_network(model: QualityModel, pooled: np.ndarray, labels: np.ndarray, epochs: int = 60) -> None:
    """Train the two layers with Adam on four fifths of the rows, then choose
    the temperature with the least log loss on the others."""
    rng = np.random.default_rng(SEED)
    model.centre, model.scale = pooled.mean(axis=0), pooled.std(axis=0) + 1e-3
    model.layers = [rng.normal(0, pooled.shape[1] ** -0.5, (pooled.shape[1], HIDDEN)), np.zeros(HIDDEN),
                    rng.normal(0, HIDDEN ** -0.5, (HIDDEN, 1)), np.zeros(1)]
    order = rng.permutation(len(labels))
    check, learn = order[:len(order) // 5], order[len(order) // 5:]
    x, y = (pooled - model.centre) / model.scale, labels.astype(np.float64)
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in model.layers]
    step, size = 0, 128
    for _ in range(max(epochs, 600 * size // max(size, len(learn)))):
        rng.shuffle(learn)
        for at in range(0, len(learn), size):
            rows = learn[at:at + size]
            w1, b1, w2, b2 = model.layers
            hidden = np.tanh(x[rows] @ w1 + b1)
            error = 1 / (1 + np.exp(-np.clip(hidden @ w2 + b2, -30, 30))) - y[rows, None]
            back = error @ w2.T * (1 - hidden ** 2)
            slopes = [x[rows].T @ back, back.sum(axis=0), hidden.T @ error, error.sum(axis=0)]
            step += 1
            for i, (w, slope) in enumerate(zip(model.layers, slopes)):
                slope = slope / len(rows) + 1e-3 * w
                m, v = moments[i]
                m[:] = 0.9 * m + 0.1 * slope
                v[:] = 0.999 * v + 0.001 * slope ** 2
                model.layers[i] = w - 3e-3 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.999 ** step)) + 1e-8)
    if len(check):
        logits, target = model.logits(pooled[check]), y[check]
        choices = np.geomspace(0.5, 8, 40)
        loss = [np.mean(np.logaddexp(0, logits / t) - target * logits / t) for t in choices]
        model.temperature = float(choices[int(np.argmin(loss))])


def fit_quality(docs: DataFrame, labelled: DataFrame) -> QualityModel:
    """Word vectors from all of ``docs`` (text); the network from ``labelled``
    (text, label 0/1), a set of bounded size.  Without labels every score is 0.5."""
    vectors = word_vectors(docs)
    width = 4 * DIMENSIONS + 1
    model = QualityModel(vectors, np.zeros(width), np.ones(width),
                         [np.zeros((width, HIDDEN)), np.zeros(HIDDEN), np.zeros((HIDDEN, 1)), np.zeros(1)])
    table = docs.sparkSession.sparkContext.broadcast(vectors)

    def pooled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets = TokenBuckets()
        for batch in batches:
            yield pd.DataFrame({"label": batch["label"], "pooled": [
                pool(table.value, buckets.read(t)).astype("<f4").tobytes() for t in batch["text"]]})

    rows = labelled.select("text", "label").mapInPandas(pooled, "label int, pooled binary").toPandas()
    if len(rows):
        fit_network(model, np.stack([np.frombuffer(x, "<f4") for x in rows["pooled"]]).astype(np.float64),
                    rows["label"].to_numpy())
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row of ``docs`` (doc_id, text), on
    its whole text; null texts are scored as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        buckets, use = TokenBuckets(), shared.value
        for batch in batches:
            rows = [pool(use.vectors, buckets.read(t)) for t in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "score": use.score(np.array(rows)) if rows else np.zeros(0)})

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(
        score, "doc_id long, score double")


def held_out(doc_id):
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def score_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Score the ``documents`` table: doc_id, held_out, score, predicted (1
    from a score of 0.3)."""
    docs = read_columns(spark, folder, "documents", "doc_id", "text")
    labels = read_columns(spark, folder, "labels", "doc_id", F.col("quality").cast("int").alias("label"))
    model = fit_quality(docs, sample_labelled(docs, labels.where(~held_out(F.col("doc_id"))), MAX_LABELLED))
    return score_quality(docs, model).select(
        "doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
