"""A text quality classifier on random-indexing word vectors.

Every word has a sparse random index vector. A word's context vector is the sum of the index vectors found beside
it anywhere in the corpus. A document is described by the means of both over all its words, and a small network
trained on labelled documents turns that into a probability, which is then calibrated by a temperature.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.texts import PrefixHash, documents, drawn, flat_bytes, in_parts, slices, summed

#: Words share this many vectors by hash, so that the table has a fixed size however large the vocabulary.
WORD_SLOTS = 1 << 15
SIZE = 32
#: Neighbours up to this far to either side count as context.
REACH = 2
#: Labelled documents that the network is fitted on: all if there are no more than this, else about so many, drawn by hash.
MOST_LABELLED = 20_000
HIDDEN = 32
THRESHOLD = 0.3

#: White space, parts of words, and marks; a token is a run of one of the last two.
_KIND = np.array([0 if b in b" \t\n\v\f\r" else 1 if b > 127 or chr(b).isalnum() else 2 for b in range(256)], np.uint8)


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The slot of every token of all texts, case kept, and the number of tokens before each text."""
    data, offsets = flat_bytes(column)
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(len(column) + 1, np.int64)
    kind = _KIND[data]
    new = np.ones(len(data) + 1, bool)
    new[1:-1] = kind[1:] != kind[:-1]
    new[offsets] = True
    edges = np.flatnonzero(new)
    real = kind[edges[:-1]] > 0
    starts, ends = edges[:-1][real], edges[1:][real]
    slots = PrefixHash(data).between(starts, ends) >> np.uint64(64 - WORD_SLOTS.bit_length() + 1)
    return slots.astype(np.int64), np.searchsorted(starts, offsets)


def index_vectors() -> tuple[np.ndarray, np.ndarray]:
    """Places and signs of the two entries that are not zero in each slot's index vector."""
    random = np.random.default_rng(5)
    first = random.integers(0, SIZE, WORD_SLOTS)
    place = np.stack([first, (first + random.integers(1, SIZE, WORD_SLOTS)) % SIZE])
    return place, random.choice([-1.0, 1.0], (2, WORD_SLOTS))


def context_vectors(docs: DataFrame, text_column: str = "text", blocks: int = 16) -> np.ndarray:
    """The context vector of every word slot, summed over all documents; a table of fixed size."""

    def count(batches):
        place, sign = index_vectors()
        total = np.zeros(WORD_SLOTS * SIZE)
        for part in slices(batches, "text", 8 << 20):
            slots, before = tokens(part.column("text"))
            text = np.repeat(np.arange(len(part)), np.diff(before))
            for far in range(1, REACH + 1):
                same = text[far:] == text[:-far]
                left, right = slots[:-far][same], slots[far:][same]
                for word, beside in ((left, right), (right, left)):
                    for entry in range(2):
                        total += np.bincount(word * SIZE + place[entry][beside], sign[entry][beside], WORD_SLOTS * SIZE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(blocks), pa.int32()), pa.array([b.tobytes() for b in np.split(total.astype(np.float32), blocks)], pa.binary())], ["key", "part"])

    parts = docs.select(F.col(text_column).cast("string").alias("text")).mapInArrow(count, "key int, part binary")
    vectors = np.zeros((blocks, WORD_SLOTS * SIZE // blocks))
    for key, total in summed(parts).collect():
        vectors[key] = np.frombuffer(total)
    vectors = vectors.reshape(WORD_SLOTS, SIZE)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def word_vectors(context: np.ndarray) -> np.ndarray:
    """Index vector and context vector of every slot side by side."""
    place, sign = index_vectors()
    own = np.zeros((WORD_SLOTS, SIZE))
    np.put_along_axis(own, place.T, sign.T, axis=1)
    return np.hstack([own, context]).astype(np.float32)


def describe(column: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean word vector of each text, the lengths of its two halves, which grow with repetition, and the log of its size."""
    pooled = np.zeros((len(column), vectors.shape[1] + 3), np.float32)
    slots, before = tokens(column)
    for row, (first, last) in enumerate(zip(before[:-1].tolist(), before[1:].tolist())):
        if last > first:
            pooled[row, :-3] = vectors[slots[first:last]].mean(axis=0)
    pooled[:, -3] = np.linalg.norm(pooled[:, :SIZE], axis=1)
    pooled[:, -2] = np.linalg.norm(pooled[:, SIZE:-3], axis=1)
    pooled[:, -1] = np.log1p(np.diff(before))
    return pooled


class Network:
    """Two layers from a text's description to the probability of label 1."""

    def __init__(self, inputs: np.ndarray, labels: np.ndarray, steps: int = 1500, rate: float = 0.01, batch: int = 512):
        random = np.random.default_rng(7)
        fifth = random.permutation(len(labels)) % 5 == 0  # left out for the temperature
        self.mean, self.scale = inputs.mean(axis=0), inputs.std(axis=0) + 1e-6
        self.weights = [random.normal(0, inputs.shape[1] ** -0.5, (inputs.shape[1], HIDDEN)), np.zeros(HIDDEN), random.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
        self.temperature = 1.0
        x, y = ((inputs - self.mean) / self.scale)[~fifth], labels[~fifth]
        moments = [[np.zeros_like(w), np.zeros_like(w)] for w in self.weights]
        for step in range(1, steps + 1):
            rows = random.integers(0, len(y), batch)
            w1, _, w2, _ = self.weights
            hidden, logit = self._forward(x[rows])
            error = (1 / (1 + np.exp(-logit)) - y[rows]) / batch
            back = np.outer(error, w2) * (1 - hidden ** 2)
            slopes = [x[rows].T @ back + 1e-4 * w1, back.sum(axis=0), hidden.T @ error + 1e-4 * w2, error.sum(keepdims=True)]
            for weight, slope, moment in zip(self.weights, slopes, moments):
                moment[0] = 0.9 * moment[0] + 0.1 * slope
                moment[1] = 0.999 * moment[1] + 0.001 * slope ** 2
                weight -= rate * (moment[0] / (1 - 0.9 ** step)) / (np.sqrt(moment[1] / (1 - 0.999 ** step)) + 1e-8)
        if fifth.any():
            logit, y = self._forward(((inputs - self.mean) / self.scale)[fifth])[1], labels[fifth]
            loss = lambda t: np.logaddexp(0, np.where(y == 1, -logit, logit) / t).mean()
            self.temperature = min(np.geomspace(0.25, 8, 61), key=loss)

    def _forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        w1, b1, w2, b2 = self.weights
        hidden = np.tanh(x @ w1 + b1)
        return hidden, hidden @ w2 + b2

    def score(self, inputs: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self._forward((inputs - self.mean) / self.scale)[1] / self.temperature))


def train(docs: DataFrame, labels: DataFrame, text_column: str = "text"):
    """A column function that scores texts, trained on ``labels`` (``doc_id``, ``quality``) of ``docs``.

    Word vectors cover all documents. The network is fitted on about ``MOST_LABELLED`` labelled ones at most, outside the
    held-out part; rows without label or id are not learned from. Without any labelled document every score is 0.5.
    """
    spark = docs.sparkSession
    vectors = spark.sparkContext.broadcast(word_vectors(context_vectors(docs, text_column)))

    def pool(texts: pa.Array) -> pa.Array:
        return pa.array([row.tobytes() for row in describe(texts, vectors.value)], pa.binary())

    known = labels.where(F.col("quality").isNotNull() & ~drawn("doc_id", 5, 0)).select("doc_id", F.col("quality").cast("int").alias("quality"))
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < (MOST_LABELLED << 20) // max(known.count(), 1))
    sample = docs.select("doc_id", F.col(text_column).cast("string").alias("text")).join(F.broadcast(known), "doc_id")
    rows = sorted((quality, bytes(pooled)) for quality, pooled in sample.select("quality", F.arrow_udf(in_parts(pool), "binary")("text")).collect())
    if rows:
        inputs = np.stack([np.frombuffer(pooled, np.float32) for _, pooled in rows]).astype(np.float64)
        network = Network(inputs, np.array([quality for quality, _ in rows], float))

    def score(texts: pa.Array) -> pa.Array:
        scores = network.score(describe(texts, vectors.value)) if rows else np.full(len(texts), 0.5)
        return pa.array(scores, pa.float64())

    return F.arrow_udf(in_parts(score), "double")


def without_low_quality(docs: DataFrame, labels: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that the classifier rejects. An empty table stays empty."""
    return docs.where(train(docs, labels, text_column)(F.col(text_column).cast("string")) >= THRESHOLD)


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """The probability that each of the ``documents`` is of good quality."""
    docs = documents(spark, base_dir)
    score = train(docs, spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet"))
    scored = docs.select("doc_id", drawn("doc_id", 5, 0).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
