"""Scores texts with a hidden Markov language model trained on the corpus itself.

The frequent words are symbols of their own; all others share one symbol and are told apart by their counts. As
that second factor does not depend on the hidden state, it is added afterwards from a join with the counts, so the
vocabulary may be of any size. Each round of Baum-Welch sums expected counts over all partitions. Texts are scored
by the scaled forward recursion, many side by side.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.near_duplicates import WORDS
from tidewatch.llm.texts import PrefixHash, documents, drawn, durable, flat_bytes, separated_words, slices, summed

#: Words that are symbols of their own, at most.
FREQUENT_WORDS = 60_000
STATES = 8
ROUNDS = 4
#: Longer texts are trained on in stretches of so many tokens. They are scored whole.
STRETCH = 1024
#: Tokens that a task trains on or scores at once; a longer text stands alone.
TOKENS_AT_ONCE = 2_000_000
#: How many words' worth of the overall distribution each state's words are smoothed with.
SMOOTHING = 200.0


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, after lower-casing A-Z, and the number of words before each text."""
    data, starts, ends, before = separated_words(column, WORDS)
    return PrefixHash(data).between(starts, ends).view(np.int64), before


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n``, counted over all texts."""

    def count(batches):
        for part in slices(batches, "text", 8 << 20):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.unique(words(part.column("text"))[0], return_counts=True)], ["word", "n"])

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> list[Row]:
    """The rows of the most frequent words, ``FREQUENT_WORDS`` at most: all from a certain class of counts on."""
    level = F.floor(F.log2("n") * 16)
    taken, least = 0, None
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > FREQUENT_WORDS:
            break
        least = row["level"]
    return sorted(counts.where(level >= least).collect()) if least is not None else []


class Model:
    """Transition and emission probabilities; the last two symbols are any rarer word, and the end of a text."""

    def __init__(self, shares: np.ndarray):
        random = np.random.default_rng(11)
        self.shares = shares
        self.update(np.full(STATES, 1.0), np.full((STATES, STATES), 1.0) + 20 * STATES * np.eye(STATES),
                    shares * np.exp(random.normal(0, 1, (STATES, len(shares)))))

    def update(self, start: np.ndarray, moves: np.ndarray, emitted: np.ndarray) -> None:
        portion = lambda x: (x / x.sum(axis=-1, keepdims=True)).astype(np.float32)
        self.start, self.moves = portion(start + 0.1), portion(moves + 0.1)
        self.emit = np.ascontiguousarray(portion(emitted + SMOOTHING * self.shares).T)

    def forward(self, tokens: np.ndarray, starts: np.ndarray, active: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each step the state probabilities and the scale, of those texts (longest first) that are that long."""
        state = None
        for step, n in enumerate(active.tolist()):
            state = (self.start if state is None else state[:n] @ self.moves) * self.emit[tokens[starts[:n] + step]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            yield state, scale

    def expected(self, tokens: np.ndarray, starts: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of first states, moves, and emitted symbols."""
        steps = list(self.forward(tokens, starts, active))
        moves, seen, symbols = np.zeros((STATES, STATES)), [], []
        after = np.ones((0, STATES), np.float32)
        for step in range(len(active) - 1, -1, -1):
            state, scale = steps[step]
            after = np.concatenate((after, np.ones((active[step] - len(after), STATES), np.float32)))
            seen.append(state * after)
            symbols.append(tokens[starts[:active[step]] + step])
            if step:
                weighed = self.emit[symbols[-1]] * after / scale[:, None]
                moves += steps[step - 1][0][:len(weighed)].T @ weighed
                after = weighed @ self.moves.T
        symbols, seen_all = np.concatenate(symbols), np.concatenate(seen)
        emitted = np.stack([np.bincount(symbols, seen_all[:, state], len(self.shares)) for state in range(STATES)])
        return seen[-1].sum(axis=0), moves * self.moves, emitted


def side_by_side(starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the sequences (longest first), their starts, and how many reach each step."""
    order = np.argsort(-lengths, kind="stable")
    reach = np.cumsum(np.bincount(lengths)[::-1])[::-1][1:] if len(lengths) else np.zeros(0, np.int64)
    return order, starts[order], reach


def _token_batches(batches, column: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Batches with all their tokens, and the offsets of the texts."""
    for part in slices(batches, column, 2 * TOKENS_AT_ONCE):
        data, offsets = flat_bytes(part.column(column))
        yield part, data.view(np.uint16), offsets // 2


def encode(docs: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``row`` number, ``doc_id``, ``held_out``, ``tokens`` (16-bit symbols) and ``rare`` (hashes of rarer words)."""
    order = np.argsort(frequent)
    known = docs.sparkSession.sparkContext.broadcast((frequent[order], np.append(order, len(frequent)).astype(np.uint16)))

    def symbols(batches):
        sorted_words, symbol = known.value
        lookup = pa.array(sorted_words)
        for part in slices(batches, "text"):
            hashes, before = words(part.column("text"))
            places = pc.index_in(pa.array(hashes), lookup).fill_null(len(sorted_words)).to_numpy(zero_copy_only=False)
            tokens = np.insert(symbol[places], before[1:], len(frequent) + 1)
            rare = places == len(sorted_words)
            ends = (before + np.arange(len(before))) * 2
            rare_before = np.concatenate(([0], np.cumsum(rare)))[before]
            data = tokens.tobytes()
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), part.column("held_out"), pa.array([data[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary()),
                pa.ListArray.from_arrays(pa.array(rare_before.astype(np.int32)), pa.array(hashes[rare]))], ["doc_id", "held_out", "tokens", "rare"])

    encoded = docs.mapInArrow(symbols, "doc_id long, held_out boolean, tokens binary, rare array<long>")
    return durable(encoded.withColumn("row", F.monotonically_increasing_id()))


def train(encoded: DataFrame, shares: np.ndarray, rounds: int = ROUNDS) -> Model:
    """Baum-Welch over all texts in ``encoded``."""
    model = Model(shares)
    for _ in range(rounds):
        now = encoded.sparkSession.sparkContext.broadcast(model)

        def count(batches, now=now):
            total = np.zeros((STATES, 1 + STATES + len(now.value.shares)))
            for _, tokens, offsets in _token_batches(batches, "tokens"):
                pieces = -(-np.diff(offsets) // STRETCH)
                piece = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                starts = np.repeat(offsets[:-1], pieces) + piece * STRETCH
                lengths = np.minimum(STRETCH, np.repeat(offsets[1:], pieces) - starts)
                _, starts, active = side_by_side(starts, lengths)
                start, moves, emitted = now.value.expected(tokens, starts, active)
                total += np.hstack([start[:, None], moves, emitted])
            yield pa.RecordBatch.from_arrays([pa.array(range(STATES), pa.int32()), pa.array([t.astype(np.float32).tobytes() for t in total], pa.binary())], ["key", "part"])

        counts = np.zeros((STATES, 1 + STATES + len(shares)))
        for key, part in summed(encoded.select("tokens").mapInArrow(count, "key int, part binary")).collect():
            counts[key] = np.frombuffer(part)
        model.update(counts[:, 0], counts[:, 1:1 + STATES], counts[:, 1 + STATES:])
        now.unpersist()
    return model


def score_texts(docs: DataFrame, held_out, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10 probability of every text under the hidden Markov model and under smoothed word counts.

    Tokens are the words between ASCII white space, after lower-casing A-Z, and one end of text; null counts as
    empty. Both models learn from the rows where ``held_out`` is false. Columns: ``doc_id``, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score``, ``score``. With nothing to
    learn from, every token is unseen. Repeated rows are scored, and counted in training, one by one.
    """
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), held_out.alias("held_out"), F.col(text_column).cast("string").alias("text"))
    counts = durable(word_counts(docs.where("not held_out")))
    texts = docs.where("not held_out").count()
    of_words, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    top = frequent_words(counts)
    frequent, n = np.array([row[0] for row in top], np.int64), np.array([row[1] for row in top], np.int64)
    rare_words, rare_distinct = of_words - int(n.sum()), distinct - len(n)
    total, vocabulary = of_words + texts, distinct + (texts > 0)

    encoded = encode(docs, frequent)
    every = np.concatenate((n, [rare_words, texts])) + 1.0
    model = train(encoded.where("not held_out"), every / every.sum())
    base = np.concatenate((np.log10((n + 1) / (total + vocabulary + 1)), [0, np.log10((texts + 1) / (total + vocabulary + 1))]))
    known = np.concatenate((np.ones(len(n), np.int64), [0, int(texts > 0)]))
    shared = docs.sparkSession.sparkContext.broadcast((model, base, known))

    def score(batches):
        model, base, known = shared.value
        for part, tokens, offsets in _token_batches(batches, "tokens"):
            order, starts, active = side_by_side(offsets[:-1], np.diff(offsets))
            logs = np.zeros(len(part))
            for _, scale in model.forward(tokens, starts, active):
                logs[:len(scale)] += np.log10(scale)
            scores = np.empty(len(part))
            scores[order] = logs
            yield pa.RecordBatch.from_arrays([
                *(part.column(c) for c in ("row", "doc_id", "held_out")), pa.array(np.diff(offsets)), pa.array(np.add.reduceat(known[tokens], offsets[:-1])),
                pa.array(np.add.reduceat(base[tokens], offsets[:-1])), pa.array(scores)], ["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "hidden"])

    scored = encoded.select("row", "doc_id", "held_out", "tokens").mapInArrow(
        score, "row long, doc_id long, held_out boolean, n_tokens long, n_known long, base double, hidden double")
    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left").groupBy("row").agg(
        F.count(F.lit(1)).alias("rare"), F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("logs"))
    zero = lambda name: F.coalesce(name, F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + zero("rare_known")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + zero("logs") - zero("rare") * F.log10(F.lit(float(total + vocabulary + 1)))).alias("base_score"),
        (F.col("hidden") + zero("logs") - zero("rare") * F.log10(F.lit(float(rare_words + rare_distinct + 1)))).alias("score"))


def text_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """The log10 probability of each of the ``documents``, learned from six sevenths of them."""
    return score_texts(documents(spark, base_dir), drawn("doc_id", 7, 2))
