"""Language identification with hyperdimensional profiles.

Each letter has a random vector of signs. A run of three letters is bound into one vector by multiplying their
vectors, each permuted by its place, and a text is the sum (the bundle) of its runs. The bundle of all texts of a
language is its prototype. A text gets the language whose prototype has the smallest angle to it, after what all
prototypes have in common is taken off.
"""

from __future__ import annotations

import unicodedata

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.texts import documents, drawn, summed

DIMENSIONS = 512
#: Runs bound at once.
AT_ONCE = 4096
UNKNOWN = "und"
#: Symbols of gaps between words (0) and a to z; their runs are bound ahead. Every other letter has a number of its own above.
PLAIN = 27


def letter_symbols() -> np.ndarray:
    """The symbol of every code point: 0 for what is no letter."""
    letters = np.array([chr(point).isalpha() for point in range(0x110000)])
    letters[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1)]] = False
    table = np.where(letters, PLAIN - 1 + np.cumsum(letters), 0).astype(np.int64)
    for place in range(26):
        table[[ord("a") + place, ord("A") + place]] = 1 + place
    return table


def bind(first: np.ndarray, second: np.ndarray, third: np.ndarray) -> np.ndarray:
    """The vector of a run from those of its letters, each permuted by its place."""
    return np.roll(first, 2, axis=-1) * np.roll(second, 1, axis=-1) * third


class Encoder:
    """Bundles texts. The vector of a letter is drawn when it first occurs, from a seed of its own."""

    def __init__(self):
        self.symbols = letter_symbols()
        self.size = int(self.symbols.max()) + 1
        self.letters, self.known = np.zeros((self.size, DIMENSIONS), np.int8), np.zeros(self.size, bool)
        plain = self.vectors(np.arange(PLAIN))
        self.runs = bind(plain[:, None, None], plain[None, :, None], plain[None, None]).reshape(-1, DIMENSIONS)

    def vectors(self, symbols: np.ndarray) -> np.ndarray:
        for symbol in np.unique(symbols[~self.known[symbols]]).tolist():
            self.letters[symbol] = np.random.default_rng([3, symbol]).choice(np.array([-1, 1], np.int8), DIMENSIONS)
            self.known[symbol] = True
        return self.letters[symbols]

    def bundle(self, text: str | None) -> np.ndarray | None:
        """The sum of the vectors of all runs; nothing for a text without letters."""
        points = np.frombuffer(unicodedata.normalize("NFC", text or "").lower().encode("utf-32-le", "replace"), np.uint32)
        symbols = np.concatenate(([0], self.symbols[points], [0]))
        symbols = symbols[np.concatenate(([True], (symbols[1:] > 0) | (symbols[:-1] > 0)))]
        if len(symbols) < 3:
            return None
        run = np.stack((symbols[:-2], symbols[1:-1], symbols[2:]))
        plain = (run < PLAIN).all(axis=0)
        counts = np.bincount(np.array([PLAIN ** 2, PLAIN, 1]) @ run[:, plain], minlength=PLAIN ** 3)
        some = np.flatnonzero(counts)
        total = counts[some].astype(np.float32) @ self.runs[some].astype(np.float32)
        if not plain.all():
            other, counts = np.unique(np.array([self.size ** 2, self.size, 1]) @ run[:, ~plain], return_counts=True)
            for at in range(0, len(other), AT_ONCE):
                part = other[at:at + AT_ONCE]
                bound = bind(*(self.vectors(part // self.size ** place % self.size) for place in (2, 1, 0)))
                total += counts[at:at + AT_ONCE].astype(np.float32) @ bound.astype(np.float32)
        return total


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def prototypes(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages (``lang``) and the unit bundle of each one's texts (``text``), over all rows that name a language."""
    names = sorted(row[0] for row in docs.where("lang is not null").select("lang").distinct().collect())
    number = {name: place for place, name in enumerate(names)}

    def bundle(batches):
        encoder, totals = Encoder(), {}
        for batch in batches:
            for text, lang in zip(*(column.to_pylist() for column in batch.columns)):
                bundled = encoder.bundle(text)
                if bundled is not None:
                    totals[lang] = totals.get(lang, np.zeros(DIMENSIONS)) + bundled
        parts = [total.astype(np.float32).tobytes() for total in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array([number[lang] for lang in totals], pa.int32()), pa.array(parts, pa.binary())], ["key", "part"])

    parts = docs.where("lang is not null").select("text", "lang").mapInArrow(bundle, "key int, part binary")
    vectors = np.zeros((len(names), DIMENSIONS))
    for key, total in summed(parts).collect():
        vectors[key] = np.frombuffer(total)
    return names, unit(vectors)


def identify(docs: DataFrame, learn_from: DataFrame, text_column: str = "text"):
    """A column with ``lang`` and ``score`` (cosine, from 0 to 1) of each text of ``docs``.

    ``learn_from`` has columns ``text`` and ``lang``. Null texts and texts without letters are ``und`` with score 0,
    and so is every text if no language can be learned. Each row is told by itself, so repeated rows get equal results.
    """
    names, vectors = prototypes(learn_from.select(F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang")))
    common = vectors.mean(axis=0) if len(names) > 1 else np.zeros(DIMENSIONS)
    apart, encoders = unit(vectors - common).astype(np.float32), []

    def tell(texts: pa.Array) -> pa.Array:
        encoders.extend([] if encoders else [Encoder()])
        langs, scores = [], []
        for text in texts:
            bundled = encoders[0].bundle(text.as_py()) if names else None
            if bundled is None:
                langs.append(UNKNOWN)
                scores.append(0.0)
            else:
                cosines = apart @ unit(unit(bundled) - common)
                langs.append(names[int(cosines.argmax())])
                scores.append(float(min(max(cosines.max(), 0), 1)))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    return F.arrow_udf(tell, "struct<lang: string, score: double>")(F.col(text_column).cast("string"))


def text_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of each of the ``documents``, learned from three quarters of them."""
    docs = documents(spark, base_dir)
    held_out = drawn("doc_id", 4, 2)
    told = docs.select("doc_id", held_out.alias("held_out"), identify(docs, docs.where(~held_out)).alias("told"))
    return told.select("doc_id", "held_out", F.col("told.lang").alias("lang_pred"), "told.score")
