"""Passages of benchmark items in documents, found by Wu-Manber search for many strings at once.

Each run of ten words of an item is a string to find. Strings of similar length share a matcher. Its shift table
tells, for the last block of bytes in view, how far the search may move on without missing any string; where it may
not move, the strings whose view ends in the same block are compared directly. Many places of a batch of texts are
searched side by side, each moving at its own pace.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.texts import documents, durable, in_parts, separated_words, word_table

WINDOW_WORDS = 10
#: Benchmark text that is searched for in one pass; a larger benchmark takes several passes over the documents.
PASS_BYTES = 2 << 20
#: Texts are searched from places so many bytes apart.
STRIDE = 2048
LONGEST_BLOCK = 16
SHIFT_BITS = 18

#: ASCII letters and digits and everything beyond ASCII belongs to a word.
WORDS = word_table(bytes(b for b in range(255) if b > 127 or chr(b).isalnum()))


class Matcher:
    """Finds all occurrences of distinct byte strings of similar length."""

    def __init__(self, strings: list[tuple[bytes, int]]):
        """``strings``: each with the number it is reported by."""
        self.view = min(len(s) for s, _ in strings)
        self.block = max(1, min(LONGEST_BLOCK, self.view // 2))
        buffer = np.frombuffer(b"".join(s for s, _ in strings) + bytes(LONGEST_BLOCK), np.uint8)
        first = np.cumsum([0, *(len(s) for s, _ in strings)])[:-1]
        self.farthest = self.view - self.block
        self.shift = np.full(1 << SHIFT_BITS, self.farthest + 1, np.int64)
        for offset in range(self.farthest + 1):
            np.minimum.at(self.shift, self.slot(self.keys(buffer, first + offset)), self.farthest - offset)
        self.bucket: dict[int, list[tuple[bytes, int]]] = defaultdict(list)
        for key, string in zip(self.keys(buffer, first + self.farthest).tolist(), strings):
            self.bucket[key].append(string)
        self.suffixes = np.array(sorted(self.bucket), np.uint64)

    def keys(self, buffer: np.ndarray, at: np.ndarray) -> np.ndarray:
        """A number for the block of bytes at each place."""
        words = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))
        if self.block <= 8:
            head = words[at] << np.uint64(64 - 8 * self.block)
            tail = head
        else:
            head, tail = words[at], words[at + self.block - 8]
        mixed = head * np.uint64(0x9E3779B97F4A7C15) + (tail ^ tail >> np.uint64(29)) * np.uint64(0xC2B2AE3D27D4EB4F)
        return mixed ^ mixed >> np.uint64(31)

    @staticmethod
    def slot(keys: np.ndarray) -> np.ndarray:
        return (keys & np.uint64((1 << SHIFT_BITS) - 1)).astype(np.int64)

    def search(self, buffer: np.ndarray, size: int) -> Iterator[tuple[int, int, int]]:
        """``(start, end, number)`` of each occurrence in the first ``size`` bytes; some padding follows them."""
        at = np.arange(0, max(size - self.view + 1, 0), STRIDE)
        until = np.minimum(at + STRIDE, size - self.view + 1)
        text = buffer.tobytes()
        while len(at):
            keys = self.keys(buffer, at + self.farthest)
            step = self.shift[self.slot(keys)]
            stay = np.flatnonzero(step == 0)
            if len(stay):
                near = stay[self.suffixes[np.minimum(np.searchsorted(self.suffixes, keys[stay]), len(self.suffixes) - 1)] == keys[stay]]
                for place, key in zip(at[near].tolist(), keys[near].tolist()):
                    for string, number in self.bucket[key]:
                        if text.startswith(string, place):
                            yield place, place + len(string), number
            at = at + np.maximum(step, 1)
            left = at < until
            at, until = at[left], until[left]


class Windows:
    """The windows of some benchmark items, with a matcher for each class of length."""

    def __init__(self, items: list[tuple[str, str]], window_words: int):
        data, starts, ends, before = separated_words(pa.array([text for _, text in items], pa.string()), WORDS)
        text, owners = data.tobytes(), defaultdict(set)
        for number, (first, last) in enumerate(zip(before[:-1].tolist(), before[1:].tolist())):
            for word in range(first, max(last - window_words, first) + 1 if last > first else first):
                owners[text[starts[word]:ends[min(word + window_words, last) - 1]]].add(number)
        self.items = [item for item, _ in items]
        self.owners = list(owners.values())
        classes = defaultdict(list)
        for number, string in enumerate(owners):
            classes[len(string).bit_length()].append((string, number))
        self.matchers = [Matcher(strings) for strings in classes.values()]

    def find(self, column: pa.Array) -> pa.StructArray:
        """For each text its number of words, the runs of words inside occurrences, and the items that occur."""
        data, starts, ends, before = separated_words(column, WORDS)
        padded = np.concatenate((data, np.full(LONGEST_BLOCK + 8, 32, np.uint8)))
        found = [m for matcher in self.matchers for m in matcher.search(padded, len(data))
                 if (m[0] == 0 or data[m[0] - 1] in (32, 10)) and data[m[1]] in (32, 10)]
        inside, items = np.zeros(len(starts) + 1, np.int64), defaultdict(set)
        if found:
            place, end, number = np.array(found).T
            first, last = np.searchsorted(starts, place), np.searchsorted(starts, end)
            np.add.at(inside, first, 1)
            np.add.at(inside, last, -1)
            for text, string in set(zip((np.searchsorted(before, first, "right") - 1).tolist(), number.tolist())):
                items[text] |= self.owners[string]
        hit = np.cumsum(inside)[:-1] > 0
        breaks = np.zeros(len(starts) + 1, bool)
        breaks[before] = True
        opens = np.flatnonzero(hit & (breaks[:-1] | ~np.concatenate(([False], hit[:-1]))))
        closes = np.flatnonzero(hit & (breaks[1:] | ~np.concatenate((hit[1:], [False])))) + 1
        text = np.searchsorted(before, opens, "right") - 1
        run = pa.StructArray.from_arrays([pa.array(x.astype(np.int32)) for x in (opens - before[text], closes - before[text])], ["first", "end"])
        offsets = pa.array(np.searchsorted(text, np.arange(len(column) + 1)).astype(np.int32))
        named = pa.array([sorted({self.items[i] for i in items[t]} - {None}) if t in items else [] for t in range(len(column))], pa.list_(pa.string()))
        return pa.StructArray.from_arrays([pa.array(np.diff(before)), pa.ListArray.from_arrays(offsets, run), named], ["words", "runs", "items"])


FOUND = "struct<words: long, runs: array<struct<first: int, end: int>>, items: array<string>>"


def _finder(spark: SparkSession, items: list[tuple[str, str]], window_words: int):
    windows = spark.sparkContext.broadcast(Windows(items, window_words))

    return F.arrow_udf(in_parts(lambda texts: windows.value.find(texts)), FOUND)


def find_passages(docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS, text_column: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), ``n_words``, ``n_hit`` and ``items`` (sorted ids of the items that occur).

    Words are runs of letters and digits after lower-casing A-Z. A word is hit if it lies in an occurrence of any
    ``window_words`` consecutive words of an item, or of a whole item that is shorter. Null and empty texts have no
    words. Items without words never occur, and an item without an id marks words but is not listed. ``benchmark``
    has columns ``item_id`` and ``text``; it is searched for in passes of limited size, however large it is.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), F.coalesce("text", F.lit("")).alias("text"))
    passes = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // PASS_BYTES + 1
    rows = docs.select(F.struct("*").alias("row"), F.array().cast(f"array<{FOUND}>").alias("found"))
    for number in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == number).collect()
        find = _finder(docs.sparkSession, [tuple(item) for item in part] or [("", "")], window_words)
        rows = rows.select("row", F.concat("found", F.array(find(F.col("row")[text_column].cast("string")))).alias("found"))
        if number + 1 < passes:
            rows = durable(rows)
    return rows.select("row", F.col("found")[0]["words"].alias("n_words"), _covered(F.flatten("found.runs")).alias("n_hit"),
                       F.array_sort(F.array_distinct(F.flatten("found.items"))).alias("items"))


def _covered(runs: Column) -> Column:
    """How many words lie in at least one of the runs."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("reach"))
    add = lambda s, run: F.struct(
        (s["words"] + F.greatest(F.lit(0), run["end"] - F.greatest(run["first"], s["reach"]))).alias("words"),
        F.greatest(s["reach"], run["end"]).alias("reach"))
    return F.aggregate(F.array_sort(runs), start, add, lambda s: s["words"])


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` without the documents that hold any passage of a benchmark item."""
    return find_passages(docs, benchmark, text_column=text_column).where("n_hit = 0").select("row.*")


def benchmark_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """For all ``documents``, the words and items of ``benchmark`` that occur in them."""
    benchmark = spark.read.parquet(f"{base_dir.rstrip('/')}/benchmark.parquet")
    found = find_passages(documents(spark, base_dir).select("doc_id", "text"), benchmark)
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
