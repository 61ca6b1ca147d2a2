"""Exact deduplication of a growing corpus against a minimal perfect hash of the texts already seen.

The history is kept as an index of digest buckets. Each bucket holds a minimal perfect hash over its distinct
SHA-256 digests; a slot stores the full digest, the id of the document that represents it, and how often it
occurred. Arriving documents look their digest up in one slot and compare all 32 bytes, so a digest outside the
history is never taken for a member; such newcomers are grouped among themselves.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.texts import LOWER_ASCII, documents, durable, flat_bytes, slices

#: Distinct digests that one bucket of the index holds on average; a bucket is built in one task's memory.
BUCKET_DIGESTS = 20_000

INDEX = "bucket int, levels binary, sizes array<int>, digests binary, winners binary, counts binary"


class PerfectHash:
    """Minimal perfect hash over distinct 32-byte digests.

    Every level is a bit array. A digest takes its position there if no other digest of that level wants it; the
    rest go on to the next level. The number of set bits before a digest's bit is its slot.
    """

    def __init__(self, levels: list[np.ndarray]):
        self.levels = levels
        self.before = [np.cumsum(level) - level for level in levels]
        self.first = np.cumsum([0, *(int(level.sum()) for level in levels)])

    @staticmethod
    def position(words: np.ndarray, level: int, size: int) -> np.ndarray:
        odd = np.uint64(2 * level + 1)
        mixed = words[:, level % 4] * odd + (words[:, (level + 1) % 4] >> np.uint64(level // 4 % 32)) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed ^ mixed >> np.uint64(32)) % np.uint64(size)

    @classmethod
    def build(cls, words: np.ndarray) -> PerfectHash:
        levels = []
        while len(words):
            size = len(words) * 3 // 2 + 1
            wanted = cls.position(words, len(levels), size)
            alone = np.bincount(wanted.astype(np.int64), minlength=size) == 1
            levels.append(alone)
            words = words[~alone[wanted]]
        return cls(levels)

    def slots(self, words: np.ndarray) -> np.ndarray:
        """The slot of each digest; -1 where no level has its bit. A digest outside the set may get any slot."""
        found = np.full(len(words), -1)
        open_ = np.arange(len(words))
        for number, level in enumerate(self.levels):
            wanted = self.position(words[open_], number, len(level)).astype(np.int64)
            hit = level[wanted]
            found[open_[hit]] = self.first[number] + self.before[number][wanted[hit]]
            open_ = open_[~hit]
        return found


def _words(digests: pa.Array) -> np.ndarray:
    return np.frombuffer(flat_bytes(digests)[0].tobytes(), np.uint64).reshape(-1, 4)


def _numbers(column: pa.ChunkedArray, missing: int) -> np.ndarray:
    return column.combine_chunks().fill_null(missing).to_numpy(zero_copy_only=False)


#: Stands for a missing id inside the index, where it loses against every real one.
NO_ID = np.iinfo(np.int64).min


def text_digests(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id`` and ``digest``: the SHA-256 of each whole text after lower-casing A-Z; null counts as empty."""

    def digest(batches):
        for part in slices(batches, "text"):
            data, offsets = flat_bytes(part.column("text"))
            text, ends = memoryview(data.tobytes().translate(LOWER_ASCII)), offsets.tolist()
            digests = [sha256(text[a:b]).digest() for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(digests, pa.binary())], ["doc_id", "digest"])

    narrow = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return narrow.mapInArrow(digest, "doc_id long, digest binary")


def _by_digest(digests: DataFrame, buckets: int) -> DataFrame:
    """One row per distinct digest with its largest id and its count, combined before the shuffle."""
    bucket = F.pmod(F.xxhash64("digest"), F.lit(buckets)).cast("int").alias("bucket")
    return digests.groupBy("digest").agg(F.max("doc_id").alias("winner"), F.count(F.lit(1)).alias("n")).select(bucket, "*")


def build_index(digests: DataFrame, buckets: int) -> DataFrame:
    """The perfect-hash index of all distinct digests, one row per bucket."""

    def build(table: pa.Table) -> pa.Table:
        words = _words(table["digest"].combine_chunks())
        perfect = PerfectHash.build(words)
        order = np.empty(len(words), np.int64)
        order[perfect.slots(words)] = np.arange(len(words))
        row = {
            "bucket": table["bucket"][0].as_py(), "levels": np.packbits(np.concatenate(perfect.levels)).tobytes(),
            "sizes": [len(level) for level in perfect.levels], "digests": words[order].tobytes(),
            "winners": _numbers(table["winner"], NO_ID)[order].tobytes(), "counts": _numbers(table["n"], 0)[order].tobytes(),
        }
        schema = pa.schema([("bucket", pa.int32()), ("levels", pa.binary()), ("sizes", pa.list_(pa.int32())),
                            ("digests", pa.binary()), ("winners", pa.binary()), ("counts", pa.binary())])
        return pa.Table.from_pylist([row], schema)

    return _by_digest(digests, buckets).groupBy("bucket").applyInArrow(build, INDEX)


def merge_arrivals(index: DataFrame, digests: DataFrame, buckets: int) -> DataFrame:
    """Groups of equal texts over history and arrivals: ``digest``, ``keep_id`` (largest id) and ``group_size``."""

    def merge(history: pa.Table, arrivals: pa.Table) -> pa.Table:
        known, winners, counts = np.zeros((0, 4), np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        new, new_winners = _words(arrivals["digest"].combine_chunks()), _numbers(arrivals["winner"], NO_ID)
        new_counts, member = _numbers(arrivals["n"], 0), np.zeros(len(new), bool)
        if len(history):
            row = history.to_pylist()[0]
            bits = np.unpackbits(np.frombuffer(row["levels"], np.uint8)).astype(bool)
            perfect = PerfectHash(np.split(bits[:sum(row["sizes"])], np.cumsum(row["sizes"])[:-1]))
            known = np.frombuffer(row["digests"], np.uint64).reshape(-1, 4)
            winners, counts = (np.frombuffer(row[k], np.int64).copy() for k in ("winners", "counts"))
            slots = perfect.slots(new)
            member = (slots >= 0) & (known[slots] == new).all(axis=1)
            winners[slots[member]] = np.maximum(winners[slots[member]], new_winners[member])
            counts[slots[member]] += new_counts[member]
        digests = np.concatenate([known, new[~member]])
        ids = np.concatenate([winners, new_winners[~member]])
        return pa.table({
            "digest": pa.array([d.tobytes() for d in digests], pa.binary()), "keep_id": pa.array(ids, mask=ids == NO_ID),
            "group_size": np.concatenate([counts, new_counts[~member]])})

    arrived = _by_digest(digests, buckets)
    return index.groupBy("bucket").cogroup(arrived.groupBy("bucket")).applyInArrow(
        merge, "digest binary, keep_id long, group_size long")


def exact_duplicates(docs: DataFrame, history: DataFrame | None = None, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """For every document of ``docs`` and ``history``: the document of equal text that stays.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. The largest id of a group stays.
    Without ``history``, the older half of the documents (ids up to the median) serves as it. Rows that share id
    and text are one document repeated, and are all marked alike. A missing id never wins against a real one; a
    group without any id has a null ``keep_id``, and its rows are kept. Columns: ``doc_id``, ``keep_id``,
    ``group_size``, ``kept``, ``text_sha256``. An empty table gives an empty result.
    """
    if history is None:
        digests = durable(text_digests(docs, id_column, text_column))
        middle = digests.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
        old = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
        seen, arrived = digests.where(old), digests.where(~old)
    else:
        seen, arrived = (durable(text_digests(d, id_column, text_column)) for d in (history, docs))
        digests = seen.unionByName(arrived)
    buckets = digests.count() // BUCKET_DIGESTS + 1
    groups = merge_arrivals(build_index(seen, buckets), arrived, buckets)
    return digests.join(groups, "digest").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def equal_text_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays, for all ``documents``."""
    return exact_duplicates(documents(spark, base_dir))
