"""Shared helpers: Arrow text columns as flat byte arrays, and durable intermediate tables."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.session import checkpoint_root

#: Maps A-Z to a-z and leaves every other byte as it is; for ``bytes.translate``.
LOWER_ASCII = bytes(range(256)).lower()


def documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/documents.parquet")


def durable(frame: DataFrame) -> DataFrame:
    """``frame``, computed once into the shared checkpoint folder, so that lost executors cost no recomputation."""
    checkpoint_root(frame.sparkSession)
    return frame.checkpoint()


def flat_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts of a column in one UTF-8 byte array, and the offsets (one more than texts); null counts as empty."""
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    values = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[values.offset:values.offset + len(values) + 1]
    if offsets[0] == offsets[-1]:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, np.uint8)[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """The batches cut into runs of whole rows with about ``most_bytes`` of text each; a longer text stands alone."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, start, filled = [], 0, 0
        for row, length in enumerate(lengths.tolist()):
            if row > start and filled + length > most_bytes:
                ends.append((start, row))
                start, filled = row, 0
            filled += length
        if start < len(lengths):
            ends.append((start, len(lengths)))
        for first, last in ends:
            yield batch.slice(first, last - first)


def sums_between(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of ``values`` within each pair of neighbouring offsets."""
    total = np.concatenate(([0], np.cumsum(values, dtype=np.int64)))
    return total[offsets[1:]] - total[offsets[:-1]]


#: Ends each text in a byte array of words.
END = 10


def word_table(word_bytes: bytes) -> bytes:
    """For ``separated_words``: lower-cases A-Z, and makes a space of every byte that is not in ``word_bytes``."""
    table = bytearray(LOWER_ASCII[b] if b in word_bytes else 32 for b in range(256))
    table[0xFF] = END
    return bytes(table)


def separated_words(column: pa.Array, table: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The words of all texts in one byte array, with one space between them and ``END`` after each text.

    Also gives where each word starts and ends, and the number of words before each text (one entry more than
    texts). The byte 0xFF marks the ends of texts at first, as it never occurs in UTF-8.
    """
    values = pc.fill_null(column.cast(pa.large_binary()), b"")
    marked = pc.binary_join_element_wise(values, pa.scalar(b"", pa.large_binary()), pa.scalar(b"\xff", pa.large_binary()))
    data = np.frombuffer(flat_bytes(marked)[0].tobytes().translate(table), np.uint8)
    gap = (data == 32) | (data == END)
    again = np.zeros(len(data), bool)
    again[1:] = gap[:-1] & (data[1:] == 32)
    data, gap = data[~again], gap[~again]
    edges = np.flatnonzero(np.diff(np.concatenate(([True], gap))))
    starts, ends = edges[::2], edges[1::2]
    return data, starts, ends, np.concatenate(([0], np.searchsorted(starts, np.flatnonzero(data == END))))


class PrefixHash:
    """64-bit hashes of any stretch of a byte array, each in constant time, from sums of scrambled bytes times powers."""

    BASE = 0x9E3779B97F4A7C15
    _scrambled = np.random.default_rng(2).integers(1, 1 << 63, 256).astype(np.uint64)
    _powers = (np.ones(1, np.uint64), np.ones(1, np.uint64))

    def __init__(self, data: np.ndarray):
        if len(self._powers[0]) <= len(data):
            size = len(data) + 1
            PrefixHash._powers = tuple(
                np.multiply.accumulate(np.concatenate((np.ones(1, np.uint64), np.full(size - 1, base, np.uint64))))
                for base in (self.BASE, pow(self.BASE, -1, 1 << 64)))
        self.total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self._scrambled[data] * self._powers[0][:len(data)], dtype=np.uint64)))

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        plain = (self.total[ends] - self.total[starts]) * self._powers[1][starts]
        return (plain ^ plain >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)


def summed(parts: DataFrame) -> DataFrame:
    """``key`` and ``total``: the element-wise sum, as doubles, of the 32-bit floats in ``parts`` (``key`` int, ``part`` binary).

    Parts are added one by one as they arrive, so a task holds one sum for each of its keys, however many parts.
    """

    def add(batches):
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for key, part in zip(*(column.to_pylist() for column in batch.columns)):
                values = np.frombuffer(part, np.float32)
                totals[key] = totals[key] + values if key in totals else values.astype(np.float64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(totals), pa.int32()), pa.array([t.tobytes() for t in totals.values()], pa.binary())], ["key", "total"])

    return parts.select("key", "part").repartition("key").mapInArrow(add, "key int, total binary")


def drawn(id_column: str, parts: int, part: int) -> Column:
    """True for one of ``parts`` equal parts of the ids, dealt by checksum; false for a missing id."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % parts == part, F.lit(False))


def in_parts(function, most_bytes: int = 4 << 20):
    """``function`` over Arrow arrays, the first one texts, called with a few megabytes of text at a time."""

    def apply(*arrays: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays(list(arrays), [str(number) for number in range(len(arrays))])
        parts = [function(*part.columns) for part in slices([batch], "0", most_bytes)]
        return pa.concat_arrays(parts) if parts else function(*arrays)

    return apply
