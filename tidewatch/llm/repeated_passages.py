"""Removes passages of a given length that occur anywhere else in the corpus, found as a suffix array finds them.

The suffixes are never all held at once. A difference cover picks a few places in each period, such that any two
equal passages have a place in common; only where the text at such a place repeats can a passage begin that
repeats. The remaining suffixes are dealt into buckets by their least piece of text, equal ones together, and sorted
one set of buckets after another, so memory and disk hold only a part of them at any time. Each distinct text is
searched once, and a text held by several rows repeats throughout.

Passages can be counted in words, too: fifty short words take less than the bytes of a passage that is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.texts import PrefixHash, documents, durable, flat_bytes, in_parts, separated_words, slices, word_table

PASSAGE_BYTES = 400
#: Any difference modulo ``PERIOD`` is one between two places of the cover: these starts, doubled again and again.
PERIOD = 273
COVER = np.array(sorted({start * 2 ** times % PERIOD for start in (1, 91, 117) for times in range(12)}))
#: Sets of suffix buckets that are sorted one after another.
ROUNDS = 6
#: Bytes of text whose suffixes make up one bucket on average.
BUCKET_BYTES = 24 << 20
#: Length of the pieces whose least one decides the bucket.
PIECE = 16
#: One in so many texts is looked at for common pieces.
SAMPLED = 3000

PASSAGE_WORDS = 50
#: Words of the pieces whose least one decides the bucket of a passage counted in words.
PIECE_WORDS = 35
WORD = r"[^\x20\x09-\x0D]+"
WORDS = word_table(bytes(b for b in range(256) if b != 32 and not 9 <= b <= 13))

RUNS = "array<struct<first: int, n: int>>"


@contextmanager
def _shuffles_removed(spark: SparkSession):
    """Within this block Spark deletes the shuffle files of each query as soon as it has ended."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _expand(firsts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers of runs that begin at ``firsts``."""
    return np.arange(counts.sum()) + np.repeat(firsts - (np.cumsum(counts) - counts), counts)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of ``width`` values from each place on."""
    blocks = np.concatenate((values, np.full(-len(values) % width + width, np.iinfo(values.dtype).max))).reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    back = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:len(values)], back[width - 1:width - 1 + len(values)])


def _among(values: np.ndarray, members: np.ndarray) -> np.ndarray:
    """Which hashes are among the sorted ``members``; a table of their first bits settles most of them."""
    if not len(members):
        return np.zeros(len(values), bool)
    table = np.zeros(1 << 22, bool)
    table[members >> np.uint64(42)] = True
    found = table[values >> np.uint64(42)]
    at = np.flatnonzero(found)
    found[at] = members[np.minimum(np.searchsorted(members, values[at]), len(members) - 1)] == values[at]
    return found


def _run_starts(*changes: np.ndarray) -> np.ndarray:
    """Where runs begin, given what changes from each entry to the next; the first array has one value an entry."""
    entries, *changes = changes
    return np.flatnonzero(np.concatenate((np.ones(min(len(entries), 1), bool), reduce(np.logical_or, changes))))


def _scattered(hashes: np.ndarray) -> np.ndarray:
    return hashes * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(24)


class Dealer:
    """Hashes the strings of one task and deals them into buckets, as runs of consecutive numbers.

    A string seen to repeat within the task goes to its bucket once, however often it occurs, and its places are given
    as found (runs of negative size, without strings). ``common`` pieces decide no bucket, so that texts which share
    them do not meet in one. Only those buckets are given whose turn it is.
    """

    def __init__(self, length: int, buckets: int, common: np.ndarray, turn: int = 0, turns: int = 1):
        self.length, self.buckets, self.common, self.turn, self.turns = length, buckets, common, turn, turns
        self.known = np.zeros(0, np.uint64)

    def _spread(self, hashed: PrefixHash, size: int, places: np.ndarray) -> np.ndarray:
        """A number for each string that decides its bucket: mostly the same for neighbours, always for equal strings."""
        every = np.arange(size - PIECE + 1)
        pieces = hashed.between(every, every + PIECE)
        none = np.iinfo(np.uint64).max
        pieces[_among(pieces, self.common)] = none
        least = _least(pieces, self.length - PIECE + 1)[places]
        alone = np.flatnonzero(least == none)
        least[alone] = hashed.between(places[alone], places[alone] + self.length)
        return _scattered(least)

    def deal(self, texts: pa.Array, keys: np.ndarray, numbers: np.ndarray, of: np.ndarray, places: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The strings at ``places``; ``of`` is the text of each place."""
        if not len(places):
            return
        data, _ = flat_bytes(texts)
        hashed = PrefixHash(data)
        spread = self._spread(hashed, len(data), places)
        mine = np.flatnonzero(spread % np.uint64(self.turns) == self.turn)
        yield from self.send(keys, numbers[mine], of[mine], hashed.between(places[mine], places[mine] + self.length), spread[mine])

    def send(self, keys: np.ndarray, numbers: np.ndarray, of: np.ndarray, strings: np.ndarray, spread: np.ndarray) -> Iterator[pa.RecordBatch]:
        """The hashes ``strings``, each in the bucket that its ``spread`` gives."""
        bucket = (spread // np.uint64(self.turns) % np.uint64(self.buckets)).astype(np.int64)
        ordered = np.sort(strings)
        known = _among(strings, self.known)
        again = known | _among(strings, ordered[1:][ordered[1:] == ordered[:-1]])
        fresh = np.flatnonzero(again & ~known)
        values, at = np.unique(strings[fresh], return_index=True)
        self.known = np.sort(np.concatenate((self.known, values)), kind="stable")
        fresh = fresh[at][np.argsort(bucket[fresh[at]], kind="stable")]

        once, found = np.flatnonzero(~again), np.flatnonzero(again)
        gap = lambda i: (of[i][1:] != of[i][:-1]) | (numbers[i][1:] != numbers[i][:-1] + 1)
        first = _run_starts(once, gap(once), bucket[once][1:] != bucket[once][:-1])
        size = np.diff(np.append(first, len(once)))
        order = np.argsort(bucket[once[first]], kind="stable")
        first, size = first[order], size[order]
        run, sent = once[first], strings[once[_expand(first, size)]].tobytes()
        filled = np.concatenate(([0], np.cumsum(size))) * 8
        ends, fresh_ends = (np.searchsorted(bucket[i], np.arange(self.buckets + 1)).tolist() for i in (run, fresh))
        rows = [(number, keys[of[run[a:b]]], numbers[run[a:b]], size[a:b], sent[filled[a]:filled[b]], strings[fresh[c:d]])
                for number, (a, b, c, d) in enumerate(zip(ends, ends[1:], fresh_ends, fresh_ends[1:])) if b > a or d > c]
        if len(found):
            first = _run_starts(found, gap(found))
            run = found[first]
            rows.append((int(keys[of[run[0]]]) % self.buckets, keys[of[run]], numbers[run], -np.diff(np.append(first, len(found))), b"", strings[:0]))
        if rows:
            number, key, start, size, sent, repeated = zip(*rows)
            binary = [[k.tobytes() for k in key], [n.astype(np.int32).tobytes() for n in start], [n.astype(np.int32).tobytes() for n in size],
                      sent, [s.tobytes() for s in repeated]]
            yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), *(pa.array(c, pa.binary()) for c in binary)], DEALT_NAMES)


DEALT_NAMES = ["bucket", "keys", "firsts", "sizes", "strings", "repeated"]
DEALT = "bucket int, keys binary, firsts binary, sizes binary, strings binary, repeated binary"


def _repeated(bucket: pa.Table) -> pa.Table:
    """Runs of numbers, for each key, whose strings occur more than once in the bucket or were found before."""
    keys, firsts, sizes, strings, repeated = (np.frombuffer(b"".join(bucket[name].to_pylist()), kind) for name, kind in
                                              zip(DEALT_NAMES[1:], (np.int64, np.int32, np.int32, np.uint64, np.uint64)))
    found = sizes < 0
    found_runs = keys[found], firsts[found], -sizes[found]
    keys, firsts, sizes = keys[~found], firsts[~found], sizes[~found]
    every = np.concatenate((strings, repeated))
    order = np.argsort(every)
    same = np.concatenate(([False], every[order][1:] == every[order][:-1], [False]))
    again = np.zeros(len(every), bool)
    again[order] = same[:-1] | same[1:]
    again = again[:len(strings)]
    inner = np.zeros(len(strings) + 1, bool)
    inner[np.cumsum(sizes) - sizes] = True
    starts = np.flatnonzero(again & (inner[:-1] | ~np.concatenate(([False], again[:-1]))))
    inner[-1] = True
    ends = np.flatnonzero(again & (inner[1:] | ~np.concatenate((again[1:], [False])))) + 1
    run = np.searchsorted(np.cumsum(sizes), starts, "right")
    number = firsts[run] + starts - (np.cumsum(sizes) - sizes)[run]
    key, number, size = (np.concatenate(pair) for pair in zip((keys[run], number, ends - starts), found_runs))
    order = np.lexsort((number, key))
    key, number, size = key[order], number[order], size[order]
    first = _run_starts(key, key[1:] != key[:-1])
    runs = pa.StructArray.from_arrays([pa.array(number.astype(np.int32)), pa.array(size.astype(np.int32))], ["first", "n"])
    return pa.table({"key": key[first], "runs": pa.ListArray.from_arrays(pa.array(np.append(first, len(key)).astype(np.int32)), runs)})


def _common_pieces(texts: DataFrame) -> np.ndarray:
    """Hashes of the pieces found in so many texts that the strings around them would overfill a bucket.

    They are estimated from a sample, as they only balance the buckets and change no result.
    """

    def pieces(batches):
        for part in slices(batches, "text"):
            data, offsets = flat_bytes(part.column("text"))
            hashed = PrefixHash(data)
            for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                every = np.arange(a, b - PIECE + 1)
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(hashed.between(every, every + PIECE)).view(np.int64))], ["piece"])

    sample = texts.where(F.pmod("key", F.lit(SAMPLED)) == 0).select("text").mapInArrow(pieces, "piece long")
    common = sample.groupBy("piece").count().where(F.col("count") * SAMPLED * PASSAGE_BYTES > BUCKET_BYTES).select("piece").toArrow()
    return np.sort(common["piece"].to_numpy().view(np.uint64))


def _cover_places(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many places of the cover leave room for a comparison in texts of these lengths, and all such places."""
    room = np.maximum(lengths - (PASSAGE_BYTES - PERIOD), 0)
    counts = room // PERIOD * len(COVER) + np.searchsorted(COVER, room % PERIOD)
    number = _expand(np.zeros(len(lengths), np.int64), counts)
    return counts, number // len(COVER) * PERIOD + COVER[number % len(COVER)]


def _repeated_cover(texts: DataFrame, buckets: int, common: np.ndarray) -> DataFrame:
    """For each text (``key``) the numbers of its cover places whose following text occurs elsewhere, too."""

    def deal(batches):
        dealer = Dealer(PASSAGE_BYTES - PERIOD + 1, buckets, common)
        for part in slices(batches, "text"):
            keys, (_, offsets) = part.column("key").to_numpy(), flat_bytes(part.column("text"))
            counts, places = _cover_places(np.diff(offsets))
            of = np.repeat(np.arange(len(keys)), counts)
            numbers = _expand(np.zeros(len(keys), np.int64), counts)
            yield from dealer.deal(part.column("text"), keys, numbers, of, places + offsets[of])

    return texts.select("key", "text").mapInArrow(deal, DEALT).groupBy("bucket").applyInArrow(_repeated, f"key long, runs {RUNS}")


def _marked(size: int, firsts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    marks = np.zeros(size + 1, np.int32)
    np.add.at(marks, firsts, 1)
    np.add.at(marks, ends, -1)
    return np.cumsum(marks)[:-1] > 0


def _runs(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first number and size of all runs of a column."""
    counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = column.flatten()
    return np.repeat(np.arange(len(column)), counts), flat.field("first").to_numpy().astype(np.int64), flat.field("n").to_numpy().astype(np.int64)


def _repeated_passages(suspects: DataFrame, buckets: int, common: np.ndarray, turn: int) -> DataFrame:
    """For each text the places of one set of buckets where a passage begins that occurs elsewhere, too."""

    def deal(batches):
        dealer = Dealer(PASSAGE_BYTES, buckets, common, turn, ROUNDS)
        for part in slices(batches, "text"):
            keys, (data, offsets) = part.column("key").to_numpy(), flat_bytes(part.column("text"))
            row, first, n = _runs(part.column("runs"))
            number, row = _expand(first, n), np.repeat(row, n)
            place = offsets[row] + number // len(COVER) * PERIOD + COVER[number % len(COVER)]
            may_start = _marked(len(data), np.maximum(place - PERIOD + 1, offsets[row]), place + 1)
            places = np.flatnonzero(may_start)
            of = np.searchsorted(offsets, places, "right") - 1
            fits = places + PASSAGE_BYTES <= offsets[of + 1]
            places, of = places[fits], of[fits]
            yield from dealer.deal(part.column("text"), keys, places - offsets[of], of, places)

    return suspects.mapInArrow(deal, DEALT).groupBy("bucket").applyInArrow(_repeated, f"key long, runs {RUNS}")


def _by_text(runs: DataFrame) -> DataFrame:
    return runs.groupBy("key").agg(F.flatten(F.collect_list("runs")).alias("runs"))


def _words_within(runs: pa.Array) -> pa.Array:
    """How many words of each text lie in the passages that begin at ``runs``."""
    row, first, n = _runs(runs)
    order = np.lexsort((first, row))
    start = (row << 32) + first
    start, end = start[order], (start + n + PASSAGE_WORDS - 1)[order]
    reached = np.concatenate(([0], np.maximum.accumulate(end)))[:-1]
    return pa.array(np.bincount(row[order], np.maximum(end - np.maximum(start, reached), 0), len(runs)).astype(np.int64))


def repeated_words(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``key`` (xxhash64 of a text) and ``n_words``: its words in passages of ``PASSAGE_WORDS`` that start elsewhere, too.

    Words are separated by white space, and A-Z count as a-z. A passage may repeat in the same text or in any other;
    copies of a text are repeats of each other. Texts without such passages, null ones among them, have no row.
    """
    text = F.col(text_column).cast("string")
    long = docs.select(F.xxhash64(text).alias("key"), text.alias("text")).where(F.octet_length("text") >= 2 * PASSAGE_WORDS - 1)
    texts = long.groupBy("key").agg(F.first("text").alias("text"), F.count("*").alias("copies"))

    def deal(batches):
        dealer = Dealer(0, buckets, np.zeros(0, np.uint64))
        for part in slices(batches, "text"):
            data, starts, ends, before = separated_words(part.column("text"), WORDS)
            counts = np.maximum(np.diff(before) - (PASSAGE_WORDS - 1), 0)
            if counts.any():
                of, at = np.repeat(np.arange(len(counts)), counts), _expand(before[:-1], counts)
                hashed = PrefixHash(data)
                pieces = hashed.between(starts[:1 - PIECE_WORDS], ends[PIECE_WORDS - 1:])
                spread = _scattered(_least(pieces, PASSAGE_WORDS - PIECE_WORDS + 1)[at])
                passages = hashed.between(starts[at], ends[at + PASSAGE_WORDS - 1])
                yield from dealer.send(part.column("key").to_numpy(), at - before[of], of, passages, spread)

    with _shuffles_removed(docs.sparkSession):
        buckets = (long.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BUCKET_BYTES + 1
        runs = texts.select("key", "text").mapInArrow(deal, DEALT).groupBy("bucket").applyInArrow(
            _repeated, f"key long, runs {RUNS}")
        found = durable(_by_text(runs).select("key", F.arrow_udf(_words_within, "long")("runs").alias("n_words")))
    copied = texts.where("copies > 1").select("key", F.regexp_count("text", F.lit(WORD)).cast("long").alias("n_words"))
    return found.unionAll(copied.where(F.col("n_words") >= PASSAGE_WORDS)).groupBy("key").agg(F.max("n_words").alias("n_words"))


def _kept(texts: pa.Array, runs: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each text its bytes, which of them to remove, and the bounds between kept and removed ones."""
    data, offsets = flat_bytes(texts)
    row, first, n = _runs(runs)
    gone = _marked(len(data), offsets[row] + first, offsets[row] + first + n + PASSAGE_BYTES - 1)
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        yield data[a:b], gone[a:b], np.flatnonzero(np.diff(np.concatenate(([False], gone[a:b], [False]))))


def mark_repeats(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), ``text`` and ``runs``: where passages begin that start elsewhere, too.

    A passage is ``PASSAGE_BYTES`` bytes of one text's UTF-8; it may repeat in the same text or in any other, also
    overlapping itself. Copies of a text are repeats of each other. Null counts as empty; texts shorter than a
    passage have no repeats. ``runs`` is null where there are none. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), text.alias("text"), F.xxhash64(text).alias("key"))
    long = rows.select("key", "text").where(F.octet_length("text") >= PASSAGE_BYTES)
    texts = long.groupBy("key").agg(F.first("text").alias("text"))
    lengths = long.groupBy("key").agg(F.count("*").alias("copies"), F.max(F.octet_length("text")).alias("length"))
    throughout = F.array(F.struct(F.lit(0).alias("first"), (F.col("length") - (PASSAGE_BYTES - 1)).alias("n")))
    with _shuffles_removed(docs.sparkSession):
        lengths = durable(lengths)
        size = lengths.agg(F.sum("length")).first()[0] or 0
        common = _common_pieces(texts)
        places = durable(_by_text(_repeated_cover(texts, size // BUCKET_BYTES + 1, common)))
        suspects = durable(texts.join(places, "key"))
        found = [durable(_repeated_passages(suspects, size // BUCKET_BYTES // ROUNDS + 1, common, turn)) for turn in range(ROUNDS)]
        found.append(lengths.where("copies > 1").select("key", throughout.alias("runs")))
    return rows.join(_by_text(reduce(DataFrame.unionAll, found)), "key", "left").select("row", "text", "runs")


def without_repeats(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with every repeated passage cut out of the texts; a character that is cut into is left out whole."""

    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        return pa.array([data[~gone].tobytes().decode("utf-8", "ignore") for data, gone, _ in _kept(texts, runs)], pa.string())

    marked = mark_repeats(docs, text_column).select("row", F.arrow_udf(in_parts(cut), "string")("text", "runs").alias("kept"))
    return marked.select(*[F.col("kept" if c == text_column else f"row.{c}").alias(c) for c in docs.columns])


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each of the ``documents`` without the passages that occur more than once.

    ``n_repeated_words`` tells how many of a document's words lie in passages of 50 words that occur more than once,
    though these may be too short to be removed.
    """

    def sum_up(texts: pa.Array, runs: pa.Array) -> pa.Array:
        rows = [{"n_bytes": len(data), "n_removed": int(gone.sum()), "n_spans": len(bounds) // 2, "kept_sha256": sha256(data[~gone]).hexdigest()}
                for data, gone, bounds in _kept(texts, runs)]
        return pa.array(rows, pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))

    kept = F.arrow_udf(in_parts(sum_up), "struct<n_bytes: long, n_removed: long, n_spans: long, kept_sha256: string>")
    docs = documents(spark, base_dir).select("doc_id", "text")
    words = repeated_words(docs)
    left = mark_repeats(docs).select("row.doc_id", kept("text", "runs").alias("kept"), F.xxhash64("text").alias("key"))
    return left.join(words, "key", "left").select("doc_id", "kept.*", F.coalesce("n_words", F.lit(0)).alias("n_repeated_words"))
