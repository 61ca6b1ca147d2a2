"""Near-duplicate texts by SimHash fingerprints and a Gray-order hierarchical index.

Fingerprints that differ in few bits agree on most blocks of bits. Each fingerprint therefore goes to one group for
every choice of blocks that may agree, and the group's shared blocks are the top node of its index. Below it the
fingerprints are sorted by Gray rank, which puts similar ones side by side; runs of neighbours form nodes that hold
the bits all their members share. A search adds up the differences from node to node and drops a node with all
that is below it once they exceed the limit.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidewatch.llm.components import components
from tidewatch.llm.texts import documents, durable, separated_words, slices, word_table

SHINGLE_WORDS = 3
MOST_BITS = 2
#: Fingerprints of an index group are cut into this many blocks more than may differ.
AGREEING_BLOCKS = 3
FANOUT = 8

#: Any byte but ASCII white space belongs to a word.
WORDS = word_table(bytes(b for b in range(255) if b not in b" \t\n\v\f\r"))


def simhash(column: pa.Array, shingle_words: int = SHINGLE_WORDS) -> np.ndarray:
    """64-bit fingerprints: a bit is set if it is set in over half the shingles' hashes; texts without words have 0."""
    data, starts, ends, before = separated_words(column, WORDS)
    prints = np.zeros(len(column), np.uint64)
    counts = np.diff(before)
    last = np.repeat(before[1:] - 1, counts)
    word = np.arange(len(starts))
    first = np.repeat(before[:-1], counts)
    whole = (word + shingle_words - 1 <= last) | (word == first)
    until = np.minimum(word + shingle_words - 1, last)[whole]
    text = data.tobytes()
    hashes = np.array([xxh64_intdigest(text[a:b], 42) for a, b in zip(starts[whole].tolist(), ends[until].tolist())], np.uint64)
    some = np.flatnonzero(counts)
    if len(some):
        shingles = np.maximum(counts[some] - shingle_words + 1, 1)
        at = np.cumsum(shingles) - shingles
        half = np.uint64(32)
        for bit in range(32):  # two counters of 32 bits in each sum
            total = np.add.reduceat(hashes >> np.uint64(bit) & np.uint64(0x0000000100000001), at)
            low, high = (total & np.uint64(0xFFFFFFFF)).astype(np.int64), (total >> half).astype(np.int64)
            prints[some] |= (2 * low > shingles).astype(np.uint64) << np.uint64(bit) | (2 * high > shingles).astype(np.uint64) << np.uint64(bit + 32)
    return prints


def fingerprints(docs: DataFrame, id_column: str, text_column: str, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``print`` (the fingerprint as a signed number) of every row."""

    def make(batches):
        for part in slices(batches, "text"):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(simhash(part.column("text"), shingle_words).view(np.int64))], ["doc_id", "print"])

    narrow = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"))
    return narrow.mapInArrow(make, "doc_id long, print long")


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the order in which neighbouring 64-bit values differ in one bit."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values ^ values >> np.uint64(shift)
    return values


def search(groups: np.ndarray, prints: np.ndarray, most_bits: int, at_once: int = 1 << 16) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions of one group (the first above the second) whose fingerprints differ in ``most_bits`` at most.

    Both arrays are sorted by group and Gray rank. Each level of the index joins up to ``FANOUT`` neighbours of one
    group; a node keeps only those shared bits that its parent does not have already.
    """
    every = np.full(len(prints), np.uint64(0xFFFFFFFFFFFFFFFF))
    levels = [(np.arange(len(prints) + 1), every, prints, groups)]
    while len(levels[-1][3]) > 1 and (levels[-1][3][1:] == levels[-1][3][:-1]).any():
        _, shared, pattern, group = levels[-1]
        new = np.concatenate(([True], group[1:] != group[:-1]))
        place = np.arange(len(group)) - np.maximum.accumulate(np.where(new, np.arange(len(group)), 0))
        first = np.flatnonzero(place % FANOUT == 0)
        ones, zeros = np.bitwise_and.reduceat(pattern & shared, first), np.bitwise_and.reduceat(~pattern & shared, first)
        levels.append((np.append(first, len(group)), ones | zeros, ones, group[first]))
    found: list[tuple[np.ndarray, np.ndarray]] = []
    top = levels[-1][3]
    root = np.searchsorted(top, groups) if len(levels) > 1 else np.arange(0)
    sizes = np.bincount(root, minlength=len(top)) if len(root) else np.zeros(0, int)
    asking = np.flatnonzero(sizes[root] > 1) if len(root) else np.arange(0)
    for start in range(0, len(asking), at_once):
        query = asking[start:start + at_once]
        node, differ = root[query], np.zeros(len(query), np.uint8)
        above = np.zeros(len(query), np.uint64)
        for depth in range(len(levels) - 1, -1, -1):
            children, shared, pattern, _ = levels[depth]
            differ = differ + np.bitwise_count((prints[query] ^ pattern[node]) & shared[node] & ~above)
            near = differ <= most_bits
            query, node, differ = query[near], node[near], differ[near]
            if depth:
                above = shared[node]
                counts = children[node + 1] - children[node]
                below = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                node = np.repeat(children[node], counts) + below
                query, differ, above = (np.repeat(x, counts) for x in (query, differ, above))
        found.append((query[query > node], node[query > node]))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.arange(0), np.arange(0))


def joined(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest position that each of ``size`` positions is linked to through the pairs."""
    label = np.arange(size)
    while True:
        lower = label.copy()
        np.minimum.at(lower, a, label[b])
        np.minimum.at(lower, b, label[a])
        lower = lower[lower]
        if (lower == label).all():
            return label
        label = lower


def near_links(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``print``) up to ``most_bits`` apart.

    A group gives at most one link for each of its members, not all its pairs.
    """
    blocks = most_bits + AGREEING_BLOCKS
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum(((1 << edges[i + 1]) - (1 << edges[i])) for i in chosen) for chosen in combinations(range(blocks), AGREEING_BLOCKS)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keyed = prints.select("print", F.posexplode(F.array(*map(F.lit, signed))).alias("choice", "mask"))
    keyed = keyed.select("choice", F.col("print").bitwiseAND(F.col("mask")).alias("shared"), "print")

    def link(choice: np.ndarray, shared: np.ndarray, values: np.ndarray) -> pa.RecordBatch:
        group = np.cumsum(np.concatenate(([0], (choice[1:] != choice[:-1]) | (shared[1:] != shared[:-1]))))
        order = np.lexsort((gray_rank(values), group))
        label = np.empty(len(values), np.int64)
        label[order] = order[joined(len(values), *search(group[order], values[order], most_bits))]
        moved = label != np.arange(len(values))
        return pa.RecordBatch.from_arrays([pa.array(values[moved].view(np.int64)), pa.array(values[label[moved]].view(np.int64))], ["a", "b"])

    def link_groups(batches):
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:  # sorted by group, so only the last group can go on in the next batch
            held = [np.concatenate((h, c.to_numpy())) for h, c in zip(held, batch.columns)]
            last = np.flatnonzero((held[0] != held[0][-1]) | (held[1] != held[1][-1])) if len(held[0]) else []
            if len(last):
                cut = last[-1] + 1
                yield link(held[0][:cut], held[1][:cut], held[2][:cut].view(np.uint64))
                held = [h[cut:] for h in held]
        if len(held[0]):
            yield link(held[0], held[1], held[2].view(np.uint64))

    dealt = keyed.repartition("choice", "shared").sortWithinPartitions("choice", "shared")
    return dealt.mapInArrow(link_groups, "a long, b long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row: the smallest id reachable through near texts.

    Two texts are near if their fingerprints differ in ``most_bits`` at most. Null and empty texts have fingerprint
    zero and are linked like any other. A missing id never names a group; where a group has no id at all its
    ``component_id`` is null. An empty table gives an empty result.
    """
    marked = durable(fingerprints(docs, id_column, text_column, shingle_words))
    distinct = durable(marked.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    linked = components(near_links(distinct.select("print"), most_bits))
    rooted = distinct.join(linked, distinct.print == linked.node, "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest, "root").select("print", "component_id")
    return marked.join(named, "print").select("doc_id", _hex(F.col("print")).alias("fingerprint"), "component_id")


def _hex(number: Column) -> Column:
    return F.lower(F.lpad(F.hex(number), 16, "0"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every one of the ``documents``."""
    return near_duplicates(documents(spark, base_dir))


def without_near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with only the smallest id of each group of near-duplicates. Rows without an id stay.

    Rows that repeat an id are the same document and stay or go together.
    """
    groups = near_duplicates(docs, id_column=id_column, text_column=text_column)
    dropped = groups.where("doc_id != component_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_column] == dropped["_dropped"], "left_anti")
