"""Balanced shards by consistent hashing with bounded loads.

Shards own virtual nodes on a ring; a document belongs to the next node clockwise of its hash. A shard takes no
more than its even part of all documents, and what overflows continues clockwise to the next shard with room. So
shard sizes differ by one row at most, while adding a shard leaves most documents where they are.

Only the number of documents in each of the ring's fixed cells comes to the driver. From these the overflow is
worked out for runs of documents at once, and every document finds its run by its rank within its cell.
"""

from __future__ import annotations

from collections import deque

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.texts import documents

SHARDS = 24
#: The ring is cut into this many equal cells (a power of two); virtual nodes stand on their borders.
CELL_BITS = 16
VIRTUAL_NODES = 128


def ring_owners(shards: int, virtual_nodes: int = VIRTUAL_NODES) -> np.ndarray:
    """The shard that owns each cell: that of the next virtual node clockwise. A shard's nodes depend on it alone."""
    cells = 1 << CELL_BITS
    node = np.full(cells, shards)
    for shard in range(shards):
        at = np.random.default_rng(shard).integers(0, cells, virtual_nodes)
        node[at] = np.minimum(node[at], shard)
    at = np.flatnonzero(node < shards)
    return node[at[np.searchsorted(at, np.arange(cells)) % len(at)]]


def place(counts: np.ndarray, shards: int) -> list[tuple[int, int, int, int, int]]:
    """Runs ``(cell, first rank, end rank, shard, first slot)`` that together hold each counted document once."""
    owners, total = ring_owners(shards).tolist(), int(counts.sum())
    room = [total // shards + (shard < total % shards) for shard in range(shards)]
    filled, runs, taken = [0] * shards, [], [0] * len(owners)

    def take(cell: int, shard: int, most: int) -> int:
        n = min(most, room[shard])
        if n:
            runs.append((cell, taken[cell], taken[cell] + n, shard, filled[shard]))
            room[shard], filled[shard], taken[cell] = room[shard] - n, filled[shard] + n, taken[cell] + n
        return n

    sizes = counts.tolist()
    for cell, owner in enumerate(owners):
        take(cell, owner, sizes[cell])
    waiting: deque[int] = deque()
    for lap in range(2):
        for cell, owner in enumerate(owners):
            if lap == 0 and taken[cell] < sizes[cell]:
                waiting.append(cell)
            while waiting and room[owner]:
                take(waiting[0], owner, sizes[waiting[0]] - taken[waiting[0]])
                if taken[waiting[0]] == sizes[waiting[0]]:
                    waiting.popleft()
    return runs


def shard_documents(docs: DataFrame, shards: int = SHARDS, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with ``shard`` (0 to ``shards`` - 1), ``slot`` (gapless from 0 within the shard) and ``home_shard``.

    Shards differ by one row at most. ``home_shard`` is the shard that would hold the row if there were no bound.
    Rows without an id are placed by their text. Repeated rows take slots of their own. Columns of ``docs`` with
    the names of the new ones are replaced. An empty table gives an empty result.
    """
    placed_by = F.when(F.col(id_column).isNotNull(), F.xxhash64(id_column)).otherwise(F.xxhash64(text_column))
    keyed = docs.select(F.struct("*").alias("row"), placed_by.alias("at"), F.crc32(text_column).alias("tie"))
    keyed = keyed.withColumn("cell", F.shiftrightunsigned("at", 64 - CELL_BITS).cast("int"))
    counts = np.zeros(1 << CELL_BITS, np.int64)
    for cell, n in keyed.groupBy("cell").count().collect():
        counts[cell] = n
    owners = ring_owners(shards)
    runs = docs.sparkSession.createDataFrame(
        [(*run, int(owners[run[0]])) for run in place(counts, shards)],
        "cell int, first long, end long, shard int, first_slot long, home_shard int")
    ranked = keyed.withColumn("rank", F.row_number().over(Window.partitionBy("cell").orderBy("at", "tie")) - 1)
    found = ranked.join(F.broadcast(runs), (ranked.cell == runs.cell) & (F.col("rank") >= F.col("first")) & (F.col("rank") < F.col("end")))
    new = {"shard": F.col("shard"), "slot": F.col("first_slot") + F.col("rank") - F.col("first"), "home_shard": F.col("home_shard")}
    return found.select(*[F.col("row")[c].alias(c) for c in docs.columns if c not in new], *[v.alias(k) for k, v in new.items()])


def balanced_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every one of the ``documents``, with row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    docs = documents(spark, base_dir).select(
        "doc_id", "text", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    return shard_documents(docs).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "home_shard")
