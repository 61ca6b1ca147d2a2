"""Mixing sources to target weights by Sainte-Lague apportionment of equal-token blocks.

Documents are dealt into random shards. Blocks of equally many words go to the sources by highest quotients, and a
source's blocks go to its shards in the same way, so every shard has an integer quota of blocks of each source. In
a shard the documents of a source lie in random order, and its quota is a run of blocks from a seeded start; a
quota above all of them begins another pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.texts import documents, durable

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: All words of the mix as a share of all words of the documents.
SHARE = 1.5
#: No source, and no document, is taken more often than this.
MOST_PASSES = 2
BLOCK_WORDS = 16


def word_count(text: Column) -> Column:
    """Number of words that ASCII white space separates; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with ``target``: its weight's part of the mix, within the limit of passes.

    What a source cannot take is shared among the others by weight, until none is above its limit.
    """
    every = Window.partitionBy()
    weights = F.array(*map(F.lit, WEIGHTS))
    order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = (sizes.withColumn("weight", F.get(weights, order % len(WEIGHTS)).cast("double"))
               .withColumn("limit", (F.col("source_size") * MOST_PASSES).cast("double"))
               .withColumn("level", F.col("limit") / F.col("weight"))
               .withColumn("mix", F.sum("source_size").over(every) * SHARE))
    up_to = Window.orderBy("level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    heavier = F.sum("weight").over(every) - F.sum("weight").over(up_to)
    full = F.sum("limit").over(up_to) + F.col("level") * heavier <= F.col("mix")
    filled = weighed.withColumn("full", full)
    left = F.col("mix") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0)).over(every)
    shares = F.sum(F.when(F.col("full"), 0).otherwise(F.col("weight"))).over(every)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.col("weight") * left / F.nullif(shares, F.lit(0)))
    return filled.withColumn("target", F.least(target, "limit")).select(*sizes.columns, "target")


def apportion(parties: DataFrame, group: list[str], party: str, weight: str, seats: str) -> DataFrame:
    """``parties`` with ``quota``: the seats of each group dealt to its parties by highest quotients weight / (2 s - 1).

    With n parties, all seats a divisor for n/2 seats fewer gives are certain, and none lies beyond those for n/2
    more. So only about two quotients for each party have to be ranked, however many the seats.
    """
    whole = Window.partitionBy(*group)
    n, total = F.count(F.lit(1)).over(whole), F.nullif(F.sum(weight).over(whole), F.lit(0))
    won = lambda seats_: F.coalesce(F.greatest(F.lit(0), F.floor(F.col(weight) * seats_ / total + 0.5)), F.lit(0)).cast("long")
    bounds = (parties.withColumn("certain", won(F.col(seats) - n / 2 - 0.001))
              .withColumn("possible", won(F.col(seats) + n / 2 + 0.001))
              .withColumn("open", F.col(seats) - F.sum("certain").over(whole)))
    marginal = F.when(F.col("possible") > F.col("certain"), F.sequence(F.col("certain") + 1, F.col("possible")))
    ranked = (bounds.select("*", F.explode_outer(marginal).alias("seat"))
              .withColumn("quotient", F.col(weight) / (2 * F.col("seat") - 1))
              .withColumn("place", F.row_number().over(whole.orderBy(F.col("quotient").desc_nulls_last(), party, "seat"))))
    got = F.count(F.when(F.col("seat").isNotNull() & (F.col("place") <= F.col("open")), 1))
    return ranked.groupBy(*parties.columns, "certain").agg(got.alias("got")).select(
        *parties.columns, (F.col("certain") + F.col("got")).alias("quota"))


def mix(docs: DataFrame, size: Column, id_column: str = "doc_id", source_column: str = "source", seed: int = 17) -> DataFrame:
    """How much of each document the mix takes: ``row`` (all columns of ``docs``), ``size``, ``source_size``,
    ``target``, ``taken`` (words, repeats counted) and ``copies`` (for taking whole documents only).

    Documents without a source form a source of their own, last in order. Empty documents take no words. Rows that
    repeat a document are further documents of equal text. ``docs`` must give the same rows when read again. An
    empty table gives an empty result.
    """
    shards = F.lit(int(docs.count() ** 0.5) + 1)
    order = F.xxhash64(F.lit(seed), F.col(id_column))
    cell = F.struct(F.col(source_column).alias("source"), F.pmod(order, shards).alias("shard"))
    rows = docs.select(F.struct("*").alias("row"), cell.alias("cell"), order.alias("order"), size.alias("size"))
    cells = durable(rows.groupBy("cell").agg(F.sum("size").alias("words")))
    sources = cells.groupBy("cell.source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sources).withColumn("blocks", F.round(F.sum("target").over(Window.partitionBy()) / BLOCK_WORDS))
    by_source = apportion(targets, [], "source", "target", "blocks").withColumnRenamed("quota", "source_blocks")
    parts = cells.select("cell", "words", "cell.shard", F.struct("cell.source").alias("of"))
    parts = parts.join(by_source.withColumn("of", F.struct("source")), "of")
    quotas = apportion(parts.select("cell", "shard", "words", "source", "source_size", "target", "source_blocks"),
                       ["source"], "shard", "words", "source_blocks")
    wanted = F.least(F.col("quota") * BLOCK_WORDS, F.col("words") * MOST_PASSES)
    passes = F.coalesce(F.floor(wanted / F.nullif("words", F.lit(0))), F.lit(0))
    start = BLOCK_WORDS * F.pmod(F.xxhash64(F.lit(seed), "cell"), F.greatest(F.lit(1), F.ceil(F.col("words") / BLOCK_WORDS)))
    quotas = quotas.select("cell", "source_size", "target", "words", passes.alias("passes"),
                           (wanted - passes * F.col("words")).alias("rest"), start.alias("start"))
    line = Window.partitionBy("cell").orderBy("order", "size").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    laid = rows.join(quotas, "cell").withColumn("end", F.sum("size").over(line))
    first = F.col("end") - F.col("size")
    runs = [(F.col("start") - turn, F.col("start") + F.col("rest") - turn) for turn in (F.lit(0), F.col("words"))]
    inside = sum(F.greatest(F.lit(0), F.least("end", b) - F.greatest(first, a)) for a, b in runs)
    middle = first + F.col("size") / 2
    again = F.when((middle >= runs[0][0]) & (middle < runs[0][1]) | (middle >= runs[1][0]) & (middle < runs[1][1]), 1).otherwise(0)
    return laid.select("row", "size", "source_size", "target", (F.col("passes") * F.col("size") + inside).cast("long").alias("taken"),
                       (F.col("passes") + again).cast("int").alias("copies"))


def mixed_documents(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """The mix itself: ``docs`` with each document repeated as often as the mix takes it, always whole."""
    mixed = mix(docs, word_count(F.col(text_column)))
    return mixed.select(F.explode(F.array_repeat("row", F.col("copies"))).alias("row")).select("row.*")


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each of the ``documents`` the mix takes."""
    sizes = durable(documents(spark, base_dir).select("doc_id", "source", word_count(F.col("text")).alias("words")))
    return mix(sizes, F.col("words")).select("row.doc_id", "size", "source_size", "target", "taken", "copies", "row.source")
