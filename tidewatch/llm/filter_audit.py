"""How text filters act on each other, for every order in which they can be applied.

Each document fails some of the filters, and only the number of documents for each set of failed filters matters. So
the corpus comes down to 32 counts for each part, and these give the documents that any coalition of filters removes.
The step of an order removes what its filters up to there remove, less what those before it do. A filter's fair share
(its Shapley value) is the Hart-Mas-Colell potential of all filters less the potential without it.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.texts import documents, durable

FILTERS = "ABCDE"
COALITIONS = 1 << len(FILTERS)
#: Orders of all filters; a potential times this number is whole.
ORDERS = ["".join(order) for order in permutations(FILTERS)]
#: Filter E, by its place: the text is that of an earlier document.
COPY = FILTERS.index("E")

MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
SIGNS = "[#$%&*|]"


def failures(text: Column) -> Column:
    """A bit for each of the filters A to D that ``text`` fails: too short, too repetitive, too many capitals, special signs."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.char_length(text) - F.char_length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", ""))

    def failed(found: Column) -> Column:
        n = F.size(found)
        checks = (n < MIN_WORDS, 100 * F.size(F.array_distinct(found)) < MIN_DISTINCT_PERCENT * n,
                  100 * capitals > MAX_CAPITALS_PERCENT * F.char_length(text), text.rlike(SIGNS))
        return sum(F.when(check, 1 << place).otherwise(0) for place, check in enumerate(checks))

    return F.transform(F.array(words), failed)[0]  # the words are split once


def failure_counts(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """``part``, ``failed`` (a bit for each failed filter), and how many documents that is, good ones, and toxic ones.

    Texts are compared by their SHA-256. A document fails E if an equal text has a smaller ``doc_id``; rows with the
    same smallest id all pass, and so do rows without an id. Null texts count as empty, null parts as an empty name.
    Of several labels for a document, any that is set counts.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    checked = durable(docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
                                  F.sha2(text, 256).alias("digest"), failures(text).alias("failed")))
    first = checked.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null").withColumn("first", F.lit(True))
    marks = labels.where("doc_id is not null").groupBy("doc_id").agg(
        *[F.max(F.coalesce(F.col(c) == 1, F.lit(False)).cast("int")).alias(c) for c in ("quality", "toxic")])
    copy = F.when(F.col("doc_id").isNotNull() & F.col("first").isNull(), 1 << COPY).otherwise(0)
    known = checked.join(marks, "doc_id", "left").join(first, ["digest", "doc_id"], "left")
    return known.groupBy("part", (F.col("failed") + copy).alias("failed")).agg(
        F.count("*").alias("documents"), F.sum(F.coalesce("quality", F.lit(0))).alias("good"), F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic"))


def _potential(removed: Column) -> Column:
    """The potential of every coalition (an array by coalition), times the number of orders."""
    members = [[i for i in range(len(FILTERS)) if coalition >> i & 1] for coalition in range(COALITIONS)]
    rest = F.array(*[F.array(*[F.lit(coalition ^ 1 << i) for i in inside]).cast("array<int>") for coalition, inside in enumerate(members) if inside])

    def extend(known: Column, without: Column) -> Column:
        own = removed[F.size(known)] * len(ORDERS)
        smaller = F.aggregate(without, F.lit(0).cast("long"), lambda total, coalition: total + known[coalition])
        return F.concat(known, F.array(F.expr("cast(0 as long)") + F.floor((own + smaller) / F.size(without)).cast("long")))

    return F.aggregate(rest, F.array(F.lit(0).cast("long")), extend)


def audit(counts: DataFrame) -> DataFrame:
    """For each part, each order of the filters and each step, what the step's filter does there (see ``filter_interactions``)."""
    removed = {c: F.array(*[F.sum(F.when(F.col("failed").bitwiseAND(F.lit(coalition)) != 0, F.col(c)).otherwise(0)) for coalition in range(COALITIONS)])
               for c in ("documents", "good", "toxic")}
    parts = counts.groupBy("part").agg(F.sum("documents").alias("n"), *[v.alias(c) for c, v in removed.items()])
    parts = parts.withColumn("potential", _potential(F.col("documents")))
    steps = parts.withColumn("filter_order", F.explode(F.lit(ORDERS))).withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS)))))

    def coalition(letters: Column) -> Column:
        return reduce(Column.__add__, [F.when(F.contains(letters, F.lit(letter)), 1 << i).otherwise(0) for i, letter in enumerate(FILTERS)])

    before, upto = (coalition(F.substring("filter_order", F.lit(1), F.col("step") - less)) for less in (1, 0))
    steps = steps.withColumns({"before": before, "upto": upto}).withColumn("own", F.col("upto") - F.col("before"))
    of = lambda kind, place: F.col(kind)[place]
    gone = of("documents", F.col("upto")) - of("documents", F.col("before"))
    every, others = F.lit(COALITIONS - 1), F.lit(COALITIONS - 1) - F.col("own")
    return steps.select(
        "part", "filter_order", "step", (F.col("n") - of("documents", F.col("upto"))).alias("kept"), gone.alias("removed"),
        (of("documents", F.col("own")) - gone).alias("redundant"), (of("documents", every) - of("documents", others)).alias("unique_fails"),
        *[(of(kind, F.col("upto")) - of(kind, F.col("before"))).alias(f"{kind}_lost") for kind in ("good", "toxic")],
        (of("potential", every) - of("potential", others)).alias("shapley"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each source of ``documents``, each order of the five filters and each step: documents kept and removed there.

    Also those that fail the step's filter but had been removed before (``redundant``), those that fail no other
    (``unique_fails``), labelled good and toxic documents removed in this step, and what the filter removes over all
    orders together (``shapley``).
    """
    labels = spark.read.parquet(f"{base_dir.rstrip('/')}/labels.parquet")
    return audit(failure_counts(documents(spark, base_dir), labels))


#: The same, counted anew for each order.
FILTER_INTERACTIONS_SQL = r"""
WITH letters AS (SELECT * FROM (VALUES ('A', 1), ('B', 2), ('C', 4), ('D', 8), ('E', 16)) t(letter, bit)),
orders AS (
  SELECT a.letter || b.letter || c.letter || d.letter || e.letter AS filter_order
  FROM letters a, letters b, letters c, letters d, letters e WHERE a.bit | b.bit | c.bit | d.bit | e.bit = 31),
steps AS (
  SELECT filter_order, step, letter, bit,
         (SELECT COALESCE(SUM(l.bit), 0) FROM letters l WHERE contains(filter_order[:step - 1], l.letter)) AS before
  FROM orders, range(1, 6) r(step), letters WHERE filter_order[step] = letter),
texts AS (
  SELECT doc_id, COALESCE(source, '') AS part, COALESCE(text, '') AS text,
         list_filter(regexp_split_to_array(COALESCE(text, ''), '[\x20\x09-\x0D]+'), lambda w: w <> '') AS words FROM documents),
failed AS (
  SELECT doc_id, part,
         CASE WHEN len(words) < 200 THEN 1 ELSE 0 END + CASE WHEN 100 * len(list_distinct(words)) < 50 * len(words) THEN 2 ELSE 0 END
         + CASE WHEN 100 * length(regexp_replace(text, '[^A-Z]', '', 'g')) > 2 * length(text) THEN 4 ELSE 0 END
         + CASE WHEN regexp_matches(text, '[#$%&*|]') THEN 8 ELSE 0 END
         + CASE WHEN doc_id > MIN(doc_id) OVER (PARTITION BY text) THEN 16 ELSE 0 END AS mask
  FROM texts),
counts AS (
  SELECT part, mask, COUNT(*) AS n, COUNT(*) FILTER (quality = 1) AS good, COUNT(*) FILTER (toxic = 1) AS toxic
  FROM failed LEFT JOIN labels USING (doc_id) GROUP BY ALL),
audit AS (
  SELECT part, filter_order, step, letter,
         SUM(CASE WHEN mask & (before | bit) = 0 THEN n ELSE 0 END) AS kept,
         SUM(CASE WHEN mask & before = 0 AND mask & bit > 0 THEN n ELSE 0 END) AS removed,
         SUM(CASE WHEN mask & before > 0 AND mask & bit > 0 THEN n ELSE 0 END) AS redundant,
         SUM(CASE WHEN mask = bit THEN n ELSE 0 END) AS unique_fails,
         SUM(CASE WHEN mask & before = 0 AND mask & bit > 0 THEN good ELSE 0 END) AS good_lost,
         SUM(CASE WHEN mask & before = 0 AND mask & bit > 0 THEN toxic ELSE 0 END) AS toxic_lost
  FROM counts, steps GROUP BY ALL)
SELECT * EXCLUDE (letter), SUM(removed) OVER (PARTITION BY part, letter) AS shapley FROM audit
"""
