"""How the sources of each language differ in the words they use.

Words are counted in numpy within each task: those of up to eight bytes become one 64-bit number and those of up to
sixteen become two, so that radix sorting brings equal ones together; longer words are sorted as bytes, one length at a
time. Spark adds up the counts of the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.llm.texts import documents, durable, separated_words, slices, word_table

#: A term is a run of letters; every character beyond ASCII counts as one.
TERM_TABLE = word_table(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)))
#: Terms in fewer documents of a language are left out.
MIN_DOCUMENTS = 10
#: Terms listed for each source.
TOP_TERMS = 10
SCALE = 10 ** 9
#: Text that is counted at once, and terms whose shares are compared in one task.
COUNTED_BYTES = 12 << 20
COMPARED_TERMS = 50_000

COUNTS = "lang string, source string, term string, n long, docs long"


def _radix_order(digits: list[np.ndarray]) -> np.ndarray:
    """The order that sorts by several unsigned numbers, the least significant first, 16 bits at a time; ties keep theirs."""
    order = np.arange(len(digits[0]))
    for number in digits:
        for shift in range(0, 8 * number.dtype.itemsize, 16):
            digit = (number >> number.dtype.type(shift)).astype(np.uint16)
            if len(digit) and (digit != digit[0]).any():
                order = order[np.argsort(digit[order], kind="stable")]
    return order


def _packed(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Up to eight bytes from each start as one number that sorts as they do. ``data`` has eight bytes to spare."""
    windows = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    unused = (8 * (8 - np.clip(lengths, 0, 8))).astype(np.uint64)
    found = windows[starts].astype(np.uint64)
    return np.where(lengths > 0, found >> np.minimum(unused, 63) << np.minimum(unused, 63), 0).astype(np.uint64)


def _runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, group: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Orders that bring equal terms of a group together, and where a new one begins; each covers the terms of some lengths."""
    for least, most in ((1, 8), (9, 16)):
        at = np.flatnonzero((lengths >= least) & (lengths <= most))
        words = [_packed(data, starts[at] + 8, lengths[at] - 8)] if least > 8 else []
        keys = [*words, _packed(data, starts[at], lengths[at]), group[at]]
        order = _radix_order(keys)
        keys = [key[order] for key in keys]
        yield at[order], np.concatenate([[True], np.any([key[1:] != key[:-1] for key in keys], axis=0)]) if len(at) else np.zeros(0, bool)
    for length in np.unique(lengths[lengths > 16]).tolist():
        at = np.flatnonzero(lengths == length)
        words = np.ndarray(len(data) - length + 1, f"S{length}", data, strides=(1,))[starts[at]]
        order = np.argsort(words, kind="stable")
        order = order[np.argsort(group[at][order], kind="stable")]
        words, groups = words[order], group[at][order]
        yield at[order], np.concatenate([[True], (words[1:] != words[:-1]) | (groups[1:] != groups[:-1])])


def _count_part(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Occurrences of each term, and documents that have it, for each language and source of a few megabytes of text."""
    data, starts, ends, words_before = separated_words(part.column("text"), TERM_TABLE)
    if not len(starts):
        return
    data = np.concatenate((data, np.zeros(16, np.uint8)))
    langs, sources = (part.column(c).dictionary_encode() for c in ("lang", "source"))
    row = np.repeat(np.arange(part.num_rows), np.diff(words_before))
    group = (langs.indices.to_numpy().astype(np.uint32) * len(sources.dictionary) + sources.indices.to_numpy().astype(np.uint32))[row]
    for order, new in _runs(data, starts, ends - starts, group):
        if not len(order):
            continue
        first = np.flatnonzero(new)
        changes = new.copy()
        changes[1:] |= row[order][1:] != row[order][:-1]
        shown = order[first]
        sizes = (ends - starts)[shown]
        offsets = np.concatenate(([0], np.cumsum(sizes)))
        letters = data[np.arange(offsets[-1]) + np.repeat(starts[shown] - offsets[:-1], sizes)]
        terms = pa.LargeStringArray.from_buffers(len(shown), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(letters)).cast(pa.string())
        lang, source = np.divmod(group[shown], len(sources.dictionary))
        yield pa.RecordBatch.from_arrays([
            langs.dictionary.take(pa.array(lang)), sources.dictionary.take(pa.array(source)), terms,
            pa.array(np.diff(np.append(first, len(order)))), pa.array(np.add.reduceat(changes, first, dtype=np.int64))],
            ["lang", "source", "term", "n", "docs"])


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences (``n``) and documents (``docs``) of each ``term`` for each ``lang`` and ``source`` of ``docs``."""

    def count(batches):
        for part in slices(batches, "text", COUNTED_BYTES):
            yield from _count_part(part)

    return docs.select("lang", "source", "text").mapInArrow(count, COUNTS).groupBy("lang", "term", "source").agg(
        F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column | str, total: Column | str, terms: Column | str = "v") -> Column:
    """The smoothed share of a term in billionths, at least 1; exact for any count."""
    whole = lambda c: (F.col(c) if isinstance(c, str) else c).cast("decimal(19,0)")
    return 1 + F.call_function("div", (whole(n) + 2).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)"), whole(total) + 2 * whole(terms))


def _distance(p: str, q: str) -> Column:
    gap = F.col(p) - F.col(q)
    return F.call_function("div", gap * gap, F.col(p) + F.col(q))


def _compare(terms: pa.Table, groups: pa.Table) -> pa.Table:
    """Distances between all sources of one language, summed over some of its terms."""
    sources, absent = groups["source"].combine_chunks(), groups["absent"].to_numpy()
    lists = terms["shares"].combine_chunks()
    counts = lists.value_lengths().to_numpy(zero_copy_only=False) if len(lists) else np.zeros(0, np.int64)
    flat = lists.flatten()
    column = pc.index_in(flat.field("source"), sources).to_numpy(zero_copy_only=False).astype(np.int64)
    share, row = flat.field("p").to_numpy(zero_copy_only=False), np.repeat(np.arange(len(counts)), counts)
    total, step = np.zeros((len(sources), len(sources)), np.int64), max(1, (1 << 21) // len(sources))
    for first in range(0, len(counts), step):
        a, b = np.searchsorted(row, (first, first + step))
        shares = np.tile(absent, (min(step, len(counts) - first), 1))
        shares[row[a:b] - first, column[a:b]] = share[a:b]
        for i in range(len(sources) - 1):
            one, others = shares[:, i:i + 1], shares[:, i + 1:]
            total[i, i + 1:] += ((one - others) ** 2 // (one + others)).sum(axis=0)
    i, j = np.triu_indices(len(sources), 1)
    lang = pa.array([groups["lang"][0].as_py()] * len(i), pa.string())
    return pa.table({"lang": lang, "source": sources.take(pa.array(i)), "item": sources.take(pa.array(j)), "value": pa.array(total[i, j])})


def divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: how each source differs from the others of its language.

    Part ``pair`` has every other source of the language with its distance, part ``term`` the terms that set the source
    apart most from the language as a whole. Terms are runs of letters, with A-Z in lower case, that occur in at least
    ``min_documents`` documents of the language. Null texts, languages and sources count as empty. Sources without terms
    count as using every term alike; a language without terms has distances of zero. Repeated rows count each time,
    other columns are ignored, and an empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    by_term = count_terms(docs).groupBy("lang", "term").agg(
        F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("counts"))
    terms = durable(by_term.where(F.col("docs") >= min_documents).drop("docs"))
    by_source = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("counts"))

    of_lang = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("n").alias("lang_total"))
    totals = by_source.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(of_lang, "lang", "left").fillna(0)
    absent = F.when(F.col("v") > 0, _share(F.lit(0), "total"))
    groups = durable(groups.withColumn("absent", F.coalesce(absent, F.lit(1))))

    shares = by_source.join(groups, ["lang", "source"]).withColumns({"p": _share("n", "total"), "q": _share("lang_n", "lang_total")})
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    named = shares.where("p > q").select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), _distance("p", "q").alias("value"))
    named = named.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top_terms)

    cells = int(terms.count() // COMPARED_TERMS) + 1
    cell = F.pmod(F.xxhash64("term"), F.lit(cells)).alias("cell")
    listed = shares.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p")).alias("shares")).select("lang", cell, "shares")
    spread = groups.select("lang", "source", "absent", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(cells - 1).cast("long"))).alias("cell"))
    pairs = spread.groupBy("lang", "cell").cogroup(listed.groupBy("lang", "cell")).applyInArrow(
        lambda of_groups, of_terms: _compare(of_terms, of_groups), "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    both = pairs.select("lang", F.inline(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item")))), "value")
    ranked = both.withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(best))
    return ranked.unionByName(named).select("lang", "source", "part", "item", "value", "rank")


def source_divergence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the sources of ``documents`` differ within each language: from each other, and by which terms."""
    return divergence(documents(spark, base_dir))


SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS doc, COALESCE(lang, '') AS lang, COALESCE(source, '') AS source, COALESCE(text, '') AS text FROM documents),
words AS (SELECT doc, lang, source, translate(unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')),
                                              'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS term FROM docs),
kept AS (SELECT lang, term, COUNT(*)::HUGEINT AS n FROM words GROUP BY ALL HAVING COUNT(DISTINCT doc) >= 10),
counts AS (SELECT lang, source, term, COUNT(*)::HUGEINT AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
langs AS (SELECT lang, COUNT(*)::HUGEINT AS v, SUM(n)::HUGEINT AS total FROM kept GROUP BY lang),
groups AS (SELECT lang, source, COALESCE(SUM(n), 0)::HUGEINT AS total FROM (SELECT DISTINCT lang, source FROM docs) LEFT JOIN counts USING (lang, source) GROUP BY ALL),
shares AS (
  SELECT g.lang, g.source, k.term, COALESCE(c.n, 0) AS n, 1 + (1000000000 * (COALESCE(c.n, 0) + 2)) // (g.total + 2 * l.v) AS p,
         1 + (1000000000 * (k.n + 2)) // (l.total + 2 * l.v) AS q
  FROM groups g JOIN langs l USING (lang) JOIN kept k USING (lang) LEFT JOIN counts c ON c.lang = g.lang AND c.source = g.source AND c.term = k.term),
pairs AS (
  SELECT a.lang, a.source, b.source AS item, SUM((a.p - b.p) * (a.p - b.p) // (a.p + b.p)) AS value
  FROM shares a JOIN shares b ON a.lang = b.lang AND a.term = b.term AND a.source <> b.source GROUP BY ALL),
items AS (
  SELECT a.lang, a.source, 'pair' AS part, b.source AS item, COALESCE(p.value, 0) AS value
  FROM groups a JOIN groups b ON a.lang = b.lang AND a.source <> b.source LEFT JOIN pairs p ON p.lang = a.lang AND p.source = a.source AND p.item = b.source
  UNION ALL
  SELECT lang, source, 'term', term, (p - q) * (p - q) // (p + q) FROM shares WHERE n > 0 AND p > q),
ranked AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM items)
SELECT lang, source, part, item, value::BIGINT AS value, rank::INTEGER AS rank FROM ranked WHERE part = 'pair' OR rank <= 10
"""
