"""Secrets in texts: known patterns, and other strings that pass for random.

Strings of letters and digits are tested for randomness in the alphabet of their likely encoding: even use of the
alphabet (chi-squared), runs above and below its middle, and correlation of neighbours. A truly random string has a
combined p-value anywhere from 0 to 1, a structured one almost always near 0. So the strings above one half tell how
many are random, and the rest of each length class tells from which p-value on a given share of them is.
"""

from __future__ import annotations

from collections.abc import Callable
from math import sqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.llm.texts import documents, durable

#: Kind, pattern, the group whose length counts, and its least length.
PATTERNS = (
    ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: Strings that may be random: at least 20 characters with a digit, or a capital right after a small letter, among them.
#: Letters of one case are left out, as the tests take many long words for random.
CANDIDATE = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*(?:[0-9]|[a-z][A-Z]))[A-Za-z0-9+/_-]{20,}+={0,2}"
UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Encodings by the characters they use, the narrowest first.
ALPHABETS = (DIGITS, DIGITS + "abcdef", DIGITS + "ABCDEF", DIGITS + UPPER, DIGITS + LOWER, UPPER + LOWER,
             DIGITS + UPPER + LOWER, DIGITS + UPPER + LOWER + "+/", DIGITS + UPPER + LOWER + "-_+/")
#: Structured strings among those reported as random, at most.
FALSE_SHARE = 0.05

SPANS = "array<struct<start: int, end: int, value: string>>"


def find(text: Column, pattern: str, group: int = 0) -> Column:
    """Start, end (in characters) and value of all matches, from the lengths of the matches and of what lies between."""
    whole, value = F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(group))
    parts = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), whole.alias("whole"), value.alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, part: Column) -> Column:
        first = state["at"] + F.char_length(part["gap"])
        end = first + F.coalesce(F.char_length(part["whole"]), F.lit(0))
        span = F.struct(first.alias("start"), end.alias("end"), part["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(part["whole"].isNull(), state["spans"]).otherwise(F.concat(state["spans"], F.array(span))).alias("spans"))

    return F.when(text.rlike(pattern), F.aggregate(parts, start, add, lambda state: state["spans"])).otherwise(F.array().cast(SPANS))


def given(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of a value that is worked out once, also where ``result`` uses it for each element of an array."""
    return F.transform(F.array(value), result)[0]


def upper_tail(z: Column) -> Column:
    """Probability that a standard normal value exceeds ``z``, to about 0.0002."""
    return given(z, lambda z: 1 / (1 + F.exp(F.least(1.5976 * z + 0.07056 * z * z * z, F.lit(700.0)))))


def randomness(string: Column) -> Column:
    """Combined p-value of the three tests for a string of characters from one of the ``ALPHABETS``."""
    plain = F.rtrim(string, F.lit("="))
    alphabet = F.coalesce(*[F.when(F.translate(plain, letters, "") == "", F.lit(letters)) for letters in ALPHABETS])

    def tests(x: Column) -> Column:
        codes, size = x["codes"], x["size"].cast("double")
        n = F.size(codes).cast("double")
        total = lambda values: F.aggregate(values, F.lit(0.0), lambda s, v: s + v)
        counts = F.transform(F.sequence(F.lit(1), x["size"]), lambda code: F.size(F.filter(codes, lambda c: c == code)).cast("double"))
        uneven = total(F.transform(counts, lambda c: c * c)) * size / n - n
        spread = 2 / (9 * (size - 1))
        uneven_z = (F.cbrt(uneven / (size - 1)) - 1 + spread) / F.sqrt(spread)
        above = F.transform(codes, lambda c: (c > size / 2).cast("double"))
        neighbours = lambda values: F.zip_with(F.slice(values, 1, F.size(values) - 1), F.slice(values, 2, F.size(values) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
        runs = 1 + total(F.transform(neighbours(above), lambda p: F.abs(p["a"] - p["b"])))
        spread_runs = lambda pairs: (runs - pairs / n - 1) / F.sqrt(F.greatest(pairs * (pairs - n) / (n * n * (n - 1)), F.lit(0.01)))
        runs_z = given(total(above), lambda high: given(2 * high * (n - high), spread_runs))
        together = lambda off: total(F.transform(neighbours(off), lambda p: p["a"] * p["b"]))
        serial = lambda off: F.sqrt(n) * together(off) / F.greatest(total(F.transform(off, lambda c: c * c)), F.lit(1e-9))
        mean = total(F.transform(codes, lambda c: c.cast("double"))) / n
        serial_z = given(given(mean, lambda m: F.transform(codes, lambda c: c - m)), serial)
        p_values = (upper_tail(uneven_z), 2 * upper_tail(F.abs(runs_z)), 2 * upper_tail(F.abs(serial_z)))
        half = -sum(F.log(F.greatest(p, F.lit(1e-300))) for p in p_values)
        return given(half, lambda half: F.exp(-half) * (1 + half + half * half / 2))

    codes = lambda letters: F.transform(F.split(plain, ""), lambda c: F.instr(letters, c))
    return given(given(alphabet, lambda letters: F.struct(codes(letters).alias("codes"), F.char_length(letters).alias("size"))), tests)


def length_class(string: Column) -> Column:
    """Twice the binary logarithm of the length; negative without digits, so that joined words raise no other limits."""
    length = F.floor(2 * F.log2(F.char_length(string))).cast("int")
    return F.when(string.rlike("[0-9]"), length).otherwise(-length)


def least_percent(counts: list[int]) -> int:
    """The first percent, up to 50, from which on no more than ``FALSE_SHARE`` of the strings are seen to be structured.

    ``counts`` has the number of strings at each percent. Few strings scatter widely around what is expected of random
    ones, so only an excess of over two standard errors counts; a single string is judged by its own p-value.
    """
    high = sum(counts[50:])
    for percent in range(1, 50):
        above = sum(counts[percent:])
        upper = 0.5 / (1 - percent / 100)  # share of the random strings above this percent that is above one half
        if above - high / upper <= FALSE_SHARE * above + 2 * sqrt(above * (1 - upper) / upper):
            return percent
    return 50


def least_p_values(strings: DataFrame) -> dict[int, float]:
    """For each length class the p-value from which on strings pass for random.

    ``strings`` has ``value`` and ``p``. Each distinct string counts once; at most 100 counts for each of a few dozen
    classes come back.
    """
    graded = strings.distinct().groupBy(length_class(F.col("value")), F.floor(F.least("p", F.lit(0.99)) * 100).cast("int")).count()
    counts: dict[int, list[int]] = {}
    for length, percent, count in graded.collect():
        counts.setdefault(length, [0] * 100)[percent] = count
    return {length: least_percent(c) / 100 for length, c in counts.items()}


def find_secrets(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``row`` (all columns of ``docs``), ``base`` (spans of the known patterns) and ``spans`` (also random strings).

    A span has ``start``, ``kind`` (its place among the kinds), ``name`` and ``end``, in characters, and lists are in
    that order. Random strings that touch a known secret are part of it. Null and empty texts have no spans. Repeated
    rows are searched each, but count once for what passes as random. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    rows = docs.select(F.struct(*[c for c in docs.columns if c != text_column]).alias("row"), text.alias("text"))

    def span(place: int, name: str):
        return lambda s: F.struct(s["start"].alias("start"), F.lit(place).alias("kind"), F.lit(name).alias("name"), s["end"].alias("end"))

    kinds = [F.transform(F.filter(find(F.col("text"), pattern, group), lambda s: F.char_length(s["value"]) >= least), span(place, name))
             for place, (name, pattern, group, least) in enumerate(PATTERNS)]
    tested = F.transform(find(F.col("text"), CANDIDATE), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["value"].alias("value"), randomness(s["value"]).alias("p")))
    found = durable(rows.select("row", F.array_sort(F.concat(*kinds)).alias("base"), tested.alias("tested")))
    least = least_p_values(found.select(F.explode("tested").alias("t")).select("t.value", "t.p"))
    limits = F.create_map(*[F.lit(x) for pair in least.items() for x in pair]) if least else F.create_map().cast("map<int, double>")
    fresh = F.filter("tested", lambda t: (t["p"] >= F.element_at(limits, length_class(t["value"])))
                     & ~F.exists("base", lambda b: (b["start"] < t["end"]) & (t["start"] < b["end"])))
    spans = F.array_sort(F.concat("base", F.transform(fresh, span(len(PATTERNS), "random"))))
    return found.select("row", "base", spans.alias("spans"))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")


def secret_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many secrets of each kind each of the ``documents`` holds, and where."""
    found = find_secrets(documents(spark, base_dir).select("doc_id", "text"))
    counts = [F.size(F.filter("base", lambda s: s["name"] == name)).cast("long").alias(f"n_{name}") for name, *_ in PATTERNS]
    return found.select("row.doc_id", *counts, F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))
