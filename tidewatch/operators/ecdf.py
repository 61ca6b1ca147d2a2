"""Distributed empirical distribution functions.

Exact ranks over a sorted column usually mean one window per group, which
puts a whole group into one task. Here values are first collapsed to
(group, distinct value, count) and range-partitioned by group and value.
Running counts are taken inside each partition and shifted by the totals of
the partitions before it, so no task ever holds more than one partition of a
group, and a value repeated a billion times is a single row. The number of
partitions is Spark's own (``spark.sql.shuffle.partitions``, merged where
they are small), so it grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.joins import null_safe_join
from tidewatch.session import checkpoint_root


def in_value_order(df: DataFrame, keys: list, value: str, out: str = "_bucket") -> DataFrame:
    """Add ``out``: the number of the range partition, which never falls as ``value`` rises within ``keys``.

    The result is checkpointed, as a second run could draw other ranges.
    """
    checkpoint_root(df.sparkSession)
    return df.repartitionByRange(*keys, value).withColumn(out, F.spark_partition_id()).checkpoint()


def prefix_counts(df: DataFrame, keys: list, bucket: str, value: str,
                  weight, out, total=None) -> DataFrame:
    """Add ``out`` = total ``weight`` of rows of the same ``keys`` with value <= this value.

    ``bucket`` must be non-decreasing in ``value`` within ``keys``, and equal
    values must share a bucket. ``total`` names columns for the weight of the
    whole group. ``weight``, ``out`` and ``total`` may be lists of the same
    length. Null keys form a group like any other.
    """
    weights, outs = ([x] if isinstance(x, str) else list(x) for x in (weight, out))
    names = [total] if isinstance(total, str) else list(total or [])
    totals = df.groupBy(*keys, bucket).agg(*[F.sum(w).alias(f"_tot{i}") for i, w in enumerate(weights)])
    group = Window.partitionBy(*keys)
    before = group.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, bucket, *[F.coalesce(F.sum(f"_tot{i}").over(before), F.lit(0)).alias(f"_off{i}") for i in range(len(weights))],
        *[F.sum(f"_tot{i}").over(group).alias(name) for i, name in enumerate(names)])
    upto = Window.partitionBy(*keys, bucket).orderBy(value).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    out_df = null_safe_join(df, offsets, [*keys, bucket])
    for i, (w, o) in enumerate(zip(weights, outs)):
        out_df = out_df.withColumn(o, F.col(f"_off{i}") + F.sum(w).over(upto))
    return out_df.drop(*[f"_off{i}" for i in range(len(weights))])


def distinct_value_ranks(values: DataFrame, keys: list, value: str = "value") -> DataFrame:
    """Per group and distinct value: ``cnt``, ``cum_le`` (rows <= value), ``cum_lt`` and ``n``."""
    counts = values.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("cnt"))
    ranked = prefix_counts(in_value_order(counts, keys, value), keys, "_bucket", value, "cnt", "cum_le", "n")
    return ranked.drop("_bucket").withColumn("cum_lt", F.col("cum_le") - F.col("cnt"))


def exact_percentiles(values: DataFrame, keys: list, probs: list, value: str = "value") -> DataFrame:
    """Exact percentiles with linear interpolation between order statistics.

    For a group of n values sorted as x_0..x_{n-1}, the p-th percentile is
    x_lo + (h - lo) * (x_hi - x_lo) with h = p (n - 1), lo = floor(h),
    hi = ceil(h). Each needed order statistic is picked by a conditional
    max over the ranked distinct values, a plain partial aggregation.
    Returns ``keys``, ``n`` and ``percentiles`` (array in the order of ``probs``).
    """
    ranked = distinct_value_ranks(values, keys, value)
    aggs = []
    for i, p in enumerate(probs):
        h = F.lit(float(p)) * (F.col("n") - 1)
        lo = F.floor(h)
        hi = F.ceil(h)
        aggs.append(F.max(F.when((F.col("cum_lt") <= lo) & (lo < F.col("cum_le")), F.col(value))).alias(f"_lo{i}"))
        aggs.append(F.max(F.when((F.col("cum_lt") <= hi) & (hi < F.col("cum_le")), F.col(value))).alias(f"_hi{i}"))
    picked = ranked.groupBy(*keys, "n").agg(*aggs)
    interp = []
    for i, p in enumerate(probs):
        h = F.lit(float(p)) * (F.col("n") - 1)
        frac = h - F.floor(h)
        lo, hi = F.col(f"_lo{i}"), F.col(f"_hi{i}")
        # The same two-sided interpolation as NumPy's 'linear' method.
        interp.append(F.when(frac == 0, lo)
                      .when(frac >= 0.5, hi - (hi - lo) * (1 - frac))
                      .otherwise(lo + (hi - lo) * frac))
    return picked.select(*keys, "n", F.array(*interp).alias("percentiles"))
