"""Seeded, partition-independent sampling with exact sizes.

Every row gets a uniform key from a hash of (seed, id), so the same seed
picks the same rows however the table is partitioned. For exact quotas the
rows are counted by ranges of the key; only those of the range in which a
quota ends are sorted, so no task sorts a whole class.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.functions.stats import seeded_uniform
from tidewatch.operators.ecdf import distinct_value_ranks
from tidewatch.operators.joins import null_safe_join
from tidewatch.session import checkpoint_root

DEFAULT_SEED = 42
#: Equal ranges of the sample key by which rows are counted.
KEY_RANGES = 4096


def with_sample_key(df: DataFrame, id_col: str, seed: int = DEFAULT_SEED, out: str = "_u") -> DataFrame:
    return df.withColumn(out, seeded_uniform(seed, F.col(id_col)))


def take_quota(df: DataFrame, groups: list, quota: DataFrame, id_col: str,
               seed: int = DEFAULT_SEED) -> DataFrame:
    """Exactly ``quota`` rows per group, chosen uniformly without replacement.

    ``quota`` has the ``groups`` columns and ``_quota`` (an integer; groups
    without a row take nothing). Returns the chosen rows of ``df``.
    """
    keyed = with_sample_key(df, id_col, seed).withColumn("_range", F.floor(F.col("_u") * KEY_RANGES).cast("int"))
    if not groups:
        keyed = keyed.withColumn("_g", F.lit(0))
        quota = quota.withColumn("_g", F.lit(0))
        groups = ["_g"]
        drop_g = True
    else:
        drop_g = False
    counts = keyed.groupBy(*groups, "_range").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_upto", F.sum("_n").over(Window.partitionBy(*groups).orderBy("_range")))
    before = F.col("_upto") - F.col("_n")
    # The range that holds the quota-th row, and how many of its rows are taken.
    cut = null_safe_join(counts, quota, groups).where((before < F.col("_quota")) & (F.col("_quota") <= F.col("_upto"))).select(
        *groups, F.col("_range").alias("_last"), (F.col("_quota") - before).alias("_need"))
    checkpoint_root(df.sparkSession)
    # One row per group, so the rows themselves stay where they are.
    joined = null_safe_join(keyed, F.broadcast(cut.checkpoint()), groups)
    below = joined.where(F.col("_range") < F.col("_last"))
    order = Window.partitionBy(*groups).orderBy("_u", id_col)
    last = joined.where(F.col("_range") == F.col("_last")).withColumn("_r", F.row_number().over(order)).where(
        F.col("_r") <= F.col("_need")).drop("_r")
    out = below.unionByName(last).drop("_u", "_range", "_last", "_need")
    return out.drop("_g") if drop_g else out


def sample_n(df: DataFrame, n: int, id_col: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """min(n, rows) rows chosen uniformly without replacement.

    A small ``n`` is a top-n by the hash key, which Spark runs as a per-task
    top-n followed by a merge of at most n rows per task.
    """
    keyed = with_sample_key(df, id_col, seed)
    return keyed.orderBy("_u", id_col).limit(int(n)).drop("_u")


def sample_n_per_group(df: DataFrame, groups: list, n: int, id_col: str,
                       seed: int = DEFAULT_SEED) -> DataFrame:
    """Up to ``n`` rows per group; the rank filter becomes a partial group limit before the shuffle."""
    keyed = with_sample_key(df, id_col, seed)
    w = Window.partitionBy(*groups).orderBy("_u", id_col)
    return keyed.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n).drop("_r", "_u")


def stratified_quota(df: DataFrame, label: str, test_share: float) -> DataFrame:
    """Test rows per class: floor or ceil of share * n_class, summing to ceil(share * N).

    Largest remainders get the extra rows; computed over the per-class counts only.
    """
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    exact = F.col("_n") * F.lit(float(test_share))
    every = Window.partitionBy()
    per = per.withColumn("_fl", F.floor(exact + 1e-9)).withColumn("_fr", exact - F.col("_fl")) \
        .withColumn("_total", F.ceil(F.sum("_n").over(every) * F.lit(float(test_share)) - 1e-9)) \
        .withColumn("_extra", F.col("_total") - F.sum("_fl").over(every))
    order = Window.orderBy(F.col("_fr").desc(), F.col(label))
    per = per.withColumn("_pos", F.row_number().over(order))
    quota = F.col("_fl") + F.when((F.col("_pos") <= F.col("_extra")) & (F.col("_fr") > 1e-9), 1).otherwise(0)
    return per.select(label, quota.cast("bigint").alias("_quota"))


def stratified_split(df: DataFrame, label: str, id_col: str, test_share: float = 0.2,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``split`` ('train'/'test') keeping each class's share in the test part."""
    test = take_quota(df.select(id_col, label), [label], stratified_quota(df, label, test_share),
                      id_col, seed).select(id_col, F.lit("test").alias("split"))
    return df.join(test, id_col, "left").withColumn("split", F.coalesce("split", F.lit("train")))


def class_quota(df: DataFrame, label: str, caps: dict) -> DataFrame:
    """Quota per class value: min(cap, rows of the class); a cap of None keeps all rows."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    q = F.col("_n")
    for value, cap in caps.items():
        if cap is not None:
            q = F.when(F.col(label) == value, F.least(F.col("_n"), F.lit(int(cap)))).otherwise(q)
    return per.select(label, q.cast("bigint").alias("_quota"))


def capped_total_quota(df: DataFrame, label: str, total: int, positive_cap: int,
                       positive=1) -> DataFrame:
    """p = min(cap, positives) positives and min(total - p, negatives) negatives."""
    per = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    every = Window.partitionBy()
    pos_n = F.sum(F.when(F.col(label) == positive, F.col("_n")).otherwise(0)).over(every)
    p = F.least(pos_n, F.lit(int(positive_cap)))
    q = F.when(F.col(label) == positive, p).otherwise(
        F.least(F.col("_n"), F.greatest(F.lit(int(total)) - p, F.lit(0))))
    return per.select(label, q.cast("bigint").alias("_quota"))


def first_n_by(df: DataFrame, order_col: str, n: int) -> DataFrame:
    """The first ``n`` rows in ``order_col`` order (a top-n, merged across tasks)."""
    return df.orderBy(order_col).limit(int(n))


def skip_first_share(df: DataFrame, order_col: str, share: float) -> DataFrame:
    """Rows after the first floor(share * N) rows in ``order_col`` order (ids unique).

    The cut is the order statistic at that rank, found through the bucketed
    ECDF rather than a global sort.
    """
    ranks = distinct_value_ranks(df.select(F.col(order_col).cast("double").alias("value"))
                                 .withColumn("_g", F.lit(0)), ["_g"], "value")
    skip = F.floor(F.col("n") * F.lit(float(share)) + 1e-9)
    # The first kept row is the one with 0-based rank == skip.
    start = ranks.where((F.col("cum_lt") <= skip) & (skip < F.col("cum_le"))).select(
        F.col("value").alias("_start"))
    return df.join(F.broadcast(start), F.col(order_col).cast("double") >= F.col("_start")).drop("_start")
