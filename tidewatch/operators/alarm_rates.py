"""How often drift thresholds flag batches that have not drifted.

PSI and KS see a value only through its rank in the reference and its bin. So an undrifted batch is a draw of
ranks, and the reference is read once, for the ranks where its bins begin and for its frequent values.
"""

from __future__ import annotations

from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewatch import spec as S
from tidewatch.functions.stats import ks_asymptotic_pvalue
from tidewatch.operators.drift import drift_gate, psi_from_counts
from tidewatch.operators.ecdf import distinct_value_ranks
from tidewatch.operators.profile import N_BINS, bin_index

BATCH_SIZES = (10, 30, 100, 300, 1000)
#: Simulated batches of each size: a rate has a standard error of at most 0.0035.
BATCHES = 20_000
#: Batches of one task, and values drawn at once (they fit in a processor's cache).
BLOCK = 2_500
AT_ONCE = 50_000
#: Repeats count as ties where a value makes up at least one in so many; rarer ones change D by less than that share.
FREQUENT = 10_000


def reference_ranks(values: DataFrame, profile: DataFrame) -> DataFrame:
    """Per feature: ``n``, the ranks where bins 1 to 9 begin (``cuts``), and where frequent values begin and end.

    ``values`` is (feature, value) with valid values only. A row holds at most ``FREQUENT`` values.
    """
    ranked = distinct_value_ranks(values, ["feature"]).join(F.broadcast(profile.select("feature", "bin_edges", "expected_proportions")), "feature")
    bin_of = bin_index(F.col("value"), F.col("bin_edges"))
    cuts = [F.coalesce(F.sum(F.when(bin_of < i, F.col("cnt"))), F.lit(0)) for i in range(1, N_BINS)]
    frequent = F.when(F.col("cnt") * FREQUENT >= F.col("n"), F.struct("cum_lt", "cum_le"))
    found = ranked.withColumn("frequent", frequent).groupBy("feature", "n", "expected_proportions").agg(
        F.array(*cuts).alias("cuts"), F.array_sort(F.collect_list("frequent")).alias("frequent"))
    return found.select("feature", "n", "expected_proportions", "cuts", F.col("frequent.cum_lt").alias("begins"), F.col("frequent.cum_le").alias("ends"))


def distances(ranks: np.ndarray, n: int, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """KS distance from the reference of each batch (a row of sorted ``ranks``)."""
    below, up_to = ranks, ranks + 1
    if len(begins):
        at = np.maximum(np.searchsorted(begins, ranks, "right") - 1, 0)
        tied = (begins[at] <= ranks) & (ranks < ends[at])
        below, up_to = np.where(tied, begins[at], below), np.where(tied, ends[at], up_to)
    # Of equal values, the last gives the largest gap above the reference and the first the largest below it.
    size = ranks.shape[1]
    above = (np.arange(1, size + 1) / size - up_to / n).max(axis=1)
    return np.maximum(above, (below / n - np.arange(size) / size).max(axis=1))


def counts_between(ranks: np.ndarray, n: int, cuts: list) -> np.ndarray:
    """How many ranks of each batch (a row of sorted ``ranks`` below ``n``) lie before, between and after the ``cuts``."""
    first = np.arange(len(ranks))[:, None]
    found = np.searchsorted((ranks + first * n).ravel(), first * n + np.array([0, *cuts, n]))
    return np.diff(found, axis=1)


def undrifted_batches(reference: DataFrame, sizes=BATCH_SIZES, batches: int = BATCHES, seed: int = 42) -> DataFrame:
    """One row per simulated batch: its KS distance and the counts of its bins (``_c0`` to ``_c9``).

    ``reference`` comes from ``reference_ranks``. Each block of batches has a seed of its own, so the rows do not
    depend on partitions, and a lost task draws the same again.
    """
    counts = [f"_c{i}" for i in range(N_BINS)]
    names = ["feature", "n_reference", "expected_proportions", "n_values", "ks_stat", *counts]

    def draw(tables):
        for table in tables:
            for row in table.to_pylist():
                many, size = min(BLOCK, batches - row["block"] * BLOCK), row["size"]
                random = np.random.default_rng([seed, crc32(row["feature"].encode()), size, row["block"]])
                begins, ends = (np.array(row[name], np.int64) for name in ("begins", "ends"))
                step, ks, bins = max(1, AT_ONCE // size), [], []
                for first in range(0, many, step):
                    ranks = np.sort(random.integers(0, row["n"], (min(step, many - first), size)), axis=1)
                    ks.append(distances(ranks, row["n"], begins, ends))
                    bins.append(counts_between(ranks, row["n"], row["cuts"]))
                same = [pa.array([row[name]] * many, kind) for name, kind in
                        (("feature", pa.string()), ("n", pa.int64()), ("expected_proportions", pa.list_(pa.float64())), ("size", pa.int64()))]
                yield pa.RecordBatch.from_arrays([*same, pa.array(np.concatenate(ks)), *(pa.array(c) for c in np.concatenate(bins).T)], names)

    blocks = -(-batches // BLOCK)
    work = reference.withColumn("size", F.explode(F.lit(list(sizes)))).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    return work.repartition(len(sizes) * blocks).mapInArrow(
        draw, "feature string, n_reference long, expected_proportions array<double>, n_values long, ks_stat double, "
              + ", ".join(f"{c} long" for c in counts))


def alarm_rates(values: DataFrame, profile: DataFrame, sizes=BATCH_SIZES, th: S.DriftThresholds = S.DriftThresholds(),
                batches: int = BATCHES, seed: int = 42, share: float = 0.05) -> DataFrame:
    """Per feature and batch size: how often PSI alone and the drift gate flag a batch drawn from ``values`` themselves.

    ``psi_limit`` is the PSI that a ``share`` of such batches exceeds at most. Features without values give no rows.
    """
    drawn = undrifted_batches(reference_ranks(values, profile), sizes, batches, seed)
    # Batches that differ only in the order of their bins get the same PSI.
    psi = F.round(psi_from_counts(F.col("expected_proportions")), 12)
    p_value = ks_asymptotic_pvalue(F.col("ks_stat"), F.col("n_values"), F.col("n_reference"))
    flagged = drawn.select("feature", F.col("n_values").cast("int").alias("batch_size"), psi.alias("psi"), drift_gate(psi, p_value, th).alias("is_drift"))
    return flagged.groupBy("feature", "batch_size").agg(
        F.avg((F.col("psi") >= th.psi_alert).cast("double")).alias("psi_alarm_rate"), F.avg(F.col("is_drift").cast("double")).alias("drift_alarm_rate"),
        F.expr(f"percentile_disc({1 - share}) WITHIN GROUP (ORDER BY psi)").alias("psi_limit"))
