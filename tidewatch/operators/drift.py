"""Drift statistics as grouped aggregations: PSI, two-sample KS, chi-square, Cramér's V.

Every operator takes grouping ``keys`` (a batch id, a scenario, ...) so one
call evaluates all batches and features together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch import spec as S
from tidewatch.functions.stats import chi2_upper_tail, ks_pvalue
from tidewatch.operators.ecdf import in_value_order, prefix_counts
from tidewatch.operators.profile import N_BINS, bin_counts, bin_index
from tidewatch.operators.stored_ranks import StoredRanks


# ---------------------------------------------------------------- numeric PSI

def _psi_term(actual: Column, expected: Column, floor: float) -> Column:
    a = F.greatest(actual, F.lit(floor))
    e = F.greatest(expected, F.lit(floor))
    return (a - e) * F.log(a / e)


def psi_from_counts(expected: Column, floor: float = S.NUMERIC_PSI_FLOOR) -> Column:
    """PSI from the counts of the bins (``_c0``, ``_c1``, ...), their total ``n_values`` and the expected shares."""
    psi = F.lit(0.0)
    for i in range(N_BINS):
        psi = psi + _psi_term(F.col(f"_c{i}") / F.col("n_values"), F.element_at(expected, i + 1), floor)
    return psi


def numeric_psi(values: DataFrame, profile: DataFrame, keys: list,
                floor: float = S.NUMERIC_PSI_FLOOR) -> DataFrame:
    """PSI of (keys..., feature, value) against a binned profile.

    Each bin's count is its own aggregate column, so empty bins are present
    without filling in missing groups, and the whole statistic is one
    partial/final aggregation over (keys, feature). Features missing from
    the profile get no row.
    """
    prof = profile.select("feature", "bin_edges", "expected_proportions")
    # The profile has one row per feature: broadcasting it is bounded.
    binned = values.join(F.broadcast(prof), "feature").withColumn(
        "_bin", bin_index(F.col("value"), F.col("bin_edges")))
    agg = binned.groupBy(*keys, "feature", "expected_proportions").agg(
        F.count(F.lit(1)).alias("n_values"), *bin_counts())
    return agg.select(*keys, "feature", "n_values", psi_from_counts(F.col("expected_proportions"), floor).alias("psi"))


# ---------------------------------------------------------------- two-sample KS

def _reference_grid(reference: DataFrame, points: int, accuracy: int) -> DataFrame:
    """A compressed reference: ``points`` quantiles per feature, each standing for 1/points of it."""
    probs = [i / points for i in range(1, points + 1)]
    grid = reference.groupBy("feature").agg(
        F.percentile_approx("value", probs, accuracy).alias("_q"))
    return grid.select("feature", F.explode("_q").alias("value")).groupBy("feature", "value").agg(
        F.count(F.lit(1)).alias("rc"))


def _running_counts(counts: DataFrame, keys: list) -> DataFrame:
    """Add ``bat_le``, the rank of each distinct batch value, from its count (``bc``)."""
    return prefix_counts(counts, [*keys, "feature"], "_bucket", "value", "bc", "bat_le")


def _ks_from_ranks(cdf: DataFrame, n: DataFrame, sizes: DataFrame, keys: list, total: str, pvalue: str) -> DataFrame:
    """D and its p-value from each distinct batch value with its ranks in both samples and its count (``bc``).

    D is the largest gap at a batch value or just before it; ``total`` is the column that ends the reference ranks.
    """
    cdf = cdf.join(n, [*keys, "feature"]).join(F.broadcast(sizes), "feature")
    fb = F.col("bat_le") / F.col("n_values")
    fb_before = (F.col("bat_le") - F.col("bc")) / F.col("n_values")
    fr = F.col("ref_le") / F.col(total)
    fr_before = F.col("ref_lt") / F.col(total)
    gap = F.greatest(F.abs(fb - fr), F.abs(fb_before - fr_before))
    d = cdf.groupBy(*keys, "feature", "n_values", "n_reference").agg(F.max(gap).alias("ks_stat"))
    return d.select(
        *keys, "feature", "n_values", "n_reference", "ks_stat",
        ks_pvalue(F.col("ks_stat"), F.col("n_values"), F.col("n_reference"), pvalue).alias("ks_pvalue"))


def ks_test_against_stored(values: DataFrame, reference: StoredRanks, keys: list, pvalue: str = "asymptotic") -> DataFrame:
    """``ks_test`` against stored ranks: the same result, but only the values are sorted, not the reference."""
    counts = in_value_order(values.groupBy(*keys, "feature", "value").agg(F.count(F.lit(1)).alias("bc")), ["feature"], "value")
    n = counts.groupBy(*keys, "feature").agg(F.sum("bc").alias("n_values"))
    # Ranked first, as that reads its input twice, and looking values up costs the most.
    return _ks_from_ranks(reference.add(_running_counts(counts, keys), counts), n, reference.sizes(), keys, "n_reference", pvalue)


def ks_test(values: DataFrame, reference: DataFrame, keys: list, approx_points: int | None = None,
            approx_accuracy: int = 100_000, pvalue: str = "asymptotic") -> DataFrame:
    """Two-sample KS distance and asymptotic p-value of each (keys, feature) against the reference.

    ``values`` is (keys..., feature, value); ``reference`` is (feature, value);
    both hold valid values only. D is exact: both samples are reduced to
    distinct values with counts, and each batch value gets the reference's
    counts below and at it and its own running count, through bucketed
    prefix sums (see ``ecdf``). The supremum of |F_batch - F_ref| is reached
    either at a batch value or just before one, so two differences per
    distinct batch value suffice.

    With ``approx_points`` the reference is replaced by that many quantiles
    from a sketch, which bounds the error of D by about
    1/approx_points + 1/approx_accuracy while never scanning the reference
    at full resolution beyond the sketch.

    ``pvalue`` is 'asymptotic' (default) or 'exact' for the finite sizes; the
    exact tail runs once per aggregated (keys, feature) row.
    """
    m = reference.groupBy("feature").agg(F.count(F.lit(1)).alias("n_reference"))
    if approx_points:
        ref_counts = _reference_grid(reference, approx_points, approx_accuracy)
    else:
        ref_counts = reference.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rc"))
    bat = values.groupBy(*keys, "feature", "value").agg(F.count(F.lit(1)).alias("bc"))

    # 1. Reference and batch distinct values in one table, in value order.
    key_nulls = [F.lit(None).cast(values.schema[k].dataType).alias(k) for k in keys]
    union = ref_counts.select(*key_nulls, "feature", "value", "rc", F.lit(0).cast("bigint").alias("bc")) \
        .unionByName(bat.select(*keys, "feature", "value", F.lit(0).cast("bigint").alias("rc"), "bc"))
    union = in_value_order(union, ["feature"], "value")
    n = union.where(F.col("bc") > 0).groupBy(*keys, "feature").agg(F.sum("bc").alias("n_values"))
    ref_total = union.groupBy("feature").agg(F.sum("rc").alias("_m"))
    # 2. Reference counts at and below every value, per feature.
    ranked = prefix_counts(union, ["feature"], "_bucket", "value", "rc", "ref_le")
    at_value = Window.partitionBy("feature", "_bucket").orderBy("value").rangeBetween(0, 0)
    ranked = ranked.withColumn("ref_lt", F.col("ref_le") - F.sum("rc").over(at_value))
    batch_rows = ranked.where(F.col("bc") > 0).drop("rc")
    # 3. Running batch counts per (keys, feature), within the same buckets, and D.
    return _ks_from_ranks(_running_counts(batch_rows, keys), n, ref_total.join(m, "feature"), keys, "_m", pvalue)


# ---------------------------------------------------------------- gates

def drift_gate(psi: Column, p_value: Column, th: S.DriftThresholds = S.DriftThresholds()) -> Column:
    """Dual confirmation: PSI at or above the alert level and a significant test."""
    return (psi >= F.lit(th.psi_alert)) & (p_value < F.lit(th.p_value))


def drift_status(is_drift: Column, psi: Column, th: S.DriftThresholds = S.DriftThresholds()) -> Column:
    return (F.when(is_drift, F.lit("CRITICAL DRIFT"))
            .when(psi >= F.lit(th.psi_moderate), F.lit("MODERATE"))
            .otherwise(F.lit("STABLE")))


def numeric_drift_report(events: DataFrame, values: DataFrame, profile: DataFrame,
                         reference: DataFrame | StoredRanks, keys: list = ("batch_id",),
                         th: S.DriftThresholds = S.DriftThresholds(),
                         approx_points: int | None = None) -> DataFrame:
    """PSI, KS D and p, the dual gate and a status per (keys, feature).

    ``events`` gives the row count per key (batches under ``min_batch_rows``
    are dropped); ``values`` is the long table of valid feature values. With
    stored ranks as ``reference`` a small batch reads only a part of them.
    """
    keys = list(keys)
    sizes = events.groupBy(*keys).agg(F.count(F.lit(1)).alias("record_count")) \
        .where(F.col("record_count") >= th.min_batch_rows)
    vals = values.join(sizes.select(*keys), keys, "left_semi")
    psi = numeric_psi(vals, profile, keys).where(F.col("n_values") >= th.min_feature_values)
    ks = (ks_test_against_stored(vals, reference, keys) if isinstance(reference, StoredRanks)
          else ks_test(vals, reference, keys, approx_points=approx_points))
    rep = psi.join(ks.drop("n_values"), [*keys, "feature"]).join(sizes, keys)
    gate = drift_gate(F.col("psi"), F.col("ks_pvalue"), th)
    return rep.select(
        *keys, "record_count", "feature", "psi", "ks_stat", "ks_pvalue",
        gate.alias("is_drift"), drift_status(gate, F.col("psi"), th).alias("status"))


# ---------------------------------------------------------------- categorical drift

def categorical_drift(categories: DataFrame, baseline: DataFrame, keys: list,
                      th: S.DriftThresholds = S.DriftThresholds(),
                      smoothing: float = S.CATEGORICAL_PSI_SMOOTHING,
                      chi2_floor: float = S.CHI2_FLOOR) -> DataFrame:
    """Categorical PSI, chi-square goodness of fit, Cramér's V and the gate per (keys, feature).

    ``categories`` is (keys..., feature, category), one row per event and
    feature; ``baseline`` is (feature, category, proportion). The union of
    baseline and current categories is formed by a full outer join of the
    counts with the baseline expanded per group; baseline categories are
    few (profile-sized), so that expansion is bounded by groups x baseline.
    """
    keys = list(keys)
    counts = categories.groupBy(*keys, "feature", "category").agg(F.count(F.lit(1)).alias("c"))
    groups = categories.groupBy(*keys, "feature").agg(F.count(F.lit(1)).alias("N"))
    base = baseline.select("feature", "category", F.col("proportion").alias("p"))
    k_base = base.groupBy("feature").agg(F.count(F.lit(1)).alias("k_base"))
    expected = groups.select(*keys, "feature").join(base, "feature")
    cells = counts.join(expected, [*keys, "feature", "category"], "full_outer") \
        .join(groups, [*keys, "feature"]) \
        .select(*keys, "feature", "category", F.coalesce("c", F.lit(0)).alias("c"),
                F.coalesce("p", F.lit(0.0)).alias("p"), "N")
    q = F.col("c") / F.col("N")
    o = F.greatest(F.col("c").cast("double"), F.lit(chi2_floor))
    e = F.greatest(F.col("p") * F.col("N"), F.lit(chi2_floor))
    per = cells.groupBy(*keys, "feature", "N").agg(
        F.sum((q - F.col("p")) * F.log((q + smoothing) / (F.col("p") + smoothing))).alias("_psi"),
        F.sum(o).alias("_so"), F.sum(e).alias("_se"),
        F.sum(o * o / e).alias("_soe"),
        F.count(F.lit(1)).alias("_k_union"),
    )
    # With e' = e * so / se: sum (o - e')^2 / e' = (se / so) * sum o^2 / e - so.
    chi2 = (F.col("_se") / F.col("_so")) * F.col("_soe") - F.col("_so")
    chi2 = F.when((F.col("_k_union") <= 1) | (F.col("N") <= 0), F.lit(0.0)).otherwise(F.greatest(chi2, F.lit(0.0)))
    per = per.join(F.broadcast(k_base), "feature", "left").withColumn("chi2", chi2)
    p_value = F.when((F.col("_k_union") <= 1) | (F.col("N") <= 0), F.lit(1.0)) \
        .otherwise(chi2_upper_tail(F.col("chi2"), F.col("_k_union") - 1))
    kb = F.coalesce(F.col("k_base"), F.lit(0))
    v = F.when((F.col("N") <= 0) | (kb <= 1), F.lit(0.0)).otherwise(
        F.least(F.lit(1.0), F.sqrt(F.col("chi2") / (F.col("N") * (kb - 1)))))
    out = per.select(*keys, "feature", F.greatest(F.col("_psi"), F.lit(0.0)).alias("psi"),
                     "chi2", p_value.alias("p_value"), v.alias("cramers_v"),
                     F.col("N").alias("sample_size"))
    gate = (F.col("psi") >= th.psi_alert) & (F.col("p_value") < th.p_value)
    out = out.withColumn("drift_detected", gate)
    if keys:
        any_drift = F.max(F.col("drift_detected").cast("int")).over(Window.partitionBy(*keys)) == 1
    else:
        any_drift = F.max(F.col("drift_detected").cast("int")).over(Window.partitionBy()) == 1
    return out.withColumn("any_drift", any_drift)
