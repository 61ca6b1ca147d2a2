"""Baseline profiles: binned numeric profiles, numeric summaries, category shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch import spec as S
from tidewatch.functions.rounding import round_exact
from tidewatch.operators.ecdf import exact_percentiles

EDGE_PROBS = [i / 10 for i in range(11)]
DECILE_PROBS = [i / 10 for i in range(1, 10)]
N_BINS = 10
EDGE_REPAIR_STEP = 1e-5


def long_values(df: DataFrame, columns: dict, keys: list | None = None,
                drop_invalid: bool = True) -> DataFrame:
    """Unpivot ``columns`` (feature name -> column name) to (keys..., feature, value).

    Nulls and NaNs are dropped unless ``drop_invalid`` is false.
    """
    keys = list(keys or [])
    renamed = df.select(*keys, *[F.col(c).cast("double").alias(f) for f, c in columns.items()])
    out = renamed.unpivot(keys, list(columns), "feature", "value")
    if drop_invalid:
        out = out.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return out


def repair_edges(edges: Column, step: float = EDGE_REPAIR_STEP) -> Column:
    """Left to right, an edge not greater than the previous repaired edge becomes previous + step."""
    def fold(acc, e):
        prev = F.element_at(acc, -1)
        fixed = F.when(F.size(acc) == 0, e).when(e <= prev, prev + F.lit(step)).otherwise(e)
        return F.concat(acc, F.array(fixed))
    return F.aggregate(edges, F.array().cast("array<double>"), fold)


def bin_index(value: Column, edges: Column, n_bins: int = N_BINS) -> Column:
    """Bin of ``value`` against 11 edges: bins closed on the left, outer bins unbounded.

    Equals the number of inner edges (edges[1..n_bins-1]) not greater than the value.
    """
    idx = F.lit(0)
    for j in range(2, n_bins + 1):  # element_at is 1-based; inner edges are 2..n_bins
        idx = idx + F.when(value >= F.element_at(edges, j), 1).otherwise(0)
    return idx


def bin_counts(n_bins: int = N_BINS, bin_col: str = "_bin") -> list:
    return [F.count_if(F.col(bin_col) == i).alias(f"_c{i}") for i in range(n_bins)]


def binned_profile(values: DataFrame,
                   edges: DataFrame | None = None) -> DataFrame:
    """Per feature: 11 repaired, rounded percentile edges and the 10 bin shares.

    ``values`` is (feature, value) with valid values only. Shares are counted
    against the rounded edges, so they match the edges actually stored.
    ``edges`` may supply raw edges (feature, percentiles) computed elsewhere,
    for example from approximate percentiles.
    """
    if edges is None:
        edges = exact_percentiles(values, ["feature"], EDGE_PROBS, "value").drop("n")
    stored = edges.select(
        "feature",
        F.transform(repair_edges(F.col("percentiles")), lambda e: round_exact(e, 6)).alias("bin_edges"),
    )
    # One row per feature: a size bound that makes the broadcast safe.
    binned = values.join(F.broadcast(stored), "feature").withColumn(
        "_bin", bin_index(F.col("value"), F.col("bin_edges")))
    agg = binned.groupBy("feature", "bin_edges").agg(
        F.count(F.lit(1)).alias("n_values"),
        *bin_counts(),
        F.min("value").alias("_min"), F.max("value").alias("_max"),
        F.avg("value").alias("_mean"), F.stddev_pop("value").alias("_std"),
    )
    shares = F.array(*[round_exact(F.col(f"_c{i}") / F.col("n_values"), 6) for i in range(N_BINS)])
    return agg.select(
        "feature", "n_values", "bin_edges", shares.alias("expected_proportions"),
        round_exact(F.col("_min"), 6).alias("min_val"), round_exact(F.col("_max"), 6).alias("max_val"),
        round_exact(F.col("_mean"), 6).alias("mean"), round_exact(F.col("_std"), 6).alias("std"),
    )


def approx_edges(values: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Raw percentile edges from a quantile sketch, rank error about n / accuracy."""
    return values.groupBy("feature").agg(
        F.percentile_approx("value", EDGE_PROBS, accuracy).cast("array<double>").alias("percentiles"))


def numeric_summary(values: DataFrame) -> DataFrame:
    """Per feature: mean, sample std, min, max and the 9 inner deciles (ties kept)."""
    q = exact_percentiles(values, ["feature"], DECILE_PROBS, "value").select(
        "feature", F.col("percentiles").alias("quantiles"))
    m = values.groupBy("feature").agg(
        F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    return m.join(q, "feature").select("feature", "mean", "std", "min", "max", "quantiles")


def category_values(df: DataFrame, columns: dict, keys: list | None = None,
                    missing: str = S.MISSING_CATEGORY) -> DataFrame:
    """Unpivot categorical ``columns`` (feature -> column) to (keys..., feature, category)."""
    keys = list(keys or [])
    sel = df.select(*keys, *[F.coalesce(F.col(c).cast("string"), F.lit(missing)).alias(f)
                             for f, c in columns.items()])
    return sel.unpivot(keys, list(columns), "feature", "category")


def categorical_profile(df: DataFrame, columns: dict, missing: str = S.MISSING_CATEGORY) -> DataFrame:
    """Share of each category per feature over all rows (nulls as ``missing``)."""
    cats = category_values(df, columns, missing=missing)
    counts = cats.groupBy("feature", "category").agg(F.count(F.lit(1)).alias("row_count"))
    # Every row holds exactly one category per feature, so the feature's
    # total of row_count is the table's row count (a window over aggregates).
    total = F.sum("row_count").over(Window.partitionBy("feature"))
    return counts.select("feature", "category", "row_count",
                         (F.col("row_count") / total).alias("proportion"))


def binary_label(y: Column, positive: str = "yes") -> Column:
    """1 when the trimmed, lower-cased label equals ``positive``, else 0."""
    return F.when(F.lower(F.trim(y)) == positive, 1).otherwise(0)


def class_balance(labelled: DataFrame, table_name: str, label: str = "label") -> DataFrame:
    """Rows, positives, negatives, positive rate and negative/positive ratio."""
    return labelled.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) != 1).alias("negatives"),
    ).select(
        F.lit(table_name).alias("table_name"), "rows", "positives", "negatives",
        F.try_divide(F.col("positives"), F.col("rows")).alias("positive_rate"),
        F.try_divide(F.col("negatives"), F.col("positives")).alias("neg_pos_ratio"),
    )


def class_weights(labelled: DataFrame, table_name: str, label: str = "label") -> DataFrame:
    """Per label: balanced weight n / (2 n_label) and the positive scale factor."""
    per = labelled.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("rows"))
    # Totals over the handful of per-label rows, not over raw rows.
    every = Window.partitionBy()
    per = per.select(
        "label", "rows",
        F.sum("rows").over(every).alias("_n"),
        F.sum(F.when(F.col("label") == 1, F.col("rows")).otherwise(0)).over(every).alias("_pos"),
        F.sum(F.when(F.col("label") != 1, F.col("rows")).otherwise(0)).over(every).alias("_neg"),
    )
    return per.select(
        F.lit(table_name).alias("table_name"), F.col("label").cast("int").alias("label"), "rows",
        (F.col("_n") / (2.0 * F.col("rows"))).alias("balanced_weight"),
        F.when(F.col("label") == 1, F.try_divide(F.col("_neg"), F.col("_pos"))).otherwise(F.lit(1.0))
        .alias("scale_weight"),
    )
