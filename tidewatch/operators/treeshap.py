"""Exact path-dependent TreeSHAP for MLlib random forests and boosted trees, as a Spark job.

Gives the values of Lundberg, Erion and Lee (2018, arXiv:1802.03888). A
Shapley value is the integral over t of a feature's effect when every other
feature is known with probability t. For one leaf this is a polynomial in t, so
a few quadrature points give it exactly, and one walk over a tree sums up all
leaves. In a lower part of a tree, rows that take the same decisions get the
same values; these are computed once per batch and not once per row. Trees
(model-sized) are broadcast; rows are split across tasks by ``mapInPandas``.

Explained output: a forest's class-1 probability, the mean over trees of the
leaf's class-1 share, or the log-odds of a boosted model, twice the weighted sum
of its trees. Cover is the weighted training count of a node.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators.models import complete_rows
from tidewatch.operators.sampling import sample_n_per_group

#: Rows for which it does not pay to look for equal decisions.
FEW_ROWS = 2000
#: Decisions that tell the rows of a lower part of a tree apart.
GROUP_BITS = 18
#: Rows explained at a time: the more there are, the more share their decisions.
ROWS_AT_ONCE = 100_000


def forest_tables(spark: SparkSession, model_path: str) -> list:
    """Trees of a saved forest as dicts of arrays, read from the model's Parquet node data."""
    return _tables(spark, model_path, lambda tree, stats, _: (
        stats.sum(), stats[1] / stats.sum() if stats.sum() > 0 and len(stats) > 1 else 0.0))


def boosted_tables(spark: SparkSession, model_path: str) -> list:
    """Trees of a saved boosted classifier, with values whose mean over the trees is the log-odds of class 1."""
    weights = {r.tree: r.weight for r in spark.read.parquet(f"{model_path}/treesMetadata").toDF("tree", "metadata", "weight").collect()}
    return _tables(spark, model_path, lambda tree, stats, prediction: (stats[0], 2 * len(weights) * weights[tree] * prediction))


def _tables(spark: SparkSession, model_path: str, cover_and_value) -> list:
    nodes = spark.read.parquet(f"{model_path}/data").select(
        "treeID", "nodeData.id", "nodeData.prediction", "nodeData.impurityStats", "nodeData.leftChild", "nodeData.rightChild",
        "nodeData.split.featureIndex", "nodeData.split.leftCategoriesOrThreshold").toPandas()
    trees = []
    for tree, t in nodes.groupby("treeID"):
        t = t.sort_values("id")
        n = int(t["id"].max()) + 1
        left = np.full(n, -1, dtype=np.int64)
        right = np.full(n, -1, dtype=np.int64)
        feat = np.full(n, -1, dtype=np.int64)
        thr = np.zeros(n)
        cover = np.zeros(n)
        value = np.zeros(n)
        for r in t.itertuples(index=False):
            i = int(r.id)
            stats = np.asarray(r.impurityStats, dtype=float)
            cover[i], value[i] = cover_and_value(tree, stats, r.prediction)
            if r.leftChild >= 0:
                left[i], right[i] = int(r.leftChild), int(r.rightChild)
                feat[i] = int(r.featureIndex)
                thr[i] = float(r.leftCategoriesOrThreshold[0])
        trees.append({"left": left, "right": right, "feature": feat, "threshold": thr,
                      "cover": cover, "value": value})
    return trees


@lru_cache
def _quadrature(n_features: int) -> tuple:
    """Points and weights that integrate polynomials of a degree below ``n_features`` over 0 to 1 exactly."""
    points, weights = np.polynomial.legendre.leggauss((n_features + 1) // 2)
    return (points + 1) / 2, weights / 2


def _shares(tree: dict) -> tuple:
    """For each node: of the training weight, the share that passes all tests of its parent's feature on the way to the
    parent, and to the node itself; and how many features are tested on the way to the node."""
    left, right, feature, cover = (tree[k].tolist() for k in ("left", "right", "feature", "cover"))
    before, after, tested = np.ones(len(left)), np.ones(len(left)), np.zeros(len(left), dtype=np.int64)
    waiting = [(0, {})]
    while waiting:
        node, path = waiting.pop()
        tested[node] = len(path)
        if left[node] >= 0:
            for child in (left[node], right[node]):
                before[child] = path.get(feature[node], 1.0)
                after[child] = before[child] * cover[child] / cover[node]
                waiting.append((child, path | {feature[node]: after[child]}))
    return before, after, tested


def _add_below(x, n: int, tree: dict, shares: tuple, node: int, inner: list, path: dict, phi: dict) -> None:
    """Add to ``phi`` (feature -> values) what the leaves below ``node`` give ``n`` rows, whose values are ``x[feature]``.

    ``inner`` are the splits below ``node``. ``path`` holds for each feature tested above it whether a row passes all
    these tests (1 or 0), and the share of the training weight that does.
    """
    left, right, feature, threshold, value = (tree[k] for k in ("left", "right", "feature", "threshold", "value"))
    below = np.concatenate([left[inner], right[inner], [node]]).astype(np.int64)
    t, weights = _quadrature(max(1, int(shares[2][below].max())))
    old, new = shares[0][below, None], shares[1][below, None]

    def on(share):
        return t + (1 - t) * share

    def gain(share):
        return weights * (1 - share) / on(share)

    # What a test changes for a row that failed the feature before (0), fails now (1) or still passes (2).
    off = np.broadcast_to(-weights / (1 - t), (len(below), len(t)))
    ratios = dict(zip(below.tolist(), np.stack([np.broadcast_to(new / old, off.shape), (1 - t) * new / on(old), on(new) / on(old)], axis=1)))
    gains = dict(zip(below.tolist(), np.stack([0 * off, off - gain(old), gain(new) - gain(old)], axis=2)))
    every, first = np.ones(n, dtype=np.int64), 3 * np.arange(n)

    def recurse(node, product, passed):
        if left[node] < 0:
            return product * value[node]
        d, total = feature[node], 0.0
        passes = passed.get(d, every)
        goes_left = passes & (x[d] <= threshold[node])  # NaN compares false and goes right, as in MLlib.
        for child, now in ((left[node], goes_left), (right[node], passes - goes_left)):
            case = passes + now
            found = recurse(child, product * ratios[child].take(case, axis=0), passed | {d: now})
            phi[d] += (found @ gains[child]).ravel().take(first + case)
            total = total + found
        return total

    product = np.ones((n, len(t)))
    for passes, share in path.values():
        product *= np.stack([(1 - t) * share, on(share)]).take(passes, axis=0)
    total = recurse(node, product, {d: passes for d, (passes, _) in path.items()})
    for d, (passes, share) in path.items():
        phi[d] += np.where(passes, total @ gain(share), total @ off[0])


def _alike(codes: np.ndarray, bits: int) -> tuple:
    """The distinct codes, a row that has each, and each row's position among them."""
    if bits > 20:
        return np.unique(codes, return_index=True, return_inverse=True)
    at = np.full(1 << bits, -1, dtype=np.int64)
    at[codes] = np.arange(len(codes))
    distinct = np.flatnonzero(at >= 0)
    rows = at[distinct]
    at[distinct] = np.arange(len(distinct))
    return distinct, rows, at.take(codes)


def tree_shap_values(x: np.ndarray, tree: dict, phi: np.ndarray) -> None:
    """Add one tree's SHAP values for rows ``x`` (features x rows) into ``phi`` (features x rows)."""
    left, right, feature, threshold, cover = (tree[k] for k in ("left", "right", "feature", "threshold", "cover"))
    shares = _shares(tree)

    def tests(node):
        return [] if left[node] < 0 else [node, *tests(left[node]), *tests(right[node])]

    if x.shape[1] <= FEW_ROWS:
        _add_below(x, x.shape[1], tree, shares, 0, tests(0), {}, phi)
        return

    def descend(node, codes, path):
        """``codes`` has one bit per feature of ``path``: does the row pass all its tests so far?"""
        inner = tests(node)
        if inner and len(path) + len(inner) > GROUP_BITS:
            d = feature[node]
            bit, share = path.get(d, (len(path), 1.0))
            passes = codes >> bit & 1 if d in path else 1
            goes_left = x[d] <= threshold[node]
            for child, follows in ((left[node], goes_left), (right[node], ~goes_left)):
                now = codes & ~(1 << bit) | (passes & follows).astype(codes.dtype) << bit
                descend(child, now, path | {d: (bit, share * cover[child] / cover[node])})
            return
        # Rows that take the same decisions from here on get the same values.
        bits = len(path) + len(inner)
        for i, k in enumerate(inner, len(path)):
            codes = codes | (x[feature[k]] <= threshold[k]).astype(codes.dtype) << i
        distinct, rows, position = _alike(codes, bits)
        needed = set(feature[inner].tolist())
        part = {d: np.zeros(len(rows)) for d in needed | set(path)}
        known = {d: (distinct >> bit & 1, share) for d, (bit, share) in path.items()}
        _add_below({d: x[d].take(rows) for d in needed}, len(rows), tree, shares, node, inner, known, part)
        for d, values in part.items():
            phi[d] += values.take(position)

    descend(0, np.zeros(x.shape[1], dtype=np.int32 if len(x) < 31 else np.int64), {})


def expected_value(trees: list) -> float:
    """Mean over trees of the cover-weighted leaf value: the attribution base value."""
    vals = []
    for t in trees:
        leaves = t["left"] < 0
        vals.append(float(np.sum(t["cover"][leaves] * t["value"][leaves]) / t["cover"][0]))
    return float(np.mean(vals))


def forest_shap(x: np.ndarray, trees: list) -> np.ndarray:
    """Mean over ``trees`` of the SHAP values of rows ``x`` (rows x features)."""
    by_feature = np.ascontiguousarray(x.T)
    phi = np.zeros(by_feature.shape)
    for t in trees:
        tree_shap_values(by_feature, t, phi)
    return phi.T / len(trees)


def attributions(df: DataFrame, features: list, trees: list, keys: list) -> DataFrame:
    """Long table (keys..., feature, shap) of every row's attributions.

    Rows must have no missing feature. The trees go to the executors once
    per task through the closure (a broadcast of model-sized arrays).
    """
    spark = df.sparkSession
    bc = spark.sparkContext.broadcast(trees)
    key_fields = [df.schema[k] for k in keys]
    from pyspark.sql import types as T
    out_schema = T.StructType(key_fields + [T.StructField("feature", T.StringType()),
                                            T.StructField("shap", T.DoubleType())])

    def explained(held):
        phi = forest_shap(np.concatenate([pdf[features].to_numpy(dtype=float) for pdf in held]), bc.value)
        for pdf, values in zip(held, np.split(phi, np.cumsum([len(pdf) for pdf in held])[:-1])):
            out = {k: np.repeat(pdf[k].to_numpy(), len(features)) for k in keys}
            out["feature"] = np.tile(np.array(features, dtype=object), len(pdf))
            out["shap"] = values.reshape(-1)
            yield pd.DataFrame(out)

    def run(batches):
        held = []
        for pdf in batches:
            held.append(pdf)
            if sum(map(len, held)) >= ROWS_AT_ONCE:
                yield from explained(held)
                held = []
        if sum(map(len, held)):
            yield from explained(held)

    return df.select(*keys, *features).mapInPandas(run, out_schema)


def contributions(df: DataFrame, features: list, trees: list, out: str = "contributions") -> DataFrame:
    """``df`` with an array of each row's attributions in the order of ``features``; null where a feature is missing.

    They have 12 decimals, so that features without any effect are equal, and not ordered by rounding errors.
    """
    bc = df.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("array<double>")
    def explain(values: pd.DataFrame) -> pd.Series:
        x = values.to_numpy(dtype=float)
        known = ~np.isnan(x).any(axis=1)
        found = iter(np.round(forest_shap(x[known], bc.value), 12) + 0.0)
        return pd.Series([next(found) if complete else None for complete in known], dtype=object)

    return df.withColumn(out, explain(F.struct(*features)))


def mean_abs_attribution(attr: DataFrame, keys: list) -> DataFrame:
    return attr.groupBy(*keys, "feature").agg(F.avg(F.abs("shap")).alias("mean_abs_shap"))


def attribution_drift(events: DataFrame, features: list, monitored: list, trees: list, baseline: DataFrame,
                      min_rows: int, sample: int, missing_baseline: float = 1e-4) -> DataFrame:
    """Per batch of at least ``min_rows`` events: how far each monitored feature's mean absolute attribution moved.

    Attributions come from up to ``sample`` seeded events of the batch that
    have every feature; a batch without such events has attribution 0.
    ``baseline`` holds ``mean_abs_shap`` per feature.
    """
    sizes = events.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_rows)
    complete = events.where(complete_rows(features)).join(sizes.select("batch_id"), "batch_id", "left_semi")
    chosen = sample_n_per_group(complete, ["batch_id"], sample, "event_id")
    now = mean_abs_attribution(attributions(chosen, features, trees, ["batch_id", "event_id"]), ["batch_id"])
    grid = sizes.select("batch_id", F.explode(F.lit(list(monitored))).alias("feature"))
    before, after = F.col("baseline_shap"), F.col("batch_shap")
    return grid.join(now, ["batch_id", "feature"], "left").join(
        baseline.select("feature", F.col("mean_abs_shap").alias("_before")), "feature", "left").select(
        "batch_id", "feature", F.coalesce("_before", F.lit(missing_baseline)).alias("baseline_shap"),
        F.coalesce("mean_abs_shap", F.lit(0.0)).alias("batch_shap")).withColumn(
        "drift_ratio", F.abs(after - before) / (before + 1e-6))
