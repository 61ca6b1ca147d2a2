"""TreeSHAP against brute-force Shapley values with the path-dependent value function."""

import itertools
import math

import numpy as np

from tidewatch.operators import treeshap
from tidewatch.operators.treeshap import expected_value, forest_shap


def _tree(rng, depth, n_features):
    left, right, feat, thr, cover, value = [], [], [], [], [], []

    def grow(d, cov):
        i = len(left)
        left.append(-1), right.append(-1), feat.append(-1), thr.append(0.0), cover.append(cov), value.append(0.0)
        if d == depth or rng.random() < 0.2:
            value[i] = rng.random()
            return i
        feat[i] = int(rng.integers(n_features))
        thr[i] = float(rng.normal())
        share = float(rng.uniform(0.1, 0.9))
        left[i] = grow(d + 1, cov * share)
        right[i] = grow(d + 1, cov * (1 - share))
        return i

    grow(0, 100.0)
    return {k: np.asarray(v) for k, v in dict(left=left, right=right, feature=feat, threshold=thr,
                                               cover=cover, value=value).items()}


def _cond_exp(tree, x, subset, node=0):
    if tree["left"][node] < 0:
        return tree["value"][node]
    d = tree["feature"][node]
    lc, rc = tree["left"][node], tree["right"][node]
    if d in subset:
        return _cond_exp(tree, x, subset, lc if x[d] <= tree["threshold"][node] else rc)
    c = tree["cover"][node]
    return (tree["cover"][lc] * _cond_exp(tree, x, subset, lc) + tree["cover"][rc] * _cond_exp(tree, x, subset, rc)) / c


def _brute(tree, x, m):
    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for r in range(len(others) + 1):
            for s in itertools.combinations(others, r):
                w = math.factorial(len(s)) * math.factorial(m - len(s) - 1) / math.factorial(m)
                phi[i] += w * (_cond_exp(tree, x, set(s) | {i}) - _cond_exp(tree, x, set(s)))
    return phi


def test_matches_brute_force_and_is_additive():
    rng = np.random.default_rng(7)
    m = 4
    trees = [_tree(rng, 4, m) for _ in range(3)]
    x = rng.normal(size=(6, m))
    phi = forest_shap(x, trees)
    base = expected_value(trees)
    for r in range(len(x)):
        expect = np.mean([_brute(t, x[r], m) for t in trees], axis=0)
        np.testing.assert_allclose(phi[r], expect, atol=1e-10)
        pred = np.mean([_cond_exp(t, x[r], set(range(m))) for t in trees])
        assert abs(base + phi[r].sum() - pred) < 1e-10


def test_rows_with_the_same_decisions_are_explained_once(monkeypatch):
    rng = np.random.default_rng(8)
    m, explained = 5, []
    trees = [_tree(rng, 7, m) for _ in range(3)]
    x = rng.normal(size=(4000, m))
    plain = np.concatenate([forest_shap(part, trees) for part in np.split(x, 8)])
    add_below = treeshap._add_below
    monkeypatch.setattr(treeshap, "_add_below", lambda x, n, *args: (explained.append(n), add_below(x, n, *args)))
    for bits in (treeshap.GROUP_BITS, 3):
        monkeypatch.setattr(treeshap, "GROUP_BITS", bits)
        explained.clear()
        np.testing.assert_allclose(forest_shap(x, trees), plain, atol=1e-12)
        assert max(explained) < len(x) / 4


def test_features_without_effect_are_equal(spark):
    rng = np.random.default_rng(9)
    trees = [_tree(rng, 5, 4) | {"value": np.full(63, 0.1)} for _ in range(5)]
    rows = spark.createDataFrame(rng.normal(size=(20, 4)).tolist(), ["a", "b", "c", "d"])
    found = treeshap.contributions(rows, ["a", "b", "c", "d"], trees).select("contributions").distinct().collect()
    assert [r.contributions for r in found] == [[0.0] * 4]
