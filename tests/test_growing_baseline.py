"""Profiles that grow by batches, the screening of all inputs, and p-values of large samples."""

import numpy as np
import pytest

from tests.brute import ks
from tidewatch import spec as S
from tidewatch.functions import stats
from tidewatch.operators import growing_profile as G
from tidewatch.plans import card_drift
from tidewatch.plans import inputs as I


def test_kolmogorov_pvalues():
    assert 1 - stats.kolmogorov_pvalue(0.274, 10) == pytest.approx(0.6284796154565, abs=1e-12)  # published by Marsaglia, Tsang and Wang
    for d, n in ((0.02, 2000), (0.01, 5000), (0.02, 10_000)):
        assert stats._kolmogorov_matrix(d, n) == pytest.approx(stats._kolmogorov_series(d, n), abs=1e-7)
    assert stats.kolmogorov_pvalue(0.0021, 1_000_000) == pytest.approx(2 * np.exp(-(6 * 2100 + 1) ** 2 / 18e6), rel=1e-4)
    draws = np.sort(np.random.default_rng(1).random((20_000, 8)), axis=1)
    d = np.maximum(np.arange(1, 9) / 8 - draws, draws - np.arange(8) / 8).max(axis=1)
    assert stats.kolmogorov_pvalue(0.35, 8) == pytest.approx((d >= 0.35).mean(), abs=0.01)
    assert [stats.kolmogorov_pvalue(d, 100) for d in (0.0, 0.005, 0.5, 1.0)] == [1, 1, 0, 0]


def test_profile_after_each_batch(spark, sf_small):
    columns = I.monitored_history_columns()
    history = I.read_table(spark, sf_small, "card_history").select(*columns.values()).toPandas().astype(float)
    events = I.card_events(spark, sf_small).select("batch_id", *columns).toPandas()
    rows = {(r.feature, r.batch_id): r for r in card_drift.extend_card_baseline(spark, sf_small).collect()}
    assert set(rows) == {(f, b) for f in columns for b in events["batch_id"].unique()}
    for (feature, batch), r in rows.items():
        x = np.concatenate((history[columns[feature]], events[feature][events["batch_id"] <= batch].astype(float)))
        x, edges = np.sort(x[~np.isnan(x)]), np.array(r.bin_edges)
        assert r.n_values == len(x) and edges[0] == round(x[0], 6) and edges[-1] == round(x[-1], 6)
        for k, edge in enumerate(edges[1:-1], 1):
            assert (x < edge - 1e-6).sum() <= (k / 10 + 0.005) * len(x) + 1 and (x <= edge + 1e-6).sum() >= (k / 10 - 0.005) * len(x) - 1
        shares = np.bincount(np.searchsorted(edges[1:-1], x, "right"), minlength=10) / len(x)
        assert np.abs(shares - r.expected_proportions).max() <= 0.01


def test_a_batch_counts_once_and_ties_fall_in_the_right_bin(spark, tmp_path):
    path = str(tmp_path / "sketches")
    batch = spark.createDataFrame([(1, 1.0)] * 50 + [(1, 2.0)] * 50 + [(1, None), (1, float("nan"))], "batch_id long, x double")
    for _ in range(2):
        G.add_batches(batch, path, {"x": "x"})
    G.add_batches(spark.createDataFrame([(2, None)], "batch_id long, x double"), path, {"x": "x"})
    for r in G.profiles(spark, path).collect():
        shares = np.bincount(np.searchsorted(r.bin_edges[1:-1], [1.0] * 50 + [2.0] * 50, "right"), minlength=10) / 100
        assert r.n_values == 100 and r.expected_proportions == shares.tolist()


def test_every_input_is_screened(spark, sf_small):
    history = I.read_table(spark, sf_small, "card_history").toPandas()
    events = I.card_events(spark, sf_small).select(*S.CARD_FEATURES).toPandas().astype(float)
    found = {r.feature: r for r in card_drift.screen_model_inputs(spark, sf_small).collect()}
    assert list(found) == list(S.CARD_FEATURES) or set(found) == set(S.CARD_FEATURES)
    for feature, r in found.items():
        a, b = (np.sort(x[~np.isnan(x)]) for x in (events[feature].to_numpy(), history[S.history_column(feature)].to_numpy(dtype=float)))
        assert (r.n_events, r.n_history) == (len(a), len(b)) and r.ks_stat == pytest.approx(ks(a, b)[0], abs=1e-12)
        exact = (stats.ks_exact_pvalue_numpy(r.ks_stat, len(a), len(b)) if max(len(a), len(b)) <= 10_000
                 else stats.kolmogorov_pvalue(r.ks_stat, round(len(a) * len(b) / (len(a) + len(b)))))
        assert r.ks_pvalue == pytest.approx(exact, abs=1e-10)
