import numpy as np
import pandas as pd
import pytest

from tests import brute
from tidewatch.plans import card_drift

MON = ["V14", "V4", "V12", "V10", "V11"]


@pytest.fixture(scope="module")
def frames(sf_small):
    feed = pd.read_parquet(f"{sf_small}/inference_feed.parquet")
    hist = pd.read_parquet(f"{sf_small}/card_history.parquet")
    return brute.feed_events(feed, "creditcard"), hist


def _valid(s):
    s = np.asarray(s, dtype=float)
    return s[~np.isnan(s)]


def test_profile_matches_numpy(spark, sf_small, frames):
    _, hist = frames
    got = {r.feature: r for r in card_drift.profile_card_baseline(spark, sf_small).collect()}
    assert set(got) == set(MON)
    for f in MON:
        x = _valid(hist[f.lower()])
        edges, shares = brute.edges_and_shares(x)
        r = got[f]
        assert r.n_values == len(x)
        np.testing.assert_allclose(r.bin_edges, edges, atol=1e-12, rtol=0)
        np.testing.assert_allclose(r.expected_proportions, shares, atol=1e-12, rtol=0)
        assert abs(r.std - round(float(np.std(x)), 6)) < 1e-12


def test_psi_and_ks_match_brute_force(spark, sf_small, frames):
    ev, hist = frames
    prof = {f: brute.edges_and_shares(_valid(hist[f.lower()])) for f in MON}
    psi = {(r.batch_id, r.feature): r for r in card_drift.numeric_psi_by_batch(spark, sf_small).collect()}
    ks = {(r.batch_id, r.feature): r for r in card_drift.ks_test_by_batch(spark, sf_small).collect()}
    expected_keys = set()
    for f in MON:
        vals = brute.feature(ev, f)
        for b, grp in vals.groupby(ev.batch_id):
            x = _valid(grp)
            if len(x) == 0:
                continue
            expected_keys.add((b, f))
            e = brute.psi(x, *prof[f])
            assert abs(psi[(b, f)].psi - e) < 1e-9, (b, f)
            d, p = brute.ks(x, _valid(hist[f.lower()]))
            assert abs(ks[(b, f)].ks_stat - d) < 1e-12, (b, f)
            assert abs(ks[(b, f)].ks_pvalue - p) < 1e-9
            assert ks[(b, f)].n_values == len(x)
    assert set(psi) == expected_keys
    assert set(ks) == expected_keys


def test_approx_ks_within_bound(spark, sf_small):
    exact = {(r.batch_id, r.feature): r.ks_stat for r in card_drift.ks_test_by_batch(spark, sf_small).collect()}
    approx = {(r.batch_id, r.feature): r.ks_stat for r in card_drift.approx_ks_by_batch(spark, sf_small).collect()}
    assert set(exact) == set(approx)
    assert max(abs(exact[k] - approx[k]) for k in exact) <= 0.005


def test_ranks_and_quality_of_groups_with_null_keys(spark):
    from tidewatch.operators.ecdf import distinct_value_ranks
    from tidewatch.operators.metrics import ranking_quality
    rows = [(None, 0.1, 0), (None, 0.4, 1), (None, 0.4, 0), ("a", 0.2, 1), ("a", 0.1, 0)]
    df = spark.createDataFrame(rows, "version string, value double, label int")
    ranks = {(r.version, r.value): (r.cum_lt, r.cum_le, r.n) for r in distinct_value_ranks(df, ["version"]).collect()}
    assert ranks == {(None, 0.1): (0, 1, 3), (None, 0.4): (1, 3, 3), ("a", 0.1): (0, 1, 2), ("a", 0.2): (1, 2, 2)}
    quality = {r.version: r.roc_auc for r in ranking_quality(df, ["version"], "label", "value").collect()}
    assert quality == {None: 0.75, "a": 1.0}
