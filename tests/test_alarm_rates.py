import math

import numpy as np

from tests import brute
from tidewatch.operators.alarm_rates import alarm_rates
from tidewatch.operators.profile import binned_profile


def _rates(values, **options):
    return {(r.feature, r.batch_size): r for r in alarm_rates(values, binned_profile(values), **options).collect()}


def test_rates_of_a_feature_with_two_values(spark):
    """Every possible batch is weighed by its probability."""
    low, high, size = 30, 70, 10
    reference = np.array([0.0] * low + [1.0] * high)
    values = spark.createDataFrame([("amount", float(v)) for v in reference], "feature string, value double")
    edges = brute.edges_and_shares(reference)
    alarms = gated = 0.0
    cases = []
    for ones in range(size + 1):
        weight = math.comb(size, ones) * 0.7 ** ones * 0.3 ** (size - ones)
        batch = np.array([1.0] * ones + [0.0] * (size - ones))
        psi, p = brute.psi(batch, *edges), brute.ks(batch, reference)[1]
        alarms += weight * (psi >= 0.25)
        gated += weight * (psi >= 0.25 and p < 0.05)
        cases.append((psi, weight))
    got = _rates(values, sizes=(size,))["amount", size]
    assert abs(got.psi_alarm_rate - alarms) < 0.02
    assert abs(got.drift_alarm_rate - gated) < 0.02
    assert sum(w for psi, w in cases if psi > got.psi_limit + 1e-8) <= 0.06
    assert sum(w for psi, w in cases if psi >= got.psi_limit - 1e-8) >= 0.04


def test_rates_against_drawn_batches(spark):
    """Half of the values are equal, the others all differ; a feature without values gives no row."""
    random = np.random.default_rng(1)
    reference = np.concatenate((np.zeros(1500), random.normal(size=1500)))
    values = spark.createDataFrame([("amount", float(v)) for v in reference], "feature string, value double")
    edges = brute.edges_and_shares(reference)
    got = _rates(values, sizes=(30, 100))
    assert set(got) == {("amount", 30), ("amount", 100)}
    for size in (30, 100):
        batches = random.choice(reference, (4000, size))
        psi = np.array([brute.psi(b, *edges) for b in batches])
        p = np.array([brute.ks(b, reference)[1] for b in batches])
        row = got["amount", size]
        assert abs(row.psi_alarm_rate - (psi >= 0.25).mean()) < 0.035
        assert abs(row.drift_alarm_rate - ((psi >= 0.25) & (p < 0.05)).mean()) < 0.035
        assert 0.03 < (psi > row.psi_limit).mean() < 0.07
        assert row.drift_alarm_rate <= row.psi_alarm_rate
    assert _rates(values.repartition(5), sizes=(30, 100)) == got
    assert _rates(values.where("false")) == {}
