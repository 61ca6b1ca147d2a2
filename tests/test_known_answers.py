"""Hand-derived answers for the drift, quality and alert formulas."""

import math

import pytest
from pyspark.sql import functions as F
from tidewatch.operators import drift as D
from tidewatch.operators import metrics as M
from tidewatch.operators import profile as P


def _cat_rows(spark, counts):
    rows = [(1, "f", c) for c, n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "g int, feature string, category string")


def test_categorical_drift_known_answers(spark):
    base = spark.createDataFrame([("f", "a", 0.5), ("f", "b", 0.5)], "feature string, category string, proportion double")
    r = D.categorical_drift(_cat_rows(spark, {"a": 90, "b": 10}), base, ["g"]).first()
    assert r.psi == pytest.approx(0.878534, abs=1e-6)
    assert r.chi2 == pytest.approx(64.0, abs=1e-9)
    assert r.p_value == pytest.approx(1.244192e-15, rel=1e-5)
    assert r.cramers_v == pytest.approx(0.8, abs=1e-12)
    assert r.drift_detected and r.any_drift
    r = D.categorical_drift(_cat_rows(spark, {"a": 50, "b": 49, "c": 1}), base, ["g"]).first()
    assert r.psi == pytest.approx(0.046353, abs=1e-6)
    assert r.chi2 == pytest.approx(998.03, abs=0.01)
    assert r.cramers_v == 1.0
    assert not r.drift_detected


def test_single_category_gives_zero_and_one(spark):
    base = spark.createDataFrame([("f", "a", 1.0)], "feature string, category string, proportion double")
    r = D.categorical_drift(_cat_rows(spark, {"a": 30}), base, ["g"]).first()
    assert (r.chi2, r.p_value, r.cramers_v) == (0.0, 1.0, 0.0)


def test_numeric_psi_known_answers(spark):
    edges = [float(i) for i in range(11)]
    prof = spark.createDataFrame([("f", edges, [0.1] * 10)],
                                 "feature string, bin_edges array<double>, expected_proportions array<double>")
    # 5 bins at 0.15 and 5 at 0.05 (20 values per unit of share).
    vals = [(1, "f", i + 0.5) for i in range(5) for _ in range(3)] + [(1, "f", i + 0.5) for i in range(5, 10)]
    r = D.numeric_psi(spark.createDataFrame(vals, "g int, feature string, value double"), prof, ["g"]).first()
    assert r.psi == pytest.approx(0.274653, abs=1e-6)
    one_bin = [(1, "f", 100.0)] * 7
    r = D.numeric_psi(spark.createDataFrame(one_bin, "g int, feature string, value double"), prof, ["g"]).first()
    assert r.psi == pytest.approx(12.433856, abs=1e-6)


def test_edge_repair(spark):
    df = spark.createDataFrame([([0.0, 0.0, 0.0, 1.0],)], "e array<double>")
    got = df.select(P.repair_edges(F.col("e"))).first()[0]
    assert got == pytest.approx([0.0, 0.00001, 0.00002, 1.0], abs=1e-15)


def test_ks_known_answer(spark):
    ref = spark.createDataFrame([("f", float(v)) for v in range(1, 11)], "feature string, value double")
    cur = spark.createDataFrame([(1, "f", v + 0.5) for v in range(5, 15)], "g int, feature string, value double")
    r = D.ks_test(cur, ref, ["g"]).first()
    assert r.ks_stat == pytest.approx(0.5, abs=1e-12)
    assert r.ks_pvalue == pytest.approx(0.164079, abs=1e-6)


def test_ks_exact_pvalue_known_answers(spark):
    ref = spark.createDataFrame([("f", float(v)) for v in range(1, 11)], "feature string, value double")
    far = spark.createDataFrame([(1, "f", float(v)) for v in range(11, 21)], "g int, feature string, value double")
    near = spark.createDataFrame([(1, "f", v + 0.5) for v in range(5, 15)], "g int, feature string, value double")
    r = D.ks_test(far, ref, ["g"], pvalue="exact").first()
    assert r.ks_stat == 1.0 and r.ks_pvalue == pytest.approx(1.082509e-05, rel=1e-6)
    r = D.ks_test(near, ref, ["g"], pvalue="auto").first()
    assert r.ks_pvalue == pytest.approx(0.167821, abs=1e-6)


def test_batch_quality_known_answers(spark):
    df = spark.createDataFrame([(1, "v", y, p) for y, p in [(0, 0), (0, 0), (0, 0), (1, 0), (1, 1)]],
                               "batch_id int, model_version string, true_label int, predicted_label int")
    r = M.batch_performance(df, min_rows=1).first()
    assert r.fraud_f1 == pytest.approx(0.666667, abs=1e-6)
    assert r.macro_f1 == pytest.approx(0.761905, abs=1e-6)
    assert r.accuracy == pytest.approx(0.8)
    zeros = spark.createDataFrame([(1, "v", 0, 0)] * 5, "batch_id int, model_version string, true_label int, predicted_label int")
    r = M.batch_performance(zeros, min_rows=1).first()
    assert (r.fraud_f1, r.macro_f1, r.accuracy) == (0.0, 1.0, 1.0)


def test_ranking_known_answers(spark):
    df = spark.createDataFrame([(1, 0, 0.1), (1, 0, 0.4), (1, 1, 0.35), (1, 1, 0.8)], "k int, y int, s double")
    r = M.ranking_quality(df, ["k"], "y", "s").first()
    assert r.roc_auc == pytest.approx(0.75)
    assert r.average_precision == pytest.approx(0.833333, abs=1e-6)
    a = M.approx_roc_auc(df, ["k"], "y", "s").first()
    assert abs(a.roc_auc - 0.75) < 1e-3


def test_approximate_area_tells_close_scores_apart(spark):
    """20,000 made-up scores within one millionth of each other, a third of them equal."""
    df = spark.range(20_000).selectExpr("1 AS k", "int(id % 7 = 0) AS y",
                                        "1e-6 * IF(id % 3 = 0, 0.5, rand(5) + 0.3 * int(id % 7 = 0)) AS s").persist()
    exact = M.ranking_quality(df, ["k"], "y", "s").first().roc_auc
    assert exact > 0.6 and abs(M.approx_roc_auc(df, ["k"], "y", "s").first().roc_auc - exact) < 1e-3


def test_python_compatible_rounding(spark):
    from tidewatch.functions.rounding import round_exact
    vals = [2.55915, 3.39925, 0.03125, -0.6205745, 1.0000005]
    df = spark.createDataFrame([(v,) for v in vals], "x double")
    got = [r[0] for r in df.select(round_exact(F.col("x"), 4)).collect()]
    assert got == [round(v, 4) for v in vals]
    assert not any(math.isnan(g) for g in got)
