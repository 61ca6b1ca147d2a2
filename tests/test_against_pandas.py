"""Jobs checked against independent pandas computations at sf0.01 and on the odd tables."""

import json
import math

import numpy as np
import pandas as pd
import pytest

from tests import brute
from tidewatch.plans import  quality, registry

CATS = ["job", "marital", "education", "default", "housing", "loan", "contact", "month", "poutcome"]


@pytest.fixture(scope="module", params=["small", "odd"])
def base(request, sf_small, odd_dir):
    return sf_small if request.param == "small" else odd_dir


def _feed(base):
    return pd.read_parquet(f"{base}/inference_feed.parquet")


def _card(base):
    ev = brute.feed_events(_feed(base), "creditcard")
    ev["y"] = ev.d.map(lambda d: d.get("true_label"))
    ev["p"] = ev.d.map(lambda d: d.get("predicted_label"))
    ev["s"] = ev.d.map(lambda d: d.get("predicted_probability"))
    ev["v"] = ev.d.map(lambda d: None if d.get("model_version") is None else d["model_version"].strip(" "))
    return ev


def test_batch_model_performance(spark, base):
    ev = _card(base)
    sizes = ev.groupby("batch_id").size()
    lab = ev[ev.y.notna() & ev.p.notna() & ev.batch_id.map(lambda b: sizes[b] >= 10)]
    got = {(r.batch_id, r.model_version): r for r in quality.batch_model_performance(spark, base).collect()}
    want = lab.groupby(["batch_id", "v"])
    assert len(got) == len(want)
    for (b, v), g in want:
        tp, fp, fn, tn = brute.confusion(g.y, g.p)
        f1 = brute.ratio(2 * tp, 2 * tp + fp + fn)
        f0 = brute.ratio(2 * tn, 2 * tn + fn + fp)
        present = [f for f, ok in ((f1, tp + fn + fp > 0), (f0, tn + fp + fn > 0)) if ok]
        r = got[(b, v)]
        assert r.record_count == len(g)
        assert math.isclose(r.fraud_f1, f1) and math.isclose(r.macro_f1, sum(present) / len(present))
        assert math.isclose(r.accuracy, (tp + tn) / len(g))


def test_classification_report(spark, base):
    ev = _card(base)
    lab = ev[ev.y.notna() & ev.p.notna()]
    got = {(r.model_version, r.class_label): r for r in quality.classification_report_by_version(spark, base).collect()}
    n = 0
    for v, g in lab.groupby("v"):
        tp, fp, fn, tn = brute.confusion(g.y, g.p)
        per = {}
        for c, (cor, pred, lab_c) in {"0": (tn, tn + fn, tn + fp), "1": (tp, tp + fp, tp + fn)}.items():
            if pred + lab_c == 0:
                continue
            p, r = brute.ratio(cor, pred), brute.ratio(cor, lab_c)
            per[c] = (p, r, brute.ratio(2 * p * r, p + r), lab_c)
        for c, (p, r, f, s) in per.items():
            row = got[(v, c)]
            assert math.isclose(row.precision, p) and math.isclose(row.recall, r) and math.isclose(row.f1, f)
            assert row.support == s
        tot = sum(x[3] for x in per.values())
        for name, w in (("macro avg", {c: 1 / len(per) for c in per}), ("weighted avg", {c: per[c][3] / tot for c in per})):
            row = got[(v, name)]
            assert math.isclose(row.f1, sum(per[c][2] * w[c] for c in per), abs_tol=1e-12)
            assert row.support == tot
        n += len(per) + 2
    assert len(got) == n


def test_roc_pr(spark, base):
    ev = _card(base)
    ok = ev[ev.y.notna() & ev.s.notna()]
    ok = ok[~ok.s.astype(float).isna()]
    got = {r.model_version: r for r in quality.roc_pr_by_model_version(spark, base).collect()}
    assert len(got) == ok.v.nunique()
    for v, g in ok.groupby("v"):
        auc, ap = brute.auc_ap(g.y.astype(int), g.s.astype(float))
        r = got[v]
        assert r.positives == (g.y == 1).sum()
        assert (r.roc_auc is None) == (auc is None) and (auc is None or math.isclose(r.roc_auc, auc))
        assert (r.average_precision is None) == (ap is None) and (ap is None or math.isclose(r.average_precision, ap))
    approx = {r.batch_id: r for r in quality.approx_roc_auc(spark, base).collect()}
    for b, g in ok.groupby("batch_id"):
        auc, _ = brute.auc_ap(g.y.astype(int), g.s.astype(float))
        if auc is None:
            assert b not in approx
        else:
            assert abs(approx[b].roc_auc - auc) <= 1e-3


def _registry(base):
    reg = pd.read_parquet(f"{base}/model_registry.parquet")
    out = []
    for r in reg.itertuples(index=False):
        d = json.loads(r.entry_json)
        t = d.get("timestamp") or d.get("trained_at")
        out.append(dict(entry_no=r.entry_no, dataset=d.get("dataset", "creditcard"), version=d.get("version"),
                        status=d.get("status"), f1=d.get("f1"),
                        t=pd.Timestamp(t).tz_convert("UTC") if t else None))
    return pd.DataFrame(out)


def test_approx_edges_rank_error(spark, base):
    hist = pd.read_parquet(f"{base}/card_history.parquet")
    got = {r.feature: r for r in __import__("tidewatch.plans.card_drift", fromlist=["x"]).approx_baseline_edges(spark, base).collect()}
    for f, r in got.items():
        x = np.sort(hist[f.lower()].dropna().to_numpy())
        assert len(r.bin_edges) == 11 and len(r.expected_proportions) == 10
        inner = np.array(r.bin_edges[1:-1])
        counts = np.bincount(np.searchsorted(inner, x, side="right"), minlength=10)
        assert np.allclose(r.expected_proportions, [round(c / len(x), 6) for c in counts])


def test_register_model_version(spark, base):
    entry = {"dataset": "creditcard", "version": "v_new", "model_type": "rf", "f1": 0.5, "precision": 0.6,
             "recall": 0.4, "registered_at": "2026-11-05T00:00:00Z"}
    once = registry.register_model_version(spark, base, entry).toPandas().sort_values("entry_no")
    reg = _registry(base)
    assert len(once) == len(reg) + 1
    new = once[once.version == "v_new"].iloc[0]
    assert new.entry_no == reg.entry_no.max() + 1 and new.status == "active"
    card = once[(once.dataset == "creditcard") & (once.version != "v_new")]
    assert (card.status == "superseded").all()
    other = once[once.dataset != "creditcard"].merge(reg, on="entry_no", suffixes=("", "_before"))
    assert len(other) == (reg.dataset != "creditcard").sum()
    assert (other.status.fillna("") == other.status_before.fillna("")).all()
    # Writing an existing version replaces it in place.
    again = dict(entry, version=reg[reg.dataset == "creditcard"].iloc[0].version)
    twice = registry.register_model_version(spark, base, again).toPandas()
    assert len(twice) == len(reg)
    row = twice[twice.version == again["version"]].iloc[0]
    assert row.entry_no == reg[reg.dataset == "creditcard"].iloc[0].entry_no and row.status == "active"
