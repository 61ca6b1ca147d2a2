"""Brute-force NumPy/pandas versions of the statistics, used as independent checks."""

import json
import math

import numpy as np
import pandas as pd

ORIGIN = pd.Timestamp("2026-11-02T00:00:00Z")


def feed_events(feed: pd.DataFrame, dataset: str) -> pd.DataFrame:
    rows = []
    for r in feed.itertuples(index=False):
        try:
            d = json.loads(r.payload)
        except Exception:
            continue
        if not isinstance(d, dict) or d.get("event_id") is None or d.get("dataset") != dataset:
            continue
        rows.append((d["event_id"], r.msg_ts, r.msg_partition, r.msg_offset, d))
    ev = pd.DataFrame(rows, columns=["event_id", "msg_ts", "msg_partition", "msg_offset", "d"])
    ev = ev.sort_values(["msg_ts", "msg_partition", "msg_offset"]).drop_duplicates("event_id")
    ev["batch_id"] = ((ev.msg_ts - ORIGIN) // pd.Timedelta(hours=1)).astype("int64")
    return ev


def feature(ev: pd.DataFrame, name: str) -> pd.Series:
    def get(d):
        v = (d.get("features") or {}).get(name)
        return np.nan if v is None else float(v)
    return ev.d.map(get)


def edges_and_shares(x: np.ndarray):
    raw = np.percentile(x, np.arange(0, 101, 10))
    rep = [raw[0]]
    for e in raw[1:]:
        rep.append(rep[-1] + 1e-5 if e <= rep[-1] else e)
    edges = np.array([round(float(e), 6) for e in rep])
    inner = edges[1:-1]
    bins = np.searchsorted(inner, x, side="right")
    counts = np.bincount(bins, minlength=10)
    return edges, np.array([round(float(c) / len(x), 6) for c in counts])


def psi(values: np.ndarray, edges: np.ndarray, expected: np.ndarray) -> float:
    inner = edges[1:-1]
    bins = np.searchsorted(inner, values, side="right")
    a = np.bincount(bins, minlength=10) / len(values)
    a = np.maximum(a, 1e-6)
    e = np.maximum(expected, 1e-6)
    return float(np.sum((a - e) * np.log(a / e)))


def ks(x: np.ndarray, y: np.ndarray):
    x = np.sort(x)
    y = np.sort(y)
    pts = np.concatenate([x, y])
    fx = np.searchsorted(x, pts, side="right") / len(x)
    fy = np.searchsorted(y, pts, side="right") / len(y)
    d = float(np.max(np.abs(fx - fy)))
    n, m = len(x), len(y)
    lam = d * math.sqrt(n * m / (n + m))
    if lam < 0.2:
        p = 1.0
    else:
        p = 2 * sum((-1) ** (k - 1) * math.exp(-2 * k * k * lam * lam) for k in range(1, 101))
    return d, min(max(p, 0.0), 1.0)


def chi2_sf(x: float, dof: int) -> float:
    """Upper tail of the chi-square distribution via the regularised gamma function."""
    if x <= 0:
        return 1.0
    a, z = dof / 2.0, x / 2.0
    gln = math.lgamma(a)
    if z < a + 1:
        term = total = 1.0 / a
        ap = a
        for _ in range(10000):
            ap += 1
            term *= z / ap
            total += term
            if abs(term) < abs(total) * 1e-16:
                break
        return max(0.0, 1.0 - total * math.exp(-z + a * math.log(z) - gln))
    b = z + 1 - a
    c = 1e300
    d = 1 / b
    h = d
    for i in range(1, 10000):
        an = -i * (i - a)
        b += 2
        d = an * d + b
        d = 1e-300 if abs(d) < 1e-300 else d
        c = b + an / c
        c = 1e-300 if abs(c) < 1e-300 else c
        d = 1 / d
        h *= d * c
        if abs(d * c - 1) < 1e-16:
            break
    return math.exp(-z + a * math.log(z) - gln) * h


def categorical_stats(counts: dict, base: dict):
    n = sum(counts.values())
    cats = set(counts) | set(base)
    psi = 0.0
    obs, exp = [], []
    for c in cats:
        q = counts.get(c, 0) / n
        p = base.get(c, 0.0)
        psi += (q - p) * math.log((q + 1e-4) / (p + 1e-4))
        obs.append(max(counts.get(c, 0), 1e-3))
        exp.append(max(p * n, 1e-3))
    psi = max(psi, 0.0)
    scale = sum(obs) / sum(exp)
    exp = [e * scale for e in exp]
    if len(cats) <= 1:
        chi2, p_value = 0.0, 1.0
    else:
        chi2 = sum((o - e) ** 2 / e for o, e in zip(obs, exp))
        p_value = chi2_sf(chi2, len(cats) - 1)
    k = len(base)
    v = 0.0 if k <= 1 else min(1.0, math.sqrt(chi2 / (n * (k - 1))))
    return psi, chi2, p_value, v


def confusion(y, p):
    y, p = np.asarray(y), np.asarray(p)
    return (int(((y == 1) & (p == 1)).sum()), int(((y != 1) & (p == 1)).sum()),
            int(((y == 1) & (p != 1)).sum()), int(((y != 1) & (p != 1)).sum()))


def ratio(a, b):
    return a / b if b else 0.0


def auc_ap(y, s):
    y, s = np.asarray(y), np.asarray(s, dtype=float)
    pos, neg = s[y == 1], s[y != 1]
    auc = None
    if len(pos) and len(neg):
        gt = (pos[:, None] > neg[None, :]).sum()
        eq = (pos[:, None] == neg[None, :]).sum()
        auc = (gt + 0.5 * eq) / (len(pos) * len(neg))
    ap = None
    if len(pos):
        ap = 0.0
        prev = 0.0
        for t in sorted(set(s), reverse=True):
            sel = s >= t
            tp = (sel & (y == 1)).sum()
            rec = tp / len(pos)
            ap += (rec - prev) * tp / sel.sum()
            prev = rec
    return auc, ap
