"""Laws of the model jobs: the retraining corpus counts and the bank stream result."""

import math

import pandas as pd

from tests import brute
from tidewatch.plans import models


def test_retrain_corpus_counts(spark, sf_small):
    hist = pd.read_parquet(f"{sf_small}/card_history.parquet")
    ev = brute.feed_events(pd.read_parquet(f"{sf_small}/inference_feed.parquet"), "creditcard")
    y = ev.d.map(lambda d: d.get("true_label"))
    lab = y[y.notna()]
    pos = int((lab == 1).sum())
    w = max(1, math.floor(100 / max(1, pos)))
    got = {(r.source, r.label): r for r in models.retrain_corpus(spark, sf_small).collect()}
    assert got[("baseline", 1)].rows == (hist["class"] == 1).sum()
    assert got[("baseline", 0)].rows == min(50_000, (hist["class"] == 0).sum())
    for label in (0, 1):
        n = int((lab == label).sum())
        r = got[("lake", label)]
        assert (r.rows, r.distinct_ids, r.weight) == (n * w, n, w)
