"""Laws of the drift presets and the replay schedule."""

import json

import numpy as np
import pandas as pd

from tidewatch.plans import  replay


def test_replay_schedule(spark, sf_small):
    hist = pd.read_parquet(f"{sf_small}/card_history.parquet").sort_values("row_no").reset_index(drop=True)
    out = replay.replay_history_as_events(spark, sf_small, phase_seconds=10).toPandas()
    out = out.sort_values("row_no").reset_index(drop=True)
    assert list(out.row_no) == list(hist.row_no)
    k = np.arange(len(out))
    phases = np.array(["NORMAL", "MILD DRIFT", "SEVERE DRIFT"])[(k // 100) % 3]
    assert list(out.phase) == list(phases)
    gaps = out.event_time.diff().dropna().dt.total_seconds()
    assert np.allclose(gaps, 0.1)
    first = json.loads(out.payload[0])
    assert first["dataset"] == "creditcard" and first["model_version"] == "v1"
    assert first["true_label"] == int(hist["class"][0]) and "V14" in first["features"]
