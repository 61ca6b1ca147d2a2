"""Scoring with a supplied ONNX model as a Spark job.

Each Python worker builds one ONNX Runtime session per model and reuses it
for every Arrow batch it scores. A model gets a float32 matrix of the feature
columns in the given order and returns labels and class probabilities, these
as an array or as one map per row.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

_SESSIONS: dict = {}


def _session(model_bytes: bytes):
    key = hashlib.sha1(model_bytes).hexdigest()
    sess = _SESSIONS.get(key)
    if sess is None:
        import onnxruntime as ort
        opts = ort.SessionOptions()
        opts.intra_op_num_threads = 1
        sess = ort.InferenceSession(model_bytes, sess_options=opts, providers=["CPUExecutionProvider"])
        _SESSIONS[key] = sess
    return sess


def _probabilities(raw, n: int) -> np.ndarray:
    if isinstance(raw, list) and raw and isinstance(raw[0], dict):
        keys = sorted(raw[0])
        return np.array([[row[k] for k in keys] for row in raw], dtype=float)
    arr = np.asarray(raw, dtype=float)
    return arr.reshape(n, -1)


def onnx_scores(models: dict, version: Column, features: list) -> Column:
    """``prediction`` (the model's own label) and ``probability`` (class 1) as a struct column.

    ``models`` maps versions to the content of ONNX files; it goes to every
    executor, so it should hold the versions in use only. Each row is scored
    with the model of its ``version``; both fields are null if there is none
    or if a feature is null or NaN.
    """
    @F.pandas_udf("prediction int, probability double")
    def run(versions: pd.Series, rows: pd.DataFrame) -> pd.DataFrame:
        out = pd.DataFrame({"prediction": pd.Series(pd.NA, versions.index, "Int32"), "probability": np.nan}, versions.index)
        whole = rows.notna().all(axis=1)
        for name in versions[whole].dropna().unique():
            if name in models:
                at = whole & (versions == name)
                session = _session(models[name])
                label, raw = session.run(None, {session.get_inputs()[0].name: rows[at].to_numpy(dtype=np.float32)})[:2]
                out.loc[at, "prediction"] = np.asarray(label).reshape(-1).astype(np.int32)
                out.loc[at, "probability"] = _probabilities(raw, int(at.sum()))[:, 1]
        out["probability"] = out["probability"].astype("Float64")
        return out

    return run(version, F.struct(*[F.col(f).cast("double").alias(f) for f in features]))
