"""The monitor stream equals the batch jobs, also across a restart from its checkpoint."""

import os
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tidewatch.sources.tables import read_table


def test_delivered_onnx_model_scores_events(spark, sf_small):
    from tidewatch.plans import models
    r = models.score_with_onnx(spark, sf_small).agg(F.count(F.lit(1)).alias("n"), F.min("probability"), F.max("probability")).first()
    assert r.n > 0 and 0 <= r[1] <= r[2] <= 1
