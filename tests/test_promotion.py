"""Models in the store: training, promotion, and streams that follow the promoted version."""

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from tidewatch.plans import models as PM


def test_normals_of_the_training_part_come_first(spark):
    split = spark.range(100).selectExpr("id AS row_no", "int(id % 10 = 0) AS label", "IF(id < 30, 'test', 'train') AS split")
    few = PM.baseline_rows(split, 40)
    assert few.where("label = 1").count() == 10 and few.where("label = 0").count() == 40
    assert few.where("label = 0 and split = 'test'").count() == 0
    assert PM.baseline_rows(split, 70).where("label = 0 and split = 'test'").count() == 70 - 63
