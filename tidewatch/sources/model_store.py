"""A lasting store of models, their registry and the tables made for them.

Nothing in it is overwritten: a model is saved once under its version, and
every write of a table adds a version of that table. Readers take the newest
complete one, so a promotion is visible to running streams at once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel, RandomForestClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch.operators import registry as R
from tidewatch.operators import treeshap as TS
from tidewatch.sources.versioned import latest_version, read_latest, update, write_version
from tidewatch.streaming.lake import exists


def new_version(kind: str) -> str:
    return f"{kind}-{datetime.now(timezone.utc).strftime('%Y%m%dT%H%M%S')}-{uuid.uuid4().hex[:6]}"


class ModelStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def save(self, model: PipelineModel, version: str) -> None:
        model.save(f"{self.root}/models/{version}")
        for kind, folder in ((RandomForestClassificationModel, "forests"), (GBTClassificationModel, "boosted")):
            if isinstance(model.stages[-1], kind):
                model.stages[-1].save(f"{self.root}/{folder}/{version}")

    def has(self, version: str | None) -> bool:
        return version is not None and exists(self.spark, f"{self.root}/models/{version}")

    def load(self, version: str) -> PipelineModel:
        return PipelineModel.load(f"{self.root}/models/{version}")

    def trees(self, version: str) -> list:
        """Node arrays of a stored forest."""
        return TS.forest_tables(self.spark, f"{self.root}/forests/{version}")

    def boosted_trees(self, version: str) -> list:
        """Node arrays of a stored boosted model."""
        return TS.boosted_tables(self.spark, f"{self.root}/boosted/{version}")

    def is_forest(self, version: str) -> bool:
        return exists(self.spark, f"{self.root}/forests/{version}")

    def path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def read(self, table: str) -> DataFrame | None:
        return None if latest_version(self.spark, self.path(table)) is None else read_latest(self.spark, self.path(table))

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        write_version(rows, self.path(table))
        return self.read(table)

    def once(self, table: str, make: Callable[[], DataFrame]) -> DataFrame:
        """The stored table, made and written first if there is none."""
        found = self.read(table)
        return self.write(table, make()) if found is None else found

    def register(self, entry: dict) -> None:
        """Make ``entry`` the only active version of its dataset; entries that others register meanwhile stay."""
        update(self.spark, self.path("registry"), lambda registry: R.upsert(registry, entry))

    def active(self, dataset: str) -> str | None:
        """The active version of a dataset whose model is in the store."""
        registry = self.read("registry")
        if registry is None:
            return None
        row = registry.where((F.col("dataset") == dataset) & (F.col("status") == "active")).orderBy(
            F.desc_nulls_last("registered_at"), F.desc("entry_no")).first()
        return row.version if row and self.has(row.version) else None
