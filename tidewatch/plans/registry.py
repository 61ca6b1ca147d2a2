"""Model registry jobs: normalisation, upserts, latest model, history, requests, version tags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tidewatch.operators import registry as R
from tidewatch.plans import inputs as I
from tidewatch.sources.feed import FEED_EVENTS_SQL_CTE
from tidewatch.sources.tables import read_table
from tidewatch.session import new_run_dir
from tidewatch.sources.versioned import update

# The entry written by the registered upsert job unless another is given.
DEFAULT_NEW_ENTRY = {
    "dataset": "creditcard", "version": "v_candidate", "model_type": "RandomForestClassifier",
    "f1": 0.0, "precision": 0.0, "recall": 0.0, "registered_at": "2026-11-03T00:00:00Z",
}


def normalized_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.normalize(read_table(spark, base_dir, "model_registry"))


def normalize_model_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry entries of three JSON shapes as one typed table with two feature arrays."""
    return normalized_registry(spark, base_dir)


def register_model_version(spark: SparkSession, base_dir: str, entry: dict | None = None, path: str | None = None) -> DataFrame:
    """Upsert ``entry`` as the active version of its dataset in the registry at ``path``, which starts with the given entries.

    The change takes effect at once as a whole, on top of what others write at the same time.
    """
    out = update(spark, path or new_run_dir(spark, "registry"), lambda found: R.upsert(
        normalized_registry(spark, base_dir) if found is None else found, entry or DEFAULT_NEW_ENTRY))
    return out.select("entry_no", "dataset", "version", "status", "f1", "registered_at")


def latest_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """Newest registered entry per dataset (status as stored)."""
    return R.latest_per_dataset(normalized_registry(spark, base_dir)).select(
        "dataset", "entry_no", "version", "status", "f1", "registered_at")


def registry_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every entry with version, status, quality and the reason it was trained."""
    reg = normalized_registry(spark, base_dir)
    return reg.select("entry_no", "dataset", "version", "status", "f1", "precision",
                      F.coalesce("trigger_reason", F.lit("Baseline training")).alias("reason"))


def card_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    reg = normalized_registry(spark, base_dir)
    return reg.where((F.col("dataset") == "creditcard") & F.col("registered_at").isNotNull()).select(
        "version", "registered_at", "entry_no")


# Reference SQL (DuckDB dialect); tests compare the jobs with it.

REGISTRY_HISTORY_SQL = """
SELECT entry_no,
       COALESCE(json_extract_string(entry_json, '$.dataset'), 'creditcard') AS dataset,
       json_extract_string(entry_json, '$.version') AS version,
       json_extract_string(entry_json, '$.status') AS status,
       CAST(json_extract(entry_json, '$.f1') AS DOUBLE) AS f1,
       CAST(json_extract(entry_json, '$.precision') AS DOUBLE) AS precision,
       COALESCE(json_extract_string(entry_json, '$.trigger_reason'), 'Baseline training') AS reason
FROM model_registry
"""

STALE_MODEL_CLIENTS_SQL = "WITH " + FEED_EVENTS_SQL_CTE + r""",
r AS (SELECT entry_no, json_extract_string(entry_json, '$.version') AS version,
             TRY_CAST(COALESCE(json_extract_string(entry_json, '$.timestamp'),
                               json_extract_string(entry_json, '$.trained_at')) AS TIMESTAMPTZ) AS t
      FROM model_registry
      WHERE COALESCE(json_extract_string(entry_json, '$.dataset'), 'creditcard') = 'creditcard'),
e AS (SELECT msg_key, msg_ts, msg_partition, msg_offset, TRIM(json_extract_string(j, '$.model_version'), ' ') AS sent,
             (SELECT ARG_MAX(version, (t, entry_no)) FROM r WHERE t <= CAST(msg_ts AS TIMESTAMPTZ)) AS registered
      FROM card)
SELECT msg_key, COUNT(*) AS events, COUNT(*) FILTER (WHERE sent <> registered) AS stale_events,
       LAST(sent ORDER BY msg_ts, msg_partition, msg_offset) AS latest_version,
       LAST(COALESCE(sent = registered, TRUE) ORDER BY msg_ts, msg_partition, msg_offset) AS up_to_date
FROM e GROUP BY msg_key
"""
