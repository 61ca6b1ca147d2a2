"""Labelled bank calls as scored topic events whose customer groups change by phase."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import spec as S
from tidewatch.functions.rounding import round_exact
from tidewatch.operators import inject as INJ
from tidewatch.operators.ecdf import distinct_value_ranks
from tidewatch.plans.bank import accepted_bank_history
from tidewatch.plans.models import score_bank_rows
from tidewatch.plans.replay import EVENT_SPACING_S, publish_events, stable_uuid
from tidewatch.session import new_run_dir
from tidewatch.sources.feed import BANK_DATASET
from tidewatch.sources.model_store import ModelStore

MODEL_VERSION = "v1_bank"
#: Phases in the order in which they are sent, and the job cohort of each.
COHORTS = {INJ.NORMAL: "normal", INJ.MILD: "mild", INJ.SEVERE: "severe"}


def bank_traffic(scored: DataFrame, start: datetime = S.FEED_ORIGIN) -> DataFrame:
    """Events of scored bank rows, 0.1 s apart, phase after phase; jobs outside the cohorts are not sent."""
    phase = F.coalesce(*[F.when(F.col("job").isin(S.JOB_COHORTS[cohort]), F.lit(name)) for name, cohort in COHORTS.items()])
    rows = scored.withColumn("phase", phase).where("phase is not null")
    rows = rows.withColumn("_at", F.struct(F.array_position(F.array(*map(F.lit, COHORTS)), F.col("phase")).alias("phase"), "row_no"))
    ranks = distinct_value_ranks(rows.select(F.lit(0).alias("_g"), "_at"), ["_g"], "_at").select("_at", F.col("cum_lt").alias("k"))
    spacing, first = int(EVENT_SPACING_S * 1_000_000), int(start.timestamp() * 1_000_000)
    rows = rows.join(ranks, "_at").withColumns({
        "event_time": F.timestamp_micros(F.lit(first) + F.col("k") * spacing), "true_label": F.col("label"),
        "predicted_label": F.col("prediction"), "predicted_probability": round_exact(F.col("probability"), 4)})
    features = F.struct(*[F.col(S.BANK_HISTORY_RENAMES.get(f, f)).alias(f) for f in (*S.BANK_NUMERIC, *S.BANK_CATEGORICAL)])
    payload = F.to_json(F.struct(
        stable_uuid(F.lit(BANK_DATASET), F.col("row_no").cast("string")).alias("event_id"), F.lit(BANK_DATASET).alias("dataset"),
        F.lit("natural").alias("drift_mode"), "phase", F.date_format("event_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("timestamp"),
        features.alias("features"), "predicted_label", "predicted_probability", "true_label",
        F.lit(MODEL_VERSION).alias("model_version")), {"ignoreNullFields": "false"})
    return rows.select("row_no", "phase", "event_time", "true_label", "predicted_label", "predicted_probability", payload.alias("payload"))


def publish_bank_traffic(spark: SparkSession, base_dir: str, store: ModelStore | None = None, topic: dict | None = None) -> DataFrame:
    """Publish the bank history as traffic (to ``topic``, or to files in the run's folder) and list what was sent."""
    run = new_run_dir(spark, "bank-traffic")
    events = bank_traffic(score_bank_rows(spark, base_dir, accepted_bank_history(spark, base_dir), store))
    events.write.parquet(f"{run}/events")
    events = spark.read.parquet(f"{run}/events")
    publish_events(events, f"{run}/topic", topic)
    return events
