"""Replay labelled card history as topic events under a drift schedule."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import spec as S
from tidewatch.operators import inject as INJ
from tidewatch.operators.ecdf import distinct_value_ranks
from tidewatch.plans.card_prep import card_sigmas
from tidewatch.session import new_run_dir
from tidewatch.sources.feed import to_topic
from tidewatch.sources.tables import read_table

EVENT_SPACING_S = 0.1
PHASE_SECONDS = 60
PHASES = [INJ.NORMAL, INJ.MILD, INJ.SEVERE]
REPLAY_VERSION = "v1"


def stable_uuid(*parts: Column) -> Column:
    """An id in the form of a UUID that depends on ``parts`` alone."""
    digest = F.sha2(F.concat_ws("|", *parts), 256)
    return F.concat_ws("-", F.substring(digest, 1, 8), F.substring(digest, 9, 4), F.substring(digest, 13, 4),
                       F.substring(digest, 17, 4), F.substring(digest, 21, 12))


def replay_events(history: DataFrame, sigma: dict, start: datetime, phase_seconds: float = PHASE_SECONDS,
                  seed: int = INJ.DEFAULT_SEED) -> DataFrame:
    """One event per history row: time start + k * 0.1 s, phase cycling every ``phase_seconds``.

    The row position k is the number of rows with a smaller row_no, taken
    from the bucketed ECDF so no single task sorts the whole history. The
    event id is derived from the seed and row_no, so replays are stable.
    """
    ranks = distinct_value_ranks(history.select(F.lit(0).alias("_g"), F.col("row_no").cast("double").alias("value")),
                                 ["_g"], "value").select(F.col("value").alias("_rv"), (F.col("cum_lt")).alias("k"))
    rows = history.join(ranks, F.col("row_no").cast("double") == F.col("_rv")).drop("_rv")
    # floor(k * 0.1 / P) computed as floor(k / (10 P)) so no rounding of k * 0.1 can shift a phase.
    per_phase = float(phase_seconds) / EVENT_SPACING_S
    phase_idx = F.pmod(F.floor(F.col("k") / F.lit(round(per_phase, 9))), F.lit(3))
    phase = F.when(phase_idx == 0, F.lit(PHASES[0])).when(phase_idx == 1, F.lit(PHASES[1])).otherwise(F.lit(PHASES[2]))
    rows = rows.withColumn("phase", phase)
    drifted = INJ.card_phase_features(rows, F.col("phase"), sigma, seed)
    start_us = int(start.timestamp() * 1_000_000)
    event_time = F.timestamp_micros(F.lit(start_us) + (F.col("k") * F.lit(int(EVENT_SPACING_S * 1_000_000))))
    feats = F.struct(*[(drifted.get(c, F.col(c))).alias(f) for f, c in zip(S.CARD_FEATURES, S.CARD_HISTORY_COLUMNS)])
    event_id = stable_uuid(F.lit(str(seed)), F.col("row_no").cast("string"))
    payload = F.to_json(F.struct(
        event_id.alias("event_id"), F.lit("creditcard").alias("dataset"), F.col("phase").alias("phase"),
        F.date_format(event_time, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("timestamp"),
        feats.alias("features"), F.col("class").alias("true_label"),
        F.lit(REPLAY_VERSION).alias("model_version")))
    return rows.select("row_no", "phase", event_time.alias("event_time"), payload.alias("payload"))


def replay_history_as_events(spark: SparkSession, base_dir: str, start: datetime = S.FEED_ORIGIN,
                             phase_seconds: float = PHASE_SECONDS, topic: dict | None = None) -> DataFrame:
    """Publish card history rows as events under the normal / mild / severe schedule, and list what was sent.

    They go to ``topic``, or to files in the run's folder.
    """
    run, hist = new_run_dir(spark, "card-replay"), read_table(spark, base_dir, "card_history")
    replay_events(hist, card_sigmas(spark, base_dir), start, phase_seconds).write.parquet(f"{run}/events")
    events = spark.read.parquet(f"{run}/events")
    publish_events(events, f"{run}/topic", topic)
    return events


def publish_events(events: DataFrame, out_path: str | None = None, topic: dict | None = None) -> None:
    """Send payloads to a topic (``topic``: options of Spark's Kafka sink), or else write them as lines to a new folder."""
    if topic:
        to_topic(events).write.format("kafka").options(**topic).save()
    else:
        to_topic(events).select("value").write.mode("errorifexists").text(out_path)
