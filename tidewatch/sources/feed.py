"""Parsing the archived event topic: usable events, quarantine and delivery counts.

A feed record carries one JSON event in ``payload``. Parsing uses a fixed
schema (the union of the card and bank feature sets), so no schema
inference runs and Catalyst prunes the fields a query does not use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewatch import spec as S

CARD_DATASET = "creditcard"
BANK_DATASET = "bank_marketing"
KNOWN_DATASETS = [CARD_DATASET, BANK_DATASET]

_FEATURES = T.StructType(
    [T.StructField(f, T.DoubleType()) for f in S.CARD_FEATURES]
    + [T.StructField(f, T.IntegerType()) for f in S.BANK_NUMERIC_INT]
    + [T.StructField("balance", T.DoubleType())]
    + [T.StructField(f, T.StringType()) for f in S.BANK_CATEGORICAL]
)

EVENT_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("dataset", T.StringType()),
    T.StructField("drift_mode", T.StringType()),
    T.StructField("phase", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("features", _FEATURES),
    T.StructField("predicted_label", T.IntegerType()),
    T.StructField("predicted_probability", T.DoubleType()),
    T.StructField("true_label", T.IntegerType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("_corrupt", T.StringType()),
])

# Only string fields: a record that fails this parse is not a JSON object at
# all, whereas the full schema also flags objects with a mistyped field.
_SHAPE_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("_corrupt", T.StringType()),
])

_JSON_OPTIONS = {"columnNameOfCorruptRecord": "_corrupt", "allowNonNumericNumbers": "true"}

ORDER_KEYS = ["msg_ts", "msg_partition", "msg_offset"]


def _is_json_object(parsed: Column, payload: Column) -> Column:
    shape = F.from_json(payload, _SHAPE_SCHEMA, _JSON_OPTIONS)
    return (
        F.when(parsed.isNull(), F.lit(False))
        .when(parsed["_corrupt"].isNull(), F.lit(True))
        # Evaluated only for flagged records: valid JSON with a mistyped field.
        .otherwise(shape.isNotNull() & shape["_corrupt"].isNull())
    )


def parse_feed(feed: DataFrame) -> DataFrame:
    """Add ``evt`` (the parsed payload) and ``usable_json`` to feed records."""
    parsed = F.from_json(F.col("payload"), EVENT_SCHEMA, _JSON_OPTIONS)
    return (
        feed.withColumn("evt", parsed)
        .withColumn("usable_json", _is_json_object(F.col("evt"), F.col("payload")))
    )


def batch_id_col(ts: Column, feed_spec: S.FeedSpec = S.FeedSpec()) -> Column:
    """Whole batch periods (hours by default) from the feed origin to ``ts``."""
    micros = F.unix_micros(ts) - F.lit(feed_spec.origin_micros)
    return F.floor(micros / F.lit(float(feed_spec.batch_seconds) * 1e6)).cast("bigint")


def utc_time(text: Column) -> Column:
    """ISO-8601 text, with or without fraction, as a timestamp; UTC where it names no offset, null if unreadable."""
    no_offset = r"^(\s*\d+-\d+-\d+[T ]\d+:\d+(:\d+(\.\d*)?)?)\s*$"
    return F.regexp_replace(text, no_offset, "$1Z").try_cast(T.TimestampType())


def _earliest_per_event(df: DataFrame) -> DataFrame:
    # row_number() == 1 lets Spark add a partial top-1 (WindowGroupLimit)
    # before the shuffle, so repeated deliveries are dropped map-side.
    w = Window.partitionBy("event_id").orderBy(*ORDER_KEYS)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def from_topic(records: DataFrame) -> DataFrame:
    """Records of Spark's Kafka source in the columns of the archived feed."""
    return records.select(
        F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"), F.col("timestamp").alias("msg_ts"),
        F.col("key").cast("string").alias("msg_key"), "topic", F.col("value").cast("string").alias("payload"))


def to_topic(events: DataFrame) -> DataFrame:
    """Events with a ``payload`` in the columns of Spark's Kafka sink, keyed by event id."""
    return events.select(F.get_json_object("payload", "$.event_id").alias("key"), F.col("payload").alias("value"))


def dataset_events(feed: DataFrame, dataset: str,
                   feed_spec: S.FeedSpec = S.FeedSpec(), dedup: bool = True) -> DataFrame:
    """Usable events of one dataset with their feed coordinates, one per event_id.

    ``feed`` may already be parsed (it then has ``evt`` and ``usable_json``).
    """
    parsed = feed if "evt" in feed.columns else parse_feed(feed)
    ev = parsed.where(
        F.col("usable_json")
        & F.col("evt.event_id").isNotNull()
        & (F.col("evt.dataset") == F.lit(dataset))
    ).select(
        F.col("evt.event_id").alias("event_id"),
        "msg_ts", "msg_partition", "msg_offset", "msg_key", "topic",
        "evt",
    )
    if dedup:
        ev = _earliest_per_event(ev)
    return ev.withColumn("batch_id", batch_id_col(F.col("msg_ts"), feed_spec))


def _common_tail() -> list:
    return [
        F.col("evt.predicted_label").alias("predicted_label"),
        F.col("evt.predicted_probability").alias("predicted_probability"),
        F.col("evt.true_label").alias("true_label"),
        F.trim(F.col("evt.model_version")).alias("model_version"),
    ]


def card_events(feed: DataFrame, feed_spec: S.FeedSpec = S.FeedSpec(),
                dedup: bool = True, keep_coordinates: bool = False) -> DataFrame:
    """Card-fraud events: one row per event_id with flat feature columns."""
    ev = dataset_events(feed, CARD_DATASET, feed_spec, dedup)
    coords = [*ORDER_KEYS, "topic"] if keep_coordinates else []
    return ev.select(
        "event_id",
        utc_time(F.col("evt.timestamp")).alias("event_time"),
        "batch_id",
        "msg_key",
        *[F.col(f"evt.features.{f}").alias(f) for f in S.CARD_FEATURES],
        *_common_tail(),
        *coords,
    )


def bank_events(feed: DataFrame, feed_spec: S.FeedSpec = S.FeedSpec(),
                dedup: bool = True, keep_coordinates: bool = False) -> DataFrame:
    """Bank-marketing events: typed numeric and categorical columns."""
    ev = dataset_events(feed, BANK_DATASET, feed_spec, dedup)
    coords = [*ORDER_KEYS, "topic"] if keep_coordinates else []
    return ev.select(
        "event_id",
        utc_time(F.col("evt.timestamp")).alias("event_time"),
        "batch_id",
        F.col("evt.drift_mode").alias("drift_mode"),
        F.col("evt.features.age").alias("age"),
        F.col("evt.features.balance").alias("balance"),
        *[F.col(f"evt.features.{f}").alias(f) for f in S.BANK_NUMERIC_INT if f != "age"],
        *[F.col(f"evt.features.{f}").alias(f) for f in S.BANK_CATEGORICAL],
        *_common_tail(),
        *coords,
    )


def quarantine_reason(payload: Column, usable_json: Column, evt: Column) -> Column:
    """Why a record is not a usable event; null when it is usable."""
    return (
        F.when(payload.isNull() | F.regexp_like(payload, F.lit(r"^\s*$")), F.lit("empty"))
        .when(~usable_json, F.lit("not_json"))
        .when(evt["event_id"].isNull(), F.lit("no_event_id"))
        .when(~evt["dataset"].isin(KNOWN_DATASETS) | evt["dataset"].isNull(),
              F.lit("unknown_dataset"))
    )


def quarantine(feed: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Records that cannot be used as events, one per (topic, partition, offset)."""
    unique = feed.dropDuplicates(["topic", "msg_partition", "msg_offset"])
    rows = (
        (unique if "evt" in feed.columns else parse_feed(unique))
        .withColumn("reason", quarantine_reason(F.col("payload"), F.col("usable_json"), F.col("evt")))
        .where(F.col("reason").isNotNull())
    )
    cols = ["msg_partition", "msg_offset", "msg_ts", "reason",
            F.char_length("payload").cast("int").alias("payload_chars")]
    if keep_payload:
        cols += ["topic", "payload"]
    return rows.select(*cols)


def delivery_counts(feed: DataFrame) -> DataFrame:
    """Per event_id: distinct deliveries, byte-identical archive copies, first/last arrival."""
    parsed = parse_feed(feed).where(F.col("usable_json") & F.col("evt.event_id").isNotNull())
    per_message = (
        parsed.groupBy(F.col("evt.event_id").alias("event_id"), "topic", "msg_partition", "msg_offset")
        .agg(F.count(F.lit(1)).alias("records"), F.min("msg_ts").alias("msg_ts"),
             F.max("msg_ts").alias("last_ts"))
    )
    return (
        per_message.groupBy("event_id")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            (F.sum("records") - F.count(F.lit(1))).alias("archive_copies"),
            F.min("msg_ts").alias("first_msg_ts"),
            F.max("last_ts").alias("last_msg_ts"),
            F.min(F.struct("msg_ts", "msg_partition", "msg_offset")).alias("_k"),
        )
        .select("event_id", "deliveries", "archive_copies", "first_msg_ts", "last_msg_ts",
                F.col("_k.msg_partition").alias("kept_partition"),
                F.col("_k.msg_offset").alias("kept_offset"))
    )


# Reference SQL (DuckDB dialect): the feed records that parse as JSON objects
# (NaN tokens quoted first, since DuckDB's JSON reader rejects them) and the
# card and bank events, one per event id from the earliest record. Query
# reference SQL starts with ``WITH`` + this text.
FEED_EVENTS_SQL_CTE = r"""
recs AS (
  SELECT *, regexp_replace(payload, '([:\[,]\s*)(-?)NaN(\s*[,}\]])', '\1"\2NaN"\3', 'g') AS j
  FROM inference_feed),
usable AS (SELECT * FROM recs WHERE CASE WHEN json_valid(j) THEN json_type(j) = 'OBJECT' ELSE false END),
dataset_events AS (
  SELECT * FROM (
    SELECT json_extract_string(j, '$.event_id') AS event_id, json_extract_string(j, '$.dataset') AS dataset,
           msg_ts, msg_partition, msg_offset, msg_key, j,
           CAST(FLOOR(epoch_us(msg_ts - TIMESTAMPTZ '2026-11-02 00:00:00+00') / 3600000000.0) AS BIGINT) AS batch_id,
           ROW_NUMBER() OVER (PARTITION BY json_extract_string(j, '$.event_id')
                              ORDER BY msg_ts, msg_partition, msg_offset) AS rn
    FROM usable
    WHERE json_extract_string(j, '$.event_id') IS NOT NULL
      AND json_extract_string(j, '$.dataset') IN ('creditcard', 'bank_marketing'))
  WHERE rn = 1),
card AS (SELECT * FROM dataset_events WHERE dataset = 'creditcard'),
bank AS (SELECT * FROM dataset_events WHERE dataset = 'bank_marketing')
"""

QUARANTINE_FEED_RECORDS_SQL = r"""
WITH r AS (SELECT DISTINCT ON (topic, msg_partition, msg_offset) *,
                  regexp_replace(payload, '([:\[,]\s*)(-?)NaN(\s*[,}\]])', '\1"\2NaN"\3', 'g') AS j
           FROM inference_feed),
c AS (SELECT *, CASE WHEN regexp_matches(payload, '^\s*$') THEN 'empty'
                     WHEN NOT json_valid(j) THEN 'not_json'
                     WHEN json_type(j) <> 'OBJECT' THEN 'not_json'
                     WHEN json_extract_string(j, '$.event_id') IS NULL THEN 'no_event_id'
                     WHEN COALESCE(json_extract_string(j, '$.dataset'), '') NOT IN ('creditcard', 'bank_marketing')
                          THEN 'unknown_dataset' END AS reason
      FROM r)
SELECT msg_partition, msg_offset, msg_ts, reason, CAST(length(payload) AS INTEGER) AS payload_chars
FROM c WHERE reason IS NOT NULL
"""

DEDUP_INFERENCE_EVENTS_SQL = r"""
WITH r AS (SELECT *, regexp_replace(payload, '([:\[,]\s*)(-?)NaN(\s*[,}\]])', '\1"\2NaN"\3', 'g') AS j
           FROM inference_feed),
e AS (SELECT json_extract_string(j, '$.event_id') AS event_id, topic, msg_partition, msg_offset, msg_ts
      FROM r WHERE CASE WHEN json_valid(j) AND json_type(j) = 'OBJECT'
                        THEN json_extract_string(j, '$.event_id') IS NOT NULL ELSE false END),
k AS (SELECT event_id, arg_min(msg_partition, (msg_ts, msg_partition, msg_offset)) AS kept_partition,
             arg_min(msg_offset, (msg_ts, msg_partition, msg_offset)) AS kept_offset
      FROM e GROUP BY event_id)
SELECT e.event_id, COUNT(DISTINCT (e.topic, e.msg_partition, e.msg_offset)) AS deliveries,
       COUNT(*) - COUNT(DISTINCT (e.topic, e.msg_partition, e.msg_offset)) AS archive_copies,
       MIN(e.msg_ts) AS first_msg_ts, MAX(e.msg_ts) AS last_msg_ts,
       ANY_VALUE(k.kept_partition) AS kept_partition, ANY_VALUE(k.kept_offset) AS kept_offset
FROM e JOIN k ON k.event_id = e.event_id GROUP BY e.event_id
"""
