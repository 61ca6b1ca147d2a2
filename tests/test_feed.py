"""Feed parsing and quarantine on made-up records (payloads invented for the test)."""

from datetime import datetime, timezone

from pyspark.sql import functions as F

from tidewatch.sources import feed as FD
from tidewatch.sources.tables import SCHEMAS


def test_quarantine_reasons_and_events(spark):
    t = datetime(2026, 11, 2, 1, 30, tzinfo=timezone.utc)
    good = '{"event_id": "e1", "dataset": "creditcard", "timestamp": "2026-11-02T01:29:00Z", ' \
           '"features": {"V1": NaN, "V14": 1.5}, "true_label": null, "model_version": " v2 "}'
    rows = [
        (0, 1, t, "k", "topic", good),
        (0, 2, t.replace(minute=31), "k", "topic", good),           # a second delivery
        (0, 1, t, "k", "topic", good),                                # a byte-identical archive copy
        (0, 3, t, None, "topic", "   "),
        (0, 4, t, None, "topic", "heartbeat"),
        (0, 5, t, None, "topic", '{"event_id": "e2", "dataset": "creditcard", "features": {"V1": 1.0'),
        (0, 6, t, None, "topic", '{"event_id": null, "dataset": "creditcard"}'),
        (0, 7, t, None, "topic", '{"event_id": "e3", "dataset": "CreditCard"}'),
        (1, 1, t, None, "topic", '{"event_id": "e4", "dataset": "creditcard", "features": {"V1": "abc"}}'),
    ]
    feed = spark.createDataFrame(rows, SCHEMAS["inference_feed"])
    q = {(r.msg_partition, r.msg_offset): r.reason for r in FD.quarantine(feed).collect()}
    assert q == {(0, 3): "empty", (0, 4): "not_json", (0, 5): "not_json", (0, 6): "no_event_id",
                 (0, 7): "unknown_dataset"}
    ev = {r.event_id: r for r in FD.card_events(feed).collect()}
    assert set(ev) == {"e1", "e4"}
    e1 = ev["e1"]
    assert e1.batch_id == 1 and e1.model_version == "v2" and e1.true_label is None
    assert e1.V1 != e1.V1 and e1.V14 == 1.5 and e1.V2 is None
    d = {r.event_id: r for r in FD.delivery_counts(feed).collect()}
    assert (d["e1"].deliveries, d["e1"].archive_copies, d["e1"].kept_offset) == (2, 1, 1)


def test_topic_records_read_as_feed_records(spark):
    """A made-up record in the columns of the Kafka source, and an event on its way out."""
    sent = FD.to_topic(spark.createDataFrame([('{"event_id": "e1", "dataset": "creditcard"}',)], "payload string"))
    assert sent.first()["key"] == "e1"
    records = sent.selectExpr("encode(key, 'utf-8') AS key", "encode(value, 'utf-8') AS value", "'events' AS topic", "3 AS partition",
                              "7L AS offset", "TIMESTAMP '2026-11-02 05:30:00Z' AS timestamp", "0 AS timestampType")
    feed = FD.from_topic(records)
    assert {f.name: f.dataType for f in feed.schema} == {f.name: f.dataType for f in SCHEMAS["inference_feed"]}
    event = FD.card_events(feed).first()
    assert (event.event_id, event.batch_id, event.msg_key) == ("e1", 5, "e1")


def test_times_without_offset_are_utc(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        texts = ["2026-11-02T05:30:00.25", "2026-11-02T05:30:00.25Z", "2026-11-02T07:30:00.25+02:00", "soon", None]
        times = spark.createDataFrame([(t,) for t in texts], "t string").select(F.unix_millis(FD.utc_time(F.col("t"))).alias("ms")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r.ms for r in times] == [1793597400250] * 3 + [None] * 2
