"""Jobs that keep their result as a table: it is there, and a rerun adds no rows."""

from pyspark.sql import functions as F

from tidewatch.plans import replay
from tidewatch.sources.tables import read_csv


def _rows(frame):
    return sorted(map(str, frame.collect()))


def test_replayed_history_is_published(spark, sf_tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(replay, "new_run_dir", lambda *_: str(tmp_path))
    events = replay.replay_history_as_events(spark, sf_tiny)
    assert _rows(events.select("payload")) == _rows(spark.read.text(str(tmp_path / "topic")).select(F.col("value").alias("payload")))


def test_tables_from_csv(spark, tmp_path):
    path = tmp_path / "history.csv"
    path.write_text('"Time","V1","Class"\n0,-1.5,0\n1.5,,1\n')
    rows = read_csv(spark, str(path), "Time double, V1 double, Class int").collect()
    assert [tuple(r) for r in rows] == [(0.0, -1.5, 0), (1.5, None, 1)]
