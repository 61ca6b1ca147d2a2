"""Tables that several writers change at once."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from tidewatch.sources.model_store import ModelStore
from tidewatch.sources.versioned import Conflict, latest_version, read_latest, update, write_version


def test_two_promotions_at_once_both_stay(spark, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    columns = "entry_no long, dataset string, version string, status string, registered_at timestamp"
    store.write("registry", spark.createDataFrame([(1, "creditcard", "v1", "active", None), (2, "bank_marketing", "b1", "active", None)], columns))
    entries = [{"dataset": "creditcard", "version": f"v{i}"} for i in range(2, 6)]
    with ThreadPoolExecutor(4) as pool:
        list(pool.map(store.register, entries))
    rows = {r.version: r for r in store.read("registry").collect()}
    assert set(rows) == {"v1", "v2", "v3", "v4", "v5", "b1"}
    assert sorted(r.entry_no for r in rows.values()) == [1, 2, 3, 4, 5, 6]
    active = [v for v, r in rows.items() if r.status == "active"]
    assert len(active) == 2 and "b1" in active


def test_a_lost_race_makes_the_change_again(spark, tmp_path):
    path, seen = str(tmp_path / "table"), []
    write_version(spark.range(3), path)

    def change(table):
        seen.append(table.count())
        if len(seen) < 3:  # someone else writes first
            write_version(spark.range(10 * len(seen)), path)
        return table.where(F.col("id") > 0)

    assert update(spark, path, change).count() == 19 and seen == [3, 10, 20]
    assert read_latest(spark, path).count() == 19

    def always_late(table):
        write_version(spark.range(1), path)
        return table

    with pytest.raises(Conflict):
        update(spark, path, always_late, attempts=2)
    assert latest_version(spark, str(tmp_path / "none")) is None
