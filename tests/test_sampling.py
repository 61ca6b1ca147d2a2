"""Seeded sampling: exact sizes, class ratios, and independence from partitioning."""

from pyspark.sql import functions as F

from tidewatch.operators import sampling as SM


def _table(spark, n=2000):
    rows = [(i, 1 if i % 37 == 0 else 0) for i in range(n)]
    return spark.createDataFrame(rows, "row_no long, class int")


def test_stratified_split_sizes_and_partitioning(spark):
    df = _table(spark)
    a = SM.stratified_split(df, "class", "row_no").where("split = 'test'")
    b = SM.stratified_split(df.repartition(7), "class", "row_no").where("split = 'test'")
    ids_a = {r.row_no for r in a.collect()}
    ids_b = {r.row_no for r in b.collect()}
    assert ids_a == ids_b
    assert len(ids_a) == 400
    per = {r["class"]: r["count"] for r in a.groupBy("class").count().collect()}
    n1 = sum(1 for i in range(2000) if i % 37 == 0)
    assert per[1] in (n1 // 5, -(-n1 // 5))


def test_class_capped_counts(spark):
    df = _table(spark)
    got = SM.take_quota(df, ["class"], SM.capped_total_quota(df, "class", 1000, 50), "row_no")
    per = {r["class"]: r["count"] for r in got.groupBy("class").count().collect()}
    assert per == {1: 50, 0: 950}
    assert got.select("row_no").distinct().count() == 1000


def test_quota_takes_the_least_keys_without_moving_all_rows(spark, capsys):
    df = _table(spark, 20_000)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = SM.take_quota(df, ["class"], SM.class_quota(df, "class", {0: 7001, 1: 33}), "row_no")
        got.explain()
        taken = {r.row_no for r in got.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" not in capsys.readouterr().out
    keys = sorted((r._u, r.row_no, r["class"]) for r in SM.with_sample_key(df, "row_no").collect())
    assert taken == {i for c, n in ((0, 7001), (1, 33)) for _, i, _ in [k for k in keys if k[2] == c][:n]}


def test_sample_n_is_stable(spark):
    df = _table(spark)
    a = {r.row_no for r in SM.sample_n(df, 100, "row_no").collect()}
    b = {r.row_no for r in SM.sample_n(df.repartition(5), 100, "row_no").collect()}
    assert a == b and len(a) == 100


def test_skip_first_share(spark):
    df = _table(spark, 101)
    kept = SM.skip_first_share(df, "row_no", 0.8).agg(F.min("row_no"), F.count(F.lit(1))).first()
    assert tuple(kept) == (80, 21)


def test_versioned_writes_keep_old_versions(spark, tmp_path):
    from tidewatch.sources.versioned import latest_version, read_latest, write_version
    path = str(tmp_path / "table")
    first = write_version(spark.range(3), path)
    second = write_version(spark.range(5), path)
    assert latest_version(spark, path) == second and first != second
    assert read_latest(spark, path).count() == 5
    assert spark.read.parquet(first).count() == 3
