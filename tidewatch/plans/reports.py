"""Dashboard and audit queries over the monitor's append-only logs.

The logs may hold exact repeats, replayed batches (written again with a
later window_end) and restarts that reuse batch ids; each query states how
it resolves them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch import spec as S
from tidewatch.operators import alerts as A
from tidewatch.sources.tables import read_table, read_table_or_empty
from tidewatch.session import new_run_dir
from tidewatch.sources.versioned import stored


def _t(c: str = "window_end") -> Column:
    return F.col(c).try_cast("timestamp")


def _latest(df: DataFrame, keys: list, time_col: str = "window_end") -> DataFrame:
    """The row with the latest parsed ``time_col`` per key (text breaks exact-instant ties)."""
    w = Window.partitionBy(*keys).orderBy(_t(time_col).desc_nulls_last(), F.col(time_col).desc())
    return df.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def _log(spark, base_dir, name):
    # Audit logs (alerts, retraining) may not exist yet: they read as empty.
    if name in ("alert_log", "retrain_log"):
        return read_table_or_empty(spark, base_dir, name)
    return read_table(spark, base_dir, name)


def sustained_drift_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts after 3, 6, 9 ... consecutive drifting rows of a feature, replays removed."""
    return A.alerts_from_drift_log(_log(spark, base_dir, "drift_log"))


def merged_drift_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per (batch, feature): the last write wins; ``writes`` counts distinct writes."""
    log = _log(spark, base_dir, "drift_log").dropDuplicates()
    writes = F.count(F.lit(1)).over(Window.partitionBy("batch_id", "feature"))
    return _latest(log.withColumn("writes", writes), ["batch_id", "feature"]).select(
        "batch_id", "feature", "window_end", "record_count", "psi", "ks_stat", "ks_pvalue", "is_drift", "writes")


def latest_drift_metrics(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The merged drift log, stored as the newest version of ``out_path``, so that a rerun replaces its rows."""
    return stored(merged_drift_metrics(spark, base_dir), out_path or new_run_dir(spark, "latest-drift-metrics"))


def _band(psi: Column) -> Column:
    return (F.when(psi >= S.PSI_ALERT, F.lit("high"))
            .when(psi >= S.PSI_MODERATE, F.lit("moderate")).otherwise(F.lit("low")))


def psi_heatmap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every (feature, batch) cell of mean PSI, empty cells 0, with a PSI band."""
    log = _log(spark, base_dir, "drift_log")
    means = log.groupBy("feature", "batch_id").agg(F.avg("psi").alias("mean_psi"))
    # The batch list is a scalar subquery (one id per batch); each feature
    # is expanded over it, which is exactly the grid the chart shows.
    batches = log.select(F.array_sort(F.collect_set("batch_id"))).scalar()
    grid = log.select("feature").distinct().select("feature", F.explode(batches).alias("batch_id"))
    cells = grid.join(means, ["feature", "batch_id"], "left") \
        .withColumn("mean_psi", F.coalesce("mean_psi", F.lit(0.0)))
    return cells.select("feature", "batch_id", "mean_psi", _band(F.col("mean_psi")).alias("band"))


def psi_timeseries(spark: SparkSession, base_dir: str, features=None) -> DataFrame:
    """One row per batch with each monitored feature's mean PSI as a column (0 when absent)."""
    features = features or S.MONITORED_FEATURES
    log = _log(spark, base_dir, "drift_log")
    return log.groupBy("batch_id").agg(*[
        F.coalesce(F.avg(F.when(F.col("feature") == f, F.col("psi"))), F.lit(0.0)).alias(f"psi_{f}")
        for f in features])


def _in_latest_batch(df: DataFrame) -> DataFrame:
    top = df.select(F.max("batch_id")).scalar()
    return df.where(F.col("batch_id") == top)


def latest_pvalues(spark: SparkSession, base_dir: str) -> DataFrame:
    """KS p-value and PSI of each feature in the highest batch (its last write)."""
    rows = _latest(_in_latest_batch(_log(spark, base_dir, "drift_log")), ["feature"])
    return rows.select("batch_id", "feature", "ks_pvalue", "psi",
                       (F.col("ks_pvalue") < S.P_VALUE_ALERT).alias("below_threshold"))


def performance_timeline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model quality per batch from the accuracy log (last write wins)."""
    return _latest(_log(spark, base_dir, "accuracy_log"), ["batch_id"]).select(
        "batch_id", "model_version", "record_count", "fraud_f1", "macro_f1", "accuracy")


def top_attribution_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Features of the highest batch ranked by attribution drift ratio."""
    rows = _latest(_in_latest_batch(_log(spark, base_dir, "attribution_log")), ["feature"])
    rank = F.row_number().over(Window.orderBy(F.col("drift_ratio").desc(), F.col("feature")))
    return rows.select("batch_id", "feature", "baseline_shap", "batch_shap", "drift_ratio",
                       rank.cast("int").alias("rank"))


def recovery_by_served_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live fraud F1 of each served model version, and its change from the version served before it.

    A batch that was written again counts once, with its latest row. The
    order of the versions is a window over one row per version.
    """
    log = _latest(_log(spark, base_dir, "accuracy_log"), ["batch_id", "model_version"])
    weight = F.col("record_count")
    versions = log.groupBy("model_version").agg(
        F.min(_t()).alias("first_served"), F.count(F.lit(1)).alias("batches"),
        F.sum(weight).cast("bigint").alias("events"),
        F.try_divide(F.sum(F.col("fraud_f1") * weight), F.sum(weight)).alias("live_f1"))
    order = Window.orderBy("first_served", "model_version")
    return versions.withColumns({
        "previous_version": F.lag("model_version").over(order),
        "f1_change": F.col("live_f1") - F.lag("live_f1").over(order)})


def attribution_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline against latest-batch attribution for every logged feature (missing = 0)."""
    log = _log(spark, base_dir, "attribution_log")
    base = _latest(log, ["feature"]).select("feature", "baseline_shap")
    latest = _latest(_in_latest_batch(log), ["feature"]).select("feature", F.col("batch_shap").alias("latest_shap"))
    out = base.join(latest, "feature", "left").withColumn("latest_shap", F.coalesce("latest_shap", F.lit(0.0)))
    return out.select("feature", "baseline_shap", "latest_shap",
                      (F.col("latest_shap") - F.col("baseline_shap")).alias("change"))


def drift_vs_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each batch's last accuracy row beside its mean PSI over all drift rows (0 when none)."""
    acc = _latest(_log(spark, base_dir, "accuracy_log"), ["batch_id"])
    psi = _log(spark, base_dir, "drift_log").groupBy("batch_id").agg(F.avg("psi").alias("mean_psi"))
    return acc.join(psi, "batch_id", "left").select(
        "batch_id", "fraud_f1", "macro_f1", "accuracy", F.coalesce("mean_psi", F.lit(0.0)).alias("mean_psi"))


ALERT_TAIL = 10
RETRAIN_TAIL = 3


def audit_tail(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest 10 alerts and 3 retraining outcomes, newest first within each kind."""
    alerts = _log(spark, base_dir, "alert_log").dropDuplicates().withColumn("_t", _t("logged_at"))
    retrains = _log(spark, base_dir, "retrain_log").dropDuplicates().withColumn("_t", _t("logged_at"))
    a_rank = F.row_number().over(Window.orderBy(F.col("_t").desc_nulls_last(), F.col("batch_id").desc(), F.col("feature")))
    r_rank = F.row_number().over(Window.orderBy(F.col("_t").desc_nulls_last(), F.col("status")))
    # Both windows run over small audit logs (one row per alert or retraining).
    a = alerts.withColumn("rank", a_rank).where(F.col("rank") <= ALERT_TAIL).select(
        F.lit("alert").alias("kind"), F.col("rank").cast("int").alias("rank"), F.col("_t").alias("logged_at"),
        "feature", "batch_id", "psi_score", F.lit(None).cast("string").alias("status"),
        F.lit(None).cast("double").alias("f1_recovery_delta"))
    r = retrains.withColumn("rank", r_rank).where(F.col("rank") <= RETRAIN_TAIL).select(
        F.lit("retrain").alias("kind"), F.col("rank").cast("int").alias("rank"), F.col("_t").alias("logged_at"),
        F.lit(None).cast("string").alias("feature"), F.lit(None).cast("bigint").alias("batch_id"),
        F.lit(None).cast("double").alias("psi_score"), "status", "f1_recovery_delta")
    return a.unionByName(r)


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batches seen, events scored, alerts raised, retrainings and promotions, in one row."""
    drift = _log(spark, base_dir, "drift_log")
    acc = _log(spark, base_dir, "accuracy_log")
    alerts = _log(spark, base_dir, "alert_log")
    retr = _log(spark, base_dir, "retrain_log")
    return spark.range(1).select(
        drift.select(F.count_distinct("batch_id")).scalar().alias("batches"),
        acc.select(F.coalesce(F.sum("record_count"), F.lit(0)).cast("bigint")).scalar().alias("events"),
        alerts.select(F.count(F.lit(1))).scalar().alias("alerts"),
        retr.select(F.count(F.lit(1))).scalar().alias("retrains"),
        retr.select(F.count_if(F.col("status") == "SUCCESS")).scalar().alias("promotions"),
    )


# Reference SQL (DuckDB dialect, tables registered as views under their names)
# stating what the log queries return; tests compare the jobs with it.

SUSTAINED_DRIFT_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM drift_log),
o AS (SELECT *, TRY_CAST(window_end AS TIMESTAMPTZ) AS t,
             LAG(batch_id) OVER (PARTITION BY feature ORDER BY TRY_CAST(window_end AS TIMESTAMPTZ), batch_id) AS prev
      FROM d),
r AS (SELECT * FROM o WHERE prev IS NULL OR prev <> batch_id),
g AS (SELECT *, SUM(CASE WHEN is_drift THEN 0 ELSE 1 END)
                OVER (PARTITION BY feature ORDER BY t, batch_id ROWS UNBOUNDED PRECEDING) AS run
      FROM r),
p AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY feature, run ORDER BY t, batch_id) AS pos FROM g WHERE is_drift)
SELECT feature, window_end, batch_id, CAST(ROUND(CAST(printf('%.20f', psi) AS DECIMAL(38, 20)), 4) AS DOUBLE) AS psi_score, ks_pvalue
FROM p WHERE pos % 3 = 0
"""

LATEST_DRIFT_METRICS_SQL = """
WITH d AS (SELECT DISTINCT * FROM drift_log)
SELECT batch_id, feature, window_end, record_count, psi, ks_stat, ks_pvalue, is_drift, writes
FROM (SELECT *, COUNT(*) OVER (PARTITION BY batch_id, feature) AS writes,
             ROW_NUMBER() OVER (PARTITION BY batch_id, feature
                                ORDER BY TRY_CAST(window_end AS TIMESTAMPTZ) DESC, window_end DESC) AS rn
      FROM d)
WHERE rn = 1
"""

PSI_HEATMAP_SQL = """
WITH m AS (SELECT feature, batch_id, AVG(psi) AS mean_psi FROM drift_log GROUP BY feature, batch_id),
f AS (SELECT DISTINCT feature FROM drift_log),
b AS (SELECT DISTINCT batch_id FROM drift_log),
c AS (SELECT f.feature, b.batch_id, COALESCE(m.mean_psi, 0.0) AS mean_psi
      FROM f CROSS JOIN b LEFT JOIN m ON m.feature = f.feature AND m.batch_id = b.batch_id)
SELECT feature, batch_id, mean_psi,
       CASE WHEN mean_psi >= 0.25 THEN 'high' WHEN mean_psi >= 0.10 THEN 'moderate' ELSE 'low' END AS band
FROM c
"""

PSI_TIMESERIES_SQL = """
SELECT batch_id,
       COALESCE(AVG(psi) FILTER (WHERE feature = 'V14'), 0.0) AS psi_V14,
       COALESCE(AVG(psi) FILTER (WHERE feature = 'V4'), 0.0) AS psi_V4,
       COALESCE(AVG(psi) FILTER (WHERE feature = 'V12'), 0.0) AS psi_V12,
       COALESCE(AVG(psi) FILTER (WHERE feature = 'V10'), 0.0) AS psi_V10,
       COALESCE(AVG(psi) FILTER (WHERE feature = 'V11'), 0.0) AS psi_V11
FROM drift_log GROUP BY batch_id
"""

LATEST_PVALUES_SQL = """
SELECT batch_id, feature, ks_pvalue, psi, ks_pvalue < 0.05 AS below_threshold
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY feature
                                   ORDER BY TRY_CAST(window_end AS TIMESTAMPTZ) DESC, window_end DESC) AS rn
      FROM drift_log WHERE batch_id = (SELECT MAX(batch_id) FROM drift_log))
WHERE rn = 1
"""

PERFORMANCE_TIMELINE_SQL = """
SELECT batch_id, model_version, record_count, fraud_f1, macro_f1, accuracy
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id
                                   ORDER BY TRY_CAST(window_end AS TIMESTAMPTZ) DESC, window_end DESC) AS rn
      FROM accuracy_log)
WHERE rn = 1
"""

DRIFT_VS_ACCURACY_SQL = """
WITH a AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY batch_id
                          ORDER BY TRY_CAST(window_end AS TIMESTAMPTZ) DESC, window_end DESC) AS rn
                          FROM accuracy_log) WHERE rn = 1),
p AS (SELECT batch_id, AVG(psi) AS mean_psi FROM drift_log GROUP BY batch_id)
SELECT a.batch_id, a.fraud_f1, a.macro_f1, a.accuracy, COALESCE(p.mean_psi, 0.0) AS mean_psi
FROM a LEFT JOIN p ON p.batch_id = a.batch_id
"""

TOP_ATTRIBUTION_SHIFTS_SQL = """
WITH l AS (SELECT * FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY feature
                          ORDER BY TRY_CAST(window_end AS TIMESTAMPTZ) DESC, window_end DESC) AS rn
                          FROM attribution_log WHERE batch_id = (SELECT MAX(batch_id) FROM attribution_log))
           WHERE rn = 1)
SELECT batch_id, feature, baseline_shap, batch_shap, drift_ratio,
       CAST(ROW_NUMBER() OVER (ORDER BY drift_ratio DESC, feature) AS INTEGER) AS rank
FROM l
"""

RUN_SUMMARY_SQL = """
SELECT (SELECT COUNT(DISTINCT batch_id) FROM drift_log) AS batches,
       (SELECT COALESCE(SUM(record_count), 0) FROM accuracy_log) AS events,
       (SELECT COUNT(*) FROM alert_log) AS alerts,
       (SELECT COUNT(*) FROM retrain_log) AS retrains,
       (SELECT COUNT(*) FROM retrain_log WHERE status = 'SUCCESS') AS promotions
"""

ATTRIBUTION_COMPARISON_SQL = """
WITH l AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY feature
                                       ORDER BY TRY_CAST(window_end AS TIMESTAMPTZ) DESC, window_end DESC) AS rn
           FROM attribution_log),
b AS (SELECT feature, baseline_shap FROM l WHERE rn = 1),
t AS (SELECT feature, batch_shap FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY feature
                                       ORDER BY TRY_CAST(window_end AS TIMESTAMPTZ) DESC, window_end DESC) AS rn
                                       FROM attribution_log
                                       WHERE batch_id = (SELECT MAX(batch_id) FROM attribution_log)) WHERE rn = 1)
SELECT b.feature, b.baseline_shap, COALESCE(t.batch_shap, 0.0) AS latest_shap,
       COALESCE(t.batch_shap, 0.0) - b.baseline_shap AS change
FROM b LEFT JOIN t ON t.feature = b.feature
"""

AUDIT_TAIL_SQL = """
WITH a AS (SELECT DISTINCT * FROM alert_log),
r AS (SELECT DISTINCT * FROM retrain_log),
ar AS (SELECT *, TRY_CAST(logged_at AS TIMESTAMPTZ) AS t FROM a),
rr AS (SELECT *, TRY_CAST(logged_at AS TIMESTAMPTZ) AS t FROM r)
SELECT * FROM (
  SELECT 'alert' AS kind, CAST(ROW_NUMBER() OVER (ORDER BY t DESC NULLS LAST, batch_id DESC, feature) AS INTEGER) AS rank,
         t AS logged_at, feature, batch_id, psi_score, CAST(NULL AS VARCHAR) AS status,
         CAST(NULL AS DOUBLE) AS f1_recovery_delta
  FROM ar) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'retrain' AS kind, CAST(ROW_NUMBER() OVER (ORDER BY t DESC NULLS LAST, status) AS INTEGER) AS rank,
         t AS logged_at, CAST(NULL AS VARCHAR) AS feature, CAST(NULL AS BIGINT) AS batch_id,
         CAST(NULL AS DOUBLE) AS psi_score, status, f1_recovery_delta
  FROM rr) WHERE rank <= 3
"""

RECOVERY_BY_SERVED_VERSION_SQL = """
WITH a AS (SELECT *, CAST(window_end AS TIMESTAMPTZ) AS t FROM accuracy_log),
l AS (SELECT DISTINCT batch_id, model_version, t, record_count, fraud_f1 FROM a
      QUALIFY RANK() OVER (PARTITION BY batch_id, model_version ORDER BY t DESC) = 1),
v AS (SELECT model_version, MIN(t) AS first_served, COUNT(*) AS batches, SUM(record_count) AS events,
             SUM(fraud_f1 * record_count) / NULLIF(SUM(record_count), 0) AS live_f1
      FROM l GROUP BY model_version)
SELECT model_version, CAST(first_served AT TIME ZONE 'UTC' AS TIMESTAMP) AS first_served, batches, CAST(events AS BIGINT) AS events,
       live_f1, LAG(model_version) OVER w AS previous_version, live_f1 - LAG(live_f1) OVER w AS f1_change
FROM v WINDOW w AS (ORDER BY first_served, model_version)
"""
