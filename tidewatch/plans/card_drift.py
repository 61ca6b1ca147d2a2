"""Card-fraud drift jobs: baseline profile, PSI, KS and the numeric drift report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import spec as S
from tidewatch.operators import drift as D
from tidewatch.operators.alarm_rates import alarm_rates
from tidewatch.operators import growing_profile as G
from tidewatch.operators import profile as P
from tidewatch.plans import inputs as I
from tidewatch.sources.feed import FEED_EVENTS_SQL_CTE
from tidewatch.session import checkpoint_root, new_run_dir
from tidewatch.sources.tables import read_table
from tidewatch.sources.versioned import read_latest, write_version


def profile_card_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """Binned baseline profile (edges, shares, moments) of the monitored card features."""
    return I.card_profile(spark, base_dir)


def approx_baseline_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Baseline bins from a quantile sketch (rank error 0.0001 n), shares counted exactly."""
    values = I.card_history_values(spark, base_dir)
    return P.binned_profile(values, edges=P.approx_edges(values, accuracy=10_000)).select(
        "feature", "bin_edges", "expected_proportions")


def extend_card_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The baseline profile of the monitored features after each batch of card events that is added to the history.

    The sketches of the history and of every batch are stored, and the profile after each batch is, too.
    """
    root = new_run_dir(spark, "growing-baseline")
    history = read_table(spark, base_dir, "card_history").withColumn("batch_id", F.lit(G.START))
    G.add_batches(history, f"{root}/sketches", I.monitored_history_columns())
    G.add_batches(I.card_events(spark, base_dir), f"{root}/sketches", {f: f for f in S.MONITORED_FEATURES})
    write_version(G.profiles(spark, f"{root}/sketches"), f"{root}/profiles")
    return read_latest(spark, f"{root}/profiles").where(F.col("batch_id") != G.START).select(
        "feature", "batch_id", "n_values", "bin_edges", "expected_proportions")


def screen_model_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """KS distance of every model input between all card events and the history, with its p-value for these sizes."""
    events = I.parsed_once(I.card_events(spark, base_dir), list(S.CARD_FEATURES))
    now, before = P.long_values(events, {f: f for f in S.CARD_FEATURES}), I.card_history_values(spark, base_dir, S.CARD_FEATURES)
    found = spark.createDataFrame([(f,) for f in S.CARD_FEATURES], "feature string")
    for name, values in (("n_events", now), ("n_history", before)):
        found = found.join(values.groupBy("feature").agg(F.count("*").alias(name)), "feature", "left")
    tested = D.ks_test(now, before, [], pvalue="exact").select("feature", "ks_stat", "ks_pvalue")
    found = found.join(tested, "feature", "left").fillna({"n_events": 0, "n_history": 0, "ks_stat": 0.0, "ks_pvalue": 1.0})
    return found.withColumn("ks_pvalue", F.when(F.col("ks_pvalue") >= 1e-10, F.col("ks_pvalue")).otherwise(0.0)).select(
        "feature", "n_events", "n_history", "ks_stat", "ks_pvalue")


def _monitored_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch id and monitored features of the card events, parsed once.

    The narrow projection is checkpointed to the shared checkpoint folder,
    so the JSON payloads are parsed a single time however many aggregations
    read it.
    """
    checkpoint_root(spark)
    return I.card_events(spark, base_dir).select("batch_id", *S.MONITORED_FEATURES).checkpoint(eager=True)


def numeric_psi_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """PSI of each monitored feature per batch of card events against the baseline bins."""
    values = I.card_event_values(I.card_events(spark, base_dir))
    return D.numeric_psi(values, I.card_profile(spark, base_dir), ["batch_id"]).select(
        "batch_id", "feature", "n_values", "psi")


def ks_test_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact two-sample KS distance and asymptotic p-value per batch and feature."""
    values = I.card_event_values(_monitored_events(spark, base_dir))
    return D.ks_test(values, I.card_history_values(spark, base_dir), ["batch_id"])


def approx_ks_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """KS per batch against a 1,000-point sketch of the baseline (|error of D| <= ~0.001)."""
    values = I.card_event_values(_monitored_events(spark, base_dir))
    return D.ks_test(values, I.card_history_values(spark, base_dir), ["batch_id"],
                     approx_points=1000)


def numeric_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """PSI, KS and the dual-confirmation gate per batch and monitored feature.

    The parsed events feed three aggregations (batch sizes, PSI, KS); the
    narrow projection they need is checkpointed once to the shared
    checkpoint folder, so the JSON payloads are parsed a single time.
    """
    events = _monitored_events(spark, base_dir)
    return D.numeric_drift_report(
        events, I.card_event_values(events), I.card_profile(spark, base_dir),
        I.card_history_values(spark, base_dir))


def calibrate_drift_alarms(spark: SparkSession, base_dir: str) -> DataFrame:
    """False alarms of the monitor's thresholds per feature and batch size, and the PSI that one undrifted batch in 20 exceeds."""
    return alarm_rates(I.card_history_values(spark, base_dir), I.card_profile(spark, base_dir))


# Reference SQL (DuckDB dialect): the baseline bins, PSI and KS stated directly.
_MONITORED_HISTORY_SQL = """
hv AS (SELECT * FROM (
         SELECT 'V14' AS feature, v14 AS value FROM card_history UNION ALL
         SELECT 'V4', v4 FROM card_history UNION ALL SELECT 'V12', v12 FROM card_history UNION ALL
         SELECT 'V10', v10 FROM card_history UNION ALL SELECT 'V11', v11 FROM card_history)
       WHERE value IS NOT NULL AND NOT isnan(value)),
ranked AS (SELECT feature, value, ROW_NUMBER() OVER (PARTITION BY feature ORDER BY value) - 1 AS r,
                  COUNT(*) OVER (PARTITION BY feature) AS n FROM hv),
targets AS (SELECT f.feature, g.p, CAST(g.p AS DOUBLE) * (f.n - 1) AS h
            FROM (SELECT DISTINCT feature, n FROM ranked) f
            CROSS JOIN (SELECT unnest([0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS p) g),
picks AS (SELECT t.feature, t.p, t.h - FLOOR(t.h) AS fr, lo.value AS vlo, hi.value AS vhi
          FROM targets t
          JOIN ranked lo ON lo.feature = t.feature AND lo.r = FLOOR(t.h)
          JOIN ranked hi ON hi.feature = t.feature AND hi.r = CEIL(t.h)),
raw AS (SELECT feature,
               list(CASE WHEN fr = 0 THEN vlo
                         WHEN fr >= 0.5 THEN vhi - (vhi - vlo) * (1 - fr)
                         ELSE vlo + (vhi - vlo) * fr END ORDER BY p) AS q
        FROM picks GROUP BY feature),
rep AS (SELECT feature, list_reduce(list_transform(q, lambda x: [x]),
                lambda acc, x: list_concat(acc, [CASE WHEN x[1] <= acc[-1] THEN acc[-1] + 0.00001 ELSE x[1] END])) AS e
        FROM raw),
edges AS (SELECT feature, list_transform(e, lambda x: CAST(ROUND(CAST(printf('%.20f', x) AS DECIMAL(38, 20)), 6) AS DOUBLE)) AS e FROM rep),
hb AS (SELECT hv.feature, len(list_filter(edges.e[2:10], lambda b: b <= hv.value)) AS bin
       FROM hv JOIN edges ON edges.feature = hv.feature),
hn AS (SELECT feature, COUNT(*) AS n FROM hv GROUP BY feature),
shares AS (SELECT f.feature, g.bin, CAST(ROUND(CAST(printf('%.20f', COUNT(hb.bin) / ANY_VALUE(hn.n)) AS DECIMAL(38, 20)), 6) AS DOUBLE) AS share
           FROM hn f CROSS JOIN range(10) g(bin)
           LEFT JOIN hb ON hb.feature = f.feature AND hb.bin = g.bin
           JOIN hn ON hn.feature = f.feature
           GROUP BY f.feature, g.bin)
"""

_BATCH_VALUES_SQL = """
bv AS (SELECT * FROM (
         SELECT batch_id, 'V14' AS feature, TRY_CAST(json_extract_string(j, '$.features.V14') AS DOUBLE) AS value FROM card
         UNION ALL SELECT batch_id, 'V4', TRY_CAST(json_extract_string(j, '$.features.V4') AS DOUBLE) FROM card
         UNION ALL SELECT batch_id, 'V12', TRY_CAST(json_extract_string(j, '$.features.V12') AS DOUBLE) FROM card
         UNION ALL SELECT batch_id, 'V10', TRY_CAST(json_extract_string(j, '$.features.V10') AS DOUBLE) FROM card
         UNION ALL SELECT batch_id, 'V11', TRY_CAST(json_extract_string(j, '$.features.V11') AS DOUBLE) FROM card)
       WHERE value IS NOT NULL AND NOT isnan(value))
"""

NUMERIC_PSI_BY_BATCH_SQL = "WITH " + FEED_EVENTS_SQL_CTE + "," + _MONITORED_HISTORY_SQL + "," + _BATCH_VALUES_SQL + """,
bb AS (SELECT bv.batch_id, bv.feature, len(list_filter(edges.e[2:10], lambda b: b <= bv.value)) AS bin
       FROM bv JOIN edges ON edges.feature = bv.feature),
bn AS (SELECT batch_id, feature, COUNT(*) AS n FROM bv GROUP BY batch_id, feature),
cells AS (SELECT bn.batch_id, bn.feature, bn.n, s.bin, s.share,
                 (SELECT COUNT(*) FROM bb WHERE bb.batch_id = bn.batch_id AND bb.feature = bn.feature
                                         AND bb.bin = s.bin) AS c
          FROM bn JOIN shares s ON s.feature = bn.feature)
SELECT batch_id, feature, ANY_VALUE(n) AS n_values,
       SUM((GREATEST(c / n, 0.000001) - GREATEST(share, 0.000001))
           * LN(GREATEST(c / n, 0.000001) / GREATEST(share, 0.000001))) AS psi
FROM cells GROUP BY batch_id, feature
"""

KS_TEST_BY_BATCH_SQL = "WITH " + FEED_EVENTS_SQL_CTE + "," + _MONITORED_HISTORY_SQL + "," + _BATCH_VALUES_SQL + """,
bn AS (SELECT batch_id, feature, COUNT(*) AS n FROM bv GROUP BY batch_id, feature),
pts AS (SELECT bn.batch_id, bn.feature, bn.n, hn.n AS m, u.value, u.b, u.r
        FROM bn JOIN hn ON hn.feature = bn.feature
        JOIN (SELECT batch_id, feature, value, 1 AS b, 0 AS r FROM bv
              UNION ALL
              SELECT b2.batch_id, hv.feature, hv.value, 0, 1 FROM hv JOIN bn b2 ON b2.feature = hv.feature) u
          ON u.batch_id = bn.batch_id AND u.feature = bn.feature),
cdf AS (SELECT batch_id, feature, n, m,
               SUM(b) OVER w / n AS fb, SUM(r) OVER w / m AS fr
        FROM pts WINDOW w AS (PARTITION BY batch_id, feature ORDER BY value
                              RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
d AS (SELECT batch_id, feature, ANY_VALUE(n) AS n, ANY_VALUE(m) AS m, MAX(ABS(fb - fr)) AS d
      FROM cdf GROUP BY batch_id, feature),
lam AS (SELECT *, d * SQRT(n * m / (n + m)) AS l FROM d),
p AS (SELECT batch_id, feature, n, m, d, l,
             2 * SUM(CASE WHEN k % 2 = 1 THEN 1 ELSE -1 END * EXP(-2 * k * k * l * l)) AS s
      FROM lam CROSS JOIN range(1, 101) t(k) GROUP BY batch_id, feature, n, m, d, l)
SELECT batch_id, feature, n AS n_values, m AS n_reference, d AS ks_stat,
       CASE WHEN l < 0.2 THEN 1.0 ELSE LEAST(GREATEST(s, 0.0), 1.0) END AS ks_pvalue
FROM p
"""

PROFILE_CARD_BASELINE_SQL = "WITH " + _MONITORED_HISTORY_SQL + """
SELECT e.feature, hn.n AS n_values, e.e AS bin_edges,
       (SELECT list(share ORDER BY bin) FROM shares s WHERE s.feature = e.feature) AS expected_proportions,
       CAST(ROUND(CAST(printf('%.20f', MIN(hv.value)) AS DECIMAL(38, 20)), 6) AS DOUBLE) AS min_val,
       CAST(ROUND(CAST(printf('%.20f', MAX(hv.value)) AS DECIMAL(38, 20)), 6) AS DOUBLE) AS max_val,
       CAST(ROUND(CAST(printf('%.20f', AVG(hv.value)) AS DECIMAL(38, 20)), 6) AS DOUBLE) AS mean,
       CAST(ROUND(CAST(printf('%.20f', STDDEV_POP(hv.value)) AS DECIMAL(38, 20)), 6) AS DOUBLE) AS std
FROM edges e JOIN hn ON hn.feature = e.feature JOIN hv ON hv.feature = e.feature
GROUP BY e.feature, hn.n, e.e
"""

NUMERIC_DRIFT_REPORT_SQL = """
WITH psi AS (""" + NUMERIC_PSI_BY_BATCH_SQL + """),
ks AS (""" + KS_TEST_BY_BATCH_SQL + """),
sizes AS (""" + "WITH " + FEED_EVENTS_SQL_CTE + """ SELECT batch_id, COUNT(*) AS record_count FROM card GROUP BY batch_id)
SELECT p.batch_id, s.record_count, p.feature, p.psi, k.ks_stat, k.ks_pvalue,
       p.psi >= 0.25 AND k.ks_pvalue < 0.05 AS is_drift,
       CASE WHEN p.psi >= 0.25 AND k.ks_pvalue < 0.05 THEN 'CRITICAL DRIFT'
            WHEN p.psi >= 0.10 THEN 'MODERATE' ELSE 'STABLE' END AS status
FROM psi p JOIN ks k ON k.batch_id = p.batch_id AND k.feature = p.feature
JOIN sizes s ON s.batch_id = p.batch_id
WHERE s.record_count >= 10 AND p.n_values >= 10
"""
