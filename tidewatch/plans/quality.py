"""Live model quality from the labels that arrive with events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewatch.operators import metrics as M
from tidewatch.plans import inputs as I
from tidewatch.sources.feed import FEED_EVENTS_SQL_CTE


def batch_model_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fraud-class F1, macro F1 and accuracy per batch and model version."""
    events = I.parsed_once(I.card_events(spark, base_dir),
                           ["batch_id", "model_version", "true_label", "predicted_label"])
    return M.batch_performance(events)


def classification_report_by_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model version: per-class precision, recall, F1, support, and macro / weighted averages."""
    return M.classification_report(I.card_events(spark, base_dir), ["model_version"])


def roc_pr_by_model_version(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC and step-wise average precision of the served probabilities per model version."""
    events = I.parsed_once(I.card_events(spark, base_dir),
                           ["model_version", "true_label", "predicted_probability"])
    return M.ranking_quality(events, ["model_version"], "true_label", "predicted_probability")


def approx_roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC per batch from quantiles of the scores, within 0.0006 of the exact value."""
    return M.approx_roc_auc(I.card_events(spark, base_dir), ["batch_id"], "true_label", "predicted_probability")


BATCH_MODEL_PERFORMANCE_SQL = "WITH " + FEED_EVENTS_SQL_CTE + r""",
sizes AS (SELECT batch_id FROM card GROUP BY batch_id HAVING COUNT(*) >= 10),
l AS (SELECT c.batch_id, TRIM(json_extract_string(j, '$.model_version'), ' ') AS model_version,
             CAST(json_extract(j, '$.true_label') AS INTEGER) AS y,
             CAST(json_extract(j, '$.predicted_label') AS INTEGER) AS p
      FROM card c JOIN sizes s ON s.batch_id = c.batch_id),
m AS (SELECT batch_id, model_version,
             COUNT(*) FILTER (WHERE y = 1 AND p = 1) AS tp, COUNT(*) FILTER (WHERE y <> 1 AND p = 1) AS fp,
             COUNT(*) FILTER (WHERE y = 1 AND p <> 1) AS fn, COUNT(*) FILTER (WHERE y <> 1 AND p <> 1) AS tn
      FROM l WHERE y IS NOT NULL AND p IS NOT NULL GROUP BY batch_id, model_version),
f AS (SELECT *, CASE WHEN 2 * tp + fp + fn = 0 THEN 0.0 ELSE 2.0 * tp / (2 * tp + fp + fn) END AS f1p,
             CASE WHEN 2 * tn + fn + fp = 0 THEN 0.0 ELSE 2.0 * tn / (2 * tn + fn + fp) END AS f1n,
             (tp + fn + fp > 0)::INT AS h1, (tn + fp + fn > 0)::INT AS h0
      FROM m)
SELECT batch_id, model_version, tp + fp + fn + tn AS record_count, f1p AS fraud_f1,
       (f1p * h1 + f1n * h0) / (h1 + h0) AS macro_f1, (tp + tn) / (tp + fp + fn + tn) AS accuracy
FROM f
"""

_LABELLED_CARD_SQL = """
l AS (SELECT TRIM(json_extract_string(j, '$.model_version'), ' ') AS model_version,
             CAST(json_extract(j, '$.true_label') AS INTEGER) AS y,
             CAST(json_extract(j, '$.predicted_label') AS INTEGER) AS p,
             TRY_CAST(json_extract_string(j, '$.predicted_probability') AS DOUBLE) AS s
      FROM card)
"""

CLASSIFICATION_REPORT_BY_VERSION_SQL = "WITH " + FEED_EVENTS_SQL_CTE + "," + _LABELLED_CARD_SQL + r""",
c AS (SELECT model_version,
             COUNT(*) FILTER (WHERE y = 1 AND p = 1) AS tp, COUNT(*) FILTER (WHERE y <> 1 AND p = 1) AS fp,
             COUNT(*) FILTER (WHERE y = 1 AND p <> 1) AS fn, COUNT(*) FILTER (WHERE y <> 1 AND p <> 1) AS tn
      FROM l WHERE y IS NOT NULL AND p IS NOT NULL GROUP BY model_version),
cls AS (SELECT model_version, '0' AS class_label, tn AS cor, tn + fn AS pred, tn + fp AS lab FROM c WHERE tn + fp + fn > 0
        UNION ALL
        SELECT model_version, '1', tp, tp + fp, tp + fn FROM c WHERE tp + fn + fp > 0),
m AS (SELECT model_version, class_label, CASE WHEN pred = 0 THEN 0.0 ELSE cor / pred END AS precision,
             CASE WHEN lab = 0 THEN 0.0 ELSE cor / lab END AS recall, lab AS support FROM cls),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0
                     ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM m)
SELECT model_version, class_label, precision, recall, f1, support FROM f
UNION ALL
SELECT model_version, 'macro avg', AVG(precision), AVG(recall), AVG(f1), SUM(support) FROM f GROUP BY model_version
UNION ALL
SELECT model_version, 'weighted avg', SUM(precision * support) / SUM(support), SUM(recall * support) / SUM(support),
       SUM(f1 * support) / SUM(support), SUM(support) FROM f GROUP BY model_version
"""

ROC_PR_BY_MODEL_VERSION_SQL = "WITH " + FEED_EVENTS_SQL_CTE + "," + _LABELLED_CARD_SQL + r""",
v AS (SELECT model_version, s, COUNT(*) FILTER (WHERE y = 1) AS pos, COUNT(*) AS cnt
      FROM l WHERE y IS NOT NULL AND s IS NOT NULL AND NOT isnan(s) GROUP BY model_version, s),
cum AS (SELECT *, SUM(pos) OVER w AS pos_ge, SUM(cnt) OVER w AS all_ge,
               SUM(pos) OVER (PARTITION BY model_version) AS P, SUM(cnt) OVER (PARTITION BY model_version) AS T
        FROM v WINDOW w AS (PARTITION BY model_version ORDER BY s DESC
                            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT model_version, CAST(ANY_VALUE(P) AS BIGINT) AS positives, CAST(ANY_VALUE(T) - ANY_VALUE(P) AS BIGINT) AS negatives,
       CASE WHEN ANY_VALUE(P) > 0 AND ANY_VALUE(T) > ANY_VALUE(P)
            THEN SUM((cnt - pos) * (pos_ge - pos + 0.5 * pos)) / (ANY_VALUE(P) * (ANY_VALUE(T) - ANY_VALUE(P))) END AS roc_auc,
       CASE WHEN ANY_VALUE(P) > 0 THEN SUM(pos * pos_ge / all_ge) / ANY_VALUE(P) END AS average_precision
FROM cum GROUP BY model_version
"""
