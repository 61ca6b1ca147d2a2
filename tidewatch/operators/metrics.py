"""Classifier quality as aggregations: confusion counts, F1, reports, ROC AUC, average precision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.operators.ecdf import in_value_order, prefix_counts


def _ratio(num: Column, den: Column) -> Column:
    """num / den with 0/0 (and x/0) as 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion(df: DataFrame, keys: list, label: str = "true_label", pred: str = "predicted_label") -> DataFrame:
    """TP, FP, FN, TN of class 1 per key over rows with both label and prediction."""
    y, p = F.col(label), F.col(pred)
    return df.where(y.isNotNull() & p.isNotNull()).groupBy(*keys).agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"), F.count_if((y != 1) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p != 1)).alias("fn"), F.count_if((y != 1) & (p != 1)).alias("tn"))


def f1_pos() -> Column:
    return _ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))


def f1_neg() -> Column:
    return _ratio(2 * F.col("tn"), 2 * F.col("tn") + F.col("fn") + F.col("fp"))


def macro_f1() -> Column:
    """Mean F1 over the classes present among labels or predictions."""
    has1 = (F.col("tp") + F.col("fn") + F.col("fp")) > 0
    has0 = (F.col("tn") + F.col("fp") + F.col("fn")) > 0
    n = has1.cast("int") + has0.cast("int")
    s = F.when(has1, f1_pos()).otherwise(0.0) + F.when(has0, f1_neg()).otherwise(0.0)
    return _ratio(s, n)


def binary_metrics(conf: DataFrame, keys: list) -> DataFrame:
    """Precision, recall, F1 (class 1), macro F1 and accuracy from confusion counts."""
    n = F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")
    return conf.select(*keys, n.alias("record_count"),
                       _ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
                       _ratio(F.col("tp"), F.col("tp") + F.col("fn")).alias("recall"),
                       f1_pos().alias("f1"), macro_f1().alias("macro_f1"),
                       _ratio(F.col("tp") + F.col("tn"), n).alias("accuracy"))


def batch_performance(events: DataFrame, min_rows: int = 10) -> DataFrame:
    """Per batch and model version: fraud F1, macro F1 and accuracy over labelled events."""
    sizes = events.groupBy("batch_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_rows)
    kept = events.join(sizes.select("batch_id"), "batch_id", "left_semi")
    m = binary_metrics(confusion(kept, ["batch_id", "model_version"]), ["batch_id", "model_version"])
    return m.select("batch_id", "model_version", "record_count", F.col("f1").alias("fraud_f1"),
                    "macro_f1", "accuracy")


def classification_report(df: DataFrame, keys: list, label: str = "true_label",
                          pred: str = "predicted_label") -> DataFrame:
    """Per key: one row per present class, then macro and support-weighted averages."""
    c = confusion(df, keys, label, pred)
    tp, fp, fn, tn = (F.col(x) for x in ["tp", "fp", "fn", "tn"])
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    f1_1, f1_0 = _ratio(2 * p1 * r1, p1 + r1), _ratio(2 * p0 * r0, p0 + r0)
    has1 = (tp + fn + fp) > 0
    has0 = (tn + fp + fn) > 0
    s1, s0 = tp + fn, tn + fp
    nc = has1.cast("int") + has0.cast("int")

    def mean(a, b):
        return _ratio(F.when(has0, a).otherwise(0.0) + F.when(has1, b).otherwise(0.0), nc)

    def wmean(a, b):
        return _ratio(a * s0 + b * s1, s0 + s1)

    row = F.struct
    rows = F.array(
        F.when(has0, row(F.lit("0").alias("class_label"), p0.alias("precision"), r0.alias("recall"),
                         f1_0.alias("f1"), s0.alias("support"))),
        F.when(has1, row(F.lit("1").alias("class_label"), p1.alias("precision"), r1.alias("recall"),
                         f1_1.alias("f1"), s1.alias("support"))),
        row(F.lit("macro avg").alias("class_label"), mean(p0, p1).alias("precision"), mean(r0, r1).alias("recall"),
            mean(f1_0, f1_1).alias("f1"), (s0 + s1).alias("support")),
        row(F.lit("weighted avg").alias("class_label"), wmean(p0, p1).alias("precision"),
            wmean(r0, r1).alias("recall"), wmean(f1_0, f1_1).alias("f1"), (s0 + s1).alias("support")),
    )
    return c.select(*keys, F.explode(F.filter(rows, lambda r: r.isNotNull())).alias("_r")).select(
        *keys, "_r.class_label", "_r.precision", "_r.recall", "_r.f1", F.col("_r.support").cast("bigint").alias("support"))


def ranking_quality(df: DataFrame, keys: list, label: str, score: str) -> DataFrame:
    """Exact ROC AUC (ties count half) and step-wise average precision per key.

    Rows are collapsed to (key, distinct score) counts; cumulative counts
    over scores use bucketed prefix sums, so no group is sorted in one task.
    """
    valid = df.where(F.col(label).isNotNull() & F.col(score).isNotNull() & ~F.isnan(score))
    per = valid.groupBy(*keys, F.col(score).alias("s")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count(F.lit(1)).alias("cnt"))
    cum = prefix_counts(in_value_order(per, keys, "s"), keys, "_bucket", "s", ["pos", "cnt"], ["pos_le", "cnt_le"],
                        ["positives", "_t"])
    P, T = F.col("positives"), F.col("_t")
    neg_s = F.col("cnt") - F.col("pos")
    pos_gt = P - F.col("pos_le")
    pos_ge = pos_gt + F.col("pos")
    all_ge = T - F.col("cnt_le") + F.col("cnt")
    agg = cum.groupBy(*keys, "positives", "_t").agg(
        F.sum(neg_s * (pos_gt + 0.5 * F.col("pos"))).alias("_auc_num"),
        F.sum(F.col("pos") * (pos_ge / all_ge)).alias("_ap_num"))
    N = F.col("_t") - F.col("positives")
    return agg.select(
        *keys, F.col("positives").cast("bigint").alias("positives"), N.cast("bigint").alias("negatives"),
        F.when((P > 0) & (N > 0), F.col("_auc_num") / (P * N)).alias("roc_auc"),
        F.when(P > 0, F.col("_ap_num") / P).alias("average_precision"))


def approx_roc_auc(df: DataFrame, keys: list, label: str, score: str, points: int = 2000) -> DataFrame:
    """ROC AUC per key from ``points`` quantiles of the scores of each class, with exact counts.

    The area is the chance that a random positive scores above a random
    negative. Replacing a class by its quantiles moves its distribution by
    at most 1 / (2 points), and the quantile sketch by 1 / (10 points) more,
    so the error is at most 1.2 / points: 0.0006 by default, whatever the
    scores look like. The events are read in one partial aggregation; what
    is left per key are the quantiles.
    """
    valid = df.where(F.col(label).isNotNull() & F.col(score).isNotNull() & ~F.isnan(score))
    at = F.lit([(i + 0.5) / points for i in range(points)])
    positive = F.col(label) == 1
    sketch = valid.groupBy(*keys).agg(
        F.count_if(positive).alias("positives"), F.count_if(~positive).alias("negatives"),
        F.percentile_approx(F.when(positive, F.col(score)), at, 10 * points).alias("_pos"),
        F.percentile_approx(F.when(~positive, F.col(score)), at, 10 * points).alias("_neg")
    ).where((F.col("positives") > 0) & (F.col("negatives") > 0))
    both = F.concat(
        F.transform("_pos", lambda s: F.struct(s.alias("s"), F.lit(1).alias("pos"), F.lit(0).alias("neg"))),
        F.transform("_neg", lambda s: F.struct(s.alias("s"), F.lit(0).alias("pos"), F.lit(1).alias("neg"))))
    counts = [*keys, "positives", "negatives"]
    per = sketch.select(*counts, F.inline(both)).groupBy(*counts, "s").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
    below = Window.partitionBy(*counts).orderBy("s").rowsBetween(Window.unboundedPreceding, -1)
    per = per.withColumn("_neg_below", F.coalesce(F.sum("neg").over(below), F.lit(0)))
    won = F.sum(F.col("pos") * (F.col("_neg_below") + 0.5 * F.col("neg")))
    return per.groupBy(*counts).agg((won / float(points * points)).alias("roc_auc"))
