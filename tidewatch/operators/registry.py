"""Model registry: normalising mixed-shape JSON entries and upserting versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_ENTRY = T.StructType([
    T.StructField("dataset", T.StringType()), T.StructField("version", T.StringType()),
    T.StructField("model_type", T.StringType()), T.StructField("status", T.StringType()),
    T.StructField("f1", T.DoubleType()), T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()), T.StructField("roc_auc", T.DoubleType()),
    T.StructField("pr_auc", T.DoubleType()), T.StructField("accuracy", T.DoubleType()),
    T.StructField("timestamp", T.StringType()), T.StructField("trained_at", T.StringType()),
    T.StructField("train_samples", T.LongType()), T.StructField("test_samples", T.LongType()),
    T.StructField("trigger_reason", T.StringType()),
    # Kept as raw JSON text: a list of names, or an object of two lists.
    T.StructField("features", T.StringType()),
])
_FEATURE_OBJECT = T.StructType([
    T.StructField("numerical", T.ArrayType(T.StringType())),
    T.StructField("categorical", T.ArrayType(T.StringType())),
])
DEFAULT_DATASET = "creditcard"


def normalize(raw: DataFrame) -> DataFrame:
    """One typed row per entry_no from (entry_no, entry_json)."""
    e = F.from_json(F.col("entry_json"), _ENTRY)
    feats = F.col("_e.features")
    is_list = F.ltrim(feats).startswith("[")
    as_list = F.from_json(feats, T.ArrayType(T.StringType()))
    as_obj = F.from_json(feats, _FEATURE_OBJECT)
    empty = F.array().cast("array<string>")
    return raw.withColumn("_e", e).select(
        "entry_no",
        F.coalesce(F.col("_e.dataset"), F.lit(DEFAULT_DATASET)).alias("dataset"),
        *[F.col(f"_e.{c}").alias(c) for c in ["version", "model_type", "status", "f1", "precision",
                                              "recall", "roc_auc", "pr_auc", "accuracy"]],
        F.coalesce(F.col("_e.timestamp").try_cast("timestamp"),
                   F.col("_e.trained_at").try_cast("timestamp")).alias("registered_at"),
        F.col("_e.train_samples").alias("train_samples"), F.col("_e.test_samples").alias("test_samples"),
        F.col("_e.trigger_reason").alias("trigger_reason"),
        F.when(feats.isNull(), empty).when(is_list, F.coalesce(as_list, empty))
        .otherwise(F.coalesce(as_obj["numerical"], empty)).alias("numeric_features"),
        F.when(feats.isNull() | is_list, empty)
        .otherwise(F.coalesce(as_obj["categorical"], empty)).alias("categorical_features"),
    )


def latest_per_dataset(reg: DataFrame) -> DataFrame:
    """Newest entry per dataset by registered_at, ties to the higher entry_no."""
    w = Window.partitionBy("dataset").orderBy(F.col("registered_at").desc(), F.col("entry_no").desc())
    return reg.where(F.col("registered_at").isNotNull()) \
        .withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")


def upsert(reg: DataFrame, entry: dict) -> DataFrame:
    """The registry after writing ``entry``: it becomes active, others of its dataset superseded.

    An entry with the same dataset and version is replaced in place;
    otherwise the entry gets max(entry_no) + 1. Idempotent. ``entry`` may name
    any column of the registry; those it leaves out are null in its row.
    """
    same = (F.col("dataset") == F.lit(entry["dataset"])) & (F.col("version") == F.lit(entry["version"]))
    number = F.coalesce(reg.where(same).select(F.min("entry_no")).scalar(), reg.select(F.max("entry_no") + 1).scalar(), F.lit(1))
    values = {c: F.lit(entry.get(c)) for c in reg.columns} | {"entry_no": number, "status": F.lit("active")}
    new_row = reg.sparkSession.range(1).select(*[v.cast(reg.schema[c].dataType).alias(c) for c, v in values.items()])
    kept = reg.where(~F.coalesce(same, F.lit(False))).withColumn(
        "status", F.when(F.col("dataset") == F.lit(entry["dataset"]), F.lit("superseded")).otherwise(F.col("status")))
    return kept.unionByName(new_row)
