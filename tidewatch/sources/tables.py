"""Explicit schemas of the input tables and a reader that applies them.

Reading with a declared schema skips inference, keeps types stable across
files, and lets Catalyst prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_D, _I, _L, _S, _B = T.DoubleType(), T.IntegerType(), T.LongType(), T.StringType(), T.BooleanType()


def _schema(*cols) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


SCHEMAS = {
    "inference_feed": _schema(("msg_partition", _I), ("msg_offset", _L),
                              ("msg_ts", T.TimestampType()), ("msg_key", _S),
                              ("topic", _S), ("payload", _S)),
    "card_history": _schema(("row_no", _L), ("time_s", _D),
                            *[(f"v{i}", _D) for i in range(1, 29)],
                            ("amount", _D), ("class", _I)),
    "bank_history": _schema(("row_no", _L), ("age", _I), ("job", _S), ("marital", _S),
                            ("education", _S), ("credit_default", _S), ("balance", _D),
                            ("housing", _S), ("loan", _S), ("contact", _S), ("day", _I),
                            ("month", _S), ("duration", _I), ("campaign", _I),
                            ("pdays", _I), ("previous", _I), ("poutcome", _S), ("y", _S)),
    "model_registry": _schema(("entry_no", _I), ("entry_json", _S)),
    "drift_log": _schema(("window_end", _S), ("batch_id", _L), ("record_count", _I),
                         ("feature", _S), ("psi", _D), ("ks_stat", _D),
                         ("ks_pvalue", _D), ("is_drift", _B)),
    "accuracy_log": _schema(("window_end", _S), ("batch_id", _L), ("record_count", _I),
                            ("model_version", _S), ("fraud_f1", _D), ("macro_f1", _D),
                            ("accuracy", _D)),
    "attribution_log": _schema(("window_end", _S), ("batch_id", _L), ("feature", _S),
                               ("baseline_shap", _D), ("batch_shap", _D),
                               ("drift_ratio", _D)),
    "alert_log": _schema(("alert_type", _S), ("feature", _S), ("psi_score", _D),
                         ("ks_pvalue", _D), ("batch_id", _L), ("logged_at", _S),
                         ("action", _S)),
    "retrain_log": _schema(("logged_at", _S), ("status", _S), ("baseline_v1_f1", _D),
                           ("retrained_v2_f1", _D), ("f1_recovery_delta", _D),
                           ("model_artifact", _S), ("action", _S)),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def read_table_or_empty(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Like ``read_table``, but a log that was never written reads as an empty table."""
    from tidewatch.streaming.lake import exists, is_file
    path = table_path(base_dir, name)
    if is_file(spark, path) or exists(spark, path):
        return read_table(spark, base_dir, name)
    return spark.createDataFrame([], SCHEMAS[name])


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None, sep: str = ",",
             columns: list | None = None) -> DataFrame:
    """A labelled table from CSV files with a header; ``,`` or ``;`` separated.

    With a schema no inference pass runs; ``columns`` keeps only those
    columns (the scan then reads nothing else).
    """
    reader = spark.read.option("header", "true").option("sep", sep)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    df = reader.csv(path)
    return df.select(*columns) if columns else df
