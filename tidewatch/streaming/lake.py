"""Idempotent table writes keyed by batch, used by every ``foreachBatch`` body.

Lake files are partitioned by (batch_id, epoch), where ``epoch`` is the
micro-batch id. Dynamic partition overwrite makes a replayed micro-batch
replace exactly the files it wrote before, so at-least-once delivery of
``foreachBatch`` still yields each row once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder exists and holds data (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return False
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p))


def is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def write_partitions(df: DataFrame, path: str, partition_cols: list) -> None:
    """Replace exactly the partitions present in ``df``; leave the others untouched.

    Rows are first brought together by partition, large partitions in parts, so that files are few.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))


def write_batches(df: DataFrame, path: str, batch_ids: list) -> None:
    """Replace the log rows of ``batch_ids``; a batch without new rows keeps a row of nulls in place of its old ones."""
    ids = df.sparkSession.createDataFrame([(b,) for b in batch_ids], "batch_id bigint")
    write_partitions(ids.join(df, "batch_id", "left"), path, ["batch_id"])


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A log written by ``write_batches``; every real row has its ``window_end``."""
    log = spark.read.parquet(path).where("window_end is not null")
    return log.withColumn("batch_id", F.col("batch_id").cast("bigint"))


def current_alerts(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """Alerts of the append-only alert log that were not withdrawn; with ``before`` as of that micro-batch."""
    log = spark.read.parquet(path)
    if before is not None:
        log = log.where(F.col("epoch") < before)
    last = log.groupBy("feature", "batch_id").agg(F.max_by(F.struct("*"), "epoch").alias("_last")).select("_last.*")
    return last.where("not withdrawn").drop("withdrawn", "epoch")


def with_epoch(df: DataFrame, epoch: int) -> DataFrame:
    return df.withColumn("epoch", F.lit(int(epoch)).cast("bigint"))


def void_path(lake: str) -> str:
    """The table of landed records whose event turned out to have an earlier one."""
    return f"{lake}_void"


def current_events(spark: SparkSession, lake: str, before: int | None = None) -> DataFrame:
    """The lake's events, one record each; with ``before`` as of that micro-batch.

    A filter on ``batch_id`` prunes all folders that are read.
    """
    upto = F.lit(True) if before is None else F.col("epoch") < before
    events = spark.read.parquet(lake).where(upto)
    if not exists(spark, void_path(lake)):
        return events
    void = spark.read.parquet(void_path(lake)).where(upto).withColumnRenamed("epoch", "void_from")
    same = [events[c] == void[c] for c in ("batch_id", "event_id")]
    return events.join(void, [*same, events["epoch"] < void["void_from"]], "left_anti")
