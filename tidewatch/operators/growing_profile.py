"""Baseline profiles that grow batch by batch, from stored quantile sketches.

Each batch leaves one small row per feature: its count, least and greatest
value, and a KLL sketch of its values. A profile merges the sketches of all
batches up to its own, so older values are never read again, and a batch that
is added again replaces its own row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.rounding import round_exact
from tidewatch.operators.profile import DECILE_PROBS, N_BINS, bin_index, repair_edges
from tidewatch.streaming.lake import write_partitions

#: Size of the sketches; a rank is off by about 0.2 % of the values.
SKETCH_SIZE = 2048
#: Quantiles that are counted for the share of a bin; it is off by one of them at most, besides the error of the ranks.
SPACED = 1000
#: The batch id of what the profile starts with.
START = -(1 << 62)


def add_batches(values: DataFrame, path: str, features: dict) -> None:
    """Sketch the columns ``features`` (name -> column) of each ``batch_id`` and store the sketches under ``path``."""
    def valid(column: str) -> Column:
        value = F.col(column).cast("double")
        return F.when(~F.isnan(value), value)

    sketched = [F.struct(F.lit(name).alias("feature"), F.count(valid(c)).alias("n"), F.min(valid(c)).alias("least"), F.max(valid(c)).alias("most"),
                         F.kll_sketch_agg_double(valid(c), F.lit(SKETCH_SIZE)).alias("sketch")) for name, c in features.items()]
    rows = values.groupBy("batch_id").agg(F.array(*sketched).alias("features")).select("batch_id", F.inline("features"))
    write_partitions(rows, path, ["batch_id"])


def profiles(spark: SparkSession, path: str) -> DataFrame:
    """The profile after each batch: ``n_values``, ``bin_edges`` and ``expected_proportions`` as in ``binned_profile``.

    The outer edges are exact, the inner ones within the error of the sketches. A batch without values of a feature
    leaves its profile as it is.
    """
    upto = Window.partitionBy("feature").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stored = spark.read.parquet(path).withColumn("batch_id", F.col("batch_id").cast("bigint"))
    grown = stored.select("feature", "batch_id", F.sum("n").over(upto).alias("n_values"), F.min("least").over(upto).alias("least"),
                          F.max("most").over(upto).alias("most"), F.kll_merge_agg_double("sketch").over(upto).alias("sketch")).where("n_values > 0")
    inner = F.kll_sketch_get_quantile_double("sketch", F.lit(DECILE_PROBS))
    edges = F.concat(F.array("least"), inner, F.array("most"))
    cut = grown.withColumn("bin_edges", F.transform(repair_edges(edges), lambda e: round_exact(e, 6)))
    # How many of evenly spaced quantiles lie in a bin is its share. A sketch gives ranks of constants only.
    spaced = cut.withColumn("spaced", F.kll_sketch_get_quantile_double("sketch", F.lit([(i + 0.5) / SPACED for i in range(SPACED)])))
    in_bin = F.transform("spaced", lambda value: bin_index(value, F.col("bin_edges")))
    shares = spaced.withColumn("bins", in_bin).withColumn("expected_proportions", F.transform(
        F.sequence(F.lit(0), F.lit(N_BINS - 1)), lambda i: F.size(F.filter("bins", lambda b: b == i)) / SPACED))
    return shares.select("feature", "batch_id", "n_values", "bin_edges", "expected_proportions")
