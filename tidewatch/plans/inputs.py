"""Shared inputs of the plans: parsed events and baselines derived from the tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewatch import spec as S
from tidewatch.operators import profile as P
from tidewatch.sources import feed as FD
from tidewatch.session import checkpoint_root
from tidewatch.sources.tables import read_table


def card_events(spark: SparkSession, base_dir: str, keep_coordinates: bool = False) -> DataFrame:
    return FD.card_events(read_table(spark, base_dir, "inference_feed"),
                          keep_coordinates=keep_coordinates)


def bank_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return FD.bank_events(read_table(spark, base_dir, "inference_feed"))


def parsed_once(events: DataFrame, columns: list) -> DataFrame:
    """The ``columns`` of parsed events, checkpointed to the shared checkpoint folder.

    Jobs whose plan reads the events in several branches (sizes, values,
    totals) would otherwise parse the JSON payloads once per branch.
    """
    checkpoint_root(events.sparkSession)
    return events.select(*columns).checkpoint(eager=True)


def monitored_history_columns(monitored=None) -> dict:
    return {f: S.history_column(f) for f in (monitored or S.MONITORED_FEATURES)}


def card_history_values(spark: SparkSession, base_dir: str, monitored=None) -> DataFrame:
    """(feature, value) of the monitored features over all of card_history."""
    hist = read_table(spark, base_dir, "card_history")
    return P.long_values(hist, monitored_history_columns(monitored))


def card_event_values(events: DataFrame, monitored=None, keys=("batch_id",)) -> DataFrame:
    cols = {f: f for f in (monitored or S.MONITORED_FEATURES)}
    return P.long_values(events, cols, list(keys))


def card_profile(spark: SparkSession, base_dir: str, monitored=None) -> DataFrame:
    return P.binned_profile(card_history_values(spark, base_dir, monitored))


def bank_category_columns() -> dict:
    return {f: S.BANK_HISTORY_RENAMES.get(f, f) for f in S.BANK_CATEGORICAL}


def bank_baseline_shares(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.categorical_profile(read_table(spark, base_dir, "bank_history"), bank_category_columns())


def bank_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", P.binary_label(F.col("y")))
