"""Feature specs, thresholds and presets shared by all jobs.

A spec names the columns a job works on, so every operator takes column
lists and thresholds as parameters and these values are only defaults.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timezone

# Card-fraud model: 28 anonymised components plus the amount, in payload order.
CARD_FEATURES = [f"V{i}" for i in range(1, 29)] + ["Amount"]
# The same columns as stored in the labelled card history table.
CARD_HISTORY_COLUMNS = [f"v{i}" for i in range(1, 29)] + ["amount"]
# Features watched for drift, in order of baseline attribution rank.
MONITORED_FEATURES = ["V14", "V4", "V12", "V10", "V11"]

# Bank-marketing model: categorical and numeric inputs as named in events.
BANK_CATEGORICAL = ["job", "marital", "education", "default", "housing", "loan",
                    "contact", "month", "poutcome"]
BANK_NUMERIC_INT = ["age", "day", "duration", "campaign", "pdays", "previous"]
BANK_NUMERIC = ["age", "balance", "day", "duration", "campaign", "pdays", "previous"]
# Event feature name -> bank history column name where they differ.
BANK_HISTORY_RENAMES = {"default": "credit_default"}

MISSING_CATEGORY = "__missing__"

# Drift gate defaults: dual confirmation of PSI and a test p-value.
PSI_ALERT = 0.25
PSI_MODERATE = 0.10
P_VALUE_ALERT = 0.05
MIN_BATCH_ROWS = 10
MIN_FEATURE_VALUES = 10
SUSTAINED_RUN = 3
# Floors used inside PSI so empty bins have a finite log ratio.
NUMERIC_PSI_FLOOR = 1e-6
CATEGORICAL_PSI_SMOOTHING = 1e-4
CHI2_FLOOR = 1e-3

# Micro-batches of the feed are whole hours counted from this origin.
FEED_ORIGIN = datetime(2026, 11, 2, tzinfo=timezone.utc)
BATCH_SECONDS = 3600

ALERT_TYPE = "SUSTAINED_DUAL_DRIFT_CONFIRMED"
ALERT_ACTION = "TRIGGER_RETRAIN_PIPELINE"

# Job cohorts of bank traffic: the job values that make up each cohort.
JOB_COHORTS = {
    "normal": ["management", "technician", "admin.", "services"],
    "mild": ["entrepreneur", "self-employed", "housemaid"],
    "severe": ["retired", "student", "blue-collar", "unemployed"],
}


@dataclass(frozen=True)
class FeedSpec:
    """How batches are cut from the feed."""

    origin: datetime = FEED_ORIGIN
    batch_seconds: int = BATCH_SECONDS

    @property
    def origin_micros(self) -> int:
        return int(self.origin.timestamp()) * 1_000_000


@dataclass(frozen=True)
class DriftThresholds:
    psi_alert: float = PSI_ALERT
    psi_moderate: float = PSI_MODERATE
    p_value: float = P_VALUE_ALERT
    min_batch_rows: int = MIN_BATCH_ROWS
    min_feature_values: int = MIN_FEATURE_VALUES
    sustained_run: int = SUSTAINED_RUN


@dataclass(frozen=True)
class CardSpec:
    features: list = field(default_factory=lambda: list(CARD_FEATURES))
    monitored: list = field(default_factory=lambda: list(MONITORED_FEATURES))


def history_column(feature: str) -> str:
    """Column of card_history holding an event feature (V14 -> v14)."""
    return feature.lower()
