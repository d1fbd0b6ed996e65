"""Schemas for subscribers and their updates, plus label and feature preparation for modelling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from rowcast.functions.labels import binary_label
from rowcast.functions.numerals import safe_cast
from rowcast.operators.prepare import with_key_split

KEY = "customer_id"
LABEL = "churn_label"

# Values of `churn` for churned and retained customers.
LEFT, STAYED = "Yes", "No"

# CSV export columns, in file order.
COLUMNS = [
    KEY,
    "gender",
    "senior_citizen",
    "partner",
    "dependents",
    "tenure",
    "phone_service",
    "multiple_lines",
    "internet_service",
    "online_security",
    "online_backup",
    "device_protection",
    "tech_support",
    "streaming_tv",
    "streaming_movies",
    "contract",
    "paperless_billing",
    "payment_method",
    "monthly_charges",
    "total_charges",
    "churn",
]
NUMERIC_TYPES = {
    "senior_citizen": LongType(),
    "tenure": LongType(),
    "monthly_charges": DoubleType(),
}
SCHEMA = StructType(
    [StructField(name, NUMERIC_TYPES.get(name, StringType())) for name in COLUMNS]
)

NUMERIC_FEATURES = [*NUMERIC_TYPES, "total_charges_num"]
STRING_FEATURES = [
    name
    for name in COLUMNS
    if name not in (KEY, *NUMERIC_TYPES, "total_charges", "churn")
]
FEATURES = [*NUMERIC_FEATURES, *STRING_FEATURES]
CATEGORICAL_FEATURES = ["senior_citizen", *STRING_FEATURES]

UPDATE_KEY = "update_id"
UPDATE_VERSION_COLUMNS = ["changed_at", UPDATE_KEY]
UPDATE_SCHEMA = StructType(
    [
        StructField(UPDATE_KEY, LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("received_at", TimestampNTZType()),
        *SCHEMA,
    ]
)

# Exclusive upper bounds of the tenure bands, in months, and the band labels.
TENURE_EDGES = [12, 24, 48]
TENURE_BANDS = ["0-11 months (new)", "12-23 months", "24-47 months", "48+ months (old)"]


def churn_indicator() -> Column:
    """Return 1 if ``churn`` is exactly 'Yes', otherwise 0. Other spellings and nulls count as not churned."""
    return binary_label(F.col("churn"), LEFT)


def with_numeric_charges(subscribers: DataFrame) -> DataFrame:
    """Add ``total_charges_num``. Exports store total charges as strings, which are blank for new customers."""
    source_type = dict(subscribers.dtypes)["total_charges"]
    return subscribers.withColumn(
        "total_charges_num", safe_cast("total_charges", "double", source_type)
    )


def label_subscribers(subscribers: DataFrame) -> DataFrame:
    """Add the binary churn label and the numeric total charges."""
    return with_numeric_charges(subscribers.withColumn(LABEL, churn_indicator()))


def split_subscribers(subscribers: DataFrame) -> DataFrame:
    """Label the subscribers and add a 70/30 train/test flag. Rows with the same ID land in the same split."""
    return with_key_split(label_subscribers(subscribers), KEY)
