"""Subscriber reports, with output columns renamed to match what downstream consumers expect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.functions.labels import map_value_to_label
from rowcast.operators import audit, segments
from rowcast.plans.churn.subscribers import (
    KEY,
    TENURE_BANDS,
    TENURE_EDGES,
    CATEGORICAL_FEATURES,
    churn_indicator,
    with_numeric_charges,
)

AUDITED_COLUMNS = [
    KEY,
    "gender",
    "partner",
    "dependents",
    "tenure",
    "monthly_charges",
    "total_charges",
    "churn",
]
SEGMENT_COLUMNS = [
    "gender",
    "senior_citizen",
    "dependents",
    "contract",
    "internet_service",
    "tenure",
    "churn",
]
ROW_COUNT_COLUMN = "_subscribers"
RATE_COLUMN_ALIASES = {"events": "churned", "rate_pct": "churn_rate_pct"}


def customer_count(subscribers: DataFrame) -> DataFrame:
    """Return the row and column counts."""
    return audit.shape(subscribers).withColumnRenamed("row_count", "total_customers")


def preview_table(subscribers: DataFrame) -> DataFrame:
    """Return a five-row preview with the table's row and column counts on each row."""
    return audit.preview(subscribers).withColumnRenamed("row_count", "total_customers")


def null_audit(subscribers: DataFrame) -> DataFrame:
    """Count nulls per audited column. Total charges are also checked after casting, as blank strings are not null."""
    null_counts_df = audit.audit_nulls(
        with_numeric_charges(subscribers), [*AUDITED_COLUMNS, "total_charges_num"]
    )
    return null_counts_df.drop("total_rows")


def count_segments(subscribers: DataFrame) -> DataFrame:
    """Pre-aggregate row counts by ``SEGMENT_COLUMNS``. Reports on those columns accept this instead of the table."""
    return subscribers.groupBy(*SEGMENT_COLUMNS).agg(
        F.count("*").alias(ROW_COUNT_COLUMN)
    )


def _get_row_count_column(subscribers: DataFrame) -> str | None:
    return ROW_COUNT_COLUMN if ROW_COUNT_COLUMN in subscribers.columns else None


def class_distribution(subscribers: DataFrame) -> DataFrame:
    """Return the row count and percentage for each value of ``churn``."""
    return segments.distribution(
        subscribers, "churn", _get_row_count_column(subscribers)
    )


def churn_rate_by(subscribers: DataFrame, column: str) -> DataFrame:
    """Rank the values of ``column`` by churn rate."""
    return segments.event_rate(
        subscribers, column, churn_indicator(), _get_row_count_column(subscribers)
    ).withColumnsRenamed(RATE_COLUMN_ALIASES)


def rate_by_gender(subscribers: DataFrame) -> DataFrame:
    """Return the churn count and rate by gender."""
    return churn_rate_by(subscribers, "gender")


def rate_by_senior(subscribers: DataFrame) -> DataFrame:
    """Return the churn count and rate by ``senior_citizen``, with an ``age_group`` display label."""
    age_group = map_value_to_label(
        F.col("senior_citizen"), {1: "senior (65+)"}, "not senior"
    ).alias("age_group")
    rates_df = churn_rate_by(subscribers, "senior_citizen")
    return rates_df.select(
        "row_no", "senior_citizen", age_group, "total", "churned", "churn_rate_pct"
    )


def rate_by_dependents(subscribers: DataFrame) -> DataFrame:
    """Return the churn rate for customers with and without dependents."""
    return churn_rate_by(subscribers, "dependents").drop("churned")


def rate_by_contract(subscribers: DataFrame) -> DataFrame:
    """Return the churn count and rate by contract type."""
    return churn_rate_by(subscribers, "contract")


def rate_by_internet_service(subscribers: DataFrame) -> DataFrame:
    """Return the churn rate by internet service type."""
    return churn_rate_by(subscribers, "internet_service").drop("churned")


def rate_by_tenure_band(subscribers: DataFrame) -> DataFrame:
    """Return the churn rate by tenure band."""
    count_column = _get_row_count_column(subscribers)
    rates_df = segments.event_rate_by_band(
        subscribers,
        "tenure",
        TENURE_EDGES,
        TENURE_BANDS,
        churn_indicator(),
        count_column,
    )
    return rates_df.withColumnsRenamed(
        {"band": "tenure_group", **RATE_COLUMN_ALIASES}
    ).drop("churned")


def churn_rate_by_all_segments(subscribers: DataFrame) -> DataFrame:
    """Return the churn rate and share of rows for each value of each categorical feature."""
    return segments.event_rate_by_feature(
        subscribers, CATEGORICAL_FEATURES, churn_indicator()
    ).withColumnsRenamed(RATE_COLUMN_ALIASES)


def highest_churn_segments(subscribers: DataFrame) -> DataFrame:
    """Return the top 30 two-feature segments by churn rate, among those covering at least 1% of rows."""
    return segments.riskiest_trait_pairs(
        subscribers, CATEGORICAL_FEATURES, churn_indicator()
    ).withColumnsRenamed(RATE_COLUMN_ALIASES)
