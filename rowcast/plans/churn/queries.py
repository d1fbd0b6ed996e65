"""Predefined churn queries over a folder of Parquet tables.

Each query takes a Spark session and the folder containing ``subscribers``, ``subscriber_updates`` and
``subscriber_csv_lines``. Queries that write tables or models use a new scratch namespace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.functions.labels import bucket_label
from rowcast.models import logistic, metrics
from rowcast.models.base import Model
from rowcast.models.baselines import evaluate_rate_baseline
from rowcast.models.encoding import fit_encoding
from rowcast.models.logistic import PROBABILITY
from rowcast.operators import audit
from rowcast.operators.prepare import SPLIT_FLAG_COLUMN, holdout_rows, training_rows
from rowcast.plans.churn import reports, serving, studies, tables
from rowcast.plans.churn.subscribers import (
    COLUMNS,
    FEATURES,
    KEY,
    LABEL,
    NUMERIC_FEATURES,
    SCHEMA,
    TENURE_BANDS,
    TENURE_EDGES,
    UPDATE_KEY,
    churn_indicator,
    label_subscribers,
    split_subscribers,
)
from rowcast.session import run_concurrently, new_scratch_path
from rowcast.sources.catalog import register_table, create_scratch_namespace
from rowcast.sources.parquet import read_source, get_source_path

SUBSCRIBERS = "subscribers"
UPDATES = "subscriber_updates"
CSV_LINES = "subscriber_csv_lines"


def _subscribers(spark: SparkSession, folder: str) -> DataFrame:
    return read_source(spark, folder, SUBSCRIBERS)


def _split(spark: SparkSession, folder: str) -> DataFrame:
    return split_subscribers(_subscribers(spark, folder))


def study(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full churn analysis and return the 30 holdout customers with the highest churn risk."""
    namespace = create_scratch_namespace(spark)
    register_table(
        spark, f"{namespace}.{SUBSCRIBERS}", get_source_path(folder, SUBSCRIBERS)
    )
    return studies.run_churn_study(spark, f"{namespace}.{SUBSCRIBERS}", namespace)[
        "riskiest_customers"
    ]


def split_table(spark: SparkSession, folder: str) -> DataFrame:
    """Write the labelled subscribers with a deterministic 70/30 train/test flag and return the stored table."""
    return tables.store_split_table(
        _subscribers(spark, folder), create_scratch_namespace(spark)
    )


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Write a random 70/30 split of the subscribers, independent of their IDs, and return the stored table."""
    return tables.store_random_split(
        _subscribers(spark, folder), create_scratch_namespace(spark)
    )


def _build_merged_table(spark: SparkSession, folder: str) -> DataFrame:
    table_name = f"{create_scratch_namespace(spark)}.{tables.LOADED_TABLE}"
    tables.create_upsert_table(
        _subscribers(spark, folder), table_name, new_scratch_path(spark, "quarantine")
    )
    return tables.merge_updates(
        read_source(spark, folder, UPDATES), table_name, batches=2
    )


def upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the updates into the subscriber table in two batches, in arrival order, and return the result."""
    return _build_merged_table(spark, folder).select(*COLUMNS, UPDATE_KEY)


def customer_count(spark: SparkSession, folder: str) -> DataFrame:
    """Return the subscriber table's row and column counts."""
    return reports.customer_count(_subscribers(spark, folder))


def table_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the subscriber table's shape and first five rows."""
    return reports.preview_table(_subscribers(spark, folder))


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values in eight columns, and in total charges after casting."""
    return reports.null_audit(_subscribers(spark, folder))


def key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report null and duplicate customer IDs."""
    return audit.audit_keys(_subscribers(spark, folder), KEY, churn_indicator())


def column_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each column's cardinality, to distinguish categorical columns from IDs and numbers before encoding."""
    return audit.column_cardinality(_subscribers(spark, folder))


def class_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distribution of rows across churn values."""
    return reports.class_distribution(_subscribers(spark, folder))


def rate_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Rank genders by churn rate."""
    return reports.rate_by_gender(_subscribers(spark, folder))


def rate_by_senior(spark: SparkSession, folder: str) -> DataFrame:
    """Return the churn rate for senior and non-senior customers."""
    return reports.rate_by_senior(_subscribers(spark, folder))


def rate_by_dependents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the churn rate for customers with and without dependents."""
    return reports.rate_by_dependents(_subscribers(spark, folder))


def rate_by_contract(spark: SparkSession, folder: str) -> DataFrame:
    """Rank contract types by churn rate."""
    return reports.rate_by_contract(_subscribers(spark, folder))


def rate_by_internet_service(spark: SparkSession, folder: str) -> DataFrame:
    """Rank internet service types by churn rate."""
    return reports.rate_by_internet_service(_subscribers(spark, folder))


def rate_by_tenure_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return the churn rate for each tenure band."""
    return reports.rate_by_tenure_band(_subscribers(spark, folder))


def rate_all_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the churn rate for every value of every categorical feature."""
    return reports.churn_rate_by_all_segments(_subscribers(spark, folder))


def riskiest_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 30 two-feature segments with the highest churn rate, excluding small segments."""
    return reports.highest_churn_segments(_subscribers(spark, folder))


def feature_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Return the univariate AUC of each numeric feature as a churn predictor."""
    auc_df = metrics.feature_auc(
        label_subscribers(_subscribers(spark, folder)), LABEL, NUMERIC_FEATURES
    )
    return auc_df.withColumnsRenamed(
        {"column_name": "feature", "positives": "churners", "negatives": "stayers"}
    )


def feature_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every subscriber as a feature vector, using means and categories fitted on the training set."""
    split_df = _split(spark, folder)
    return (
        fit_encoding(training_rows(split_df), FEATURES)
        .encode(split_df)
        .select(KEY, LABEL, SPLIT_FLAG_COLUMN, "features")
    )


def class_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the class weights that balance churned and retained customers in the training set."""
    return logistic.class_weights(training_rows(_split(spark, folder)), LABEL)


def baseline_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Return holdout metrics for a baseline that predicts the churn rate by contract, internet service and tenure band."""
    segment_columns = [
        F.col("contract"),
        F.col("internet_service"),
        bucket_label(F.col("tenure"), TENURE_EDGES, TENURE_BANDS),
    ]
    return evaluate_rate_baseline(_split(spark, folder), LABEL, segment_columns).drop(
        "test_positives"
    )
