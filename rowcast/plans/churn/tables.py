"""Load, split and upsert the subscriber tables."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rowcast.operators.prepare import with_random_split
from rowcast.plans.churn.reports import preview_table
from rowcast.plans.churn.subscribers import (
    KEY,
    SCHEMA,
    UPDATE_SCHEMA,
    UPDATE_VERSION_COLUMNS,
    split_subscribers,
)
from rowcast.sources.catalog import create_namespace, replace_table
from rowcast.sources.csv import load_csv
from rowcast.sources.upsert import UpsertTable, split_by_arrival_time

LOADED_TABLE = "subscribers"
SPLIT_TABLE = "churn_split"
RANDOM_SPLIT_TABLE = "churn_random_split"


class ExportLoadResult(NamedTuple):
    """The loaded subscriber table, the quarantined lines and a preview of the table."""

    table: DataFrame
    rejected: DataFrame
    preview: DataFrame


def load_exports(
    spark: SparkSession, folder: str, table: str, quarantine_path: str
) -> ExportLoadResult:
    """Overwrite ``table`` with the CSV exports in ``folder``, and ``<table>_preview`` with its shape and five rows."""
    loaded_df, rejected_df = load_csv(spark, folder, table, quarantine_path, SCHEMA)
    return ExportLoadResult(
        loaded_df,
        rejected_df,
        replace_table(preview_table(loaded_df), f"{table}_preview"),
    )


def store_split_table(subscribers: DataFrame, namespace: str) -> DataFrame:
    """Overwrite the split table with the labelled subscribers and their deterministic train/test flag."""
    create_namespace(subscribers.sparkSession, namespace)
    return replace_table(split_subscribers(subscribers), f"{namespace}.{SPLIT_TABLE}")


def store_random_split(subscribers: DataFrame, namespace: str) -> DataFrame:
    """Assign each row a random train/test flag, ignoring IDs, and materialize it so it is stable across reads."""
    create_namespace(subscribers.sparkSession, namespace)
    return replace_table(
        with_random_split(subscribers), f"{namespace}.{RANDOM_SPLIT_TABLE}"
    )


def create_upsert_table(
    subscribers: DataFrame, table: str, quarantine_path: str
) -> None:
    """Create the target table for ``merge_updates``. Updates with a null customer ID go to ``quarantine_path``."""
    UpsertTable(subscribers.sparkSession, table, KEY, UPDATE_VERSION_COLUMNS).create(
        subscribers, UPDATE_SCHEMA, quarantine_path
    )


def merge_updates(updates: DataFrame, table: str, batches: int = 1) -> DataFrame:
    """Upsert the updates in ``batches`` arrival-time batches and return the table's current rows.

    Keeps each customer's latest change regardless of arrival order, breaking ties by the highest update ID.
    """
    target_table = UpsertTable(updates.sparkSession, table, KEY, UPDATE_VERSION_COLUMNS)
    for batch_df in split_by_arrival_time(updates, "received_at", batches):
        target_table.merge(batch_df)
    return target_table.read()
