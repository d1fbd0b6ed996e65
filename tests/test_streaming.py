"""Test that streams match a batch job over the full input after restarting and replaying their last micro-batch."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from rowcast.plans.churn import queries_sql as churn_sql
from rowcast.plans.churn.subscribers import UPDATE_SCHEMA
from rowcast.plans.credit import queries_sql as credit_sql
from rowcast.plans.credit.accounts import APPLICATION_SCHEMA, BILL_COLUMNS
from rowcast.session import create_local_df
from rowcast.sources.catalog import read_table
from rowcast.streaming import applications, subscribers
from rowcast.streaming.feeds import (
    STATE_STORE_DEFAULT_CONFIG,
    StreamSettings,
    await_all,
    read_parquet_stream,
)
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def progress(tmp_path):
    return StreamSettings(str(tmp_path / "progress"), state_partitions=3)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


def delete_last_commit(settings):
    """Delete the checkpoint's last commit to simulate a crash between writing a micro-batch and committing it."""
    for commits_dir in Path(settings.checkpoint).rglob("commits"):
        last_batch_id = max(
            int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
        )
        for path in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            path.unlink(missing_ok=True)


def run_with_crash_and_late_data(source_path, input_dir, settings, start_query):
    """Process the newest third of the records, simulate a crash, then restart with the older ones as late data."""
    records = pq.read_table(source_path).sort_by([("received_at", "descending")])
    chunk_size = len(records) // 3
    pq.write_table(records[:chunk_size], input_dir / "0.parquet")
    await_all(start_query())
    delete_last_commit(settings)
    pq.write_table(records[chunk_size - 10 : 2 * chunk_size], input_dir / "1.parquet")
    pq.write_table(records[2 * chunk_size :], input_dir / "2.parquet")
    restarted_query = start_query()
    await_all(restarted_query)
    assert [batch.batchId for batch in restarted_query.recentProgress] == [0, 1, 2]


def test_applications_are_appended_exactly_once(
    spark, awkward, namespace, inbox, progress
):
    table = f"{namespace}.typed"
    stream_df = read_parquet_stream(spark, str(inbox), APPLICATION_SCHEMA, 1)
    source_path = f"{awkward}/credit_applications.parquet"
    run_with_crash_and_late_data(
        source_path,
        inbox,
        progress,
        lambda: applications.prepare_applications(stream_df, table, progress),
    )
    select_clause = f"SELECT DISTINCT application_id, submitted_at::DATE, branch_id, {credit_sql.TYPED_FEATURES}"
    expected = run_sql(awkward, f"{select_clause} FROM credit_applications").fetchall()
    assert_same_rows(read_table(spark, table).collect(), expected)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert not any(spark.conf.get(name, None) for name in STATE_STORE_DEFAULT_CONFIG)


def test_late_applications_update_daily_aggregates(
    spark, awkward, namespace, inbox, progress
):
    table = f"{namespace}.daily"
    stream_df = read_parquet_stream(spark, str(inbox), APPLICATION_SCHEMA, 1)
    source_path = f"{awkward}/credit_applications.parquet"
    run_with_crash_and_late_data(
        source_path,
        inbox,
        progress,
        lambda: applications.profile_applications(stream_df, table, progress),
    )
    daily_sql = f"""
    SELECT coalesce(submitted_at, received_at)::DATE, count(*), count(*) - count(age), count(*) - count(sex),
        avg(age), min(billed), avg(billed), max(billed), stddev(billed)
    FROM (SELECT DISTINCT *, {" + ".join(BILL_COLUMNS)} AS billed FROM credit_applications) GROUP BY 1
    """
    assert_same_rows(
        spark.table(table).collect(), run_sql(awkward, daily_sql).fetchall()
    )


def test_churn_rates_use_latest_state_per_customer(
    spark, awkward, namespace, inbox, progress
):
    table = f"{namespace}.rates"
    stream_df = read_parquet_stream(spark, str(inbox), UPDATE_SCHEMA, 1)
    source_path = f"{awkward}/subscriber_updates.parquet"
    run_with_crash_and_late_data(
        source_path,
        inbox,
        progress,
        lambda: subscribers.track_churn_by_contract(stream_df, table, progress),
    )
    rates_sql = f"SELECT contract, {churn_sql.CHURN_COUNTS} FROM ({churn_sql.LATEST_UPDATES}) GROUP BY contract"
    assert_same_rows(
        spark.table(table).collect(), run_sql(awkward, rates_sql).fetchall()
    )

    newer_updates_sql = "SELECT * REPLACE (TIMESTAMP '2030-01-01' AS changed_at, 'Lifetime' AS contract) FROM subscriber_updates"
    ten_customers_sql = f"SELECT DISTINCT ON (customer_id) * FROM ({newer_updates_sql}) WHERE customer_id IS NOT NULL LIMIT 10"
    run_sql(awkward, ten_customers_sql).write_parquet(str(inbox / "3.parquet"))
    restarted_query = subscribers.track_churn_by_contract(stream_df, table, progress)
    await_all(restarted_query)
    state = restarted_query.lastProgress.stateOperators[0]
    totals = dict(spark.table(table).select("contract", "total").collect())
    assert (state.numRowsUpdated, totals["Lifetime"]) == (
        10,
        10,
    ) and state.numRowsTotal == sum(totals.values()) > 100
    assert state.customMetrics["rocksdbGetCount"] <= 30
    assert state.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0


def test_churn_uses_native_state_operator_and_ignores_stale_and_duplicate_updates(
    spark, namespace, inbox, progress
):
    schema = "customer_id string, changed_at timestamp_ntz, update_id bigint, contract string, churn string"
    older_ts = datetime(2025, 1, 1)
    newer_ts = datetime(2025, 2, 1)
    batches = [
        [
            ("a", older_ts, 1, "Monthly", "No"),
            ("b", newer_ts, 2, None, "Yes"),
            ("c", None, 3, "Trial", None),
        ],
        [
            ("a", newer_ts, 4, "Trial", "No"),
            ("a", newer_ts, 5, "Two year", "Yes"),
            ("b", older_ts, 6, "Monthly", "No"),
        ],
        [
            ("a", newer_ts, 5, "Two year", "Yes"),
            ("b", None, 7, "Trial", "No"),
            ("c", older_ts, 0, "Two year", "No"),
        ],
    ]
    table = f"{namespace}.rates"
    stream_df = read_parquet_stream(spark, str(inbox), schema, 1)
    for rows in batches:
        create_local_df(spark, rows, schema).coalesce(1).write.mode("append").parquet(
            str(inbox)
        )
    query = subscribers.track_churn_by_contract(stream_df, table, progress)
    await_all(query)
    assert_same_rows(
        spark.table(table).collect(), [("Two year", 2, 1, 50.0), (None, 1, 1, 100.0)]
    )
    assert [state.operatorName for state in query.lastProgress.stateOperators] == [
        "stateStoreSave"
    ]
