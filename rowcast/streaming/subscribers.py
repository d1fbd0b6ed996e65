"""Streaming jobs for subscriber CSV exports and the subscriber update feed."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowcast.functions.arithmetic import percentage
from rowcast.models.logistic import PROBABILITY
from rowcast.models.store import load_model
from rowcast.plans.churn.classifier import model_decision
from rowcast.plans.churn.subscribers import (
    KEY,
    SCHEMA,
    UPDATE_KEY,
    churn_indicator,
    with_numeric_charges,
)
from rowcast.sources.csv import accepted_rows, parse_lines, rejected_lines, stream_lines
from rowcast.streaming.feeds import (
    FILES_PER_BATCH,
    StreamSettings,
    accumulate_in_table,
    deduplicate_stream,
    stream_to_table,
    stream_with_quarantine,
)

MIN_TIMESTAMP = -(1 << 63)


def ingest_csv_exports(
    spark: SparkSession,
    source_dir: str,
    table: str,
    quarantine_path: str,
    settings: StreamSettings,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Read each new CSV file once, appending valid rows to ``table`` and rejected lines to ``quarantine_path``."""
    parsed_df = parse_lines(stream_lines(spark, source_dir, files_per_batch), SCHEMA)
    return stream_with_quarantine(
        parsed_df,
        lambda df: accepted_rows(df, "file_name"),
        rejected_lines,
        table,
        quarantine_path,
        settings,
    )


def score_updates(
    updates_df: DataFrame, model_name: str, table: str, settings: StreamSettings
) -> StreamingQuery:
    """Score updates with the stored classifier, loaded once at startup, and append one decision per update."""
    model = load_model(updates_df.sparkSession, model_name)
    scored_df = model.score(with_numeric_charges(updates_df), PROBABILITY)
    decisions_df = scored_df.select(
        UPDATE_KEY, KEY, "contract", PROBABILITY, model_decision()
    )
    return stream_to_table(
        deduplicate_stream(decisions_df, UPDATE_KEY), table, settings
    )


def track_churn_by_contract(
    updates_df: DataFrame, table: str, settings: StreamSettings
) -> StreamingQuery:
    """Incrementally maintain the churn rate by contract, based on each customer's latest state.

    Each micro-batch processes only the customers it contains. A changed customer is subtracted from the old contract's
    totals and added to the new contract's, so the cost scales with the updates rather than the full history.
    """

    def compute_churn_rates(deltas_df: DataFrame) -> DataFrame:
        totals_df = deltas_df.groupBy("contract").agg(
            F.sum("total").alias("total"), F.sum("churned").alias("churned")
        )
        churn_rate = F.round(percentage(F.col("churned"), F.col("total")), 2)
        return totals_df.filter(F.col("total") > 0).withColumn(
            "churn_rate_pct", churn_rate
        )

    return accumulate_in_table(
        _compute_contract_deltas(updates_df), compute_churn_rates, table, settings
    )


def _compute_contract_deltas(updates_df: DataFrame) -> DataFrame:
    """Return signed ``total`` and ``churned`` deltas by ``contract`` for each customer's latest update.

    State uses a native aggregation because a Python call per customer costs milliseconds. It stores each customer's
    candidate updates with their batch timestamps, which identify the latest update before and after the current batch.
    """
    key = KEY
    state_columns = ["changed", UPDATE_KEY, "contract", "churned"]

    def keep_latest_per_customer(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        """Keep each customer's latest update per Arrow batch to reduce hot-key skew in the shuffle."""
        for batch in batches:
            sorted_batch = batch.sort_by(
                [(name, "descending") for name in state_columns[:2]]
            )
            yield sorted_batch.take(
                pc.index_in(pc.unique(sorted_batch[key]), sorted_batch[key])
            )

    epoch_micros = F.expr(
        "timestampdiff(MICROSECOND, TIMESTAMP_NTZ '1970-01-01', changed_at)"
    )
    change_time = F.coalesce(epoch_micros, F.lit(MIN_TIMESTAMP)).alias("changed")
    keyed_df = updates_df.filter(F.col(KEY).isNotNull())
    states_df = keyed_df.select(
        KEY, change_time, UPDATE_KEY, "contract", churn_indicator().alias("churned")
    )
    # In a stream, current_timestamp() is the micro-batch timestamp, which is stable across replays after a restart.
    candidates_df = states_df.mapInArrow(
        keep_latest_per_customer, states_df.schema
    ).withColumn("batch", F.current_timestamp())
    candidate = F.struct(F.struct(*state_columns).alias("state"), "batch")
    history_df = (
        candidates_df.groupBy(KEY)
        .agg(F.collect_list(candidate).alias("offers"))
        .withColumn("batch", F.current_timestamp())
    )
    prior_candidates = F.filter("offers", lambda x: x["batch"] != F.col("batch"))
    transitions_df = history_df.select(
        F.array_max("offers.state").alias("new"),
        F.array_max(prior_candidates["state"]).alias("old"),
    )
    deltas_df = transitions_df.selectExpr(
        "stack(2, new, 1L, old, -1L) AS (state, total)"
    ).filter(F.col("state").isNotNull())
    churned_delta = F.col("total") * F.col("state.churned").cast("int")
    return deltas_df.select("state.contract", "total", churned_delta.alias("churned"))
