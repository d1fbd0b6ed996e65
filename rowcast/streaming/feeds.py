"""Shared streaming utilities: a file source, deduplication, and restart-safe sinks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from rowcast.sources.catalog import (
    get_object_metadata,
    read_table,
    register_table,
    replace_table,
    get_table_location,
)
from rowcast.sources.files import write_if_absent

FILES_PER_BATCH = 1_000

# Records can arrive arbitrarily late, so state never expires. RocksDB keeps state on disk, and
# changelog checkpointing uploads only each micro-batch's changes.
STATE_STORE_DEFAULT_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint, trigger and state partitioning settings for a streaming job."""

    checkpoint: str
    """Checkpoint directory on shared storage. Restarting with the same directory resumes the job."""
    interval: str | None = None
    """Trigger interval, e.g. ``"1 minute"``. If unset, the job processes the available data and stops."""
    state_partitions: int | None = None
    """Number of state partitions, fixed on the first run. Defaults to the session's shuffle partition count."""


def read_parquet_stream(
    spark: SparkSession,
    directory: str,
    schema: StructType | str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files as they arrive in ``directory``, reading each file once."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(directory)
    )


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Keep the first row for each key, no matter how late duplicates arrive. Only keys are stored in state.

    Streaming deduplication has no partial aggregation step, so each Arrow batch is deduplicated
    before the shuffle. Otherwise a burst of duplicates of one record would all go to a single task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(pc.index_in(pc.unique(batch[key]), batch[key]))

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates([key])


@contextmanager
def _configured_writer(
    stream: DataFrame, settings: StreamSettings
) -> Iterator[DataStreamWriter]:
    """Yield a writer under temporary session config overrides, which a query copies when it starts."""
    conf = stream.sparkSession.conf
    overrides = {
        name: value
        for name, value in STATE_STORE_DEFAULT_CONFIG.items()
        if conf.get(name, None) is None
    }
    if settings.state_partitions:
        overrides["spark.sql.shuffle.partitions"] = str(settings.state_partitions)
    original_conf = {name: conf.get(name, None) for name in overrides}
    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    try:
        for name, value in overrides.items():
            conf.set(name, value)
        yield stream.writeStream.option(
            "checkpointLocation", settings.checkpoint
        ).trigger(**trigger)
    finally:
        for name, value in original_conf.items():
            if value is None:
                conf.unset(name)
            else:
                conf.set(name, value)


def _get_append_path(spark: SparkSession, table: str) -> str:
    return f"{get_table_location(spark, table)}/appended"


def stream_to_table(
    stream: DataFrame, table: str, settings: StreamSettings
) -> StreamingQuery:
    """Append to a table, creating it if missing. Spark's file sink log provides exactly-once semantics."""
    spark = stream.sparkSession
    register_table(spark, table, _get_append_path(spark, table), stream.schema)
    with _configured_writer(stream, settings) as writer:
        return writer.toTable(table, format="parquet")


def stream_with_quarantine(
    stream: DataFrame,
    select_accepted: Callable[[DataFrame], DataFrame],
    select_rejected: Callable[[DataFrame], DataFrame],
    table: str,
    quarantine_path: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Compute each micro-batch once, appending accepted rows to ``table`` and rejected rows to ``quarantine_path``.

    Writes are idempotent: each output is a subdirectory named after the batch, so a replay writes only missing outputs.
    """
    spark = stream.sparkSession
    append_path = _get_append_path(spark, table)
    write_if_absent(
        spark,
        append_path,
        "start",
        spark.createDataFrame([], select_accepted(stream).schema)
        .limit(0)
        .write.parquet,
    )
    register_table(
        spark, table, append_path, select_accepted(stream).schema, nested=True
    )

    def append_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_name = f"{spark.sparkContext.getLocalProperty('sql.streaming.queryId')}_{batch_id:012d}"
        batch_df.persist()
        try:
            write_if_absent(
                spark, append_path, batch_name, select_accepted(batch_df).write.parquet
            )
            write_if_absent(
                spark,
                quarantine_path,
                f"load={batch_name}",
                select_rejected(batch_df).write.parquet,
            )
        finally:
            batch_df.unpersist()
        spark.catalog.refreshTable(table)

    with _configured_writer(stream, settings) as writer:
        return writer.foreachBatch(append_batch).start()


def stream_overwrite_table(
    aggregated_df: DataFrame, table: str, settings: StreamSettings
) -> StreamingQuery:
    """Overwrite ``table`` with the complete result of a small aggregation after each micro-batch.

    Writes are idempotent: a batch replayed after a restart writes the same rows again.
    """

    def overwrite_table(batch_df: DataFrame, _batch_id: int) -> None:
        replace_table(batch_df, table)
        aggregated_df.sparkSession.catalog.refreshTable(table)

    with _configured_writer(aggregated_df, settings) as writer:
        return writer.outputMode("complete").foreachBatch(overwrite_table).start()


def accumulate_in_table(
    deltas_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
    table: str,
    settings: StreamSettings,
) -> StreamingQuery:
    """Overwrite ``table`` after each micro-batch with ``aggregate_fn`` applied to its existing rows and the new deltas.

    The batch ID is committed with the rows, so a batch replayed after a restart is not double-counted.
    If ``deltas_df`` derives from an aggregation, each batch contains only the groups it updated.
    """

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        last_batch_id = (get_object_metadata(spark, table) or {}).get("note")
        if batch_id == 0:
            replace_table(aggregate_fn(batch_df), table, note=batch_id)
        elif last_batch_id == batch_id - 1:
            replace_table(
                aggregate_fn(
                    batch_df.union(read_table(spark, table).select(*batch_df.columns))
                ),
                table,
                note=batch_id,
            )
        elif last_batch_id == batch_id:
            # The batch is already applied, but must still run for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            raise ValueError(
                f"{table} does not hold the totals that belong to {settings.checkpoint}"
            )
        deltas_df.sparkSession.catalog.refreshTable(table)

    with _configured_writer(deltas_df, settings) as writer:
        return writer.outputMode("update").foreachBatch(merge_batch).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()
