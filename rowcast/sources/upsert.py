"""A merge-on-read table that supports late and duplicate full-row upserts without a rewrite per batch.

Updates are spread across all keys, so on plain Parquet even a small batch would touch every file
or bucket. A merge therefore appends only the changed rows to ``<table>_changes``, and ``<table>``
is a view that applies them on top of ``<table>_base``. The changes are compacted into the base once
they exceed a set fraction of its size, which bounds write amplification.

The base is bucketed by key, so a read shuffles only the changes. Rows with null or skewed keys are stored in
``<table>_apart`` instead, and are broadcast-joined against only the changes for those few keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rowcast.functions.quoting import identifier, qualified
from rowcast.session import run_concurrently
from rowcast.sources.catalog import (
    PART,
    BucketSpec,
    append_to_table,
    read_table,
    register_table,
    replace_table,
    replace_view,
)

MIN_BUCKETS, MAX_BUCKETS = 8, 100_000


@dataclass(frozen=True)
class UpsertTable:
    """A table in which the latest update for a key replaces all rows with that key; other rows are unchanged.

    Every operation is idempotent and safe to retry after a failure, and batches may arrive out of order.
    """

    spark: SparkSession
    name: str
    key: str
    version: Sequence[str]
    """Columns that order updates; the highest is the latest and nulls sort lowest. The last is the unique update ID."""
    fold_in_share: float = 0.1
    bucket_rows: int = 4_000_000

    @property
    def _base(self) -> str:
        return f"{self.name}_base"

    @property
    def _apart(self) -> str:
        return f"{self.name}_apart"

    @property
    def _changes(self) -> str:
        return f"{self.name}_changes"

    @property
    def quarantine(self) -> str:
        """Name of the external table that holds updates with a null key."""
        return f"{self.name}_quarantine"

    def create(
        self, df: DataFrame, update_schema: StructType, quarantine_folder: str
    ) -> None:
        """Create or replace the table from ``df``. A row's version columns are null until it is updated."""
        empty_updates_df = self.spark.createDataFrame([], update_schema).limit(0)
        empty_updates_df.write.mode("append").parquet(quarantine_folder)
        register_table(
            self.spark, self.quarantine, quarantine_folder, update_schema, PART
        )

        initial_df = df.withColumns(
            {
                name: F.lit(None).cast(update_schema[name].dataType)
                for name in self.version
            }
        )
        row_count = df.count()
        buckets = self._buckets(row_count)
        # A key is skewed if it has more rows than the average bucket, so there are fewer skewed keys than buckets.
        skewed_keys_df = (
            df.groupBy(identifier(self.key))
            .count()
            .filter(F.col("count") > max(row_count / buckets.count, 1))
        )
        self._store(initial_df, buckets, skewed_keys_df)

        source_tables = [self._base, self._apart, self._changes]
        (base_table, skewed_table, changes_table), key = map(
            qualified, source_tables
        ), identifier(self.key)
        query = f"""
            SELECT base.* FROM {base_table} AS base LEFT ANTI JOIN {changes_table} AS changed ON base.{key} = changed.{key}
            UNION ALL
            SELECT /*+ BROADCAST(changed) */ apart.* FROM {skewed_table} AS apart LEFT ANTI JOIN (
                SELECT /*+ BROADCAST(dominant) */ DISTINCT {key}
                FROM {changes_table} LEFT SEMI JOIN (SELECT DISTINCT {key} FROM {skewed_table}) AS dominant USING ({key})
            ) AS changed ON apart.{key} = changed.{key}
            UNION ALL
            SELECT latest.* FROM (
                SELECT max_by(struct(*), struct({", ".join(map(identifier, self.version))})) AS latest
                FROM {changes_table} GROUP BY {key}
            )
        """
        replace_view(self.spark, self.name, query, source_tables)

    def read(self) -> DataFrame:
        """Return the current rows with all changes applied."""
        return read_table(self.spark, self.name)

    def merge(self, updates_df: DataFrame) -> None:
        """Upsert a batch, skipping updates that are no newer than the stored row for their key."""
        self._set_aside(updates_df.filter(F.col(self.key).isNull()))

        version = F.struct(*self.version)
        by_key = updates_df.filter(F.col(self.key).isNotNull()).groupBy(self.key)
        latest_df = (
            by_key.agg(F.max_by(F.struct("*"), version).alias("latest"))
            .select("latest.*")
            .persist()
        )
        try:
            # The count materializes the cache, whose size statistics let Spark broadcast a small batch.
            if latest_df.count():
                append_to_table(
                    latest_df.join(self._outdated(latest_df), self.key, "left_anti"),
                    self._changes,
                )
        finally:
            latest_df.unpersist()
        change_count, *stored_counts = (
            read_table(self.spark, table).count()
            for table in (self._changes, self._base, self._apart)
        )
        if change_count > self.fold_in_share * sum(stored_counts):
            self.fold_in()

    def fold_in(self) -> None:
        """Compact the changes into the stored rows. Until the changes are cleared, reapplying them has no effect.

        Updates never make a key skewed, so no row moves between the base table and the skewed-key table.
        """
        base_df = read_table(self.spark, self._base)
        skewed_df = read_table(self.spark, self._apart)
        row_count = base_df.count() + read_table(self.spark, self._changes).count()
        self._store(
            self.read(),
            self._buckets(row_count),
            skewed_df.select(identifier(self.key)).distinct(),
        )

    def _buckets(self, row_count: int) -> BucketSpec:
        return BucketSpec(
            self.key, min(max(row_count // self.bucket_rows, MIN_BUCKETS), MAX_BUCKETS)
        )

    def _store(
        self, df: DataFrame, buckets: BucketSpec, skewed_keys_df: DataFrame
    ) -> None:
        key = F.col(identifier(self.key))
        skewed_hashes = [
            row[0] for row in skewed_keys_df.select(F.xxhash64(key)).collect()
        ]
        is_null_or_skewed = key.isNull() | F.xxhash64(key).isin(skewed_hashes)
        write_base = partial(
            replace_table, df.filter(~is_null_or_skewed), self._base, PART, buckets
        )
        run_concurrently(
            self.spark,
            [
                write_base,
                partial(replace_table, df.filter(is_null_or_skewed), self._apart, PART),
            ],
        )
        replace_table(df.limit(0), self._changes, PART)

    def _outdated(self, latest_df: DataFrame) -> DataFrame:
        """Return keys whose incoming update is no newer than the stored row. Only key and version columns are read."""
        version = F.struct(*self.version)
        base_df, skewed_df, changes_df = (
            read_table(self.spark, table)
            for table in (self._base, self._apart, self._changes)
        )
        stored_df = base_df.unionByName(skewed_df).unionByName(changes_df)
        stored_df = stored_df.filter(F.col(self.version[-1]).isNotNull()).select(
            self.key, version.alias("stored")
        )
        incoming_df = latest_df.select(self.key, version.alias("offered"))
        return (
            stored_df.join(incoming_df, self.key)
            .filter(F.col("stored") >= F.col("offered"))
            .select(self.key)
        )

    def _set_aside(self, null_key_df: DataFrame) -> None:
        update_id = self.version[-1]
        quarantined_df = read_table(self.spark, self.quarantine)
        append_to_table(
            null_key_df.dropDuplicates([update_id]).join(
                quarantined_df, update_id, "left_anti"
            ),
            self.quarantine,
        )


def split_by_arrival_time(
    updates_df: DataFrame, timestamp_col: str, num_batches: int
) -> list[DataFrame]:
    """Split updates into equal time intervals of the non-null column ``timestamp_col``, earliest first."""
    min_ts, max_ts = updates_df.agg(F.min(timestamp_col), F.max(timestamp_col)).first()
    if min_ts is None:
        return []
    remaining_df, batches = updates_df, []
    for i in range(1, num_batches):
        end_ts = F.lit(str(min_ts + (max_ts - min_ts) * i / num_batches)).cast(
            updates_df.schema[timestamp_col].dataType
        )
        batches.append(remaining_df.filter(F.col(timestamp_col) < end_ts))
        remaining_df = updates_df.filter(F.col(timestamp_col) >= end_ts)
    return [*batches, remaining_df]
