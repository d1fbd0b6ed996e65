"""Skew-tolerant lookup join for large tables in which one key may account for most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Lookup rows have only a few fixed-width fields, so a broadcast of this size is tens of megabytes.
MAX_BROADCAST_ROWS = 200_000


def lookup_join(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    lookup_row_count: int,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Left join the value columns of ``lookup_df`` onto ``df``, matching its ``key`` column to ``join_key``.

    ``lookup_df`` has one row per ``key``, with its ``frequency`` in the data and fixed-width values;
    ``lookup_row_count`` is its row count. A small lookup table is broadcast in full. For a large one,
    only the hot keys are broadcast and the rest use a shuffle join. Rows with a hot key are salted
    with their input partition ID in that join, so no single task receives all rows of a hot key.
    """
    value_columns = [
        name for name in lookup_df.columns if name not in ("key", "frequency")
    ]
    value_struct = F.struct(*value_columns)
    keyed_df = df.withColumn("_key", join_key)
    if lookup_row_count <= max_broadcast_rows:
        broadcast_df = lookup_df.select(F.col("key").alias("_key"), *value_columns)
        return keyed_df.join(F.broadcast(broadcast_df), "_key", "left").drop("_key")

    # Fewer than `max_broadcast_rows` keys can each exceed 1 / `max_broadcast_rows` of the total frequency.
    hot_keys_df = lookup_df.filter(
        F.col("frequency")
        > lookup_df.agg(F.sum("frequency") / max_broadcast_rows).scalar()
    )
    hot_keys_df = hot_keys_df.select(
        F.col("key").alias("_key"), value_struct.alias("_frequent")
    )
    no_salt = F.lit(-1)
    shuffle_lookup_df = lookup_df.select(
        F.struct("key", no_salt.alias("salt")).alias("_salted"),
        value_struct.alias("_rare"),
    )
    salt = F.when(F.col("_frequent").isNull(), no_salt).otherwise(
        F.spark_partition_id()
    )
    joined_df = (
        keyed_df.join(F.broadcast(hot_keys_df), "_key", "left")
        .withColumn("_salted", F.struct(F.col("_key").alias("key"), salt.alias("salt")))
        .join(shuffle_lookup_df, "_salted", "left")
    )
    matched_values = F.coalesce("_frequent", "_rare")
    return joined_df.select(
        *df.columns, *[matched_values[name].alias(name) for name in value_columns]
    )
