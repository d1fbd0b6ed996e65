"""DataFrame utilities shared by several operators."""

from __future__ import annotations

import threading
from bisect import bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcast.session import checkpoint

# Broadcast threshold. With a few fixed-width columns, this many rows take tens of megabytes.
BROADCAST_ROWS = 1_000_000
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# A key is hot if it accounts for more than 1 / FREQUENT_KEYS of the rows, which bounds the number of hot keys.
FREQUENT_KEYS = 200_000
ROWS_PER_SALT = 50_000

_CHANGING_SETTINGS = threading.Lock()


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes an empty string."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )


def text_or_empty(name: str = "text") -> Column:
    """Cast a column to string, replacing nulls with an empty string."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def settle(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` and clean up its upstream shuffle files immediately instead of at garbage collection."""
    conf = df.sparkSession.conf
    with _CHANGING_SETTINGS:
        previous = conf.get(SHUFFLE_CLEANUP)
        conf.set(SHUFFLE_CLEANUP, "true")
        try:
            # A DataFrame captures this setting when it is created.
            cleanup_df = df.select("*")
        finally:
            conf.set(SHUFFLE_CLEANUP, previous)
    return checkpoint(cleanup_df)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``BROADCAST_ROWS`` rows; a larger table is shuffled.

    ``df`` should be materialized and have fixed-width rows.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def join_skewed(
    rows: DataFrame, table: DataFrame, key: str, frequency: str = "count"
) -> DataFrame:
    """Inner-join two materialized tables on a skewed key.

    ``table`` must have one fixed-width row per key, including its ``frequency``. Hot keys use a broadcast join, so
    their rows are never shuffled, however many there are.
    """
    num_keys, total_rows = table.agg(F.count("*"), F.sum(frequency)).first()
    if num_keys <= FREQUENT_KEYS:
        return rows.join(F.broadcast(table), key)
    hot_keys = F.broadcast(table.filter(F.col(frequency) > total_rows // FREQUENT_KEYS))
    return rows.join(hot_keys, key).unionByName(
        rows.join(hot_keys, key, "anti").join(table, key)
    )


def salt_hot_keys(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    spread_by: str,
    rows_per_salt: int = ROWS_PER_SALT,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both sides of a skewed join, for use when ``table`` is too wide to broadcast.

    Join the results on ``key`` and ``salt``. ``rows`` should be materialized. Each key gets one salt per
    ``rows_per_salt`` rows, assigned by a hash of ``spread_by``, and ``table`` is replicated for each salt. Only keys
    with multiple salts are broadcast, and there are fewer than ``FREQUENT_KEYS`` of them.
    """
    required_salts = ceil_div(
        F.count("*"), max(rows_per_salt, rows.count() // FREQUENT_KEYS)
    )
    hot_keys = F.broadcast(
        settle(rows.groupBy(key).agg(required_salts.alias("salts")).filter("salts > 1"))
    )
    num_salts = F.coalesce("salts", F.lit(1))
    salted_rows = rows.join(hot_keys, key, "left").withColumn(
        "salt", F.pmod(F.xxhash64(spread_by), num_salts)
    )
    replicated_table = table.join(hot_keys, key, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.drop("salts"), replicated_table.drop("salts")


def ceil_div(amount: Column, divisor: int) -> Column:
    """Return ``amount / divisor`` rounded up, using integer arithmetic."""
    return F.call_function("div", amount.cast("bigint") + (divisor - 1), F.lit(divisor))


def hash_sample(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Sample up to ``rows`` rows with the lowest hash of ``key``. The result is independent of partitioning.

    A pre-filter keeps about twice the sample size, which bounds the total input to the final sort.
    """
    key_hash = F.xxhash64(key)
    cutoff = (4 * (rows + 50) / max(df.count(), 1) - 1) * 2.0**63
    return df.filter(key_hash <= cutoff).orderBy(key_hash, *df.columns).limit(rows)


def select_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows with the highest ``count``, keeping or dropping whole histogram bins.

    The cutoff comes from a log-scale histogram with eight bins per doubling of the count. It has at most a few
    hundred rows at any input size, and avoids sorting the data itself. ``counts`` is scanned twice.
    """
    bins = counts.groupBy(F.floor(8 * F.log2("count")))
    histogram = sorted(
        bins.agg(F.min("count").alias("lowest"), F.count("*").alias("rows")).collect(),
        reverse=True,
    )
    num_top_bins = bisect_right(
        list(accumulate(bin_stats.rows for bin_stats in histogram)), limit
    )
    return (
        counts.filter(F.col("count") >= histogram[num_top_bins - 1].lowest)
        if num_top_bins
        else counts.limit(0)
    )
