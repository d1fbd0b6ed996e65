"""Skew-tolerant running totals, row numbers and ntiles for groups of any size.

A window function processes each group in one task, which does not scale to a whole table or a hot
key. Large groups are therefore range-partitioned by sort order. Each range is summed in its own
task and offset by the total of the preceding ranges. All other groups use a regular window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rowcast.functions.arithmetic import ntile_at_position
from rowcast.functions.quoting import named
from rowcast.operators.lookup import lookup_join
from rowcast.session import checkpoint

# Groups above this row count are range-partitioned: four ranges at this size, and proportionally more beyond it.
LARGE_GROUP_ROWS = 100_000
RANGES_PER_LARGE_GROUP = 4


def running_totals(
    df: DataFrame,
    value_columns: Sequence[str],
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Add ``<column>_before``, the sum over the group's preceding rows, and ``<column>_total``, the group total.

    ``df`` is read more than once, so checkpoint it first if it is expensive to compute.
    """
    group_hash = F.xxhash64(*group_by) if group_by else F.lit(0)
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    large_groups = _find_largest_groups(
        df, group_hash, large_group_rows, num_partitions
    )
    if not large_groups:
        return _totals_by_window(df, value_columns, order_by, group_by)
    num_ranges = min(
        num_partitions,
        RANGES_PER_LARGE_GROUP * sum(large_groups.values()) // large_group_rows,
    )
    if not group_by:
        return _totals_by_range(df, value_columns, order_by, group_by, num_ranges)
    is_large = group_hash.isin(*large_groups)
    large_group_totals = _totals_by_range(
        df.filter(is_large), value_columns, order_by, group_by, num_ranges
    )
    return large_group_totals.unionByName(
        _totals_by_window(df.filter(~is_large), value_columns, order_by, group_by)
    )


def _find_largest_groups(
    df: DataFrame, group_hash: Column, row_threshold: int, num_partitions: int
) -> dict[int, int]:
    """Return row counts by group hash for the largest groups above ``row_threshold``, up to ``num_partitions`` of them.

    Any group excluded by that limit has fewer rows than an average partition.
    """
    group_sizes = (
        df.groupBy(group_hash.alias("group_hash"))
        .count()
        .filter(F.col("count") > row_threshold)
    )
    return dict(group_sizes.orderBy(F.desc("count")).limit(num_partitions).collect())


def _running_total_columns(
    value_columns: Sequence[str], window: WindowSpec
) -> dict[str, Column]:
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_sums = {
        f"{column}_before": F.coalesce(F.sum(column).over(preceding_frame), F.lit(0))
        for column in value_columns
    }
    return prefix_sums | {
        f"{column}_total": F.sum(column).over(full_frame) for column in value_columns
    }


def _totals_by_window(
    df: DataFrame,
    value_columns: Sequence[str],
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
) -> DataFrame:
    return df.withColumns(
        _running_total_columns(
            value_columns, Window.partitionBy(*group_by).orderBy(*order_by)
        )
    )


def _totals_by_range(
    df: DataFrame,
    value_columns: Sequence[str],
    order_by: Sequence[Column | str],
    group_by: Sequence[str],
    num_ranges: int,
) -> DataFrame:
    """Compute running totals per chunk (one group's rows within one range), then add each chunk's offset."""
    # Range boundaries are sampled. Checkpoint so that both reads below see the same boundaries.
    ranged_df = df.repartitionByRange(num_ranges, *group_by, *order_by)
    ranged_df = checkpoint(ranged_df.withColumn("_range", F.spark_partition_id()))
    chunk_keys = ["_range", *group_by]

    # The chunk count is bounded by ranges plus large groups: at most twice the number of shuffle partitions.
    chunk_totals = ranged_df.groupBy(*chunk_keys).agg(
        *[F.sum(column).alias(column) for column in value_columns]
    )
    offsets = _running_total_columns(
        value_columns, Window.partitionBy(*group_by).orderBy("_range")
    )
    chunk_totals = chunk_totals.withColumns(offsets).select(
        F.struct(*chunk_keys).alias("_piece"), *offsets
    )

    # Hash partitioning would send several ranges to one task; partitioning by ID gives each range its own.
    partitioned_df = ranged_df.repartitionById(num_ranges, "_range").withColumn(
        "_piece", F.struct(*chunk_keys)
    )
    local_sums = _running_total_columns(
        value_columns, Window.partitionBy(*chunk_keys).orderBy(*order_by)
    )
    global_sums = {
        name: F.col(name) + local_sums[name]
        for name in offsets
        if name.endswith("_before")
    }
    return (
        partitioned_df.join(F.broadcast(chunk_totals), "_piece")
        .withColumns(global_sums)
        .drop("_piece", "_range")
    )


def with_row_number(report_df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort a report and prepend a 1-based ``row_no``, so its order can be restored after it is written."""
    checkpointed_df = checkpoint(report_df).withColumn("_rows", F.lit(1))
    columns = map(named, report_df.columns)
    if checkpointed_df.rdd.getNumPartitions() == 1:
        # Adaptive query execution has already determined that the report fits in one partition.
        counted_df = _totals_by_window(
            checkpointed_df.coalesce(1), ["_rows"], order_by, ()
        )
    else:
        counted_df = running_totals(checkpointed_df, ["_rows"], order_by)
    return counted_df.select(
        (F.col("_rows_before") + 1).alias("row_no"), *columns
    ).orderBy("row_no")


def top_rows(df: DataFrame, num_rows: int, *order_by: Column | str) -> DataFrame:
    """Return the first ``num_rows`` rows in sort order, with ``row_no``. Each task keeps only its local top rows."""
    row_number = F.row_number().over(Window.orderBy(*order_by)).cast("bigint")
    return df.orderBy(*order_by).limit(num_rows).select(row_number.alias("row_no"), "*")


def with_rank(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add the descending rank of a non-null column: 1 plus the number of rows with a higher value.

    ``df`` is read twice. Only the distinct values are sorted, so ties do not cause skew.
    """
    value_counts = checkpoint(
        df.groupBy(named(column).alias("key")).agg(F.count("*").alias("frequency"))
    )
    cumulative_counts = running_totals(value_counts, ["frequency"], [F.desc("key")])
    ranks = cumulative_counts.select(
        "key", "frequency", (F.col("frequency_before") + 1).alias(output_column)
    )
    return lookup_join(df, named(column), ranks, value_counts.count())


def with_group_ntile(
    df: DataFrame,
    output_column: str,
    order_by: Sequence[Column | str],
    group_by: Sequence[str] = (),
    tiles: int = 10,
    large_group_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Add each row's ``ntile`` bucket within its group, for groups of any size."""
    counted_df = running_totals(
        df.withColumn("_rows", F.lit(1)),
        ["_rows"],
        order_by,
        group_by,
        large_group_rows,
    )
    return counted_df.select(
        *df.columns,
        ntile_at_position(F.col("_rows_before"), F.col("_rows_total"), tiles).alias(
            output_column
        ),
    )
