"""Compare running totals, ntiles and quantiles with standard window functions on skewed data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from rowcast.operators.running import (
    LARGE_GROUP_ROWS,
    with_row_number,
    running_totals,
    with_group_ntile,
)
from tests.support import assert_same_rows, get_explain_output

NUM_ROWS = 60_003
COLUMNS = ["spread", "mostly_zero", "mostly_null", "clustered"]


@pytest.fixture(scope="module")
def skewed(spark):
    key = F.col("id")
    key_hash = F.pmod(F.xxhash64("id"), 1_000_003)
    return spark.range(0, NUM_ROWS, numPartitions=6).select(
        key,
        F.when(key % 3 == 0, 1).when(key % 3 == 1, 2 + key_hash % 500).alias("branch"),
        (key_hash / 7 - 1000).alias("spread"),
        F.when(key_hash % 5 < 3, 0.0).otherwise(key_hash).alias("mostly_zero"),
        F.when(key_hash % 4 == 0, key_hash / 3).alias("mostly_null"),
        (1e9 + key_hash / 1e6).alias("clustered"),
    )


def test_running_totals_match_window_sum_without_partition_skew(skewed, many_tasks):
    result = running_totals(
        skewed,
        ["id"],
        [F.desc("mostly_zero"), "id"],
        ["branch"],
        large_group_rows=1_000,
    )
    ordered_window = Window.partitionBy("branch").orderBy(F.desc("mostly_zero"), "id")
    group_window = Window.partitionBy("branch")
    expected = skewed.select(
        "id",
        F.sum("id").over(ordered_window) - F.col("id"),
        F.sum("id").over(group_window),
    )
    actual = result.select(
        "id", "id_before", "id_total", F.spark_partition_id().alias("task")
    ).toPandas()
    assert_same_rows(actual.drop(columns="task").values.tolist(), expected.collect())
    assert actual.task.value_counts().max() < NUM_ROWS / 8


def test_group_ntile_matches_window_ntile(skewed, many_tasks):
    result = with_group_ntile(
        skewed,
        "tile",
        ["mostly_null", "id"],
        ["branch"],
        tiles=7,
        large_group_rows=1_000,
    )
    expected = skewed.select(
        "id", F.ntile(7).over(Window.partitionBy("branch").orderBy("mostly_null", "id"))
    )
    assert_same_rows(result.select("id", "tile").collect(), expected.collect())


def test_row_number_splits_large_input_across_partitions(spark, many_tasks):
    num_rows = LARGE_GROUP_ROWS + 1
    numbered_df = with_row_number(spark.range(num_rows), F.desc("id"))
    assert "shufflepartitionidpassthrough" in get_explain_output(numbered_df)
    assert [tuple(row) for row in numbered_df.collect()] == [
        (row_number, num_rows - row_number) for row_number in range(1, num_rows + 1)
    ]
