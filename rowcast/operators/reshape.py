"""Unpivot columns to long format so they can all be aggregated in one pass and one shuffle."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcast.functions.quoting import named


def unpivot_columns(
    df: DataFrame,
    columns: Sequence[str],
    value_type: str,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Unpivot to one row per input row and column, with ``column_no``, ``value`` and the ``keep`` columns.

    Columns are identified by index, which is cheaper to hash and shuffle than a name.
    """
    values = F.array(*[named(name).cast(value_type) for name in columns])
    wide_df = df.select(values.alias("_values"), *keep)
    return wide_df.select(
        F.posexplode_outer("_values").alias("column_no", "value"),
        *map(named, wide_df.columns[1:]),
    )


def lookup_by_column_no(values: Sequence[object] | np.ndarray) -> Column:
    """Return the element of ``values``, such as a name or a constant, at the row's ``column_no`` index."""
    return F.get(
        F.lit(values if isinstance(values, np.ndarray) else list(values)), "column_no"
    )


def with_placeholder_rows(long_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an otherwise null row for each ``column_no``, so columns with no rows still appear after aggregation."""
    indices_df = long_df.sparkSession.range(len(columns), numPartitions=1)
    return long_df.unionByName(
        indices_df.select(F.col("id").cast("int").alias("column_no")),
        allowMissingColumns=True,
    )


def with_column_names(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace ``column_no`` with ``column_name`` as the first column."""
    return df.select(lookup_by_column_no(columns).alias("column_name"), "*").drop(
        "column_no"
    )


def aggregate_columns(
    df: DataFrame,
    columns: Sequence[str],
    *aggregates: Column,
    value_type: str = "double",
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply the same aggregates over ``value`` to every column, returning one row per ``column_name``.

    Use ``count("is_row")`` to count input rows: it excludes placeholder rows, so it is 0 for an empty table.
    """
    long_df = with_placeholder_rows(
        unpivot_columns(df, columns, value_type, [F.lit(True).alias("is_row"), *keep]),
        columns,
    )
    return with_column_names(long_df.groupBy("column_no").agg(*aggregates), columns)
