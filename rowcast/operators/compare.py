"""Per-column distribution comparisons: train/test balance and population drift."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowcast.functions.arithmetic import row_total
from rowcast.functions.statistics import sample_variance
from rowcast.operators.audit import row_count
from rowcast.operators.prepare import SPLIT_FLAG_COLUMN
from rowcast.operators.quantiles import quantiles_of_runs, value_runs
from rowcast.operators.reshape import (
    aggregate_columns,
    with_column_names,
    lookup_by_column_no,
    unpivot_columns,
    with_placeholder_rows,
)

# Lower bound on a bin's fraction, which keeps the logarithm finite when the bin is empty in one dataset.
MIN_BIN_FRACTION = 0.0001


def split_balance(split_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's non-null count and mean in the train and test sets, and the standardised mean difference."""
    train_value = F.when(F.col(SPLIT_FLAG_COLUMN), F.col("value"))
    test_value = F.when(~F.col(SPLIT_FLAG_COLUMN), F.col("value"))
    pooled_stddev = F.sqrt(
        (sample_variance(train_value) + sample_variance(test_value)) / 2
    )
    return aggregate_columns(
        split_df,
        columns,
        F.count(train_value).alias("train_values"),
        F.count(test_value).alias("test_values"),
        F.avg(train_value).alias("train_mean"),
        F.avg(test_value).alias("test_mean"),
        F.try_divide(F.avg(test_value) - F.avg(train_value), pooled_stddev).alias(
            "std_difference"
        ),
        keep=[SPLIT_FLAG_COLUMN],
    )


def _bin_counts(
    reference_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    num_bins: int,
) -> DataFrame:
    """Return each dataset's row count and sum of values per ``column_no`` and ``bin_no``."""
    runs = value_runs(reference_df, columns, num_bins)
    edges = np.full((len(columns), num_bins - 1), np.inf)
    for column_no, *quantiles in (
        runs.groupBy("column_no").agg(*quantiles_of_runs(num_bins)).collect()
    ):
        edges[column_no] = quantiles

    # No run crosses a bin edge, so the reference data can be binned per run instead of per row.
    value, run_length = F.col("value"), F.col("rows")
    reference_sum = (run_length * F.col("middle") + F.col("distance")).alias(
        "known_sum"
    )
    reference_values = runs.select(
        "column_no",
        F.col("low").alias("value"),
        run_length.alias("known_rows"),
        reference_sum,
    )
    by_column = with_placeholder_rows(runs, columns).groupBy("column_no")
    reference_nulls = by_column.agg(
        (row_count(reference_df) - F.coalesce(F.sum(run_length), F.lit(0))).alias(
            "known_rows"
        )
    )
    current_values = unpivot_columns(current_df, columns, "double").withColumns(
        {"new_rows": F.lit(1), "new_sum": value}
    )
    bin_no = row_total(
        (value > lookup_by_column_no(edge)).cast("int") for edge in edges.T
    )
    return (
        reference_values.unionByName(
            reference_nulls.filter(F.col("known_rows") > 0), allowMissingColumns=True
        )
        .unionByName(current_values, allowMissingColumns=True)
        .groupBy("column_no", bin_no.alias("bin_no"))
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("known_rows", "known_sum", "new_rows", "new_sum")
            ]
        )
    )


def population_stability(
    reference_df: DataFrame,
    current_df: DataFrame,
    columns: Sequence[str],
    num_bins: int = 10,
) -> DataFrame:
    """Return each column's population stability index (``psi``), bin count (``bins``) and mean in both datasets.

    Bin edges are the exact quantiles of ``reference_df``. Nulls go into a separate bin.
    """

    def bin_fraction(prefix: str) -> Column:
        total_rows = F.sum(f"{prefix}_rows").over(Window.partitionBy("column_no"))
        return F.greatest(
            F.try_divide(F.col(f"{prefix}_rows"), total_rows), F.lit(MIN_BIN_FRACTION)
        )

    def mean(prefix: str) -> Column:
        non_null_rows = F.sum(
            F.when(F.col("bin_no").isNotNull(), F.col(f"{prefix}_rows"))
        )
        return F.try_divide(F.sum(f"{prefix}_sum"), non_null_rows).alias(
            f"{prefix}_mean"
        )

    binned_df = _bin_counts(reference_df, current_df, columns, num_bins)
    fractions_df = binned_df.withColumns(
        {"known_share": bin_fraction("known"), "new_share": bin_fraction("new")}
    )
    expected = F.col("known_share")
    actual = F.col("new_share")
    psi_df = (
        with_placeholder_rows(fractions_df, columns)
        .groupBy("column_no")
        .agg(
            F.count(expected).alias("bins"),
            F.coalesce(
                F.sum((actual - expected) * F.log(actual / expected)), F.lit(0.0)
            ).alias("psi"),
            mean("known"),
            mean("new"),
        )
    )
    return with_column_names(psi_df, columns)
