"""Single-pass counts, means and centred sums for every pair of columns.

Each pair uses the rows where both columns are non-null (pairwise deletion). These moments are
sufficient statistics for a correlation matrix, and for least squares under any constant imputation.
Tasks compute them with matrix products, which is far cheaper than hundreds of SQL aggregates, and
Spark merges the partial results using the formulas of Chan, Golub and LeVeque (1979).
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MOMENTS_SCHEMA = (
    "part bigint, a bigint, b bigint, pairs bigint, "
    "mean_a double, mean_b double, square_a double, square_b double, product double"
)


@dataclass(frozen=True)
class PairMoments:
    """Pairwise moments as square matrices. Entry ``[a, b]`` covers the rows where ``a`` and ``b`` are both non-null."""

    pairs: np.ndarray
    mean: np.ndarray
    """The mean of ``a``."""
    square: np.ndarray
    """The sum of squared deviations of ``a`` from that mean."""
    product: np.ndarray
    """The sum of products of both columns' deviations from their means."""

    @classmethod
    def empty(cls, num_columns: int) -> PairMoments:
        """Return all-zero moments, representing an empty dataset."""
        return cls(*np.zeros((4, num_columns, num_columns)))

    def __add__(self, other: PairMoments) -> PairMoments:
        pairs = self.pairs + other.pairs
        weight = other.pairs / np.maximum(pairs, 1)
        delta = other.mean - self.mean
        return PairMoments(
            pairs,
            self.mean + delta * weight,
            self.square + other.square + delta * delta * self.pairs * weight,
            self.product + other.product + delta * delta.T * self.pairs * weight,
        )

    @property
    def column_means(self) -> np.ndarray:
        """The mean of each column, or 0 if it has no non-null values."""
        return np.diag(self.mean)

    def scatter(self, center: np.ndarray) -> np.ndarray:
        """Return the scatter matrix about ``center``, imputing each null with its column's ``center`` value."""
        offset = self.mean - center[:, None]
        return self.product + self.pairs * offset * offset.T


def _compute_block_moments(values: np.ndarray, refine: bool = True) -> PairMoments:
    """Compute the pairwise moments of a block of rows, treating NaN as null."""
    not_null = ~np.isnan(values)
    mask = not_null.astype(float)
    # Shifting by an observed value avoids catastrophic cancellation and keeps a constant column's variance exactly 0.
    shift = np.nan_to_num(values[not_null.argmax(axis=0), np.arange(values.shape[1])])
    shifted = np.where(not_null, values - shift, 0.0)

    pairs = mask.T @ mask
    shifted_sum = shifted.T @ mask
    shifted_sum_sq = (shifted * shifted).T @ mask
    shifted_mean = shifted_sum / np.maximum(pairs, 1)
    mean = np.where(pairs > 0, shift[:, None] + shifted_mean, 0.0)
    square = shifted_sum_sq - shifted_sum * shifted_mean
    product = shifted.T @ shifted - shifted_sum * shifted_mean.T

    # A pair whose values are all far from the shift loses precision; recompute it from its own non-null rows.
    for a, b in np.argwhere(square < 1e-6 * shifted_sum_sq) if refine else ():
        refined = _compute_block_moments(
            values[:, [a, b]][not_null[:, a] & not_null[:, b]], refine=False
        )
        for matrix, pair_matrix in (
            (mean, refined.mean),
            (square, refined.square),
            (product, refined.product),
        ):
            matrix[a, b], matrix[b, a] = pair_matrix[0, 1], pair_matrix[1, 0]
    return PairMoments(pairs, mean, square, product)


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    by_group: dict[int, PairMoments] = {}
    for batch in filter(len, batches):
        group_ids = batch["part"].to_numpy(zero_copy_only=False)
        values = (
            batch["values"]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
        )
        for group_id in np.unique(group_ids):
            block_moments = _compute_block_moments(values[group_ids == group_id])
            by_group[group_id] = (
                by_group[group_id] + block_moments
                if group_id in by_group
                else block_moments
            )
    for group_id, moments in by_group.items():
        a, b = np.triu_indices(len(moments.pairs))
        yield pa.record_batch(
            {
                "part": np.full(len(a), group_id),
                "a": a,
                "b": b,
                "pairs": moments.pairs[a, b].astype(np.int64),
                "mean_a": moments.mean[a, b],
                "mean_b": moments.mean[b, a],
                "square_a": moments.square[a, b],
                "square_b": moments.square[b, a],
                "product": moments.product[a, b],
            }
        )


def pair_moments(
    df: DataFrame, columns: Sequence[str], group_id: Column | None = None
) -> DataFrame:
    """Return one row of moments per group (the ``part`` column) and pair of column indices ``a <= b``.

    ``group_id`` must be a non-null, low-cardinality integer, such as a fold number.
    """
    group_id = F.lit(0) if group_id is None else group_id
    # One array transfers to Python faster than separate columns, as Spark checks each column's size after every row.
    values = F.array(*[F.col(name).cast("double") for name in columns]).alias("values")
    partials = df.select(group_id.cast("bigint").alias("part"), values).mapInArrow(
        _compute_partition_moments, MOMENTS_SCHEMA
    )

    # Each window partition holds one row per task. Task means are shifted by the mean of the largest task.
    keys, pairs = ["part", "a", "b"], F.col("pairs")
    shifts = {
        f"origin_{side}": F.max_by(f"mean_{side}", pairs).over(
            Window.partitionBy(*keys)
        )
        for side in "ab"
    }
    delta = {side: F.col(f"mean_{side}") - F.col(f"origin_{side}") for side in "ab"}
    mean_delta = {
        side: F.sum(pairs * delta[side]) / F.greatest(F.sum(pairs), F.lit(1))
        for side in "ab"
    }

    def between_task_scatter(left: str, right: str) -> Column:
        return (
            F.sum(pairs * delta[left] * delta[right])
            - F.sum(pairs) * mean_delta[left] * mean_delta[right]
        )

    return (
        partials.withColumns(shifts)
        .groupBy(*keys)
        .agg(
            F.sum(pairs).alias("pairs"),
            *[
                (F.max(f"origin_{side}") + mean_delta[side]).alias(f"mean_{side}")
                for side in "ab"
            ],
            *[
                (F.sum(f"square_{side}") + between_task_scatter(side, side)).alias(
                    f"square_{side}"
                )
                for side in "ab"
            ],
            (F.sum("product") + between_task_scatter("a", "b")).alias("product"),
        )
    )


def collect_moments(
    df: DataFrame, columns: Sequence[str], group_id: Column | None = None
) -> dict[int, PairMoments]:
    """Collect each group's moments to the driver as matrices whose size depends only on the number of columns.

    Looking up a group with no rows returns empty moments.
    """
    by_group: dict[int, PairMoments] = defaultdict(
        lambda: PairMoments.empty(len(columns))
    )
    for row in pair_moments(df, columns, group_id).collect():
        moments = by_group[row.part]
        symmetric_indices = ([row.a, row.b], [row.b, row.a])
        moments.pairs[symmetric_indices] = row.pairs
        moments.mean[symmetric_indices] = row.mean_a, row.mean_b
        moments.square[symmetric_indices] = row.square_a, row.square_b
        moments.product[symmetric_indices] = row.product
    return by_group
