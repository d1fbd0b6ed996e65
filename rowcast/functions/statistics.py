"""Statistical aggregates that return a well-defined value or null on constant and empty input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 1_000


def has_multiple_values(value: Column) -> Column:
    """Return whether the column has at least two distinct values.

    Variance is not a reliable check: merging partial means introduces floating-point error even for a constant.
    """
    return F.min(value) < F.max(value)


def sample_variance(value: Column) -> Column:
    """Return the sample variance: exactly 0 for a constant column, null for fewer than two values."""
    return F.var_samp(value) * has_multiple_values(value).cast("double")


def sample_stddev(value: Column) -> Column:
    """Return the sample standard deviation, computed from ``sample_variance``."""
    return F.sqrt(sample_variance(value))


def correlation_from_sums(sum_xy: Column, sum_xx: Column, sum_yy: Column) -> Column:
    """Compute the Pearson correlation from centred sums, clamped to [-1, 1]; null if either variance is zero."""
    corr = F.try_divide(sum_xy, F.sqrt(sum_xx) * F.sqrt(sum_yy))
    return F.when(F.abs(corr) > 1, F.signum(corr)).otherwise(corr)


def pearson_correlation(x: Column, y: Column) -> Column:
    """Compute the correlation over rows where both values are non-null; null if either is constant on those rows."""
    both_vary = has_multiple_values(F.when(y.isNotNull(), x)) & has_multiple_values(
        F.when(x.isNotNull(), y)
    )
    return F.when(
        both_vary,
        correlation_from_sums(F.regr_sxy(x, y), F.regr_sxx(x, y), F.regr_syy(x, y)),
    )


def approx_quantiles(
    value: Column, num_buckets: int, accuracy: int = QUANTILE_ACCURACY
) -> Column:
    """Return the ``num_buckets + 1`` boundaries of equal-frequency buckets, from the minimum to the maximum.

    Boundaries are observed values, never interpolated. The array is 0-indexed: with 4 buckets, ``[2]`` is the median.
    """
    return F.percentile_approx(
        value, [i / num_buckets for i in range(num_buckets + 1)], accuracy
    )
