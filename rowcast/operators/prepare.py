"""Row-level preprocessing: casts, totals and the train/test flag. These transformations need no shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.functions.arithmetic import row_total
from rowcast.functions.numerals import safe_cast
from rowcast.functions.splits import SEED, TRAIN_FRACTION, is_training

SPLIT_FLAG_COLUMN = "is_train"


def safe_cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Cast the given columns to their target types. Invalid values become null instead of raising an error."""
    current_types = dict(df.dtypes)
    to_cast = {
        name: dtype
        for name, dtype in column_types.items()
        if current_types[name] != dtype
    }
    return df.withColumns(
        {
            name: safe_cast(name, dtype, current_types[name])
            for name, dtype in to_cast.items()
        }
    )


def with_totals(df: DataFrame, totals: Mapping[str, Sequence[str]]) -> DataFrame:
    """Add or recompute each total as the sum of its source columns. The total is null if any of them is null."""
    return df.withColumns(
        {
            name: row_total(map(F.col, source_columns))
            for name, source_columns in totals.items()
        }
    )


def with_key_split(
    df: DataFrame, key: str, share: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_train`` from a hash of the key, so the split is deterministic across runs."""
    return df.withColumn(SPLIT_FLAG_COLUMN, is_training(F.col(key), share, seed))


def with_random_split(
    df: DataFrame, share: float = TRAIN_FRACTION, seed: int = SEED
) -> DataFrame:
    """Add ``is_train`` by sampling each row independently, for tables without a reliable key.

    The split depends on the partitioning, so materialise the result before reading the train and test sets.
    """
    return df.withColumn(SPLIT_FLAG_COLUMN, F.rand(seed) < share)


def training_rows(split_df: DataFrame) -> DataFrame:
    """Return the training set, without the split flag."""
    return split_df.filter(F.col(SPLIT_FLAG_COLUMN)).drop(SPLIT_FLAG_COLUMN)


def holdout_rows(split_df: DataFrame) -> DataFrame:
    """Return the holdout set used for evaluation, without the split flag."""
    return split_df.filter(~F.col(SPLIT_FLAG_COLUMN)).drop(SPLIT_FLAG_COLUMN)


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column, or 0 if it has no non-null values."""
    means = df.agg(*[F.avg(name) for name in columns]).first()
    return {name: float(mean or 0.0) for name, mean in zip(columns, means)}


def fill_with_means(df: DataFrame, means: Mapping[str, float]) -> DataFrame:
    """Cast the columns in ``means`` to double and impute their nulls with the given means."""
    return df.withColumns(
        {
            name: F.coalesce(F.col(name).cast("double"), F.lit(mean))
            for name, mean in means.items()
        }
    )
