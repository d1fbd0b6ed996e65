"""Encoding of raw features as vectors: numeric features first, then one one-hot slot per category.

All statistics come from the training rows. Numeric nulls are imputed with the training mean, null is
treated as its own category, and an unseen category leaves all of its feature's slots at 0.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate

import numpy as np
from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField, StructType

from rowcast.functions.statistics import sample_variance
from rowcast.models.categories import (
    MAX_INLINE_CATEGORIES,
    Categories,
    learn_categories,
)
from rowcast.operators.reshape import aggregate_columns
from rowcast.session import break_codegen_stage, ensure_min_partitions, run_concurrently

# Scale factors are inlined in the query plan for up to this many slots. Larger vectors are scaled by MLlib.
MAX_INLINE_SCALES = 2_000
# Fitting keeps a few per-category arrays on the driver and sends them to every task: 8 MB each at this limit.
MAX_CATEGORIES = 1_000_000


@dataclass(frozen=True)
class FeatureEncoding:
    """Feature statistics and categories fitted on ``rows`` training rows."""

    rows: int
    means: Mapping[str, float]
    deviations: Mapping[str, float]
    categories: Categories

    @cached_property
    def category_shares(self) -> np.ndarray:
        """The fraction of training rows in each category, in slot order."""
        self.categories.require_at_most(MAX_CATEGORIES)
        return self.categories.frequencies() / max(self.rows, 1)

    @cached_property
    def scales(self) -> np.ndarray:
        """The inverse sample standard deviation of each slot in the training data, or 0 for a constant slot."""
        proportions = self.category_shares
        variances = proportions * (1 - proportions) * self.rows / max(self.rows - 1, 1)
        stddevs = np.concatenate([list(self.deviations.values()), np.sqrt(variances)])
        return np.divide(1.0, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)

    def encode(self, df: DataFrame, output: str = "features") -> DataFrame:
        """Add the unscaled feature vector as an array of doubles."""
        numeric_values = F.array(*self._filled_numbers()).cast("array<double>")
        sizes = self.categories.sizes
        if not sizes:
            return df.withColumn(output, numeric_values)
        indexed, slots = self._with_slots(df)
        active_slots = F.array(
            *[
                slot + offset
                for slot, offset in zip(slots, accumulate(sizes, initial=0))
            ]
        )
        feature_by_slot = F.concat(
            *[
                F.array_repeat(F.lit(feature_index), size)
                for feature_index, size in enumerate(sizes)
            ]
        )
        one_hot = F.transform(
            feature_by_slot,
            lambda feature_index, slot: F.get("_filled", feature_index)
            .eqNullSafe(slot)
            .cast("double"),
        )
        with_active_slots = break_codegen_stage(
            indexed.withColumn("_filled", active_slots)
        )
        return with_active_slots.select(
            *df.columns, F.concat(numeric_values, one_hot).alias(output)
        )

    def write_vectors(self, train: DataFrame, folder: str, *keep: Column) -> DataFrame:
        """Write MLlib ``features`` vectors and the ``keep`` columns to a shared ``folder``, and read them back.

        Each vector holds 1 for the intercept, then the non-constant slots multiplied by their ``scales``,
        with numeric features centred. Writing the Parquet layout of a sparse vector directly is much
        faster than using encoders and assemblers, and the result survives executor loss.
        """
        spark = train.sparkSession
        scales = np.append(1.0, self.scales[self.scales > 0])
        indexed, slots = self._with_slots(ensure_min_partitions(train))
        indices, values = self._filled_entries(slots)
        can_inline_scales = len(scales) <= MAX_INLINE_SCALES
        if can_inline_scales:
            scales_literal = F.lit(scales)
            values = [
                value * F.get(scales_literal, index)
                for value, index in zip(values, indices)
            ]

        encoded_df = break_codegen_stage(indexed).select(
            _sparse_vector_struct(len(scales), indices, values).alias("features"), *keep
        )
        encoded_df.write.parquet(folder)
        schema = StructType(
            [StructField("features", VectorUDT()), *encoded_df.schema.fields[1:]]
        )
        vectors = spark.read.schema(schema).parquet(folder)
        if can_inline_scales:
            return vectors
        scaler = ElementwiseProduct(
            scalingVec=Vectors.dense(scales), inputCol="_unscaled", outputCol="features"
        )
        return scaler.transform(
            vectors.withColumnRenamed("features", "_unscaled")
        ).drop("_unscaled")

    def _filled_entries(
        self, slots: Sequence[Column]
    ) -> tuple[list[Column], list[Column]]:
        """Return the indices and unscaled values of the active entries in a training row's sparse vector."""
        imputed = dict(zip(self.means, self._filled_numbers()))
        numeric_values = [
            F.lit(1.0),
            *[
                imputed[name] - mean
                for name, mean in self.means.items()
                if self.deviations[name]
            ],
        ]
        non_constant = [
            (slot, size) for slot, size in zip(slots, self.categories.sizes) if size > 1
        ]
        slot_offsets = accumulate(
            (size for _, size in non_constant), initial=len(numeric_values)
        )
        indices = [
            *map(F.lit, range(len(numeric_values))),
            *[slot + offset for (slot, _), offset in zip(non_constant, slot_offsets)],
        ]
        return indices, [*numeric_values, *[F.lit(1.0)] * len(non_constant)]

    def _filled_numbers(self) -> list[Column]:
        return [
            F.coalesce(F.col(name).cast("double"), F.lit(mean))
            for name, mean in self.means.items()
        ]

    def _with_slots(self, df: DataFrame) -> tuple[DataFrame, list[Column]]:
        """Add each categorical feature's within-feature slot index, and return the DataFrame and those columns."""
        slot_names = [
            f"_slot_{position}" for position in range(len(self.categories.features))
        ]
        return self.categories.attach(df, slot_names), [
            F.col(name).cast("int") for name in slot_names
        ]


def _sparse_vector_struct(
    size: int, indices: Sequence[Column], values: Sequence[Column]
) -> Column:
    """Build the struct that ``VectorUDT`` serializes to. Type 0 means sparse."""
    return F.struct(
        F.lit(0).cast("tinyint").alias("type"),
        F.lit(size).alias("size"),
        F.array(*indices).alias("indices"),
        F.array(*values).alias("values"),
    )


def _compute_numeric_stats(
    train: DataFrame, numbers: Sequence[str]
) -> tuple[int, dict[str, float], dict[str, float]]:
    """Return the row count, and each numeric feature's mean and sample standard deviation after mean imputation."""
    if not numbers:
        return train.count(), {}, {}
    value = F.col("value")
    row_count = F.count("is_row")
    # Mean-imputed nulls count as rows but add nothing to the sum of squared deviations.
    stddev = F.sqrt(
        sample_variance(value) * F.try_divide(F.count(value) - 1, row_count - 1)
    )
    agg_exprs = (
        row_count.alias("rows"),
        F.avg(value).alias("mean"),
        stddev.alias("deviation"),
    )
    stats_by_column = {
        row.column_name: row
        for row in aggregate_columns(train, numbers, *agg_exprs).fillna(0).collect()
    }
    means, stddevs = (
        {name: stats_by_column[name][field] for name in numbers}
        for field in ("mean", "deviation")
    )
    return stats_by_column[numbers[0]].rows, means, stddevs


def fit_encoding(
    train: DataFrame,
    features: Sequence[str],
    categorical: Sequence[str] = (),
    max_listed: int = MAX_INLINE_CATEGORIES,
) -> FeatureEncoding:
    """Fit numeric statistics and categories. Numeric columns are continuous unless listed in ``categorical``."""
    schema = train.schema
    numeric_cols = [
        name
        for name in features
        if isinstance(schema[name].dataType, NumericType) and name not in categorical
    ]
    categorical_cols = [name for name in features if name not in numeric_cols]
    # The two jobs read disjoint sets of columns.
    jobs = [
        partial(_compute_numeric_stats, train, numeric_cols),
        partial(learn_categories, train, categorical_cols, max_listed),
    ]
    (row_count, means, stddevs), categories = run_concurrently(train.sparkSession, jobs)
    return FeatureEncoding(row_count, means, stddevs, categories)
