"""Mappings from the categories of string features to numeric values, such as vector slots or coefficients.

Small mappings are inlined as literals in the query plan. Large ones, e.g. when free text leaks into a
feature, stay in a DataFrame and are joined. In both cases every category keeps its own value.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.functions.labels import map_value_to_label
from rowcast.operators.lookup import lookup_join
from rowcast.operators.reshape import lookup_by_column_no, unpivot_columns
from rowcast.operators.running import running_totals
from rowcast.session import checkpoint, break_codegen_stage, create_local_df

CATEGORY_SCHEMA = "feature string, category string, frequency bigint, value double"
MAX_INLINE_CATEGORIES = 1_000
MAX_INLINE_BYTES = 32_000
MAX_INLINE_TOTAL_BYTES = 1_000_000


class Category(NamedTuple):
    """One row of ``CATEGORY_SCHEMA``."""

    feature: str
    category: str | None
    frequency: int
    value: float | None


class Categories(ABC):
    """The categories of ``features``. Slots are ordered by feature, then by code point with null first."""

    features: Sequence[str]

    @property
    @abstractmethod
    def sizes(self) -> list[int]:
        """The cardinality of each feature."""

    @property
    @abstractmethod
    def all_zero(self) -> bool:
        """Whether no category has a non-zero value."""

    def require_at_most(self, limit: int) -> None:
        """Fail fast, before collecting, if the total cardinality exceeds ``limit``. Categories are never dropped."""
        if sum(self.sizes) > limit:
            size, feature = max(zip(self.sizes, self.features))
            raise ValueError(
                f"this fit takes {limit:,} categories, but the features have {sum(self.sizes):,}; "
                f"leave out or coarsen {feature}, which has {size:,}"
            )

    @abstractmethod
    def numbered(self) -> Categories:
        """Return a copy in which each category's value is its slot index within its feature."""

    @abstractmethod
    def frequencies(self) -> np.ndarray:
        """Return the training row count of each category, in slot order. Requires numbered categories."""

    @abstractmethod
    def revalued(self, values: np.ndarray) -> Categories:
        """Return a copy with new ``values``, given in slot order. Requires numbered categories."""

    @abstractmethod
    def attach(self, df: DataFrame, outputs: Sequence[str]) -> DataFrame:
        """Add one column per feature with the value of the row's category, or null if the category is unseen."""

    @abstractmethod
    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the categories as a DataFrame with schema ``CATEGORY_SCHEMA``."""


@dataclass(frozen=True)
class InlineCategories(Categories):
    """Categories that are few and short enough to inline in the query plan. ``entries`` are in slot order."""

    features: Sequence[str]
    entries: Sequence[Category]

    def _of(self, feature: str) -> list[Category]:
        return [entry for entry in self.entries if entry.feature == feature]

    @property
    def sizes(self) -> list[int]:
        return [len(self._of(feature)) for feature in self.features]

    @property
    def all_zero(self) -> bool:
        return not any(entry.value for entry in self.entries)

    def numbered(self) -> Categories:
        return self.revalued(
            np.array([slot for size in self.sizes for slot in range(size)])
        )

    def frequencies(self) -> np.ndarray:
        return np.array([entry.frequency for entry in self.entries], dtype=float)

    def revalued(self, values: np.ndarray) -> Categories:
        entries = [
            entry._replace(value=float(value))
            for entry, value in zip(self.entries, values, strict=True)
        ]
        return InlineCategories(self.features, entries)

    def attach(self, df: DataFrame, outputs: Sequence[str]) -> DataFrame:
        def encode_feature(feature: str) -> Column:
            # Map literal lookups are linear scans, so put the most frequent categories first.
            entries = sorted(self._of(feature), key=lambda entry: -entry.frequency)
            values = {entry.category: entry.value for entry in entries}
            return map_value_to_label(F.col(feature).cast("string"), values).cast(
                "double"
            )

        return break_codegen_stage(df).withColumns(
            dict(zip(outputs, map(encode_feature, self.features)))
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return create_local_df(spark, self.entries, CATEGORY_SCHEMA).coalesce(1)


@dataclass(frozen=True)
class DataFrameCategories(Categories):
    """Categories of any cardinality, backed by a DataFrame. Joins never collect or broadcast the category strings."""

    features: Sequence[str]
    table: DataFrame

    @cached_property
    def sizes(self) -> list[int]:
        counts = dict(self.table.groupBy("feature").count().collect())
        return [counts.get(feature, 0) for feature in self.features]

    @property
    def all_zero(self) -> bool:
        return self.table.filter(F.col("value") != 0).isEmpty()

    def _slot(self) -> Column:
        slot_offsets = dict(zip(self.features, accumulate(self.sizes, initial=0)))
        return (
            (map_value_to_label(F.col("feature"), slot_offsets) + F.col("value"))
            .cast("bigint")
            .alias("slot")
        )

    def numbered(self) -> Categories:
        with_unit_counts = checkpoint(self.table).withColumn("slots", F.lit(1))
        ranked = running_totals(with_unit_counts, ["slots"], ["category"], ["feature"])
        table = ranked.withColumn("value", F.col("slots_before").cast("double")).select(
            *Category._fields
        )
        return DataFrameCategories(self.features, checkpoint(table))

    def frequencies(self) -> np.ndarray:
        slot_frequencies = (
            self.table.select(self._slot(), "frequency").toArrow().sort_by("slot")
        )
        return slot_frequencies["frequency"].to_numpy().astype(float)

    def revalued(self, values: np.ndarray) -> Categories:
        slot_values = self.table.sparkSession.createDataFrame(
            pa.table({"slot": np.arange(len(values)), "value": values})
        )
        table = (
            self.table.select("*", self._slot())
            .drop("value")
            .join(slot_values, "slot")
            .select(*Category._fields)
        )
        return DataFrameCategories(self.features, checkpoint(table))

    @cached_property
    def _short_lists(self) -> InlineCategories:
        """Low-cardinality features, inlined to avoid joins. Usually only one or two features have high cardinality."""
        low_cardinality = [
            name
            for name, size in zip(self.features, self.sizes)
            if size * len(self.sizes) <= MAX_INLINE_CATEGORIES
        ]
        categories = read_categories(
            self.table.filter(F.col("feature").isin(low_cardinality)), low_cardinality
        )
        return (
            categories
            if isinstance(categories, InlineCategories)
            else InlineCategories([], [])
        )

    def attach(self, df: DataFrame, outputs: Sequence[str]) -> DataFrame:
        output_cols = dict(zip(self.features, outputs))
        inlined = self._short_lists
        for feature, size in zip(self.features, self.sizes):
            if feature not in inlined.features:
                lookup_df = self.table.filter(F.col("feature") == feature).select(
                    _null_safe_join_key(F.col("category")).alias("key"),
                    "frequency",
                    F.col("value").alias(output_cols[feature]),
                )
                df = lookup_join(
                    df,
                    _null_safe_join_key(F.col(feature).cast("string")),
                    lookup_df,
                    size,
                )
        return inlined.attach(
            df, [output_cols[feature] for feature in inlined.features]
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        return self.table


def _null_safe_join_key(text: Column) -> Column:
    """Hash a string of any length into a fixed-width join key. Nulls map to an empty key so they match each other."""
    return F.coalesce(F.sha2(text, 256), F.lit(""))


def read_categories(
    table: DataFrame, features: Sequence[str], max_listed: int = MAX_INLINE_CATEGORIES
) -> Categories:
    """Load a category table as inline or DataFrame-backed, collecting at most ``max_listed + 1`` rows to decide."""
    is_long = F.coalesce(F.octet_length("category") > MAX_INLINE_BYTES, F.lit(False))
    flagged = table.select(is_long.alias("is_long"), *Category._fields)
    rows = (
        flagged.withColumn("category", F.when(~is_long, F.col("category")))
        .limit(max_listed + 1)
        .collect()
    )
    total_bytes = sum(len(row.category.encode()) for row in rows if row.category)
    if (
        len(rows) > max_listed
        or total_bytes > MAX_INLINE_TOTAL_BYTES
        or any(row.is_long for row in rows)
    ):
        return DataFrameCategories(features, table.select(*Category._fields))
    entries = [Category(*row[1:]) for row in rows]
    entries.sort(
        key=lambda entry: (
            features.index(entry.feature),
            entry.category is not None,
            entry.category,
        )
    )
    return InlineCategories(features, entries)


def learn_categories(
    train: DataFrame, features: Sequence[str], max_listed: int = MAX_INLINE_CATEGORIES
) -> Categories:
    """Count the categories of all features in one pass and assign each a slot index."""
    if not features:
        return InlineCategories([], [])
    counts = (
        unpivot_columns(train, features, "string").groupBy("column_no", "value").count()
    )
    table = counts.select(
        lookup_by_column_no(features).alias("feature"),
        F.col("value").alias("category"),
        F.col("count").alias("frequency"),
        F.lit(None).cast("double").alias("value"),
    )
    return read_categories(table, features, max_listed).numbered()


def fit_target_encoding(
    train: DataFrame, features: Sequence[str], target: Column, prior_rows: int
) -> Categories:
    """Encode each category as its mean ``target``, smoothed toward 0 with ``prior_rows`` pseudo-observations."""
    unpivoted = unpivot_columns(
        train, features, "string", keep=[target.alias("target")]
    )
    category_stats = unpivoted.groupBy("column_no", "value").agg(
        F.count("*").alias("frequency"), F.sum("target").alias("total")
    )
    smoothed_mean = F.col("total") / (F.col("frequency") + prior_rows)
    table = category_stats.select(
        lookup_by_column_no(features), "value", "frequency", smoothed_mean
    ).toDF(*Category._fields)
    return read_categories(checkpoint(table), features)
