"""A wrapper that adds categorical features to a numeric regressor by encoding each category as a learned value."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.functions.quoting import named
from rowcast.models.base import Model
from rowcast.models.categories import Categories, read_categories

CATEGORY_COLUMNS = ["category_features", "category"]


def value_column_names(features: Sequence[str]) -> dict[str, str]:
    """Map each categorical feature to the name of the temporary column that holds its encoded value."""
    return {name: f"_value_{position}" for position, name in enumerate(features)}


@dataclass(frozen=True)
class CategoricalRegressor(Model):
    """Encodes features with ``categories`` before applying ``regressor``. Unseen categories become missing values."""

    regressor: Model
    categories: Categories

    @property
    def label(self) -> str:
        return self.regressor.label

    @property
    def features(self) -> Sequence[str]:
        return self.regressor.features

    @property
    def baseline(self) -> float:
        return self.regressor.baseline

    @property
    def means(self) -> list[float | None]:
        """The value imputed for nulls in each feature, or None for categorical features, which are not imputed."""
        feature_means = zip(self.features, self.regressor.means)
        return [
            None if name in self.categories.features else mean
            for name, mean in feature_means
        ]

    @property
    def is_constant(self) -> bool:
        return self.regressor.is_constant

    def score(self, df: DataFrame, output: str) -> DataFrame:
        regressor, encoded_df = self._on_values(df)
        return self._without_values(regressor.score(encoded_df, output))

    def explain(self, df: DataFrame) -> DataFrame:
        regressor, encoded_df = self._on_values(df)
        return self._without_values(regressor.explain(encoded_df))

    def _on_values(self, df: DataFrame) -> tuple[Model, DataFrame]:
        value_cols = value_column_names(self.categories.features)
        encoded_df = self.categories.attach(df, list(value_cols.values())).select(
            *map(named, df.columns), *value_cols.values()
        )
        return (
            replace(
                self.regressor,
                features=[value_cols.get(name, name) for name in self.features],
            ),
            encoded_df,
        )

    def _without_values(self, df: DataFrame) -> DataFrame:
        return df.drop(*value_column_names(self.categories.features).values())

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the regressor's rows, tagged with the categorical feature names, plus one row per category."""
        regressor_df = self.regressor.to_table(spark).withColumn(
            "category_features", F.lit(list(self.categories.features))
        )
        categories_df = self.categories.to_table(spark).select(
            F.struct("*").alias("category")
        )
        return regressor_df.unionByName(categories_df, allowMissingColumns=True)

    @classmethod
    def from_table(
        cls, table: DataFrame, regressor_type: type[Model]
    ) -> CategoricalRegressor:
        regressor_df = table.filter("category IS NULL")
        categories_df = table.filter("category IS NOT NULL").select("category.*")
        regressor = regressor_type.from_table(regressor_df.drop(*CATEGORY_COLUMNS))
        return cls(
            regressor,
            read_categories(categories_df, regressor_df.first().category_features),
        )
