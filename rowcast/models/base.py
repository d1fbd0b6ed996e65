"""Base model interface and shared feature resolution."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import NullType, NumericType, StringType

from rowcast.operators.prepare import SPLIT_FLAG_COLUMN

CONTRIBUTIONS_COLUMN = "contributions"


class Model(ABC):
    """A fitted model, including its null handling and categorical encoding.

    Scoring preserves every input row and column, and never produces a null score.
    """

    TABLE_SCHEMA: ClassVar[str]
    """Schema of the table used to persist this model type."""

    label: str
    features: Sequence[str]
    baseline: float
    """Base value that feature contributions are added to: the model's output for an average training row."""

    @property
    @abstractmethod
    def is_constant(self) -> bool:
        """Whether the model predicts the same value for every row, e.g. when the training data has no signal."""

    @abstractmethod
    def score(self, df: DataFrame, output: str) -> DataFrame:
        """Add the column ``output`` with the predicted value, or the probability of label 1."""

    @abstractmethod
    def explain(self, df: DataFrame) -> DataFrame:
        """Add the array column ``contributions``, with one entry for each of ``features``."""

    @abstractmethod
    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model to a DataFrame with schema ``TABLE_SCHEMA``."""

    @classmethod
    @abstractmethod
    def from_table(cls, table: DataFrame) -> Model:
        """Deserialize a model from the output of ``to_table``."""

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the column ``predicted_<label>``."""
        return self.score(df, f"predicted_{self.label}")


def resolve_features(
    train: DataFrame,
    label: str,
    features: Sequence[str] | None,
    categorical: Sequence[str],
    key: str | None = None,
) -> tuple[list[str], list[str]]:
    """Return the feature names and their categorical subset: non-numeric columns plus any in ``categorical``.

    If ``features`` is None, use every column except the label, the key and the split flag.
    """
    if isinstance(train.schema[label].dataType, StringType):
        raise ValueError(
            f"the label must be a number; convert {label} with repair_types first"
        )
    if features is None:
        features = [
            name
            for name in train.columns
            if name not in (label, key, SPLIT_FLAG_COLUMN)
        ]
    if unknown := set(categorical) - set(features):
        raise ValueError(
            f"{', '.join(sorted(unknown))} is named as categorical but is no feature"
        )
    is_numeric = {
        name: isinstance(train.schema[name].dataType, (NumericType, NullType))
        for name in features
    }
    return list(features), [
        name for name in features if name in categorical or not is_numeric[name]
    ]
