"""Scoring, explanation and serialization for a fitted ensemble of regression trees.

Expressing hundreds of trees in SQL would produce a plan too large to compile, so each task traverses
them over Arrow batches instead. The ensemble's size depends on the hyperparameters, not on the data.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.functions.quoting import named
from rowcast.models.base import CONTRIBUTIONS_COLUMN, Model
from rowcast.session import create_local_df

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# All trees are stored in one flat node array, each starting with its root. A row goes to the `left`
# child if its feature is at most the threshold; both children of a leaf point to the leaf itself. `value`
# is the tree's output if the node were a leaf, and `gain` is the split's reduction in squared error.
NODE_DTYPE = np.dtype(
    [
        ("tree", np.int64),
        ("feature_no", np.int64),
        ("threshold", float),
        ("left", np.int64),
        ("right", np.int64),
        ("gain", float),
        ("value", float),
    ]
)


def _root_indices(nodes: np.ndarray) -> np.ndarray:
    return np.unique(nodes["tree"], return_index=True)[1]


def _traverse_trees(
    nodes: np.ndarray, values: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each level of each tree, yield every row's split feature (a flat index into ``values``) and contribution."""
    feature_no, threshold, node_values = (
        nodes[field].copy() for field in ("feature_no", "threshold", "value")
    )
    children = np.column_stack([nodes["left"], nodes["right"]]).ravel()
    flat_values = values.ravel()
    row_offsets = np.arange(len(values)) * values.shape[1]
    for root in _root_indices(nodes):
        node = np.full(len(values), root)
        while True:
            flat_indices = row_offsets + feature_no[node]
            child = children[2 * node + (flat_values[flat_indices] > threshold[node])]
            if np.array_equal(child, node):
                break
            yield flat_indices, node_values[child] - node_values[node]
            node = child


def _sum_contributions(nodes: np.ndarray, values: np.ndarray) -> pa.Array:
    return pa.array(
        sum(
            (contribution for _, contribution in _traverse_trees(nodes, values)),
            np.zeros(len(values)),
        )
    )


def _feature_contributions(nodes: np.ndarray, values: np.ndarray) -> pa.Array:
    contributions = np.zeros(values.size)
    for flat_indices, contribution in _traverse_trees(nodes, values):
        contributions[flat_indices] += contribution
    return pa.ListArray.from_arrays(
        np.arange(len(values) + 1, dtype=np.int32) * values.shape[1], contributions
    )


@dataclass(frozen=True, eq=False)
class BoostedModel(Model):
    """Tree ensemble that predicts the baseline plus the change in expected value at each split on a row's path.

    Predictions are explained by attributing each change to the split feature (Saabas, 2014).
    """

    TABLE_SCHEMA = (
        "term string, position bigint, name string, tree bigint, feature_no bigint, threshold double, "
        "left bigint, right bigint, gain double, value double"
    )

    label: str
    baseline: float
    features: Sequence[str]
    means: Sequence[float]
    """Per-feature values used to impute nulls."""
    nodes: np.ndarray

    @classmethod
    def from_trees(
        cls,
        label: str,
        base_score: float,
        features: Sequence[str],
        means: Sequence[float],
        nodes: np.ndarray,
    ) -> BoostedModel:
        """Build a model that predicts ``base_score`` plus the sum of the trees' leaf values."""
        return cls(
            label,
            base_score + float(nodes["value"][_root_indices(nodes)].sum()),
            list(features),
            list(means),
            nodes,
        )

    @property
    def is_constant(self) -> bool:
        return bool((self.nodes["left"] == self.nodes["right"]).all())

    @property
    def tree_count(self) -> int:
        """The number of trees across all boosting rounds."""
        return len(_root_indices(self.nodes))

    def split_usage(self) -> list[tuple[str, int, float]]:
        """Return each feature's name, split count and fraction of the total gain."""
        splits = self.nodes[self.nodes["left"] != self.nodes["right"]]
        counts = np.bincount(splits["feature_no"], minlength=len(self.features))
        gains = np.bincount(
            splits["feature_no"], splits["gain"], minlength=len(self.features)
        )
        return list(
            zip(self.features, counts.tolist(), (gains / (gains.sum() or 1.0)).tolist())
        )

    def _walk(
        self,
        contribution_fn: Callable[[np.ndarray, np.ndarray], pa.Array],
        return_type: str,
    ) -> Column:
        nodes, means = self.nodes, np.array(self.means)

        @F.arrow_udf(return_type)
        def walk_trees(*columns: pa.Array) -> pa.Array:
            values = np.column_stack(
                [column.to_numpy(zero_copy_only=False) for column in columns]
            )
            return contribution_fn(nodes, np.where(np.isnan(values), means, values))

        return walk_trees(*[named(name).cast("double") for name in self.features])

    def score(self, df: DataFrame, output: str) -> DataFrame:
        return df.withColumn(
            output, self._walk(_sum_contributions, "double") + self.baseline
        )

    def explain(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            CONTRIBUTIONS_COLUMN, self._walk(_feature_contributions, "array<double>")
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        null_fields = (None,) * (len(NODE_DTYPE.names) - 1)
        rows = [("baseline", 0, self.label, *null_fields, self.baseline)]
        rows += [
            ("feature", i, name, *null_fields, self.means[i])
            for i, name in enumerate(self.features)
        ]
        rows += [("node", i, None, *node) for i, node in enumerate(self.nodes.tolist())]
        return create_local_df(spark, rows, self.TABLE_SCHEMA).coalesce(1)

    @classmethod
    def from_table(cls, table: DataFrame) -> BoostedModel:
        rows = sorted(table.collect(), key=lambda row: row.position)
        baseline_row = next(row for row in rows if row.term == "baseline")
        feature_rows, node_rows = (
            [row for row in rows if row.term == term] for term in ("feature", "node")
        )
        return cls(
            baseline_row.name,
            baseline_row.value,
            [row.name for row in feature_rows],
            [row.value for row in feature_rows],
            np.array(
                [row[-len(NODE_DTYPE.names) :] for row in node_rows], dtype=NODE_DTYPE
            ),
        )
