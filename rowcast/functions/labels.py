"""Column expressions that map values to class labels, buckets and display names."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_THRESHOLD = 0.5


class OutcomeLabels(NamedTuple):
    """Display labels for the four cells of a binary confusion matrix."""

    true_positive: str = "caught"
    false_negative: str = "missed"
    false_positive: str = "false alarm"
    true_negative: str = "correctly kept"


def binary_label(value: Column, positive_class: object) -> Column:
    """Return 1 where ``value`` equals ``positive_class`` and 0 otherwise, including for null."""
    return value.eqNullSafe(positive_class).cast("bigint")


def map_value_to_label(
    value: Column, mapping: Mapping[object, object], default: object = None
) -> Column:
    """Look up ``value`` in ``mapping``, falling back to ``default``. A ``None`` key matches null."""
    keys = [key for key in mapping if key is not None]
    fallback = (
        F.when(value.isNull(), mapping[None]).otherwise(default)
        if None in mapping
        else F.lit(default)
    )
    if not keys:
        return fallback
    lookup_map = F.map_from_arrays(F.lit(keys), F.lit([mapping[key] for key in keys]))
    return F.coalesce(F.try_element_at(lookup_map, value), fallback)


def bucket_label(
    value: Column,
    edges: Sequence[float],
    labels: Sequence[str],
    null_label: str | None = None,
) -> Column:
    """Return the bucket label for ``value``, treating ``edges`` as exclusive upper bounds.

    The last bucket has no upper bound. Nulls also go to the last bucket unless ``null_label`` is set.
    """
    if len(labels) != len(edges) + 1 or list(edges) != sorted(edges):
        raise ValueError("bands need ascending edges and one more label than edges")
    case_expr = F.when(value.isNull(), labels[-1] if null_label is None else null_label)
    for edge, label in zip(edges, labels):
        case_expr = case_expr.when(value < edge, label)
    return case_expr.otherwise(labels[-1])


def threshold_label(
    probability: Column,
    positive_label: str,
    negative_label: str,
    threshold: float = DEFAULT_THRESHOLD,
) -> Column:
    """Return ``positive_label`` if ``probability`` is at least ``threshold``, otherwise ``negative_label``."""
    return F.when(probability >= threshold, positive_label).otherwise(negative_label)


def prediction_outcome(
    actual: Column,
    probability: Column,
    positive_class: object = 1,
    negative_class: object = 0,
    threshold: float = DEFAULT_THRESHOLD,
    labels: OutcomeLabels = OutcomeLabels(),
) -> Column:
    """Return the prediction's confusion matrix label, or null if ``actual`` matches neither class."""
    outcome_if_positive = threshold_label(
        probability, labels.true_positive, labels.false_negative, threshold
    )
    outcome_if_negative = threshold_label(
        probability, labels.false_positive, labels.true_negative, threshold
    )
    return F.when(actual == positive_class, outcome_if_positive).when(
        actual == negative_class, outcome_if_negative
    )
