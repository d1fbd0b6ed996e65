"""Least-squares linear regression with mean imputation of null features.

Fitting takes a single pass over the data. An MLlib pipeline would take three (imputer, solver and
training summary) for the same result, and the moments from that pass are also reused for
cross-validation and feature selection.
"""

from __future__ import annotations

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.functions.arithmetic import row_total
from rowcast.functions.quoting import named
from rowcast.models.base import CONTRIBUTIONS_COLUMN, Model, resolve_features
from rowcast.models.categorical import CategoricalRegressor, value_column_names
from rowcast.models.categories import learn_categories
from rowcast.operators.moments import PairMoments, collect_moments
from rowcast.session import checkpoint, break_codegen_stage, create_local_df

# Singular values below this fraction of the largest one are treated as perfect collinearity.
COLLINEARITY_TOLERANCE = 1e-12
# Within-group variance below this fraction of a feature's total variance is treated as rounding error.
WITHIN_GROUP_TOLERANCE = 1e-10
# Capped because every task returns moments for each pair of numeric features and categories.
MAX_CATEGORIES = 500


@dataclass(frozen=True)
class LinearModel(Model):
    """Linear model that predicts the mean label plus a weighted sum of the mean-centered features."""

    TABLE_SCHEMA = "label string, baseline double, feature_no int, feature string, mean double, coefficient double"

    label: str
    baseline: float
    features: Sequence[str]
    means: Sequence[float]
    coefficients: Sequence[float]

    @property
    def is_constant(self) -> bool:
        return not any(self.coefficients)

    def distances(self) -> list[Column]:
        """Return each feature centered on its training mean, with nulls mapped to 0."""
        return [
            F.coalesce(named(name) - mean, F.lit(0.0))
            for name, mean in zip(self.features, self.means)
        ]

    def _contributions(self) -> list[Column]:
        return [
            centered * coefficient
            for centered, coefficient in zip(self.distances(), self.coefficients)
        ]

    def score(self, df: DataFrame, output: str, fused: bool = False) -> DataFrame:
        """Add the prediction as the ``output`` column.

        If ``fused``, it shares a codegen stage with ``df``, which avoids copying the rows of a plain scan.
        """
        input_df = df if fused else break_codegen_stage(df)
        return input_df.withColumn(
            output, row_total(self._contributions()) + self.baseline
        )

    def explain(self, df: DataFrame) -> DataFrame:
        return break_codegen_stage(df).withColumn(
            CONTRIBUTIONS_COLUMN, F.array(*self._contributions())
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        terms = enumerate(zip(self.features, self.means, self.coefficients))
        rows = [(self.label, self.baseline, i, *term) for i, term in terms]
        return create_local_df(spark, rows, self.TABLE_SCHEMA).coalesce(1)

    @classmethod
    def from_table(cls, table: DataFrame) -> LinearModel:
        rows = sorted(table.collect(), key=lambda row: row.feature_no)
        labels, baselines, _, features, means, coefficients = map(list, zip(*rows))
        return cls(labels[0], baselines[0], features, means, coefficients)


def solve_least_squares(
    scatter: np.ndarray, feature_indices: Sequence[int]
) -> np.ndarray:
    """Solve for the coefficients of ``feature_indices``, given a scatter matrix whose last column is the label.

    Perfectly collinear features, such as a total and its components, share their effect.
    """
    norms = np.sqrt(np.diag(scatter)[feature_indices])
    scale = np.divide(1.0, norms, out=np.zeros_like(norms), where=norms > 0)
    correlations = scatter[np.ix_(feature_indices, feature_indices)] * np.outer(
        scale, scale
    )
    return (
        scale
        * np.linalg.lstsq(
            correlations,
            scatter[feature_indices, -1] * scale,
            rcond=COLLINEARITY_TOLERANCE,
        )[0]
    )


def fit_linear_from_moments(
    moments: PairMoments, label: str, features: Sequence[str]
) -> LinearModel:
    """Fit a least-squares model from precomputed moments, ordered as the features followed by the label."""
    means = moments.column_means
    coefficients = solve_least_squares(
        moments.scatter(means), list(range(len(features)))
    )
    return LinearModel(
        label,
        float(means[-1]),
        list(features),
        means[:-1].tolist(),
        coefficients.tolist(),
    )


def fit_linear(
    train: DataFrame,
    label: str,
    features: Sequence[str] | None = None,
    categorical: Sequence[str] = (),
    key: str | None = None,
) -> LinearModel | CategoricalRegressor:
    """Fit a linear regression with an intercept. Features default to all columns except ``label`` and ``key``.

    String columns and those in ``categorical`` are one-hot encoded, with null as its own category. Categories
    unseen in training get the average effect. Rows with a null label are dropped. For a single high-cardinality
    categorical feature, see ``fit_group_effects``.
    """
    features, cat_cols = resolve_features(train, label, features, categorical, key)
    labeled_df = train.filter(named(label).isNotNull())
    categories = learn_categories(labeled_df, cat_cols)
    index_cols = value_column_names(cat_cols)
    categories.require_at_most(MAX_CATEGORIES)
    cardinalities = dict(zip(cat_cols, categories.sizes))
    indicators = {
        name: [F.col(index_cols[name]) == i for i in range(cardinalities[name])]
        for name in cat_cols
    }
    terms = [indicators.get(name, [named(name)]) for name in features]
    columns = [
        column.alias(f"term_{i}")
        for i, column in enumerate([*chain(*terms), named(label)])
    ]
    design_df = (
        categories.attach(labeled_df, list(index_cols.values()))
        if cat_cols
        else labeled_df
    ).select(*columns)
    moments = collect_moments(design_df, design_df.columns)[0]
    if not moments.pairs.any():
        warnings.warn(
            f"no training row has a {label}; the model predicts 0", stacklevel=2
        )
    if not cat_cols:
        return fit_linear_from_moments(moments, label, features)

    # Collapse each one-hot block into a single numeric feature, the category's effect, with coefficient 1.
    one_hot_model = fit_linear_from_moments(moments, label, design_df.columns[:-1])
    offsets = np.cumsum(list(map(len, terms)))
    term_means = dict(zip(features, np.split(np.array(one_hot_model.means), offsets)))
    effects = dict(
        zip(features, np.split(np.array(one_hot_model.coefficients), offsets))
    )
    means = [
        float(
            term_means[name] @ effects[name]
            if name in cat_cols
            else term_means[name][0]
        )
        for name in features
    ]
    coefficients = [
        1.0 if name in cat_cols else float(effects[name][0]) for name in features
    ]
    masked_coefficients = [
        coefficient * bool(effects[name].any())
        for name, coefficient in zip(features, coefficients)
    ]
    category_effects = categories.revalued(
        np.concatenate([effects[name] for name in cat_cols])
    )
    return CategoricalRegressor(
        LinearModel(
            label, one_hot_model.baseline, features, means, masked_coefficients
        ),
        category_effects,
    )


def fit_group_effects(
    train: DataFrame, label: str, features: Sequence[str], group: str
) -> DataFrame:
    """Fit a fixed-effects regression with shared coefficients and one intercept per group.

    Supports any number of groups and treats null as a group. Returns one row per group with ``train_rows``,
    ``mean_label``, ``adjusted`` (the prediction at the overall feature means) and ``effect`` (``adjusted`` minus
    the overall mean label). The coefficients come from the within-group scatter (Frisch and Waugh, 1933), which
    is the total scatter minus the between-group scatter, so the fit needs only aggregations and no joins.
    """
    labeled_df = train.filter(named(label).isNotNull())
    moments = collect_moments(labeled_df, [*features, label])[0]
    means = moments.column_means
    centered_cols = [f"_gap_{i}" for i in range(len(features) + 1)]
    centered_exprs = [
        F.coalesce(named(name) - mean, F.lit(0.0))
        for name, mean in zip([*features, label], means.tolist())
    ]
    centered_df = break_codegen_stage(labeled_df).select(
        named(group), named(label), *map(Column.alias, centered_exprs, centered_cols)
    )
    grouped = break_codegen_stage(centered_df).groupBy(named(group))
    label_aggs = F.count("*").alias("train_rows"), F.avg(named(label)).alias(
        "mean_label"
    )
    group_stats_df = checkpoint(
        grouped.agg(*label_aggs, *[F.avg(name).alias(name) for name in centered_cols])
    )

    weighted_df = group_stats_df.select(
        *[(F.col(name) * F.sqrt("train_rows")).alias(name) for name in centered_cols]
    )
    total_scatter = moments.scatter(means)
    within_scatter = total_scatter - collect_moments(weighted_df, centered_cols)[
        0
    ].scatter(np.zeros(len(centered_cols)))
    norms = np.sqrt(np.diag(total_scatter)[:-1])
    scale = np.divide(1.0, norms, out=np.zeros_like(norms), where=norms > 0)
    eigvals, eigvecs = np.linalg.eigh(within_scatter[:-1, :-1] * np.outer(scale, scale))
    eigvals, eigvecs = (
        eigvals[eigvals > WITHIN_GROUP_TOLERANCE],
        eigvecs[:, eigvals > WITHIN_GROUP_TOLERANCE],
    )
    coefficients = scale * (
        eigvecs @ (eigvecs.T @ (within_scatter[:-1, -1] * scale) / eigvals)
    )

    adjusted = F.col("mean_label") - row_total(
        F.col(name) * slope for name, slope in zip(centered_cols, coefficients.tolist())
    )
    effect_exprs = {"adjusted": adjusted, "effect": adjusted - float(means[-1])}
    return group_stats_df.withColumns(effect_exprs).drop(*centered_cols)
