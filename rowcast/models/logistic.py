"""Logistic regression on raw numeric and categorical features, with balanced class weights."""

from __future__ import annotations

import math
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import Literal, get_args

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rowcast.functions.arithmetic import row_total
from rowcast.functions.labels import DEFAULT_THRESHOLD, map_value_to_label
from rowcast.models.base import CONTRIBUTIONS_COLUMN, Model
from rowcast.models.categories import Categories, read_categories
from rowcast.models.encoding import FeatureEncoding, fit_encoding
from rowcast.session import (
    limit_partitions,
    create_local_df,
    run_concurrently,
    temporary_folder,
)

PROBABILITY = "probability"

# Minimal L2 penalty that keeps coefficients unique, and finite when all rows of a category have the same label.
SLIGHT_PENALTY = 1e-5

# Both solvers minimize the same strictly convex loss until probabilities are within about 1e-5 of the optimum.
# Newton's method takes about six passes versus hundreds for L-BFGS, but its cost is quadratic in the vector size.
Solver = Literal["newton", "lbfgs"]
NEWTON_MAX_SLOTS = 512
NEWTON_STEPS = 30
NEWTON_TOLERANCE = 1e-3
GRADIENT_STEPS = 5_000
GRADIENT_TOLERANCE = 1e-12


class ConvergenceError(RuntimeError):
    """Raised when a solver reaches its iteration limit, so that an unconverged model is never returned or saved."""


@dataclass(frozen=True)
class LogisticModel(Model):
    """Binary classifier whose log-odds of label 1 are the mean training log-odds plus per-feature contributions.

    A numeric feature contributes its coefficient times its mean-centered value. A categorical feature
    contributes its category's coefficient (0 if unseen) minus that coefficient's mean over the training rows.
    """

    TABLE_SCHEMA = "term string, feature_no int, feature string, mean double, value double, category string, frequency bigint"

    label: str
    baseline: float
    means: Mapping[str, float]
    """Mean of each numeric feature and mean coefficient of each categorical feature, in feature order."""
    number_coefficients: Mapping[str, float]
    category_coefficients: Categories
    train_rows: int

    @property
    def is_constant(self) -> bool:
        return (
            not any(self.number_coefficients.values())
            and self.category_coefficients.all_zero
        )

    @property
    def features(self) -> list[str]:
        """Feature names, numeric first and then categorical."""
        return list(self.means)

    def _with_contributions(self, df: DataFrame) -> tuple[DataFrame, list[Column]]:
        cat_cols = self.category_coefficients.features
        term_cols = [f"_term_{i}" for i in range(len(cat_cols))]
        numeric_contributions = [
            F.coalesce((F.col(name) - self.means[name]) * coefficient, F.lit(0.0))
            for name, coefficient in self.number_coefficients.items()
        ]
        cat_contributions = [
            F.coalesce(term, F.lit(0.0)) - self.means[name]
            for name, term in zip(cat_cols, term_cols)
        ]
        return (
            self.category_coefficients.attach(df, term_cols),
            numeric_contributions + cat_contributions,
        )

    def log_odds(self, df: DataFrame, output: str) -> DataFrame:
        """Add the log-odds of label 1 as the ``output`` column."""
        joined_df, contributions = self._with_contributions(df)
        return joined_df.select(
            *df.columns, (row_total(contributions) + self.baseline).alias(output)
        )

    def score(self, df: DataFrame, output: str = PROBABILITY) -> DataFrame:
        return self.log_odds(df, output).withColumn(
            output, 1 / (1 + F.exp(-F.col(output)))
        )

    def predict(self, df: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
        """Add ``probability`` and ``predicted_<label>``, which is 1 at or above the threshold."""
        return self.score(df).withColumn(
            f"predicted_{self.label}", (F.col(PROBABILITY) >= threshold).cast("bigint")
        )

    def explain(self, df: DataFrame) -> DataFrame:
        joined_df, contributions = self._with_contributions(df)
        return joined_df.select(
            *df.columns, F.array(*contributions).alias(CONTRIBUTIONS_COLUMN)
        )

    def to_table(self, spark: SparkSession) -> DataFrame:
        rows = [
            ("baseline", None, self.label, None, self.baseline, None, self.train_rows)
        ]
        for i, (name, mean) in enumerate(self.means.items()):
            term_type = "number" if name in self.number_coefficients else "text"
            rows.append(
                (
                    term_type,
                    i,
                    name,
                    mean,
                    self.number_coefficients.get(name),
                    None,
                    None,
                )
            )
        categories_df = self.category_coefficients.to_table(spark).withColumn(
            "term", F.lit("category")
        )
        features_df = create_local_df(spark, rows, self.TABLE_SCHEMA).coalesce(1)
        return features_df.unionByName(categories_df, allowMissingColumns=True)

    @classmethod
    def from_table(cls, table: DataFrame) -> LogisticModel:
        is_category = F.col("term") == "category"
        rows = table.filter(~is_category).collect()
        baseline_row = next(row for row in rows if row.term == "baseline")
        feature_rows = sorted(
            (row for row in rows if row.term != "baseline"),
            key=lambda row: row.feature_no,
        )
        return cls(
            baseline_row.feature,
            baseline_row.value,
            {row.feature: row.mean for row in feature_rows},
            {row.feature: row.value for row in feature_rows if row.term == "number"},
            read_categories(
                table.filter(is_category),
                [row.feature for row in feature_rows if row.term == "text"],
            ),
            baseline_row.frequency,
        )


def class_weights(train: DataFrame, label: str) -> DataFrame:
    """Return ``train_rows`` and a ``weight`` for labels 0 and 1, such that both classes have equal total weight."""
    counts_df = (
        train.filter(F.col(label).isin(0, 1))
        .groupBy(label)
        .agg(F.count("*").alias("train_rows"))
    )
    return counts_df.withColumn(
        "weight", F.avg("train_rows").over(Window.partitionBy()) / F.col("train_rows")
    )


def fit_logistic(
    train: DataFrame,
    label: str,
    features: Sequence[str],
    categorical: Sequence[str] = (),
    balance: bool = True,
    penalty: float = SLIGHT_PENALTY,
    solver: Solver | None = None,
) -> LogisticModel:
    """Fit an L2-regularized logistic regression on the rows whose label is 0 or 1.

    Minimizes the mean loss plus ``penalty / 2`` times the sum of squared standardized coefficients. The default
    penalty is negligible. ``solver`` affects the cost but not the result, and defaults to the cheaper one for
    the feature vector size. Raises ``ConvergenceError`` if the fit does not converge.
    """
    return fit_logistic_path(
        train, label, features, [penalty], categorical, balance, solver
    )[0]


def fit_logistic_path(
    train: DataFrame,
    label: str,
    features: Sequence[str],
    penalties: Sequence[float],
    categorical: Sequence[str] = (),
    balance: bool = True,
    solver: Solver | None = None,
) -> list[LogisticModel]:
    """Fit one model per penalty. The data is encoded once and the fits run concurrently."""
    if solver not in (None, *get_args(Solver)):
        raise ValueError(f"solver must be one of {get_args(Solver)}")
    spark = train.sparkSession
    train = train.filter(F.col(label).isin(0, 1)).select(
        F.col(label).cast("int"), *features
    )
    encoding, class_counts = _fit_encoding_and_count_classes(
        train, label, features, categorical
    )
    weights = {
        value: encoding.rows / (len(class_counts) * count) if balance else 1.0
        for value, count in class_counts.items()
    }
    if len(class_counts) < 2 or not encoding.scales.any():
        warnings.warn(
            f"{label} or every feature is constant in training; the model is too",
            stacklevel=2,
        )
        weighted_counts = {0: 0.0, 1: 0.0} | {
            value: count * weights[value] for value, count in class_counts.items()
        }
        smoothed_log_odds = math.log(
            (weighted_counts[1] + 0.5) / (weighted_counts[0] + 0.5)
        )
        return [_build_model(label, encoding, smoothed_log_odds, 0.0)] * len(penalties)

    target = F.col(label).cast("double").alias("label")
    weight = map_value_to_label(F.col(label), weights).alias("weight")
    with temporary_folder(spark) as temp_dir:
        examples = limit_partitions(
            encoding.write_vectors(train, f"{temp_dir}/vectors", target, weight)
        )
        solve = partial(
            _fit_coefficients,
            examples,
            int(np.count_nonzero(encoding.scales)),
            encoding.rows,
            solver,
        )
        solutions = run_concurrently(
            spark, [partial(solve, penalty) for penalty in penalties]
        )
    return [_build_model(label, encoding, *solution) for solution in solutions]


def _fit_encoding_and_count_classes(
    train: DataFrame, label: str, features: Sequence[str], categorical: Sequence[str]
) -> tuple[FeatureEncoding, dict[int, int]]:
    """Return the feature encoding and class counts. The label is aggregated as a numeric feature to save a pass."""
    encoding = fit_encoding(train, [*features, label], categorical)
    means = dict(encoding.means)
    deviations = dict(encoding.deviations)
    positives = round(means.pop(label) * encoding.rows)
    del deviations[label]
    class_counts = {
        value: count
        for value, count in enumerate([encoding.rows - positives, positives])
        if count
    }
    return replace(encoding, means=means, deviations=deviations), class_counts


def _fit_coefficients(
    examples: DataFrame,
    slots: int,
    total_weight: float,
    solver: Solver | None,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the intercept and standardized coefficients from the first solver that converges."""

    def fit_newton() -> GeneralizedLinearRegressionModel | None:
        model = GeneralizedLinearRegression(
            family="binomial",
            weightCol="weight",
            fitIntercept=False,
            maxIter=NEWTON_STEPS,
            tol=NEWTON_TOLERANCE,
        ).fit(
            examples.unionByName(
                _build_penalty_rows(
                    examples.sparkSession, slots, penalty * total_weight
                )
            )
        )
        return model if model.summary.numIterations < NEWTON_STEPS else None

    def fit_lbfgs() -> LogisticRegressionModel | None:
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=penalty,
            standardization=False,
            aggregationDepth=3,
        )
        model = (
            estimator.setMaxIter(GRADIENT_STEPS)
            .setTol(GRADIENT_TOLERANCE)
            .fit(examples)
        )
        return model if model.summary.totalIterations < GRADIENT_STEPS else None

    default_solvers = (
        [fit_newton, fit_lbfgs] if slots <= NEWTON_MAX_SLOTS else [fit_lbfgs]
    )
    for fit_fn in {"newton": [fit_newton], "lbfgs": [fit_lbfgs], None: default_solvers}[
        solver
    ]:
        if model := fit_fn():
            coefficients = model.coefficients.toArray()
            return model.intercept + float(coefficients[0]), coefficients[1:]
    raise ConvergenceError(
        f"the logistic fit ran out of steps; try a penalty above {penalty}"
    )


def _build_penalty_rows(spark: SparkSession, slots: int, strength: float) -> DataFrame:
    """Build one pseudo-observation per vector slot, with loss ``strength / 2`` times its squared coefficient.

    MLlib's Newton solver rescales its own penalty on every iteration, so the penalty is applied through data
    augmentation instead (Greenland and Christensen, 2001). Near log-odds z = 0, the loss for label 0.5 grows
    by z**2 / 8.
    """
    epsilon = 1e-4
    vector = F.array_insert(
        F.array_repeat(F.lit(0.0), slots), F.col("id").cast("int") + 2, F.lit(epsilon)
    )
    return spark.range(slots, numPartitions=1).select(
        array_to_vector(vector).alias("features"),
        F.lit(0.5).alias("label"),
        F.lit(4 * strength / epsilon**2).alias("weight"),
    )


def _build_model(
    label: str,
    encoding: FeatureEncoding,
    intercept: float,
    std_coefficients: np.ndarray | float,
) -> LogisticModel:
    """Build a model from standardized coefficients, rescaled to original units and centered on the training means."""
    coefficients = encoding.scales.copy()
    coefficients[encoding.scales > 0] *= std_coefficients
    numeric_coefficients, cat_coefficients = np.split(
        coefficients, [len(encoding.means)]
    )

    cat_cols = encoding.categories.features
    cardinalities = encoding.categories.sizes
    weighted_blocks = np.split(
        cat_coefficients * encoding.category_shares, np.cumsum(cardinalities, dtype=int)
    )
    mean_coefficients = {
        name: float(block.sum()) for name, block in zip(cat_cols, weighted_blocks)
    }
    return LogisticModel(
        label,
        intercept + sum(mean_coefficients.values()),
        {**encoding.means, **mean_coefficients},
        dict(zip(encoding.means, numeric_coefficients.tolist())),
        encoding.categories.revalued(cat_coefficients),
        encoding.rows,
    )
