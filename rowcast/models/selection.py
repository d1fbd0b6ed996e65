"""Model selection and validation: cross-validation, forward feature selection and penalty tuning."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowcast.functions.arithmetic import row_total
from rowcast.functions.splits import fold_number
from rowcast.models.linear import fit_linear_from_moments, solve_least_squares
from rowcast.models.logistic import fit_logistic_path
from rowcast.models.metrics import balanced_log_loss, regression_metrics
from rowcast.operators.moments import PairMoments, collect_moments
from rowcast.operators.prepare import SPLIT_FLAG_COLUMN
from rowcast.operators.reshape import (
    lookup_by_column_no,
    unpivot_columns,
    with_placeholder_rows,
)
from rowcast.session import break_codegen_stage, create_local_df

R_SQUARED_TIE_TOLERANCE = 1e-9


def cross_validate_linear(
    df: DataFrame, label: str, features: Sequence[str], key: str, num_folds: int = 5
) -> DataFrame:
    """Run k-fold cross-validation of a linear regression and return metrics for each non-empty ``fold``.

    Takes two passes regardless of the number of folds. The first collects per-fold moments, which are
    summed to get each training set's moments. The second scores each row with the model that held it out.
    """
    fold = F.col("fold")
    labeled_df = df.filter(F.col(label).isNotNull())
    labeled_df = labeled_df.withColumn(
        "fold", F.coalesce(fold_number(F.col(key), num_folds), F.lit(0))
    )
    fold_moments = collect_moments(labeled_df, [*features, label], fold)
    empty_moments = PairMoments.empty(len(features) + 1)
    train_moments = [
        sum(
            (fold_moments[i] for i in range(num_folds) if i != test_fold), empty_moments
        )
        for test_fold in range(num_folds)
    ]
    models = [
        fit_linear_from_moments(moments, label, features) for moments in train_moments
    ]

    def lookup_by_fold(values: Sequence[float]) -> Column:
        return F.get(F.lit(np.array(values)), fold)

    means = zip(*[model.means for model in models])
    coefficients = zip(*[model.coefficients for model in models])
    centered_exprs = {
        name: F.coalesce(F.col(name) - lookup_by_fold(mean), F.lit(0.0))
        for name, mean in zip(features, means)
    }
    total_contribution = row_total(
        F.col(name) * lookup_by_fold(coefficient)
        for name, coefficient in zip(features, coefficients)
    )
    centered_df = break_codegen_stage(
        break_codegen_stage(labeled_df).withColumns(centered_exprs)
    )
    train_rows = lookup_by_fold(
        [moments.pairs[-1, -1] for moments in train_moments]
    ).cast("bigint")
    baseline = F.when(
        train_rows > 0, lookup_by_fold([model.baseline for model in models])
    )
    scored_df = centered_df.withColumn("_predicted", baseline + total_contribution)
    metrics = regression_metrics(F.col(label), F.col("_predicted"))
    return scored_df.groupBy(fold).agg(
        train_rows.alias("train_rows"), F.count("*").alias("test_rows"), *metrics
    )


def _r_squared(
    moments: PairMoments,
    center: np.ndarray,
    feature_indices: list[int],
    coefficients: np.ndarray,
) -> float | None:
    """Compute R-squared from ``moments`` for a model centered on ``center``, or None if the label has no variance."""
    total_sum_of_squares = moments.square[-1, -1]
    if total_sum_of_squares <= 0:
        return None
    indices = [*feature_indices, -1]
    weights = np.append(-coefficients, 1.0)
    return float(
        1
        - weights
        @ moments.scatter(center)[np.ix_(indices, indices)]
        @ weights
        / total_sum_of_squares
    )


def forward_selection(
    split_df: DataFrame, label: str, features: Sequence[str], min_gain: float = 0.001
) -> DataFrame:
    """Greedily add the feature that most improves training R-squared until the gain falls below ``min_gain``.

    A single pass collects the train and test moments, from which every candidate is fitted and evaluated.
    """
    features = sorted(features)
    split_moments = collect_moments(
        split_df.filter(F.col(label).isNotNull()),
        [*features, label],
        F.col(SPLIT_FLAG_COLUMN),
    )
    train_moments = split_moments[1]
    test_moments = split_moments[0]
    center = train_moments.column_means
    scatter = train_moments.scatter(center)

    def score_subset(moments: PairMoments, feature_indices: list[int]) -> float | None:
        return _r_squared(
            moments,
            center,
            feature_indices,
            solve_least_squares(scatter, feature_indices),
        )

    selected: list[int] = []
    steps, current_score = [], 0.0
    while candidates := [i for i in range(len(features)) if i not in selected]:
        scores = {
            i: score_subset(train_moments, [*selected, i]) or 0.0 for i in candidates
        }
        best_score = max(scores.values())
        if best_score - current_score < min_gain:
            break
        selected.append(
            next(
                i
                for i in candidates
                if scores[i] >= best_score - R_SQUARED_TIE_TOLERANCE
            )
        )
        current_score = scores[selected[-1]]
        steps.append(
            (
                len(selected),
                features[selected[-1]],
                current_score,
                score_subset(test_moments, selected),
            )
        )
    schema = (
        "step_no bigint, feature string, train_r_squared double, test_r_squared double"
    )
    return create_local_df(split_df.sparkSession, steps, schema)


def penalty_search(
    train: DataFrame,
    label: str,
    features: Sequence[str],
    validation_condition: Column,
    penalties: Sequence[float],
) -> DataFrame:
    """Fit a class-balanced logistic regression for each penalty and compare their validation losses.

    ``chosen`` marks the lowest validation loss, with ties broken in favor of the larger penalty.
    """
    scored_df = train.withColumn("_validates", validation_condition)
    is_validation = F.col("_validates")
    is_train = ~F.col("_validates")
    models = fit_logistic_path(scored_df.filter(is_train), label, features, penalties)
    trial_cols = [f"_log_odds_{i}" for i in range(len(models))]
    for model, trial_col in zip(models, trial_cols):
        scored_df = model.log_odds(scored_df, trial_col)

    log_odds_df = with_placeholder_rows(
        unpivot_columns(scored_df, trial_cols, "double", keep=[label, "_validates"]),
        trial_cols,
    )
    losses_df = log_odds_df.groupBy("column_no").agg(
        (F.col("column_no") + 1).cast("bigint").alias("trial"),
        lookup_by_column_no(np.array(penalties, dtype=float)).alias("penalty"),
        F.count_if(is_train).alias("fit_rows"),
        F.count_if(is_validation).alias("validation_rows"),
        balanced_log_loss(F.when(is_train, F.col(label)), F.col("value")).alias(
            "fit_loss"
        ),
        balanced_log_loss(F.when(is_validation, F.col(label)), F.col("value")).alias(
            "validation_loss"
        ),
    )
    rank_window = Window.orderBy(F.asc_nulls_last("validation_loss"), F.desc("penalty"))
    return (
        losses_df.drop("column_no")
        .withColumn("chosen", F.row_number().over(rank_window) == 1)
        .orderBy("trial")
    )
