"""Evaluation metrics for regressors and classifiers. All metrics are exact, and null where undefined."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rowcast.functions.arithmetic import percentage
from rowcast.functions.labels import DEFAULT_THRESHOLD
from rowcast.functions.statistics import has_multiple_values
from rowcast.models.base import Model
from rowcast.operators.quantiles import tile_profile
from rowcast.operators.reshape import (
    with_column_names,
    unpivot_columns,
    with_placeholder_rows,
)
from rowcast.operators.running import running_totals
from rowcast.session import checkpoint


def regression_metrics(actual: Column, predicted: Column) -> list[Column]:
    """Return aggregate expressions for ``r_squared`` (4 decimal places), ``mae`` and ``rmse`` (2 decimal places)."""
    error = predicted - actual
    mean_squared_error = F.avg(error * error)
    r_squared = F.when(
        has_multiple_values(actual),
        1 - F.try_divide(mean_squared_error, F.var_pop(actual)),
    )
    return [
        F.round(r_squared, 4).alias("r_squared"),
        F.round(F.avg(F.abs(error)), 2).alias("mae"),
        F.round(F.sqrt(mean_squared_error), 2).alias("rmse"),
    ]


def evaluate_regressor(model: Model, test: DataFrame) -> DataFrame:
    """Return one row with ``test_rows`` and the regression metrics, computed over the labeled test rows."""
    scored_df = model.score(test.filter(F.col(model.label).isNotNull()), "_predicted")
    return scored_df.agg(
        F.count("*").alias("test_rows"),
        *regression_metrics(F.col(model.label), F.col("_predicted")),
    )


def errors_by_segment(
    model: Model, test: DataFrame, segment: Column, overall_name: str = "all"
) -> DataFrame:
    """Return unrounded ``bias``, ``mae`` and ``rmse`` per ``segment``, plus an overall row."""
    scored_df = model.score(test.filter(F.col(model.label).isNotNull()), "_predicted")
    error = F.col("_predicted") - F.col(model.label)
    # A null-label placeholder row affects no metric, but makes the rollup emit the overall row on empty input.
    placeholder_df = test.sparkSession.range(1, numPartitions=1).select()
    segmented_df = scored_df.withColumn("_segment", segment).unionByName(
        placeholder_df, allowMissingColumns=True
    )
    metrics_df = segmented_df.rollup("_segment").agg(
        F.grouping("_segment").alias("_is_overall"),
        F.when(F.grouping("_segment") == 1, overall_name)
        .otherwise(F.col("_segment"))
        .alias("segment"),
        F.count(model.label).alias("test_rows"),
        F.avg(model.label).alias("mean_label"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
    )
    return metrics_df.filter("test_rows > 0 OR _is_overall = 1").drop(
        "_segment", "_is_overall"
    )


def _class_counts(label: str) -> list[Column]:
    return [
        F.count_if(F.col(label) == 1).alias("positives"),
        F.count_if(F.col(label) == 0).alias("negatives"),
    ]


def _sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def _roc_auc() -> Column:
    """Return ROC AUC as the fraction of correctly ranked positive-negative pairs, with ties counting as half.

    Aggregates over distinct scores using a cumulative count of negatives, so pairs are never materialized.
    """
    concordant_pairs = F.sum(
        F.col("positives") * (F.col("negatives_before") + F.col("negatives") / 2)
    )
    return F.try_divide(
        concordant_pairs, F.sum("positives").cast("double") * F.sum("negatives")
    )


def metrics_from_counts(
    counts_df: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute one row of classifier metrics from the ``positives`` and ``negatives`` at each distinct ``score``.

    Precision, recall and F1 refer to the positive class, which is predicted at or above the threshold.
    """
    is_predicted_positive = F.col("score") >= threshold
    positives = _sum_or_zero("positives")
    negatives = _sum_or_zero("negatives")
    tp = _sum_or_zero(F.when(is_predicted_positive, F.col("positives")))
    fp = _sum_or_zero(F.when(is_predicted_positive, F.col("negatives")))
    metrics = {
        "roc_auc": _roc_auc(),
        "accuracy": F.try_divide(tp + negatives - fp, positives + negatives),
        "precision": F.try_divide(tp, tp + fp),
        "recall": F.try_divide(tp, positives),
        "f1_score": F.when(tp > 0, F.try_divide(2 * tp, tp + fp + positives)),
    }
    return running_totals(checkpoint(counts_df), ["negatives"], ["score"]).agg(
        (positives + negatives).alias("test_rows"),
        positives.alias("test_positives"),
        *[F.round(metric, 4).alias(name) for name, metric in metrics.items()],
    )


def classifier_metrics(
    scored_df: DataFrame, label: str, score: str, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return one row with ``test_rows``, ``test_positives``, ROC AUC, accuracy, precision, recall and F1."""
    return metrics_from_counts(
        scored_df.groupBy(F.col(score).alias("score")).agg(*_class_counts(label)),
        threshold,
    )


def evaluate_classifier(
    model: Model, test: DataFrame, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Score the test set and compute ``classifier_metrics`` from the predicted probabilities."""
    return classifier_metrics(
        model.score(test, "_probability"), model.label, "_probability", threshold
    )


def feature_auc(df: DataFrame, label: str, features: Sequence[str]) -> DataFrame:
    """Return each feature's univariate ROC AUC over its non-null rows, keyed by ``column_name``."""
    unpivoted_df = unpivot_columns(df, features, "double", keep=[label]).filter(
        F.col("value").isNotNull()
    )
    counts_df = checkpoint(
        unpivoted_df.groupBy("column_no", "value").agg(*_class_counts(label))
    )
    cumulative_df = with_placeholder_rows(
        running_totals(counts_df, ["negatives"], ["value"], ["column_no"]), features
    )
    auc_df = cumulative_df.groupBy("column_no").agg(
        _sum_or_zero("positives").alias("positives"),
        _sum_or_zero("negatives").alias("negatives"),
        _roc_auc().alias("roc_auc"),
    )
    return with_column_names(auc_df, features)


def threshold_sweep(scored_df: DataFrame, label: str, probability: str) -> DataFrame:
    """Return confusion counts, precision, recall and false positive rate for each ``threshold_pct`` from 0 to 100."""
    # Floating-point multiplication can round across a threshold, so compare against the nearest one directly.
    nearest_pct = F.rint(F.col(probability) * 100).cast("bigint")
    floor_pct = nearest_pct - (F.col(probability) < nearest_pct / 100).cast("bigint")
    thresholds_df = scored_df.sparkSession.range(101, numPartitions=1).toDF(
        "threshold_pct"
    )
    counts_df = (
        scored_df.select(floor_pct.alias("threshold_pct"), label)
        .unionByName(thresholds_df, allowMissingColumns=True)
        .groupBy("threshold_pct")
        .agg(*_class_counts(label))
    )
    cumulative_window = Window.orderBy(F.desc("threshold_pct"))
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    confusion_df = counts_df.select(
        "threshold_pct",
        F.sum("positives").over(full_window).alias("positives"),
        F.sum("negatives").over(full_window).alias("negatives"),
        F.sum("positives").over(cumulative_window).alias("true_positives"),
        F.sum("negatives").over(cumulative_window).alias("false_positives"),
    )
    tp = F.col("true_positives")
    fp = F.col("false_positives")
    rates = {
        "precision": F.try_divide(tp, tp + fp),
        "recall": F.try_divide(tp, F.col("positives")),
        "false_positive_rate": F.try_divide(fp, F.col("negatives")),
    }
    return confusion_df.withColumns(rates).orderBy("threshold_pct")


def lift_table(
    scored_df: DataFrame, label: str, probability: str, key: str, num_tiles: int = 10
) -> DataFrame:
    """Return lift and cumulative percentage of positives for equal-count tiles, by descending probability.

    Ties are broken by ``key`` (nulls last) and then by label.
    """
    sortable_df = scored_df.withColumns(
        {"_risk_order": -F.col(probability), "_no_key": F.col(key).isNull()}
    )
    profile_df = tile_profile(
        sortable_df,
        ["_risk_order"],
        num_tiles,
        ["_no_key", key, label],
        measures=[label, probability],
    )
    counts_df = profile_df.select(
        "tile",
        F.col("rows").alias("total"),
        F.rint(f"{label}_sum").cast("bigint").alias("positives"),
        # Clamp the mean to the tile's range so that rounding error cannot make it increase from tile to tile.
        F.greatest(
            F.least(f"{probability}_mean", -F.col("min_value")), -F.col("max_value")
        ).alias("mean_probability"),
    )
    cumulative_window = Window.orderBy("tile")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_positives = F.sum("positives").over(full_window)
    overall_rate = total_positives / F.sum("total").over(full_window)
    return counts_df.withColumns(
        {
            "lift": F.try_divide(F.col("positives") / F.col("total"), overall_rate),
            "captured_pct": percentage(
                F.sum("positives").over(cumulative_window), total_positives
            ),
        }
    ).orderBy("tile")


def balanced_log_loss(label: Column, log_odds: Column) -> Column:
    """Return an aggregate that averages the two classes' mean log losses, without overflow at extreme log-odds."""
    negative_margin = F.when(label == 1, -log_odds).otherwise(log_odds)
    loss = F.greatest(negative_margin, F.lit(0.0)) + F.log1p(
        F.exp(-F.abs(negative_margin))
    )
    return (F.avg(F.when(label == 1, loss)) + F.avg(F.when(label == 0, loss))) / 2
