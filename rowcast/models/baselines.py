"""Segment-average baselines that a trained model should outperform."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcast.models.metrics import metrics_from_counts, regression_metrics
from rowcast.operators.lookup import lookup_join
from rowcast.operators.prepare import SPLIT_FLAG_COLUMN, holdout_rows, training_rows
from rowcast.operators.reshape import aggregate_columns
from rowcast.session import checkpoint


def _segment_key(segment_cols: Sequence[Column]) -> Column:
    """Combine the segment columns into one struct join key. Struct equality is null-safe for its fields."""
    return F.struct(
        *[
            column.alias(f"part_{position}")
            for position, column in enumerate(segment_cols)
        ]
    )


def evaluate_mean_baselines(
    split_df: DataFrame, label: str, segment_cols: Sequence[Column]
) -> DataFrame:
    """Return holdout regression metrics, with one row per ``model``: 'overall_mean' and 'segment_mean'.

    A segment with no training rows falls back to the overall mean. Segment values should be short codes.
    """
    labelled = split_df.filter(F.col(label).isNotNull())
    key = _segment_key(segment_cols)
    segments = training_rows(labelled).groupBy(key.alias("key"))
    segments = checkpoint(
        segments.agg(F.count("*").alias("frequency"), F.sum(label).alias("label_sum"))
    )
    segment_count, overall_mean = segments.agg(
        F.count("*"), F.sum("label_sum") / F.sum("frequency")
    ).first()

    segment_means = segments.select(
        "key",
        "frequency",
        (F.col("label_sum") / F.col("frequency")).alias("segment_mean"),
    )
    prediction_cols = {
        "overall_mean": F.lit(overall_mean),
        "segment_mean": F.coalesce("segment_mean", F.lit(overall_mean)),
    }
    predictions = lookup_join(
        holdout_rows(labelled), key, segment_means, segment_count
    ).withColumns(prediction_cols)
    metrics = [
        F.count("is_row").alias("test_rows"),
        *regression_metrics(F.col(label), F.col("value")),
    ]
    metrics_by_model = aggregate_columns(
        predictions, list(prediction_cols), *metrics, keep=[label]
    )
    return metrics_by_model.withColumnRenamed("column_name", "model")


def evaluate_rate_baseline(
    split_df: DataFrame, label: str, segment_cols: Sequence[Column]
) -> DataFrame:
    """Return holdout classification metrics, scoring each segment by its class-balanced positive rate in training.

    A segment without such a rate scores 0.5. All rows in a segment share a score, so the training and holdout
    counts are aggregated in one pass with no join.
    """
    is_train = F.col(SPLIT_FLAG_COLUMN)
    is_positive = F.col(label) == 1
    segments = split_df.groupBy(*segment_cols).agg(
        F.count_if(is_train).alias("train_rows"),
        F.count_if(is_train & is_positive).alias("train_positives"),
        F.count_if(~is_train & is_positive).alias("positives"),
        F.count_if(~is_train & ~is_positive).alias("negatives"),
    )
    segments = checkpoint(segments)
    segment_rate = F.try_divide("train_positives", "train_rows")
    overall_rate = F.lit(
        segments.agg(
            F.try_divide(F.sum("train_positives"), F.sum("train_rows"))
        ).first()[0]
    )
    positive_weight = segment_rate * (1 - overall_rate)
    negative_weight = overall_rate * (1 - segment_rate)
    score = F.coalesce(
        F.try_divide(positive_weight, positive_weight + negative_weight), F.lit(0.5)
    )
    by_score = segments.groupBy(score.alias("score"))
    return metrics_from_counts(
        by_score.agg(*[F.sum(name).alias(name) for name in ("positives", "negatives")])
    )
