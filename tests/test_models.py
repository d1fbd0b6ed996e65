"""Tests for the generic models and metrics on small synthetic datasets."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from rowcast.models import logistic, metrics
from rowcast.models.categories import (
    MAX_INLINE_BYTES,
    InlineCategories,
    DataFrameCategories,
)
from rowcast.models.encoding import fit_encoding
from rowcast.models.linear import fit_linear, fit_group_effects
from rowcast.models.logistic import class_weights, fit_logistic
from rowcast.operators.running import LARGE_GROUP_ROWS
from rowcast.session import create_local_df, get_shared_folder
from rowcast.sources.catalog import replace_table
from rowcast.sources.files import list_names
from tests.support import assert_same_rows


def uniform_noise(seed):
    return F.pmod(F.xxhash64("id", F.lit(seed)), 10_000) / 10_000


def test_least_squares_matches_mllib(spark):
    df = spark.range(500).select(
        uniform_noise(1).alias("a"),
        (1e6 * uniform_noise(2)).alias("b"),
        (uniform_noise(1) + uniform_noise(3)).alias("y"),
    )
    assembled_df = VectorAssembler(
        inputCols=["a", "b"], outputCol="features"
    ).transform(df)
    expected = LinearRegression(labelCol="y").fit(assembled_df)
    np.testing.assert_allclose(
        fit_linear(df, "y", ["a", "b"]).coefficients, expected.coefficients, rtol=1e-8
    )


def test_least_squares_handles_collinear_constant_and_null_features(spark):
    features = {
        "a": uniform_noise(1),
        "b": uniform_noise(2),
        "total": uniform_noise(1) + uniform_noise(2),
        "same": F.lit(0.1),
        "none": F.lit(None),
    }
    df = spark.range(200).withColumns(
        {**features, "y": 3 + 2 * uniform_noise(1) - uniform_noise(2)}
    )
    predictions = fit_linear(df, "y", list(features)).predict(df).toPandas()
    np.testing.assert_allclose(predictions.predicted_y, predictions.y)


def test_regression_rejects_string_label(spark):
    with pytest.raises(ValueError, match="convert code"):
        fit_linear(spark.range(3).withColumn("code", F.lit("1")), "code")


def test_too_many_categories_raise_before_collect(spark, monkeypatch):
    monkeypatch.setattr("rowcast.models.encoding.MAX_CATEGORIES", 599)
    df = spark.range(600).select(
        F.col("id").cast("string").alias("remark"), (F.col("id") % 2).alias("y")
    )
    for fit in (fit_logistic, fit_linear):
        with pytest.raises(ValueError, match="coarsen remark, which has 600"):
            fit(df, "y", ["remark"])


def test_group_intercepts_absorb_feature_constant_within_groups(spark):
    shop = F.col("id") % 5
    df = spark.range(500).select(
        shop.alias("shop"), (shop / 3).alias("size"), uniform_noise(1).alias("a")
    )
    effects_df = fit_group_effects(
        df.withColumn("y", 10 * F.col("shop") + 2 * F.col("a")),
        "y",
        ["size", "a"],
        "shop",
    )
    assert [
        row.effect for row in effects_df.orderBy("shop").collect()
    ] == pytest.approx([-20, -10, 0, 10, 20], abs=1e-9)


@pytest.mark.parametrize(
    ("max_listed", "form"), [(100, InlineCategories), (2, DataFrameCategories)]
)
def test_encoding_is_fit_on_training_rows_only(spark, max_listed, form):
    schema = "id int, amount double, plan string, code int"
    train_df = create_local_df(
        spark, [(1, 1.0, "b", 7), (2, 3.0, None, 7), (3, None, "B", 10)], schema
    )
    encoding = fit_encoding(
        train_df,
        ["amount", "plan", "code"],
        categorical=["code"],
        max_listed=max_listed,
    )
    assert isinstance(encoding.categories, form)
    encoded_df = encoding.encode(
        train_df.union(create_local_df(spark, [(4, 99.0, "unseen", None)], schema))
    )
    assert [row.features for row in encoded_df.orderBy("id").collect()] == [
        [1, 0, 0, 1, 0, 1],
        [3, 1, 0, 0, 0, 1],
        [2, 0, 1, 0, 1, 0],
        [99, 0, 0, 0, 0, 0],
    ]


def test_oversized_categories_are_encoded_by_join_without_truncation(spark):
    df = create_local_df(
        spark, [("x" * MAX_INLINE_BYTES + suffix,) for suffix in "ab"], "remark string"
    )
    encoding = fit_encoding(df, ["remark"])
    assert isinstance(encoding.categories, DataFrameCategories)
    assert [
        row.features for row in encoding.encode(df).orderBy("remark").collect()
    ] == [[1, 0], [0, 1]]


def test_class_weights_balance_the_labels(spark):
    labels_df = create_local_df(spark, [(1,), (0,), (0,), (0,), (None,)], "y bigint")
    assert_same_rows(
        class_weights(labels_df, "y").collect(), [(0, 3, 2 / 3), (1, 1, 2.0)]
    )


@pytest.mark.parametrize(
    ("balance", "expected"), [(False, [0.1, 0.4]), (True, [0.25, 2 / 3])]
)
def test_single_categorical_feature_predicts_weighted_rate_per_level(
    spark, balance, expected
):
    plan = F.col("id") % 2
    df = spark.range(200).select(
        plan.alias("plan"),
        F.lit("same").alias("constant"),
        (F.col("id") < 20 + 60 * plan).cast("int").alias("y"),
    )
    model = fit_logistic(
        df, "y", ["plan", "constant"], categorical=["plan"], balance=balance
    )
    rates = (
        model.predict(df).groupBy("plan").avg("probability").orderBy("plan").collect()
    )
    assert [rate for _, rate in rates] == pytest.approx(expected, abs=1e-4)


def test_separable_labels_give_finite_confident_scores(spark):
    df = spark.range(100).withColumn("y", (F.col("id") >= 60).cast("int"))
    model = fit_logistic(df, "y", ["id"])
    outliers_df = create_local_df(
        spark, [(-(10**15), 0), (10**15, 1)], "id bigint, y int"
    )
    assert model.predict(df.union(outliers_df)).where("NOT predicted_y <=> y").isEmpty()


def test_falls_back_to_lbfgs_when_newton_does_not_converge(spark, monkeypatch):
    df = spark.range(400).select(
        uniform_noise(1).alias("a"),
        (uniform_noise(2) < uniform_noise(1) / 2).cast("int").alias("y"),
    )
    expected = fit_logistic(df, "y", ["a"], penalty=0.05)
    monkeypatch.setattr(logistic, "NEWTON_STEPS", 1)
    model = fit_logistic(df, "y", ["a"], penalty=0.05)
    assert model.baseline == pytest.approx(expected.baseline, abs=1e-4)
    assert model.number_coefficients == pytest.approx(
        expected.number_coefficients, abs=1e-4
    )


@pytest.mark.parametrize("solver", ["newton", "lbfgs", None])
def test_non_convergence_raises_and_leaves_no_temp_files(spark, monkeypatch, solver):
    df = spark.range(400).select(
        uniform_noise(1).alias("a"),
        (uniform_noise(2) < uniform_noise(1) / 2).cast("int").alias("y"),
    )
    files_before = list_names(spark, get_shared_folder(spark))
    monkeypatch.setattr(logistic, "NEWTON_STEPS", 1)
    monkeypatch.setattr(logistic, "GRADIENT_STEPS", 2)
    with pytest.raises(logistic.ConvergenceError):
        fit_logistic(df, "y", ["a"], solver=solver)
    assert list_names(spark, get_shared_folder(spark)) == files_before


@pytest.mark.parametrize("labels", [[], [1, 1, 1]])
def test_missing_class_warns_and_returns_constant_model(spark, labels):
    schema = "plan string, fee double, y int"
    with pytest.warns(UserWarning, match="constant"):
        model = fit_logistic(
            create_local_df(spark, [("a", 1.0, label) for label in labels], schema),
            "y",
            ["plan", "fee"],
        )
    probability = (
        model.predict(create_local_df(spark, [("b", None, 0)], schema))
        .first()
        .probability
    )
    assert probability == pytest.approx(0.875 if labels else 0.5)


@pytest.fixture(scope="module")
def steps(spark):
    label = F.when((uniform_noise(1) < 0.5) & (uniform_noise(2) < 0.5), 10.0).otherwise(
        0.0
    )
    return spark.range(2_000).withColumns(
        {"a": uniform_noise(1), "b": uniform_noise(2), "idle": F.lit(1.0), "y": label}
    )


def test_regression_metrics(spark):
    def compute_metrics(rows):
        predictions_df = create_local_df(spark, rows, "y double, predicted double")
        return predictions_df.agg(
            *metrics.regression_metrics(F.col("y"), F.col("predicted"))
        ).first()

    assert compute_metrics([(1.0, 1.0), (2.0, 2.0), (3.0, 5.0)]) == (-1.0, 0.67, 1.15)
    assert compute_metrics([(0.1, 1.1)] * 3) == (None, 1.0, 1.0)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        (
            [(1, 0.9), (1, 0.5), (0, 0.5), (0, 0.1)],
            (4, 2, 0.875, 0.75, 0.6667, 1.0, 0.8),
        ),
        ([(0, 0.1), (0, 0.2)], (2, 0, None, 1.0, None, None, None)),
        ([], (0, 0, None, None, None, None, None)),
    ],
)
def test_classifier_metrics(spark, rows, expected):
    assert (
        metrics.classifier_metrics(
            create_local_df(spark, rows, "y int, score double"), "y", "score"
        ).first()
        == expected
    )


def test_auc_matches_mllib_on_high_cardinality_skewed_scores(spark, many_tasks):
    score = F.when(F.col("id") % 3 == 0, 0.5).otherwise(
        uniform_noise(1) + F.col("id") / 1e10
    )
    df = spark.range(2 * LARGE_GROUP_ROWS).select(
        score.alias("score"), (uniform_noise(2) < score).cast("double").alias("y")
    )
    expected = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="y", numBins=0
    ).evaluate(df)
    assert metrics.feature_auc(df, "y", ["score"]).first().roc_auc == pytest.approx(
        expected, abs=1e-9
    )


def test_threshold_sweep_flags_scores_at_threshold_but_not_just_below(spark):
    at_threshold = [(1, step / 100) for step in range(101)]
    below_threshold = [(0, math.nextafter(step / 100, 0)) for step in range(1, 101)]
    sweep = metrics.threshold_sweep(
        create_local_df(spark, at_threshold + below_threshold, "y int, score double"),
        "y",
        "score",
    ).collect()
    assert [(row.true_positives, row.false_positives) for row in sweep] == [
        (101 - n, 100 - n) for n in range(101)
    ]
