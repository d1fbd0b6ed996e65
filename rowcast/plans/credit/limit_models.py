"""Credit limit and default risk models. All models are fitted on the training split only."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.models.base import Model
from rowcast.models.boosting import BoostedFit, fit_boosted
from rowcast.models.linear import LinearModel, fit_linear, fit_group_effects
from rowcast.models.logistic import PROBABILITY, fit_logistic
from rowcast.models.store import load_model, publish_model, save_model
from rowcast.operators.prepare import (
    SPLIT_FLAG_COLUMN,
    column_means,
    fill_with_means,
    holdout_rows,
    training_rows,
)
from rowcast.plans.credit.accounts import (
    APPLICATION_KEY,
    CATEGORY_CODE_COLUMNS,
    DEFAULT_FLAG,
    FEATURES,
    KEY,
    LABEL,
    age_band,
    with_typed_features,
)
from rowcast.plans.credit.tables import SPLIT_TABLE
from rowcast.session import run_concurrently
from rowcast.sources.catalog import read_table

LINEAR_MODEL = "credit_limit_regressor"
BOOSTED_MODEL = "credit_limit_boosted"
PREDICTION = f"predicted_{LABEL}"


def impute_features(split_df: DataFrame) -> DataFrame:
    """Impute null features in all accounts with the means of the labelled training rows."""
    means = column_means(
        training_rows(split_df).filter(F.col(LABEL).isNotNull()), FEATURES
    )
    return fill_with_means(split_df, means).select(
        KEY, LABEL, SPLIT_FLAG_COLUMN, *FEATURES
    )


def fit_linear_limit_model(split_df: DataFrame) -> LinearModel:
    """Fit a least-squares regression of the limit on the 25 features, treating category codes as numeric."""
    return fit_linear(training_rows(split_df), LABEL, FEATURES)


def fit_boosted_limit_model(split_df: DataFrame) -> BoostedFit:
    """Fit boosted trees on the 25 features: four trees per round, up to 100 rounds, with early stopping."""
    return fit_boosted(training_rows(split_df), LABEL, FEATURES, KEY)


def fit_and_store_linear_model(spark: SparkSession, namespace: str) -> None:
    """Fit the linear model on the split table in ``namespace`` and save it to the same namespace."""
    split_df = read_table(spark, f"{namespace}.{SPLIT_TABLE}")
    save_model(spark, fit_linear_limit_model(split_df), f"{namespace}.{LINEAR_MODEL}")


def fit_and_predict_categorical(split_df: DataFrame, namespace: str) -> DataFrame:
    """Fit and publish both regressors with the codes and age band as nominal features, then score the holdout set."""
    spark = split_df.sparkSession
    banded_df = split_df.withColumn("age_group", age_band())
    train_df = training_rows(banded_df)
    fit_tasks = {
        "linear": lambda: fit_linear(
            train_df, LABEL, categorical=CATEGORY_CODE_COLUMNS, key=KEY
        ),
        "boosted": lambda: fit_boosted(
            train_df, LABEL, None, KEY, categorical=CATEGORY_CODE_COLUMNS
        ).model,
    }
    scored_df = holdout_rows(banded_df)
    for name, model in zip(fit_tasks, run_concurrently(spark, fit_tasks.values())):
        scored_df = publish_model(
            spark, model, f"{namespace}.categorical_{name}"
        ).score(scored_df, f"{name}_prediction")
    return scored_df.select(KEY, LABEL, *[f"{name}_prediction" for name in fit_tasks])


def estimate_branch_effects(split_df: DataFrame) -> DataFrame:
    """Estimate each branch's effect on an average account's limit with a fixed-effects (per-branch intercept) model."""
    effects_df = fit_group_effects(
        training_rows(split_df), LABEL, FEATURES, "branch_id"
    )
    return effects_df.withColumnsRenamed(
        {"mean_label": "mean_limit", "adjusted": "adjusted_limit"}
    )


def predict_held_out(model: Model, split_df: DataFrame) -> DataFrame:
    """Return the actual and predicted limit for each holdout account."""
    return model.predict(holdout_rows(split_df)).select(KEY, LABEL, PREDICTION)


def score_applications(raw_applications: DataFrame, model_name: str) -> DataFrame:
    """Predict a limit for each application using the model saved as ``model_name``.

    Redelivered applications are deduplicated after scoring, so only three numeric columns are shuffled.
    """
    model = load_model(raw_applications.sparkSession, model_name)
    scored_df = model.predict(with_typed_features(raw_applications))
    return scored_df.select(APPLICATION_KEY, "branch_id", PREDICTION).dropDuplicates(
        [APPLICATION_KEY]
    )


def predict_default_risk(split_df: DataFrame) -> DataFrame:
    """Predict each holdout account's probability of default using class-balanced logistic regression."""
    features = [LABEL, *[name for name in FEATURES if name != DEFAULT_FLAG]]
    scored_df = fit_logistic(training_rows(split_df), DEFAULT_FLAG, features).predict(
        holdout_rows(split_df)
    )
    return scored_df.select(
        KEY,
        DEFAULT_FLAG,
        PROBABILITY,
        F.col(f"predicted_{DEFAULT_FLAG}").alias("predicted_default"),
    )
