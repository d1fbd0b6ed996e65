"""Predefined credit queries over a folder of Parquet tables.

Each query takes a SparkSession and the folder containing ``credit_accounts``, ``credit_applications`` and
``credit_scenarios``. Queries that save tables or models write them to a new scratch namespace.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowcast.models import metrics, selection
from rowcast.models.baselines import evaluate_mean_baselines
from rowcast.operators import audit, compare
from rowcast.operators.prepare import holdout_rows, training_rows, with_key_split
from rowcast.plans.credit import forecasts, limit_models
from rowcast.plans.credit.accounts import (
    BILL_COLUMNS,
    FEATURE_TYPES,
    FEATURES,
    KEY,
    LABEL,
    PAYMENT_COLUMNS,
    STRING_FEATURES,
    TOTAL_SOURCE_COLUMNS,
    age_band,
    split_accounts,
    cast_accounts,
)
from rowcast.plans.credit.limit_models import (
    BOOSTED_MODEL,
    LINEAR_MODEL,
    fit_boosted_limit_model,
    fit_linear_limit_model,
)
from rowcast.session import run_concurrently
from rowcast.sources import catalog
from rowcast.sources.parquet import read_source, get_source_path

ACCOUNTS = "credit_accounts"
APPLICATIONS = "credit_applications"
SCENARIOS = "credit_scenarios"


def _read_typed_accounts(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    return cast_accounts(read_source(spark, folder, ACCOUNTS), *keep)


def _split(spark: SparkSession, folder: str) -> DataFrame:
    return split_accounts(read_source(spark, folder, ACCOUNTS))


def _register_accounts_table(spark: SparkSession, folder: str) -> tuple[str, str]:
    """Register the accounts as a table that views can reference, and return its name and scratch namespace."""
    namespace = catalog.create_scratch_namespace(spark)
    catalog.register_table(
        spark, f"{namespace}.{ACCOUNTS}", get_source_path(folder, ACCOUNTS)
    )
    return f"{namespace}.{ACCOUNTS}", namespace


def scenario_table(spark: SparkSession, folder: str) -> DataFrame:
    """Apply each scenario to the holdout accounts, save the result and return the saved table."""
    holdout_df = holdout_rows(_split(spark, folder))
    scenarios_df = read_source(spark, folder, SCENARIOS)
    return forecasts.store_scenario_table(
        holdout_df, scenarios_df, catalog.create_scratch_namespace(spark)
    )


def cast_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count the values in each string column that become null when cast to a numeric type."""
    target_types = {name: FEATURE_TYPES[name] for name in STRING_FEATURES}
    return audit.audit_casts(read_source(spark, folder, ACCOUNTS), target_types)


def split_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the training and holdout splits on the limit and every feature."""
    return compare.split_balance(_split(spark, folder), [LABEL, *FEATURES])


def imputed_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return all accounts, with null features imputed from the training means."""
    return limit_models.impute_features(_split(spark, folder))


def baseline_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate two baselines on the holdout set: the overall mean limit and the mean by education and age band."""
    return evaluate_mean_baselines(
        _split(spark, folder), LABEL, [F.col("education_level"), age_band()]
    )


def categorical_regressors(spark: SparkSession, folder: str) -> DataFrame:
    """Return both regressors' holdout predictions, treating the codes and age band as nominal features."""
    return limit_models.fit_and_predict_categorical(
        _split(spark, folder), catalog.create_scratch_namespace(spark)
    )


def branch_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each branch's effect on the limit, controlling for account features."""
    return limit_models.estimate_branch_effects(
        with_key_split(_read_typed_accounts(spark, folder, "branch_id"), KEY)
    )


def linear_evaluation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the linear model's R-squared, MAE and RMSE on the holdout set."""
    split_df = _split(spark, folder)
    return metrics.evaluate_regressor(
        fit_linear_limit_model(split_df), holdout_rows(split_df)
    )


def boosting_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the boosted model's error curve, which is used for early stopping."""
    return fit_boosted_limit_model(_split(spark, folder)).history_table(spark)


def error_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Return the linear model's holdout error by age band, showing where it over- or underpredicts."""
    split_df = _split(spark, folder)
    errors_df = metrics.errors_by_segment(
        fit_linear_limit_model(split_df), holdout_rows(split_df), age_band()
    )
    return errors_df.withColumnsRenamed(
        {"segment": "age_group", "mean_label": "mean_limit"}
    )


def cross_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Run five-fold cross-validation of the linear model to show how its metrics vary with the split."""
    return selection.cross_validate_linear(
        _read_typed_accounts(spark, folder), LABEL, FEATURES, KEY
    )


def forward_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Run forward feature selection for the limit and return the selected features, most predictive first."""
    return selection.forward_selection(_split(spark, folder), LABEL, FEATURES)


def default_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each holdout account's probability of default."""
    return limit_models.predict_default_risk(_split(spark, folder))


def scenario_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how each scenario changes the linear and boosted models' predicted limits on the holdout set."""
    split_df = _split(spark, folder)
    linear_model, boosted_model = run_concurrently(
        spark,
        [
            lambda: fit_linear_limit_model(split_df),
            lambda: fit_boosted_limit_model(split_df).model,
        ],
    )
    scenarios_df = read_source(spark, folder, SCENARIOS)
    return forecasts.compute_scenario_impact(
        {"linear": linear_model, "boosted": boosted_model},
        holdout_rows(split_df),
        scenarios_df,
    )
