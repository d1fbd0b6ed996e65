"""What-if forecasts of credit limits under changes to bills, payments, payment statuses or ages."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.models.base import Model
from rowcast.models.explain import with_top_reasons
from rowcast.operators.prepare import with_totals
from rowcast.operators.scenarios import apply_scenarios, scale_by_factor, apply_shift
from rowcast.plans.credit.accounts import (
    BILL_COLUMNS,
    KEY,
    PAYMENT_COLUMNS,
    PAY_STATUS_COLUMNS,
    TOTAL_SOURCE_COLUMNS,
)
from rowcast.sources.catalog import create_namespace, replace_table

SCENARIO_TABLE = "credit_scenario_accounts"

# A forecast within this tolerance of the base prediction counts as unchanged.
MIN_LIMIT_CHANGE = 0.01


def build_scenario_accounts(
    accounts_df: DataFrame, scenarios_df: DataFrame
) -> DataFrame:
    """Apply every scenario to every typed account and recompute the six-month totals."""
    adjustments = {
        **{name: scale_by_factor(name, "bill_factor") for name in BILL_COLUMNS},
        **{name: scale_by_factor(name, "payment_factor") for name in PAYMENT_COLUMNS},
        **{name: apply_shift(name, "status_shift") for name in PAY_STATUS_COLUMNS},
        "age": apply_shift("age", "age_shift"),
    }
    return with_totals(
        apply_scenarios(accounts_df, scenarios_df, adjustments), TOTAL_SOURCE_COLUMNS
    )


def store_scenario_table(
    accounts_df: DataFrame, scenarios_df: DataFrame, namespace: str
) -> DataFrame:
    """Overwrite the table of scenario-adjusted accounts."""
    create_namespace(accounts_df.sparkSession, namespace)
    return replace_table(
        build_scenario_accounts(accounts_df, scenarios_df),
        f"{namespace}.{SCENARIO_TABLE}",
    )


def predict_with_top_contribution(model: Model, adjusted_df: DataFrame) -> DataFrame:
    """Return each forecast and its largest feature contribution. ``adjusted_df`` must include ``base_prediction``."""
    explained_df = with_top_reasons(
        model, model.score(adjusted_df, "forecast"), top=1, by_size=True
    )
    return explained_df.select(
        "scenario",
        KEY,
        "base_prediction",
        "forecast",
        (F.col("forecast") - F.col("base_prediction")).alias("limit_change"),
        F.col("reason_1").alias("top_feature"),
        F.col("contribution_1").alias("top_contribution"),
    )


def compute_scenario_impact(
    models: Mapping[str, Model], accounts_df: DataFrame, scenarios_df: DataFrame
) -> DataFrame:
    """Return the mean base and forecast limits and the counts of raised and lowered limits, per scenario and model.

    Base predictions are added before the scenarios are applied, which avoids joining them back afterwards.
    """
    for name, model in models.items():
        accounts_df = model.score(accounts_df, f"{name}_base")
    adjusted_df = build_scenario_accounts(accounts_df, scenarios_df)
    for name, model in models.items():
        adjusted_df = model.score(adjusted_df, f"{name}_forecast")

    prediction_structs = [
        F.struct(
            F.lit(name).alias("model"),
            *[
                F.col(f"{name}_{suffix}").alias(suffix)
                for suffix in ("base", "forecast")
            ],
        )
        for name in models
    ]
    limit_change = F.col("forecast") - F.col("base")
    forecasts_df = adjusted_df.select(
        "scenario", F.inline(F.array(*prediction_structs))
    )
    scenario_model_pairs_df = scenarios_df.select(
        "scenario", F.explode(F.lit(list(models))).alias("model")
    )
    return (
        forecasts_df.unionByName(scenario_model_pairs_df, allowMissingColumns=True)
        .groupBy("scenario", "model")
        .agg(
            F.count("base").alias("accounts"),
            F.avg("base").alias("mean_base"),
            F.avg("forecast").alias("mean_forecast"),
            F.count_if(limit_change > MIN_LIMIT_CHANGE).alias("raised"),
            F.count_if(limit_change < -MIN_LIMIT_CHANGE).alias("lowered"),
        )
    )
