"""Scheduled churn scoring and promotion jobs. Models and tables are resolved by name, so any process can run them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowcast.models.logistic import PROBABILITY
from rowcast.models.metrics import feature_auc
from rowcast.models.store import load_model, save_model
from rowcast.operators.prepare import holdout_rows
from rowcast.operators.running import top_rows, with_rank
from rowcast.plans.churn.classifier import fit_classifier, model_decision, model_result
from rowcast.plans.churn.subscribers import (
    KEY,
    LABEL,
    UPDATE_KEY,
    split_subscribers,
    with_numeric_charges,
)
from rowcast.session import create_local_df, temporary_table
from rowcast.sources.catalog import replace_table

PROMOTION_SCHEMA = "model string, train_rows bigint, test_rows bigint, test_churners bigint, roc_auc double, serving boolean"


def score_subscribers(
    subscribers: DataFrame, model_name: str, table: str, top_n: int = 30
) -> dict[str, DataFrame]:
    """Overwrite ``table`` with each row's churn risk and rank, and ``<table>_riskiest`` with the ``top_n`` rows.

    Returns both tables, keyed by ``scores`` and ``riskiest``. Equal probabilities share a rank.
    """
    model = load_model(subscribers.sparkSession, model_name)
    update_id = (
        F.col(UPDATE_KEY)
        if UPDATE_KEY in subscribers.columns
        else F.lit(None).cast("bigint")
    )
    scored_df = model.score(with_numeric_charges(subscribers), PROBABILITY).select(
        KEY,
        update_id.alias(UPDATE_KEY),
        F.col("churn").alias("actual_churn"),
        PROBABILITY,
        model_decision(),
        model_result().alias("result"),
        "tenure",
        "monthly_charges",
        "contract",
    )
    with temporary_table(scored_df) as materialized_df:
        ranked_df = replace_table(
            with_rank(materialized_df, PROBABILITY, "risk_rank").select(
                "risk_rank", *scored_df.columns
            ),
            table,
        )
    top_risk_df = top_rows(
        ranked_df, top_n, "risk_rank", F.asc_nulls_last(KEY), "actual_churn"
    )
    return {
        "scores": ranked_df,
        "riskiest": replace_table(top_risk_df, f"{table}_riskiest"),
    }


def promote_if_better(subscribers: DataFrame, model_name: str) -> DataFrame:
    """Fit a candidate classifier and promote it only if its holdout AUC is strictly higher than the current model's.

    Returns one row each for the ``current`` and ``candidate`` models. The save happens last and is atomic, so
    empty input, a failed fit or an interrupted run leaves the serving model unchanged.
    """
    spark = subscribers.sparkSession
    models = {"current": load_model(spark, model_name)}
    with temporary_table(split_subscribers(subscribers)) as split_df:
        models["candidate"], scored_df = fit_classifier(split_df), holdout_rows(
            split_df
        )
        for name, model in models.items():
            scored_df = model.score(scored_df, name)
        metrics_by_model = {
            row.column_name: row
            for row in feature_auc(scored_df, LABEL, list(models)).collect()
        }

    current = metrics_by_model["current"]
    candidate = metrics_by_model["candidate"]
    should_promote = (
        current.roc_auc is not None
        and candidate.roc_auc > current.roc_auc
        and not models["candidate"].is_constant
    )
    if should_promote:
        save_model(spark, models["candidate"], model_name)
    test_counts = (current.positives + current.negatives, current.positives)
    serving_name = "candidate" if should_promote else "current"
    rows = [
        (
            name,
            model.train_rows,
            *test_counts,
            metrics_by_model[name].roc_auc,
            name == serving_name,
        )
        for name, model in models.items()
    ]
    return create_local_df(spark, rows, PROMOTION_SCHEMA)
