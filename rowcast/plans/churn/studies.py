"""End-to-end churn pipelines.

The pipelines are idempotent: every stage fully overwrites its output and the train/test split is based
on a hash of the customer ID, so an interrupted run can safely be rerun.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowcast.models.store import publish_model
from rowcast.operators.audit import row_count
from rowcast.operators.prepare import holdout_rows, training_rows
from rowcast.plans.churn import reports
from rowcast.plans.churn.classifier import (
    CLASSIFIER,
    evaluation,
    fit_classifier,
    riskiest_customers,
)
from rowcast.plans.churn.subscribers import SCHEMA
from rowcast.plans.churn.tables import LOADED_TABLE, store_split_table
from rowcast.session import checkpoint, run_concurrently
from rowcast.sources.catalog import (
    create_namespace,
    read_table,
    replace_table,
    replace_tables,
    get_table_location,
)
from rowcast.sources.csv import load_csv

TABLE_REPORTS = {
    "customer_count": reports.customer_count,
    "subscriber_null_audit": reports.null_audit,
}
SEGMENT_REPORTS = {
    "class_distribution": reports.class_distribution,
    "rate_by_gender": reports.rate_by_gender,
    "rate_by_senior": reports.rate_by_senior,
    "rate_by_dependents": reports.rate_by_dependents,
    "rate_by_contract": reports.rate_by_contract,
    "rate_by_internet_service": reports.rate_by_internet_service,
    "rate_by_tenure_band": reports.rate_by_tenure_band,
}


def run_churn_study(
    spark: SparkSession, source_table: str, namespace: str
) -> dict[str, DataFrame]:
    """Profile the subscribers, publish and evaluate a classifier, and list the highest-risk holdout customers.

    Returns the reports keyed by name, including ``classifier_metrics`` and ``riskiest_customers``. Each is
    saved as a table in ``namespace``.
    """
    create_namespace(spark, namespace)
    subscribers = read_table(spark, source_table)

    def write_profile_reports() -> dict[str, DataFrame]:
        segment_counts_df = checkpoint(reports.count_segments(subscribers))
        builders = {
            name: partial(report_fn, subscribers)
            for name, report_fn in TABLE_REPORTS.items()
        }
        builders |= {
            name: partial(report_fn, segment_counts_df)
            for name, report_fn in SEGMENT_REPORTS.items()
        }
        return replace_tables(spark, namespace, builders)

    def train_and_evaluate() -> dict[str, DataFrame]:
        split_df = store_split_table(subscribers, namespace)
        model = publish_model(
            spark, fit_classifier(split_df), f"{namespace}.{CLASSIFIER}"
        )
        builders = {
            "classifier_metrics": partial(evaluation, model, holdout_rows(split_df)),
            "riskiest_customers": partial(
                riskiest_customers, model, holdout_rows(split_df)
            ),
        }
        return replace_tables(spark, namespace, builders)

    profile_reports, model_reports = run_concurrently(
        spark, [write_profile_reports, train_and_evaluate]
    )
    return profile_reports | model_reports


def retrain_from_exports(
    spark: SparkSession,
    folder: str,
    namespace: str,
    model_name: str = CLASSIFIER,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Load new CSV exports, retrain and publish the classifier, and evaluate the reloaded model.

    Returns the single-row ``retrain_metrics`` table. Rejected lines go to ``quarantine_path``, which defaults to a
    folder in the namespace. Empty or single-class exports leave an existing classifier unchanged.
    """
    create_namespace(spark, namespace)
    quarantine_path = quarantine_path or get_table_location(
        spark, f"{namespace}.rejected_lines"
    )
    load_result = load_csv(
        spark, folder, f"{namespace}.{LOADED_TABLE}", quarantine_path, SCHEMA
    )
    split_df = store_split_table(load_result.table, namespace)
    model = publish_model(spark, fit_classifier(split_df), f"{namespace}.{model_name}")
    metrics_df = evaluation(model, holdout_rows(split_df)).drop("test_churners")
    dfs_to_count = {
        "loaded_rows": load_result.table,
        "rejected_rows": load_result.rejected,
        "train_rows": training_rows(split_df),
    }
    report_df = metrics_df.select(
        *[row_count(df).alias(name) for name, df in dfs_to_count.items()], "*"
    )
    return replace_table(report_df, f"{namespace}.retrain_metrics")
