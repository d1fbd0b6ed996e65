"""Command-line interface for scheduled batch and streaming jobs."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rowcast.models import serving
from rowcast.operators.audit import preview
from rowcast.operators.prepare import SPLIT_FLAG_COLUMN, holdout_rows
from rowcast.plans.churn import serving as churn_serving
from rowcast.plans.churn import studies as churn_studies
from rowcast.plans.churn import tables as churn_tables
from rowcast.plans.churn.subscribers import UPDATE_SCHEMA
from rowcast.plans.credit import limit_models
from rowcast.plans.credit import studies as credit_studies
from rowcast.plans.credit import tables as credit_tables
from rowcast.plans.credit.accounts import APPLICATION_SCHEMA
from rowcast.session import build_session
from rowcast.sources import catalog, csv
from rowcast.streaming import applications, subscribers
from rowcast.streaming.feeds import (
    FILES_PER_BATCH,
    StreamSettings,
    await_all,
    read_parquet_stream,
)

Reports = Mapping[str, DataFrame]
Job = Callable[[SparkSession, argparse.Namespace], Reports | None]

ARGUMENT_HELP = {
    "source": "a table as namespace.name, or the path of Parquet data if it contains a slash",
    "scenarios": "the what-if settings: a catalog table or a Parquet path",
    "folder": "the folder of input files",
    "table": "the output table's name within the namespace",
    "model": "the model's name within the namespace",
    "quarantine": "the folder for rejected input",
    "checkpoint": "a shared folder for the stream's progress; reuse it to resume",
}


def _read_source(spark: SparkSession, source: str) -> DataFrame:
    return (
        spark.read.parquet(source)
        if "/" in source
        else catalog.read_table(spark, source)
    )


def _resolve_source_table(
    spark: SparkSession, args: argparse.Namespace, table_name: str
) -> str:
    """Return the source's catalog name, registering a Parquet path in the namespace as ``table_name``."""
    if "/" not in args.source:
        return args.source
    catalog.register_table(spark, f"{args.namespace}.{table_name}", args.source)
    return f"{args.namespace}.{table_name}"


def _qualified_table_name(args: argparse.Namespace) -> str:
    return f"{args.namespace}.{args.table}"


def _qualified_model_name(args: argparse.Namespace) -> str:
    return f"{args.namespace}.{args.model}"


def _build_stream_settings(args: argparse.Namespace) -> StreamSettings:
    return StreamSettings(args.checkpoint, args.interval, args.state_partitions)


def load_csv(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Load a directory of CSV files into a table, inferring the schema."""
    return {
        "preview": preview(
            csv.load_csv(
                spark, args.folder, _qualified_table_name(args), args.quarantine
            ).table
        )
    }


def evaluate(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Evaluate a saved model on a labelled table, using only the holdout set if the table has a split flag."""
    source_df = _read_source(spark, args.source)
    eval_df = (
        holdout_rows(source_df) if SPLIT_FLAG_COLUMN in source_df.columns else source_df
    )
    return {"metrics": serving.evaluate_stored(_qualified_model_name(args), eval_df)}


def predict(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Score a table with a saved model and write the rows with their predictions."""
    return {
        args.table: serving.store_predictions(
            _qualified_model_name(args),
            _read_source(spark, args.source),
            _qualified_table_name(args),
        )
    }


def list_objects(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the name, kind, row count and column count of every table, view and model in the namespace."""
    for row in serving.inventory(spark, args.namespace).drop("mean").collect():
        print(*row, sep="\t")


def publish_accounts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the feature view of card accounts that have a credit limit."""
    credit_tables.publish_feature_view(spark, args.source, args.namespace)


def type_accounts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cast card account columns to the correct types and save the table."""
    credit_tables.store_typed_table(_read_source(spark, args.source), args.namespace)


def split_accounts(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a train/test split flag to the output of type-accounts and save the table."""
    credit_tables.store_split_table(spark, args.namespace)


def fit_limit_model(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit and save the linear credit-limit model on the output of split-accounts."""
    limit_models.fit_and_store_linear_model(spark, args.namespace)


def limit_study(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Profile card accounts, then train, save and evaluate two credit-limit models."""
    return credit_studies.run_limit_study(
        spark, _resolve_source_table(spark, args, "credit_source"), args.namespace
    )


def forecast_study(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Forecast and explain credit limits under what-if scenarios."""
    return credit_studies.run_forecast_study(
        _read_source(spark, args.source),
        _read_source(spark, args.scenarios),
        args.namespace,
    )


def score_applications(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Predict a credit limit for each application with a saved model."""
    scores_df = limit_models.score_applications(
        _read_source(spark, args.source), _qualified_model_name(args)
    )
    return {args.table: catalog.replace_table(scores_df, _qualified_table_name(args))}


def load_subscribers(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Overwrite the subscriber table from a directory of CSV exports."""
    return {
        "preview": churn_tables.load_exports(
            spark, args.folder, _qualified_table_name(args), args.quarantine
        ).preview
    }


def churn_study(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Profile subscribers, save and evaluate a churn classifier, and list the highest-risk customers."""
    return churn_studies.run_churn_study(
        spark, _resolve_source_table(spark, args, "churn_source"), args.namespace
    )


def retrain_churn(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Retrain the churn classifier on new CSV exports and replace the saved model."""
    return {
        "metrics": churn_studies.retrain_from_exports(
            spark, args.folder, args.namespace, args.model
        )
    }


def score_subscribers(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Score and rank all subscribers with a saved classifier, and list the top 30 by churn risk."""
    reports = churn_serving.score_subscribers(
        _read_source(spark, args.source),
        _qualified_model_name(args),
        _qualified_table_name(args),
    )
    return {"riskiest": reports["riskiest"].orderBy("row_no")}


def promote_churn_model(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Train a candidate classifier and promote it only if it ranks the holdout set better than the current model."""
    return {
        "comparison": churn_serving.promote_if_better(
            _read_source(spark, args.source), _qualified_model_name(args)
        )
    }


def store_subscribers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create a subscriber table that supports upserts through merge-updates."""
    churn_tables.create_upsert_table(
        _read_source(spark, args.source), _qualified_table_name(args), args.quarantine
    )


def merge_updates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a batch of updates into the subscriber table."""
    churn_tables.merge_updates(
        _read_source(spark, args.source), _qualified_table_name(args)
    )


def list_superseded(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the paths of old table versions that the catalog no longer references."""
    for version_path in catalog.list_superseded_versions(
        spark, _qualified_table_name(args)
    ):
        print(version_path)


def stream_exports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append subscriber CSV exports to a table as they arrive."""
    settings = _build_stream_settings(args)
    files_per_batch = args.files_per_batch
    await_all(
        subscribers.ingest_csv_exports(
            spark,
            args.folder,
            _qualified_table_name(args),
            args.quarantine,
            settings,
            files_per_batch,
        )
    )


def stream_applications(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cast and deduplicate a stream of credit applications and append them to a table."""
    stream_df = read_parquet_stream(
        spark, args.folder, APPLICATION_SCHEMA, args.files_per_batch
    )
    await_all(
        applications.prepare_applications(
            stream_df, _qualified_table_name(args), _build_stream_settings(args)
        )
    )


def stream_application_profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain daily profile statistics over a stream of credit applications."""
    stream_df = read_parquet_stream(
        spark, args.folder, APPLICATION_SCHEMA, args.files_per_batch
    )
    await_all(
        applications.profile_applications(
            stream_df, _qualified_table_name(args), _build_stream_settings(args)
        )
    )


def stream_churn_rates(spark: SparkSession, args: argparse.Namespace) -> None:
    """Maintain the churn rate by contract over a stream of subscriber updates."""
    stream_df = read_parquet_stream(
        spark, args.folder, UPDATE_SCHEMA, args.files_per_batch
    )
    await_all(
        subscribers.track_churn_by_contract(
            stream_df, _qualified_table_name(args), _build_stream_settings(args)
        )
    )


def stream_churn_scores(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score a stream of subscriber updates with a saved classifier."""
    stream_df = read_parquet_stream(
        spark, args.folder, UPDATE_SCHEMA, args.files_per_batch
    )
    await_all(
        subscribers.score_updates(
            stream_df,
            _qualified_model_name(args),
            _qualified_table_name(args),
            _build_stream_settings(args),
        )
    )


JOB_ARGUMENTS: dict[Job, Sequence[str]] = {
    load_csv: ["folder", "table", "quarantine"],
    evaluate: ["source", "model"],
    predict: ["source", "model", "table"],
    list_objects: [],
    publish_accounts: ["source"],
    type_accounts: ["source"],
    split_accounts: [],
    fit_limit_model: [],
    limit_study: ["source"],
    forecast_study: ["source", "scenarios"],
    score_applications: ["source", "model", "table"],
    load_subscribers: ["folder", "table", "quarantine"],
    churn_study: ["source"],
    retrain_churn: ["folder", "model"],
    score_subscribers: ["source", "model", "table"],
    promote_churn_model: ["source", "model"],
    store_subscribers: ["source", "table", "quarantine"],
    merge_updates: ["source", "table"],
    list_superseded: ["table"],
    stream_exports: ["folder", "table", "quarantine", "checkpoint"],
    stream_applications: ["folder", "table", "checkpoint"],
    stream_application_profile: ["folder", "table", "checkpoint"],
    stream_churn_rates: ["folder", "table", "checkpoint"],
    stream_churn_scores: ["folder", "model", "table", "checkpoint"],
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job, arg_names in JOB_ARGUMENTS.items():
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--namespace",
            required=True,
            help="where tables and models are kept; created if missing",
        )
        subparser.add_argument(
            "--location",
            help="the namespace's folder, in every run; by default in the warehouse",
        )
        for name in arg_names:
            subparser.add_argument(f"--{name}", required=True, help=ARGUMENT_HELP[name])
        if "checkpoint" in arg_names:
            subparser.add_argument(
                "--interval", help="such as '1 minute'; by default, stop when caught up"
            )
            subparser.add_argument(
                "--files-per-batch", type=int, default=FILES_PER_BATCH
            )
            subparser.add_argument(
                "--state-partitions", type=int, help="fixed at the stream's first start"
            )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the selected job and print the first rows of each report it returns."""
    args = _build_parser().parse_args(argv)
    spark = spark or build_session(f"rowcast {args.job.__name__}")
    catalog.create_namespace(spark, args.namespace, args.location)
    for name, report_df in (args.job(spark, args) or {}).items():
        print(name)
        report_df.show(30, truncate=40)
