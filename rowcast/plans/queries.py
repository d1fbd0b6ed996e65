"""Predefined queries that span the credit and churn analyses."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from rowcast.operators.prepare import holdout_rows
from rowcast.plans.churn.queries import CSV_LINES, SUBSCRIBERS
from rowcast.plans.churn.subscribers import SCHEMA, label_subscribers, split_subscribers
from rowcast.plans.credit.accounts import split_accounts
from rowcast.plans.credit.limit_models import (
    fit_boosted_limit_model,
    fit_linear_limit_model,
)
from rowcast.plans.credit.queries import ACCOUNTS
from rowcast.session import run_concurrently
from rowcast.sources.catalog import read_table, replace_table, create_scratch_namespace
from rowcast.sources.parquet import read_source

TEST_TABLES = {
    "linear": "held_out_accounts",
    "boosted": "held_out_accounts",
    "classifier": "exported_subscribers",
}
