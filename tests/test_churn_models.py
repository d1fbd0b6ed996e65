"""Tests for the churn classifier and its reports against a converged in-memory reference model."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from rowcast.models.logistic import SLIGHT_PENALTY, fit_logistic
from rowcast.operators.prepare import holdout_rows, training_rows
from rowcast.plans.churn import queries, queries_sql
from rowcast.plans.churn.subscribers import (
    KEY,
    LABEL,
    NUMERIC_FEATURES,
    STRING_FEATURES,
    split_subscribers,
)
from rowcast.plans.sql_parts import key_hash
from rowcast.sources.parquet import read_source
from tests.exact_fits import ReferenceLogisticRegression
from tests.support import run_sql


@pytest.fixture(scope="module")
def train(folder):
    train_sql = f"SELECT *, {key_hash(KEY)} / 2 ^ 32 AS draw FROM ({queries_sql.SPLIT_TABLE}) WHERE is_train"
    return run_sql(folder, train_sql).df()


@pytest.fixture(scope="module")
def exact(train):
    return ReferenceLogisticRegression(
        train, LABEL, NUMERIC_FEATURES, STRING_FEATURES, SLIGHT_PENALTY
    )


@pytest.fixture(scope="module")
def split(spark, folder):
    return split_subscribers(read_source(spark, folder, queries.SUBSCRIBERS))


@pytest.fixture(scope="module")
def held_out(split):
    return holdout_rows(split)


def test_newton_and_lbfgs_converge_to_same_model(spark, usual):
    split = split_subscribers(read_source(spark, usual, queries.SUBSCRIBERS))
    scored_df = holdout_rows(split)
    for solver in ("newton", "lbfgs"):
        model = fit_logistic(
            training_rows(split),
            LABEL,
            [*NUMERIC_FEATURES, *STRING_FEATURES],
            solver=solver,
        )
        scored_df = model.score(scored_df, solver)
    assert scored_df.selectExpr("max(abs(newton - lbfgs))").first()[0] < 1e-5
