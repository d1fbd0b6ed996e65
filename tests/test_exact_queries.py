"""Tests that each deterministic query matches its DuckDB reference SQL on both typical and edge-case tables."""

from __future__ import annotations

import inspect
import re

import pytest

from rowcast.plans.churn import queries as churn
from rowcast.plans.churn import queries_sql as churn_sql
from rowcast.plans.credit import queries as credit
from rowcast.plans.credit import queries_sql as credit_sql
from tests.support import assert_matches_sql, get_explain_output

QUERY_SQL_CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=f"{analysis}-{name}")
    for analysis, query_module, sql_module in [
        ("credit", credit, credit_sql),
        ("churn", churn, churn_sql),
    ]
    for name, query in inspect.getmembers(query_module, inspect.isfunction)
    if query.__module__ == query_module.__name__
    and not name.startswith("_")
    and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize(("query", "statement"), QUERY_SQL_CASES)
def test_query_matches_reference_sql(spark, folder, query, statement):
    assert_matches_sql(query(spark, folder), folder, statement)


@pytest.mark.parametrize(
    "query",
    [churn.rate_by_contract, churn.table_preview],
)
def test_ordered_reports_are_sorted_by_position(spark, small, query):
    positions = [row[0] for row in query(spark, small).collect()]
    assert positions == list(range(1, len(positions) + 1))


@pytest.mark.parametrize(
    ("query", "read_schema"),
    [
        (churn.rate_by_tenure_band, "struct<tenure:bigint,churn:string>"),
    ],
)
def test_reports_prune_unused_columns(spark, small, query, read_schema):
    assert f"ReadSchema: {read_schema}" in get_explain_output(
        query(spark, small), "formatted"
    )


@pytest.mark.parametrize(
    ("query", "rows"),
    [
        (credit.cast_audit, 10),
        (credit.baseline_evaluation, 2),
        (churn.column_cardinality, 21),
        (churn.feature_auc, 4),
        (churn.riskiest_segments, 0),
    ],
)
def test_empty_input_returns_zero_counts_and_null_statistics(spark, empty, query, rows):
    result = query(spark, empty).collect()
    assert len(result) == rows
    assert not any(
        value for row in result for value in row if not isinstance(value, str)
    )
