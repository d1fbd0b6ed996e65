"""Tests for moments, lookup joins, scenarios, key audits and approximate summaries."""

from __future__ import annotations

import math
import re

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rowcast.operators import audit
from rowcast.operators.lookup import lookup_join
from rowcast.operators.moments import collect_moments, pair_moments
from rowcast.operators.running import with_rank
from rowcast.operators.scenarios import apply_scenarios, scale_by_factor
from rowcast.plans.churn import queries as churn
from rowcast.plans.credit import queries_sql as credit_sql
from rowcast.session import create_local_df
from tests.support import assert_same_rows, get_explain_output, run_sql


@pytest.fixture(scope="module")
def gappy():
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.normal(size=(3_000, 3)) @ rng.normal(size=(3, 3)), columns=["a", "b", "far"]
    )
    pdf["far"] += 1e9
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    pdf["constant_where_b"] = np.where(pdf.b.isna(), rng.normal(size=len(pdf)), 0.1)
    return pdf


def test_merged_moments_match_scatter_matrix_of_imputed_rows(spark, gappy):
    partial_moments = collect_moments(
        spark.createDataFrame(gappy.reset_index()), ["a", "b"], F.col("index") % 2
    )
    center = np.array([0.5, -2.0])
    imputed = (gappy[["a", "b"]] - center).fillna(0).to_numpy()
    np.testing.assert_allclose(
        (partial_moments[0] + partial_moments[1] + partial_moments[2]).scatter(center),
        imputed.T @ imputed,
    )


@pytest.mark.parametrize("broadcast_rows", [10, 10_000])
def test_lookup_join_matches_all_keys_and_spreads_hot_key_across_partitions(
    spark, many_tasks, broadcast_rows
):
    join_key = F.when(F.col("id") % 2 == 0, 7).when(
        F.col("id") % 101 > 0, F.col("id") % 3_001
    )
    df = spark.range(0, 24_000, numPartitions=24).withColumn("code", join_key)
    lookup_df = (
        df.where("code < 2500")
        .groupBy(F.col("code").alias("key"))
        .agg(F.count("*").alias("frequency"))
    )
    joined_df = lookup_join(
        df,
        F.col("code"),
        lookup_df.withColumn("double", F.col("key") * 2),
        2_500,
        broadcast_rows,
    )
    result = joined_df.withColumn("task", F.spark_partition_id()).toPandas()
    assert sorted(result.id) == list(range(24_000))
    assert result.double.equals((result.code * 2).where(result.code < 2500))
    assert result.task.value_counts().max() < 24_000 / 3


def test_apply_scenarios_runs_in_multiple_passes_without_join(spark):
    scenarios_df = spark.range(25).select(
        F.col("id").cast("string").alias("scenario"), F.nullifzero("id").alias("factor")
    )
    df = create_local_df(spark, [(1, 2.0), (2, None)], "key int, amount double")
    result = apply_scenarios(
        df, scenarios_df, {"amount": scale_by_factor("amount", "factor")}, per_pass=4
    )
    assert "Join" not in get_explain_output(
        result
    ) and "Cartesian" not in get_explain_output(result)
    expected = [
        (str(n), key, amount)
        for n in range(25)
        for key, amount in [(1, 2.0 * (n or 1)), (2, None)]
    ]
    assert_same_rows(result.collect(), expected)


def is_near_quantile(estimate, values, share, digits=None):
    values = values.dropna() if digits is None else values.dropna().round(digits)
    low, high = np.quantile(
        values, np.clip([share - 0.005, share + 0.005], 0, 1), method="inverted_cdf"
    )
    return low <= estimate <= high and (values == estimate).any()


@pytest.fixture
def typed(folder):
    return run_sql(folder, credit_sql.PREPARED_TABLE).df()


def test_cardinality_estimates(spark, folder):
    subscribers = run_sql(folder, "FROM subscribers").df()
    result = churn.column_cardinality(spark, folder).collect()
    assert sorted(row.column_name for row in result) == sorted(subscribers)
    for name, non_null_count, null_count, estimate in result:
        distinct_count = subscribers[name].nunique()
        assert (non_null_count, null_count) == (
            subscribers[name].count(),
            subscribers[name].isna().sum(),
        )
        assert abs(estimate - distinct_count) <= max(1, 0.05 * distinct_count)


def test_random_split_preserves_rows_and_is_deterministic(spark, folder):
    split_df = churn.random_split(spark, folder)
    assert_same_rows(
        split_df.drop("is_train").collect(),
        run_sql(folder, "FROM subscribers").fetchall(),
    )
    assert (
        split_df.where("is_train")
        .union(split_df.repartition(3).where("NOT is_train"))
        .exceptAll(split_df)
        .isEmpty()
    )
    grouped = split_df.groupingSets([["churn"], ["contract"], []], "churn", "contract")
    for *_, row_count, train_fraction in grouped.agg(
        F.count("*"), F.avg(F.col("is_train").cast("int"))
    ).collect():
        assert row_count < 100 or abs(train_fraction - 0.7) < 4 * math.sqrt(
            0.21 / row_count
        )


def test_key_audit_avoids_shuffling_full_rows_and_distinguishes_null_from_strings(
    spark, small
):
    shuffle_column_counts = re.findall(
        r"\) Exchange\nInput \[(\d+)\]",
        get_explain_output(churn.key_audit(spark, small), "formatted"),
    )
    assert shuffle_column_counts and max(map(int, shuffle_column_counts)) <= 5
    rows = [
        (1, None, "a"),
        (1, "a", None),
        (1, "null", "a"),
        (1, "", "a"),
        (1, "", "a"),
    ]
    assert (
        audit.audit_keys(
            create_local_df(spark, rows, "id int, a string, b string"), "id", F.lit(1)
        )
        .first()
        .versions
        == 4
    )


def test_key_audit_filters_rows_before_hashing(spark, small):
    assert re.search(
        r"sha2.*\n.*BroadcastHashJoin.*LeftSemi",
        get_explain_output(churn.key_audit(spark, small)),
    )


def pad_with_valid_keys(spark, rows, num_valid_keys):
    """Build a DataFrame from ``(low, label, key)`` rows, padded with rows that each have a unique ``low``."""
    valid_rows = [(f"sound {i}", 0, "x") for i in range(num_valid_keys)]
    return create_local_df(
        spark, rows + valid_rows, "low string, label int, key string"
    ).repartition(5)


@pytest.mark.parametrize(
    ("sound_keys", "buckets", "is_filtered"),
    [(1_000, 400_000, True), (1_000, 2, True), (1_000, 1, False), (0, 400_000, False)],
    ids=["rare", "shared buckets", "crowded buckets", "all broken"],
)
def test_key_audit_prefilters_only_when_invalid_keys_are_rare(
    spark, many_tasks, monkeypatch, sound_keys, buckets, is_filtered
):
    monkeypatch.setattr(audit, "KEY_BUCKETS", buckets)
    rows = [
        (None, 0, "x"),
        (None, 0, "x"),
        (None, 1, None),
        ("", None, None),
        ("", None, None),
    ]
    rows += [
        ("a", 0, "x"),
        ("a", 0, "y"),
        ("A", 0, "x"),
        ("a ", 0, "x"),
        ("b", 1, "x"),
        ("b", None, "x"),
    ]
    rows += [("common", i % 2, str(i % 50)) for i in range(300)]
    rows += [(f"twice {i}", 1, "x") for i in range(7)] * 2
    expected = [
        (None, 3, 2, True, "missing id"),
        ("", 2, 1, False, "repeated row"),
        ("a", 2, 2, False, "differing rows"),
        ("b", 2, 2, False, "differing rows"),
        ("common", 300, 50, True, "differing rows"),
        *[(f"twice {i}", 2, 1, False, "repeated row") for i in range(7)],
    ]
    result = audit.audit_keys(
        pad_with_valid_keys(spark, rows, sound_keys), "low", F.col("label")
    )
    assert_same_rows(result.collect(), expected)
    assert ("BroadcastHashJoin" in get_explain_output(result)) == is_filtered


def test_hash_range_filter_excludes_rows_with_other_keys(spark):
    rows = [("a", 0, "x"), ("a", 1, "y"), (None, 0, "x")]
    keys_df = create_local_df(spark, [("a",), (None,)], "key string")
    assert_same_rows(
        audit._filter_candidate_rows(
            pad_with_valid_keys(spark, rows, 1_000), "low", keys_df
        ).collect(),
        rows,
    )


@pytest.mark.parametrize("sound_keys", [0, 100])
def test_key_audit_reports_single_null_key_and_nothing_for_valid_or_empty_input(
    spark, sound_keys
):
    assert (
        audit.audit_keys(
            pad_with_valid_keys(spark, [], sound_keys), "low", F.col("label")
        ).collect()
        == []
    )
    null_key_df = pad_with_valid_keys(spark, [(None, None, None)], sound_keys)
    assert audit.audit_keys(null_key_df, "low", F.col("label")).collect() == [
        (None, 1, 1, False, "missing id")
    ]


def test_tied_values_get_same_rank(spark):
    scores_df = create_local_df(spark, [(0.5,), (0.9,), (0.5,), (0.1,)], "score double")
    assert_same_rows(
        with_rank(scores_df, "score", "rank").collect(),
        [(0.9, 1), (0.5, 2), (0.5, 2), (0.1, 4)],
    )


def test_moments_pack_columns_into_one_array_preserving_nulls(spark):
    df = create_local_df(
        spark, [(1, None), (None, 4.0), (None, None), (3, 8.0)], "a bigint, b double"
    )
    moments = collect_moments(df, ["a", "b"])[0]
    assert moments.pairs.tolist() == [[2, 1], [1, 2]] and moments.mean.tolist() == [
        [2.0, 3.0],
        [8.0, 6.0],
    ]
    assert re.search(
        r"_task_moments\(part#\w+, values#\w+\)",
        get_explain_output(pair_moments(df, ["a", "b"])),
    )
