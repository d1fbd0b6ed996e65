"""Unit tests for column expressions on small inputs."""

from __future__ import annotations

import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from rowcast.functions import arithmetic, labels, numerals, splits, statistics
from rowcast.session import create_local_df
from tests.awkward_tables import EDGE_CASE_NUMERALS


def evaluate(spark, expression, values, value_type):
    df = create_local_df(spark, [(value,) for value in values], f"value {value_type}")
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def run_safe_cast(spark, values, source_type, target_type):
    return evaluate(
        spark,
        lambda _: numerals.safe_cast("value", target_type, source_type),
        values,
        source_type,
    )


def read_integer(text):
    is_numeric = re.fullmatch(r"\s*[+-]?\d+\s*", text, re.ASCII)
    return int(text) if is_numeric and -(2**63) <= int(text) < 2**63 else None


def read_decimal(text):
    is_numeric = re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, re.ASCII
    )
    return float(text) if is_numeric and math.isfinite(float(text)) else None


@settings(max_examples=20, deadline=None, database=None)
@given(
    st.lists(
        st.text("0123456789+-.eEdfx, \t\n\x0b\x1c\x00 \uff12", max_size=6),
        min_size=50,
        max_size=100,
    )
)
def test_safe_cast_parses_only_ascii_numeric_strings(spark, texts):
    texts = texts + EDGE_CASE_NUMERALS
    assert run_safe_cast(spark, texts, "string", "bigint") == list(
        map(read_integer, texts)
    )
    assert run_safe_cast(spark, texts, "string", "double") == list(
        map(read_decimal, texts)
    )


def test_safe_cast_of_other_types(spark):
    assert run_safe_cast(spark, [3.0, 1e30], "double", "bigint") == [3, None]
    assert run_safe_cast(spark, ["true", "?"], "string", "boolean") == [True, None]


def test_bucket_label_excludes_upper_bound_and_defaults_null_to_last_bucket(spark):
    def make_age_bucketizer(null_label):
        return lambda age: labels.bucket_label(
            age, [30, 60], ["young", "middle", "old"], null_label
        )

    ages = [29.9, 30.0, 59.0, 60.0, None]
    assert evaluate(spark, make_age_bucketizer(None), ages, "double") == [
        "young",
        "middle",
        "middle",
        "old",
        "old",
    ]
    assert (
        evaluate(spark, make_age_bucketizer("unknown"), ages, "double")[-1] == "unknown"
    )
    with pytest.raises(ValueError, match="one more label"):
        labels.bucket_label(F.lit(1), [30], ["young"])


def test_labels_require_exact_match(spark):
    answers = ["Yes", "yes", "Yes ", None]
    assert evaluate(
        spark, lambda value: labels.binary_label(value, "Yes"), answers, "string"
    ) == [1, 0, 0, 0]
    mapped = evaluate(
        spark,
        lambda value: labels.map_value_to_label(value, {"Yes": "y", None: "-"}, "?"),
        answers,
        "string",
    )
    assert mapped == ["y", "?", "?", "-"]


def test_prediction_outcome_threshold_is_inclusive(spark):
    rows = [(1, 0.5), (1, 0.49), (0, 0.5), (0, 0.49), (None, 0.9), (2, 0.9)]
    scored_df = create_local_df(spark, rows, "actual int, score double")
    outcomes_df = scored_df.select(
        labels.prediction_outcome(F.col("actual"), F.col("score"))
    )
    assert [row[0] for row in outcomes_df.collect()] == [
        "caught",
        "missed",
        "false alarm",
        "correctly kept",
        None,
        None,
    ]


def test_training_split_respects_fraction_and_seed_and_excludes_null_keys(spark):
    default_split = splits.is_training(F.col("id"))
    custom_split = splits.is_training(F.col("id"), 0.5, seed=1)
    fractions = (
        spark.range(40_000)
        .agg(
            *[
                F.avg(flag.cast("int"))
                for flag in (default_split, custom_split, default_split & custom_split)
            ]
        )
        .first()
    )
    assert tuple(fractions) == pytest.approx((0.7, 0.5, 0.35), abs=0.01)
    assert evaluate(spark, splits.is_training, [None], "string") == [False]


@pytest.mark.parametrize("tiles", [1, 7, 10])
def test_ntile_arithmetic_matches_window_ntile(spark, tiles):
    row_count = F.col("id")
    position = F.col("position")
    df = spark.range(1, 45).withColumn(
        "position", F.explode(F.sequence(F.lit(0), row_count - 1))
    )
    df = df.withColumn(
        "tile", F.ntile(tiles).over(Window.partitionBy(row_count).orderBy(position))
    )
    df = df.withColumn(
        "start", F.min(position).over(Window.partitionBy(row_count, "tile"))
    )
    tile_mismatch = arithmetic.ntile_at_position(position, row_count, tiles) != F.col(
        "tile"
    )
    assert df.filter(
        tile_mismatch
        | (arithmetic.ntile_offset(F.col("tile"), row_count, tiles) != F.col("start"))
    ).isEmpty()


def test_percentage_preserves_exact_halves_for_rounding(spark):
    total = F.lit(20_000)
    rounded = evaluate(
        spark,
        lambda part: F.round(arithmetic.percentage(part, total), 2),
        range(1, 400, 2),
        "int",
    )
    assert rounded == [step / 100 for step in range(1, 201)]


def test_constant_column_has_zero_variance_and_null_correlation_across_partitions(
    spark,
):
    constant_df = spark.range(0, 1003, numPartitions=7).withColumn(
        "value", F.when(F.col("id") > 0, 0.1)
    )
    value = F.col("value")
    assert constant_df.agg(
        statistics.sample_variance(value),
        statistics.pearson_correlation(value, F.col("id")),
    ).first() == (0, None)
    assert spark.range(1).agg(statistics.sample_stddev(F.col("id"))).first()[0] is None


def test_approx_quantiles_returns_observed_values(spark):
    assert spark.range(1, 5).agg(statistics.approx_quantiles(F.col("id"), 4)).first()[
        0
    ] == [1, 1, 2, 3, 4]
