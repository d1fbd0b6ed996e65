"""Data quality checks: table shape, null counts, cast failures and null or duplicate keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rowcast.functions.numerals import safe_cast
from rowcast.functions.quoting import identifier, named
from rowcast.operators.reshape import (
    aggregate_columns,
    lookup_by_column_no,
    unpivot_columns,
    with_placeholder_rows,
)
from rowcast.operators.running import top_rows
from rowcast.session import checkpoint, limit_partitions

# 2**14 registers estimate a distinct count with a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# Invalid (null or duplicate) keys are broadcast as one hash range per bucket: at most 20 MB for any table size.
KEY_BUCKETS = 400_000
# Above either invalid-key threshold, the hash ranges filter out too few rows to justify their memory cost.
MAX_BROKEN_SHARE = 0.05
MAX_BROKEN_PER_BUCKET = 6


def row_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery, usable in any other query without a join."""
    return df.agg(F.count("*")).scalar()


def _column_count(df: DataFrame) -> Column:
    return F.lit(len(df.columns)).cast("bigint").alias("column_count")


def shape(df: DataFrame) -> DataFrame:
    """Return a single row with ``row_count`` and ``column_count``."""
    return df.agg(F.count("*").alias("row_count"), _column_count(df))


def preview(df: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` rows sorted by all columns, nulls last, with the table's row and column counts."""
    columns = list(map(named, df.columns))
    head_df = top_rows(df, num_rows, *[column.asc_nulls_last() for column in columns])
    return head_df.select(
        "row_no", row_count(df).alias("row_count"), _column_count(df), *columns
    )


def audit_nulls(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Return a single row with ``total_rows`` and a ``null_<column>`` count per column. Blank strings are not null."""
    null_counts = [
        F.count_if(named(name).isNull()).alias(f"null_{name}")
        for name in columns or df.columns
    ]
    return df.agg(F.count("*").alias("total_rows"), *null_counts)


def audit_casts(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Count nulls, successful casts and failed casts per string column, and report the most frequent failing value.

    Rows are grouped by value first, so each distinct string is cast only once.
    """
    columns = list(column_types)
    value, frequency = F.col("value"), F.col("count")
    target_type = lookup_by_column_no([column_types[name] for name in columns])
    distinct_types = sorted(set(column_types.values()))
    cast_checks = [
        F.when(target_type == dtype, safe_cast("value", dtype).isNotNull())
        for dtype in distinct_types
    ]
    value_counts = (
        unpivot_columns(df, columns, "string").groupBy("column_no", "value").count()
    )
    value_counts = with_placeholder_rows(value_counts, columns).withColumn(
        "converts", F.coalesce(*cast_checks)
    )
    cast_failed = value.isNotNull() & ~F.col("converts")
    top_failure = F.min(
        F.when(cast_failed, F.struct((-frequency).alias("rank"), value))
    )
    audit_df = value_counts.groupBy("column_no").agg(
        F.sum(F.when(value.isNull(), frequency)).alias("null_rows"),
        F.sum(F.when(F.col("converts"), frequency)).alias("converted_rows"),
        F.sum(F.when(cast_failed, frequency)).alias("failed_rows"),
        top_failure["value"].alias("top_failure"),
        (-top_failure["rank"]).alias("top_failure_rows"),
    )
    report_df = audit_df.select(
        lookup_by_column_no(columns).alias("column_name"),
        target_type.alias("target_type"),
        "*",
    )
    return report_df.drop("column_no").fillna(0)


def column_cardinality(df: DataFrame) -> DataFrame:
    """Return exact non-null and null counts and an approximate distinct count for every column."""
    hashed_df = df.select(
        *[
            F.when(named(name).isNotNull(), F.xxhash64(named(name))).alias(name)
            for name in df.columns
        ]
    )
    return aggregate_columns(
        limit_partitions(hashed_df),
        df.columns,
        F.count("value").alias("filled_rows"),
        (F.count("is_row") - F.count("value")).alias("null_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("value", HLL_REGISTER_BITS)).alias(
            "distinct_values"
        ),
        value_type="bigint",
    )


def _row_digest(df: DataFrame) -> Column:
    json_options = dict.fromkeys(
        ["timestampFormat", "timestampNTZFormat"], "yyyy-MM-dd HH:mm:ss.SSSSSS"
    )
    json_options["timestampFormat"] += "XXX"
    return F.unhex(
        F.sha2(F.to_json(F.struct(*map(named, df.columns)), json_options), 256)
    )


def _filter_candidate_rows(df: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, plus false positives whose key hash is within its bucket's hash range."""
    build_hash = F.xxhash64(keys_df["key"])
    probe_hash = F.xxhash64(df[identifier(key)])
    buckets = keys_df.groupBy(F.pmod(build_hash, KEY_BUCKETS).alias("bucket"))
    ranges = buckets.agg(
        F.min(build_hash).alias("low"), F.max(build_hash).alias("high")
    )
    in_range = (
        F.pmod(probe_hash, KEY_BUCKETS) == ranges["bucket"]
    ) & probe_hash.between(ranges["low"], ranges["high"])
    return df.join(F.broadcast(ranges), in_range, "left_semi")


def audit_keys(df: DataFrame, key: str, label: Column) -> DataFrame:
    """Report null and duplicate keys, and whether the rows that share a key are identical.

    The first pass reads only keys and labels to find invalid keys. ``versions`` is a key's row count minus its exact
    duplicates, which a second pass finds by hashing each row with SHA-256. If invalid keys are rare, that pass skips
    most other rows. Both passes pre-aggregate before the shuffle, so hot keys and heavy duplication do not cause skew.
    """
    is_missing = F.col("key").isNull()
    is_invalid = is_missing | (F.col("row_count") > 1)
    key_stats = (
        df.select(named(key).alias("key"), label.alias("label"))
        .groupBy("key")
        .agg(
            F.count("*").alias("row_count"),
            (~F.min("label").eqNullSafe(F.max("label"))).alias("label_conflict"),
        )
    )
    observation = Observation()
    key_stats = key_stats.observe(
        observation, F.count("*").alias("keys"), F.count_if(is_invalid).alias("broken")
    )
    invalid_keys = checkpoint(key_stats.filter(is_invalid))

    use_prefilter = observation.get["broken"] <= min(
        MAX_BROKEN_SHARE * observation.get["keys"], MAX_BROKEN_PER_BUCKET * KEY_BUCKETS
    )
    candidates = _filter_candidate_rows(df, key, invalid_keys) if use_prefilter else df
    duplicates = (
        candidates.groupBy(named(key).alias("key"), _row_digest(df).alias("digest"))
        .count()
        .filter("count > 1")
    )
    duplicate_counts = duplicates.select("key", (F.col("count") - 1).alias("surplus"))
    audit_df = (
        invalid_keys.unionByName(duplicate_counts, allowMissingColumns=True)
        .groupBy("key")
        .agg(
            F.max("row_count").alias("row_count"),
            (F.max("row_count") - F.zeroifnull(F.sum("surplus"))).alias("versions"),
            F.max("label_conflict").alias("label_conflict"),
        )
    )
    issue = (
        F.when(is_missing, "missing id")
        .when(F.col("versions") == 1, "repeated row")
        .otherwise("differing rows")
    )
    return audit_df.withColumn("issue", issue).withColumnRenamed("key", key)
