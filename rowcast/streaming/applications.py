"""Streaming jobs for credit applications. Applications are deduplicated no matter how late they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rowcast.functions.arithmetic import row_total
from rowcast.functions.statistics import sample_stddev
from rowcast.plans.credit.accounts import (
    APPLICATION_KEY,
    BILL_COLUMNS,
    FEATURES,
    with_typed_features,
)
from rowcast.streaming.feeds import (
    StreamSettings,
    deduplicate_stream,
    stream_overwrite_table,
    stream_to_table,
)


def prepare_applications(
    stream_df: DataFrame, table: str, settings: StreamSettings
) -> StreamingQuery:
    """Cast features, add totals, and append deduplicated applications to a table for scoring."""
    submitted_day = F.to_date("submitted_at").alias("submitted_day")
    typed_df = with_typed_features(stream_df).select(
        APPLICATION_KEY, submitted_day, "branch_id", *FEATURES
    )
    return stream_to_table(
        deduplicate_stream(typed_df, APPLICATION_KEY), table, settings
    )


def profile_applications(
    stream_df: DataFrame, table: str, settings: StreamSettings
) -> StreamingQuery:
    """Maintain daily null counts and summary statistics. Late records update the row for their event date."""
    applications_df = stream_df.select(
        APPLICATION_KEY,
        F.to_date(F.coalesce("submitted_at", "received_at")).alias("event_day"),
        "age",
        F.col("sex").isNull().alias("lacks_sex"),
        row_total(map(F.col, BILL_COLUMNS)).alias("billed"),
    )
    by_day = deduplicate_stream(applications_df, APPLICATION_KEY).groupBy("event_day")
    daily_stats_df = by_day.agg(
        F.count("*").alias("applications"),
        F.count_if(F.col("age").isNull()).alias("null_age"),
        F.count_if("lacks_sex").alias("null_sex"),
        F.avg("age").alias("mean_age"),
        F.min("billed").alias("min_billed"),
        F.avg("billed").alias("mean_billed"),
        F.max("billed").alias("max_billed"),
        sample_stddev(F.col("billed")).alias("std_billed"),
    )
    return stream_overwrite_table(daily_stats_df, table, settings)
