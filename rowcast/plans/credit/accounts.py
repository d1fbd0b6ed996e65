"""Column definitions and type casting for credit card accounts and applications."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowcast.functions.labels import bucket_label
from rowcast.operators.prepare import safe_cast_columns, with_key_split, with_totals

KEY = "id"
APPLICATION_KEY = "application_id"
RAW_LABEL = "limit_balance"
LABEL = "credit_limit"
DEFAULT_FLAG = "default_payment_next_month"

# Six months of history, latest first. The latest status is pay_0; there is no pay_1.
PAY_STATUS_COLUMNS = ["pay_0", *[f"pay_{month}" for month in range(2, 7)]]
BILL_COLUMNS = [f"bill_amt_{month}" for month in range(1, 7)]
PAYMENT_COLUMNS = [f"pay_amt_{month}" for month in range(1, 7)]
TOTAL_SOURCE_COLUMNS = {
    "total_paid_6m": PAYMENT_COLUMNS,
    "total_billed_6m": BILL_COLUMNS,
}

CATEGORY_CODE_COLUMNS = ["sex", "education_level", "marital_status"]
RAW_FEATURES = [
    *CATEGORY_CODE_COLUMNS,
    "age",
    *PAY_STATUS_COLUMNS,
    *BILL_COLUMNS,
    *PAYMENT_COLUMNS,
    DEFAULT_FLAG,
]
FEATURES = [*RAW_FEATURES, *TOTAL_SOURCE_COLUMNS]
FEATURE_TYPES = {
    name: "bigint" if name in (*CATEGORY_CODE_COLUMNS, DEFAULT_FLAG) else "double"
    for name in RAW_FEATURES
}
STRING_FEATURES = [*CATEGORY_CODE_COLUMNS, *PAY_STATUS_COLUMNS, DEFAULT_FLAG]

APPLICATION_SCHEMA = ", ".join(
    [
        f"{APPLICATION_KEY} bigint, submitted_at timestamp_ntz, received_at timestamp_ntz, branch_id bigint",
        *[
            f"{name} {'string' if name in STRING_FEATURES else 'double'}"
            for name in RAW_FEATURES
        ],
    ]
)

# Exclusive upper bounds of the age bands, in years, and the band labels.
AGE_EDGES = [30, 40, 50, 60]
AGE_BANDS = ["under 30", "30-39", "40-49", "50-59", "60+"]


def age_band() -> Column:
    """Return the borrower's age band. Null ages fall into the last band."""
    return bucket_label(F.col("age"), AGE_EDGES, AGE_BANDS)


def with_typed_features(raw_df: DataFrame) -> DataFrame:
    """Cast account or application features to numeric types and add the six-month totals."""
    return with_totals(safe_cast_columns(raw_df, FEATURE_TYPES), TOTAL_SOURCE_COLUMNS)


def cast_accounts(raw_df: DataFrame, *extra_columns: str) -> DataFrame:
    """Cast raw accounts and select the key, any ``extra_columns``, the label and the 25 features."""
    labelled_df = safe_cast_columns(
        raw_df.withColumnRenamed(RAW_LABEL, LABEL), {LABEL: "double"}
    )
    return with_typed_features(labelled_df).select(
        KEY, *extra_columns, LABEL, *FEATURES
    )


def split_accounts(raw_df: DataFrame) -> DataFrame:
    """Cast raw accounts and add a 70/30 train/test flag."""
    return with_key_split(cast_accounts(raw_df), KEY)
