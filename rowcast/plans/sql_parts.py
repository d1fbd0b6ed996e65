"""SQL fragments shared by the DuckDB reference queries used in tests."""

from __future__ import annotations

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]*"


def safe_cast_bigint(expr: str) -> str:
    """Build SQL that casts a string to BIGINT, or NULL if it is not a valid integer."""
    extracted = rf"regexp_extract({expr}, '\A{_WHITESPACE_PATTERN}([+-]?[0-9]+){_WHITESPACE_PATTERN}\z', 1)"
    return f"TRY_CAST({extracted} AS BIGINT)"


def safe_cast_double(expr: str) -> str:
    """Build SQL that casts a string to DOUBLE, or NULL if it is not a finite decimal number."""
    extracted = rf"regexp_extract({expr}, '\A{_WHITESPACE_PATTERN}([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?){_WHITESPACE_PATTERN}\z', 1)"
    return f"nullif(nullif(TRY_CAST({extracted} AS DOUBLE), 'inf'::DOUBLE), '-inf'::DOUBLE)"


def key_hash(key: str) -> str:
    """Build SQL for the first 32 bits of the key's seeded MD5 hash."""
    return f"('0x' || substr(md5('42:' || {key}), 1, 8))::BIGINT"


def is_train(key: str) -> str:
    """Build SQL that flags the training rows of the 70/30 train/test split."""
    return f"coalesce({key_hash(key)} / 4294967296.0 < 0.7, false)"


def round_half_up(expr: str, digits: int = 2) -> str:
    """Build SQL that rounds a number's decimal string representation, with ties away from zero."""
    return f"round(({expr})::DOUBLE::VARCHAR::DECIMAL(38, 20), {digits})::DOUBLE"


def percent(numerator: str, denominator: str) -> str:
    """Build SQL for ``numerator`` as an unrounded percentage of ``denominator``."""
    return f"(({numerator})::DOUBLE * 100 / nullif({denominator}, 0))"


def correlation(a: str, b: str) -> str:
    """Build SQL for the Pearson correlation, or NULL if either input is constant over the non-null pairs."""
    non_null_filter = f"FILTER ({a} IS NOT NULL AND {b} IS NOT NULL)"
    both_vary = f"count(DISTINCT {a}) {non_null_filter} > 1 AND count(DISTINCT {b}) {non_null_filter} > 1"
    return f"CASE WHEN {both_vary} THEN corr({a}, {b}) END"


def unpivot_columns(
    table: str, columns: list[str], value_type: str = "DOUBLE", keep: str = ""
) -> str:
    """Build SQL that unpivots ``columns`` into ``name`` and ``value`` rows, retaining the ``keep`` columns."""
    extra_columns = f", {keep}" if keep else ""
    selects = [
        f"SELECT '{name}' AS name, {name}::{value_type} AS value{extra_columns} FROM {table}"
        for name in columns
    ]
    return " UNION ALL ".join(selects)
