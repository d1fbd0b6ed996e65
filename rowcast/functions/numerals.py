"""Strict string-to-number casts that return null for non-numeric input.

``try_cast`` alone is too permissive for dirty exports: it parses ``'NaN'``, ``'1d'`` and ``'0x1p3'``
as doubles and ignores control characters. These casts accept only ASCII numeric strings. Each is a single
SQL expression, because chaining Column API calls for every column takes longer than running a small query.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rowcast.functions.quoting import identifier

# In Java regexes, \s and \d match ASCII only. Possessive quantifiers keep matching linear on long strings.
INTEGER_PATTERN = r"\A\s*+[+-]?+\d++\s*+\z"
DECIMAL_PATTERN = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"

# Most categorical codes are single digits, and a set lookup is several times faster than a regex match.
_SINGLE_DIGIT_LITERALS = ", ".join(f"'{number}'" for number in range(-9, 10))


def _numeric_string_or_null(column: str, pattern: str) -> Column:
    quoted_col = identifier(column)
    return F.expr(
        f"CASE WHEN {quoted_col} IN ({_SINGLE_DIGIT_LITERALS}) OR {quoted_col} RLIKE r'{pattern}' THEN {quoted_col} END"
    )


def to_bigint(column: str) -> Column:
    """Parse an optionally signed 64-bit integer. ``' +02'`` is valid; ``'2.0'`` returns null."""
    return _numeric_string_or_null(column, INTEGER_PATTERN).try_cast("bigint")


def to_double(column: str) -> Column:
    """Parse a finite decimal number. ``'1e0'`` is valid; ``'NaN'``, ``'1,0'`` and ``'1e999'`` return null."""
    quoted_col = identifier(column)
    # Single-digit codes are faster to cast via int.
    fast_path_sql = f"WHEN {quoted_col} IN ({_SINGLE_DIGIT_LITERALS}) THEN cast(cast({quoted_col} AS int) AS double)"
    # x % inf is x if x is finite, and NaN if the cast overflowed.
    finite_cast_sql = f"nanvl(try_cast({quoted_col} AS double) % double('inf'), NULL)"
    return F.expr(
        f"CASE {fast_path_sql} WHEN {quoted_col} RLIKE r'{DECIMAL_PATTERN}' THEN {finite_cast_sql} END"
    )


def safe_cast(column: str, target_type: str, source_type: str = "string") -> Column:
    """Cast the named column to ``target_type``, returning null for invalid values instead of raising."""
    if (source_type, target_type) == ("string", "bigint"):
        return to_bigint(column)
    if (source_type, target_type) == ("string", "double"):
        return to_double(column)
    return F.col(identifier(column)).try_cast(target_type)
