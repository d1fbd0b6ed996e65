"""Row-wise arithmetic."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_total(columns: Iterable[Column]) -> Column:
    """Sum the columns from left to right. The result is null if any input is null."""
    return reduce(operator.add, columns)


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or null if ``total`` is 0.

    Multiply before dividing so floating-point error does not push a rounding tie, such as 12.345, just below it.
    """
    return F.try_divide(part * 100.0, total)


def ntile_offset(tile: Column, row_count: Column, num_tiles: int) -> Column:
    """Return the number of rows that precede the 1-based ``tile``, out of ``row_count`` sorted rows.

    As with ``ntile``, tile sizes differ by at most one and the larger tiles come first.
    """
    return (tile - 1) * _integer_divide(row_count, F.lit(num_tiles)) + F.least(
        tile - 1, row_count % num_tiles
    )


def ntile_at_position(position: Column, row_count: Column, num_tiles: int) -> Column:
    """Return the 1-based tile number of the row at the 0-based ``position``."""
    base_size = _integer_divide(row_count, F.lit(num_tiles))
    num_large_tiles = row_count % num_tiles
    in_large_tile = position < num_large_tiles * (base_size + 1)
    large_tile_index = _integer_divide(position, base_size + 1)
    small_tile_index = _integer_divide(
        position - num_large_tiles, F.greatest(base_size, F.lit(1))
    )
    return F.when(in_large_tile, large_tile_index).otherwise(small_tile_index) + 1


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend.cast("bigint"), divisor.cast("bigint"))
