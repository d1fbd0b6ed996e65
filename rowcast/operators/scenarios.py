"""What-if analysis: replicate each row per scenario and apply that scenario's settings."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approximate number of scenarios sent to the tasks per pass. Larger scenario tables need additional passes.
SCENARIOS_PER_PASS = 1_000


def scale_by_factor(column: str, factor_column: str) -> Column:
    """Multiply the column by a scenario's factor. A null factor leaves the value unchanged."""
    return F.coalesce(F.col(column) * F.col(factor_column), F.col(column))


def apply_shift(column: str, shift_column: str) -> Column:
    """Add a scenario's shift to the column. A null shift leaves the value unchanged."""
    return F.coalesce(F.col(column) + F.col(shift_column), F.col(column))


def apply_scenarios(
    df: DataFrame,
    scenarios_df: DataFrame,
    overrides: Mapping[str, Column],
    name_column: str = "scenario",
    per_pass: int = SCENARIOS_PER_PASS,
) -> DataFrame:
    """Return one row per input row and scenario: the scenario name, then the ``df`` columns with ``overrides`` applied.

    ``overrides`` may reference columns of both tables. Rows are exploded within their partitions, with no shuffle.
    """
    num_passes = max(1, math.ceil(scenarios_df.count() / per_pass))

    def expand_rows(pass_no: int) -> DataFrame:
        settings_df = scenarios_df.filter(
            F.pmod(F.xxhash64(name_column), num_passes) == pass_no
        ).agg(F.collect_list(F.struct("*")))
        return df.withColumn("_settings", settings_df.scalar()).select(
            *df.columns, F.inline("_settings")
        )

    expanded_df = reduce(DataFrame.unionByName, map(expand_rows, range(num_passes)))
    return expanded_df.withColumns(dict(overrides)).select(name_column, *df.columns)
