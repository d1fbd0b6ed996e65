"""Quoting and escaping for Spark SQL identifiers and string literals."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def identifier(name: str) -> str:
    """Quote ``name`` as a single identifier, even if it contains dots, spaces or backticks."""
    return "`{}`".format(name.replace("`", "``"))


def named(name: str) -> Column:
    """Return the column called ``name``, treating special characters literally."""
    return F.col(identifier(name))


def qualified(name: str) -> str:
    """Quote each part of a dot-separated catalog name."""
    return ".".join(map(identifier, name.split(".")))


def string_literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
