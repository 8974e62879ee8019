"""Quoting for the SQL expression text that the column parsers are built from."""

from __future__ import annotations


def quote_ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_string(value: str) -> str:
    """A Spark SQL string literal holding ``value`` exactly."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_regex(pattern: str) -> str:
    """A raw Spark SQL string literal for a regular expression (no escape processing)."""
    if "'" in pattern:
        raise ValueError("pattern may not contain a single quote")
    return "r'" + pattern + "'"
