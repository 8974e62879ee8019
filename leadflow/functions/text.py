"""Text keys of the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.sqltext import quote_ident, sql_string


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Text without surrounding white space of any kind."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\f\r\u00a0"))


def truncate_label(c: Column | str, n: int = 10) -> Column:
    """First ``n`` characters, so labels sharing a prefix merge into one group."""
    return F.substring(_col(c), 1, n)


def normalize_email(c: Column | str) -> Column:
    """Lower-cased e-mail without surrounding white space; NULL when nothing is left."""
    e = F.lower(strip(c))
    return F.when(e != "", e)


def email_domain(c: Column | str) -> Column:
    """Text after the last '@', trimmed and lower-cased; NULL without an '@'."""
    col = _col(c)
    return F.when(col.contains("@"),
                  F.lower(strip(F.substring_index(col, "@", -1))))


def text_or(name: str, null_text: str | None) -> Column:
    """Cast to text; NULL becomes ``null_text`` when one is given."""
    c = f"CAST({quote_ident(name)} AS STRING)"
    return F.expr(c if null_text is None else f"coalesce({c}, {sql_string(null_text)})")
