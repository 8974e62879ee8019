"""NULL tokens of the CSV exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.sqltext import quote_ident, sql_string

# Values that the CSV reader of the exports treats as missing (the common pandas
# defaults).  Matching is exact: case and surrounding blanks matter.
CSV_NULL_TOKENS = [
    "", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "-NaN", "-nan", "None",
    "<NA>", "#N/A", "#N/A N/A", "#NA", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
]


def null_tokens_sql(expr: str, tokens: list[str] | None = None) -> str:
    toks = CSV_NULL_TOKENS if tokens is None else tokens
    return f"CASE WHEN {expr} IN ({', '.join(sql_string(t) for t in toks)}) THEN NULL ELSE {expr} END"


def null_tokens(name: str, tokens: list[str] | None = None) -> Column:
    """NULL when the column's value is exactly one of ``tokens``, else the value unchanged.
    Built as one SQL expression, so applying it to many columns stays cheap to plan."""
    return F.expr(null_tokens_sql(quote_ident(name), tokens))
