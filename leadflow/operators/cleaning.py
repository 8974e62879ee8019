"""Cleaning operators: NULL tokens, key filters, deduplication and typed casts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions import (
    null_tokens, parse_day_month_year, parse_flag, parse_iso_month, parse_local_timestamp,
    parse_whole_number, text_or,
)
from leadflow.presets import Preset
from leadflow.schemas import (
    FLAG_COLUMNS, FUNNEL_COLUMNS, INTEGER_COLUMNS, MONTH_COLUMNS, SOURCE_COLUMNS,
    TARGET_COLUMNS, TARGET_INTEGER_COLUMNS, TARGET_TEXT_COLUMNS, TEXT_COLUMNS,
    TIMESTAMP_COLUMNS,
)


def apply_null_tokens(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Turn CSV NULL tokens into NULL in ``columns`` (default: every text column)."""
    cols = columns if columns is not None else [
        f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.withColumns({c: null_tokens(c) for c in cols if c in df.columns})


def missing_key(key: str = "id") -> Column:
    """True when the key is NULL or empty; a key of blanks is present."""
    k = F.col(key)
    return k.isNull() | (k == "")


def drop_missing_key(df: DataFrame, key: str = "id") -> DataFrame:
    return df.filter(~missing_key(key))


def keep_first(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per key: the first in ``order``.  One shuffle on the keys; Spark limits
    each key's rows before and after that shuffle (WindowGroupLimit)."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def keep_last(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """One row per key: the last in ``order``."""
    desc = [(F.col(o) if isinstance(o, str) else o).desc() for o in order]
    return keep_first(df, keys, desc)


def source_order() -> list[Column]:
    """Source order of lead rows: export file name (which starts with the export day),
    then line."""
    return [F.col("src_file").asc(), F.col("src_line").asc()]


def dedup_rows(df: DataFrame) -> DataFrame:
    """Remove rows equal in every column (NULL equals NULL)."""
    return df.distinct()


def funnel_casts(preset: Preset) -> dict[str, Column]:
    """Typed expressions for every business column of a lead row."""
    exprs: dict[str, Column] = {}
    for c in MONTH_COLUMNS:
        exprs[c] = parse_iso_month(c)
    for c in TIMESTAMP_COLUMNS:
        exprs[c] = parse_local_timestamp(c)
    for c in TEXT_COLUMNS:
        exprs[c] = text_or(c, preset.null_text)
    for c in INTEGER_COLUMNS:
        exprs[c] = parse_whole_number(c)
    for c in FLAG_COLUMNS:
        exprs[c] = parse_flag(c, preset.flag_default)
    return exprs


def cast_by_spec(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Apply typed expressions to the columns present; absent ones are skipped and
    unlisted columns pass through unchanged, in their place."""
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def cast_funnel(df: DataFrame, preset: Preset) -> DataFrame:
    return cast_by_spec(df, funnel_casts(preset))


def target_casts(preset: Preset) -> dict[str, Column]:
    exprs: dict[str, Column] = {c: text_or(c, preset.null_text) for c in TARGET_TEXT_COLUMNS}
    for c in TARGET_INTEGER_COLUMNS:
        exprs[c] = parse_whole_number(c)
    exprs["data"] = parse_day_month_year("data", preset.target_date_format)
    return exprs


def clean_funnel_rows(raw: DataFrame, preset: Preset, keep_source: bool = False) -> DataFrame:
    """Raw lead rows to the typed clean table: NULL tokens, rows without id dropped, the
    first row per exact id in source order kept, typed casts.

    Casts come first: typed rows take much less room than text where rows are sorted and shuffled."""
    df = cast_funnel(drop_missing_key(apply_null_tokens(raw, FUNNEL_COLUMNS)), preset)
    df = keep_first(df, ["id"], source_order())
    return df if keep_source else df.drop(*SOURCE_COLUMNS)


def clean_target_rows(raw: DataFrame, preset: Preset) -> DataFrame:
    """Raw target lines to typed targets: NULL tokens, exact duplicate lines removed
    before any cast, typed casts."""
    df = dedup_rows(apply_null_tokens(raw.select(*TARGET_COLUMNS), TARGET_COLUMNS))
    return cast_by_spec(df, target_casts(preset))
