"""Parsers for the text values of lead exports and target files.

Every parser returns NULL for text it does not accept instead of raising, so one bad
value never fails a job (ANSI mode is on in Spark 4).  Each parser is one SQL expression
over a column name: Spark parses it on the JVM side, which keeps planning a 34-column
cleaning projection fast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.sqltext import quote_ident, sql_regex, sql_string

# ISO date-time: date, space or 'T', hours and minutes, optional seconds and fraction,
# optional 'Z' or +HH:MM / -HH:MM offset.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}:\d{2})?$"
ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
PLAIN_DATETIME = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}$"
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})$"
NUMERIC = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
WHOLE = r"^[+-]?(\d+(\.0*)?|\.0+)$"
WHOLE_DIGITS = r"^([+-]?\d+)"
DAY_MONTH_YEAR = r"^\d{1,2}/\d{1,2}/\d{4}$"

# Local wall clock of the reports: UTC-03:00, a fixed offset without daylight saving.
LOCAL_OFFSET = "-03:00"


def _c(name: str) -> str:
    return quote_ident(name)


def instant_sql(c: str) -> str:
    """ISO date-time text as an instant, without an offset in UTC; NULL for other text and
    for days, times and offsets that do not exist."""
    zoned = f"CASE WHEN {c} RLIKE {sql_regex(ZONE_SUFFIX)} THEN {c} ELSE concat({c}, 'Z') END"
    return f"CASE WHEN {c} RLIKE {sql_regex(ISO_DATETIME)} THEN try_cast({zoned} AS TIMESTAMP) END"


def is_iso_datetime(name: str) -> Column:
    """True exactly when ``parse_local_timestamp`` reads the text."""
    return F.expr(f"({instant_sql(_c(name))}) IS NOT NULL")


def local_timestamp_sql(c: str, to_offset: str = LOCAL_OFFSET) -> str:
    # Most values are plain: whole seconds, no offset.  One pattern settles these, and adding the
    # fixed offset is much faster than convert_timezone, which reads zone names for every value.
    plain = f"length({c}) = 19 AND {c} RLIKE {sql_regex(PLAIN_DATETIME)}"
    shifted = f"try_cast({c} AS TIMESTAMP_NTZ) + INTERVAL {sql_string(to_offset)} HOUR TO MINUTE"
    utc = f"TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros({instant_sql(c)}) * INTERVAL '0.000001' SECOND"
    return (f"CASE WHEN {plain} THEN {shifted} "
            f"WHEN length({c}) >= 16 THEN convert_timezone('+00:00', {sql_string(to_offset)}, {utc}) END")


def parse_local_timestamp(name: str, to_offset: str = LOCAL_OFFSET) -> Column:
    """ISO date-time read as UTC (or its own offset), returned as the wall clock at
    ``to_offset`` without a zone.  Other text gives NULL."""
    return F.expr(local_timestamp_sql(_c(name), to_offset))


def parse_utc_wall_clock(name: str) -> Column:
    """ISO date-time as the UTC wall clock without a zone; other text NULL."""
    return parse_local_timestamp(name, "+00:00")


def parse_instant(name: str, allow_date: bool = True) -> Column:
    """ISO date-time (or a date alone, read as midnight) as an instant, reading text
    without an offset as UTC whatever the session zone is.  Other text gives NULL."""
    c = _c(name)
    iso = f"{c} RLIKE {sql_regex(ISO_DATETIME)}"
    text = (f"CASE WHEN {iso} AND NOT {c} RLIKE {sql_regex(ZONE_SUFFIX)} THEN concat({c}, 'Z') "
            f"WHEN {iso} THEN {c} ")
    if allow_date:
        text += f"WHEN {c} RLIKE {sql_regex(ISO_DATE)} THEN concat({c}, 'T00:00:00Z') "
    return F.expr(f"try_cast({text}END AS TIMESTAMP)")


def parse_iso_month(name: str) -> Column:
    """ISO ``YYYY-MM-DD`` text as a date, without any zone shift; other text NULL."""
    c = _c(name)
    # A cast reads dates much faster than a pattern does, but also takes the year 0.
    return F.expr(f"CASE WHEN length({c}) = 10 AND {c} RLIKE {sql_regex(ISO_DATE)} AND NOT startswith({c}, '0000') "
                  f"THEN try_cast({c} AS DATE) END")


def parse_day_month_year(name: str, pattern: str) -> Column:
    """Slash-separated date read with ``pattern`` (``d/M/yyyy`` or ``M/d/yyyy``)."""
    c = _c(name)
    return F.expr(f"CASE WHEN {c} RLIKE {sql_regex(DAY_MONTH_YEAR)} "
                  f"THEN try_to_date({c}, {sql_string(pattern)}) END")


def whole_number_sql(c: str) -> str:
    t = f"trim({c})"
    digits = f"regexp_extract({t}, {sql_regex(WHOLE_DIGITS)}, 1)"
    return (f"CASE WHEN {t} RLIKE {sql_regex(WHOLE)} "
            f"THEN try_cast(CASE WHEN {digits} = '' THEN '0' ELSE {digits} END AS BIGINT) END")


def parse_whole_number(name: str) -> Column:
    """Whole-number text as bigint: ``'3'`` and ``'3.0'`` are 3; fractions such as
    ``'2.5'``, ``'1.250'`` or ``'3.0000000001'`` and words give NULL.  The text decides, so no
    digit is too far behind the point."""
    return F.expr(whole_number_sql(_c(name)))


def parse_flag(name: str, default: bool) -> Column:
    """Boolean by meaning: numeric text is true unless zero, 'true'/'false' by word; NULL,
    empty and any other text give ``default``."""
    t = f"trim({_c(name)})"
    return F.expr(f"CASE WHEN {_c(name)} = '1' THEN true WHEN {_c(name)} = '0' THEN false "
                  f"WHEN {t} RLIKE {sql_regex(NUMERIC)} THEN try_cast({t} AS DOUBLE) <> 0 "
                  f"WHEN lower({t}) = 'true' THEN true WHEN lower({t}) = 'false' THEN false "
                  f"ELSE {'true' if default else 'false'} END")
