"""Column expressions: CSV NULL tokens, type parsers, calendar keys, text keys, ratios.

All are built from ``pyspark.sql.functions`` so they stay inside whole-stage codegen.
"""

from leadflow.functions.calendar import (
    local_day, month_key, month_key_from_parts, time_of_day, week_start,
)
from leadflow.functions.nulls import CSV_NULL_TOKENS, null_tokens
from leadflow.functions.parsing import (
    is_iso_datetime, parse_day_month_year, parse_flag, parse_instant, parse_iso_month,
    parse_local_timestamp, parse_utc_wall_clock, parse_whole_number,
)
from leadflow.functions.ratios import prorate, ratio
from leadflow.functions.text import email_domain, normalize_email, strip, text_or, truncate_label

__all__ = [
    "CSV_NULL_TOKENS", "email_domain", "is_iso_datetime", "local_day", "month_key",
    "month_key_from_parts", "normalize_email", "null_tokens", "parse_day_month_year",
    "parse_flag", "parse_instant", "parse_iso_month", "parse_local_timestamp",
    "parse_utc_wall_clock", "parse_whole_number", "prorate", "ratio", "strip", "text_or",
    "time_of_day", "truncate_label", "week_start",
]
