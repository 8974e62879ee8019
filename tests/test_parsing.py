import datetime as dt

from pyspark.sql import functions as F

from leadflow.functions import (
    month_key_from_parts, null_tokens, parse_day_month_year, parse_flag, parse_iso_month,
    parse_local_timestamp, parse_whole_number, truncate_label,
)
from leadflow.functions.parsing import local_timestamp_sql


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr).collect()]


def test_null_tokens_are_exact(spark):
    got = one_col(spark, ["NA", " NA", "na", "", "None", "x", None, "#N/A N/A"], null_tokens("v"))
    assert got == [None, " NA", "na", None, None, "x", None, None]


def test_local_timestamp_reads_zone_and_shifts_to_utc_minus_3(spark):
    got = one_col(spark, ["2025-01-01 06:36:36", "2025-01-01T17:14:39Z",
                          "2025-01-01T12:31:42-03:00", "02/09/2025 18:43", "not a date",
                          "2025-01-01", None], parse_local_timestamp("v"))
    assert got == [dt.datetime(2025, 1, 1, 3, 36, 36), dt.datetime(2025, 1, 1, 14, 14, 39),
                   dt.datetime(2025, 1, 1, 12, 31, 42), None, None, None, None]


def test_plain_timestamps_shift_by_the_offset_alone(spark):
    plain = ["2024-03-01 02:59:59", "2018-11-04 03:30:00", "1900-01-01T00:00:00", "2025-02-30 10:00:00"]
    got = one_col(spark, plain, parse_local_timestamp("v"))
    assert got == [dt.datetime(2024, 2, 29, 23, 59, 59), dt.datetime(2018, 11, 4, 0, 30), dt.datetime(1899, 12, 31, 21), None]
    assert got == one_col(spark, [v + "Z" for v in plain], parse_local_timestamp("v"))
    assert "convert_timezone" not in local_timestamp_sql("v").split(" WHEN ")[1]


def test_whole_numbers(spark):
    got = one_col(spark, ["3", "3.0", "2.5", "many", "1.250", " 7 ", None, "03"],
                  parse_whole_number("v"))
    assert got == [3, 3, None, None, None, 7, None, 3]


def test_flags_parity_and_corrected(spark):
    vals = ["1", "0", "1.0", "0.0", None, "", "sim", "true", "false", "2.5"]
    assert one_col(spark, vals, parse_flag("v", True)) == [
        True, False, True, False, True, True, True, True, False, True]
    assert one_col(spark, vals, parse_flag("v", False)) == [
        True, False, True, False, False, False, False, True, False, True]


def test_month_and_day_first_dates(spark):
    assert one_col(spark, ["2024-10-01", "2024-10", "x"], parse_iso_month("v")) == [
        dt.date(2024, 10, 1), None, None]
    vals = ["01/03/2025", "2025-03-01", None]
    assert one_col(spark, vals, parse_day_month_year("v", "M/d/yyyy")) == [dt.date(2025, 1, 3), None, None]
    assert one_col(spark, vals, parse_day_month_year("v", "d/M/yyyy")) == [dt.date(2025, 3, 1), None, None]


def test_dates_and_times_that_do_not_exist_are_null(spark):
    assert one_col(spark, ["0000-01-01", "2024-02-30", "2024-10-01\n", "0001-01-01"], parse_iso_month("v")) == [
        None, None, None, dt.date(1, 1, 1)]
    zoned = ["2024-03-01T02:59:59.1234567+05:30", "2024-02-30T00:00:00Z", "1969-12-31 23:59:59.5Z"]
    assert one_col(spark, zoned, parse_local_timestamp("v")) == [
        dt.datetime(2024, 2, 29, 18, 29, 59, 123456), None, dt.datetime(1969, 12, 31, 20, 59, 59, 500000)]


def test_month_key_propagates_null(spark):
    df = spark.createDataFrame([(dt.date(2025, 3, 1), 3), (None, 3), (dt.date(2025, 3, 1), None)],
                               "d date, m long")
    assert [r[0] for r in df.select(month_key_from_parts("d", "m")).collect()] == ["2025-03", None, None]


def test_truncate_label_merges_prefixes(spark):
    got = one_col(spark, ["Newsletter-Semanal", "Newsletter-Mensal", "HR"], truncate_label(F.col("v")))
    assert got == ["Newsletter", "Newsletter", "HR"]
