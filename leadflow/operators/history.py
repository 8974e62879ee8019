"""Keyed change history and latest state of lead rows across exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.operators.cleaning import keep_last
from leadflow.schemas import FUNNEL_COLUMNS


def latest_rows(rows: DataFrame) -> DataFrame:
    """One row per id: the last in source order."""
    return keep_last(rows, ["id"], ["src_file", "src_line"])


def with_digest(rows: DataFrame, value_columns: list[str] | None = None) -> DataFrame:
    """Add ``_digest``: 128 bits over the values, equal exactly when all values are (NULL equals NULL)."""
    # NULLs are hashed as such, not skipped, so equal digests mean equal rows.
    marked = [x for c in value_columns or FUNNEL_COLUMNS for x in (F.col(c), F.col(c).isNull())]
    return rows.withColumn("_digest", F.struct(F.xxhash64(*marked).alias("a"), F.xxhash64(F.lit(1), *marked).alias("b")))


def status_versions(rows: DataFrame, value_columns: list[str] | None = None) -> DataFrame:
    """Versioned history per id: in source order, a row starts a new version only when some
    value differs from the row before it (NULL equals NULL), which is the same as differing
    from the last kept version.  Adds ``version``, ``valid_until_file`` (file of the next
    version) and ``is_current``."""
    return digest_versions(with_digest(rows, value_columns))


def digest_versions(rows: DataFrame) -> DataFrame:
    """:func:`status_versions` of rows that carry the ``_digest`` of their values, so the values
    themselves need not be there.

    Rows are compared and numbered within each file first.  Across files, an id has one small
    row per file (a digest of its last values, a count of versions), so an id that fills many
    files, such as a blank one, is never ordered in one task."""
    here = ["id", "src_file"]
    in_file = Window.partitionBy(*here).orderBy("src_line")
    over_files = Window.partitionBy("id").orderBy("src_file")
    before = (rows.groupBy(*here).agg(F.max_by("_digest", "src_line").alias("_last"))
              .select(*here, F.lag("_last").over(over_files).alias("_before")))
    kept = (rows.join(before, here).withColumn("_prev", F.coalesce(F.lag("_digest").over(in_file), F.col("_before")))
            .filter(~F.col("_digest").eqNullSafe(F.col("_prev"))).drop("_prev", "_before", "_digest"))
    later = Window.partitionBy("id").orderBy("src_file").rowsBetween(Window.unboundedPreceding, -1)
    files = (kept.groupBy(*here).agg(F.count("*").alias("_n"))
             .select(*here, F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_earlier"),
                     F.lead("src_file").over(over_files).alias("_next_file")))
    following = F.coalesce(F.lead("src_file").over(in_file), F.col("_next_file"))
    return (kept.join(files, here)
            .withColumn("version", (F.row_number().over(in_file) + F.col("_earlier")).cast("long"))
            .withColumn("valid_until_file", following)
            .withColumn("is_current", following.isNull())
            .drop("_earlier", "_next_file"))
