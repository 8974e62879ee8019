"""Readers of the input tables and CSV export files.

Inputs are read with declared all-text schemas, so nothing is inferred from the data and
ids such as ``'007'`` stay text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.schemas import FUNNEL_COLUMNS, SOURCE_COLUMNS, raw_funnel_schema, raw_targets_schema
from leadflow.session import fit_shuffles, stored


def table_path(data_dir: str, name: str) -> str:
    """Parquet location of an input table inside a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_funnel_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead rows as landed from the exports: 34 text columns plus source file and line."""
    path = table_path(data_dir, "funnel_leads")
    leads = spark.read.schema(raw_funnel_schema()).parquet(path)
    fit_shuffles(spark, path)
    return leads


def read_monthly_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target lines as landed from the targets file: seven text columns."""
    return spark.read.schema(raw_targets_schema()).parquet(table_path(data_dir, "monthly_targets"))


def read_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "column_rules"))


def _csv_reader(spark: SparkSession, schema):
    # Every field is read as text; the empty field arrives as NULL, which is also one of
    # the CSV NULL tokens applied later.  Quoted fields may hold commas, quotes and line
    # breaks, so a file is read by one task; exports are daily files of bounded size.
    return (spark.read.schema(schema).option("header", True).option("escape", '"')
            .option("mode", "PERMISSIVE").option("multiLine", True))


def read_export_csv(spark: SparkSession, paths: str | list[str], base_dir: str = "") -> DataFrame:
    """Read lead export CSV files with the declared text schema and record, per row, the
    export file (relative to ``base_dir``) and its line number (the header is line 1).

    Line numbers follow the order in which the file's one task reads its rows.  The rows are
    stored once with their positions, so a line number is the distance from the file's first row
    and whole files are neither shuffled nor sorted.  A record whose quoted values span several
    lines counts as one line."""
    df = _csv_reader(spark, raw_funnel_schema(with_source=False)).csv(paths)
    base = base_dir.rstrip("/") + "/" if base_dir else ""
    path = F.col("_metadata.file_path")
    # File paths carry the file system's scheme ('file:', 'hdfs://...'); keep what follows
    # the base folder.
    src = (F.when(path.contains(base), F.substring_index(path, base, -1)).otherwise(path)
           if base else path)
    df = stored(df.select(*FUNNEL_COLUMNS, src.alias("src_file"), F.monotonically_increasing_id().alias("_pos")))
    starts = df.groupBy("src_file").agg(F.min("_pos").alias("_start"))
    return (df.join(F.broadcast(starts), "src_file")  # one small row per file
              .withColumn("src_line", F.col("_pos") - F.col("_start") + 2)
              .select(*FUNNEL_COLUMNS, *SOURCE_COLUMNS))


def read_targets_csv(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read a monthly targets CSV file with the declared text schema."""
    return _csv_reader(spark, raw_targets_schema()).csv(paths)
