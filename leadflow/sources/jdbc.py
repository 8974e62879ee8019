"""Exchange tables with a relational warehouse over JDBC.

Writes replace the rows of a declared table while keeping its DDL (``truncate``), in
parallel batches; reads split a table on a numeric or date column into parallel range
queries.  The JDBC driver jar of the database must be on the cluster's classpath."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.sources.warehouse import conform


def replace_rows(df: DataFrame, url: str, table: str, declared=None, properties: dict | None = None,
                 batch_size: int = 10_000, writers: int = 8) -> None:
    """Replace the rows of ``table`` (keeping its declared schema) with ``df``.  With
    ``declared`` the rows are first fitted to the declared types, and refused when a value
    would not fit."""
    rows = conform(df, declared) if declared else df
    (rows.repartition(writers).write.format("jdbc")
     .options(url=url, dbtable=table, truncate="true", batchsize=str(batch_size), **(properties or {}))
     .mode("overwrite").save())


def read_table(spark: SparkSession, url: str, table: str, split_column: str | None = None,
               lower=None, upper=None, partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a warehouse table, in ``partitions`` parallel range queries on ``split_column``
    when one is given."""
    r = spark.read.format("jdbc").options(url=url, dbtable=table, **(properties or {}))
    if split_column:
        r = r.options(partitionColumn=split_column, lowerBound=str(lower), upperBound=str(upper),
                      numPartitions=str(partitions))
    return r.load()
