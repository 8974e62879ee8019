"""Publish small delivery tables as single header CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def write_single_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as one comma-separated file with a header at ``path``, replacing an
    earlier file there in one rename.  Values holding commas, quotes or line breaks are
    quoted, surrounding blanks stay, and an empty text is written as ``""``, a NULL as nothing.  Meant for bounded results (leaderboards): the rows meet in one task."""
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    tmp = f"{path}.tmp-{uuid.uuid4().hex}"
    (df.coalesce(1).write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(tmp))
    hpath = jvm.org.apache.hadoop.fs.Path
    fs = hpath(tmp).getFileSystem(conf)
    parts = [s.getPath() for s in fs.listStatus(hpath(tmp)) if s.getPath().getName().startswith("part-")]
    if len(parts) != 1:
        raise RuntimeError(f"expected one CSV part file in {tmp}, found {len(parts)}")
    fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(hpath(path).toUri(), conf)
    opts = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    opts[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    fc.rename(parts[0], hpath(path), opts)
    fs.delete(hpath(tmp), True)  # the temporary folder written above
    return path


def read_header_csv(spark, path: str, schema) -> DataFrame:
    """Read back what ``write_single_csv`` wrote, empty texts and NULLs kept apart."""
    return (spark.read.schema(schema).option("header", True).option("escape", '"').option("multiLine", True)
            .option("emptyValue", "").csv(path))
