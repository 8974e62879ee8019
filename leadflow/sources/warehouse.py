"""Layered Parquet tables with atomic publication.

A table is a folder of immutable Parquet snapshots plus a numbered commit log::

    <root>/<layer>/<table>/data/<snapshot id>/part-*.parquet
    <root>/<layer>/<table>/_commits/00000000000000000001.json

A commit file lists the snapshots that make up the table and its schema.  Readers take the
highest commit.  A writer first writes its snapshot completely, then the commit file
under another name, and renames that to the next number without overwriting; a job that
fails before that leaves the table exactly as it was, never empty or partial.  ``replace``
commits only the new snapshot, ``append`` commits the previous snapshots plus the new one.
All file operations go through Hadoop's FileSystem API, so the same code runs on local disk,
HDFS or an object store.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_MIN, INT_MAX = -2147483648, 2147483647


class TableStore:
    """Raw, clean and delivery tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    # -- paths ---------------------------------------------------------------------------
    def location(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name}"

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    # -- commit log ----------------------------------------------------------------------
    def _latest_commit(self, layer: str, name: str) -> tuple[int, dict | None]:
        log = f"{self.location(layer, name)}/_commits"
        fs = self._fs(log)
        if not fs.exists(self._path(log)):
            return 0, None
        numbers = [int(s.getPath().getName()[:-5]) for s in fs.listStatus(self._path(log))
                   if s.getPath().getName().endswith(".json")]
        if not numbers:
            return 0, None
        n = max(numbers)
        stream = fs.open(self._path(f"{log}/{n:020d}.json"))
        try:
            text = self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return n, json.loads(text)

    def _commit(self, layer: str, name: str, number: int, entry: dict) -> None:
        folder = f"{self.location(layer, name)}/_commits"
        aside, final = f"{folder}/{uuid.uuid4().hex}.tmp", f"{folder}/{number:020d}.json"
        out = self._fs(aside).create(self._path(aside), False)
        try:
            out.write(bytearray(json.dumps(entry).encode("utf-8")))
        finally:
            out.close()
        # The complete file takes its place at once; fails if another writer took the number.
        hadoop = self._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.NONE
        context = hadoop.FileContext.getFileContext(self._path(final).toUri(), self._conf)
        try:
            context.rename(self._path(aside), self._path(final), options)
        except Exception:
            self._fs(aside).delete(self._path(aside), False)  # the file written above
            raise

    # -- public API ------------------------------------------------------------------------
    def exists(self, layer: str, name: str) -> bool:
        return self._latest_commit(layer, name)[1] is not None

    def version(self, layer: str, name: str) -> int:
        return self._latest_commit(layer, name)[0]

    def _write_snapshot(self, df: DataFrame, layer: str, name: str,
                        partition_by: list[str] | None = None) -> str:
        snap = f"data/{uuid.uuid4().hex}"
        w = df.write.mode("errorifexists")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(f"{self.location(layer, name)}/{snap}")
        return snap

    def _commit_next(self, layer: str, name: str, make_entry) -> None:
        """Commit ``make_entry(previous entry)`` as the next version.  When a concurrent
        writer took that version number first, rebuild the entry on top of its commit and
        try the following number."""
        while True:
            n, entry = self._latest_commit(layer, name)
            try:
                self._commit(layer, name, n + 1, make_entry(entry))
                return
            except Exception as e:  # the create-if-absent lost the race
                if "FileAlreadyExists" not in str(e) and "already exists" not in str(e):
                    raise

    def replace(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Publish ``df`` as the whole content of the table and return the table."""
        snap = self._write_snapshot(df, layer, name)
        self._commit_next(layer, name, lambda _: {"snapshots": [snap], "schema": df.schema.json(),
                                                  "mode": "replace"})
        return self.read(layer, name)

    def append(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        """Add ``df``'s rows to the table; return the rows this call added."""
        snap = self._write_snapshot(df, layer, name)
        self._commit_next(layer, name, lambda entry: {
            "snapshots": (entry["snapshots"] if entry else []) + [snap],
            "schema": df.schema.json(), "mode": "append"})
        return self._read_snapshots(layer, name, [snap], df.schema)

    def replace_partitions(self, df: DataFrame, layer: str, name: str, column: str,
                           values: list[str]) -> DataFrame:
        """Replace only the partitions ``column = v`` for ``v`` in ``values`` with the rows
        of ``df`` (which must hold rows of those partitions only; a listed partition with
        no rows is removed).  Other partitions keep their files; one atomic commit."""
        snap = self._write_snapshot(df, layer, name, partition_by=[column])
        snap_path = f"{self.location(layer, name)}/{snap}"
        fs = self._fs(snap_path)
        written = {s.getPath().getName() for s in fs.listStatus(self._path(snap_path)) if s.isDirectory()}
        written = {d: f"{snap}/{d}" for d in written if d.startswith(f"{column}=")}
        gone = {f"{column}={v}" for v in values}
        schema = df.drop(column).schema

        def entry_after(entry: dict | None) -> dict:
            parts = {d: p for d, p in (entry or {}).get("partitions", {}).items() if d not in gone} | written
            return {"snapshots": sorted(parts.values()), "partitions": parts,
                    "schema": schema.json(), "mode": "partitions"}

        self._commit_next(layer, name, entry_after)
        return self.read(layer, name)

    def create_if_missing(self, layer: str, name: str, schema: T.StructType) -> None:
        """Create an empty table with a declared schema unless the table exists."""
        n, entry = self._latest_commit(layer, name)
        if entry is None:
            self._commit(layer, name, n + 1,
                         {"snapshots": [], "schema": schema.json(), "mode": "create"})

    def read(self, layer: str, name: str) -> DataFrame:
        _, entry = self._latest_commit(layer, name)
        if entry is None:
            raise FileNotFoundError(f"table {layer}.{name} does not exist under {self.root}")
        schema = T.StructType.fromJson(json.loads(entry["schema"]))
        return self._read_snapshots(layer, name, entry["snapshots"], schema)

    def _read_snapshots(self, layer, name, snaps, schema) -> DataFrame:
        if not snaps:
            return self.spark.createDataFrame([], schema)
        paths = [f"{self.location(layer, name)}/{s}" for s in snaps]
        return self.spark.read.schema(schema).parquet(*paths)


def declared_violations(df: DataFrame, declared: list[tuple[str, str, int | None]]) -> DataFrame:
    """Count, per declared column with a limit, the values that would not fit: text longer
    than its CHAR/VARCHAR length (trailing blanks count) and integers outside 32 bits.
    One aggregate over ``df``; one row per limited column."""
    checks = []
    for col, typ, length in declared:
        c = F.col(col)
        if length is not None:
            checks.append((col, typ, F.count_if(c.isNotNull() & (F.length(c) > length))))
        elif typ == "int":
            checks.append((col, typ, F.count_if(c.isNotNull() & ((c < INT_MIN) | (c > INT_MAX)))))
    row = df.agg(*[F.coalesce(e, F.lit(0)).cast("long").alias(f"v{i}")
                   for i, (_, _, e) in enumerate(checks)])
    stack = ", ".join(f"'{col}', '{typ}', v{i}" for i, (col, typ, _) in enumerate(checks))
    return row.selectExpr(f"stack({len(checks)}, {stack}) as (column_name, declared_type, violations)")


class DeclaredTypeError(ValueError):
    """Rows do not fit the declared types of their table."""


def conform(df: DataFrame, declared: list[tuple[str, str, int | None]],
            check: bool = True) -> DataFrame:
    """Order and cast columns to a declared table: CHAR/VARCHAR become bounded text,
    ``int`` becomes 32-bit.  With ``check`` the rows are first counted against the limits
    (one small aggregate) and the write is refused when any value would not fit."""
    if check:
        bad = [r for r in declared_violations(df, declared).collect() if r["violations"] > 0]
        if bad:
            raise DeclaredTypeError(
                "values do not fit the declared types: "
                + ", ".join(f"{r['column_name']} {r['declared_type']}: {r['violations']}"
                            for r in bad))
    cols = []
    for col, typ, _ in declared:
        spark_type = "string" if typ.startswith(("char", "varchar")) else typ
        cols.append(F.col(col).cast(spark_type).alias(col))
    return df.select(*cols)
