import pytest
from pyspark.sql import functions as F

from leadflow.sources.exports import read_header_csv, write_single_csv
from leadflow.schemas import FUNNEL_COLUMNS
from leadflow.sources.files import read_export_csv
from leadflow.sources.warehouse import DeclaredTypeError, TableStore, conform


def test_replace_append_and_failed_write(spark, tmp_path):
    st = TableStore(spark, str(tmp_path / "wh"))
    st.replace(spark.range(3), "delivery", "t")
    assert st.read("delivery", "t").count() == 3
    st.append(spark.range(2), "delivery", "t")
    assert st.read("delivery", "t").count() == 5
    bad = spark.range(3).select((F.col("id") / F.lit(0)).cast("long").alias("id"))
    spark.conf.set("spark.sql.ansi.enabled", "true")
    with pytest.raises(Exception):
        st.replace(bad, "delivery", "t")
    assert st.read("delivery", "t").count() == 5  # previous content intact
    st.replace(spark.range(1), "delivery", "t")
    assert st.read("delivery", "t").count() == 1


def test_partition_replace_keeps_other_partitions(spark, tmp_path):
    st = TableStore(spark, str(tmp_path / "wh"))
    df = spark.createDataFrame([("2025-01", 1), ("2025-02", 2)], "m string, v long")
    st.replace_partitions(df, "d", "p", "m", ["2025-01", "2025-02"])
    st.replace_partitions(spark.createDataFrame([("2025-02", 5)], "m string, v long"), "d", "p", "m", ["2025-02"])
    assert sorted(r.v for r in st.read("d", "p").collect()) == [1, 5]


def test_conform_refuses_values_that_do_not_fit(spark):
    df = spark.createDataFrame([("AB", 1)], "icp_score string, leads long")
    with pytest.raises(DeclaredTypeError):
        conform(df, [("icp_score", "char(1)", 1), ("leads", "int", None)])


def test_single_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("a,b", 1), ('q"x', 2), (None, 3)], "c string, n long")
    path = str(tmp_path / "out.csv")
    write_single_csv(df, path)
    write_single_csv(df, path)  # replaces the earlier file
    back = read_header_csv(spark, path, "c string, n long")
    assert sorted(back.collect(), key=lambda r: r.n) == sorted(df.collect(), key=lambda r: r.n)
    assert open(path).readline().strip() == "c,n"


def test_export_csv_records_file_and_line(spark, tmp_path):
    from leadflow.schemas import FUNNEL_COLUMNS
    d = tmp_path / "exports"
    d.mkdir()
    header = ",".join(FUNNEL_COLUMNS)
    body = [",".join([f"id{i}"] + ["NA"] * (len(FUNNEL_COLUMNS) - 1)) for i in range(5)]
    (d / "funnel_email_2025-01-02_s00.csv").write_text("\n".join([header, *body]) + "\n")
    df = read_export_csv(spark, str(d), base_dir=str(tmp_path))
    rows = sorted((r.id, r.src_file, r.src_line) for r in df.collect())
    assert rows[0] == ("id0", "exports/funnel_email_2025-01-02_s00.csv", 2)
    assert [r[2] for r in rows] == [2, 3, 4, 5, 6]


def test_export_lines_are_numbered_per_file_without_sorting(spark, tmp_path):
    d = tmp_path / "exports"
    d.mkdir()
    header = ",".join(FUNNEL_COLUMNS)
    for name, ids in {"a.csv": ["x", "y", "x"], "b.csv": ["z"]}.items():
        (d / name).write_text("\n".join([header, *[i + "," * (len(FUNNEL_COLUMNS) - 1) for i in ids]]) + "\n")
    df = read_export_csv(spark, str(d), base_dir=str(tmp_path))
    got = sorted((r.src_file, r.src_line, r.id) for r in df.select("src_file", "src_line", "id").collect())
    assert got == [("exports/a.csv", 2, "x"), ("exports/a.csv", 3, "y"), ("exports/a.csv", 4, "x"), ("exports/b.csv", 2, "z")]
    assert "Window" not in df._jdf.queryExecution().optimizedPlan().toString()
