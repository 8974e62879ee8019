"""What jobs over whole lead rows send through a shuffle."""

import re

from leadflow.operators.cleaning import clean_funnel_rows
from leadflow.plans import harmonise
from leadflow.presets import CORRECTED
from leadflow.session import fit_shuffles
from tests.conftest import funnel_rows


def plan(df, kind="optimizedPlan"):
    return getattr(df._jdf.queryExecution(), kind)().toString()


def test_leads_are_typed_before_the_first_rows_are_picked(spark):
    text = plan(clean_funnel_rows(funnel_rows(spark, [{"id": "a"}]), CORRECTED))
    assert text.index("Window") < text.index("convert_timezone")


def test_rows_are_not_shuffled_by_label(spark):
    leads = clean_funnel_rows(funnel_rows(spark, [dict(id="a", country="br"), dict(id="b", country="BR"), dict(id="c", country="BR"), dict(id="d")]), CORRECTED)
    known = spark.createDataFrame([("country", "br", "BR", 1), ("country", "BR", "BR", 2)], "dimension string, value string, canonical_value string, cells long")
    out = harmonise.harmonised(leads, known, 0)
    assert plan(out).count("strategy=broadcast") == sum(len(columns[0]) for columns in harmonise.DIMENSIONS.values())
    assert sorted((r.id, r.country) for r in out.collect()) == [("a", "BR"), ("b", "BR"), ("c", "BR"), ("d", None)]


def test_a_task_can_sort_the_lead_rows_it_reads(spark):
    """Lead rows take 13 times their Parquet size in memory; half a gigabyte is there in any task."""
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    assert size.endswith("m") and 13 * int(size[:-1]) <= 512


def test_large_tables_start_shuffles_with_more_partitions(spark, tmp_path):
    started = []
    for size in (1 << 20, 80 << 20):
        with open(tmp_path / "table", "wb") as f:
            f.truncate(size)
        fit_shuffles(spark, str(tmp_path / "table"))
        started.append(int(spark.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")))
    assert started == [4, 11]
