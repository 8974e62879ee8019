"""Physical plan checks: the shapes the jobs rely on at scale."""

from leadflow.plans.common import clean_funnel_frame
from leadflow.presets import CORRECTED


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def no_python(p):
    return not any(s in p for s in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython"))


def test_clean_dedup_limits_rows_before_the_shuffle_and_prunes_columns(spark, small_dir):
    p = plan(clean_funnel_frame(spark, small_dir, CORRECTED).select("id", "icp_score"))
    assert "WindowGroupLimit" in p and "Partial" in p
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "icp_score" in scan and "email" not in scan and "campaign_last_touch" not in scan
    assert no_python(p)
