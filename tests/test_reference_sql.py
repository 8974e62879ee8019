import datetime as dt

import duckdb
import pandas as pd
import pytest

from leadflow.plans import clean, reference_sql, reports


def duck(data_dir, sql):
    con = duckdb.connect()
    for t in ["funnel_leads", "monthly_targets"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def rows(records):
    def norm(v):
        if v is None or v is pd.NA or v is pd.NaT:
            return None
        if isinstance(v, (dt.date, pd.Timestamp)):
            return str(pd.Timestamp(v))
        try:
            if v != v:
                return None
        except Exception:
            pass
        if isinstance(v, float):
            return round(v, 6)
        return int(v) if hasattr(v, "item") and float(v).is_integer() else v
    return sorted((tuple(norm(x) for x in r) for r in records), key=repr)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
@pytest.mark.parametrize("job,sql", [
    (reports.campaign_profile_share, reference_sql.CAMPAIGN_PROFILE_SHARE_SQL),
    (reports.monthly_funnel_summary, reference_sql.MONTHLY_FUNNEL_SUMMARY_SQL),
    (reports.touch_transitions, reference_sql.TOUCH_TRANSITIONS_SQL),
    (reports.hourly_lead_profile, reference_sql.HOURLY_LEAD_PROFILE_SQL),
    (clean.target_pivot_corrected, reference_sql.TARGET_PIVOT_CORRECTED_SQL),
    (clean.target_pivot, reference_sql.TARGET_PIVOT_SQL),
    (clean.clean_funnel_corrected, reference_sql.CLEAN_FUNNEL_CORRECTED_SQL),
    (clean.clean_funnel, reference_sql.CLEAN_FUNNEL_SQL),
])
def test_job_matches_reference_sql(spark, data_root, sf, job, sql):
    d = f"{data_root}/{sf}"
    got = job(spark, d)
    expected = duck(d, sql)[got.columns]
    assert rows(got.collect()) == rows(expected.itertuples(index=False))
