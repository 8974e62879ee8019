"""Reports over a handful of leads, small enough to check by hand."""

import datetime as dt

import pytest

from leadflow.plans import clean, harmonise, pacing, reports
from leadflow.plans.common import store
from tests.conftest import funnel_rows, target_rows

MARCH, APRIL = "exports/funnel_email_2025-03-05_s00.csv", "exports/funnel_email_2025-04-02_s00.csv"
D = dt.date
# Times are UTC; reports use UTC-03:00.
LEADS = [
    dict(id="a1", email="ana@x.com", first_touch_date="2025-03-01 12:00:00", campaign_first_touch="c1",
         last_touch_date="2025-03-03 15:00:00", campaign_last_touch="c1", account_first_touch="Latam", account_last_touch="Brasil",
         channel_first_touch="Email", channel_last_touch="email", icp_score="A", lead_type="HR", country="BR", qty_conversions="3.0",
         converted_to_mql="1", converted_to_sal="0", lead_created_month="2025-03-01", mql_created_month="2025-04-01",
         created_date="2025-03-01 12:00:00", lead_created_date="2025-03-01 12:00:00", mql_created_date="2025-03-02 12:00:00"),
    dict(id="a2", email=" ANA@X.com\t", first_touch_date="2025-03-02 12:00:00", campaign_first_touch="c1",
         last_touch_date="2025-03-04 15:00:00", campaign_last_touch="c2", account_last_touch="Brasil", channel_last_touch="Email",
         icp_score="A", lead_type="Newsletter", qty_conversions="3.0000000001", converted_to_mql="0", lead_created_month="2025-03-01"),
    dict(id="a3", email="bob@y.org", last_touch_date="2025-03-31 15:00:00", campaign_last_touch="c2", channel_last_touch="Email",
         lead_type="HR", country="PT", qty_conversions="1", converted_to_mql="1", converted_to_sal="1"),
    dict(id=" ", email="x", last_touch_date="not a date", icp_score="X"),
    dict(id="a1", email="ana@x.com", last_touch_date="2025-04-01 15:00:00", campaign_last_touch="c9", src_file=APRIL),
    dict(id="b1", last_touch_date="2025-04-01 01:00:00", campaign_last_touch="c3", account_last_touch="Brasil ", icp_score="A",
         lead_type="hr", country="BR", converted_to_mql="0", src_file=APRIL),
    dict(id="b2", email="c@y.org", last_touch_date="2025-02-30 10:00:00", icp_score="B", src_file=APRIL),
    dict(id="b3", email="d@y.org", last_touch_date="2025-04-01 10:00:00+25:00", icp_score="B", src_file=APRIL),
    dict(id="b2", email="c@y.org", last_touch_date="2025-02-30 10:00:00", icp_score="B", src_file=APRIL),
]
TARGETS = [
    ("Brasil", "Email", "LEAD", "A", "3", "30", "01/03/2025"), ("Brasil", "Email", "MQL", "A", "3", "10", "01/03/2025"),
    ("Brasil", "Email", "LEAD", "A", "4", "60", "01/04/2025"), (None, "Email", "LEAD", None, "3", "6", "01/03/2025"),
    ("Brasil", "Email", "Lead", "E", "13", " 5", "2025-03-01"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("by-hand"))
    rows = [dict({"src_file": MARCH}, **r) for r in LEADS]
    funnel_rows(spark, rows).write.parquet(f"{path}/funnel_leads.parquet")
    target_rows(spark, TARGETS).write.parquet(f"{path}/monthly_targets.parquet")
    return path


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=lambda r: [(v is None, str(v)) for v in r])


def test_cleaning_turns_unreadable_values_into_nulls(spark, folder):
    got = {r.id: r for r in clean.clean_funnel_corrected(spark, folder).collect()}
    assert set(got) == {"a1", "a2", "a3", " ", "b1", "b2", "b3"}
    assert got["a1"].last_touch_date == dt.datetime(2025, 3, 3, 12) and got["a1"].qty_conversions == 3
    assert got["a2"].qty_conversions is None  # a fraction, however small
    assert got["b2"].last_touch_date is None and got["b3"].last_touch_date is None


def test_monthly_attainment_matches_missing_keys(spark, folder):
    got = rows(reports.monthly_attainment(spark, folder), "mes_ano", "account", "icp_score", "leads", "meta_leads", "attain_leads")
    assert got == [("2025-03", "Brasil", "A", 2, 30, 2 / 30), ("2025-03", "Brasil ", "A", 1, 0, None),
                   ("2025-03", None, None, 1, 6, 1 / 6), ("2025-04", "Brasil", "A", 0, 60, 0.0),
                   (None, "Brasil", "E", 0, 0, None)]


def test_segments_and_touches(spark, folder):
    assert rows(reports.first_vs_last_touch_campaigns(spark, folder), "campaign", "first_leads", "last_leads", "last_mqls",
                "same_touch_leads") == [("c1", 2, 1, 1, 1), ("c2", 0, 2, 1, 0), ("c3", 0, 1, 0, 0)]
    assert rows(reports.repeat_email_leads(spark, folder), "email_key", "leads", "mqls") == [("ana@x.com", 2, 1)]
    domains = {r.domain: (r.leads, r.distinct_emails) for r in reports.email_domain_stats(spark, folder).collect()}
    assert domains == {"x.com": (2, 1), "y.org": (3, 3), None: (2, 1)}
    rates = reports.conversion_rates_by_segment(spark, folder)
    assert sum(r.leads for r in rates.collect()) == 7


def test_calendar_reports(spark, folder):
    assert rows(reports.hr_leads_daily(spark, folder), "day", "account", "campaign_last_touch", "hr_leads", "hr_share") == [
        (D(2025, 3, 3), "Brasil", "c1", 1, 1.0), (D(2025, 3, 31), None, "c2", 1, 1.0)]
    assert rows(reports.top_campaigns_by_month(spark, folder), "mes_ano", "position", "campaign_last_touch", "leads") == [
        ("2025-03", 1, "c2", 2), ("2025-03", 2, "c1", 1), ("2025-03", 3, "c3", 1)]
    weekly = {(r.account, r.week_start): r.leads for r in reports.weekly_leads_growth(spark, folder).collect()}
    assert weekly == {("Brasil", D(2025, 3, 3)): 2, (None, D(2025, 3, 31)): 1, ("Brasil ", D(2025, 3, 31)): 1}
    assert rows(reports.cohort_conversion(spark, folder), "cohort", "months_to_mql", "leads", "mqls") == [
        (D(2025, 3, 1), 1, 1, 1), (D(2025, 3, 1), None, 1, 0), (None, None, 5, 1)]
    levels = {r.level: 0 for r in reports.leads_subtotals(spark, folder).collect()}
    for r in reports.leads_subtotals(spark, folder).collect():
        levels[r.level] += r.leads
    assert levels == {0: 7, 1: 7, 2: 7}
    projection = {r.account: r.projected_leads for r in reports.month_end_projection(spark, folder).collect()}
    assert projection == {"Brasil": 2.0, "Brasil ": 1.0, None: 1.0}  # the month is complete
    assert sum(r.leads for r in reports.unmatched_target_groups(spark, folder).collect()) == 2


def test_weekly_pacing_mixes_months(spark, folder):
    got = {(r.account, r.week_start): (r.leads, round(r.week_target, 6)) for r in pacing.weekly_target_pacing(spark, folder).collect()}
    assert got["Brasil", D(2025, 3, 3)] == (2, 7.0)
    assert got["Brasil", D(2025, 3, 31)] == (0, round((30 + 6 * 60) / 30, 6))
    assert got[None, D(2025, 3, 31)] == (1, 0.2) and got["Brasil ", D(2025, 3, 31)] == (1, 0.0)


def test_figures_grow_with_exports(spark, folder):
    assert rows(pacing.daily_figure_revisions(spark, folder), "data_referencia", "account", "export_day", "new_leads",
                "leads_known", "share_known") == [
        (D(2025, 3, 3), "Brasil", D(2025, 3, 5), 1, 1, 1.0), (D(2025, 3, 4), "Brasil", D(2025, 3, 5), 1, 1, 1.0),
        (D(2025, 3, 31), "Brasil ", D(2025, 4, 2), 1, 1, 1.0), (D(2025, 3, 31), None, D(2025, 3, 5), 1, 1, 1.0)]


def test_people_scores(spark, folder):
    assert rows(pacing.people_rfm_segments(spark, folder), "email_key", "recency_days", "leads", "conversions", "recency_score",
                "frequency_score", "conversion_score") == [("ana@x.com", 27, 2, 3, 1, 3, 3), ("bob@y.org", 0, 1, 1, 3, 1, 1)]


def test_spellings_become_one(spark, folder):
    known = harmonise.harmonise_dimension_values(spark, folder)
    got = {(r.dimension, r.value): r.canonical_value for r in known.collect()}
    assert got["account", "Brasil "] == "Brasil" and got["channel", "email"] == "Email" and got["lead_type", "hr"] == "HR"
    leads = store(spark, folder).read("clean", "clean_funnel_harmonised")
    again = harmonise.spellings(leads, store(spark, folder).read("clean", "clean_metas_harmonised"))
    assert again.filter("value != canonical_value").count() == 0 and leads.count() == 7


def test_touch_transitions_count_missing_values(spark, folder):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in reports.touch_transitions(spark, folder).collect()}
    assert got == {("Email", "email", "Latam", "Brasil"): (1, 1), (None, "Email", None, "Brasil"): (1, 0), (None, "Email", None, None): (1, 1),
                   (None, None, None, "Brasil "): (1, 0), (None, None, None, None): (3, 0)}


def test_profile_shares_of_campaigns(spark, folder):
    got = {tuple(r)[:2]: tuple(r)[2:] for r in reports.campaign_profile_share(spark, folder).collect()}
    assert got == {("c1", "A"): (1, 1.0), ("c2", "A"): (1, 0.5), ("c2", None): (1, 0.5), ("c3", "A"): (1, 1.0)}


def test_hours_are_local(spark, folder):
    got = {tuple(r)[:3]: tuple(r)[3:] for r in reports.hourly_lead_profile(spark, folder).collect()}
    assert got == {("Brasil", 1, 12): (1, 1), ("Brasil", 2, 12): (1, 0), (None, 1, 12): (1, 1), ("Brasil ", 1, 22): (1, 0)}
