"""Reports on targets in force, conversion, people's paths and lead volume, over made-up leads that
are few enough to check by hand."""

import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest

from leadflow.plans import conversion, journeys, target_history, volume
from tests.conftest import funnel_rows, target_rows

D = dt.date


@pytest.fixture
def data_dir(spark, tmp_path):
    """Write leads and targets as the tables of a folder; returns the function that does so."""
    def write(leads=(), targets=(), revised=()):
        funnel_rows(spark, leads).write.mode("overwrite").parquet(f"{tmp_path}/funnel_leads.parquet")
        target_rows(spark, list(targets)).write.mode("overwrite").parquet(f"{tmp_path}/monthly_targets.parquet")
        target_rows(spark, list(revised)).write.mode("overwrite").parquet(f"{tmp_path}/monthly_targets_revised.parquet")
        return str(tmp_path)
    return write


def test_each_lead_gets_the_newest_earlier_target(spark, data_dir):
    def lead(i, day, account="Brasil", profile="A"):
        return dict(id=i, last_touch_date=f"{day} 15:00:00", account_last_touch=account, icp_score=profile)

    path = data_dir(
        [lead("before", "2025-01-31"), lead("own", "2025-02-01"), lead("gap", "2025-04-30"), lead("late", "2026-05-02"),
         lead("other", "2025-06-01", "Latam"), lead("none", "2025-06-01", None), dict(id="undated", icp_score="A")],
        [("Brasil", "Email", "LEAD", "A", "2", "30", "01/02/2025"), ("Brasil", "Email", "LEAD", "A", "2", "5", "03/02/2025"),
         ("Brasil", "Email", "LEAD", "A", "5", "70", "01/05/2025"), ("Brasil", "Email", "MQL", "A", "3", "9", "01/03/2025"),
         ("Brasil", "email", "LEAD", "A", "4", "9", "01/04/2025"), ("Brasil", "Email", "LEAD", "A", "13", "9", "01/04/2025"),
         ("Brasil", "Email", "LEAD", "A", "4", "NA", "01/04/2025"), (None, "Email", "LEAD", "A", "1", "9", "01/01/2025")])
    got = {r[0]: tuple(r[1:]) for r in target_history.target_in_force(spark, path).collect()}
    assert got == {
        "before": (D(2025, 1, 31), None, None, None), "own": (D(2025, 2, 1), D(2025, 2, 1), 35, 0),
        "gap": (D(2025, 4, 30), D(2025, 2, 1), 35, 2), "late": (D(2026, 5, 2), D(2025, 5, 1), 70, 12),
        "other": (D(2025, 6, 1), None, None, None), "none": (D(2025, 6, 1), None, None, None)}


def test_revised_targets(spark, data_dir):
    def line(conta, meta, month="1"):
        return (conta, "Email", "LEAD", "A", month, meta, f"01/0{month}/2025")

    old = [line("same", "5"), line("same", "5"), line("up", "5"), line("up", "6"), line("down", None), line("down", "3"), line("gone", "NA"),
           line(None, "7")]
    new = [line("same", "5"), line("up", "12"), line("down", "2"), line("new", "4"), line(None, "7"), line(None, "1")]
    rows = target_history.target_revision_log(spark, data_dir(targets=old, revised=new)).collect()
    assert {(r["conta"], r["mes_ano"], *r[5:]) for r in rows} == {
        ("up", "2025-01", 11, 12, "raised", 1), ("down", "2025-01", 3, 2, "lowered", -1), ("gone", "2025-01", 0, None, "removed", 0),
        ("new", "2025-01", None, 4, "added", 4), (None, "2025-01", 7, 8, "raised", 1)}
    assert target_history.target_revision_log(spark, data_dir(targets=old, revised=old[::-1])).isEmpty()


def test_survival_counts_open_leads_until_their_export(spark, data_dir):
    def lead(i, converted=None, flag="0", exported="2025-03-11", created="2025-03-01 15:00:00", profile="A"):
        return dict(id=i, icp_score=profile, lead_created_date=created, mql_created_date=converted, converted_to_mql=flag,
                    src_file=f"exports/funnel_email_{exported}_s00.csv")

    path = data_dir([
        lead("a", "2025-03-03 01:00:00", "1"), lead("b", "2025-03-06 15:00:00", "1"), lead("c", exported="2025-03-04"), lead("d"),
        lead("e", flag="1"), lead("f", "2025-02-01 15:00:00", "1"), lead("g", created=None), lead("h", exported="undated"),
        lead("i", "2025-03-01 16:00:00", "1", profile=None), lead("j", exported="2025-03-02"), lead("j", "2025-03-06 16:00:00", "1")])
    rows = conversion.mql_survival_curve(spark, path).collect()
    # a after 1 day (02 March local time), b and j after 5; c leaves after 3 days, d after 10.
    assert sorted([tuple(r)[:4] for r in rows], key=str) == [("A", 1, 5, 1), ("A", 5, 3, 2), (None, 0, 1, 1)]
    shares = {(r["icp_score"], r["days"]): r["converted_share"] for r in rows}
    assert shares["A", 1] == pytest.approx(0.2) and shares["A", 5] == pytest.approx(1 - 0.8 / 3) and shares[None, 0] == 1


def test_campaign_lift_allows_for_profiles(spark, data_dir):
    leads = [("x", "A", 1), ("x", "A", 1), ("y", "A", 0), ("y", "A", 0), ("y", None, 0), ("z", None, 0), (None, "A", 1)]
    path = data_dir([dict(id=str(i), campaign_last_touch=c, icp_score=p, converted_to_mql=str(m)) for i, (c, p, m) in enumerate(leads)])
    got = {r[0]: tuple(r[1:]) for r in conversion.campaign_mql_lift(spark, path).collect()}
    assert got == {"x": (2, 2, 1.0, 2.0, pytest.approx(math.sqrt(0.5))), "y": (3, 0, 1.0, 0.0, pytest.approx(math.sqrt(0.5))),
                   "z": (1, 0, 0.0, None, 0.0)}


def test_backlog_of_waiting_mqls(spark, data_dir):
    def lead(i, mql, sal=None, account="Brasil"):
        return dict(id=i, account_last_touch=account, mql_created_date=f"2025-03-0{mql} 15:00:00",
                    sal_created_date=sal and f"2025-03-0{sal} 15:00:00")

    path = data_dir([lead("a", 1, 3), lead("b", 2), lead("c", 2, 2), lead("d", 4, 1), lead("e", 4, account=None)])
    got = {(r["account"], r["day"].day): tuple(r)[2:] for r in conversion.mql_backlog_daily(spark, path).collect()}
    assert got == {("Brasil", 1): (1, 0, 1, 0.0), ("Brasil", 2): (2, 1, 2, 0.5), ("Brasil", 3): (0, 1, 1, 1.0), ("Brasil", 4): (0, 0, 1, 2.0),
                   (None, 1): (0, 0, 0, None), (None, 2): (0, 0, 0, None), (None, 3): (0, 0, 0, None), (None, 4): (1, 0, 1, 0.0)}


def test_days_between_leads_of_a_person(spark, data_dir):
    """Against a plain version, with one address on a third of all leads."""
    draw = random.Random(4)
    leads = [(f"{i:04}", draw.choice(["Hot@x.com", f"p{i % 40}@x.com", " hot@X.com"]), draw.choice("AB"),
              dt.datetime(2025, 1, 1, 12) + dt.timedelta(days=int(draw.expovariate(0.05)), hours=draw.randint(0, 2))) for i in range(600)]
    path = data_dir([dict(id=i, email=e, icp_score=p, last_touch_date=str(t)) for i, e, p, t in leads] + [dict(id="x", last_touch_date="2025-01-01 12:00:00")])
    people, gaps, counts = {}, {"A": [], "B": []}, {"A": 0, "B": 0}
    for i, e, p, t in leads:
        people.setdefault(e.strip().lower(), []).append((t, i, p))
        counts[p] += 1
    for own in people.values():
        for (t, _, p), (later, _, _) in itertools.pairwise(sorted(own)):
            gaps[p].append((later.date() - t.date()).days)
    for r in journeys.lead_velocity_by_profile(spark, path).collect():
        own = sorted(gaps[r["icp_score"]])
        least = [own[math.ceil(q * len(own)) - 1] for q in (0.25, 0.5, 0.75)]
        assert tuple(r)[1:] == (counts[r["icp_score"]], len(own), pytest.approx(np.mean(own)), *least)


def test_frequent_paths_match_all_subsequences(spark):
    draw = random.Random(5)
    people = {p: {c: draw.randint(0, 6) for c in draw.sample("abcdef", draw.randint(1, 6))} for p in range(60)}
    rows = [(str(p), c, dt.datetime(2025, 1, 1 + at), p % 3 == 0) for p, own in people.items() for c, at in own.items()]
    expected = {}
    for p, own in people.items():
        for n in range(2, 7):
            for path in itertools.permutations(own, n):
                if all(own[a] < own[b] for a, b in itertools.pairwise(path)):
                    count = expected.setdefault(path, [0, 0])
                    count[0] += 1
                    count[1] += p % 3 == 0
    table = spark.createDataFrame(rows, "person string, campaign string, at timestamp_ntz, mql boolean")
    got = {tuple(r["path"]): [r["people"], r["mql_people"]] for r in journeys.frequent_paths(table, 4).collect()}
    assert got == {path: n for path, n in expected.items() if n[0] >= 4} and max(map(len, got)) >= 3


def test_paths_need_ten_people(spark, data_dir):
    def person(i, second):
        return dict(id=str(i), email=f"p{i}@x.com" if i else None, campaign_first_touch="a", first_touch_date="2025-01-01 12:00:00",
                    campaign_last_touch=second, last_touch_date="2025-01-02 12:00:00", converted_to_mql=str(int(i < 4)))

    path = data_dir([person(i, "b" if i < 10 else "c") for i in range(19)])
    assert [tuple(r) for r in journeys.frequent_touch_paths(spark, path).collect()] == [(["a", "b"], 10, 4, 0.4)]


def _best_cuts(counts):
    """All ways to cut a short series, best first by total, number of cuts and their places."""
    n = len(counts)
    price = 3 * max(1, sum((b - a) ** 2 for a, b in itertools.pairwise(counts)) / (2 * (n - 1))) * math.log(n)
    ways = []
    for k in range(n):
        for cuts in itertools.combinations(range(1, n), k):
            runs = [counts[a:b] for a, b in itertools.pairwise([0, *cuts, n])]
            ways.append((round(sum(sum((x - sum(r) / len(r)) ** 2 for x in r) for r in runs) + price * k, 6), k, cuts))
    return [0, *min(ways)[2]]


@pytest.mark.parametrize("seed", range(25))
def test_level_runs_are_the_best_cut(seed):
    draw = random.Random(seed)
    counts = [draw.choice([0, 1, 60]) if seed % 2 else round(draw.gauss(40 * (i > 4), 1)) for i in range(draw.randint(2, 11))]
    assert volume.level_runs(np.array(counts)) == _best_cuts(counts)


def test_volume_breaks_cover_every_day(spark, data_dir):
    leads = [(day, "Brasil") for day in range(1, 21) for _ in range(3 if day <= 10 else 60)] + [(5, None)]
    path = data_dir([dict(id=str(i), account_last_touch=a, src_file=f"exports/funnel_email_2025-03-{d:02}_s00.csv") for i, (d, a) in enumerate(leads)]
                    + [dict(id="x", src_file="exports/undated.csv")])
    rows = sorted((tuple(r) for r in volume.lead_volume_breaks(spark, path).collect()), key=str)
    assert rows == [("Brasil", D(2025, 3, 1), D(2025, 3, 10), 30, 3.0), ("Brasil", D(2025, 3, 11), D(2025, 3, 20), 600, 60.0),
                    (None, D(2025, 3, 1), D(2025, 3, 20), 1, 0.05)]
    assert volume.lead_volume_breaks(spark, data_dir()).isEmpty()
