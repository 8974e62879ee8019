"""Jobs stopped between two commits, or inside one, end like an undisturbed run."""

import pytest

from leadflow.operators.graph import component_labels
from leadflow.operators.history import status_versions
from leadflow.sources.warehouse import TableStore
from tests.conftest import funnel_rows, target_rows

FILES = [f"exports/funnel_email_2025-03-0{d}_s00.csv" for d in range(1, 5)]


class Stopped(Exception):
    pass


@pytest.fixture
def folder(spark, tmp_path):
    rows = [dict(id=i, email=f"{i}@x.com", last_touch_date=f"2025-0{1 + f}-02 12:00:00", account_last_touch="Brasil", icp_score="A",
                 converted_to_mql=str(f % 2), src_file=name) for f, name in enumerate(FILES) for i in ("p", "q", f"only{f}")]
    funnel_rows(spark, rows).write.parquet(f"{tmp_path}/funnel_leads.parquet")
    target_rows(spark, [("Brasil", "Email", "LEAD", "A", "1", "30", "01/01/2025")]).write.parquet(f"{tmp_path}/monthly_targets.parquet")
    return str(tmp_path)


def stop_once(monkeypatch, owner, name):
    original, calls = getattr(owner, name), []

    def stop(*args, **kwargs):
        calls.append(1)
        if len(calls) == 2:
            raise Stopped
        return original(*args, **kwargs)

    monkeypatch.setattr(owner, name, stop)


def as_rows(df):
    return sorted(map(str, df.collect()))


def test_a_stop_inside_a_commit_leaves_the_table_readable(spark, tmp_path):
    st = TableStore(spark, str(tmp_path))
    st.replace(spark.range(3), "clean", "t")
    (tmp_path / "clean/t/_commits/half-written.tmp").write_text("")
    assert st.read("clean", "t").count() == 3
    assert st.replace(spark.range(2), "clean", "t").count() == 2


def test_concurrent_commits_all_land(spark, tmp_path):
    st = TableStore(spark, str(tmp_path))
    st.replace(spark.range(1), "clean", "t")
    latest, stale = st._latest_commit, [7]

    def behind(layer, name):  # seven times, another writer was faster
        n, entry = latest(layer, name)
        return (n - 1, entry) if stale and stale.pop() else (n, entry)

    stale[:] = [1] * 7
    st._latest_commit = behind
    st._commit_next("clean", "t", lambda entry: entry)
    assert latest("clean", "t")[0] == 2


def test_a_blank_id_over_many_files_is_versioned(spark):
    rows = [dict(id=" ", email=str(n // 3), src_file=f"exports/f{n // 50:03d}.csv") for n in range(2000)]
    got = status_versions(funnel_rows(spark, rows)).orderBy("version").collect()
    assert [r.version for r in got] == list(range(1, 668)) and [r.email for r in got] == [str(n) for n in range(667)]
    assert [r.is_current for r in got].count(True) == 1 and got[-1].is_current
    assert all(a.valid_until_file == b.src_file for a, b in zip(got, got[1:]))


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id as a", "id + 1 as b").repartition(8)
    got = component_labels(links.union(spark.createDataFrame([(900, 901), (5, 5)], "a long, b long")))
    assert {(r.node, r.label) for r in got.collect()} == {(n, 0) for n in range(301)} | {(900, 900), (901, 900)}
