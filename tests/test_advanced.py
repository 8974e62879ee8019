from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from leadflow.plans import advanced
from leadflow.plans.common import clean_funnel_frame, raw_funnel
from leadflow.presets import CORRECTED


def test_clusters_match_union_find(spark, small_dir):
    got = {r.id: (r.cluster_id, r.cluster_size)
           for r in advanced.lead_identity_clusters(spark, small_dir).collect()}
    raw = raw_funnel(spark, small_dir).select("id", "email").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_email = {}
    for r in raw:
        if r.id is None or r.id == "":
            continue
        parent.setdefault(r.id, r.id)
        e = (r.email or "").strip().lower()
        if e:
            by_email.setdefault(e, []).append(r.id)
    for ids in by_email.values():
        for other in ids[1:]:
            a, b = find(ids[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for i in parent:
        comps.setdefault(find(i), []).append(i)
    expected = {i: (min(m), len(m)) for m in comps.values() for i in m}
    assert got == expected


def test_propensity_model_beats_chance(spark, data_root):
    d = f"{data_root}/sf0.01"
    scores = advanced.mql_propensity_model(spark, d)
    clean = clean_funnel_frame(spark, d, CORRECTED).select(
        "id", F.col("converted_to_mql").cast("double").alias("label"))
    joined = scores.join(clean, "id")
    assert joined.filter((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(joined)
    assert auc >= 0.60


def test_forecast_covers_horizon(spark, small_dir):
    fc = advanced.daily_leads_forecast(spark, small_dir, horizon=30)
    per_group = fc.groupBy("account", "icp_score").count().collect()
    assert per_group and all(r["count"] == 30 for r in per_group)
