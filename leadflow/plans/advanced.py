"""Identity clusters, the MQL propensity model and the daily lead forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions import local_day, month_key, normalize_email, ratio
from leadflow.operators.cleaning import drop_missing_key
from leadflow.operators.graph import connected_components
from leadflow.plans.clean import target_pivot_frame
from leadflow.plans.common import clean_funnel_frame, raw_funnel, store
from leadflow.presets import CORRECTED
from leadflow.session import checkpoint_dir


def lead_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group lead ids into people: connected components of ids linked by a shared
    normalised e-mail in any raw row.  cluster_id is the smallest id of the component."""
    checkpoint_dir(spark)
    raw = drop_missing_key(raw_funnel(spark, data_dir))
    nodes = raw.select("id").distinct()
    edges = (raw.select("id", normalize_email("email").alias("key"))
             .filter(F.col("key").isNotNull()))
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (labels.join(sizes, "label")
            .select("id", F.col("label").alias("cluster_id"), "cluster_size"))


FEATURES = ["icp_score", "lead_type", "lead_channel", "account_last_touch", "country"]


def mql_propensity_model(spark: SparkSession, data_dir: str,
                         split_day: str = "2025-12-01") -> DataFrame:
    """Train a logistic regression of MQL conversion on profile, type, channel, account,
    country and conversions with leads exported before ``split_day``; save the model and
    the scores of the later (held-out) leads."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    clean = clean_funnel_frame(spark, data_dir, CORRECTED, keep_source=True)
    export_day = F.to_date(F.regexp_extract("src_file", r"(\d{4}-\d{2}-\d{2})", 1))
    df = clean.select(
        "id", *[F.coalesce(F.col(c), F.lit("<missing>")).alias(c) for c in FEATURES],
        F.coalesce(F.col("qty_conversions").cast("double"), F.lit(0.0)).alias("qty"),
        F.col("qty_conversions").isNull().cast("double").alias("qty_missing"),
        F.col("converted_to_mql").cast("double").alias("label"),
        (export_day < F.lit(split_day).cast("date")).alias("_train"))
    idx = [f"{c}_idx" for c in FEATURES]
    vec = [f"{c}_vec" for c in FEATURES]
    pipeline = Pipeline(stages=[
        StringIndexer(inputCols=FEATURES, outputCols=idx, handleInvalid="keep"),
        OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
        VectorAssembler(inputCols=[*vec, "qty", "qty_missing"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(df.filter("_train"))
    st = store(spark, data_dir)
    model.write().overwrite().save(f"{st.root}/models/mql_propensity")
    scored = model.transform(df.filter(~F.col("_train"))).select(
        "id", vector_to_array("probability")[1].alias("score"))
    return st.replace(scored, "delivery", "mql_propensity_scores")


def daily_leads_forecast(spark: SparkSession, data_dir: str, horizon: int = 30,
                         trailing_days: int = 28) -> DataFrame:
    """Forecast daily leads per account and profile for the ``horizon`` days after the
    last local day in the data, at each group's average over the trailing window (days
    without leads count 0), and project each forecast month's total against its lead
    target."""
    checkpoint_dir(spark)
    clean = clean_funnel_frame(spark, data_dir, CORRECTED).filter(F.col("last_touch_date").isNotNull())
    daily = (clean.groupBy(F.col("account_last_touch").alias("account"), "icp_score",
                           local_day("last_touch_date").alias("day"))
             .agg(F.count("id").alias("leads")).checkpoint())
    last = daily.agg(F.max("day").alias("d")).first()["d"]
    if last is None:
        return spark.createDataFrame([], "account string, icp_score string, day date, "
                                     "forecast_leads double, mes_ano string, projected_month_leads double, "
                                     "meta_leads bigint, projected_attainment double")
    recent = daily.filter(F.col("day") > F.date_sub(F.lit(last), trailing_days))
    rate = (daily.select("account", "icp_score").distinct()
            .join(recent.groupBy("account", "icp_score").agg(F.sum("leads").alias("_n")),
                  ["account", "icp_score"], "left")
            .select("account", "icp_score",
                    (F.coalesce("_n", F.lit(0)) / F.lit(float(trailing_days))).alias("forecast_leads")))
    fc = rate.withColumn("day", F.explode(F.sequence(F.date_add(F.lit(last), 1),
                                                      F.date_add(F.lit(last), horizon))))
    fc = fc.withColumn("mes_ano", month_key("day"))
    actual = daily.withColumn("mes_ano", month_key("day")).groupBy("account", "icp_score", "mes_ano") \
        .agg(F.sum("leads").alias("_actual"))
    w = Window.partitionBy("account", "icp_score", "mes_ano")
    fc = fc.join(actual, [fc["account"].eqNullSafe(actual["account"]),
                          fc["icp_score"].eqNullSafe(actual["icp_score"]),
                          fc["mes_ano"] == actual["mes_ano"]], "left") \
        .select(fc["account"], fc["icp_score"], "day", "forecast_leads", fc["mes_ano"], "_actual")
    fc = fc.withColumn("projected_month_leads",
                       F.coalesce("_actual", F.lit(0)) + F.sum("forecast_leads").over(w))
    piv = target_pivot_frame(spark, data_dir, CORRECTED).select(
        F.col("conta").alias("_a"), F.col("mes_ano").alias("_m"), F.col("icp_score").alias("_p"),
        "meta_leads")
    fc = fc.join(piv, (fc["account"] == piv["_a"]) & (fc["mes_ano"] == piv["_m"])
                 & (fc["icp_score"] == piv["_p"]), "left")
    return fc.select("account", "icp_score", "day", "forecast_leads", "mes_ano",
                     F.col("projected_month_leads").cast("double"),
                     F.coalesce("meta_leads", F.lit(0)).cast("long").alias("meta_leads"),
                     ratio("projected_month_leads", F.coalesce("meta_leads", F.lit(0)))
                     .alias("projected_attainment"))
