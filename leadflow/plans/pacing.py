"""Reports on pace and maturity of figures, and on how responsive people are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions import local_day, normalize_email, ratio, week_start
from leadflow.plans.campaigns import export_day
from leadflow.plans.clean import target_pivot_frame
from leadflow.plans.common import clean_funnel_frame
from leadflow.presets import CORRECTED
from leadflow.session import checkpoint_dir


def weekly_pacing_frame(clean: DataFrame, pivot: DataFrame, month_days: int = 30) -> DataFrame:
    """Weekly leads against the week's share of monthly lead targets, per account and profile.

    Each day brings a ``month_days``-th of its own month's target, so a week across two months
    mixes both.  A missing account or profile is a value and matches itself; weeks with only
    leads or only a target are listed with 0 for the other."""
    leads = (clean.filter("last_touch_date is not null")
             .groupBy(F.col("account_last_touch").alias("account"), "icp_score",
                      week_start(local_day("last_touch_date")).alias("week_start")).agg(F.count("id").alias("leads")))
    month = F.expr("try_to_date(concat(mes_ano, '-01'), 'yyyy-MM-dd')")
    targets = (pivot.withColumn("_first", month).filter("_first is not null")
               .withColumn("_day", F.explode(F.sequence("_first", F.last_day("_first"))))
               .groupBy(F.col("conta").alias("_a"), F.col("icp_score").alias("_p"), week_start("_day").alias("_w"))
               .agg((F.sum(F.coalesce("meta_leads", F.lit(0))) / month_days).alias("target")))
    target = F.coalesce("target", F.lit(0.0))
    return (leads.join(targets, F.col("account").eqNullSafe(F.col("_a")) & leads["icp_score"].eqNullSafe(F.col("_p"))
                       & F.col("week_start").eqNullSafe(F.col("_w")), "full_outer")
            .select(F.coalesce("account", "_a").alias("account"), F.coalesce(leads["icp_score"], F.col("_p")).alias("icp_score"),
                    F.coalesce("week_start", "_w").alias("week_start"), F.coalesce("leads", F.lit(0)).cast("long").alias("leads"),
                    target.alias("week_target"), ratio(F.coalesce("leads", F.lit(0)), target).alias("attainment")))


def weekly_target_pacing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who falls behind the monthly e-mail target, week by week."""
    return weekly_pacing_frame(clean_funnel_frame(spark, data_dir, CORRECTED), target_pivot_frame(spark, data_dir, CORRECTED))


def daily_figure_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each day's leads and MQLs per account grew with every export day."""
    leads = (clean_funnel_frame(spark, data_dir, CORRECTED, keep_source=True).filter("last_touch_date is not null")
             .select(local_day("last_touch_date").alias("data_referencia"), F.col("account_last_touch").alias("account"),
                     export_day().alias("export_day"), "id", "converted_to_mql").filter("export_day is not null"))
    new = (leads.groupBy("data_referencia", "account", "export_day")
           .agg(F.count("id").alias("new_leads"), F.count_if("converted_to_mql").alias("new_mqls")))
    day = Window.partitionBy("data_referencia", "account")
    so_far = day.orderBy("export_day").rowsBetween(Window.unboundedPreceding, 0)
    return new.select("*", F.sum("new_leads").over(so_far).alias("leads_known"), F.sum("new_mqls").over(so_far).alias("mqls_known"),
                      ratio(F.sum("new_leads").over(so_far), F.sum("new_leads").over(day)).alias("share_known"))


def _fifths(people: DataFrame, value: str, score: str, worse: Column) -> DataFrame:
    """(value, score 1 to 5) by the share of people with a strictly worse value.  Works on one
    row per distinct value; ``worse`` orders them from worst to best."""
    histogram = people.groupBy(value).agg(F.count("*").alias("n"))
    before = Window.orderBy(worse).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum("n").over(before), F.lit(0))
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return histogram.select(value, (F.floor(below * 5 / total) + 1).cast("int").alias(score))


def people_rfm_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and conversion scores of every person with a last touch."""
    checkpoint_dir(spark)
    leads = (clean_funnel_frame(spark, data_dir, CORRECTED).filter("last_touch_date is not null")
             .withColumn("email_key", normalize_email("email")))
    people = (leads.filter("email_key is not null").groupBy("email_key")
              .agg(F.max(local_day("last_touch_date")).alias("_last"), F.count("id").alias("leads"),
                   F.coalesce(F.sum("qty_conversions"), F.lit(0)).cast("long").alias("conversions"))).checkpoint()
    newest = people.agg(F.max("_last").alias("_newest"))
    people = people.join(F.broadcast(newest)).select(
        "email_key", F.datediff("_newest", "_last").alias("recency_days"), "leads", "conversions")
    return (people.join(_fifths(people, "recency_days", "recency_score", F.desc("recency_days")), "recency_days")
            .join(_fifths(people, "leads", "frequency_score", F.asc("leads")), "leads")
            .join(_fifths(people, "conversions", "conversion_score", F.asc("conversions")), "conversions")
            .select("email_key", "recency_days", "leads", "conversions", "recency_score", "frequency_score", "conversion_score"))
