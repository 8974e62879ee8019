"""How leads become MQLs and SALs: after how many days, from which campaigns, and what waits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions import local_day
from leadflow.operators.cleaning import cast_funnel, drop_missing_key
from leadflow.operators.history import latest_rows
from leadflow.plans.campaigns import export_day
from leadflow.plans.common import clean_funnel_frame, raw_funnel
from leadflow.presets import CORRECTED


def latest_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lead as its most recent export has it."""
    return latest_rows(cast_funnel(drop_missing_key(raw_funnel(spark, data_dir)), CORRECTED))


def mql_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kaplan-Meier estimate of the share of leads that become MQLs within so many days, per profile.

    A lead that has not converted counts as at risk up to the day of its latest export.  Leads are
    counted by profile and days first, so the running figures range over distinct days only."""
    start = local_day("lead_created_date")
    converted = F.col("mql_created_date").isNotNull()
    days = F.when(converted, F.datediff(local_day("mql_created_date"), start)).when(
        ~F.col("converted_to_mql"), F.datediff(export_day(), start))
    counted = (latest_leads(spark, data_dir).select("icp_score", days.alias("days"), converted.cast("int").alias("c"))
               .filter("days >= 0").groupBy("icp_score", "days").agg(F.count("*").alias("n"), F.sum("c").alias("conversions")))
    profile = Window.partitionBy("icp_score")
    at_risk = F.sum("n").over(profile.orderBy(F.desc("days")))
    staying = F.product(1 - F.col("conversions") / F.col("at_risk")).over(
        profile.orderBy("days").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (counted.withColumn("at_risk", at_risk).filter("conversions > 0")
            .select("icp_score", "days", "at_risk", "conversions", (1 - staying).alias("converted_share")))


def campaign_mql_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campaign's MQLs against what its mix of profiles would give at the profiles' own rates.

    ``chance_spread`` is the standard deviation of the MQLs if every lead converted by chance at its
    profile's rate."""
    cells = (clean_funnel_frame(spark, data_dir, CORRECTED).filter("campaign_last_touch is not null")
             .groupBy("campaign_last_touch", "icp_score")
             .agg(F.count("*").alias("leads"), F.count_if("converted_to_mql").alias("mqls")))
    rates = cells.groupBy(F.col("icp_score").alias("profile")).agg((F.sum("mqls") / F.sum("leads")).alias("rate"))
    rate, leads = F.col("rate"), F.col("leads")
    return (cells.join(rates, F.col("icp_score").eqNullSafe(F.col("profile")))
            .groupBy("campaign_last_touch")
            .agg(F.sum("leads").alias("leads"), F.sum("mqls").alias("mqls"), F.sum(leads * rate).alias("expected_mqls"),
                 F.sqrt(F.sum(leads * rate * (1 - rate))).alias("chance_spread"))
            .select("campaign_last_touch", "leads", "mqls", "expected_mqls",
                    F.when(F.col("expected_mqls") > 0, F.col("mqls") / F.col("expected_mqls")).alias("lift"), "chance_spread"))


def mql_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """MQLs that wait for acceptance by sales at the end of every day, and for how long on average.

    Leads that sales accepted before they became MQLs are left out.  Entries and acceptances are
    summed per account and day; running sums over the calendar give the rest."""
    leads = (latest_leads(spark, data_dir).filter("mql_created_date is not null")
             .select(F.col("account_last_touch").alias("account"), local_day("mql_created_date").alias("entry"),
                     local_day("sal_created_date").alias("acceptance")).filter("acceptance is null or acceptance >= entry"))
    entry = F.unix_date("entry")
    events = (leads.select("account", F.explode(F.array(
                  F.struct(F.col("entry").alias("day"), F.lit(1).alias("entered"), F.lit(0).alias("accepted"), entry.alias("since")),
                  F.struct(F.col("acceptance").alias("day"), F.lit(0).alias("entered"), F.lit(1).alias("accepted"), (-entry).alias("since")))).alias("e"))
              .filter("e.day is not null").groupBy("account", "e.day")
              .agg(F.sum("e.entered").alias("entered"), F.sum("e.accepted").alias("accepted"), F.sum("e.since").alias("since")))
    span = events.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    calendar = events.select("account").distinct().withColumn(
        "day", F.explode(F.sequence(F.lit(span["lo"]).cast("date"), F.lit(span["hi"]).cast("date"))))
    rows = calendar.unionByName(events, allowMissingColumns=True).groupBy("account", "day").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("entered", "accepted", "since")])
    so_far = Window.partitionBy("account").orderBy("day")
    waiting = F.sum(F.col("entered") - F.col("accepted")).over(so_far)
    return (rows.select("*", waiting.alias("waiting"), F.sum("since").over(so_far).alias("entries"))
            .select("account", "day", "entered", "accepted", "waiting",
                    F.when(F.col("waiting") > 0, F.unix_date("day") - F.col("entries") / F.col("waiting")).alias("avg_wait_days")))
