"""People over time: how soon they return, and which campaigns they go through in which order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions import local_day, normalize_email, ratio
from leadflow.plans.common import clean_funnel_frame
from leadflow.presets import CORRECTED
from leadflow.session import stored


def lead_velocity_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from a lead to the person's next one, by the profile of the earlier lead: number, mean and
    quartiles.

    A person's leads are first reduced to one row per day and profile, with the latest of them.  Only
    that one can be followed by another day; all others are followed on the same day.  So an address
    with very many leads brings no more rows than there are days."""
    leads = (clean_funnel_frame(spark, data_dir, CORRECTED)
             .select(normalize_email("email").alias("person"), "icp_score", local_day("last_touch_date").alias("day"),
                     F.struct("last_touch_date", "id").alias("at")).filter("person is not null and day is not null"))
    days = leads.groupBy("person", "day", "icp_score").agg(F.count("*").alias("n"), F.max("at").alias("latest"))
    following = F.datediff(F.lead("day").over(Window.partitionBy("person").orderBy("latest")), "day")
    gaps = (days.withColumn("days", following)
            .select("icp_score", F.explode(F.array(F.struct("days", F.lit(1).cast("long").alias("n")),
                                                   F.struct(F.lit(0).alias("days"), (F.col("n") - 1).alias("n")))).alias("g"))
            .groupBy("icp_score", "g.days").agg(F.sum("g.n").alias("n")).filter("n > 0"))
    known = F.when(F.col("days").isNotNull(), F.col("n"))
    profile = Window.partitionBy("icp_score")
    ranked = (gaps.withColumn("all", F.sum(known).over(profile))
              .withColumn("upto", F.sum(known).over(profile.orderBy(F.col("days").asc_nulls_last()))))

    def quantile(percent: int, name: str) -> Column:
        return F.min(F.when(100 * F.col("upto") >= percent * F.col("all"), F.col("days"))).alias(name)

    return ranked.groupBy("icp_score").agg(
        F.sum("n").alias("leads"), F.coalesce(F.sum(known), F.lit(0)).alias("gaps"),
        (F.sum(F.col("days") * F.col("n")) / F.sum(known)).alias("avg_days"),
        quantile(25, "p25_days"), quantile(50, "median_days"), quantile(75, "p75_days"))


def frequent_paths(reached: DataFrame, least: int) -> DataFrame:
    """Lists of two or more campaigns that at least ``least`` people went through in that order:
    (path, people, mql_people), from (person, campaign, at, mql) with one row per person and campaign.

    Paths grow by one campaign at a time.  A longer path is only counted if its end without the first
    campaign is frequent too, and each level keeps one row per person and frequent path."""
    frequent = reached.groupBy("campaign").count().filter(F.col("count") >= least).select("campaign")
    steps = stored(reached.join(frequent, "campaign").select("person", "campaign", "at", "mql"))
    following = steps.select("person", F.col("campaign").alias("next"), F.col("at").alias("then"))
    state = steps.select("person", "mql", F.array("campaign").alias("path"), "at")
    found, known = None, None
    while True:
        longer = (state.join(following, "person").filter("then > at")
                  .select("person", "mql", F.concat("path", F.array("next")).alias("path"), F.col("then").alias("at")))
        if known is not None:
            ends = known.select(F.col("path").alias("end"))
            longer = longer.join(ends, F.slice("path", 2, F.size("path") - 1) == F.col("end"), "left_semi")
        longer = stored(longer)
        known = stored(longer.groupBy("path").agg(F.count("*").alias("people"), F.count_if("mql").alias("mql_people"))
                       .filter(F.col("people") >= least))
        found = known if found is None else found.unionByName(known)
        if known.isEmpty():
            return found
        state = longer.join(known.select("path"), "path", "left_semi")


def frequent_touch_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign sequences that at least ten people and 1% of all people went through, with how many of
    these people became MQLs.

    A campaign counts at its first touch of a person; other campaigns may lie between.  A lead without
    an address is a person of its own."""
    leads = clean_funnel_frame(spark, data_dir, CORRECTED).withColumn(
        "person", F.coalesce(normalize_email("email"), F.concat(F.lit("\n"), "id")))
    touch = F.explode(F.array(F.struct(F.col("campaign_first_touch").alias("campaign"), F.col("first_touch_date").alias("at")),
                              F.struct(F.col("campaign_last_touch").alias("campaign"), F.col("last_touch_date").alias("at"))))
    reached = (leads.select("person", touch.alias("t")).filter("t.campaign is not null and t.at is not null")
               .groupBy("person", "t.campaign").agg(F.min("t.at").alias("at")))
    mqls = leads.groupBy("person").agg(F.coalesce(F.bool_or("converted_to_mql"), F.lit(False)).alias("mql"))
    reached = stored(reached.join(mqls, "person"))
    people = reached.select("person").distinct().count()
    return frequent_paths(reached, max(10, -(-people // 100))).select("path", "people", "mql_people", ratio("mql_people", "people").alias("mql_share"))
