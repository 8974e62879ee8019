"""Analytic reports over the corrected clean lead table.

Each report is one or two aggregations with partial (map-side) aggregation before the
shuffle, so a hot campaign, account or profile costs no more than any other key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions import (
    email_domain, local_day, month_key, normalize_email, ratio, strip, truncate_label, week_start,
)
from leadflow.operators.metrics import daily_rollup, funnel_counts
from leadflow.operators.ranking import top_k_per_group
from leadflow.operators.stats import approx_quantiles, exact_medians
from leadflow.plans.clean import target_pivot_frame
from leadflow.plans.common import clean_funnel_frame
from leadflow.presets import CORRECTED
from leadflow.session import checkpoint_dir


def _clean(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_funnel_frame(spark, data_dir, CORRECTED)


def _touched(clean: DataFrame) -> DataFrame:
    """Leads with a last touch, with its local day."""
    return (clean.filter(F.col("last_touch_date").isNotNull())
            .withColumn("_day", local_day("last_touch_date")))


def monthly_summary_frame(clean: DataFrame) -> DataFrame:
    df = _touched(clean)
    return (df.groupBy(month_key("_day").alias("mes_ano"),
                       F.col("account_last_touch").alias("account"), "icp_score")
            .agg(F.count("id").alias("leads"),
                 F.count_distinct("email").alias("emails_unicos"),
                 F.count_if("converted_to_mql").alias("mqls"),
                 F.count_if("converted_to_sal").alias("sals"))
            .withColumn("taxa_lead_mql", ratio("mqls", "leads"))
            .withColumn("taxa_mql_sal", ratio("sals", "mqls")))


def monthly_funnel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly leads, unique e-mails, MQLs, SALs and both rates per account and profile."""
    return monthly_summary_frame(_clean(spark, data_dir))


def monthly_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly actuals matched in full to the e-mail targets of the same account, month and
    profile; a side without a row counts 0; attainment NULL when the target is 0."""
    act = monthly_summary_frame(_clean(spark, data_dir)).select(
        "mes_ano", "account", "icp_score", "leads", "mqls", "sals")
    piv = target_pivot_frame(spark, data_dir, CORRECTED).select(
        F.col("mes_ano").alias("_m"), F.col("conta").alias("_a"), F.col("icp_score").alias("_p"),
        "meta_leads", "meta_mql", "meta_sal")
    # A missing account, month or profile is a value of its own and matches itself.
    cond = (act["mes_ano"].eqNullSafe(piv["_m"]) & act["account"].eqNullSafe(piv["_a"])
            & act["icp_score"].eqNullSafe(piv["_p"]))
    j = act.join(piv, cond, "full_outer")

    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    return j.select(
        F.coalesce("mes_ano", "_m").alias("mes_ano"), F.coalesce("account", "_a").alias("account"),
        F.coalesce("icp_score", "_p").alias("icp_score"),
        z("leads").alias("leads"), z("meta_leads").alias("meta_leads"),
        z("mqls").alias("mqls"), z("meta_mql").alias("meta_mql"),
        z("sals").alias("sals"), z("meta_sal").alias("meta_sal"),
        ratio(z("leads"), z("meta_leads")).alias("attain_leads"),
        ratio(z("mqls"), z("meta_mql")).alias("attain_mql"),
        ratio(z("sals"), z("meta_sal")).alias("attain_sal"))


def conversion_rates_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time lead-to-MQL and MQL-to-SAL rates per lead type (first 10 characters),
    lead channel and country."""
    return (_clean(spark, data_dir)
            .groupBy(truncate_label("lead_type").alias("tipo_lead"), "lead_channel", "country")
            .agg(*funnel_counts())
            .withColumn("taxa_lead_mql", ratio("mqls", "leads"))
            .withColumn("taxa_mql_sal", ratio("sals", "mqls")))


def first_vs_last_touch_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign credit under first-touch and last-touch attribution.  Each lead emits one
    credit row per touch; one aggregation sums them per campaign."""
    c = _clean(spark, data_dir)
    first, last = F.col("campaign_first_touch"), F.col("campaign_last_touch")
    mql = F.col("converted_to_mql").cast("long")
    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")
    credits = F.array(
        F.struct(first.alias("campaign"), one.alias("fl"), zero.alias("ll"), mql.alias("fm"),
                 zero.alias("lm"), F.coalesce((first == last).cast("long"), zero).alias("st")),
        F.struct(last.alias("campaign"), zero.alias("fl"), one.alias("ll"), zero.alias("fm"),
                 mql.alias("lm"), zero.alias("st")))
    rows = c.select(F.explode(credits).alias("c")).select("c.*").filter(F.col("campaign").isNotNull())
    return rows.groupBy("campaign").agg(
        F.sum("fl").alias("first_leads"), F.sum("ll").alias("last_leads"),
        F.sum("fm").alias("first_mqls"), F.sum("lm").alias("last_mqls"),
        F.sum("st").alias("same_touch_leads"))


def repeat_email_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """People (trimmed, lower-cased e-mail) with two or more leads."""
    c = _clean(spark, data_dir).withColumn("email_key", normalize_email("email"))
    return (c.filter(F.col("email_key").isNotNull()).groupBy("email_key")
            .agg(*funnel_counts(), F.min("last_touch_date").alias("first_touch"),
                 F.max("last_touch_date").alias("latest_touch"))
            .filter(F.col("leads") >= 2))


def _hours(later: str, earlier: str):
    return (F.unix_micros(F.col(later).cast("timestamp"))
            - F.unix_micros(F.col(earlier).cast("timestamp"))) / F.lit(3.6e9)


def stage_latency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact hours from lead creation to MQL and from MQL to SAL per profile: counts,
    averages and medians."""
    c = _clean(spark, data_dir).select(
        "icp_score", _hours("mql_created_date", "lead_created_date").alias("l2m"),
        _hours("sal_created_date", "mql_created_date").alias("m2s"))
    avgs = c.groupBy("icp_score").agg(F.avg("l2m").alias("avg_lead_to_mql_h"),
                                      F.avg("m2s").alias("avg_mql_to_sal_h"))
    out = avgs
    for part in (exact_medians(c, ["icp_score"], "l2m", "lead_to_mql"),
                 exact_medians(c, ["icp_score"], "m2s", "mql_to_sal")):
        part = part.withColumnRenamed("icp_score", "_icp")
        out = out.join(part, out["icp_score"].eqNullSafe(part["_icp"]), "left").drop("_icp")
    return out.select("icp_score",
                      F.coalesce("n_lead_to_mql", F.lit(0)).cast("long").alias("n_lead_to_mql"),
                      "avg_lead_to_mql_h", F.col("median_lead_to_mql").cast("double").alias("median_lead_to_mql_h"),
                      F.coalesce("n_mql_to_sal", F.lit(0)).cast("long").alias("n_mql_to_sal"),
                      "avg_mql_to_sal_h", F.col("median_mql_to_sal").cast("double").alias("median_mql_to_sal_h"))


def approx_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of lead-to-MQL hours per profile and
    month of the MQL date."""
    c = _clean(spark, data_dir).select(
        "icp_score", month_key(local_day("mql_created_date")).alias("mes_ano"),
        _hours("mql_created_date", "lead_created_date").alias("h"))
    return approx_quantiles(c, ["icp_score", "mes_ano"], "h", [0.5, 0.9, 0.99],
                            ["p50_h", "p90_h", "p99_h"])


def hourly_lead_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads and MQLs by account, local weekday (1 = Monday) and hour of the last touch."""
    df = _touched(_clean(spark, data_dir))
    return (df.groupBy(F.col("account_last_touch").alias("account"),
                       (F.weekday("last_touch_date") + 1).cast("int").alias("weekday"),
                       F.hour("last_touch_date").cast("int").alias("hour"))
            .agg(F.count("id").alias("leads"), F.count_if("converted_to_mql").alias("mqls")))


def rolling_7day_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-day rolling leads and MQLs per account for every calendar day of the span.

    The span (two dates) is a one-row aggregate; the calendar is generated per account and
    left-joined to the daily counts, then a seven-row frame sums each day and the six
    before it."""
    checkpoint_dir(spark)
    df = _touched(_clean(spark, data_dir))
    daily = (df.groupBy(F.col("account_last_touch").alias("account"), F.col("_day").alias("day"))
             .agg(F.count("id").alias("leads_day"), F.count_if("converted_to_mql").alias("mqls_day")).checkpoint())
    span = daily.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    if span["lo"] is None:
        return daily.select("account", "day", "leads_day", "mqls_day",
                            F.col("leads_day").alias("leads_7d"), F.col("mqls_day").alias("mqls_7d"))
    grid = daily.select(F.col("account").alias("_acc")).distinct().withColumn(
        "_d", F.explode(F.sequence(F.lit(span["lo"]), F.lit(span["hi"]))))
    j = grid.join(daily, grid["_acc"].eqNullSafe(daily["account"]) & (grid["_d"] == daily["day"]),
                  "left").select(F.col("_acc").alias("account"), F.col("_d").alias("day"),
                                 F.coalesce("leads_day", F.lit(0)).alias("leads_day"),
                                 F.coalesce("mqls_day", F.lit(0)).alias("mqls_day"))
    w = Window.partitionBy("account").orderBy("day").rowsBetween(-6, 0)
    return j.select("account", "day", "leads_day", "mqls_day",
                    F.sum("leads_day").over(w).alias("leads_7d"),
                    F.sum("mqls_day").over(w).alias("mqls_7d"))


def weekly_leads_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-over-week change in leads per account and profile (weeks start on Monday)."""
    df = _touched(_clean(spark, data_dir))
    weekly = (df.groupBy(F.col("account_last_touch").alias("account"), "icp_score",
                         week_start("_day").alias("week_start"))
              .agg(F.count("id").alias("leads")))
    w = Window.partitionBy("account", "icp_score").orderBy("week_start")
    prev = F.when(F.lag("week_start").over(w) == F.date_sub("week_start", 7),
                  F.lag("leads").over(w)).otherwise(F.lit(0))
    return (weekly.withColumn("prev_week_leads", prev.cast("long"))
            .withColumn("growth", ratio(F.col("leads") - F.col("prev_week_leads"), "prev_week_leads")))


def cohort_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead cohorts by creation month and the whole months until MQL."""
    c = _clean(spark, data_dir)
    cohort, mql = F.col("lead_created_month"), F.col("mql_created_month")
    months = ((F.year(mql) * 12 + F.month(mql)) - (F.year(cohort) * 12 + F.month(cohort))).cast("int")
    return c.groupBy(cohort.alias("cohort"), months.alias("months_to_mql")).agg(*funnel_counts())


def leads_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals by account and country, subtotals per account and a grand total (a rollup;
    ``level`` tells a subtotal from a NULL group value)."""
    c = _clean(spark, data_dir)
    r = c.rollup(F.col("account_last_touch").alias("account"), "country").agg(
        F.grouping_id().alias("_g"), *funnel_counts())
    level = F.when(F.col("_g") == 0, 2).when(F.col("_g") == 1, 1).otherwise(0).cast("int")
    return r.select(level.alias("level"), "account", "country", "leads", "mqls", "sals")


def hr_leads_daily(spark: SparkSession, data_dir: str, hr_label: str = "HR") -> DataFrame:
    """Daily hand-raiser leads per account and campaign, with the share of the account's
    daily leads that raised a hand."""
    df = _touched(_clean(spark, data_dir))
    g = (df.groupBy(F.col("_day").alias("day"), F.col("account_last_touch").alias("account"),
                    "campaign_last_touch")
         .agg(F.count_if(F.col("lead_type") == hr_label).alias("hr_leads"),
              F.count("id").alias("_leads")))
    # Totals are summed again rather than windowed, so a day's campaigns need not meet in one task.
    total = g.groupBy(F.col("day").alias("_d"), F.col("account").alias("_a")).agg(
        F.sum("hr_leads").alias("_hr"), F.sum("_leads").alias("_all"))
    return (g.filter(F.col("hr_leads") > 0).join(total, (F.col("day") == F.col("_d")) & F.col("account").eqNullSafe(F.col("_a")))
            .select("day", "account", "campaign_last_touch", "hr_leads", ratio("_hr", "_all").alias("hr_share")))


def campaign_profile_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile mix of each last-touch campaign."""
    c = _clean(spark, data_dir).filter(F.col("campaign_last_touch").isNotNull())
    g = c.groupBy("campaign_last_touch", "icp_score").agg(F.count("id").alias("leads"))
    w = Window.partitionBy("campaign_last_touch")
    return g.withColumn("share", ratio("leads", F.sum("leads").over(w)))


def top_campaigns_by_month(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` last-touch campaigns by leads in each month (ties by campaign)."""
    df = _touched(_clean(spark, data_dir)).filter(F.col("campaign_last_touch").isNotNull())
    g = (df.groupBy(month_key("_day").alias("mes_ano"), "campaign_last_touch")
         .agg(F.count("id").alias("leads"), F.count_if("converted_to_mql").alias("mqls")))
    top = top_k_per_group(g, ["mes_ano"], [F.col("leads").desc(), F.col("campaign_last_touch").asc()], k)
    return top.select("mes_ano", F.col("position").cast("int"), "campaign_last_touch", "leads", "mqls")


def email_domain_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads, distinct people and conversions per e-mail domain."""
    c = _clean(spark, data_dir)
    return (c.groupBy(email_domain("email").alias("domain"))
            .agg(F.count("id").alias("leads"),
                 F.count_distinct(F.lower(strip("email"))).alias("distinct_emails"),
                 F.count_if("converted_to_mql").alias("mqls"),
                 F.count_if("converted_to_sal").alias("sals")))


def touch_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How leads move between first-touch and last-touch channel and account."""
    return (_clean(spark, data_dir)
            .groupBy("channel_first_touch", "channel_last_touch", "account_first_touch",
                     "account_last_touch")
            .agg(F.count("id").alias("leads"), F.count_if("converted_to_mql").alias("mqls")))


def month_end_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end leads projected from month-to-date pace, against the monthly target."""
    checkpoint_dir(spark)
    df = _touched(_clean(spark, data_dir)).withColumn("mes_ano", month_key("_day"))
    g = (df.groupBy("mes_ano", F.col("account_last_touch").alias("account"), "icp_score")
         .agg(F.count("id").alias("leads_mtd"), F.max("_day").alias("_day")).checkpoint())
    months = g.groupBy("mes_ano").agg(F.max("_day").alias("_last"))
    months = months.select("mes_ano", F.dayofmonth("_last").cast("int").alias("days_elapsed"),
                           F.dayofmonth(F.last_day("_last")).alias("_days_in_month"))
    piv = target_pivot_frame(spark, data_dir, CORRECTED).select(
        F.col("mes_ano").alias("_m"), F.col("conta").alias("_a"), F.col("icp_score").alias("_p"),
        "meta_leads")
    j = g.join(months, "mes_ano")
    j = j.join(piv, (j["mes_ano"] == piv["_m"]) & (j["account"] == piv["_a"])
               & (j["icp_score"] == piv["_p"]), "left")
    projected = F.col("leads_mtd") / F.col("days_elapsed") * F.col("_days_in_month")
    return j.select("mes_ano", "account", "icp_score", "days_elapsed", "leads_mtd",
                    projected.cast("double").alias("projected_leads"),
                    F.coalesce("meta_leads", F.lit(0)).cast("long").alias("meta_leads"),
                    ratio(projected, F.coalesce("meta_leads", F.lit(0))).alias("projected_attainment"))


def unmatched_target_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily groups of the corrected daily table that found no target row for their month,
    account and profile."""
    daily = daily_rollup(_clean(spark, data_dir))
    piv = target_pivot_frame(spark, data_dir, CORRECTED).withColumn("_matched", F.lit(True))
    j = _join_marked(daily, piv)
    return (j.filter(F.col("_matched").isNull())
            .groupBy("mes_ano", "account", "icp_score")
            .agg(F.count(F.lit(1)).alias("daily_groups"), F.sum("leads").cast("long").alias("leads")))


def _join_marked(daily: DataFrame, piv: DataFrame) -> DataFrame:
    d = daily.withColumn("mes_ano", month_key("data_referencia"))
    p = piv.select(F.col("conta").alias("_a"), F.col("mes_ano").alias("_m"),
                   F.col("icp_score").alias("_p"), "_matched")
    cond = (d["mes_ano"] == p["_m"]) & (d["icp_score"] == p["_p"]) & (d["account"] == p["_a"])
    return d.join(p, cond, "left")


def approx_unique_emails_daily(spark: SparkSession, data_dir: str, lg_k: int = 16) -> DataFrame:
    """Distinct people per local day and account from HyperLogLog sketches (exact for small
    counts, about 0.4% standard error for large ones at the default size).  Sketches are
    mergeable, so daily sketches can roll up to any period without rescanning leads."""
    df = _touched(_clean(spark, data_dir)).withColumn("_e", normalize_email("email"))
    return (df.groupBy(F.col("_day").alias("day"), F.col("account_last_touch").alias("account"))
            .agg(F.count("id").alias("leads"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("_e", lg_k)).cast("double").alias("approx_emails")))
