"""Funnel metrics: target pivot, daily and campaign rollups, running month-to-date sums."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.functions import local_day, month_key, month_key_from_parts, prorate, ratio, truncate_label
from leadflow.functions.calendar import format_seconds_of_day, seconds_of_day
from leadflow.schemas import DAILY_METRICS_COLUMNS, STAGES

DAILY_DIMS = ["data_referencia", "account", "icp_score", "tipo_lead", "pais"]
GROUP_DIMS = ["account", "icp_score", "tipo_lead", "pais"]


def pivot_stages(df: DataFrame, keys: list[Column | str], stage: str = "etapa",
                 value: str = "meta", stages: list[str] | None = None,
                 names: list[str] | None = None) -> DataFrame:
    """Stage rows to one summed column per stage.  A missing stage gives 0; rows of other
    stages add nothing but keep their group; NULL values add nothing."""
    stages = stages or STAGES
    names = names or ["meta_leads", "meta_mql", "meta_sal"]
    sums = [F.coalesce(F.sum(F.when(F.col(stage) == s, F.col(value)).otherwise(F.lit(0))),
                       F.lit(0)).cast("long").alias(n) for s, n in zip(stages, names)]
    return df.groupBy(*keys).agg(*sums)


def target_pivot(targets: DataFrame, channel: str = "Email") -> DataFrame:
    """Targets of one channel per account, month key and profile, with lead, MQL and SAL
    targets as three columns.  The month key takes the year of the reference date and the
    month number; NULL in either gives a NULL key."""
    df = (targets.filter(F.col("canal_mkt") == channel)
          .select("conta", month_key_from_parts("data", "mes").alias("mes_ano"),
                  F.col("perfil").alias("icp_score"), "etapa", "meta"))
    return pivot_stages(df, ["conta", "mes_ano", "icp_score"])


def daily_rollup(clean: DataFrame) -> DataFrame:
    """Per local last-touch day, account, profile, lead type (first 10 characters) and
    country: leads, distinct e-mails, MQLs, SALs and the latest last-touch time.

    The latest time is aggregated as seconds of the day and formatted afterwards, so every
    aggregate is hash-based (a max over text would force sort-based aggregation)."""
    df = clean.filter(F.col("id").isNotNull() & F.col("last_touch_date").isNotNull())
    rolled = (df.groupBy(local_day("last_touch_date").alias("data_referencia"),
                       F.col("account_last_touch").alias("account"),
                       F.col("icp_score"),
                       truncate_label("lead_type").alias("tipo_lead"),
                       F.col("country").alias("pais"))
            .agg(F.count("id").alias("leads"),
                 F.count_distinct("email").alias("emails_unicos"),
                 F.count_if("converted_to_mql").alias("mqls"),
                 F.count_if("converted_to_sal").alias("sals"),
                 F.max(seconds_of_day("last_touch_date")).alias("_last_secs")))
    return (rolled.withColumn("ultimo_horario_conversao", format_seconds_of_day("_last_secs"))
            .drop("_last_secs"))


def join_targets(daily: DataFrame, pivot: DataFrame, on_account: bool) -> DataFrame:
    """Left-join daily groups to the pivot on month key and profile, and on the account
    when ``on_account``.  Without the account every group repeats once per account that
    has a target for the month and profile."""
    d = daily.withColumn("mes_ano", month_key("data_referencia"))
    p = pivot.select(F.col("conta").alias("_conta"), F.col("mes_ano").alias("_mes_ano"),
                     F.col("icp_score").alias("_icp"), "meta_leads", "meta_mql", "meta_sal")
    cond = (d["mes_ano"] == p["_mes_ano"]) & (d["icp_score"] == p["_icp"])
    if on_account:
        cond = cond & (d["account"] == p["_conta"])
    # The pivot is bounded by accounts x months x profiles; checked before broadcasting.
    return d.join(p, cond, "left").drop("_conta", "_mes_ano", "_icp")


def daily_metrics_frame(daily: DataFrame, pivot: DataFrame, on_account: bool,
                        days_per_month: int = 30) -> DataFrame:
    """Daily groups with conversion rates, daily targets and month-to-date figures.

    Running sums cover, within month and group, every joined row whose day is at most
    this day (a RANGE frame, so rows of the same day all count).  The lead budget accrues
    only on days that have a row; attainment is month-to-date leads over that budget."""
    j = join_targets(daily, pivot, on_account)
    w = Window.partitionBy("mes_ano", *GROUP_DIMS).orderBy("data_referencia")
    budget_sum = F.sum(F.coalesce(F.col("meta_leads"), F.lit(0))).over(w)
    out = j.select(
        *DAILY_DIMS, "leads", "emails_unicos", "mqls", "sals", "ultimo_horario_conversao",
        prorate("meta_leads", days_per_month).alias("meta_leads_diaria"),
        prorate("meta_mql", days_per_month).alias("meta_mql_diaria"),
        prorate("meta_sal", days_per_month).alias("meta_sal_diaria"),
        ratio("mqls", "leads").alias("taxa_lead_mql_pct"),
        ratio("sals", "mqls").alias("taxa_mql_sal_pct"),
        F.sum("leads").over(w).alias("leads_mtd"),
        F.sum("mqls").over(w).alias("mqls_mtd"),
        ratio(F.sum("leads").over(w), budget_sum.cast("double") / F.lit(float(days_per_month)))
        .alias("leads_vs_meta_mtd_pct"),
    )
    return out.select(*DAILY_METRICS_COLUMNS)


def report_order(cols: list[str]) -> list[Column]:
    """Ascending, NULLs last."""
    return [F.col(c).asc_nulls_last() for c in cols]


def campaign_rollup(clean: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """All-time leads, MQLs and SALs per last-touch campaign and profile; rows without a
    campaign are left out.  Partial aggregation before the shuffle keeps a hot campaign
    cheap."""
    keys = keys or ["campaign_last_touch", "icp_score"]
    return (clean.filter(F.col("campaign_last_touch").isNotNull())
            .groupBy(*keys)
            .agg(F.count("id").alias("leads"),
                 F.count_if("converted_to_mql").alias("mqls"),
                 F.count_if("converted_to_sal").alias("sals")))


def funnel_counts() -> list[Column]:
    """leads (ids), mqls and sals (true flags)."""
    return [F.count("id").alias("leads"),
            F.count_if("converted_to_mql").alias("mqls"),
            F.count_if("converted_to_sal").alias("sals")]
