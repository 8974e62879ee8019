"""Monthly targets over time: the one in force for a lead, and changes between two versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions import local_day
from leadflow.functions.calendar import month_key_from_parts
from leadflow.operators.cleaning import clean_target_rows
from leadflow.plans.common import clean_funnel_frame, clean_targets_frame
from leadflow.presets import CORRECTED
from leadflow.schemas import raw_targets_schema
from leadflow.sources.files import table_path


def target_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lead the newest monthly e-mail lead target of its account and profile dated on or before
    it, and how many months old that target is.

    Each target is in force until the month of the next one of its account and profile, so a lead
    matches at most one.  Leads without a target keep their row."""
    month = F.make_date(F.year("data"), F.col("mes"), F.lit(1))
    targets = (clean_targets_frame(spark, data_dir, CORRECTED)
               .filter("canal_mkt = 'Email' and etapa = 'LEAD' and mes between 1 and 12 and meta is not null and data is not null")
               .groupBy("conta", "perfil", month.alias("target_month")).agg(F.sum("meta").cast("long").alias("meta_leads"))
               .withColumn("until", F.lead("target_month").over(Window.partitionBy("conta", "perfil").orderBy("target_month"))))
    leads = (clean_funnel_frame(spark, data_dir, CORRECTED).filter("last_touch_date is not null")
             .select("id", local_day("last_touch_date").alias("data_referencia"), "account_last_touch", "icp_score"))
    day = F.col("data_referencia")
    in_force = ((F.col("conta") == F.col("account_last_touch")) & (F.col("perfil") == F.col("icp_score"))
                & (F.col("target_month") <= day) & (F.col("until").isNull() | (day < F.col("until"))))
    return (leads.join(targets, in_force, "left")
            .select("id", "data_referencia", "target_month", "meta_leads",
                    F.months_between(F.trunc("data_referencia", "month"), "target_month").cast("int").alias("months_old")))


def revision_log(old: DataFrame, new: DataFrame) -> DataFrame:
    """Targets that differ between two versions of clean target lines.

    A target is an account, channel, stage, profile and month, each exactly as written, NULL being a
    value.  Lines of one target add up; a line without a readable amount adds nothing."""
    key = ["conta", "canal_mkt", "etapa", "perfil", "mes_ano"]

    def version(lines: DataFrame, name: str) -> DataFrame:
        return lines.select(*key[:4], month_key_from_parts("data", "mes").alias("mes_ano"), F.lit(name).alias("version"),
                            F.coalesce("meta", F.lit(0)).cast("long").alias("meta"))

    amounts = (version(old, "old").unionByName(version(new, "new")).groupBy(*key)
               .agg(*[F.sum(F.when(F.col("version") == v, F.col("meta"))).alias(f"{v}_meta") for v in ("old", "new")]))
    before, after = F.col("old_meta"), F.col("new_meta")
    return (amounts.filter(~before.eqNullSafe(after))
            .select(*key, "old_meta", "new_meta",
                    F.when(before.isNull(), "added").when(after.isNull(), "removed").when(after > before, "raised")
                    .otherwise("lowered").alias("change"),
                    (F.coalesce(after, F.lit(0)) - F.coalesce(before, F.lit(0))).alias("difference")))


def target_revision_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly targets that were added, removed, raised or lowered in the revised targets file."""
    revised = spark.read.schema(raw_targets_schema()).parquet(table_path(data_dir, "monthly_targets_revised"))
    return revision_log(clean_targets_frame(spark, data_dir, CORRECTED), clean_target_rows(revised, CORRECTED))
