"""Typed clean tables and the target pivot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators.metrics import target_pivot as pivot_targets
from leadflow.plans.common import clean_funnel_frame, clean_targets_frame, store
from leadflow.presets import CORRECTED, PARITY, Preset

CLEAN_FUNNEL_COLUMNS = [
    "id", "email", "last_touch_date", "created_month", "account_last_touch",
    "campaign_last_touch", "icp_score", "lead_type", "country", "qty_conversions",
    "converted_to_mql", "converted_to_sal",
]


def clean_funnel_job(spark: SparkSession, data_dir: str, preset: Preset) -> DataFrame:
    """Clean the lead rows and replace the preset's ``clean.clean_funnel`` table."""
    return store(spark, data_dir).replace(clean_funnel_frame(spark, data_dir, preset), "clean", preset.table("clean_funnel"))


def clean_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per lead id, first in source order, historical NULL handling."""
    return clean_funnel_job(spark, data_dir, PARITY).select(*CLEAN_FUNNEL_COLUMNS)


def clean_funnel_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per lead id with NULLs kept and unreadable flags false."""
    cols = [c for c in CLEAN_FUNNEL_COLUMNS if c != "created_month"]
    return clean_funnel_job(spark, data_dir, CORRECTED).select(*cols)


def clean_targets_job(spark: SparkSession, data_dir: str, preset: Preset) -> DataFrame:
    return store(spark, data_dir).replace(clean_targets_frame(spark, data_dir, preset), "clean", preset.table("clean_metas"))


def clean_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed targets without exact duplicate lines; reference date read month first."""
    return clean_targets_job(spark, data_dir, PARITY)


def clean_targets_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed targets without exact duplicate lines; date read day first, NULLs kept."""
    return clean_targets_job(spark, data_dir, CORRECTED)


def target_pivot_frame(spark: SparkSession, data_dir: str, preset: Preset) -> DataFrame:
    return pivot_targets(clean_targets_frame(spark, data_dir, preset))


def target_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail targets per account, month and profile; rebuilds ``clean.pivot_daily_metrics``."""
    return store(spark, data_dir).replace(target_pivot_frame(spark, data_dir, PARITY),
                                "clean", "pivot_daily_metrics")


def target_pivot_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pivot over the corrected clean targets, the target side of corrected reports."""
    return store(spark, data_dir).replace(target_pivot_frame(spark, data_dir, CORRECTED),
                                "clean", "pivot_daily_metrics_corrected")
