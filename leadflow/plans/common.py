"""Inputs shared by the jobs."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession

from leadflow.operators.cleaning import apply_null_tokens, clean_funnel_rows, clean_target_rows
from leadflow.presets import CORRECTED, Preset
from leadflow.schemas import FUNNEL_COLUMNS, TARGET_COLUMNS
from leadflow.session import warehouse_dir
from leadflow.sources.files import read_funnel_leads, read_monthly_targets
from leadflow.sources.warehouse import TableStore


def dataset_key(data_dir: str) -> str:
    """A stable folder name for the tables derived from one input folder, so jobs over
    different inputs never share raw, clean or delivery tables."""
    base = re.sub(r"[^A-Za-z0-9._-]+", "_", data_dir.rstrip("/").split("/")[-1]) or "data"
    return f"{base}-{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:10]}"


def store(spark: SparkSession, data_dir: str) -> TableStore:
    """The table store of the warehouse namespace of one input folder."""
    return TableStore(spark, f"{warehouse_dir(spark)}/{dataset_key(data_dir)}")


def raw_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lead rows with CSV NULL tokens turned into NULL, every row kept."""
    return apply_null_tokens(read_funnel_leads(spark, data_dir), FUNNEL_COLUMNS)


def raw_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return apply_null_tokens(read_monthly_targets(spark, data_dir), TARGET_COLUMNS)


def clean_funnel_frame(spark: SparkSession, data_dir: str, preset: Preset = CORRECTED,
                       keep_source: bool = False) -> DataFrame:
    """The clean lead table computed from the raw rows (not written)."""
    return clean_funnel_rows(read_funnel_leads(spark, data_dir), preset, keep_source)


def clean_targets_frame(spark: SparkSession, data_dir: str,
                        preset: Preset = CORRECTED) -> DataFrame:
    return clean_target_rows(read_monthly_targets(spark, data_dir), preset)
