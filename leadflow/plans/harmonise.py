"""One spelling per label in leads and targets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions import strip
from leadflow.plans.clean import clean_funnel_job, clean_targets_job
from leadflow.plans.common import store
from leadflow.presets import CORRECTED
from leadflow.session import checkpoint_dir

# Columns that hold labels of one dimension, in leads and in targets.
DIMENSIONS = {
    "account": (["account_first_touch", "account_last_touch"], ["conta"]),
    "channel": (["channel_first_touch", "channel_last_touch", "lead_channel"], ["canal_mkt"]),
    "profile": (["icp_score"], ["perfil"]),
    "lead_type": (["lead_type"], []),
    "country": (["country"], []),
    "stage": ([], ["etapa"]),
}


def _cells(table: DataFrame, side: int) -> DataFrame:
    cells = [F.struct(F.lit(d).alias("dimension"), F.col(c).alias("value")) for d, columns in DIMENSIONS.items() for c in columns[side]]
    return table.select(F.explode(F.array(*cells)).alias("c")).select("c.*").filter("value is not null")


def spellings(leads: DataFrame, targets: DataFrame) -> DataFrame:
    """Every value of every dimension with its number of cells and its canonical spelling: the
    most frequent of those that differ only in case and surrounding white space, ties to the
    smallest by code point."""
    counted = _cells(leads, 0).unionByName(_cells(targets, 1)).groupBy("dimension", "value").agg(F.count("*").alias("cells"))
    alike = Window.partitionBy("dimension", F.lower(strip("value"))).orderBy(F.desc("cells"), "value")
    return counted.select("dimension", "value", F.first("value").over(alike).alias("canonical_value"), "cells")


def harmonised(table: DataFrame, known: DataFrame, side: int) -> DataFrame:
    """``table`` with the canonical spelling in every label column; other columns as they are.

    Only spellings that change are looked up, and every task has them all: labels are few and some
    hold most rows, which would otherwise meet in one task."""
    def replace(df: DataFrame, label: tuple[str, str]) -> DataFrame:
        dimension, column = label
        words = known.filter((F.col("dimension") == dimension) & (F.col("value") != F.col("canonical_value"))).select(F.col("value").alias("_v"), F.col("canonical_value").alias("_c"))
        return (df.join(F.broadcast(words), df[column] == F.col("_v"), "left")
                .withColumn(column, F.coalesce("_c", column)).drop("_v", "_c"))

    labels = [(d, c) for d, columns in DIMENSIONS.items() for c in columns[side]]
    return reduce(replace, labels, table).select(table.columns)


def harmonise_dimension_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corrected clean leads and targets with one spelling per label; returns the
    spellings found."""
    checkpoint_dir(spark)
    leads, targets = clean_funnel_job(spark, data_dir, CORRECTED), clean_targets_job(spark, data_dir, CORRECTED)
    known = spellings(leads, targets).checkpoint()
    st = store(spark, data_dir)
    st.replace(harmonised(leads, known, 0), "clean", "clean_funnel_harmonised")
    st.replace(harmonised(targets, known, 1), "clean", "clean_metas_harmonised")
    return known
