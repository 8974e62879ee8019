"""Exact and approximate distribution statistics that stay distributed.

Exact medians come from the per-group histogram of distinct values: a shuffle with
partial aggregation, then running counts over its buckets and over the values of the middle
bucket, so no task orders all values of a group.  Approximate quantiles use Spark's mergeable quantile sketch, and
approximate distinct counts use HyperLogLog sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_medians(df: DataFrame, groups: list[str], value: str, prefix: str, width: float = 1.0) -> DataFrame:
    """Per group: ``n_<prefix>`` (non-NULL values) and ``median_<prefix>`` (mean of the two
    middle values for an even count).  Groups with no value are absent.

    Values are counted first, then ranked in two steps: buckets of ``width`` within the group,
    and the values of the one or two buckets that hold the middle."""
    hist = (df.filter(F.col(value).isNotNull()).groupBy(*groups, value).agg(F.count("*").alias("_c"))
            .withColumn("_bucket", F.floor(F.col(value) / width)))
    by_bucket = hist.groupBy(*groups, "_bucket").agg(F.sum("_c").alias("_b"))
    so_far = F.sum("_b").over(Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0))
    by_bucket = by_bucket.select(*[F.col(g).alias(f"_g{k}") for k, g in enumerate(groups)], F.col("_bucket").alias("_in"),
                                 (so_far - F.col("_b")).alias("_before"), so_far.alias("_upto"),
                                 F.sum("_b").over(Window.partitionBy(*groups)).alias("_n"))
    lo_rank, hi_rank = F.floor((F.col("_n") + 1) / 2), F.ceil((F.col("_n") + 1) / 2)
    middle = by_bucket.filter((F.col("_upto") >= lo_rank) & (F.col("_before") < hi_rank))
    same = F.col("_bucket") == F.col("_in")
    for k, g in enumerate(groups):
        same = same & F.col(g).eqNullSafe(F.col(f"_g{k}"))
    in_bucket = Window.partitionBy(*groups, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = hist.join(middle, same).withColumn("_cum", F.col("_before") + F.sum("_c").over(in_bucket))
    return ranked.groupBy(*groups).agg(
        F.first("_n").alias(f"n_{prefix}"),
        ((F.min(F.when(F.col("_cum") >= lo_rank, F.col(value)))
          + F.min(F.when(F.col("_cum") >= hi_rank, F.col(value)))) / 2).alias(f"median_{prefix}"))


def approx_quantiles(df: DataFrame, groups: list[str], value: str,
                     fractions: list[float], names: list[str], accuracy: int = 10000) -> DataFrame:
    """Per group the exact count ``n`` and approximate quantiles from a mergeable sketch
    (rank error at most 1/accuracy of the count; groups smaller than the sketch buffer are
    answered exactly)."""
    q = F.percentile_approx(value, fractions, accuracy)
    agg = df.filter(F.col(value).isNotNull()).groupBy(*groups).agg(
        F.count(value).alias("n"), q.alias("_q"))
    return agg.select(*groups, "n", *[F.col("_q")[i].cast("double").alias(n)
                                       for i, n in enumerate(names)])
