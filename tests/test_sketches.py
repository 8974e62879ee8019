from pyspark.sql import functions as F

from leadflow.operators.stats import approx_quantiles


def test_hll_sketch_is_exact_for_small_groups(spark):
    df = spark.range(1, 151).select(F.col("id").alias("g"),
                                    F.explode(F.sequence(F.lit(1), F.col("id").cast("int"))).alias("e"))
    df = df.withColumn("e", F.concat(F.lit("user"), F.col("e").cast("string"), F.lit("@x.com")))
    est = df.groupBy("g").agg(F.hll_sketch_estimate(F.hll_sketch_agg("e", 12)).alias("est"))
    assert est.filter(F.col("est") != F.col("g")).count() == 0


def test_quantiles_are_nearest_rank_for_small_groups(spark):
    import math
    vals = [5.0, 1.0, 9.0, 3.0, 7.0, 2.0, 8.0]
    df = spark.createDataFrame([("a", v) for v in vals], "k string, v double")
    r = approx_quantiles(df, ["k"], "v", [0.5, 0.9, 0.99], ["p50", "p90", "p99"]).first()
    s = sorted(vals)
    for p, got in [(0.5, r.p50), (0.9, r.p90), (0.99, r.p99)]:
        assert got == s[math.ceil(p * len(s)) - 1]
