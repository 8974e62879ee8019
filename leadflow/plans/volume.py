"""Days on which the number of new leads moved to another level."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.plans.campaigns import export_day
from leadflow.plans.common import clean_funnel_frame
from leadflow.presets import CORRECTED


def level_runs(counts: np.ndarray) -> list[int]:
    """Start of every run when a series is cut so that squared distances to the runs' means, plus a
    fixed price per cut, are least; of equal totals, the one with fewer and then with earlier cuts.

    The price is 3 V ln(n), where V, half the mean squared step between neighbours and at least 1,
    is the noise of a single day."""
    n = len(counts)
    x = counts.astype(float)
    noise = max(1.0, float((np.diff(x) ** 2).mean()) / 2) if n > 1 else 1.0
    price = 3 * noise * np.log(n)
    sums, squares = np.concatenate([[0], np.cumsum(x)]), np.concatenate([[0], np.cumsum(x * x)])
    total, cuts, end = np.zeros(n + 1), np.full(n + 1, -1), np.zeros(n + 1, int)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        spread = squares[ends] - squares[i] - (sums[ends] - sums[i]) ** 2 / (ends - i)
        costs = spread + total[ends] + price * (ends < n)
        near = np.flatnonzero(costs <= costs.min() + 1e-9 * (1 + abs(costs.min())))
        best = near[np.argmin(cuts[ends[near]])]
        total[i], cuts[i], end[i] = costs[best], cuts[ends[best]] + 1, ends[best]
    starts, at = [], 0
    while at < n:
        starts.append(at)
        at = int(end[at])
    return starts


def _runs_of_account(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day", ignore_index=True)
    starts = level_runs(days["leads"].to_numpy())
    rows = [(days["account"][a], days["day"][a], days["day"][b - 1], int(days["leads"][a:b].sum()), float(days["leads"][a:b].mean()))
            for a, b in zip(starts, [*starts[1:], len(days)])]
    return pd.DataFrame(rows, columns=["account", "start_day", "end_day", "leads", "mean_leads"])


def lead_volume_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per account the runs of days with a steady number of new leads.

    Leads are counted by account and export day in Spark, days without leads included; what one task
    cuts into runs is one account's calendar, a row per day."""
    leads = (clean_funnel_frame(spark, data_dir, CORRECTED, keep_source=True)
             .select(F.col("account_last_touch").alias("account"), export_day().alias("day")).filter("day is not null")
             .groupBy("account", "day").agg(F.count("*").alias("leads")))
    span = leads.agg(F.min("day").alias("lo"), F.max("day").alias("hi")).first()
    calendar = leads.select("account").distinct().select(
        "account", F.explode(F.sequence(F.lit(span["lo"]).cast("date"), F.lit(span["hi"]).cast("date"))).alias("day"),
        F.lit(0).cast("long").alias("leads"))
    return (calendar.unionByName(leads).groupBy("account", "day").agg(F.sum("leads").alias("leads"))
            .groupBy("account").applyInPandas(_runs_of_account, "account string, start_day date, end_day date, leads long, mean_leads double"))
