"""Spark-native marketing-funnel analytics.

Loads lead exports and monthly targets into raw, clean and delivery tables, checks a
data contract before publishing, and computes daily funnel metrics against target and
campaign leaderboards.  Every job is a composition of DataFrame operators that Catalyst
plans; see the README for the list of jobs.
"""

from leadflow.presets import CORRECTED, PARITY, Preset

__all__ = ["CORRECTED", "PARITY", "Preset"]
