"""Column expressions over text that several operators share; all run inside Spark's JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Space and TAB to CR: the characters that separate words.
SPACES = " \t\n\x0b\f\r"
SPACE_RUN = "[ \\t-\\r]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def whole(text: Column) -> Column:
    """The text, a null one as empty."""
    return F.coalesce(text, F.lit(""))


def stripped(text: Column) -> Column:
    return F.btrim(text, F.lit(SPACES))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, all other letters as they are.  Pure ASCII texts, which have as many
    bytes as characters, take the fast general function."""
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words(text: Column) -> Column:
    """Runs of characters other than ``SPACES``, in order."""
    t = stripped(whole(text))
    return F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, SPACE_RUN))


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def wide_hash(*columns: Column) -> list[Column]:
    """Two independent 64-bit hashes: together, equal values only for equal input."""
    return [F.xxhash64(*columns), F.xxhash64(F.lit(1), *columns)]


def set_aside(df: DataFrame, names: list[str]) -> list[Column]:
    """A caller's columns under names of their own, so that they cannot clash with those that an
    operator adds on the way; ``given_back`` restores them."""
    return [df[c].alias(f"_given{i}") for i, c in enumerate(names)]


def given_back(names: list[str]) -> list[Column]:
    return [F.col(f"_given{i}").alias(c) for i, c in enumerate(names)]
