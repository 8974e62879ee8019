"""Line-first cleaning: judge every line by simple rules, then documents by what is left."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.text_columns import given_back, set_aside, stripped, whole, words

SYMBOLS = "[#*$%&|<>]"
WINDOW = 8

# Phrases of page furniture rather than prose, in lower case.
BOILERPLATE = ("all rights reserved|privacy policy|cookie policy|terms of use|terms of service|accept cookies|"
               "enable javascript|lorem ipsum|click here|sign up for our newsletter")
# Marks between the entries of a menu or breadcrumb line.
MENU_MARKS = "[|»›·•]"

_ADDED = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
          "clean_text", "n_removed_lines", "kept")


def line_fails(line: Column) -> Column:
    """Whether a line is no prose, by any of these rules:

    * punctuation: signs from ``SYMBOLS`` or doubled exclamation marks come at least once
      in eight words;
    * navigation: menu marks come at least once in four words;
    * boilerplate: a line of at most 200 characters holds a phrase from ``BOILERPLATE``.

    A blank line does not fail."""
    n = F.size(F.split(line, " "))
    signs = F.char_length(line) - F.char_length(F.regexp_replace(line, SYMBOLS + "|!(?=!)", ""))
    marks = F.char_length(line) - F.char_length(F.regexp_replace(line, MENU_MARKS, ""))
    return (stripped(line) != "") & (
        (signs * 8 >= n) | (marks * 4 >= n) | (F.char_length(line) <= 200) & F.lower(line).rlike(BOILERPLATE))


def _windows(hashes: str) -> Column:
    """A hash per run of ``WINDOW`` successive words."""
    h = F.col(hashes)
    at = F.transform(h, lambda _, i: F.xxhash64(*[F.get(h, i + k) for k in range(WINDOW)]))
    return F.slice(at, 1, F.greatest(F.size(h) - (WINDOW - 1), F.lit(0)))


def judge_documents(docs: DataFrame, text: str = "text", max_lost: float = 0.5) -> DataFrame:
    """Add text counts, the cleaned text and a verdict to every document.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``, ``n_dup_lines`` (lines
    with a word that equal an earlier line) and ``n_repeat_words`` (words in eight-word windows
    that occur again in the text) describe the whole text.  ``base_failed`` marks texts of
    under 20 words or with over 30% repeated words.  ``clean_text`` is the text without the
    lines that ``line_fails`` finds, ``n_removed_lines`` their number.  ``kept`` is false for
    failed documents and for those that lose more than ``max_lost`` of their characters.

    A null text counts as empty and fails; repeated rows are judged alike; other columns stay,
    columns with the added names are replaced.  Every count comes from its own row, so nothing
    is shuffled, however rows are distributed."""
    kept = [c for c in docs.columns if c not in _ADDED]
    step = (docs.select(*set_aside(docs, kept), whole(docs[text]).alias("_text"))
            .select("*", words(F.col("_text")).alias("_words"), F.split("_text", "\n").alias("_lines"))
            .select("*", F.transform("_words", lambda w: F.xxhash64(w)).alias("_hashes"),
                    F.filter("_lines", lambda x: stripped(x) != "").alias("_full_lines"),
                    F.filter("_lines", lambda x: ~line_fails(x)).alias("_good_lines"),
                    F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"))
            .select("*", _windows("_hashes").alias("_windows"), F.array_join("_good_lines", "\n").alias("clean_text")))
    # Only texts in which a window recurs pay for ordering their windows.
    recurs = F.size(F.array_distinct("_windows")) < F.size("_windows")
    step = step.withColumn("_sorted", F.when(recurs, F.array_sort(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))
    s = F.col("_sorted")
    again = F.filter(s, lambda x, k: x["h"].eqNullSafe(F.get(s, k - 1)["h"]) | x["h"].eqNullSafe(F.get(s, k + 1)["h"]))
    step = step.withColumn("_again", F.array_sort(F.transform(again, lambda x: x["i"])))
    a = F.col("_again")
    covered = F.aggregate(F.transform(a, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(a, k + 1) - p, F.lit(WINDOW)))),
                          F.lit(0).cast("long"), lambda total, n: total + n)
    n_words = F.size("_words").cast("long")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    lost = F.char_length("_text") - F.char_length("clean_text")
    return (step.select(
                "*", n_words.alias("n_words"),
                (F.char_length("_text") - F.char_length(F.regexp_replace("_text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
                (F.size("_full_lines") - F.size(F.array_distinct("_full_lines"))).cast("long").alias("n_dup_lines"),
                F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
                (F.size("_lines") - F.size("_good_lines")).cast("long").alias("n_removed_lines"))
            .select(*given_back(kept), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    failed.alias("base_failed"), "clean_text", "n_removed_lines",
                    (~failed & (lost <= max_lost * F.char_length("_text"))).alias("kept")))
