"""Drop lines that many documents share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.text_columns import ascii_lower, given_back, set_aside, stripped, whole, wide_hash

_ADDED = ("n_lines", "n_dropped", "kept_text")


def _line_keys(text: Column) -> Column:
    """Per line the hash of its key (ends stripped, A-Z in lower case), null for a blank line."""
    keys = F.transform(F.split(ascii_lower(whole(text)), "\n"), stripped)

    def hashed(key: Column) -> Column:
        h1, h2 = wide_hash(key)
        return F.when(key != "", F.struct(h1.alias("h1"), h2.alias("h2")))

    return F.transform(keys, hashed)


def drop_common_lines(docs: DataFrame, min_documents: int = 10, text: str = "text",
                      doc_id: str = "doc_id", count_copies: bool = True) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``: the text without every line whose key
    occurs in at least ``min_documents`` documents.

    Each row counts as one document, and a line repeated within it counts once.  Without
    ``count_copies``, documents with the same lines count as one together, so that a text does
    not lose its lines for being copied often.  Blank lines stay.  A null or empty text is one empty line; a document that loses all its lines keeps
    an empty text.  Other columns stay, columns with the added names are replaced.

    Lines are counted by hash, with partial counts in every task, so a line that fills a
    third of all documents moves as one row per task.  The common hashes are stored before lines
    are looked up in them: so the join stands alone, and Spark splits its large partitions.  What
    returns to a document is only the
    list of its dropped positions; the text moves once, to meet that list."""
    lines = docs.select(F.array_distinct(_line_keys(F.col(text))).alias("ks"))
    counted = ((lines if count_copies else lines.distinct()).select(F.explode("ks").alias("k"))
               .filter(F.col("k").isNotNull())
               .groupBy("k.h1", "k.h2").count()
               .filter(F.col("count") >= min_documents).select("h1", "h2").checkpoint())
    row = dict(zip(("_d1", "_d2"), wide_hash(F.col(doc_id), F.col(text))))
    dropped = (docs.select(*[c.alias(n) for n, c in row.items()], F.posexplode(_line_keys(F.col(text))).alias("_pos", "_k"))
               .select("_d1", "_d2", "_pos", F.col("_k.h1").alias("h1"), F.col("_k.h2").alias("h2"))
               .join(counted, ["h1", "h2"])
               .groupBy("_d1", "_d2").agg(F.array_sort(F.collect_set("_pos")).alias("_dropped")))
    kept = [c for c in docs.columns if c not in _ADDED]
    joined = (docs.select(*set_aside(docs, kept), docs[text].alias("_text"), *[c.alias(n) for n, c in row.items()])
              .join(dropped.hint("shuffle_hash"), ["_d1", "_d2"], "left")
              .withColumn("_lines", F.split(whole(F.col("_text")), "\n"))
              .withColumn("_gaps", F.coalesce("_dropped", F.array().cast("array<int>"))))
    # What stays are the runs of lines between two dropped ones.
    ends = F.concat("_gaps", F.array(F.size("_lines")))
    starts = F.concat(F.array(F.lit(0)), F.transform("_gaps", lambda p: p + 1))
    runs = F.transform(F.arrays_zip(starts.alias("s"), ends.alias("e")),
                       lambda r: F.slice(F.col("_lines"), r["s"] + 1, r["e"] - r["s"]))
    result = joined.select(
        *[f"_given{i}" for i in range(len(kept))],
        F.size("_lines").cast("long").alias("n_lines"), F.size("_gaps").cast("long").alias("n_dropped"),
        F.when(F.size("_gaps") == 0, whole(F.col("_text"))).otherwise(F.array_join(F.flatten(runs), "\n")).alias("kept_text"))
    return result.select(*given_back(kept), *_ADDED)
