"""Mix sources to target weights by systematic sampling of whole documents."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.text_columns import given_back, set_aside, word_count

_ADDED = ("size", "source_size", "target", "copies")
# Documents per run of the prefix sum, about; a source of any size is summed run by run.
RUN_DOCUMENTS = 50_000


def source_targets(sizes: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """Target size of every source from (source, source_size).

    Sources in code-point order, null last, take the weights in turn.  All sizes together are
    shared by weight; a source stops at ``max_copies`` times its size and the rest is shared
    again.  That ends at one common share per unit of weight, which is the largest one found
    when sources are capped in order of their cap per weight.  Works on one row per source."""
    everything = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(everything) - 1) % len(weights) + 1).cast("int"))
    t = sizes.withColumn("w", weight).withColumn("cap", F.col("source_size") * float(max_copies))
    by_cap = Window.orderBy(F.col("cap") / F.col("w"), F.col("source").asc_nulls_last())
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    all_rows = Window.partitionBy(F.lit(0))
    t = t.withColumn("share", (F.sum("source_size").over(all_rows) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
                     / F.sum("w").over(onward))
    return t.select("source", "source_size",
                    F.least("cap", F.max("share").over(all_rows) * F.col("w")).alias("target"))


def plan_copies(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_copies: int = 3, seed: int = 17,
                text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """Add each document's ``size`` in words, its ``source_size`` and ``target``, and the
    number of ``copies`` that the mix takes.

    A document's expected copies are its source's target over its source's size.  They are
    summed over the source's documents, from long to short, one random offset is added, and a
    document is taken once for every whole number that the sum passes at it.  Neighbours are
    of like size, so the words taken come near the target.  The order and the offset follow
    from the data and ``seed`` alone: reruns agree.

    The running sum is two-level (runs of documents, then within a run), so no source is ever
    ordered in one task.  Null texts have size 0; sources of size 0 are not taken; a null
    source is a source; repeated rows are documents of their own.  Other columns stay, columns
    with the added names are replaced."""
    kept = [c for c in docs.columns if c not in _ADDED]
    parts = max(1, -(-docs.count() // RUN_DOCUMENTS))
    sized = (docs.select(*set_aside(docs, kept), docs[source].alias("_source"), docs[doc_id].alias("_id"),
                         word_count(docs[text]).alias("size"))
             .withColumn("_class", F.floor(F.log2(F.col("size") + 1) * 2).cast("int"))
             .withColumn("_part", F.pmod(F.xxhash64("_id"), F.lit(parts)).cast("int")))
    run = ["_source", "_class", "_part"]
    runs = (sized.groupBy(*run).agg(F.count("*").alias("n"), F.sum("size").alias("words"))).checkpoint()
    targets = source_targets(runs.groupBy(F.col("_source").alias("source")).agg(F.sum("words").alias("source_size")),
                             weights, max_copies)
    before = Window.partitionBy("_source").orderBy(F.desc("_class"), "_part").rowsBetween(Window.unboundedPreceding, -1)
    runs = (runs.select(*[F.col(c).alias("r" + c) for c in run], F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
            .join(targets, F.col("r_source").eqNullSafe(F.col("source")))
            .select("r_source", "r_class", "r_part", "_before", F.col("source_size").alias("_source_size"), F.col("target").alias("_target")))
    placed = sized.withColumn("_place", F.row_number().over(Window.partitionBy(*run).orderBy(F.desc("size"), F.xxhash64("_id"), "_id")))
    passed = F.when(F.col("_source_size") > 0, F.col("_target") / F.col("_source_size")).otherwise(F.lit(0.0))
    offset = F.lit(random.Random(seed).random())
    place = F.col("_before") + F.col("_place")
    return (placed.join(runs, F.col("_source").eqNullSafe(F.col("r_source"))
                        & (F.col("_class") == F.col("r_class")) & (F.col("_part") == F.col("r_part")))
            .select(*given_back(kept), "size", F.col("_source_size").alias("source_size"), F.col("_target").alias("target"),
                    (F.floor(place * passed + offset) - F.floor((place - 1) * passed + offset)).cast("long").alias("copies")))


def mix(docs: DataFrame, **settings) -> DataFrame:
    """The mix itself: every document's row as often as ``plan_copies`` takes it."""
    names = docs.columns
    used = {c: settings.get(c, c) for c in ("text", "source", "doc_id")}
    renamed = docs.select(*set_aside(docs, names))
    settings |= {c: f"_given{names.index(name)}" for c, name in used.items()}
    return (plan_copies(renamed, **settings).filter("copies > 0")
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select(*given_back(names)))
