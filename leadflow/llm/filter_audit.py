"""Show how text filters overlap: what each removes in every order in which they can be applied."""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm.text_columns import whole, wide_hash, words

FILTERS = "ABCDE"
ORDERS = list(permutations(range(len(FILTERS))))
_COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def _text_failures(text: Column, text_words: Column) -> list[Column]:
    """The filters that one text decides, A to D:

    * A: under 200 words;
    * B: under half of the words are different;
    * C: over 2% of the characters are capitals A-Z;
    * D: holds one of ``#$%&*|``."""
    capitals = F.char_length(F.regexp_replace(text, "[^A-Z]+", ""))
    return [F.size(text_words) < 200,
            100 * F.size(F.array_distinct(text_words)) < 50 * F.size(text_words),
            100 * capitals > 2 * F.char_length(text),
            text.rlike("[#$%&*|]")]


def failure_cells(docs: DataFrame, labels: DataFrame, part: str = "source", text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Documents counted by part and by the set of filters they fail: (part, mask, n, good, toxic).

    Bit i of ``mask`` stands for filter i.  Filter E fails a document whose text a smaller id has
    too.  Of each text, only its smallest id is needed for that, so copies are counted in every
    task before they are shuffled, and no group of copies is gathered."""
    flags = (labels.groupBy(F.col("doc_id").alias("id"))
             .agg(F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"),
                  F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic")))
    h1, h2 = wide_hash(F.col("t"))
    fails = _text_failures(F.col("t"), F.col("w"))
    mask = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails)), F.lit(0))
    judged = (docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(part), F.lit("")).alias("part"), whole(F.col(text)).alias("t"))
              .withColumn("w", words(F.col("t")))
              .select("id", "part", h1.alias("h1"), h2.alias("h2"), mask.alias("mask")))
    cell = ["part", "mask", "good", "toxic"]
    copies = (judged.join(flags, "id", "left").fillna(False, ["good", "toxic"])
              .groupBy("h1", "h2", *cell)
              .agg(F.count("*").alias("n"), F.min(F.struct(F.col("id").isNull().alias("unnamed"), "id")).alias("first")))
    leads = F.row_number().over(Window.partitionBy("h1", "h2").orderBy("first", *cell)) == 1
    passing = F.when(leads, 1).otherwise(0)
    last = 1 << FILTERS.index("E")
    return (copies.withColumn("passing", passing)
            .select("part", "good", "toxic", F.explode(F.array(
                F.struct("mask", F.col("passing").cast("long").alias("n")),
                F.struct((F.col("mask") + last).alias("mask"), (F.col("n") - F.col("passing")).alias("n")))).alias("c"))
            .groupBy("part", "c.mask")
            .agg(F.sum("c.n").alias("n"), F.sum(F.when(F.col("good"), F.col("c.n")).otherwise(0)).alias("good"),
                 F.sum(F.when(F.col("toxic"), F.col("c.n")).otherwise(0)).alias("toxic")))


def _fold(order: Column) -> Column:
    """Apply the filters of one order to a cell: one struct of document counts per step."""
    none = F.lit(0).cast("long")
    fields = ", ".join(f"{c}: bigint" for c in _COUNTS)
    start = F.struct(F.lit(False).alias("gone"), F.array().cast(f"array<struct<filter: int, {fields}>>").alias("steps"))

    def apply(state: Column, f: Column) -> Column:
        bit = F.element_at(F.array(*[F.lit(1 << i) for i in range(len(FILTERS))]), f + 1)
        fails = F.col("mask").bitwiseAND(bit) != 0
        removed = fails & ~state["gone"]
        step = F.struct(
            f.alias("filter"), F.when(~fails & ~state["gone"], F.col("n")).otherwise(none).alias("kept"),
            F.when(removed, F.col("n")).otherwise(none).alias("removed"),
            F.when(fails & state["gone"], F.col("n")).otherwise(none).alias("redundant"),
            F.when(F.col("mask") == bit, F.col("n")).otherwise(none).alias("unique_fails"),
            F.when(removed, F.col("good")).otherwise(none).alias("good_lost"),
            F.when(removed, F.col("toxic")).otherwise(none).alias("toxic_lost"))
        return F.struct((state["gone"] | fails).alias("gone"), F.concat(state["steps"], F.array(step)).alias("steps"))

    return F.aggregate(order, start, apply, lambda state: state["steps"])


def _sum_steps(a: Column, b: Column) -> Column:
    return F.zip_with(a, b, lambda x, y: F.struct(x["filter"].alias("filter"), *[(x[c] + y[c]).alias(c) for c in _COUNTS]))


def audit_filters(docs: DataFrame, labels: DataFrame, **columns: str) -> DataFrame:
    """One row per part, order of the five filters and step, with the documents that are ``kept``
    after the step, ``removed`` in it, ``redundant`` (fail its filter but were removed earlier) and
    fail its filter alone (``unique_fails``), the removed ones labelled good or toxic
    (``good_lost``, ``toxic_lost``), and ``shapley``: what its filter removes over all orders.

    A null text is empty and a null part is the part ``''``.  Documents without labels are neither
    good nor toxic; labels that repeat an id count if any of them says so.  Rows that repeat an id
    and a text are copies of each other; a row without an id comes after all others.  An empty
    table has no parts and gives no rows.  Other columns are ignored.

    Whatever the number of documents, a part has at most 32 cells.  Each is folded across the
    array of orders, and the arrays of one part are added element by element."""
    orders = F.array(*[F.array(*map(F.lit, o)) for o in ORDERS])
    cells = failure_cells(docs, labels, **columns).withColumn("steps", F.flatten(F.transform(orders, _fold)))
    steps = cells.groupBy("part").agg(F.collect_list("steps").alias("cells")).select(
        "part", F.aggregate(F.slice("cells", 2, 1 << len(FILTERS)), F.get("cells", F.lit(0)), _sum_steps).alias("steps"))
    names = F.array(*[F.lit("".join(FILTERS[i] for i in o)) for o in ORDERS])
    everywhere = F.sum("s.removed").over(Window.partitionBy("part", "s.filter"))
    return (steps.select("part", F.posexplode("steps").alias("at", "s"))
            .select("part", F.get(names, F.floor(F.col("at") / len(FILTERS)).cast("int")).alias("filter_order"),
                    (F.col("at") % len(FILTERS) + 1).cast("int").alias("step"), *[F.col(f"s.{c}").alias(c) for c in _COUNTS],
                    everywhere.alias("shapley")))
