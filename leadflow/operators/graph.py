"""Connected components by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.session import stored


def component_labels(links: DataFrame) -> DataFrame:
    """Label every value that occurs in ``links`` (a, b) with the smallest of its component:
    (node, label).  Null ends link nothing.

    Each round points every node's larger neighbours, then its smaller ones, at the smallest
    neighbour.  Distances shrink by a constant factor, so a chain of n links takes about
    log n rounds, and the loop runs until a round changes nothing.  Minima are taken in every
    task before they are shuffled, so a node with very many links costs its links once.
    Each round is written to shared storage, from which a lost executor's work is read again."""
    stars = (links.filter("a is not null and b is not null and a != b")
             .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct())
    stars = stored(stars)
    before = None
    while True:
        state = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v")), F.sum(F.xxhash64("v", "u") % 1_000_003)).first()
        if state == before or not state[0]:
            break
        before = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        stars = stored(
            large.join(least, "u")
            .select(F.explode(F.array(F.struct("v", "m"), F.struct(F.col("u").alias("v"), "m"))).alias("e"))
            .select(F.col("e.v").alias("u"), F.col("e.m").alias("v")).filter("u != v").distinct())
    return (stars.select(F.col("u").alias("node"), F.col("v").alias("label"))
            .unionByName(stars.select(F.col("v").alias("node"), F.col("v").alias("label")).distinct()))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node (``id``) with the smallest id of its component, where ids are linked
    through shared ``key`` values of ``edges`` (id, key): (id, label).

    Every id of a key is linked to the key's smallest id, so a key shared by very many ids
    adds one link per id."""
    edges = edges.select("id", "key").distinct()
    first = edges.groupBy("key").agg(F.min("id").alias("first"))
    labels = component_labels(edges.join(first, "key").select(F.col("id").alias("a"), F.col("first").alias("b")))
    return (nodes.select("id").join(labels.withColumnRenamed("node", "id"), "id", "left")
            .select("id", F.coalesce("label", "id").alias("label")))
