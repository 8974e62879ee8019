"""Group documents whose sets of word n-grams are alike (Jaccard similarity), with prefix trees.

All n-grams stand in one global order, rare ones first.  Two alike sets miss so few of each other's
n-grams that they must meet in the first part of this order: a set is placed under every n-gram of
that prefix, and only sets below a common n-gram are compared.  Most sets of a corpus never get so
far: too many of their n-grams occur nowhere else.  The sets compared with one document form a trie,
which a single traversal searches: it shares the overlap of common beginnings and leaves branches
that can no longer reach the threshold.  No pair depends on chance."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leadflow.llm import text_arrays
from leadflow.operators.graph import component_labels
from leadflow.session import stored

# The part of all n-gram hashes that the first search for n-grams of a single set looks at.  A set
# with few n-grams in common with others shows it on this part already.
FIRST_PART = 0.4
# N-grams that one task counts, about.
TASK_GRAMS = 1_500_000
# A set is stored in the trie as this many runs of the global order.
RANGES = 8
_PLACES = text_arrays.mix(np.arange(1, 4097, dtype=np.uint64)) | np.uint64(1)


def gram_sets(texts: pa.Array, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct word n-grams of each text as sorted 64-bit hashes, slice by slice: all sets of
    the slice end to end, and where each begins (one more entry closes the last).  A text of
    fewer words has one entry for its whole sequence, one without words has none."""
    for first, end, data, offsets in text_arrays.text_slices(texts):
        starts, ends, word_of = text_arrays.word_spans(data, offsets)
        words = text_arrays.word_hashes(data, starts, ends)
        whole = np.zeros(max(len(words) - n + 1, 0), dtype=np.uint64)
        for k in range(n):
            whole += words[k:k + len(whole)] * _PLACES[k]
        whole = text_arrays.mix(whole)
        sets = []
        for a, b in zip(word_of[:-1], word_of[1:]):
            if b - a >= n:
                sets.append(np.unique(whole[a:b - n + 1]))
            else:
                sets.append(text_arrays.mix((words[a:b] * _PLACES[n:n + b - a]).sum(keepdims=True)) if b > a else words[:0])
        yield np.concatenate(sets), np.concatenate([[0], np.cumsum([len(s) for s in sets])])


def set_ids(grams: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A 64-bit name for each set, equal for equal sets."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(text_arrays.mix(grams ^ np.uint64(0x5E7)), dtype=np.uint64)])
    return text_arrays.mix(sums[bounds[1:]] - sums[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


class SetTrie:
    """Sorted n-gram sets, cut into ``RANGES`` runs of the global order; equal runs at equal
    depth below equal beginnings are stored once."""

    def __init__(self, sets: list[np.ndarray]):
        self.root = {"next": {}, "least": 0, "rest": 0}
        cuts = (np.arange(1, RANGES, dtype=np.uint64) << np.uint64(61))
        for i, s in enumerate(sets):
            node, left = self.root, len(s)
            for run in np.split(s, np.searchsorted(s, cuts)):
                node = node["next"].setdefault(run.tobytes(), {"run": run, "next": {}, "sets": [], "least": len(s), "rest": 0})
                left -= len(run)
                node["least"], node["rest"] = min(node["least"], len(s)), max(node["rest"], left)
            node["sets"].append(i)

    def alike(self, query: np.ndarray, percent: int) -> list[int]:
        """Stored sets with 100 * intersection >= percent * union with the query."""
        cuts = (np.arange(1, RANGES, dtype=np.uint64) << np.uint64(61))
        runs = np.split(query, np.searchsorted(query, cuts))
        after = len(query) - np.cumsum([len(r) for r in runs])
        found, open_ = [], [(self.root, 0, 0)]
        while open_:
            node, depth, overlap = open_.pop()
            if depth == RANGES:
                found += node["sets"]
                continue
            for child in node["next"].values():
                met = overlap + _common(runs[depth], child["run"])
                best = met + min(after[depth], child["rest"])
                # The smallest set below asks the least of the overlap.
                if (100 + percent) * best >= percent * (len(query) + child["least"]):
                    open_.append((child, depth + 1, met))
        return found


def _common(a: np.ndarray, b: np.ndarray) -> int:
    if not len(a) or not len(b):
        return 0
    return int((a[np.minimum(np.searchsorted(a, b), len(a) - 1)] == b).sum())


def _describe(docs: DataFrame, doc_id: str, text: str, n: int) -> DataFrame:
    schema = T.StructType([T.StructField("id", docs.schema[doc_id].dataType), T.StructField("n_shingles", T.LongType()),
                           T.StructField("node", T.LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for grams, bounds in gram_sets(batch.column(1), n):
                size = np.diff(bounds)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(size)), pa.array(size), pa.array(set_ids(grams, bounds))],
                                                 names=schema.names)
                at += len(size)

    return docs.select(F.col(doc_id).alias("id"), F.col(text).alias("t")).mapInArrow(run, schema)


def _alone(docs: DataFrame, text: str, n: int, parts: int) -> DataFrame:
    """Per node how many n-grams of ``FIRST_PART`` no other set has: (node, alone).

    An n-gram is sent once per batch of documents, without a node if several sets of the batch have
    it, so that a very common one stays a few rows."""
    limit = np.uint64(int(FIRST_PART * (1 << 64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams, nodes = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
            for found, bounds in gram_sets(batch.column(0), n):
                chosen = found < limit
                grams.append(found[chosen])
                nodes.append(np.repeat(set_ids(found, bounds), np.diff(bounds))[chosen])
            gram, node = np.concatenate(grams), np.concatenate(nodes)
            order = np.argsort(gram)
            gram, node = gram[order], node[order]
            first = np.flatnonzero(np.diff(gram, prepend=~gram[:1]) != 0)
            shared = np.minimum.reduceat(node, first) != np.maximum.reduceat(node, first) if len(first) else np.zeros(0, bool)
            yield pa.RecordBatch.from_arrays([pa.array(gram[first].view(np.int64)), pa.array(node[first], mask=shared)], names=["gram", "node"])

    return (docs.select(text).mapInArrow(run, "gram long, node long").repartition(parts, "gram")
            .groupBy("gram").agg(F.min("node").alias("node"), F.max("node").alias("other"), F.count("*").alias("n"), F.count("node").alias("named"))
            .filter("node = other and n = named")
            .groupBy("node").agg(F.count("*").alias("alone")))


def _packed_sets(docs: DataFrame, text: str, n: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for grams, bounds in gram_sets(batch.column(0), n):
                packed = [grams[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(set_ids(grams, bounds)), pa.array(packed, pa.binary())],
                                                 names=["node", "grams"])

    return docs.select(text).mapInArrow(run, "node long, grams binary").dropDuplicates(["node"])


def _prefixes(sets: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Place sets below the n-grams of their prefixes: (tree, node, common, rest).

    ``common`` counts the n-grams that another of these sets has too, ``rest`` those of them from this
    one on.  An alike set holds at least ``percent`` of a set's n-grams, so ``rest`` is no less where the
    two meet first."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, grams in zip(batch.column(0), batch.column(1)):
                grams = np.frombuffer(grams.as_py(), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(np.full(len(grams), node.as_py()))], names=["tree", "node"])

    rows = sets.select("node", "grams").mapInArrow(run, "tree long, node long")
    # Stored, so that the join stands alone and Spark splits the partition of a very common n-gram.
    shared = stored(rows.groupBy("tree").agg(F.count("*").alias("n")).filter("n > 1"))
    own = Window.partitionBy("node")
    needed = F.ceil(F.col("size") * percent / 100)
    return (rows.join(shared.hint("shuffle_hash"), "tree")
            .withColumn("common", F.count("*").over(own))
            .withColumn("rest", F.col("common") + 1 - F.row_number().over(own.orderBy("n", "tree")))
            .join(nodes.select("node", "size"), "node").filter(F.col("rest") >= needed)
            .select("tree", "node", "common", "rest"))


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose sets are alike.  Within a batch of rows, the sets paired with one
    document form a trie that this document's set traverses once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            b = batch.column(1).to_numpy()
            order = np.argsort(b, kind="stable")
            found = []
            for rows in np.split(order, np.flatnonzero(np.diff(b[order])) + 1) if len(b) else []:
                trie = SetTrie([np.frombuffer(batch.column(2)[int(r)].as_py(), np.uint64) for r in rows])
                query = np.frombuffer(batch.column(3)[int(rows[0])].as_py(), np.uint64)
                found += [int(rows[i]) for i in trie.alike(query, percent)]
            yield batch.select(["a", "b"]).take(pa.array(found, pa.int64()))

    return (pairs.join(sets.select(F.col("node").alias("a"), F.col("grams").alias("ga")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("grams").alias("gb")), "b")
            .select("a", "b", "ga", "gb").mapInArrow(run, "a long, b long"))


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 75, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Per row its id, ``n_shingles`` (distinct word n-grams) and ``component_id``: the smallest
    id that can be reached over links between documents with
    100 * intersection >= ``percent`` * union.

    Letter case of A-Z is ignored.  A text of fewer than ``n`` words has its whole sequence as
    one n-gram; a null text and one without words link with nothing.  Repeated rows return
    repeatedly, in one component.

    Rows without an id take part only where a row with an id has the same set.

    Documents with equal sets are one node from the start.  Nodes leave at once if too many of their
    n-grams occur in no other set.  The rest is placed in subtrees, one per n-gram of a prefix.  First,
    every node is compared with one pivot, the most central node it meets in any subtree: this joins
    groups of near copies at one comparison per copy.  Joined nodes need no further comparison.  Where
    a subtree still holds separate nodes, all are compared with a pivot that then leaves it, next with
    eight times as many, until every pair of the subtree is either joined or compared.  A pair is
    compared in the subtree where it meets first; in later ones, too few n-grams are left to reach the
    threshold.  No group is gathered in a task, and no pair is skipped without such a proof.  Subtrees and pivots
    are stored before nodes are joined to them, so that Spark can split the partition of a subtree
    that very many nodes share."""
    described = stored(_describe(docs, doc_id, text, n))
    nodes = described.filter("n_shingles > 0").groupBy("node", F.col("n_shingles").alias("size")).agg(F.min("id").alias("id"))
    grams = described.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    alone = _alone(docs, text, n, 1 + int(FIRST_PART * grams / TASK_GRAMS))
    near = stored(nodes.join(alone, "node", "left")
                  .filter(100 * (F.col("size") - F.coalesce("alone", F.lit(0))) >= percent * F.col("size")).select("node", "size", "id"))
    ids = near.select(F.col("id").alias("_id")).distinct()
    sets = stored(_packed_sets(docs.join(ids.hint("shuffle_hash"), docs[doc_id] == F.col("_id"), "left_semi"), text, n))
    placed = stored(_prefixes(sets, near, percent))
    crowded = stored(placed.groupBy("tree").count().filter("count > 1").select("tree"))
    open_ = stored(placed.join(crowded.hint("shuffle_hash"), "tree"))
    # Labels name a node that the labelled one is connected to.
    labels = stored(near.join(open_.select("node", "common").distinct(), "node").withColumn("label", F.col("node")))
    open_ = open_.drop("common")
    links, pivots = None, 0
    while not open_.isEmpty():
        placed = open_.join(labels.drop("id"), "node")
        apart = (placed.groupBy("tree").agg(F.min("label").alias("lo"), F.max("label").alias("hi"), F.min("size").alias("least"))
                 .filter("lo != hi").select("tree", "least"))
        # A node leaves a subtree in which it cannot first meet even the smallest set if that is alike.
        placed = stored(placed.join(stored(apart), "tree")
                        .filter((100 + percent) * F.col("rest") >= percent * (F.col("size") + F.col("least"))).drop("least"))
        # The set with the fewest n-grams of its own is the likeliest centre of a group of copies.
        central = F.struct((F.col("size") - F.col("common")).alias("alone"), "node", "size", "label", "rest")
        chosen = stored(placed.groupBy("tree", F.pmod("node", F.lit(max(pivots, 1))).alias("part"))
                        .agg(F.min(central).alias("p")).select("tree", "p"))
        pairs = (placed.join(chosen, "tree")
                 .filter((F.col("label") != F.col("p.label"))
                         & (100 * F.least("size", "p.size") >= percent * F.greatest("size", "p.size"))
                         & ((100 + percent) * F.least("rest", "p.rest") >= percent * (F.col("size") + F.col("p.size"))))
                 .select("node", F.col("p.node").alias("pivot")))
        if not pivots:
            pairs = pairs.groupBy("node").agg(F.min("pivot").alias("pivot"))
        pairs = pairs.select(F.greatest("node", "pivot").alias("a"), F.least("node", "pivot").alias("b")).distinct()
        found = stored(_verified(pairs, sets, percent))
        links = found if links is None else links.unionByName(found)
        reached = (found.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
                   .select(F.col("l.a").alias("from"), F.col("l.b").alias("node"))
                   .join(labels.select(F.col("node").alias("from"), "label"), "from").groupBy("node").agg(F.min("label").alias("new")))
        labels = stored(labels.join(reached, "node", "left")
                        .select("node", "size", "id", F.least("label", "new").alias("label"), "common"))
        open_ = placed.select("tree", "node", "rest")
        if pivots:
            open_ = open_.join(chosen.select("tree", F.col("p.node").alias("node")), ["tree", "node"], "left_anti")
        pivots = 8 * pivots or 1
    groups = nodes.select("node", F.col("id").alias("first"))
    if links is not None:
        members = component_labels(links).join(labels.select("node", "id"), "node")
        least = members.groupBy("label").agg(F.min("id").alias("least"))
        groups = (groups.join(members.join(least, "label").select("node", "least"), "node", "left")
                  .select("node", F.coalesce("least", "first").alias("first")))
    return (described.join(groups, "node", "left")
            .select(F.col("id").alias(doc_id), "n_shingles",
                    F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("id")).alias("component_id")))
