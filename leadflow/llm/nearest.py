"""Exact nearest neighbours by inner product through a block matrix join.

Vectors are rounded to 8-bit levels, and only these are packed into blocks, so that every query
block can meet every candidate block at little transfer.  The product of a block pair, with the
rounding errors of both sides, bounds every inner product from below and above.  Only pairs that
may still belong to a query's nearest fetch their original vectors, are computed again in double
precision and merged into one heap per query."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEVELS = 127
# Vectors per block; a pair of blocks and its tiles are what one task holds.
BLOCK_ROWS = 8192
TILE_QUERIES, TILE_CANDIDATES = 256, 4096
# Integers up to 2**24 are exact in 32-bit floats, so products of this many components are.
EXACT_COMPONENTS = (1 << 24) // (LEVELS * LEVELS)
ROUNDED = "id long, q boolean, d int, levels binary, scale double, lost double, length double"


def rounded_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows (id, q, v) as 8-bit levels times a scale, with what the rounding lost and the length
    of what it left."""
    for rows in batches:
        for d, part in rows.groupby(rows["v"].map(len)):
            vectors = np.stack(part["v"].to_numpy())
            scale = np.maximum(np.abs(vectors).max(axis=1) / LEVELS, np.finfo(float).tiny)
            exact = vectors / scale[:, None]
            levels = np.rint(exact)
            yield pd.DataFrame({
                "id": part["id"], "q": part["q"], "d": d, "levels": [row.tobytes() for row in levels.astype(np.int8)],
                "scale": scale, "lost": scale * np.sqrt(((exact - levels) ** 2).sum(axis=1)),
                "length": scale * np.sqrt((levels ** 2).sum(axis=1))})


class Block:
    """The rounded vectors of one block."""

    def __init__(self, rows: pd.DataFrame):
        self.ids = rows["id"].to_numpy()
        self.levels = np.frombuffer(b"".join(rows["levels"]), np.int8).reshape(len(rows), -1)
        self.scale, self.lost, self.length = (rows[c].to_numpy() for c in ("scale", "lost", "length"))


def tile_bounds(q: Block, c: Block, rows: slice, columns: slice) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bound of every inner product of a tile.

    With q = q' + e and c = c' + f, the product differs from q'c' by at most
    |q'||f| + |e||c'| + |e||f|; a little is added for rounding in the float steps."""
    a, b = q.levels[rows], c.levels[columns]
    product = np.zeros((len(a), len(b)))
    for k in range(0, a.shape[1], EXACT_COMPONENTS):
        part = slice(k, k + EXACT_COMPONENTS)
        product += a[:, part].astype(np.float32) @ b[:, part].astype(np.float32).T
    product *= q.scale[rows, None]
    product *= c.scale[columns]
    error = np.outer(q.length[rows] + q.lost[rows], c.lost[columns]) + np.outer(q.lost[rows], c.length[columns])
    error += 1e-12 * np.outer(q.length[rows] + q.lost[rows], c.length[columns] + c.lost[columns])
    return product - error, product + error


def possible(ids: np.ndarray, low: np.ndarray, high: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The candidates that may be among the ``k`` nearest: ``k`` products reach the k-th largest
    lower bound, so whatever cannot reach it is out."""
    if len(ids) <= k:
        return ids, low, high
    keep = high >= -np.partition(-low, k - 1)[k - 1]
    return ids[keep], low[keep], high[keep]


def candidates_in_block(q: Block, c: Block, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each query, the block's candidates that may be among its ``k`` nearest, with bounds."""
    for first in range(0, len(q.ids), TILE_QUERIES):
        rows = slice(first, min(first + TILE_QUERIES, len(q.ids)))
        found = [(np.zeros(0, np.int64), np.zeros(0), np.zeros(0))] * (rows.stop - rows.start)
        for left in range(0, len(c.ids), TILE_CANDIDATES):
            columns = slice(left, left + TILE_CANDIDATES)
            low, high = tile_bounds(q, c, rows, columns)
            ids = c.ids[columns]
            for i, known in enumerate(found):
                other = ids != q.ids[first + i]
                here = possible(ids[other], low[i][other], high[i][other], k)
                found[i] = possible(*map(np.concatenate, zip(known, here)), k)
        for i, kept in enumerate(found):
            yield q.ids[first + i], *kept


def survivors(found: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """Pairs left once the bounds of all blocks are compared; rows come ordered by ``query_id``."""
    current, kept = None, None
    for rows in found:
        done = []
        for query, *bounds in zip(rows["query_id"], rows["ids"], rows["low"], rows["high"]):
            if query != current:
                if kept is not None:
                    done.append(pd.DataFrame({"query_id": current, "vec_id": kept[0]}))
                current, kept = query, possible(*bounds, k)
            else:
                kept = possible(*map(np.concatenate, zip(kept, bounds)), k)
        if done:
            yield pd.concat(done)
    if kept is not None:
        yield pd.DataFrame({"query_id": current, "vec_id": kept[0]})


def products(pairs: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Inner products of pairs in double precision; the vectors stay behind."""
    for rows in pairs:
        scores = [float((a * b).sum()) for a, b in zip(rows["v"], rows["query"])]
        yield rows[["query_id", "vec_id"]].assign(score=np.array(scores, float))


def merge_heaps(scored: Iterator[pd.DataFrame], k: int) -> Iterator[pd.DataFrame]:
    """The ``k`` nearest of scored pairs ordered by ``query_id``, with one heap at a time."""
    columns = ["query_id", "rank", "vec_id", "score"]
    current, heap, out = None, [], []

    def ranked() -> list[tuple]:
        return [(current, r, -i, s) for r, (s, i) in enumerate(sorted(heap, reverse=True), 1)]

    for rows in scored:
        for query, i, score in zip(rows["query_id"], rows["vec_id"], rows["score"]):
            if query != current:
                out += ranked()
                current, heap = query, []
            entry = (score, -int(i))
            if len(heap) < k:
                heapq.heappush(heap, entry)
            elif entry > heap[0]:
                heapq.heapreplace(heap, entry)
        yield pd.DataFrame(out, columns=columns)
        out = []
    yield pd.DataFrame(ranked(), columns=columns)


def nearest_neighbours(vectors: DataFrame, is_query: str, k: int = 20, vec_id: str = "vec_id",
                       embedding: str = "embedding") -> DataFrame:
    """The ``k`` vectors of largest inner product for every row that the SQL condition
    ``is_query`` selects: query_id, rank, vec_id, score; all candidates if there are fewer.

    Results are exact: bounds only spare work.  A row is no candidate of its own; equal
    scores go to the smaller id.  Rows with a null id, and vectors that are null, empty, zero
    or hold a null or non-finite component, take no part.  Rows that repeat an id count once,
    with the least of their vectors.  Vectors of different lengths are not compared.

    A task holds one query block and one candidate block of 8-bit levels, whatever the table's
    size; original vectors travel once per surviving pair."""
    v = F.col(embedding)
    usable = (v.isNotNull()
              & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(v, lambda x: x != 0))
    # Joins ask for ids that are not null: asked here too, every use reads the same scan.
    rows = (vectors.filter(F.col(vec_id).cast("long").isNotNull()).filter(F.coalesce(usable, F.lit(False)))
            .select(F.col(vec_id).cast("long").alias("id"), v.cast("array<double>").alias("v"),
                    F.coalesce(~F.expr(is_query), F.lit(True)).alias("passive"))
            # One aggregate, so that every use below reads the same shuffle.
            .groupBy("id").agg(F.min(F.struct("v", "passive")).alias("least"))
            .select("id", "least.v", (~F.col("least.passive")).alias("q")))
    n, n_queries = vectors.agg(F.count("*"), F.count_if(F.expr(is_query))).first()
    blocks, query_blocks = max(1, -(-n // BLOCK_ROWS)), max(1, -(-n_queries // BLOCK_ROWS))
    place = rows.mapInPandas(rounded_rows, ROUNDED)
    queries = (place.filter("q").withColumn("qb", F.pmod(F.xxhash64("id"), F.lit(query_blocks)).cast("int"))
               .withColumn("cb", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    candidates = (place.withColumn("cb", F.pmod(F.xxhash64(F.lit(1), "id"), F.lit(blocks)).cast("int"))
                  .withColumn("qb", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1)))))

    def join(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = candidates_in_block(Block(left), Block(right), k) if len(left) and len(right) else []
        return pd.DataFrame(found, columns=["query_id", "ids", "low", "high"])

    key = ["d", "qb", "cb"]
    found = (queries.groupBy(*key).cogroup(candidates.groupBy(*key))
             .applyInPandas(join, "query_id long, ids array<long>, low array<double>, high array<double>"))
    pairs = (found.repartition("query_id").sortWithinPartitions("query_id")
             .mapInPandas(lambda parts: survivors(parts, k), "query_id long, vec_id long"))
    return (pairs.join(rows.select(F.col("id").alias("vec_id"), "v"), "vec_id")
            .join(rows.filter("q").select(F.col("id").alias("query_id"), F.col("v").alias("query")), "query_id")
            .mapInPandas(products, "query_id long, vec_id long, score double")
            .repartition("query_id").sortWithinPartitions("query_id")
            .mapInPandas(lambda parts: merge_heaps(parts, k), "query_id long, rank int, vec_id long, score double"))
