"""Filter audit, sequence packing and exact clustering against plain Python versions."""

import hashlib
import itertools
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from leadflow.llm import centroids, filter_audit, packing

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
LONG = " ".join(f"word{i}" for i in range(250))


def _texts():
    return [LONG, LONG, LONG + " #", "Some SHOUTING here", "a a a a a a a", "", None, LONG.upper(), "a a a a a a a", LONG + "\n"]


def _fails(text, first):
    words = text.split()
    capitals = sum("A" <= c <= "Z" for c in text)
    return [len(words) < 200, 100 * len(set(words)) < 50 * len(words), 100 * capitals > 2 * len(text),
            any(c in "#$%&*|" for c in text), not first]


def test_filter_audit_counts_every_order(spark):
    docs = [(i, t, [None, "web", "books"][i % 3], "extra") for i, t in enumerate(_texts())]
    labels = [(0, 1, 0), (1, 1, None), (3, 0, 1), (3, None, 0), (5, 1, 1), (99, 1, 1)]
    got = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.audit_filters(
        spark.createDataFrame(docs, "doc_id long, text string, source string, mask string"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()}
    assert len(got) == 3 * 120 * 5
    good, toxic = {0, 1, 5}, {3, 5}
    seen, rows = set(), []
    for i, text, source, _ in docs:
        rows.append((source or "", _fails(text or "", (text or "") not in seen), i in good, i in toxic))
        seen.add(text or "")
    shapley = Counter()
    for order in itertools.permutations("ABCDE"):
        gone = [False] * len(rows)
        for step, name in enumerate(order, 1):
            expected = {p: Counter() for p in ("", "web", "books")}
            for i, (part, fails, is_good, is_toxic) in enumerate(rows):
                n, fail = expected[part], fails["ABCDE".index(name)]
                n["unique_fails"] += fail and sum(fails) == 1
                n["redundant"] += fail and gone[i]
                if fail and not gone[i]:
                    gone[i] = True
                    shapley[part, name] += 1
                    n["removed"] += 1
                    n["good_lost"] += is_good
                    n["toxic_lost"] += is_toxic
                n["kept"] += not gone[i]
            for part, n in expected.items():
                row = got[part, "".join(order), step]
                assert {c: row[c] for c in filter_audit._COUNTS} == {c: n[c] for c in filter_audit._COUNTS}
    for (part, order, step), row in got.items():
        assert row["shapley"] == shapley[part, order[step - 1]]


def test_filter_audit_without_documents(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert filter_audit.audit_filters(empty, spark.createDataFrame([], "doc_id long, quality int, toxic int")).isEmpty()


def test_filter_audit_keeps_rows_without_an_id(spark):
    docs = spark.createDataFrame([(None, "x", "web"), (None, "x", "web"), (4, "x", "web")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = filter_audit.audit_filters(docs, labels).filter("filter_order = 'EABCD' and step = 1").first()
    assert (first["kept"], first["removed"]) == (1, 2)


def _check_places(rows, capacity):
    """Sequences are filled from 0 without gaps; returns how many there are."""
    sequences = {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_packed_sequences_hold_every_document(spark):
    texts = ["one two three", None, "", "it's <|endoftext|> odd space\x1c", "x " * 100, LONG, LONG, "Ünïcode 漢字 é"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces = packing.cut_documents(docs, VOCABULARY, capacity=64)
    placed = packing.place_pieces(pieces, capacity=64)
    rows = placed.collect()
    total = sum(r["length"] for r in rows)
    assert _check_places(rows, 64) <= math.ceil(total / 64) + 1
    sequences = {r["sequence_id"]: np.frombuffer(r["token_ids"], "<u4") for r in packing.join_sequences(placed).collect()}
    tokenizer = Tokenizer.from_file(VOCABULARY)
    for doc_id, text in enumerate(texts):
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        ids = np.concatenate([sequences[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]] for r in own])
        assert ids.tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert [r["start"] for r in own] == [64 * i for i in range(len(own))]
        assert all(r["length"] == 64 for r in own[:-1])


def test_vocabularies_that_keep_spaces_encode_whole_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = np.frombuffer(next(packing.encoder(path).encode(["two  spaced words"])), "<u4")
    assert ids.tolist() == Tokenizer.from_file(path).encode("two  spaced words", add_special_tokens=False).ids


@pytest.mark.parametrize("seed", range(6))
def test_plans_are_gapless_and_near_the_least(spark, seed):
    draw = random.Random(seed)
    top = [100, 100, 40, 20, 60, 100][seed]
    counts = Counter(draw.randint(1, top) for _ in range(draw.choice([3, 500, 5000])))
    rows = []
    for s in packing.plan_sequences(counts, 100):
        rows += [{"length": s.length, "number": s.first + i, "sequence_id": s.sequence + i // s.each,
                  "offset": s.offset + i % s.each * s.length} for i in range(s.count)]
    assert Counter(r["length"] for r in rows) == counts
    assert len({(r["length"], r["number"]) for r in rows}) == len(rows)
    halves = sum(n for length, n in counts.items() if length > 50)
    least = max(halves, math.ceil(sum(length * n for length, n in counts.items()) / 100))
    assert _check_places(rows, 100) <= 1.03 * least + 2


def test_packing_an_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.place_pieces(packing.cut_documents(docs, VOCABULARY)).isEmpty()


def _cluster(vectors, k, rounds, seed=2):
    """Plain k-means over whole numbers: (numbers, squared distances, centroids)."""
    order = sorted(vectors, key=lambda i: hashlib.sha256(f"{seed}:{i}".encode()).hexdigest())
    points = np.array([vectors[i] for i in order], np.int64)
    middle = points[:k].copy()
    for n in range(rounds + 1):
        squares = ((points[:, None] - middle[None]) ** 2).sum(axis=2)
        number = squares.argmin(axis=1)
        if n < rounds:
            for c in set(number.tolist()):
                middle[c] = points[number == c].sum(axis=0) // (number == c).sum()
    return {i: (int(number[j]), int(squares[j].min()), middle[number[j]].tolist()) for j, i in enumerate(order)}


@pytest.mark.parametrize("spread", [3, 1000])
def test_clusters_are_exact(spark, spread):
    """A small spread gives many equal vectors, equal centroids and ties."""
    draw = random.Random(spread)
    vectors = {i: [draw.randint(-spread, spread) for _ in range(3)] for i in range(400)}
    rows = [(i, [x / 4 + 0.1 for x in v], 0) for i, v in vectors.items()]
    odd = [None, [1.0], [], [1.0, None, 2.0], [1.0, math.nan, 0.0], [math.inf, 0.0, 0.0], [1e30, 0.0, 0.0]]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, cluster int")
    got = centroids.cluster_vectors(table, k=20, rounds=4, dimensions=3, scale=4).collect()
    expected = _cluster(vectors, 20, 4)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["centroid"]) for r in got} == expected
    inertia = Counter()
    for cluster, distance, _ in expected.values():
        inertia[cluster] += distance
    assert all((r["cluster_inertia"], r["inertia"]) == (inertia[r["cluster"]], sum(inertia.values())) for r in got)


def test_fewer_vectors_than_clusters(spark):
    table = spark.createDataFrame([(7, [1.0, 2.0]), (7, [1.0, 2.0]), (None, [5.0, 5.0])], "vec_id long, embedding array<double>")
    got = centroids.cluster_vectors(table, k=40, dimensions=2).collect()
    assert sorted((r["vec_id"] or 0, r["cluster"], r["distance"]) for r in got) == [(0, 2, 0), (7, 0, 0), (7, 0, 0)]
    assert centroids.cluster_vectors(table.limit(0), dimensions=2).isEmpty()
