"""Nearest neighbours and the n-gram Jaccard join against brute force."""

import random

import numpy as np

from leadflow.llm import nearest, ngram_join


def test_neighbours_are_exact(spark, monkeypatch):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", 64)
    draw = np.random.default_rng(1)
    vectors = draw.normal(size=(300, 9)).astype(np.float32)
    vectors[50:120] = vectors[40]  # ties
    vectors[7] *= 1e-20
    vectors[8] *= 1e18
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(300, None), (301, []), (302, [0.0] * 9), (303, [1.0] * 8 + [None]), (304, [1.0] * 8 + [float("nan")]),
           (305, [1.0] * 8 + [float("inf")]), (None, [1.0] * 9), (310, [1.0, 2.0])]
    table = spark.createDataFrame([*rows, *[(i, v, "x") for i, v in odd], rows[10], rows[10]], "vec_id long, embedding array<float>, rank string")
    got = {}
    for r in nearest.nearest_neighbours(table, "vec_id % 10 = 0", k=5).collect():
        got.setdefault(r.query_id, []).append((r.rank, r.vec_id, r.score))
    exact = vectors.astype(float)
    assert set(got) == set(range(0, 300, 10))
    for q, found in got.items():
        scores = (exact * exact[q]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
        assert [(rank, i) for rank, i, _ in sorted(found)] == list(enumerate(order, 1))
        assert np.allclose([s for _, _, s in sorted(found)], scores[order], rtol=1e-12)


def test_few_candidates_and_no_rows(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.5, 0.5]), (2, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    assert [(r.vec_id, r.score) for r in nearest.nearest_neighbours(table, "vec_id = 0").orderBy("rank").collect()] == [(1, 0.5), (2, -1.0)]
    assert nearest.nearest_neighbours(table.filter("false"), "vec_id = 0").count() == 0


def components(texts, n=5):
    sets = []
    for t in texts:
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in t or "").split()
        sets.append({tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()})
    label = list(range(len(texts)))
    changed = True
    links = [(i, j) for i in range(len(sets)) for j in range(i) if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j])]
    while changed:
        changed = False
        for i, j in links:
            low = min(label[i], label[j])
            changed |= label[i] != low or label[j] != low
            label[i] = label[j] = low
    return [(i, len(s), label[i]) for i, s in enumerate(sets)]


def test_join_finds_every_link(spark):
    draw = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    passage = draw.choices(words, k=60)
    texts = [None, "", "  \n", "Two words", "two WORDS", "two words more", "a b c d e", "a b c d e", "A b c d e f", "a b c d e f g h", "a b c d e f g"]
    for _ in range(12):  # families of copies with a few changed words, some just below the threshold
        base = draw.choices(words, k=draw.choice((12, 80, 300)))
        for _ in range(8):
            copy = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 40))):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            texts.append(" ".join(copy))
    texts += [" ".join(passage + draw.choices(words, k=40)) for _ in range(40)]  # a shared passage links nothing by itself
    chain = draw.choices(words, k=100)
    texts += [" ".join(chain[i * 6:] + draw.choices(words, k=i * 6)) for i in range(8)]
    texts.append(" ".join(draw.choices(words, k=30000)))
    table = spark.createDataFrame([(i, t, "x", 0) for i, t in enumerate(texts)], "doc_id long, text string, node string, label int")
    got = ngram_join.similar_groups(table)
    expected = components(texts)
    assert sorted(map(tuple, got.collect())) == expected
    assert len({c for _, _, c in expected}) < len(texts) - 30


def test_repeated_rows_and_no_rows(spark):
    table = spark.createDataFrame([(3, "a b c d e f"), (3, "a b c d e f"), (2, "a b c d e f"), (1, None), (1, None)], "doc_id long, text string")
    assert sorted(map(tuple, ngram_join.similar_groups(table).collect())) == [(1, 0, 1), (1, 0, 1), (2, 2, 2), (3, 2, 2), (3, 2, 2)]
    assert ngram_join.similar_groups(table.filter("false")).count() == 0


def test_trie_shares_and_prunes():
    draw = np.random.default_rng(2)
    sets = [np.unique(draw.integers(0, 1 << 62, 50, dtype=np.uint64) << np.uint64(2)) for _ in range(5)]
    sets += [np.unique(np.concatenate([sets[0][:k], sets[1][:4]])) for k in (50, 45, 38, 30)]
    trie = ngram_join.SetTrie(sets)
    for q in sets:
        expected = {i for i, s in enumerate(sets) if 100 * len(np.intersect1d(q, s)) >= 75 * len(np.union1d(q, s))}
        assert set(trie.alike(q, 75)) == expected
