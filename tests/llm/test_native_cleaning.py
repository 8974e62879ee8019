"""Line deduplication, line rules and source mixing against plain Python on small tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from leadflow.llm import line_dedup, quality_rules, source_mix

WORD = re.compile("[^\x20\x09-\x0d]+")
SPACES = " \t\n\x0b\f\r"


def lower(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


# Extra columns carry the names that the operators use themselves.
SCHEMA = "doc_id long, text string, source string, size string, kept string, n_lines int"


def documents(spark, texts, sources=None):
    rows = [(i, t, sources[i] if sources else "s", "x", "y", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


COMMON = [f"Own line {i}\n  SHARED header\t\nÉté {i}" for i in range(4)]
LINES = [*COMMON, None, "", "\n\n", "shared HEADER", "shared header\nshared header", "été 1\nÉté 1", "x\r\ny " * 2000, "Own line 1"]


def test_common_lines_go_from_every_document(spark):
    docs = documents(spark, [*LINES, LINES[0]])
    got = line_dedup.drop_common_lines(docs, min_documents=3).collect()
    keys = [[lower(x.strip(SPACES)) for x in (t or "").split("\n")] for t in [*LINES, LINES[0]]]
    found_in = Counter(k for ks in keys for k in set(ks) if k)
    expected = []
    for i, t in enumerate([*LINES, LINES[0]]):
        kept = [x for x, k in zip((t or "").split("\n"), keys[i]) if not k or found_in[k] < 3]
        expected.append((i, len(keys[i]), len(keys[i]) - len(kept), "\n".join(kept), "x"))
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, r.kept_text, r.size) for r in got) == expected
    assert found_in["shared header"] == 7 and any(e[3] == "" and e[2] for e in expected)


def test_repeated_ids_keep_their_own_lines(spark):
    docs = documents(spark, ["a\nshared", "b\nshared", "c\nshared"]).withColumn("doc_id", F.lit(None).cast("long"))
    got = line_dedup.drop_common_lines(docs.union(docs), min_documents=3)
    assert sorted(r.kept_text for r in got.collect()) == ["a", "a", "b", "b", "c", "c"]


PHRASE = "one two three four five six seven eight nine ten"
TEXTS = [None, "", " \n ", PHRASE, f"{PHRASE} {PHRASE} {PHRASE}", "word " * 500, f"{PHRASE} eleven {PHRASE} twelve thirteen\n\n{PHRASE}",
         "\n".join(["Same line here.", "Same line here.", " ", " ", "Other line."]) + " filler" * 30,
         "a# b* c$ d% e& f| g< h> " * 10, " ".join(f"w{i}" for i in range(20000))]


def test_counts_of_whole_texts(spark):
    got = {r.doc_id: r for r in quality_rules.judge_documents(documents(spark, TEXTS)).collect()}
    for i, t in enumerate(TEXTS):
        words = WORD.findall(t or "")
        windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
        times = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if times[w] > 1 for j in range(8)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (r.base_failed and r.kept) and r.source == "s"


def test_prose_stays_and_page_furniture_goes(spark):
    prose = "The river rose in spring, and the whole village moved its boats to higher ground before the flood came through."
    menu = "Home | News | Sport | Weather | Shop | Account | Help | Contact | Jobs | Press | Blog | Events"
    got = {r.doc_id: r for r in quality_rules.judge_documents(
        documents(spark, [f"{prose}\n{prose[::-1]}\nAll rights reserved", f"{menu}\n{menu[:60]}\n{prose}", prose])).collect()}
    assert got[0].kept and got[0].n_removed_lines == 1 and "rights" not in got[0].clean_text
    assert not got[1].kept and got[1].clean_text == prose and got[2].kept


def test_mix_meets_targets_and_repeats_itself(spark):
    sources = [[None, "b", "a", "ç", "d"][i * i % 5] for i in range(3000)] + ["tiny"]
    texts = ["word " * (1 + i * 7 % 90) for i in range(3000)] + ["few words only"]
    texts[5] = None
    docs = documents(spark, texts, sources)
    got = source_mix.plan_copies(docs, weights=(5, 2, 1), max_copies=3).collect()
    sizes = Counter()
    for t, s in zip(texts, sources):
        sizes[s] += len((t or "").split())
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    open_, left, target = set(names), sum(sizes.values()), {}
    while open_:  # share, cap, share the rest again
        total = sum(weight[s] for s in open_)
        share = {s: left * weight[s] / total for s in open_}
        over = {s for s in open_ if share[s] > 3 * sizes[s]} or set()
        target |= {s: 3 * sizes[s] for s in over} if over else share
        left -= sum(3 * sizes[s] for s in over)
        open_ = open_ - over if over else set()
    taken = Counter()
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(target[r.source]) and r.copies <= 3
        taken[r.source] += r.copies * r.size
    assert len(got) == len(texts) and target["tiny"] == 9 and taken["tiny"] == 9
    assert all(taken[s] == pytest.approx(target[s], rel=0.02) for s in names)
    again = source_mix.plan_copies(docs.repartition(7), weights=(5, 2, 1), max_copies=3)
    assert {(r.doc_id, r.copies) for r in again.collect()} == {(r.doc_id, r.copies) for r in got}
    assert source_mix.mix(docs).count() == sum(r.copies for r in got if r.copies)


def test_empty_tables(spark):
    none = documents(spark, ["x"]).filter("false")
    assert line_dedup.drop_common_lines(none).count() == 0
    assert quality_rules.judge_documents(none).count() == 0
    assert source_mix.plan_copies(none).count() == 0
