"""The corpus pipeline on a small made-up crawl."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def crawl():
    draw = random.Random(6)
    words = [a + b for a in ("ri", "sto", "ca", "me", "lu", "pan") for b in ("ver", "ne", "ndle", "dow", "nar", "ther")]

    def prose(n):
        return " ".join(draw.choice(words) + draw.choice(["", "", "", ",", "."]) for _ in range(n))

    texts = [prose(draw.randint(40, 200)) + "\nThis line is on every page" for _ in range(200)]
    texts += [texts[7], texts[7].replace("\n", " indeed\n"), texts[8]]
    junk = [" ".join(w + "###" for w in prose(80).split()) for _ in range(60)]
    return texts, junk


def test_stages_take_effect(spark, tmp_path):
    texts, junk = crawl()
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)] + [(1000 + i, t, "en", "s0", len(t)) for i, t in enumerate(junk)]
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, 0) for i in range(0, 200, 2)] + [(1000 + i, 0, 0) for i in range(0, 60, 2)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    docs, sizes = spark.read.parquet(f"{tmp_path}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        sizes.append(docs.count())
        if name != "encoding":
            assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        if name == "quality":
            assert {r.doc_id for r in docs.collect()} == set(range(203))
        if name == "common_lines":
            assert docs.filter(F.col("text").contains("every page") | (F.col("n_chars") != F.length("text"))).count() == 0
        if name == "near_copies":
            assert {r.doc_id for r in docs.collect()} == set(range(200))
    assert docs.filter("decodes").count() == docs.count() > 150
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == sizes[-1]


def test_null_rows_pass_through(spark, tmp_path):
    spark.createDataFrame([(1, None, None, None, None), (1, None, None, None, None), (2, "", "en", "a", 0)], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0  # texts without words weigh nothing in the mix


def test_a_text_with_many_copies_is_kept_once(spark):
    text = "\n".join(f"Line {i} of a text that many sites copied word for word" for i in range(8))
    rows = [(i, text + "\nOn every page", "en", "a", 0) for i in range(12)] + [(20 + i, f"Own words {i}\nOn every page", "en", "a", 0) for i in range(9)]
    lines = corpus_pipeline.drop_common_lines(spark, spark.createDataFrame(rows, COLUMNS), "").checkpoint()
    assert {r.text for r in lines.collect()} == {text, *(f"Own words {i}" for i in range(9))}
    kept = corpus_pipeline.keep_one_of_near_copies(spark, lines, "").filter("doc_id < 20")
    assert [(r.doc_id, r.text) for r in kept.collect()] == [(0, text)]


def test_documents_without_an_id_stay_once(spark):
    texts, _ = crawl()
    rows = [(None, texts[0]), (None, texts[0]), (None, texts[1]), (5, texts[2]), (None, texts[2]), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "a", 0) for i, t in rows], COLUMNS)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, docs, "").collect()
    assert sorted((str(r.doc_id), str(r.text)) for r in kept) == sorted(
        [("None", texts[0]), ("None", texts[1]), ("5", texts[2]), ("None", "None")])
