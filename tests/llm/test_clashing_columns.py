"""Callers may use any column names, also those that the operators use inside."""

import pytest
from pyspark.sql import functions as F

from leadflow.llm import line_dedup, page_text, quality_rules, source_mix

INNER = ["_text", "_lines", "_gaps", "_dropped", "_d1", "_d2", "_words", "_hashes", "_again", "_id", "_source", "_class", "_part", "_place",
         "_before", "_target", "_copy", "source_size", "size", "_html", "_host", "_path", "shared", "r_source", "_given0", "_given3", "kept_text"]


@pytest.mark.parametrize("operator, added", [
    (line_dedup.drop_common_lines, {"n_lines", "n_dropped", "kept_text"}),
    (quality_rules.judge_documents, set(quality_rules._ADDED)),
    (source_mix.plan_copies, {"size", "source_size", "target", "copies"}),
    (source_mix.mix, set()),
    (page_text.extract_pages, {"text"}),
])
def test_columns_named_like_inner_ones_stay(spark, operator, added):
    rows = spark.range(12).select(
        F.col("id").alias("doc_id"), F.lit("one line\nand another").alias("text"), F.lit("web").alias("source"),
        F.concat(F.lit("http://x.com/"), "id").alias("url"), F.lit("<article><p>one</p></article>").alias("html"),
        *[F.concat(F.lit(c), "id").alias(c) for c in INNER])
    got = operator(rows).collect()
    assert len(got) == 12
    for r in got:
        assert added <= set(r.asDict())
        assert all(r[c] == f"{c}{r['doc_id']}" for c in INNER if c not in added)


def test_inline_elements_keep_a_paragraph_whole():
    page = ("<article><p>One <svg><title>icon</title></svg>two<button>Share</button> three <script>var x = '<p>';</script>four</p>"
            "<p>five <span class='share-buttons'>no <b>no</b></span>six</p><p>seven<button>never closed</p><p>eight</p></article>")
    assert page_text.main_text(page, []) == "One two three four\n\nfive six\n\nseven\n\neight"


def test_only_whole_names_mark_a_frame():
    page = ("<article class='has-sidebar'><p class='related-work'>Related work</p><p class='ad-hoc'>Ad hoc</p><div class='site-header'>menu</div>"
            "<div class='text ad'>buy</div><div id='related-posts'>more</div></article>")
    assert page_text.main_text(page, []) == "Related work\n\nAd hoc"
