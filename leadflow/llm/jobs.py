"""Jobs that apply the text operators to whole tables of a data folder.

Each takes ``(spark, data_dir)`` and returns one row per document, page or found pair, with
digests in place of long outputs, so that results of two runs can be compared cheaply."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import (
    byte_bpe, centroids, filter_audit, line_dedup, nearest, ngram_join, packing, page_text, personal_data, quality_model,
    quality_rules, source_mix, url_filter,
)
from leadflow.session import stored

# Allow and block entries (verdict, host, path) for the crawled hosts.
URL_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]


# Every fifth document, by a checksum of its id, is held out: no label of it is learned.
FOLD = "crc32(cast(doc_id as string)) % 5"
# Probability of good quality from which a document counts as good.
GOOD = 0.3


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one, by inner product."""
    return nearest.nearest_neighbours(table(spark, data_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def find_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.fit_field(docs))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.KINDS), F.sha2(joined("base_spans").cast("binary"), 256).alias("base_sha256"),
                        joined("spans").alias("spans"))


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is of good quality, learned from the labelled ones that
    are not held out."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    model = quality_model.fit_quality_model(docs, table(spark, data_dir, "labels"), fold=FOLD)
    return (quality_model.score_documents(docs, model)
            .select("doc_id", F.coalesce(F.expr(FOLD) == 0, F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= GOOD).cast("int").alias("predicted")))


def drop_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines before, lines dropped and a digest of what stays of every document, after removing
    lines that at least ten documents share."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return (line_dedup.drop_common_lines(docs, min_documents=10)
            .select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")))


def judge_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule counts and the verdict of line-first cleaning for every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return quality_rules.judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "n_removed_lines")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, source target and words taken of every document in a mix of sources weighing
    5, 2 and 1 in turn."""
    docs = table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return (source_mix.plan_copies(docs, weights=(5, 2, 1), max_copies=3)
            .select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")))


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share at least 75% of their five-word shingles, linked into components."""
    return ngram_join.similar_groups(table(spark, data_dir, "documents"), n=5, percent=75)


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document's token ids and of the text they decode to.

    The vocabulary file lies in the folder that ``TOKENIZER_DIR`` names."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (byte_bpe.encode_documents(docs, path, decoded="decoded")
            .select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                    F.sha2("token_ids", 256).alias("ids_sha256"),
                    F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256")))


def extract_page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = table(spark, data_dir, "pages").select("page_id", "url", "html")
    return (page_text.extract_pages(pages)
            .select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars")))


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page's URL."""
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def audit_filters(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order and at every step."""
    return filter_audit.audit_filters(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document lies in training sequences of 2,048 tokens, with checksums of its ids.

    The vocabulary file lies in the folder that ``TOKENIZER_DIR`` names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.cut_documents(table(spark, data_dir, "documents"), path, capacity=2048)
    pieces = stored(pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids"))
    return (packing.place_pieces(pieces, capacity=2048)
            .select("doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset"))


def cluster_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forty groups of like vectors, after five rounds of exact k-means."""
    found = centroids.cluster_vectors(table(spark, data_dir, "embeddings"), k=40, rounds=5)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.array_join("centroid", ",").cast("binary"), 256).alias("centroid_sha256"))
