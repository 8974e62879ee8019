"""Prepare a training corpus from a documents table.

Each stage takes the documents that the one before it left, and its result is written as
Parquet before the next one reads it, so a lost executor costs at most one stage's work.

>>> corpus_pipeline.run(spark, "/data/crawl")   # a folder with documents and labels
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm import byte_bpe, line_dedup, ngram_join, quality_model, source_mix
from leadflow.llm.jobs import FOLD, GOOD
from leadflow.session import fresh_dir


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are probably of poor quality."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    model = quality_model.fit_quality_model(docs, labels, fold=FOLD)
    scored = quality_model.score_documents(docs, model, score="_score")
    return scored.filter(F.col("_score") >= GOOD).select(*docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that ten or more different documents share; a document may end up empty but stays.

    Copies count as one document: the next stage keeps one of them, which needs its text."""
    cleaned = line_dedup.drop_common_lines(docs, min_documents=10, count_copies=False)
    changed = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return cleaned.select(*[changed.get(c, F.col(c)).alias(c) for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, once.

    Documents without an id take part under a number made from their text, which is above usual
    ids: one of them stays where no near copy has an id."""
    number = F.xxhash64("text").bitwiseAND((1 << 62) - 1).bitwiseOR(1 << 62)
    named = docs.withColumn("_number", F.coalesce("doc_id", number.cast(docs.schema["doc_id"].dataType)))
    groups = ngram_join.similar_groups(named, n=5, percent=75, doc_id="_number")
    first = groups.filter("_number = component_id").select("_number").distinct()
    return named.join(first.hint("shuffle_hash"), "_number", "left_semi").dropDuplicates(["_number", "text"]).select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources weigh 5, 2 and 1 in turn."""
    return source_mix.mix(docs, weights=(5, 2, 1), max_copies=3)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document (packed 32-bit integers), with whether they decode to its text.

    The vocabulary file lies in the folder that ``TOKENIZER_DIR`` names."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (byte_bpe.encode_documents(docs, path, decoded="decoded")
            .select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                    "token_ids", (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("decodes")))


STAGES = [
    ("quality", keep_good_quality),
    ("common_lines", drop_common_lines),
    ("near_copies", keep_one_of_near_copies),
    ("source_mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; returns the encoded corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
