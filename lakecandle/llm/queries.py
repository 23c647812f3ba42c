"""Queries of this package over the tables of a folder, with the parameters used in production.

Each takes a session and the folder that holds ``documents.parquet``, ``labels.parquet`` and
``pages.parquet``, and reads its whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecandle.llm import (
    bpe_encoding,
    main_text,
    near_duplicates,
    piecewise_hash,
    quality_cascade,
    repeated_passages,
    sequence_packing,
    source_mix,
    token_counts,
    toxicity,
    url_filter,
)

URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{name}.parquet")


def vocabulary(name: str) -> str:
    """Path of a tokenizer's file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """A fifth of the documents, whose labels no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_model(spark: SparkSession, sf_dir: str) -> toxicity.ToxicityModel:
    return toxicity.train(table(spark, sf_dir, "documents"), table(spark, sf_dir, "labels").where(~held_out()))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    pages = table(spark, sf_dir, "pages")
    judged = url_filter.judge_urls(pages.select("page_id", "url"), URL_RULES, url_filter.train_url_model(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict", "block_odds")


def shared_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return repeated_passages.repeated_passages(table(spark, sf_dir, "documents"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quality_cascade.judge_quality(table(spark, sf_dir, "documents").select("doc_id", "text")).drop("text")


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    model = toxicity_model(spark, sf_dir)
    return (table(spark, sf_dir, "documents").select("doc_id", held_out().alias("held_out"), model.score(F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def near_duplicate_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return near_duplicates.near_duplicate_classes(table(spark, sf_dir, "documents"))


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return token_counts.token_counts(table(spark, sf_dir, "documents"), vocabulary("byte_bpe_50k.json"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return main_text.main_texts(table(spark, sf_dir, "pages")).select("page_id", "url", "text", "n_chars")


def document_fingerprints(spark: SparkSession, sf_dir: str) -> DataFrame:
    return piecewise_hash.compare_with_edits(table(spark, sf_dir, "documents"))


def source_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    return source_mix.mix_sources(table(spark, sf_dir, "documents"))


def document_encodings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return bpe_encoding.encoding_digests(table(spark, sf_dir, "documents"), vocabulary("word_bpe_49k.json"))


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    pieces = sequence_packing.pack_documents(table(spark, sf_dir, "documents"), vocabulary("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
