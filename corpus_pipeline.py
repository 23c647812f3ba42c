"""From raw documents to token ids for training, in five stages.

Toxic documents go, one document of each group of near duplicates stays, passages that several
documents share are cut from all but the first, sources are mixed to their target weights, and
the result is encoded. Every stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecandle.llm import bpe_encoding, near_duplicates, queries, repeated_passages, source_mix, toxicity
from lakecandle.sources.tables import stage_to


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_one_per_class(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return repeated_passages.cut_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return source_mix.take_mix(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return bpe_encoding.encode_documents(docs, queries.vocabulary("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("source_mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; each stage's result is written and reread."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, _ = stage_to(spark, stage(spark, docs, sf_dir))
    return docs
