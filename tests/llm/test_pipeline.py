"""Whole texts through the stages of the corpus pipeline, on made-up rows."""

import corpus_pipeline
from pyspark.sql import functions as F

from lakecandle.llm import merge_rules, repeated_passages, source_mix


def words(seed: int, n: int) -> str:
    return " ".join(f"w{(i * 7919 + seed * 104729) % 99991}" for i in range(n))


def test_mix_keeps_texts_whole_and_rows_without_ids(spark):
    rows = [(i, words(i, 40 + i % 50), "ab"[i % 2]) for i in range(400)] + [(None, words(i, 60), "a") for i in range(1000, 1100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    taken = source_mix.take_mix(docs)
    assert taken.join(docs, "text", "left_anti").count() == 0
    assert taken.where("doc_id is null").select("text").distinct().count() > 50
    repeated = docs.limit(20).unionByName(docs.limit(20))
    assert source_mix.take_mix(repeated).groupBy("doc_id").count().where("count % 2 = 1").count() == 0


def test_cuts_leave_texts_that_share_an_id_alone(spark):
    shared = words(1, 60)
    rows = [(1, shared + " " + words(2, 30)), (2, words(3, 30) + " " + shared), (2, words(4, 200)), (3, shared + " " + words(5, 20))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r["doc_id"], r["text"].strip()) for r in repeated_passages.cut_repeats(docs).collect()}
    assert got == {*rows[:3], (3, words(5, 20))}


def test_long_words_are_not_kept():
    cache = merge_rules.WordCache(len, size=10)
    assert cache["a" * 65] == 65 and cache["b"] == 1 and list(cache) == ["b"]
    cache.forget()
    assert not cache


def test_all_stages(spark, tmp_path):
    # Made-up texts: toxic ones share insults, some documents repeat others, and odd rows have nulls.
    labels = [(i, int(i % 4 == 0)) for i in range(0, 400)]
    rows = [(i, ("you vile stupid idiot " * 6 if toxic else "") + words(i, 80), "en", "ab"[i % 2], 1) for i, toxic in labels]
    rows += [(500 + i, rows[i + 1][1], "en", "a", 1) for i in range(0, 40, 4)]
    rows += [(None, words(900, 70), None, None, None), (600, None, "en", "a", 0), (601, "", "en", "b", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    sizes = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path)).cache()
        assert kept.columns == docs.columns
        sizes[name] = kept.count()
        if name != "source_mix":
            assert kept.where("doc_id is null").count() == 1
    assert sizes["toxicity"] < 320 and kept.where(F.col("text").contains("idiot")).count() == 0
    assert sizes["near_duplicates"] == sizes["toxicity"] - 10
    encoded = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded.columns == ["doc_id", "n_tokens", "ids"]
    assert encoded.count() == sizes["source_mix"] and encoded.where("n_tokens = 0 or size(ids) != n_tokens").count() == 0
