"""Passages that occur in several documents, found with a sparse suffix array.

A suffix of a document is kept only at content-selected positions: the smallest hash among the
word groups of every ``min_words`` long stretch. Equal passages select equal positions, so any
shared passage leaves at least one pair of suffixes that begin alike. All suffixes are sorted by a
hash of their first words, and neighbours are compared: those that begin alike in two different
texts mark a match. Around the matches, every alignment of ``min_words`` words to the left and
right is compared, which extends a match to its exact ends.

The sort cuts its ranges within equal beginnings too, so a passage that a third of all documents
share is spread over many tasks. Alignments are reduced to their first and last document before
the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecandle.llm.word_arrays import slices, split_words
from lakecandle.sources.tables import stage_to

GROUP_WORDS = 8


def anchors(texts: list[str], min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Selected suffixes: number of the text, word position, hash of the first ``min_words // 2``."""
    words = split_words(texts)
    none = np.zeros(0, np.int64)
    if len(words.hashes) < min_words:
        return none, none, none
    reach = min_words - min_words // 2 + 1
    groups, _ = words.runs(min(GROUP_WORDS, min_words // 2))
    _, whole = words.runs(min_words)
    begin = np.flatnonzero(whole)
    if not len(begin):
        return none, none, none
    least = np.lib.stride_tricks.sliding_window_view(groups, reach)[begin].argmin(axis=1)
    at = np.unique(begin + least)
    keys, _ = words.runs(min_words // 2)
    return np.searchsorted(words.first, at, side="right") - 1, at - words.first[np.searchsorted(words.first, at, side="right") - 1], keys[at].view(np.int64)


def _alignments(texts: list[str], positions: list[list[int]], min_words: int):
    """Runs of ``min_words`` words around the given positions: text, hash, start and end character."""
    words = split_words(texts)
    keys, whole = words.runs(min_words)
    reach = min_words - min_words // 2
    edge = np.zeros(len(keys) + 1, np.int64)
    at = words.first[np.repeat(np.arange(len(texts)), [len(p) for p in positions])] + np.concatenate([np.asarray(p, np.int64) for p in positions])
    at = at[at < len(keys)]
    np.add.at(edge, np.maximum(at - reach, 0), 1)
    np.add.at(edge, at + 1, -1)
    begin = np.flatnonzero((np.cumsum(edge[:-1]) > 0) & whole)
    owner = np.searchsorted(words.first, begin, side="right") - 1
    seen = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
    base = seen[words.text_starts[owner]]
    return owner, keys[begin].view(np.int64), seen[words.starts[begin]] - base, seen[words.ends[begin + min_words - 1]] - base


def _neighbours_alike(suffixes: DataFrame) -> DataFrame:
    """``key`` of every beginning that suffixes of two or more different texts share.

    In sorted order such suffixes are neighbours. Where a range ends between them, the first and
    last suffix of each range are compared afterwards.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = digest = np.zeros(0, np.int64)
        for batch in batches:
            if not batch.num_rows:
                continue
            ends = [0] if not len(key) else []
            key, digest = (np.concatenate((last[-1:], batch[c].to_numpy())) for last, c in ((key, "key"), (digest, "digest")))
            alike = np.flatnonzero((key[1:] == key[:-1]) & (digest[1:] != digest[:-1]))
            alike = alike[np.unique(key[alike], return_index=True)[1]]
            left, right = np.concatenate((alike, ends)).astype(int), np.concatenate((alike + 1, ends)).astype(int)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (key[left], digest[left], digest[right])], ["key", "left", "right"])
        yield pa.RecordBatch.from_arrays([pa.array(x[-1:]) for x in (key, digest, digest)], ["key", "left", "right"])

    # The id lets even equal suffixes of very many copies fall into several ranges.
    ordered = suffixes.select("key", "digest", "id").repartitionByRange("key", "digest", "id").sortWithinPartitions("key", "digest")
    pairs = ordered.select("key", "digest").mapInArrow(compare, "key long, left long, right long")
    return (pairs.groupBy("key").agg(F.min(F.least("left", "right")).alias("low"), F.max(F.greatest("left", "right")).alias("high"))
            .where("low != high").select("key"))


def repeated_passages(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      min_words: int = 50) -> DataFrame:
    """Every occurrence of a passage of ``min_words`` words or more that two documents share.

    One row for each longest stretch: the document's id, ``start`` and ``end`` in characters (end
    excluded), ``first_id``, the least id among documents that hold a part of it, and ``is_first``,
    true where the stretch's words occur in no document with a lesser id. Words must be equal;
    white space may differ. Repeats within one document do not count. Null and short texts and
    rows with a null id have no passages; rows with the same id count as one document.
    """
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, digests = (batch[c].to_numpy(zero_copy_only=False) for c in ("id", "digest"))
            for first, texts in slices(batch["text"].to_pylist()):
                owner, at, key = anchors(texts, min_words)
                yield pa.RecordBatch.from_arrays([pa.array(ids[first + owner]), pa.array(digests[first + owner]), pa.array(at.astype(np.int32)), pa.array(key)], ["id", "digest", "at", "key"])

    with_digest = docs.select("id", F.xxhash64("text").alias("digest"), "text")
    suffixes, _ = stage_to(docs.sparkSession, with_digest.mapInArrow(select, "id long, digest long, at int, key long"))
    # Equal texts are represented by one document; its copies repeat it as a whole.
    copies, _ = stage_to(docs.sparkSession, suffixes.groupBy("digest").agg(F.min("id").alias("first"), F.max("id").alias("last")))
    # Written first: then its size is known, and Spark can split a key that very many suffixes share.
    shared, _ = stage_to(docs.sparkSession, _neighbours_alike(suffixes))
    around = (suffixes.join(shared, "key", "left_semi")
              .join(copies.select("digest", F.col("first").alias("id")), ["digest", "id"], "left_semi")
              .groupBy("id").agg(F.collect_set("at").alias("at")))

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, positions = batch["id"].to_numpy(), batch["at"].to_pylist()
            for first, texts in slices(batch["text"].to_pylist()):
                owner, key, start, end = _alignments(texts, positions[first:first + len(texts)], min_words)
                yield pa.RecordBatch.from_arrays([pa.array(ids[first + owner]), pa.array(key), pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32))], ["id", "key", "start", "end"])

    runs, _ = stage_to(docs.sparkSession, docs.join(around, "id").mapInArrow(extend, "id long, key long, start int, end int"))
    firsts = runs.groupBy("key").agg(F.min("id").alias("first_id"), F.max("id").alias("last")).where("first_id < last").drop("last")
    firsts, _ = stage_to(docs.sparkSession, firsts)
    matches = runs.join(firsts, "key").select("id", "start", "end", "first_id", (F.col("id") == F.col("first_id")).alias("is_first"))

    # Runs that overlap or touch within a document form one passage.
    in_doc = Window.partitionBy("id", "is_first").orderBy("start", "end")
    reached = F.max("end").over(in_doc.rowsBetween(Window.unboundedPreceding, -1))
    passages = (matches.withColumn("new", F.coalesce(F.col("start") > reached, F.lit(True)).cast("int"))
                .withColumn("passage", F.sum("new").over(in_doc.rowsBetween(Window.unboundedPreceding, 0)))
                .groupBy("id", "is_first", "passage")
                .agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min("first_id").alias("first_id")))
    sizes = docs.select("id", F.xxhash64("text").alias("digest"), F.length("text").alias("end"))
    whole = (sizes.join(copies.where("first < last"), "digest")
             .select("id", F.lit(0).alias("start"), "end", F.col("first").alias("first_id"), (F.col("id") == F.col("first")).alias("is_first")))
    columns = ["id", "start", "end", "first_id", "is_first"]
    later_copies = whole.where("not is_first").select("id").distinct()
    return (passages.select(*columns).join(later_copies, "id", "left_anti").unionByName(whole)
            .withColumnRenamed("id", id_col))


def cut_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """The documents with every shared passage cut out except in the first document that has it.

    Other text stays as it is. A document of which no word is left is dropped; all others stay,
    with all their columns. Places of passages hold for one text only, so rows that share an id
    but not their text stay whole, like rows without an id.
    """
    spans = (repeated_passages(documents, id_col, text_col, min_words).where("not is_first")
             .groupBy(id_col).agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("__cuts")))
    digest = F.xxhash64(text_col)
    unclear = documents.groupBy(id_col).agg(F.min(digest).alias("__low"), F.max(digest).alias("__high")).where("__low != __high")
    spans = spans.join(unclear, id_col, "left_anti")
    kept = F.expr(f"""array_join(transform(sequence(0, size(__cuts)), i -> substring(`{text_col}`,
        if(i = 0, 0, __cuts[greatest(i - 1, 0)].end) + 1,
        if(i = size(__cuts), length(`{text_col}`), __cuts[least(i, size(__cuts) - 1)].start)
        - if(i = 0, 0, __cuts[greatest(i - 1, 0)].end))), '')""")
    joined = documents.join(spans, id_col, "left").withColumn("__kept", F.when(F.col("__cuts").isNull(), F.col(text_col)).otherwise(kept))
    left = F.col("__cuts").isNull() | F.col("__kept").rlike(r"[^\x20\x09-\x0D]")
    return joined.where(left).select(*[F.col("__kept").alias(c) if c == text_col else F.col(f"`{c}`") for c in documents.columns])
