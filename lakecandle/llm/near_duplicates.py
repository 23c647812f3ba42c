"""Near-duplicate texts by weighted MinHash over five-word shingles, counted with repeats.

Every text is a multiset of shingles. Its signature is drawn as in BagMinHash: each shingle runs
Poisson processes over dyadic shells of its weight (levels 0, 1, 2-3, 4-7, ...), and signature
slot ``k`` keeps the earliest point that falls into it below the shingle's own count. Two texts
agree in a slot with a probability equal to their weighted Jaccard similarity. A shingle stops
as soon as its next point comes later than every slot of its text, so long texts need about one
point a shingle.

Bands of slots propose clusters of candidates; within a cluster the exact multiset overlap
decides. Clusters of any size are compared in full, in blocks of bounded volume that Spark
spreads over tasks, and each block returns a spanning forest of its links instead of its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecandle.llm.components import connected_components
from lakecandle.llm.word_arrays import mix, slices, split_words
from lakecandle.sources.tables import stage_to

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 6
_SLOTS = BANDS * ROWS
_ID_BITS = np.uint64(44)


def _bags(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: number of the text, shingle id and count, in that order.

    A text of one to four words has a single shingle made of all its words.
    """
    words = split_words(texts)
    sizes = np.diff(words.first)
    hashes, whole = words.runs(SHINGLE_WORDS)
    owner = np.repeat(np.arange(len(texts)), sizes)[whole]
    hashes = hashes[whole]
    for length in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(sizes == length)
        if len(short):
            runs, _ = words.runs(length)
            owner = np.concatenate((owner, short))
            hashes = np.concatenate((hashes, runs[words.first[short]]))
    # The text's number takes the upper bits, so that one plain sort groups texts and shingles.
    # Lots of texts are far smaller than 2**20, and shingle ids are the same in all of them.
    keys = (owner.astype(np.uint64) << _ID_BITS) | (hashes >> (np.uint64(64) - _ID_BITS))
    keys, counts = np.unique(keys, return_counts=True)
    return (keys >> _ID_BITS).astype(np.int64), keys & ((np.uint64(1) << _ID_BITS) - np.uint64(1)), counts


def signatures(texts: list[str]) -> np.ndarray:
    """Earliest point of each slot, a row of ``BANDS * ROWS`` for each text (infinite if none)."""
    owner, shingle, count = _bags(texts)
    slots = np.full(len(texts) * _SLOTS, np.inf)
    if not len(owner):
        return slots.reshape(len(texts), _SLOTS)
    parts = []
    for s in range(int(count.max()).bit_length() + 1):
        low = 0 if s == 0 else 1 << (s - 1)
        reach = np.flatnonzero(count > low)
        if not len(reach):
            break
        parts.append((reach, np.full(len(reach), low), np.full(len(reach), max(1, low))))
    member, low, width = (np.concatenate(x) for x in zip(*parts, strict=True))
    seed = mix(shingle[member] ^ (low.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)))
    owner, most = owner[member], count[member]
    time = np.zeros(len(seed))
    drawn, each = 0, 1
    while len(seed):
        step = np.arange(drawn + 1, drawn + each + 1, dtype=np.uint64) * np.uint64(0x9FB21C651E98DF25)
        random = mix(seed[:, None] + step)
        gap = -np.log(((random >> np.uint64(11)).astype(np.float64) + 0.5) * 2.0**-53) / width[:, None]
        times = time[:, None] + np.cumsum(gap, axis=1)
        place = mix(random)
        slot = ((place >> np.uint64(32)) % np.uint64(_SLOTS)).astype(np.int64)
        level = low[:, None] + ((place & np.uint64(0xFFFFFFFF)) * width[:, None].astype(np.uint64)
                                >> np.uint64(32)).astype(np.int64)
        below = level < most[:, None]
        np.minimum.at(slots, (owner[:, None] * _SLOTS + slot)[below], times[below])
        latest = slots.reshape(-1, _SLOTS).max(axis=1)
        time = times[:, -1]
        going = time < latest[owner]
        seed, time, owner, low, width, most = (x[going] for x in (seed, time, owner, low, width, most))
        drawn += each
        each = min(2 * each, 64)
    return slots.reshape(len(texts), _SLOTS)


def _band_keys(slots: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    # The last bits of a logarithm can differ between processors; equal points still round alike.
    points = (slots.view(np.uint64) + np.uint64(1 << 19)) >> np.uint64(20)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(slots), BANDS))
    for row in range(ROWS):
        keys = mix(keys ^ points[:, row::ROWS])
    return keys.view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, texts in slices(batch["text"].to_pylist()):
            slots = signatures(texts)
            keys = [k.tolist() if np.isfinite(s[0]) else [] for k, s in zip(_band_keys(slots), slots, strict=True)]
            part = batch.slice(first, len(texts))
            yield pa.RecordBatch.from_arrays(
                [part["id"], part["digest"], pa.array([len(t) for t in texts], pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], ["id", "digest", "n_chars", "bands"])


def block_links(ids: list[int], sides: list[int], texts: list[str], threshold: float) -> list[tuple[int, int]]:
    """A spanning forest of the pairs of texts with a weighted Jaccard similarity of ``threshold``.

    ``sides``: 0 and 1 for texts of two different blocks, of which only mixed pairs are compared;
    all 0 when one block is compared with itself.
    """
    # Lot by lot, since cutting texts into words takes far more memory than their shingles.
    lots = [(first, _bags(lot)) for first, lot in slices(texts)]
    owner = np.concatenate([first + bags[0] for first, bags in lots])
    shingle, count = (np.concatenate([bags[k] for _, bags in lots]) for k in (1, 2))
    codes = np.unique(shingle, return_inverse=True)[1]
    first = np.searchsorted(owner, np.arange(len(texts) + 1))
    total = np.bincount(owner, weights=count, minlength=len(texts))
    side, label = np.array(sides), np.arange(len(texts))
    has = np.flatnonzero(np.diff(first))  # texts without words are like no other
    table = np.zeros(codes.max(initial=0) + 1, np.int64)
    mixed = bool(side.any())
    links = []
    for x in has:
        if mixed and side[x]:
            continue
        rest = has[(side[has] == 1) if mixed else (has > x)]
        rest = rest[(label[rest] != label[x]) & (np.minimum(total[rest], total[x]) >= threshold * np.maximum(total[rest], total[x]) - 1e-9)]
        if not len(rest):
            continue
        own = slice(first[x], first[x + 1])
        table[codes[own]] = count[own]
        if len(rest) > len(has) // 4:
            shared = np.add.reduceat(np.minimum(table[codes], count), first[has])[np.searchsorted(has, rest)]
        else:
            shared = np.array([np.minimum(table[codes[first[y]:first[y + 1]]], count[first[y]:first[y + 1]]).sum() for y in rest])
        table[codes[own]] = 0
        for y in rest[shared >= threshold * (total[rest] + total[x] - shared) - 1e-9]:
            if label[y] != label[x]:
                links.append((ids[x], ids[y]))
                label[label == label[y]] = label[x]
    return links


def near_duplicate_classes(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           threshold: float = 0.8, block_chars: int = 6_000_000) -> DataFrame:
    """``id, class_id`` for every document: near duplicates share a class, named by its least id.

    Texts are linked when the weighted Jaccard similarity of their shingles is ``threshold`` or
    more; classes are the connected components of the links. Equal texts are always linked,
    empty ones included. A null text is alone in its class. Rows with the same id count as one
    document, and rows with a null id are left out. An empty table gives an empty result.

    ``block_chars`` bounds the text that one task compares at once. A pair with a similarity of
    exactly 0.8 is missed by all bands with a probability of about 1 in 17,000.
    """
    spark = documents.sparkSession
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null")
    signed, _ = stage_to(spark, docs.where("text is not null").select("id", F.md5("text").alias("digest"), "text")
                         .mapInArrow(_sign, "id long, digest string, n_chars long, bands array<long>"))
    # One representative for each distinct text; its copies hang on it.
    distinct = signed.groupBy("digest").agg(F.min(F.struct("id", "n_chars", "bands")).alias("d"), F.count("*").alias("copies"))
    distinct, _ = stage_to(spark, distinct.select("digest", "d.*", "copies"))
    copies = (signed.select("id", "digest").join(distinct.where("copies > 1").select("digest", F.col("id").alias("b")), "digest")
              .select(F.col("id").alias("a"), "b"))

    keys = distinct.select("id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("other")).where("b < other")
    clusters = connected_components(keys.join(shared, "key").where("id != b").select(F.col("id").alias("a"), "b"))

    members = clusters.withColumnRenamed("node", "id").join(distinct.select("id", "n_chars"), "id")
    blocks = (members.groupBy("component").agg(F.sum("n_chars").alias("chars"))
              .select("component", F.ceil(F.greatest(F.col("chars"), F.lit(1)) / block_chars).cast("int").alias("n")))
    own = F.pmod(F.xxhash64("id"), F.col("n")).cast("int")
    members = (members.join(blocks, "component").withColumn("own", own)
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
               .select("id", "component", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"),
                       (F.col("own") > F.col("other")).cast("int").alias("side")))
    groups = (docs.join(members, "id").groupBy("component", "i", "j")
              .agg(F.collect_list(F.struct("id", "side", "text")).alias("members")).select("members"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for members in batch["members"]:
                rows = members.values
                found += block_links(*(rows.field(c).to_pylist() for c in ("id", "side", "text")), threshold)
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

    links = groups.mapInArrow(compare, "a long, b long")
    classes = connected_components(links.unionByName(copies))
    return (docs.select("id").distinct().join(classes.withColumnRenamed("node", "id"), "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("component", "id").alias("class_id")))


def keep_one_per_class(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents without near duplicates: of each class the one with the least id stays.

    Rows without an id stay unless an equal row comes before; all columns are kept.
    """
    classes = near_duplicate_classes(documents, id_col, text_col)
    gone = classes.where(F.col(id_col) != F.col("class_id")).select(id_col)
    return documents.join(gone, id_col, "left_anti").dropDuplicates([id_col, text_col])
