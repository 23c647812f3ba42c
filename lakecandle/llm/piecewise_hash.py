"""Fuzzy fingerprints of texts by context-triggered piecewise hashing.

A rolling hash over seven bytes decides where pieces of a text end, so an edit moves only the
borders next to it. Each piece adds one letter to a signature. A fingerprint holds the signatures
for two piece sizes, and two fingerprints are compared by the edit distance of signatures that
were made with the same piece size.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecandle.llm.word_arrays import BYTE_BASE, BYTE_CODES, mix, run_sums

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_LETTERS = np.frombuffer(ALPHABET.encode(), dtype=np.uint8)
_LEAST_PIECE, _PIECES, _CONTEXT = 3, 64, 7
#: Signatures with no common run of this length are alike only by chance.
_COMMON_RUN = 4


def fingerprint(text: str) -> str:
    """``size:signature:signature``, for pieces of about ``size`` bytes and of twice that."""
    data = np.frombuffer(text.encode("utf-8", "surrogatepass"), dtype=np.uint8)
    size = _LEAST_PIECE
    while size * _PIECES < len(data):
        size *= 2
    if not len(data):
        return f"{size}::"
    sums, down = run_sums(BYTE_CODES[data], BYTE_BASE)
    at = np.arange(len(data))
    begin = np.maximum(at + 1 - _CONTEXT, 0)
    rolling = mix((sums[1:] - sums[begin]) * down[begin]) >> np.uint64(20)
    signatures = []
    for piece in (size, 2 * size):
        ends = np.flatnonzero(rolling % np.uint64(piece) == 0) + 1
        if not len(ends) or ends[-1] != len(data):
            ends = np.append(ends, len(data))
        starts = np.concatenate(([0], ends[:-1]))
        letters = mix((sums[ends] - sums[starts]) * down[starts]) >> np.uint64(58)
        signatures.append(_LETTERS[letters].tobytes().decode())
    return ":".join([str(size), *signatures])


def _common(left: str, right: str) -> int:
    """Length of the longest common subsequence, a row of bits at a time."""
    places: dict[str, int] = {}
    for i, letter in enumerate(left):
        places[letter] = places.get(letter, 0) | 1 << i
    full = (1 << len(left)) - 1
    row = full
    for letter in right:
        matches = row & places.get(letter, 0)
        row = ((row + matches) | (row - matches)) & full
    return len(left) - row.bit_count()


def _alike(left: str, right: str) -> float:
    if not left or not right:
        return float(left == right)
    run = min(_COMMON_RUN, len(left), len(right))
    if not {left[i:i + run] for i in range(len(left) - run + 1)} & {right[i:i + run] for i in range(len(right) - run + 1)}:
        return 0.0
    # Insertions and deletions count 1, replacements 2.
    distance = len(left) + len(right) - 2 * _common(left, right)
    return 1 - distance / (len(left) + len(right))


def likeness(left: str, right: str) -> float:
    """Between 0 and 1; 0 when the piece sizes differ by more than a factor of two."""
    if left == right:
        return 1.0
    (a, *own), (b, *other) = left.split(":"), right.split(":")
    mine = {int(a): own[0], 2 * int(a): own[1]}
    yours = {int(b): other[0], 2 * int(b): other[1]}
    return max((_alike(mine[s], yours[s]) for s in mine.keys() & yours.keys()), default=0.0)


def with_next(documents: DataFrame, id_col: str, columns: list[str], ids_in_bucket: int = 1024) -> DataFrame:
    """Add ``next_<column>`` from the row with the next lower id; after the last comes the first.

    Ids are whole numbers. They are put in order within ranges of ``ids_in_bucket`` ids, which
    holds any number of tasks busy; only the list of ranges, a row for each, is ordered as a whole.
    Rows with a null id come last, and ties are broken by the columns' values.
    """
    docs = documents.withColumn("__bucket", F.coalesce(F.floor(F.col(id_col) / ids_in_bucket), F.lit(-2**62)))
    order = Window.partitionBy("__bucket").orderBy(F.desc_nulls_last(id_col), *columns)
    docs = (docs.withColumn("__place", F.row_number().over(order))
            .withColumn("__next", F.lead(F.struct(*columns)).over(order)))
    heads = docs.where("__place = 1").select(F.col("__bucket").alias("__head"), F.struct(*columns).alias("__first"))
    buckets = documents.select(F.coalesce(F.floor(F.col(id_col) / ids_in_bucket), F.lit(-2**62)).alias("__of")).distinct()
    everything = Window.orderBy(F.desc("__of"))
    buckets = buckets.withColumn("__head", F.coalesce(F.lead("__of").over(everything), F.max("__of").over(Window.partitionBy())))
    across = buckets.join(heads, "__head").select("__of", "__first")
    joined = docs.join(across, (F.col("__bucket") == F.col("__of")) & F.col("__next").isNull(), "left")
    following = F.coalesce("__next", "__first")
    return joined.select(*documents.columns, *[following[c].alias(f"next_{c}") for c in columns])


def compare_with_edits(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy of it, and compare the two and the next text.

    The edited copy has its second half replaced by the beginning of the next document (by falling
    id), which shows how fingerprints follow an edit. Returns ``id, n_chars, edited_sha256,
    fingerprint, edited_fingerprint, near_edited, near_next``. A null text counts as empty.
    """
    # Texts travel between tasks compressed; they are longer than everything else together.
    packed = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).select(
        "id", F.pandas_udf(_pack, "packed binary, fingerprint string")("text").alias("t")).select("id", "t.*")
    joined = with_next(packed, "id", ["packed", "fingerprint"])
    compared = F.pandas_udf(_compare, "n_chars long, edited_sha256 string, edited_fingerprint string, near_edited double, near_next double")
    return (joined.select("id", "fingerprint", compared("packed", "next_packed", "fingerprint", "next_fingerprint").alias("c"))
            .select(F.col("id").alias(id_col), "c.n_chars", "c.edited_sha256", "fingerprint", "c.edited_fingerprint", "c.near_edited", "c.near_next"))


def _pack(texts: pd.Series) -> pd.DataFrame:
    packer = zstandard.ZstdCompressor()
    texts = [t or "" for t in texts]
    return pd.DataFrame({"packed": [packer.compress(t.encode("utf-8", "surrogatepass")) for t in texts],
                         "fingerprint": [fingerprint(t) for t in texts]})


def _compare(packed: pd.Series, next_packed: pd.Series, own: pd.Series, following: pd.Series) -> pd.DataFrame:
    unpacker = zstandard.ZstdDecompressor()
    rows = []
    for text, after, mark, next_mark in zip(packed, next_packed, own, following, strict=True):
        text, after = (unpacker.decompress(x).decode("utf-8", "surrogatepass") for x in (text, after))
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        edited_mark = fingerprint(edited)
        digest = hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest()
        rows.append((len(text), digest, edited_mark, likeness(mark, edited_mark), likeness(mark, next_mark)))
    return pd.DataFrame(rows, columns=["n_chars", "edited_sha256", "edited_fingerprint", "near_edited", "near_next"])
