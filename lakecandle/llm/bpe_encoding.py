"""Exact byte-pair encoding and decoding by dynamic programming over prefixes.

An automaton of the vocabulary lists the tokens that end each prefix of a word. The one that fits
next to the last token of the prefix before it is stored, and the ids of the whole word follow
from these back-pointers. The result equals that of applying merges one by one, in time that is
linear in the length of the word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecandle.llm.merge_rules import MergeRules, WordCache


class BytePairCodec:
    def __init__(self, definition: str):
        self._rules = MergeRules(definition)
        if not self._rules.word_end:
            raise ValueError("the vocabulary must mark the ends of words and drop white space")
        self._chunks = WordCache(self._encode_words)

    def _encode_words(self, text: str) -> str:
        """A line of ids as decimals and a line of tokens, each joined by one space."""
        ids: list[int] = []
        for word in self._rules.words(text):
            symbols = self._rules.symbols(word)
            last, sizes = self._rules.last_tokens(symbols)
            own, end = [], len(symbols)
            while end > 0:
                own.append(last[end])
                end -= sizes[end]
            ids += reversed(own)
        return " ".join(map(str, ids)) + "\n" + self.decode(ids)

    def encode(self, text: str) -> tuple[str, str, int]:
        """The text's ids as decimals joined by one space, its decoded text, and the number of ids."""
        found: list[str] = []
        for place, piece in enumerate(self._rules.pieces(text)):
            if place % 2:
                found.append(f"{self._rules.special[piece]}\n{piece}")
                continue
            piece = self._rules.normalized(piece)
            chunks = self._rules.chunks(piece)
            found += [self._encode_words(piece)] if chunks is None else map(self._chunks.__getitem__, chunks)
        # Byte symbols include no line feed, so lines can be told apart after joining.
        lines = "\n".join([f for f in found if f != "\n"]).split("\n")
        ids = " ".join(lines[0::2])
        return ids, " ".join(lines[1::2]), ids.count(" ") + 1 if ids else 0

    def forget(self) -> None:
        """Drop what was kept of earlier texts."""
        self._chunks.forget()
        self._rules.forget()

    def decode(self, ids: list[int]) -> str:
        """Tokens joined by one space, special ones included, for vocabularies without a decoder."""
        return " ".join(map(self._rules.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(definition: str) -> BytePairCodec:
    return BytePairCodec(definition)


def _definition(vocabulary: str) -> str:
    with open(vocabulary, encoding="utf-8") as file:
        return file.read()


def encode_documents(documents: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens, ids`` with the token ids of every whole text as an array.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file without a decoder that the driver can
    read. Null and empty texts have no ids. Special tokens inside a text keep their own ids, and
    none are added. Repeated rows and null ids give a row each.
    """
    definition = _definition(vocabulary)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition)
        for batch in batches:
            for row, text in enumerate(batch["text"].to_pylist()):
                ids, _, size = codec.encode(text or "")
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(row, 1), pa.array([size], pa.int64()), pa.array([list(map(int, ids.split()))], pa.list_(pa.int32()))],
                    [id_col, "n_tokens", "ids"])
        codec.forget()

    return _apply(documents, encode, id_col, text_col, "n_tokens long, ids array<int>")


def encoding_digests(documents: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_tokens, ids_sha256, decoded_sha256``: digests of each text's ids and decoded text.

    For comparing encodings without storing them; the rules of ``encode_documents`` hold. Ids are
    written as decimals joined by one space, and digests as lower-case hexadecimal.
    """
    definition = _definition(vocabulary)

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(definition)
        for batch in batches:
            rows = []
            for text in batch["text"].to_pylist():
                ids, decoded, size = codec.encode(text or "")
                rows.append((size, *(hashlib.sha256(x.encode("utf-8", "surrogatepass")).hexdigest() for x in (ids, decoded))))
            columns = list(zip(*rows, strict=True)) or [(), (), ()]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.string()), pa.array(columns[2], pa.string())],
                [id_col, "n_tokens", "ids_sha256", "decoded_sha256"])
        codec.forget()

    return _apply(documents, digest, id_col, text_col, "n_tokens long, ids_sha256 string, decoded_sha256 string")


def _apply(documents: DataFrame, step, id_col: str, text_col: str, columns: str) -> DataFrame:
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(step, f"`{id_col}` {dict(rows.dtypes)['id']}, {columns}")
