"""Token counts of texts at every prefix, for byte-pair vocabularies.

A dynamic program over the prefixes of a word stores how many tokens each prefix has: one more
than the prefix before its last token. Counts of whole texts, and the place where a token budget
runs out, follow from these tables without encoding anything twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecandle.llm.merge_rules import MergeRules, WordCache


class TokenCounter:
    def __init__(self, definition: str):
        self._rules = MergeRules(definition)
        self._totals = WordCache(lambda word: self.prefix_counts(word)[-1], 200_000)
        self._chunks = WordCache(lambda chunk: self._sum(" " + chunk))

    def _sum(self, text: str) -> int:
        return sum(map(self._totals.__getitem__, self._rules.words(text)))

    def forget(self) -> None:
        """Drop what was kept of earlier texts."""
        self._totals.forget()
        self._chunks.forget()
        self._rules.forget()

    def prefix_counts(self, word: str) -> list[int]:
        """Number of tokens of each prefix of a word, in the vocabulary's byte symbols."""
        symbols = self._rules.symbols(word)
        _, sizes = self._rules.last_tokens(symbols)
        counts = [0] * len(sizes)
        for end in range(1, len(sizes)):
            counts[end] = counts[end - sizes[end]] + 1
        return counts

    def count(self, text: str) -> int:
        total = 0
        for place, piece in enumerate(self._rules.pieces(text)):
            chunks = None if place % 2 else self._rules.chunks(self._rules.normalized(piece))
            if place % 2:
                total += 1
            elif chunks is None:
                total += self._sum(self._rules.normalized(piece))
            else:
                total += self._sum(chunks[0]) + sum(map(self._chunks.__getitem__, chunks[1:]))
        return total

    def bytes_within(self, text: str, budget: int) -> int:
        """UTF-8 size of the normalised text that the first ``budget`` tokens cover."""
        size = 0
        for place, piece in enumerate(self._rules.pieces(text)):
            piece = piece if place % 2 else self._rules.normalized(piece)
            chunks = None if place % 2 else self._rules.chunks(piece)
            if chunks:
                # Whole chunks first; words are looked at only where the budget runs out.
                begin = 0
                for passed, chunk in enumerate(chunks):
                    count = self._chunks[chunk] if passed else self._sum(chunk)
                    if count > budget:
                        break
                    budget -= count
                    begin += len(chunk) + (passed > 0)
                size += len(piece[:begin].encode("utf-8", "surrogatepass"))
                piece = piece[begin:] if begin < len(piece) else ""
            words = [piece] if place % 2 else (m[0] for m in self._rules.find_words(piece))
            for word in words:
                if budget == 0:
                    return size
                count = 1 if place % 2 else self._totals[word]
                if count > budget:
                    # Follow the word's tokens back from its end to the last one that fits.
                    within = self.prefix_counts(word)
                    _, sizes = self._rules.last_tokens(self._rules.symbols(word))
                    end = len(sizes) - 1
                    while within[end] > budget:
                        end -= sizes[end]
                    return size + end
                budget -= count
                size += len(word.encode("utf-8", "surrogatepass"))
        return size


@lru_cache(maxsize=2)
def _counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def token_counts(documents: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                 limit: int = 512) -> DataFrame:
    """``id, n_bytes, n_tokens, over_limit, bytes_within_limit`` for every row.

    ``vocabulary`` is the path of a ``tokenizers`` JSON file that the driver can read. Texts are
    read whole; a null text counts as empty, with no tokens. Special tokens inside a text count as
    one token each, and none are added. ``bytes_within_limit`` says how much of the text the first
    ``limit`` tokens cover. Repeated rows and null ids give a row each.
    """
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)
        for batch in batches:
            texts = [t or "" for t in batch["text"].to_pylist()]
            totals = [counter.count(t) for t in texts]
            within = [counter.bytes_within(t, limit) if n > limit else b for t, n, b in zip(texts, totals, batch["n_bytes"].to_pylist(), strict=True)]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], batch["n_bytes"], pa.array(totals, pa.int64()), pa.array([n > limit for n in totals]), pa.array(within, pa.int64())],
                [id_col, "n_bytes", "n_tokens", "over_limit", "bytes_within_limit"])
        counter.forget()

    rows = documents.select(F.col(id_col).alias("id"), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.col(text_col).alias("text"))
    kind = dict(rows.dtypes)["id"]
    return rows.mapInArrow(count, f"`{id_col}` {kind}, n_bytes long, n_tokens long, over_limit boolean, bytes_within_limit long")
