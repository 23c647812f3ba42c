"""Packing token sequences into windows of a fixed size by minimum bin slack.

Each window starts with the longest piece at hand. A bitset of reachable sums over the lengths that
remain, each as often as it occurs, gives the fill closest to the window's size, and going back
through its steps gives how many pieces of each length make it up. Where no choice of whole pieces
fills a window, one more piece is cut, so windows are full and few documents are cut.
"""

from __future__ import annotations

import re
import struct
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from string import ascii_letters
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lakecandle.llm.merge_rules import byte_symbols

#: White space at which the vocabulary ends words: Python's, but for four separators.
_GAPS = re.compile(r"[^\S\x1c-\x1f]+")
_SEPARATORS = ("\x1c", "\x1d", "\x1e", "\x1f")
#: Punctuation that is no part of a special token or a contraction.
_PUNCTUATION = ".,;:!?*#&$%)"
_LAST_LATIN = "\u024f"
_ID_BYTES = 4


class Piece(NamedTuple):
    """A run of a document's ids: the document, the place of the first id, the ids' bytes, and how many the document has."""

    document: object
    start: int
    ids: bytes
    total: int


class ChunkIds(dict):
    """Ids of texts without white space, as little-endian 32-bit numbers; only short ones are kept.

    A chunk of Latin letters, with or without punctuation after it, is one word and then another.
    Its words go to the merge rules directly, which takes a third of the time.
    """

    def __init__(self, tokenizer: Tokenizer, most: int = 400_000, longest: int = 48):
        super().__init__()
        self._encode, self._merge, self._normalize = tokenizer.encode, tokenizer.model.tokenize, tokenizer.normalizer.normalize_str
        # Most words are ASCII; if their letters are just lower-cased or kept, Python does that faster.
        letters = self._normalize(ascii_letters)
        self._normalize_ascii = {ascii_letters.lower(): str.lower, ascii_letters: str}.get(letters, self._normalize)
        self._symbols = str.maketrans({chr(byte): symbol for byte, symbol in byte_symbols().items()})
        self._latin = self._latin_symbols()
        self._most, self._longest = most, longest

    def __missing__(self, chunk: str) -> bytes:
        stem = chunk.rstrip(_PUNCTUATION)
        word = self._word(stem)
        if not word:
            found = self._packed(self._encode(chunk, add_special_tokens=False).ids)
        elif stem == chunk:
            found = self._packed([t.id for t in self._merge(word)])
        else:
            # Most words before punctuation are rare, so they aren't kept by themselves as well.
            found = (self.get(stem) or self._packed([t.id for t in self._merge(word)])) + self[chunk[len(stem):]]
        if len(chunk) <= self._longest:
            if len(self) >= self._most:
                self.clear()
            self[chunk] = found
        return found

    @staticmethod
    def _packed(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)

    def _latin_symbols(self) -> dict[int, str] | None:
        """The symbols of each Latin letter, if letters are normalized one by one.

        A space stands for those that become more than letters, as some capitals do a letter and a mark.
        """
        letters = [c for c in map(chr, range(ord(_LAST_LATIN) + 1)) if c.isalpha()]
        forms = [self._normalize(c) for c in letters]
        if "".join(forms) != self._normalize("".join(letters)):
            return None
        return {ord(c): self._in_symbols(form) or " " for c, form in zip(letters, forms, strict=True)}

    def _in_symbols(self, word: str) -> str | None:
        return word.encode().decode("latin-1").translate(self._symbols) if word.isalpha() else None

    def _word(self, chunk: str) -> str | None:
        """The symbols of a word of Latin letters, None for anything else."""
        if not chunk.isalpha():
            return None
        if chunk.isascii():
            return self._normalize_ascii(chunk)
        if max(chunk) > _LAST_LATIN:
            return None
        if self._latin is None:
            return self._in_symbols(self._normalize(chunk))
        word = chunk.translate(self._latin)
        return None if " " in word else word

    def of_text(self, text: str) -> bytes:
        chunks = _GAPS.split(text) if any(s in text for s in _SEPARATORS) else text.split()
        return b"".join(map(self.__getitem__, chunks))


@lru_cache(maxsize=2)
def _chunk_ids(definition: str) -> ChunkIds:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return ChunkIds(tokenizer)


def fullest(counts: dict[int, int], first: int, capacity: int) -> dict[int, int]:
    """How many of each length fill a window best, beside one piece of length ``first``.

    ``counts`` says how many pieces of each length there are besides that one.
    """
    reach, limit = 1 << first, (1 << (capacity + 1)) - 1
    steps: list[tuple[int, int, int]] = []
    for length in sorted(counts, reverse=True):
        # Doubling lots make up every number of pieces up to the count.
        left, lot = min(counts[length], (capacity - first) // length), 1
        while left > 0 and not reach >> capacity:
            lot = min(lot, left)
            steps.append((reach, length, lot))
            reach |= reach << (length * lot) & limit
            left, lot = left - lot, lot * 2
        if reach >> capacity:
            break
    total, chosen = reach.bit_length() - 1, defaultdict(int)
    for before, length, lot in reversed(steps):
        if not before >> total & 1:
            chosen[length] += lot
            total -= length * lot
    return dict(chosen)


class WindowPacker:
    """Fills windows from a pool of pieces, which holds at most about ``pool`` ids."""

    def __init__(self, capacity: int, pool: int):
        self._capacity, self._pool = capacity, pool
        self._pieces: dict[int, list[Piece]] = defaultdict(list)
        self._size = 0

    def add(self, document: object, ids: bytes) -> Iterator[list[Piece]]:
        """Take a document's ids; yields the windows that are ready."""
        total = len(ids) // _ID_BYTES
        whole = total - total % self._capacity
        for start in range(0, whole, self._capacity):
            yield [Piece(document, start, ids[start * _ID_BYTES:(start + self._capacity) * _ID_BYTES], total)]
        if whole < total:
            self._put(Piece(document, whole, ids[whole * _ID_BYTES:], total))
        if self._size > self._pool:
            # A pool that stays half full leaves enough lengths to choose from.
            while self._size > max(self._pool // 2, self._capacity):
                yield from self._windows()

    def finish(self) -> Iterator[list[Piece]]:
        """The rest: full windows, then ones whose sizes are powers of two."""
        while self._size >= self._capacity:
            yield from self._windows()
        while self._size:
            yield self._cut_to(1 << (self._size.bit_length() - 1), [])

    def _put(self, piece: Piece) -> None:
        length = len(piece.ids) // _ID_BYTES
        self._pieces[length].append(piece)
        self._size += length

    def _take(self, length: int) -> Piece:
        pieces = self._pieces[length]
        piece = pieces.pop()
        if not pieces:
            del self._pieces[length]
        self._size -= length
        return piece

    def _windows(self) -> Iterator[list[Piece]]:
        """One window, or several alike where lengths repeat often enough."""
        first = max(self._pieces)
        counts = {n: len(p) - (n == first) for n, p in self._pieces.items()}
        chosen = fullest(counts, first, self._capacity)
        chosen[first] = chosen.get(first, 0) + 1
        full = sum(n * k for n, k in chosen.items()) == self._capacity
        times = min(len(self._pieces[n]) // k for n, k in chosen.items()) if full else 1
        for _ in range(times):
            window = [self._take(n) for n, k in chosen.items() for _ in range(k)]
            yield window if full else self._cut_to(self._capacity, window)

    def _cut_to(self, size: int, window: list[Piece]) -> list[Piece]:
        """Fill ``window`` up to ``size`` ids, the last piece cut where need be."""
        room = size - sum(len(p.ids) for p in window) // _ID_BYTES
        while room:
            length = min((n for n in self._pieces if n >= room), default=None) or max(self._pieces)
            piece = self._take(length)
            if length > room:
                self._put(piece._replace(start=piece.start + room, ids=piece.ids[room * _ID_BYTES:]))
                piece = piece._replace(ids=piece.ids[:room * _ID_BYTES])
            window.append(piece)
            room -= len(piece.ids) // _ID_BYTES
        return window


def pack_documents(documents: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, end_id: int = 2, pool: int = 1_000_000) -> DataFrame:
    """``id, start, length, ids, doc_tokens, sequence_id, offset``: the pieces that fill the windows.

    A document is the ids of its text by the ``tokenizers`` file ``vocabulary``, and ``end_id``. The
    vocabulary must be byte-level, drop white space and keep letters together. ``start`` counts the
    document's ids before the piece, ``offset`` those before it in its sequence, and ``ids`` has the
    piece's ids as little-endian unsigned 32-bit numbers. Every id is in one piece.

    Each input partition fills its own sequences and nothing is shuffled. Sequences hold ``capacity``
    (a power of two) ids, but for at most one of each smaller power of two at the end of a partition,
    so none needs padding. ``pool`` bounds the ids that wait for a window.

    Null and empty texts have ``end_id`` alone. Repeated rows and null ids are documents like others.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("the capacity must be a power of two")
    with open(vocabulary, encoding="utf-8") as file:
        definition = file.read()
    end = end_id.to_bytes(_ID_BYTES, "little")
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = dict(rows.dtypes)["id"]
    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_ids, packer = _chunk_ids(definition), WindowPacker(capacity, pool)
        sequence = TaskContext.get().partitionId() << 33
        key_type = None
        ready: list[tuple] = []

        def laid_out(windows: Iterator[list[Piece]]) -> None:
            nonlocal sequence
            for window in windows:
                offset = 0
                for piece in window:
                    length = len(piece.ids) // _ID_BYTES
                    ready.append((piece.document, piece.start, length, piece.ids, piece.total, sequence, offset))
                    offset += length
                sequence += 1

        def batch_of() -> pa.RecordBatch:
            kinds = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*ready, strict=True), kinds, strict=True)]
            ready.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in batches:
            key_type = batch["id"].type
            for key, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                laid_out(packer.add(key, chunk_ids.of_text(text.as_py() or "") + end))
                if len(ready) >= 2000:
                    yield batch_of()
        chunk_ids.clear()  # the worker may do other work next
        laid_out(packer.finish())
        if ready:
            yield batch_of()

    return rows.mapInArrow(pack, f"`{id_col}` {id_type}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
