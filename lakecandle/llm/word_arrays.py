"""Words of many texts as numpy arrays, with hashes of any run of words in constant time.

A word is a run of characters other than space and the control characters tab to carriage return.
Hashes depend only on the words, not on the white space between them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np

BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xD6E8FEB86659FD93
BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * 2 + 1


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of SplitMix64)."""
    z = values + np.uint64(0x9E3779B97F4A7C15)
    z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return z ^ (z >> np.uint64(31))


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    up = np.full(size, base, dtype=np.uint64)
    down = np.full(size, pow(base, -1, 2**64), dtype=np.uint64)
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


def run_sums(codes: np.ndarray, base: int) -> tuple[np.ndarray, np.ndarray]:
    """Prefix sums of ``codes[i] * base**i`` and the factors that shift a difference to 0."""
    size = 1 << max(16, int(len(codes)).bit_length())
    up, down = _powers(base, size)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[: len(codes)], out=sums[1:])
    return sums, down


def slices(texts: Sequence[str | None], max_chars: int = 250_000) -> Iterator[tuple[int, list[str]]]:
    """Consecutive texts in lots of about ``max_chars``; a longer text comes alone, whole.

    Yields the position of the first text of each lot. A null text counts as empty.
    """
    lot: list[str] = []
    first = size = 0
    for i, text in enumerate(texts):
        text = text or ""
        if lot and size + len(text) >= max_chars:
            yield first, lot
            lot, first, size = [], i, 0
        lot.append(text)
        size += len(text) + 1  # so that empty texts, too, fill a lot
    if lot:
        yield first, lot


@dataclass
class Words:
    """Words of a few texts, in order. ``first[i]:first[i + 1]`` are the words of text ``i``."""

    first: np.ndarray
    starts: np.ndarray  # byte offsets in ``data``
    ends: np.ndarray
    data: np.ndarray
    text_starts: np.ndarray
    hashes: np.ndarray

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of the ``length`` words from each word on, and whether they fit in its text."""
        n = len(self.hashes)
        if n == 0:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        sums, down = run_sums(self.hashes, _WORD_BASE)
        at = np.arange(n)
        stop = np.minimum(at + length, n)
        whole = at + length <= np.repeat(self.first[1:], np.diff(self.first))
        return mix((sums[stop] - sums[at]) * down[:n]), whole

    def char_offsets(self, text: int, offsets: np.ndarray) -> np.ndarray:
        """Code-point offsets within text number ``text`` of byte offsets in ``data``."""
        lo = self.text_starts[text]
        hi = self.text_starts[text + 1]
        seen = np.concatenate(([0], np.cumsum((self.data[lo:hi] & 0xC0) != 0x80)))
        return seen[offsets - lo]


def split_words(texts: Sequence[str]) -> Words:
    encoded = [t.encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" ".join(encoded) + b" ", dtype=np.uint8)
    text_starts = np.concatenate(([0], np.cumsum([len(e) + 1 for e in encoded]))).astype(np.int64)
    inside = np.concatenate(([False], ~((data == 32) | ((data >= 9) & (data <= 13)))))
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[0::2], edges[1::2]
    sums, down = run_sums(BYTE_CODES[data], BYTE_BASE)
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(np.searchsorted(starts, text_starts), starts, ends, data, text_starts, hashes)
