"""Byte-pair merge rules, and the one last token that each prefix of a word has.

When the merges of a word are applied in the order of their ranks, the encoding of each of its
prefixes ends in exactly one token. That token is a vocabulary entry which ends the prefix and
which, next to the last token of what stands before it, would not have merged across the border.
One pass over a word therefore gives the encoding of all its prefixes.
"""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable

import ahocorasick
import regex

#: Stands for the end-of-word mark inside a word: one character that no byte symbol uses.
END = "\x01"


#: White space as the tokenizers library reads ``\\s``.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

_SPACES = "\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
_NOT_SPACES = "\x1c\x1d\x1e\x1f"

#: How byte-level vocabularies cut text into words unless their file says otherwise.
_BYTE_LEVEL_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_symbols() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class MergeRules:
    """Merge rules of a byte-level ``tokenizers`` file, given as its JSON text."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        model = spec["model"]
        self.word_end = model.get("end_of_word_suffix") or ""
        self.tokens = {i: t for t, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens |= {i: t for t, i in self.special.items()}
        vocabulary = {self._marked(t): i for t, i in model["vocab"].items()}
        splits = [s["pattern"]["Regex"] for s in spec["pre_tokenizer"].get("pretokenizers", []) if s["type"] == "Split"]
        pattern = (splits[0] if splits else _BYTE_LEVEL_WORDS).replace(r"[^\s", f"[^{_SPACE}")
        pattern = pattern.replace(r"\S", f"[^{_SPACE}]").replace(r"\s", f"[{_SPACE}]")
        self.words: Callable[[str], list[str]] = regex.compile(pattern).findall
        self.find_words = regex.compile(pattern).finditer
        normalizer = json.dumps(spec["normalizer"])
        self._composes, self._lowers = '"NFC"' in normalizer, '"Lowercase"' in normalizer
        self._special_texts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self._rank: dict[tuple[int, int], int] = {}
        self._parts: dict[int, tuple[int, int]] = {}
        self._made: dict[int, int] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b = vocabulary[self._marked(left)], vocabulary[self._marked(right)]
            whole = vocabulary[self._marked(left) + self._marked(right)]
            self._rank[a, b], self._parts[whole], self._made[whole] = rank, (a, b), rank
        self._fits: dict[tuple[int, int], bool] = {}
        self._translate = str.maketrans({chr(b): s for b, s in byte_symbols().items()})
        self.matcher = ahocorasick.Automaton()
        for token, number in vocabulary.items():
            # The end mark belongs to the last letter, so it never stands alone.
            if token != END:
                self.matcher.add_word(token, (number, len(token)))
        self.matcher.make_automaton()

    def _marked(self, token: str) -> str:
        end = self.word_end
        return token[: -len(end)] + END if end and token.endswith(end) else token

    def pieces(self, text: str) -> list[str]:
        """The text cut at special tokens, which stand at odd places of the list."""
        if self._special_texts is None or not any(t in text for t in self.special):
            return [text]
        return self._special_texts.split(text)

    def normalized(self, text: str) -> str:
        if self._composes:
            text = unicodedata.normalize("NFC", text)
        # Letters are lower-cased one by one, so a final sigma is like any other.
        return text.replace("\u03a3", "\u03c3").lower() if self._lowers else text

    def chunks(self, text: str) -> list[str] | None:
        """The text cut at spaces where words end anyway; None if that isn't so for all spaces.

        Every chunk but the first stands for itself with a space before it, which matters for
        vocabularies that join a space to the next word. There, a space must have other
        characters than white space on both sides.
        """
        if self.word_end:
            return None if any(c in text for c in _NOT_SPACES) else text.split()
        if text[:1] == " " or text[-1:] == " " or any(c + " " in text or " " + c in text for c in _SPACES):
            return None
        return text.split(" ")

    def symbols(self, word: str) -> str:
        """The word as byte symbols, closed by the end mark if the vocabulary has one."""
        if word.isascii() and word.isalnum():
            return word + END if self.word_end else word
        text = word.encode("utf-8", "surrogatepass").decode("latin-1").translate(self._translate)
        return text + END if self.word_end else text

    def fits(self, left: int, right: int) -> bool:
        """Whether the two tokens stay apart when their joint text is encoded."""
        known = self._fits.get(left << 20 | right)
        if known is None:
            known = self._fits[left << 20 | right] = self._stay_apart(left, right)
        return known

    def _stay_apart(self, left: int, right: int) -> bool:
        """Follow the border back through the merges on either side of it.

        At any time one symbol ends the left token and one begins the right one. They merge if
        their own rule comes before the rules that absorb them into their tokens; between equal
        rules the leftmost pair wins.
        """
        left_until = right_until = len(self._rank)
        while True:
            rank = self._rank.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            left_made, right_made = self._made.get(left, -1), self._made.get(right, -1)
            if left_made < 0 and right_made < 0:
                return True
            if left_made > right_made:
                left, left_until = self._parts[left][1], left_made
            else:
                right, right_until = self._parts[right][0], right_made

    def forget(self) -> None:
        """Drop what is known of pairs of tokens; it is found again when needed."""
        self._fits.clear()

    def last_tokens(self, symbols: str) -> tuple[list[int], list[int]]:
        """For each prefix of a word's symbols, its last token and that token's length.

        Position 0 stands for the empty prefix and holds no token.
        """
        last, sizes = [-1] * (len(symbols) + 1), [0] * (len(symbols) + 1)
        known = self._fits.get
        stop = 1
        for end, (token, size) in self.matcher.iter(symbols):
            # Matches come by end, the longest first; one of them is the last token.
            if end < stop - 1:
                continue
            begin = end + 1 - size
            if begin:
                before = last[begin]
                fit = known(before << 20 | token)
                if not (fit if fit is not None else self.fits(before, token)):
                    continue
            stop = end + 2
            last[end + 1], sizes[end + 1] = token, size
        return last, sizes


class WordCache(dict):
    """Results of ``compute`` for recent words.

    Two generations of at most ``size`` words bound the memory: a word asked for again moves to
    the young generation, and the old one is forgotten when the young one is full. Words of more
    than ``longest`` characters, such as paragraphs without spaces, are never kept.
    """

    def __init__(self, compute: Callable[[str], object], size: int = 250_000, longest: int = 64):
        super().__init__()
        self._compute, self._size, self._longest, self._old = compute, size, longest, {}

    def __missing__(self, word: str) -> object:
        if len(word) > self._longest:
            return self._compute(word)
        if len(self) >= self._size:
            self._old = dict(self)
            self.clear()
        value = self._old.get(word)
        if value is None:
            value = self._compute(word)
        self[word] = value
        return value

    def forget(self) -> None:
        """Give the memory back, so that a worker's later tasks of other kinds have it."""
        self.clear()
        self._old = {}
