"""Byte-level BPE through the tokenizers library, one cached piece at a time.

The library splits a text into pieces (a word with its leading space, a run
of digits, ...) and encodes each by itself, so a piece seen before need not be
encoded again.  ``Pieces`` finds the same pieces with array operations.  The library
is asked about characters that this Python's Unicode tables don't know, and texts with a special
token's string go to it whole.
"""

from __future__ import annotations

import json
import sys
import unicodedata
from array import array
from functools import cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

OTHER, LETTER, NUMBER, SPACE, UNKNOWN = range(5)
WHITE_SPACE = [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: What may follow an apostrophe that starts a piece of its own.
CONTRACTIONS = ("s", "t", "m", "d", "re", "ve", "ll")


@cache
def character_classes() -> np.ndarray:
    first = {"L": LETTER, "N": NUMBER}
    kinds = np.fromiter((UNKNOWN if (c := unicodedata.category(chr(i))) == "Cn" else first.get(c[0], OTHER)
                         for i in range(sys.maxunicode + 1)), np.uint8, sys.maxunicode + 1)
    kinds[WHITE_SPACE] = SPACE
    return kinds


@cache
def byte_letters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: itself if it can be seen, else one from U+0100 on."""
    seen = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in seen]
    return {b: chr(b) for b in seen} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class Cached(dict):
    """Values of ``make`` by key; starts anew when it holds ``most`` of them."""

    def __init__(self, make, most: int = 500_000):
        super().__init__()
        self.make, self.most = make, most

    def __missing__(self, key):
        value = self.make(key)
        if len(self) >= self.most:
            self.clear()
        if len(key) <= 64:
            self[key] = value
        return value


class Pieces:
    """A byte-level BPE tokenizer file, read where it is used."""

    def __init__(self, path: str):
        self.library = Tokenizer.from_file(path)
        before = self.library.pre_tokenizer
        if self.library.normalizer is not None or "ByteLevel" not in repr(before) or before.add_prefix_space:
            raise ValueError(f"{path} isn't a plain byte-level BPE tokenizer")
        self.library.no_truncation()
        self.library.no_padding()
        self.special = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.ids, self.kinds, self.ranked = Cached(self._ids), Cached(self._kind), self._ranked()

    def written(self, piece: str) -> str:
        return piece.encode().decode("latin-1").translate(byte_letters())

    def _ids(self, piece: str) -> bytes:
        if self.ranked:
            return array("I", self.ranked.encode_ordinary(piece)).tobytes()
        return array("I", [t.id for t in self.library.model.tokenize(self.written(piece))]).tobytes()

    def _ranked(self) -> tiktoken.Encoding | None:
        """The same merges in tiktoken, which encodes one piece several times faster; None if ids don't follow the merges' order."""
        model = json.loads(self.library.to_str())["model"]
        merged = [model["vocab"].get("".join(m if isinstance(m, list) else m.split(" "))) for m in model["merges"]]
        if None in merged or merged != sorted(merged) or max(model["vocab"][c] for c in byte_letters().values()) > merged[0]:
            return None
        bytes_of = {ord(c): b for b, c in byte_letters().items()}
        ranks = {token.translate(bytes_of).encode("latin-1"): i for token, i in model["vocab"].items()
                 if i not in self.library.get_added_tokens_decoder()}
        return tiktoken.Encoding("merges", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def _kind(self, character: str) -> int:
        """A character's class as the library sees it: letters and digits each join their like."""
        together = lambda other: len(self.library.pre_tokenizer.pre_tokenize_str(other + character)) == 1
        return LETTER if together("a") else NUMBER if together("1") else OTHER

    def ordinary_starts(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Where the pieces of a text start in which no special token counts, and each character's class."""
        points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        kinds = character_classes()[points]
        unknown = np.flatnonzero(kinds == UNKNOWN)
        if len(unknown):
            found, which = np.unique(points[unknown], return_inverse=True)
            kinds[unknown] = np.array([self.kinds[chr(c)] for c in found.tolist()], np.uint8)[which]
        begins = np.ones(len(points), bool)
        begins[1:] = kinds[1:] != kinds[:-1]
        # The last white space before other text stands apart; a plain space joins what follows.
        last = np.flatnonzero((kinds[:-1] == SPACE) & (kinds[1:] != SPACE))
        begins[last] = True
        begins[last[points[last] == 0x20] + 1] = False
        quotes = np.flatnonzero(begins[:-1] & (points[:-1] == 0x27) & (kinds[1:] == LETTER))
        for at in quotes.tolist():
            ending = next((c for c in CONTRACTIONS if text.startswith(c, at + 1)), None)
            if ending:
                begins[at + 1] = False
                if at + 1 + len(ending) < len(points):
                    begins[at + 1 + len(ending)] = True
        return np.flatnonzero(begins), kinds

    def split(self, text: str) -> list[str] | None:
        """The text's pieces; None if the library must find special tokens first."""
        if any(s in text for s in self.special):
            return None
        at = [*self.ordinary_starts(text)[0].tolist(), len(text)]
        return [text[a:b] for a, b in zip(at, at[1:])]

    def encode(self, text: str) -> np.ndarray:
        """The ids that the library gives for the text, without added special tokens."""
        pieces = self.split(text)
        if pieces is None:
            return np.array(self.library.encode(text, add_special_tokens=False).ids, "<u4")
        return np.frombuffer(b"".join(map(self.ids.__getitem__, pieces)), np.uint32)
