"""Words as the corpus operators take them."""

from __future__ import annotations

import re

import numpy as np
import xxhash

#: What ``spaced_words`` takes for a word.
_WORD = re.compile(r"[^\x20\x09-\x0D]+")

#: ASCII letters lower-cased; digits, letters and all non-ASCII characters kept; everything else a space.
_PLAIN = bytes(b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else ord(chr(b).lower()) if chr(b).isupper() else 0x20
               for b in range(256))


def spaced_words(text: str | None) -> list[bytes]:
    """Runs of anything but ASCII white space, in UTF-8."""
    return text.encode().split() if text else []


def without_words(text: str, ranges: list[list[int]]) -> str:
    """The text without its words from each start up to each end, and without the white space after them."""
    at = [m.start() for m in _WORD.finditer(text)] + [len(text)]
    ends = [0, *(at[end] for _, end in ranges)]
    return "".join(text[a:b] for a, b in zip(ends, [*(at[start] for start, _ in ranges), len(text)]))


def lowered_words(text: str | None) -> list[bytes]:
    """The same with ASCII letters lower-cased."""
    return text.encode().lower().split() if text else []


def plain_words(text: str | None) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters; ASCII letters lower-cased."""
    return text.encode().translate(_PLAIN).split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def rolling(hashes: np.ndarray, width: int) -> np.ndarray:
    """A 64-bit hash of each run of ``width`` words, from the words' hashes."""
    n = len(hashes) - width + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[i:i + n]
        total ^= total >> np.uint64(29)
    return total * np.uint64(0xBF58476D1CE4E5B9)
