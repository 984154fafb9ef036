"""Exact token counts of every prefix of a text.

For byte-level BPE the encoding of a prefix ends in the one vocabulary entry
that is a suffix of it and that stays apart from the token before it.  So the
count at a position is one more than the count where that last token starts:
a dynamic program from left to right, run once for each distinct piece and
then shifted by the tokens before it.  The table answers what a text costs
when cut anywhere, and how much of it fits a budget, without encoding again.
"""

from __future__ import annotations

import re
from array import array
from itertools import accumulate

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.bpe import SPACE, Cached, Pieces
from ledgerloom.llm.rows import map_texts


class PrefixCounts:
    def __init__(self, path: str):
        self.pieces = Pieces(path)
        #: Finds all entries that end at each character, the longest first.
        self.endings = ahocorasick.Automaton()
        for token in self.pieces.library.get_vocab(with_added_tokens=False):
            self.endings.add_word(token, token)
        self.endings.make_automaton()
        special = sorted(self.pieces.special, key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None
        self.apart = Cached(self._apart)
        self.tables = Cached(self._table)

    def _apart(self, pair: tuple[str, str]) -> bool:
        """Whether the two tokens stay as they are when their bytes stand together."""
        return [t.value for t in self.pieces.library.model.tokenize("".join(pair))] == [t for t in pair if t]

    def _table(self, piece: str) -> bytes:
        """Counts after each character of one piece, as little-endian 32-bit numbers."""
        if piece in ("'re", "'ve", "'ll"):  # cut short, they aren't contractions
            return array("I", [1, 2, len(self.pieces.ids[piece]) // 4]).tobytes()
        text, apart = self.pieces.written(piece), self.apart
        counts, last = [0] * (len(text) + 1), [""] * (len(text) + 1)
        for end, token in self.endings.iter(text):
            end += 1
            if not counts[end]:
                start = end - len(token)
                if not start or apart[last[start], token]:
                    counts[end] = counts[start] + 1
                    last[end] = token
        if len(text) > len(piece):  # one entry a character, not a byte
            return array("I", [counts[end] for end in accumulate(len(c.encode()) for c in piece)]).tobytes()
        return array("I", counts[1:]).tobytes()

    def of(self, text: str) -> np.ndarray:
        """How many tokens the first 1, 2, ... characters of the text have.

        A special token's string is one token as soon as it is complete and ordinary
        text until then; what follows it is encoded by itself.
        """
        parts, done, base = [], 0, 0
        for found in self.special.finditer(text) if self.special else ():
            before = self._ordinary(text[done:found.end() - 1])
            parts += [before + base, [base + self._tokens(before, found.start() - done) + 1]]
            base, done = parts[-1][0], found.end()
        return np.concatenate([*parts, self._ordinary(text[done:]) + base]).astype("<u4")

    @staticmethod
    def _tokens(counts: np.ndarray, characters: int) -> int:
        return int(counts[characters - 1]) if characters else 0

    def _ordinary(self, text: str) -> np.ndarray:
        """The same for text in which no special token counts."""
        if not text:
            return np.zeros(0, "<u4")
        found = self.pieces.ordinary_starts(text)
        starts, kinds = found
        at = [*starts.tolist(), len(text)]
        pieces = [text[a:b] for a, b in zip(at, at[1:])]
        counts = np.frombuffer(b"".join(map(self.tables.__getitem__, pieces)), "<u4")
        ends = np.array(at[1:])
        before = np.concatenate([[0], np.cumsum(counts[ends - 1])]).astype("<u4")
        counts = counts + np.repeat(before[:-1], np.diff(at))
        for i in (np.flatnonzero((kinds[starts[1:]] == SPACE) & (kinds[starts[1:] - 1] == SPACE)) + 1).tolist():
            # Cut after this character, the white space is one piece.
            counts[at[i]] = before[i - 1] + len(self.pieces.ids[pieces[i - 1] + pieces[i][0]]) // 4
        return counts


def token_counts(docs: DataFrame, tokenizer: str, limit: int) -> DataFrame:
    """Per document: ``n_tokens``, ``over_limit`` and ``chars_within_limit``, the longest prefix of at most ``limit`` tokens.

    ``tokenizer`` is the path of a byte-level BPE file, the same on every
    machine.  A null text counts as empty; repeated rows are answered each.
    """
    def start():
        table = PrefixCounts(tokenizer)

        def read(text):
            text = text or ""
            counts = table.of(text)
            n = int(counts[-1]) if text else 0
            fits = len(text) if n <= limit else int(np.flatnonzero(counts <= limit)[-1]) + 1 if (counts <= limit).any() else 0
            return len(text.encode()), n, fits

        return read

    found = map_texts(docs, start, "n_bytes bigint, n_tokens bigint, chars_within_limit bigint")
    return found.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"), "chars_within_limit")


def prefix_tables(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Per document the whole table, ``prefix_tokens``: entry i is the token count of the first i + 1 characters."""
    def start():
        table = PrefixCounts(tokenizer)
        return lambda text: (table.of(text or "").tolist(),)

    return map_texts(docs, start, "prefix_tokens array<bigint>")
