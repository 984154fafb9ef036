"""Finding stretches of a text that repeat themselves, such as looping output or pasted lines.

A run is a stretch of words with period p: words p apart are the same.  For each
p, a grid of positions is laid over the text, so wide that no long enough run
slips through.  From each grid point, the common prefix and the common suffix with
the point p further on give the whole run.  All grids together have about
n log n points, and each answer takes constant time (``common_prefixes``).
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from ledgerloom.llm.common_prefixes import CommonPrefixes
from ledgerloom.llm.rows import map_texts
from ledgerloom.llm.words import spaced_words, word_hashes

#: Texts are searched together up to this many words; a longer one is searched alone.
BATCH_WORDS = 200_000
#: Grid points looked at together.
GRID_POINTS = 2_000_000


def grid(n: int, longest: int, powers: int):
    """(positions, periods) of the grids for periods up to ``longest``, some millions at a time."""
    low = 1
    while low <= longest:
        periods = np.arange(low, longest + 1)
        sizes = -(-n // (periods * (powers - 1)))
        many = max(1, int(np.searchsorted(np.cumsum(sizes), GRID_POINTS)))
        periods, sizes = periods[:many], sizes[:many]
        step = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        each = np.repeat(periods, sizes)
        yield step * each * (powers - 1), each
        low += many


def runs(texts: list[np.ndarray], powers: int = 4, shortest: int = 6) -> list[np.ndarray]:
    """Each text's runs as rows (start, length, period), by start, then period; texts are arrays of word numbers.

    A run has at least ``shortest`` words and ``powers`` times its smallest
    period, and can't be extended on either side.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    # Every text is followed by a word of its own, so no repetition goes on into the next.
    top = max((int(t.max()) + 1 for t in texts if len(t)), default=0)
    words = np.concatenate([np.r_[t, top + i] for i, t in enumerate(texts)]).astype(np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    found = [np.zeros((0, 3), np.int64)]
    longest = int(sizes.max(initial=0)) // powers
    if longest:
        ahead, back, last = CommonPrefixes(words), CommonPrefixes(words[::-1]), len(words) - 1
        for at, period in grid(len(words), longest, powers):
            inside = at + period <= last
            at, period = at[inside], period[inside]
            same = words[at] == words[at + period]
            at, period = at[same], period[same]
            after = ahead(at, at + period)
            before = back(last - at, last - at - period) - 1
            long = after + before >= period * (powers - 1)
            found.append(np.stack([(at - before)[long], (after + before + period)[long], period[long]], axis=1))
    rows = np.unique(np.concatenate(found), axis=0)
    # A run of period p has the multiples of p as periods too; the smallest comes first.
    first = np.r_[True, np.any(rows[1:, :2] != rows[:-1, :2], axis=1)][:len(rows)]
    rows = rows[first & (rows[:, 1] >= shortest)]
    text = np.searchsorted(begins, rows[:, 0], side="right") - 1
    rows[:, 0] -= begins[text]
    rows = rows[np.lexsort((rows[:, 2], rows[:, 0], text))]
    return np.split(rows, np.cumsum(np.bincount(text, minlength=len(texts)))[:-1])


def _collapsed(words: list[bytes], rows: np.ndarray) -> str:
    """The text without the words after each run's first period."""
    gone = np.zeros(len(words) + 1, np.int64)
    np.add.at(gone, rows[:, 0] + rows[:, 2], 1)
    np.add.at(gone, rows[:, 0] + rows[:, 1], -1)
    return b" ".join(w for w, g in zip(words, np.cumsum(gone).tolist()) if not g).decode()


def _read(texts: list[str | None], powers: int, shortest: int) -> list[tuple]:
    out: list[tuple] = []
    batch: list[list[bytes]] = []
    waiting = 0
    split = [spaced_words(t) for t in texts]

    def finish():
        _, numbers = np.unique(np.concatenate([np.zeros(0, np.uint64), *map(word_hashes, batch)]), return_inverse=True)
        parts = np.split(numbers, np.cumsum([len(w) for w in batch])[:-1])
        for words, rows in zip(batch, runs(parts, powers, shortest)):
            found = [dict(zip(("start", "length", "period"), row)) for row in rows.tolist()]
            out.append((len(words), found, _collapsed(words, rows) if found else b" ".join(words).decode()))

    for words in split:
        if batch and waiting + len(words) > BATCH_WORDS:
            finish()
            batch, waiting = [], 0
        batch.append(words)
        waiting += len(words)
    if batch:
        finish()
    return out


def periodic_runs(docs: DataFrame, powers: int = 4, shortest: int = 6, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each document's ``runs`` and its text with every run ``collapsed`` to its first period.

    Words are what lies between ASCII white space, numbered from 0; ``collapsed``
    joins those left by one space.  ``runs`` are by start, then period.  A null text
    has no words; repeated rows are searched each on its own.  ``keep`` lists
    the columns to pass on.
    """
    return map_texts(docs, lambda: lambda texts: _read(texts, powers, shortest),
                     "n_words bigint, runs array<struct<start bigint, length bigint, period bigint>>, collapsed string", keep, many=True)
