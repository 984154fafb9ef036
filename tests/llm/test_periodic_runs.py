"""Runs and common prefixes against plain searches on short made-up sequences."""

import random

import numpy as np
import pytest

from ledgerloom.llm import periodic_runs
from ledgerloom.llm.common_prefixes import CommonPrefixes


def plain_runs(words: list, powers: int = 4, shortest: int = 6) -> list[tuple]:
    """Every stretch tried with every period."""
    found = {}
    for period in range(1, len(words) // powers + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(shortest, powers * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def looping(pick: random.Random) -> list[int]:
    """Made-up words in which parts repeat, whole or cut off, also inside one another."""
    words = pick.choices(range(3), k=pick.randint(0, 12))
    for _ in range(pick.randint(0, 4)):
        part = (words or [1])[-pick.randint(1, 9):]
        words += part * pick.randint(1, 6) + part[:pick.randint(0, len(part))] + pick.choices(range(5), k=pick.randint(0, 3))
    return words


@pytest.mark.parametrize("values", [1, 2, 9])
def test_common_prefixes(values):
    pick = np.random.default_rng(values)
    for n in (1, 2, 6, 7, 8, 50, 200):
        items = pick.integers(0, values, n)
        found = CommonPrefixes(items)
        a, b = (x.ravel() for x in np.meshgrid(np.arange(n), np.arange(n)))
        a, b = a[a != b], b[a != b]
        agree = lambda x, y: next((i for i in range(n - max(x, y)) if items[x + i] != items[y + i]), n - max(x, y))
        assert found(a, b).tolist() == [agree(x, y) for x, y in zip(a.tolist(), b.tolist())]


@pytest.mark.parametrize("points", [50, 2_000_000])
def test_runs_of_many_texts(monkeypatch, points):
    monkeypatch.setattr(periodic_runs, "GRID_POINTS", points)
    pick = random.Random(points)
    texts = [looping(pick) for _ in range(300)] + [[], [1], [1] * 6, [1] * 5, [1, 2] * 4, [1] * 40, []]
    got = periodic_runs.runs([np.array(t, np.int64) for t in texts])
    assert [[*map(tuple, rows.tolist())] for rows in got] == [*map(plain_runs, texts)]
    assert sum(map(len, got)) > 200


def test_documents(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "BATCH_WORDS", 60)
    pick = random.Random(1)
    rows = [(i, " ".join(f"É{w}" for w in looping(pick)), "x") for i in range(60)]
    rows += [rows[3], (None, "a a a a a a\t\n a b", None), (61, None, None), (62, "", None), (63, " \n", None), (64, "word " * 3000, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = periodic_runs.periodic_runs(docs.coalesce(1)).collect()
    assert len(got) == len(rows)
    for (key, text, _), found in zip(rows, got):
        words = (text or "").split()
        want = plain_runs(words)
        gone = {i for s, n, p in want for i in range(s + p, s + n)}
        assert (found.doc_id, found.n_words, [*map(tuple, found.runs)]) == (key, len(words), want)
        assert found.collapsed == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert periodic_runs.periodic_runs(docs.where("false")).count() == 0
