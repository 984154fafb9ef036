"""Repeated byte strings against plain comparison on short made-up texts."""

import random
from collections import Counter

import pytest

from ledgerloom.llm import repeated_bytes
from ledgerloom.llm.suffix_sorting import repeated_starts


def made_texts(pick: random.Random, letters: str, many: int = 30) -> list[str]:
    """Made-up texts that share parts, with runs of one letter, loops and copies."""
    parts = ["".join(pick.choices(letters, k=pick.randint(1, 40))) for _ in range(6)] + [letters[0] * 30, letters[:2] * 12]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 5))) + "".join(pick.choices(letters, k=pick.randint(0, 9))) for _ in range(many)]
    return texts + texts[:3] + [""]


@pytest.mark.parametrize("memory", [0, 100_000_000], ids=["on disk", "in memory"])
@pytest.mark.parametrize("letters", ["a", "ab", "abcé", "\0azÿ\U0010ffff ", "abcdefghijklmnopqrstuvwxyz"])
def test_repeated_starts(letters, memory):
    pick = random.Random(letters)
    for width in (1, 2, 7, 8, 9, 20, 33):
        strings = [t.encode() for t in made_texts(pick, letters)]
        seen = Counter(s[i:i + width] for s in strings for i in range(len(s) - width + 1))
        want = [[seen[s[i:i + width]] > 1 for i in range(len(s) - width + 1)] for s in strings]
        assert [x.tolist() for x in repeated_starts(strings, width, memory)] == want


def plain_cut(texts: list[str | None], width: int) -> list[tuple]:
    """(bytes, removed bytes, removed ranges, what is left) with every string of every text compared."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + width] for d in data for i in range(len(d) - width + 1))
    found = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - width + 1):
            if seen[d[i:i + width]] > 1:
                gone[i:i + width] = b"\1" * width
        runs = "".join(map(str, gone)).replace("10", "1 0").replace("01", "0 1").split()
        found.append((len(d), sum(gone), sum("1" in r for r in runs), bytes(b for b, g in zip(d, gone) if not g)))
    return found


@pytest.mark.parametrize("share,folded", [(1 << 16, 8_000_000), (20, 3000)], ids=["few common grams", "many, small folds"])
def test_documents(spark, monkeypatch, share, folded):
    monkeypatch.setattr(repeated_bytes, "SHARE", share)
    monkeypatch.setattr(repeated_bytes, "FOLDED_BYTES", folded)
    monkeypatch.setattr(repeated_bytes, "SORTED_BYTES", folded)
    pick = random.Random(share)
    write = lambda n: "".join(pick.choices("abcdefgh é", k=n))
    passage, texts = write(150), [write(pick.randint(0, 400)) for _ in range(60)]
    texts += [write(pick.randint(0, 50)) + passage[pick.randint(0, 30):] + write(pick.randint(0, 50)) for _ in range(40)]
    texts += [passage, passage * 3, "x" * 3000, "xyz" * 900, write(99) * 2, None, "", *texts[:9]]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (None, texts[70], None), (4, texts[71], None)]
    want = Counter((key, *cut) for (key, _, _), cut in zip(rows, plain_cut([t for _, t, _ in rows], 100)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, owner string").repartition(5)
    got = repeated_bytes.without_repeated_bytes(docs, 100, ("doc_id", "owner"))
    assert got.columns == ["doc_id", "owner", "n_bytes", "n_removed", "removed", "kept"]
    assert Counter((r.doc_id, r.n_bytes, r.n_removed, len(r.removed), bytes(r.kept)) for r in got.collect()) == want
    assert repeated_bytes.without_repeated_bytes(docs.where("false")).count() == 0
