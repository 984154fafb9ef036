"""Passages, groups, benchmark hits and likelihoods against brute-force versions on small made-up rows."""

import math
import random
import tempfile
import time
import tracemalloc
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import exchange, katz
from ledgerloom.llm.decontaminate import benchmark_hits
from ledgerloom.llm.katz import discounted, katz_scores
from ledgerloom.llm.repeated_passages import Chunk, without_repeats
from ledgerloom.llm.rows import settled
from ledgerloom.llm.simhash import fingerprint, near_duplicates

DOCS = "doc_id bigint, text string, n_words string"


def made_rows(seed: int = 3) -> list[tuple]:
    """Made-up texts of few words, so that passages repeat; with copies, nulls, empty texts and repeated ids."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(40)] + ["Éa", "the", "The"]
    text = lambda n: " ".join(pick.choices(words, k=n))
    shared = text(30)
    rows = [(i, text(pick.randint(0, 60)), "x") for i in range(40)]
    rows += [(50 + i, f"{text(5)} {shared}\n{text(pick.randint(0, 9))}", "x") for i in range(12)]
    return rows + [(3, rows[5][1], None), (None, shared, None), (None, None, None), (70, None, None), (71, "", None), (72, " \t\n", None), rows[7], rows[7]]


@pytest.fixture(params=[200, 8_000_000], ids=["many chunks", "one chunk"])
def chunk_bytes(request, monkeypatch):
    monkeypatch.setattr(exchange, "CHUNK_BYTES", request.param)


def test_repeated_passages(spark, chunk_bytes):
    rows = made_rows()
    split = lambda t: (t or "").split()
    first = {}
    for key, text, _ in rows:
        for i in range(len(split(text)) - 12):
            if key is not None:
                window = tuple(split(text)[i:i + 13])
                first[window] = min(key, first.get(window, key))
    want = []
    for key, text, _ in rows:
        words, gone = split(text), set()
        for i in range(len(words) - 12):
            if key is not None and first[tuple(words[i:i + 13])] < key:
                gone |= set(range(i, i + 13))
        want.append((key, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    got = without_repeats(spark.createDataFrame(rows, DOCS)).select("doc_id", "n_words", "n_removed", "kept").collect()
    assert Counter(map(tuple, got)) == Counter(want)
    assert sum(w[2] for w in want) > 100


def test_near_duplicate_groups(spark):
    rows = made_rows()
    prints = [fingerprint(t, 4) for _, t, _ in rows]
    group = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= 4:
                group = [group[b] if g == group[a] else g for g in group]
    lowest = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    got = near_duplicates(spark.createDataFrame(rows, DOCS)).select("doc_id", "component_id").collect()
    assert Counter(map(tuple, got)) == Counter((r[0], lowest[g]) for r, g in zip(rows, group))


def test_benchmark_hits(spark):
    rows = made_rows()
    items = [(1, rows[51 - 10][1]), (2, "the W1"), (3, None), (4, ""), (None, rows[2][1]), (5, "never seen words"), (1, rows[4][1])]
    clean = lambda t: "".join(c if c.isalnum() else " " for c in (t or "").lower()).split()
    want = []
    for key, text, _ in rows:
        words, hit, found = clean(text), set(), set()
        for item, passage in items:
            wanted = clean(passage)
            for i in range(max(1, len(wanted) - 9) if wanted else 0):
                window = wanted[i:i + 10]
                for at in range(len(words) - len(window) + 1):
                    if words[at:at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found |= {item} - {None}
        want.append((key, len(words), len(hit), tuple(sorted(found))))
    got = benchmark_hits(spark.createDataFrame(rows, DOCS), spark.createDataFrame(items, "item_id bigint, text string"))
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got.collect()) == Counter(want)


def test_benchmark_in_blocks_gives_the_same(spark, monkeypatch):
    docs = spark.createDataFrame(made_rows(), DOCS)
    items = spark.createDataFrame([(i, t) for i, (_, t, _) in enumerate(made_rows()[38:48])], "item_id bigint, text string")
    read = lambda: Counter((r.doc_id, r.n_hit, tuple(r["items"])) for r in benchmark_hits(docs, items).collect())
    whole = read()
    monkeypatch.setattr("ledgerloom.llm.decontaminate.BLOCK_BYTES", 700)
    assert read() == whole


@pytest.mark.parametrize("order", [2, 3, 4])
def test_katz_scores(spark, chunk_bytes, order):
    rows = [(i, t) for i, (_, t, _) in enumerate(made_rows())]
    start, end = "<", ">"
    texts = {i: (start, *(w.lower() for w in (t or "").split()), end) for i, t in rows}
    known = [t for i, t in texts.items() if i % 4]
    runs = {k: Counter(t[i:i + k] for t in known for i in range(len(t) - k + 1)) for k in range(1, order + 1)}
    counts = Counter({w: c for (w,), c in runs[1].items() if w != start})
    n = sum(counts.values())
    star = {k: discounted(np.array([sum(c == r for c in runs[k].values()) for r in range(1, 7)], float)) for k in range(2, order + 1)}

    @cache
    def chance(w, before):
        if not before:
            return (counts[w] + 1) / (n + len(counts) + 1)
        k, whole = len(before) + 1, runs[len(before)][before]
        kept = lambda x: float(star[k](np.array(runs[k][*before, x]))) / whole
        if not whole:
            return chance(w, before[1:])
        if runs[k][*before, w]:
            return kept(w)
        seen = [x for x in counts if runs[k][*before, x]]
        return (1 - sum(map(kept, seen))) / (1 - sum(chance(x, before[1:]) for x in seen)) * chance(w, before[1:])

    for before in ((start,), ("w1",), ("the",), ("unknown",), known[0][:order - 1], known[1][1:order]):
        assert sum(chance(w, before) for w in [*counts, "unknown"]) == pytest.approx(1)
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = {r.doc_id: r for r in katz_scores(docs, F.col("doc_id") % 4 != 0, order).collect()}
    for i, text in texts.items():
        words = text[1:]
        assert got[i].base_score == pytest.approx(sum(math.log10(chance(w, ())) for w in words))
        want = sum(math.log10(chance(w, text[max(0, at - order + 1):at])) for at, w in enumerate(text) if at)
        assert got[i].score == pytest.approx(want, rel=1e-6)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(w in counts for w in words), n)


@pytest.mark.parametrize("training", [True, False])
def test_weights_are_worked_out_only_where_other_texts_fall_back(training):
    table = pa.table({"doc_id": range(4), "text": ["a b c", "a b d", "a c d", "a b b"], "training": [True] * 3 + [training]})
    chunk = katz.Chunk(table, range(1, 4))
    found = pa.concat_tables(katz._counted(pa.Table.from_pylist([r], katz._MESSAGE)) for r in chunk.count_requests(0, 1))
    sent = katz._levels(chunk, found)[2].weight_requests(0, 1)
    assert bool(sent) != training


def test_settled_rows_leave_no_shuffle_files(spark):
    folder = Path(spark.conf.get("spark.local.dir", tempfile.gettempdir()))
    files = lambda: set(folder.glob("blockmgr-*/*/shuffle_*.data"))
    before = files()
    rows = settled(spark.range(100).groupBy(F.col("id") % 7).count())
    until = time.monotonic() + 20
    while files() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not files() - before
    assert rows.count() == 7


def test_backoff_weight_of_a_very_frequent_word():
    # 30 million times the same word comes next, so the discount is a tiny part of the sums.
    count, whole = np.array([30_000_000]), 60_000_003.0
    star = discounted(np.array([900, 300, 150, 90, 60, 45], float))
    sums = katz.summed(np.zeros(1, int), 1, (count - star(count)) * katz.STEPS, count + 1.0)
    key = np.array([5], np.uint64)
    told, = exchange.requests("weight", 0, key, 1, keys=key, counts=sums)
    asked, = exchange.requests("weight", 1, key, 1, keys=key, counts=np.zeros(1, katz.SUMS))
    rows = pa.Table.from_pylist([told, {**asked, "more": b"?"}], katz._MESSAGE)
    found = exchange.answers(katz._weighed(rows), "weight", "counts", katz.SUMS)
    lost = 5 - float(star(np.array(5)))
    assert 0 < lost < 1
    assert katz.backoff_weight(found, count, whole) == pytest.approx([lost / 30_000_000 / (1 - 30_000_001 / whole)])


def test_empty_tables(spark):
    none, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], "item_id bigint, text string")
    assert without_repeats(none).count() == 0
    assert near_duplicates(none).count() == 0
    assert benchmark_hits(none, items).count() == 0
    assert katz_scores(none, F.lit(True)).count() == 0


def test_passages_hold_hashes_not_words():
    text = " ".join(f"w{i}" for i in range(2000))
    table = pa.table({"doc_id": range(100), "text": [text] * 100})
    tracemalloc.start()
    chunk = Chunk(table, 13)
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert len(chunk.ids) == 100 and held < 40 * 200_000  # bytes a word


def test_sorting_passages_takes_little_memory():
    table = pa.table({"doc_id": range(100), "text": [" ".join(f"w{d}x{i}" for i in range(2000)) for d in range(100)]})
    tracemalloc.start()
    Chunk(table, 13).block_requests(0, 10)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 50 * 200_000  # bytes a word


def test_what_stays_as_written(spark):
    passage = " ".join(f"w{i}" for i in range(13))
    rows = [(1, f"a\n{passage}"), (2, f" b\n\nc\t{passage}\n\nd  e\n"), (3, passage), (4, None), (5, " \n")]
    got = without_repeats(spark.createDataFrame(rows, "doc_id bigint, text string"), as_written=True).select("doc_id", "n_removed", "kept")
    assert sorted(map(tuple, got.collect())) == [(1, 0, rows[0][1]), (2, 13, " b\n\nc\td  e\n"), (3, 13, ""), (4, 0, None), (5, 0, " \n")]
