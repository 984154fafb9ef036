"""The filter audit against running every order of the filters on made-up rows."""

import random
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import queries
from ledgerloom.llm.filter_audit import copies_of_earlier, filter_audit

COLUMNS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def simulated(docs: list[tuple]) -> dict:
    """Every order run filter by filter; docs are (part, failed filters, good, toxic)."""
    want, names = {}, "ABCDE"
    for part in {d[0] for d in docs}:
        own = [d for d in docs if d[0] == part]
        total = Counter()
        for order in permutations(names):
            left = own
            for step, name in enumerate(order, 1):
                gone = [d for d in left if name in d[1]]
                left = [d for d in left if name not in d[1]]
                total[name] += len(gone)
                fails = [d for d in own if name in d[1]]
                want[part, "".join(order), step] = [
                    len(left), len(gone), len(fails) - len(gone) - sum(d in fails for d in left),
                    sum(d[1] == name for d in own), sum(d[2] for d in gone), sum(d[3] for d in gone), name]
        for (p, order, step), row in want.items():
            if p == part:
                row[-1] = total[order[step - 1]]
    return want


def rows_of(found) -> dict:
    rows = found.collect()
    got = {(r.part, r.filter_order, r.step): [r[c] for c in COLUMNS] for r in rows}
    assert len(got) == len(rows)
    return got


def test_every_order(spark):
    pick = random.Random(5)
    docs = [(pick.choice(["x", "y", ""]), "".join(f for f in "ABCDE" if pick.random() < 0.35), pick.random() < 0.5, pick.random() < 0.2) for _ in range(200)]
    table = spark.createDataFrame([(*d, i) for i, d in enumerate(docs)], "lang string, failed string, good boolean, toxic boolean, part int")
    found = filter_audit(table, {f: F.col("failed").contains(f) for f in "ABCDE"}, F.col("lang"),
                         {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})
    assert rows_of(found) == simulated(docs)


def test_documents_of_a_folder(spark, scratch):
    pick = random.Random(6)
    long = " ".join(f"w{i}" for i in range(250))
    texts = [None, "", long, long + " %", long.upper(), "Short Text", "w " * 300, long, "a b c " * 90, "ÀÉ " * 10, "x\x1cy " * 210]
    docs = [(i, pick.choice(texts), pick.choice(["en", "fr", None, ""])) for i in range(120)]
    docs += docs[:5]  # repeated rows
    labels = [(i, pick.choice([0, 1, None]), pick.choice([0, 1, None])) for i in range(0, 200, 2)]
    spark.createDataFrame(docs, "doc_id bigint, text string, lang string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    first, marks, rows = {}, {i: (q == 1, t == 1) for i, q, t in labels}, []
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    for i, text, lang in docs:
        text = text or ""
        words = text.encode().split()
        failed = ["A" * (len(words) < 200), "B" * (100 * len(set(words)) < 50 * len(words)),
                  "C" * (100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text)), "D" * bool(set(text) & set("#$%&*|")), "E" * (first[text] < i)]
        rows.append((lang or "", "".join(failed), *marks.get(i, (False, False))))
    assert {f for r in rows for f in r[1]} == set("ABCDE")
    assert rows_of(queries.filter_interactions(spark, scratch)) == simulated(rows)


def test_copies_without_ids_and_empty_tables(spark):
    rows = [(None, "a"), (None, "a"), (2, "a"), (1, "a"), (1, "a"), (3, None), (4, ""), (5, "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = Counter(map(tuple, copies_of_earlier(docs, ["doc_id"], "copied").collect()))
    assert got == Counter([(None, False), (None, False), (2, True), (1, False), (1, False), (3, False), (4, True), (5, False)])
    assert filter_audit(docs.where("false"), {"A": F.lit(True)}, F.lit("x")).count() == 0
