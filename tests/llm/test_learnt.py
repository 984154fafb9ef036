"""Operators that learn: accuracy on documents they haven't seen, and rows that say little."""

import os
import random
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import language_id, toxicity
from ledgerloom.llm.chat_format import fit, format_chats
from ledgerloom.llm.quartile_digest import digest, digests, likeness

ODD = [(None, None), (1, ""), (1, "12 !?"), (2, "漢字")]


@pytest.fixture(scope="module")
def documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))


def test_languages_of_unseen_documents(spark, documents):
    model = language_id.fit(documents.where("doc_id % 3 <> 0"))
    found = language_id.identify(documents.where("doc_id % 3 = 0"), model, ("lang",))
    assert found.where("lang = lang_pred").count() > 0.97 * found.where("lang is not null").count()
    odd = language_id.identify(spark.createDataFrame(ODD, "doc_id bigint, text string"), model).collect()
    assert [r.lang_pred for r in odd[:3]] == ["und"] * 3 and all(0 <= r.score <= 1 for r in odd)
    assert language_id.identify(documents.limit(1), language_id.fit(documents.limit(0))).first().lang_pred == "und"


def test_toxicity_remembers_few_words():
    read = toxicity.worst_words(toxicity.Model(np.zeros(toxicity.PLACES, np.float32), 0.0, 0.0, 1.0))
    tracemalloc.start()
    for n in range(0, 400_000, 10_000):
        read([" ".join(f"word{i}" for i in range(n, n + 10_000))])
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert held < 30_000_000


def test_toxicity_tolerates_gaps(spark):
    # Made-up sentences: harmless words, and an insult in every fifth.
    pick = random.Random(2)
    words = [a + b for a in "river stone walk bright morn window garden letter".split() for b in ("", "ing", "er", "s", "ly")]
    line = lambda: " ".join(pick.choices(words, k=6))
    rows = [(i, f"{line()} {'idiot' if i % 5 == 0 else ''} {line()}. {line()}.", int(i % 5 == 0)) for i in range(500)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    tests = [(1, "you id-iot there"), (2, "such an idxiot"), (3, "i d i o t you are"), (4, "quiet river walking"), (5, None), (6, "")]
    found = {r.doc_id: r for r in toxicity.toxicity(spark.createDataFrame(tests, "doc_id bigint, text string"), model).collect()}
    assert [found[i].predicted for i in range(1, 7)] == [1, 1, 1, 0, 0, 0]
    assert toxicity.toxicity(spark.createDataFrame(tests, "doc_id bigint, text string"), None).where("score <> 0").count() == 0


@pytest.mark.parametrize("insult, letters", [("дурак", "абвгдежзиклмнопрстуф"), ("바보멍청이", "가나다라마바사아자차카타파하강산물꽃"), ("git", "abcdefgilmnoprstu")])
def test_toxicity_of_other_scripts_and_short_words(spark, insult, letters):
    # Made-up sentences: random words as long as the insult that stands in every fifth.
    pick = random.Random(4)
    words = ["".join(pick.choices(letters, k=len(insult))) for _ in range(40)]
    line = lambda: " ".join(pick.choices(words, k=6))
    rows = [(i, f"{line()} {insult if i % 5 == 0 else ''} {line()}. {line()}.", int(i % 5 == 0)) for i in range(500)]
    model = toxicity.fit(spark.createDataFrame(rows, "doc_id bigint, text string, toxic int"))
    tests = spark.createDataFrame([(1, f"{line()} {insult}"), (2, line()), (3, " ".join(words))], "doc_id bigint, text string")
    assert {r.doc_id: r.predicted for r in toxicity.toxicity(tests, model).collect()} == {1: 1, 2: 0, 3: 0}


def test_chat_roles_are_recovered(spark):
    # Made-up chats with two ways to mark speakers; the last has a turn that runs over several lines.
    turns = lambda a, b: [("user", f"{a}hello?"), ("assistant", f"{b}good day\nand more"), ("user", f"{a}thanks"), ("assistant", f"{b}bye")]
    known = [(i, turns(*(("User: ", "Bot: ") if i % 2 else ("Q: ", "A: ")))) for i in range(40)]
    model = fit(spark.createDataFrame(known, "id bigint, turns array<struct<role:string,text:string>>"))
    rows = [(1, "User: what now?\nBot: wait\nfor it"), (2, None), (3, "")]
    found = {r.id: r for r in format_chats(spark.createDataFrame(rows, "id bigint, text string"), model, ("id",)).collect()}
    assert found[1].chat == "<|user|>\nwhat now?<|end|>\n<|assistant|>\nwait\nfor it<|end|>\n"
    assert found[2].n_turns == 0 and found[3].n_turns <= 1


def test_digests_tell_edits_from_other_texts(spark, documents):
    docs = documents.where("length(text) > 400").withColumn("text", F.expr("substring(text, 1, length(text) * 4 div 5)"))
    edited = digests(docs).withColumnRenamed("fingerprint", "cut").join(digests(documents), "doc_id")
    assert edited.select(F.avg(likeness("cut", "fingerprint"))).first()[0] > 0.6
    assert digest(None) == digest("") and set(digest("")) == {"0"}
    assert digests(spark.createDataFrame(ODD, "doc_id bigint, text string")).count() == 4
