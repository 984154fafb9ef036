"""Language identification: known words first, shorter and shorter letter runs for the rest.

A word of the model is scored by its log frequency in each language.  A word
that the model lacks is scored by its longest letter runs (n-grams) that the
model has, from five letters down to one.  The text goes to the language with
the largest sum.
"""

from __future__ import annotations

import re
from collections import Counter
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.rows import map_texts, slices
from ledgerloom.llm.words import rolling

LETTERS = re.compile(r"[^\W\d_]+")
#: Longest n-gram; words are marked at both ends, so "^th" is one of three.
LONGEST = 5


def words(text: str) -> list[str]:
    return LETTERS.findall(text.lower())


def grams(word: str, n: int) -> list[str]:
    marked = f"^{word}$"
    return [marked[i:i + n] for i in range(len(marked) - n + 1)]


def points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "replace"), "<u4").astype(np.uint64)


def language_counts(docs: DataFrame, per_language: int) -> DataFrame:
    """(lang, size, gram, n): counts of words (size 0) and n-grams over a sample of the labelled documents.

    The sample takes about ``per_language`` documents of each language, by a
    hash of id and text; all of them if there are fewer.
    """
    sizes = {r.lang: r.n for r in docs.groupBy("lang").agg(F.count("*").alias("n")).collect()}  # one row a language
    if not sizes:
        share = F.lit(1.0)
    else:
        share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, per_language / n)])[F.col("lang")]
    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) < share * 1_000_003)

    def run(batches):
        seen = {}

        def rows():
            flat = [(lang, size, gram, n) for (lang, size), c in seen.items() for gram, n in c.items()]
            seen.clear()
            kinds = (pa.string(), pa.int32(), pa.string(), pa.int64())
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in flat], k) for i, k in enumerate(kinds)],
                                              names=["lang", "size", "gram", "n"])

        for part in slices(batches):
            for lang, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                tables = [seen.setdefault((lang, size), Counter()) for size in range(LONGEST + 1)]
                for word, n in Counter(words(text)).items():
                    tables[0][word] += n
                    for size in range(1, LONGEST + 1):
                        for gram in grams(word, size):
                            tables[size][gram] += n
                if sum(map(len, seen.values())) > 300_000:
                    yield rows()
        yield rows()

    return (sample.select("lang", "text").mapInArrow(run, "lang string, size int, gram string, n bigint")
            .groupBy("lang", "size", "gram").agg(F.sum("n").alias("n")))


class Model:
    """Log frequencies by language of the words and n-grams that are common in at least one."""

    def __init__(self, counts: list[tuple[str, int, str, int]], totals: dict[tuple[str, int], int]):
        self.languages = sorted({lang for lang, _ in totals})
        place = {lang: i for i, lang in enumerate(self.languages)}
        total = np.ones((LONGEST + 1, len(place)))
        for (lang, size), n in totals.items():
            total[size, place[lang]] = n
        tables: list[dict[str, np.ndarray]] = [{} for _ in range(LONGEST + 1)]
        for lang, size, gram, n in counts:
            tables[size].setdefault(gram, np.zeros(len(place)))[place[lang]] = n
        logs = [np.log((np.array([*t.values()]).reshape(len(t), len(place)) + 0.5) / (n + 1)).astype(np.float32)
                for t, n in zip(tables, total)]
        self.known = dict(zip(tables[0], logs[0]))
        #: By n: the n-grams' hashes in order, and their log frequencies.
        self.grams = {}
        for size in range(1, LONGEST + 1):
            hashes = rolling(points("".join(tables[size])), size)[::size]
            order = np.argsort(hashes)
            self.grams[size] = hashes[order], logs[size][order]

    def scores(self, words: list[str]) -> np.ndarray:
        """Each word's log frequency in each language, or the mean of its longest known n-grams'."""
        out, unseen = np.zeros((len(words), len(self.languages)), np.float32), []
        for i, word in enumerate(words):
            if (found := self.known.get(word)) is None:
                unseen.append(i)
            else:
                out[i] = found
        letters = points("".join([f"^{words[i]}$" for i in unseen]))
        owner = np.repeat(unseen, [len(words[i]) + 2 for i in unseen]).astype(int)
        for size in range(LONGEST, 0, -1):
            keys, logs = self.grams[size]
            if len(letters) < size or not len(keys):
                continue
            begins = np.flatnonzero(owner[: len(owner) - size + 1] == owner[size - 1:])
            hashes = rolling(letters, size)[begins]
            at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
            hit = keys[at] == hashes
            if not hit.any():
                continue
            found, first, times = np.unique(owner[begins[hit]], return_index=True, return_counts=True)
            out[found] = np.add.reduceat(logs[at[hit]], first) / times[:, None]
            left = ~np.isin(owner, found)
            letters, owner = letters[left], owner[left]
        return out


def fit(docs: DataFrame, per_language: int = 300, least_share: float = 1 / 20_000) -> Model:
    """The model of documents with ``text`` and ``lang``; those without a ``lang`` are left out.

    It keeps the words and the n-grams of each length that make up at least
    ``least_share`` of a language's, so at most 1 / ``least_share`` of each, however
    large the corpus.  ``per_language`` bounds the sample it is fitted on.
    """
    counts = language_counts(docs.where("lang is not null and text is not null").select("doc_id", "lang", "text"),
                             per_language).persist()
    totals = {(r["lang"], r["size"]): r["n"] for r in counts.groupBy("lang", "size").agg(F.sum("n").alias("n")).collect()}
    limits = F.create_map(*[F.lit(x) for (lang, size), n in totals.items() for x in (f"{size} {lang}", n * least_share)]) if totals else None
    common = [] if limits is None else counts.where(F.col("n") >= limits[F.concat_ws(" ", "size", "lang")]).collect()
    counts.unpersist()
    return Model([tuple(r) for r in common], totals)


def identify(docs: DataFrame, model: Model, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per document ``lang_pred`` and ``score``, the best language's share of the likelihood.

    Texts without letters, null ones among them, are ``und`` with score 0, as all
    are if the model has no language.  Equal scores go to the language that
    sorts first.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        model, places = sent.value, {}
        width = len(model.languages)
        table = np.zeros((0, width + 1), np.float32)  # by token: its words' scores, and how many words it has

        def scored(tokens):
            parts = [[t] if t.isalpha() else words(t) for t in tokens]
            sizes = np.fromiter(map(len, parts), np.int64, len(parts))
            rows = np.zeros((len(parts), width + 1), np.float32)
            np.add.at(rows[:, :width], np.repeat(np.arange(len(parts)), sizes), model.scores([*chain.from_iterable(parts)]))
            rows[:, width] = sizes
            return rows

        def one(tokens):
            total = table[np.fromiter(map(places.__getitem__, tokens), np.int64, len(tokens))].sum(0, dtype=np.float64)
            if not total[width] or not width:
                return "und", 0.0
            odds = np.exp(total[:width] - total[:width].max())
            best = int(odds.argmax())
            return model.languages[best], float(odds[best] / odds.sum())

        def read(texts):
            nonlocal table
            found = [t.lower().split() if t else [] for t in texts]
            if table.size > 4_000_000:
                places.clear()
                table = table[:0]
            new = [*set().union(*found) - places.keys()]
            places.update(zip(new, range(len(places), len(places) + len(new))))
            table = np.concatenate([table, scored(new)])
            return [one(f) for f in found]

        return read

    return map_texts(docs, start, "lang_pred string, score double", keep, many=True)
