"""Toxicity scores from a string-kernel support vector machine over words.

Two words are alike in so far as they share letters in the same order, gaps
allowed: every four letters of one that occur in the other count, less for
each letter in between.  So "id-iot", "idxiot" and "i d i o t" stay close to
"idiot".  A word of fewer than four letters is like itself only.  The machine compares words with a few landmarks only (Nystroem's
method), and a linear function of those comparisons is again one weight for
each four letters, so scoring a word costs a few table look-ups.

It learns from labelled sentences: a document's label holds for its sentences,
and a toxic sentence is as toxic as its worst word.  Those words are the ones
that toxic sentences have far more often than others; words that look most like
them but stand in clean documents are its counter-examples.
"""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.rows import map_texts, slices

#: Letters compared at once; longer words are read in overlapping stretches.
STRETCH, OVERLAP = 20, 10
#: Widest span of four letters, and what each letter in between leaves of their weight.
SPAN, GAP = 7, 0.7
CODES = 28
#: Letters of other scripts share this many further codes; fours with them share places in the table of weights.
OTHERS = 64
PLACES = (CODES - 1 + OTHERS) * (CODES ** 3 + CODES ** 2 + CODES + 1)
#: Figures and signs written for letters.
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "$": "s", "@": "a", "!": "i"}
#: Words whose values a task remembers; most others of a text are rare and won't come again soon.
REMEMBERED = 100_000
SENTENCE = re.compile(r"[.!?\n]+")
SPACED_OUT = re.compile(r"(?<!\w)\w(?:[\W_]{1,2}\w){3,}(?!\w)")


def _code(point: int) -> int:
    parts = unicodedata.normalize("NFD", LOOKALIKES.get(chr(point), chr(point)).lower())
    if "a" <= parts[0] <= "z":
        return ord(parts[0]) - 96
    if not parts[0].isalpha():
        return 0
    number = 0
    for part in parts:  # a Korean syllable has several letters
        if not unicodedata.combining(part):
            number = number * 31 + ord(part)
    return CODES - 1 + number % OTHERS


_LATIN = np.array([_code(p) for p in range(0x250)], np.uint8)


def codes(text: str) -> np.ndarray:
    """The characters as numbers, from 1 to 26 for a to z and higher ones for other letters, 0 for what is no letter; accents and case don't count."""
    points = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    found = _LATIN[np.minimum(points, 0x24F)]
    far = points >= 0x250
    if far.any():
        distinct, inverse = np.unique(points[far], return_inverse=True)
        found[far] = np.array([_code(int(p)) for p in distinct], np.uint8)[inverse]
    return found


def has_letters(word: str) -> bool:
    return bool(codes(word).any())


def stretches(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters (a column for each stretch), each stretch's length, and the word that it is of; the words' first ones come first.

    Words of one to three letters are filled up to four with 0.
    """
    letters = codes("".join(words))
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), int, len(words)))[letters > 0]
    letters = letters[letters > 0]
    sizes = np.bincount(owner, minlength=len(words))
    begins = np.r_[0, np.cumsum(sizes)[:-1]].astype(int)
    more = [(w, at) for w in np.flatnonzero(sizes > STRETCH).tolist() for at in range(STRETCH - OVERLAP, sizes[w] - OVERLAP, STRETCH - OVERLAP)]
    of = np.r_[np.arange(len(words)), [w for w, _ in more]].astype(int)
    shift = np.r_[np.zeros(len(words), int), [at for _, at in more]].astype(int)
    lengths = np.minimum(sizes[of] - shift, STRETCH)
    places = (begins[of] + shift) + np.arange(STRETCH)[:, None]
    inside = np.arange(STRETCH)[:, None] < lengths
    table = np.zeros((STRETCH, len(of)), np.int32)
    table[inside] = letters[places[inside]]
    return table, np.where(lengths > 0, np.maximum(lengths, 4), 0), of


def spans(size: int) -> list[tuple[int, int, int, int, float]]:
    """Places of four letters in a word of that size, and their weight."""
    return [(i, j, k, m, GAP ** (m - i - 3)) for i in range(size) for m in range(i + 3, min(size, i + SPAN))
            for j, k in combinations(range(i + 1, m), 2)]


_SPANS = spans(STRETCH)
#: By a stretch's length: what its weights come to, by which its sums are divided.
_NORM = np.array([max(1.0, sum(w * w for *_, w in spans(n)) ** 0.5) for n in range(STRETCH + 1)], np.float32)


def weigh(letters: np.ndarray, sizes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Each stretch's sum of ``weights``, by four letters, over all that it has in order."""
    order = np.argsort(-sizes, kind="stable")  # those with a k-th letter stand first
    letters, having = letters[:, order], len(sizes) - np.searchsorted(np.sort(sizes), np.arange(STRETCH), side="right")
    first, second, third = (letters * CODES ** p for p in (3, 2, 1))
    total = np.zeros(len(sizes), np.float32)
    for i, j, k, m, w in _SPANS:
        if n := having[m]:
            total[:n] += np.float32(w) * weights[first[i, :n] + second[j, :n] + third[k, :n] + letters[m, :n]]
    out = np.empty_like(total)
    out[order] = total
    return out / _NORM[sizes]


def profile(word: str) -> np.ndarray:
    """The word's own weights by four letters; of a long word, those of its first stretch."""
    letters, sizes, _ = stretches([word])
    out = np.zeros(PLACES, np.float32)
    for i, j, k, m, w in _SPANS:
        if m < sizes[0]:
            out[letters[[i, j, k, m], 0] @ [CODES ** 3, CODES ** 2, CODES, 1]] += w / _NORM[sizes[0]]
    return out


def compare(words: list[str], mark: str) -> np.ndarray:
    """How alike each word and the mark are."""
    letters, sizes, _ = stretches(words)
    return weigh(letters, sizes, profile(mark))[: len(words)]


def spread(words: list[str], most: int) -> list[str]:
    """Up to ``most`` of the words: the first, then again and again the one least like those taken."""
    taken, near = [words[0]], compare(words, words[0])
    while len(taken) < min(most, len(words)):
        taken.append(words[int(near.argmin())])
        near = np.maximum(near, compare(words, taken[-1]))
    return taken


@dataclass(frozen=True)
class Model:
    weights: np.ndarray  # by four letters
    bias: float
    middle: float  # the worst word's value from which a document counts as toxic
    scale: float

    def values(self, words: list[str]) -> np.ndarray:
        if not words:
            return np.zeros(0)
        letters, sizes, of = stretches(words)
        found, worst = weigh(letters, sizes, self.weights), np.full(len(words), -np.inf)
        np.maximum.at(worst, of, found)
        return worst + self.bias

    def probability(self, value: float) -> float:
        return float(1 / (1 + np.exp(-np.clip((value - self.middle) * self.scale, -30, 30))))


def units(text: str) -> set[str]:
    """The words of a text, and runs of single letters as one."""
    text = text.lower()
    return {*text.split(), *(m.group() for m in SPACED_OUT.finditer(text))}


def worst_words(model: Model):
    """A function from texts to the value of each one's worst word; that of a text without words is the model's bias."""
    seen: dict[str, float] = {}

    def read(texts: list[str | None]) -> list[float]:
        found = [units(t or "") for t in texts]
        if len(seen) > REMEMBERED:
            seen.clear()
        new = list(set().union(*found) - seen.keys())
        seen.update(zip(new, model.values(new).tolist()))
        return [max(map(seen.__getitem__, f), default=model.bias) for f in found]

    return read


def train_machine(toxic: list[str], clean: list[str], landmarks: int) -> tuple[np.ndarray, float]:
    """Weights by four letters and the bias of a squared-hinge machine on landmark comparisons."""
    words, marks = [*toxic, *clean], [*spread(toxic, 3 * landmarks // 4), *clean[: landmarks // 4]]
    values, vectors = np.linalg.eigh(np.stack([compare(marks, m) for m in marks]))
    usable = values > 1e-4 * values.max()
    back = vectors[:, usable] / np.sqrt(values[usable])
    features = np.c_[np.stack([compare(words, m) for m in marks], 1) @ back, np.ones(len(words))]
    label = np.r_[np.ones(len(toxic)), -np.ones(len(clean))]
    cost = np.where(label > 0, 1 / len(toxic), 1 / len(clean))
    w = np.zeros(features.shape[1])
    for _ in range(50):  # Newton steps: least squares over the examples inside the margin
        inside = label * (features @ w) < 1
        a = features[inside] * cost[inside, None]
        new = np.linalg.solve(a.T @ features[inside] + 1e-4 * np.eye(len(w)), a.T @ label[inside])
        if np.allclose(new, w, atol=1e-6):
            break
        w = w + 0.7 * (new - w)
    return sum(np.float32(share) * profile(m) for share, m in zip(back @ w[:-1], marks)), float(w[-1])


def fit(labelled: DataFrame, most_documents: int = 20_000, most_words: int = 20_000, landmarks: int = 128) -> Model | None:
    """A model of documents with ``text`` and ``toxic`` (0 or 1); None if too few are toxic to tell their words.

    It is fitted on a sample of about ``most_documents``, chosen by a hash of id
    and text, and on at most ``most_words`` clean words.
    """
    labelled = labelled.where("text is not null and toxic is not null").select("doc_id", "text", "toxic")
    n = labelled.count()
    sample = labelled.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_003)) < 1_000_003 * most_documents / max(1, n)).checkpoint()

    def contexts(batches):
        """Each word of a sentence with the word before it and the sentence's label."""
        for part in slices(batches):
            rows = set()
            for text, toxic in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                for sentence in SENTENCE.split(text.lower()):
                    words = sentence.split()
                    rows.update(zip(words, ["", *words], repeat(toxic)))
                    rows.update((m.group(), "", toxic) for m in SPACED_OUT.finditer(sentence))
            columns = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, (pa.string(), pa.string(), pa.int32()))],
                                             names=["word", "before", "toxic"])

    # Near copies of one toxic document would make all its words look toxic: each word counts once after each other word.
    counts = (sample.select("text", F.col("toxic").cast("int")).mapInArrow(contexts, "word string, before string, toxic int").distinct()
              .groupBy("word").agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))).checkpoint()
    share = counts.agg(F.sum("bad") / F.sum("n")).first()[0]
    if not share or share == 1:
        return None
    # Twice the log-likelihood ratio of a word's share in toxic sentences against that of all.
    good = F.col("n") - F.col("bad")
    part = lambda x, expected: F.when(x > 0, x * F.log(x / (F.col("n") * expected))).otherwise(0.0)
    lift = 2 * (part(F.col("bad"), F.lit(share)) + part(good, F.lit(1 - share)))
    suspects = counts.where((F.col("bad") > 0.8 * F.col("n")) & (lift > 25)).orderBy(F.desc("bad"), "word").limit(most_words)
    toxic = [r.word for r in suspects.collect() if has_letters(r.word)]
    if not toxic:
        return None
    first = Model(reduce(np.maximum, map(profile, spread(toxic, landmarks))), 0.0, 0.0, 1.0)
    sent = sample.sparkSession.sparkContext.broadcast(first)

    def resemble(batches):
        for batch in batches:
            found = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sent.value.values(found).astype(float))], names=["word", "near"])

    clean = counts.where(F.col("bad") <= F.col("n") * F.greatest(F.lit(0.5), F.lit(share))).select("word")
    nearest = clean.mapInArrow(resemble, "word string, near double").orderBy(F.desc("near"), "word").limit(most_words // 2).collect()
    others = clean.orderBy(F.xxhash64("word"), "word").limit(most_words // 2).collect()
    clean_words = list(dict.fromkeys(r.word for pair in zip(others, nearest) for r in pair if has_letters(r.word))) or ["the"]
    weights, bias = train_machine(toxic, clean_words, landmarks)
    return calibrate(sample, Model(weights, bias, 0.0, 1.0))


def calibrate(sample: DataFrame, model: Model) -> Model:
    """Sets the middle where it parts the sample's documents with the fewest errors, half-way between neighbours."""
    sent = sample.sparkSession.sparkContext.broadcast(model)

    def start():
        read = worst_words(sent.value)
        return lambda texts: [(v,) for v in read(texts)]

    rows = map_texts(sample, start, "value double", ("toxic",), many=True).collect()  # numbers of a bounded sample
    value, toxic = (np.array(x, float) for x in zip(*((r.value, r.toxic) for r in rows)))
    order = np.argsort(value)
    value, toxic = value[order], toxic[order]
    errors = np.r_[0, np.cumsum(toxic)] + np.r_[np.cumsum((1 - toxic)[::-1])[::-1], 0]
    edges = np.r_[value[0] - 1, (value[1:] + value[:-1]) / 2, value[-1] + 1]
    apart = np.r_[0, np.diff(value), 0]
    best = min(range(len(errors)), key=lambda i: (errors[i], -apart[i]))
    return Model(model.weights, model.bias, float(edges[best]), 6.0)


def toxicity(docs: DataFrame, model: Model | None, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per document ``score``, from 0 to 1, and ``predicted``, 1 from 0.5 on.

    Empty and null texts get the score of a text without a known word; without
    a model all scores are 0.  ``keep`` lists the columns to pass on.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        if sent.value is None:
            return lambda texts: [(0.0, 0)] * len(texts)
        read = worst_words(sent.value)
        return lambda texts: [(p, int(p >= 0.5)) for p in map(sent.value.probability, read(texts))]

    return map_texts(docs, start, "score double, predicted int", keep, many=True)
