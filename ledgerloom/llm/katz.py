"""Scoring texts with a Katz backoff n-gram model learnt from the corpus itself.

Counts of all runs of up to ``order`` words of the training documents are kept
in tables that are partitioned by key range (see ``exchange``).  The probability
of a word after others is looked up recursively: a run that training has seen
gets its Good-Turing discounted count over the count of the words before its
last; any other falls back to the probability after one word less, times the
backoff weight of the words before, which spreads exactly the mass that the
discounts left.  A word alone has (count + 1) / (N + V + 1), where one word of
all that training lacks is reckoned with.

Words: ASCII letters lower-cased, anything but ASCII white space.  Every
text ends in one end token and starts after a start mark that isn't a token;
no run reaches back beyond that mark.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.llm.exchange import answers, chunked, joined, requests, squeezed, within_bucket
from ledgerloom.llm.rows import fields_of, settled
from ledgerloom.llm.words import lowered_words, rolling, word_hashes

#: Counts up to this one are discounted by Good-Turing's estimate.
RELIABLE = 5
#: Discounted counts are multiples of 1 / STEPS.  Sums of them are whole numbers of steps, so they are exact however large.
STEPS = 1 << 16
#: Over all words seen after some: what the discounts left, in steps, and what these words have after one word less,
#: in steps of a discounted count; alone, their counts, each plus one.
SUMS = np.dtype([("left", "<u8"), ("seen", "<u8")])
#: How often the words before a token were seen, and what all words have together after one word less.
FALLEN = np.dtype([("before", "<f8"), ("whole", "<f8")])
#: Stand for the start mark and the end token; no word has a space.
START, END = word_hashes([b"start of text", b"end of text"])
MESSAGE = "kind string, bucket int, chunk int, keys binary, counts binary, more binary, totals array<double>"
_MESSAGE = pa.schema([("kind", pa.string()), ("bucket", pa.int32()), ("chunk", pa.int32()), ("keys", pa.binary()),
                      ("counts", pa.binary()), ("more", pa.binary()), ("totals", pa.list_(pa.float64()))])


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct keys, a place of each, and each place's number among them; any of the places, so the sort needn't be stable."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.r_[True, ordered[1:] != ordered[:-1]][:len(keys)]
    inverse = np.empty(len(keys), np.int64)
    inverse[order] = np.cumsum(new) - 1
    return ordered[new], order[new], inverse


class Grams:
    """The runs of one length in a chunk, each at its last token."""

    def __init__(self, marked: np.ndarray, place: np.ndarray, behind: np.ndarray, length: int):
        self.at = np.flatnonzero(behind >= length - 1)
        begins = place[self.at] - length + 1
        self.keys, self.first, self.inverse = _distinct(_runs(marked, length)[begins])
        self.context = _runs(marked, length - 1)[begins] if length > 1 else None

    def spread(self, values: np.ndarray, tokens: int) -> np.ndarray:
        """The runs' values at all tokens, 0 where none of this length ends."""
        out = np.zeros(tokens, values.dtype)
        out[self.at] = values[self.inverse]
        return out


def _runs(marked: np.ndarray, length: int) -> np.ndarray:
    return rolling(marked, length) if length > 1 else marked


def _short(keys: np.ndarray, buckets: int) -> np.ndarray:
    """56 bits tell the keys of a bucket apart."""
    return within_bucket(keys, buckets) >> np.uint64(8)


class Chunk:
    """The tokens of some documents, laid end to end, and their runs of some lengths."""

    def __init__(self, table: pa.Table, lengths: Iterable[int]):
        texts = [word_hashes(lowered_words(t)) for t in table.column("text").to_pylist()]
        sizes = np.array([len(t) + 1 for t in texts])
        self.ends = np.cumsum(sizes)
        self.starts = self.ends - sizes
        self.size = int(self.ends[-1])
        self.training = np.repeat(np.array(table.column("training").to_pylist(), bool), sizes)
        marked = np.concatenate([np.r_[START, t, END] for t in texts])
        behind = np.arange(self.size) - np.repeat(self.starts, sizes) + 1  # words before each token, with the start mark
        place = np.arange(self.size) + np.repeat(np.arange(len(texts)), sizes) + 1
        self.grams = {n: Grams(marked, place, behind, n) for n in lengths}

    def count_requests(self, chunk: int, buckets: int) -> list[dict]:
        """Each run's count in training, doubled; one more if other documents have it too."""
        def counts(g: Grams) -> np.ndarray:
            learnt = np.bincount(g.inverse, self.training[g.at], len(g.keys)).astype("<u4")
            return 2 * learnt + (np.bincount(g.inverse, minlength=len(g.keys)) > learnt).astype("<u4")

        return [r for n, g in self.grams.items() for r in requests(
            f"count {n}", chunk, g.keys, buckets, ask_all=True, keys=_short(g.keys, buckets), counts=counts(g))]


class Level:
    """What a chunk needs of the counts of all chunks, for runs of one length."""

    def __init__(self, chunk: Chunk, found: pa.Table, length: int, below: Level | None):
        kind, self.grams, self.kind = f"count {length}", chunk.grams[length], f"weight {length}"
        totals = {b: t for k, b, t in zip(*(found.column(c).to_pylist() for c in ("kind", "bucket", "totals"))) if k == kind}
        times = np.sum(list(totals.values()), axis=0)
        self.counts = answers(found, kind, "counts", "<u4")
        self.count = self.grams.spread(self.counts, chunk.size)
        more = answers(found, kind, "more", "u1")
        #: Runs that documents outside training have.  Only these fall back, so the weights of no others are asked for.
        self.outside = self.grams.spread(more & 2 > 0, chunk.size)
        if below is None:
            self.n, vocabulary = times[-2:]
            # What all words have together, and what each has of it.
            self.whole, self.part = np.full(chunk.size, self.n + vocabulary + 1), self.count + 1.0
            self.chance = self.part / self.whole
            return
        # The words before a token are the run that ends one token earlier; the start mark was there once for each end.
        self.before = np.r_[np.uint32(0), below.count[:-1]]
        self.before[chunk.starts] = below.count[chunk.ends - 1] if length == 2 else 0
        self.below, self.star = below, discounted(times[:-2])
        self.whole, self.part = self.before * float(STEPS), self.star(self.count) * STEPS
        # Runs that this chunk, of all that have them, is to add to the sums of the words before their last, if these are asked for.
        wanted = np.r_[True, below.outside[:-1]]
        wanted[chunk.starts] = True
        self.owned = (more & 1 > 0) & wanted[self.grams.at[self.grams.first]]
        context = np.zeros(chunk.size, np.uint64)
        context[self.grams.at] = self.grams.context
        self.context = context
        #: Tokens that fall back to the chance after one word less; the distinct words before them, and which of these each has.
        self.back = np.flatnonzero((self.count == 0) & (self.before > 0))
        self.asked, self.place, self.context_of = _distinct(context[self.back])

    def weight_requests(self, chunk: int, buckets: int) -> list[dict]:
        own = self.grams.at[self.grams.first[self.owned]]
        counts = self.counts[self.owned]
        contexts, inverse = np.unique(self.context[own], return_inverse=True)
        sums = summed(inverse, len(contexts), (counts - self.star(counts)) * STEPS, self.below.part[own])
        return [*requests(self.kind, chunk, contexts, buckets, keys=_short(contexts, buckets), counts=sums),
                *({**r, "more": b"?"} for r in requests(self.kind, chunk, self.asked, buckets, keys=_short(self.asked, buckets),
                                                        counts=np.zeros(len(self.asked), SUMS)))]

    def chances(self, shorter: np.ndarray) -> np.ndarray:
        """Each token's probability, from that after one word less, but for the backoff weights."""
        return np.where(self.count > 0, self.part / np.maximum(self.whole, 1), shorter)

    def fallen(self, chunk: int, ends: np.ndarray) -> dict:
        """A row with the document and the words before of each token that falls back, and what their weights need."""
        at = self.back[self.place]
        needed = np.zeros(len(at), FALLEN)
        needed["before"], needed["whole"] = self.before[at], self.below.whole[at]
        return {"kind": self.kind.replace("weight", "fallen"), "bucket": chunk, "chunk": chunk, "more": squeezed(needed),
                "keys": squeezed(np.searchsorted(ends, self.back, "right").astype("<u4")), "counts": squeezed(self.context_of.astype("<u4"))}


def _levels(chunk: Chunk, found: pa.Table) -> list[Level]:
    levels = [Level(chunk, found, 1, None)]
    for length in range(2, len(chunk.grams) + 1):
        levels.append(Level(chunk, found, length, levels[-1]))
    return levels


def _stepped(values):
    return np.round(values * STEPS) / STEPS


def discounted(times: np.ndarray):
    """The discounted count of a run seen r times, from how many of its length were seen 1, 2, ... times.

    Counts above ``RELIABLE`` lose as much as that one does, so that some
    mass is always left to runs not seen.  Where too few were seen for
    Good-Turing's estimate, all counts lose the same share of one.
    """
    r = np.arange(1, RELIABLE + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        beyond = (RELIABLE + 1) * times[RELIABLE] / times[0]
        stars = _stepped(r * ((r + 1) * times[1:] / (r * times[:-1]) - beyond) / (1 - beyond))
    if not (np.isfinite(stars).all() and (stars > 0).all() and (stars < r).all()):
        share = times[0] / (times[0] + 2 * times[1]) if times[0] and times[1] else 0.5
        stars = r - np.clip(_stepped(share), 1 / STEPS, 1 - 1 / STEPS)
    loss = RELIABLE - stars[-1]
    return lambda counts: np.where(counts <= RELIABLE, np.r_[0, stars][np.minimum(counts, RELIABLE)], counts - loss)


def summed(group: np.ndarray, groups: int, left: np.ndarray, seen: np.ndarray) -> np.ndarray:
    """``SUMS`` of each group."""
    out = np.zeros(groups, SUMS)
    out["left"], out["seen"] = (np.bincount(group, v, groups) for v in (left, seen))
    return out


def backoff_weight(sums: np.ndarray, count: np.ndarray, whole: np.ndarray | float) -> np.ndarray:
    """The share of the ``count`` that the discounts left, over the share of ``whole`` that words not seen there have after one word less."""
    return sums["left"] / (STEPS * count.astype(float)) * (whole / (whole - sums["seen"]))


def _counted(rows: pa.Table) -> pa.Table:
    """Each chunk's keys with their counts over all chunks, and the bucket's totals."""
    kind = rows.column("kind")[0].as_py()
    keys, edges = joined(rows, "keys", "<u8")
    sent, _ = joined(rows, "counts", "<u4")
    distinct, first, inverse = _distinct(keys)
    total = np.bincount(inverse, sent >> 1, len(distinct)).astype("<u4")
    outside = np.bincount(inverse, sent & 1, len(distinct)) > 0
    # The lowest bit: this chunk is to add the run to sums; the next: documents outside training have it.
    told, more = total[inverse], 2 * outside[inverse].astype("u1")
    more[first[total > 0]] += 1
    # How many were seen 1, 2, ... times; then the sum of all counts, and how many were seen at all.
    times = np.bincount(np.minimum(total, RELIABLE + 2), minlength=RELIABLE + 3)[1:RELIABLE + 2]
    totals = [*times.astype(float).tolist(), float(total.sum()), float((total > 0).sum())]
    return pa.Table.from_pylist(
        [{"kind": kind, "bucket": b, "chunk": c, "counts": squeezed(told[lo:hi]), "more": squeezed(more[lo:hi]), "totals": totals}
         for c, b, lo, hi in zip(rows.column("chunk").to_pylist(), rows.column("bucket").to_pylist(), edges.tolist(), edges[1:].tolist())],
        _MESSAGE)


def _weighed(rows: pa.Table) -> pa.Table:
    """For each run that chunks ask for, the sums over all words seen after it; other rows as they are."""
    if not rows.column("kind")[0].as_py().startswith("weight"):
        return rows
    keys, edges = joined(rows, "keys", "<u8")
    sums, _ = joined(rows, "counts", SUMS)
    distinct, inverse = np.unique(keys, return_inverse=True)
    total = summed(inverse, len(distinct), sums["left"], sums["seen"])[inverse]
    asks = [m == b"?" for m in rows.column("more").to_pylist()]
    return pa.Table.from_pylist(
        [{"kind": rows.column("kind")[0].as_py(), "bucket": b, "chunk": c, "counts": squeezed(total[lo:hi])}
         for c, b, lo, hi, ask in zip(rows.column("chunk").to_pylist(), rows.column("bucket").to_pylist(), edges.tolist(),
                                      edges[1:].tolist(), asks) if ask], _MESSAGE)


def katz_scores(docs: DataFrame, training: Column, order: int = 3) -> DataFrame:
    """Per document the log10 probability of its text (``score``), learnt from those where ``training`` is true.

    A word's probability depends on the ``order`` - 1 words before it.
    Also ``n_tokens`` (with the end), ``n_known`` (tokens that training has),
    ``train_tokens`` and ``base_score``, the log10 probability by words alone.  A null
    text is empty: its end token is scored.  A null ``training`` is false.
    Repeated rows count, and are scored, each.
    """
    if order < 2:
        raise ValueError("order must be 2 or more")
    docs, chunks = chunked(docs.select("doc_id", "text", training.alias("training")), "doc_id", "text", "training")
    schema = T.StructType([docs.schema["doc_id"], *fields_of(
        "n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")])
    made = to_arrow_schema(schema)

    def counted(*lengths: int) -> DataFrame:
        def ask(table):
            return pa.Table.from_pylist(Chunk(table, lengths).count_requests(table.column("chunk")[0].as_py(), chunks), _MESSAGE)

        return settled(texts.applyInArrow(ask, MESSAGE).groupBy("kind", "bucket").applyInArrow(_counted, MESSAGE))

    def ask_weights(table, found):
        if not table.num_rows:
            return _MESSAGE.empty_table()
        number = table.column("chunk")[0].as_py()
        chunk = Chunk(table, range(1, order + 1))
        words, *longer = _levels(chunk, found)
        chance = words.chance
        for level in longer:
            chance = level.chances(chance)
        add = lambda values: np.add.reduceat(values, chunk.starts)
        scores = pa.Table.from_arrays(
            [table.column("doc_id"), pa.array(np.diff(np.r_[0, chunk.ends])), pa.array(add((words.count > 0).astype(np.int64))),
             pa.array(np.full(len(chunk.ends), int(words.n))), pa.array(add(np.log10(words.chance))), pa.array(add(np.log10(chance)))], schema=made)
        with pa.BufferOutputStream() as out:
            with pa.ipc.new_stream(out, made) as stream:
                stream.write_table(scores)
            kept = {"kind": "scores", "bucket": number, "chunk": number, "more": out.getvalue().to_pybytes()}
        return pa.Table.from_pylist([kept, *(r for level in longer for r in (
            level.fallen(number, chunk.ends), *level.weight_requests(number, chunks)))], _MESSAGE)

    def score(found):
        """The documents' scores, with the weights of the words after which tokens fell back."""
        kept = found.column("more")[found.column("kind").to_pylist().index("scores")].as_py()
        scores = pa.ipc.open_stream(kept).read_all()
        total = scores.column("score").to_numpy()
        for length in range(2, order + 1):
            document, context = (answers(found, f"fallen {length}", c, "<u4") for c in ("keys", "counts"))
            needed = answers(found, f"fallen {length}", "more", FALLEN)
            weights = backoff_weight(answers(found, f"weight {length}", "counts", SUMS), needed["before"], needed["whole"])
            total = total + np.bincount(document, np.log10(weights)[context], len(total))
        return scores.set_column(made.get_field_index("score"), made.field("score"), pa.array(total))

    texts = docs.groupBy("chunk")
    # Keys of long runs take more room than the texts, so they are counted by length, and only the counts stay.
    counts = counted(1, 2)
    for length in range(3, order + 1):
        counts = counts.unionByName(counted(length))
    weights = texts.cogroup(counts.groupBy("chunk")).applyInArrow(ask_weights, MESSAGE).groupBy("kind", "bucket").applyInArrow(_weighed, MESSAGE)
    return weights.groupBy("chunk").applyInArrow(score, schema)
