"""Removing passages that an earlier document already has.

A run of ``width`` words holds one whole block of ``(width + 1) // 2`` words
wherever the text's blocks are laid end to end.  So every document is indexed
by its non-overlapping blocks only, and every rolling window of a block's
length is looked up there.  Where another document's block is found, the hit is
extended: all windows of ``width`` words around it are looked up in turn, with
the smallest ``doc_id`` that has each.  Windows that touch or overlap make up the
maximal repeats, and their words go.

Words are compared by hashes.  The lookup of blocks may let some through that
no other document has; the second one compares 64 bits.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.llm.exchange import chunked, joined, requests, within_bucket
from ledgerloom.llm.rows import fields_of, slices
from ledgerloom.llm.words import rolling, spaced_words, without_words, word_hashes

MESSAGE = "kind string, bucket int, chunk int, keys binary, docs binary"
_MESSAGE = pa.schema([("kind", pa.string()), ("bucket", pa.int32()), ("chunk", pa.int32()), ("keys", pa.binary()), ("docs", pa.binary())])
#: The two lowest bits of a block key say: it starts a block; several documents of the chunk have it.
BLOCK, SEVERAL = np.uint32(1), np.uint32(2)


class Chunk:
    """The word hashes of some documents, laid end to end, and their rolling block windows in sorted order."""

    def __init__(self, table: pa.Table, width: int):
        self.width, self.block = width, (width + 1) // 2
        ids = table.column("doc_id").to_pylist()
        # The words themselves take many times as much memory as their hashes, so only one document's are held at a time.
        hashes = [word_hashes(spaced_words(t.as_py())) for t in table.column("text")]
        # Without an id a document is neither earlier nor later than another.
        self.able = [i for i, w in enumerate(hashes) if len(w) >= width and ids[i] is not None]
        self.ids = np.array([ids[i] for i in self.able], np.int64)
        self.hashes = [hashes[i] for i in self.able]
        self.sizes = np.array([len(h) - self.block + 1 for h in self.hashes], int)
        keys = np.empty(self.sizes.sum(), np.uint64)
        for hashes, end, n in zip(self.hashes, np.cumsum(self.sizes).tolist(), self.sizes.tolist()):
            keys[end - n:end] = rolling(hashes, self.block)
        self.order = np.argsort(keys).astype(np.uint32)  # places in a chunk fit 32 bits
        keys = keys[self.order]
        new = np.ones(len(keys), bool)
        np.not_equal(keys[1:], keys[:-1], out=new[1:])
        self.starts = np.flatnonzero(new).astype(np.uint32)
        self.keys = keys[new]

    def block_requests(self, chunk: int, buckets: int) -> list[dict]:
        if not len(self.keys):
            return []
        doc = np.repeat(np.arange(len(self.sizes), dtype=np.uint32), self.sizes)[self.order]
        several = np.minimum.reduceat(doc, self.starts) != np.maximum.reduceat(doc, self.starts)
        del doc
        begins = np.concatenate([np.arange(n) % self.block == 0 for n in self.sizes.tolist()])[self.order]
        begins = np.logical_or.reduceat(begins, self.starts)
        short = (within_bucket(self.keys, buckets) >> np.uint64(32)).astype(np.uint32) & ~np.uint32(3) | begins * BLOCK | several * SEVERAL
        return requests("block", chunk, self.keys, buckets, keys=short.astype("<u4"))

    def extended(self, shared: np.ndarray) -> list[np.ndarray]:
        """For each document, where the windows of ``width`` words around shared blocks start."""
        hit = np.zeros(len(self.order), bool)
        hit[self.order] = np.repeat(shared, np.diff(np.r_[self.starts, len(self.order)]))
        found, at = [], 0
        for n in self.sizes.tolist():
            hits = np.r_[0, np.cumsum(hit[at:at + n])]
            reach = self.width - self.block + 1
            found.append(np.flatnonzero(hits[reach:] > hits[:-reach]).astype(np.uint32))
            at += n
        return found

    def passages(self, shared: np.ndarray):
        """Distinct extended windows in sorted order with their smallest doc_id, and where each document has which of them."""
        windows = self.extended(shared)
        keys = np.concatenate([np.zeros(0, np.uint64), *(rolling(h, self.width)[w] for h, w in zip(self.hashes, windows) if len(w))])
        distinct, inverse = np.unique(keys, return_inverse=True)
        del keys
        first = np.full(len(distinct), np.iinfo(np.int64).max)
        np.minimum.at(first, inverse, np.repeat(self.ids, [len(w) for w in windows]))
        return windows, distinct, inverse, first


def _bits(rows: pa.Table, kind: str, n: int) -> np.ndarray:
    """Yes-or-no answers: each bucket's are packed, with their number in ``docs``."""
    found = sorted((b, v, np.frombuffer(d, "<i8")[0]) for k, b, v, d in
                   zip(*(rows.column(c).to_pylist() for c in ("kind", "bucket", "keys", "docs"))) if k == kind)
    bits = [np.unpackbits(np.frombuffer(v, np.uint8), count=c).astype(bool) for _, v, c in found]
    return np.concatenate([np.zeros(0, bool), *bits])


def _reply(rows: pa.Table, kind: str, yes: np.ndarray, edges: np.ndarray) -> pa.Table:
    chunks, buckets = rows.column("chunk").to_pylist(), rows.column("bucket").to_pylist()
    return pa.Table.from_pylist(
        [{"kind": kind, "bucket": b, "chunk": c, "keys": np.packbits(yes[lo:hi]).tobytes(), "docs": np.array([hi - lo], "<i8").tobytes()}
         for c, b, lo, hi in zip(chunks, buckets, edges.tolist(), edges[1:].tolist())], _MESSAGE)


def _shared_blocks(rows: pa.Table) -> pa.Table:
    """Which keys start a block in some document and are found in another."""
    keys, edges = joined(rows, "keys", "<u4")
    plain = keys >> np.uint32(2)
    _, inverse, times = np.unique(plain, return_inverse=True, return_counts=True)
    begins = np.bincount(inverse, keys & BLOCK) > 0
    several = (np.bincount(inverse, keys & SEVERAL) > 0) | (times > 1)
    return _reply(rows, "block", (begins & several)[inverse], edges)


def _seen_earlier(rows: pa.Table) -> pa.Table:
    """Which windows start in a document with a smaller id than any that the asking chunk has."""
    keys, edges = joined(rows, "keys", "<u8")
    ids, _ = joined(rows, "docs", "<i8")
    distinct, inverse = np.unique(keys, return_inverse=True)
    first = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(first, inverse, ids)
    return _reply(rows, "passage", first[inverse] < ids, edges)


def without_repeats(docs: DataFrame, width: int = 13, keep: tuple[str, ...] = ("doc_id",), as_written: bool = False) -> DataFrame:
    """Each document's ``kept`` text without passages of ``width`` or more words that a smaller ``doc_id`` has.

    A word goes if it lies in a window of ``width`` consecutive words whose
    sequence also starts in a document with a smaller ``doc_id``.  ``kept`` joins
    the other words by one space; ``n_words`` and ``n_removed`` count words, and
    ``removed`` has the (start, end) word ranges.  A null text has no words.
    With ``as_written``, ``kept`` has the other words and the white space after
    them as they are in the text, and is null for a null text.
    Documents without an id are returned whole and don't count as earlier;
    rows that share an id don't repeat one another.  ``keep`` lists the
    columns to pass on.
    """
    docs, chunks = chunked(docs.select(*dict.fromkeys((*keep, "doc_id", "text"))), *dict.fromkeys((*keep, "doc_id", "text")))
    schema = T.StructType([*docs.select(*keep).schema, *fields_of(
        "n_words bigint, n_removed bigint, removed array<array<bigint>>, kept string")])
    made = to_arrow_schema(schema)

    def ask_blocks(table):
        return pa.Table.from_pylist(Chunk(table, width).block_requests(table.column("chunk")[0].as_py(), chunks), _MESSAGE)

    def ask_passages(table, found):
        if not table.num_rows:
            return _MESSAGE.empty_table()
        chunk = Chunk(table, width)
        _, keys, _, first = chunk.passages(_bits(found, "block", len(chunk.keys)))
        return pa.Table.from_pylist(requests("passage", table.column("chunk")[0].as_py(), keys, chunks,
                                             keys=within_bucket(keys, chunks), docs=first.astype("<i8")), _MESSAGE)

    def repeats(table, found):
        """Where the windows start that go, by the document's place in the chunk."""
        chunk = Chunk(table, width)
        windows, keys, inverse, first = chunk.passages(_bits(found, "block", len(chunk.keys)))
        earlier, at, spans = _bits(found, "passage", len(keys)), 0, {}
        for i, key, starts in zip(chunk.able, chunk.ids.tolist(), windows):
            own = inverse[at:at + len(starts)]
            at += len(starts)
            spans[i] = starts[earlier[own] | (first[own] < key)]
        return spans

    def cut(table, found):
        if not table.num_rows:
            return made.empty_table()
        spans = repeats(table, found)
        # A slice at a time, so that only the results are held for the whole chunk.
        parts, at = [], 0
        for part in slices(table.to_batches()):
            rows = [_removed(t, spans.get(i, ()), width, as_written) for i, t in enumerate(part.column("text").to_pylist(), at)]
            at += len(rows)
            columns = [pa.array(c, f.type) for c, f in zip(zip(*rows), list(made)[len(keep):])]
            parts.append(pa.RecordBatch.from_arrays([*(part.column(c) for c in keep), *columns], schema=made))
        return pa.Table.from_batches(parts, made)

    texts = docs.groupBy("chunk")
    blocks = texts.applyInArrow(ask_blocks, MESSAGE).groupBy("bucket").applyInArrow(_shared_blocks, MESSAGE).checkpoint()
    passages = (texts.cogroup(blocks.groupBy("chunk")).applyInArrow(ask_passages, MESSAGE)
                .groupBy("bucket").applyInArrow(_seen_earlier, MESSAGE))
    return texts.cogroup(blocks.unionByName(passages).groupBy("chunk")).applyInArrow(cut, schema)


def _removed(text: str | None, starts, width: int, as_written: bool) -> tuple:
    """Word counts, the merged ranges of the windows that go, and what stays."""
    words = spaced_words(text)
    spans: list[list[int]] = []
    for start in map(int, starts):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = start + width
        else:
            spans.append([start, start + width])
    gone = sum(end - start for start, end in spans)
    if as_written:
        return len(words), gone, spans, without_words(text, spans) if spans else text
    kept, at = [], 0
    for start, end in spans:
        kept += words[at:start]
        at = end
    kept += words[at:]
    return len(words), gone, spans, b" ".join(kept).decode()
