"""Packing token streams into training windows with as little slack as can be found.

Documents longer than a window fill whole windows by themselves.  What is left
of them, and shorter documents, wait in a pool.  For each window a subset-sum
dynamic program over the pool's lengths -- one bit for each reachable fill --
finds the multiset that comes closest to the capacity, and steps back through
its stages to count how many pieces of each length it takes.  A few positions
that may stay free are filled by cutting one waiting piece.  The last pieces of
a task, too few for a whole window, are cut so that they fill windows whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerloom.llm.bpe import Pieces
from ledgerloom.llm.rows import fields_of, slices

#: A task starts to fill windows when this many pieces wait that can fill one, and stops at half of it.
POOL = 512


def fullest(lengths: dict[int, int], capacity: int) -> dict[int, int]:
    """How many pieces of each length fill ``capacity`` best; the longest is always among them, so none waits for ever.

    ``lengths`` counts the pieces by length; no length is over the capacity.
    """
    first = max(n for n, c in lengths.items() if c)
    room = capacity - first
    within = (1 << (room + 1)) - 1
    stages, reach = [], 1
    for n, c in lengths.items():
        c -= n == first
        if c <= 0 or n > room:
            continue
        stages.append((n, reach))
        step = reach
        for _ in range(min(c, room // n)):
            step = (step << n) & within
            if not step & ~reach:
                break
            reach |= step
        if reach >> room & 1:
            break
    fill, taken = reach.bit_length() - 1, {first: 1}
    for n, before in reversed(stages):
        while not before >> fill & 1:
            fill -= n
            taken[n] = taken.get(n, 0) + 1
    return taken


class Packer:
    """Places the pieces of one task; ``place`` and ``finish`` return rows (piece, sequence, offset)."""

    def __init__(self, capacity: int):
        self.capacity, self.next, self.pool, self.waiting, self.tokens = capacity, count(), defaultdict(list), 0, 0

    def place(self, piece: tuple, length: int) -> list[tuple]:
        if length == self.capacity:
            return [(piece, next(self.next), 0)]
        self.pool[length].append(piece)
        self.waiting += 1
        self.tokens += length
        placed = []
        while self.tokens >= self.capacity and (self.waiting >= POOL or placed and self.waiting > POOL // 2):
            placed += self._window()
        return placed

    def _window(self) -> list[tuple]:
        """Fills one window to its end; at least its capacity must wait."""
        sequence, offset, placed = next(self.next), 0, []
        for length, n in fullest({k: len(v) for k, v in self.pool.items()}, self.capacity).items():
            for _ in range(n):
                placed.append((self.pool[length].pop(), sequence, offset))
                offset += length
            if not self.pool[length]:
                del self.pool[length]
        self.waiting -= len(placed)
        self.tokens -= self.capacity
        slack = self.capacity - offset
        if slack:  # every piece left is longer than that
            length = max(self.pool)
            key, start, ids, whole = self.pool[length].pop()
            if not self.pool[length]:
                del self.pool[length]
            placed.append(((key, start, ids[:slack], whole), sequence, offset))
            self.pool[length - slack].append((key, start + slack, ids[slack:], whole))
        return placed

    def finish(self) -> list[tuple]:
        """Full windows as long as the rest can fill one; then what remains in order, cut into a window for each binary digit of its length."""
        full, tail = divmod(self.tokens, self.capacity)
        placed = [p for _ in range(full) for p in self._window()]
        rest = [p for n in sorted(self.pool, reverse=True) for p in self.pool[n]]
        windows = iter([1 << b for b in reversed(range(tail.bit_length())) if tail >> b & 1])
        room = offset = sequence = 0
        for key, start, ids, whole in rest:
            while len(ids):
                if offset == room:
                    room, offset, sequence = next(windows), 0, next(self.next)
                cut = ids[: room - offset]
                placed.append(((key, start, cut, whole), sequence, offset))
                start, ids, offset = start + len(cut), ids[len(cut):], offset + len(cut)
        self.pool.clear()
        self.waiting = self.tokens = 0
        return placed


def pack(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """Pieces of all documents placed in sequences of at most ``capacity`` ids, a power of two.

    Each document is its text's ids followed by ``end_id``; a null or empty
    text has that id alone.  A row is one piece: ``doc_id``, ``start`` (ids of
    the document before it), ``length``, ``ids`` (little-endian unsigned 32-bit
    numbers), ``doc_tokens``, ``sequence_id`` and its ``offset`` there.
    Sequences don't reach over tasks, so nothing is shuffled.  Repeated rows
    are packed each.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")
    docs = docs.select("doc_id", "text")
    schema = T.StructType([docs.schema["doc_id"], *fields_of(
        "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")])

    def run(batches):
        pieces, packer = Pieces(tokenizer), Packer(capacity)
        first = TaskContext.get().partitionId() << 40

        def rows(placed):
            keys, starts, ids, wholes = zip(*(p for p, _, _ in placed))
            return pa.RecordBatch.from_arrays(
                [pa.array(keys, key_type), pa.array(starts, pa.int64()), pa.array(map(len, ids), pa.int64()),
                 pa.array([i.tobytes() for i in ids], pa.binary()), pa.array(wholes, pa.int64()),
                 pa.array([first + s for _, s, _ in placed], pa.int64()), pa.array([o for _, _, o in placed], pa.int64())],
                names=schema.names)

        key_type = pa.int64()
        for part in slices(batches):
            key_type, placed = part.column("doc_id").type, []
            for key, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                ids = np.append(pieces.encode(text or ""), np.uint32(end_id)).astype("<u4")
                for at in range(0, len(ids), capacity):
                    cut = ids[at:at + capacity]
                    placed += packer.place((key, at, cut, len(ids)), len(cut))
            if placed:
                yield rows(placed)
        if packer.waiting:
            yield rows(packer.finish())

    return docs.mapInArrow(run, schema)
