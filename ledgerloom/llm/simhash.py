"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint is cut into three segments.  If two fingerprints differ in at
most ``distance`` bits, some segment of them differs in few, so it is enough to
look up, for every fingerprint, the small Hamming ball around each of its
segments in a table of that segment, and to compare full distances there.

Equal fingerprints are one entry from the start.  A table slot is read as a
stream of its distinct fingerprints, and a search that takes each fingerprint
out as soon as it is reached gives a spanning tree of the slot's links: as many
rows as members, not as many as pairs, and the same groups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.components import components
from ledgerloom.llm.rows import map_texts
from ledgerloom.llm.words import lowered_words

#: Bits of the three segments, from the lowest.
SEGMENTS = ((0, 21), (21, 21), (42, 22))
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def fingerprint(text: str | None, width: int) -> int:
    """Bits set in over half the XXH64 hashes (seed 42) of the text's word shingles; 0 without words.

    ASCII letters are lower-cased.  A text of fewer than ``width`` words is one shingle.
    """
    words = lowered_words(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    last = ends[width - 1:] - 1 if len(words) >= width else ends[-1:] - 1
    first = np.concatenate([[0], ends])[: len(last)]
    hashes = np.fromiter([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(first.tolist(), last.tolist())],
                         "<u8", len(last))
    # How often each value of each of the eight bytes occurs tells how often each bit is set.
    places = hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)
    seen = np.bincount(places.ravel(), minlength=2048).reshape(8, 256)
    ones = (seen @ _BYTE_BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _radii(distance: int) -> tuple[int, int, int]:
    """How far to look in each segment: were the first two further off, the third would be no further than its own radius."""
    near = distance // 3
    return near, near, distance - 2 * (near + 1)


def slots(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Table slots of each fingerprint: (slot, fingerprint, whether it is stored there or only looks there)."""
    out = []
    for which, ((low, bits), radius) in enumerate(zip(SEGMENTS, _radii(distance))):
        if radius < 0:
            continue
        own = prints >> np.uint64(low) & np.uint64((1 << bits) - 1)
        for far in range(radius + 1):
            for flips in combinations(range(bits), far):
                mask = np.uint64(sum(1 << b for b in flips))
                out.append(((own ^ mask) | np.uint64(which << 22), prints, np.full(len(prints), far == 0)))
    return tuple(map(np.concatenate, zip(*out)))


def spanning(members: np.ndarray, distance: int) -> list[tuple[int, int]]:
    """Links that connect all members within reach of one another, one for each member but the first of a group."""
    left, links = members, []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            at = reached.pop()
            near = np.bitwise_count(left ^ at) <= distance
            if near.any():
                found, left = left[near], left[~near]
                links += [(int(at), int(x)) for x in found]
                reached += list(found)
    return links


def fingerprint_links(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) that connect the distinct ``fingerprint`` values at ``distance`` or fewer differing bits."""
    def look(batches):
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            slot, value, stored = slots(own, distance)
            yield pa.RecordBatch.from_arrays([pa.array(slot.view(np.int64)), pa.array(value.view(np.int64)), pa.array(stored)],
                                             names=["slot", "fingerprint", "stored"])

    def match(batches):
        held = None  # the last slot's rows may go on in the next batch
        for batch in batches:
            slot, value, stored = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            if held is not None:
                slot, value, stored = (np.concatenate(x) for x in zip(held, (slot, value, stored)))
            whole = int(np.searchsorted(slot, slot[-1])) if len(slot) else 0
            held = slot[whole:], value[whole:], stored[whole:]
            yield links(slot[:whole], value[:whole], stored[:whole])
        if held is not None:
            yield links(*held)

    def links(slot, value, stored):
        found = []
        starts = np.flatnonzero(np.r_[True, slot[1:] != slot[:-1]]) if len(slot) else np.zeros(0, int)
        sizes = np.diff(np.r_[starts, len(slot)])
        kept = np.add.reduceat(stored.astype(int), starts) if len(starts) else sizes
        for at, n in zip(starts[(sizes > 1) & (kept > 0)].tolist(), sizes[(sizes > 1) & (kept > 0)].tolist()):
            found += spanning(np.unique(value[at:at + n]).view(np.uint64), distance)
        pairs = np.array(found, np.uint64).reshape(-1, 2).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])

    return (prints.select("fingerprint").distinct().mapInArrow(look, "slot bigint, fingerprint bigint, stored boolean")
            .repartition("slot").sortWithinPartitions("slot")
            .mapInArrow(match, "a bigint, b bigint").distinct())


def near_duplicates(docs: DataFrame, width: int = 4, distance: int = 4, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per document its ``fingerprint`` (bigint), ``component`` and ``component_id``.

    Fingerprints link at ``distance`` (0 to 8) or fewer differing bits; texts
    without words have fingerprint 0 and link like any other.  ``component``
    names the group; ``component_id`` is its smallest ``doc_id``, null if all its
    ids are.  Repeated rows are answered each.  ``keep`` lists the columns to
    pass on, ``doc_id`` among them.
    """
    prints = map_texts(docs, lambda: lambda text: (int(np.uint64(fingerprint(text, width)).view(np.int64)),),
                       "fingerprint bigint", keep).checkpoint()
    groups = components(fingerprint_links(prints, distance))
    first = (prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
             .join(groups.select(F.col("node").alias("fingerprint"), "component"), "fingerprint", "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    ids = first.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = first.join(ids, "component").select("fingerprint", "component", "component_id")
    return prints.join(labels, "fingerprint").select(*keep, "fingerprint", "component", "component_id")
