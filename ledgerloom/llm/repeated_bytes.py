"""Removing every long byte string that occurs more than once, anywhere in the corpus.

Equal strings of ``width`` bytes hold the same short grams, so also the same least
gram by hash.  Each place of a text is dealt to a shard by that gram; places next
to each other mostly share it and travel as one piece of text.  Where a piece lies
is known first; its bytes are only sent if its gram is found twice.  A shard's pieces go
through one suffix sort, where repeated strings are neighbours with a common prefix
of ``width`` bytes or more (``suffix_sorting``).

Copies are folded before the shuffle: a piece that a task meets twice is known to be
repeated and sent once, without its owners.  Grams that are very common across the
corpus are chosen only where a string has no others, so a passage that many documents
share doesn't bring all their surroundings to one shard.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.llm.rows import fields_of, map_texts, slices
from ledgerloom.llm.suffix_sorting import repeated_starts

#: Bytes of a gram; a power of two, at most half the width.
GRAM = 32
#: Grams are counted in 2**20 buckets; one is common if it has more than one in 2**16 of all grams.
BUCKETS, SHARE = 1 << 20, 1 << 16
#: Places that travel as one piece at most, and bytes of text folded or sorted together.
PLACES, FOLDED_BYTES, SORTED_BYTES = 1024, 8_000_000, 4_000_000


def grams(data: np.ndarray, size: int = GRAM) -> np.ndarray:
    """A 64-bit hash of the ``size`` bytes from each place on."""
    found, reach = data.astype(np.uint64) + np.uint64(1), 1
    while reach < size:
        found = found[:-reach] * np.uint64(0x9E3779B97F4A7C15) + found[reach:]
        found ^= found >> np.uint64(31)
        reach *= 2
    return found


def _bytes_of(texts: list[str | None]) -> list[bytes]:
    return [(t or "").encode() for t in texts]


def common_grams(docs: DataFrame) -> np.ndarray:
    """Which buckets of grams are common.

    Each task reports only buckets above half the share among its own grams, so
    few rows are sent, and no more than twice ``SHARE`` buckets can come out.
    """
    def count(batches):
        counts = np.zeros(BUCKETS, np.int64)
        for part in slices(batches):
            data = np.frombuffer(b"".join(_bytes_of(part.column(0).to_pylist())), np.uint8)
            if len(data) >= GRAM:
                counts += np.bincount((grams(data) & np.uint64(BUCKETS - 1)).astype(np.int64), minlength=BUCKETS)
        often = np.flatnonzero(counts * 2 * SHARE > counts.sum())
        yield pa.RecordBatch.from_arrays([pa.array(np.r_[often, -1]), pa.array(np.r_[counts[often], counts.sum()])], names=["bucket", "n"])

    found = docs.select("text").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    common = np.zeros(BUCKETS, bool)
    common[[r.bucket for r in found.where((F.col("bucket") >= 0) & (F.col("n") * SHARE > total)).collect()]] = True
    return common


def pieces(texts: list[bytes], width: int, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text number, first place, place after the last, shard key) of each piece; its bytes go on for ``width`` - 1 more."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts], np.int64)
    if len(data) < width:
        return tuple(np.zeros(0, np.int64) for _ in range(4))
    begins = np.cumsum(sizes) - sizes
    hashes = grams(data)
    least = hashes >> np.uint64(1) | common[(hashes & np.uint64(BUCKETS - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(63)
    window, reach = width - GRAM + 1, 1
    while 2 * reach <= window:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:len(data) - width + 1], least[window - reach:])
    inside = np.zeros(len(least) + 1, np.int8)
    long = sizes >= width
    np.add.at(inside, begins[long], 1)
    np.add.at(inside, begins[long] + sizes[long] - width + 1, -1)
    inside = np.cumsum(inside[:-1]).astype(bool)
    new = inside & np.r_[True, ~inside[:-1] | (least[1:] != least[:-1])]
    start = np.flatnonzero(new)
    last = np.flatnonzero(inside & np.r_[new[1:] | ~inside[1:], True])
    parts = (last - start) // PLACES + 1
    first = np.repeat(start, parts) + PLACES * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    end = np.minimum(first + PLACES, np.repeat(last + 1, parts))
    text = np.searchsorted(begins, first, side="right") - 1
    return text, first - begins[text], end - begins[text], np.repeat(least[start], parts).view(np.int64)


def _loops(piece: bytes, width: int) -> bool:
    """False only if no two places of the piece have the same ``width`` bytes: then what all places share isn't found again."""
    places = len(piece) - width + 1
    return places > 1 and (places > width or piece.find(piece[places - 1:width], places) >= 0)


def placed_pieces(docs: DataFrame, width: int) -> DataFrame:
    """``owner``, ``first`` and ``last`` place and ``shard`` of every piece whose gram is found twice; the text isn't sent."""
    common = common_grams(docs)
    schema = T.StructType([docs.schema["owner"], *fields_of("first bigint, last bigint, shard bigint, times int")])

    def place(batches):
        for part in slices(batches):
            texts = _bytes_of(part.column(1).to_pylist())
            text, first, end, shard = pieces(texts, width, common)
            times = [1 + _loops(texts[t][lo:hi + width - 1], width) for t, lo, hi in zip(text.tolist(), first.tolist(), end.tolist())]
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(text)), *map(pa.array, (first, end, shard)), pa.array(times, pa.int32())],
                                             names=schema.names)

    placed = docs.select("owner", "text").mapInArrow(place, schema).checkpoint()
    twice = placed.groupBy("shard").agg(F.sum("times").alias("times")).where("times > 1").select("shard")
    return placed.drop("times").join(twice, "shard")


def repeated_spans(docs: DataFrame, width: int) -> DataFrame:
    """``owner`` and the byte ranges (``start``, ``stop``) of repeated strings in it; they may overlap.

    ``docs`` has ``row``, ``owner`` (an id and a hash of the text, so rows that share
    both are alike) and ``text``.
    """
    places = placed_pieces(docs, width).groupBy(F.col("owner").alias("_owner")).agg(F.collect_set(F.struct("first", "last", "shard")).alias("pieces"))
    owner = T.StructField("owner", docs.schema["owner"].dataType)
    sent = T.StructType([owner, *fields_of("start bigint, stop bigint, shard bigint, piece binary")])
    spans = T.StructType(sent[:3])
    batch_of = lambda rows, schema: pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), to_arrow_schema(schema))], names=schema.names)

    def send(batches):
        """Pieces with their places.  Owners of those met twice are told at once, as ranges without a piece."""
        folded, held = {}, 0

        def rows():
            for (shard, piece), owners in folded.items():
                if len(owners) > 1:
                    yield from ((owner, at, at + len(piece), at, None) for owner, at in owners)
                owner, at = owners[0] if len(owners) == 1 else (None, None)
                yield owner, at, None, shard, piece

        for part in slices(batches):
            for owner, text, found in zip(*(part.column(c).to_pylist() for c in ("owner", "text", "pieces"))):
                data = text.encode()
                for p in found:
                    piece = data[p["first"]:p["last"] + width - 1]
                    folded.setdefault((p["shard"], piece), []).append((owner, p["first"]))
                    held += len(piece)
            if held > FOLDED_BYTES:
                yield batch_of(rows(), sent)
                folded, held = {}, 0
        if folded:
            yield batch_of(rows(), sent)

    def told(waiting):
        """Ranges of repeated strings in whole shards, given as {(shard, piece): [(owner, place)]}."""
        several = Counter(shard for shard, _ in waiting)
        sorted_ = [key for key in waiting if several[key[0]] > 1 or _loops(key[1], width)]
        for key, repeated in zip(sorted_, repeated_starts([piece for _, piece in sorted_], width)):
            if len(waiting[key]) == 1 and waiting[key][0][0] is not None:
                owner, at = waiting[key][0]
                for lo, hi in np.flatnonzero(np.diff(np.r_[False, repeated, False])).reshape(-1, 2).tolist():
                    yield owner, at + lo, at + hi - 1 + width
        for (_, piece), owners in waiting.items():
            if len(owners) > 1:
                yield from ((owner, at, at + len(piece)) for owner, at in owners if owner is not None)

    def find(batches):
        """The same from pieces in the order of their shards."""
        waiting, held, last, out = {}, 0, None, []
        for part in slices(batches):
            for owner, start, stop, shard, piece in zip(*(c.to_pylist() for c in part.columns)):
                if piece is None:
                    out.append((owner, start, stop))
                    continue
                if shard != last and held > SORTED_BYTES:
                    out += told(waiting)
                    waiting, held = {}, 0
                last = shard
                if (shard, piece) not in waiting:
                    held += len(piece)
                waiting.setdefault((shard, piece), []).append((owner, start))
            if out:
                yield batch_of(out, spans)
                out = []
        if out := [*told(waiting)]:
            yield batch_of(out, spans)

    # All columns go along, so that this shuffle of the texts serves the caller's next join too.
    return (docs.join(places, F.col("owner") == F.col("_owner")).mapInArrow(send, sent)
            .repartition("shard").sortWithinPartitions("shard").mapInArrow(find, spans))


def _cut(row: dict) -> tuple:
    """Byte counts, the merged ranges that go, and the bytes that stay."""
    data, removed, kept, at = (row["text"] or "").encode(), [], [], 0
    for span in sorted(row["spans"] or (), key=lambda s: s["start"]):
        if removed and span["start"] <= removed[-1][1]:
            removed[-1][1] = max(removed[-1][1], span["stop"])
        else:
            removed.append([span["start"], span["stop"]])
    for start, stop in removed:
        kept.append(data[at:start])
        at = stop
    left = b"".join([*kept, data[at:]])
    return len(data), len(data) - len(left), removed, left


def without_repeated_bytes(docs: DataFrame, width: int = 400, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Each document's ``kept`` bytes without those in a string of ``width`` bytes that also starts anywhere else.

    All places count, in the same document too, and every copy goes, the first as
    well.  ``removed`` has the (start, stop) byte ranges, as long as possible; ``kept`` is
    binary, since a cut can part a character.  A null text is empty; repeated rows
    are copies of each other, so all that is long enough in them goes.  ``width``
    is at least 64.  ``keep`` lists the columns to pass on.
    """
    rows = docs.select(F.struct(*keep).alias("row"), F.struct("doc_id", F.xxhash64("text").alias("text")).alias("owner"), "text")
    spans = repeated_spans(rows, width).groupBy(F.col("owner").alias("_owner")).agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    joined = rows.join(spans, F.col("owner") == F.col("_owner"), "left").select("row", F.struct("text", "spans").alias("text"))
    return map_texts(joined, lambda: _cut, "n_bytes bigint, n_removed bigint, removed array<array<bigint>>, kept binary",
                     ("row",)).select("row.*", "n_bytes", "n_removed", "removed", "kept")
