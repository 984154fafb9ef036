"""Finding benchmark passages in documents by a prefix-filtered containment join.

A benchmark item is cut into windows of consecutive words.  A document that
contains a window contains its rarest word, so that word alone -- the prefix of
the window when its words are ordered by how few documents have them -- is
joined with the documents.  Where it occurs, the word's place in the window
says where the window would have to start; if it fits into the document there,
the words are compared.
"""

from __future__ import annotations

from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.rows import map_texts, slices
from ledgerloom.llm.words import plain_words

#: Benchmark text that is turned into one index and sent to all tasks; a larger benchmark is searched for in several blocks.
BLOCK_BYTES = 16_000_000


def item_windows(items: list[tuple], width: int) -> dict[bytes, set]:
    """The items' ids by window, its words joined by a space; a shorter item is one window, one without words none."""
    windows = defaultdict(set)
    for item, text in items:
        words = plain_words(text)
        for at in range(max(1, len(words) - width + 1) if words else 0):
            windows[b" ".join(words[at:at + width])].add(item)
    return windows


def document_frequency(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How many documents have each of the given words; words in none are left out."""
    sent = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches):
        seen, wanted = Counter(), sent.value
        for part in slices(batches):
            for text in part.column(0).to_pylist():
                seen.update(wanted.intersection(plain_words(text)))
        yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())],
                                         names=["word", "n"])

    found = docs.select("text").mapInArrow(run, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r.word): r.n for r in found.collect()}  # at most the words of one block


def prefix_index(windows: dict[bytes, set], frequency: dict[bytes, int]) -> dict[bytes, list[tuple]]:
    """By each window's rarest word: (place of the word, words in the window, the window, its items).

    Windows with a word that no document has can't occur and are left out.
    """
    index = defaultdict(list)
    for window, items in windows.items():
        words = window.split()
        if all(w in frequency for w in words):
            rarest = min(words, key=lambda w: (frequency[w], w))
            index[rarest].append((words.index(rarest), len(words), words, sorted(items)))
    return dict(index)


def occurrences(words: list[bytes], index: dict[bytes, list[tuple]]) -> tuple[list[list[int]], set]:
    """Merged (start, end) word ranges of all windows that occur, and their items."""
    ranges, items = [], set()
    for at in [i for i, w in enumerate(words) if w in index]:
        for place, size, window, owners in index[words[at]]:
            start = at - place
            if start >= 0 and words[start:start + size] == window:
                ranges.append((start, start + size))
                items.update(owners)
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(end, merged[-1][1])
        else:
            merged.append([start, end])
    return merged, items


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, width: int = 10, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """Per document: ``n_words``, ``n_hit`` (words inside any benchmark window), ``hits`` (their word ranges) and ``items``.

    ``benchmark`` has ``item_id`` and ``text``.  Items without an id count for hits,
    not in ``items``; items with equal ids are one.  A null text has no words.
    ``keep`` lists the columns to pass on.
    """
    benchmark = benchmark.select("item_id", "text").where("text is not null")
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_BYTES
    found = docs.select(*dict.fromkeys((*keep, "text")), F.array().cast("array<array<bigint>>").alias("_hits"),
                        F.array().cast("array<bigint>").alias("_items"))
    spark = docs.sparkSession
    for block in range(blocks):
        rows = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        windows = item_windows([tuple(r) for r in rows], width)
        vocabulary = {w for window in windows for w in window.split()}
        sent = spark.sparkContext.broadcast(prefix_index(windows, document_frequency(docs, vocabulary)))
        found = _search(found, sent, tuple(dict.fromkeys((*keep, "text"))) if block + 1 < blocks else keep, block > 0)
        if block + 1 < blocks:
            found = found.withColumnsRenamed({"hits": "_hits", "items": "_items"}).drop("n_words").checkpoint()
    n_hit = F.aggregate("hits", F.lit(0).cast("bigint"), lambda n, r: n + r[1] - r[0])
    return found.withColumn("n_hit", n_hit)


def _search(docs: DataFrame, sent, keep: tuple[str, ...], again: bool) -> DataFrame:
    """One block's hits; ``again``: together with those of the blocks before."""
    def start():
        index = sent.value

        def read(text):
            words = plain_words(text)
            hits, items = occurrences(words, index)
            return len(words), hits, sorted(i for i in items if i is not None)

        return read

    made = map_texts(docs, start, "n_words bigint, hits array<array<bigint>>, items array<bigint>",
                     (*keep, "_hits", "_items") if again else keep)
    if not again:
        return made
    # Ranges of several blocks may overlap: their words are counted once.
    places = F.array_distinct(F.flatten(F.transform(F.concat("_hits", "hits"), lambda r: F.sequence(r[0], r[1] - 1))))
    return (made.withColumn("hits", F.transform(F.array_sort(places), lambda p: F.array(p, p + 1)))
            .withColumn("items", F.array_sort(F.array_union("_items", "items"))).drop("_hits", "_items"))
