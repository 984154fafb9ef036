"""Token counts and packed sequences against the tokenizers library."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm.packing import Packer, pack
from ledgerloom.llm.token_counts import PrefixCounts, prefix_tables, token_counts

PARTS = [" ", "  ", "\n", "\t", "a", "th", "e", "'s", "'re", "'", "'l", "é", "ß", "漢", "字", "😀", "1", "23", ".", "...", " \n ",
         "Don't", "\r\n", "xxxxx", "²", "\x1c", "\u0378", "\U0001CCF0", "<|endoftext|>", "<|endof"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def made_texts(n: int) -> list[str]:
    pick = random.Random(5)
    return ["".join(pick.choices(PARTS if i % 8 == 0 else PARTS[:-2], k=pick.randint(1, 12))) for i in range(n)]


def test_counts_of_all_prefixes(path):
    library, table = Tokenizer.from_file(path), PrefixCounts(path)
    count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    for text in made_texts(400):
        assert table.pieces.encode(text).tolist() == library.encode(text, add_special_tokens=False).ids
        assert table.of(text).tolist() == [count(text[:i]) for i in range(1, len(text) + 1)], text


def test_long_texts_with_special_and_unknown_characters(path):
    """Made-up texts of 100,000 characters; the second half must cost no more than the first."""
    library, table = Tokenizer.from_file(path), PrefixCounts(path)
    for text in ("漢字" * 25_000 + "<|endoftext|>" + "字漢" * 25_000, "\U0001FADF\u0378\U0001CCF0 a1" * 20_000):
        counts = table.of(text)
        for end in (1, 50_005, 50_012, 50_013, 50_014, len(text)):
            assert counts[end - 1] == len(library.encode(text[:end], add_special_tokens=False).ids)


def test_token_counts_of_odd_rows(spark, path):
    long = "many words " * 3000
    docs = spark.createDataFrame([(1, "two words"), (1, "two words"), (None, None), (2, ""), (3, long)], "doc_id bigint, text string")
    got = sorted(map(tuple, token_counts(docs, path, limit=10).collect()), key=str)
    n = len(Tokenizer.from_file(path).encode(long).ids)
    assert got == [(1, 9, 2, False, 9), (1, 9, 2, False, 9), (2, 0, 0, False, 0), (3, len(long), n, True, 54), (None, 0, 0, False, 0)]
    assert prefix_tables(docs.where("doc_id = 1").limit(1), path).first().prefix_tokens[-1] == 2


def test_packing_keeps_every_id_once(spark, path):
    pick = random.Random(1)
    rows = [(i, " ".join(pick.choices(["some", "words", "here", "xylophone"], k=pick.choice([0, 3, 50, 700])))) for i in range(300)]
    rows.append((300, None))
    pieces = pack(spark.createDataFrame(rows, "doc_id bigint, text string").repartition(3), path, 256, 1).collect()
    library = Tokenizer.from_file(path)
    texts, windows = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length and len(texts.setdefault(p.doc_id, [])) == p.start
        texts[p.doc_id] += ids
        windows.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert texts == {i: library.encode(t or "", add_special_tokens=False).ids + [1] for i, t in rows}
    for placed in windows.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 256 and end & (end - 1) == 0  # no window needs padding


def test_few_documents_are_packed_whole():
    packer = Packer(16)
    for length in (12, 11, 10, 9, 7, 6, 5, 4, 3):
        assert not packer.place((length, 0, np.zeros(length, "<u4"), length), length)
    placed, fills = packer.finish(), {}
    for (key, start, ids, whole), sequence, _ in placed:
        fills[sequence] = fills.get(sequence, 0) + len(ids)
    assert sorted(fills.values()) == [1, 2, 16, 16, 16, 16]
    assert sum(len(ids) < whole for (_, _, ids, whole), _, _ in placed) == 2  # one document, in the two last windows


def test_very_short_documents_leave_no_padding():
    """Far more than a pool of pieces that can't fill a window together."""
    packer, fills = Packer(2048), {}
    placed = [p for i in range(20_000) for p in packer.place((i, 0, np.zeros(1 + i % 6, "<u4"), 1 + i % 6), 1 + i % 6)]
    for (_, _, ids, _), sequence, _ in placed + packer.finish():
        fills[sequence] = fills.get(sequence, 0) + len(ids)
    assert sum(fills.values()) == sum(1 + i % 6 for i in range(20_000))
    assert all(n & (n - 1) == 0 for n in fills.values()) and sum(n < 2048 for n in fills.values()) <= 11
