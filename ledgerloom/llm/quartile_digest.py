"""Short digests of texts that stay alike when the texts do.

Byte triplets from a sliding window are hashed into buckets.  The digest keeps,
for each bucket, the quartile that its count falls into, and the length on a
logarithmic scale.  Two digests differ by the sum of their quartile steps, so
a difference has a fixed upper bound and turns into a likeness from 0 to 1.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.rows import map_texts

BUCKETS = 256
#: Places of a triplet's bytes in the window; each kind has its own multipliers.
TRIPLETS = ((0, 1, 2, 0x9E3779B1), (0, 1, 3, 0x85EBCA6B), (0, 2, 4, 0xC2B2AE35))
#: Two unrelated texts differ by this many quartile steps a bucket on average; likeness is 0 from there on.
UNRELATED = 1.25


def digest(text: str | None) -> str:
    """Hex digits: two for the length, then two bits for each bucket.  An empty or null text has zeros only."""
    data = np.frombuffer((text or "").encode(), np.uint8).astype(np.uint32)
    counts = np.zeros(BUCKETS, np.int64)
    for a, b, c, odd in TRIPLETS:
        n = len(data) - c
        if n > 0:
            mixed = (data[a:a + n] | data[b:b + n] << np.uint32(8) | data[c:] << np.uint32(16)) * np.uint32(odd)
            mixed ^= mixed >> np.uint32(15)
            counts += np.bincount((mixed * np.uint32(0x2C1B3C6D)) >> np.uint32(24), minlength=BUCKETS)
    cuts = np.sort(counts)[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    quartile = (counts[:, None] > cuts).sum(axis=1).astype(np.uint8).reshape(-1, 4)
    packed = quartile @ np.array([1, 4, 16, 64], np.uint8)
    size = min(255, round(8 * float(np.log2(1 + len(data)))))
    return bytes([size]).hex() + packed.astype(np.uint8).tobytes().hex()


def digests(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), texts: tuple[tuple[str, str], ...] = (("text", "fingerprint"),)) -> DataFrame:
    """Digests of one or more text columns; ``texts`` pairs each with the name of its digest.  ``keep`` lists the columns to pass on."""
    docs = docs.select(*keep, F.array(*(column for column, _ in texts)).alias("text"))
    return map_texts(docs, lambda: lambda row: [*map(digest, row)], ", ".join(f"{name} string" for _, name in texts), keep)


def _compare(a: pd.Series, b: pd.Series) -> pd.Series:
    def read(s):
        raw = np.frombuffer(bytes.fromhex("".join(s)), np.uint8).reshape(len(s), -1)
        return raw[:, 0].astype(int), np.stack([raw[:, 1:] >> k & 3 for k in (0, 2, 4, 6)], axis=2).astype(int)

    known = (a.notna() & b.notna()).to_numpy()
    out = np.full(len(a), np.nan)
    if known.any():
        (size_a, x), (size_b, y) = read(a[known]), read(b[known])
        steps = np.abs(x - y).sum(axis=(1, 2)) + np.abs(size_a - size_b)
        out[known] = np.clip(1 - steps / (UNRELATED * BUCKETS), 0, 1)
    return pd.Series(out)


def likeness(a: str | Column, b: str | Column) -> Column:
    """1 for equal digests, 0 for those as far apart as unrelated texts; NaN if one is null."""
    return F.pandas_udf(_compare, "double")(a, b)
