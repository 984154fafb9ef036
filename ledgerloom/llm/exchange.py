"""Looking hashed keys up across all documents, many keys to a row.

Some operators must know, for every word or passage of a text, something about
its occurrences elsewhere.  One row for each occurrence would make the shuffle
several times larger than the texts.  Here documents are grouped into chunks
of a few megabytes.  A chunk sorts its distinct 64-bit keys and sends each
bucket of the key space one row that holds its stretch of them; the bucket
answers with one row a chunk, in the order of the chunk's keys.  A key that
most documents have costs one entry a chunk, so no bucket is hot.

Rows between chunks and buckets hold fewer keys as the corpus grows, and in the
limit one each, as an ordinary join on the key would have.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK_BYTES = 8_000_000


def chunked(docs: DataFrame, *columns: str) -> tuple[DataFrame, int]:
    """The columns and ``chunk``, and the number of chunks, by which the text of one is about ``CHUNK_BYTES``."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks = max(1, size // CHUNK_BYTES)
    chunk = F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)).cast("int")
    return docs.select(*columns, chunk.alias("chunk")), chunks


def bucket_edges(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's stretch of the sorted keys begins and ends: equal ranges of the key space."""
    bounds = [-(-(i << 64) // buckets) for i in range(1, buckets)]
    return np.r_[0, np.searchsorted(keys, np.array(bounds, np.uint64)), len(keys)].astype(int)


def within_bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where keys lie in their buckets, as a 64-bit fraction: distinct, in the keys' order, and evenly spread."""
    return keys * np.uint64(buckets)


def packed(values: np.ndarray) -> bytes:
    """All lowest bytes, then all second ones, and so on: small or sorted numbers compress far better so."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpacked(data: bytes, dtype) -> np.ndarray:
    dtype = np.dtype(dtype)
    return np.frombuffer(data, np.uint8).reshape(dtype.itemsize, -1).T.copy().view(dtype).ravel()


def squeezed(values: np.ndarray) -> bytes:
    """The same, compressed: answers are mostly small numbers, and are kept between steps."""
    return pa.compress(packed(values), "zstd", asbytes=True)


def requests(kind: str, chunk: int, sorted_keys: np.ndarray, buckets: int, ask_all: bool = False, **values: np.ndarray) -> list[dict]:
    """A row for each bucket with its stretch of the sorted keys' values.

    Buckets without a key of this chunk are left out, so there are never more rows than keys;
    with ``ask_all`` they are asked too, for what they have to say beside their keys.
    """
    edges = bucket_edges(sorted_keys, buckets)
    return [{"kind": kind, "bucket": b, "chunk": chunk, **{k: packed(v[lo:hi]) for k, v in values.items()}}
            for b, (lo, hi) in enumerate(zip(edges.tolist(), edges[1:].tolist())) if ask_all or hi > lo]


def answers(rows: pa.Table, kind: str, field: str, dtype) -> np.ndarray:
    """A chunk's ``squeezed`` answers of one kind, joined in the order of its keys."""
    found = sorted((b, v) for k, b, v in zip(*(rows.column(c).to_pylist() for c in ("kind", "bucket", field))) if k == kind)
    return np.concatenate([np.zeros(0, dtype), *(unpacked(pa.CompressedInputStream(pa.BufferReader(v), "zstd").read(), dtype) for _, v in found)])


def joined(rows: pa.Table, field: str, dtype) -> tuple[np.ndarray, np.ndarray]:
    """All chunks' values of a field in one array, and where each row's begin (and, last, where all end)."""
    parts = [unpacked(p, dtype) for p in rows.column(field).to_pylist()]
    return np.concatenate(parts), np.r_[0, np.cumsum([len(p) for p in parts])].astype(int)
