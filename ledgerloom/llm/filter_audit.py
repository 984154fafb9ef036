"""How a chain of filters shares the work, for every order that the filters can have.

Filters overlap, so what each removes depends on those before it.  Each document
has a mask of the filters that it fails, and only the number of documents of each
mask matters.  A filter's step in an order is the inverse permutation; a mask is
removed at the smallest step among its filters, which is the min-plus product
of the masks (0 for a failed filter, infinity for a passed one) and the steps.
That removal step says where a mask's documents count as removed, redundant or
kept in all orders at once.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.rows import fields_of

COUNTS = ("kept", "removed", "redundant", "unique_fails")


def copies_of_earlier(docs: DataFrame, columns: list[str], name: str) -> DataFrame:
    """The columns and whether a row's ``text`` is that of a row with a smaller ``doc_id``; null texts are empty.

    The smallest id of each text is aggregated in every task first, and comes back by
    text and id together, so a text that very many rows have stays spread.
    Rows without an id are neither earlier nor later than others; rows that share
    an id are copies only of smaller ones.
    """
    keyed = docs.select(*columns, "doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("_digest"))
    first = (keyed.groupBy("_digest").agg(F.min("doc_id").alias("_first")).where("_first is not null")
             .select(F.col("_digest").alias("_of"), "_first"))
    found = keyed.join(first, (F.col("_digest") == F.col("_of")) & (F.col("doc_id") == F.col("_first")), "left")
    return found.select(*columns, (F.col("_first").isNull() & F.col("doc_id").isNotNull()).alias(name))


def removal_steps(filters: int) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's step (from 0) in every order, and each mask's removal step there; ``filters`` if it passes all.

    Orders come as ``permutations`` gives them; bit f of a mask stands for filter f.
    """
    orders = np.array(list(permutations(range(filters)))).reshape(-1, filters)
    steps = np.argsort(orders, axis=1)
    failed = np.arange(1 << filters)[:, None] >> np.arange(filters) & 1
    cost = np.where(failed, 0, filters)
    return steps, np.minimum((cost[:, None, :] + steps).min(axis=2, initial=filters), filters)


def filter_audit(docs: DataFrame, failures: dict[str, Column], part: Column, tallies: dict[str, Column] | None = None) -> DataFrame:
    """What each filter does at each step of every order, in every part of the documents.

    ``failures`` gives each filter's condition for removing a row (null: it passes),
    ``part`` the part that a row counts in, and ``tallies`` further conditions under
    which removed rows are counted apart.  A part has one row for each
    ``filter_order`` (the filters' names, joined) and ``step`` from 1, zeros included:
    ``kept`` after the step, ``removed`` there, ``redundant`` (would fail, but was
    removed before), ``unique_fails`` (fails this filter only), the tallies, and
    ``shapley``, what the filter removes over all orders together.  Repeated rows
    count each; an empty table has no parts.
    """
    names, tallies = list(failures), tallies or {}
    mask = sum((F.when(c, 1 << i).otherwise(0) for i, c in enumerate(failures.values())), F.lit(0))
    counted = (docs.select(part.alias("part"), mask.alias("mask"), *(F.when(c, 1).otherwise(0).alias(f"t{i}") for i, c in enumerate(tallies.values())))
               .groupBy("part", "mask").agg(F.count("*").alias("n"), *(F.sum(f"t{i}").alias(f"t{i}") for i in range(len(tallies)))))
    schema = T.StructType([counted.schema["part"], *fields_of(", ".join(
        ["filter_order string", "step int", *(f"`{c}` bigint" for c in (*COUNTS, *tallies, "shapley"))]))])
    labels, told = ["".join(order) for order in permutations(names)], list(tallies)

    def spread(rows: pd.DataFrame) -> pd.DataFrame:
        steps, removed_at = removal_steps(len(names))
        n = rows["n"].to_numpy()
        at = removed_at[rows["mask"].to_numpy()]
        fails = (rows["mask"].to_numpy()[:, None] >> np.arange(len(names)) & 1).astype(bool)
        orders = np.arange(len(labels))

        def scattered(weights):
            """Weights of the masks by order and by the step that removes them; the last column is never removed."""
            out = np.zeros((len(labels), len(names) + 1), np.int64)
            np.add.at(out, (np.broadcast_to(orders, at.shape), at), np.broadcast_to(weights[:, None], at.shape))
            return out

        removed = scattered(n)[:, :-1]
        here = np.argsort(steps, axis=1)
        alone = (n[:, None] * (fails & (fails.sum(axis=1) == 1)[:, None])).sum(axis=0)
        whole = np.bincount(here.ravel(), removed.ravel(), len(names)).astype(np.int64)
        columns = {
            "kept": n.sum() - removed.cumsum(axis=1), "removed": removed, "redundant": _before(n, fails, at, steps, here),
            "unique_fails": alone[here], **{name: scattered(rows[f"t{i}"].to_numpy())[:, :-1] for i, name in enumerate(told)},
            "shapley": whole[here]}
        return pd.DataFrame({"part": rows["part"].iloc[0], "filter_order": np.repeat(labels, len(names)),
                             "step": np.tile(np.arange(1, len(names) + 1), len(labels)), **{k: v.ravel() for k, v in columns.items()}})

    return counted.groupBy("part").applyInPandas(spread, schema)


def _before(n: np.ndarray, fails: np.ndarray, at: np.ndarray, steps: np.ndarray, here: np.ndarray) -> np.ndarray:
    """Rows that fail the filter of each step and were removed at an earlier one."""
    earlier = np.stack([(n[:, None] * (fails[:, [f]] & (at < steps[:, f]))).sum(axis=0) for f in range(fails.shape[1])], axis=1)
    return np.take_along_axis(earlier, here, axis=1)
