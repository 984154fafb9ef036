"""Gap-free integer keys and ranks without a single-partition window.

A window with ORDER BY but no PARTITION BY moves every row into one task.
Here rows are range-partitioned by the sort order and written to the session's
checkpoint folder (which fixes partition contents even if executors are lost
and tasks rerun); each partition is then counted, the counts become prefix
offsets in a table with one row per partition, and a row's number is its
partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerloom.sources.store import work_root


def dense_row_number(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order_by`` (ties in arbitrary but fixed order)."""
    work_root(df.sparkSession)
    ordered = df.orderBy(*order_by).checkpoint(eager=True)
    tagged = ordered.select("*", F.spark_partition_id().alias("_pid"),
                            F.monotonically_increasing_id().alias("_mid"))
    per_part = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    # One row per partition: a single-task window here is bounded by the partition count.
    offsets = per_part.select(
        "_pid", "_first",
        F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.select(
        (F.col("_offset") + (F.col("_mid") - F.col("_first")) + F.lit(1)).alias(name),
        *[F.col(c) for c in df.columns])


def surrogate_keys(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Meaningless, gap-free integer keys for reporting tables, stable for a given order."""
    return dense_row_number(df, order_by, name)


# Groups with more rows than this are ranked across many tasks instead of in one window partition.
DEFAULT_HOT_ROWS = 2_000_000


def _null_safe_match(cols: Sequence[str], prefix: str) -> Column:
    cond = None
    for c in cols:
        eq = F.col(c).eqNullSafe(F.col(prefix + c))
        cond = eq if cond is None else cond & eq
    return cond


# Rows are counted by this many ranges of their keys' hashes before any group is counted by itself.
HASH_BUCKETS = 1 << 18
# Rows that a task sorts where ``dealt`` deals them out.
TASK_ROWS = 200_000


def _hot_groups(df: DataFrame, cols: Sequence[str], hot_rows: int) -> DataFrame:
    """Groups of ``cols`` with more than ``hot_rows`` rows.

    Counting every group where rows are read would fill a task's memory with nearly
    all its rows, as most groups are small.  So only groups in a hash bucket of more
    than ``hot_rows`` rows are counted.
    """
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*cols), F.lit(HASH_BUCKETS)))
    busy = bucketed.groupBy("_bucket").count().filter(F.col("count") > hot_rows).select("_bucket")
    return (bucketed.join(F.broadcast(busy), "_bucket", "left_semi").groupBy(*cols)
            .agg(F.count(F.lit(1)).alias("_group_rows")).filter(F.col("_group_rows") > hot_rows))


def has_hot_groups(df: DataFrame, cols: Sequence[str], hot_rows: int = DEFAULT_HOT_ROWS) -> bool:
    """Whether any group of ``cols`` holds more than ``hot_rows`` rows."""
    return not _hot_groups(df, cols, hot_rows).isEmpty()


def dealt(df: DataFrame, rows: int, *cols: str) -> DataFrame:
    """Rows with equal ``cols`` together, about ``TASK_ROWS`` to a partition if ``df`` has ``rows`` rows.

    Left to itself, Spark joins partitions up to a size on disk that takes many times as much memory to sort.
    """
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // TASK_ROWS)), *cols)


def ranked_groups(df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column], name: str,
                  hot_by: Optional[Sequence[str]] = None,
                  hot_rows: int = DEFAULT_HOT_ROWS) -> tuple[DataFrame, DataFrame]:
    """``row_number()`` within ``group_cols`` by ``order_by``, safe for very large groups.

    Returns ``(cold, hot)``: rows of ordinary groups and rows of groups with
    more than ``hot_rows`` rows (hotness is judged on ``hot_by``, a prefix of
    the grouping that callers keep together; default all group columns).

    * The input is checkpointed once, since three branches read it.
    * Sizes come from grouped counts with map-side partial aggregation, so
      finding a hot group never sends it to one task.  At most
      rows / ``hot_rows`` groups can be hot, which bounds the broadcast set.
    * Cold rows are hash-partitioned on ``hot_by`` and numbered by a window;
      later grouping on a superset of ``hot_by`` reuses that partitioning.
    * Hot rows are range-partitioned on (group, order), so one group spans
      many tasks; each task numbers its slice of a group, and a table with
      one row per (hot group, partition) turns slice counts into offsets.
    """
    hot_by = list(hot_by or group_cols)
    # Three consumers (sizes, cold, hot) read the input: materialise it once in
    # the checkpoint folder rather than recompute its whole lineage three times.
    work_root(df.sparkSession)
    df = df.checkpoint(eager=True)
    hot = _hot_groups(df, hot_by, hot_rows).select(
        *[F.col(c).alias("_h_" + c) for c in hot_by], F.lit(True).alias("_is_hot"))
    tagged = df.join(F.broadcast(hot), _null_safe_match(hot_by, "_h_"), "left").drop(*["_h_" + c for c in hot_by])
    is_hot = F.coalesce(F.col("_is_hot"), F.lit(False))
    cols = df.columns

    cold = (dealt(tagged.filter(~is_hot).select(*cols), df.count(), *hot_by)
            .withColumn(name, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))))

    # Partition ids must be the same for the slice numbering and the slice counts: materialise the
    # range-partitioned hot rows once instead of relying on both branches reusing one exchange.
    ranged = (tagged.filter(is_hot).select(*cols)
              .repartitionByRange(*[F.col(c).asc_nulls_first() for c in group_cols], *order_by)
              .withColumn("_pid", F.spark_partition_id())
              .checkpoint(eager=True))
    local = ranged.withColumn("_local", F.row_number().over(
        Window.partitionBy(*group_cols, "_pid").orderBy(*order_by)))
    slices = ranged.groupBy(*group_cols, "_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = slices.select(*[F.col(c).alias("_o_" + c) for c in group_cols], F.col("_pid").alias("_o_pid"),
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per (hot group, partition): bounded by partitions x rows / hot_rows.
    joined = local.join(F.broadcast(offsets),
                        _null_safe_match(group_cols, "_o_") & (F.col("_pid") == F.col("_o_pid")), "inner")
    hot_ranked = joined.select(*cols, (F.col("_offset") + F.col("_local")).cast("int").alias(name))
    return cold, hot_ranked
