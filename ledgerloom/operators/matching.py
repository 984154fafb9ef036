"""One-to-one matching of two lists of items whose dates may lie some days apart.

Items pair only within a key (say, code, side and amount).  Each item on the left,
in date order, takes the earliest item on the right that is still free and lies in
its window of days.  Windows move forward with the date, so both sides are taken
first come, first served, and how many items a day takes from which place in the
queue follows from daily counts alone.  These are worked out per key over one row
a day; the items themselves only need their number within key and day.  No window
or group holds more than one key's items of one day, and no item meets more than
one candidate.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from ledgerloom.operators.keys import DEFAULT_HOT_ROWS, dealt, ranked_groups
from ledgerloom.sources.store import work_root


def _stacked(left: DataFrame, right: DataFrame, keys: Sequence[str], day: str) -> DataFrame:
    """Both lists in one frame: the keys, ``_day``, and the item as a struct in ``_left`` or ``_right``."""
    def side(df: DataFrame, mine: str, others: DataFrame, theirs: str) -> DataFrame:
        item = F.struct(*[c for c in df.columns if c not in (*keys, day)])
        none = F.struct(*[F.lit(None).cast(others.schema[c].dataType).alias(c) for c in others.columns if c not in (*keys, day)])
        return df.select(*keys, F.col(day).alias("_day"), F.lit(mine == "_left").alias("_is_left"),
                         item.alias(mine), F.when(F.lit(False), none).alias(theirs))

    return side(left, "_left", right, "_right").unionByName(side(right, "_right", left, "_left"))


def _daily_plan(counts: DataFrame, keys: Sequence[str], first: int, last: int, same_day: bool) -> DataFrame:
    """Per key and day: pairs within the day, and which free items on the right the day's others take.

    The right side's items that are left over from same-day pairs queue up by date.
    ``_before`` is how many of them lie before this day; the day's left items take
    ``_taken`` of them, after the first ``_skipped``.
    """
    same = F.least("_lefts", "_rights") if same_day else F.lit(0).cast("bigint")
    free = counts.select(*keys, "_day", same.alias("_same"), (F.col("_lefts") - same).alias("_lefts"), (F.col("_rights") - same).alias("_rights"))
    by_day = Window.partitionBy(*keys).orderBy(F.unix_date("_day"))

    def queued(until: int) -> Column:
        return F.coalesce(F.sum("_rights").over(by_day.rangeBetween(Window.unboundedPreceding, until)), F.lit(0).cast("bigint"))

    days = free.select(*keys, F.struct("_day", "_same", "_lefts", queued(-1).alias("_before"), queued(first - 1).alias("_past"),
                                       queued(last).alias("_open")).alias("_d")).groupBy(*keys).agg(F.array_sort(F.collect_list("_d")).alias("_days"))
    # How far the queue is used up, day by day: items that lie before a day's window are past for all later days too.
    plan = F.expr("""aggregate(_days,
        struct(0L AS used, slice(transform(_days, d -> struct(d._day AS _day, d._same AS _same, d._before AS _before, 0L AS _skipped, 0L AS _taken)), 1, 0) AS plan),
        (s, d) -> named_struct(
            'used', greatest(s.used, d._past) + least(d._lefts, greatest(0L, d._open - greatest(s.used, d._past))),
            'plan', concat(s.plan, array(named_struct('_day', d._day, '_same', d._same, '_before', d._before, '_skipped', greatest(s.used, d._past),
                '_taken', least(d._lefts, greatest(0L, d._open - greatest(s.used, d._past))))))),
        s -> s.plan)""")
    return days.select(*keys, F.inline(plan))


def matched_by_date(left: DataFrame, right: DataFrame, keys: Sequence[str], day: str, first: int, last: int,
                    same_day: bool = False, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """One row for each pair or unpaired item: the keys, then ``left`` and ``right`` as structs, NULL where missing.

    An item on the left pairs with one on the right whose ``day`` is ``first`` to ``last``
    days later (negative: earlier); with ``same_day``, items of equal dates pair
    before all others.  Within a day, items are taken in the order of their other
    columns.  NULL in a key or day never pairs.  A day's items of one key are
    numbered in one task up to ``hot_rows``, and across tasks beyond.
    """
    work_root(left.sparkSession)
    # Read for the daily counts and again for the pairing.
    items = _stacked(left, right, keys, day).checkpoint()
    rows = items.count()
    group = [*keys, "_day"]
    able = F.lit(True)
    for c in group:
        able = able & F.col(c).isNotNull()
    counts = items.groupBy(*group).agg(F.count_if("_is_left").alias("_lefts"), F.count_if(~F.col("_is_left")).alias("_rights"))
    order = [F.col("_left"), F.col("_right")]
    if counts.where(F.greatest("_lefts", "_rights") > hot_rows).isEmpty():
        numbered = dealt(items, rows, *group).withColumn("_n", F.row_number().over(Window.partitionBy(*group, "_is_left").orderBy(*order)))
    else:
        cold, hot = ranked_groups(items, [*group, "_is_left"], order, "_n", hot_by=group, hot_rows=hot_rows)
        numbered = cold.unionByName(hot)
    plan = _daily_plan(counts.where(able), keys, first, last, same_day)
    placed = numbered.join(plan, group, "left")
    late = F.col("_n") - F.col("_same")
    # A pair's place: within its day, or in the queue of the right side.  Whatever has no partner keeps its own.
    place = (F.when(F.col("_same").isNull() | (F.col("_is_left") & (late > F.col("_taken"))), F.struct(
                F.when(F.col("_is_left"), "left").otherwise("right").alias("kind"), F.col("_day").alias("day"), F.col("_n").cast("bigint").alias("n")))
             .when(late <= 0, F.struct(F.lit("same").alias("kind"), F.col("_day").alias("day"), F.col("_n").cast("bigint").alias("n")))
             .otherwise(F.struct(F.lit("queue").alias("kind"), F.lit(None).cast("date").alias("day"),
                                 (late + F.when(F.col("_is_left"), F.col("_skipped")).otherwise(F.col("_before"))).alias("n"))))
    dated = lambda side: F.when(F.col(side).isNotNull(), F.struct(F.col("_day").alias(day), f"{side}.*"))
    placed = placed.select(*keys, place.alias("_place"), dated("_left").alias("_left"), dated("_right").alias("_right"))
    return (dealt(placed, rows, *keys, "_place").groupBy(*keys, "_place")
            .agg(F.max("_left").alias("left"), F.max("_right").alias("right")).drop("_place"))
