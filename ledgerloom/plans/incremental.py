"""Keep the deposits reconciliation up to date with a journal that changes by whole documents.

A reconciliation row depends only on fact rows of its own posting date.  Every merge
lists the posting dates it touched in the journal's ``stale_days``, under the same marker
that makes the merged journal current.  A refresh recomputes those days (through
silver and the fact, exactly as a full build does), keeps every other day as
stored, and empties the list under the marker that makes the new rows current.  So
whatever stops a run, the next one knows which days are still to do.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import replace
from typing import Optional

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerloom.config import DEFAULT_CONFIG, ReconConfig
from ledgerloom.operators import cleanse, model, reconcile
from ledgerloom.plans import merge as merge_plan
from ledgerloom.plans.merge import JOURNAL, MONTH, posting_month
from ledgerloom.sources.store import Staged, TableStore

RECON = "recon_deposits"
RUNS, CHANGES = "close_runs", "exception_changes"
RUN_COLUMNS = "run_no int, batch_no int, journal_lines bigint, exceptions bigint, opened bigint, resolved bigint"


def build_recon(journal: DataFrame, raw_sl: DataFrame, cfg: ReconConfig) -> DataFrame:
    fact = model.fact_deposits_movement(cleanse.silver_gl(journal, cfg), cleanse.silver_sl(raw_sl, cfg), cfg)
    return reconcile.recon_deposits(fact, cfg)


def _stage_recon(store: TableStore, journal: Staged, raw_sl: DataFrame, cfg: ReconConfig) -> tuple[Staged, Staged, Optional[list[str]]]:
    """(the journal without stale days, the reconciliation that fits it, months rewritten or None for all)."""
    stale = [_dt.date.fromisoformat(day) for day in journal.properties.get("stale_days", ())]
    fresh_journal = replace(journal, properties={**journal.properties, "stale_days": []})
    if not store.exists(RECON):
        full = build_recon(store.read_staged(journal), raw_sl, cfg)
        return fresh_journal, store.stage_parts(RECON, full.withColumn(MONTH, posting_month()), MONTH), None
    months = sorted(set(map(merge_plan.month_of, stale)))
    due = F.col("posting_date").isin(stale)
    rebuilt = build_recon(store.read_staged(journal, months).where(due), raw_sl.where(F.col("transaction_posting_date").isin(stale)), cfg)
    rows = store.read_parts(RECON, months).where(~due).unionByName(rebuilt).withColumn(MONTH, posting_month())
    return fresh_journal, store.stage_parts(RECON, rows, MONTH, months, sort_within=["posting_date"]), months


def refresh_recon(store: TableStore, raw_sl: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """The stored reconciliation, brought up to date with the stored journal.

    Journal and reconciliation are both kept in posting-month parts: only the months
    with stale days are read and rewritten.
    """
    if not store.exists(RECON) or store.properties(JOURNAL).get("stale_days"):
        store.commit(*_stage_recon(store, store.restage(JOURNAL), raw_sl, cfg)[:2])
    return store.read(RECON)


def refresh_after_merge(spark: SparkSession, store: TableStore, export: DataFrame, delta: DataFrame,
                        raw_sl: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Merge new extracts into the stored journal, then refresh the days they touched."""
    merge_plan.ensure_journal(store, export)
    refresh_recon(store, raw_sl, cfg)
    merge_plan.run_incremental_merge(store, export, delta, cfg.broadcast_row_limit)
    return refresh_recon(store, raw_sl, cfg)


# -- one close after every extract ----------------------------------------------------

def _exceptions(recon: DataFrame) -> DataFrame:
    return recon.where("status <> 'MATCHED'").select(*reconcile.RECON_KEYS)


def _close_run(spark: SparkSession, store: TableStore, staged: list[Staged], batch_no: Optional[int], raw_sl: DataFrame, cfg: ReconConfig) -> None:
    """Reconcile a staged journal, compare its exceptions with the stored ones, and make everything current at once.

    Months that the run doesn't touch have the same exceptions as before and aren't read.
    """
    journal, recon, months = _stage_recon(store, staged[0], raw_sl, cfg)
    last = store.read(RUNS).orderBy(F.desc("run_no")).first() if store.exists(RUNS) else None
    after = _exceptions(store.read_staged(recon, months))
    before = _exceptions(store.read_parts(RECON, months)) if last else after.limit(0)
    run_no = last.run_no + 1 if last else 0
    changes = (after.join(before, reconcile.RECON_KEYS, "left_anti").withColumn("change", F.lit("opened"))
               .unionByName(before.join(after, reconcile.RECON_KEYS, "left_anti").withColumn("change", F.lit("resolved"))))
    changed = store.stage_parts(CHANGES, changes.withColumn("run_no", F.lit(run_no)).withColumn("_run", F.lit(run_no)), "_run", [str(run_no)])
    counts = dict(store.read_staged(changed, [str(run_no)]).groupBy("change").count().collect())
    opened, resolved = counts.get("opened", 0), counts.get("resolved", 0)
    row = spark.createDataFrame([(run_no, batch_no, store.read_staged(journal).count(), (last.exceptions if last else 0) + opened - resolved,
                                  opened, resolved)], RUN_COLUMNS)
    runs = store.stage(RUNS, store.read(RUNS).unionByName(row) if last else row)
    store.commit(journal, *staged[1:], recon, changed, runs)


def close_after_each_extract(spark: SparkSession, store: TableStore, export: DataFrame, delta: DataFrame, raw_sl: DataFrame,
                             cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Repeat the deposits close after every extract batch that the stored journal lacks; returns the log of all runs.

    Run 0 stores the full export.  Each run starts from the stored tables, and its
    journal, reconciliation, exception changes and log row become current together: a
    batch is never applied twice, and a stopped run leaves nothing behind.
    """
    if not store.exists(JOURNAL):
        _close_run(spark, store, [merge_plan.stage_journal(store, export)], None, raw_sl, cfg)
    for b in merge_plan.new_batches(store, delta):
        batch = delta.where(F.col("batch_no") == b)
        _close_run(spark, store, merge_plan.merge_into_parts(store, batch, None, cfg.broadcast_row_limit, {"last_batch": b}), b, raw_sl, cfg)
    return store.read(RUNS)
