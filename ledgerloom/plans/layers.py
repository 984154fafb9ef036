"""Bronze, silver and gold loads over a ``TableStore``.

Each step reads the previous layer's published tables (so every layer is a
lineage cut: a lost executor recomputes from stored Parquet, not from the
raw exports), stages all of its output tables, and commits them together
only after every write succeeded.  A failing step raises and leaves every
table it would have replaced at its previous version.
"""

from __future__ import annotations

import datetime as _dt
from decimal import Decimal
from typing import Optional, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from ledgerloom.config import DEFAULT_CONFIG, ReconConfig
from ledgerloom.operators import cleanse, model
from ledgerloom.schemas import GL_RAW, SILVER_GL as SILVER_GL_SCHEMA, SILVER_SL as SILVER_SL_SCHEMA, SL_RAW
from ledgerloom.sources.store import Staged, TableStore
from ledgerloom.sources.tables import conform

BRONZE_GL, BRONZE_SL = "bronze_gl_journal", "bronze_sl_aggregates"
SILVER_GL, SILVER_SL = "silver_gl_journal", "silver_sl_aggregates"
SILVER_GL_REJECTS, SILVER_SL_REJECTS = "silver_gl_rejects", "silver_sl_rejects"
FACT, DIM = "fact_deposits_movement", "dim_transaction_codes"
AUDIT, NULL_AUDIT = "load_audit", "load_null_audit"


def guard_widths(df: DataFrame, widths: Sequence[tuple[str, int]]) -> DataFrame:
    """Fail the job on the first value longer than its declared width (in characters)."""
    limits = dict(widths)

    def guarded(c: str):
        if c not in limits:
            return F.col(c)
        w = limits[c]
        msg = F.concat(F.lit(f"{c} exceeds its declared width {w}: "), F.col(c))
        return F.when(F.length(F.col(c)) > w, F.raise_error(msg)).otherwise(F.col(c)).alias(c)

    return df.select(*[guarded(c) for c in df.columns])


# -- control totals -------------------------------------------------------------------

_D38 = T.DecimalType(38, 2)


def _amount_columns(name: str) -> Optional[tuple[Column, Column]]:
    """A table's debit and credit amount; None for tables without."""
    def stacked(side: str) -> Column:
        return F.coalesce(F.col(f"gl_amount_{side}"), F.col(f"sl_amount_{side}"))

    amount, category = F.col("transaction_total_amount"), F.col("transaction_category")
    return {BRONZE_SL: (F.when(category == "0", amount), F.when(category == "1", amount)),
            SILVER_GL: (F.col("amount_dr"), F.col("amount_cr")),
            SILVER_SL: (F.col("sl_amount_dr"), F.col("sl_amount_cr")),
            FACT: (stacked("dr"), stacked("cr"))}.get(name)


def controls(name: str, counted: Optional[Column] = None, filled: Sequence[str] = ()) -> dict[str, Column]:
    """Aggregates to take while a table is written: its rows, its debits and credits, and the values in the ``filled`` columns.

    Rows that are not ``counted`` belong to another table of the same write; load stamps (``dwh_``) are left out.
    """
    counted = F.lit(True) if counted is None else counted
    totals = {f"{name}.rows": F.count_if(counted)}
    for side, amount in zip(("debit", "credit"), _amount_columns(name) or ()):
        totals[f"{name}.{side}"] = F.coalesce(F.sum(F.when(counted, amount)), F.lit(0)).cast(_D38)
    return totals | {f"{name}.filled.{c}": F.count_if(counted & F.col(c).isNotNull()) for c in filled if not c.startswith("dwh_")}


def stage_controlled(store: TableStore, name: str, df: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG,
                     more: Optional[dict[str, Column]] = None, **how) -> Staged:
    """Stage a table together with its control totals."""
    return store.stage(name, df, totals={**controls(name, filled=df.columns if cfg.count_nulls else ()), **(more or {})}, **how)


def _stage_split(store: TableStore, df: DataFrame, kept: tuple[str, T.StructType], rejected: tuple[str, T.StructType],
                 cfg: ReconConfig, sort_within: Sequence[str] = ()) -> list[Staged]:
    ok = F.col("reason").isNull()
    totals = {**controls(kept[0], ok, kept[1].fieldNames() if cfg.count_nulls else ()), **controls(rejected[0], ~ok)}
    return store.stage_split(df, {kept[0]: ("reason IS NULL", kept[1]), rejected[0]: ("reason IS NOT NULL", rejected[1])}, sort_within, totals)


def stage_silver_gl(store: TableStore, raw: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG, load_time: Optional[_dt.datetime] = None,
                    source_name: Optional[str] = None) -> list[Staged]:
    """Silver GL and its rejects, from one pass over the raw lines."""
    rejects = T.StructType([*GL_RAW.fields, T.StructField("reason", T.StringType())])
    return _stage_split(store, cleanse.split_gl(raw, cfg, load_time, source_name), (SILVER_GL, SILVER_GL_SCHEMA), (SILVER_GL_REJECTS, rejects), cfg)


def stage_silver_sl(store: TableStore, raw: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG, load_time: Optional[_dt.datetime] = None,
                    source_name: Optional[str] = None) -> list[Staged]:
    """Silver SL, ordered by date within files, and its rejects, from one pass over the raw rows."""
    rejects = T.StructType([*SL_RAW.fields, T.StructField("reason", T.StringType())])
    return _stage_split(store, cleanse.split_sl(raw, cfg, load_time, source_name), (SILVER_SL, SILVER_SL_SCHEMA), (SILVER_SL_REJECTS, rejects),
                        cfg, ["transaction_posting_date"])


def _report(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(rows, schema)


# -- bronze -----------------------------------------------------------------------

def stage_bronze(store: TableStore, name: str, source: DataFrame, schema: T.StructType,
                 widths: Sequence[tuple[str, int]], cfg: ReconConfig = DEFAULT_CONFIG) -> Staged:
    """A raw table under its fixed schema; a value wider than declared fails the load."""
    return stage_controlled(store, name, guard_widths(conform(source, schema), widths), cfg)


def _rows(staged: Staged) -> int:
    return staged.properties["totals"][f"{staged.name}.rows"]


def load_bronze(spark: SparkSession, gl_source: DataFrame, sl_source: DataFrame, store: TableStore,
                cfg: ReconConfig = DEFAULT_CONFIG, run_time: Optional[_dt.datetime] = None,
                others: Optional[dict[str, DataFrame]] = None) -> DataFrame:
    """Raw GL, raw SL and then ``others`` as they are, all replaced only if every load succeeds.

    An over-wide value (or, for CSV sources, an unreadable date or amount)
    fails the load; the SL load does not start when the GL load failed.
    """
    gl = stage_bronze(store, BRONZE_GL, gl_source, GL_RAW, cfg.gl_widths, cfg)
    sl = stage_bronze(store, BRONZE_SL, sl_source, SL_RAW, cfg.sl_widths, cfg)
    store.commit(gl, sl, *[store.stage(name, df) for name, df in (others or {}).items()])
    record_audit(spark, store, [BRONZE_GL, BRONZE_SL], run_time or cfg.as_of)
    # What was read is counted on the way in, what was written from the files themselves.
    return _report(spark, [(st.name, _rows(st), store.read_staged(st).count(), "OK") for st in (gl, sl)],
                   "table_name string, rows_read bigint, rows_written bigint, status string")


# -- silver -----------------------------------------------------------------------

def load_silver(spark: SparkSession, store: TableStore, cfg: ReconConfig = DEFAULT_CONFIG,
                load_time: Optional[_dt.datetime] = None) -> DataFrame:
    """Both silver tables and their reject tables from the published raw layer, each raw table read once."""
    gl = stage_silver_gl(store, store.read(BRONZE_GL), cfg, load_time)
    sl = stage_silver_sl(store, store.read(BRONZE_SL), cfg, load_time)
    rows = []
    for raw, (kept, rejected) in ((BRONZE_GL, gl), (BRONZE_SL, sl)):
        rows.append((kept.name, store.properties(raw)["totals"][f"{raw}.rows"], _rows(kept), _rows(rejected)))
        if rows[-1][1] != rows[-1][2] + rows[-1][3]:
            raise RuntimeError("{}: {} raw rows but {} kept + {} rejected".format(*rows[-1]))
    store.commit(*gl, *sl)
    return _report(spark, rows, "table_name string, rows_in bigint, rows_out bigint, rows_rejected bigint")


# -- gold -------------------------------------------------------------------------

def load_gold(spark: SparkSession, store: TableStore, cfg: ReconConfig = DEFAULT_CONFIG,
              load_time: Optional[_dt.datetime] = None) -> DataFrame:
    """The deposits fact (rows ordered by posting date within files) and the code dimension."""
    s_gl, s_sl = store.read(SILVER_GL), store.read(SILVER_SL)
    sides = {f"{label}.rows": F.count_if(F.col("source_system") == label) for label in cfg.side_labels}
    fact = stage_controlled(store, FACT, model.fact_deposits_movement(s_gl, s_sl, cfg), cfg, sides, cluster_by=["posting_date"])
    dim = stage_controlled(store, DIM, model.dim_transaction_codes(s_gl, s_sl, cfg, load_time), cfg, sides)
    store.commit(fact, dim)
    rows = [(st.name, _rows(st), *[st.properties["totals"][label] for label in sides]) for st in (fact, dim)]
    return _report(spark, rows, "table_name string, rows bigint, gl_rows bigint, sl_rows bigint")


# -- audit ------------------------------------------------------------------------

def _totals(store: TableStore, name: str) -> dict:
    """A published table's own control totals, without its name."""
    return {k.removeprefix(f"{name}."): v for k, v in store.properties(name)["totals"].items() if k.startswith(f"{name}.")}


def record_audit(spark: SparkSession, store: TableStore, tables: Sequence[str], run_time: _dt.datetime) -> DataFrame:
    """Rows and debit and credit totals of published tables, as taken while they were written; no table is read.

    They are also appended to the audit log, stamped with the run time.
    """
    found = [(name, _totals(store, name)) for name in tables]
    money = lambda value: None if value is None else Decimal(value)
    rows = spark.createDataFrame([(name, t["rows"], money(t.get("debit")), money(t.get("credit"))) for name, t in found],
                                 "table_name string, row_count bigint, debit_total decimal(38,2), credit_total decimal(38,2)")
    store.append(AUDIT, rows.withColumn("run_time", F.lit(run_time).cast("timestamp")))
    return rows


def record_null_counts(spark: SparkSession, store: TableStore, tables: Sequence[str], run_time: _dt.datetime) -> DataFrame:
    """NULLs in every column of published tables, as counted while they were written; also appended to their log.

    The loads count them with ``count_nulls`` set.
    """
    rows = [(name, key.removeprefix("filled."), t["rows"], t["rows"] - filled) for name in tables
            for t in [_totals(store, name)] for key, filled in t.items() if key.startswith("filled.")]
    counts = spark.createDataFrame(rows, "table_name string, column_name string, row_count bigint, null_count bigint")
    store.append(NULL_AUDIT, counts.withColumn("run_time", F.lit(run_time).cast("timestamp")))
    return counts
