"""The daily close: raw load, cleansing, gold, reconciliations, summaries and exceptions.

Steps run in order; each reads the tables the previous steps published and
commits its own tables only when all of its writes succeeded.  A failure
raises, stops the run, and leaves that step's tables at their previous
versions; a rerun repeats the whole close and, with a pinned ``as_of``,
yields the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ledgerloom.config import DEFAULT_CONFIG, ReconConfig
from ledgerloom.operators import bank, exceptions, reconcile
from ledgerloom.plans import layers
from ledgerloom.schemas import STATEMENT, TABLE_SCHEMAS
from ledgerloom.sources.csv import read_csv
from ledgerloom.sources.store import TableStore
from ledgerloom.sources.tables import read_table

#: What the close reads: GL, SL, and the statement feeds of both banks.
EXPORTS = ("gl_journal_export", "sl_aggregates_export", "bank_feed_a", "bank_feed_b")
BRONZE_FEEDS = ("bronze_bank_feed_a", "bronze_bank_feed_b")
RECON_DEPOSITS = "recon_deposits"
SUMMARY_DAILY = "summary_deposits_daily"
STATEMENTS, STATEMENT_QUARANTINE = "bank_statement", "bank_statement_quarantine"
RECON_BANK = "recon_bank"
EXCEPTIONS = "report_exceptions"
#: What the close publishes after the raw load, which audits its own tables.
AUDITED = [layers.SILVER_GL, layers.SILVER_SL, layers.SILVER_GL_REJECTS, layers.SILVER_SL_REJECTS, layers.FACT, layers.DIM,
           RECON_DEPOSITS, SUMMARY_DAILY, STATEMENTS, STATEMENT_QUARANTINE, RECON_BANK, EXCEPTIONS]


def publish_statements(store: TableStore, feed_a: DataFrame, feed_b: DataFrame, bank_accounts: DataFrame,
                       cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Both bank layouts into the statement table, unknown accounts into the quarantine, in one write."""
    lines = bank.statement_lines(feed_a, feed_b, bank_accounts, cfg.broadcast_row_limit)
    known = F.col("bank_account").isNotNull()
    quarantine = T.StructType([*STATEMENT.fields, T.StructField("external_number", T.StringType())])
    store.commit(*store.stage_split(
        lines, {STATEMENTS: ("bank_account IS NOT NULL", STATEMENT), STATEMENT_QUARANTINE: ("bank_account IS NULL", quarantine)},
        ["posting_date"], {**layers.controls(STATEMENTS, known), **layers.controls(STATEMENT_QUARANTINE, ~known)}))
    return store.read(STATEMENTS)


def close_exports(spark: SparkSession, exports: dict[str, DataFrame], bank_accounts: DataFrame, store: TableStore,
                  cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the whole close over ``exports`` (by the names in ``EXPORTS``); returns the deposits reconciliation.

    All exports are loaded as raw tables first, in one step, and read only there.  So an
    export that can't be read stops the run before any table has changed.
    """
    gl, sl, *feeds = [exports[name] for name in EXPORTS]
    layers.load_bronze(spark, gl, sl, store, cfg, others=dict(zip(BRONZE_FEEDS, feeds)))
    layers.load_silver(spark, store, cfg)
    layers.load_gold(spark, store, cfg)

    def publish(name: str, df: DataFrame, **how) -> DataFrame:
        store.commit(layers.stage_controlled(store, name, df, cfg, **how))
        return store.read(name)

    recon = publish(RECON_DEPOSITS, reconcile.recon_deposits(store.read(layers.FACT), cfg), sort_within=["posting_date"])
    publish(SUMMARY_DAILY, reconcile.summary_deposits(recon, "day"))
    statements = publish_statements(store, *map(store.read, BRONZE_FEEDS), bank_accounts, cfg)
    ledger = bank.bank_ledger_lines(store.read(layers.SILVER_GL), bank_accounts, cfg.broadcast_row_limit)
    recon_bank = publish(RECON_BANK, bank.recon_bank(statements, ledger, cfg))
    publish(EXCEPTIONS, exceptions.report_exceptions(recon, recon_bank))
    layers.record_audit(spark, store, AUDITED, cfg.as_of)
    return store.read(RECON_DEPOSITS)


def daily_close(spark: SparkSession, source_dir: str, store: TableStore, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """The close over a folder of Parquet exports."""
    return close_exports(spark, {name: read_table(spark, source_dir, name) for name in EXPORTS},
                         read_table(spark, source_dir, "bank_accounts"), store, cfg)


def daily_close_from_csv(spark: SparkSession, csv_dir: str, bank_accounts: DataFrame, store: TableStore,
                         cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """The close over a folder of CSV exports: ``<name>.csv``, each a file or a folder of files."""
    named = cfg.with_(gl_source_name=f"{cfg.gl_source_name}.csv", sl_source_name=f"{cfg.sl_source_name}.csv")
    return close_exports(spark, {name: read_csv(spark, f"{csv_dir}/{name}.csv", TABLE_SCHEMAS[name]) for name in EXPORTS},
                         bank_accounts, store, named)
