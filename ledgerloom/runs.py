"""Runnable jobs over a folder of source exports.

Each function takes ``(spark, source_dir)`` -- the folder holding
``gl_journal_export.parquet``, ``sl_aggregates_export.parquet`` and the other
exports -- applies the default run configuration and returns the job's result
as a lazy DataFrame.  Jobs that publish tables write them under the session's
checkpoint folder (see ``ledgerloom.sources.store``) and return what they
published.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ledgerloom.config import DEFAULT_CONFIG as CFG, ReconConfig
from ledgerloom.functions import rtrim_length
from ledgerloom.operators import (
    bank, bank_balances, cleanse, controls, exceptions, explain, model, profile, quality, reconcile, reports, restatement, subledger,
)
from ledgerloom.plans import account_keys, close, history, incremental, layers
from ledgerloom.plans import merge as merge_plan
from ledgerloom.schemas import GL_RAW, SL_RAW
from ledgerloom.sources.store import fresh_store
from ledgerloom.sources.tables import read_table
from ledgerloom.streaming import bank_feeds, gl_delta, sl_rollup
from ledgerloom.streaming.sources import table_files


# -- shared inputs ----------------------------------------------------------------

def raw_gl(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "gl_journal_export")


def raw_sl(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "sl_aggregates_export")


def silver_gl_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.silver_gl(raw_gl(spark, source_dir), CFG)


def silver_sl_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleanse.silver_sl(raw_sl(spark, source_dir), CFG)


def fact_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.fact_deposits_movement(silver_gl_of(spark, source_dir), silver_sl_of(spark, source_dir), CFG)


def recon_of(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconcile.recon_deposits(fact_of(spark, source_dir), CFG)


def _publish(spark: SparkSession, label: str, result: str, tables: dict) -> DataFrame:
    """Stage every table (name -> (DataFrame, columns to order rows by within files)), commit them
    together, and return the published ``result`` table."""
    store = fresh_store(spark, label)
    staged = [store.stage(name, df, sort_within=order) for name, (df, order) in tables.items()]
    store.commit(*staged)
    return store.read(result)


# -- cleansing --------------------------------------------------------------------

def silver_gl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver GL journal from the raw export, published with its rejects."""
    store = fresh_store(spark, "silver_gl")
    store.commit(*layers.stage_silver_gl(store, raw_gl(spark, source_dir), CFG))
    return store.read(layers.SILVER_GL)


def silver_gl_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw GL lines that silver leaves out, with the reason."""
    return cleanse.silver_gl_rejects(raw_gl(spark, source_dir))


def silver_sl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver SL totals from the raw export, published (date-ordered within files) with its rejects."""
    store = fresh_store(spark, "silver_sl")
    store.commit(*layers.stage_silver_sl(store, raw_sl(spark, source_dir), CFG))
    return store.read(layers.SILVER_SL)


def silver_sl_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw SL rows that silver leaves out, with the reason."""
    return cleanse.silver_sl_rejects(raw_sl(spark, source_dir), CFG)


# -- gold model -------------------------------------------------------------------

def fact_deposits_movement(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stacked GL/SL deposits fact, published ordered by posting date within files."""
    return _publish(spark, "fact_deposits_movement", layers.FACT,
                    {layers.FACT: (fact_of(spark, source_dir), ["posting_date"])})


def _dim(spark: SparkSession, source_dir: str) -> DataFrame:
    return model.dim_transaction_codes(silver_gl_of(spark, source_dir), silver_sl_of(spark, source_dir), CFG)


def dim_transaction_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The transaction-code dimension, published as a full refresh."""
    return _publish(spark, "dim_transaction_codes", layers.DIM, {layers.DIM: (_dim(spark, source_dir), ())})


def dim_code_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes that occupy more than one dimension row."""
    return model.dim_code_conflicts(_dim(spark, source_dir))


def sl_daily_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver SL pivoted to the wide per-day, per-base-code layout."""
    return model.sl_daily_wide(silver_sl_of(spark, source_dir))


def sl_balance_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide SL rows with usable totals, flagged balanced or not."""
    return model.sl_balance_flag(sl_daily_wide(spark, source_dir))


def fact_unified(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shared-base-code variant of the fact."""
    return model.fact_unified(silver_gl_of(spark, source_dir), silver_sl_of(spark, source_dir), CFG)


def separate_reversals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows on one sign convention, grouped as normal or reversal."""
    return model.separate_reversals(fact_of(spark, source_dir), CFG)


def fact_slice(spark: SparkSession, source_dir: str) -> DataFrame:
    """December 2025 normal movements of the two customer-deposit accounts, plus SL rows."""
    return model.fact_slice(fact_of(spark, source_dir), ["2100101", "2100102"], "Normal",
                            _dt.date(2025, 12, 1), _dt.date(2025, 12, 31), CFG)


def reversal_by_doc_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver lines flagged as reversals by document type."""
    return model.reversal_by_doc_type(silver_gl_of(spark, source_dir), CFG)


# -- reconciliation ---------------------------------------------------------------

def recon_deposits(spark: SparkSession, source_dir: str) -> DataFrame:
    """SL against GL per transaction code and day, published as a full refresh."""
    return _publish(spark, "recon_deposits", close.RECON_DEPOSITS,
                    {close.RECON_DEPOSITS: (recon_of(spark, source_dir), ["posting_date"])})


def recon_deposits_base(spark: SparkSession, source_dir: str) -> DataFrame:
    """SL against GL per base code and day."""
    return reconcile.recon_deposits(fact_of(spark, source_dir), CFG, grain="base")


def recon_deposits_by_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deposits reconciliation with the GL side limited to customer-deposit accounts (21001xx)."""
    fact = model.fact_gl_accounts(fact_of(spark, source_dir), ["21001"], CFG)
    return reconcile.recon_deposits(fact, CFG)


def daily_code_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per side, day and code: line counts and debit/credit sums."""
    return reconcile.daily_code_totals(fact_of(spark, source_dir), CFG)


def summary_deposits_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deposits reconciliation per day, published."""
    return _publish(spark, "summary_deposits_daily", close.SUMMARY_DAILY,
                    {close.SUMMARY_DAILY: (reconcile.summary_deposits(recon_of(spark, source_dir), "day"), ())})


def summary_deposits_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deposits reconciliation per calendar month, published."""
    summary = reconcile.summary_deposits(recon_of(spark, source_dir), "month")
    return _publish(spark, "summary_deposits_monthly", "summary_deposits_monthly",
                    {"summary_deposits_monthly": (summary, ())})


def recon_drill_down(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows behind every non-matched reconciliation row."""
    fact = fact_of(spark, source_dir)
    return reconcile.recon_drill_down(fact, reconcile.recon_deposits(fact, CFG))


def top_variance_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 codes whose sides disagree most."""
    return reconcile.top_variance_codes(recon_of(spark, source_dir), 20)


def recon_deposit_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Integer keys for the deposits reconciliation rows."""
    return reconcile.recon_deposit_keys(recon_of(spark, source_dir))


# -- data quality -----------------------------------------------------------------

def _stored_checks(spark: SparkSession, label: str, results: DataFrame) -> DataFrame:
    """Store rule results with the run time; return (rule_name, violations)."""
    store = fresh_store(spark, label)
    stamped = results.withColumn("run_time", F.lit(CFG.as_of).cast("timestamp"))
    return store.publish(label, stamped).select("rule_name", "violations")


def check_bronze_gl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule violation counts of the raw GL journal."""
    return _stored_checks(spark, "check_bronze_gl", quality.check_bronze_gl(raw_gl(spark, source_dir), CFG))


def check_bronze_sl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule violation counts of the raw SL export."""
    return _stored_checks(spark, "check_bronze_sl", quality.check_bronze_sl(raw_sl(spark, source_dir), CFG))


def check_silver_gl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rule violation counts of the silver GL journal."""
    return _stored_checks(spark, "check_silver_gl", quality.check_silver_gl(silver_gl_of(spark, source_dir), CFG))


def dq_distinct_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Document type code/label pairs of silver with line counts."""
    return quality.dq_distinct_values(silver_gl_of(spark, source_dir), ["document_type", "document_type_description"])


def dq_repeated_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reference keys used on more than one raw line."""
    return quality.dq_repeated_values(raw_gl(spark, source_dir), "reference_key_3")


def dq_ranked_repeats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw accounts used more than once, most frequent first."""
    return quality.dq_ranked_repeats(raw_gl(spark, source_dir), "account")


def dq_null_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw GL lines without a posting date."""
    return quality.dq_null_rows(raw_gl(spark, source_dir), "posting_date")


def dq_length(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw GL lines whose account is missing or not 7 characters."""
    return quality.dq_length(raw_gl(spark, source_dir), "account", 7)


def dq_date_range(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw SL rows dated NULL, before the floor or after as_of."""
    return quality.dq_date_range(raw_sl(spark, source_dir), "transaction_posting_date", CFG.sl_date_floor,
                                 CFG.as_of_date)


def dq_expected_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver lines in a currency other than the expected one."""
    return (quality.dq_expected_value(silver_gl_of(spark, source_dir), "local_currency", CFG.currency)
            .select("company_code", "document_number", "account", "posting_date", "local_currency"))


def dq_value_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw GL lines carrying tax code E9."""
    return quality.dq_value_lookup(raw_gl(spark, source_dir), "tax_code", "E9")


def dq_pattern(spark: SparkSession, source_dir: str) -> DataFrame:
    """Up to ten raw amounts holding a stray double quote."""
    return quality.dq_pattern(raw_gl(spark, source_dir), "amount_in_local_currency", '"', 10,
                              ["document_number", "amount_in_local_currency"])


def dq_sample_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first 100 raw lines whose reference key is not 16 characters."""
    ref = F.col("reference_key_3")
    return quality.dq_sample_violations(raw_gl(spark, source_dir), ref.isNotNull() & (rtrim_length(ref) != 16),
                                        ["document_number", "reference_key_3", "account",
                                         "amount_in_local_currency"], 100)


def dq_non_negative(spark: SparkSession, source_dir: str) -> DataFrame:
    """Wide SL rows with a missing or negative total."""
    return quality.dq_non_negative(sl_daily_wide(spark, source_dir),
                                   ["total_amount_dr", "total_amount_cr", "reversal_flag_0", "reversal_flag_1"])


def dq_flag_domain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw SL rows whose reversal flag is missing or not 0/1."""
    return quality.dq_flag_domain(raw_sl(spark, source_dir), "transaction_reversal_flag", ["0", "1"])


def dq_validity_flag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every silver line flagged valid or invalid."""
    return quality.dq_validity_flag(silver_gl_of(spark, source_dir), CFG)


def gl_width_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared width, longest value and over-wide rows per raw GL text column."""
    return quality.width_check(raw_gl(spark, source_dir), CFG.gl_widths)


def approx_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL counts and approximate distinct counts of every raw GL column."""
    return profile.column_profile(raw_gl(spark, source_dir))


def approx_hot_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten accounts carrying the most raw GL lines."""
    return profile.hot_keys(raw_gl(spark, source_dir), "account", 10)


def approx_amount_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Amount quantiles per deposit code."""
    return profile.amount_quantiles(silver_gl_of(spark, source_dir), CFG)


# -- reports and documented options ------------------------------------------------

def _labelled(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.gl_lines_labelled(silver_gl_of(spark, source_dir), read_table(spark, source_dir, "gl_accounts"),
                                     read_table(spark, source_dir, "profit_centres"), CFG.broadcast_row_limit)


def gl_lines_labelled(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver lines with account and profit-centre labels."""
    return _labelled(spark, source_dir)


def gl_totals_by_branch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Debits and credits per month, region and branch.

    Only the profit-centre lookup is joined: the account lookup of the labelled
    lines has unique keys, so it changes neither the rows nor these totals.
    """
    lines = silver_gl_of(spark, source_dir).select(*reports.LABELLED_LINE_COLUMNS)
    return reports.gl_totals_by_branch(
        reports.with_branch(lines, read_table(spark, source_dir, "profit_centres"), CFG.broadcast_row_limit))


def open_items_by_account(spark: SparkSession, source_dir: str) -> DataFrame:
    """Uncleared lines per account."""
    return reports.open_items_by_account(silver_gl_of(spark, source_dir), read_table(spark, source_dir, "gl_accounts"),
                                         CFG.broadcast_row_limit)


def open_items_ageing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open lines per account in age buckets against the run date."""
    return reports.open_items_ageing(silver_gl_of(spark, source_dir), read_table(spark, source_dir, "gl_accounts"),
                                     CFG.as_of_date, max_broadcast_rows=CFG.broadcast_row_limit)


def prior_period_adjustments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Prior-period postings per month and document type."""
    return reports.prior_period_adjustments(silver_gl_of(spark, source_dir))


def enforce_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver lines marked KEPT or REJECTED by currency; rejected ones are quarantined."""
    marked = reports.enforce_currency(silver_gl_of(spark, source_dir), CFG.currency)
    store = fresh_store(spark, "enforce_currency")
    stored = store.publish("gl_currency_checked", marked)
    store.publish("gl_currency_quarantine", stored.filter(F.col("currency_status") == "REJECTED"))
    return stored


def resolve_null_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver lines without any amount removed."""
    return reports.resolve_null_amounts(silver_gl_of(spark, source_dir), "drop")


def normalize_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw code spellings of both sides with their normalised form."""
    return reports.normalize_codes(raw_gl(spark, source_dir), raw_sl(spark, source_dir))


def dedupe_gl_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct raw GL lines with their copy counts."""
    return reports.dedupe_gl_lines(raw_gl(spark, source_dir))


# -- subledger ------------------------------------------------------------------------

def aggregate_subledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """SL transactions rolled up to the daily export grain."""
    return subledger.aggregate_subledger(read_table(spark, source_dir, "sl_transactions"))


def subledger_feed_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SL export against the roll-up of its transactions."""
    return subledger.subledger_feed_check(aggregate_subledger(spark, source_dir), raw_sl(spark, source_dir))


def subledger_cutoff_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """The SL export against the transactions that had arrived by its 06:00 cut."""
    return subledger.subledger_cutoff_check(read_table(spark, source_dir, "sl_transactions"),
                                            raw_sl(spark, source_dir), 30)


def deposit_transaction_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Single SL transactions paired with ledger lines: matched, posted late, or on one side only."""
    return subledger.match_transactions(read_table(spark, source_dir, "sl_transactions"), silver_gl_of(spark, source_dir), CFG)


def deposit_variance_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every deposit variance split into its causes: a wrong export, late postings, missing or extra items, other accounts."""
    return explain.variance_bridge(recon_of(spark, source_dir), deposit_transaction_match(spark, source_dir), CFG)


def deposit_code_repair(spark: SparkSession, source_dir: str) -> DataFrame:
    """Codes suggested for deposit lines without a usable one, from the transactions that the ledger seems to miss."""
    return explain.suggest_codes(silver_gl_of(spark, source_dir), read_table(spark, source_dir, "sl_transactions"),
                                 deposit_transaction_match(spark, source_dir), max_broadcast_rows=CFG.broadcast_row_limit)


def customer_account_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lasting keys of all customer accounts, given load by load as the transactions arrived."""
    return account_keys.key_monthly_loads(fresh_store(spark, "customer_account_keys"), read_table(spark, source_dir, "sl_transactions"))


# -- bank ---------------------------------------------------------------------------

def _statements(spark: SparkSession, source_dir: str) -> DataFrame:
    lines = bank.statement_lines(read_table(spark, source_dir, "bank_feed_a"),
                                 read_table(spark, source_dir, "bank_feed_b"),
                                 read_table(spark, source_dir, "bank_accounts"), CFG.broadcast_row_limit)
    return bank.ingest_statements(lines)[0]


def _ledger_bank_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    return bank.bank_ledger_lines(silver_gl_of(spark, source_dir), read_table(spark, source_dir, "bank_accounts"),
                                  CFG.broadcast_row_limit)


def bank_statement_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both bank layouts in one statement table; unknown accounts quarantined."""
    feeds = [read_table(spark, source_dir, name) for name in ("bank_feed_a", "bank_feed_b", "bank_accounts")]
    return close.publish_statements(fresh_store(spark, "bank_statement_ingest"), *feeds, CFG)


def bank_ledger_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver lines on the banks' cash-at-bank accounts."""
    return _ledger_bank_lines(spark, source_dir)


def _recon_bank(spark: SparkSession, source_dir: str) -> DataFrame:
    return bank.recon_bank(_statements(spark, source_dir), _ledger_bank_lines(spark, source_dir), CFG)


def recon_bank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statement lines paired one to one with ledger bank lines."""
    return fresh_store(spark, "recon_bank").publish("recon_bank", _recon_bank(spark, source_dir))


def summary_bank_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bank reconciliation per account and day, published."""
    return _publish(spark, "summary_bank_daily", "summary_bank_daily",
                    {"summary_bank_daily": (bank.summary_bank_daily(_recon_bank(spark, source_dir)), ())})


def bank_timing_differences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Unpaired bank lines explained by a booking date up to three days apart."""
    return bank.bank_timing_differences(_recon_bank(spark, source_dir), 3)


def duplicate_statement_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statement lines repeated under a new line id."""
    return bank.duplicate_statement_lines(_statements(spark, source_dir))


def report_exceptions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Non-matched rows of both reconciliations, largest variance first, published."""
    report = exceptions.report_exceptions(recon_of(spark, source_dir), _recon_bank(spark, source_dir))
    return _publish(spark, "report_exceptions", close.EXCEPTIONS, {close.EXCEPTIONS: (report, ())})


# -- layer loads ----------------------------------------------------------------------

def bronze_gl_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw GL table, width-checked and published as a full refresh."""
    store = fresh_store(spark, "bronze_gl_load")
    store.commit(layers.stage_bronze(store, layers.BRONZE_GL, raw_gl(spark, source_dir), GL_RAW, CFG.gl_widths))
    return store.read(layers.BRONZE_GL)


def bronze_sl_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """The raw SL table, width-checked and published as a full refresh."""
    store = fresh_store(spark, "bronze_sl_load")
    store.commit(layers.stage_bronze(store, layers.BRONZE_SL, raw_sl(spark, source_dir), SL_RAW, CFG.sl_widths))
    return store.read(layers.BRONZE_SL)


def load_bronze(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both raw loads; one report row per table."""
    return layers.load_bronze(spark, raw_gl(spark, source_dir), raw_sl(spark, source_dir),
                              fresh_store(spark, "load_bronze"), CFG)


def _bronze_store(spark: SparkSession, source_dir: str, label: str, cfg: ReconConfig = CFG):
    store = fresh_store(spark, label)
    layers.load_bronze(spark, raw_gl(spark, source_dir), raw_sl(spark, source_dir), store, cfg)
    return store


def load_silver(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both silver tables rebuilt from raw; rows in = out + rejected."""
    return layers.load_silver(spark, _bronze_store(spark, source_dir, "load_silver"), CFG)


def load_gold(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact and dimension rebuilt from silver; their sizes."""
    store = _bronze_store(spark, source_dir, "load_gold")
    layers.load_silver(spark, store, CFG)
    return layers.load_gold(spark, store, CFG)


def load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Row counts and control totals of every layer table after a full load."""
    store = _bronze_store(spark, source_dir, "load_audit")
    layers.load_silver(spark, store, CFG)
    layers.load_gold(spark, store, CFG)
    tables = [layers.BRONZE_GL, layers.BRONZE_SL, layers.SILVER_GL, layers.SILVER_SL, layers.FACT, layers.DIM]
    return layers.record_audit(spark, store, tables, CFG.as_of)


def load_null_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULLs in every column of every layer table after a full load."""
    cfg = CFG.with_(count_nulls=True)
    store = _bronze_store(spark, source_dir, "load_null_audit", cfg)
    layers.load_silver(spark, store, cfg)
    layers.load_gold(spark, store, cfg)
    tables = [layers.BRONZE_GL, layers.BRONZE_SL, layers.SILVER_GL, layers.SILVER_SL, layers.FACT, layers.DIM]
    return layers.record_null_counts(spark, store, tables, CFG.as_of)


def daily_close_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole daily close; returns the deposits reconciliation it published."""
    return close.daily_close(spark, source_dir, fresh_store(spark, "daily_close"), CFG)


# -- accounting controls ----------------------------------------------------------

def trial_balance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly balances of every ledger account per company."""
    return controls.trial_balance(silver_gl_of(spark, source_dir), read_table(spark, source_dir, "gl_accounts"), CFG.broadcast_row_limit)


def unbalanced_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ledger documents whose debits and credits differ."""
    return controls.unbalanced_documents(silver_gl_of(spark, source_dir), silver_gl_rejects(spark, source_dir))


def bank_statement_proof(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether each day's statement lines add up to the balances that the bank states."""
    return controls.statement_proof(_statements(spark, source_dir), read_table(spark, source_dir, "bank_balances"),
                                    read_table(spark, source_dir, "bank_accounts"), CFG.broadcast_row_limit)


def bank_reconciliation_statement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each bank balance led over to the books day by day: in transit, only at the bank, unexplained."""
    return bank_balances.reconciliation_statement(
        _statements(spark, source_dir), _ledger_bank_lines(spark, source_dir), read_table(spark, source_dir, "bank_balances"),
        read_table(spark, source_dir, "bank_accounts"), CFG.broadcast_row_limit)


def bank_value_date_recon(spark: SparkSession, source_dir: str) -> DataFrame:
    """Statement lines paired with ledger lines on value date, beside their status by booking date."""
    return bank.recon_by_value_date(_statements(spark, source_dir), _ledger_bank_lines(spark, source_dir), CFG)


def sl_replay_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replayed SL transactions per business date and channel."""
    return controls.replay_report(read_table(spark, source_dir, "sl_transactions"))


# -- journal maintenance --------------------------------------------------------------

def _delta(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "gl_journal_delta")


def gl_incremental_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The journal after upserting extracts newer than the stored mark."""
    return merge_plan.run_incremental_merge(fresh_store(spark, "gl_incremental_merge"), raw_gl(spark, source_dir),
                                            _delta(spark, source_dir), CFG.broadcast_row_limit)


def gl_batch_replay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-batch log of replaying the extracts one batch at a time."""
    return merge_plan.run_batch_replay(spark, fresh_store(spark, "gl_batch_replay"), raw_gl(spark, source_dir),
                                       _delta(spark, source_dir), CFG.broadcast_row_limit)


def gl_document_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each ledger document across the extracts, stored with its lines."""
    store = fresh_store(spark, "gl_document_history")
    history.add_extracts(store, raw_gl(spark, source_dir), _delta(spark, source_dir), CFG.broadcast_row_limit)
    return history.document_history(store)


def reported_month_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accounts' months that later extracts changed after they were reported."""
    return restatement.changed_months(raw_gl(spark, source_dir), _delta(spark, source_dir), CFG)


def recon_deposits_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deposits reconciliation refreshed for the days a delta merge touched."""
    store = fresh_store(spark, "recon_deposits_incremental")
    return incremental.refresh_after_merge(spark, store, raw_gl(spark, source_dir), _delta(spark, source_dir),
                                           raw_sl(spark, source_dir), CFG)


def close_after_each_extract(spark: SparkSession, source_dir: str) -> DataFrame:
    """The deposits close repeated after every GL extract: exceptions opened and resolved by each run."""
    return incremental.close_after_each_extract(spark, fresh_store(spark, "close_after_each_extract"), raw_gl(spark, source_dir),
                                                _delta(spark, source_dir), raw_sl(spark, source_dir), CFG)


def gl_delta_stream_merge(spark: SparkSession, source_dir: str) -> DataFrame:
    """The journal after applying the extracts read as a stream."""
    return gl_delta.run_delta_stream(spark, fresh_store(spark, "gl_delta_stream_merge"), raw_gl(spark, source_dir),
                                     table_files(source_dir, "gl_journal_delta"))


def bank_feed_stream_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The statement table built from both bank feeds read as streams."""
    return bank_feeds.run_bank_streams(spark, fresh_store(spark, "bank_feed_stream_ingest"),
                                       table_files(source_dir, "bank_feed_a"), table_files(source_dir, "bank_feed_b"),
                                       read_table(spark, source_dir, "bank_accounts"))


def sl_transactions_stream_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """SL daily totals maintained from transactions read as a stream."""
    return sl_rollup.run_rollup_stream(spark, fresh_store(spark, "sl_transactions_stream_rollup"),
                                       table_files(source_dir, "sl_transactions"))
