"""Bank reconciliation: statement lines of two layouts against ledger bank lines.

Statement and ledger lines share one shape (bank account, day, reference,
signed amount).  Lines pair one to one in two passes, both built from
per-key ``row_number`` windows and a grouped union instead of joins:

1. within (account, day, reference) -- NULL references equal -- lines of
   equal amount pair by occurrence (statements by line id, ledger lines by
   document number);
2. leftovers of non-NULL references pair by rank of (amount, id) within the
   key, MATCHED when the difference is within tolerance, else VARIANCE.

Whatever is left is STMT ONLY or GL ONLY, so every line appears exactly once.
The windows partition by the full match key including the amount (pass 1),
so a busy account-day with NULL references still spreads over many tasks.
"""

from __future__ import annotations

from typing import Optional

from pyspark.sql import DataFrame, Window, functions as F, types as T

from ledgerloom.config import DEFAULT_CONFIG, ReconConfig
from ledgerloom.functions import normalize_dates, normalize_reference, signed_net
from ledgerloom.operators.joins import sized
from ledgerloom.operators.keys import DEFAULT_HOT_ROWS, dealt, has_hot_groups, ranked_groups
from ledgerloom.operators.matching import matched_by_date
from ledgerloom.sources.store import work_root
from ledgerloom.operators.reconcile import tolerance_literal
from ledgerloom.schemas import AMOUNT

STATEMENT_COLUMNS = ["line_id", "bank_account", "posting_date", "value_date", "reference", "amount",
                     "currency", "description", "source_layout"]
BANK_KEY = ["bank_account", "posting_date", "reference"]


# -- statements -------------------------------------------------------------------

def layout_a_lines(feed_a: DataFrame) -> DataFrame:
    """Layout A: signed amount and ISO dates as given."""
    return feed_a.select(
        F.col("stmt_line_id").alias("line_id"), F.col("account_iban").alias("external_number"),
        F.col("booking_date").alias("posting_date"), "value_date",
        normalize_reference(F.col("reference")).alias("reference"),
        F.col("amount").cast(AMOUNT).alias("amount"), "currency", "description",
        F.lit("A").alias("source_layout"))


def layout_b_lines(feed_b: DataFrame, date_format: str = "dd/MM/yyyy") -> DataFrame:
    """Layout B: DD/MM/YYYY text dates, unsigned decimal-comma amount with a D/C indicator."""
    unsigned = F.replace(F.col("amount"), F.lit(","), F.lit(".")).try_cast(AMOUNT)
    return feed_b.select(
        F.col("entry_no").alias("line_id"), F.col("acct").alias("external_number"),
        normalize_dates(F.col("entry_date"), [date_format]).alias("posting_date"),
        normalize_dates(F.col("value_date"), [date_format]).alias("value_date"),
        normalize_reference(F.col("ref")).alias("reference"),
        F.when(F.col("dc") == "D", -unsigned).otherwise(unsigned).alias("amount"),
        F.lit(None).cast("string").alias("currency"), F.col("narrative").alias("description"),
        F.lit("B").alias("source_layout"))


def statement_lines(feed_a: DataFrame, feed_b: DataFrame, bank_accounts: DataFrame,
                    max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Both layouts with ``bank_account`` looked up by exact external number.

    ``bank_account`` is NULL for lines of unknown accounts; ``ingest_statements``
    splits those off as the quarantine.
    """
    accounts = bank_accounts.select(F.col("external_number").alias("_ext"), "bank_account")
    lines = layout_a_lines(feed_a).unionByName(layout_b_lines(feed_b))
    joined = lines.join(sized(accounts, max_broadcast_rows), F.col("external_number") == F.col("_ext"), "left")
    return joined.select(*STATEMENT_COLUMNS, "external_number")


def ingest_statements(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(statement table rows, quarantined lines of unknown accounts)."""
    known = lines.filter(F.col("bank_account").isNotNull()).select(*STATEMENT_COLUMNS)
    unknown = lines.filter(F.col("bank_account").isNull())
    return known, unknown


def bank_ledger_lines(silver_gl: DataFrame, bank_accounts: DataFrame,
                      max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Silver lines on each bank account's cash-at-bank GL account, signed as money into the bank."""
    accounts = bank_accounts.select(F.col("gl_account").alias("_gl_account"), "bank_account")
    joined = silver_gl.join(sized(accounts, max_broadcast_rows),
                            F.rtrim(F.col("account")) == F.col("_gl_account"), "inner")
    return joined.select(
        "bank_account", "posting_date",
        normalize_reference(F.col("reference_key_3")).alias("reference"),
        "document_number",
        signed_net(F.col("amount_dr"), F.col("amount_cr")).alias("amount"))


def duplicate_statement_lines(statements: DataFrame) -> DataFrame:
    """Groups of two or more lines equal in account, dates, reference and amount (NULL equal)."""
    return (statements.groupBy("bank_account", "posting_date", "value_date", "reference", "amount")
            .agg(F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id"),
                 F.max("line_id").alias("last_line_id"))
            .filter(F.col("copies") >= 2))


# -- pairing ----------------------------------------------------------------------

_D19 = T.DecimalType(19, 2)


def _stacked_lines(statements: DataFrame, ledger: DataFrame) -> DataFrame:
    """Both sides in one frame: side 'S' (statement) or 'G' (ledger), amount as DECIMAL(19,2) in ``_amt``."""
    s = statements.select(
        *BANK_KEY, F.col("line_id").alias("stmt_line_id"), F.col("amount").alias("stmt_amount"),
        F.lit(None).cast("string").alias("gl_document_number"), F.lit(None).cast(_D19).alias("gl_amount"),
        F.lit("S").alias("_side"), F.col("amount").cast(_D19).alias("_amt"))
    g = ledger.select(
        *BANK_KEY, F.lit(None).cast("bigint").alias("stmt_line_id"), F.lit(None).cast(AMOUNT).alias("stmt_amount"),
        F.col("document_number").alias("gl_document_number"), F.col("amount").cast(_D19).alias("gl_amount"),
        F.lit("G").alias("_side"), F.col("amount").cast(_D19).alias("_amt"))
    return s.unionByName(g)


def _collapse(df: DataFrame, keys: list) -> DataFrame:
    """One row per group of at most one statement line and one ledger line."""
    return (df.groupBy(*keys)
            .agg(F.max("stmt_line_id").alias("stmt_line_id"), F.max("stmt_amount").alias("stmt_amount"),
                 F.max("gl_document_number").alias("gl_document_number"), F.max("gl_amount").alias("gl_amount"),
                 F.sum("_s").alias("_s"), F.sum("_g").alias("_g")))


def _pairs(df: DataFrame, rows: int, keys: list, order_by: list, occ: str, hot_rows: Optional[int],
           then=lambda d: d) -> DataFrame:
    """Number each side within ``keys`` and collapse equal numbers into pairs; ``df`` has up to ``rows`` rows.

    With ``hot_rows`` None every group is known to be small: one hash
    partitioning of ``keys`` serves the numbering window and the grouping.
    Otherwise groups above ``hot_rows`` rows are numbered across many tasks
    (see ``ranked_groups``) and collapsed separately.
    """
    group = [*keys, "_gocc"]
    if hot_rows is None:
        numbered = dealt(df, rows, *keys).withColumn(
            occ, F.row_number().over(Window.partitionBy(*keys, "_side").orderBy(*order_by)))
        return _collapse(then(numbered), group)
    cold, hot = ranked_groups(df, [*keys, "_side"], order_by, occ, hot_by=keys, hot_rows=hot_rows)
    return _collapse(then(cold), group).unionByName(_collapse(then(hot), group))


def recon_bank(statements: DataFrame, ledger: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG,
               hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """One row per statement/ledger pair or unpaired line, with variance and status.

    Pass 1 numbers lines within (key, amount, side) and pairs equal numbers;
    pass 2 re-groups on (key, group kind, amount-or-NULL): pending lines of a
    non-NULL reference meet per key, while matched and NULL-reference lines
    keep their pass-1 identity and stay spread by amount.  Each pass is one
    hash partitioning shared by its window and its grouping; a group larger
    than ``hot_rows`` is ranked across tasks instead of in one window.
    """
    lines = _stacked_lines(statements, ledger).withColumn(
        "_s", F.when(F.col("_side") == "S", 1).otherwise(0)).withColumn("_g", 1 - F.col("_s"))
    # Every pass-1 and pass-2 group lies inside one (account, day, reference) key, so when no key
    # exceeds hot_rows no group can, and both passes take the plain two-shuffle path.  The input is
    # materialised once for the size check and the passes.
    work_root(lines.sparkSession)
    lines = lines.checkpoint(eager=True)
    rows = lines.count()
    guard = hot_rows if has_hot_groups(lines, BANK_KEY, hot_rows) else None
    # Pass 1: equal key and amount pair by occurrence (statements by line id, ledger by document number).
    p1 = _pairs(lines, rows, [*BANK_KEY, "_amt"], [F.col("stmt_line_id"), F.col("gl_document_number")], "_occ",
                guard, lambda d: d.withColumn("_gocc", F.col("_occ")))
    # Pass 2: leftovers of non-NULL references pair by rank of (amount, id) within the key.
    matched = (F.col("_s") > 0) & (F.col("_g") > 0)
    pending = ~matched & F.col("reference").isNotNull()
    side = F.when(F.col("_s") > 0, F.lit("S")).otherwise(F.lit("G"))
    staged = p1.select(
        *BANK_KEY, "stmt_line_id", "stmt_amount", "gl_document_number", "gl_amount", "_s", "_g",
        F.col("_gocc").alias("_occ"), side.alias("_side"),
        F.when(matched, F.lit("M")).when(pending, F.lit("P")).otherwise(side).alias("_kind"),
        F.when(pending, F.lit(None).cast(_D19)).otherwise(F.col("_amt")).alias("_gamt"))
    order2 = [F.col("stmt_amount"), F.col("stmt_line_id"), F.col("gl_amount"), F.col("gl_document_number")]
    p2 = _pairs(staged, rows, [*BANK_KEY, "_kind", "_gamt"], order2, "_occ2", guard,
                lambda d: d.withColumn("_gocc", F.when(F.col("_kind") == "P", F.col("_occ2"))
                                       .otherwise(F.col("_occ"))))
    tol = tolerance_literal(cfg.tolerance)
    both = (F.col("_s") > 0) & (F.col("_g") > 0)
    close_enough = F.abs(F.col("stmt_amount") - F.col("gl_amount")) <= tol
    status = (F.when(F.col("_kind") == "M", F.lit("MATCHED"))
              .when(both & close_enough, F.lit("MATCHED"))
              .when(both, F.lit("VARIANCE"))
              .when(F.col("_s") > 0, F.lit("STMT ONLY"))
              .otherwise(F.lit("GL ONLY")))
    variance = (F.coalesce(F.col("stmt_amount"), F.lit(0).cast(AMOUNT))
                - F.coalesce(F.col("gl_amount"), F.lit(0).cast(_D19)))
    return p2.select(*BANK_KEY, "stmt_line_id", "gl_document_number", "stmt_amount", "gl_amount",
                     variance.alias("variance"), status.alias("status"))


def recon_by_value_date(statements: DataFrame, ledger: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """The pairing of ``recon_bank`` with statement lines on their value date, beside their status by booking date."""
    valued = recon_bank(statements.withColumn("posting_date", F.col("value_date")), ledger, cfg)
    line = ["bank_account", "stmt_line_id"]
    booked = recon_bank(statements, ledger, cfg).where(F.col("stmt_line_id").isNotNull()).select(
        *line, F.col("posting_date").alias("booking_date"), F.col("status").alias("booking_status"))
    lag = F.when(F.col("stmt_line_id").isNotNull(), F.datediff("posting_date", "booking_date"))
    return valued.join(booked, line, "left").select(
        "bank_account", F.col("posting_date").alias("value_date"), "reference", "stmt_line_id", "booking_date",
        "gl_document_number", "stmt_amount", "gl_amount", "variance", "status", lag.alias("value_lag_days"), "booking_status")


def summary_bank_daily(recon: DataFrame) -> DataFrame:
    """Per bank account and day: statement and ledger totals, variance, line counts, day status."""
    agg = (recon.groupBy("bank_account", "posting_date")
           .agg(F.sum(F.coalesce(F.col("stmt_amount"), F.lit(0).cast(AMOUNT))).alias("stmt_total"),
                F.sum(F.coalesce(F.col("gl_amount"), F.lit(0).cast(_D19))).alias("gl_total"),
                F.count(F.lit(1)).alias("lines"),
                F.count_if(F.col("status") == "MATCHED").alias("lines_matched")))
    return agg.select("bank_account", "posting_date", "stmt_total", "gl_total",
                      (F.col("stmt_total") - F.col("gl_total")).alias("variance"), "lines", "lines_matched",
                      F.when(F.col("lines") == F.col("lines_matched"), F.lit("MATCHED"))
                      .otherwise(F.lit("VARIANCE")).alias("status"))


def bank_timing_differences(recon: DataFrame, max_lag_days: int = 3, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Unpaired statement and ledger lines that differ only by booking date.

    Among STMT ONLY and GL ONLY rows with a reference, lines of the same bank
    account, reference and amount pair one to one if their dates lie up to
    ``max_lag_days`` days apart, either way.  Statement lines choose in the order
    of date and line id, each the earliest ledger line still free.
    """
    keys = ["bank_account", "reference", "amount"]
    stmt = recon.where("status = 'STMT ONLY'").select(
        "bank_account", "reference", F.col("stmt_amount").cast(_D19).alias("amount"), "posting_date", "stmt_line_id")
    gl = recon.where("status = 'GL ONLY'").select(
        "bank_account", "reference", F.col("gl_amount").alias("amount"), "posting_date", "gl_document_number")
    pairs = matched_by_date(stmt, gl, keys, "posting_date", -max_lag_days, max_lag_days, hot_rows=hot_rows)
    return pairs.where("left IS NOT NULL AND right IS NOT NULL").select(
        *keys, F.col("right.posting_date").alias("gl_posting_date"), F.col("left.posting_date").alias("stmt_posting_date"),
        F.datediff("left.posting_date", "right.posting_date").alias("lag_days"), "left.stmt_line_id", "right.gl_document_number")
