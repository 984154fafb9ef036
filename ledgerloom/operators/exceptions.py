"""One exceptions report over both reconciliations, largest variance first."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F, types as T

from ledgerloom.operators.keys import dense_row_number
from ledgerloom.operators.reconcile import variance_magnitude

D30 = T.DecimalType(30, 2)
EXCEPTION_COLUMNS = ["recon_type", "posting_date", "transaction_code", "bank_account", "reference",
                     "stmt_line_id", "gl_document_number", "status", "variance", "magnitude"]


def report_exceptions(recon_deposits: DataFrame, recon_bank: DataFrame) -> DataFrame:
    """Every non-matched row of both reconciliations with a global rank.

    Magnitude is the larger absolute debit/credit variance for deposits and
    the absolute variance for bank lines.  Ranks come from a range-partitioned
    sort, not a single-task window.
    """
    null_s, null_l = F.lit(None).cast("string"), F.lit(None).cast("bigint")
    dep = recon_deposits.filter(F.col("status") != "MATCHED").select(
        F.lit("DEPOSITS").alias("recon_type"), "posting_date", "transaction_code",
        null_s.alias("bank_account"), null_s.alias("reference"), null_l.alias("stmt_line_id"),
        null_s.alias("gl_document_number"), "status", F.col("variance").cast(D30).alias("variance"),
        variance_magnitude().cast(D30).alias("magnitude"))
    bank = recon_bank.filter(F.col("status") != "MATCHED").select(
        F.lit("BANK").alias("recon_type"), "posting_date", null_s.alias("transaction_code"),
        "bank_account", "reference", "stmt_line_id", "gl_document_number", "status",
        F.col("variance").cast(D30).alias("variance"), F.abs(F.col("variance")).cast(D30).alias("magnitude"))
    order = [F.col("magnitude").desc_nulls_last()] + [F.col(c).asc_nulls_first() for c in EXCEPTION_COLUMNS[:7]]
    return dense_row_number(dep.unionByName(bank), order, "exception_rank")
