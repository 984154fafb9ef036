"""What later ledger extracts change in months that were already reported."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerloom.config import DEFAULT_CONFIG, ReconConfig
from ledgerloom.functions import normalize_code
from ledgerloom.operators.cleanse import silver_gl
from ledgerloom.operators.joins import sized
from ledgerloom.operators.merge import DOC_KEY, current_lines, split_delta, with_doc_key

MONTH = ["company_code", "account", "month_start"]


def changed_months(export: DataFrame, delta: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Debits and credits of every account's month before and after the extracts, where a document changed them.

    Only documents that were sent again can differ, so only their lines are compared
    one by one; all others enter as monthly sums.  Changes that cancel out are listed too.
    """
    current = current_lines(split_delta(delta)[0], cfg.broadcast_row_limit)
    sent_again = sized(current.select(*DOC_KEY).distinct(), cfg.broadcast_row_limit)

    def lines(raw: DataFrame, sign: int) -> DataFrame:
        return silver_gl(raw, cfg).select(
            normalize_code(F.col("company_code")).alias("company_code"), F.rtrim("account").alias("account"),
            F.trunc("posting_date", "month").alias("month_start"), normalize_code(F.col("document_number")).alias("document"),
            *[(F.coalesce(c, F.lit(0)) * sign).cast("decimal(18,2)").alias(c) for c in ("amount_dr", "amount_cr")])

    sums = lambda df, *keys: df.groupBy(*keys).agg(F.sum("amount_dr").alias("dr"), F.sum("amount_cr").alias("cr"))
    replaced = with_doc_key(export).join(sent_again, DOC_KEY, "left_semi")
    changes = (sums(lines(replaced, -1).unionByName(lines(current, 1)), *MONTH, "document").where("dr != 0 OR cr != 0")
               .groupBy(*MONTH).agg(F.sum("dr").alias("_dr"), F.sum("cr").alias("_cr"), F.count("*").alias("documents")))
    money = lambda c, kind="decimal(28,2)": c.cast(kind)
    dr, cr = (F.coalesce(c, F.lit(0)) for c in ("dr", "cr"))
    return changes.join(sums(lines(export, 1), *MONTH), MONTH, "left").select(
        *MONTH, money(dr).alias("dr_before"), money(cr).alias("cr_before"), money(dr + F.col("_dr")).alias("dr_after"),
        money(cr + F.col("_cr")).alias("cr_after"), money(F.col("_dr") - F.col("_cr"), "decimal(30,2)").alias("net_change"), "documents")
