"""From a deposit variance to what caused it, and from a line without a usable code to the code it should carry."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ledgerloom.config import DEFAULT_CONFIG, ReconConfig
from ledgerloom.functions import has_prefix, normalize_code
from ledgerloom.operators.joins import DEFAULT_BROADCAST_ROWS, sized
from ledgerloom.operators.subledger import transaction_code

KEY = ["posting_date", "transaction_code"]
PARTS = ["out_of_scope", "export_difference", "missing_in_ledger", "posted_later", "posted_from_earlier", "ledger_only", "other_lines"]


def variance_bridge(recon: DataFrame, matches: DataFrame, cfg: ReconConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every variance of the deposits reconciliation split into seven causes that add up to it.

    ``recon`` are the reconciliation's rows, ``matches`` single transactions and ledger
    lines as ``match_transactions`` pairs them.  A transaction counts on its business
    date, a line on its posting date.  Days and codes on which no cause has an amount
    are left out; those whose causes cancel out stay.  A single grouping of both inputs,
    summed in each task first, so a busy code needs no care.
    """
    sides = F.array(F.struct(F.col("business_date").alias("posting_date"), F.lit("txn").alias("item")),
                    F.struct(F.col("gl_posting_date").alias("posting_date"), F.lit("line").alias("item")))
    net = F.when(F.col("side") == "D", F.col("amount")).when(F.col("side") == "C", -F.col("amount"))
    is_txn, status = F.col("item") == "txn", F.col("status")
    items = (matches.select("transaction_code", "status", net.alias("net"), F.inline(sides))
             .where(status != F.when(is_txn, "GL ONLY").otherwise("TXN ONLY"))
             .select(*KEY, F.when(is_txn, F.col("net")).alias("txns"), F.when(~is_txn, F.col("net")).alias("lines"),
                     F.when(status == "TXN ONLY", F.col("net")).alias("missing_in_ledger"),
                     F.when(is_txn & (status == "POSTED LATE"), F.col("net")).alias("posted_later"),
                     F.when(~is_txn & (status == "POSTED LATE"), -F.col("net")).alias("posted_from_earlier"),
                     F.when(status == "GL ONLY", -F.col("net")).alias("ledger_only")))
    totals = recon.select(*KEY, "variance", (F.col("sl_dr") - F.col("sl_cr")).alias("sl"), (F.col("gl_dr") - F.col("gl_cr")).alias("gl"))
    stacked = totals.unionByName(items, allowMissingColumns=True)
    sums = stacked.groupBy(*KEY).agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,2)").alias(c) for c in stacked.columns if c not in KEY])
    causes = {"export_difference": F.col("sl") - F.col("txns"), "other_lines": F.col("lines") - F.col("gl")}
    scoped = has_prefix(F.col("transaction_code"), cfg.deposit_prefixes)
    part = lambda c: F.when(scoped == (c != "out_of_scope"), F.col("variance") if c == "out_of_scope" else causes.get(c, F.col(c))).otherwise(0)
    return (sums.select(*KEY, F.col("variance").cast("decimal(30,2)").alias("variance"), *[part(c).cast("decimal(38,2)").alias(c) for c in PARTS])
            .where(" OR ".join(f"{c} != 0" for c in PARTS)))


def suggest_codes(silver_gl: DataFrame, txns: DataFrame, matches: DataFrame, account_prefix: str = "21001",
                  max_days_late: int = 3, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Customer-deposit lines whose code no transaction has, with the code that the ledger's missing transactions suggest.

    A candidate is a transaction without a ledger line that has the line's side and
    amount and is up to ``max_days_late`` days older.  Candidates are summed up by side,
    amount and the dates they could be posted on, so a line meets one row however many
    it has.  There is a suggestion only if they all have the same code.
    """
    known = txns.select(transaction_code().alias("_code")).where("_code IS NOT NULL").distinct()
    posted = F.sequence("business_date", F.date_add("business_date", max_days_late))
    missing = (matches.where("status = 'TXN ONLY'").select("side", "amount", "transaction_code", F.explode(posted).alias("posting_date"))
               .groupBy("side", "amount", "posting_date")
               .agg(F.count("*").alias("candidates"), F.min("transaction_code").alias("_first"), F.max("transaction_code").alias("_last")))
    lines = silver_gl.where(F.col("account").startswith(account_prefix)).select(
        "document_number", "posting_date", F.when(F.col("amount_dr").isNotNull(), "D").when(F.col("amount_cr").isNotNull(), "C").alias("side"),
        F.coalesce("amount_dr", "amount_cr").alias("amount"), F.col("transaction_code").alias("given_code"),
        normalize_code(F.col("transaction_code")).alias("_code"))
    return (lines.join(sized(known, max_broadcast_rows), "_code", "left_anti").join(missing, ["side", "amount", "posting_date"], "left")
            .select("document_number", "posting_date", "side", "amount", "given_code", F.coalesce("candidates", F.lit(0)).alias("candidates"),
                    F.when(F.col("_first") == F.col("_last"), F.col("_first")).alias("suggested_code")))
