"""Accounting controls: the trial balance, unbalanced documents, statement completeness and feed replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerloom.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join


def _or_zero(total, kind: str):
    return F.coalesce(total, F.lit(0)).cast(kind)


def trial_balance(silver_gl: DataFrame, gl_accounts: DataFrame, max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Opening balance, debits, credits and closing balance per company, account and month.

    Each account has all months from its first posting to the journal's last,
    also those without lines.  Lines are summed by month first, so the running
    balance works on one row a month however busy the account is.
    """
    account = ["company_code", "account"]
    monthly = (silver_gl.groupBy(F.upper(F.trim("company_code")).alias("company_code"), F.rtrim("account").alias("account"),
                                 F.trunc("posting_date", "month").alias("month"))
               .agg(_or_zero(F.sum("amount_dr"), "decimal(28,2)").alias("dr"), _or_zero(F.sum("amount_cr"), "decimal(28,2)").alias("cr")))
    last = silver_gl.agg(F.trunc(F.max("posting_date"), "month")).first()[0]
    order = Window.partitionBy(*account).orderBy("month")
    until = F.coalesce(F.add_months(F.lead("month").over(order), -1), F.lit(last).cast("date"))
    balances = monthly.select("*", F.sum(F.col("dr") - F.col("cr")).over(order).cast("decimal(38,2)").alias("closing_balance"),
                              until.alias("until"))
    months = balances.withColumn("month_start", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))))
    moved = F.col("month_start") == F.col("month")
    amount = lambda side: F.when(moved, F.col(side)).otherwise(0).cast("decimal(28,2)")
    filled = months.select(*account, "month_start", amount("dr").alias("amount_dr"), amount("cr").alias("amount_cr"), "closing_balance")
    closing, normal = F.col("closing_balance"), F.col("normal_balance")
    return lookup_join(filled, gl_accounts, "account", "left", max_broadcast_rows).select(
        *account, "month_start", "account_name", "account_group",
        (closing - F.col("amount_dr") + F.col("amount_cr")).cast("decimal(38,2)").alias("opening_balance"),
        "amount_dr", "amount_cr", "closing_balance",
        F.when(normal.isNotNull(), ((closing < 0) & (normal == "D")) | ((closing > 0) & (normal == "C"))).alias("against_normal"))


def unbalanced_documents(silver_gl: DataFrame, rejects: DataFrame) -> DataFrame:
    """Documents whose silver debits and credits differ, with their rejected and amountless lines."""
    document = [F.upper(F.trim(c)).alias(c) for c in ("company_code", "document_number")]
    kept = silver_gl.select(*document, "amount_dr", "amount_cr", F.lit(False).alias("rejected"))
    lines = kept.unionByName(rejects.select(*document, F.lit(True).alias("rejected")), allowMissingColumns=True)
    empty = F.col("amount_dr").isNull() & F.col("amount_cr").isNull()
    return (lines.groupBy("company_code", "document_number")
            .agg(F.count_if(~F.col("rejected")).alias("lines"),
                 _or_zero(F.sum("amount_dr"), "decimal(28,2)").alias("amount_dr"),
                 _or_zero(F.sum("amount_cr"), "decimal(28,2)").alias("amount_cr"),
                 F.count_if(~F.col("rejected") & empty).alias("lines_without_amount"),
                 F.count_if("rejected").alias("rejected_lines"))
            .where(F.col("amount_dr") != F.col("amount_cr"))
            .select("company_code", "document_number", "lines", "amount_dr", "amount_cr",
                    (F.col("amount_dr") - F.col("amount_cr")).alias("difference"), "lines_without_amount", "rejected_lines"))


def statement_proof(lines: DataFrame, balances: DataFrame, bank_accounts: DataFrame,
                    max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per bank account and day, whether the statement lines add up to the stated balances.

    ``lines`` are those of known accounts.  A statement breaks the chain when it
    doesn't open at the closing balance of its series' previous one.
    """
    accounts = bank_accounts.select(F.col("external_number").alias("account_number"), "bank_account")
    series = Window.partitionBy("bank_account", "series").orderBy("statement_date", "statement_id")
    stated = lookup_join(balances, accounts, "account_number", "inner", max_broadcast_rows).select(
        "bank_account", "statement_date", (F.col("closing_balance") - F.col("opening_balance")).alias("stated"),
        (F.col("opening_balance") != F.lag("closing_balance").over(series)).alias("breaks"), F.lit(True).alias("statement"))
    booked = lines.select("bank_account", F.col("posting_date").alias("statement_date"), "amount", F.lit(False).alias("statement"))
    days = (stated.unionByName(booked, allowMissingColumns=True).groupBy("bank_account", "statement_date")
            .agg(F.count_if("statement").alias("statements"), F.count_if(~F.col("statement")).alias("lines"),
                 _or_zero(F.sum("stated"), "decimal(29,2)").alias("stated_movement"),
                 _or_zero(F.sum("amount"), "decimal(28,2)").alias("line_movement"),
                 F.count_if("breaks").alias("opening_breaks")))
    difference = F.col("stated_movement") - F.col("line_movement")
    status = (F.when(F.col("statements") == 0, "NO STATEMENT").when(difference != 0, "INCOMPLETE")
              .when(F.col("opening_breaks") > 0, "OPENING BREAK").otherwise("PROVEN"))
    return days.select("bank_account", "statement_date", "statements", "lines", "stated_movement", "line_movement",
                       difference.alias("difference"), "opening_breaks", status.alias("status"))


def replay_report(txns: DataFrame) -> DataFrame:
    """Per business date and channel, how many SL transactions came more than once, and their extra amount."""
    copies = txns.groupBy("business_date", "channel", "txn_id").agg(
        F.count("*").alias("n"), (F.sum("amount") - F.max("amount")).alias("extra"))
    replayed = F.col("feed_rows") - F.col("transactions")
    return (copies.groupBy("business_date", "channel")
            .agg(F.sum("n").alias("feed_rows"), F.count("*").alias("transactions"),
                 F.count_if(F.col("n") > 1).alias("replayed_transactions"),
                 _or_zero(F.sum("extra"), "decimal(28,2)").alias("replayed_amount"))
            .select("business_date", "channel", "feed_rows", "transactions", replayed.alias("replayed_rows"),
                    "replayed_transactions", "replayed_amount", (replayed / F.col("feed_rows")).alias("replay_rate")))
