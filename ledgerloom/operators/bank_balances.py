"""The bank reconciliation statement: from the balance that the bank states to the balance in the books."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ledgerloom.operators.joins import DEFAULT_BROADCAST_ROWS, lookup_join, sized

MONEY = "decimal(38,2)"


def reconciliation_statement(lines: DataFrame, ledger: DataFrame, balances: DataFrame, bank_accounts: DataFrame,
                             max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Per bank account and statement day: both balances, what is in transit, what only the bank has, and the rest.

    The journal has no opening balances, so the books open with the first balances
    that the bank states, and lines count from that day on.  Statement and ledger lines
    offset each other by reference and amount; which of them are open changes only on
    days with such lines, so each day adds its changes and the figures are running sums.
    """
    accounts = bank_accounts.select(F.col("external_number").alias("account_number"), "bank_account")
    stated = lookup_join(balances, accounts, "account_number", "inner", max_broadcast_rows)
    series = Window.partitionBy("bank_account", "series").orderBy("statement_date", "statement_id")
    before = F.lag("closing_balance").over(series)
    statements = stated.select(
        "bank_account", F.col("statement_date").alias("day"), F.when(before.isNull(), F.col("opening_balance")).alias("opening"),
        (F.col("closing_balance") - F.coalesce(before, "opening_balance")).alias("bank"), F.lit(1).alias("statements"))

    first = stated.groupBy("bank_account").agg(F.min("statement_date").alias("first_day"))
    item = ["bank_account", "reference", F.col("amount").cast("decimal(19,2)").alias("amount"), F.col("posting_date").alias("day")]
    daily = (ledger.select(*item, F.lit(1).alias("n")).unionByName(lines.select(*item, F.lit(-1).alias("n")))
             .join(sized(first, max_broadcast_rows), "bank_account").where("day >= first_day AND amount != 0")
             .groupBy("bank_account", "reference", "amount", "day").agg(F.sum("n").alias("n"), F.count_if(F.col("n") > 0).alias("booked")))
    excess = F.sum("n").over(Window.partitionBy("bank_account", "reference", "amount").orderBy("day"))
    grown = lambda part: (part(F.col("excess")) - part(F.col("excess") - F.col("n"))).cast("decimal(18,0)")
    changes = daily.withColumn("excess", excess).select(
        "bank_account", "day", (F.col("amount") * F.col("booked").cast("decimal(18,0)")).alias("book"),
        (F.col("amount") * grown(lambda n: F.greatest(n, F.lit(0)))).alias("in_transit"),
        (F.col("amount") * grown(lambda n: F.greatest(-n, F.lit(0)))).alias("bank_only"), grown(F.abs).alias("open_items"))

    stacked = statements.unionByName(changes, allowMissingColumns=True)
    days = stacked.groupBy("bank_account", "day").agg(*[F.sum(c).alias(c) for c in stacked.columns if c not in ("bank_account", "day")])
    account = Window.partitionBy("bank_account")
    so_far = lambda c: F.coalesce(F.sum(c).over(account.orderBy("day")), F.lit(0)).cast(MONEY)
    opening = F.sum("opening").over(account)
    figures = days.select("bank_account", F.col("day").alias("statement_date"), (opening + so_far("bank")).cast(MONEY).alias("bank_balance"),
                          (opening + so_far("book")).cast(MONEY).alias("book_balance"), so_far("in_transit").alias("in_transit"),
                          so_far("bank_only").alias("bank_only"), so_far("open_items").cast("bigint").alias("open_items"), "statements")
    rest = F.col("bank_balance") - F.col("book_balance") - F.col("bank_only") + F.col("in_transit")
    return figures.where("statements > 0").drop("statements").withColumn("unexplained", rest.cast(MONEY))
