"""Lasting integer keys for customer accounts, load after load.

The key table is stored.  A load looks up which of its accounts are new, numbers
them after the highest key given so far, and adds them as a part of their own; earlier
parts are never written again, so a key never changes.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, functions as F

from ledgerloom.operators.keys import dense_row_number
from ledgerloom.sources.store import TableStore

KEYS = "customer_account_keys"


def add_accounts(store: TableStore, rows: DataFrame, load: _dt.date) -> None:
    """Give the accounts in ``rows`` that have no key the next ones, in byte order; NULL gets none.

    A load that brings nothing new leaves the table as it is, so it can run again.
    """
    accounts = rows.select("customer_account").where("customer_account IS NOT NULL").distinct()
    given = 0
    if store.exists(KEYS):
        accounts = accounts.join(store.read(KEYS), "customer_account", "left_anti")
        given = store.properties(KEYS)["given"]
    numbered = dense_row_number(accounts, [F.col("customer_account").asc()], "_n").checkpoint()
    new = numbered.count()
    if new or not store.exists(KEYS):
        keyed = numbered.select((F.col("_n") + given).alias("account_key"), "customer_account", F.lit(load).alias("first_load"), F.lit(given).alias("_after"))
        store.commit(store.stage_parts(KEYS, keyed, "_after", [str(given)], {"given": given + new}))


def key_monthly_loads(store: TableStore, txns: DataFrame) -> DataFrame:
    """Treat transactions as one load per calendar month of arrival, in order; returns the key table."""
    month = F.trunc(F.col("ingested_at"), "month")
    # Calendar months: the one small set brought to the driver.
    for load in sorted(r[0] for r in txns.select(month.alias("m")).distinct().collect() if r[0]):
        after = (load.replace(day=28) + _dt.timedelta(days=4)).replace(day=1)
        arrived = F.col("ingested_at")
        add_accounts(store, txns.where((arrived >= F.lit(load).cast("timestamp_ntz")) & (arrived < F.lit(after).cast("timestamp_ntz"))), load)
    if not store.exists(KEYS):  # no load at all: publish the table without rows
        add_accounts(store, txns, _dt.date(1970, 1, 1))
    return store.read(KEYS)
