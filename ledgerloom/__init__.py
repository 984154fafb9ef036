"""ledgerloom: ledger reconciliation on Spark.

General-ledger (GL), subledger (SL) and bank-statement exports are loaded into
raw (bronze), cleansed (silver) and reporting (gold) layers, checked for data
quality and compared by day, transaction code and line item.  Every operator is
a DataFrame-to-DataFrame function built from Spark's built-in expressions, so
Catalyst plans it and whole-stage code generation runs it; writes go through
``ledgerloom.sources.store``, which publishes a new table version only after
the write succeeded.
"""

from ledgerloom.config import ReconConfig, DEFAULT_CONFIG

__all__ = ["ReconConfig", "DEFAULT_CONFIG"]
