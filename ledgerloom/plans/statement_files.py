"""Bank statements in any layout, where a layout is data.

A layout says which column of a file holds what, and how amounts are written; a new
bank needs a new entry in a table or a JSON file, not new code.  It gives no date
format: that is found from the dates themselves, as the one format that
reads most of them.  Where two formats read equally many, every line of the file is
quarantined, since any guess could swap days and months.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import Optional

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ledgerloom.functions import normalize_reference
from ledgerloom.operators.joins import sized
from ledgerloom.schemas import AMOUNT, STATEMENT
from ledgerloom.sources.store import TableStore

DATE_FORMATS = {"YYYY-MM-DD": "yyyy-MM-dd", "DD/MM/YYYY": "dd/MM/yyyy", "MM/DD/YYYY": "MM/dd/yyyy"}
LOADED, QUARANTINED = "statement_files", "statement_files_quarantine"
LOADED_COLUMNS = T.StructType([*STATEMENT.fields, T.StructField("date_format", T.StringType())])
QUARANTINE_COLUMNS = T.StructType([*LOADED_COLUMNS.fields, T.StructField("external_number", T.StringType()), T.StructField("reason", T.StringType())])


@dataclass(frozen=True)
class Layout:
    """How one bank writes its statements; all fields but the marks name columns.

    The amount is either in ``amount``, negated where ``direction`` holds ``money_out_mark``, or split
    into ``money_in`` and ``money_out``, both unsigned.
    """

    name: str
    columns: tuple[str, ...]
    line_id: str
    account: str
    posting_date: str
    value_date: str
    reference: str
    description: str
    currency: Optional[str] = None
    amount: Optional[str] = None
    direction: Optional[str] = None
    money_out_mark: Optional[str] = None
    money_in: Optional[str] = None
    money_out: Optional[str] = None
    decimal_mark: str = "."
    thousands_mark: str = ","

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, T.StringType()) for c in self.columns])

    def _number(self, column: str) -> Column:
        plain = F.replace(F.col(column), F.lit(self.thousands_mark), F.lit(""))
        return F.replace(plain, F.lit(self.decimal_mark), F.lit(".")).try_cast(AMOUNT)

    def signed_amount(self) -> Column:
        if self.money_in:
            return F.coalesce(self._number(self.money_in), -self._number(self.money_out))
        value = self._number(self.amount)
        return F.when(F.col(self.direction) == self.money_out_mark, -value).otherwise(value) if self.direction else value


def date_format_of(lines: DataFrame, layout: Layout) -> Optional[str]:
    """The format that reads most of a file's dates, both date columns counted; None on a tie.  One pass."""
    dates = (layout.posting_date, layout.value_date)
    read = lambda pattern: reduce(lambda a, b: a + b, [F.count(F.try_to_date(F.col(c), pattern)) for c in dates])
    counts = lines.agg(*[read(pattern).alias(name) for name, pattern in DATE_FORMATS.items()]).first().asDict()
    best = [name for name, n in counts.items() if n == max(counts.values())]
    return best[0] if len(best) == 1 else None


def statement_lines(lines: DataFrame, layout: Layout) -> DataFrame:
    """A file's text lines as statement lines; dates that its format can't read are NULL."""
    found = date_format_of(lines, layout)
    day = lambda c: F.try_to_date(F.col(c), DATE_FORMATS[found]) if found else F.lit(None).cast("date")
    return lines.select(
        F.col(layout.line_id).cast("bigint").alias("line_id"), F.col(layout.account).alias("external_number"),
        day(layout.posting_date).alias("posting_date"), day(layout.value_date).alias("value_date"),
        normalize_reference(F.col(layout.reference)).alias("reference"), layout.signed_amount().cast(AMOUNT).alias("amount"),
        (F.col(layout.currency) if layout.currency else F.lit(None).cast("string")).alias("currency"),
        F.col(layout.description).alias("description"), F.lit(layout.name).alias("source_layout"), F.lit(found).cast("string").alias("date_format"))


def load_statements(store: TableStore, files: list[tuple[DataFrame, Layout]], bank_accounts: DataFrame,
                    max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """All files in one statement table; lines of unknown accounts or ambiguous files go to the quarantine, with the reason."""
    accounts = bank_accounts.select(F.col("external_number").alias("_known"), "bank_account")
    lines = reduce(DataFrame.unionByName, [statement_lines(df, layout) for df, layout in files])
    joined = lines.join(sized(accounts, max_broadcast_rows), F.col("external_number") == F.col("_known"), "left").drop("_known")
    reason = F.when(F.col("date_format").isNull(), "ambiguous dates").when(F.col("bank_account").isNull(), "unknown account")
    store.commit(*store.stage_split(joined.withColumn("reason", reason), {
        LOADED: ("reason IS NULL", LOADED_COLUMNS), QUARANTINED: ("reason IS NOT NULL", QUARANTINE_COLUMNS)}, ["posting_date"]))
    return store.read(LOADED)
