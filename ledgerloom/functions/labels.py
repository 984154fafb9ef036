"""Label columns derived in silver: clearing status, document type, flags."""

from __future__ import annotations

from typing import Iterable

from pyspark.sql import Column, functions as F


def clearing_status(c: Column) -> Column:
    """First match wins: NULL -> Open; contains 'cleared' -> Cleared; 'posted' -> Posted; else unchanged.

    The export's status icons hold backslashes and mixed case, so matching is
    case-insensitive on a substring.
    """
    lowered = F.lower(c)
    return (F.when(c.isNull(), F.lit("Open"))
            .when(lowered.contains("cleared"), F.lit("Cleared"))
            .when(lowered.contains("posted"), F.lit("Posted"))
            .otherwise(c))


def document_type_label(upper_type: Column, labels: Iterable[tuple[str, str]]) -> Column:
    """Description of an upper-cased document type; unknown or NULL gives 'N/A'."""
    expr = None
    for code, label in labels:
        expr = (F.when(upper_type == code, F.lit(label)) if expr is None
                else expr.when(upper_type == code, F.lit(label)))
    return expr.otherwise(F.lit("N/A"))


def prior_period_flag(posting_date: Column, document_date: Column) -> Column:
    """'Yes' when the posting month is later than the document month, else 'No'.

    Month boundaries are compared, not day distances: Jan 31 -> Feb 1 is a
    prior-period posting, Jan 1 -> Jan 31 is not.  A NULL date gives 'No'.
    """
    later = F.trunc(posting_date, "month") > F.trunc(document_date, "month")
    return F.when(later, F.lit("Yes")).otherwise(F.lit("No"))


def decode_category(raw: Column) -> Column:
    return F.when(raw == "0", F.lit("Debit")).when(raw == "1", F.lit("Credit"))


def decode_reversal_flag(raw: Column) -> Column:
    return F.when(raw == "0", F.lit("Normal")).when(raw == "1", F.lit("Reversal"))


def yes_no(cond: Column) -> Column:
    return F.when(cond, F.lit("Yes")).otherwise(F.lit("No"))
