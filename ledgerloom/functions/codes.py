"""Transaction-code rules.

A GL deposit code is an eight-letter family prefix, five digits and one
reversal digit (0 normal, 1 reversal).  The SL export keeps the reversal digit
in its own column; silver appends it so both sides share one spelling.
Comparisons and grouping use the normalised form: surrounding spaces removed,
upper-cased, so codes differing only in case or padding meet.
"""

from __future__ import annotations

from functools import reduce
from typing import Iterable

from pyspark.sql import Column, functions as F

from ledgerloom.functions.text import strip


def normalize_code(c: Column) -> Column:
    return F.upper(strip(c))


def base_code(c: Column) -> Column:
    """The code without its last character, whatever that character is."""
    return F.left(c, F.length(c) - 1)


def has_prefix(c: Column, prefixes: Iterable[str]) -> Column:
    """True when the code starts with a listed prefix, ignoring case; NULL codes are False."""
    upper = F.upper(c)
    test = reduce(lambda a, b: a | b, [upper.startswith(p.upper()) for p in prefixes])
    return F.coalesce(test, F.lit(False))


def reversal_from_suffix(c: Column, prefixes: Iterable[str]) -> Column:
    """'Reversal' / 'Normal' from the last character of an in-scope code, else NULL."""
    in_scope = has_prefix(c, prefixes)
    last = F.right(c, F.lit(1))
    return (F.when(in_scope & (last == "1"), F.lit("Reversal"))
            .when(in_scope & (last == "0"), F.lit("Normal")))


def sl_join_code(code: Column, raw_flag: Column) -> Column:
    """Append the raw reversal flag to an SL code when the flag is '0' or '1'."""
    return F.when(raw_flag.isin("0", "1"), F.concat(code, raw_flag)).otherwise(code)
