"""Money columns: parsing export text into DECIMAL(18,2) and splitting signs.

Amounts are never doubles.  Sums of DECIMAL(18,2) widen to (28,2) and
differences of sums to (29,2), which is the precision the reports carry.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F, types as T

AMOUNT = T.DecimalType(18, 2)

# An export amount, once commas and surrounding spaces are gone: optional sign,
# then digits with at most one point, wherever it stands, and at most 16 digits
# before it.  Anything else (a stray quote, a trailing minus, parentheses, a
# lone point) is unreadable and the line is rejected.
AMOUNT_TEXT_PATTERN = r"^[+-]?([0-9]{1,16}(\.[0-9]*)?|\.[0-9]+)\z"


def clean_amount_text(c: Column) -> Column:
    """Drop thousands commas and surrounding spaces."""
    return F.trim(F.replace(c, F.lit(","), F.lit("")))


def amount_text_is_valid(cleaned: Column) -> Column:
    return cleaned.rlike(AMOUNT_TEXT_PATTERN)


def parse_amount(c: Column) -> Column:
    """Export text to DECIMAL(18,2), rounding half away from zero.

    NULL for NULL text and for unreadable text; callers tell the two apart
    with ``c.isNotNull() & parse_amount(c).isNull()``.  A value that rounds past
    16 integer digits also comes back NULL rather than failing the job.
    """
    cleaned = clean_amount_text(c)
    return F.when(amount_text_is_valid(cleaned), cleaned.try_cast(AMOUNT))


def debit_part(v: Column) -> Column:
    """Positive amounts are debits; zero and NULL give NULL."""
    return F.when(v > 0, v)


def credit_part(v: Column) -> Column:
    """Negative amounts are credits, reported as absolute values."""
    return F.when(v < 0, F.abs(v))


def zero_if_null(c: Column, dtype: T.DataType = AMOUNT) -> Column:
    return F.coalesce(c, F.lit(0).cast(dtype))


def signed_net(dr: Column, cr: Column) -> Column:
    """Debit minus credit with NULL as zero: DECIMAL(19,2) for two (18,2) inputs."""
    return zero_if_null(dr) - zero_if_null(cr)
