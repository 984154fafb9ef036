"""Text helpers shared by cleansing and data-quality rules."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


WHITE_SPACE = " \t\n\r\f\v"


def strip(c: Column) -> Column:
    """Without surrounding white space of any kind."""
    return F.btrim(c, F.lit(WHITE_SPACE))


def rtrim_length(c: Column) -> Column:
    """Length ignoring trailing spaces, so 'ABC ' has length 3."""
    return F.length(F.rtrim(c))


def length_breaks(c: Column, n: int) -> Column:
    """A length rule's violation: NULL, or not n characters once trailing spaces go."""
    return c.isNull() | (rtrim_length(c) != n)


def blank_to_null(c: Column) -> Column:
    return F.when(c != "", c)


def normalize_reference(c: Column) -> Column:
    """Bank reference for matching: upper-cased, surrounding white space removed, empty -> NULL."""
    return blank_to_null(F.upper(strip(c)))
