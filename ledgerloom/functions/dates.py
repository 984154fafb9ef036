"""Date text from source systems to ISO dates."""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, functions as F


def normalize_dates(c: Column, formats: Sequence[str]) -> Column:
    """The first format that reads the text wins; text no format reads gives NULL (never an error)."""
    return F.coalesce(*[F.try_to_date(c, fmt) for fmt in formats])
