"""Run parameters shared by every operator.

A frozen dataclass, so a run's rules are fixed once and can be passed to any
Spark job (it is small and picklable).  Nothing here is data-dependent.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass, field, replace

# Eight-letter code prefixes of the deposit-movement transaction families.
# A GL line is in scope for the deposits reconciliation when its code starts
# with one of these (compared without regard to case).
DEPOSIT_PREFIXES = (
    "DPCASHDR", "DPCASHCR", "DPXFERDR", "DPXFERCR", "DPCHEQDR", "DPCHEQCR",
    "DPWIREDR", "DPWIRECR", "DPFEESDR", "DPINTRCR", "DPATMWDR", "DPPOSTCR",
)

# Document-type codes of the GL export and their descriptions; any other
# (upper-cased) code is described as "N/A".
DOCUMENT_TYPE_LABELS = (
    ("SA", "Manual Journal Entry"),
    ("ZA", "Automated Journal Entry"),
    ("SB", "Batch Journal Entry"),
    ("AB", "Reversal - Journal Entry"),
    ("KR", "Vendor Invoice"),
    ("KZ", "Vendor Payment"),
    ("WE", "Goods Receipt"),
    ("RE", "MIR7 - Park"),
    ("KA", "Reversal - Vendor Invoice"),
)

# Document types that are reversals by nature: journal reversal, vendor-invoice
# reversal and batch journal entry.
REVERSAL_DOCUMENT_TYPES = ("AB", "KA", "SB")

# Declared widths (characters) of the text columns of the raw GL table.
GL_WIDTHS = (
    ("cleared_open_items_symbol", 50),
    ("company_code", 20),
    ("account", 20),
    ("document_number", 50),
    ("document_type", 10),
    ("reference_key_3", 50),
    ("amount_in_local_currency", 30),
    ("local_currency", 10),
    ("tax_code", 10),
    ("clearing_document", 30),
    ("je_text", 300),
    ("profit_center", 10),
    ("cost_center", 10),
    ("transaction_code", 50),
)

# Declared widths of the text columns of the raw SL table.
SL_WIDTHS = (
    ("transaction_type_code", 100),
    ("transaction_category", 5),
    ("transaction_reversal_flag", 5),
)


@dataclass(frozen=True)
class ReconConfig:
    """Rules of one reconciliation run.

    ``as_of`` is the run's clock: silver's upper date bound and the load stamp
    written to silver and gold.  Pin it for reproducible runs.
    """

    deposit_prefixes: tuple[str, ...] = DEPOSIT_PREFIXES
    document_type_labels: tuple[tuple[str, str], ...] = DOCUMENT_TYPE_LABELS
    reversal_document_types: tuple[str, ...] = REVERSAL_DOCUMENT_TYPES
    currency: str = "USD"
    sl_date_floor: _dt.date = _dt.date(2020, 1, 1)
    gl_bronze_date_floor: _dt.date = _dt.date(2025, 1, 1)
    silver_date_floor: _dt.date = _dt.date(2020, 1, 1)
    as_of: _dt.datetime = _dt.datetime(2026, 1, 15, 12, 0, 0)
    tolerance: str = "0.00"
    gl_widths: tuple[tuple[str, int], ...] = GL_WIDTHS
    sl_widths: tuple[tuple[str, int], ...] = SL_WIDTHS
    # Reference tables above this many rows are joined by shuffle, not broadcast.
    broadcast_row_limit: int = 1_000_000
    # Whether layer loads also count the NULLs of every column while writing.
    count_nulls: bool = False
    gl_source_name: str = "gl_journal_export"
    sl_source_name: str = "sl_aggregates_export"
    side_labels: tuple[str, str] = field(default=("GL", "SL"))

    @property
    def as_of_date(self) -> _dt.date:
        return self.as_of.date()

    def with_(self, **changes) -> "ReconConfig":
        return replace(self, **changes)


DEFAULT_CONFIG = ReconConfig()
