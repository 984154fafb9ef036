"""Column-level building blocks.

Each function maps Columns to a Column using only Spark built-ins, so the
result stays inside whole-stage code generation.  Operators compose them.
"""

from ledgerloom.functions.amounts import (
    clean_amount_text, amount_text_is_valid, parse_amount, debit_part, credit_part,
    signed_net, zero_if_null,
)
from ledgerloom.functions.codes import (
    normalize_code, base_code, has_prefix, reversal_from_suffix, sl_join_code,
)
from ledgerloom.functions.labels import (
    clearing_status, document_type_label, prior_period_flag, decode_category,
    decode_reversal_flag, yes_no,
)
from ledgerloom.functions.text import rtrim_length, blank_to_null, normalize_reference, length_breaks
from ledgerloom.functions.dates import normalize_dates

__all__ = [
    "clean_amount_text", "amount_text_is_valid", "parse_amount", "debit_part", "credit_part",
    "signed_net", "zero_if_null", "normalize_code", "base_code", "has_prefix",
    "reversal_from_suffix", "sl_join_code", "clearing_status", "document_type_label",
    "prior_period_flag", "decode_category", "decode_reversal_flag", "yes_no", "rtrim_length",
    "blank_to_null", "normalize_reference", "length_breaks", "normalize_dates",
]
