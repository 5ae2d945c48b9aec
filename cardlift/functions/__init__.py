"""Column expressions: value rules applied to whole columns inside Spark."""

from cardlift.functions.parsing import (
    is_plain_amount,
    is_plain_date_text,
    parse_amount,
    parse_boolean,
    parse_mixed_timestamp,
)
from cardlift.functions.text import (
    PSEUDO_NULL_TOKENS,
    is_pseudo_null,
    normalize_card_type,
    normalize_category,
    normalize_transaction_type,
    null_pseudo_missing,
    strip_lower,
    strip_whitespace,
)
from cardlift.functions.time import month_start, whole_days_between

__all__ = [
    "PSEUDO_NULL_TOKENS",
    "is_plain_amount",
    "is_plain_date_text",
    "is_pseudo_null",
    "month_start",
    "normalize_card_type",
    "normalize_category",
    "normalize_transaction_type",
    "null_pseudo_missing",
    "parse_amount",
    "parse_boolean",
    "parse_mixed_timestamp",
    "strip_lower",
    "strip_whitespace",
    "whole_days_between",
]
