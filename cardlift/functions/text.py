"""Text rules for categories and missing-value tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values that mean "missing" once trimmed of spaces and lower-cased.
PSEUDO_NULL_TOKENS = ["", "nan", "null", "none", "n/a"]

# Card type spellings mapped to their canonical name, after normalize_category.
CARD_TYPE_SYNONYMS = {"f": "fisica", "fisica": "fisica", "física": "fisica", "v": "virtual", "virtual": "virtual"}

# ASCII whitespace, the class the cleaning rules collapse (space, tab, LF, VT, FF, CR).
ASCII_WHITESPACE_RUN = "[ \\t\\n\\x0B\\f\\r]+"

# Whitespace of any kind, as Python's str.strip understands it; profiling strips these.
ANY_WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
# The same characters one after the other, for trimming.
ANY_WHITESPACE = "".join(c for c in map(chr, range(0x3001)) if c.isspace())


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_pseudo_null(c: str | Column) -> Column:
    """True when the space-trimmed, lower-cased text is a missing token."""
    return F.lower(F.trim(_col(c))).isin(PSEUDO_NULL_TOKENS)


def null_pseudo_missing(c: str | Column) -> Column:
    """Null out missing tokens; every other value keeps its spaces."""
    c = _col(c)
    return F.when(is_pseudo_null(c), F.lit(None).cast("string")).otherwise(c)


def normalize_category(c: str | Column) -> Column:
    """Collapse whitespace runs to one space, trim spaces, lower-case. Accents stay."""
    return F.lower(F.trim(F.regexp_replace(_col(c), ASCII_WHITESPACE_RUN, " ")))


def normalize_card_type(c: str | Column) -> Column:
    """normalize_category, then map card type synonyms; unknown values pass through."""
    v = normalize_category(c)
    mapping = F.create_map(*[F.lit(x) for kv in CARD_TYPE_SYNONYMS.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, v), v)


def normalize_transaction_type(c: str | Column) -> Column:
    """normalize_category, then each space becomes an underscore."""
    return F.regexp_replace(normalize_category(c), " ", "_")


def strip_whitespace(c: str | Column) -> Column:
    """Remove leading and trailing whitespace of any kind; inner spaces stay."""
    pattern = f"^{ANY_WHITESPACE_CLASS}+|{ANY_WHITESPACE_CLASS}+$"
    return F.regexp_replace(_col(c), pattern, "")


def strip_lower(c: str | Column) -> Column:
    """strip_whitespace, then lower-case: the profiling view of a raw category."""
    return F.lower(strip_whitespace(c))
