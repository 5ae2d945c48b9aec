"""Parsers for text dates, amounts and flags, as native Spark expressions.

Each parser is tolerant: a value it cannot read becomes null instead of
failing the job, which matters under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardlift.functions.text import ANY_WHITESPACE

# Spellings read as true and as false, after trimming spaces and lower-casing.
TRUE_TOKENS = ["true", "1", "s", "si", "sí"]
FALSE_TOKENS = ["false", "0", "n", "no"]

# Epoch numbers are recognised by digit count: 12-13 digits are milliseconds, 10 are seconds.
EPOCH_MILLIS_PATTERN = "^-?[0-9]{12,13}\\z"
EPOCH_SECONDS_PATTERN = "^-?[0-9]{10}\\z"

# Calendar patterns tried in this order after the epoch forms; the regex gives the
# exact shape each Spark datetime pattern accepts.
DATETIME_FORMATS = [
    ("^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z", "yyyy-MM-dd HH:mm:ss"),
    ("^[0-9]{4}-[0-9]{2}-[0-9]{2}\\z", "yyyy-MM-dd"),
    ("^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}\\z", "dd/MM/yyyy HH:mm:ss"),
    ("^[0-9]{2}/[0-9]{2}/[0-9]{4}\\z", "dd/MM/yyyy"),
]

# Shapes of the plain dates that auditing raw text accepts (no epochs): year first, also as ISO
# text with a 'T' and an optional trailing 'Z', or day first.
YEAR_FIRST_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2}|T[0-9]{2}:[0-9]{2}:[0-9]{2}Z?)?\\z"
DAY_FIRST_PATTERN = "^[0-9]{2}/[0-9]{2}/[0-9]{4}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\\z"

# Characters an amount may carry around its digits: dollar sign, thousands comma, ASCII whitespace.
AMOUNT_NOISE = "[$, \\t\\n\\x0B\\f\\r]"
PLAIN_DECIMAL_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\\z"
# A plain number as a lenient numeric cast reads it: decimal with optional exponent.
PLAIN_NUMBER_PATTERN = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_boolean(c: str | Column) -> Column:
    """Three-valued flag: known spellings give true or false, anything else null."""
    v = F.lower(F.trim(_col(c).cast("string")))
    return (
        F.when(v.isin(TRUE_TOKENS), F.lit(True))
        .when(v.isin(FALSE_TOKENS), F.lit(False))
        .otherwise(F.lit(None).cast("boolean"))
    )


def _guarded_format(v: Column, pattern: str, fmt: str) -> Column:
    return F.when(v.rlike(pattern), F.try_to_timestamp(v, F.lit(fmt)))


def parse_mixed_timestamp(c: str | Column, formats=DATETIME_FORMATS) -> Column:
    """Read a time written as epoch milliseconds, epoch seconds or a calendar pattern.

    The first form that matches the space-trimmed text wins. Milliseconds are
    truncated toward zero to whole seconds. Impossible calendar dates and any
    other text give null. Times are UTC.
    """
    v = F.trim(_col(c).cast("string"))
    n = v.try_cast("long")
    whole_seconds = ((n - n % 1000) / 1000).cast("long")
    parts = [
        F.when(v.rlike(EPOCH_MILLIS_PATTERN), F.timestamp_seconds(whole_seconds)),
        F.when(v.rlike(EPOCH_SECONDS_PATTERN), F.timestamp_seconds(n)),
    ]
    parts += [_guarded_format(v, pattern, fmt) for pattern, fmt in formats]
    return F.coalesce(*parts)


def parse_amount(c: str | Column) -> Column:
    """Amount text to decimal(18,2): drop '$', ',' and whitespace, keep the sign.

    A comma is always a thousands separator. Values round half up; text that
    is not a plain signed decimal, or does not fit, gives null.
    """
    v = F.regexp_replace(_col(c), AMOUNT_NOISE, "")
    return F.when(v.rlike(PLAIN_DECIMAL_PATTERN), v.try_cast("decimal(18,2)"))


def is_plain_date_text(c: str | Column) -> Column:
    """True when the text, without outer whitespace, is a real calendar date in a plain format.

    Once its shape fits, a plain cast tells whether the date exists, which takes far less
    time than parsing by a pattern.
    """
    v = F.btrim(_col(c), F.lit(ANY_WHITESPACE))
    turned = F.concat(v.substr(7, 4), F.lit("-"), v.substr(4, 2), F.lit("-"), v.substr(1, 2), v.substr(11, 9))
    date = F.when(v.rlike(YEAR_FIRST_PATTERN), v).when(v.rlike(DAY_FIRST_PATTERN), turned)
    return date.try_cast("timestamp").isNotNull()


def is_plain_amount(c: str | Column) -> Column:
    """True when the text, without outer whitespace, is a signed decimal number with optional exponent."""
    return F.coalesce(F.btrim(_col(c), F.lit(ANY_WHITESPACE)).rlike(PLAIN_NUMBER_PATTERN), F.lit(False))
