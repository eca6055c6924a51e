"""Text cleaning and number parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing characters with codes U+0000 to U+0020 (what Java's
# String.trim removes; Spark's trim only removes spaces).
_CTL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"
# A plain decimal number: optional sign, digits with an optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# The same between characters that strip_ctl removes; the cast to double ignores them too.
_EDGED_DECIMAL = r"^[\x00-\x20]*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)[\x00-\x20]*\z"
# A decimal number that may carry an exponent, as in 1.5e-3.
DECIMAL_OR_SCIENTIFIC = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ctl(c) -> Column:
    """Remove leading and trailing characters U+0000..U+0020."""
    return F.regexp_replace(_col(c), _CTL_EDGES, "")


def is_plain_decimal(c) -> Column:
    """True when the text, stripped, is a plain decimal number; null stays null."""
    return strip_ctl(c).rlike(PLAIN_DECIMAL)


def parse_decimal(c) -> Column:
    """Text to double when it is a plain decimal number, else null (never an error)."""
    return F.when(_col(c).rlike(_EDGED_DECIMAL), _col(c).try_cast("double"))


def parse_number(c) -> Column:
    """Text to double for decimal or scientific notation, else null."""
    s = strip_ctl(c)
    return F.when(s.rlike(DECIMAL_OR_SCIENTIFIC), s.try_cast("double"))
