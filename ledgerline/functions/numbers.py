"""Reading amounts and balances that arrive as text.

A value counts as a number when, after trimming spaces, it is a plain decimal:
optional sign, digits with an optional fraction (or a fraction alone), and an
optional exponent. ``NaN``, ``N/A``, empty text and thousands commas are not
numbers and read as null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal number: sign, digits or fraction, optional exponent.
NUMBER_REGEX = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_number(text: str | Column) -> Column:
    """True when the text (trimmed of spaces) is a plain decimal number; false for null."""
    return F.coalesce(F.trim(_col(text)).rlike(NUMBER_REGEX), F.lit(False))


def parse_number(text: str | Column) -> Column:
    """The text as a double, or null when it is not a plain decimal number."""
    t = F.trim(_col(text))
    return F.when(t.rlike(NUMBER_REGEX), t.try_cast("double"))
