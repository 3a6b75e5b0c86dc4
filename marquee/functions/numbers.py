"""Strict parsing of numbers stored as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Plain decimal or scientific notation: optional sign, digits with an optional
# fraction (or a bare fraction), optional exponent. No spaces, suffixes, hex,
# NaN or infinity spellings.
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def parse_decimal_text(text: Column) -> Column:
    """The double written in ``text``, or null when it is not a finite decimal number."""
    value = F.when(text.rlike(DECIMAL_TEXT), text.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)
