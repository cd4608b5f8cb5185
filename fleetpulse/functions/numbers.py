"""Lenient number parsing for text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent, surrounded by
# optional white space.
DECIMAL_PATTERN = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def decimal_value(text: Column) -> Column:
    """The value of plain decimal text as a double (``1e400`` overflows to infinity), else null.

    The pattern admits no letters besides the exponent, so NaN and infinity
    spelled out never parse. Use :func:`finite` on the materialised result.
    """
    return F.when(text.rlike(DECIMAL_PATTERN), F.trim(text).try_cast("double"))


def finite(value: Column) -> Column:
    """``value`` unless it is infinite."""
    return F.when(F.abs(value) < float("inf"), value)


def finite_number(text: Column) -> Column:
    """The value of ``text`` as a finite double, else null (one expression, for single use)."""
    return finite(decimal_value(text))


def integer_text(text: Column) -> Column:
    """Decimal text truncated toward zero to an integer, as text (``7.0`` -> ``7``), however long it is; else null.

    Numbers with an exponent are exact to 32 digits, and longer ones to those that a double has; null if it is infinite.
    """
    whole = F.regexp_replace(text, r"^\s*\+?(-?)0*([0-9]*)[\s\S]*$", "$1$2")
    scaled = F.coalesce(F.regexp_replace(F.trim(text).try_cast("decimal(38,6)").cast("string"), r"\..*$", ""),
                        F.format_string("%.0f", finite(F.trim(text).try_cast("double"))))
    value = F.when(text.rlike(DECIMAL_PATTERN), F.when(text.rlike("[eE]"), F.when(finite_number(text).isNotNull(), scaled)).otherwise(whole))
    return F.regexp_replace(value, "^-?0?$", "0")
