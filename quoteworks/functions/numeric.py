"""Numeric coercion of provider values.

Providers send numbers as JSON numbers, as quoted text with four decimals,
as 'N/A', as empty text or as bare NaN tokens.  These helpers bring all of
them to a plain double or NULL with JVM-side expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def finite_or_null(value: Column) -> Column:
    """NULL for NaN and for positive or negative infinity, else the value."""
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def to_number(text: Column, allow_percent: bool = False) -> Column:
    """Read text as a decimal number, or NULL.

    Surrounding white space is ignored; with ``allow_percent`` one trailing
    '%' is ignored too.  'N/A', empty text, NaN, infinities, dates and other
    text give NULL, and so does a number too large for a double.

    Spark's cast accepts exactly the decimal forms plus a few extras of the
    JVM's number reader (a 'd' or 'f' suffix, hexadecimal digits, the words
    NaN and Infinity); those are ruled out with cheap character tests
    instead of a regular expression, which keeps this on the hot path of
    every decoded field fast.
    """
    cleaned = F.trim(text.cast("string"))
    if allow_percent:
        cleaned = F.trim(F.regexp_replace(cleaned, r"%$", ""))
    parsed = cleaned.try_cast("double")
    last = F.lower(F.right(cleaned, F.lit(1)))
    plain = ~last.isin("d", "f") & ~F.contains(F.lower(cleaned), F.lit("x"))
    return F.when(plain, finite_or_null(parsed))


def pct_change(current: Column, previous: Column) -> Column:
    """(current - previous) / previous * 100; NULL if either is NULL or previous is 0."""
    return F.try_divide(current - previous, previous) * F.lit(100.0)
