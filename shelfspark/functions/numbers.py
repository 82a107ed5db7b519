"""Numeric parsing, rounding and time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

_MICROS_PER_DAY = 86_400_000_000


def plain_number(col: Column) -> Column:
    """Parse text as a double when, after trimming spaces, it is a plain number.

    Currency signs, words, empty text and NULL give NULL, so ``'$36.00'`` and
    ``'see price in cart'`` are NULL while ``' 36 '`` is 36.0.
    """
    text = F.trim(col.cast("string"))
    return F.when(text.rlike(PLAIN_NUMBER_PATTERN), text.try_cast("double"))


def null_above(col: Column, limit: float, to_type: str = "double") -> Column:
    """Keep a numeric value up to ``limit`` (inclusive), else NULL; cast it."""
    value = col.try_cast(to_type)
    return F.when(value <= F.lit(limit), value)


def half_up_hundredths(numerator: Column, denominator: Column, scale: int = 100) -> Column:
    """``scale * numerator / denominator`` rounded half-up to a whole number (bigint).

    Exact integer arithmetic, so 23/40 at scale 100 gives 58.  NULL when the
    denominator is 0 or NULL.  Both inputs must be non-negative integers.
    """
    num = numerator.cast("long")
    den = denominator.cast("long")
    return F.when(
        den > 0,
        F.call_function("div", F.lit(2 * scale).cast("long") * num + den, F.lit(2).cast("long") * den),
    )


def half_up_ratio(numerator: Column, denominator: Column, decimals: int = 2,
                  times: int = 1) -> Column:
    """``times * numerator / denominator`` rounded half-up to ``decimals`` places, as double."""
    scale = 10 ** decimals
    return (half_up_hundredths(numerator, denominator, scale * times) / F.lit(float(scale))).cast("double")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))
