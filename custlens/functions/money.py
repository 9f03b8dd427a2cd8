"""Amount and ratio expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Transaction types that take money out of an account; every other type,
# including unknown spellings and null, is a credit.
DEBIT_TYPES = ("withdrawal", "purchase")


def signed_amount(txn_type: Column, amount: Column,
                  debit_types: Sequence[str] = DEBIT_TYPES) -> Column:
    """-amount for an exact debit type, +amount otherwise; null stays null."""
    amt = amount.cast("bigint")
    return F.when(txn_type.isin(list(debit_types)), -amt).otherwise(amt)


def percent(part: Column, whole: Column) -> Column:
    """100 x part / whole as a double; null when whole is 0 or null."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def int_div(a: Column, b: Column) -> Column:
    """Integer division truncating toward zero (SQL ``div``); null when b is 0."""
    a = a.cast("bigint")
    b = b.cast("bigint")
    return F.when(b != 0, F.call_function("div", a, b))


def int_div_round_half_up(a: Column, b: Column) -> Column:
    """a / b rounded to the nearest integer, exact halves up (b > 0)."""
    a = a.cast("bigint")
    b = b.cast("bigint")
    num = a * 2 + b
    den = b * 2
    # floor division for a possibly negative numerator and positive divisor
    return F.when(b > 0, F.call_function("div", num - F.pmod(num, den), den))


def percent_truncated(part: Column, whole: Column) -> Column:
    """100 x part div whole, truncated toward zero; null when whole is 0."""
    return int_div(part.cast("bigint") * 100, whole)


def percent_rounded(part: Column, whole: Column) -> Column:
    """100 x part / whole to the nearest whole number, halves up."""
    return int_div_round_half_up(part.cast("bigint") * 100, whole)


def percent_one_decimal(part: Column, whole: Column) -> Column:
    """100 x part / whole to one decimal place, halves up, as a double.

    Rounded in integer arithmetic (tenths of a percent), so 1 of 3 gives
    exactly 33.3 and a binary-fraction near-half never rounds the wrong way.
    """
    tenths = int_div_round_half_up(part.cast("bigint") * 1000, whole)
    return tenths.cast("double") / F.lit(10.0)
