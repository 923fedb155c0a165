"""Exact sums of raw amounts, which are too wide for one decimal column.

An amount of up to 78 digits is held as three columns of 26 digits each.  Every column is summed on its own, with
room for 10**10 entries in a group and 10**12 in a running total.  Carrying then brings a sum into its only form,
so that equal amounts have equal columns and sums do not depend on the order of rows.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PARTS = ("high", "middle", "low")
_DIGITS = 26


def amount_parts(value: Column | str) -> list[Column]:
    """The columns ``PARTS`` of a raw amount of 1 to 78 digits."""
    padded = F.lpad(value, len(PARTS) * _DIGITS, "0")
    return [
        F.substring(padded, 1 + i * _DIGITS, _DIGITS).cast(f"decimal({_DIGITS},0)").alias(name)
        for i, name in enumerate(PARTS)
    ]


def carried(high: Column, middle: Column, low: Column) -> Column:
    """A sum as a struct of ``PARTS`` that compares like the number; only ``high`` may be negative."""
    base = F.lit(Decimal(10**_DIGITS))

    def carry(above: Column, part: Column) -> tuple[Column, Column]:
        rest = F.pmod(part, base)
        return above + F.call_function("div", part - rest, base), rest

    middle, low = carry(middle, low)
    high, middle = carry(high, middle)
    return F.struct(*(part.cast("decimal(38,0)").alias(name) for name, part in zip(PARTS, (high, middle, low), strict=True)))


def is_positive(amount: Column) -> Column:
    """True when a carried sum is above zero."""
    return (amount["high"] >= 0) & (amount["high"] + amount["middle"] + amount["low"] > 0)


def as_digits(amount: Column) -> Column:
    """A carried sum as decimal digits without leading zeros, after a minus sign if it is negative."""
    negative = amount["high"] < 0
    size = F.when(negative, carried(*(-amount[name] for name in PARTS))).otherwise(amount)
    padded = F.concat(*(F.lpad(size[name].cast("string"), _DIGITS, "0") for name in PARTS))
    digits = F.regexp_replace(padded, "^0+(?=[0-9])", "")
    return F.when(negative, F.concat(F.lit("-"), digits)).otherwise(digits)
