"""Scalar column expressions: time buckets, prices and raw amounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The zero address: "0x" followed by forty zero digits.  Mints come from it and
# burns go to it.
ZERO_ADDRESS = "0x" + "0" * 40

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

# A raw token amount is a non-negative integer of up to 78 decimal digits
# (2**256 - 1 has 78 digits).
RAW_AMOUNT_PATTERN = r"\A[0-9]{1,78}\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ts: Column | str = "ts") -> Column:
    """UTC calendar day of an epoch-seconds column.

    Computed from the number itself, so it does not move with the session
    time zone.
    """
    return F.date_from_unix_date(F.floor(_col(ts) / SECONDS_PER_DAY).cast("int"))


def hour_bucket(ts: Column | str = "ts", label_minutes: int = 30) -> Column:
    """Start of the UTC clock hour of ``ts`` plus ``label_minutes``, as a timestamp.

    Only the label moves; the bucket edges stay on the hour, so swaps at 10:05
    and 10:55 both land in the bucket labelled 10:30.
    """
    t = _col(ts)
    return F.timestamp_seconds(t - F.pmod(t, F.lit(SECONDS_PER_HOUR)) + label_minutes * 60)


def epoch_of_day(day: dt.date | str) -> int:
    """Epoch seconds of 00:00 UTC on ``day``."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return int(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc).timestamp())


def leg_price(usd: Column | str, amount: Column | str) -> Column:
    """Implied USD price of a leg: ``|usd / amount|``, NULL when the amount is 0 or NULL."""
    return F.abs(F.try_divide(_col(usd), _col(amount)))


def is_raw_amount(value: Column | str) -> Column:
    """True when ``value`` is 1 to 78 ASCII digits; NULL input gives NULL (not kept)."""
    return _col(value).rlike(RAW_AMOUNT_PATTERN)


def scaled_amount(value: Column | str, decimals: Column | str) -> Column:
    """Whole-token amount of a raw integer amount: ``double(value) / 10^decimals``."""
    return _col(value).try_cast("double") / F.pow(F.lit(10.0), _col(decimals))


def packed(text: Column | str) -> Column:
    """Text as bytes that take less room in a shuffle: ``0x`` and lower-case hex digits shrink to half.

    Different texts have different bytes, and ``unpacked`` gives back any text as it was.
    """
    text = _col(text)
    digits = F.unhex(F.substring(text, 3, F.length(text)))
    is_hex = F.concat(F.lit("0x"), F.lower(F.hex(digits))) == text
    return F.when(is_hex, F.concat(F.expr("X'01'"), digits)).otherwise(F.concat(F.expr("X'00'"), text.cast("binary")))


def unpacked(data: Column | str) -> Column:
    """The text that ``packed`` turned into these bytes."""
    data = _col(data)
    rest = F.substring(data, 2, F.length(data))
    is_hex = F.substring(data, 1, 1) == F.expr("X'01'")
    return F.when(is_hex, F.concat(F.lit("0x"), F.lower(F.hex(rest)))).otherwise(rest.cast("string"))


def with_packed(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with the named text columns ``packed``, for joins and groups by them."""
    return df.withColumns({name: packed(name) for name in names})


def with_unpacked(df: DataFrame, *names: str) -> DataFrame:
    """``df`` with the named columns as text again."""
    return df.withColumns({name: unpacked(name) for name in names})
