"""What wallets hold over time: exact balances, periods of holding and monthly statements."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tokenledger.functions import is_raw_amount, utc_day, with_packed, with_unpacked
from tokenledger.functions.exact import PARTS, amount_parts, as_digits, carried, is_positive
from tokenledger.operators.events import distinct_transfers
from tokenledger.operators.gains import price_on_days


def raw_entries(transfers: DataFrame) -> DataFrame:
    """``account, token, day`` and the amount in ``PARTS``: a debit and a credit for each distinct valid transfer.

    Parties that are NULL have no entry.
    """
    valid = transfers.where(is_raw_amount("value"))
    distinct = distinct_transfers(valid, ["ts", "from_addr", "to_addr", "address", "value"])
    parts = distinct.select("from_addr", "to_addr", F.col("address").alias("token"), utc_day().alias("day"), *amount_parts("value"))
    sides = F.array(
        F.struct(F.col("from_addr").alias("account"), *((-F.col(name)).alias(name) for name in PARTS)),
        F.struct(F.col("to_addr").alias("account"), *PARTS),
    )
    return parts.select("token", "day", F.inline(sides)).where(F.col("account").isNotNull())


def raw_balances(transfers: DataFrame) -> DataFrame:
    """Balance of every account in every token: ``account, token, balance`` as digits, negative ones with a minus sign."""
    sums = raw_entries(transfers).groupBy("account", "token").agg(*(F.sum(name).alias(name) for name in PARTS))
    return sums.select("account", "token", as_digits(carried(*map(F.col, PARTS))).alias("balance"))


def holding_periods(transfers: DataFrame) -> DataFrame:
    """One row per account, token and unbroken run of days that ended with a balance above zero.

    ``first_day`` opens the run and ``end_day`` is the first day after it, NULL while the token is still held.
    ``peak`` is the highest of the run's balances at the end of a day.  Amounts are summed per day first, so the
    windows of an account and token hold at most one row per calendar day.
    """
    key = ["account", "token"]
    by_day = Window.partitionBy(*key).orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    daily = raw_entries(transfers).groupBy(*key, "day").agg(*(F.sum(name).alias(name) for name in PARTS))
    balances = daily.select(
        *key, "day", F.lead("day").over(by_day).alias("next_day"),
        carried(*(F.sum(name).over(so_far) for name in PARTS)).alias("balance"),
    )
    held = is_positive(F.col("balance"))
    runs = balances.withColumn("run", F.count_if(~held).over(so_far)).where(held)
    return runs.groupBy(*key, "run").agg(
        F.min("day").alias("first_day"), F.max_by("next_day", "day").alias("end_day"), F.max("balance").alias("peak")
    ).select(*key, "first_day", "end_day", as_digits(F.col("peak")).alias("peak"))


def monthly_statements(entries: DataFrame, newest: DataFrame, daily_prices: DataFrame) -> DataFrame:
    """USD statement of each account and month: ``opening_usd, received_usd, sent_usd, gain_usd, closing_usd``.

    ``entries`` are ledger entries (``account, token, day, amount``) and ``newest`` holds their newest day as
    ``anchor``.  Months run from an account's first entry to that day, idle ones included.  Movements count at the
    close of their day, positive balances at that of the month's last day, each time the latest close known then.
    What has no price adds nothing.  ``gain_usd`` is the change in worth that movements do not explain.
    """
    key = ["account", "token"]
    month, final = F.trunc("day", "month").alias("month"), F.trunc("anchor", "month")
    final_month = F.broadcast(newest.select(final.alias("final")))
    daily = entries.groupBy(*key, "day").agg(
        F.sum(F.greatest("amount", F.lit(0.0))).alias("received"), F.sum(F.greatest(-F.col("amount"), F.lit(0.0))).alias("sent")
    )
    # Days of movements are bounded by the calendar, so both price tables grow with tokens and days only.
    days = daily_prices.select("token").distinct().crossJoin(
        F.broadcast(newest.crossJoin(daily_prices.agg(F.min("day").alias("start"))))
    ).where("start <= last_day(anchor)")
    every_day = days.select("token", F.explode(F.sequence("start", F.last_day("anchor"))).alias("day"))
    prices = price_on_days(every_day, daily_prices).where(F.col("price_usd").isNotNull())
    monthly = with_packed(daily.join(prices, ["token", "day"], "left"), *key).groupBy(*key, month).agg(
        F.sum(F.col("received") - F.col("sent")).alias("change"),
        *(F.coalesce(F.sum(F.col(name) * F.col("price_usd")), F.lit(0.0)).alias(f"{name}_usd") for name in ("received", "sent")),
    )
    by_month = Window.partitionBy(*key).orderBy("month")
    # An account has at most one row per token and month here.  Together from now on, they need no further shuffle,
    # least of all once each balance has become a row per month.
    balances = monthly.repartition("account").crossJoin(final_month).select(
        *key, "month", "final", "received_usd", "sent_usd",
        F.sum("change").over(by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("balance"),
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), "final").alias("until"),
    )
    # A balance stands for every month up to the next change; the row of the change itself carries the movements.
    standing = balances.select(
        "*", F.explode(F.sequence("month", "until", F.expr("interval 1 month"))).alias("at")
    ).select(
        *key, "balance", "at",
        *(F.when(F.col("at") == F.col("month"), F.col(name)).otherwise(F.lit(0.0)).alias(name) for name in ("received_usd", "sent_usd")),
    )
    closes = with_packed(prices.where(F.col("day") == F.last_day("day")), "token").select(
        "token", F.trunc("day", "month").alias("at"), "price_usd"
    )
    worth = F.when(F.col("balance") > 0, F.col("balance") * F.col("price_usd"))
    statements = standing.join(closes, ["token", "at"], "left").groupBy("account", F.col("at").alias("month")).agg(
        F.sum("received_usd").alias("received_usd"), F.sum("sent_usd").alias("sent_usd"), F.coalesce(F.sum(worth), F.lit(0.0)).alias("closing_usd")
    )
    opening = F.lag("closing_usd", 1, 0.0).over(Window.partitionBy("account").orderBy("month"))
    gain = F.col("closing_usd") - F.col("opening_usd") - F.col("received_usd") + F.col("sent_usd")
    return with_unpacked(statements.withColumn("opening_usd", opening), "account").select(
        "account", "month", "opening_usd", "received_usd", "sent_usd", gain.alias("gain_usd"), "closing_usd"
    )
