"""Tumbling-window metrics per client: windowed sums, bills and payment counts.

Windows are epoch-aligned and half-open, ``[window_start, window_end)``, and a
record is placed by its event time ``ts``, however late it arrives. The bill of
a window is the absolute difference of the client's payments and credits in
it, and exists only when the window holds both kinds. Months are calendar
months, which a fixed-width window cannot express, so they group on the first
day of the UTC month instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eurotally.functions.time import tumbling_start, utc_month
from eurotally.operators.metrics import credit_sum, payment_sum

BILL_SECONDS = 30
COUNT_SECONDS = 3600


def _window(seconds: int):
    return F.window("ts", f"{seconds} seconds")


def _keyed(tx: DataFrame, kind: str | None = None) -> DataFrame:
    out = tx.where(F.col("client_id").isNotNull())
    if kind:
        out = out.where(F.col("kind") == kind)
    return out


def _flatten(df: DataFrame, *metrics: str) -> DataFrame:
    return df.select("client_id", F.col("window.start").alias("window_start"),
                     F.col("window.end").alias("window_end"), *metrics)


def windowed_credits(tx: DataFrame, seconds: int = BILL_SECONDS) -> DataFrame:
    """Euro credits per client and tumbling window."""
    agg = _keyed(tx, "credit").groupBy("client_id", _window(seconds)).agg(
        F.sum("eur").alias("credits"))
    return _flatten(agg, "credits")


def windowed_payments(tx: DataFrame, seconds: int = BILL_SECONDS) -> DataFrame:
    """Euro payments per client and tumbling window."""
    agg = _keyed(tx, "payment").groupBy("client_id", _window(seconds)).agg(
        F.sum("eur").alias("payments"))
    return _flatten(agg, "payments")


def _bill(how: str):
    if how == "inner":
        return F.abs(payment_sum() - credit_sum())
    if how == "outer":
        return F.abs(F.coalesce(payment_sum(), F.lit(0.0)) - F.coalesce(credit_sum(), F.lit(0.0)))
    raise ValueError(f"how must be 'inner' or 'outer', not {how!r}")


def windowed_bill(tx: DataFrame, seconds: int = BILL_SECONDS, how: str = "inner") -> DataFrame:
    """|payments - credits| per client and window.

    With ``how="inner"`` (the ledger's rule) only windows holding both kinds
    have a bill; ``"outer"`` counts a missing side as 0.0.
    """
    if how == "inner" and seconds == BILL_SECONDS and "both_kinds" in tx.columns:
        tx = tx.where("both_kinds")
    # Most windows hold one transaction, so nearly every row is moved: the start alone names a window.
    agg = (_keyed(tx).select("client_id", "kind", "eur", _window(seconds).start.alias("window_start"))
           .groupBy("client_id", "window_start").agg(_bill(how).alias("bill"))
           .where(F.col("bill").isNotNull()))
    end = F.col("window_start") + F.make_dt_interval(secs=F.lit(seconds))
    return agg.select("client_id", "window_start", end.alias("window_end"), "bill")


def daily_bill(tx: DataFrame) -> DataFrame:
    """The bill per client and UTC day."""
    return windowed_bill(tx, 86_400)


def monthly_bill(tx: DataFrame, how: str = "inner") -> DataFrame:
    """The bill per client and UTC calendar month (``month`` is its first day)."""
    return (_keyed(tx).groupBy("client_id", utc_month(F.col("ts")).alias("month"))
            .agg(_bill(how).alias("bill"))
            .where(F.col("bill").isNotNull()))


def bill(tx: DataFrame, duration: str = "30 seconds", how: str = "inner") -> DataFrame:
    """Bills per client for a window ``duration``: ``"<n> seconds|minutes|hours|days"`` or ``"month"``."""
    if duration == "month":
        return monthly_bill(tx, how)
    return windowed_bill(tx, _seconds(duration), how)


def _seconds(duration: str) -> int:
    amount, unit = duration.split()
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(amount) * factor


def condense(tx: DataFrame, seconds: int | None = BILL_SECONDS) -> DataFrame:
    """Transactions summed by client, manager, kind and window of ``seconds`` (None: over all time).

    Has the columns that sums, balances, revenues, bills and hourly payment counts
    read, and gives the same values for them; ``n`` is the number of transactions
    in a row. Jobs with several of these metrics decode and sum the records once.
    Rows by window tell in ``both_kinds`` whether the client has credits and payments
    there, so that bills need not move the many windows that have none.
    """
    sums = F.sum("eur").alias("eur"), F.count("*").alias("n")
    if seconds is None:
        return tx.groupBy("client_id", "manager_id", "kind").agg(*sums)
    # All rows of a client's window meet in one task, which sums and compares them.
    placed = tx.select("client_id", "manager_id", "kind", "eur", tumbling_start(F.col("ts"), seconds).alias("ts"))
    window = Window.partitionBy("client_id", "ts")
    return (placed.repartition("client_id", "ts").groupBy("client_id", "manager_id", "kind", "ts").agg(*sums)
            .withColumn("both_kinds", F.min("kind").over(window) < F.max("kind").over(window)))


def hourly_payment_count(tx: DataFrame, seconds: int = COUNT_SECONDS) -> DataFrame:
    """Number of payments per client and clock hour; ``tx`` may be condensed."""
    number = F.sum("n") if "n" in tx.columns else F.count(F.lit(1))
    agg = _keyed(tx, "payment").groupBy("client_id", _window(seconds)).agg(
        number.alias("payments"))
    return _flatten(agg, "payments")


def latest_window_per_client(windowed: DataFrame, metric: str, alias: str | None = None) -> DataFrame:
    """Keep each client's value of its latest window (greatest ``window_start``).

    ``max_by`` is an ordinary aggregate, so it is pre-computed per map task and
    a busy client shuffles one row per task.
    """
    return windowed.groupBy("client_id").agg(
        F.max("window_start").alias("window_start"),
        F.max_by(metric, "window_start").alias(alias or metric))


def latest_bill_per_client(tx: DataFrame, seconds: int = BILL_SECONDS) -> DataFrame:
    return latest_window_per_client(windowed_bill(tx, seconds), "bill", "last_month_bill")


def latest_hourly_count_per_client(tx: DataFrame) -> DataFrame:
    return latest_window_per_client(hourly_payment_count(tx), "payments",
                                    "payments_made_in_past_hour")
