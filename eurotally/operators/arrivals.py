"""What was known when: reports that need the time at which records landed.

``landings`` has one row per record with the time the broker received it
(``landed_at``). Records without one are left out, and repeated rows count once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eurotally.functions.time import utc_date
from eurotally.operators.history import monthly_statement
from eurotally.operators.metrics import credit_sum, payment_sum
from eurotally.operators.transactions import RECORD_ID
from eurotally.operators.windows import BILL_SECONDS, COUNT_SECONDS

#: Windows close this long after their start.
OPEN_SECONDS = 86_400


def client_statement_as_of(tx: DataFrame, landings: DataFrame, cut_off: dt.datetime | str) -> DataFrame:
    """Monthly statements per client from the records that had landed before ``cut_off``."""
    known = landings.where(F.col("landed_at") < F.lit(cut_off).cast("timestamp"))
    return monthly_statement(tx.where(F.col("client_id").isNotNull()).join(known, RECORD_ID, "left_semi"))


def arrivals(tx: DataFrame, landings: DataFrame) -> DataFrame:
    """Transactions with a client and the time at which their record landed."""
    received = (landings.where(F.col("landed_at").isNotNull())
                .groupBy(*RECORD_ID).agg(F.min("landed_at").alias("landed_at")))
    return (tx.where(F.col("client_id").isNotNull())
            .select(*RECORD_ID, "client_id", "ts", "kind", "eur").join(received, RECORD_ID))


def daily_close(tx: DataFrame, landings: DataFrame) -> DataFrame:
    """Each client's day of postings: a transaction is posted on the UTC day on which it landed.

    What lands later never changes a closed day. Late amounts, whose event day is
    over when they land, are part of ``credits`` and ``payments`` and also shown alone.
    """
    posted = arrivals(tx, landings).withColumn("posting_date", utc_date(F.col("landed_at")))
    late = F.when(utc_date(F.col("ts")) < F.col("posting_date"), F.col("eur"))
    sums = {"credits": credit_sum(), "payments": payment_sum(),
            "late_credits": credit_sum(late), "late_payments": payment_sum(late)}
    days = posted.groupBy("client_id", "posting_date").agg(
        *[F.coalesce(total, F.lit(0.0)).alias(name) for name, total in sums.items()])
    upto = (Window.partitionBy("client_id").orderBy("posting_date")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.withColumn("closing_balance", F.sum(F.col("payments") - F.col("credits")).over(upto))


def unposted_transactions(tx: DataFrame, landings: DataFrame) -> DataFrame:
    """Valid transactions without a landing time, which no daily close has posted."""
    return (tx.select(*RECORD_ID, "client_id", "ts", "kind", "eur")
            .join(landings.where(F.col("landed_at").isNotNull()), RECORD_ID, "left_anti"))


def window_losses(arrived: DataFrame, seen: DataFrame | None = None, open_seconds: int = OPEN_SECONDS) -> DataFrame:
    """Rows of :func:`arrivals` that land after their 30-second bill or hourly count has closed.

    Stream time is the latest event time that a topic partition has seen so far.
    It is a running maximum inside each hour of arrival, joined to the maximum of
    the earlier hours, so a busy partition is spread over many groups. ``seen``
    (topic, partition, latest) continues from rows that arrived before all of these.
    """
    hourly = arrived.withColumn("hour", F.floor(F.unix_seconds("landed_at") / 3600))
    latest = hourly.groupBy("topic", "partition", "hour").agg(F.max("ts").alias("latest"))
    if seen is not None:
        latest = latest.union(seen.select("topic", "partition", F.lit(-(1 << 62)), "latest"))
    before = Window.partitionBy("topic", "partition").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = latest.select("topic", "partition", "hour", F.max("latest").over(before).alias("earlier"))
    inside = (Window.partitionBy("topic", "partition", "hour").orderBy("landed_at", "offset")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    timed = (hourly.withColumn("latest", F.max("ts").over(inside))
             .join(earlier, ["topic", "partition", "hour"])
             .withColumn("stream_time", F.greatest("latest", "earlier")))

    def closed(seconds: int) -> Column:
        start = F.floor(F.unix_seconds("ts") / seconds) * seconds
        return F.unix_seconds("stream_time") >= start + open_seconds

    return timed.select(
        *RECORD_ID, "client_id", "ts", "eur", "stream_time", closed(BILL_SECONDS).alias("lost_bill"),
        ((F.col("kind") == "payment") & closed(COUNT_SECONDS)).alias("lost_count"),
    ).where(F.col("lost_bill") | F.col("lost_count"))


def late_window_losses(tx: DataFrame, landings: DataFrame, open_seconds: int = OPEN_SECONDS) -> DataFrame:
    """Transactions that land after their 30-second bill or hourly count has closed."""
    return window_losses(arrivals(tx, landings), open_seconds=open_seconds)
