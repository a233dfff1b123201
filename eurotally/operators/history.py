"""Balances over time: running history, lowest balance, as-of and statements.

Event order within a client is (ts, topic, partition, offset), so a late record
takes its place by event time. Running sums are taken inside each clock hour of
a client and start from the totals of its earlier hours, so a busy client is
spread over as many groups as it has active hours.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eurotally.functions.time import utc_month
from eurotally.operators.metrics import credit_sum, payment_sum

EVENT_ORDER = ["ts", "topic", "partition", "offset"]


def _plus(earlier: str, inside: str) -> Column:
    """The sum of two columns, where NULL means that there was nothing to add."""
    return F.coalesce(F.col(earlier) + F.col(inside), earlier, inside)


def balance_history(tx: DataFrame) -> DataFrame:
    """Running credits, payments and balance after each transaction of a client.

    ``credits`` (``payments``) is NULL until the client's first credit
    (payment); ``balance`` is NULL until both kinds have occurred. Rows without
    a time come first.
    """
    hour = F.coalesce(F.floor(F.unix_seconds("ts") / 3600), F.lit(-(1 << 62)))
    keyed = tx.where(F.col("client_id").isNotNull()).select(
        "topic", "partition", "offset", "client_id", "ts", "kind", "eur", hour.alias("hour"))
    before = Window.partitionBy("client_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (keyed.groupBy("client_id", "hour").agg(credit_sum().alias("c"), payment_sum().alias("p"))
               .select("client_id", "hour", F.sum("c").over(before).alias("credits_before"),
                       F.sum("p").over(before).alias("payments_before")))
    inside = (Window.partitionBy("client_id", "hour").orderBy(*EVENT_ORDER)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = keyed.select("*", credit_sum().over(inside).alias("credits_inside"),
                           payment_sum().over(inside).alias("payments_inside"))
    return running.join(earlier, ["client_id", "hour"]).select(
        "topic", "partition", "offset", "client_id", "ts", "kind", "eur",
        _plus("credits_before", "credits_inside").alias("credits"),
        _plus("payments_before", "payments_inside").alias("payments"),
    ).withColumn("balance", F.col("payments") - F.col("credits"))


def lowest_balance_per_client(tx: DataFrame) -> DataFrame:
    """The lowest balance each client ever had, once it had both kinds."""
    return (balance_history(tx).where(F.col("balance").isNotNull())
            .groupBy("client_id").agg(F.min("balance").alias("lowest_balance")))


def client_balance_as_of(tx: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Credits, payments and balance per client from transactions before ``as_of``.

    To prune a landed, date-partitioned table, read it with
    :func:`eurotally.sources.tables.read_landed_transactions` and an end date.
    """
    cutoff = F.lit(as_of).cast("timestamp")
    return (tx.where(F.col("client_id").isNotNull() & (F.col("ts") < cutoff))
            .groupBy("client_id")
            .agg(credit_sum().alias("credits"), payment_sum().alias("payments"))
            .withColumn("balance", F.col("payments") - F.col("credits")))


def monthly_statement(tx: DataFrame) -> DataFrame:
    """Per client and calendar month: credits, payments and closing balance.

    Months are summed first (partial aggregation keeps busy clients cheap),
    then a running sum over each client's few months gives the balance at the
    end of each month.
    """
    months = (tx.where(F.col("client_id").isNotNull())
              .groupBy("client_id", utc_month(F.col("ts")).alias("month"))
              .agg(F.coalesce(credit_sum(), F.lit(0.0)).alias("credits"),
                   F.coalesce(payment_sum(), F.lit(0.0)).alias("payments")))
    upto = (Window.partitionBy("client_id").orderBy("month")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return months.select(
        "client_id", "month", "credits", "payments",
        (F.sum("payments").over(upto) - F.sum("credits").over(upto)).alias("closing_balance"))
