"""Periods in which clients were in debt.

Amounts are decimals with four places, so a balance of exactly zero is no debt.
Balances are summed inside clock hours on top of the hours before, so that a busy
client is spread over many groups. A period that outlasts its hour is named by the
hour in which it began, which later hours find in the summaries of those before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eurotally.operators.segments import hour_of


def _hours(running: DataFrame) -> DataFrame:
    """Per client and hour: the balance before and after it, and the hour in which a debt carried into it began."""
    before = Window.partitionBy("client_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (running.groupBy("client_id", "hour").agg(F.sum("amount").alias("total"), F.max("inside").alias("highest"))
             .withColumn("opening", F.coalesce(F.sum("total").over(before), F.lit(0))))
    # A debt can only have begun in an hour that was not spent in debt from its start to its end.
    free = (F.col("opening") >= 0) | (F.col("opening") + F.col("highest") >= 0)
    return hours.select("client_id", "hour", "opening", (F.col("opening") + F.col("total") < 0).alias("ends_in_debt"),
                        F.max(F.when(free, F.col("hour"))).over(before).alias("debt_hour"))


def debt_periods(tx: DataFrame) -> DataFrame:
    """Every unbroken period in which a client's balance was below zero.

    Transactions of a client at the same time take effect together. ``ended_at``
    is NULL while the debt lasts.
    """
    amount = F.bround("eur", 4).cast("decimal(28,4)")
    inside = Window.partitionBy("client_id", "hour").orderBy("ts")
    upto = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_hour = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    # Rows move once to the hour of their client; all that is summed inside hours finds them there.
    # The range up to a row includes all others of its time. Rows without a time go first, not in
    # the join below, which would filter one of its sides only and have the records decoded twice.
    running = (tx.where(F.col("client_id").isNotNull())
               .select("client_id", hour_of("ts").alias("hour"), "ts",
                       F.when(F.col("kind") == "payment", amount).otherwise(-amount).alias("amount"))
               .where("hour is not null")
               .repartition("client_id", "hour")
               .withColumn("inside", F.sum("amount").over(inside.rangeBetween(Window.unboundedPreceding, Window.currentRow))))
    balances = running.join(_hours(running), ["client_id", "hour"]).select(
        "client_id", "hour", "debt_hour", "ends_in_debt", "ts", "opening", (F.col("opening") + F.col("inside")).alias("balance"))
    balance, earlier = F.col("balance"), F.coalesce(F.lag("balance").over(inside), "opening")
    turns = balances.select(
        "client_id", "hour", "debt_hour", "ends_in_debt", "ts", "balance",
        F.when((balance < 0) & (earlier >= 0), F.col("ts")).alias("began_at"),
        F.when((balance >= 0) & (earlier < 0), F.col("ts")).alias("ended_at"))
    # A period is named by the hour of its start and its number there, or 0 if it outlasts that hour.
    number, last = F.count("began_at").over(upto), F.count("began_at").over(all_hour)
    named = (turns.select("*", number.alias("number"), last.alias("last"))
             .where("balance < 0 or ended_at is not null")
             .select("client_id", "began_at", "ended_at", "balance",
                     F.when(F.col("number") == 0, F.col("debt_hour")).otherwise(F.col("hour")).alias("hour"),
                     F.when(F.col("ends_in_debt") & (F.col("number") == F.col("last")), 0).otherwise(F.col("number")).alias("number")))
    return (named.groupBy("client_id", "hour", "number")
            .agg(F.min("began_at").alias("began_at"), F.min("ended_at").alias("ended_at"),
                 F.min("balance").cast("double").alias("lowest_balance"))
            .drop("hour", "number"))
