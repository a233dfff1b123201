"""Each client's lowest balance from summaries of its clock hours.

A summary holds what an hour adds and its lowest running balance. That balance
counts only once the client has both credits and payments, so it is kept for each
case of what had occurred before the hour. A late transaction changes the summary
of its own hour; the others stay as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eurotally.operators.history import EVENT_ORDER
from eurotally.operators.metrics import credit_count, credit_sum, payment_count, payment_sum

SEGMENT = ("client_id long, hour long, credits double, payments double, "
           "low double, low_after_credits double, low_after_payments double, low_alone double")


def hour_of(ts: str) -> Column:
    return F.floor(F.unix_seconds(ts) / 3600)


def balance_segments(tx: DataFrame) -> DataFrame:
    """One row (see SEGMENT) per client and clock hour with transactions.

    ``low`` is the lowest balance when both kinds had occurred before the hour,
    ``low_after_credits`` when only credits had, and so on; NULL if none counts.
    """
    inside = (Window.partitionBy("client_id", "hour").orderBy(*EVENT_ORDER)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    zero = F.lit(0.0)
    running = tx.where(F.col("client_id").isNotNull()).withColumn("hour", hour_of("ts")).select(
        "client_id", "hour", "kind", "eur",
        (F.coalesce(payment_sum().over(inside), zero) - F.coalesce(credit_sum().over(inside), zero)).alias("balance"),
        (credit_count().over(inside) > 0).alias("credited"), (payment_count().over(inside) > 0).alias("paid"))
    low = F.col("balance")
    return running.groupBy("client_id", "hour").agg(
        credit_sum().alias("credits"), payment_sum().alias("payments"), F.min(low).alias("low"),
        F.min(F.when(F.col("paid"), low)).alias("low_after_credits"),
        F.min(F.when(F.col("credited"), low)).alias("low_after_payments"),
        F.min(F.when(F.col("credited") & F.col("paid"), low)).alias("low_alone"))


def lowest_of_segments(segments: DataFrame) -> DataFrame:
    """The lowest balance each client ever had, from all its segments."""
    before = Window.partitionBy("client_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    earlier = segments.select("*", F.sum("credits").over(before).alias("c"), F.sum("payments").over(before).alias("p"))
    low = (F.when(F.col("c").isNotNull() & F.col("p").isNotNull(), F.col("low"))
           .when(F.col("c").isNotNull(), F.col("low_after_credits"))
           .when(F.col("p").isNotNull(), F.col("low_after_payments")).otherwise(F.col("low_alone")))
    balance = low + F.coalesce("p", F.lit(0.0)) - F.coalesce("c", F.lit(0.0))
    return (earlier.select("client_id", balance.alias("balance")).where("balance is not null")
            .groupBy("client_id").agg(F.min("balance").alias("lowest_balance")))
