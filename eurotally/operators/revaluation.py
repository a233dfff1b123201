"""Value open positions at the stored rates instead of those the events carried."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eurotally.functions.money import to_eur


def _net(amount: str) -> Column:
    """Payments minus credits of a column, a missing kind counting 0.0."""
    side = lambda kind: F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(amount))), F.lit(0.0))
    return side("payment") - side("credit")


def _rounded(amount: str) -> Column:
    """Four decimals, half-even, and 0.0 without a sign."""
    rounded = F.bround(F.col(amount), 4)
    return F.when(rounded == 0, F.lit(0.0)).otherwise(rounded).alias(amount)


def currency_revaluation(tx: DataFrame, rates: DataFrame) -> DataFrame:
    """Each client's position per currency, as booked and at today's stored rate.

    ``current_eur`` and ``difference`` are NULL where the currency has no stored
    rate or one of 0. Currency names are compared exactly; of repeated ones the
    highest rate counts.
    """
    positions = (tx.where(F.col("client_id").isNotNull()).groupBy("client_id", "currency")
                 .agg(_net("value").alias("position"), _net("eur").alias("booked_eur")))
    stored = rates.groupBy("currency").agg(F.max("rate").alias("rate"))
    valued = (positions.join(stored, "currency", "left")
              .withColumn("current_eur", to_eur(F.col("position"), F.col("currency"), F.col("rate")))
              .withColumn("difference", F.col("current_eur") - F.col("booked_eur")))
    return valued.select("client_id", "currency",
                         *map(_rounded, ("position", "booked_eur", "current_eur", "difference")))
