"""Revenue by the manager in charge of a client when it paid.

The client feed says who is in charge from when on. Feed copies and payments are
put in one order of time, and each payment takes the manager of the last copy
before it: one pass, however often a client changes hands. The pass runs inside
clock hours; the last manager of the hours before is carried into them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eurotally.operators.feeds import client_feed_copies
from eurotally.operators.segments import hour_of


def manager_revenue_in_charge(payments: DataFrame, feed_records: DataFrame) -> DataFrame:
    """Per manager the payments it was in charge of (``revenue``) and those stamped with it (``booked_revenue``).

    Payments made before the feed named a manager are in the row without ``manager_id``.
    """
    none = F.lit(None)
    changes = client_feed_copies(feed_records).select(
        "client_id", "ts", "partition", "offset", F.col("manager_id").alias("named"),
        none.cast("long").alias("stamped"), none.cast("double").alias("eur"))
    paid = payments.where((F.col("kind") == "payment") & F.col("client_id").isNotNull()).select(
        "client_id", "ts", none.cast("int").alias("partition"), none.cast("long").alias("offset"),
        none.cast("long").alias("named"), F.col("manager_id").alias("stamped"), "eur")
    timeline = changes.unionByName(paid).withColumn("hour", hour_of("ts"))

    # A copy takes effect at its own time, so at equal times payments come last.
    inside = (Window.partitionBy("client_id", "hour").orderBy("ts", F.asc_nulls_last("partition"), "offset")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    before = Window.partitionBy("client_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    last = F.max(F.when(F.col("named").isNotNull(), F.struct("ts", "partition", "offset", "named")))
    earlier = (timeline.groupBy("client_id", "hour").agg(last.alias("last"))
               .select("client_id", "hour", F.last("last.named", ignorenulls=True).over(before).alias("earlier")))
    judged = (timeline.withColumn("latest", F.last("named", ignorenulls=True).over(inside))
              .where(F.col("stamped").isNotNull()).join(earlier, ["client_id", "hour"])
              .groupBy(F.coalesce("latest", "earlier").alias("in_charge"), "stamped").agg(F.sum("eur").alias("eur")))
    zero = F.lit(0.0)
    sides = F.array(F.struct(F.col("in_charge").alias("manager_id"), F.col("eur").alias("revenue"), zero.alias("booked_revenue")),
                    F.struct(F.col("stamped").alias("manager_id"), zero.alias("revenue"), F.col("eur").alias("booked_revenue")))
    return (judged.select(F.inline(sides)).groupBy("manager_id")
            .agg(F.sum("revenue").alias("revenue"), F.sum("booked_revenue").alias("booked_revenue")))
