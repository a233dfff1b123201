"""Which payments settled which credits: each client's funds pay its oldest charges first.

A client's charges are laid end to end on one scale of money, and so are its funds.
A charge is paid once the funds reach its upper end on that scale, so matching them
takes one pass over both in order of their ends, not a queue per client. Amounts are
decimals with four places, which makes sums and comparisons exact.

Most clients are matched as one group each. No group needs to hold a whole busy client:
its ends are summed inside clock hours on top of the hours before, and the pass runs
inside slices of its scale.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eurotally.operators.history import EVENT_ORDER
from eurotally.operators.transactions import RECORD_ID
from eurotally.session import checkpoint_dir

#: Clients with more rows are busy; about how many of their rows one slice of the scale holds.
SLICE_ROWS = 100_000


def credit_settlement(tx: DataFrame, slice_rows: int = SLICE_ROWS) -> DataFrame:
    """For every charge, what is still open and when it was paid off.

    Charges are credits above zero and payments below it; funds are the reverse.
    ``settled_at`` is NULL while any part of the charge is open. The amounts are
    stored once in the checkpoint folder, so ``tx`` is not decoded for every use.
    """
    spark = tx.sparkSession
    amount = F.bround("eur", 4).cast("decimal(28,4)")
    rows = tx.where(F.col("client_id").isNotNull()).select(
        *RECORD_ID, "client_id", "ts", F.abs(amount).alias("amount"), ((F.col("kind") == "credit") == (amount > 0)).alias("charge")).where("amount > 0")
    path = os.path.join(checkpoint_dir(spark), f"settlement-{uuid.uuid4().hex}")
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    # At most one row per slice_rows rows.
    busy = F.broadcast(rows.groupBy("client_id").count().where(F.col("count") > slice_rows).select("client_id"))
    matched = _matched_whole(rows.join(busy, "client_id", "left_anti")).union(
        _matched_in_slices(rows.join(busy, "client_id", "left_semi"), slice_rows))
    unpaid = F.greatest(F.least(F.col("end") - F.col("funds"), F.col("amount")), F.lit(0).cast("decimal(28,4)"))
    return matched.select(
        *RECORD_ID, "client_id", "ts", F.col("amount").cast("double").alias("amount"), unpaid.cast("double").alias("open_amount"),
        F.when(unpaid == 0, F.greatest("ts", "covered")).alias("settled_at"))


#: A charge, its upper end on the scale, all funds of its client and the time of the fund that covers it.
MATCHED = [*RECORD_ID, "client_id", "ts", "amount", "end", "funds", "covered"]


def _matched_whole(rows: DataFrame) -> DataFrame:
    """The charges of clients that fit into one group each."""
    client = Window.partitionBy("client_id")
    upto = client.orderBy(*EVENT_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    charged, funded = F.when(F.col("charge"), F.col("amount")), F.when(~F.col("charge"), F.col("amount"))
    placed = rows.select("*", F.when(F.col("charge"), F.sum(charged).over(upto)).otherwise(F.sum(funded).over(upto)).alias("end"),
                         F.coalesce(F.sum(funded).over(client), F.lit(0)).alias("funds"))
    down = client.orderBy(F.desc("end"), "charge").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fund = F.when(~F.col("charge"), F.col("ts"))
    return placed.withColumn("covered", F.last(fund, ignorenulls=True).over(down)).where("charge").select(*MATCHED)


def _matched_in_slices(rows: DataFrame, slice_rows: int) -> DataFrame:
    """The same for busy clients."""
    rows = rows.withColumn("hour", F.floor(F.unix_seconds("ts") / 3600))
    group, client = ["client_id", "charge"], Window.partitionBy("client_id")
    before = Window.partitionBy(*group).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (rows.groupBy(*group, "hour").agg(F.sum("amount").alias("sum"), F.count("*").alias("n"))
             .select(*group, "hour", F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("before"),
                     F.coalesce(F.sum(F.when(~F.col("charge"), F.col("sum"))).over(client), F.lit(0)).alias("funds"),
                     F.sum("sum").over(client).alias("scale"), F.ceil(F.sum("n").over(client) / slice_rows).alias("slices")))
    inside = Window.partitionBy(*group, "hour").orderBy(*EVENT_ORDER).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (rows.withColumn("inside", F.sum("amount").over(inside)).join(hours, [*group, "hour"])
              .withColumn("end", F.col("before") + F.col("inside")).withColumn(
                  "slice", F.floor(F.col("end").cast("double") / F.col("scale").cast("double") * F.col("slices"))))

    # Downwards from the top of the scale, the last fund passed is the first that covers a charge.
    fund = F.when(~F.col("charge"), F.col("ts"))
    down = Window.partitionBy("client_id", "slice").orderBy(F.desc("end"), "charge").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    above = Window.partitionBy("client_id").orderBy(F.desc("slice")).rowsBetween(Window.unboundedPreceding, -1)
    later = (placed.groupBy("client_id", "slice").agg(F.min(fund).alias("first"))
             .select("client_id", "slice", F.last("first", ignorenulls=True).over(above).alias("above")))
    matched = placed.withColumn("covered", F.last(fund, ignorenulls=True).over(down)).where("charge").join(later, ["client_id", "slice"])
    return matched.withColumn("covered", F.coalesce("covered", "above")).select(*MATCHED)
