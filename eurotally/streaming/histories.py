"""Streams that keep results over a client's whole history current, late records included.

Each lands its transactions first (see :mod:`eurotally.streaming.landing`), then
recomputes only what the new ones touch. All results are stored as absolute values
under the batch id, so a replayed batch changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eurotally.functions.time import utc_date, utc_month
from eurotally.operators.arrivals import arrivals, window_losses
from eurotally.operators.metrics import credit_sum, payment_sum
from eurotally.operators.segments import SEGMENT, balance_segments, hour_of, lowest_of_segments
from eurotally.operators.transactions import RECORD_ID, TRANSACTION_COLUMNS
from eurotally.streaming.landing import Landing
from eurotally.streaming.runner import run_available
from eurotally.streaming.versioned import VersionedTable


class TransactionStream:
    """A stream of transaction records whose results :meth:`update` keeps."""

    def __init__(self, spark: SparkSession, workdir: str, snapshot_every: int | None = 50):
        self.spark = spark
        self.workdir = workdir
        self.snapshot_every = snapshot_every
        self.landing = Landing(spark, workdir)
        self.checkpoint = os.path.join(workdir, "_checkpoint")

    def table(self, name: str, keys: list[str], schema: str) -> VersionedTable:
        return VersionedTable(self.spark, os.path.join(self.workdir, name), keys, self.snapshot_every, schema)

    def update(self, fresh: DataFrame, batch_id: int) -> None:
        """Take in the transactions that batch ``batch_id`` landed."""
        raise NotImplementedError

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        with self.landing.taken(batch, batch_id) as fresh:
            self.update(fresh, batch_id)

    def run_folder(self, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
        """Consume every record file now in ``folder`` and stop; resumes on the next call."""
        run_available(self.spark, folder, self.process_batch, self.checkpoint, glob, max_files_per_trigger)


class LowestBalanceStream(TransactionStream):
    """Keeps the lowest balance each client ever had, in event order."""

    def __init__(self, *args, **options):
        super().__init__(*args, **options)
        self.segments = self.table("balance_segments", ["client_id", "hour"], SEGMENT)
        self.lowest = self.table("lowest_balances", ["client_id"], "client_id long, lowest_balance double")

    def update(self, fresh: DataFrame, batch_id: int) -> None:
        """Summarise the touched hours again, then take the minimum over the touched clients' hours."""
        keyed = fresh.where(F.col("client_id").isNotNull()).withColumn("hour", hour_of("ts"))
        touched = keyed.select("client_id", "hour", "event_date").distinct().persist()
        days = [row[0] for row in touched.select("event_date").distinct().collect()]
        landed = self.landing.earlier(batch_id, days).withColumn("hour", hour_of("ts")).join(
            touched.select("client_id", "hour"), ["client_id", "hour"], "left_semi")
        rows = keyed.select(*TRANSACTION_COLUMNS).union(landed.select(*TRANSACTION_COLUMNS))
        self.segments.write(balance_segments(rows), batch_id)
        segments = self.segments.current(before=batch_id + 1).join(
            touched.select("client_id").distinct(), "client_id", "left_semi")
        self.lowest.write(lowest_of_segments(segments), batch_id)
        touched.unpersist()


class StatementStream(TransactionStream):
    """Keeps monthly statements and bills; no month ever closes."""

    def __init__(self, *args, **options):
        super().__init__(*args, **options)
        self.months = self.table("monthly_statements", ["client_id", "month"],
                                 "client_id long, month date, credits double, payments double, closing_balance double")

    def update(self, fresh: DataFrame, batch_id: int) -> None:
        """Add the batch to its months and carry the difference into all later months of the clients."""
        more = (fresh.where(F.col("client_id").isNotNull()).groupBy("client_id", utc_month(F.col("ts")).alias("month"))
                .agg(credit_sum().alias("more_credits"), payment_sum().alias("more_payments"), F.lit(True).alias("touched")))
        before = self.months.current(before=batch_id).join(more.select("client_id").distinct(), "client_id", "left_semi")

        def both(stored: str, added: str):
            return F.coalesce(F.col(stored) + F.col(added), stored, added)

        months = before.join(more, ["client_id", "month"], "full_outer").select(
            "client_id", "month", both("credits", "more_credits").alias("credits"),
            both("payments", "more_payments").alias("payments"), "touched")
        upto = Window.partitionBy("client_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        closing = (F.coalesce(F.sum("payments").over(upto), F.lit(0.0)) - F.coalesce(F.sum("credits").over(upto), F.lit(0.0)))
        changed = months.withColumns({"closing_balance": closing, "reached": F.max("touched").over(upto)}).where("reached")
        self.months.write(changed.drop("touched", "reached"), batch_id)

    def statements(self) -> DataFrame:
        """Per client and month: credits, payments, the bill (NULL with one kind only) and closing balance."""
        return self.months.current().select(
            "client_id", "month", F.coalesce("credits", F.lit(0.0)).alias("credits"),
            F.coalesce("payments", F.lit(0.0)).alias("payments"),
            F.abs(F.col("payments") - F.col("credits")).alias("bill"), "closing_balance")


class LateLossStream(TransactionStream):
    """Reports late transactions that closed windows miss, as records arrive in the order they landed.

    ``landings`` tells when each record landed. Stream time is kept for every topic
    and partition and moves with each record.
    """

    def __init__(self, spark: SparkSession, workdir: str, landings: DataFrame, snapshot_every: int | None = 50):
        super().__init__(spark, workdir, snapshot_every)
        self.landings = landings
        self.times = self.table("stream_times", ["topic", "partition"], "topic string, partition int, latest timestamp")
        self.losses = self.table("late_losses", RECORD_ID, (
            "topic string, partition int, offset long, client_id long, ts timestamp, eur double, "
            "stream_time timestamp, lost_bill boolean, lost_count boolean"))

    def update(self, fresh: DataFrame, batch_id: int) -> None:
        arrived = arrivals(fresh, self.landings).persist()
        before = self.times.current(before=batch_id)
        self.losses.write(window_losses(arrived, before), batch_id)
        latest = arrived.select("topic", "partition", F.col("ts").alias("latest")).unionByName(before)
        self.times.write(latest.groupBy("topic", "partition").agg(F.max("latest").alias("latest")), batch_id)
        arrived.unpersist()
