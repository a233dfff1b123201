"""Windowed client metrics kept current from the record stream, with late-data bounds.

Per client and tumbling window the stream keeps euro credits, payments, the
bill (|payments - credits| when the window holds both kinds) and the payment
count. Records are taken until the watermark, the largest event time seen minus
``delay``, passes them; later ones are dropped. With a 30-second window, a delay
of 86,370 seconds keeps each window open for a day after its start.

A micro-batch may hold months of records, so no record or window waits in the
memory of a task. Each micro-batch is summed as a whole, added to the stored sums
of the windows that are still open, and upserted into a versioned table. The ids
of its records are stored beside it; only those after the watermark are read
again, to drop copies that arrive later.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eurotally.operators.metrics import credit_sum, payment_count, payment_sum
from eurotally.operators.transactions import RECORD_ID, decode_records, tasks_for
from eurotally.operators.windows import latest_window_per_client
from eurotally.streaming.runner import run_available
from eurotally.streaming.versioned import BATCH, VersionedTable

#: Watermark delays that keep a window open one day after its start.
DAY_AFTER_START = {30: "86370 seconds", 3600: "82800 seconds"}

SUMS = "client_id long, window_start timestamp, window_end timestamp, credits double, payments double, bill double, n_payments long"
SEEN = f"topic string, partition int, offset long, timestamp timestamp, {BATCH} long"


def _delay(seconds: int, delay: str | None) -> str:
    return delay or DAY_AFTER_START.get(seconds, f"{86400 - seconds} seconds")


def windowed_metrics(records: DataFrame, seconds: int = 30, delay: str | None = None, stored: DataFrame | None = None,
                     dealt_out: bool = False) -> DataFrame:
    """Window sums per client, of a stream with a watermark on event time or of all records of a batch.

    The sums of a batch are added to those of ``stored`` windows. Only windows that the
    batch touched are returned, with the latest event time it brought as ``latest``.
    ``dealt_out`` is that of :func:`decode_records`.
    """
    decoded = (decode_records(records, distinct=not records.isStreaming, dealt_out=dealt_out)
               .where(F.col("reason").isNull() & F.col("client_id").isNotNull())
               .drop("reason"))
    if records.isStreaming:
        decoded = decoded.withWatermark("ts", _delay(seconds, delay)).dropDuplicatesWithinWatermark(RECORD_ID)
    agg = decoded.groupBy("client_id", F.window("ts", f"{seconds} seconds")).agg(
        credit_sum().alias("credits"), payment_sum().alias("payments"),
        payment_count().alias("n_payments"), F.max("ts").alias("latest"))
    sums = agg.select("client_id", F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "credits", "payments", "n_payments", "latest")
    if stored is not None:
        keys = ["client_id", "window_start", "window_end"]
        before = stored.select(*keys, "credits", "payments", "n_payments", F.lit(None).cast("timestamp").alias("latest"))
        sums = sums.union(before).groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in ("credits", "payments", "n_payments")), F.max("latest").alias("latest")
        ).where(F.col("latest").isNotNull())
    return sums.select("client_id", "window_start", "window_end", "credits", "payments",
                       F.abs(F.col("payments") - F.col("credits")).alias("bill"), "n_payments",
                       *([] if records.isStreaming else ["latest"]))


class WindowedMetricsStream:
    """Keeps ``windowed_metrics`` current in ``workdir/windows``."""

    def __init__(self, spark: SparkSession, workdir: str, seconds: int = 30,
                 delay: str | None = None):
        self.spark = spark
        self.seconds = seconds
        self.delay = _delay(seconds, delay)
        self.table = VersionedTable(spark, os.path.join(workdir, "windows"),
                                    ["client_id", "window_start"], schema=f"{SUMS}, latest timestamp")
        self.seen = os.path.join(workdir, "seen")
        self.checkpoint = os.path.join(workdir, "_checkpoint")

    def _watermark(self, batch_id: int) -> int | None:
        """The watermark in microseconds as it stood when the batch before ``batch_id`` began; None while there is none."""
        latest = self.table.current(before=batch_id - 1).agg(F.max("latest").alias("latest"))
        return latest.select(F.unix_micros(F.col("latest") - F.expr(f"INTERVAL {self.delay}"))).first()[0]

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Add the records of one micro-batch that are neither late nor copies of earlier ones."""
        (batch.select(*RECORD_ID, "timestamp", F.lit(batch_id).cast("long").alias(BATCH))
         .write.mode("append").partitionBy(BATCH).parquet(self.seen))
        ids = self.spark.read.schema(SEEN).parquet(self.seen)
        passed = self._watermark(batch_id) if batch_id > 1 else None
        # Files may hold any number of records; their ids, just written, tell how many tasks should decode them.
        tasks = tasks_for(ids.where(F.col(BATCH) == batch_id).count(), self.spark.sparkContext.defaultParallelism)
        fresh, stored = batch.repartition(tasks, *RECORD_ID), None
        if passed is not None:
            fresh = fresh.where(F.col("timestamp") > F.timestamp_micros(F.lit(passed)))
        if batch_id:
            seen = ids.where(F.col(BATCH) < batch_id)
            stored = self.table.current(before=batch_id)
            if passed is not None:
                seen = seen.where(F.col("timestamp") > F.timestamp_micros(F.lit(passed)))
                stored = stored.where(F.col("window_start") > F.timestamp_micros(F.lit(passed - self.seconds * 1_000_000)))
            fresh = fresh.join(seen.select(*RECORD_ID), RECORD_ID, "left_anti")
        self.table.write(windowed_metrics(fresh, self.seconds, stored=stored, dealt_out=True), batch_id)

    def run_folder(self, folder: str, glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> None:
        """Consume every record file now in ``folder`` and stop; resumes on the next call."""
        run_available(self.spark, folder, self.process_batch, self.checkpoint, glob, max_files_per_trigger)

    def windows(self) -> DataFrame | None:
        """Current windows: credits, payments, bill (NULL unless both kinds) and payments count."""
        return self.table.current().drop("latest")

    def latest_bills(self) -> DataFrame | None:
        """Each client's bill of its latest window that has one (``last_month_bill``)."""
        current = self.windows()
        if current is None:
            return None
        return latest_window_per_client(current.where(F.col("bill").isNotNull()), "bill",
                                        "last_month_bill")

    def latest_payment_counts(self) -> DataFrame | None:
        """Each client's payment count of its latest window with payments."""
        current = self.windows()
        if current is None:
            return None
        return latest_window_per_client(current.where(F.col("n_payments") > 0), "n_payments",
                                        "payments_made_in_past_hour")
