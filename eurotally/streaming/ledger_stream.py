"""A restartable stream that lands transactions and keeps all ledger metrics current.

Raw credit and payment records are read as a stream (a folder of Parquet files with
the record schema, or any source with the same columns). Each micro-batch

1. lands its new transactions (see :mod:`eurotally.streaming.landing`);
2. upserts the metrics of the clients and managers it changed, and the overall
   results, as absolute values under the batch id;
3. publishes an update record for every metric that changed.

Sums and hourly counts add what the batch brings to the values before it. A 30-second
bill needs both kinds, which may arrive far apart: the windows that the batch touched
are summed again from the landed table, unless the client already has a later bill.
Nothing is dropped by a watermark, so records count in full however late they are.

A micro-batch that is replayed after a failure starts from the values before it and
appends the same rows again, so nothing counts twice and nothing is lost. One stream
writes a working folder at a time, as Structured Streaming's own checkpoint requires;
readers of the tables may run concurrently.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eurotally.functions.time import utc_date
from eurotally.operators import metrics, windows
from eurotally.operators.changelog import CLIENT_METRICS, RESULT_METRICS, RESULTS_ID, encode_metric_updates
from eurotally.operators.reports import merge_single_rows
from eurotally.operators.transactions import TRANSACTION_COLUMNS
from eurotally.session import checkpoint_dir
from eurotally.streaming.landing import LANDED, REJECTED, Landing
from eurotally.streaming.leading import PartLeaders
from eurotally.streaming.runner import run_available
from eurotally.streaming.versioned import BATCH, VersionedTable

PUBLISHED = f"id long, metric string, amount double, key string, value string, {BATCH} long, topic string"


class LedgerStream:
    """The folders of one ledger stream and the logic of one micro-batch.

    With ``metrics=False`` the stream only lands transactions.
    """

    def __init__(self, spark: SparkSession, workdir: str, snapshot_every: int = 50, metrics: bool = True):
        self.spark = spark
        self.workdir = workdir
        self.metrics = metrics
        self.landing = Landing(spark, workdir)
        self.transactions = self.landing.transactions
        self.changelog = os.path.join(workdir, "changelog")
        self.checkpoint = os.path.join(workdir, "_checkpoint")

        def table(name: str, key: str, values: str) -> VersionedTable:
            return VersionedTable(spark, os.path.join(workdir, name), [key], snapshot_every, f"{key} long, {values}")

        self.clients = table("client_metrics", "client_id", "credits double, payments double, bill_at timestamp, "
                             "last_month_bill double, count_at timestamp, payments_made_in_past_hour long")
        self.managers = table("manager_revenue", "manager_id", "revenue double")
        self.results = table("results", "id", "total_credits double, total_payments double, "
                             "client_w_biggest_debt long, manager_w_biggest_revenue long")
        self.leaders = PartLeaders(spark, os.path.join(workdir, "leaders"), snapshot_every)

    @classmethod
    def in_checkpoint_dir(cls, spark: SparkSession, name: str = "ledger", **options) -> "LedgerStream":
        """A new stream whose folders live in the cluster's checkpoint folder."""
        return cls(spark, os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}"), **options)

    # -- reading stored state ---------------------------------------------------------
    def landed_transactions(self) -> DataFrame:
        table = self.landing.read(self.transactions, LANDED)
        return table.select(*TRANSACTION_COLUMNS[:4], "event_date", *TRANSACTION_COLUMNS[4:])

    def quarantined(self) -> DataFrame:
        return self.landing.read(self.landing.quarantine, REJECTED)

    def client_metrics(self) -> DataFrame:
        return self.clients.current().select(
            "client_id", "credits", "payments", (F.col("payments") - F.col("credits")).alias("balance"))

    def manager_revenue(self) -> DataFrame:
        return self.managers.current().select("manager_id", "revenue")

    def overall_results(self) -> DataFrame:
        return self.results.current().select(
            "id", "total_credits", "total_payments", (F.col("total_payments") - F.col("total_credits")).alias("total_balance"),
            "client_w_biggest_debt", "manager_w_biggest_revenue")

    def _published(self) -> DataFrame:
        return self.landing.read(self.changelog, self.spark.createDataFrame([], PUBLISHED).schema)

    def current_metrics(self) -> DataFrame:
        """The value last published of every metric, unrounded, as (topic, id, metric, value)."""
        return self._published().groupBy("topic", "id", "metric").agg(F.max_by("amount", BATCH).alias("value"))

    def published_updates(self) -> DataFrame:
        """All update records written so far, as broker-shaped records in batch order.

        ``offset`` numbers the records within their batch; ``partition`` is the
        batch id, so (timestamp, partition, offset) orders later batches last. A
        replayed batch writes its records again; they are returned once.
        """
        return self._published().distinct().select(
            "topic", F.col(BATCH).cast("int").alias("partition"), F.monotonically_increasing_id().alias("offset"),
            F.lit(0).cast("timestamp").alias("timestamp"), "key", "value")

    # -- one micro-batch ---------------------------------------------------------------
    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Land one micro-batch and upsert the metrics it changes."""
        with self.landing.taken(batch, batch_id) as fresh:
            if not self.metrics:
                return
            clients = self._changed_clients(fresh, batch_id).persist()
            self.clients.write(clients.select(*self.clients.columns), batch_id)
            managers = self._changed_managers(fresh, batch_id).persist()
            self.managers.write(managers.select("manager_id", "revenue"), batch_id)
            self._rank(clients, managers, batch_id)
            results = self._changed_results(fresh, batch_id).persist()
            self.results.write(results.select(*self.results.columns), batch_id)
            self._publish(clients, managers, results, batch_id)
            for frame in (clients, managers, results):
                frame.unpersist()

    def _bills(self, fresh: DataFrame, before: DataFrame, batch_id: int) -> DataFrame:
        """Each client's latest bill among the windows that ``fresh`` touched.

        Windows before the client's stored bill are summed from ``fresh`` alone;
        their bills are older and never used.
        """
        if not self.landing.earlier(batch_id).isEmpty():
            start = F.window("ts", f"{windows.BILL_SECONDS} seconds").start.alias("window_start")
            touched = (fresh.select("client_id", start).distinct().join(before.select("client_id", "bill_at"), "client_id", "left")
                       .where("bill_at is null or window_start >= bill_at").select("client_id", "window_start").persist())
            days = [row[0] for row in touched.select(utc_date(F.col("window_start"))).distinct().collect()]
            landed = self.landing.earlier(batch_id, days).select("*", start).join(
                touched, ["client_id", "window_start"], "left_semi")
            fresh = fresh.select(*TRANSACTION_COLUMNS).union(landed.select(*TRANSACTION_COLUMNS))
        return windows.latest_bill_per_client(fresh)

    def _changed_clients(self, fresh: DataFrame, batch_id: int) -> DataFrame:
        """New and former (``was_``) metrics of every client in ``fresh``."""
        fresh = fresh.where(F.col("client_id").isNotNull())
        before = self.clients.current(before=batch_id)
        sums = metrics.client_sums(fresh).select("client_id", F.col("credits").alias("more_credits"),
                                                 F.col("payments").alias("more_payments"))
        bills = self._bills(fresh, before, batch_id).toDF("client_id", "new_bill_at", "new_bill")
        counts = windows.latest_hourly_count_per_client(fresh).toDF("client_id", "new_count_at", "new_count")
        rows = _former(before, "client_id", sums).join(bills, "client_id", "left").join(counts, "client_id", "left")
        new_bill = F.col("new_bill_at") >= F.coalesce("was_bill_at", "new_bill_at")
        new_hour = F.col("new_count_at") > F.col("was_count_at")
        same_hour = F.col("new_count_at") == F.col("was_count_at")
        count, former = F.col("new_count"), F.col("was_payments_made_in_past_hour")
        rows = rows.withColumns({
            "credits": _plus("was_credits", "more_credits"), "payments": _plus("was_payments", "more_payments"),
            "bill_at": F.when(new_bill, F.col("new_bill_at")).otherwise(F.col("was_bill_at")),
            "last_month_bill": F.when(new_bill, F.col("new_bill")).otherwise(F.col("was_last_month_bill")),
            "count_at": F.greatest("was_count_at", "new_count_at"),
            "payments_made_in_past_hour": F.when(former.isNull() | new_hour, count).when(same_hour, former + count).otherwise(former)})
        return rows.withColumns({"balance": F.col("payments") - F.col("credits"),
                                 "was_balance": F.col("was_payments") - F.col("was_credits")})

    def _changed_managers(self, fresh: DataFrame, batch_id: int) -> DataFrame:
        earned = metrics.revenue_per_manager(fresh).withColumnRenamed("revenue", "more")
        rows = _former(self.managers.current(before=batch_id), "manager_id", earned)
        return rows.withColumn("revenue", _plus("was_revenue", "more"))

    def _rank(self, clients: DataFrame, managers: DataFrame, batch_id: int) -> None:
        """Update the biggest debtor (lowest balance) and the top manager (largest revenue)."""
        def entries(clients: DataFrame, managers: DataFrame) -> DataFrame:
            return (clients.select(F.lit("debtor").alias("board"), F.col("client_id").alias("id"),
                                   (F.col("payments") - F.col("credits")).alias("value"))
                    .union(managers.select(F.lit("manager"), "manager_id", -F.col("revenue"))).where("value is not null"))

        self.leaders.update(entries(clients, managers), entries(
            self.clients.current(before=batch_id + 1), self.managers.current(before=batch_id + 1)), batch_id)

    def _changed_results(self, fresh: DataFrame, batch_id: int) -> DataFrame:
        """The one results row, new and former; no row while there are no transactions."""
        more = metrics.totals(fresh).select(F.col("total_credits").alias("more_credits"), F.col("total_payments").alias("more_payments"))
        before = self.results.current(before=batch_id)
        before = before.select(*(F.col(name).alias(f"was_{name}") for name in before.columns))
        leaders = self.leaders.leaders(debtor="client_w_biggest_debt", manager="manager_w_biggest_revenue")
        row = merge_single_rows(more, before, leaders).withColumns({
            "id": F.lit(RESULTS_ID).cast("long"), "total_credits": _plus("was_total_credits", "more_credits"),
            "total_payments": _plus("was_total_payments", "more_payments")})
        return row.withColumns({"total_balance": F.col("total_payments") - F.col("total_credits"),
                                "was_total_balance": F.col("was_total_payments") - F.col("was_total_credits")}
                               ).where("total_credits is not null or total_payments is not null")

    def _publish(self, clients: DataFrame, managers: DataFrame, results: DataFrame, batch_id: int) -> None:
        """Write an update record, by topic, for every metric whose value changed."""
        def changes(rows: DataFrame, topic: str, key: str, names: list[str]) -> DataFrame:
            each = [F.struct(F.lit(name).alias("metric"), F.col(name).cast("double").alias("value"),
                             F.col(f"was_{name}").cast("double").alias("was")) for name in names]
            return (rows.select(F.lit(topic).alias("topic"), F.col(key).alias("id"), F.inline(F.array(*each)))
                    .where(F.col("value").isNotNull() & ~F.col("value").eqNullSafe(F.col("was"))))

        changed = (changes(clients, "client", "client_id", CLIENT_METRICS)
                   .union(changes(managers, "manager", "manager_id", ["revenue"]))
                   .union(changes(results, "results", "id", RESULT_METRICS)))
        records = encode_metric_updates(changed.withColumn("amount", F.col("value")), keep=("id", "metric", "amount"))
        (records.withColumn(BATCH, F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy(BATCH, "topic").parquet(self.changelog))

    # -- running ------------------------------------------------------------------------
    def start(self, records: DataFrame, available_now: bool = True, processing_time: str | None = None):
        """Start the stream over ``records`` (a streaming DataFrame of broker records)."""
        writer = (records.writeStream.foreachBatch(self.process_batch)
                  .option("checkpointLocation", self.checkpoint))
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
            processingTime=processing_time or "30 seconds")
        return writer.start()

    def run_folder(self, folder: str, glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> None:
        """Consume every record file now in ``folder`` and stop; resumes on the next call."""
        run_available(self.spark, folder, self.process_batch, self.checkpoint, glob,
                      max_files_per_trigger)


def _former(before: DataFrame, key: str, changed: DataFrame) -> DataFrame:
    """``changed`` with the stored row of each key beside it, its columns named ``was_...``."""
    return changed.join(before.select(key, *(F.col(c).alias(f"was_{c}") for c in before.columns if c != key)), key, "left")


def _plus(stored: str, more: str) -> Column:
    """The sum of two columns, where NULL means that there was nothing to add."""
    return F.coalesce(F.col(stored) + F.col(more), stored, more)
