"""First-seen dimension lookups kept from the feed stream.

A lookup is append-only: the first value seen for a key never changes, so a
micro-batch only appends keys the table does not hold yet, each with its
earliest copy in the batch. A replayed batch finds its keys already stored
and appends nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eurotally.operators import feeds
from eurotally.streaming.runner import run_available


class FirstSeenLookup:
    def __init__(self, spark: SparkSession, path: str, key: str, value: str):
        self.spark = spark
        self.path = path
        self.key = key
        self.value = value

    def table(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(self.path).select(self.key, self.value)
        except Exception as err:
            if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
                return None
            raise

    def update(self, copies: DataFrame) -> None:
        """Append the first copy of every key not stored yet."""
        first = feeds.first_seen(copies, self.key, self.value)
        stored = self.table()
        fresh = first if stored is None else first.join(stored.select(self.key), self.key, "left_anti")
        fresh.write.mode("append").parquet(self.path)


class FeedStream:
    """Maintains the client-to-manager and currency-to-rate lookups from feed records."""

    def __init__(self, spark: SparkSession, workdir: str):
        self.spark = spark
        self.clients = FirstSeenLookup(spark, os.path.join(workdir, "client_lookup"),
                                       "client_id", "manager_id")
        self.currencies = FirstSeenLookup(spark, os.path.join(workdir, "currency_lookup"),
                                          "currency", "rate")
        self.checkpoint = os.path.join(workdir, "_checkpoint")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        decoded = feeds.decode_feed_envelopes(batch).persist()
        try:
            self.clients.update(decoded.where(
                (F.col("topic") == feeds.CLIENT_FEED_TOPIC)
                & F.col("client_id").isNotNull() & F.col("manager_id").isNotNull()))
            self.currencies.update(decoded.where(
                (F.col("topic") == feeds.CURRENCY_FEED_TOPIC)
                & F.col("currency").isNotNull() & F.col("rate").isNotNull()))
        finally:
            decoded.unpersist()

    def run_folder(self, folder: str, glob: str = "*.parquet",
                   max_files_per_trigger: int | None = None) -> None:
        run_available(self.spark, folder, self.process_batch, self.checkpoint, glob,
                      max_files_per_trigger)
