"""Restamp streaming transactions with the first-seen feed lookups.

:func:`restamped_stream` joins a stream with lookups as they stand when it
starts. :class:`RestampStream` reads the lookups anew for every micro-batch, so a
client that a running feed stream has just added is found. In both, copies of a
record are dropped within the watermark; they are identical rows with the same
event time.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eurotally.operators.feeds import restamp_transactions
from eurotally.operators.transactions import RECORD_ID, TRANSACTION_COLUMNS, decode_records
from eurotally.streaming.lookups import FeedStream


def _valid(records: DataFrame, delay: str) -> DataFrame:
    return (decode_records(records, distinct=False)
            .where(F.col("reason").isNull())
            .select(*TRANSACTION_COLUMNS)
            .withWatermark("ts", delay)
            .dropDuplicatesWithinWatermark(RECORD_ID))


def restamped_stream(records: DataFrame, clients: DataFrame, currencies: DataFrame,
                     delay: str = "3 days") -> DataFrame:
    """Streaming restamped transactions (unknown clients and currencies drop)."""
    return restamp_transactions(_valid(records, delay), clients, currencies)


class RestampStream:
    """Appends restamped transactions to ``workdir/restamped``, with the lookups of ``feeds``."""

    def __init__(self, spark: SparkSession, workdir: str, feeds: FeedStream, delay: str = "3 days"):
        self.spark = spark
        self.feeds = feeds
        self.delay = delay
        self.path = os.path.join(workdir, "restamped")
        self.checkpoint = os.path.join(workdir, "_restamp_checkpoint")

    def _append(self, batch: DataFrame, batch_id: int) -> None:
        clients, currencies = self.feeds.clients.table(), self.feeds.currencies.table()
        if clients is not None and currencies is not None:
            restamp_transactions(batch, clients, currencies).write.mode("append").parquet(self.path)

    def start(self, records: DataFrame, available_now: bool = True):
        """Start restamping ``records``, a streaming DataFrame of broker records."""
        writer = (_valid(records, self.delay).writeStream.foreachBatch(self._append)
                  .option("checkpointLocation", self.checkpoint))
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def transactions(self) -> DataFrame:
        """All restamped transactions, once each even where a batch was replayed."""
        return self.spark.read.parquet(self.path).distinct()
