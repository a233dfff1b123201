"""Streaming jobs: land the transaction records and keep metrics current.

Each job consumes the record files now present as a stream, then stops, and
returns the resulting table. With a ``work`` folder, where the landed tables and
the stream's checkpoint live, the next call resumes and reads only new files;
without one each call starts afresh in the cluster's checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eurotally.session import checkpoint_dir
from eurotally.sources.tables import read_table, table_path
from eurotally.streaming.histories import LateLossStream, LowestBalanceStream, StatementStream
from eurotally.streaming.ledger_stream import LedgerStream
from eurotally.streaming.registries import RequestStream, StoredMetricsStream
from eurotally.streaming.windowed import WindowedMetricsStream

#: Most record files that one micro-batch takes.
FILES_PER_BATCH = 500


def record_files(base: str, name: str = "tx_records") -> str:
    """A stored table as a pattern, which a stream can read be it one file or a folder."""
    path = table_path(base, name)
    return f"{path[:-1]}[{path[-1]}]"


def _ledger(spark: SparkSession, base: str, work: str | None, metrics: bool = True) -> LedgerStream:
    stream = LedgerStream(spark, work, metrics=metrics) if work else LedgerStream.in_checkpoint_dir(spark, metrics=metrics)
    stream.run_folder(record_files(base), max_files_per_trigger=FILES_PER_BATCH)
    return stream


def _folder(spark: SparkSession, work: str | None, name: str) -> str:
    return work or os.path.join(checkpoint_dir(spark), f"{name}-{uuid.uuid4().hex}")


def _consumed(stream, base: str, name: str = "tx_records"):
    """``stream`` after it has read all files of a table that it had not read before."""
    stream.run_folder(record_files(base, name), max_files_per_trigger=FILES_PER_BATCH)
    return stream


def _windows(spark: SparkSession, base: str, work: str | None, seconds: int) -> DataFrame:
    return _consumed(WindowedMetricsStream(spark, _folder(spark, work, "windows"), seconds=seconds), base).windows()


def ingest_transaction_records(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Land the records as a date-partitioned transaction table (invalid ones quarantined)."""
    return _ledger(spark, base, work, metrics=False).landed_transactions()


def stream_metric_changelog(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """All eleven metrics as last published by the ledger stream, which publishes every change."""
    return _ledger(spark, base, work).current_metrics()


def stream_client_metrics(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Each client's lifetime credits, payments and balance, kept by the ledger stream."""
    return _ledger(spark, base, work).client_metrics()


def stream_manager_revenue(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Each stamped manager's revenue, kept by the ledger stream."""
    return _ledger(spark, base, work).manager_revenue()


def stream_overall_results(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """The one overall results row (totals and leaders), kept by the ledger stream."""
    return _ledger(spark, base, work).overall_results()


def stream_windowed_bill(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """30-second bills kept by a watermarked stream (windows close a day after they start)."""
    return (_windows(spark, base, work, 30).where(F.col("bill").isNotNull())
            .select("client_id", "window_start", "window_end", "bill"))


def stream_hourly_payment_count(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Payments per client and clock hour, kept by a watermarked stream (a day after each start)."""
    return (_windows(spark, base, work, 3600).where(F.col("n_payments") > 0)
            .select("client_id", "window_start", "window_end", F.col("n_payments").alias("payments")))


def stream_lowest_balance(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """The lowest balance each client ever had, late records taking their place in event order."""
    return _consumed(LowestBalanceStream(spark, _folder(spark, work, "lowest")), base).lowest.current()


def stream_monthly_statements(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Monthly statements and bills per client; records count in their month however late they arrive."""
    return _consumed(StatementStream(spark, _folder(spark, work, "statements")), base).statements()


def stream_late_losses(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Late transactions that closed windows miss, reported as records arrive.

    Files must come in the order in which their records landed; inside a file any order will do.
    """
    landings = read_table(spark, base, "tx_landings")
    return _consumed(LateLossStream(spark, _folder(spark, work, "losses"), landings), base).losses.current()


def stream_stored_metrics(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Stored client, manager and overall metrics after merging all metric updates, the last write of each winning."""
    stream = StoredMetricsStream(spark, _folder(spark, work, "metrics"), read_table(spark, base, "client_accounts"),
                                 read_table(spark, base, "account_managers"))
    return _consumed(stream, base, "metric_updates").metrics()


def stream_admin_requests(spark: SparkSession, base: str, work: str | None = None) -> DataFrame:
    """Administration requests applied to the stored registries as they arrive, in order, each id assigned once."""
    tables = [read_table(spark, base, name) for name in ("account_managers", "client_accounts", "currency_rates")]
    stream = _consumed(RequestStream(spark, _folder(spark, work, "requests"), *tables), base, "admin_requests")
    return stream.decisions().drop("reason")
