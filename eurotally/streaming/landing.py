"""The landed transaction table: every valid record once, whatever arrives again.

Records are decoded per micro-batch. Those landed by earlier batches are left out
with an anti join against the table itself, so no state grows in the stream. Only
landed rows with the event dates and offsets of the batch are read for that: copies
of a record agree in both. Invalid records go to ``quarantine`` with their reason.

Records are dealt out by event date and record id before they are decoded, so they
move once: copies meet in one task, each task decodes a bounded number of records
and writes the files of few dates.

A replayed batch yields the same fresh rows again and appends only those that it
had not written before it failed.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eurotally.functions.time import utc_date
from eurotally.operators.transactions import RECORD_ID, decode_records, tasks_for
from eurotally.schemas import TRANSACTION
from eurotally.streaming.versioned import BATCH, no_rows

_PLACE = [T.StructField(BATCH, T.LongType()), T.StructField("event_date", T.DateType())]
LANDED = T.StructType([*TRANSACTION.fields, *_PLACE])
REJECTED = T.StructType([*TRANSACTION.fields[:4], T.StructField("reason", T.StringType()), *_PLACE])


class Landing:
    """The tables ``transactions`` and ``quarantine`` under one working folder."""

    def __init__(self, spark: SparkSession, workdir: str):
        self.spark = spark
        self.transactions = os.path.join(workdir, "transactions")
        self.quarantine = os.path.join(workdir, "quarantine")

    def read(self, path: str, schema: T.StructType) -> DataFrame:
        """A table with its declared schema, without rows while nothing has landed."""
        try:
            table = self.spark.read.schema(schema).parquet(path)
            if table.inputFiles():
                return table
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
        return no_rows(self.spark, schema)

    def earlier(self, batch_id: int, days: list[dt.date] | None = None) -> DataFrame:
        """Transactions landed before batch ``batch_id``, of all event dates or the given ones."""
        landed = self.read(self.transactions, LANDED).where(F.col(BATCH) < batch_id)
        return landed if days is None else landed.where(F.col("event_date").isin(days))

    def _append(self, rows: DataFrame, path: str, schema: T.StructType, span: list, batch_id: int) -> DataFrame:
        """Append the rows not landed yet and return those that no earlier batch landed."""
        if not span:
            return rows
        landed = self.read(path, schema).where(
            F.col("event_date").isin([row["event_date"] for row in span])
            & F.col("offset").between(min(row["first"] for row in span), max(row["last"] for row in span)))
        # Most batches bring dates or offsets that have not landed yet; their rows need no comparison and are not moved for it.
        found = {row["earlier"] for row in landed.select((F.col(BATCH) < batch_id).alias("earlier")).distinct().collect()}
        fresh = rows
        if True in found:
            fresh = rows.join(landed.where(F.col(BATCH) < batch_id).select(*RECORD_ID), RECORD_ID, "left_anti").persist()
        missing = fresh
        if False in found:
            missing = fresh.join(landed.where(F.col(BATCH) == batch_id).select(*RECORD_ID), RECORD_ID, "left_anti")
        if path == self.quarantine or missing is not rows:
            # Few rows of each task are left, or a join has dealt them out by record id. Rebalancing by date writes
            # few files per date, and adaptive execution splits a date that holds a large share of the rows.
            missing = missing.hint("rebalance", "event_date")
        (missing.withColumn(BATCH, F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy("event_date").parquet(path))
        return fresh

    @contextmanager
    def taken(self, batch: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Land one micro-batch; gives its valid transactions that are new."""
        dated = batch.withColumn("event_date", utc_date(F.col("timestamp")))
        # One row per event date in the batch, which the time it spans bounds, not its size.
        span = dated.groupBy("event_date").agg(
            F.min("offset").alias("first"), F.max("offset").alias("last"), F.count("*").alias("n")).collect()
        tasks = tasks_for(sum(row["n"] for row in span), self.spark.sparkContext.defaultParallelism)
        dealt = dated.repartitionByRange(tasks, "event_date", *RECORD_ID)
        decoded = decode_records(dealt, keep=("event_date",), dealt_out=True).persist()
        valid = decoded.where(F.col("reason").isNull()).drop("reason")
        invalid = decoded.where(F.col("reason").isNotNull()).select(*RECORD_ID, "ts", "reason", "event_date")
        fresh = self._append(valid, self.transactions, LANDED, span, batch_id)
        try:
            self._append(invalid, self.quarantine, REJECTED, span, batch_id).unpersist()
            yield fresh
        finally:
            fresh.unpersist()
            decoded.unpersist()
