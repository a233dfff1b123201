"""Streams that keep stored registries current: metric updates and administration requests.

The registries start as the tables given. Every batch stores the rows it changed
under its id (see :mod:`eurotally.streaming.versioned`) and works on the tables as
they stood before it, so a replayed batch gives the same rows.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eurotally.operators import admin
from eurotally.operators.changelog import (CLIENT_METRICS, COUNT_METRICS, LEADER_METRICS, MANAGER_METRICS, RESULT_METRICS,
                                           RESULTS_ID, decode_metric_updates)
from eurotally.schemas import ADMIN_REQUESTS
from eurotally.streaming.runner import run_available
from eurotally.streaming.versioned import VersionedTable

#: The version that holds a registry as it was before the first batch.
START = -1
CLIENT = "id long, name string, mymanager_id long"


def started(table: VersionedTable, rows: Callable[[], DataFrame]) -> VersionedTable:
    """A table that begins with ``rows``, written unless an earlier run has done so."""
    if table.current(before=START + 1).isEmpty():
        table.write(rows(), START)
    return table


def _typed(name: str) -> str:
    return f"{name} {'long' if name in (*COUNT_METRICS, *LEADER_METRICS) else 'double'}"


class StoredMetricsStream:
    """Merges metric updates into the client, manager and results tables.

    Every metric of a row carries the stamp (time, partition, offset) of the update
    it comes from, so older updates change nothing, however late they arrive.
    """

    TOPICS = {"client": (CLIENT, CLIENT_METRICS), "manager": ("id long, name string", MANAGER_METRICS),
              "results": ("id long", RESULT_METRICS)}

    def __init__(self, spark: SparkSession, workdir: str, clients: DataFrame, managers: DataFrame, snapshot_every: int | None = 50):
        self.spark = spark
        self.checkpoint = os.path.join(workdir, "_checkpoint")
        seeds = {"client": lambda: clients.select("id", "name", "mymanager_id", *self._seeds(CLIENT_METRICS, "0")),
                 "manager": lambda: managers.select("id", "name", *self._seeds(MANAGER_METRICS, "0")),
                 "results": lambda: spark.range(1).select(F.lit(RESULTS_ID).cast("long").alias("id"), *self._seeds(RESULT_METRICS, "null"))}
        self.tables = {}
        for topic, (columns, names) in self.TOPICS.items():
            stamps = [f"{name}_at struct<ts: timestamp, partition: int, offset: long>" for name in names]
            schema = ", ".join([columns, *map(_typed, names), *stamps])
            self.tables[topic] = started(VersionedTable(spark, os.path.join(workdir, topic), ["id"], snapshot_every, schema), seeds[topic])

    @staticmethod
    def _seeds(names: list[str], value: str) -> list:
        stamp = "cast(null as struct<ts: timestamp, partition: int, offset: bigint>)"
        return [F.expr(f"cast({value} as {_typed(name).split()[1]})").alias(name) for name in names] + [
            F.expr(stamp).alias(f"{name}_at") for name in names]

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for topic, (columns, names) in self.TOPICS.items():
            updates = decode_metric_updates(batch, topic, names, [n for n in names if "long" in _typed(n)])
            if topic == "results":
                updates = updates.where(F.col("id") == RESULTS_ID)
            stamp = F.struct("ts", "partition", "offset")
            latest = updates.groupBy("id").agg(*[
                F.max(F.when(F.col("metric") == name, F.struct(stamp.alias("at"), "value"))).alias(f"new_{name}") for name in names])
            table = self.tables[topic]
            merged = latest.join(table.current(before=batch_id), "id", "left")
            newer = {name: F.coalesce(F.col(f"new_{name}.at") > F.col(f"{name}_at"), F.col(f"new_{name}").isNotNull()) for name in names}
            rows = merged.select(
                *[c.split()[0] for c in columns.split(", ")],
                *[F.when(newer[n], F.col(f"new_{n}.value")).otherwise(F.col(n)).cast(_typed(n).split()[1]).alias(n) for n in names],
                *[F.when(newer[n], F.col(f"new_{n}.at")).otherwise(F.col(f"{n}_at")).alias(f"{n}_at") for n in names])
            table.write(rows, batch_id)
        batch.unpersist()

    def run_folder(self, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
        """Consume every update file now in ``folder`` and stop; resumes on the next call."""
        run_available(self.spark, folder, self.process_batch, self.checkpoint, glob, max_files_per_trigger)

    def metrics(self) -> DataFrame:
        """Every stored metric that has a value, as (topic, id, metric, value)."""
        rows = None
        for topic, (_, names) in self.TOPICS.items():
            each = F.array(*[F.struct(F.lit(n).alias("metric"), F.col(n).cast("double").alias("value")) for n in names])
            part = self.tables[topic].current().select(F.lit(topic).alias("topic"), "id", F.inline(each))
            rows = part if rows is None else rows.union(part)
        return rows.where("value is not null")


class RequestStream:
    """Applies administration requests that arrive in order of (requested_at, request_id).

    Ids run on from batch to batch. A request that was decided before is not applied again.
    """

    def __init__(self, spark: SparkSession, workdir: str, managers: DataFrame, clients: DataFrame, currencies: DataFrame,
                 snapshot_every: int | None = 50):
        self.spark = spark
        self.checkpoint = os.path.join(workdir, "_checkpoint")

        def table(name: str, key: str, schema: str) -> VersionedTable:
            return VersionedTable(spark, os.path.join(workdir, name), [key], snapshot_every, schema)

        start = admin.seeded(managers, clients, currencies)
        metrics = ", ".join(map(_typed, CLIENT_METRICS))
        self.managers = started(table("account_managers", "id", "id long, name string, revenue double"), lambda: start["account_managers"])
        self.clients = started(table("client_accounts", "id", f"{CLIENT}, {metrics}"), lambda: start["client_accounts"])
        self.currencies = started(table("currency_rates", "currency", "currency string, rate double"), lambda: start["currency_rates"])
        self.decided = table("decisions", "request_id",
                             "request_id long, action string, accepted boolean, assigned_id long, reason string")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        requests = batch.join(self.decided.current(before=batch_id).select("request_id"), "request_id", "left_anti").persist()
        tables = [table.current(before=batch_id) for table in (self.managers, self.clients, self.currencies)]
        decided = admin.apply_admin_requests(requests, *tables).persist()
        self.decided.write(decided, batch_id)
        added = admin.seeded(*admin.accepted_rows(decided, requests))
        self.managers.write(added["account_managers"], batch_id)
        self.clients.write(added["client_accounts"], batch_id)
        self.currencies.write(added["currency_rates"], batch_id)
        decided.unpersist()
        requests.unpersist()

    def run_folder(self, folder: str, glob: str = "*.parquet", max_files_per_trigger: int | None = None) -> None:
        """Consume every request file now in ``folder`` and stop; resumes on the next call."""
        run_available(self.spark, folder, self.process_batch, self.checkpoint, glob, max_files_per_trigger, ADMIN_REQUESTS)

    def decisions(self) -> DataFrame:
        """One row per request: whether it was accepted, the id assigned and the reason of a rejection."""
        return self.decided.current()
