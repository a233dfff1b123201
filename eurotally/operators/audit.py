"""Data-quality and reconciliation reports over the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eurotally.functions.time import utc_date
from eurotally.operators import metrics
from eurotally.operators.transactions import decode_records, decode_transactions


def duplicate_event_audit(records: DataFrame) -> DataFrame:
    """Events sent more than once under different offsets.

    Groups distinct records by (topic, key, value), bodies compared byte for
    byte; NULL keys form their own group. Partial aggregation collapses
    repeats inside every map task before the shuffle.
    """
    distinct = records.where(F.col("value").isNotNull()).distinct()
    return (distinct.groupBy("topic", "key", "value")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
            .where(F.col("copies") > 1))


def resend_corrections(records: DataFrame) -> DataFrame:
    """What re-sent events added to each client's ledger, and its metrics without them.

    One record of an event counts and its other copies are surplus. Events are told
    apart by a digest of key and body, so the bodies themselves are not shuffled.
    A credit without a body has no digest and is never surplus.
    """
    event = F.sha2(F.concat("key", F.lit(":"), "value"), 256)
    tx = decode_transactions(records.withColumn("event", event), keep=("event",))
    events = (tx.where(F.col("client_id").isNotNull()).groupBy("client_id", "kind", "event")
              .agg(F.min("eur").alias("eur"), (F.count("event") - 1).alias("copies")))
    surplus = F.when(F.col("copies") > 0, F.col("copies") * F.col("eur"))
    return (events.groupBy("client_id")
            .agg(F.sum(F.greatest("copies", F.lit(0))).alias("surplus_records"),
                 F.coalesce(metrics.credit_sum(surplus), F.lit(0.0)).alias("surplus_credits"),
                 F.coalesce(metrics.payment_sum(surplus), F.lit(0.0)).alias("surplus_payments"),
                 metrics.credit_sum().alias("credits"), metrics.payment_sum().alias("payments"))
            .where(F.col("surplus_records") > 0)
            .withColumn("balance", F.col("payments") - F.col("credits")))


def reject_summary(records: DataFrame) -> DataFrame:
    """Rejected transaction records per UTC day, topic and reason."""
    rejects = decode_records(records).where(F.col("reason").isNotNull())
    return (rejects.groupBy(utc_date(F.col("ts")).alias("day"), "topic", "reason")
            .agg(F.count(F.lit(1)).alias("n")))


def currency_volume_per_day(tx: DataFrame) -> DataFrame:
    """Daily transaction count and volume per exact currency name and kind."""
    return (tx.groupBy(utc_date(F.col("ts")).alias("day"), "currency", "kind")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("amount"),
                 F.sum("eur").alias("eur")))


def unregistered_client_activity(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Activity of client keys that are not in the client registry.

    Transactions are summed per client first, so the anti join sees one row
    per client however busy it is.
    """
    per_client = (tx.where(F.col("client_id").isNotNull()).groupBy("client_id")
                  .agg(metrics.credit_count().alias("n_credits"),
                       metrics.payment_count().alias("n_payments"),
                       metrics.credit_sum().alias("credits"),
                       metrics.payment_sum().alias("payments"),
                       F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")))
    return per_client.join(accounts.select(F.col("id").alias("client_id")), "client_id",
                           "left_anti")


def stamped_manager_mismatch(tx: DataFrame, accounts: DataFrame) -> DataFrame:
    """Payments stamped with a manager other than the client's registry manager.

    Payments are pre-summed per (client, stamped manager) before the join
    with the registry.
    """
    stamped = (tx.where((F.col("kind") == "payment") & F.col("client_id").isNotNull())
               .groupBy("client_id", F.col("manager_id").alias("stamped_manager_id"))
               .agg(F.count(F.lit(1)).alias("n"), F.sum("eur").alias("amount")))
    registry = accounts.where(F.col("mymanager_id").isNotNull()).select(
        F.col("id").alias("client_id"), F.col("mymanager_id").alias("registry_manager_id"))
    return (stamped.join(registry, "client_id")
            .where(F.col("stamped_manager_id") != F.col("registry_manager_id"))
            .select("client_id", "stamped_manager_id", "registry_manager_id", "n", "amount"))
