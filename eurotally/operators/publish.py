"""Encode ledger rows as broker records: dimension feeds and transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eurotally.operators.feeds import CLIENT_FEED_TOPIC, CURRENCY_FEED_TOPIC
from eurotally.operators.transactions import CREDIT_TOPIC, PAYMENT_TOPIC

#: Envelope schemas describing each feed's payload.
CLIENT_FEED_SCHEMA = (
    '{"type":"struct","fields":[{"type":"int64","optional":false,"field":"id"},'
    '{"type":"string","optional":true,"field":"name"},'
    '{"type":"int64","optional":true,"field":"mymanager_id"}],"optional":false,"name":"client"}')
CURRENCY_FEED_SCHEMA = (
    '{"type":"struct","fields":[{"type":"string","optional":false,"field":"currency"},'
    '{"type":"double","optional":true,"field":"rate"}],"optional":false,"name":"currencies"}')

_KEEP_NULLS = {"ignoreNullFields": "false"}


def _envelope(schema_text: str, payload) -> F.Column:
    return F.concat(F.lit('{"schema":' + schema_text + ',"payload":'),
                    F.to_json(payload, _KEEP_NULLS), F.lit("}"))


def publish_dimension_feeds(accounts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Client and currency registry rows as enveloped feed records (key NULL)."""
    clients = accounts.select(
        F.lit(CLIENT_FEED_TOPIC).alias("topic"), F.lit(None).cast("string").alias("key"),
        _envelope(CLIENT_FEED_SCHEMA, F.struct("id", "name", "mymanager_id")).alias("value"))
    rates = currencies.select(
        F.lit(CURRENCY_FEED_TOPIC).alias("topic"), F.lit(None).cast("string").alias("key"),
        _envelope(CURRENCY_FEED_SCHEMA, F.struct("currency", "rate")).alias("value"))
    return clients.unionByName(rates)


def export_transaction_records(tx: DataFrame) -> DataFrame:
    """Transactions with a client and a rate as keyed JSON records per kind topic.

    A NULL manager is left out of the body. Decoding the records again gives
    back the same kind, client, counter, value, currency, rate and euro amount.
    """
    body = F.to_json(F.struct(F.col("counter").alias("Counter"), F.col("value").alias("Value"),
                              F.col("currency").alias("Currency"), F.col("rate").alias("Rate"),
                              F.col("manager_id").alias("Manager")))
    return (tx.where(F.col("client_id").isNotNull() & F.col("rate").isNotNull())
            .select(F.when(F.col("kind") == "credit", F.lit(CREDIT_TOPIC))
                    .otherwise(F.lit(PAYMENT_TOPIC)).alias("topic"),
                    F.col("partition").alias("source_partition"),
                    F.col("offset").alias("source_offset"),
                    F.col("client_id").cast("string").alias("key"),
                    body.alias("value")))
