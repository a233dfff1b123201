"""Dimension feeds: client-to-manager and currency-to-rate lookups.

The registry publishes every client row on ``DBclientIDsInfo`` and every
currency row on ``DBcurrenciesInfo``, possibly many times and with changed
values. The first copy seen per client or currency wins, by
(timestamp, partition, offset); later copies never change a stored lookup,
and a rerun over new records adds only unseen keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eurotally.functions import envelopes as E
from eurotally.functions.json_fields import parse_json
from eurotally.functions.money import EURO, to_eur
from eurotally.operators.transactions import evaluate_once

#: Feed topics (exact case).
CLIENT_FEED_TOPIC = "DBclientIDsInfo"
CURRENCY_FEED_TOPIC = "DBcurrenciesInfo"

FEED_COLUMNS = ["topic", "partition", "offset", "ts", "client_id", "manager_id",
                "client_name", "currency", "rate"]


def _first_seen_order():
    return F.struct("ts", "partition", "offset")


def decode_feed_envelopes(feed_records: DataFrame) -> DataFrame:
    """One typed row per distinct enveloped feed record with a payload object."""
    parsed = evaluate_once(
        feed_records.select("topic", "partition", "offset", F.col("timestamp").alias("ts"), "value"),
        [parse_json(F.col("value")).alias("v")], drop=("value",))
    p = F.col("v")
    is_client = F.col("topic") == CLIENT_FEED_TOPIC
    is_currency = F.col("topic") == CURRENCY_FEED_TOPIC
    typed = evaluate_once(parsed, [
        (E.is_object(p) & E.is_object(p, "$.payload")).alias("has_payload"),
        F.when(is_client, E.integer_member(p, "$.payload.id", quoted=True)).alias("client_id"),
        F.when(is_client, E.integer_member(p, "$.payload.mymanager_id")).alias("manager_id"),
        F.when(is_client, E.string_member(p, "$.payload.name")).alias("client_name"),
        F.when(is_currency, E.string_member(p, "$.payload.currency")).alias("currency"),
        F.when(is_currency, E.number_member(p, "$.payload.rate")).alias("rate"),
    ], drop=("v",))
    return (typed.where(F.col("has_payload")).select(*FEED_COLUMNS)
            .distinct())


def client_feed_copies(feed_records: DataFrame) -> DataFrame:
    """Valid client feed copies: integer id and integer manager."""
    return (decode_feed_envelopes(feed_records)
            .where((F.col("topic") == CLIENT_FEED_TOPIC)
                   & F.col("client_id").isNotNull() & F.col("manager_id").isNotNull()))


def currency_feed_copies(feed_records: DataFrame) -> DataFrame:
    """Valid currency feed copies: string name and numeric rate."""
    return (decode_feed_envelopes(feed_records)
            .where((F.col("topic") == CURRENCY_FEED_TOPIC)
                   & F.col("currency").isNotNull() & F.col("rate").isNotNull()))


def first_seen(copies: DataFrame, key: str, value: str) -> DataFrame:
    """The value of the earliest copy per key (``min_by``, pre-aggregated per task)."""
    return copies.groupBy(key).agg(F.min_by(value, _first_seen_order()).alias(value))


def load_client_feed(feed_records: DataFrame) -> DataFrame:
    """Client-to-manager lookup, first manager seen per client."""
    return first_seen(client_feed_copies(feed_records), "client_id", "manager_id")


def load_currency_feed(feed_records: DataFrame) -> DataFrame:
    """Currency-to-rate lookup, first rate seen per exact currency name."""
    return first_seen(currency_feed_copies(feed_records), "currency", "rate")


def merge_first_seen(stored: DataFrame, fresh: DataFrame, key: str) -> DataFrame:
    """Stored lookup plus only the keys it does not hold yet."""
    return stored.unionByName(fresh.join(stored.select(key), key, "left_anti"))


def ignored_feed_updates(feed_records: DataFrame) -> DataFrame:
    """Later feed copies whose manager or rate differs from the first-seen one."""
    clients = client_feed_copies(feed_records)
    kept_c = first_seen(clients, "client_id", "manager_id").withColumnRenamed("manager_id", "kept_id")
    first_c = clients.groupBy("client_id").agg(F.min(_first_seen_order()).alias("first"))
    client_rows = (clients.join(kept_c, "client_id").join(first_c, "client_id")
                   .where((_first_seen_order() != F.col("first"))
                          & (F.col("manager_id") != F.col("kept_id")))
                   .select("topic", "partition", "offset",
                           F.col("client_id").cast("string").alias("entity"),
                           F.col("kept_id").cast("double").alias("kept"),
                           F.col("manager_id").cast("double").alias("ignored")))
    rates = currency_feed_copies(feed_records)
    kept_r = first_seen(rates, "currency", "rate").withColumnRenamed("rate", "kept")
    first_r = rates.groupBy("currency").agg(F.min(_first_seen_order()).alias("first"))
    rate_rows = (rates.join(kept_r, "currency").join(first_r, "currency")
                 .where((_first_seen_order() != F.col("first")) & (F.col("rate") != F.col("kept")))
                 .select("topic", "partition", "offset", F.col("currency").alias("entity"),
                         "kept", F.col("rate").alias("ignored")))
    return client_rows.unionByName(rate_rows)


def restamp_transactions(tx: DataFrame, clients: DataFrame, currencies: DataFrame) -> DataFrame:
    """Restamp transactions with the first-seen feed manager and rate.

    Unknown clients and currencies drop, and so does a non-Euro transaction
    whose feed rate is 0. Both lookups have one row per key, so the joins
    never multiply rows; a busy client only skews the transaction side, which
    adaptive execution splits.
    """
    joined = (tx.where(F.col("client_id").isNotNull())
              .drop("manager_id", "rate", "eur")
              .join(clients.select("client_id", "manager_id"), "client_id")
              .join(currencies.select("currency", "rate"), "currency"))
    eur = to_eur(F.col("value"), F.col("currency"), F.col("rate"))
    return (joined.select("topic", "partition", "offset", "kind", "client_id", "manager_id",
                          "currency", "value", "rate", eur.alias("eur"))
            .where(F.col("eur").isNotNull() | (F.col("currency") == EURO)))
