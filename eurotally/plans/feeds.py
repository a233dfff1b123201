"""Jobs over the dimension feeds and the registries they publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eurotally.operators import feeds
from eurotally.operators.publish import publish_dimension_feeds as publish
from eurotally.plans.ledger import transactions_of
from eurotally.sources.sinks import append_unseen, write_records
from eurotally.sources.tables import read_records, read_table


def _feed(spark, base):
    return read_records(spark, base, "feed_records")


def decode_feed_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """One typed row per distinct enveloped feed record with a payload object."""
    return feeds.decode_feed_envelopes(_feed(spark, base))


def load_client_feed(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Client-to-manager lookup, first manager seen per client.

    With ``out``, the lookup is kept in that folder and gains only unseen clients.
    """
    lookup = feeds.load_client_feed(_feed(spark, base))
    return append_unseen(lookup, out, "client_id") if out else lookup


def load_currency_feed(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Currency-to-rate lookup, first rate seen per exact currency name.

    With ``out``, the lookup is kept in that folder and gains only unseen currencies.
    """
    lookup = feeds.load_currency_feed(_feed(spark, base))
    return append_unseen(lookup, out, "currency") if out else lookup


def ignored_feed_updates(spark: SparkSession, base: str) -> DataFrame:
    """Later feed copies whose manager or rate differs from the first-seen one."""
    return feeds.ignored_feed_updates(_feed(spark, base))


def restamp_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Restamp transactions with the first-seen feed manager and rate."""
    feed = _feed(spark, base)
    return feeds.restamp_transactions(transactions_of(spark, base),
                                      feeds.load_client_feed(feed),
                                      feeds.load_currency_feed(feed))


def publish_dimension_feeds(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Client and currency registry rows as enveloped feed records (key NULL).

    With ``out``, a new folder, the records are also written there, by topic.
    """
    records = publish(read_table(spark, base, "client_accounts"),
                      read_table(spark, base, "currency_rates"))
    if out:
        write_records(records, out, mode="errorifexists")
    return records
