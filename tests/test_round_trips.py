"""Encoders and decoders undo each other; changelog upserts are idempotent."""

from __future__ import annotations

from pyspark.sql import functions as F

from eurotally.operators import changelog, feeds, metrics, publish
from eurotally.operators.transactions import decode_transactions
from eurotally.sources.tables import read_records, read_table
from tests.conftest import data_dir
from tests.frames import assert_same_rows, spark_rows

FIELDS = ["kind", "client_id", "counter", "value", "currency", "rate", "manager_id", "eur"]


def test_exported_transactions_decode_back(spark):
    tx = decode_transactions(read_records(spark, data_dir("odd")))
    exported = publish.export_transaction_records(tx)
    as_records = exported.select(
        "topic", F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"),
        F.lit("2024-03-01 00:00:00").cast("timestamp").alias("timestamp"), "key", "value")
    again = decode_transactions(as_records)
    assert again.count() == exported.count()
    kept = tx.where(F.col("client_id").isNotNull() & F.col("rate").isNotNull())
    assert_same_rows(spark_rows(again.select("topic", "partition", "offset", *FIELDS)),
                     spark_rows(kept.select("topic", "partition", "offset", *FIELDS)))


def test_published_feeds_load_back(spark):
    accounts = read_table(spark, data_dir("odd"), "client_accounts")
    currencies = read_table(spark, data_dir("odd"), "currency_rates")
    records = publish.publish_dimension_feeds(accounts, currencies).select(
        "topic", F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"),
        F.lit("2024-03-01 00:00:00").cast("timestamp").alias("timestamp"), "key", "value")
    clients = feeds.load_client_feed(records)
    assert_same_rows(spark_rows(clients),
                     spark_rows(accounts.where(F.col("mymanager_id").isNotNull())
                                .select(F.col("id").alias("client_id"),
                                        F.col("mymanager_id").alias("manager_id"))))
    rates = feeds.load_currency_feed(records)
    assert_same_rows(spark_rows(rates), spark_rows(currencies.where(F.col("rate").isNotNull())))


def test_merge_first_seen_keeps_stored_values(spark):
    # Made-up currencies and rates.
    stored = spark.createDataFrame([("Dollar", 1.25)], "currency string, rate double")
    fresh = spark.createDataFrame([("Dollar", 1.5), ("dollar", 2.0)], "currency string, rate double")
    merged = {r.currency: r.rate for r in feeds.merge_first_seen(stored, fresh, "currency").collect()}
    assert merged == {"Dollar": 1.25, "dollar": 2.0}


def _records(encoded, spark):
    return encoded.select("topic", F.lit(0).alias("partition"),
                          F.monotonically_increasing_id().alias("offset"),
                          F.current_timestamp().alias("timestamp"), "key", "value")


def test_published_changelog_applies_to_metrics(spark):
    base = data_dir("sf0.001")
    tx = decode_transactions(read_records(spark, base))
    updates = _records(changelog.encode_metric_updates(changelog.metric_changelog(tx)), spark)
    accounts = read_table(spark, base, "client_accounts")
    applied = changelog.apply_client_changelog(changelog.seeded_clients(accounts), updates)
    sums = metrics.client_sums(tx)
    got = {r.id: r for r in applied.collect()}
    for r in sums.collect():
        row = got[r.client_id]
        for stored, exact in ((row.credits, r.credits), (row.payments, r.payments)):
            if exact is None:
                assert stored in (None, 0.0)   # never sent: NULL, or the registry seed
            else:
                assert abs(stored - round(exact, 4)) < 1e-9
    results = changelog.apply_results_changelog(changelog.empty_results(spark), updates).first()
    assert abs(results.total_credits - round(metrics.totals(tx).first().total_credits, 4)) < 1e-6


def test_changelog_upsert_is_idempotent(spark):
    base = data_dir("odd")
    updates = read_records(spark, base, "metric_updates")
    seeded = changelog.seeded_clients(read_table(spark, base, "client_accounts"))
    once = changelog.apply_client_changelog(seeded, updates).cache()
    twice = changelog.apply_client_changelog(once, updates)
    assert_same_rows(spark_rows(twice), spark_rows(once))


def test_update_record_format(spark):
    # Made-up metric values, chosen to show rounding and integer spelling.
    rows = spark.createDataFrame(
        [("client", 1, "balance", -6.0), ("client", 2, "payments_made_in_past_hour", 3.0),
         ("results", -1, "client_w_biggest_debt", 7.0), ("client", 3, "credits", 0.00015)],
        "topic string, id bigint, metric string, value double")
    out = {r.key + ":" + r.value for r in changelog.encode_metric_updates(rows).collect()}
    schema = ('{"schema":{"type":"struct","fields":[{"type":"int64","optional":false,"field":"id"},'
              '{"type":"%s","optional":false,"field":"%s"}],"optional":false},"payload":{"id":%s,"%s":%s}}')
    assert out == {
        "1:" + schema % ("double", "balance", 1, "balance", "-6.0000"),
        "2:" + schema % ("double", "payments_made_in_past_hour", 2, "payments_made_in_past_hour", 3),
        "7:" + schema % ("int64", "client_w_biggest_debt", -1, "client_w_biggest_debt", 7),
        "3:" + schema % ("double", "credits", 3, "credits", "0.0002"),
    }


def test_updating_one_metric_keeps_the_others(spark):
    # The stored client and the update records are made up for the test.
    stored = spark.createDataFrame(
        [(1, "client one", 10, 1.0, 5.0, 4.0, 2.0, 3)],
        "id bigint, name string, mymanager_id bigint, credits double, payments double, "
        "balance double, last_month_bill double, payments_made_in_past_hour bigint")
    body = ('{"schema":{},"payload":{"id":%d,"credits":%s}}')
    updates = spark.createDataFrame(
        [("client", 0, 1, "2024-03-01 00:00:00", "1", body % (1, "7.5")),
         ("client", 0, 2, "2024-03-01 00:00:00", "2", body % (2, "1.25"))],
        "topic string, partition int, offset bigint, timestamp string, key string, value string"
    ).withColumn("timestamp", F.col("timestamp").cast("timestamp"))
    out = {r.id: r for r in changelog.apply_client_changelog(stored, updates).collect()}
    assert (out[1].credits, out[1].payments, out[1].balance, out[1].last_month_bill,
            out[1].payments_made_in_past_hour, out[1].name) == (7.5, 5.0, 4.0, 2.0, 3, "client one")
    assert (out[2].credits, out[2].payments, out[2].name) == (1.25, None, None)
