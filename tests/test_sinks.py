"""Records are written one folder per topic and read back unchanged."""

from __future__ import annotations

import os

from eurotally.operators import publish
from eurotally.operators.transactions import decode_transactions
from eurotally.plans import admin, feeds
from eurotally.sources.sinks import write_records, write_table
from eurotally.sources.tables import read_records, read_table
from tests.conftest import data_dir
from tests.frames import assert_same_rows, spark_rows


def test_records_land_in_one_folder_per_topic(spark, scratch):
    tx = decode_transactions(read_records(spark, data_dir("sf0.001")))
    exported = publish.export_transaction_records(tx)
    out = os.path.join(scratch, "records")
    write_records(exported, out)
    topics = sorted(name for name in os.listdir(out) if name.startswith("topic="))
    assert topics == ["topic=Credits_Topic", "topic=Payments_topic"]
    back = spark.read.parquet(out).select(*exported.columns)
    assert_same_rows(spark_rows(back), spark_rows(exported))


def test_tables_round_trip(spark, scratch):
    accounts = read_table(spark, data_dir("odd"), "client_accounts")
    write_table(accounts, os.path.join(scratch, "client_accounts"))
    assert_same_rows(spark_rows(read_table(spark, scratch, "client_accounts")), spark_rows(accounts))


def test_jobs_keep_tables_and_a_rerun_adds_nothing(spark, scratch):
    base = data_dir("sf0.001")
    folder = os.path.join(scratch, "registries")
    applied = admin.apply_admin_requests(spark, base, folder).where("accepted and action = 'add_manager'").count()
    stored = lambda: {name: spark.read.parquet(os.path.join(folder, name)).count()
                      for name in ("account_managers", "client_accounts", "currency_rates")}
    first = stored()
    assert first["account_managers"] == read_table(spark, base, "account_managers").count() + applied
    admin.apply_admin_requests(spark, base, folder)
    assert stored() == first
    lookup = os.path.join(scratch, "clients")
    clients = feeds.load_client_feed(spark, base, lookup).count()
    assert clients == feeds.load_client_feed(spark, base).count() == feeds.load_client_feed(spark, base, lookup).count()


def test_published_records_go_to_a_folder_per_topic(spark, scratch):
    out = os.path.join(scratch, "feeds")
    records = feeds.publish_dimension_feeds(spark, data_dir("sf0.001"), out)
    assert spark.read.parquet(out).count() == records.count()
    assert {name for name in os.listdir(out) if name.startswith("topic=")} == {"topic=DBclientIDsInfo", "topic=DBcurrenciesInfo"}
