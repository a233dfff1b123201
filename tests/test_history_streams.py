"""Streams over whole histories and registries equal their batch jobs for any split."""

from __future__ import annotations

import os
import random
from collections import defaultdict, deque
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from eurotally.operators import admin, changelog, history, settlement, windows
from eurotally.operators.arrivals import late_window_losses
from eurotally.operators.transactions import CREDIT_TOPIC, PAYMENT_TOPIC, decode_transactions
from eurotally.schemas import TRANSACTION
from eurotally.sources.tables import read_records, read_table
from eurotally.streaming.histories import LateLossStream, LowestBalanceStream, StatementStream
from eurotally.streaming.registries import RequestStream, StoredMetricsStream
from tests.conftest import data_dir
from tests.frames import assert_same_rows, spark_rows
from tests.ledger_records import EPOCH, dt


def feed(new_stream, batches):
    """Process each batch with a new stream object, as after a restart, and the last one twice."""
    for i, batch in enumerate([*batches, batches[-1]]):
        stream = new_stream()
        stream.process_batch(batch, min(i, len(batches) - 1))
    return stream


@pytest.fixture(scope="module")
def records(spark):
    return read_records(spark, data_dir("odd")).cache()


@pytest.fixture(scope="module")
def tx(records):
    return decode_transactions(records).cache()


@pytest.fixture(scope="module")
def late_batches(records):
    """Old records last, some of them repeated."""
    old = F.col("timestamp") < F.lit("2024-03-14").cast("timestamp")
    return [records.where(~old | (F.col("offset") % 5 == 0)), records.where(old)]


def test_lowest_balances_with_late_records(spark, scratch, tx, late_batches):
    stream = feed(lambda: LowestBalanceStream(spark, scratch), late_batches)
    assert_same_rows(spark_rows(stream.lowest.current()), spark_rows(history.lowest_balance_per_client(tx)))


def test_statements_with_late_records(spark, scratch, tx, late_batches):
    # Records of earlier months, made up by moving some timestamps back.
    moved = F.when(F.col("offset") % 3 == 0, F.col("timestamp") - F.expr("INTERVAL 70 DAYS")).otherwise(F.col("timestamp"))
    batches = [batch.withColumn("timestamp", moved) for batch in late_batches]
    stream = feed(lambda: StatementStream(spark, scratch), batches[::-1])
    tx = tx.withColumn("ts", F.when(F.col("offset") % 3 == 0, F.col("ts") - F.expr("INTERVAL 70 DAYS")).otherwise(F.col("ts")))
    expected = history.monthly_statement(tx).join(windows.monthly_bill(tx), ["client_id", "month"], "left").select(
        "client_id", "month", "credits", "payments", "bill", "closing_balance")
    assert_same_rows(spark_rows(stream.statements()), spark_rows(expected))


def test_late_losses_in_order_of_arrival(spark, scratch, records, tx):
    landings = read_table(spark, data_dir("odd"), "tx_landings")
    first = landings.groupBy("topic", "partition", "offset").agg(F.min("landed_at").alias("landed_at"))
    timed = records.join(first, ["topic", "partition", "offset"], "left").withColumn(
        "early", F.coalesce(F.col("landed_at") < F.lit("2024-03-15").cast("timestamp"), F.lit(True)))
    batches = [timed.where(part).select(records.columns) for part in ("early", "not early or offset % 7 = 0")]
    stream = feed(lambda: LateLossStream(spark, scratch, landings), batches)
    expected = spark_rows(late_window_losses(tx, landings))
    assert expected
    assert_same_rows(spark_rows(stream.losses.current()), expected)


def test_stored_metrics_with_updates_out_of_order(spark, scratch):
    base = data_dir("odd")
    updates, clients, managers = (read_records(spark, base, "metric_updates"), read_table(spark, base, "client_accounts"),
                                  read_table(spark, base, "account_managers"))
    parts = [updates.where(F.col("offset") % 3 != 1), updates.where(F.col("offset") % 3 <= 1)]
    stream = feed(lambda: StoredMetricsStream(spark, scratch, clients, managers), parts)
    tables = {
        "client": changelog.apply_client_changelog(changelog.seeded_clients(clients), updates),
        "manager": changelog.apply_manager_changelog(managers.selectExpr("id", "name", "0.0D AS revenue"), updates),
        "results": changelog.apply_results_changelog(changelog.empty_results(spark), updates)}
    for topic, expected in tables.items():
        assert_same_rows(spark_rows(stream.tables[topic].current().select(expected.columns)), spark_rows(expected))
    long = stream.metrics()
    assert long.where("topic = 'results'").count() <= 5 and long.where("value is null").isEmpty()


def test_requests_keep_their_ids(spark, scratch):
    base = data_dir("odd")
    requests = read_table(spark, base, "admin_requests").cache()
    tables = [read_table(spark, base, name) for name in ("account_managers", "client_accounts", "currency_rates")]
    cut = requests.selectExpr("percentile(unix_micros(requested_at), 0.5)").first()[0]
    early = F.unix_micros("requested_at") <= cut
    stream = feed(lambda: RequestStream(spark, scratch, *tables), [requests.where(early), requests.where(~early | (F.col("request_id") % 4 == 0))])
    assert_same_rows(spark_rows(stream.decisions()), spark_rows(admin.apply_admin_requests(requests, *tables)))
    for name, table in admin.updated_registries(requests, *tables).items():
        stored = {"account_managers": stream.managers, "client_accounts": stream.clients, "currency_rates": stream.currencies}[name]
        assert_same_rows(spark_rows(stored.current().select(table.columns)), spark_rows(table))


@pytest.mark.parametrize("slice_rows", [7, 100_000])
def test_settlement_equals_a_queue(spark, slice_rows):
    rng = random.Random(4)
    rows = []
    for i in range(600):
        client, kind = rng.choice([1, 1, 1, 2, 3, 4, 5, None]), rng.choice(["credit", "payment"])
        eur = rng.choice([rng.uniform(-20, 90), 10.0, 0.0, 0.00005, 25.5])
        rows.append((CREDIT_TOPIC if kind == "credit" else PAYMENT_TOPIC, 0, i, EPOCH + dt.timedelta(minutes=rng.randrange(900)), kind,
                     client, 1, i, eur, "Euro", 1.0, eur))
    expected = {}
    amounts = defaultdict(list)
    for topic, partition, offset, ts, kind, client, *_, eur in rows:
        amount = Decimal(repr(eur)).quantize(Decimal("0.0001"))
        if client and amount:
            amounts[client].append((ts, topic, partition, offset, (kind == "credit") == (amount > 0), abs(amount)))
    for events in amounts.values():
        # Funds pay the oldest charge of all, also one that comes later.
        charges = deque([ts, offset, amount, amount] for ts, _, _, offset, charge, amount in sorted(events) if charge)
        expected |= {offset: (float(amount), float(amount), None) for _, offset, amount, _ in charges}
        for ts, *_, charge, fund in sorted(events):
            while not charge and fund and charges:
                begun, offset, amount, left = charges[0]
                paid = min(fund, left)
                fund, charges[0][3] = fund - paid, left - paid
                expected[offset] = (float(amount), float(left - paid), None if left - paid else max(begun, ts))
                if left == paid:
                    charges.popleft()
    found = settlement.credit_settlement(spark.createDataFrame(rows, TRANSACTION), slice_rows).selectExpr(
        "offset", "amount", "open_amount", "unix_micros(settled_at) settled").collect()
    micros = {o: (a, left, at and round(at.timestamp() * 1e6)) for o, (a, left, at) in expected.items()}
    assert {r.offset: (r.amount, r.open_amount, r.settled) for r in found} == micros


def test_settlement_reads_its_transactions_once(spark, scratch):
    row = (CREDIT_TOPIC, 0, 0, EPOCH, "credit", 1, 1, 0, 5.0, "Euro", 1.0, 5.0)
    spark.createDataFrame([row], TRANSACTION).write.parquet(os.path.join(scratch, "tx"))
    found = settlement.credit_settlement(spark.read.parquet(os.path.join(scratch, "tx")))
    assert [r.open_amount for r in found.collect()] == [5.0]
    assert not [file for file in found.inputFiles() if scratch in file]


def test_added_rows_are_kept(spark, scratch):
    from eurotally.plans import admin as jobs
    for _ in range(2):
        added = jobs.add_currencies(spark, data_dir("odd"), scratch).where("accepted").count()
        managers = jobs.add_managers(spark, data_dir("odd"), scratch).count()
        clients = jobs.add_clients(spark, data_dir("odd"), scratch).where("accepted").count()
    for name, more in (("currency_rates", added), ("account_managers", managers), ("client_accounts", clients)):
        assert spark.read.parquet(os.path.join(scratch, name)).count() == read_table(spark, data_dir("odd"), name).count() + more > more
