"""Watermarked window metrics and first-seen feed lookups on streams.

Records are made up for the tests.
"""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from eurotally.operators import feeds
from eurotally.schemas import RECORD
from eurotally.sources.tables import read_records
from eurotally.streaming import FeedStream, WindowedMetricsStream
from tests.conftest import data_dir
from tests.frames import assert_same_rows, spark_rows
from tests.ledger_records import EPOCH, record


def _write_files(spark, folder, batches):
    """Write one Parquet file per batch, with increasing modification times."""
    os.makedirs(folder, exist_ok=True)
    stamp = time.time() - 1000
    for i, rows in enumerate(batches):
        out = os.path.join(folder, f"batch-{i}")
        spark.createDataFrame(rows, RECORD).coalesce(1).write.parquet(out)
        for name in os.listdir(out):
            if name.endswith(".parquet"):
                target = os.path.join(folder, f"records-{i:03d}.parquet")
                os.rename(os.path.join(out, name), target)
                stamp += 10
                os.utime(target, (stamp, stamp))


def _credit(offset, seconds, value=1):
    body = {"Counter": offset, "Value": value, "Currency": "Euro", "Rate": 1.0}
    return record(offset, "credit", 1, seconds, body)


def test_late_records_update_open_windows_only(spark, scratch):
    source = os.path.join(scratch, "source")
    _write_files(spark, source, [
        [_credit(0, 0), _credit(1, 30)],
        [_credit(2, 86400)],
        [_credit(3, 86400), _credit(2, 86400)],   # a copy of offset 2 counts once
        [_credit(4, 10), _credit(5, 40)],         # 10 is past the watermark, 40 is not
    ])
    stream = WindowedMetricsStream(spark, os.path.join(scratch, "windows"), seconds=30)
    stream.run_folder(source, max_files_per_trigger=1)
    got = {int(r.window_start.timestamp() - EPOCH.timestamp()): r.credits
           for r in stream.windows().collect()}
    assert got == {0: 1.0, 30: 2.0, 86400: 2.0}


def test_windows_equal_batch_when_nothing_is_late(spark, scratch):
    from eurotally.operators.transactions import decode_transactions
    from eurotally.operators.windows import windowed_bill
    records = read_records(spark, data_dir("sf0.001"))
    source = os.path.join(scratch, "source")
    records.coalesce(1).write.parquet(source)
    stream = WindowedMetricsStream(spark, os.path.join(scratch, "windows"), seconds=30,
                                   delay="3650 days")
    stream.run_folder(source)
    bills = stream.windows().where(F.col("bill").isNotNull()).select(
        "client_id", "window_start", "window_end", "bill")
    tx = decode_transactions(records)
    assert_same_rows(spark_rows(bills), spark_rows(windowed_bill(tx)))
    from eurotally.operators.windows import latest_bill_per_client
    assert_same_rows(spark_rows(stream.latest_bills()), spark_rows(latest_bill_per_client(tx)))


def test_windows_hold_no_records_in_state(spark, scratch):
    source = os.path.join(scratch, "source")
    _write_files(spark, source, [[_credit(0, 0), _credit(1, 30)]])
    stream = WindowedMetricsStream(spark, os.path.join(scratch, "windows"), seconds=30)
    stream.run_folder(source)
    assert stream.windows().count() == 2
    assert not os.path.exists(os.path.join(stream.checkpoint, "state"))


def test_hourly_counts_add_up_over_replayed_batches(spark, scratch):
    def payment(offset, seconds):
        return record(offset, "payment", 1, seconds, {"Counter": offset, "Value": 1, "Currency": "Euro", "Rate": 1.0, "Manager": 3})

    batches = [[payment(0, 0), payment(1, 3600)], [payment(0, 0), payment(2, 5)], [payment(2, 5), payment(3, 7)]]
    for batch_id in (0, 0, 1, 2, 2):
        stream = WindowedMetricsStream(spark, scratch, seconds=3600)
        stream.process_batch(spark.createDataFrame(batches[batch_id], RECORD), batch_id)
    got = {int(r.window_start.timestamp() - EPOCH.timestamp()): r.n_payments for r in stream.windows().collect()}
    assert got == {0: 3, 3600: 1}


def test_feed_stream_keeps_first_seen_across_runs(spark, scratch):
    feed = read_records(spark, data_dir("odd"), "feed_records")
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    early = feed.where(F.col("timestamp") < "2024-02-25")
    late = feed.where(F.col("timestamp") >= "2024-02-25")
    stream = FeedStream(spark, os.path.join(scratch, "feeds"))
    early.coalesce(1).write.parquet(os.path.join(scratch, "a"))
    late.coalesce(1).write.parquet(os.path.join(scratch, "b"))
    for i, part in enumerate(["a", "b"]):
        folder = os.path.join(scratch, part)
        for name in os.listdir(folder):
            if name.endswith(".parquet"):
                os.rename(os.path.join(folder, name), os.path.join(source, f"{part}-{name}"))
        stream.run_folder(source)
    assert_same_rows(spark_rows(stream.clients.table()), spark_rows(feeds.load_client_feed(feed)))
    assert_same_rows(spark_rows(stream.currencies.table()),
                     spark_rows(feeds.load_currency_feed(feed)))


def test_restamped_stream_equals_batch(spark, scratch):
    from eurotally.operators.transactions import decode_transactions
    from eurotally.sources.tables import read_record_stream
    from eurotally.streaming import restamped_stream
    base = data_dir("odd")
    feed = read_records(spark, base, "feed_records")
    clients, currencies = feeds.load_client_feed(feed).cache(), feeds.load_currency_feed(feed).cache()
    source = os.path.join(scratch, "source")
    read_records(spark, base).coalesce(1).write.parquet(source)
    out = os.path.join(scratch, "restamped")
    query = (restamped_stream(read_record_stream(spark, source), clients, currencies,
                              delay="3650 days")
             .writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", os.path.join(scratch, "ckpt"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    expected = feeds.restamp_transactions(decode_transactions(read_records(spark, base)),
                                          clients, currencies)
    assert_same_rows(spark_rows(spark.read.parquet(out).select(*expected.columns)),
                     spark_rows(expected))


def test_hourly_count_stream_equals_batch(spark):
    from eurotally.operators.transactions import decode_transactions
    from eurotally.operators.windows import hourly_payment_count
    from eurotally.plans.streams import stream_hourly_payment_count
    base = data_dir("sf0.001")
    expected = hourly_payment_count(decode_transactions(read_records(spark, base)))
    assert_same_rows(spark_rows(stream_hourly_payment_count(spark, base)), spark_rows(expected))


def test_running_restamp_stream_finds_clients_added_between_batches(spark, scratch):
    from eurotally.sources.tables import read_record_stream
    from eurotally.streaming import RestampStream
    lookups = FeedStream(spark, os.path.join(scratch, "feeds"))
    order = "ts timestamp, partition int, offset long"
    lookups.currencies.update(spark.createDataFrame([("Euro", 1.0, EPOCH, 0, 0)], f"currency string, rate double, {order}"))

    def add_client(client):
        lookups.clients.update(spark.createDataFrame([(client, 7, EPOCH, 0, client)], f"client_id long, manager_id long, {order}"))

    body = {"Counter": 0, "Value": 3, "Currency": "Euro", "Rate": 1.0}
    staged, source = os.path.join(scratch, "staged"), os.path.join(scratch, "source")
    _write_files(spark, staged, [[_credit(0, 0)], [record(1, "credit", 2, 5, body)]])
    os.makedirs(source)
    add_client(1)
    stream = RestampStream(spark, scratch, lookups)
    query = stream.start(read_record_stream(spark, source), available_now=False)
    try:
        for number in range(2):
            if number:
                add_client(2)
            name = f"records-{number:03d}.parquet"
            os.rename(os.path.join(staged, name), os.path.join(source, name))
            query.processAllAvailable()
    finally:
        query.stop()
    assert sorted((r.client_id, r.manager_id) for r in stream.transactions().collect()) == [(1, 7), (2, 7)]


def test_one_file_is_decoded_by_many_tasks(spark, scratch, monkeypatch):
    """However many records a file holds, a task decodes a bounded number of them."""
    from eurotally.operators import transactions
    from eurotally.streaming import windowed

    monkeypatch.setattr(transactions, "TASK_RECORDS", 10)
    tasks, decode = [], windowed.decode_records
    monkeypatch.setattr(windowed, "decode_records", lambda records, **options: (
        tasks.append(records.rdd.getNumPartitions()), decode(records, **options))[1])
    source = os.path.join(scratch, "source")
    _write_files(spark, source, [[_credit(offset, offset) for offset in range(100)]])
    stream = WindowedMetricsStream(spark, os.path.join(scratch, "windows"), seconds=30)
    stream.run_folder(source)
    assert tasks == [10]
    assert stream.windows().agg(F.sum("credits")).first()[0] == 100
