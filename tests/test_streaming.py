"""The ledger stream equals the batch jobs, across restarts and replays."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from eurotally.operators import metrics
from eurotally.operators.transactions import decode_transactions
from eurotally.sources.tables import read_records
from eurotally.streaming.ledger_stream import LedgerStream
from tests.conftest import data_dir
from tests.frames import assert_same_rows, spark_rows


def _split(spark, records, folder, parts):
    """Write the records as ``parts`` files by offset range, plus repeated copies."""
    bounded = records.withColumn("_part", F.col("offset") % parts)
    for i in range(parts):
        chunk = bounded.where(F.col("_part") == i).drop("_part")
        # every later file repeats a slice of the first one: copies must land once
        if i:
            chunk = chunk.unionByName(bounded.where(F.col("_part") == 0).drop("_part").limit(50))
        chunk.coalesce(1).write.parquet(os.path.join(folder, f"part-{i}"))


def test_stream_resumes_and_equals_batch(spark, scratch):
    records = read_records(spark, data_dir("odd"))
    source = os.path.join(scratch, "source")
    os.makedirs(source)
    staged = os.path.join(scratch, "staged")
    _split(spark, records, staged, 3)
    stream = LedgerStream(spark, os.path.join(scratch, "ledger"))

    # First run sees two files, the second run (same checkpoint) the third.
    for i in range(2):
        _copy_parquet(os.path.join(staged, f"part-{i}"), source, i)
    stream.run_folder(source)
    _copy_parquet(os.path.join(staged, "part-2"), source, 2)
    stream.run_folder(source)

    tx = decode_transactions(records)
    expected_clients = metrics.client_sums(tx).select(
        "client_id", "credits", "payments", (F.col("payments") - F.col("credits")).alias("balance"))
    assert_same_rows(spark_rows(stream.client_metrics()), spark_rows(expected_clients))
    assert_same_rows(spark_rows(stream.manager_revenue()),
                     spark_rows(metrics.revenue_per_manager(tx)))
    landed = stream.landed_transactions().drop("event_date", "batch_id")
    assert_same_rows(spark_rows(landed), spark_rows(tx))
    result = stream.overall_results().first()
    totals = metrics.totals(tx).first()
    assert abs(result.total_credits - totals.total_credits) < 1e-6 * abs(totals.total_credits)
    assert result.client_w_biggest_debt == (
        metrics.balance_per_client(tx).orderBy("balance", "client_id").first().client_id)


def test_replayed_batch_changes_nothing(spark, scratch):
    records = read_records(spark, data_dir("sf0.001"))
    # a snapshot after every batch: reads then combine snapshots and later versions
    stream = LedgerStream(spark, os.path.join(scratch, "ledger"), snapshot_every=1)
    first = records.where(F.col("offset") % 2 == 0)
    second = records.where(F.col("offset") % 2 == 1)
    stream.process_batch(first, 0)
    stream.process_batch(second, 1)
    before = spark_rows(stream.client_metrics())
    stream.process_batch(second, 1)          # the same batch again, as after a failure
    assert_same_rows(spark_rows(stream.client_metrics()), before)
    assert stream.landed_transactions().count() == decode_transactions(records).count()
    stream.process_batch(first, 2)           # records seen before add nothing
    assert_same_rows(spark_rows(stream.client_metrics()), before)
    tx = decode_transactions(records)
    expected = metrics.client_sums(tx).select(
        "client_id", "credits", "payments", (F.col("payments") - F.col("credits")).alias("balance"))
    assert_same_rows(before, spark_rows(expected))


def _copy_parquet(src_dir, dest, index):
    """Copy the data files of a written folder into the stream's source folder."""
    for name in sorted(os.listdir(src_dir)):
        if name.endswith(".parquet"):
            with open(os.path.join(src_dir, name), "rb") as fin, \
                    open(os.path.join(dest, f"records-{index}-{name}"), "wb") as fout:
                fout.write(fin.read())


def test_published_updates_rebuild_the_client_table(spark, scratch):
    from eurotally.operators import changelog
    records = read_records(spark, data_dir("sf0.001"))
    stream = LedgerStream(spark, os.path.join(scratch, "ledger"))
    stream.process_batch(records.where(F.col("offset") % 3 == 0), 0)
    stream.process_batch(records.where(F.col("offset") % 3 != 0), 1)
    stream.process_batch(records.where(F.col("offset") % 3 != 0), 1)   # replayed
    empty = spark.createDataFrame([], "id bigint, credits double, payments double, balance double")
    applied = changelog.apply_client_changelog(empty, stream.published_updates())
    current = stream.client_metrics()
    got = {r.id: (r.credits, r.payments, r.balance) for r in applied.collect()}
    for r in current.collect():
        for stored, exact in zip(got[r.client_id], (r.credits, r.payments, r.balance)):
            assert (stored is None and exact is None) or abs(stored - round(exact, 4)) < 1e-9


def test_metrics_from_the_landed_table_equal_metrics_from_records(spark, scratch):
    from eurotally.sources.tables import read_landed_transactions
    records = read_records(spark, data_dir("odd"))
    stream = LedgerStream(spark, os.path.join(scratch, "ledger"))
    stream.process_batch(records, 0)
    landed = read_landed_transactions(spark, stream.transactions)
    tx = decode_transactions(records)
    assert_same_rows(spark_rows(metrics.client_sums(landed)), spark_rows(metrics.client_sums(tx)))
    march = read_landed_transactions(spark, stream.transactions, "2024-03-10", "2024-03-20")
    assert "PartitionFilters: [isnotnull(event_date" in \
        march._jdf.queryExecution().executedPlan().toString()
    expected = tx.where((F.col("ts") >= "2024-03-10") & (F.col("ts") < "2024-03-20")).count()
    assert march.count() == expected


def test_all_metrics_equal_the_changelog_for_any_split(spark, scratch):
    from eurotally.operators.changelog import metric_changelog
    records = read_records(spark, data_dir("odd")).cache()
    expected = spark_rows(metric_changelog(decode_transactions(records)))
    late = F.col("timestamp") < F.lit("2024-03-12").cast("timestamp")
    splits = {
        "kinds": [F.col("topic") == "Credits_Topic", F.col("topic") != "Credits_Topic"],
        "late": [~late, late],
    }
    for name, parts in splits.items():
        for i, part in enumerate(parts):
            # A new object per batch stands for a restart; the last batch is replayed.
            for _ in range(1 + (i == len(parts) - 1)):
                stream = LedgerStream(spark, os.path.join(scratch, name), snapshot_every=2)
                stream.process_batch(records.where(part), i)
        assert_same_rows(spark_rows(stream.current_metrics()), expected)


def test_leaders_that_lose_their_place(spark, scratch):
    from eurotally.streaming.leading import PartLeaders
    leaders, current = PartLeaders(spark, os.path.join(scratch, "leaders")), {}
    batches = [{i: float(i % 7) for i in range(100)}, {7: 9.0, 14: 0.0}, {i: 5.0 for i in range(0, 100, 7)}, {3: -1.0}, {3: 4.0, 98: 2.0}]
    for batch_id, changed in enumerate(batches):
        current |= changed
        tables = [spark.createDataFrame([("a", i, v) for i, v in rows.items()] + [("b", i, -v) for i, v in rows.items()],
                                        "board string, id long, value double") for rows in (changed, current)]
        leaders.update(*tables, batch_id)
        found = leaders.leaders(a="low", b="high").first()
        assert found.low == min(current, key=lambda i: (current[i], i)) and found.high == min(current, key=lambda i: (-current[i], i))


def test_streams_without_valid_records(spark, scratch):
    none = read_records(spark, data_dir("odd")).where("value = 'no such body'")
    stream = LedgerStream(spark, os.path.join(scratch, "none"))
    stream.process_batch(none, 0)
    stream.process_batch(read_records(spark, data_dir("odd")).selectExpr(
        "topic", "partition", "offset", "timestamp", "key", "'[]' AS value").limit(20), 1)
    assert stream.landed_transactions().count() == stream.current_metrics().count() == stream.overall_results().count() == 0
    assert stream.quarantined().count() > 0
