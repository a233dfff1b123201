"""Odd record bodies and keys, and streams over tables of any layout (all records are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from eurotally.operators.feeds import decode_feed_envelopes
from eurotally.operators.transactions import decode_records, decode_transactions
from eurotally.plans import ledger, streams
from eurotally import schemas

NOW = dt.datetime(2024, 3, 5, 12, 0)
BODY = '{"Counter": 1, "Value": 5, "Currency": "Euro", "Rate": 1, "Manager": 2}'


def records(spark, rows):
    return spark.createDataFrame([(topic, 0, i, NOW, key, value) for i, (topic, key, value) in enumerate(rows)], schemas.RECORD)


@pytest.mark.parametrize("key, value, reason", [
    ("5", BODY, None),
    ("5\n", BODY, "bad_key"),
    ("5", BODY + ' {"x": 1}', "bad_json"),
    ("5", BODY + ', {"x": 1}', "bad_json"),
    ("5", BODY + '], [{"x": 1}', "bad_json"),
    ("5", BODY[:-5], "bad_json"),
    ("5", "[" + BODY + "]", "bad_json"),
    ("5", BODY.replace("{", '{"Tags": [{"a": []}], ', 1), None),
    ("5", BODY.replace('"Counter": 1', '"Counter": 7.0000000001'), "bad_number"),
    ("5", BODY.replace('"Counter": 1', '"Counter": 7.0'), None),
])
def test_only_one_whole_object_with_whole_numbers_counts(spark, key, value, reason):
    row = decode_records(records(spark, [("Payments_topic", key, value)])).first()
    assert row["reason"] == reason


def test_envelopes_with_trailing_text_are_left_out(spark):
    good = '{"schema": {}, "payload": {"id": 1, "name": "a", "mymanager_id": 2}}'
    rows = [("DBclientIDsInfo", None, value) for value in (good, good + " x", good + good, good + "] [")]
    assert decode_feed_envelopes(records(spark, rows)).count() == 1


def test_one_kind_is_filtered_in_the_scan(spark, scratch):
    records(spark, [("Payments_topic", "5", BODY), ("Credits_Topic", "5", BODY)]).write.parquet(f"{scratch}/tx_records")
    plan = ledger.payments_per_client(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(topic,Payments_topic)" in plan


@pytest.mark.parametrize("name", ["tx_records", "tx_records.parquet"])
def test_streams_read_folder_tables_and_resume(spark, scratch, name):
    table, work = os.path.join(scratch, name), os.path.join(scratch, "work")
    records(spark, [("Credits_Topic", "5", BODY)]).write.parquet(table)
    first = streams.stream_client_metrics(spark, scratch, work).collect()
    assert [(r["credits"], r["payments"]) for r in first] == [(5.0, None)]
    more = records(spark, [("Payments_topic", "5", BODY)])
    more.write.mode("append").parquet(table)
    assert [r["balance"] for r in streams.stream_client_metrics(spark, scratch, work).collect()] == [0.0]
    assert streams.stream_manager_revenue(spark, scratch, work).collect()[0]["revenue"] == 5.0


def test_a_stream_of_rejects_gives_empty_tables(spark, scratch):
    records(spark, [("Payments_topic", "x", BODY)]).write.parquet(f"{scratch}/tx_records")
    assert streams.stream_client_metrics(spark, scratch).count() == 0
    assert decode_transactions(records(spark, [("Payments_topic", "x", BODY)])).count() == 0
