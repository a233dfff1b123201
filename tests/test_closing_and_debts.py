"""Daily closes, debt periods, managers in charge and re-sent events on small made-up ledgers."""

from __future__ import annotations

import json
import random
from collections import defaultdict

from eurotally.operators import arrivals, audit, charge, debts
from eurotally.operators.feeds import CLIENT_FEED_TOPIC
from eurotally.operators.transactions import decode_transactions
from eurotally.schemas import RECORD, TX_LANDINGS
from tests.frames import assert_same_rows, executed_plan, spark_rows
from tests.ledger_records import EPOCH, dt, record


def body(value, manager=1):
    return {"Counter": 1, "Value": value, "Currency": "Euro", "Rate": 1, "Manager": manager}


def at(seconds):
    return EPOCH + dt.timedelta(seconds=seconds)


def test_debt_periods_equal_a_walk_through_each_ledger(spark):
    rng = random.Random(5)
    events = [(rng.choice(["credit", "payment"]), rng.choice([1, 1, 1, *range(2, 15)]), rng.randrange(0, 40) * 900, rng.randrange(-2, 9) / 10)
              for _ in range(300)]
    records = spark.createDataFrame([record(i, kind, client, t, body(value)) for i, (kind, client, t, value) in enumerate(events)], RECORD)
    changes = defaultdict(int)
    for kind, client, t, value in events:
        changes[client, t] += round(value * 10) * (1 if kind == "payment" else -1)
    expected, balance, began = [], defaultdict(int), {}
    for (client, t), change in sorted(changes.items()):
        balance[client] += change
        if balance[client] < 0:
            start, lowest = began.get(client, (t, 0))
            began[client] = start, min(lowest, balance[client])
        elif client in began:
            start, lowest = began.pop(client)
            expected.append((client, at(start), at(t), lowest / 10))
    expected += [(client, at(start), None, lowest / 10) for client, (start, lowest) in began.items()]
    assert len(expected) > 10
    assert_same_rows(spark_rows(debts.debt_periods(decode_transactions(records))), expected)


def test_debts_that_outlast_their_hour_come_from_one_reading_of_the_records(spark):
    hour = 3600
    events = [("credit", 1, 10, 5), ("payment", 1, hour + 5, 2), ("credit", 1, hour + 9, 4), ("payment", 1, 5 * hour, 7),
              ("credit", 1, 5 * hour + 1, 1), ("payment", 1, 5 * hour + 2, 1), ("credit", 1, 5 * hour + 3, 3),
              ("payment", 1, 7 * hour, 1), ("credit", 2, hour, 1), ("payment", 2, hour, 1), ("credit", None, 0, 9)]
    rows = [record(i, kind, client, t, body(value)) for i, (kind, client, t, value) in enumerate(events)]
    untimed = (*record(99, "credit", 3, 0, body(1))[:3], None, "3", json.dumps(body(1)))
    found = debts.debt_periods(decode_transactions(spark.createDataFrame([*rows, *rows[:4], untimed], RECORD)))
    assert_same_rows(spark_rows(found), [
        (1, at(10), at(5 * hour), -7.0), (1, at(5 * hour + 1), at(5 * hour + 2), -1.0), (1, at(5 * hour + 3), None, -3.0)])
    assert executed_plan(found).count("Scan ExistingRDD") == 1


def test_closed_days_never_change(spark):
    day = 86_400
    records = spark.createDataFrame([
        record(0, "credit", 1, 10, body(5)), record(1, "payment", 1, 20, body(2)), record(2, "payment", 1, day + 5, body(4)),
        record(3, "credit", 1, 30, body(1)), record(3, "credit", 1, 30, body(1)), record(4, "credit", None, 30, body(1))], RECORD)
    landed = [(0, 11), (1, day + 1), (2, day + 6), (3, 3 * day), (3, 3 * day), (4, 31)]
    landings = spark.createDataFrame([("Credits_Topic" if o in (0, 3, 4) else "Payments_topic", 0, o, at(t)) for o, t in landed], TX_LANDINGS)
    tx = decode_transactions(records)
    date = EPOCH.date()
    closed = [(1, date, 5.0, 0.0, 0.0, 0.0, -5.0), (1, date + dt.timedelta(1), 0.0, 6.0, 0.0, 2.0, 1.0)]
    later = (1, date + dt.timedelta(3), 1.0, 0.0, 1.0, 0.0, 0.0)
    assert_same_rows(spark_rows(arrivals.daily_close(tx, landings)), [*closed, later])
    early = landings.where("offset <> 3")
    assert_same_rows(spark_rows(arrivals.daily_close(tx, early)), closed)
    assert [row["offset"] for row in arrivals.unposted_transactions(tx, early).collect()] == [3]


def test_managers_in_charge_when_payments_were_made(spark):
    named = lambda i, t, client, manager: (CLIENT_FEED_TOPIC, 0, i, at(t), None, json.dumps(
        {"payload": {"id": client, "name": "n", "mymanager_id": manager}}))
    feed = spark.createDataFrame([named(0, 100, 1, 7), named(1, 100, 1, 8), named(2, 9000, 1, 9), named(3, 0, 2, 7)], RECORD)
    payments = [(50, 1, 1), (100, 1, 2), (8000, 1, 4), (9000, 1, 8), (20_000, 1, 16), (5, 2, 32), (5, 3, 64), (5, None, 128)]
    records = spark.createDataFrame([record(i, "payment", client, t, body(v, 5)) for i, (t, client, v) in enumerate(payments)], RECORD)
    result = charge.manager_revenue_in_charge(decode_transactions(records), feed)
    assert_same_rows(spark_rows(result), [(None, 65.0, 0.0), (8, 6.0, 0.0), (9, 24.0, 0.0), (7, 32.0, 0.0), (5, 0.0, 127.0)])


def test_only_equal_bodies_are_resent_events(spark):
    records = spark.createDataFrame([
        record(0, "credit", 1, 0, body(5)), record(1, "credit", 1, 9, body(5)), record(1, "credit", 1, 9, body(5)),
        record(2, "credit", 1, 9, json.dumps(body(5)) + " "), record(3, "credit", 1, 9, None), record(4, "credit", 1, 9, None),
        record(5, "payment", 1, 9, body(5)), record(6, "credit", "01", 9, body(5)), record(7, "credit", 2, 9, body(5))], RECORD)
    assert_same_rows(spark_rows(audit.resend_corrections(records)), [(1, 1, 5.0, 0.0, 15.0, 5.0, -10.0)])
