"""What landing and decoding move between tasks. Records are made up for the tests."""

from __future__ import annotations

import pytest

from eurotally.operators import transactions
from eurotally.operators.transactions import decode_records, decode_transactions
from eurotally.operators.windows import windowed_bill
from eurotally.schemas import RECORD
from eurotally.streaming.landing import Landing
from tests.ledger_records import record


def _records(spark, *offsets):
    body = {"Counter": 1, "Value": 2, "Currency": "Euro", "Rate": 1.0}
    return spark.createDataFrame([record(offset, "credit", 1, offset, body) for offset in offsets], RECORD)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_new_offsets_are_not_compared_with_landed_ones(spark, scratch):
    landing = Landing(spark, scratch)
    for batch_id, (offsets, new) in enumerate([((0, 1), 2), ((2, 3), 2), ((3, 4), 1)]):
        with landing.taken(_records(spark, *offsets), batch_id) as fresh:
            assert ("Join" in _plan(fresh)) == (new < 2)
            assert fresh.count() == new


@pytest.mark.parametrize("copies", [1, 2])
def test_rows_are_partitioned_before_copies_are_dropped(spark, copies):
    records = _records(spark, *range(20)).repartition(spark.sparkContext.defaultParallelism + 1)
    decoded = decode_records(records.union(records) if copies == 2 else records)
    moved = _plan(decoded).split("Exchange hashpartitioning")
    assert len(moved) == 2 and "HashAggregate" in moved[0] and "HashAggregate" not in moved[1]
    assert decoded.count() == 20


def test_new_rows_move_once_to_tasks_of_bounded_size(spark, scratch, monkeypatch):
    monkeypatch.setattr(transactions, "TASK_RECORDS", 10)
    landing = Landing(spark, scratch)
    with landing.taken(_records(spark, *range(40)), 0) as fresh:
        moves = _plan(fresh).split("Initial Plan")[-1].split("Exchange ")[1:]
        assert len(moves) == 1 and moves[0].startswith("rangepartitioning(event_date")
        assert fresh.rdd.getNumPartitions() == 4
        assert fresh.count() == 40
    assert spark.read.parquet(landing.transactions).count() == 40


def test_bills_are_moved_by_the_start_of_their_window(spark):
    plan = _plan(windowed_bill(decode_transactions(_records(spark, 1, 2))))
    assert "hashpartitioning(client_id" in plan and ", window_start" in plan.split("hashpartitioning(client_id")[1].split(")")[0]
