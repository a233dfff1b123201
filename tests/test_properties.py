"""Laws that tie the ledger metrics together, checked on the table with odd rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from eurotally.operators import history, leaders, metrics, windows
from eurotally.operators.transactions import decode_transactions
from eurotally.sources.tables import read_records
from tests.conftest import data_dir
from tests.ledger_records import golden_records


@pytest.fixture(scope="module")
def tx(spark):
    return decode_transactions(read_records(spark, data_dir("odd"))).cache()


def close(a, b):
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)


def _sum(df, col):
    return df.agg(F.sum(col)).first()[0] or 0.0


def test_totals_are_client_sums_plus_unkeyed_rows(tx):
    totals = metrics.totals(tx).first()
    unkeyed = tx.where(F.col("client_id").isNull())
    unkeyed_c = _sum(unkeyed.where(F.col("kind") == "credit"), "eur")
    unkeyed_p = _sum(unkeyed.where(F.col("kind") == "payment"), "eur")
    assert close(totals.total_credits, _sum(metrics.credits_per_client(tx), "credits") + unkeyed_c)
    assert close(totals.total_payments, _sum(metrics.payments_per_client(tx), "payments") + unkeyed_p)
    assert close(totals.total_balance,
                 _sum(metrics.balance_per_client_outer(tx), "balance") + unkeyed_p - unkeyed_c)
    keyed_payments = _sum(tx.where((F.col("kind") == "payment") & F.col("client_id").isNotNull()), "eur")
    assert close(_sum(metrics.revenue_per_manager(tx), "revenue"), keyed_payments)


def test_inner_balances_appear_in_outer(tx):
    inner = {r.client_id: r.balance for r in metrics.balance(tx, "inner").collect()}
    outer = {r.client_id: r.balance for r in metrics.balance(tx, "outer").collect()}
    assert inner and all(close(outer[k], v) for k, v in inner.items())


def test_lowest_balance_is_at_most_current(tx):
    current = {r.client_id: r.balance for r in metrics.balance_per_client(tx).collect()}
    lowest = {r.client_id: r.lowest_balance
              for r in history.lowest_balance_per_client(tx).collect()}
    assert lowest.keys() == current.keys()
    assert all(lowest[k] <= current[k] + 1e-9 for k in current)


def test_outer_bills_cover_inner_bills(tx):
    inner = {(r.client_id, r.window_start): r.bill for r in windows.bill(tx, "1 day").collect()}
    outer = {(r.client_id, r.window_start): r.bill
             for r in windows.bill(tx, "1 day", how="outer").collect()}
    assert inner.keys() <= outer.keys()
    assert all(close(outer[k], v) for k, v in inner.items())
    months = windows.bill(tx, "month").count()
    assert months == windows.monthly_bill(tx).count()


def test_leader_modes(spark):
    golden = decode_transactions(golden_records(spark))
    assert [leaders.debtor(golden, by).first()[0] for by in
            ("current", "lowest_ever", "last_update")] == [1, 2, 3]
    assert [leaders.manager(golden, by).first()[0] for by in
            ("revenue", "max_payment", "last_update")] == [1, 2, 2]
    with pytest.raises(ValueError):
        leaders.debtor(golden, "largest")
