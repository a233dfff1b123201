"""An eleven-event ledger on which every metric mode gives a different answer.

Expected values are worked out by hand from the rules: balance is payments
minus credits, the inner rule needs both kinds, the Euro rate is ignored,
bills are absolute differences inside 30-second windows.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eurotally.operators import changelog, history, leaders, metrics, reports, windows
from eurotally.operators.transactions import decode_transactions
from tests.ledger_records import EPOCH, golden_accounts, golden_managers, golden_records


@pytest.fixture(scope="module")
def tx(spark):
    return decode_transactions(golden_records(spark)).cache()


def as_dict(df, key, value):
    return {r[key]: r[value] for r in df.collect()}


def test_euro_amounts(tx):
    assert as_dict(tx, "offset", "eur") == {0: 10, 1: 4, 2: 10, 3: 1, 4: 8, 5: 2, 6: 10, 7: 9,
                                            8: 2, 9: 4, 10: 1}


def test_client_sums_and_totals(tx):
    assert as_dict(metrics.credits_per_client(tx), "client_id", "credits") == {1: 10, 2: 10, 3: 6, 4: 9}
    assert as_dict(metrics.payments_per_client(tx), "client_id", "payments") == {1: 6, 2: 9, 3: 10, 5: 1}
    row = metrics.totals(tx).first()
    assert (row.total_credits, row.total_payments, row.total_balance) == (35, 26, -9)


def test_inner_and_outer_balance(tx):
    assert as_dict(metrics.balance_per_client(tx), "client_id", "balance") == {1: -4, 2: -1, 3: 4}
    assert as_dict(metrics.balance_per_client_outer(tx), "client_id", "balance") == {
        1: -4, 2: -1, 3: 4, 4: -9, 5: 1}


def test_balance_history_and_lowest(tx):
    hist = history.balance_history(tx).where(F.col("balance").isNotNull())
    assert as_dict(hist, "offset", "balance") == {1: -6, 3: -9, 4: -1, 6: 8, 8: -4, 9: 4}
    assert as_dict(history.lowest_balance_per_client(tx), "client_id",
                   "lowest_balance") == {1: -6, 2: -9, 3: 4}


def test_debtor_modes(tx):
    assert leaders.biggest_debtor(tx).first().client_id == 1
    assert leaders.biggest_debtor_lowest_ever(tx).first().client_id == 2
    assert leaders.biggest_debtor_last_update(tx).first().client_id == 3


def test_manager_metrics_and_modes(tx):
    assert as_dict(metrics.revenue_per_manager(tx), "manager_id", "revenue") == {1: 15, 2: 11}
    assert as_dict(metrics.max_payment_per_manager(tx), "manager_id", "max_payment") == {1: 8, 2: 10}
    assert leaders.top_manager(tx).first().manager_id == 1
    assert leaders.top_manager_max_payment(tx).first().manager_id == 2
    assert leaders.top_manager_last_update(tx).first().manager_id == 2
    without_last = tx.where(F.col("offset") != 10)
    assert leaders.top_manager_last_update(without_last).first().manager_id == 1


def test_windowed_bill_and_counts(tx):
    bills = {(r.client_id, int(r.window_start.timestamp()) % 86400): r.bill
             for r in windows.windowed_bill(tx).collect()}
    assert bills == {(1, 0): 6, (2, 0): 9, (3, 30): 8}
    counts = {(r.client_id, int(r.window_start.timestamp()) % 86400): r.payments
              for r in windows.hourly_payment_count(tx).collect()}
    assert counts == {(1, 0): 1, (2, 0): 2, (3, 0): 1, (1, 3600): 1, (5, 3600): 1}
    latest = as_dict(windows.latest_hourly_count_per_client(tx), "client_id",
                     "payments_made_in_past_hour")
    assert latest == {1: 1, 2: 2, 3: 1, 5: 1}


def test_reports(spark, tx):
    accounts, managers = golden_accounts(spark), golden_managers(spark)
    assert sorted(r.id for r in reports.clients_without_payments(accounts, tx).collect()) == [4, 6]
    window = reports.clients_without_payments_window(accounts, tx, "2024-01-01 02:00:00+00:00",
                                                     "1 hour")
    assert sorted(r.id for r in window.collect()) == [2, 3, 4, 6]
    books = {r.id: ([c.id for c in r.clients], r.revenue)
             for r in reports.list_managers(managers, accounts, tx).collect()}
    assert books == {1: ([1, 2, 6], 15), 2: ([3, 4, 5], 11), 3: ([], 0.0)}
    balances = as_dict(reports.report_client_balance(accounts, tx), "id", "balance")
    assert balances == {1: -4, 2: -1, 3: 4, 4: 0.0, 5: 0.0, 6: 0.0}
    summary = reports.results_summary(tx).first()
    assert (summary.id, summary.client_w_biggest_debt, summary.manager_w_biggest_revenue) == (
        "AllClients", 1, 1)


def test_results_summary_on_empty_input(spark, tx):
    summary = reports.results_summary(tx.limit(0)).collect()
    assert len(summary) == 1 and summary[0].total_credits is None
    assert summary[0].client_w_biggest_debt is None


def test_reconciliation_lists_only_disagreements(tx):
    current = changelog.metric_changelog(tx)
    updates = changelog.encode_metric_updates(current).select(
        "topic", F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
        F.lit(EPOCH).alias("timestamp"), "key", "value")
    assert changelog.metric_reconciliation(current, updates).collect() == []
    of = lambda metric, key: (F.col("metric") == metric) & (F.col("id") == key)
    recomputed = (current.where(~of("revenue", 2))
                  .withColumn("id", F.when(of("credits", 4), 9).otherwise(F.col("id")))
                  .withColumn("value", F.when(of("credits", 1), 10.5).otherwise(F.col("value"))))
    found = {(r.id, r.metric): (r.problem, r.stored, r.computed)
             for r in changelog.metric_reconciliation(recomputed, updates).collect()}
    assert found == {(1, "credits"): ("differs", 10, 10.5), (2, "revenue"): ("not_computed", 11, None),
                     (4, "credits"): ("not_computed", 9, None), (9, "credits"): ("not_stored", None, 9)}
