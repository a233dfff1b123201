"""Metrics of condensed transactions equal those of the transactions themselves."""

from __future__ import annotations

import pytest

from eurotally.operators import changelog, leaders, metrics, reports, windows
from eurotally.operators.transactions import decode_transactions
from eurotally.plans.ledger import transactions_of
from eurotally.schemas import RECORD
from tests.conftest import data_dir
from tests.frames import assert_same_rows, spark_rows
from tests.ledger_records import record


@pytest.mark.parametrize("metric", [changelog.metric_changelog, windows.windowed_bill, windows.hourly_payment_count])
def test_window_metrics(spark, metric):
    tx = transactions_of(spark, data_dir("odd"))
    assert_same_rows(spark_rows(metric(windows.condense(tx))), spark_rows(metric(tx)))


@pytest.mark.parametrize("metric", [metrics.balance_per_client, metrics.revenue_per_manager, leaders.biggest_debtor, reports.results_summary])
def test_lifetime_metrics(spark, metric):
    tx = transactions_of(spark, data_dir("odd"))
    assert_same_rows(spark_rows(metric(windows.condense(tx, None))), spark_rows(metric(tx)))


def test_only_windows_of_both_kinds_are_summed_again_for_bills(spark):
    body = {"Counter": 1, "Value": 2, "Currency": "Euro", "Rate": 1, "Manager": 1}
    events = [("credit", 1, 0, 1), ("payment", 1, 29, 2), ("payment", 1, 30, 1), ("payment", 1, 95, 1), ("credit", 2, 0, 1),
              ("credit", 2, 1, 1), ("credit", None, 0, 1), ("payment", None, 1, 1), ("payment", 3, 5, 1)]
    rows = [record(i, kind, client, t, body | {"Manager": manager}) for i, (kind, client, t, manager) in enumerate(events)]
    tx = decode_transactions(spark.createDataFrame([*rows, *rows[:3]], RECORD))
    summed = windows.condense(tx)
    assert_same_rows(spark_rows(summed.where("both_kinds").select("client_id", "kind", "n")),
                     [(1, "credit", 1), (1, "payment", 1), (None, "credit", 1), (None, "payment", 1)])
    merged, direct = changelog.metric_changelog(summed), changelog.metric_changelog(tx)
    assert_same_rows(spark_rows(merged), spark_rows(direct))
    assert ("client", 1, "last_month_bill", 0.0) in spark_rows(merged)
