"""Physical plans keep the work in the JVM and push filters into the scan."""

from __future__ import annotations

import pytest

from eurotally.plans import audit, feeds, ledger, registry
from tests.conftest import data_dir


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_cutoff_reaches_the_parquet_scan(spark):
    text = plan_text(ledger.client_balance_as_of(spark, data_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(timestamp), LessThan(timestamp," in text


@pytest.mark.parametrize("job", [
    ledger.balance_per_client, ledger.windowed_bill, ledger.monthly_statement,
    registry.list_clients, registry.results_summary,
    feeds.restamp_transactions, audit.duplicate_event_audit,
    audit.approx_payment_quantiles_per_manager,
])
def test_no_python_in_plans(spark, job):
    text = plan_text(job(spark, data_dir("sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in text


def test_running_balances_force_no_broadcast(spark):
    plan = ledger.balance_history(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan()
    assert "broadcast" not in plan.toString()
