"""Jobs that combine the transaction records with the registries."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eurotally.operators import reports
from eurotally.plans.ledger import summed_transactions_of, transactions_of
from eurotally.sources.tables import read_table

#: Defaults of :func:`clients_without_payments_window` (UTC).
DEFAULT_WINDOW_AS_OF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)
DEFAULT_LOOKBACK = "2 days"


def _accounts(spark, base):
    return read_table(spark, base, "client_accounts")


def _managers(spark, base):
    return read_table(spark, base, "account_managers")


def report_client_credits(spark: SparkSession, base: str) -> DataFrame:
    """Name and lifetime credits of every registered client, 0.0 when none."""
    return reports.report_client_credits(_accounts(spark, base), transactions_of(spark, base))


def report_client_payments(spark: SparkSession, base: str) -> DataFrame:
    """Name and lifetime payments of every registered client, 0.0 when none."""
    return reports.report_client_payments(_accounts(spark, base), transactions_of(spark, base))


def report_client_balance(spark: SparkSession, base: str) -> DataFrame:
    """Name and balance of every registered client, 0.0 unless it has both kinds."""
    return reports.report_client_balance(_accounts(spark, base), transactions_of(spark, base))


def report_client_bill(spark: SparkSession, base: str) -> DataFrame:
    """Name and latest 30-second bill of every registered client, 0.0 when none."""
    return reports.report_client_bill(_accounts(spark, base), transactions_of(spark, base))


def list_clients(spark: SparkSession, base: str) -> DataFrame:
    """Every registered client with its five metrics and nested manager."""
    return reports.list_clients(_accounts(spark, base), _managers(spark, base),
                                summed_transactions_of(spark, base))


def list_managers(spark: SparkSession, base: str) -> DataFrame:
    """Every registered manager with revenue and its sorted, possibly empty, clients."""
    return reports.list_managers(_managers(spark, base), _accounts(spark, base),
                                 summed_transactions_of(spark, base, None))


def list_currencies(spark: SparkSession, base: str) -> DataFrame:
    """The stored currencies and their rates, as stored."""
    return reports.list_currencies(read_table(spark, base, "currency_rates"))


def results_summary(spark: SparkSession, base: str) -> DataFrame:
    """The single overall row: totals, balance, biggest debtor and top manager."""
    return reports.results_summary(summed_transactions_of(spark, base, None))


def clients_without_payments(spark: SparkSession, base: str) -> DataFrame:
    """Registered clients that never made a valid payment."""
    return reports.clients_without_payments(_accounts(spark, base), transactions_of(spark, base))


def clients_without_payments_window(spark: SparkSession, base: str,
                                    as_of: dt.datetime | str = DEFAULT_WINDOW_AS_OF,
                                    lookback: str = DEFAULT_LOOKBACK) -> DataFrame:
    """Registered clients with no payment in ``[as_of - lookback, as_of)``."""
    return reports.clients_without_payments_window(
        _accounts(spark, base), transactions_of(spark, base), as_of, lookback)


def biggest_debtor_detail(spark: SparkSession, base: str) -> DataFrame:
    """Id, name and current balance of the biggest debtor (name NULL if unregistered)."""
    return reports.biggest_debtor_detail(_accounts(spark, base), transactions_of(spark, base))


def top_manager_detail(spark: SparkSession, base: str) -> DataFrame:
    """Id, name and revenue of the top manager (name NULL if unregistered)."""
    return reports.top_manager_detail(_managers(spark, base), transactions_of(spark, base))


def manager_portfolio(spark: SparkSession, base: str) -> DataFrame:
    """Each registered manager's book: clients, active clients, credits, payments, net."""
    return reports.manager_portfolio(_managers(spark, base), _accounts(spark, base),
                                     transactions_of(spark, base))
