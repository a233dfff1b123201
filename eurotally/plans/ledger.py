"""Jobs over the transaction records: decoding, metrics, windows and leaders.

Every job decodes ``tx_records`` in the same way (see
:mod:`eurotally.operators.transactions`) and then runs one operator. In a
deployment the decoded table is landed once by
:func:`eurotally.plans.streams.ingest_transaction_records`, partitioned by
event date, and these operators read that table instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eurotally.operators import debts, history, leaders, metrics, settlement, transactions, windows
from eurotally.session import checkpoint_dir
from eurotally.sources.tables import read_records

#: Default cut-off of :func:`client_balance_as_of` (UTC).
DEFAULT_AS_OF = dt.datetime(2024, 3, 16, tzinfo=dt.timezone.utc)


def transactions_of(spark: SparkSession, base: str, kind: str | None = None) -> DataFrame:
    """Valid, distinct transactions decoded from ``base/tx_records``, of one kind or both."""
    return transactions.decode_transactions(read_records(spark, base), kind=kind)


def summed_transactions_of(spark: SparkSession, base: str, seconds: int | None = windows.BILL_SECONDS) -> DataFrame:
    """Transactions condensed by window, materialised once for jobs that read them several times.

    Jobs that combine several metrics (changelogs, summaries, listings) read the
    transactions in many branches, each pushing its own filters below the
    deduplication, so Spark cannot share one scan between them. Only the sums
    they need are written, with a reliable checkpoint in the cluster's checkpoint
    folder. Unlike a session cache, the copy belongs to this job only: later jobs
    see new files and keep their own filter push-down.
    """
    checkpoint_dir(spark)
    return windows.condense(transactions_of(spark, base), seconds).checkpoint(eager=True)


def decode_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Valid records as typed transactions with their euro amount."""
    return transactions_of(spark, base)


def transaction_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Every invalid record once, with the first reason it fails."""
    return transactions.transaction_rejects(read_records(spark, base))


def convert_to_eur(spark: SparkSession, base: str) -> DataFrame:
    """Each transaction's euro amount, using the rate carried in the event."""
    return transactions.convert_to_eur(transactions_of(spark, base))


def payments_by_manager(spark: SparkSession, base: str) -> DataFrame:
    """Each payment attributed to the manager stamped on it."""
    return transactions.payments_by_manager(transactions_of(spark, base, "payment"))


def credits_per_client(spark: SparkSession, base: str) -> DataFrame:
    """Lifetime euro credits of each client with at least one credit."""
    return metrics.credits_per_client(transactions_of(spark, base, "credit"))


def payments_per_client(spark: SparkSession, base: str) -> DataFrame:
    """Lifetime euro payments of each client with at least one payment."""
    return metrics.payments_per_client(transactions_of(spark, base, "payment"))


def total_credits(spark: SparkSession, base: str) -> DataFrame:
    """Sum of all euro credits, rows without a client key included; NULL without credits."""
    return metrics.total_credits(transactions_of(spark, base, "credit"))


def total_payments(spark: SparkSession, base: str) -> DataFrame:
    """Sum of all euro payments, rows without a client key included; NULL without payments."""
    return metrics.total_payments(transactions_of(spark, base, "payment"))


def total_balance(spark: SparkSession, base: str) -> DataFrame:
    """Total payments minus total credits; NULL unless both kinds exist."""
    return metrics.total_balance(transactions_of(spark, base))


def balance_per_client(spark: SparkSession, base: str) -> DataFrame:
    """Payments minus credits for each client that has both kinds."""
    return metrics.balance_per_client(transactions_of(spark, base))


def balance_per_client_outer(spark: SparkSession, base: str) -> DataFrame:
    """Payments minus credits for every client, a missing side counting 0.0."""
    return metrics.balance_per_client_outer(transactions_of(spark, base))


def revenue_per_manager(spark: SparkSession, base: str) -> DataFrame:
    """Sum of payments per manager stamped on the payment."""
    return metrics.revenue_per_manager(transactions_of(spark, base, "payment"))


def max_payment_per_manager(spark: SparkSession, base: str) -> DataFrame:
    """Largest single payment per stamped manager, never below 0.0."""
    return metrics.max_payment_per_manager(transactions_of(spark, base, "payment"))


def one_sided_clients(spark: SparkSession, base: str) -> DataFrame:
    """Clients with only credits or only payments, whose inner balance stays 0.0."""
    return metrics.one_sided_clients(transactions_of(spark, base))


def windowed_credits(spark: SparkSession, base: str) -> DataFrame:
    """Euro credits per client and tumbling window."""
    return windows.windowed_credits(transactions_of(spark, base, "credit"))


def windowed_payments(spark: SparkSession, base: str) -> DataFrame:
    """Euro payments per client and tumbling window."""
    return windows.windowed_payments(transactions_of(spark, base, "payment"))


def windowed_bill(spark: SparkSession, base: str) -> DataFrame:
    """|payments - credits| per client and window."""
    return windows.windowed_bill(transactions_of(spark, base))


def daily_bill(spark: SparkSession, base: str) -> DataFrame:
    """The bill per client and UTC day."""
    return windows.daily_bill(transactions_of(spark, base))


def monthly_bill(spark: SparkSession, base: str) -> DataFrame:
    """The bill per client and UTC calendar month (``month`` is its first day)."""
    return windows.monthly_bill(transactions_of(spark, base))


def hourly_payment_count(spark: SparkSession, base: str) -> DataFrame:
    """Number of payments per client and clock hour."""
    return windows.hourly_payment_count(transactions_of(spark, base, "payment"))


def latest_bill_per_client(spark: SparkSession, base: str) -> DataFrame:
    """Each client's bill of its latest 30-second window that has a bill."""
    return windows.latest_bill_per_client(transactions_of(spark, base))


def latest_hourly_count_per_client(spark: SparkSession, base: str) -> DataFrame:
    """Each client's payment count in its latest clock hour with payments."""
    return windows.latest_hourly_count_per_client(transactions_of(spark, base, "payment"))


def balance_history(spark: SparkSession, base: str) -> DataFrame:
    """Running credits, payments and balance after each transaction of a client."""
    return history.balance_history(transactions_of(spark, base))


def lowest_balance_per_client(spark: SparkSession, base: str) -> DataFrame:
    """The lowest balance each client ever had, once it had both kinds."""
    return history.lowest_balance_per_client(transactions_of(spark, base))


def credit_settlement(spark: SparkSession, base: str) -> DataFrame:
    """How much of every charge is still open and when it was paid off, oldest first."""
    return settlement.credit_settlement(transactions_of(spark, base))


def debt_periods(spark: SparkSession, base: str) -> DataFrame:
    """Every unbroken period in which a client was in debt, and how deep the debt got."""
    return debts.debt_periods(transactions_of(spark, base))


def client_balance_as_of(spark: SparkSession, base: str,
                         as_of: dt.datetime | str = DEFAULT_AS_OF) -> DataFrame:
    """Credits, payments and balance per client from transactions before ``as_of``."""
    return history.client_balance_as_of(transactions_of(spark, base), as_of)


def monthly_statement(spark: SparkSession, base: str) -> DataFrame:
    """Per client and calendar month: credits, payments and closing balance."""
    return history.monthly_statement(transactions_of(spark, base))


def biggest_debtor(spark: SparkSession, base: str) -> DataFrame:
    """The client with the lowest current balance among clients with both kinds."""
    return leaders.biggest_debtor(transactions_of(spark, base))


def biggest_debtor_lowest_ever(spark: SparkSession, base: str) -> DataFrame:
    """The client whose running balance was ever the lowest."""
    return leaders.biggest_debtor_lowest_ever(transactions_of(spark, base))


def biggest_debtor_last_update(spark: SparkSession, base: str) -> DataFrame:
    """The client whose balance changed last, in global event order."""
    return leaders.biggest_debtor_last_update(transactions_of(spark, base))


def top_manager(spark: SparkSession, base: str) -> DataFrame:
    """The stamped manager with the largest revenue."""
    return leaders.top_manager(transactions_of(spark, base, "payment"))


def top_manager_max_payment(spark: SparkSession, base: str) -> DataFrame:
    """The stamped manager with the largest single payment."""
    return leaders.top_manager_max_payment(transactions_of(spark, base, "payment"))


def top_manager_last_update(spark: SparkSession, base: str) -> DataFrame:
    """The manager stamped on the last payment in event order."""
    return leaders.top_manager_last_update(transactions_of(spark, base, "payment"))
