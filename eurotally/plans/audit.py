"""Data-quality, reconciliation and monitoring jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from eurotally.operators import approx, arrivals, audit, charge, revaluation
from eurotally.plans.ledger import transactions_of
from eurotally.sources.tables import read_records, read_table

#: Default cut-off of :func:`client_statement_as_of` (UTC).
DEFAULT_CUT_OFF = dt.datetime(2024, 4, 1, tzinfo=dt.timezone.utc)


def duplicate_event_audit(spark: SparkSession, base: str) -> DataFrame:
    """Events sent more than once under different offsets."""
    return audit.duplicate_event_audit(read_records(spark, base))


def resend_corrections(spark: SparkSession, base: str) -> DataFrame:
    """What re-sent events wrongly added to each client's ledger, and its metrics without them."""
    return audit.resend_corrections(read_records(spark, base))


def daily_close(spark: SparkSession, base: str) -> DataFrame:
    """Each client's postings and closing balance per day of landing, late ones also shown alone."""
    return arrivals.daily_close(transactions_of(spark, base), read_table(spark, base, "tx_landings"))


def unposted_transactions(spark: SparkSession, base: str) -> DataFrame:
    """Valid transactions without a landing time, which the daily close leaves out."""
    return arrivals.unposted_transactions(transactions_of(spark, base), read_table(spark, base, "tx_landings"))


def manager_revenue_in_charge(spark: SparkSession, base: str) -> DataFrame:
    """Revenue of the managers in charge at the time of payment, beside what is booked to them."""
    return charge.manager_revenue_in_charge(transactions_of(spark, base, "payment"), read_records(spark, base, "feed_records"))


def reject_summary(spark: SparkSession, base: str) -> DataFrame:
    """Rejected transaction records per UTC day, topic and reason."""
    return audit.reject_summary(read_records(spark, base))


def currency_volume_per_day(spark: SparkSession, base: str) -> DataFrame:
    """Daily transaction count and volume per exact currency name and kind."""
    return audit.currency_volume_per_day(transactions_of(spark, base))


def currency_revaluation(spark: SparkSession, base: str) -> DataFrame:
    """Each client's open position per currency at the stored rates, against the euros booked."""
    return revaluation.currency_revaluation(transactions_of(spark, base), read_table(spark, base, "currency_rates"))


def client_statement_as_of(spark: SparkSession, base: str, cut_off: dt.datetime | str = DEFAULT_CUT_OFF) -> DataFrame:
    """Monthly statements per client as they stood at ``cut_off``, for audits."""
    return arrivals.client_statement_as_of(transactions_of(spark, base), read_table(spark, base, "tx_landings"), cut_off)


def late_window_losses(spark: SparkSession, base: str) -> DataFrame:
    """Late transactions that bills and hourly counts miss when windows close after a day."""
    return arrivals.late_window_losses(transactions_of(spark, base), read_table(spark, base, "tx_landings"))


def unregistered_client_activity(spark: SparkSession, base: str) -> DataFrame:
    """Activity of client keys that are not in the client registry."""
    return audit.unregistered_client_activity(transactions_of(spark, base),
                                              read_table(spark, base, "client_accounts"))


def stamped_manager_mismatch(spark: SparkSession, base: str) -> DataFrame:
    """Payments stamped with a manager other than the client's registry manager."""
    return audit.stamped_manager_mismatch(transactions_of(spark, base),
                                          read_table(spark, base, "client_accounts"))


def approx_distinct_payers_per_hour(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct paying clients per epoch-aligned clock hour."""
    return approx.approx_distinct_payers_per_hour(transactions_of(spark, base, "payment"))


def approx_payment_quantiles_per_manager(spark: SparkSession, base: str) -> DataFrame:
    """Median, 90th and 99th percentile of single payments per stamped manager."""
    return approx.approx_payment_quantiles_per_manager(transactions_of(spark, base, "payment"))
