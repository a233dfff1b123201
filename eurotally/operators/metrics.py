"""Lifetime ledger metrics per client, per manager and overall.

``C`` is the sum of euro credits and ``P`` the sum of euro payments; each is
NULL when its side has no rows. Grouped sums use Spark's partial aggregation,
so a client holding a large share of the rows is pre-summed in every map task
and shuffles one row per task, not its raw transactions.

Balance is payments minus credits (negative is debt). The inner rule gives a
client a balance only when both sides exist; the outer rule counts a missing
side as 0.0.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eurotally.operators.transactions import payments_by_manager, stamped_amount



def _is_credit():
    return F.col("kind") == F.lit("credit")


def _is_payment():
    return F.col("kind") == F.lit("payment")


def credit_sum(amount: Column | None = None):
    """Sum of euro credits, or of another amount of theirs; NULL without any."""
    return F.sum(F.when(_is_credit(), F.col("eur") if amount is None else amount))


def payment_sum(amount: Column | None = None):
    """Sum of euro payments, or of another amount of theirs; NULL without any."""
    return F.sum(F.when(_is_payment(), F.col("eur") if amount is None else amount))


def credit_count():
    return F.count(F.when(_is_credit(), F.lit(1)))


def payment_count():
    return F.count(F.when(_is_payment(), F.lit(1)))


def _keyed(tx: DataFrame) -> DataFrame:
    return tx.where(F.col("client_id").isNotNull())


def client_sums(tx: DataFrame) -> DataFrame:
    """Per client: credits, payments and the number of each (one shuffle)."""
    return _keyed(tx).groupBy("client_id").agg(
        credit_sum().alias("credits"), payment_sum().alias("payments"),
        credit_count().alias("n_credits"), payment_count().alias("n_payments"))


def credits_per_client(tx: DataFrame) -> DataFrame:
    """Lifetime euro credits of each client with at least one credit."""
    return (_keyed(tx).where(_is_credit()).groupBy("client_id")
            .agg(F.sum("eur").alias("credits")))


def payments_per_client(tx: DataFrame) -> DataFrame:
    """Lifetime euro payments of each client with at least one payment."""
    return (_keyed(tx).where(_is_payment()).groupBy("client_id")
            .agg(F.sum("eur").alias("payments")))


def balance_per_client(tx: DataFrame) -> DataFrame:
    """Payments minus credits for each client that has both kinds."""
    return (_keyed(tx).groupBy("client_id")
            .agg((payment_sum() - credit_sum()).alias("balance"))
            .where(F.col("balance").isNotNull()))


def balance_per_client_outer(tx: DataFrame) -> DataFrame:
    """Payments minus credits for every client, a missing side counting 0.0."""
    return _keyed(tx).groupBy("client_id").agg(
        (F.coalesce(payment_sum(), F.lit(0.0)) - F.coalesce(credit_sum(), F.lit(0.0))).alias("balance"))


def balance(tx: DataFrame, how: str = "inner") -> DataFrame:
    """Per-client balance: ``"inner"`` needs both kinds, ``"outer"`` counts a missing side as 0.0."""
    if how == "inner":
        return balance_per_client(tx)
    if how == "outer":
        return balance_per_client_outer(tx)
    raise ValueError(f"how must be 'inner' or 'outer', not {how!r}")


def totals(tx: DataFrame) -> DataFrame:
    """One row: total credits, payments and balance, NULL client keys included."""
    return tx.agg(credit_sum().alias("total_credits"), payment_sum().alias("total_payments")).select(
        "total_credits", "total_payments",
        (F.col("total_payments") - F.col("total_credits")).alias("total_balance"))


def total_credits(tx: DataFrame) -> DataFrame:
    return tx.where(_is_credit()).agg(F.sum("eur").alias("total_credits"))


def total_payments(tx: DataFrame) -> DataFrame:
    return tx.where(_is_payment()).agg(F.sum("eur").alias("total_payments"))


def total_balance(tx: DataFrame) -> DataFrame:
    return totals(tx).select("total_balance")


def revenue_per_manager(tx: DataFrame) -> DataFrame:
    """Sum of payments per manager stamped on the payment."""
    return tx.where(_is_payment()).groupBy("manager_id").agg(F.sum(stamped_amount()).alias("revenue"))


def max_payment_per_manager(tx: DataFrame) -> DataFrame:
    """Largest single payment per stamped manager, never below 0.0."""
    return (payments_by_manager(tx).groupBy("manager_id")
            .agg(F.greatest(F.max("amount"), F.lit(0.0)).alias("max_payment")))


def one_sided_clients(tx: DataFrame) -> DataFrame:
    """Clients with only credits or only payments, whose inner balance stays 0.0."""
    sums = client_sums(tx)
    return (sums.where((F.col("n_credits") == 0) != (F.col("n_payments") == 0))
            .select("client_id",
                    F.when(F.col("n_payments") == 0, F.lit("credit_only"))
                    .otherwise(F.lit("payment_only")).alias("side"),
                    F.coalesce("credits", "payments").alias("amount"),
                    (F.col("n_credits") + F.col("n_payments")).alias("n")))
