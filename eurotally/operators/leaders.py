"""Leaders: the biggest debtor and the top manager, in three modes each.

* ``current`` / ``revenue``: compare current values across all keys, ties to
  the lowest id (the meaning of the labels).
* ``lowest_ever`` / ``max_payment``: compare each key's extreme value.
* ``last_update``: no comparison at all, the key whose metric changed last;
  this is what a results row fed by per-key changelogs ends up holding.

Top-1 selection is ``orderBy(...).limit(1)``, which Spark runs as a per-task
top-k and a merge of one row per task, never a full sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eurotally.operators import metrics
from eurotally.operators.history import lowest_balance_per_client


def _event_key():
    return F.struct("ts", "topic", "partition", "offset")


def biggest_debtor(tx: DataFrame) -> DataFrame:
    """The client with the lowest current balance among clients with both kinds."""
    return metrics.balance_per_client(tx).orderBy("balance", "client_id").limit(1)


def biggest_debtor_lowest_ever(tx: DataFrame) -> DataFrame:
    """The client whose running balance was ever the lowest."""
    return (lowest_balance_per_client(tx)
            .orderBy("lowest_balance", "client_id").limit(1))


def biggest_debtor_last_update(tx: DataFrame) -> DataFrame:
    """The client whose balance changed last, in global event order.

    A client's balance exists from the moment it has both kinds, so its last
    transaction always changes it; the answer is the client, among those with
    both kinds, whose last transaction is latest. That needs one aggregate,
    not a running history.
    """
    per_client = (tx.where(F.col("client_id").isNotNull())
                  .groupBy("client_id")
                  .agg(metrics.credit_count().alias("nc"), metrics.payment_count().alias("np"),
                       F.max(_event_key()).alias("last_event"))
                  .where((F.col("nc") > 0) & (F.col("np") > 0)))
    return (per_client.agg(F.max_by("client_id", "last_event").alias("client_id"))
            .where(F.col("client_id").isNotNull()))


def top_manager(tx: DataFrame) -> DataFrame:
    """The stamped manager with the largest revenue."""
    return (metrics.revenue_per_manager(tx)
            .orderBy(F.desc("revenue"), "manager_id").limit(1))


def top_manager_max_payment(tx: DataFrame) -> DataFrame:
    """The stamped manager with the largest single payment."""
    return (metrics.max_payment_per_manager(tx)
            .orderBy(F.desc("max_payment"), "manager_id").limit(1))


def top_manager_last_update(tx: DataFrame) -> DataFrame:
    """The manager stamped on the last payment in event order."""
    pays = tx.where(F.col("kind") == "payment")
    return (pays.agg(F.max_by("manager_id", _event_key()).alias("manager_id"),
                     F.count(F.lit(1)).alias("n"))
            .where(F.col("n") > 0).select("manager_id"))


def debtor(tx: DataFrame, by: str = "current") -> DataFrame:
    """The biggest debtor by ``"current"`` balance, ``"lowest_ever"`` balance or ``"last_update"``."""
    modes = {"current": biggest_debtor, "lowest_ever": biggest_debtor_lowest_ever,
             "last_update": biggest_debtor_last_update}
    if by not in modes:
        raise ValueError(f"by must be one of {sorted(modes)}, not {by!r}")
    return modes[by](tx)


def manager(tx: DataFrame, by: str = "revenue") -> DataFrame:
    """The top manager by ``"revenue"``, ``"max_payment"`` or ``"last_update"``."""
    modes = {"revenue": top_manager, "max_payment": top_manager_max_payment,
             "last_update": top_manager_last_update}
    if by not in modes:
        raise ValueError(f"by must be one of {sorted(modes)}, not {by!r}")
    return modes[by](tx)


__all__ = ["debtor", "manager", "biggest_debtor", "biggest_debtor_lowest_ever",
           "biggest_debtor_last_update", "top_manager", "top_manager_max_payment",
           "top_manager_last_update"]
