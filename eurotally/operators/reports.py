"""Registry reports: every registered client or manager with its metrics.

Metrics are aggregated first and joined to the registry afterwards, so each
join sees at most one row per client on either side and no hot key. When a
registry is small enough, adaptive execution turns the join into a broadcast
at run time; nothing here forces a broadcast of a table that grows with data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eurotally.operators import metrics, windows
from eurotally.operators.leaders import biggest_debtor, top_manager


def _clients(accounts: DataFrame) -> DataFrame:
    return accounts.select("id", "name", "mymanager_id")


def report_client_credits(accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Name and lifetime credits of every registered client, 0.0 when none."""
    c = metrics.credits_per_client(tx).withColumnRenamed("client_id", "id")
    return (accounts.select("id", "name").join(c, "id", "left")
            .select("id", "name", F.coalesce("credits", F.lit(0.0)).alias("credits")))


def report_client_payments(accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Name and lifetime payments of every registered client, 0.0 when none."""
    p = metrics.payments_per_client(tx).withColumnRenamed("client_id", "id")
    return (accounts.select("id", "name").join(p, "id", "left")
            .select("id", "name", F.coalesce("payments", F.lit(0.0)).alias("payments")))


def report_client_balance(accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Name and balance of every registered client, 0.0 unless it has both kinds."""
    b = metrics.balance_per_client(tx).withColumnRenamed("client_id", "id")
    return (accounts.select("id", "name").join(b, "id", "left")
            .select("id", "name", F.coalesce("balance", F.lit(0.0)).alias("balance")))


def report_client_bill(accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Name and latest 30-second bill of every registered client, 0.0 when none."""
    b = windows.latest_bill_per_client(tx).withColumnRenamed("client_id", "id")
    return (accounts.select("id", "name").join(b, "id", "left")
            .select("id", "name",
                    F.coalesce("last_month_bill", F.lit(0.0)).alias("last_month_bill")))


def client_metrics(tx: DataFrame) -> DataFrame:
    """The five stored client metrics, keyed by ``id``, NULL when absent."""
    sums = metrics.client_sums(tx).select(
        F.col("client_id").alias("id"), "credits", "payments",
        (F.col("payments") - F.col("credits")).alias("balance"))
    bill = windows.latest_bill_per_client(tx).select(
        F.col("client_id").alias("id"), "last_month_bill")
    count = windows.latest_hourly_count_per_client(tx).select(
        F.col("client_id").alias("id"), "payments_made_in_past_hour")
    return sums.join(bill, "id", "left").join(count, "id", "left")


def list_clients(accounts: DataFrame, managers: DataFrame, tx: DataFrame) -> DataFrame:
    """Every registered client with its five metrics and nested manager."""
    revenue = metrics.revenue_per_manager(tx).withColumnRenamed("manager_id", "id")
    mgr = (managers.select("id", "name").join(revenue, "id", "left")
           .select(F.col("id").alias("mymanager_id"),
                   F.struct(F.col("id"), F.col("name"),
                            F.coalesce("revenue", F.lit(0.0)).alias("revenue")).alias("manager")))
    return (_clients(accounts).join(client_metrics(tx), "id", "left")
            .join(mgr, "mymanager_id", "left")
            .select("id", "name",
                    F.coalesce("credits", F.lit(0.0)).alias("credits"),
                    F.coalesce("payments", F.lit(0.0)).alias("payments"),
                    F.coalesce("balance", F.lit(0.0)).alias("balance"),
                    F.coalesce("last_month_bill", F.lit(0.0)).alias("last_month_bill"),
                    F.coalesce("payments_made_in_past_hour", F.lit(0).cast("long"))
                    .alias("payments_made_in_past_hour"),
                    "manager"))


def list_managers(managers: DataFrame, accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Every registered manager with revenue and its sorted, possibly empty, clients.

    The nested list holds one small struct per client of the manager; its size
    is the manager's book, which the registry bounds.
    """
    sums = metrics.client_sums(tx).select(
        F.col("client_id").alias("id"), "credits", "payments",
        (F.col("payments") - F.col("credits")).alias("balance"))
    clients = (_clients(accounts).where(F.col("mymanager_id").isNotNull())
               .join(sums, "id", "left")
               .groupBy("mymanager_id")
               .agg(F.sort_array(F.collect_list(F.struct(
                   F.col("id"), F.col("name"),
                   F.coalesce("credits", F.lit(0.0)).alias("credits"),
                   F.coalesce("payments", F.lit(0.0)).alias("payments"),
                   F.coalesce("balance", F.lit(0.0)).alias("balance")))).alias("clients")))
    revenue = metrics.revenue_per_manager(tx).withColumnRenamed("manager_id", "id")
    empty = F.array().cast("array<struct<id:bigint,name:string,credits:double,"
                           "payments:double,balance:double>>")
    return (managers.select("id", "name").join(revenue, "id", "left")
            .join(clients.withColumnRenamed("mymanager_id", "id"), "id", "left")
            .select("id", "name", F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
                    F.coalesce("clients", empty).alias("clients")))


def list_currencies(currencies: DataFrame) -> DataFrame:
    """The stored currencies and their rates, as stored."""
    return currencies.select("currency", "rate")


def merge_single_rows(*frames: DataFrame) -> DataFrame:
    """Combine frames of at most one row each into exactly one row.

    Each frame contributes its own columns; a missing or empty frame leaves
    its columns NULL. A union and one global aggregate do this without a join.
    """
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame, allowMissingColumns=True)
    return union.agg(*[F.max(c).alias(c) for c in union.columns])


def results_summary(tx: DataFrame) -> DataFrame:
    """The single overall row: totals, balance, biggest debtor and top manager.

    Always exactly one row, even on empty input.
    """
    debtor = biggest_debtor(tx).select(F.col("client_id").alias("client_w_biggest_debt"))
    manager = top_manager(tx).select(F.col("manager_id").alias("manager_w_biggest_revenue"))
    row = merge_single_rows(metrics.totals(tx), debtor, manager)
    return row.select(F.lit("AllClients").alias("id"), "total_credits", "total_payments",
                      "total_balance", "client_w_biggest_debt", "manager_w_biggest_revenue")


def clients_without_payments(accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Registered clients that never made a valid payment."""
    payers = (tx.where((F.col("kind") == "payment") & F.col("client_id").isNotNull())
              .select(F.col("client_id").alias("id")).distinct())
    return accounts.select("id", "name").join(payers, "id", "left_anti")


def clients_without_payments_window(accounts: DataFrame, tx: DataFrame,
                                    as_of: dt.datetime | str,
                                    lookback: str = "2 days") -> DataFrame:
    """Registered clients with no payment in ``[as_of - lookback, as_of)``."""
    end = F.lit(as_of).cast("timestamp")
    start = end - F.expr(f"INTERVAL {lookback}")
    payers = (tx.where((F.col("kind") == "payment") & F.col("client_id").isNotNull()
                       & (F.col("ts") >= start) & (F.col("ts") < end))
              .select(F.col("client_id").alias("id")).distinct())
    return accounts.select("id", "name").join(payers, "id", "left_anti")


def biggest_debtor_detail(accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Id, name and current balance of the biggest debtor (name NULL if unregistered)."""
    leader = biggest_debtor(tx).select(F.col("client_id").alias("id"), "balance")
    return (leader.join(accounts.select("id", "name"), "id", "left")
            .select("id", "name", "balance"))


def top_manager_detail(managers: DataFrame, tx: DataFrame) -> DataFrame:
    """Id, name and revenue of the top manager (name NULL if unregistered)."""
    leader = top_manager(tx).select(F.col("manager_id").alias("id"), "revenue")
    return (leader.join(managers.select("id", "name"), "id", "left")
            .select("id", "name", "revenue"))


def manager_portfolio(managers: DataFrame, accounts: DataFrame, tx: DataFrame) -> DataFrame:
    """Each registered manager's book: clients, active clients, credits, payments, net."""
    sums = metrics.client_sums(tx).select(F.col("client_id").alias("id"), "credits", "payments")
    book = (_clients(accounts).where(F.col("mymanager_id").isNotNull())
            .join(sums, "id", "left")
            .groupBy("mymanager_id")
            .agg(F.count(F.lit(1)).alias("n_clients"),
                 F.count(F.when(F.col("credits").isNotNull() | F.col("payments").isNotNull(),
                                F.lit(1))).alias("active_clients"),
                 F.coalesce(F.sum("credits"), F.lit(0.0)).alias("credits"),
                 F.coalesce(F.sum("payments"), F.lit(0.0)).alias("payments")))
    return (managers.select(F.col("id").alias("manager_id"), "name")
            .join(book.withColumnRenamed("mymanager_id", "manager_id"), "manager_id", "left")
            .select("manager_id", "name",
                    F.coalesce("n_clients", F.lit(0).cast("long")).alias("n_clients"),
                    F.coalesce("active_clients", F.lit(0).cast("long")).alias("active_clients"),
                    F.coalesce("credits", F.lit(0.0)).alias("credits"),
                    F.coalesce("payments", F.lit(0.0)).alias("payments"),
                    (F.coalesce("payments", F.lit(0.0)) - F.coalesce("credits", F.lit(0.0)))
                    .alias("net_balance")))
