"""Jobs that apply batches of administration requests to the registries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eurotally.operators import admin
from eurotally.sources.sinks import append_unseen
from eurotally.sources.tables import read_table


def _t(spark, base, name):
    return read_table(spark, base, name)


def _keep(spark: SparkSession, base: str, out: str | None, name: str, rows: DataFrame) -> None:
    """With ``out``, keep registry ``name`` there with ``rows`` appended; rows stored there already stay as they are."""
    if out:
        tables = {table: _t(spark, base, table) for table in ("account_managers", "client_accounts", "currency_rates")}
        tables[name] = tables[name].select(*rows.columns).unionByName(rows)
        append_unseen(admin.seeded(*tables.values())[name], f"{out.rstrip('/')}/{name}", "currency" if name == "currency_rates" else "id")


def add_managers(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Accepted manager requests with their new ids and revenue 0.0; ``out`` as in :func:`apply_admin_requests`."""
    added = admin.add_managers(_t(spark, base, "admin_requests"), _t(spark, base, "account_managers"))
    _keep(spark, base, out, "account_managers", added.select("id", "name"))
    return added


def add_clients(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Client requests, accepted when their manager exists, with new ids; ``out`` as in :func:`apply_admin_requests`."""
    added = admin.add_clients(_t(spark, base, "admin_requests"), _t(spark, base, "client_accounts"),
                              _t(spark, base, "account_managers"))
    _keep(spark, base, out, "client_accounts", added.where("accepted").select("id", "name", "mymanager_id"))
    return added


def add_currencies(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Currency requests, accepted for new names with a valid rate; ``out`` as in :func:`apply_admin_requests`."""
    added = admin.add_currencies(_t(spark, base, "admin_requests"), _t(spark, base, "currency_rates"))
    _keep(spark, base, out, "currency_rates", added.where("accepted").select("currency", "rate"))
    return added


def apply_admin_requests(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """All requests in order, with acceptance and assigned id.

    With ``out``, the registries with their new rows are kept in tables under that
    folder; rows stored there already stay as they are.
    """
    tables = [_t(spark, base, name) for name in ("admin_requests", "account_managers", "client_accounts", "currency_rates")]
    if out:
        for name, table in admin.updated_registries(*tables).items():
            append_unseen(table, f"{out.rstrip('/')}/{name}", "currency" if name == "currency_rates" else "id")
    return admin.apply_admin_requests(*tables).drop("reason")


def admin_request_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Rejected administration requests with the reason each was refused.

    Reasons: ``unknown_action``, ``bad_manager_id`` (not a strict integer),
    ``unknown_manager``, ``missing_currency``, ``bad_rate``, ``currency_exists``.
    """
    applied = admin.apply_admin_requests(
        _t(spark, base, "admin_requests"), _t(spark, base, "account_managers"),
        _t(spark, base, "client_accounts"), _t(spark, base, "currency_rates"))
    return applied.where(~applied["accepted"]).select("request_id", "action", "reason")
