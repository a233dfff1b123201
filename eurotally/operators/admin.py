"""Registry maintenance: bulk add managers, clients and currencies.

Requests apply as if one at a time in (requested_at, request_id) order; copies
of a request count once. Ids are dense: the k-th accepted request of a kind
gets the largest existing id plus k. Numbering uses
:func:`eurotally.operators.prefix.running_totals`, which counts rows in order
across many tasks instead of a single-task global window.

Rules:

* ``add_manager`` is always accepted; names are kept as given, NULL included.
* ``add_client`` needs a manager id written as a strict integer (optional
  sign, digits, no blanks) that names an existing manager; a rejected request
  uses no id.
* ``add_currency`` needs a non-NULL name not stored yet (exact, case and blanks
  matter) and a decimal rate (blanks around allowed; ``1,25`` and empty
  fail; 0 and negatives pass); an existing rate is never changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eurotally.functions.json_fields import parse_decimal_number, parse_integer
from eurotally.operators.changelog import seeded_clients
from eurotally.operators.prefix import running_totals

ORDER = ["requested_at", "request_id"]
ACTIONS = ["add_manager", "add_client", "add_currency"]


def distinct_requests(requests: DataFrame, action: str | None = None) -> DataFrame:
    out = requests.distinct()
    if action:
        out = out.where(F.col("action") == action)
    return out


def _max_id(table: DataFrame) -> Column:
    """Largest id of a table as a scalar subquery, 0 when empty."""
    return F.coalesce(table.select(F.max("id")).scalar(), F.lit(0).cast("long"))


def _running_count(df: DataFrame, flag: Column, name: str) -> DataFrame:
    """Add ``name``: how many rows up to and including this one have ``flag``."""
    counted = running_totals(df, [], ORDER, {"_n": F.when(flag, F.lit(1).cast("long"))})
    return counted.withColumn(name, F.coalesce(F.col("_n"), F.lit(0).cast("long"))).drop(
        "_n", "_n_count")


def add_managers(requests: DataFrame, managers: DataFrame) -> DataFrame:
    """Accepted manager requests with their new ids and revenue 0.0."""
    reqs = distinct_requests(requests, "add_manager").select("request_id", "requested_at", "name")
    numbered = _running_count(reqs, F.lit(True), "k")
    return numbered.select("request_id", (_max_id(managers) + F.col("k")).alias("id"), "name",
                           F.lit(0.0).alias("revenue"))


def add_clients(requests: DataFrame, accounts: DataFrame, managers: DataFrame) -> DataFrame:
    """Client requests, accepted when their manager exists, with new ids."""
    reqs = (distinct_requests(requests, "add_client")
            .select("request_id", "requested_at", "name",
                    parse_integer(F.col("manager")).alias("manager_id")))
    known = managers.select(F.col("id").alias("manager_id"), F.lit(True).alias("known")).distinct()
    checked = reqs.join(known, "manager_id", "left").withColumn(
        "accepted", F.coalesce(F.col("known"), F.lit(False)))
    numbered = _running_count(checked, F.col("accepted"), "k")
    return numbered.select(
        "request_id", "accepted",
        F.when(F.col("accepted"), _max_id(accounts) + F.col("k")).alias("id"),
        "name",
        F.when(F.col("accepted"), F.col("manager_id")).alias("mymanager_id"))


def _first_valid_currency(reqs: DataFrame, currencies: DataFrame) -> DataFrame:
    """Flag the first valid request per new currency name as accepted."""
    valid = F.col("currency").isNotNull() & F.col("parsed_rate").isNotNull()
    stored = currencies.select("currency", F.lit(True).alias("stored")).distinct()
    firsts = (reqs.where(valid).groupBy("currency")
              .agg(F.min(F.struct(*ORDER)).alias("_first")))
    return (reqs.join(stored, "currency", "left").join(firsts, "currency", "left")
            .withColumn("accepted", valid & F.col("stored").isNull()
                        & (F.struct(*ORDER) == F.col("_first")))
            .withColumn("accepted", F.coalesce(F.col("accepted"), F.lit(False))))


def add_currencies(requests: DataFrame, currencies: DataFrame) -> DataFrame:
    """Currency requests, accepted for new names with a valid rate."""
    reqs = (distinct_requests(requests, "add_currency")
            .select("request_id", "requested_at", "currency",
                    parse_decimal_number(F.col("rate")).alias("parsed_rate")))
    checked = _first_valid_currency(reqs, currencies)
    return checked.select("request_id", "accepted", "currency",
                          F.when(F.col("accepted"), F.col("parsed_rate")).alias("rate"))


def apply_admin_requests(requests: DataFrame, managers: DataFrame, accounts: DataFrame,
                         currencies: DataFrame) -> DataFrame:
    """All requests in order, with acceptance, assigned id and reject reason.

    Managers added earlier in the batch count as existing for later client
    requests: with ``M`` the largest registry manager id and ``j`` the number
    of manager requests before a client request, ids ``M+1 .. M+j`` exist at
    that point.
    """
    reqs = distinct_requests(requests).select(
        "request_id", "requested_at", "action", "name",
        parse_integer(F.col("manager")).alias("manager_id"), "currency",
        parse_decimal_number(F.col("rate")).alias("parsed_rate"))
    max_manager = _max_id(managers)
    counted = _running_count(reqs, F.col("action") == "add_manager", "managers_so_far")
    known = managers.select(F.col("id").alias("manager_id"), F.lit(True).alias("known")).distinct()
    is_client = F.col("action") == "add_client"
    with_known = counted.join(known, "manager_id", "left")
    client_ok = is_client & F.col("manager_id").isNotNull() & (
        F.col("known").isNotNull()
        | ((F.col("manager_id") > max_manager)
           & (F.col("manager_id") - max_manager <= F.col("managers_so_far"))))
    with_client = with_known.withColumn("client_ok", F.coalesce(client_ok, F.lit(False)))
    numbered = _running_count(with_client, F.col("client_ok"), "clients_so_far")

    currency_reqs = numbered.where(F.col("action") == "add_currency")
    currency_flags = _first_valid_currency(
        currency_reqs.select("request_id", "requested_at", "currency", "parsed_rate"), currencies
    ).select("request_id", F.col("accepted").alias("currency_ok"), "stored")
    merged = numbered.join(currency_flags, "request_id", "left")

    action = F.col("action")
    accepted = (F.when(action == "add_manager", F.lit(True))
                .when(action == "add_client", F.col("client_ok"))
                .when(action == "add_currency", F.coalesce(F.col("currency_ok"), F.lit(False)))
                .otherwise(F.lit(False)))
    assigned = (F.when(action == "add_manager", max_manager + F.col("managers_so_far"))
                .when((action == "add_client") & F.col("client_ok"),
                      _max_id(accounts) + F.col("clients_so_far")))
    reason = (F.when(~action.isin(*ACTIONS), F.lit("unknown_action"))
              .when((action == "add_client") & F.col("manager_id").isNull(), F.lit("bad_manager_id"))
              .when((action == "add_client") & ~F.col("client_ok"), F.lit("unknown_manager"))
              .when((action == "add_currency") & F.col("currency").isNull(), F.lit("missing_currency"))
              .when((action == "add_currency") & F.col("parsed_rate").isNull(), F.lit("bad_rate"))
              .when((action == "add_currency") & F.col("stored").isNotNull(), F.lit("currency_exists"))
              .when((action == "add_currency") & ~F.col("currency_ok"), F.lit("currency_exists")))
    return merged.select("request_id", "action", accepted.alias("accepted"),
                         assigned.cast("long").alias("assigned_id"),
                         F.when(~accepted, reason).alias("reason"))


def accepted_rows(decided: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """New rows of the manager, client and currency tables from the result of :func:`apply_admin_requests`."""
    rows = decided.where("accepted").drop("action").join(distinct_requests(requests), "request_id")

    def of(action: str) -> DataFrame:
        return rows.where(F.col("action") == action)

    return (of("add_manager").select(F.col("assigned_id").alias("id"), "name"),
            of("add_client").select(F.col("assigned_id").alias("id"), "name",
                                    parse_integer(F.col("manager")).alias("mymanager_id")),
            of("add_currency").select("currency", parse_decimal_number(F.col("rate")).alias("rate")))


def seeded(managers: DataFrame, accounts: DataFrame, currencies: DataFrame) -> dict[str, DataFrame]:
    """Registry rows as stored before any metric update: managers with revenue 0.0, clients with zeroed metrics."""
    return {
        "account_managers": managers.select("id", "name", F.lit(0.0).alias("revenue")),
        "client_accounts": seeded_clients(accounts.select("id", "name", "mymanager_id")),
        "currency_rates": currencies.select("currency", "rate"),
    }


def updated_registries(requests: DataFrame, managers: DataFrame, accounts: DataFrame,
                       currencies: DataFrame) -> dict[str, DataFrame]:
    """The three registries after applying the requests: new rows appended."""
    applied = apply_admin_requests(requests, managers, accounts, currencies)
    new_managers, new_clients, new_currencies = accepted_rows(applied, requests)
    return seeded(managers.select("id", "name").unionByName(new_managers),
                  accounts.select("id", "name", "mymanager_id").unionByName(new_clients),
                  currencies.select("currency", "rate").unionByName(new_currencies))
