"""Administration requests apply in order with dense ids and exact rejections.

The requests are made up for the test.
"""

from __future__ import annotations

import datetime as dt

from eurotally.operators import admin
from eurotally.schemas import ACCOUNT_MANAGERS, ADMIN_REQUESTS, CLIENT_ACCOUNTS, CURRENCY_RATES

T0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def requests(spark, rows):
    return spark.createDataFrame(
        [(rid, T0 + dt.timedelta(minutes=m), action, name, mgr, cur, rate)
         for rid, m, action, name, mgr, cur, rate in rows], ADMIN_REQUESTS)


def registries(spark):
    managers = spark.createDataFrame([(1, "a"), (2, "b")], ACCOUNT_MANAGERS)
    accounts = spark.createDataFrame([(6, "x", 1)], CLIENT_ACCOUNTS)
    currencies = spark.createDataFrame([("Dollar", 1.25)], CURRENCY_RATES)
    return managers, accounts, currencies


def test_clients_and_currencies(spark):
    managers, accounts, currencies = registries(spark)
    reqs = requests(spark, [
        (1, 0, "add_client", "p", "1", None, None),
        (2, 1, "add_client", "q", "99", None, None),
        (3, 2, "add_client", "r", "2", None, None),
        (3, 2, "add_client", "r", "2", None, None),      # a repeated copy counts once
        (4, 3, "add_client", "s", " 2", None, None),     # blanks are not allowed
        (5, 4, "add_currency", None, None, "Dollar", "2"),
        (6, 5, "add_currency", None, None, "dollar", "1,25"),
        (7, 6, "add_currency", None, None, "dollar", " -3.5 "),
        (8, 7, "add_currency", None, None, "dollar", "4"),
    ])
    clients = {r.request_id: (r.accepted, r.id) for r in admin.add_clients(reqs, accounts, managers).collect()}
    assert clients == {1: (True, 7), 2: (False, None), 3: (True, 8), 4: (False, None)}
    cur = {r.request_id: (r.accepted, r.rate) for r in admin.add_currencies(reqs, currencies).collect()}
    assert cur == {5: (False, None), 6: (False, None), 7: (True, -3.5), 8: (False, None)}


def test_batch_sees_managers_added_earlier(spark):
    managers, accounts, currencies = registries(spark)
    reqs = requests(spark, [
        (10, 0, "add_client", "early", "3", None, None),   # manager 3 does not exist yet
        (11, 1, "add_manager", "m3", None, None, None),
        (12, 2, "add_client", "late", "3", None, None),
        (13, 3, "Add_Manager", "bad", None, None, None),
        (14, 4, "add_manager", None, None, None, None),
    ])
    out = {r.request_id: (r.accepted, r.assigned_id, r.reason)
           for r in admin.apply_admin_requests(reqs, managers, accounts, currencies).collect()}
    assert out == {10: (False, None, "unknown_manager"), 11: (True, 3, None),
                   12: (True, 7, None), 13: (False, None, "unknown_action"),
                   14: (True, 4, None)}


def test_managers_numbered_from_one_when_empty(spark):
    empty = spark.createDataFrame([], ACCOUNT_MANAGERS)
    reqs = requests(spark, [(1, 5, "add_manager", "z", None, None, None),
                            (2, 0, "add_manager", "y", None, None, None)])
    assert {r.request_id: r.id for r in admin.add_managers(reqs, empty).collect()} == {2: 1, 1: 2}


def test_every_rejected_request_has_a_reason(spark):
    managers, accounts, currencies = registries(spark)
    reqs = requests(spark, [
        (1, 0, "add_client", "p", "x1", None, None),
        (2, 1, "add_currency", None, None, None, "1"),
        (3, 2, "add_currency", None, None, "Yen", ""),
        (4, 3, "add_currency", None, None, "Dollar", "2"),
        (5, 4, "remove_client", "p", None, None, None),
    ])
    out = {r.request_id: r.reason
           for r in admin.apply_admin_requests(reqs, managers, accounts, currencies).collect()}
    assert out == {1: "bad_manager_id", 2: "missing_currency", 3: "bad_rate",
                   4: "currency_exists", 5: "unknown_action"}


def test_updated_registries_append_accepted_rows(spark):
    managers, accounts, currencies = registries(spark)
    reqs = requests(spark, [
        (1, 0, "add_manager", "new boss", None, None, None),
        (2, 1, "add_client", "new client", "3", None, None),
        (3, 2, "add_client", "lost client", "9", None, None),
        (4, 3, "add_currency", None, None, "Yen", "160.5"),
    ])
    tables = admin.updated_registries(reqs, managers, accounts, currencies)
    assert sorted(tuple(r) for r in tables["account_managers"].collect()) == [
        (1, "a", 0.0), (2, "b", 0.0), (3, "new boss", 0.0)]
    clients = sorted(tuple(r) for r in tables["client_accounts"].collect())
    assert [c[:3] for c in clients] == [(6, "x", 1), (7, "new client", 3)]
    assert all(metric == 0 for c in clients for metric in c[3:]) and len(clients[0]) == 8
    assert sorted(tuple(r) for r in tables["currency_rates"].collect()) == [
        ("Dollar", 1.25), ("Yen", 160.5)]
