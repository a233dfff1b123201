"""Build small broker-record tables for tests.

All records here are made up for the tests: client ids, amounts, currencies
and timestamps are invented to exercise specific rules.
"""

from __future__ import annotations

import datetime as dt
import json

from eurotally.operators.transactions import CREDIT_TOPIC, PAYMENT_TOPIC
from eurotally.schemas import ACCOUNT_MANAGERS, CLIENT_ACCOUNTS, RECORD

EPOCH = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

#: (kind, client, seconds after EPOCH, value, currency) of an eleven-event ledger.
GOLDEN_EVENTS = [
    ("credit", 1, 0, 10, "Euro"),
    ("payment", 1, 5, 5, "Dollar"),
    ("credit", 2, 10, 8, "Pound"),
    ("payment", 2, 29, 1, "Euro"),
    ("payment", 2, 30, 8, "Euro"),
    ("credit", 3, 40, 2, "Euro"),
    ("payment", 3, 45, 8, "Pound"),
    ("credit", 4, 50, 9, "Euro"),
    ("payment", 1, 3600, 2, "Euro"),
    ("credit", 3, 3610, 5, "Dollar"),
    ("payment", 5, 3620, 1, "Euro"),
]
#: Rates carried in the events; the Euro rate is deliberately not 1.
GOLDEN_RATES = {"Euro": 2.0, "Dollar": 1.25, "Pound": 0.8}
#: Client -> account manager.
GOLDEN_MANAGER_OF = {1: 1, 2: 1, 6: 1, 3: 2, 4: 2, 5: 2}


def record(seq: int, kind: str, key, seconds: float, body, partition: int = 0) -> tuple:
    topic = CREDIT_TOPIC if kind == "credit" else PAYMENT_TOPIC if kind == "payment" else kind
    value = body if body is None or isinstance(body, str) else json.dumps(body)
    return (topic, partition, seq, EPOCH + dt.timedelta(seconds=seconds),
            None if key is None else str(key), value)


def golden_records(spark):
    rows = []
    for seq, (kind, client, t, value, currency) in enumerate(GOLDEN_EVENTS):
        body = {"Counter": seq, "Value": value, "Currency": currency,
                "Rate": GOLDEN_RATES[currency], "Manager": GOLDEN_MANAGER_OF[client]}
        rows.append(record(seq, kind, client, t, body))
    return spark.createDataFrame(rows, RECORD)


def golden_accounts(spark):
    return spark.createDataFrame(
        [(c, f"client {c}", m) for c, m in sorted(GOLDEN_MANAGER_OF.items())], CLIENT_ACCOUNTS)


def golden_managers(spark):
    return spark.createDataFrame([(m, f"manager {m}") for m in (1, 2, 3)], ACCOUNT_MANAGERS)
