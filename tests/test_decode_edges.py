"""Edge records: every rejection reason and the lenient cases that pass.

The records are made up for the test; some bodies are deliberately corrupt.
"""

from __future__ import annotations

from eurotally.operators.transactions import decode_records
from eurotally.schemas import RECORD
from tests.ledger_records import record

GOOD = {"Counter": 1, "Value": 10, "Currency": "Dollar", "Rate": 2.0, "Manager": 7}


def body(**changes):
    out = dict(GOOD)
    for k, v in changes.items():
        if v is ...:
            out.pop(k)
        else:
            out[k] = v
    return out


CASES = [
    # (offset, kind, key, body, expected reason, expected eur)
    (0, "credit", 5, body(), None, 5.0),
    (1, "payment", 5, body(Value="10"), None, 5.0),                  # quoted number
    (2, "credit", 5, body(Currency="euro", Rate=2.0), None, 5.0),    # case matters
    (3, "credit", 5, body(Currency="Euro", Rate=0.0), None, 10.0),   # Euro ignores its rate
    (4, "credit", 5, body(Rate=0.0), "zero_rate", None),
    (5, "credit", None, body(), None, 5.0),                          # null key counts in totals
    (6, "credit", 5, None, None, 0.0),                               # credit without body
    (7, "payment", 5, None, "null_body", None),
    (8, "other", 5, body(), "bad_topic", None),
    (9, "credit", " 5", body(), "bad_key", None),
    (10, "credit", "C-5", body(), "bad_key", None),
    (11, "credit", 5, '{"Counter":1,"Value":10,"Curr', "bad_json", None),
    (12, "credit", 5, "[1, 2]", "bad_json", None),
    (13, "credit", 5, body(Rate=...), "missing_field", None),
    (14, "payment", 5, body(Manager=...), "missing_field", None),
    (15, "credit", 5, body(Manager=...), None, 5.0),                  # Manager optional on credits
    (16, "credit", 5, body(Value="n/a"), "bad_number", None),
    (17, "credit", 5, body(Counter=1.5), "bad_number", None),
    (18, "credit", 5, body(Manager="x"), "bad_number", None),
    (19, "credit", 5, body(Value=True), "bad_number", None),
    (20, "credit", 5, body(Value=-4, Rate=-2.0), None, 2.0),          # negatives pass through
    (21, "credit", 5, body(Ref="x" * 5000), None, 5.0),               # extra members ignored
    (22, "credit", 5, body(Value=None), "missing_field", None),
]


def test_reasons_and_amounts(spark):
    rows = [record(off, kind, key, 0, b) for off, kind, key, b, _, _ in CASES]
    rows.append(rows[0])  # an exact copy of a record counts once
    decoded = {r.offset: r for r in decode_records(spark.createDataFrame(rows, RECORD)).collect()}
    assert len(decoded) == len(CASES)
    for off, _, _, _, reason, eur in CASES:
        assert decoded[off].reason == reason, off
        assert decoded[off].eur == eur, off


def test_null_body_credit_fields(spark):
    rows = [record(0, "credit", 3, 0, None)]
    row = decode_records(spark.createDataFrame(rows, RECORD)).first()
    assert (row.value, row.currency, row.eur, row.counter, row.rate, row.manager_id) == (
        0.0, "Euro", 0.0, None, None, None)
