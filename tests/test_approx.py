"""Approximate aggregates stay within their promised error of the exact answer."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from eurotally.operators import approx
from eurotally.operators.transactions import decode_transactions, payments_by_manager
from eurotally.sources.tables import read_records
from tests.conftest import data_dir


def test_distinct_payers_per_hour(spark):
    tx = decode_transactions(read_records(spark, data_dir("sf0.01")))
    est = {r.window_start: r.payers for r in approx.approx_distinct_payers_per_hour(tx).collect()}
    exact = {r.w: r.n for r in tx.where((F.col("kind") == "payment") & F.col("client_id").isNotNull())
             .groupBy(F.window("ts", "1 hour").start.alias("w"))
             .agg(F.countDistinct("client_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for hour, n in exact.items():
        if n < 100:
            assert est[hour] == n
        else:
            assert abs(est[hour] - n) <= 0.05 * n


def test_payment_quantiles_by_rank(spark):
    tx = decode_transactions(read_records(spark, data_dir("sf0.01")))
    out = {r.manager_id: r for r in approx.approx_payment_quantiles_per_manager(tx).collect()}
    amounts = {}
    for r in payments_by_manager(tx).collect():
        amounts.setdefault(r.manager_id, []).append(r.amount)
    for manager, values in amounts.items():
        row = out[manager]
        n = len(values)
        assert row.n == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            below = sum(v <= got for v in values)
            if n < 100:
                assert got == sorted(values)[max(math.ceil(q * n), 1) - 1]
            else:
                assert abs(below - q * n) <= 0.01 * n + 1
