"""Balanced running totals equal a plain sequential running sum."""

from __future__ import annotations

import numpy as np
import pandas as pd

from pyspark.sql import functions as F

from eurotally.operators.prefix import row_numbers, running_totals


def test_hot_key_running_sums_match_sequential(spark):
    rng = np.random.default_rng(7)
    n = 5000
    keys = np.where(rng.random(n) < 0.4, 0, rng.integers(1, 50, n))  # key 0 holds ~40 % of rows
    frame = pd.DataFrame({"k": keys, "t": rng.permutation(n), "x": rng.integers(-5, 6, n) * 1.0})
    frame.loc[frame.index % 7 == 0, "x"] = np.nan                    # NULL measures are skipped
    df = spark.createDataFrame(frame).withColumn("x", F.when(~F.isnan("x"), F.col("x")))
    out = running_totals(df, ["k"], ["t"], {"s": F.col("x")}, slices=8).toPandas()
    expected = frame.sort_values(["k", "t"]).copy()
    expected["s"] = expected.groupby("k").x.transform(lambda s: s.fillna(0.0).cumsum())
    expected["c"] = expected.groupby("k").x.transform(lambda s: s.notna().cumsum())
    merged = out.merge(expected, on=["k", "t"], suffixes=("", "_exp"))
    assert len(merged) == n
    assert (merged.s_count == merged.c).all()
    seen = merged.c > 0
    assert np.allclose(merged.s[seen], merged.s_exp[seen])
    assert merged.s[~seen].isna().all()


def test_row_numbers_are_dense_in_order(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("t"))
    numbered = row_numbers(df, ["t"], slices=5).toPandas().sort_values("t")
    assert list(numbered.row_number) == list(range(1, 1001))
