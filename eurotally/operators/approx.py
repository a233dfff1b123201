"""Approximate aggregates for monitoring dashboards.

Both use mergeable sketches (theta and Greenwald-Khanna), which Spark
pre-aggregates in every map task, so a busy hour or manager never gathers its
raw rows in one place. Both sketches are exact for small groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eurotally.operators.transactions import payments_by_manager

#: Entries of the distinct-count sketch as a power of two; fewer clients are counted exactly.
DISTINCT_ENTRIES = 14
#: Accuracy of the quantile sketch (rank error about 1/accuracy of n).
QUANTILE_ACCURACY = 10_000


def approx_distinct_payers_per_hour(tx: DataFrame, entries: int = DISTINCT_ENTRIES) -> DataFrame:
    """Estimated distinct paying clients per epoch-aligned clock hour."""
    payers = F.theta_sketch_estimate(F.theta_sketch_agg("client_id", entries)).cast("double")
    return (tx.where((F.col("kind") == "payment") & F.col("client_id").isNotNull())
            .groupBy(F.window("ts", "1 hour").start.alias("window_start")).agg(payers.alias("payers")))


def approx_payment_quantiles_per_manager(tx: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of single payments per stamped manager.

    Nearest-rank quantiles: the smallest amount whose rank reaches q * n, with a
    rank error of about n / accuracy.
    """
    return (payments_by_manager(tx).groupBy("manager_id").agg(
        F.count("*").alias("n"), F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("q"))
        .select("manager_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))
