"""Running totals that stay balanced when one key holds a large share of rows.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to a
single task, so a client holding a third of all transactions would be summed
by one core. :func:`running_totals` instead

1. range-partitions the rows on (keys, order) into ``slices`` contiguous,
   equally sized runs of the global order; the range partitioner samples the
   data, so a hot key is spread over many slices. The sliced rows are saved
   with a reliable checkpoint in the cluster's checkpoint folder;
2. computes running sums of each key inside each slice (a window over
   (slice, key), balanced because no slice is larger than 1/slices of the data);
3. totals every (slice, key) and turns them into per-slice offsets: only the
   first key of a slice can have rows in earlier slices, so at most
   ``slices - 1`` offsets are non-zero and that table is broadcast under a
   proven size bound;
4. adds the offset to each local running sum.

Sums are exact for integers and equal to a sequential running sum up to
floating-point association for doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eurotally.session import checkpoint_dir

SLICE = "_slice"


def running_totals(df: DataFrame, keys: list[str], order: list[Column | str],
                   measures: dict[str, Column], slices: int | None = None) -> DataFrame:
    """Add running sums and counts of ``measures`` per ``keys`` in ``order``.

    For each measure ``m`` the result gains ``m`` (the sum of non-NULL values
    up to and including the row, NULL while none was seen) and ``m_count``
    (how many non-NULL values were seen). The order must be total within a key
    for the result to be deterministic.
    """
    spark = df.sparkSession
    if slices is None:
        slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    names = list(measures)
    base = df.select("*", *[measures[m].alias(f"_v_{m}") for m in names])
    # The slice of a row is the range partition it lands in. Range bounds come
    # from sampling the input, so they are fixed once by a reliable checkpoint:
    # both uses below then see the same slices, even when the input is an
    # aggregate whose row order changes between evaluations or an executor is
    # lost and a stage is recomputed.
    checkpoint_dir(spark)
    ranged = (base.repartitionByRange(slices, *[F.col(k) for k in keys], *order_cols)
              .withColumn(SLICE, F.spark_partition_id())
              .checkpoint(eager=True))

    local_w = (Window.partitionBy(SLICE, *keys).orderBy(*order_cols)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.select(
        "*",
        *[F.sum(f"_v_{m}").over(local_w).alias(f"_ls_{m}") for m in names],
        *[F.count(f"_v_{m}").over(local_w).alias(f"_lc_{m}") for m in names],
    )

    per_slice = ranged.groupBy(SLICE, *keys).agg(
        *[F.sum(f"_v_{m}").alias(f"_ts_{m}") for m in names],
        *[F.count(f"_v_{m}").alias(f"_tc_{m}") for m in names],
    )
    before_w = (Window.partitionBy(*keys).orderBy(SLICE)
                .rowsBetween(Window.unboundedPreceding, -1)) if keys else \
        Window.orderBy(SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (per_slice.select(
        SLICE, *keys,
        F.count(F.lit(1)).over(before_w).alias("_earlier"),
        *[F.sum(f"_ts_{m}").over(before_w).alias(f"_os_{m}") for m in names],
        *[F.sum(f"_tc_{m}").over(before_w).alias(f"_oc_{m}") for m in names],
    ).where(F.col("_earlier") > 0).drop("_earlier"))

    joined = local.join(F.broadcast(offsets), on=[SLICE, *keys], how="left")
    out_cols = [c for c in df.columns]
    for m in names:
        count = F.col(f"_lc_{m}") + F.coalesce(F.col(f"_oc_{m}"), F.lit(0))
        total = F.when(count > 0, F.coalesce(F.col(f"_ls_{m}"), F.lit(0))
                       + F.coalesce(F.col(f"_os_{m}"), F.lit(0)))
        joined = joined.withColumn(m, total).withColumn(f"{m}_count", count)
        out_cols += [m, f"{m}_count"]
    return joined.select(*out_cols)


def row_numbers(df: DataFrame, order: list[Column | str], name: str = "row_number",
                slices: int | None = None) -> DataFrame:
    """Number all rows 1, 2, ... in ``order`` without a single-task window."""
    numbered = running_totals(df, [], order, {"_one": F.lit(1).cast("long")}, slices)
    return numbered.withColumnRenamed("_one_count", name).drop("_one")
