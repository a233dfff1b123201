"""A table upserted by micro-batches, kept as one version of changed rows per batch.

Each micro-batch appends the absolute values of the rows it changed under its
batch id. A replayed batch appends the same values again, which changes nothing,
so no stored file is ever replaced. The current table is, per key, the row of the
highest batch id; ``current(before=b)`` gives the table as it stood before batch ``b``.

Every ``snapshot_every`` batches the whole current table is also written as a
snapshot. Reads start from the latest usable snapshot and add only the
versions written after it, which partition pruning keeps to a few folders,
so reading stays cheap however many batches have run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch_id"
SNAPSHOT = "snapshot_id"


def no_rows(spark: SparkSession, schema: str | T.StructType) -> DataFrame:
    """A table without rows, which Spark leaves out of joins and unions when it plans them."""
    return spark.createDataFrame([], schema).where(F.lit(False))


def _read(spark: SparkSession, path: str, schema: str | None, place: str) -> DataFrame | None:
    """A stored table, read with its declared schema if there is one; ``place`` is its partition column."""
    try:
        table = (spark.read.schema(f"{schema}, {place} long") if schema else spark.read).parquet(path)
        # A batch without rows leaves a folder without partitions, whose later files this plan could not read.
        return table if table.inputFiles() else None
    except Exception as err:
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


class VersionedTable:
    def __init__(self, spark: SparkSession, path: str, keys: list[str],
                 snapshot_every: int | None = 50, schema: str | None = None):
        self.spark = spark
        self.path = path
        self.snapshots = path + "_snapshots"
        self.keys = keys
        self.schema = schema
        self.snapshot_every = snapshot_every

    @property
    def columns(self) -> list[str]:
        """Names of the declared columns."""
        return self.spark.createDataFrame([], self.schema).columns

    def write(self, rows: DataFrame, batch_id: int) -> None:
        (rows.withColumn(BATCH, F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy(BATCH).parquet(self.path))
        if self.snapshot_every and (batch_id + 1) % self.snapshot_every == 0:
            self.snapshot(batch_id)

    def snapshot(self, batch_id: int) -> None:
        """Write the table as of the end of ``batch_id`` as a snapshot."""
        current = self.current(before=batch_id + 1)
        (current.withColumn(SNAPSHOT, F.lit(batch_id).cast("long"))
         .write.mode("append").partitionBy(SNAPSHOT).parquet(self.snapshots))

    def _latest_snapshot(self, before: int | None) -> tuple[DataFrame | None, int | None]:
        snaps = _read(self.spark, self.snapshots, self.schema, SNAPSHOT)
        if snaps is None:
            return None, None
        ids = snaps.select(SNAPSHOT).distinct()
        if before is not None:
            ids = ids.where(F.col(SNAPSHOT) < before)
        latest = ids.agg(F.max(SNAPSHOT)).first()[0]
        if latest is None:
            return None, None
        return snaps.where(F.col(SNAPSHOT) == latest).drop(SNAPSHOT), latest

    def current(self, before: int | None = None) -> DataFrame | None:
        table = _read(self.spark, self.path, self.schema, BATCH)
        if table is None:
            return no_rows(self.spark, self.schema) if self.schema else None
        if before is not None:
            table = table.where(F.col(BATCH) < before)
        base, snapshot_id = self._latest_snapshot(before)
        if base is not None:
            table = table.where(F.col(BATCH) > snapshot_id).unionByName(
                base.withColumn(BATCH, F.lit(snapshot_id).cast("long")))
        values = [c for c in table.columns if c not in self.keys and c != BATCH]
        return table.groupBy(*self.keys).agg(*[F.max_by(c, BATCH).alias(c) for c in values])
