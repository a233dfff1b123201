"""Read stored tables and broker-shaped record files with declared schemas.

A table ``name`` under a folder ``base`` is either a single Parquet file
``base/name.parquet`` or a folder of Parquet files of that name; both are read
with the schema declared in :mod:`eurotally.schemas`, so column pruning and
filter push-down reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eurotally import schemas


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` under ``base`` (``name.parquet`` or ``name``)."""
    candidate = os.path.join(base, f"{name}.parquet")
    if "://" in base or os.path.exists(candidate):
        return candidate
    return os.path.join(base, name)


def read_table(spark: SparkSession, base: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read a stored table with its declared schema."""
    schema = schema or schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base, name))


def read_records(spark: SparkSession, base: str, name: str = "tx_records") -> DataFrame:
    """Read broker records (topic, partition, offset, timestamp, key, value)."""
    return read_table(spark, base, name, schemas.RECORD)


def read_record_stream(spark: SparkSession, folder: str,
                       max_files_per_trigger: int | None = None,
                       glob: str = "*.parquet", schema: T.StructType = schemas.RECORD) -> DataFrame:
    """Read a folder of Parquet files as a stream with a declared schema, that of broker records by default.

    New files dropped into ``folder`` are picked up in later micro-batches; the
    query's checkpoint remembers which files were read, so a restart resumes
    where it stopped.
    """
    reader = spark.readStream.schema(schema).option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def read_jdbc_table(spark: SparkSession, url: str, table: str,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None,
                    properties: dict[str, str] | None = None) -> DataFrame:
    """Read a relational table over JDBC, split into ranges of a numeric column.

    With ``partition_column`` and its bounds, Spark issues ``num_partitions``
    range queries in parallel instead of one scan through a single
    connection; filters and column selection are pushed into the queries.
    The JDBC driver must be on the cluster's class path.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table)
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def read_landed_transactions(spark: SparkSession, folder: str, start=None, end=None) -> DataFrame:
    """Read the landed transaction table, optionally only event dates in ``[start, end)``.

    The table is partitioned by ``event_date``, so a date range prunes whole
    folders before any file is opened; every ledger operator accepts the
    result in place of freshly decoded records.
    """
    from pyspark.sql import functions as F

    table = spark.read.parquet(folder)
    if start is not None:
        table = table.where(F.col("event_date") >= F.lit(start).cast("date"))
    if end is not None:
        table = table.where(F.col("event_date") < F.lit(end).cast("date"))
    return table.select(*[f.name for f in schemas.TRANSACTION.fields], "event_date")
