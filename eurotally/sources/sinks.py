"""Write ledger outputs: broker-shaped records and stored tables.

Records are written one folder per topic (``topic=<name>``), the file
equivalent of one broker topic per kind; a Kafka sink takes the same
``topic``/``key``/``value`` columns. Tables are written as Parquet, the
transaction table partitioned by event date so that date filters prune files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_records(records: DataFrame, folder: str, mode: str = "append") -> None:
    """Write (topic, key, value, ...) records into one sub-folder per topic."""
    records.write.mode(mode).partitionBy("topic").parquet(folder)


def write_records_to_kafka(records: DataFrame, bootstrap_servers: str) -> None:
    """Publish (topic, key, value) records to Kafka.

    Needs the ``spark-sql-kafka`` connector on the cluster's class path; the
    topic of each record comes from its ``topic`` column.
    """
    (records.selectExpr("topic", "key", "value").write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers).save())


def write_table(table: DataFrame, folder: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> None:
    """Write a table as Parquet, optionally partitioned; what is stored already is never replaced."""
    writer = table.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(folder)


def append_unseen(rows: DataFrame, folder: str, key: str) -> DataFrame:
    """Append the rows whose ``key`` the table in ``folder`` does not hold yet, and return the table.

    Stored rows never change, so a rerun, also after a failure, adds nothing twice.
    """
    try:
        stored = rows.sparkSession.read.schema(rows.schema).parquet(folder).select(F.col(key).alias("stored_key"))
        rows = rows.join(stored, F.col(key).eqNullSafe(F.col("stored_key")), "left_anti")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
    rows.write.mode("append").parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)
