"""Run a ``foreachBatch`` function over a folder of record files."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eurotally import schemas
from eurotally.sources.tables import read_record_stream


def run_available(spark: SparkSession, folder: str, process: Callable[[DataFrame, int], None],
                  checkpoint: str, glob: str = "*.parquet",
                  max_files_per_trigger: int | None = None, schema: T.StructType = schemas.RECORD) -> None:
    """Process every record file now in ``folder`` in micro-batches, then stop.

    The checkpoint remembers the files already read, so the next call resumes
    with new files only.
    """
    stream = read_record_stream(spark, folder, max_files_per_trigger, glob, schema)
    query = (stream.writeStream.foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()
