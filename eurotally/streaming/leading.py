"""The best entry of growing tables, kept without ranking a whole table again.

Each board ranks the entries of one table. Its ids are dealt to a fixed number of
parts, each with its own leader. Changed entries are compared with the leader of
their part. Only when a leader has fallen behind are the entries of its part
ranked again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eurotally.streaming.versioned import VersionedTable

PARTS = 64


class PartLeaders:
    """Leaders of every board by the lowest ``value``, ties to the lowest ``id``."""

    def __init__(self, spark: SparkSession, path: str, snapshot_every: int | None = 50):
        self.table = VersionedTable(spark, path, ["board", "part"], snapshot_every,
                                    "board string, part int, best struct<value: double, id: long>")

    @staticmethod
    def _dealt(entries: DataFrame) -> DataFrame:
        part = F.pmod(F.xxhash64("id"), F.lit(PARTS)).cast("int").alias("part")
        return entries.select("board", part, F.struct("value", "id").alias("entry"))

    def update(self, changed: DataFrame, entries: DataFrame, batch_id: int) -> None:
        """Take in the (board, id, value) rows that batch ``batch_id`` changed; ``entries`` holds all current rows."""
        before = self.table.current(before=batch_id).withColumnRenamed("best", "leader")
        rows = (self._dealt(changed).join(before, ["board", "part"], "left").groupBy("board", "part", "leader")
                .agg(F.min("entry").alias("best"), F.max(F.col("entry.id") == F.col("leader.id")).alias("moved")))
        moved = F.coalesce("moved", F.lit(False))
        rows = rows.select("board", "part", (moved & (F.col("best") > F.col("leader"))).alias("behind"),
                           F.when(moved, F.col("best")).otherwise(F.least("best", "leader")).alias("best")).persist()
        behind = [(row["board"], row["part"]) for row in rows.where("behind").select("board", "part").collect()]
        best = rows.where("not coalesce(behind, false)").select("board", "part", "best")
        if behind:
            again = F.struct("board", "part").isin([F.struct(F.lit(board), F.lit(part)) for board, part in behind])
            best = best.union(self._dealt(entries).where(again).groupBy("board", "part").agg(F.min("entry")))
        self.table.write(best, batch_id)
        rows.unpersist()

    def leaders(self, **names: str) -> DataFrame:
        """One row with the leader's id of each board, under the name given for it; NULL where there is none."""
        def best(board: str) -> Column:
            return F.min(F.when(F.col("board") == board, F.col("best")))

        return self.table.current().agg(*(best(board).getField("id").alias(name) for board, name in names.items()))
