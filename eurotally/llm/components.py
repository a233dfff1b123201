"""Connected components of a link table, by joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eurotally.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each node of ``links`` (a, b) is connected to.

    Returns node and root. In each round a node takes the smallest root among
    its neighbours and then the root of that root, so the number of rounds grows
    with the logarithm of the longest chain in practice. The driver learns only
    whether a round changed anything.
    """
    both = stored(links.select(F.col("a").alias("node"), F.col("b").alias("other"))
                  .union(links.select("b", "a")).distinct(), "component-links")
    roots = stored(both.groupBy("node").agg(F.min("other").alias("root")).select("node", F.least("node", "root").alias("root")), "component-roots")
    while True:
        heard = (both.join(roots.select(F.col("node").alias("other"), "root"), "other")
                 .groupBy("node").agg(F.min("root").alias("heard")))
        nearer = roots.join(heard, "node").select("node", F.col("root").alias("old"), F.least("root", "heard").alias("root"))
        jump = roots.select(F.col("node").alias("root"), F.col("root").alias("further"))
        moved = stored(nearer.join(jump, "root").select("node", "old", F.least("root", "further").alias("root")),
                       "component-roots")
        roots = moved.select("node", "root")
        if moved.where("old != root").isEmpty():
            return roots
