"""Spread documents over shards of even size, with linked documents together.

Balanced label propagation: every document starts in a random shard. In each
round a group of linked documents moves to the shard that most of them are in,
as long as that shard has room. Groups too large for a shard are cut into parts
first. At the end unlinked documents, then linked ones if need be, move from
shards over their quota to free places, so that shards differ by one row at most.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eurotally.llm.common import numbered, stored


def _case(index: Column, ends: list[int], values: list[int]) -> Column:
    """The value of the first entry whose end lies beyond ``index``."""
    found = F.lit(values[-1])
    for end, value in reversed(list(zip(ends, values))):
        found = F.when(index < end, F.lit(value)).otherwise(found)
    return found


def propagate(members: DataFrame, quotas: list[int], rounds: int) -> DataFrame:
    """Move groups towards the shards that hold most of them.

    ``members`` has one row per group and starting shard (part, start, rows), so
    a round costs a join of counts, not of documents. Returns part, start, shard.
    The driver learns two numbers per shard and round.
    """
    state = members.withColumn("shard", F.col("start"))
    for turn in range(rounds):
        held = state.groupBy("part", "shard").agg(F.sum("rows").alias("rows"))
        load = dict(held.groupBy("shard").agg(F.sum("rows")).collect())
        room = F.array(*[F.lit(float(max(0.05, 1 - load.get(s, 0) / max(1, q)))) for s, q in enumerate(quotas)])
        wish = F.max(F.struct(F.col("rows") * F.get(room, F.col("shard")), F.xxhash64("part", "shard"), "shard"))
        wishes = stored(held.groupBy("part").agg(wish["shard"].alias("best"), F.sum("rows").alias("all"),
                                                 F.count("*").alias("places")), "shard-wishes")
        settled = wishes.where("places = 1")
        stay = dict(settled.groupBy("best").agg(F.sum("all")).collect())
        asked = dict(wishes.where("places > 1").groupBy("best").agg(F.sum("all")).collect())
        if not asked:
            break
        chance = F.array(*[F.lit(min(1.0, max(0.0, (q - stay.get(s, 0)) / max(1, asked.get(s, 0)))))
                           for s, q in enumerate(quotas)])
        draw = F.pmod(F.xxhash64("part", F.lit(turn)), F.lit(1_000_000)) / 1_000_000
        moves = wishes.where((F.col("places") > 1) & (draw < F.get(chance, F.col("best")))).select("part", "best")
        state = stored(state.join(moves, "part", "left").select(
            "part", "start", "rows", F.coalesce("best", "shard").alias("shard")), "shard-state")
    return state.select("part", "start", "shard")


def balanced_shards(docs: DataFrame, link: Column, shards: int = 16, rounds: int = 6, seed: int = 11) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard) to documents.

    Documents with the same value of ``link`` belong together; null links to
    nothing. Shards differ by one row at most. Repeated rows are placed one by
    one. An empty table gives no rows. Columns named shard or slot are replaced.
    Places are found for row numbers; the rows themselves are moved once, at the end.
    """
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    rows = stored(docs.select(F.struct(*names).alias("doc"), F.xxhash64(link).alias("link"), link.isNull().alias("alone"),
                              F.monotonically_increasing_id().alias("row")), "shard-rows")
    total = rows.count()
    quotas = [total // shards + (s < total % shards) for s in range(shards)]
    spread = F.xxhash64("row", F.lit(seed))
    groups = (rows.where(~F.col("alone")).groupBy("link").agg(F.count("*").alias("rows")).where("rows > 1")
              .select("link", F.ceil(F.col("rows") / max(1, total // shards // 2)).alias("parts")))
    placed = (rows.select("row", "link", "alone").join(groups, "link", "left")
              .select("row", spread.alias("order"), F.pmod(spread, F.lit(shards)).cast("int").alias("start"),
                      F.when(F.col("parts").isNotNull() & ~F.col("alone"),
                             F.xxhash64("link", F.pmod(F.shiftright(spread, 20), F.col("parts")))).alias("part")))
    narrow = rows.select("row", "link", "alone").join(groups, "link").where(~F.col("alone")).select(
        F.xxhash64("link", F.pmod(F.shiftright(spread, 20), F.col("parts"))).alias("part"),
        F.pmod(spread, F.lit(shards)).cast("int").alias("start"))
    moved = propagate(stored(narrow.groupBy("part", "start").agg(F.count("*").alias("rows")), "shard-groups"), quotas, rounds)
    half = F.shiftrightunsigned("order", 1)
    settled = stored(placed.join(moved, ["part", "start"], "left").select(
        "row", F.coalesce("shard", "start").alias("shard"),
        F.when(F.col("part").isNull(), half).otherwise(-half - 1).alias("order")), "shard-settled")

    counts = dict(settled.groupBy("shard").count().collect())
    counts = [counts.get(s, 0) for s in range(shards)]
    over = [max(0, n - q) for n, q in zip(counts, quotas)]
    free = [max(0, q - n) for n, q in zip(counts, quotas)]
    over_start, free_end = [0, *accumulate(over)], list(accumulate(free))
    numbers = lambda values: F.array(*map(F.lit, values))
    extra = F.col("position") - F.get(numbers(quotas), F.col("shard"))
    index = F.get(numbers(over_start), F.col("shard")) + extra
    target = _case(F.col("index"), free_end, list(range(shards)))
    slots = (numbered(settled, ["shard"], "order", ["row"])
            .withColumn("index", F.when(extra >= 0, index))
            .withColumn("target", F.when(F.col("index").isNotNull(), target))
            .select("row", F.coalesce("target", "shard").alias("shard"),
                    F.when(F.col("index").isNull(), F.col("position")).otherwise(
                        F.get(numbers([n - e + f for n, e, f in zip(counts, free_end, free)]), F.col("target"))
                        + F.col("index")).cast("long").alias("slot")))
    return rows.select("row", "doc").join(slots.hint("merge"), "row").select("doc.*", "shard", "slot")
