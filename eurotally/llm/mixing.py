"""Mix sources to target weights without drawing any document too often.

Each source is cut into blocks by a hash of the document, which puts its
documents in random order. The target of a source fixes how often each of its
blocks is drawn. A splitting tree then deals the drawn blocks to output shards:
at each node half of the blocks, taken at random without replacement, goes
left, so the blocks of each source on either side follow the multivariate
hypergeometric distribution and add up exactly. Inside a shard documents are
ordered by a hash. Everything depends on the data and the seed alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eurotally.llm.common import numbered, stored

WORD = r"[^\x20\x09-\x0D]+"


def targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most: int = 3) -> DataFrame:
    """Add the target words of each source to a table of source and source_size.

    Sources take the weights in turn, in code point order, and share the words
    of all sources in their proportion. No target exceeds ``most`` times the
    source; what is cut off goes to the others by weight. The table has one row
    per source, so its windows are small.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(Window.orderBy("source")) - 1
    fill = Window.orderBy(F.col("cap") / F.col("weight"), "source")
    rest = F.sum("source_size").over(everything) - F.coalesce(
        F.sum("cap").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = rest / F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.withColumn("cap", F.col("source_size") * most)
            .withColumn("weight", F.element_at(F.lit(list(weights)), (turn % len(weights) + 1).cast("int")))
            .withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") <= F.col("cap") / F.col("weight"), F.col("level")))
                        .over(everything))
            .withColumn("target", F.least(F.col("cap").cast("double"), F.col("level") * F.col("weight")))
            .drop("cap", "weight", "level"))


def block_quotas(sized: DataFrame, sources: DataFrame) -> DataFrame:
    """How often each block is drawn in full, and which documents of it once more.

    One block of each source is split so that the draws meet the target: going
    through its documents in hash order, each that still fits is taken; at the
    end the smallest one passed over joins them if that comes nearer.
    """
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("words"))
    before = Window.partitionBy("source").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    left = (F.col("target") - F.col("passes") * F.col("source_size")
            - F.coalesce(F.sum("words").over(before), F.lit(0)))
    drawn = (blocks.join(sources, "source").withColumn("passes", passes.cast("int")).withColumn("left", left)
             .withColumn("whole", (F.col("left") >= F.col("words")) & (F.col("words") > 0)))
    split = drawn.where(~F.col("whole") & (F.col("left") > 0)).select("source", "block", "left")
    def take(state, doc):
        return F.struct((state["left"] - doc["size"]).alias("left"),
                        F.array_append(state["picked"], doc["key"]).alias("picked"), state["passed"].alias("passed"))

    def next_one(state, doc):
        passed = F.least(state["passed"], F.struct(doc["size"], doc["key"])).alias("passed")
        return F.when(doc["size"] <= state["left"], take(state, doc)).otherwise(
            F.struct(state["left"].alias("left"), state["picked"].alias("picked"), passed))

    start = F.struct(F.first("left").alias("left"), F.array().cast("array<bigint>").alias("picked"),
                     F.lit(None).cast("struct<size: bigint, key: bigint>").alias("passed"))
    fitted = F.aggregate(
        F.array_sort(F.collect_list(F.struct("key", "size"))), start, next_one,
        lambda state: F.when(state["passed"]["size"] < 2 * state["left"],
                             take(state, state["passed"])["picked"]).otherwise(state["picked"]))
    picks = (sized.join(split, ["source", "block"])
             .groupBy("source", "block", "left", "key").agg(F.sum("size").alias("size"))
             .groupBy("source", "block").agg(fitted.alias("picked")))
    return drawn.join(picks, ["source", "block"], "left").select(
        "source", "block", "source_size", "target",
        (F.col("passes") + F.col("whole").cast("int")).alias("full"), "picked")


def splitting_tree(quotas: DataFrame, levels: int, seed: int) -> DataFrame:
    """Deal drawn blocks to ``2 ** levels`` shards; returns each block's shards, draw by draw."""
    times = F.col("full") + F.col("picked").isNotNull().cast("int")
    units = (quotas.where(times > 0)
             .select("source", "block", F.explode(F.sequence(F.lit(1), times)).alias("draw"), F.lit(0).alias("node")))
    for level in range(levels):
        units = stored(units.withColumn("order", F.xxhash64("source", "block", "draw", F.lit(seed + level))), "mix-tree")
        totals = units.groupBy("node").agg(F.count("*").alias("units"))
        right = (F.col("position") * 2 >= F.col("units")).cast("int")
        units = (numbered(units, ["node"], "order", ["source", "block", "draw"]).join(totals, "node")
                 .select("source", "block", "draw", (F.col("node") * 2 + right).alias("node")))
    return units.groupBy("source", "block").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("draw", "node"))), lambda d: d["node"]).alias("shards"))


def plan(docs: DataFrame, levels: int = 4, block_rows: int = 1000, seed: int = 7) -> DataFrame:
    """Decide for every document how often it is drawn and into which shards.

    Returns the documents' columns and ``mix``: size (words), source_size,
    target, shards (one entry per draw, none if left out) and order (the
    document's random place). Null text has no words; null is a source of its
    own, the last one. A document without words is drawn along with its block.
    Repeated rows are drawn alike. An empty table gives no rows. A column of the
    documents that is named ``mix`` is replaced; other names are free.
    """
    text = F.coalesce("text", F.lit(""))
    tagged = docs.withColumn("mix", F.struct(
        F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1")).alias("source"),
        F.regexp_count(text, F.lit(WORD)).cast("long").alias("size"),
        F.xxhash64("doc_id", "source", F.lit(seed)).alias("key")))
    sized = stored(tagged.select("mix.*"), "mix-sizes")
    sources = stored(targets(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.ceil(F.count("*") / block_rows).alias("blocks"))), "mix-sources")
    blocks = sources.select("source", "blocks")
    in_block = F.pmod("key", "blocks").alias("block")
    quotas = stored(block_quotas(sized.join(blocks, "source").select("source", "size", "key", in_block),
                                 sources.drop("blocks")), "mix-quotas")
    dealt = stored(quotas.join(splitting_tree(quotas, levels, seed), ["source", "block"], "left")
                   .withColumn("shards", F.coalesce("shards", F.array().cast("array<int>"))), "mix-shards")

    names = [c for c in docs.columns if c != "mix"]
    rows = tagged.select(F.struct(*names).alias("doc"), "mix.*")
    draws = F.col("full") + F.coalesce(F.array_contains("picked", F.col("key")), F.lit(False)).cast("int")
    return (rows.join(blocks, "source").withColumn("block", F.pmod("key", "blocks"))
            .join(dealt.hint("merge"), ["source", "block"])
            .select("doc.*", F.struct("size", "source_size", "target", F.slice("shards", F.lit(1), draws).alias("shards"),
                                      F.col("key").alias("order")).alias("mix")))


def draws(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """One row per draw: the documents' columns, mix, mix_draw and mix_shard. See :func:`plan`."""
    return plan(docs, seed=seed, **options).select("*", F.posexplode("mix.shards").alias("mix_draw", "mix_shard"))


def mix(docs: DataFrame, seed: int = 7, **options) -> DataFrame:
    """The mixed corpus: the documents' columns and mix_shard, one row per draw.

    Rows of a shard lie together, in random order. See :func:`plan`.
    """
    return (draws(docs, seed, **options)
            .withColumn("mix_order", F.xxhash64("mix.order", "mix_draw", F.lit(seed)))
            .repartition("mix_shard", F.shiftright("mix_order", 58))
            .sortWithinPartitions("mix_shard", "mix_order").drop("mix", "mix_draw", "mix_order"))
