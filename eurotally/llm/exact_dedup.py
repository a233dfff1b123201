"""Find exact copies of documents with an extendible-hash index.

The index lies in files of the shared folder. Texts are entered under a 64-bit
key. A directory of key prefixes doubles until no bucket holds more than
``capacity`` different keys, and buckets that were not overfull keep their
shorter prefix. Owner tasks take ranges of buckets; texts whose keys collide
are chained and told apart by the bytes of their SHA-256 digest and their
length, which spares moving the texts themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eurotally.llm.common import lower_ascii, stored

FINEST = 20


def _entries(docs: DataFrame) -> DataFrame:
    text = lower_ascii(F.col("text"))
    return (docs.select("doc_id", F.sha2(text, 256).alias("digest"), F.octet_length(text).alias("bytes"))
            .select("doc_id", F.unhex("digest").alias("digest"), "bytes",
                    F.xxhash64("digest").alias("key"), F.monotonically_increasing_id().alias("row")))


def directory(entries: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Map each slot (key prefix of the global depth) to its bucket.

    Returns the table of slot, local_depth and bucket (the first slot that
    shares it), and the global depth. The driver learns only the size of the fullest bucket at each
    doubling; the directory has about two slots for every ``capacity`` keys and at most 2 ** FINEST.
    """
    fine = stored(entries.groupBy(F.shiftrightunsigned("key", 64 - FINEST).alias("fine"))
                  .agg(F.countDistinct("key").alias("keys")), "dedup-slots")
    depth, levels = 0, []
    while True:
        level = fine.groupBy(F.shiftright("fine", FINEST - depth).alias("prefix")).agg(F.sum("keys").alias("keys"))
        levels.append(level)
        fullest = level.agg(F.max("keys")).first()[0] or 0
        if fullest <= capacity or depth == FINEST:
            break
        depth += 1
    slots = fine.sparkSession.range(1 << depth).select(F.col("id").alias("slot"))
    local = F.lit(depth)
    for d in range(depth - 1, -1, -1):
        fits = levels[d].where(F.col("keys") <= capacity).select(F.col("prefix").alias(f"_p{d}"))
        slots = slots.join(fits, F.shiftright("slot", depth - d) == F.col(f"_p{d}"), "left")
        local = F.when(F.col(f"_p{d}").isNotNull(), F.lit(d)).otherwise(local)
    return stored(slots.select("slot", local.alias("local_depth")).withColumn(
        "bucket", F.expr(f"shiftleft(shiftright(slot, {depth} - local_depth), {depth} - local_depth)")),
        "dedup-directory"), depth


def in_buckets(entries: DataFrame, capacity: int) -> DataFrame:
    """Add to every entry the ``bucket`` that the directory gives its key."""
    slots, depth = directory(entries, capacity)
    slot = F.shiftrightunsigned("key", 64 - depth) if depth else F.lit(0).cast("long")
    return entries.withColumn("slot", slot).join(F.broadcast(slots.select("slot", "bucket")), "slot").drop("slot")


def build_index(placed: DataFrame) -> DataFrame:
    """Enter placed entries into their buckets, write the index and return it: one row per different text.

    Columns: bucket, key, chain (0, or the place among colliding texts), digest,
    bytes, keep_row and keep_id (the copy with the largest doc_id), group_size.
    The owner of a key compares the smallest and the largest text under it. Where
    they are equal all its entries are copies; else its texts are chained.
    """
    text, copies = F.struct("digest", "bytes"), (F.max(F.struct("doc_id", "row")).alias("keep"), F.count("*").alias("group_size"))
    owned = stored(placed.groupBy("bucket", "key").agg(F.min(text).alias("text"), F.max(text).alias("other"), *copies),
                   "dedup-keys")
    alone = owned.where("text = other").select("bucket", "key", F.lit(0).alias("chain"), "text.*", "keep", "group_size")
    place = F.row_number().over(Window.partitionBy("bucket", "key").orderBy("digest", "bytes")) - 1
    chained = (placed.join(owned.where("text != other").select("bucket", "key"), ["bucket", "key"])
               .groupBy("bucket", "key", "digest", "bytes").agg(*copies)
               .select("bucket", "key", place.alias("chain"), "digest", "bytes", "keep", "group_size"))
    return stored(alone.union(chained).repartitionByRange("bucket", "key").select(
        "bucket", "key", "chain", "digest", "bytes", F.col("keep.row").alias("keep_row"),
        F.col("keep.doc_id").alias("keep_id"), "group_size"), "dedup-index")


def exact_duplicates(docs: DataFrame, capacity: int = 100_000) -> DataFrame:
    """Say for every document which copy of its text stays.

    Texts are equal when they match after lower-casing A to Z; null counts as
    empty text. The row with the largest ``doc_id`` stays (null ids come last);
    of repeated rows with that id exactly one. Every input row gives one row:
    doc_id, keep_id, group_size, kept, text_sha256. An empty table gives none.
    Only ``doc_id`` and ``text`` are read, so other columns may have any name.
    """
    placed = in_buckets(stored(_entries(docs), "dedup-entries"), capacity)
    return placed.join(build_index(placed), ["bucket", "key", "digest", "bytes"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("keep_row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
