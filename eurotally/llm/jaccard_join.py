"""Link documents whose sets of word shingles are similar, and group them.

Exact for every pair at or above the threshold, up to 64-bit hashes of shingles:

1. Documents with the same set are one node from here on.
2. Two similar sets share a shingle among the first fifth of either, whatever
   order the shingles are put in. Rare ones come first, by counts kept in a
   table of fixed size, so that passages found in many documents seldom count.
3. All nodes that share such a shingle meet in the tile of the smallest of them.
   Tiles are cut into blocks by set size; blocks of like size meet in pairs.
4. In a tile each set has a bitmap of hashed shingles. The bits in which two
   bitmaps differ bound their overlap from above. Sets that could reach the
   threshold with no other leave the tile.
5. For those that stay, texts are fetched and sorted shingles intersected. Pairs
   known to be connected already are passed over, so a tile returns no more links
   than nodes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eurotally.llm.common import WordHasher, mix, stored, text_blocks, window_hashes
from eurotally.llm.components import connected_components

WIDTH = 5
SLOT_BITS = 20
#: Shingles in a block of a tile, about 8 bytes each.
BLOCK = 1 << 20


def shingle_sets(hasher: WordHasher, texts: list[bytes]) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    hashes, counts = window_hashes(*hasher(texts), WIDTH)
    return [np.unique(part) for part in np.split(hashes, np.cumsum(counts)[:-1])]


def set_key(shingles: np.ndarray) -> int:
    """One hash for the whole set."""
    total = mix(shingles ^ np.uint64(0x5DEECE66D)).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], dtype=np.uint64)).view(np.int64)[0])


def bitmap(shingles: np.ndarray) -> np.ndarray:
    """One bit per hashed shingle, in two to four times as many bits as there are shingles, 64 at least."""
    width = max(64, 1 << int(2 * len(shingles)).bit_length())
    flags = np.zeros(width, dtype=bool)
    flags[(shingles & np.uint64(width - 1)).astype(np.int64)] = True
    return np.packbits(flags).view(np.uint64)


def may_link(sizes: np.ndarray, bitmaps: list[np.ndarray]) -> np.ndarray:
    """Which sets may reach the threshold with another one of the tile, judged by bitmaps.

    Sets of like size have bitmaps of equal or double width; the wider is folded.
    """
    widths, found = np.array([len(b) for b in bitmaps]), np.zeros(len(sizes), dtype=bool)
    for width in np.unique(widths):
        rows = np.flatnonzero((widths == width) | (widths == 2 * width))
        bits = np.array([b if len(b) == width else b[:width] | b[width:] for b in (bitmaps[r] for r in rows)])
        for i in np.flatnonzero(widths[rows] == width):
            both = sizes[rows] + sizes[rows[i]]
            if not found[rows[i]] or not found[rows].all():
                apart = np.bitwise_count(bits ^ bits[i]).sum(axis=1, dtype=np.int64)
                close = (both - apart) // 2 * 9 >= both * 4
                close[i] = False
                if close.any():
                    found[rows[close]] = found[rows[i]] = True
    return found


def rarity(texts: DataFrame) -> np.ndarray:
    """How common shingles are, by the first bits of their hash, as a power of two."""
    parts = 16

    def count(batches):
        hasher, counts = WordHasher(), np.zeros(1 << SLOT_BITS, dtype=np.int64)
        for batch in batches:
            for _, block in text_blocks(range(batch.num_rows), batch.column("text").to_pylist()):
                hashes, _ = window_hashes(*hasher(block), WIDTH)
                counts += np.bincount((hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=len(counts))
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(parts)), pa.array([part.tobytes() for part in np.split(counts, parts)])], names=["part", "counts"])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(*(c.to_pylist() for c in batch.columns)):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())],
            names=["part", "counts"])

    schema = "part long, counts binary"
    rows = texts.select("text").mapInArrow(count, schema).repartition(parts, "part").mapInArrow(add, schema).collect()
    counts = np.zeros((parts, (1 << SLOT_BITS) // parts), dtype=np.int64)
    for row in rows:
        counts[row["part"]] += np.frombuffer(row["counts"], np.int64)
    return np.log2(counts.ravel() + 1).astype(np.uint8)


def signatures(texts: DataFrame, common: np.ndarray) -> DataFrame:
    """doc_id, n_shingles, key of the set, its bitmap, and the shingles by which similar sets meet.

    A task gives bitmap and shingles once for copies of a set. Empty sets have no key.
    """
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def sign(batches):
        hasher, seen = WordHasher(), set()
        for batch in batches:
            rows = []
            for _, block in text_blocks(range(batch.num_rows), batch.column("text").to_pylist()):
                for shingles in shingle_sets(hasher, block):
                    n, key, first, bits = len(shingles), None, None, None
                    if n:
                        key = set_key(shingles)
                        if key not in seen:
                            seen.add(key)
                            order = np.lexsort((shingles, shared.value[shingles >> np.uint64(64 - SLOT_BITS)]))
                            first = shingles[order[:n - (4 * n + 4) // 5 + 1]].view(np.int64)
                            bits = bitmap(shingles).tobytes()
                    rows.append((n, key, first, bits))
            if rows:
                n, key, first, bits = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(key, pa.int64()),
                     pa.array(first, pa.list_(pa.int64())), pa.array(bits, pa.binary())],
                    names=["doc_id", "n_shingles", "key", "first", "bits"])

    doc_id = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(sign, f"doc_id {doc_id}, n_shingles long, key long, first array<long>, bits binary")


def meetings(signed: DataFrame) -> DataFrame:
    """Which nodes meet in which tile: tile (the smallest key of nodes that share a shingle), key and size."""
    def gather(batches):
        last = tile = None
        for batch in batches:
            if not batch.num_rows:
                continue
            token, key, size = (batch.column(i).to_numpy() for i in range(3))
            new = np.concatenate(([token[0] != last], token[1:] != token[:-1]))
            begin = np.maximum.accumulate(np.where(new, np.arange(len(token)), -1))
            tiles = np.where(begin >= 0, key[begin], tile if tile is not None else 0)
            last, tile = token[-1], tiles[-1]
            found = np.unique(np.rec.fromarrays([tiles, key, size])[tiles != key])
            yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(found[f])) for f in found.dtype.names],
                                             names=["tile", "key", "size"])

    postings = (signed.where("first is not null").select(F.explode("first").alias("token"), "key", F.col("n_shingles").alias("size"))
                .repartition("token").sortWithinPartitions("token", "key"))
    met = stored(postings.mapInArrow(gather, "tile long, key long, size long").distinct(), "jaccard-meetings")
    sizes = signed.where("first is not null").select("key", F.col("n_shingles").alias("size"))
    centres = met.select(F.col("tile").alias("key")).distinct().join(sizes, "key").distinct()
    return met.union(centres.select(F.col("key").alias("tile"), "key", "size"))


def tiles(met: DataFrame) -> DataFrame:
    """Cut tiles into blocks by size and pair blocks that may hold similar sets: tile, low, high, key.

    A set can only link to one of at least four fifths of its size; those whose
    nearest neighbours in size are further off than that leave the tile.
    """
    order = Window.partitionBy("tile").orderBy("size", "key")
    near = (F.lag("size").over(order) * 5 >= F.col("size") * 4) | (F.lead("size").over(order) * 4 <= F.col("size") * 5)
    close = met.withColumn("near", near).where("near").drop("near")
    blocks = stored(close.withColumn("block", F.floor((F.sum("size").over(order) - 1) / BLOCK)), "jaccard-blocks")
    ranges = blocks.groupBy("tile", "block").agg(F.min("size").alias("least"), F.max("size").alias("most"))
    a, b = ranges.alias("a"), ranges.alias("b")
    pairs = a.join(b, (F.col("a.tile") == F.col("b.tile")) & (F.col("a.block") <= F.col("b.block"))
                   & (F.col("b.least") * 4 <= F.col("a.most") * 5)).select("a.tile", F.col("a.block").alias("low"), F.col("b.block").alias("high"))
    sides = pairs.select("*", F.explode(F.array_distinct(F.array("low", "high"))).alias("block"))
    return blocks.join(sides, ["tile", "block"]).select("tile", "low", "high", "key")


def link_sets(keys: np.ndarray, sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Connect the similar sets of a tile: links from the first node of each group to its others."""
    sizes = np.array([len(s) for s in sets])
    width = 1 << int(4 * sizes.max()).bit_length()
    bits = np.zeros((len(sets), width // 8), dtype=np.uint8)
    for row, shingles in zip(bits, sets):
        flags = np.zeros(width, dtype=bool)
        flags[(shingles & np.uint64(width - 1)).astype(np.int64)] = True
        row[:] = np.packbits(flags)
    bits = bits.view(np.uint64) if width >= 64 else bits
    group = np.arange(len(sets))
    for i in range(len(sets) - 1):
        later = i + 1 + np.flatnonzero((group[i + 1:] != group[i]) & (sizes[i + 1:] * 4 <= sizes[i] * 5)
                                       & (sizes[i] * 4 <= sizes[i + 1:] * 5))
        if not len(later):
            continue
        apart = np.bitwise_count(bits[later] ^ bits[i]).sum(axis=1, dtype=np.int64)
        both = sizes[later] + sizes[i]
        for j in later[(both - apart) // 2 * 9 >= both * 4].tolist():
            if group[i] != group[j]:
                overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 9 * overlap >= 4 * (sizes[i] + sizes[j]):
                    group[group == group[j]] = group[i]
    return [(int(keys[g]), int(key)) for g, key in zip(group, keys) if keys[g] != key]


def similar_groups(docs: DataFrame) -> DataFrame:
    """Group documents that are linked by similar word shingles.

    Two documents link when their sets of distinct 5-word shingles have a
    Jaccard similarity of 0.8 or more. A text with fewer words is one shingle;
    without words, or null, it links with nothing. Returns for every row doc_id,
    n_shingles and component_id, the smallest doc_id reachable by links. Rows
    without a doc_id are grouped with their exact copies only.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    signed = stored(signatures(texts, rarity(texts)), "jaccard-signatures")

    def pick(table: pa.Table) -> pa.Table:
        close = may_link(table["n_shingles"].to_numpy(), [np.frombuffer(b, np.uint64) for b in table["bits"].to_pylist()])
        return table.select(["tile", "low", "high", "key"]).filter(pa.array(close))

    bitmaps = signed.where("bits is not null").select("key", "n_shingles", "bits").dropDuplicates(["key"])
    pairs = stored(tiles(meetings(signed)).join(bitmaps, "key").select("tile", "low", "high", "key", "n_shingles", "bits")
                   .groupBy("tile", "low", "high").applyInArrow(pick, "tile long, low long, high long, key long"), "jaccard-tiles")
    owners = (signed.select("doc_id", "key").join(pairs.select("key").distinct(), "key")
              .groupBy("key").agg(F.min("doc_id").alias("doc_id")))

    def connect(table: pa.Table) -> pa.Table:
        keys, sets = [], []
        for expected, texts in text_blocks(table["key"].to_pylist(), table["text"].to_pylist()):
            for key, shingles in zip(expected, shingle_sets(hasher, texts)):
                if set_key(shingles) == key:  # another text under the same doc_id is not this node
                    keys.append(key)
                    sets.append(shingles)
        links = link_sets(np.array(keys), sets) if keys else []
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    hasher = WordHasher()
    links = stored(pairs.join(owners, "key").join(texts, "doc_id").select("tile", "low", "high", "key", "text")
                   .groupBy("tile", "low", "high").applyInArrow(connect, "a long, b long"), "jaccard-links")
    roots = connected_components(links).withColumnRenamed("node", "key")
    grouped = stored(signed.select("doc_id", "n_shingles", "key").join(roots, "key", "left")
                     .select("doc_id", "n_shingles", F.coalesce("root", "key").alias("root")), "jaccard-groups")
    least = grouped.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return grouped.join(least, "root", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
