"""Mine phrases whose words stand together more often than chance.

Phrases are counted in order of length. A phrase can only be frequent if both
phrases that it holds with one word less are, so each pass counts hashes of the
few phrases left and passes the frequent ones on as a bitmap of bounded size; a
false hit there costs work, never a count. Only then are frequent phrases counted
exactly, as text.

The counts are then read as sorted streams: one in order of the first part of each
phrase, one in order of its last part. Merging each with the stream of phrases
gives the counts of both sides of every cut, and shows which phrases occur only
inside a longer one. No table of counts is held in memory.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eurotally.llm.common import WordHasher, bitmap_of, listed, mix, stored, text_blocks

MOST_WORDS = 5
#: Characters that end a piece of text become line ends, at which no phrase continues.
PIECE_ENDS = bytes.maketrans(b".,;:!?\x0b\x0c\r", b"\n" * 9)
STEP = np.uint64(0x9E3779B97F4A7C15)
#: Most hashes a task counts before it passes them on.
HELD_HASHES = 1 << 22


def phrase_hashes(hasher: WordHasher, texts: list[bytes], langs: list[str], most: int):
    """Hashes of all phrases of 1 to ``most`` words, with where each may start.

    Yields (hashes, inside) for each length, aligned by first word; ``inside`` tells
    which phrases end in their piece. The first item is the scanned words.
    """
    words = hasher.scan([text.translate(PIECE_ENDS) for text in texts])
    yield words
    piece = np.cumsum(np.frombuffer(words.joined, np.uint8) == 10)[words.starts]
    names, place = np.unique(np.array(langs, dtype=object), return_inverse=True)
    salts = hasher([("x" + name.encode().hex()).encode() for name in names])[0] if len(names) else np.zeros(0, np.uint64)
    hashes = mix(words.hashes ^ np.repeat(salts[place], words.counts))
    for width in range(1, most + 1):
        if width > 1:
            hashes = mix(hashes[:-1] * STEP + words.hashes[width - 1:])
        if not len(hashes):
            return
        yield hashes, piece[:len(hashes)] == piece[width - 1:]


def _blocks(batch, limit: int = 1 << 20):
    return text_blocks(batch.column("lang").to_pylist(), batch.column("text").to_pylist(), limit)


def frequent_hashes(texts: DataFrame, width: int, shorter, least: int) -> DataFrame:
    """Hashes of phrases of ``width`` words that occur at least ``least`` times.

    ``shorter`` is the broadcast bitmap of frequent phrases with one word less.
    """
    def count(batches):
        def flush():
            values, counts = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(values.view(np.int64)), pa.array(counts)], names=["hash", "n"])

        hasher, held, size = WordHasher(), [], 0
        for batch in batches:
            for langs, block in _blocks(batch):
                _, *levels = phrase_hashes(hasher, block, langs, width)
                if len(levels) < width:
                    continue
                hashes, keep = levels[-1]
                if shorter is not None:
                    parts = listed(levels[-2][0], shorter.value)
                    keep = keep & parts[:-1] & parts[1:]
                held.append(hashes[keep])
                size += len(held[-1])
                if size > HELD_HASHES:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()

    return (texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))
            .where(F.col("n") >= least).select("hash"))


def count_phrases(texts: DataFrame, bitmaps: list, least: int) -> DataFrame:
    """Exact counts (lang, phrase, size, n) of the phrases whose hashes the bitmaps hold.

    Each task counts equal hashes of a block of texts together, then phrases are
    compared as text.
    """
    def count(batches):
        hasher = WordHasher()
        for batch in batches:
            for langs, block in _blocks(batch, 1 << 22):
                words, *levels = phrase_hashes(hasher, block, langs, len(bitmaps))
                text = np.repeat(np.arange(len(block)), words.counts)
                found = []
                for width, ((hashes, inside), bitmap) in enumerate(zip(levels, bitmaps), 1):
                    start = np.flatnonzero(inside & listed(hashes, bitmap.value))
                    _, first, counts = np.unique(hashes[start], return_index=True, return_counts=True)
                    for i, n in zip(start[first].tolist(), counts.tolist()):
                        phrase = words.joined[words.starts[i]:words.ends[i + width - 1]]
                        found.append((langs[text[i]], b" ".join(phrase.split()).decode(), width, n))
                columns = list(zip(*found)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    list(map(pa.array, columns, (pa.string(), pa.string(), pa.int32(), pa.int64()))),
                    names=["lang", "phrase", "size", "n"])

    return (texts.mapInArrow(count, "lang string, phrase string, size int, n long")
            .groupBy("lang", "phrase", "size").agg(F.sum("n").alias("n")).where(F.col("n") >= least))


def total_words(texts: DataFrame) -> DataFrame:
    """Words (lang, words) of each language."""
    def count(batches):
        for batch in batches:
            words = [len(text.as_py().translate(PIECE_ENDS).split()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("lang"), pa.array(words, pa.int64())], names=["lang", "words"])

    return texts.mapInArrow(count, "lang string, words long").groupBy("lang").agg(F.sum("words").alias("words"))


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """The weakest cut of every phrase that does not occur only inside a longer one.

    ``phrases`` (lang, phrase, size, n) must hold every part of its phrases. Returns
    lang, phrase, a, l, r, n and score.
    """
    cuts = phrases.where("size > 1").select(
        "lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn(
        "rest", F.expr("substring_index(phrase, ' ', k - size)"))
    by_first = phrases.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")).hint("merge")
    by_rest = phrases.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")).hint("merge")
    cuts = stored(cuts.join(by_first, ["lang", "first"]).join(by_rest, ["lang", "rest"]), "phrase-cuts")
    inner = (cuts.where("k = size - 1 and l = a and size > 2").select("lang", F.col("first").alias("phrase"))
             .union(cuts.where("k = 1 and r = a and size > 2").select("lang", "rest")).distinct())
    wide = "decimal(19,0)"
    score = F.expr(f"(cast(1000 * cast(a as {wide}) as {wide}) * cast(words as {wide})) div (cast(l as {wide}) * cast(r as {wide}))")
    scored = cuts.join(totals, "lang").withColumn("score", score)
    return (scored.groupBy("lang", "phrase")
            .agg(F.min(F.struct("score", "k", "a", "l", "r", F.col("words").alias("n"))).alias("cut"))
            .join(inner.hint("merge"), ["lang", "phrase"], "left_anti")
            .select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.n", "cut.score"))


def best_phrases(scored: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language by score, ranked from 1.

    Ranks are first taken inside slices of a language, so that none is sorted in one task.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    sliced = scored.withColumn("slice", F.crc32("phrase") % 64)
    inside = Window.partitionBy("lang", "slice").orderBy(*order)
    first = sliced.withColumn("rank", F.row_number().over(inside)).where(F.col("rank") <= most).drop("slice", "rank")
    ranked = first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    return ranked.where(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def mine_phrases(docs: DataFrame, least: int = 100, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of two to five words of each language.

    A phrase occurs at least ``least`` times (``a``). It is cut into two parts, which
    occur ``l`` and ``r`` times among ``n`` words; its score is 1000 * a * n / (l * r)
    at the lowest-scoring cut. Left out are phrases that only occur inside a longer
    one. A null language is ``und``; null and empty texts hold no phrases, repeated
    rows count again, other columns are ignored, and an empty table gives an empty result.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("text"))
    context, bitmaps = docs.sparkSession.sparkContext, []
    for width in range(1, MOST_WORDS + 1):
        frequent = stored(frequent_hashes(texts, width, bitmaps[-1] if bitmaps else None, least), f"phrases-{width}")
        bitmaps.append(context.broadcast(bitmap_of(frequent)))
    phrases = stored(count_phrases(texts, bitmaps, least), "phrases")
    return best_phrases(score_phrases(phrases, total_words(texts)), most)
