"""Helpers shared by the text operators: reading, tokens, hashing, shared files.

A *word* is a maximal run of characters other than the ASCII blanks (space and
``\\x09`` to ``\\x0D``); comparisons lower-case the letters A to Z only.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eurotally.session import checkpoint_dir

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Bits of the largest bitmap (64 MB), and of one row that Spark builds it from.
MOST_BITS, ROW_BITS = 1 << 29, 1 << 15
#: Punctuation that may stand before or after a word.
EDGES = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"

_MULTIPLIER = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, *range(0x09, 0x0E)]] = True
_EDGE = np.isin(np.arange(256), list(EDGES))


def read(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored text table under ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; null counts as empty text.

    Pure ASCII text takes the built-in lower-casing, which is equal there and faster.
    """
    text = F.coalesce(text, F.lit(""))
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, UPPER.lower())))


def word_count(text: Column) -> Column:
    """Number of words in the whole text; null has none."""
    trimmed = F.regexp_replace(F.coalesce(text, F.lit("")), r"^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$", "")
    return F.when(trimmed == "", F.lit(0)).otherwise(
        F.size(F.split(trimmed, r"[\x20\x09-\x0D]+"))).cast("long")


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the checkpoint folder that all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, which cuts its lineage."""
    spark = df.sparkSession
    path = shared_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def listed(hashes: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    """Which hashes the bitmap holds."""
    slots = hashes & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 > 0


def bitmap_of(hashes: DataFrame) -> np.ndarray:
    """A bitmap of all values of column ``hash``, of at most MOST_BITS bits."""
    bits = ROW_BITS
    while bits < MOST_BITS and bits < 32 * hashes.count():
        bits *= 2
    slot = F.col("hash").bitwiseAND(F.lit(bits - 1)) + 1
    rows = (hashes.groupBy(F.bitmap_bucket_number(slot).alias("row"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")))
    bitmap = np.zeros(bits // 8, dtype=np.uint8)
    for row in rows.toLocalIterator():
        start = (row["row"] - 1) * ROW_BITS // 8
        bitmap[start:start + ROW_BITS // 8] = np.frombuffer(row["bits"], np.uint8)
    return bitmap


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is not among ``ids``; rows without a doc_id stay.

    Texts are not shuffled: rows that a bitmap of the ids does not list stay where
    they are, and only the others are joined.
    """
    gone = stored(ids.select("doc_id").where("doc_id is not null").distinct(), "ids")
    shared = docs.sparkSession.sparkContext.broadcast(bitmap_of(gone.select(F.xxhash64("doc_id").alias("hash"))))

    @F.pandas_udf("boolean")
    def asked(hashes: pd.Series) -> pd.Series:
        return pd.Series(listed(hashes.to_numpy().view(np.uint64), shared.value))

    hit = F.col("doc_id").isNotNull() & asked(F.xxhash64("doc_id"))
    return docs.where(~hit).union(docs.where(hit).join(gone.hint("merge"), "doc_id", "left_anti").select(docs.columns))


@dataclass
class Words:
    """The words of several texts: where each lies in the joined bytes, its hash, and words per text."""

    joined: bytes
    starts: np.ndarray
    ends: np.ndarray
    sums: np.ndarray
    inverses: np.ndarray
    hashes: np.ndarray
    counts: np.ndarray

    def bare(self) -> np.ndarray:
        """Hashes of the words without punctuation around them; a word of nothing else keeps its own."""
        data, found = np.frombuffer(self.joined, np.uint8), self.hashes.copy()
        some = np.flatnonzero(_EDGE[data[self.starts]] | _EDGE[data[self.ends - 1]])
        inner = np.flatnonzero(~_EDGE[data] & ~_BLANK[data])
        first = np.searchsorted(inner, self.starts[some])
        last = np.searchsorted(inner, self.ends[some]) - 1
        some, first, last = (part[first <= last] for part in (some, first, last))
        begin, end = inner[first] - 1, inner[last]
        found[some] = mix((self.sums[end] - self.sums[begin]) * self.inverses[begin])
        return found

    def stems(self, length: int) -> np.ndarray:
        """Hashes of the first ``length`` bytes of each word; 0 where it is not longer."""
        begin = self.starts - 1
        stop = np.minimum(begin + length, self.ends - 1)
        found = mix((self.sums[stop] - self.sums[begin]) * self.inverses[begin] + np.uint64(length))
        return np.where(self.ends - self.starts > length, found, np.uint64(0))


class WordHasher:
    """64-bit hashes of all words of many texts at once.

    A word's hash is a polynomial over its bytes, taken from running sums over
    the joined texts, so that no Python code runs per word.
    """

    def __init__(self) -> None:
        self._grow(1 << 20)

    def _grow(self, size: int) -> None:
        inverse = np.uint64(pow(_MULTIPLIER, -1, 1 << 64))
        self.powers = np.cumprod(np.full(size, _MULTIPLIER, dtype=np.uint64))
        self.inverses = np.cumprod(np.full(size, inverse, dtype=np.uint64))

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all words in order, and the word count of each text."""
        words = self.scan(texts)
        return words.hashes, words.counts

    def scan(self, texts: list[bytes]) -> Words:
        """Find and hash all words of the texts."""
        joined = b"\n".join([b"", *texts, b""]).lower()
        data = np.frombuffer(joined, dtype=np.uint8)
        if len(data) > len(self.powers):
            self._grow(len(data) * 5 // 4)
        word = ~_BLANK[data]
        edges = np.flatnonzero(word[1:] != word[:-1])
        starts, ends = edges[::2], edges[1::2]
        sums = np.cumsum(_BYTE_VALUES[data] * self.powers[:len(data)])
        hashes = mix((sums[ends] - sums[starts]) * self.inverses[starts])
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        bounds = np.concatenate(([0], np.cumsum(lengths + 1)))
        return Words(joined, starts + 1, ends + 1, sums, self.inverses, hashes,
                     np.diff(np.searchsorted(starts, bounds)))


def text_blocks(ids: list, texts: list, limit: int = 1 << 20) -> Iterator[tuple[list, list[bytes]]]:
    """Cut aligned lists into runs of about ``limit`` bytes; a longer text stands alone."""
    start, size = 0, 0
    texts = [t or b"" for t in texts]
    for i, text in enumerate(texts):
        if size and size + len(text) > limit:
            yield ids[start:i], texts[start:i]
            start, size = i, 0
        size += len(text) + 1
    if start < len(texts):
        yield ids[start:], texts[start:]


def window_hashes(words: np.ndarray, counts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` words in a row inside each text, and windows per text.

    A text with fewer words yields one window of all its words, an empty one none.
    """
    if not len(words):
        return words, counts
    summed = np.zeros(len(words), dtype=np.uint64)
    factor = 1
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))
    for step in range(width):
        inside = left > step
        shifted = np.zeros(len(words), dtype=np.uint64)
        shifted[:max(0, len(words) - step)] = words[step:]
        summed += np.where(inside, shifted * np.uint64(factor), np.uint64(step + 1))
        factor = factor * _MULTIPLIER & _MASK
    first = np.repeat(np.cumsum(counts) - counts, counts) == np.arange(len(words))
    keep = (left >= width) | first & (np.repeat(counts, counts) < width)
    return mix(summed[keep]), np.where(counts == 0, 0, np.maximum(counts - width + 1, 1))


def numbered(df: DataFrame, by: list[str], order: str, ties: list[str], bits: int = 12) -> DataFrame:
    """Add ``position``, the gapless rank from 0 of each row within ``by``.

    Rows are ranked by the hash column ``order`` (then ``ties``). No window
    holds a whole group: rows are numbered inside slices of the hash range, and
    each slice starts where the counts of the slices before it end. ``df`` is
    read twice, so it should be a stored table.
    """
    sliced = df.withColumn("_slice", F.shiftright(order, 64 - bits))
    within = [*by, "_slice"]
    before = Window.partitionBy(*by).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sliced.groupBy(*within).agg(F.count("*").alias("_rows"))
              .select(*within, F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    inside = Window.partitionBy(*within).orderBy(order, *ties)
    return (sliced.join(starts, within)
            .withColumn("position", F.col("_start") + F.row_number().over(inside) - 1)
            .drop("_slice", "_start"))
