"""Score texts with an interpolated, modified Kneser-Ney word-pair model.

Pairs are counted in Spark: tasks send sorted arrays of hashed pairs to the
owner of each hash range, which adds them up and stores its range as arrays in
the shared folder. Workers map these files into memory and look pairs up by
binary search, so the model may be larger than their memory.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eurotally.llm.common import WordHasher, mix, shared_folder, text_blocks

START, END = np.uint64(0), np.uint64(1)
#: Words are known by the first 48 bits of their hash, which take six bytes in a shuffle.
WORD_BYTES = 6
HELD = 1 << 21
RANGE_BYTES = 8 << 20
SCHEMA = "part int, a binary, b binary, counts binary"


def events(hasher: WordHasher, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words before, words, and words per text; every text ends in END and starts after START."""
    hashes, counts = hasher(texts)
    words = np.insert((hashes >> np.uint64(64 - 8 * WORD_BYTES)) | np.uint64(2), np.cumsum(counts), END)
    before = np.concatenate(([END], words[:-1]))
    before[before == END] = START
    return before, words, counts + 1


def pair_keys(before: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(mix(before + np.uint64(7)) + words)


def _pack(values: np.ndarray, size: int) -> bytes:
    """The low ``size`` bytes of each number, byte by byte, so that zeros compress."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), -1)[:, :size].T.tobytes()


def _unpack(data: bytes, size: int, kind=np.uint64) -> np.ndarray:
    packed = np.frombuffer(data, np.uint8).reshape(size, -1)
    values = np.zeros((packed.shape[1], np.dtype(kind).itemsize), dtype=np.uint8)
    values[:, :size] = packed.T
    return values.view(kind).ravel()


def _add_up(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Sorted distinct keys, the place of one row of each, and the values summed by key."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.concatenate((keys[:1] == keys[:1], keys[1:] != keys[:-1])))
    return keys[first], order[first], [np.add.reduceat(v[order], first) if len(first) else v for v in values]


def _parts(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each hash range ends in sorted keys."""
    ends = np.arange(1, 1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.concatenate(([0], np.searchsorted(keys, ends), [len(keys)]))


def narrow(counts: np.ndarray) -> np.ndarray:
    """Counts in 32 bits where all fit, else in 64."""
    return counts.astype(np.uint32 if counts.max(initial=0) < 1 << 32 else np.uint64)


def _save(folder: str, name: str, array: np.ndarray) -> None:
    """Write under a name of its own, then rename, so that a task may run twice."""
    own = f"{folder}/{name}-{uuid.uuid4().hex}"
    with open(own, "wb") as file:
        np.save(file, array)
    os.replace(own, f"{folder}/{name}.npy")


def _by_part(batches) -> Iterator[tuple[int, list[tuple[bytes, bytes, bytes]]]]:
    """Rows of each part together; they must come sorted by part."""
    part, rows = None, []
    for batch in batches:
        for number, *row in zip(*(c.to_pylist() for c in batch.columns)):
            if number != part and rows:
                yield part, rows
                rows = []
            part = number
            rows.append(row)
    if rows:
        yield part, rows


def discounts(seen: np.ndarray) -> np.ndarray:
    """Discounts of counts 0, 1, 2 and 3 or more, from how many types occur 1 to 4 times."""
    found = np.array([0.0, 0.5, 1.0, 1.5])
    if np.all(seen > 0):
        share = seen[0] / (seen[0] + 2 * seen[1])
        for k in (1, 2, 3):
            found[k] = min(max(k - (k + 1) * share * seen[k] / seen[k - 1], 0.05), k - 0.05)
    return found


@lru_cache(maxsize=1 << 14)
def mapped(path: str) -> tuple[np.ndarray, np.ndarray] | None:
    """Keys and values stored under ``path``, or None; they stay mapped, as every block of text needs most ranges."""
    if not os.path.exists(f"{path}-keys.npy"):
        return None
    return np.load(f"{path}-keys.npy", mmap_mode="r"), np.load(f"{path}-values.npy", mmap_mode="r")


@dataclass
class PairModel:
    """Where the model's arrays lie, and its totals."""

    folder: str
    bits: int
    tokens: int = 0
    words: int = 0
    pairs: int = 0
    pair_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    word_discounts: np.ndarray = field(default_factory=lambda: np.zeros(4))
    spare: float = 1.0

    def lookup(self, kind: str, keys: np.ndarray, columns: int) -> np.ndarray:
        """Stored numbers of each key, zeros for unknown ones."""
        wanted, back = np.unique(keys, return_inverse=True)
        found = np.zeros((len(wanted), columns), dtype=np.uint64)
        ends = _parts(wanted, self.bits)
        for part in np.flatnonzero(np.diff(ends)):
            if stored := mapped(f"{self.folder}/{kind}-{part}"):
                known, values = stored
                asked = wanted[ends[part]:ends[part + 1]]
                place = np.minimum(np.searchsorted(known, asked), len(known) - 1)
                hit = known[place] == asked
                found[ends[part]:ends[part + 1]][hit] = values[place[hit]].reshape(-1, columns)
        return found[back]

    def score(self, before: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Log10 probability of each word after the one before, the same by plain word counts, and whether it is known."""
        unique, back = np.unique(np.concatenate((words, before)), return_inverse=True)
        stats = self.lookup("words", mix(unique), 6).astype(np.float64)[back]
        word, context = stats[:len(words)], stats[len(words):]
        pair = self.lookup("pairs", pair_keys(before, words), 1)[:, 0].astype(np.float64)
        less = lambda count, discount: np.maximum(count - discount[np.minimum(count, 3).astype(int)], 0)
        alone = less(word[:, 1], self.word_discounts) / max(1, self.pairs) + self.spare / (self.words + 1)
        total = np.maximum(context[:, 2], 1)
        left = np.where(context[:, 2] > 0, context[:, 3:6] @ self.pair_discounts[1:] / total, 1.0)
        plain = np.log10((word[:, 0] + 1) / (self.tokens + self.words + 1))
        return np.log10(less(pair, self.pair_discounts) / total + left * alone), plain, word[:, 0] > 0


def train(texts: DataFrame, folder: str | None = None) -> PairModel:
    """Count all word pairs of ``texts`` (text binary) and store the model.

    ``folder`` must be a path that the driver and all workers can open, such as a
    mounted share; by default it is made in the session's checkpoint folder. Every model
    gets a folder of its own inside it.
    """
    folder = (folder or shared_folder(texts.sparkSession, "pair-model")).removeprefix("file://").removeprefix("file:")
    if "://" in folder:
        raise ValueError(f"workers cannot map files in {folder}; name a folder on a mounted share")
    folder = f"{folder}/{uuid.uuid4().hex}"  # workers keep files mapped, so no two models may share names
    os.makedirs(folder, exist_ok=True)
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(3, int(size // RANGE_BYTES).bit_length())
    model = PairModel(folder, bits)

    def rows(keys, a, b, counts, sizes):
        ends = _parts(keys, bits)
        parts = np.flatnonzero(np.diff(ends))
        cut = lambda values, n: [_pack(values[ends[p]:ends[p + 1]], n) for p in parts]
        return pa.RecordBatch.from_arrays(
            [pa.array(parts, pa.int32()), *(pa.array(cut(v, n), pa.binary()) for v, n in zip((a, b, counts), sizes))],
            names=["part", "a", "b", "counts"])

    def count(batches):
        hasher, held, size = WordHasher(), [], 0

        def pairs():
            before, words = (np.concatenate(side) for side in zip(*held))
            keys, one, (counts,) = _add_up(pair_keys(before, words), np.ones(len(words), dtype=np.uint32))
            # Inside a range pairs go by the word before, whose bytes then compress well.
            order = np.lexsort((before[one], keys >> np.uint64(64 - bits)))
            return rows(keys, before[one][order], words[one][order], counts[order], (WORD_BYTES, WORD_BYTES, 4))

        for batch in batches:
            for _, block in text_blocks(range(batch.num_rows), batch.column("text").to_pylist()):
                held.append(events(hasher, block)[:2])
                size += len(held[-1][0])
                if size >= HELD:
                    yield pairs()
                    held, size = [], 0
        if held:
            yield pairs()

    def own_pairs(batches):
        for part, packed in _by_part(batches):
            a, b = (np.concatenate([_unpack(row[i], WORD_BYTES) for row in packed]) for i in (0, 1))
            counts = np.concatenate([_unpack(row[2], 4) for row in packed])
            keys, one, (counts,) = _add_up(pair_keys(a, b), counts)
            _save(folder, f"pairs-{part}-keys", keys)
            _save(folder, f"pairs-{part}-values", narrow(counts))
            a, b, zero = a[one], b[one], np.zeros(len(one), dtype=np.uint64)
            types = [(counts == 1), (counts == 2), (counts > 2)]
            stats = np.vstack([np.column_stack([counts, zero + np.uint64(1), zero, zero, zero, zero]),
                               np.column_stack([zero, zero, counts, *types])]).astype(np.uint64)
            words = np.concatenate((b, a))
            keys, one, sums = _add_up(mix(words), *stats.T)
            yield rows(keys, keys, np.zeros(len(keys), np.uint8), np.column_stack(sums), (8, 1, 48))
            seen = np.bincount(np.minimum(counts, 5).astype(int), minlength=6)[1:5].astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([-1], pa.int32()), pa.array([seen.tobytes()]), pa.array([b""]), pa.array([b""])],
                                             names=["part", "a", "b", "counts"])

    def own_words(batches):
        for part, packed in _by_part(batches):
            if part < 0:
                seen, totals = sum(np.frombuffer(row[0], np.int64) for row in packed), np.zeros(3, np.int64)
            else:
                stats = np.concatenate([_unpack(row[2], 48, "V48").view(np.uint64).reshape(-1, 6) for row in packed])
                keys, _, sums = _add_up(np.concatenate([_unpack(row[0], 8) for row in packed]), *stats.T)
                _save(folder, f"words-{part}-keys", keys)
                _save(folder, f"words-{part}-values", narrow(np.column_stack(sums)))
                seen = np.bincount(np.minimum(sums[1], 5).astype(int), minlength=6)[1:].astype(np.int64)
                totals = np.array([sums[0].sum(dtype=np.int64), (sums[0] > 0).sum(), sums[1].sum(dtype=np.int64)])
            yield pa.RecordBatch.from_arrays([pa.array([min(part, 0)], pa.int32()), pa.array([seen.tobytes()]),
                                              pa.array([totals.tobytes()]), pa.array([b""])], names=["part", "a", "b", "counts"])

    owned = lambda df: df.repartition(1 << bits, "part").sortWithinPartitions("part")
    counted = owned(texts.mapInArrow(count, SCHEMA)).mapInArrow(own_pairs, SCHEMA)
    words = np.zeros(5)
    for row in owned(counted).mapInArrow(own_words, SCHEMA).toLocalIterator():
        seen, totals = np.frombuffer(row["a"], np.int64), np.frombuffer(row["b"], np.int64)
        if row["part"] < 0:
            model.pair_discounts = discounts(seen)
        else:
            words += seen
            model.tokens, model.words, model.pairs = (int(x) for x in totals + [model.tokens, model.words, model.pairs])
    model.word_discounts = discounts(words[:4])
    if model.pairs:
        model.spare = float(words @ model.word_discounts[[1, 2, 3, 3, 3]]) / model.pairs
    return model


def score_texts(docs: DataFrame, learn: Column, folder: str | None = None) -> DataFrame:
    """Score whole texts with a model trained on the rows where ``learn`` is true.

    Returns for every row doc_id, n_tokens (words and one end), n_known (those
    seen in training), train_tokens, base_score (log10 probability by add-one word
    counts), score (log10 probability by the model) and perplexity. Null text
    counts as empty and is one end. With nothing to learn from, every word is unknown.
    """
    text = F.coalesce("text", F.lit("")).cast("binary").alias("text")
    model = train(docs.where(learn).select(text), folder)

    def score(batches):
        hasher = WordHasher()
        for batch in batches:
            found = []
            for _, block in text_blocks(range(batch.num_rows), batch.column("text").to_pylist()):
                before, words, counts = events(hasher, block)
                text = np.repeat(np.arange(len(block)), counts)
                scores, plain, known = model.score(before, words)
                found.append(np.column_stack([counts, *(np.bincount(text, v, len(block)) for v in (known, plain, scores))]))
            if found:
                tokens, known, plain, scores = np.concatenate(found).T
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array(tokens.astype(np.int64)), pa.array(known.astype(np.int64)),
                     pa.array(plain), pa.array(scores)], names=["doc_id", "n_tokens", "n_known", "base_score", "score"])

    narrow = docs.select("doc_id", text)
    doc_id = narrow.schema["doc_id"].dataType.simpleString()
    return (narrow.mapInArrow(score, f"doc_id {doc_id}, n_tokens long, n_known long, base_score double, score double")
            .withColumn("train_tokens", F.lit(model.tokens).cast("long"))
            .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens"))))
