"""Score documents for quality from simple statistics of their text.

A kernel method at linear cost: random Fourier features approximate a Gaussian
kernel over the statistics, each partition sums its part of the normal
equations of a ridge regression, and isotonic regression on labelled rows set
aside turns the ridge scores into probabilities.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eurotally.llm.common import stored
from eurotally.llm.learning import MOST_LABELLED, labelled_sample

FEATURES = 256
_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b" \t\r\v\f", b"\n", b".", b",",
           b"!?", b"|", b"*#$%&@~^+=", b"-_/\\:;'\"()[]{}<>`")
_GROUP_OF = np.full(256, len(_GROUPS), dtype=np.uint8)
for _i, _members in enumerate(_GROUPS):
    _GROUP_OF[list(_members)] = _i


def statistics(text: bytes) -> list[float]:
    """Numbers that describe a text of any length: shares of kinds of characters, words and lines."""
    shares = np.bincount(_GROUP_OF[np.frombuffer(text, np.uint8)], minlength=len(_GROUPS) + 1) / max(1, len(text))
    words, lines = text.split(), text.split(b"\n")
    n = max(1, len(words))
    counts = len(set(words)) / n, sum(map(bytes.isupper, words)) / n, sum(map(bytes.isalpha, words)) / n
    repeated = sum(a == b for a, b in zip(words, words[1:])) / n
    return [*np.sqrt(shares), *counts, repeated, len(set(lines)) / len(lines), np.log1p(len(words)),
            np.log1p(len(text) / n), np.log1p(len(lines))]


def with_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and ``stats`` of every document; null text counts as empty."""
    def describe(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            rows = [statistics(t or b"") for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(rows, pa.list_(pa.float64()))],
                                             names=["doc_id", "stats"])

    narrow = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    doc_id = narrow.schema["doc_id"].dataType.simpleString()
    return narrow.mapInArrow(describe, f"doc_id {doc_id}, stats array<double>")


@dataclass
class QualityModel:
    """Centre and scale of the statistics, random directions, ridge weights and calibration steps."""

    centre: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    chances: np.ndarray

    def features(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.centre) / self.scale, -8, 8)
        waves = np.cos(z @ self.directions + self.phases) * np.sqrt(2 / len(self.phases))
        return np.hstack([waves, np.ones((len(z), 1))])

    def score(self, stats: np.ndarray) -> np.ndarray:
        """Probability of good quality; the raw score breaks ties within a calibration step."""
        raw = self.features(stats) @ self.weights
        return 0.999 * np.interp(raw, self.steps, self.chances) + 0.001 / (1 + np.exp(-np.clip(raw, -30, 30)))


def isotonic(scores: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fit a rising step curve by pooling neighbours that fall; returns step centres and values."""
    pools: list[list[float]] = []
    order = np.argsort(scores, kind="stable")
    for score, label in zip(scores[order], labels[order]):
        pools.append([score, label, 1.0])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    sums = np.array(pools)
    return sums[:, 0] / sums[:, 2], (sums[:, 1] + 0.5 / len(order)) / (sums[:, 2] + 1.0 / len(order))


def fit(rows: DataFrame, width: float = 6.0, ridge: float = 1e-3, seed: int = 5) -> QualityModel:
    """Fit on labelled statistics (stats, label, calibrate), a table of bounded size.

    Without any label every document scores one half.
    """
    size = len(statistics(b""))
    moments = rows.select([f(F.col("stats")[i]).alias(f"{n}{i}") for i in range(size)
                           for n, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
    rng = np.random.default_rng(seed)
    centre = np.array([moments[f"m{i}"] or 0.0 for i in range(size)])
    scale = np.array([moments[f"s{i}"] or 0.0 for i in range(size)]) + 1e-3
    model = QualityModel(centre, scale, rng.normal(size=(size, FEATURES)) / width, rng.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))

    def equations(frames):
        gram, target = np.zeros((FEATURES + 1, FEATURES + 1)), np.zeros(FEATURES + 1)
        for frame in frames:
            z = model.features(np.array(frame["stats"].tolist()))
            gram += z.T @ z
            target += z.T @ frame["label"].to_numpy(float)
        yield pd.DataFrame({"gram": [gram.tobytes()], "target": [target.tobytes()]})

    sums = (rows.where(~F.col("calibrate")).select("stats", "label").coalesce(16)
            .mapInPandas(equations, "gram binary, target binary").toLocalIterator())
    gram, target = ridge * np.eye(FEATURES + 1), np.zeros(FEATURES + 1)
    for row in sums:
        gram += np.frombuffer(row["gram"]).reshape(gram.shape)
        target += np.frombuffer(row["target"])
    model.weights = np.linalg.solve(gram, target)
    aside = rows.where("calibrate").select("stats", "label").toPandas()
    if len(aside):
        raw = model.features(np.array(aside["stats"].tolist())) @ model.weights
        model.steps, model.chances = isotonic(raw, aside["label"].to_numpy(float))
    return model


def score_quality(docs: DataFrame, labels: DataFrame, held_out: Column, most: int = MOST_LABELLED) -> DataFrame:
    """Score every document from 0 to 1; higher means good quality is likelier.

    ``labels`` holds doc_id and quality (0 or 1); rows where ``held_out`` (an
    expression on doc_id) is true are never learned from, and at most about
    ``most`` others are. Returns doc_id and score for every row. Empty and null
    texts are scored like any other text.
    """
    stats = stored(with_statistics(docs), "quality-statistics")
    sample = labelled_sample(labels, "quality", held_out, most)
    rows = stored(stats.join(sample, "doc_id").withColumn(
        "calibrate", F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0), "quality-labelled")
    model = fit(rows)

    def apply(frames):
        for frame in frames:
            if len(frame):
                yield pd.DataFrame({"doc_id": frame["doc_id"], "score": model.score(np.array(frame["stats"].tolist()))})

    return stats.mapInPandas(apply, f"doc_id {stats.schema['doc_id'].dataType.simpleString()}, score double")
