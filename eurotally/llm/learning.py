"""Labels for training: which rows may be learned from, joined to documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most labelled documents that a classifier is fitted on.
MOST_LABELLED = 60_000


def fold(doc_id: Column, folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % folds


def labelled_sample(labels: DataFrame, label: str, held_out: Column, most: int = MOST_LABELLED) -> DataFrame:
    """Labels to learn from: doc_id and label (0 or 1), at most about ``most`` rows.

    Rows are chosen by a hash of the id, so the choice is random but repeatable.
    Held-out rows, null ids and null labels are left out; repeated labels count once.
    """
    rows = (labels.where(~held_out & F.col("doc_id").isNotNull() & F.col(label).isNotNull())
            .groupBy("doc_id").agg(F.max(F.col(label).cast("int")).alias("label")))
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1_000_000)) < int(share * 1_000_000))
