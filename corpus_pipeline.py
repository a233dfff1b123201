"""Prepare a training corpus: filter, deduplicate, decontaminate, mix and shard documents.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the folder of stored
tables, and returns the documents it keeps. :func:`run` applies all stages and
writes what each returns to the shared checkpoint folder before the next reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eurotally.llm.common import read, stored, without
from eurotally.llm.decontamination import contaminated
from eurotally.llm.jaccard_join import similar_groups
from eurotally.llm.mixing import draws
from eurotally.llm.sharding import balanced_shards
from eurotally.llm.toxicity import toxicity_scorer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are more likely toxic than not; each row is judged by its own text."""
    match, score = toxicity_scorer(docs, read(spark, sf_dir, "labels"), F.lit(False))
    return docs.where(score(match(F.col("text"))) < 0.5)


def drop_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones, that with the smallest doc_id.

    Of rows that repeat a doc_id one stays. Rows without a doc_id stay.
    """
    groups = stored(similar_groups(docs), "pipeline-groups").where("doc_id is not null")
    repeated = groups.groupBy("doc_id").count().where("count > 1").select("doc_id")
    kept = without(docs, groups.where("doc_id != component_id"))
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return without(kept, repeated).union(once)


def drop_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold benchmark questions. Rows without a doc_id stay."""
    return without(docs, contaminated(docs, read(spark, sf_dir, "benchmark")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources meet their target shares; some are drawn up to three times."""
    return draws(docs).select(docs.columns)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every row its shard and slot; repeats of a text share a shard."""
    return balanced_shards(docs, F.sha2("text", 256))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_similar),
    ("decontamination", drop_benchmark),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs
