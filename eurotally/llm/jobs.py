"""Jobs that apply the corpus operators to the stored text tables.

Each takes a Spark session and the folder of tables, reads whole tables and
returns the full result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eurotally.llm import (chat_format, collocations, decontamination, exact_dedup, jaccard_join, language_model, learning,
                           mixing, quality, secrets, sharding, spelling, toxicity, url_filter)
from eurotally.llm.common import read


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_dedup.exact_duplicates(read(spark, base, "documents"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """For every document, how many of its words the weighted mix of sources takes."""
    return mixing.plan(read(spark, base, "documents")).select(
        "doc_id", "mix.size", "mix.source_size", "mix.target",
        (F.col("mix.size") * F.size("mix.shards")).alias("taken"), "mix.shards")


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """For every page, whether its URL is allowed or blocked, and by which rule."""
    return url_filter.judge(read(spark, base, "pages"), url_filter.labelled_urls(spark))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """For every document, how likely its quality is good; a fifth of the labels is held out."""
    held_out = learning.fold(F.col("doc_id"), 5) == 0
    scored = quality.score_quality(read(spark, base, "documents"), read(spark, base, "labels"), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """For every document, how likely it is toxic; a fifth of the labels is held out."""
    held_out = learning.fold(F.col("doc_id"), 5) == 0
    scored = toxicity.score_toxicity(read(spark, base, "documents"), read(spark, base, "labels"), held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, also with other numbers, names or units."""
    return decontamination.contaminated(read(spark, base, "documents"), read(spark, base, "benchmark"))


def shard_assignment(spark: SparkSession, base: str) -> DataFrame:
    """For every document its shard of 16, even in rows, with equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, base, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.sha2(text, 256).alias("digest"))
    return sharding.balanced_shards(docs, F.col("digest")).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """For every document, its group of documents linked by similar word shingles."""
    return jaccard_join.similar_groups(read(spark, base, "documents"))


def text_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """For every document, its log probability under a word-pair model; a seventh of them is held out."""
    held_out = learning.fold(F.col("doc_id"), 7) == 2
    scored = language_model.score_texts(read(spark, base, "documents"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score", "perplexity")


def chat_turns(spark: SparkSession, base: str) -> DataFrame:
    """Every conversation with its roles in legal order, rendered turn by turn."""
    return chat_format.repair_roles(read(spark, base, "conversations"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """For every document, where it holds passwords, keys or tokens, also under encodings.

    ``base_sha256`` is a digest of the secrets that stand openly in the text.
    """
    found = secrets.scan_secrets(read(spark, base, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("open_spans", 256).alias("base_sha256"), "spans")


def collocated_phrases(spark: SparkSession, base: str) -> DataFrame:
    """The 2,000 phrases of each language whose words stand together most tellingly."""
    return collocations.mine_phrases(read(spark, base, "documents"))


def spelling_variants(spark: SparkSession, base: str) -> DataFrame:
    """Every frequent word with the more frequent form it is a variant of."""
    return spelling.spelling_groups(read(spark, base, "documents"))
