"""The operators of this subpackage applied to whole stored tables.

Every job takes the session and the folder of the tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import bpe, divergence, language_model, lines, packing, passages, phrases, quality, search, sharding, similar, toxicity
from matchform.llm.tables import read_table

RANKS = "byte_bpe_50k.tiktoken"


def vocabulary(folder: str | None = None) -> str:
    """The rank file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS)


def token_round_trip(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Encode every document and decode it again, with digests of both."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    coded = bpe.decode_ids(bpe.encode_texts(docs, vocabulary(folder)).drop("text"), vocabulary(folder))
    ids = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(ids.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def even_shards(spark: SparkSession, root: str, shards: int = 16) -> DataFrame:
    """Documents in shards of about equal bytes."""
    placed = sharding.assign_shards(read_table(spark, root, "documents").select("doc_id", "text"), shards)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def packed_sequences(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Where every piece of every document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"), vocabulary(folder))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of line-first cleaning for every document."""
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return quality.judge_documents(read_table(spark, root, "documents").select("doc_id", "text")).select("doc_id", *counts)


def nearest_vectors(spark: SparkSession, root: str, k: int = 20, every: int = 20) -> DataFrame:
    """The best matches of every twentieth embedding among all others, in whole numbers."""
    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(64 * x.cast("double")))
    vectors = read_table(spark, root, "embeddings").where(usable).select("vec_id", whole.alias("vector"))
    return search.top_matches(vectors, F.col("vec_id") % every == 0, k)


def site_boilerplate(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    docs = read_table(spark, root, "documents").select("doc_id", "source", "text")
    return lines.remove_spread_lines(docs)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the passages that stand elsewhere too."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    words = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    kept = F.regexp_replace(words, r"^ | \z", "")
    return passages.remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(kept.cast("binary"), 256).alias("kept_sha256")
    )


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learnt from four fifths of the labelled ones."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    labels = read_table(spark, root, "labels").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = toxicity.train_toxicity(docs.where(~held_out), labels)
    scored = toxicity.score_toxicity(docs.withColumn("held_out", held_out), model)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles, directly or through others."""
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("row"), "text")
    return similar.similar_groups(docs, length=4, percent=85).select(
        F.col("row").alias("doc_id"), "n_shingles", F.col("group").alias("component_id")
    )


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far each source is from the others of its language, and which terms tell it apart."""
    return divergence.audit_sources(read_table(spark, root, "documents").select("lang", "source", "text"))


def document_log_probability(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model that a seventh of them is held out from."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    docs = read_table(spark, root, "documents").select(F.col("doc_id").alias("key"), "text", (~held_out).alias("learn"))
    return language_model.score_texts(docs).withColumnRenamed("key", "doc_id").select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def language_phrases(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return phrases.mine_phrases(read_table(spark, root, "documents").select("lang", "text"))
