"""A training corpus from raw documents, in five stages.

Every stage takes the session, the documents that the stage before left, and the
folder of the stored tables.  The last one returns packed training sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import lines, packing, passages, quality, similar
from matchform.llm.queries import vocabulary
from matchform.llm.tables import read_table, stored


def _like(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs``, with the length of the text as it is now."""
    return changed.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def clean_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop failing lines, and documents that fail as a whole."""
    judged = quality.judge_documents(docs).where("kept")
    return _like(docs, judged.withColumn("text", F.col("cleaned")))


def drop_site_boilerplate(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop lines that many sites share."""
    return _like(docs, lines.remove_spread_lines(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return similar.keep_one_per_group(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop passages that stand in more than one place, and documents with nothing else."""
    cut = passages.remove_repeated_passages(docs)
    return _like(docs, cut.where("n_removed < n_words"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 1024."""
    return packing.pack_documents(docs, vocabulary(os.environ["TOKENIZER_DIR"]), keep_ids=True)


STAGES = [
    ("quality rules", clean_lines),
    ("line dedup", drop_site_boilerplate),
    ("n-gram jaccard join", drop_near_duplicates),
    ("substring dedup", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the whole table, each written before the next one reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
