"""From raw documents to token ids: five stages, each a table that the next one reads.

``run(spark, folder)`` applies all stages to the documents table of a folder. Every stage is a
function of (spark, docs, folder); its result is written as Parquet and read back before the next
stage. All but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagestar.llm import bpe, decontamination, lines, near_duplicates, quality
from vintagestar.llm.tables import saved
from vintagestar.sources.tables import read_table


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejects documents that break the quality rules for their language and source."""
    return quality.drop_low_quality(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Removes lines that repeat across documents, and documents of which nothing else is left."""
    cut = lines.drop_repeated_lines(docs)
    left = (F.col("n_lines_removed") == 0) | F.col("text").rlike(r"\S")
    n_chars = F.when(F.col("n_lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType)
    return cut.where(left).withColumn("n_chars", n_chars).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of every group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents in which a passage of a benchmark item occurs."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds the token ids that a model is trained on, and the text that they decode to."""
    encoder = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.add_tokens_and_text(docs, encoder)


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_repeated_lines),
    ("near-duplicate removal", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("BPE encoding and decoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
