"""Ready-to-run corpus jobs over a folder of stored tables.

Each takes a SparkSession and the folder that holds documents, pages and benchmark (one
``<name>.parquet`` each), applies one operator to the whole table, and returns one row for each of
its rows with figures and digests by which results can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagestar.llm import bpe, decontamination, language, language_model, lines, manifest, mixing, near_duplicates, pseudonyms, quality
from vintagestar.llm import sentence_spans, warc, whitening
from vintagestar.llm.tables import saved
from vintagestar.sources.tables import read_table


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the words that lie in benchmark passages and the items these come from."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, folder, "benchmark"))
    ids = F.array_sort(F.col("found.items").cast("array<string>"))
    n_hit = F.size("found.words").cast("bigint")
    return found.select(
        "doc_id",
        F.col("found.n_words").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(ids).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the group of near duplicates it belongs to."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, digests of its token ids and of the text that these decode to."""
    encoder = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    tokens = bpe.add_tokens_and_text(docs, encoder)
    return tokens.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its quality counts and whether the rules keep it."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang", "source")
    measured = saved(quality.measure(docs).drop("text"), "quality")
    judged = quality.judge(measured, saved(quality.thresholds(measured), "thresholds"))
    counts = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    return judged.select("doc_id", *[F.col(f"quality.{c}").alias(c) for c in counts], "kept", "broken")


def pseudonymised_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its text with private values replaced, under a key made for the example."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymise(docs, key="example key")


def documents_without_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its text without passages that an earlier document has."""
    return sentence_spans.drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its text without lines that repeat an earlier one, exactly or nearly."""
    return lines.drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Per page, its record as read back from the archives that all pages were written to."""
    pages = read_table(spark, folder, "pages")
    index = warc.write_archives(pages, warc.archive_folder(pages))
    return warc.read_archives(index).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def languages_of_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document and per page, its language. Documents have no markup or address; their source
    stands for the host."""
    docs = read_table(spark, folder, "documents")
    pages = language.page_evidence(read_table(spark, folder, "pages"))
    none = F.lit(None).cast("string").alias("declared")
    texts = docs.select("doc_id", "text", none, F.col("source").alias("host")).unionByName(
        pages.select("page_id", "text", "declared", "host"), allowMissingColumns=True
    )
    found = language.identify(texts, language.learn_languages(docs))
    return found.select("doc_id", "page_id", "lang", "probability", "text_lang", "declared")


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its log probability. A tenth of the documents is held out, another tunes."""
    fold = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10, F.lit(0))
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (fold == 0).alias("held_out"), (fold == 1).alias("tuning"))
    return language_model.score_texts(docs)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words a mix of the sources takes that is as large as all of them."""
    mixed = mixing.mix_sources(read_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Per vector and component, the whitened coordinate; vectors are first put on a grid of whole numbers."""
    vectors = whitening.usable_vectors(read_table(spark, folder, "embeddings").select("vec_id", "embedding"))
    on_grid = F.transform("embedding", lambda c: F.floor(c * 1024) + 100_000)
    found = whitening.whiten(vectors.select("vec_id", on_grid.alias("x")))
    each = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "found")
    return found.select("vec_id", "n", "deviation", "identity_error", each).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        "deviation",
        "found.whitened",
        "found.explained",
        "identity_error",
    )


def proven_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its leaf in the manifest of the table and digests of its proof.

    A fifth of the documents is then lower-cased, which their proofs must bring to light.
    """
    docs = read_table(spark, folder, "documents")

    def leaf(text: Column) -> Column:
        return manifest.row_digest(F.col("doc_id"), F.col("source"), F.col("lang"), F.col("n_chars"), text)

    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, leaf(F.translate("text", upper, upper.lower())))
    leaves = docs.select("doc_id", "source", leaf(F.col("text")).alias("leaf"), changed.alias("changed"))
    proven = manifest.dataset_manifest(leaves)
    folded = proven.withColumn("folded_root", manifest.root_from(F.coalesce("changed", "leaf"), F.col("witness")))
    return folded.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        manifest.proof_digest(F.col("witness")).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
