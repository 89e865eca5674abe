"""Corpus jobs over a folder of source tables: ``documents`` and ``embeddings``.

Each job takes a session and the folder, reads its whole table and returns a DataFrame.
Tokenizer files come from the folder named by TOKENIZER_DIR.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.llm import (embedding_duplicates, fingerprints, language, language_model, line_templates, mixing,
                        near_duplicates, packing, substring_index, token_alignment, token_files, transform_merge,
                        vector_codes)


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A Parquet table of the source folder."""
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    return language.predict_languages(read_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words a mix of 1.5 times the corpus takes of each document."""
    return mixing.mix_sources(read_table(spark, source_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their word shingles."""
    return near_duplicates.near_duplicates(read_table(spark, source_dir, "documents"))


def packed_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 ids."""
    return packing.packing_plan(read_table(spark, source_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of at least 0.9."""
    return embedding_duplicates.near_vectors(read_table(spark, source_dir, "embeddings"))


def documents_without_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    cleaned = substring_index.remove_repeated_passages(read_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def document_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are."""
    return fingerprints.compare_with_edits(read_table(spark, source_dir, "documents"))


def documents_without_recurring_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its text after boilerplate lines were dropped."""
    return line_templates.drop_recurring_lines(read_table(spark, source_dir, "documents"))


def documents_without_repeated_strings(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that occurred before."""
    cleaned = transform_merge.remove_repeated_strings(read_table(spark, source_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def document_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the corpus as token files and read each document's place back from them."""
    return token_files.token_offsets(read_table(spark, source_dir, "documents"))


def compressed_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Four-byte codes of all embeddings, with what the compression loses."""
    return vector_codes.compress_vectors(read_table(spark, source_dir, "embeddings"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely a language model trained on six sevenths of the documents finds each one."""
    return language_model.score_texts(read_table(spark, source_dir, "documents"))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    aligned = token_alignment.align_tokenizers(read_table(spark, source_dir, "documents"))
    return token_alignment.with_pair_counts(aligned.withColumn("groups_sha256", digest).drop("groups"))
