"""Each operator applied to the tables of a corpus folder.

Every function takes the session and the folder that holds the tables as
``<name>.parquet`` and returns a DataFrame over the whole table. Tokenizer
files come from ``tokenizer_dir``, by default the folder that the environment
variable ``TOKENIZER_DIR`` names on the machine that starts the query.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.llm import language, leaks, licences, mixing, near_copies, personal_data, repeats, token_counts, token_files, toxicity, vectors
from tillwise.sources.workspace import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_text(name: str, tokenizer_dir: str | None = None) -> str:
    """Content of a tokenizer file; a few megabytes, sent to executors with the task."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Size in bytes and tokens of every document, and whether it exceeds 1,024 tokens."""
    return token_counts.count_tokens(read_table(spark, folder, "documents"), tokenizer_text("byte_bpe_50k.json", tokenizer_dir))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold most of a benchmark item, with the share they cover."""
    return leaks.leaked_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score and decision for every document."""
    return toxicity.score_toxicity(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document."""
    return language.identify_languages(read_table(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Documents replicated so that small sources gain weight, in a random order."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data.find_personal_data(read_table(spark, folder, "documents"))


def token_file_index(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the corpus's token ids to files in the work folder; place and checksum of each document as read back."""
    return stored_tokens(read_table(spark, folder, "documents"), tokenizer_dir)


def stored_tokens(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of documents written to fresh token files."""
    spark = documents.sparkSession
    target = run_folder(spark, "token-files")
    token_files.write_token_files(documents, target, tokenizer_text("word_bpe_49k.json", tokenizer_dir))
    return token_files.read_token_files(spark, target).drop("ids")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document loses because an earlier document has the same passage, and a digest of the rest."""
    kept = repeats.remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and groups of every embedding."""
    return vectors.link_vectors(read_table(spark, folder, "embeddings"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy class of every document."""
    return near_copies.find_near_copies(read_table(spark, folder, "documents"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document names or quotes."""
    found = licences.find_licences(read_table(spark, folder, "documents"))
    renamed = {"n_named": "n_base", "named_licences": "base_labels", "licences": "labels"}
    return found.withColumnsRenamed(renamed)
