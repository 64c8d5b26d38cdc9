"""The text operators over stored tables; ``folder`` holds ``<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachlens.llm import (bpe, decontamination, divergence, licenses, lines, quality, repeats, resampling, secrets,
                           simhash, token_counts, toxicity, warc)
from reachlens.llm.session import shared_folder


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold parts of benchmark items."""
    return decontamination.contaminated(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from those labelled toxic."""
    return toxicity.score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.quality_verdicts(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written as compressed WARC archives and read back."""
    archive = warc.new_folder(shared_folder(spark))
    warc.write_archives(_table(spark, folder, "pages"), archive)
    return warc.read_archives(spark, archive).drop("payload")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    return bpe.encode_documents(_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that occur earlier."""
    return repeats.remove_repeats(_table(spark, folder, "documents")).drop("kept_text")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that repeat or nearly repeat earlier ones."""
    return lines.dedup_lines(_table(spark, folder, "documents")).select("doc_id", "n_lines", "n_removed", "text")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document mentions."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle=3, max_bits=3)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document."""
    return token_counts.count_tokens(_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"))


def source_vocabularies(spark: SparkSession, folder: str) -> DataFrame:
    """How far each source's vocabulary is from those of other sources, and by which terms."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark texts."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def exposed_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document. A source owns its texts; those of one language are a repository."""
    return secrets.scan_secrets(_table(spark, folder, "documents"), "source", F.concat_ws("/", "source", "lang"))
