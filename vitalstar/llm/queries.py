"""Ready-to-run jobs over a data folder's ``documents`` and ``embeddings`` tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalstar.llm import (
    bpe, fill_in_middle, license_scan, line_dedup, ngram_scores, packing, personal_data, quality_rules, secret_scan,
    simhash, source_mix, vector_dedup, whitening,
)
from vitalstar.llm.common import documents
from vitalstar.sources.tables import read_table


def tokenizer_definition(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the lower-casing one in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measures, rule votes and the verdict on every document."""
    return quality_rules.quality(documents(spark, folder))


def personal_data_found(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, and the terms around it that reveal it."""
    return personal_data.personal_data_digests(documents(spark, folder))


def documents_without_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document loses because ten or more documents hold them."""
    return line_dedup.line_dedup_digests(documents(spark, folder))


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model score of every document under the whole corpus's counts."""
    return ngram_scores.log_likelihood(documents(spark, folder))


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, plain or encoded."""
    return secret_scan.secret_digests(documents(spark, folder))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint, in hexadecimal digits, and its group of near-duplicates."""
    found = simhash.near_duplicates(documents(spark, folder))
    return found.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's links to others of nearly the same direction, and its group."""
    return vector_dedup.near_duplicate_vectors(read_table(spark, folder, "embeddings"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document a mix of the sources by weight takes."""
    return source_mix.mixed_sizes(documents(spark, folder))


def licenses_found(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.license_labels(documents(spark, folder))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded back."""
    return bpe.encoding_digests(documents(spark, folder), tokenizer_definition())


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The pieces of every document's tokens that fill training sequences of equal length."""
    return packing.packing_digests(documents(spark, folder), tokenizer_definition())


def fill_in_middle_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How every document is rearranged for fill-in-the-middle training."""
    return fill_in_middle.fill_in_middle_digests(documents(spark, folder))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every vector's leading principal components, scaled to unit variance."""
    return whitening.whitened_components(read_table(spark, folder, "embeddings"))
