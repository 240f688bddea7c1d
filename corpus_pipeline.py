"""Prepares the ``documents`` table for training: from raw texts to a weighted, tokenised mix.

``run`` applies the stages in order.  Each takes the documents that the one
before has kept, written to the shared work area in between, so a lost executor
costs at most a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitalstar.llm import bpe, line_dedup, quality_rules, simhash, source_mix
from vitalstar.llm.common import documents, staged
from vitalstar.llm.queries import tokenizer_definition


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines that ten or more documents hold, except where each stands first."""
    return line_dedup.drop_shared_lines(docs, keep_first=True)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat and leave out documents so that the sources come near their weights."""
    return source_mix.mix_sources(docs)


def tokenise(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document in the mix."""
    return bpe.encode_documents(docs, tokenizer_definition()).select("doc_id", "source", "ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the data folder's ``documents``: ``doc_id``, ``source`` and token ``ids``."""
    docs = documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
