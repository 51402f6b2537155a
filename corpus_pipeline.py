"""From raw documents to training tokens, in five stages.

Every stage takes the session, the documents that the stage before it kept,
and the folder of tables; all but the last return documents with the columns
they came with.  :func:`run` writes each stage's result to the cluster's shared
folder and reads it back, so a failure never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parline.llm import bpe, language, mixing, quality, simhash
from parline.llm.jobs import MAX_BITS, SHINGLE
from parline.llm.storage import materialise, read_table


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; ``lang`` holds the recognised one from here on."""
    return language.keep_identified(docs, language.learn_profiles(docs))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out failing lines, and drop documents that lose too much or are too short or repetitive."""
    return quality.keep_clean(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return simhash.keep_representatives(docs, SHINGLE, MAX_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draw documents so that sources, languages and topics meet their target shares."""
    return mixing.sample_mix(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id, n_tokens, ids`` and the digest of the decoded text of every document."""
    return bpe.training_tokens(docs, bpe.default_ranks())


STAGES = [
    ("language", identify_language),
    ("quality", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir), name)
    return docs
