"""Corpus jobs: every operator applied to the tables of a folder.

Each takes ``(spark, root)``, where ``root`` holds ``documents.parquet``,
``pages.parquet`` and so on, and returns the whole result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parline.llm import bpe, chat, embeddings, html_text, language, licenses, mixing, quality, simhash, token_files, word_tokens
from parline.llm.storage import read_table

SHINGLE = 3  # words in a SimHash shingle
MAX_BITS = 2  # fingerprint bits in which near-duplicates may differ
MIN_COSINE = 0.9  # of near-duplicate embeddings
END_OF_DOCUMENT = 2  # token id after every document in the token files


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Calibrated sampling probability of every document, so that sources, languages and topics meet their target shares."""
    return mixing.mix(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Length, symbol and repetition counts of every document, and whether it is fit for training."""
    return quality.measure_quality(read_table(spark, root, "documents"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to byte-level BPE tokens and decoded again, as digests."""
    return bpe.token_digests(read_table(spark, root, "documents"), bpe.default_ranks())


def word_token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Every document encoded to word-level BPE tokens, each distinct word once, and decoded again, as digests."""
    return word_tokens.word_token_digests(read_table(spark, root, "documents"), word_tokens.default_vocabulary())


def near_duplicate_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Number of near-duplicates of every embedding, and the group it belongs to."""
    return embeddings.near_duplicate_vectors(read_table(spark, root, "embeddings"), MIN_COSINE)


def tokens_on_disk(spark: SparkSession, root: str) -> DataFrame:
    """Position and checksum of every document's tokens, as read back from packed token files."""
    return token_files.file_digests(read_table(spark, root, "documents"), token_files.default_vocabulary(), END_OF_DOCUMENT)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.extract_pages(read_table(spark, root, "pages"))


def chat_perspectives(spark: SparkSession, root: str) -> DataFrame:
    """Every conversation as chat training text from each participant's side."""
    return chat.rotate_perspectives(read_table(spark, root, "conversations"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licences that every document grants or quotes."""
    return licenses.scan_licences(read_table(spark, root, "documents"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out of the training."""
    docs = read_table(spark, root, "documents")
    profiles = language.learn_profiles(docs.filter(~language.held_out(F.col("doc_id"))))
    return language.identify_languages(docs, profiles)


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), SHINGLE, MAX_BITS)
