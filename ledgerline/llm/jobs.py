"""The text operators over the tables of a landing folder, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (collocations, filter_audit, mixing, packing, phrases, pii, quality_rules, repeated_passages,
                            simhash, token_counts, toxicity, url_filter, warc)
from ledgerline.llm.common import table
from ledgerline.llm.url_filter import UrlRule

# Tokenizer file in the folder that the environment variable TOKENIZER_DIR names, and its use.
TOKENIZER = "word_bpe_49k.json"
END_TOKEN = 1
SEQUENCE_TOKENS = 4096
LONG_DOCUMENT_TOKENS = 2048
# Weights of the sources in alphabetical order, repeating.
SOURCE_WEIGHTS = [3, 1, 2]
# Time stamp of archive records; fixed, so that a rerun writes the same archives.
ARCHIVE_DATE = "2024-01-01T00:00:00Z"
URL_RULES = [UrlRule("allow", "org", "/"), UrlRule("block", "example.org", "/es/"), UrlRule("block", "example.org", "/en/1"),
             UrlRule("allow", "com", "/fr/"), UrlRule("block", "com", "/de/")]


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicate_groups(table(spark, root, "documents"))


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the length limit."""
    return token_counts.count_tokens(table(spark, root, "documents"), tokenizer_path(), LONG_DOCUMENT_TOKENS)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where every document lies in sequences of a fixed number of tokens."""
    return packing.pack_documents(table(spark, root, "documents"), tokenizer_path(), END_TOKEN, SEQUENCE_TOKENS)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document the mix of sources takes."""
    return mixing.mix_sources(table(spark, root, "documents"), SOURCE_WEIGHTS).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document, and whether it is good enough to train on."""
    return quality_rules.judge(table(spark, root, "documents"))


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Where every document holds personal data."""
    return pii.find_personal_data(table(spark, root, "documents"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely every document is toxic."""
    return toxicity.score_toxicity(table(spark, root, "documents"), table(spark, root, "labels"))


def phrase_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Phrase fingerprint of every document, held against an edited text and the next document."""
    return phrases.compare_with_next(table(spark, root, "documents"))


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Which pages the archives hold in full and which refer to another page."""
    return warc.archived_pages(table(spark, root, "pages"), ARCHIVE_DATE)


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    return url_filter.judge_urls(table(spark, root, "pages"), URL_RULES, url_filter.example_urls(spark))


def word_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The phrases of each language whose words stand together more often than chance."""
    return collocations.collocations(table(spark, root, "documents"))


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each text filter removes, in every order of the filters."""
    return filter_audit.audit_filters(table(spark, root, "documents"), table(spark, root, "labels"))


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document is left without the passages that an earlier one holds."""
    return repeated_passages.drop_repeated_passages(table(spark, root, "documents"))
