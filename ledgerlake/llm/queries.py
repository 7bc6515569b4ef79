"""One function per corpus job, each ``(spark, tables_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_corpus
from ledgerlake.llm.decontaminate import find_test_passages
from ledgerlake.llm.language import identify_languages
from ledgerlake.llm.line_dedup import remove_widespread_lines
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.phrases import mine_phrases
from ledgerlake.llm.quality import judge_quality
from ledgerlake.llm.repeats import remove_repeats
from ledgerlake.llm.search import search_items
from ledgerlake.llm.secret_scan import secret_digest
from ledgerlake.llm.tokens import count_tokens
from ledgerlake.llm.toxicity import score_toxicity


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in training sequences of 1024 tokens."""
    return pack_documents(read_corpus(spark, folder))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under a lower-casing word vocabulary."""
    return count_tokens(read_corpus(spark, folder), f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic."""
    return score_toxicity(read_corpus(spark, folder), read_corpus(spark, folder, "labels"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it is kept."""
    return judge_quality(read_corpus(spark, folder), read_corpus(spark, folder, "labels"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds passwords, keys and other secrets."""
    return secret_digest(read_corpus(spark, folder))


def lines_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that many sites share."""
    return remove_widespread_lines(read_corpus(spark, folder))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates of every document, and the one to keep."""
    return near_duplicates(read_corpus(spark, folder))


def leaked_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the test set, with the item and score."""
    return find_test_passages(read_corpus(spark, folder), read_corpus(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What repeated passages of 200 bytes or more take from every document."""
    return remove_repeats(read_corpus(spark, folder)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language that hold together best."""
    return mine_phrases(read_corpus(spark, folder))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(read_corpus(spark, folder))


def documents_for_test_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each test item best."""
    return search_items(read_corpus(spark, folder), read_corpus(spark, folder, "benchmark"))
