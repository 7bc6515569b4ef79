"""From raw documents to packed training sequences, stage by stage.

Toxic documents go, then lines that many sites share, near-duplicates but one,
and documents with passages of the test set; the rest is packed.  Each stage is
written as Parquet to the folder that all executors share and read again, so a
lost executor never costs an earlier stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.common import read_corpus, store
from ledgerlake.llm.decontaminate import remove_test_passages
from ledgerlake.llm.line_dedup import remove_widespread_lines
from ledgerlake.llm.near_duplicates import near_duplicates
from ledgerlake.llm.packing import pack_documents
from ledgerlake.llm.toxicity import score_toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    toxic = score_toxicity(docs, read_corpus(spark, folder, "labels")).where("predicted = 1")
    return docs.join(toxic.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    cleaned = remove_widespread_lines(docs)
    n_chars = F.when(F.col("n_lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long")
    return cleaned.withColumn("n_chars", n_chars).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    copies = near_duplicates(docs, percent=80).where("not kept")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_test_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return remove_test_passages(docs, read_corpus(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("test passages", drop_test_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``."""
    docs = read_corpus(spark, folder)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
