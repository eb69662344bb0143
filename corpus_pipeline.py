"""Turn raw documents into packed training sequences.

The stages drop toxic documents, lines that occur before, and near-duplicate
documents, mask personal data, and pack what is left.  Each stage reads the table that the
one before wrote, so a lost executor or a rerun costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yarnlens.llm import line_dedup, near_duplicates, packing, personal_data, toxicity
from yarnlens.llm.joins import split_by_key
from yarnlens.llm.queries import tokenizer_path
from yarnlens.session import fresh_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a model trained on the folder's labels does not call toxic."""
    return toxicity.drop_toxic(docs, toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the lines that an earlier document or line has, exactly or nearly."""
    return line_dedup.drop_repeated_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    groups = near_duplicates.near_duplicate_groups(docs, words=5, percent=80)
    gone = groups.where(~F.col("kept")).select("doc_id").checkpoint()
    touched, whole = split_by_key(docs, gone, "doc_id")
    return touched.join(gone, "doc_id", "left_anti").select(docs.columns).unionAll(whole)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with mail addresses, numbers and other identifiers replaced by their kind."""
    return personal_data.mask_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of all documents in sequences of 1024 tokens, one row per piece."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", drop_toxic),
    ("repeated lines", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written as Parquet and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
