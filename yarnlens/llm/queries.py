"""Each corpus operator applied to a folder of tables, with the settings meant for production.

Every function takes a session and a folder that holds ``documents.parquet`` (and
``labels.parquet`` where a model is trained), reads whole tables and whole texts,
and returns one result row per document unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yarnlens.llm import bpe, exact_dedup, near_duplicates, packing, personal_data, quality, suffix_dedup, toxicity, transducer

#: The byte-level vocabulary in the folder that the environment variable TOKENIZER_DIR names.
VOCABULARY = "byte_bpe_50k.json"
#: The ranks of the vocabulary for many languages, in the same folder.
RANKS = "byte_bpe_multi_50k.tiktoken"


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth keeping after line-first cleaning, with the counts behind it."""
    return quality.line_first_quality(_documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document; a fifth of the ids is held out of the training for evaluation."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = toxicity.train(docs, spark.read.parquet(f"{folder}/labels.parquet"), usable=~held_out)
    scored = toxicity.score_documents(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and of the text they decode to."""
    encoded = bpe.encode_documents(_documents(spark, folder), tokenizer_path())
    return bpe.decode_documents(encoded, tokenizer_path()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def ranked_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids in the vocabulary for many languages, and of the text they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    encoded = transducer.encode_with_ranks(_documents(spark, folder), ranks)
    spelled = F.array_join(F.col("ids").cast("array<string>"), ",")
    return transducer.decode_with_ranks(encoded, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.encode(spelled, "UTF-8"), 256).alias("ids_sha256"), F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training windows of 1024 tokens, one row per piece."""
    return packing.pack_documents(_documents(spark, folder), tokenizer_path()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree by 85 percent or more."""
    return near_duplicates.near_duplicate_groups(_documents(spark, folder), words=3, percent=85)


def exact_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of each group with the same text up to white space."""
    found = exact_dedup.exact_duplicates(spark, f"{folder}/documents.parquet")
    return found.withColumnRenamed("digest", "text_sha256")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document names personal data, and how many items of each known kind."""
    found = personal_data.with_spans(_documents(spark, folder).select("doc_id", "text"))
    count = lambda i: F.size(F.filter("known", lambda x: x["kind"] == i)).cast("long")
    return found.select(
        F.col("row.doc_id").alias("doc_id"), *(count(i).alias(f"n_{kind}") for i, kind in enumerate(personal_data.FORMATS)),
        F.sha2(personal_data.spelled(F.col("known")), 256).alias("base_sha256"),
        personal_data.spelled(F.array_sort(F.concat("known", "learned"))).alias("spans"))


def passages_deduplicated(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats an earlier one, in strings of 50 bytes or more, and a digest of the rest."""
    found = suffix_dedup.remove_repeated_passages(_documents(spark, folder))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
