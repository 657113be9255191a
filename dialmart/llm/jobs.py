"""Runnable corpus jobs: each takes the session and the folder of the tables."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.llm import minhash, packing, passage_dedup, piece_encoding, projection_forest, quality_classifier, repetition, text_dedup, token_files, toxicity, warc
from dialmart.session import scratch_dir
from dialmart.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
END_ID = 2
#: A text scored below this is taken for one of low quality.
LEAST_QUALITY = 0.3
#: A text scored this or more is taken for toxic.
LEAST_TOXICITY = 0.5


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents").select("doc_id", "text")


def token_file_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each document lies in the token stream that is written to files:
    position, length and checksum of its ids, as read back from the files."""
    files = token_files.write_token_files(
        documents(spark, tables_dir), scratch_dir(spark, "tokens"), tokenizer_path(WORD_TOKENIZER), END_ID)
    return token_files.read_token_files(files).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    packed = packing.plan_packing(documents(spark, tables_dir), tokenizer_path(WORD_TOKENIZER), END_ID)
    return packed.select(F.col("id").alias("doc_id"), "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


def piece_encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text they decode to."""
    encoded = piece_encoding.encode_pieces(documents(spark, tables_dir), tokenizer_path(PIECE_MODEL))
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document repeats itself, and whether it may stay."""
    return repetition.judge_repetition(documents(spark, tables_dir)).drop("text")


def held_out() -> Column:
    """One document in five is kept out of training, by its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def train_quality_model(spark: SparkSession, tables_dir: str) -> np.ndarray:
    """Weights learned from the labelled documents that are not held out."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return quality_classifier.fit(documents(spark, tables_dir), labels)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score and the class it gives."""
    scored = quality_classifier.score_quality(documents(spark, tables_dir), train_quality_model(spark, tables_dir))
    return scored.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= LEAST_QUALITY).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is toxic, and the class that this gives."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    docs = documents(spark, tables_dir)
    return toxicity.score_toxicity(docs, toxicity.fit(docs, labels)).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= LEAST_TOXICITY).cast("int").alias("predicted"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the web archive made of the pages holds for each, read back from it."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "html")
    index = warc.archive_pages(pages, scratch_dir(spark, "web-archive"))
    return warc.read_archives(index).select(
        F.col("id").alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        "record_type", "refers_to")


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near duplicates; the smallest id of it is kept."""
    return minhash.near_duplicates(documents(spark, tables_dir), least_percent=85).select(
        F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))


def linked_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each embedding's links to similar ones and its group; the smallest id of a
    group is kept."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return projection_forest.linked_vectors(vectors).select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"),
        F.coalesce(F.col("id") == F.col("component"), F.lit(True)).alias("kept"))


def documents_without_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the passages that stand earlier."""
    return passage_dedup.remove_passages(documents(spark, tables_dir)).select(
        F.col("id").alias("doc_id"), "n_words", "n_removed",
        F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without the byte strings that repeat."""
    return text_dedup.remove_repeats(documents(spark, tables_dir)).select(
        F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
