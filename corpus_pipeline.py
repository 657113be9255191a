"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents that
the step before it kept and the folder of the tables; each but the last returns
documents with their columns unchanged.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dialmart.llm import jobs, minhash, packing, quality_classifier, repetition, text_dedup
from dialmart.session import materialize
from dialmart.sources.tables import read_table

#: Repeated passages of at least this many words are cut.
PASSAGE_WORDS = 51
#: Repeats are searched from this length on, which so many short words exceed.
PASSAGE_BYTES = 150


def keep(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: str) -> DataFrame:
    """The documents for which the columns that ``judge`` adds meet a condition.  Other
    columns stand aside meanwhile, whatever their names."""
    others = F.struct(*(f"`{c}`" for c in docs.columns if c != "text"))
    judged = judge(docs.select(others.alias("__document"), "text")).where(condition)
    return judged.select(*("text" if c == "text" else F.col(f"__document.`{c}`") for c in docs.columns))


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that are too short or repeat themselves."""
    return keep(docs, repetition.judge_repetition, "kept")


def quality_model(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that a model of the labelled ones takes for low quality."""
    labels = read_table(spark, tables_dir, "labels").where(~jobs.held_out())
    weights = quality_classifier.fit(docs, labels)
    return keep(docs, lambda rows: quality_classifier.score_quality(rows, weights), f"score >= {jobs.LEAST_QUALITY}")


def near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return minhash.one_of_each(docs)


def repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cuts long repeated strings from all documents but the first that has them."""
    cut = text_dedup.without_repeats(docs, window_bytes=PASSAGE_BYTES, least_words=PASSAGE_WORDS)
    return cut.withColumn("n_chars", F.length("text").cast("long"))


def packed_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encodes the documents and packs them, with their token ids, into training sequences."""
    packed = packing.pack_documents(docs, jobs.tokenizer_path(jobs.WORD_TOKENIZER), jobs.END_ID)
    return packed.withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality rules", quality_rules),
    ("quality classifier", quality_model),
    ("near duplicates", near_duplicates),
    ("repeated text", repeated_text),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is stored."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
