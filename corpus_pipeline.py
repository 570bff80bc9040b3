"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and returns a frame that is written as Parquet and read again as
the next one's ``docs``. All but the last keep the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrend.llm import line_dedup, packing, queries, secret_scan, simhash
from snaptrend.llm.common import corpus, stored
from snaptrend.operators.joins import broadcast_if_small
from snaptrend.session import run_folder

# Share of a document's lines in one other document from which on it counts as a copy, and none of its lines stays.
COPIED = 0.8


def good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier doesn't reject."""
    scored = queries.quality_scores_of(docs, corpus(spark, tables_dir, "labels"))
    poor = stored(scored.where("predicted = 0").select("doc_id"), "poor-documents")
    return docs.join(broadcast_if_small(poor), "doc_id", "left_anti").select(*docs.columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that stand earlier in the corpus; copies and near copies end up with an empty text."""
    found = line_dedup.without_repeated_lines(docs, copied=COPIED)
    n_chars = F.when(F.col("removed_lines") > 0, F.char_length("text")).otherwise(F.col("n_chars"))
    return found.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return simhash.keep_one_each(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with every secret replaced by its kind."""
    found = secret_scan.scan(docs, run_folder(spark, "secret-ledger"))
    leaking = stored(found.where(F.size("secrets") > 0).select("doc_id", F.lit(True).alias("_leaks")).distinct(), "leaking-documents")
    text = F.when(F.col("_leaks"), secret_scan.redacted(F.col("text"))).otherwise(F.col("text"))
    changed = docs.join(broadcast_if_small(leaking), "doc_id", "left").withColumn("text", text)
    n_chars = F.when(F.col("_leaks"), F.char_length("text")).otherwise(F.col("n_chars"))
    return changed.withColumn("n_chars", n_chars.cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 4096."""
    return packing.pack(packing.token_pieces(docs, queries.tokenizer_file("word_bpe_49k.json")))


STAGES = [
    ("good documents", good_documents),
    ("fresh lines", fresh_lines),
    ("distinct documents", distinct_documents),
    ("without secrets", without_secrets),
    ("training sequences", training_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = corpus(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
