"""Corpus jobs over a folder of tables: one function of (spark, tables_dir) for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snaptrend.llm import (
    collocations,
    license_scan,
    line_dedup,
    packing,
    quality_classifier,
    quality_rules,
    secret_scan,
    sentencepieces,
    simhash,
    token_counts,
    vector_search,
    warc,
)
from snaptrend.llm.common import corpus, stored
from snaptrend.session import run_folder

# Documents below this score are taken as poor.
LEAST_SCORE = 0.3


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document stands in training sequences of 4096 tokens."""
    pieces = packing.token_pieces(corpus(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return packing.pack(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(corpus(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def sentencepiece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of every document with an end id, and the text that they decode to, as digests."""
    model = tokenizer_file("piece_bpe_32k.model")
    coded = sentencepieces.decode(sentencepieces.encode(corpus(spark, tables_dir, "documents"), model), model)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )


def line_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens that each line of every document takes within the whole document."""
    return token_counts.section_token_counts(corpus(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def document_secrets(spark: SparkSession, tables_dir: str, ledger_dir: str | None = None) -> DataFrame:
    """Secrets of every document: counts by kind, their places, and a digest of the places.

    With ``ledger_dir`` the ledger there lasts, and a later run scans only texts that it lacks.
    """
    found = secret_scan.scan(corpus(spark, tables_dir, "documents"), ledger_dir or run_folder(spark, "secret-ledger"))
    spans = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in secret_scan.RULES]
    return found.select("doc_id", *counts, F.sha2(spans.cast("binary"), 256).alias("base_sha256"), spans.alias("spans"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes every page to web archives and reads the archives back: what is stored of each page, and where."""
    archives = stored(warc.write_archives(corpus(spark, tables_dir, "pages"), run_folder(spark, "archives")), "archive-names")
    paths = archives.repartition(max(1, archives.count()), "path")
    return warc.read_archives(paths, with_payload=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from four fifths of the labelled ones."""
    return quality_scores_of(corpus(spark, tables_dir, "documents"), corpus(spark, tables_dir, "labels"))


def quality_scores_of(docs: DataFrame, labels: DataFrame) -> DataFrame:
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0).alias("held_out")
    measured = stored(quality_classifier.document_statistics(docs), "statistics")
    model = quality_classifier.fit(measured.join(labels.select("doc_id", "quality"), "doc_id").where(~held_out))
    scored = quality_classifier.with_score(measured, model)
    return scored.select("doc_id", held_out, "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule measures of every document and whether it is kept; documents labelled as good are the trusted ones."""
    docs = corpus(spark, tables_dir, "documents")
    trusted = corpus(spark, tables_dir, "labels").where("quality = 1")
    return quality_rules.judge(docs, quality_rules.log_ratios(docs, trusted))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every document without the lines that stand, equal or similar, earlier in the corpus."""
    found = line_dedup.without_repeated_lines(corpus(spark, tables_dir, "documents"))
    return found.select("doc_id", "text", "removed_lines")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one."""
    vectors = corpus(spark, tables_dir, "embeddings")
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices of every document: places of the known phrases, and the labels of all that is found."""
    found = license_scan.find_licenses(corpus(spark, tables_dir, "documents"))
    phrases = F.filter("spans", lambda s: s["phrase"])
    labels = lambda spans: F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")
    starts = F.transform(phrases, lambda s: s["start"])
    return found.select(
        "doc_id", "n_words", F.size(phrases).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(phrases).alias("base_labels"), labels(F.col("spans")).alias("labels"), "score")


def frequent_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most beyond chance."""
    return collocations.collocations(corpus(spark, tables_dir, "documents"))
