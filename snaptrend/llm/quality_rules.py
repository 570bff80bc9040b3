"""Quality rules: fixed limits on a text's make-up, then its likeness to a trusted corpus.

Words and pairs of neighbouring words are hashed into a fixed number of buckets. Their shares in trusted
documents and in the whole corpus give each bucket a log-likelihood ratio; a document's mean over its
n-grams is compared with one threshold, so equal documents always get equal verdicts. Everything runs as
Spark expressions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrend.operators.joins import broadcast_if_small

BUCKETS = 65_536
# Weight of the whole corpus's shares in the trusted ones, in n-grams per bucket: with few trusted
# documents, ratios stay near zero instead of following chance.
SMOOTHING = 5
# Least mean log-likelihood ratio per n-gram, in nats, of a document that is kept.
LEAST_RATIO = -0.1
LEAST_WORDS = 50
MOST_REPEATED_PERCENT = 50
SYMBOLS = "#*$%&|<>"
SPACES = r"[\x20\x09-\x0D]+"


def text_words(text: Column) -> Column:
    return F.filter(F.split(text, SPACES), lambda word: word != "")


def hashed_ngrams(words: str) -> Column:
    """Buckets of all words and of all pairs of neighbours; the last word's missing pair is null."""
    single = F.transform(words, lambda word: F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int"))
    pairs = F.transform(words, lambda word, i: F.when(
        i + 1 < F.size(words), F.pmod(F.xxhash64(word, F.get(words, i + 1)), F.lit(BUCKETS)).cast("int")))
    return F.concat(single, pairs)


def log_ratios(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               smoothing: float = SMOOTHING) -> list[float]:
    """Each bucket's log-likelihood ratio between the documents named in ``trusted`` and all of ``docs``.

    Without trusted documents all ratios are 0.
    """
    ids = broadcast_if_small(trusted.select(F.col(id_column).alias("_id")).where("_id is not null").distinct())
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    words = texts.join(ids, texts["id"] == ids["_id"], "left").select(
        F.col("_id").isNotNull().cast("int").alias("trusted"), text_words(F.col("text")).alias("words"))
    counts = (
        words.select("trusted", F.explode(hashed_ngrams("words")).alias("bucket"))
        .where("bucket is not null")
        .groupBy("bucket")
        .agg(F.count("*").alias("n"), F.sum("trusted").alias("trusted"))
        .collect()  # BUCKETS rows at most
    )
    every, good = [1] * BUCKETS, [0] * BUCKETS
    for row in counts:
        every[row["bucket"]] += row["n"]
        good[row["bucket"]] = row["trusted"]
    total, chosen = sum(every), sum(good)
    if not chosen:
        return [0.0] * BUCKETS
    extra = smoothing * BUCKETS
    return [math.log((g + extra * n / total) / (chosen + extra) / (n / total)) for n, g in zip(every, good)]


def _removed(text: str, characters: str) -> Column:
    """Number of the given characters in a text column."""
    return sum((F.length(text) - F.length(F.replace(text, F.lit(c), F.lit(""))) for c in characters), F.lit(0))


def repeated_words(windows: str) -> Column:
    """Words covered by three-word windows that occur more than once, from the windows' hashes in order.

    Hashes are sorted with their positions, which brings equal windows together.
    """
    placed = F.transform(windows, lambda h, i: F.struct(h.alias("hash"), i.alias("place")))
    places = F.transform(F.sort_array(placed), lambda x: x["place"])
    # transforming an array of one array binds it to a name, so that it is made once

    def again(at):
        def same(x, i):
            return F.get(windows, x).eqNullSafe(F.get(windows, F.get(at, i)))

        return F.filter(at, lambda x, i: same(x, i + 1) | same(x, i - 1))

    def covered(at):
        return F.aggregate(F.transform(at, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - x, F.lit(3)))),
                           F.lit(0), lambda total, n: total + n)

    found = F.transform(F.array(places), lambda at: F.sort_array(again(at)))
    return F.get(F.transform(found, covered), F.lit(0))


def judge(docs: DataFrame, ratios: list[float], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every row's measures and verdict.

    Columns: id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, base_failed, ratio (mean
    log-likelihood ratio, 0 without words) and kept. Null and empty texts have no words and fail; repeated
    rows are judged each.
    """
    weights = F.split(F.lit(",".join(f"{r:.6f}" for r in ratios)), ",").cast("array<double>")
    split = docs.select(
        F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("text")).withColumn("words", text_words(F.col("text")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    window = F.transform(
        F.slice("words", 1, F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
    measured = split.select(
        id_column,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        _removed("text", SYMBOLS).cast("long").alias("n_symbols"),
        F.get(F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))), F.lit(0)).cast("long").alias("n_dup_lines"),
        window.alias("windows"),
        F.aggregate(hashed_ngrams("words"), F.lit(0.0), lambda total, b: total + F.coalesce(F.get(weights, b), F.lit(0.0))).alias("total"),
    )
    repeats = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), repeated_words("windows")).otherwise(0)
    return (
        measured.withColumn("n_repeat_words", repeats.cast("long"))
        .withColumn("base_failed", (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words")))
        .withColumn("ratio", F.coalesce(F.expr("total / nullif(greatest(2 * n_words - 1, 0), 0)"), F.lit(0.0)))
        .select(id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "ratio",
                (~F.col("base_failed") & (F.col("ratio") >= LEAST_RATIO)).alias("kept"))
    )
