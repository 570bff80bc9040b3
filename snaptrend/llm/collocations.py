"""Phrases whose words stand together far more often than their parts would suggest.

Phrases are counted one length after the other, and a longer phrase only where both shorter ones inside it are
frequent. The counts of two lengths are then read as one sorted stream, once in the order of the phrases' first words
and once in that of their last words. There every phrase stands beside those that extend it, so that one pass
gives a phrase the counts of its left and right parts, and its part the count of the strongest extension.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snaptrend.llm.common import bits_of, stored
from snaptrend.llm.words import byte_table, split_words, text_runs
from snaptrend.operators.joins import broadcast_if_small

LEAST_COUNT = 10
LONGEST = 3
# Share (percent) of a phrase's occurrences inside one longer phrase from which on it is dropped for that one.
CONTAINED = 50
FIRST = 2000
UNKNOWN_LANGUAGE = "und"
# Parts in which the phrases of a language are ranked before they are ranked together.
SHARES = 64

# Tells frequent phrases by a bit for each hash value: 16 MB, however many phrases there are. Other phrases with the
# same value are counted too, which costs time but changes no count.
FILTER_BITS = 1 << 27
_STEP = 1_000_003

# Pieces of text end at sentence marks and line ends; phrases don't go beyond them.
_TABLE = bytearray(byte_table(b"\t"))
for _byte in b".,;:!?\n\x0b\x0c\r":
    _TABLE[_byte] = ord(".")
_TABLE = bytes(_TABLE)


def phrase_counts(docs: DataFrame, size: int, frequent: np.ndarray | None = None) -> DataFrame:
    """How often each phrase of ``size`` words occurs in ``docs`` (lang, text): lang, phrase, a.

    Only phrases all of whose shorter ones have their bit set in ``frequent`` are counted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(frequent)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in text_runs(batch, "text"):
                yield _count(run, size, shared.value)

    found = docs.select("lang", "text").mapInArrow(count, "lang string, phrase string, a long")
    return found.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))


def _count(run: pa.RecordBatch, size: int, frequent: np.ndarray | None) -> pa.RecordBatch:
    langs = run.column("lang").dictionary_encode()
    ids, words, per_text = split_words(run.column("text"), _TABLE, b".")
    lang = np.repeat(langs.indices.to_numpy(), per_text)
    text = np.repeat(np.arange(len(per_text)), per_text)
    good = ids != (words.index(b".") if b"." in words else -1)  # where a phrase may start
    if size > 1:
        codes = np.array([zlib.crc32(word) for word in words], dtype=np.int64)[ids] if words else np.zeros(0, np.int64)
        place = np.array([zlib.crc32(name.encode()) for name in langs.dictionary.to_pylist()], dtype=np.int64)[lang]
        same = text[1:] == text[:-1]
        for done in range(1, size):
            place = (place[:len(good)] * _STEP + codes[done - 1:]) % FILTER_BITS
            good &= (frequent[place >> 6] >> (place & 63) & 1).astype(bool)
            good = good[:-1] & good[1:] & same[:max(len(good) - 1, 0)]
    at = np.flatnonzero(good)
    key, first, counts = lang[at], np.arange(len(at)), np.zeros(len(at), np.int64)
    for i in range(size):
        _, first, key, counts = np.unique(
            key.astype(np.int64) * len(words) + ids[at + i], return_index=True, return_inverse=True, return_counts=True)
    at, known = at[first], pa.array(words, pa.binary()).cast(pa.string())
    phrase = pc.binary_join_element_wise(*[known.take(pa.array(ids[at + i])) for i in range(size)], " ")
    return pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(lang[at])), phrase, pa.array(counts, pa.int64())], ["lang", "phrase", "a"])


def frequent_bits(counts: DataFrame) -> np.ndarray:
    """The filter's bits of all phrases in ``counts``; at most ``FILTER_BITS`` / 64 rows come back for it."""
    crc = lambda text: F.crc32(text.cast("binary"))
    place = F.aggregate(F.split("phrase", " "), crc(F.col("lang")), lambda place, word: (place * _STEP + crc(word)) % FILTER_BITS)
    return bits_of(counts.select(place.alias("place")), FILTER_BITS)


def _beside_extensions(shorter: DataFrame, longer: DataFrame, part: Column, name: str) -> tuple[DataFrame, DataFrame]:
    """Both counts as one stream in the order of ``part``, the phrase that a longer one extends.

    Gives ``shorter`` with the count of its strongest extension, and ``longer`` with the count of its part and what
    that part had as ``name``. A part has at most as many extensions as there are frequent words.
    """
    held = F.struct("a", name)
    none = F.lit(None)
    stream = shorter.select(F.col("phrase").alias("part"), F.lit(False).alias("extends"), "*", held.alias("of_part")).unionByName(
        longer.select(part.alias("part"), F.lit(True).alias("extends"), "*", none.alias("of_part")), allowMissingColumns=True)
    beside = Window.partitionBy("lang", "part")
    read = stored(
        stream.repartitionByRange("lang", "part")
        .withColumn("extended", F.max(F.when(F.col("extends"), F.col("a"))).over(beside))
        .withColumn("of_part", F.max("of_part").over(beside)), "phrase-stream")
    return (read.where(~F.col("extends")).withColumn("inside", F.greatest("inside", "extended")).select(*shorter.columns),
            read.where("extends").select(*longer.columns, "of_part"))


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, longest: int = LONGEST, first: int = FIRST,
                 lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The ``first`` phrases of 2 to ``longest`` words of each language by score.

    Columns: lang, rank, phrase, a (its occurrences), l and r (those of its two parts), n (all words of the language)
    and score, 1,000,000 a² / (l r) rounded down, for the cut that gives the lowest one. Phrases with fewer than
    ``least_count`` occurrences are left out, and so are those that mostly occur inside one longer phrase. A null
    language is ``und``; null texts have no words; repeated rows count each; equal scores rank by count, then phrase.
    """
    texts = docs.select(F.coalesce(lang_column, F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text_column).alias("text"))
    words = stored(phrase_counts(texts, 1), "words")
    n = words.groupBy("lang").agg(F.sum("a").alias("n"))
    bits = np.zeros(FILTER_BITS // 64, dtype=np.int64)
    nothing = F.array().cast("array<long>")
    own = [F.lit(None).cast("long").alias("inside"), nothing.alias("lefts"), nothing.alias("rights")]
    shorter, found = words.where(F.col("a") >= least_count).select("*", *own), None
    for size in range(2, longest + 1):
        bits |= frequent_bits(shorter)
        counts = stored(phrase_counts(texts, size, bits).where(F.col("a") >= least_count), "phrases")
        shorter, longer = _beside_extensions(shorter, counts, F.substring_index("phrase", " ", size - 1), "lefts")
        longer = longer.withColumn("lefts", F.concat("of_part.lefts", F.array("of_part.a"))).drop("of_part")
        shorter, longer = _beside_extensions(shorter, longer, F.substring_index("phrase", " ", 1 - size), "rights")
        longer = longer.withColumn("rights", F.concat(F.array("of_part.a"), "of_part.rights")).drop("of_part")
        if size > 2:
            found = shorter if found is None else found.unionByName(shorter)
        shorter = longer.withColumn("inside", own[0]).select("lang", "phrase", "a", "inside", "lefts", "rights")
    found = shorter if found is None else found.unionByName(shorter)

    wide = lambda count: count.cast("decimal(38,0)")
    whole = F.expr("decimal(1000000) * cast(a as decimal(15,0)) * cast(a as decimal(15,0))")
    cuts = F.zip_with("lefts", "rights", lambda l, r: F.struct(l.alias("l"), r.alias("r")))
    scored = F.transform(cuts, lambda cut, k: F.struct(
        F.call_function("div", whole, wide(cut["l"]) * wide(cut["r"])).alias("score"), k.alias("k"), cut["l"].alias("l"), cut["r"].alias("r")))
    best = (
        found.where(F.coalesce("inside", F.lit(0)) * 100 < F.col("a") * CONTAINED)
        .withColumn("cut", F.array_min(scored)).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    top, order = best.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))), [F.desc("score"), F.desc("a"), "phrase"]
    for keys in (["lang", "share"], ["lang"]):  # what is first of all is first in its share too
        top = top.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= first)
    return top.join(broadcast_if_small(n), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
