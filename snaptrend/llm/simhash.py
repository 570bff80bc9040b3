"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint bit is set where more than half of a document's shingle hashes have it. Candidate pairs
come from masked fingerprints. Every bit position is given a non-zero vector of ``radius + 1`` bits, and
each non-zero vector ``t`` of that length makes a table whose mask keeps the positions with an odd
product with ``t``. Any ``radius`` positions leave some ``t`` at right angles to all their vectors, so two
fingerprints that differ in at most ``radius`` bits agree under the mask of at least one table: no linked
pair is missed, whatever the data.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptrend.llm.common import colliding_groups, connected_components, link_groups, stored
from snaptrend.operators.joins import broadcast_if_small

SHINGLE_WORDS = 4
RADIUS = 4
BITS = 64
SEED = 42


def text_fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of one UTF-8 text; letters A-Z count as lower case, words end at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), dtype="<u8")
    step, ones = 65_536, np.zeros(BITS, dtype=np.int64)
    for i in range(0, len(hashes), step):
        ones += np.unpackbits(hashes[i:i + step].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id_column`` and the fingerprint as a signed long, for every row; a null text counts as empty."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            marks = np.array([text_fingerprint(text.as_py() or b"", shingle_words) for text in texts], dtype=np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks.view(np.int64))], ["id", "fingerprint"])

    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    return narrow.mapInArrow(score, f"id {narrow.schema['id'].dataType.simpleString()}, fingerprint long")


def covering_masks(radius: int = RADIUS, bits: int = BITS) -> list[int]:
    """The masks of all tables, as unsigned integers."""
    tables = 2 ** (radius + 1) - 1
    vectors = [i % tables + 1 for i in range(bits)]
    return [sum(1 << i for i, v in enumerate(vectors) if (v & t).bit_count() % 2) for t in range(1, tables + 1)]


def _signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def spanning_links(marks: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within ``radius`` that connect whatever is connected among ``marks``, at most one per mark."""
    rest, a, b = marks, [], []
    while rest.size:
        reached, rest = [rest[0]], rest[1:]
        while reached and rest.size:
            here = reached.pop()
            near = np.bitwise_count(rest ^ here) <= radius
            found = rest[near]
            a.append(np.full(found.size, here))
            b.append(found)
            reached.extend(found)
            rest = rest[~near]
    return (np.concatenate(a), np.concatenate(b)) if a else (marks[:0], marks[:0])


def fingerprint_links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links (a, b) between distinct fingerprints (column ``node``) that connect all within ``radius`` bits."""
    keys = [F.xxhash64(F.lit(i), F.col("node").bitwiseAND(F.lit(_signed(m)))) for i, m in enumerate(covering_masks(radius))]
    entries = distinct.select(F.explode(F.array(*keys)).alias("bucket"), "node")

    def link(node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = spanning_links(node.view(np.uint64), radius)
        return a.view(np.int64), b.view(np.int64)

    return link_groups(colliding_groups(entries), link)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """Every row's id, ``fingerprint`` (signed long) and ``component_id``.

    Fingerprints link at ``radius`` or fewer differing bits; ``component_id`` is the smallest id reachable
    over any number of links. Documents without words have fingerprint zero and link like any other.
    Repeated rows each come back; a null id keeps its row and never names a component that has another id.
    Other columns of ``docs`` play no part.
    """
    marks = stored(fingerprints(docs, id_column, text_column, shingle_words), "fingerprints")
    distinct = marks.groupBy(F.col("fingerprint").alias("node")).agg(F.min("id").alias("first"))
    roots = connected_components(fingerprint_links(distinct.select("node"), radius))
    rooted = distinct.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(names, "root").select(F.col("node").alias("fingerprint"), "component_id")
    return marks.join(named, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def keep_one_each(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **options) -> DataFrame:
    """One row of each near-duplicate group of ``docs``: that of the smallest id, null ids last.

    Rows are told apart by a number of their own, so ids may repeat or be null.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole")
    numbered = stored(docs.select(F.monotonically_increasing_id().alias("row"), whole), "numbered-documents")
    rows = numbered.select("row", F.col("whole")[id_column].alias("id"))
    found = near_duplicates(numbered.select("row", F.col("whole")[text_column].alias("text")), "row", "text", **options)
    place = F.struct(F.col("id").isNull().alias("missing"), "id", "row")
    firsts = found.join(rows, "row").groupBy("component_id").agg(F.min(place).alias("first")).select("first.row")
    copies = stored(rows.select("row").join(firsts, "row", "left_anti"), "copies")
    return numbered.join(broadcast_if_small(copies), "row", "left_anti").select("whole.*")
