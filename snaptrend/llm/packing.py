"""Packing of tokenised documents into training sequences of a fixed size.

Documents of equal length are interchangeable, so sequences are planned on the histogram of lengths: at
most ``capacity`` counts, however large the corpus. The plan is a list of bin patterns with the number of
times each is used; every piece then finds its place from its length and its rank among equal lengths.
"""

from __future__ import annotations

import os
from array import array
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snaptrend.llm.common import stored

CAPACITY = 4096
END_ID = 1
# Parts in which pieces of one length are ranked, so that a frequent length is not one task's work.
RANK_PARTS = 64
# UTF-8 bytes of text that are encoded together.
RUN_BYTES = 4_000_000
# Distinct words whose ids a task remembers at a time.
KNOWN_WORDS = 600_000


def _knows_plain_words(tokenizer) -> bool:
    """Whether the tokenizer ignores case, takes punctuation apart from a word, and gives words of a-z to its model as they are."""
    apart = [token.id for part in ("word", ".") for token in tokenizer.model.tokenize(part)]
    return tokenizer.encode("Word.", add_special_tokens=False).ids == apart


class _Words:
    """Ids of words, each encoded when it is first met. Words and ids are Arrow arrays: Python objects would take several times the memory."""

    def __init__(self, tokenizer):
        self.tokenizer, self.knows_plain_words = tokenizer, _knows_plain_words(tokenizer)
        self._forget()

    def _forget(self) -> None:
        self.words, self.ids = pa.array([], pa.string()), pa.array([], pa.large_binary())

    def ids_of(self, words: pa.Array) -> pa.Array:
        """Ids of distinct ``words``, each word's as little-endian unsigned 32-bit integers."""
        at = pc.index_in(words, value_set=self.words)
        new = words.filter(at.is_null())
        if len(self.words) + len(new) > KNOWN_WORDS and len(self.words):
            self._forget()
            return self.ids_of(words)
        places = pc.fill_null(at, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        places[places < 0] = np.arange(len(self.words), len(self.words) + len(new))
        self.words, self.ids = pa.concat_arrays([self.words, new]), pa.concat_arrays([self.ids, self._encoded(new)])
        return self.ids.take(pa.array(places))

    def _encoded(self, words: pa.Array) -> pa.Array:
        ids, ends, tokenize = array("I"), [0], self.tokenizer.model.tokenize
        for i in range(0, len(words), 5000):
            some = words[i:i + 5000]
            alone = pc.match_substring_regex(some, r"^[a-z]+$" if self.knows_plain_words else r"^$")
            others = iter(self.tokenizer.encode_batch_fast(some.filter(pc.invert(alone)).to_pylist(), add_special_tokens=False))
            for word, is_alone in zip(some.to_pylist(), alone.to_pylist()):
                ids.extend([token.id for token in tokenize(word)] if is_alone else next(others).ids)
                ends.append(4 * len(ids))
        blob = pa.py_buffer(np.array(ids, dtype="<u4"))
        return pa.Array.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(np.array(ends, dtype=np.int64)), blob])


def _encode(known: _Words, texts: pa.Array) -> pa.Array:
    """Ids of every text as little-endian unsigned 32-bit integers; null counts as empty.

    The tokenizer drops white space and no token spans it, so a text's ids are those of its words.
    """
    words = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    coded = words.flatten().dictionary_encode()
    distinct = coded.dictionary
    if known.knows_plain_words:  # "The", "the" and "the," share a part, and the model alone is faster
        apart = pc.replace_substring_regex(pc.ascii_lower(distinct), r"^([a-z]+)([.,;:!?]+)$", r"\1 \2")
        distinct = pc.if_else(pc.match_substring_regex(distinct, r"^[A-Za-z]+[.,;:!?]*$"), apart, distinct)
    parts = pc.split_pattern(distinct, " ")
    distinct = parts.flatten().dictionary_encode()
    each = known.ids_of(distinct.dictionary)
    return _joined(words, _joined(parts, each.take(distinct.indices)).take(coded.indices))


def _joined(lists: pa.Array, values: pa.Array) -> pa.Array:
    """``values`` joined as ``lists`` groups them."""
    kind = pa.LargeListArray if pa.types.is_large_list(lists.type) else pa.ListArray
    return pc.binary_join(kind.from_arrays(lists.offsets, values), pa.scalar(b"", pa.large_binary()))


def _runs(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Start and end of runs of rows with about ``RUN_BYTES`` of text."""
    reached = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(), dtype=np.int64) // RUN_BYTES
    edges = [0, *(np.flatnonzero(np.diff(reached)) + 1).tolist(), len(texts)]
    return ((start, end) for start, end in zip(edges, edges[1:]) if start < end)


def cut_texts(batches: Iterator[pa.RecordBatch], tokenizer_path: str, capacity: int = CAPACITY,
              end_id: int = END_ID) -> Iterator[pa.RecordBatch]:
    """Pieces of the texts of ``batches`` (id, text), as ``token_pieces`` returns them.

    Python workers outlive their tasks, and what one keeps is missing for later steps: nothing is kept here.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    known, end, width = _Words(Tokenizer.from_file(tokenizer_path)), np.array([end_id], dtype="<u4").tobytes(), 4 * capacity
    for batch in batches:
        for first, last in _runs(batch.column(1)):
            encoded = _encode(known, batch.column(1).slice(first, last - first))
            for at in range(first, last, 512):
                whole = [ids.as_py() + end for ids in encoded.slice(at - first, 512)]
                places = [(row, start) for row, ids in enumerate(whole) for start in range(0, len(ids), width)]
                ids = [whole[row][start:start + width] for row, start in places]
                starts = np.array([start // 4 for _, start in places], dtype=np.int64)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([at + row for row, _ in places], pa.int64())),
                     pa.array((starts // capacity).astype(np.int32)), pa.array(starts),
                     pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                    ["id", "piece", "start", "length", "ids"])
            del encoded
    pa.default_memory_pool().release_unused()


def token_pieces(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text",
                 capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Documents as pieces of at most ``capacity`` tokens: id, piece (from 0), start, length, ids.

    ``ids`` holds little-endian unsigned 32-bit integers. A document is its token ids and ``end_id``; only
    longer ones are cut, the last piece being the rest. Null and empty texts give one piece with the end id.
    """
    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    pieces = narrow.mapInArrow(lambda batches: cut_texts(batches, tokenizer_path, capacity, end_id),
                               f"id {kind}, piece int, start long, length long, ids binary")
    return pieces.withColumnRenamed("id", id_column)


def plan_bins(counts: dict[int, int], capacity: int = CAPACITY) -> list[tuple[int, dict[int, int]]]:
    """Patterns (times used, copies of each length) that hold all documents of ``counts`` (length: number).

    A bin is filled greedily with the longest document that fits. If a gap stays, the bin's smallest document
    gives way to the two unpacked ones that fill the widened gap best, if they fill it better. A pattern is
    used for as long as its documents last, so the number of patterns follows that of lengths.
    """
    left = {length: n for length, n in counts.items() if n}
    lengths = sorted(left)
    plan = []
    while lengths:
        gap, used, upto = capacity, {}, len(lengths)
        while (upto := bisect_right(lengths, gap, 0, upto)) and gap:
            length = lengths[upto - 1]
            used[length] = min(left[length], gap // length)
            gap -= used[length] * length
            upto -= 1
        if gap and sum(used.values()) > 1:
            smallest = min(used)
            pair = _best_two(lengths, left, used, smallest, gap + smallest)
            if pair:
                for length, by in ((smallest, -1), (pair[0], 1), (pair[1], 1)):
                    used[length] = used.get(length, 0) + by
                used = {length: n for length, n in used.items() if n}
        times = min(left[length] // n for length, n in used.items())
        plan.append((times, used))
        for length, n in used.items():
            left[length] -= n * times
            if not left[length]:
                del left[length]
                lengths.pop(bisect_right(lengths, length) - 1)
    return plan


def _best_two(lengths: list[int], left: dict[int, int], used: dict[int, int], smallest: int, gap: int) -> tuple[int, int] | None:
    """Two unpacked lengths with the largest sum above ``smallest`` and up to ``gap``."""
    free = [x for x in lengths[:bisect_right(lengths, gap)] if left[x] > used.get(x, 0)]
    best, pair, high = smallest, None, len(free) - 1
    for low, short in enumerate(free):
        while high >= low and free[high] + short > gap:
            high -= 1
        at = high - (high == low and left[short] - used.get(short, 0) < 2)
        if at < low:
            break
        if free[at] + short > best:
            best, pair = free[at] + short, (short, free[at])
            if best == gap:
                break
    return pair


def _slots(plan: list[tuple[int, dict[int, int]]]) -> np.ndarray:
    """Runs of ranks per length: length, first rank, copies in a bin, first bin, place in the bin."""
    taken, first_bin, runs = {}, 0, []
    for times, used in plan:
        place = 0
        for length, copies in used.items():
            runs.append((length, taken.get(length, 0), copies, first_bin, place))
            taken[length] = taken.get(length, 0) + copies * times
            place += copies * length
        first_bin += times
    return np.array(sorted(runs), dtype=np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: sequences are gapless from 0 and hold at most ``capacity``.

    Sequence ids are any numbers; negative ones mark pieces that fill a sequence alone.

    Any frame with a ``length`` between 1 and ``capacity`` will do; its other columns come back as they are, but
    for any of these two names. Repeated rows are packed as often as they occur.
    """
    whole = F.struct(*[F.col(f"`{c}`") for c in pieces.columns]).alias("whole")
    numbered = stored(pieces.select(whole, "length", F.monotonically_increasing_id().alias("row")), "pieces").withColumn(
        "part", F.pmod(F.xxhash64("row"), F.lit(RANK_PARTS)).cast("int"))
    # a piece of full length, the most frequent kind, is a sequence by itself and needs no rank
    full, numbered = numbered.where(F.col("length") == capacity), numbered.where(F.col("length") != capacity)
    counts = stored(numbered.groupBy("length", "part").agg(F.count("*").alias("n")), "piece-lengths")
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    if not all(0 < x < capacity for x in histogram):
        raise ValueError(f"piece lengths must be between 1 and {capacity}")
    slots = _slots(plan_bins(histogram, capacity))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    earlier = counts.select("length", "part", F.coalesce(before, F.lit(0)).alias("before"))
    ranked = numbered.withColumn(
        "nth", F.row_number().over(Window.partitionBy("length", "part").orderBy("row")) - 1
    ).join(F.broadcast(earlier), ["length", "part"])  # capacity x RANK_PARTS rows at most

    @F.pandas_udf("sequence_id long, offset long")
    def place(length, rank):
        import pandas as pd

        length, rank = length.to_numpy(), rank.to_numpy()
        wide = np.int64(slots[:, 1].max(initial=0)) + np.int64(rank.max(initial=0)) + 1
        run = slots[np.searchsorted(slots[:, 0] * wide + slots[:, 1], length * wide + rank, side="right") - 1]
        nth, copy = np.divmod(rank - run[:, 1], run[:, 2])
        return pd.DataFrame({"sequence_id": run[:, 3] + nth, "offset": run[:, 4] + copy * length})

    alone = F.struct((-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    placed = ranked.select("whole", place("length", F.col("before") + F.col("nth")).alias("slot")).union(
        full.select("whole", alone.alias("slot")))
    kept = [F.col("whole")[c].alias(c) for c in pieces.columns if c not in ("sequence_id", "offset")]
    return placed.select(*kept, "slot.sequence_id", "slot.offset")
