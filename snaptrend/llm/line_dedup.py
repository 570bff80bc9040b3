"""Removal of lines that repeat, exactly or nearly, anywhere in the corpus.

Distinct lines get MinHash signatures over their character shingles. Lines that agree on a whole band of
the signature and on most of its single bits are compared by the exact Jaccard similarity of their shingles,
linked lines are joined into components, and the first line of each component stays.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snaptrend.llm.common import bits_of, colliding_groups, connected_components, link_groups, stored
from snaptrend.operators.joins import broadcast_if_small

# A power of two. Short, as one changed character costs a line up to so many shingles: a line of 100 characters
# with another word in it still has the least similarity.
SHINGLE_CHARS = 4
SIMILARITY = 0.8
# Lines at the least similarity share a band with a probability of 1 - (1 - 0.8 ** 5) ** 14 = 99.6 %.
BANDS = 14
BAND_ROWS = 5
# Most places in which the marks of two similar lines differ, of 64. Of a signature's first 64 values a mark holds two
# bits each, which differ in 15 % of the places at the least similarity: one such pair in 10,000 has more.
MARK_RADIUS = 21
# In a bucket with more lines, those without a near mark up to here all stay candidates.
MOST_STEPS = 10_000
BATCH_TEXTS = 256
BATCH_LINES = 250
# Characters of all lines that are compared at once, unless one group has more.
BATCH_CHARS = 100_000
# Lines that a task remembers, so that it signs one that stands in very many documents but rarely.
REMEMBERED_LINES = 200_000
# Entries travel packed by the first bits of their bucket, one row for each such part: rows of their own would take
# more time than the signatures.
PART_BITS = 14
PACKED_ENTRIES = 400_000
# Entries of one part that a task holds. With more, all lines of the part's largest buckets stay candidates.
HELD_ENTRIES = 2_000_000
# Tells compared lines by a bit for each hash value: 16 MB, however many there are.
FILTER_BITS = 1 << 27
# Most places of repeated lines that are broadcast; with more, places and texts are shuffled.
SENT_PLACES = 1_000_000

# Each odd factor puts the hashes of all shingles in another order.
_FACTORS = np.random.default_rng(7).integers(0, 2**32, size=BANDS * BAND_ROWS, dtype=np.uint32) | np.uint32(1)


def _rolling(text: str) -> np.ndarray:
    """64-bit hashes of the ``SHINGLE_CHARS`` characters from every place of ``text``."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32).astype(np.uint64)
    base, width = 0x9E3779B97F4A7C15, 1
    while width < SHINGLE_CHARS:  # of 2, then 4 characters
        codes = codes[:-width] * np.uint64(base) + codes[width:]
        base, width = base * base % 2**64, 2 * width
    return codes


def _shingles(lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of every line as 64-bit hashes, line after line, and how many each has."""
    gap = SHINGLE_CHARS - 1
    lengths = np.array([len(line) for line in lines])
    widths = np.maximum(lengths - gap, 1)
    return _rolling(("\0" * gap).join([*lines, ""]))[_ranges(np.cumsum(lengths + gap) - lengths - gap, widths)], widths


def band_keys(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """One row of ``BANDS`` keys per line, and one of two words with its mark: a bit of each of 64 values in either.

    A line shorter than a shingle is one shingle.
    """
    codes, widths = _shingles(lines)
    codes = ((codes ^ (codes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9) >> np.uint64(32)).astype(np.uint32)
    starts, mixed = np.cumsum(widths) - widths, np.empty_like(codes)
    least = np.empty((BANDS * BAND_ROWS, len(lines)), dtype=np.uint32)
    for factor, row in zip(_FACTORS, least):
        np.minimum.reduceat(np.multiply(codes, factor, out=mixed), starts, out=row)
    bits = [np.packbits(least[:64] >> np.uint32(8 + word) & np.uint32(1), axis=0, bitorder="little") for word in range(2)]
    marks = np.column_stack([np.ascontiguousarray(word.T).view("<u8") for word in bits])
    keys = np.repeat(np.arange(BANDS, dtype=np.uint64)[:, None], len(lines), axis=1)
    for i in range(BAND_ROWS):
        keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x94D049BB133111EB) + least[i::BAND_ROWS]
    return (keys ^ (keys >> np.uint64(32))).T, marks


def near_marks(marks: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the marks at places ``a`` and ``b`` are as near as those of similar lines."""
    return np.bitwise_count(marks[a, 0] ^ marks[b, 0] | marks[a, 1] ^ marks[b, 1]) <= MARK_RADIUS


def with_near_marks(buckets: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Which rows, sorted by bucket, have another row with a near mark in their bucket."""
    found, at, step = np.zeros(len(marks), dtype=bool), np.arange(len(marks)), 1
    while True:
        at = at[at < len(marks) - step]
        at = at[buckets[at] == buckets[at + step]]
        if not at.size:
            return found
        if step > MOST_STEPS:
            return found | np.isin(buckets, buckets[at])
        near = at[near_marks(marks, at, at + step)]
        found[near] = found[near + step] = True
        step += 1


def candidates(rows: Sequence[np.ndarray], whole: np.ndarray | Sequence[int] = ()) -> list[np.ndarray]:
    """Those of ``rows`` (bucket, node, mark, more) that have another node of a near mark in their bucket, sorted by bucket.

    All rows of the buckets in ``whole`` stay.
    """
    order = np.argsort(rows[0])
    buckets = rows[0][order]
    goes_on = np.append(buckets[1:] == buckets[:-1], False)
    order = order[(goes_on | np.append(False, goes_on[:-1]))[:len(order)] | np.isin(buckets, whole)]
    rows = [column[order] for column in rows]
    order = np.lexsort((rows[1], rows[0]))
    rows = [column[order] for column in rows]
    new = np.append(True, (rows[0][1:] != rows[0][:-1]) | (rows[1][1:] != rows[1][:-1]))[:len(order)]
    rows = [column[new] for column in rows]
    kept = with_near_marks(rows[0], np.column_stack(rows[2:]).view(np.uint64)) | np.isin(rows[0], whole)
    return [column[kept] for column in rows]


def packed(entries: np.ndarray) -> pa.RecordBatch:
    """A row (part, entries) for each part that the buckets of ``entries`` (bucket, node, mark, more) lie in."""
    parts = (entries[:, 0] >> 64 - PART_BITS).astype(np.int16)
    order = np.argsort(parts, kind="stable")
    parts = parts[order]
    starts = np.flatnonzero(np.append(True, parts[1:] != parts[:-1]))
    ends = (np.append(starts, len(parts)) * entries.itemsize * entries.shape[1]).astype(np.int32)
    rows = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(ends), pa.py_buffer(entries[order])])
    return pa.RecordBatch.from_arrays([pa.array(parts[starts].astype(np.int32)), rows], ["part", "entries"])


def unpacked_candidates(batches: Iterator[pa.RecordBatch], held: int = HELD_ENTRIES) -> Iterator[list[np.ndarray]]:
    """The ``candidates`` among all entries of packed rows, which are sorted by part."""
    waiting, whole = np.zeros((0, 4), dtype=np.int64), np.zeros(0, dtype=np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype=np.int64).reshape(-1, 4)
        rows, last = np.concatenate([waiting, rows]), batch.column(0)[-1].as_py()
        goes_on = rows[:, 0] >> 64 - PART_BITS == last
        yield candidates(rows[~goes_on].T, whole)
        waiting, whole = rows[goes_on], whole[whole >> 64 - PART_BITS == last]
        if len(waiting) > held:
            buckets, sizes = np.unique(waiting[:, 0], return_counts=True)
            largest = np.argsort(-sizes)
            whole = np.union1d(whole, buckets[largest[:np.searchsorted(np.cumsum(sizes[largest]), held // 2) + 1]])
            leaving = np.isin(waiting[:, 0], whole)
            yield list(waiting[leaving].T)
            waiting = waiting[~leaving]
    yield candidates(waiting.T, whole)


def distinct_shingles(lines: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of every line, line after line, and how many each has.

    Shingles are numbered from 0, and equal ones of different groups get different numbers.
    """
    hashes, widths = _shingles(lines)
    hashes ^= np.repeat(group.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93), widths)
    numbers, every = pd.factorize(hashes)
    bits = len(every).bit_length()
    own = np.sort(np.repeat(np.arange(len(lines)), widths) << bits | numbers)
    own = own[np.append(True, own[1:] != own[:-1])]
    return own & (1 << bits) - 1, np.bincount(own >> bits, minlength=len(lines))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All places from each start on, for its length."""
    return np.repeat(starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())


def similar_lines(ends: np.ndarray, nodes: np.ndarray, mark: np.ndarray, more: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links at the least Jaccard similarity that connect whatever is connected within each group of ``lines``.

    A group ends before each of ``ends``. Groups are taken together up to a number of characters.
    """
    lengths, marks = np.cumsum([len(line) for line in lines]), np.column_stack([mark, more]).view(np.uint64)
    links, start = [(nodes[:0], nodes[:0])], 0
    while start < len(ends):
        first = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(lengths[ends - 1], BATCH_CHARS + (lengths[first - 1] if first else 0))))
        group = np.repeat(np.arange(stop - start), np.diff(ends[start:stop], prepend=first))
        a, b = _links_within(group, marks[first:ends[stop - 1]], lines[first:ends[stop - 1]])
        links.append((nodes[first + a], nodes[first + b]))
        start = stop
    return tuple(map(np.concatenate, zip(*links)))


def _links_within(group: np.ndarray, marks: np.ndarray, lines: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places (a, b) of linked lines.

    In each turn one line of every group is compared with those of its group that have a near mark and that no link
    has reached yet: its shingles are ticked, and the ticked ones of the others counted. Lines that were reached take
    their turn first.
    """
    shingle, sizes = distinct_shingles(lines, group)
    starts, ticked = np.cumsum(sizes) - sizes, np.zeros(len(shingle), dtype=bool)
    open_, reached = np.arange(len(lines)), np.zeros(len(lines), dtype=bool)
    a, b = [open_[:0]], [open_[:0]]
    while open_.size:
        firsts = np.flatnonzero(np.diff(group[open_], prepend=-1))
        counts = np.diff(firsts, append=len(open_))
        turn = np.repeat(np.maximum.reduceat(open_ + len(lines) * reached[open_], firsts) % len(lines), counts)
        # sets of too different sizes can't be similar
        alike = np.minimum(sizes[open_], sizes[turn]) >= SIMILARITY * np.maximum(sizes[open_], sizes[turn])
        compared = ~reached[open_] & (open_ != turn) & alike & near_marks(marks, open_, turn)
        one, other = turn[compared], open_[compared]
        if other.size:
            own = np.unique(one)
            own = shingle[_ranges(starts[own], sizes[own])]
            ticked[own] = True
            both = np.add.reduceat(ticked[shingle[_ranges(starts[other], sizes[other])]], np.cumsum(sizes[other]) - sizes[other], dtype=np.int64)
            ticked[own] = False
            near = both >= SIMILARITY * (sizes[one] + sizes[other] - both)
            a.append(one[near])
            b.append(other[near])
            reached[other[near]] = True
        waiting = np.repeat(np.logical_or.reduceat(~reached[open_] & (open_ != turn), firsts), counts)
        open_ = open_[waiting & (open_ != turn)]
    return np.concatenate(a), np.concatenate(b)


def _has_words(line: Column) -> Column:
    return line.rlike(r"\S")


def _line_id(line: Column) -> Column:
    return F.xxhash64(line)


def _new_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int, str]]]:
    """Id and text of the lines with words in a column of texts, mostly without those that came before."""
    seen = set()
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_TEXTS):
            found = {line for text in batch.column(0).slice(at, BATCH_TEXTS).to_pylist() for line in (text or "").split("\n")}
            known = {xxhash.xxh64_intdigest(line.encode(), 42): line for line in found if line and not line.isspace()}
            yield [(node, line) for node, line in known.items() if node not in seen]
            seen = seen if len(seen) < REMEMBERED_LINES else set()
            seen.update(known)


def _entries(texts: DataFrame) -> DataFrame:
    """Band keys of the lines of ``texts`` (text) that share one with a line of a near mark.

    Columns: bucket, node, and mark and more, the two words of the mark.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for new in _new_lines(batches):
            for part in (new[i:i + BATCH_LINES] for i in range(0, len(new), BATCH_LINES)):
                nodes, lines = zip(*part)
                keys, marks = band_keys(lines)
                own = np.column_stack([np.array(nodes, dtype=np.uint64), marks])
                waiting.append(np.column_stack([keys.ravel(), np.repeat(own, BANDS, axis=0)]).view(np.int64))
                n += keys.size
            if n >= PACKED_ENTRIES:
                yield packed(np.concatenate(waiting))
                waiting, n = [], 0
        if n:
            yield packed(np.concatenate(waiting))

    def narrow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in unpacked_candidates(batches):
            yield pa.RecordBatch.from_arrays([pa.array(column) for column in rows], names)

    names = ["bucket", "node", "mark", "more"]
    signed = texts.mapInArrow(sign, "part int, entries binary").repartition("part").sortWithinPartitions("part")
    return signed.mapInArrow(narrow, ", ".join(f"{name} long" for name in names))


def _lines_of(texts: DataFrame, nodes: DataFrame) -> DataFrame:
    """Id and text (node, line) of the lines of ``texts`` (text) that are in ``nodes`` (node), and of a few others."""
    wanted = texts.sparkSession.sparkContext.broadcast(bits_of(nodes.select(F.pmod("node", F.lit(FILTER_BITS)).alias("place")), FILTER_BITS))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for new in _new_lines(batches):
            ids = np.array([node for node, _ in new], dtype=np.uint64).view(np.int64)
            place = ids & FILTER_BITS - 1
            found = np.flatnonzero(wanted.value[place >> 6] >> (place & 63) & 1)
            yield pa.RecordBatch.from_arrays([pa.array(ids[found]), pa.array([new[i][1] for i in found], pa.string())], ["node", "line"])

    return texts.mapInArrow(find, "node long, line string").dropDuplicates(["node"])


def line_components(texts: DataFrame) -> DataFrame:
    """Components (node, root) of the distinct lines in ``texts`` (text)."""
    # buckets with the same smallest line mostly hold the same lines: these are sent and cut once for all of them
    together = ["low", "block", "other"]
    marked = ["node", "mark", "more"]
    groups = stored(colliding_groups(_entries(texts), also=["low", *marked[1:]]).select(*together, *marked).distinct(), "line-groups")
    known = _lines_of(texts, groups)
    return connected_components(link_groups(groups.join(known, "node").select(*together, *marked, "line"), similar_lines, together, at_once=True))


def _repeats(rooted: DataFrame) -> DataFrame:
    """All places but the first of each ``root`` in ``rooted`` (root, place): doc, line_no and ``holder``, the first one's document."""
    # most lines stand alone and need no further look
    firsts = rooted.groupBy("root").agg(F.min("place").alias("stays"), F.count("*").alias("n")).where("n > 1").drop("n")
    others = rooted.join(broadcast_if_small(stored(firsts, "repeated-lines"), SENT_PLACES), "root").where(~F.col("place").eqNullSafe(F.col("stays")))
    return stored(others.select("place.doc", "place.line_no", F.col("stays.doc").alias("holder")), "removed-lines")


def _copies(removed: DataFrame, places: DataFrame, share: float) -> DataFrame:
    """Documents (doc) of whose lines at least ``share`` stays in one other document."""
    held = removed.where("holder <> doc").groupBy("doc", "holder").agg(F.count_distinct("line_no").alias("held"))
    most = held.groupBy("doc").agg(F.max("held").alias("held"))
    sizes = places.groupBy("doc").agg(F.count_distinct("line_no").alias("n"))
    return most.join(sizes, "doc").where(F.col("held") >= share * F.col("n")).select("doc")


def without_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                           copied: float | None = None) -> DataFrame:
    """``docs`` with each group of equal or similar lines kept once, and ``removed_lines``, the number of others.

    The line of the smallest id stays, within a document the first. Lines without words stay. A document
    of which nothing is left keeps its row with an empty text; a null text stays null. Rows with the same id
    and text count as one document and keep the same lines. An input column ``removed_lines`` is replaced.

    Of a near copy, a few changed lines would stay. With ``copied``, a document loses all lines with words if at least
    that share of them stays in one other document. What others share with it then stays in the first of these.
    """
    keyed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("whole"), F.xxhash64(id_column, text_column).alias("doc"))
    texts = keyed.select("doc", F.col("whole")[id_column].alias("id"), F.col("whole")[text_column].alias("text")).where("text is not null")
    split = texts.select("doc", "id", F.posexplode(F.split("text", "\n")).alias("line_no", "line")).where(_has_words(F.col("line")))
    places = stored(split.select("doc", "id", "line_no", _line_id(F.col("line")).alias("node")), "lines")
    roots = line_components(texts.select("text"))
    place = F.struct("id", "line_no", "doc")
    rooted = places.join(broadcast_if_small(roots), "node", "left").select(F.coalesce("root", "node").alias("root"), place.alias("place"))
    removed = _repeats(rooted)
    if copied is not None:
        copies = broadcast_if_small(stored(_copies(removed, places, copied), "copied-documents"))
        others = rooted.withColumn("doc", F.col("place.doc")).join(copies, "doc", "left_anti").drop("doc")
        removed = _repeats(others).select("doc", "line_no").union(places.join(copies, "doc", "left_semi").select("doc", "line_no"))
    changed = removed.groupBy("doc").agg(F.collect_set("line_no").alias("removed"))
    if removed.limit(SENT_PLACES + 1).count() <= SENT_PLACES:  # bounds the sets too
        changed = F.broadcast(changed)
    text = F.col("whole")[text_column]
    # sets and positions, so that the time for a text grows with its lines only
    lines = keyed.join(changed, "doc", "left").withColumn("lines", F.when(F.col("removed").isNotNull(), F.split(text, "\n")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    left = F.array_join(F.transform(stay, lambda line_no: F.get("lines", line_no)), "\n")
    columns = {c: F.col("whole")[c] for c in docs.columns} | {
        text_column: F.when(F.col("removed").isNull(), text).otherwise(left),
        "removed_lines": F.when(F.col("removed").isNull(), 0).otherwise(F.size("removed")),
    }
    return lines.select(*[value.alias(name) for name, value in columns.items()])
