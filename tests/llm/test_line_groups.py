"""Candidates and comparisons of lines against plain versions. Lines are made up for the tests."""

import random

import numpy as np
import pyarrow as pa

from snaptrend.llm import line_dedup


def parts(size, links):
    root = list(range(size))
    for a, b in links:
        old, new = max(root[a], root[b]), min(root[a], root[b])
        root = [new if r == old else r for r in root]
    return root


def test_candidates_have_a_near_mark_in_their_bucket():
    pick = np.random.default_rng(1)
    bucket, node = np.sort(pick.integers(0, 400, 1000)), pick.integers(0, 50, 1000)
    mark = np.array([-1, 0, 2**20 - 1, 2**40])[node % 4]
    found = line_dedup.candidates([bucket, node, mark, mark])
    bits = {n: int(m) % 2**64 for n, m in zip(node.tolist(), mark)}
    rows = set(zip(bucket.tolist(), node.tolist()))
    near = {(b, n) for b, n in rows if any(b == c and n != m and (bits[n] ^ bits[m]).bit_count() <= line_dedup.MARK_RADIUS for c, m in rows)}
    assert sorted(zip(found[0].tolist(), found[1].tolist())) == sorted(near)
    whole = line_dedup.candidates([bucket, node, mark, mark], bucket[0])
    assert {n for b, n in zip(whole[0].tolist(), whole[1].tolist()) if b == bucket[0]} == {n for b, n in rows if b == bucket[0]}


def test_links_connect_the_similar_lines_of_each_group():
    pick = random.Random(2)
    words = ["".join(pick.choices("abcdefghij\u00e9\U0001f642", k=pick.randint(1, 8))) for _ in range(300)]
    lines, ends = [], []
    for size in pick.choices([1, 2, 3, 12], k=150):
        base = pick.choices(words, k=pick.randint(1, 60))
        for _ in range(size):
            own = list(base)
            for _ in range(pick.randint(0, 4)):
                own[pick.randrange(len(own))] = pick.choice(words)
            lines.append(" ".join(own))
        ends.append(len(lines))
    marks = np.concatenate([line_dedup.band_keys([line])[1] for line in lines]).view(np.int64)
    a, b = line_dedup.similar_lines(np.array(ends), np.arange(len(lines)), *marks.T, np.array(lines, dtype=object))
    sets = [{x[i:i + 4] for i in range(max(1, len(x) - 3))} for x in lines]
    group = np.searchsorted(ends, np.arange(len(lines)), side="right")
    near = [(i, j) for i in range(len(lines)) for j in range(i) if group[i] == group[j] and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    assert near and parts(len(lines), zip(a.tolist(), b.tolist())) == parts(len(lines), near)


def test_entries_travel_in_few_rows_and_give_the_same_candidates():
    pick = np.random.default_rng(3)
    entries = pick.integers(-2**63, 2**63, 400)[pick.integers(0, 400, (6000, 4)) // np.array([1, 2, 400, 400])]
    entries[:2500, 0] = entries[0, 0]  # one bucket holds most
    rows = pa.Table.from_batches([line_dedup.packed(part) for part in np.split(entries, 3)]).sort_by("part")
    assert rows.num_rows <= 3 * 400
    pairs = lambda found: {(b, n) for columns in found for b, n in zip(pa.array(columns[0]).to_pylist(), pa.array(columns[1]).to_pylist())}
    plain = pairs([line_dedup.candidates(entries.T)])
    assert plain and pairs(line_dedup.unpacked_candidates(rows.to_batches(max_chunksize=7))) == plain
    few = list(line_dedup.unpacked_candidates(rows.to_batches(max_chunksize=7), held=1000))
    assert plain <= pairs(few) <= set(zip(entries[:, 0].tolist(), entries[:, 1].tolist()))
    assert max(len(columns[0]) for columns in few) < 2500


def test_text_is_fetched_for_wanted_lines_only(spark):
    texts = spark.createDataFrame([("one\ntwo\n\n \nthrée",), ("two\nfour",), (None,)], "text string")
    wanted = texts.selectExpr("explode(split(text, '\n')) as line").where("line in ('two', 'thrée')").selectExpr("xxhash64(line) as node", "line")
    found = line_dedup._lines_of(texts, wanted.select("node"))
    assert sorted(found.collect()) == sorted(wanted.distinct().collect())
