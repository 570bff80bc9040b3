"""Document operators against plain Python versions, over small rows made up for the tests."""

import random
import re
import zlib
from collections import Counter

import pytest
import xxhash

from snaptrend.llm import line_dedup, quality_classifier, quality_rules, simhash
from snaptrend.llm.common import connected_components

SCHEMA = "doc_id long, text string, node string, score int"  # the last two clash with names used inside
WORDS = "the of and rain stone river market light winter garden paper engine river quiet bridge copper".split()


def made_up_texts(seed=5):
    rng = random.Random(seed)
    sentence = lambda n: " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(n))
    base = [sentence(rng.randrange(3, 90)) for _ in range(40)]
    near = [b.replace(b.split()[len(b.split()) // 2], "changed", 1) for b in base[:15]]
    return [*base, *near, *base[:6], "", None, "  \t\n", "one", "ONE", "ünï çødé wörds hére", "x " * 5000, "a\nb\n\na\nb"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "n", 1) for i, t in enumerate(made_up_texts())]
    return spark.createDataFrame([*rows, rows[3], rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(nodes, linked):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a in nodes:
            for b in nodes:
                if root[b] < root[a] and linked(a, b):
                    root[a], changed = root[b], True
    return root


def test_near_duplicates_equal_all_pairs(docs):
    marks = {r["doc_id"]: plain_fingerprint(r["text"]) for r in docs.collect()}
    roots = components(list(marks), lambda a, b: (marks[a] ^ marks[b]).bit_count() <= 4)
    found = simhash.near_duplicates(docs).collect()
    assert len(found) == docs.count()
    assert all(r["fingerprint"] % 2**64 == marks[r["doc_id"]] and r["component_id"] == roots[r["doc_id"]] for r in found)
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(roots.values()))


def test_one_row_of_each_group_stays_whatever_its_id(spark):
    a, b, c = (" ".join(f"{word}{i}" for word in WORDS) for i in range(3))
    rows = [(1, a), (1, a), (2, a), (2, b), (None, c), (None, c)]
    kept = simhash.keep_one_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (None, c)], key=str)


def test_masks_cover_every_pair_within_the_radius():
    masks, rng = simhash.covering_masks(), random.Random(2)
    for _ in range(20_000):
        difference = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(mask & difference == 0 for mask in masks)


def test_large_colliding_sets_are_split_without_losing_links(spark):
    chain = [(1 << i) - 1 for i in range(40)]  # neighbours differ in one bit, the ends in 39
    entries = spark.createDataFrame([(b, n) for n in chain for b in (1, 2)], "bucket long, node long")
    from snaptrend.llm.common import colliding_groups, link_groups

    groups = colliding_groups(entries, block_rows=7)
    assert groups.groupBy("bucket", "block", "other").count().agg({"count": "max"}).first()[0] < 40
    links = link_groups(groups, lambda node: tuple(x.view("int64") for x in simhash.spanning_links(node.view("uint64"), 1)))
    assert {(r["node"], r["root"]) for r in connected_components(links).collect()} == {(n, 0) for n in chain[1:]}


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(8, 40)] + [(5, 5)]
    found = connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {(r["node"], r["root"]) for r in found.collect()} == {(i, 100) for i in range(101, 161)} | {(i, 7) for i in range(8, 40)}


def test_repeated_and_similar_lines_stay_once(spark):
    line = "the long line about copper bridges over the quiet winter river near the old market garden and its engine, where the rain falls on paper all day"
    near = line.replace("quiet", "silent")
    far = line[:50] + " goes on in a wholly different manner and ends elsewhere"
    rows = [(1, f"{line}\nfirst"), (2, f"{near}\n\nsecond\nfirst"), (3, far), (4, line), (5, None), (6, ""), (6, ""), (7, "tail\ntail")]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as removed_lines", "2 as doc"))
    assert found.columns == ["doc_id", "text", "removed_lines", "doc"]
    assert sorted(((r[0], r[1], r[2]) for r in found.collect()), key=str) == sorted([
        (1, f"{line}\nfirst", 0), (2, "\nsecond", 2), (3, far, 0), (4, "", 1), (5, None, 0), (6, "", 0), (6, "", 0), (7, "tail", 1)], key=str)


def test_a_line_of_100_characters_with_one_changed_word_goes(spark):
    line = "the ferry leaves the small harbour at seven and comes back with fresh bread for the whole old island"
    rows = [(1, line), (2, line.replace("fresh", "white")), (3, line[:50] + " does not sail when storms are near its way home.")]
    found = line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert len(line) == 100
    assert {r["doc_id"]: r["removed_lines"] for r in found.collect()} == {1: 0, 2: 1, 3: 0}


def test_nothing_stays_of_a_near_copy_if_so_asked(spark):
    lines = [f"{word} {i * 7919:x} stands alone in line {i * i}" for i, word in enumerate("amber birch cedar delta ember fjord grove heron inlet joker".split())]
    other = "this passage is written anew and has no like anywhere else"
    rows = [(1, "\n".join(lines)), (2, "\n".join([*lines[:9], other])), (3, "\n".join([*lines[:5], other + " in 1900", "", "one more", "and more"])), (4, "tail\ntail")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    plain = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(docs).collect()}
    found = {r["doc_id"]: r["text"] for r in line_dedup.without_repeated_lines(docs, copied=0.8).collect()}
    assert plain == {1: rows[0][1], 2: other, 3: "\none more\nand more", 4: "tail"}
    assert found == plain | {2: "", 3: f"{other} in 1900\n\none more\nand more"}


def test_a_text_of_very_many_lines_keeps_one_of_each(spark):
    lines = [f"{i * 7919 % 1_000_003:x} {i}" for i in range(40_000)]
    rows = [(1, "\n".join(lines[:20_000])), (2, "\n".join(lines))]
    found = {r["doc_id"]: r for r in line_dedup.without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[2]["removed_lines"] >= 20_000
    assert len(found[2]["text"].split("\n")) == 40_000 - found[2]["removed_lines"]
    assert set(found[2]["text"].split("\n")) <= set(lines[20_000:])


def test_line_links_equal_all_pairs(spark):
    lines = sorted({t for t in made_up_texts(9) if t and "\n" not in t and t.strip()})
    sets = [{x[i:i + 4] for i in range(max(1, len(x) - 3))} for x in lines]
    near = lambda a, b: len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])
    roots = components(list(range(len(lines))), near)
    found = line_dedup.without_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string"))
    assert {r["doc_id"] for r in found.where("removed_lines = 0").collect()} == set(roots.values())


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + j for i, w in enumerate(windows) if often[w] > 1 for j in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 50 or 100 * len(covered) > 50 * len(words)
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered), failed


def test_rule_measures_equal_plain_ones(spark, docs):
    odd = spark.createDataFrame([(900, "a b c a b c d\n#x\n#x\n \n", "n", 1), (901, "a a a a", "n", 1), (902, "é|ß <b>", "n", 1)], SCHEMA)
    texts = docs.union(odd)
    found = quality_rules.judge(texts, [0.0] * quality_rules.BUCKETS).collect()
    expected = {r["doc_id"]: plain_measures(r["text"]) for r in texts.collect()}
    assert len(found) == texts.count()
    for r in found:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) == expected[r["doc_id"]]
        assert r["kept"] is not r["base_failed"]


def test_documents_unlike_the_trusted_ones_are_dropped(spark):
    rng = random.Random(3)
    prose = [" ".join(rng.choice(WORDS) for _ in range(400)) for _ in range(60)]
    noise = [" ".join(f"{rng.choice(WORDS)}##{rng.randrange(9)}" for _ in range(400)) for _ in range(20)]
    texts = spark.createDataFrame(list(enumerate(prose + noise)), "doc_id long, text string")
    ratios = quality_rules.log_ratios(texts, texts.where("doc_id < 30").select("doc_id"), smoothing=0.01)
    verdicts = {r["doc_id"]: r["ratio"] >= quality_rules.LEAST_RATIO for r in quality_rules.judge(texts, ratios).collect()}
    assert all(verdicts[i] for i in range(60)) and not any(verdicts[i] for i in range(60, 80))
    assert quality_rules.log_ratios(texts, texts.where("false")) == [0.0] * quality_rules.BUCKETS


def test_windows_with_close_hashes_hide_no_repeat(spark):
    windows = spark.createDataFrame([([5 << 24, (5 << 24) + 1, 5 << 24, 9 << 30],)], "windows array<long>")
    assert windows.select(quality_rules.repeated_words("windows")).first()[0] == 5


def test_few_trusted_documents_tell_good_from_poor(spark, sf001):
    texts = spark.read.parquet(f"{sf001}/documents.parquet")
    labels = {r["doc_id"]: r["quality"] for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    held = {i for i in labels if zlib.crc32(str(i).encode()) % 5 == 0}
    trusted = spark.createDataFrame([(i,) for i, quality in labels.items() if quality == 1 and i not in held], "doc_id long")
    found = quality_rules.judge(texts, quality_rules.log_ratios(texts, trusted)).collect()
    poor = [r["kept"] for r in found if not r["base_failed"] and labels.get(r["doc_id"]) == 0]
    good = [r["kept"] for r in found if not r["base_failed"] and labels.get(r["doc_id"]) == 1 and r["doc_id"] in held]
    assert sum(poor) <= 0.1 * len(poor) and sum(good) >= 0.9 * len(good)


def test_classifier_on_held_out_documents(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet")
    measured = quality_classifier.document_statistics(spark.read.parquet(f"{sf001}/documents.parquet")).join(labels, "doc_id").collect()
    held = [r for r in measured if zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0]
    known = spark.createDataFrame([(r["statistics"], r["quality"]) for r in measured if r not in held], "statistics array<double>, quality int")
    model = quality_classifier.fit(known)
    scored = quality_classifier.with_score(spark.createDataFrame([(r["statistics"], r["quality"]) for r in held], known.schema), model).collect()
    assert sum((r["score"] >= 0.3) == r["quality"] for r in scored) >= 0.97 * len(scored)
    assert all(0 <= r["score"] <= 1 for r in scored)


def test_classifier_without_both_classes(spark, docs):
    measured = quality_classifier.document_statistics(docs)
    for quality, score in ((1, 1.0), (0, 0.0), (None, 1.0)):
        model = quality_classifier.fit(measured.selectExpr("statistics", f"cast({quality or (0 if quality == 0 else 'null')} as int) as quality"))
        assert all(abs(r["score"] - score) < 1e-9 for r in quality_classifier.with_score(measured, model).collect())


def test_empty_tables_give_empty_results(empty):
    assert simhash.near_duplicates(empty).count() == 0
    assert line_dedup.without_repeated_lines(empty).count() == 0
    assert quality_rules.judge(empty, quality_rules.log_ratios(empty, empty)).count() == 0
    assert quality_classifier.document_statistics(empty).count() == 0
