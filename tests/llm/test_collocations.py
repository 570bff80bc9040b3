"""Phrase mining against plain counting, over texts made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from snaptrend.llm import collocations


def plain(rows, least, first, longest):
    counts, n, found = Counter(), Counter(), defaultdict(list)
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            counts.update((lang, tuple(words[i:i + k])) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    inside = defaultdict(int)
    for (lang, phrase), a in counts.items():
        for k in range(2, len(phrase)):
            for i in range(len(phrase) - k + 1):
                inside[lang, phrase[i:i + k]] = max(inside[lang, phrase[i:i + k]], a if a >= least else 0)
    for (lang, phrase), a in counts.items():
        if len(phrase) > 1 and a >= least and 100 * inside[lang, phrase] < 50 * a:
            score, k = min((10**6 * a * a // (counts[lang, phrase[:k]] * counts[lang, phrase[k:]]), k) for k in range(1, len(phrase)))
            found[lang].append((-score, -a, " ".join(phrase).encode(), counts[lang, phrase[:k]], counts[lang, phrase[k:]]))
    return sorted((lang, i, phrase.decode(), -a, l, r, n[lang], -score)
                  for lang, rows in found.items() for i, (score, a, phrase, l, r) in enumerate(sorted(rows)[:first], 1))


@pytest.mark.parametrize("longest, first", [(2, 2000), (3, 40), (4, 2000)])
def test_phrases_equal_plain_counts(spark, longest, first):
    pick = random.Random(longest)
    vocabulary = ["a", "b", "of", "The", "the", "New", "york", "city", "é", "x\x01", "\x1cy", "a,b", "end.", "line\n", "tab\tbed", "ß!", "|"]
    rows = [(pick.choice(["en", "de", "", None]), " ".join(pick.choices(vocabulary, range(1, 18), k=40))) for _ in range(150)]
    rows += [("en", None), (None, ""), ("fr", "only once"), ("en", "new york city " * 4000), *[("de", "so to speak. " * 3)] * 5]
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, a int")
    found = collocations.collocations(docs, least_count=7, longest=longest, first=first)
    assert sorted(tuple(r) for r in found.collect()) == plain(rows, 7, first, longest)
    assert collocations.collocations(docs.where("false")).count() == 0


def test_scores_of_large_counts_are_exact(spark, monkeypatch):
    """Counts are scaled up so that products go beyond 64 bits."""
    many, counted = 3_000_000_019, collocations.phrase_counts
    monkeypatch.setattr(collocations, "phrase_counts", lambda *given: counted(*given).selectExpr("lang", "phrase", f"a * {many} as a"))
    docs = spark.createDataFrame([("en", "in fact . " * 7 + "in " * 5 + ". fact . fact")], "lang string, text string")
    found = {r["phrase"]: r for r in collocations.collocations(docs).collect()}["in fact"]
    assert (found["a"], found["score"]) == (7 * many, 10**6 * 49 // (12 * 9))


def test_streams_are_dealt_in_order(spark):
    """Neither a phrase's extensions nor its parts are looked up by hash."""
    rows = spark.createDataFrame([("en", "a", 3, None, [], [])], "lang string, phrase string, a long, inside long, lefts array<long>, rights array<long>")
    plans = []
    keep = collocations.stored
    try:
        collocations.stored = lambda df, name: plans.append(df._jdf.queryExecution().executedPlan().toString()) or keep(df, name)
        collocations._beside_extensions(rows, rows, rows["phrase"], "lefts")
    finally:
        collocations.stored = keep
    assert "rangepartitioning" in plans[0] and "hashpartitioning" not in plans[0]


def test_full_filter_changes_no_count(spark):
    docs = spark.createDataFrame([("en", "one two three four " * 3)], "lang string, text string")
    every = np.full(collocations.FILTER_BITS // 64, -1, dtype=np.int64)
    found = {r["phrase"]: r["a"] for r in collocations.phrase_counts(docs, 2, every).collect()}
    assert found == {"one two": 3, "two three": 3, "three four": 3, "four one": 2}
