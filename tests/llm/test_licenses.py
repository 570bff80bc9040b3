"""Licence scans over texts made up for the tests."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from snaptrend.llm import license_scan, queries
from snaptrend.llm.license_texts import NOTICES, PHRASES

MIT = " ".join(NOTICES["mit"].split())


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@settings(max_examples=200, deadline=None)
@given(st.lists(st.lists(st.integers(0, 3), max_size=9), min_size=1, max_size=4), st.lists(st.integers(0, 4), max_size=12))
def test_runs_are_the_longest_ones_and_know_their_places(texts, words):
    automaton = license_scan.SuffixAutomaton(texts)
    for end, (length, state) in enumerate(automaton.longest_runs(words), 1):
        places = {n: {(i, at + n) for i, text in enumerate(texts) for at in range(len(text) - n + 1) if text[at:at + n] == words[end - n:end]}
                  for n in range(1, end + 1)}
        assert length == max((n for n, found in places.items() if found), default=0)
        assert not length or set(automaton.places[state]) == places[length]


def test_phrases_equal_a_plain_search(spark, tmp_path):
    pick = random.Random(5)
    some = ["cc", "by", "general", "public", "license", "all", "rights", "reserved", "x", "CC-BY", "General Public License", "é"]
    texts = [None, "", " \n", "All rights reserved. ALL RIGHTS RESERVED"] + [" ".join(pick.choices(some, k=60)) for _ in range(80)]
    spark.createDataFrame([(i // 2, t, i) for i, t in enumerate(texts)], "doc_id int, text string, spans int").write.parquet(f"{tmp_path}/documents.parquet")
    want = []
    for i, text in enumerate(texts):
        words = words_of(text)
        at = sorted((i, label) for label, phrase in PHRASES for i in range(len(words)) if words[i:i + len(phrase.split())] == phrase.split())
        want.append((i // 2, len(words), len(at), at[0][0] if at else None, at[-1][0] if at else None, ",".join(sorted({label for _, label in at}))))
    found = [tuple(r)[:6] for r in queries.document_licenses(spark, str(tmp_path)).collect()]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_changed_notices_are_found_and_other_texts_are_not(spark):
    words = MIT.split()
    changed = " ".join(w for i, w in enumerate(words) if i % 12)  # every twelfth word is gone
    texts = {"whole": f"Some code.\n# {MIT}\nmore", "changed": changed, "half": " ".join(words[:40]), "long": "word " * 200_000 + MIT,
             "twice": f"{MIT} {'other words ' * 20} {MIT}", "statement": "It is released under the MIT License.",
             "other": "The rights of the people in this notice, to use and to copy, are not the subject of the permission."}
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    found = {r["doc_id"]: r for r in license_scan.find_licenses(docs).collect()}
    labels = {name: [s["label"] for s in r["spans"]] for name, r in found.items()}
    assert labels == {"whole": ["mit"], "changed": ["mit"], "half": [], "long": ["mit"], "twice": ["mit", "mit"], "statement": ["mit"], "other": []}
    span = found["whole"]["spans"][0]
    assert words_of(texts["whole"])[span["start"]:span["end"]] == words_of(MIT) and span["share"] == 1
    assert 0.2 < found["half"]["score"] < 0.75 and found["other"]["score"] < 0.3
    assert license_scan.find_licenses(docs.where("false")).count() == 0
