"""The corpus jobs against plain versions, over small tables whose texts and credentials are made up for the tests."""

import base64
import hashlib
import random
import re
import zlib
from collections import Counter

import pytest
import xxhash

from snaptrend.llm import queries

WORD = re.compile(r"[^\x20\x09-\x0D]+")
KINDS = {
    "assign": re.compile(r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]+"),
}


def texts():
    pick = random.Random(12)
    vocabulary = ["the", "of", "Lamp", "é", "river", "x|y", "#", "token=abcdef12", "AKIA" + "Q7" * 9, "0af3" * 7, "password: 'hunter22'", "api_key=abc", "\x1c"]
    base = [" ".join(pick.choices(vocabulary[:7], k=pick.randrange(1, 90))) for _ in range(25)]
    leaky = ["\n".join(" ".join(pick.choices(vocabulary, k=8)) for _ in range(pick.randrange(1, 9))) for _ in range(25)]
    near = [text + " end" for text in base[:10]]
    return [None, "", " \n\t", "one", *base, *base[:5], *leaky, *near, "a b c " * 40, "same line\nsame line\n\nsame line", "🙂 secret = aaaaaa é"]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    docs = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts())]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars int").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, i % 2, 0) for i in range(len(docs))], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    pages = [(i, f"https://example.test/{i}", html) for i, html in enumerate([None, "", "<p>é</p>", "<p>a</p>", "<p>é</p>", "<p>b\r\n\r\n</p>", "<p>é</p>", "x" * 100_000])]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{folder}/pages.parquet")
    return str(folder)


def test_near_duplicate_documents(spark, tables):
    marks = []
    for text in texts():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 4]), 42) for i in range(max(1, len(words) - 3))] if words else []
        marks.append(sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)))
    part = list(range(len(marks)))
    for _ in part:
        for i, a in enumerate(marks):
            part[i] = min(part[j] for j, b in enumerate(marks) if (a ^ b).bit_count() <= 4)
    found = {r["doc_id"]: (r["fingerprint"], r["component_id"]) for r in queries.near_duplicate_documents(spark, tables).collect()}
    assert found == {i: (f"{mark:016x}", part[i]) for i, mark in enumerate(marks)}


def test_document_secrets(spark, tables):
    found = {r["doc_id"]: r for r in queries.document_secrets(spark, tables).collect()}
    for i, text in enumerate(texts()):
        spans = []
        for order, (kind, pattern) in enumerate(KINDS.items()):
            for m in pattern.finditer(text or ""):
                if len(m[2] if kind == "assign" else m[0]) >= {"assign": 6, "access": 20, "hex": 24}[kind]:
                    spans.append((m.start(), order, f"{kind}:{m.start()}:{m.end()}"))
        joined, row = ",".join(s[2] for s in sorted(spans)), found.pop(i)
        assert (row["spans"], row["base_sha256"]) == (joined, hashlib.sha256(joined.encode()).hexdigest())
        assert [row[f"n_{kind}"] for kind in KINDS] == [sum(s[1] == order for s in spans) for order in range(3)]
    assert not found


def test_archived_pages(spark, tables):
    pages = {r["page_id"]: (r["html"] or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").collect()}
    holder = {payload: max(i for i, own in pages.items() if own == payload) for payload in pages.values()}
    digest = lambda payload: base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert sorted(map(tuple, queries.archived_pages(spark, tables).collect())) == [
        (i, len(p), digest(p), "response" if holder[p] == i else "revisit", None if holder[p] == i else holder[p]) for i, p in sorted(pages.items())]


def test_judged_documents(spark, tables):
    found = {r["doc_id"]: r for r in queries.judged_documents(spark, tables).collect()}
    for i, text in enumerate(texts()):
        words, lines, row = WORD.findall(text or ""), (text or "").split("\n"), found.pop(i)
        windows = Counter(tuple(words[k:k + 3]) for k in range(len(words) - 2))
        repeated = {k + j for k in range(len(words) - 2) if windows[tuple(words[k:k + 3])] > 1 for j in range(3)}
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(bool(WORD.search(line)) and line in lines[:k] for k, line in enumerate(lines)), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 100 * len(repeated) > 50 * len(words)) and not (row["base_failed"] and row["kept"])
    assert not found


def test_quality_scores(spark, tables):
    found = queries.quality_scores(spark, tables).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(len(texts())))
    for r in found:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % 5 == 0)
        assert 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.3)


def test_packed_documents(spark, tables):
    """Checksums and places of whole texts, as the tokenizer itself encodes them."""
    import numpy as np
    from tokenizers import Tokenizer

    tokenizer, held = Tokenizer.from_file(queries.tokenizer_file("word_bpe_49k.json")), Counter()
    found = {r["doc_id"]: r for r in queries.packed_sequences(spark, tables).collect()}
    for i, text in enumerate(texts()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], dtype="<u4")
        row = found.pop(i)
        assert (row["piece"], row["start"], row["length"], row["ids_crc32"]) == (0, 0, len(ids), zlib.crc32(ids.tobytes()))
        held[row["sequence_id"]] += len(ids)
    assert not found and max(held.values()) <= 4096
