"""Token, archive, secret and search operators, over small rows made up for the tests."""

import io
import os
import re
import sys
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snaptrend.llm import packing, secret_scan, sentencepieces, token_counts, vector_search, warc
from snaptrend.llm.common import stored
from snaptrend.session import run_folder

TEXTS = ["", None, "one", " two  words ", "▁ marked▁▁text ", "Straße, 東京 and\tÉtude\n\nnaïve space é", "it's 2024! <|endoftext|> x</s>",
         "word " * 9000, "\x00 zero \x1c sep\x85", "emoji 👩‍👩‍👧 done", "a\r\nb", "word " * 9000]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, b"n", 3) for i, t in enumerate(TEXTS)], "doc_id long, text string, ids binary, length int")


def test_pieces_hold_the_tokenizers_ids(docs):
    from tokenizers import Tokenizer

    tokenizer, found = Tokenizer.from_file(path("word_bpe_49k.json")), defaultdict(list)
    for r in packing.token_pieces(docs, path("word_bpe_49k.json")).orderBy("doc_id", "piece").collect():
        assert r["start"] == len(found[r["doc_id"]]) == 4096 * r["piece"]
        found[r["doc_id"]] += np.frombuffer(r["ids"], "<u4").tolist()
    for i, text in enumerate(TEXTS):
        assert found[i] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def test_words_encode_as_in_their_text(spark):
    from tokenizers import Tokenizer

    # made up for the test: case, punctuation, combining marks, white space and names of special tokens
    texts = ["The the THE, the. The!? don't DON'T I'll it's. A1b2, 3.14 x!, a,b ...", "H\u0331a h\u0331a E\u0301t \u00c9t\u00c9, \u03a3\u0391\u03a3. \u0130s",
             "a\u00a0B\tc\x0bd\x1ce\r\nf\u2003G", "<|endoftext|> <|EndOfText|>, a<|endoftext|>b", "", " ", "\u4f60\u597d, \U0001f600!", None]
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    rows = packing.token_pieces(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), path("word_bpe_49k.json")).collect()
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in rows} == {
        i: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for i, text in enumerate(texts)}


def test_encoding_keeps_nothing_for_later_tasks():
    def encode(first):
        words = " ".join(f"w{i}" for i in range(first, first + 50_000))
        batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([words])], ["id", "text"])
        return sum(piece.num_rows for piece in packing.cut_texts(iter([batch]), path("word_bpe_49k.json")))

    encode(0)
    before = sys.getallocatedblocks()
    assert encode(50_000) > 1
    assert sys.getallocatedblocks() - before < 10_000


def test_a_full_table_of_words_changes_no_ids(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "KNOWN_WORDS", 4)
    monkeypatch.setattr(packing, "RUN_BYTES", 20)
    texts = ["one two three", "two four, Four", "a b c d e f g h", None, "one a two", "", "One: 3.14 x!"] * 2
    batches = [pa.RecordBatch.from_arrays([pa.array(range(i, i + 7)), pa.array(texts[i:i + 7])], ["id", "text"]) for i in (0, 7)]
    tokenizer = Tokenizer.from_file(path("word_bpe_49k.json"))
    found = [np.frombuffer(ids, "<u4").tolist() for piece in packing.cut_texts(iter(batches), path("word_bpe_49k.json")) for ids in piece.column("ids").to_pylist()]
    assert found == [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]


def test_encoding_takes_little_memory_beside_the_texts():
    batch = pa.RecordBatch.from_arrays([pa.array(range(2000)), pa.array(["some words of a text, " * 500] * 2000)], ["id", "text"])
    before = pa.total_allocated_bytes()
    most = max(pa.total_allocated_bytes() for _ in packing.cut_texts(iter([batch]), path("word_bpe_49k.json")))
    assert most - before < batch.nbytes / 2


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.num_rows]), pa.array([batch.nbytes])], ["n", "size"])

    texts = spark.range(0, 300, 1, 1).selectExpr("repeat('text ', 20000) as text")
    found = stored(texts.mapInArrow(sizes, "n long, size long"), "sizes").collect()
    assert sum(r["n"] for r in found) == 300
    assert max(r["size"] for r in found) < 5 << 20
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_packing_is_gapless_and_tight(spark):
    rng = np.random.default_rng(4)
    lengths = [*rng.integers(1, 101, 3000).tolist(), *[25] * 2000, 100, 100]
    pieces = spark.createDataFrame([(i % 2500, n, 5) for i, n in enumerate(lengths)], "name long, length long, offset int")
    bins = defaultdict(list)
    packed = packing.pack(pieces, capacity=100).collect()
    for r in packed:
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sorted(r["length"] for r in packed) == sorted(lengths)
    for held in bins.values():
        ends = np.cumsum([0, *(n for _, n in sorted(held))])
        assert [o for o, _ in sorted(held)] == ends[:-1].tolist() and ends[-1] <= 100
    assert len(bins) <= 1.02 * -(-sum(lengths) // 100)
    assert packing.pack(pieces.where("false")).count() == 0


def test_two_documents_replace_the_smallest_one():
    # greedy: 60 + 30 leaves 10; 22 + 18 fill the gap that 30 leaves
    assert packing.plan_bins({60: 1, 30: 1, 22: 1, 18: 1}, 100)[0] == (1, {60: 1, 18: 1, 22: 1})


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet=st.one_of(st.sampled_from(" ▁\n\tabAB.é"), st.characters(exclude_categories=["Cs"])), max_size=40))
def test_chunks_encode_as_whole_texts(text):
    model = sentencepieces._model(path("piece_bpe_32k.model"))[0]
    assert np.frombuffer(sentencepieces.encode_texts(path("piece_bpe_32k.model"), [text])[0], np.int32).tolist() == model.encode(text)


def test_sentencepiece_round_trip(docs):
    model = sentencepieces._model(path("piece_bpe_32k.model"))[0]
    coded = sentencepieces.encode(docs, path("piece_bpe_32k.model"))
    for r in sentencepieces.decode(coded, path("piece_bpe_32k.model")).collect():
        text = TEXTS[r["doc_id"]] or ""
        assert r["ids"] == [*model.encode(text), model.eos_id()]
        assert r["text"] == model.decode(r["ids"])


def test_section_counts_add_up_to_the_whole_text(docs):
    encoding, sections = token_counts._encoding(path("byte_bpe_50k.tiktoken"))[0], defaultdict(list)
    for r in token_counts.section_token_counts(docs, path("byte_bpe_50k.tiktoken")).orderBy("doc_id", "section").collect():
        sections[r["doc_id"]].append(r)
    for i, text in enumerate(TEXTS):
        text = text or ""
        assert "".join(text[r["start"]:r["end"]] for r in sections[i]) == text
        assert sum(r["n_tokens"] for r in sections[i]) == len(encoding.encode_ordinary(text))


def test_a_crossing_token_counts_where_it_begins():
    assert token_counts.allot(np.array([0, 3, 9, 12]), np.array([0, 4, 5, 12])).tolist() == [2, 0, 1, 1]


# None of these is a real credential: all are made up for the test.
KEY, HEX = "AKIA" + "ABCD1234" * 2, "0123456789abcdef" * 2
LEAKS = [f"é👩 password = '{HEX}' end", f"{KEY} {KEY[:19]} token=token:abcdefgh TOKEN: abc12 api_key=\"x.y-z/+\"", f"secret=12345 {HEX[:23]} {HEX[:24]}", "", None, "plain text"]


def plain_secrets(text):
    rules = {"assign": r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", "access": r"AKIA[A-Z0-9]+", "hex": r"[0-9a-f]+"}
    least = {"assign": 6, "access": 20, "hex": 24}
    found = [(m.start(), n, kind, m.end()) for n, (kind, rule) in enumerate(rules.items()) for m in re.finditer(rule, text or "")
             if len(m[2] if kind == "assign" else m[0]) >= least[kind]]
    return [(s, kind, e) for s, _, kind, e in sorted(found)]


def test_secrets_and_their_ledger(spark):
    ledger = run_folder(spark, "ledger")
    first = spark.createDataFrame([(i, t, "p") for i, t in enumerate(LEAKS[:4] + LEAKS[:1])], "doc_id long, text string, path string")
    later = spark.createDataFrame([(i, t, "p") for i, t in enumerate([*LEAKS, LEAKS[1]])], first.schema)
    for versions in (first, later, later):
        for r in secret_scan.scan(versions.union(versions.limit(1)), ledger).collect():
            text = {v["doc_id"]: v["text"] for v in versions.collect()}[r["doc_id"]]
            assert [tuple(s) for s in r["secrets"]] == plain_secrets(text)
    scanned = secret_scan.read_ledger(spark, ledger)
    assert scanned.count() == 3 * len({t or "" for t in LEAKS})  # each content once per rule
    newer = tuple(secret_scan.Rule(r.kind, r.pattern, r.keep, r.mask, 2 if r.kind == "hex" else 1) for r in secret_scan.RULES)
    secret_scan.scan(later, ledger, rules=newer)
    assert secret_scan.read_ledger(spark, ledger).count() == 4 * len({t or "" for t in LEAKS})
    assert secret_scan.scan(later.where("false"), run_folder(spark, "ledger")).count() == 0
    masked = later.select(secret_scan.redacted(later["text"]).alias("text")).collect()
    assert masked[0]["text"] == "é👩 [assign]' end" and masked[5]["text"] == "plain text"


def test_archives_give_back_every_page(spark):
    big = "<p>long</p>" * 200_000
    rows = [(1, "http://a", "<html>é</html>"), (2, None, "<html>é</html>"), (3, "http://c\r\nX: y", None), (4, "http://d", ""), (5, "http://e", big), (9, "http://a", "<html>é</html>"), (None, "u", "own")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "'x' as sha1", "1 as id")
    archives = stored(warc.write_archives(pages, run_folder(spark, "archives"), archive_bytes=100), "names")
    found = {r["page_id"]: r for r in warc.read_archives(archives).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        r, data = found[page], (html or "").encode()
        holder = {1: 9, 2: 9, 3: 4}.get(page)
        assert (r["payload_bytes"], r["payload_digest"], r["refers_to"]) == (len(data), warc.digest(data), holder)
        assert r["record_type"] == ("revisit" if holder else "response") and r["payload"] == (None if holder else data)
    none = stored(warc.write_archives(pages.where("false"), run_folder(spark, "archives")), "names")
    assert warc.read_archives(none).count() == 0


def test_damaged_archives_are_noticed():
    record = warc.record_bytes(1, "u", b"payload", None)
    assert [block[-7:] for _, block in warc.read_records(io.BytesIO(record * 3))] == [b"payload"] * 3
    with pytest.raises(EOFError):
        list(warc.read_records(io.BytesIO(record[:-9])))
    changed = zlib.decompress(record, 31).replace(b"\r\n\r\npayload", b"\r\n\r\npaYload")
    packer = zlib.compressobj(wbits=31)
    with pytest.raises(warc.DigestMismatch):
        list(warc.read_records(io.BytesIO(packer.compress(changed) + packer.flush())))


def test_nearest_vectors_against_brute_force(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3000, 16)).round(3)
    x[100:400] = x[100]  # many equal vectors
    odd = [(9000, None), (9050, [0.0] * 16), (9100, [float("nan")] * 16), (9150, [None] + [1.0] * 15), (9200, [1.0, 2.0]), (None, [1.0] * 16)]
    rows = [(i, v) for i, v in enumerate(x.tolist())]
    vectors = spark.createDataFrame([*rows, *odd, rows[50]], "vec_id long, embedding array<double>").selectExpr("*", "1 as leaf")
    found = defaultdict(list)
    for r in vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append((r["vec_id"], r["score"]))
    assert set(found) == set(range(0, 3000, 50))
    unit, hits = x / np.linalg.norm(x, axis=1, keepdims=True), 0
    for q, got in found.items():
        cosine = unit @ unit[q]
        cosine[q] = -2
        best = np.lexsort((np.arange(3000), -cosine.round(12)))[:5].tolist()
        assert len(got) == 5 and all(abs(cosine[v] - s) < 1e-12 for v, s in got)
        hits += len({v for v, _ in got} & set(best))
        if q == 150:
            assert [v for v, _ in got] == [100, 101, 102, 103, 104]
    assert hits >= 0.9 * 5 * len(found)
    assert vector_search.nearest(vectors.where("false"), vectors).count() == 0
    few = spark.createDataFrame(rows[:3], "vec_id long, embedding array<double>")
    assert vector_search.nearest(few, few).count() == 6
