"""SentencePiece encoding and decoding with a table of distinct chunks.

Where no vocabulary piece holds a white-space marker after another character, no piece can cross from one
marked word into the next. Each distinct marked word is then segmented once, and a text's ids are its
words' ids joined in order.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MARKER = "▁"
# Distinct chunks whose ids a Python worker remembers; later ones are remembered for their batch only.
REMEMBERED_CHUNKS = 600_000
# Texts handled at once; bounds the ids held in Python.
BATCH_TEXTS = 512

_loaded: dict[str, tuple] = {}


def _model(path: str):
    """The model at ``path``, its chunk table, and whether its pieces stay within marked words."""
    if path not in _loaded:
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        crossing = re.compile(f"[^{MARKER}]{MARKER}")
        apart = not any(crossing.search(model.id_to_piece(i)) for i in range(model.get_piece_size()))
        # a space is kept as it is, and only a space (or a marker) becomes a marker
        plain = model.normalize("a  b \t 　ﬁA ") == f"{MARKER}a{MARKER * 2}b{MARKER}\t 　ﬁA{MARKER}"
        _loaded[path] = model, {}, apart and plain
    return _loaded[path]


def text_chunks(text: str) -> list[str]:
    """Marked words of ``text``, each without the marker that encoding puts in front."""
    text = text.replace(MARKER, " ")
    if "  " not in text and text[:1] != " " and text[-1:] != " ":
        return text.split(" ") if text else []
    return [chunk[1:] for chunk in re.findall(" +[^ ]*", " " + text)]


def encode_texts(path: str, texts: list[str]) -> list[bytes]:
    """Ids of each text as native 32-bit integers."""
    model, known, apart = _model(path)

    def segment(parts: list[str]) -> list[bytes]:
        return [np.array(ids, dtype=np.int32).tobytes() for ids in model.encode(parts, num_threads=1)]

    if not apart:
        return segment(texts)
    if not known:
        known[""] = np.array([model.piece_to_id(MARKER)], dtype=np.int32).tobytes()  # a single marker at the end
    split = [text_chunks(t) for t in texts]
    new = list({c for chunks in split for c in chunks if c not in known})
    found = dict(zip(new, segment(new)))
    if len(known) + len(found) <= REMEMBERED_CHUNKS:
        known.update(found)
        return [b"".join(map(known.__getitem__, chunks)) for chunks in split]
    return [b"".join([known[c] if c in known else found[c] for c in chunks]) for chunks in split]


def _lists(parts: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), dtype=np.int32)))


def encode(docs: DataFrame, model_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``id_column`` and ``ids`` of every row, ending with the model's end id; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = np.array([_model(model_path)[0].eos_id()], dtype=np.int32).tobytes()
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                ids = encode_texts(model_path, [t or "" for t in part.column(1).to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column(0), _lists([i + end for i in ids])], ["id", "ids"])

    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"id {kind}, ids array<int>").withColumnRenamed("id", id_column)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """``encoded`` (any columns, with ``ids``) and the decoded ``text``, in place of any other column of that name.

    Null ids decode to an empty text.
    """
    encoded = encoded.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(model_path)[0]
        for batch in batches:
            for at in range(0, batch.num_rows, BATCH_TEXTS):
                part = batch.slice(at, BATCH_TEXTS)
                texts = model.decode([i or [] for i in part.column("ids").to_pylist()], num_threads=1)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "text"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(run, f"{schema}, text string")
