"""Token counts of a document's sections, from one encoding of the whole document.

Encoding each section on its own would count tokens that the whole text never has. Here a document is
encoded once, the tokens' spans follow from their byte lengths, and each token is allotted to the section
that holds its first byte: a token that crosses a boundary counts for the section where it begins.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern that belongs to the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_loaded: dict[str, tuple] = {}


def _encoding(path: str):
    """The encoding of a rank file and the byte length of each of its tokens."""
    if path not in _loaded:
        import tiktoken

        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        widths = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        widths[list(ranks.values())] = [len(token) for token in ranks]
        _loaded[path] = tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}), widths
    return _loaded[path]


def allot(token_starts: np.ndarray, section_starts: np.ndarray) -> np.ndarray:
    """Tokens that begin in each section; sections are contiguous and the first starts at 0."""
    edges = np.searchsorted(token_starts, np.append(section_starts, np.iinfo(np.int64).max))
    return np.diff(edges)


def section_token_counts(docs: DataFrame, ranks_path: str, id_column: str = "doc_id", text_column: str = "text",
                         separator: str = "\n") -> DataFrame:
    """Tokens of every section: id, section (from 0), start, end (code points), n_tokens.

    Sections end after each ``separator``, which belongs to the section before it, so a text's counts add up to
    the tokens of the whole text. A section in which no token begins has 0. Null and empty texts have one
    section without tokens; repeated rows come back each.
    """
    mark = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, widths = _encoding(ranks_path)
        for batch in batches:
            rows, numbers, starts, ends, tokens = [], [], [], [], []
            for row, text in enumerate(batch.column(1).to_pylist()):
                text = text or ""
                parts = text.split(separator)
                chars = np.cumsum([0, *(len(p) + len(separator) for p in parts)])
                own = np.cumsum([0, *(len(p) + len(mark) for p in text.encode().split(mark))])
                spans = np.cumsum(widths[encoding.encode_to_numpy(text, disallowed_special=())])
                rows.append(np.full(len(parts), row))
                numbers.append(np.arange(len(parts)))
                starts.append(chars[:-1])
                ends.append(np.minimum(chars[1:], len(text)))
                tokens.append(allot(np.concatenate(([0], spans[:-1])) if spans.size else spans, own[:-1]))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(np.concatenate(rows), pa.int64())),
                     pa.array(np.concatenate(numbers), pa.int32()),
                     *(pa.array(np.concatenate(x), pa.int64()) for x in (starts, ends, tokens))],
                    ["id", "section", "start", "end", "n_tokens"])

    narrow = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(run, f"id {kind}, section int, start long, end long, n_tokens long").withColumnRenamed("id", id_column)
