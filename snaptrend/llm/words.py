"""Words of many texts at once, as numbers that stand for the distinct ones."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts that are split together; a longer text is still split whole.
RUN_BYTES = 2 << 20


def byte_table(separators: bytes, gap: bytes = b" ") -> bytes:
    """For ``bytes.translate``: A-Z become a-z and every byte of ``separators`` becomes ``gap``."""
    table = bytearray(bytes(range(256)).lower())
    for byte in separators:
        table[byte] = gap[0]
    return bytes(table)


def text_runs(batch: pa.RecordBatch, text_column: str, run_bytes: int = RUN_BYTES) -> Iterator[pa.RecordBatch]:
    """``batch`` in slices that hold about ``run_bytes`` of text each."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    cuts = [0, *(np.flatnonzero(np.diff(sizes // run_bytes)) + 1).tolist(), batch.num_rows]
    for start, end in zip(cuts, cuts[1:]):
        if end > start:
            yield batch.slice(start, end - start)


def split_words(texts: pa.Array, table: bytes, mark: bytes = b"") -> tuple[np.ndarray, list[bytes], np.ndarray]:
    """All words of ``texts`` in a row: the number of each, what the numbers stand for, and the words of each text.

    Words are what ``table`` leaves between spaces. The byte ``mark`` is a word of its own. Null texts have no words.
    """
    split = [(text or b"").translate(table) for text in texts.cast(pa.binary()).to_pylist()]
    split = [(text.replace(mark, b" " + mark + b" ") if mark else text).split() for text in split]
    coded = pa.array(chain.from_iterable(split), pa.binary()).dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary.to_pylist(), np.array([len(words) for words in split], dtype=np.int64)
