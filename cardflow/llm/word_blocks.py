"""Words of many texts at once, as numpy arrays.

Texts are put one after another in a single buffer, where every space ends a
word.  Arrow then numbers the different words, so each of them is handled once
in Python however often it occurs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Text is processed in blocks of about this many bytes, to bound a task's memory.
BLOCK_BYTES = 16 << 20


def blocks(batches: Iterator[pa.RecordBatch], text: str = "text",
           limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows with their texts as UTF-8, cut so that a block holds about ``limit`` bytes.

    Null counts as empty.  A single text is never cut.
    """
    for batch in batches:
        place = batch.schema.get_field_index(text)
        lengths = pc.fill_null(pc.binary_length(batch.column(place)), 0)
        sizes = np.cumsum(lengths.to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(sizes):
            before = sizes[start - 1] if start else 0
            end = max(int(np.searchsorted(sizes, before + limit, side="right")), start + 1)
            rows = batch.slice(start, end - start)
            # Only the block's own texts are copied, not those of the whole batch.
            yield rows, [t or b"" for t in rows.column(place).cast(pa.large_binary()).to_pylist()]
            start = end


def number_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """(word number, text number) of every word in order, and the words by number.

    Only the space (0x20) separates words here; callers translate other separators to it.
    """
    data = b" ".join(texts) + b" "
    ends = np.flatnonzero(np.frombuffer(data, np.uint8) == 0x20) + 1
    offsets = np.concatenate([np.zeros(1, np.int64), ends])
    # Each word comes with the space behind it; a lone space is no word.
    words = pa.Array.from_buffers(pa.large_binary(), len(ends),
                                  [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    numbered = words.dictionary_encode()
    is_word = np.diff(offsets) > 1
    limits = np.cumsum([len(t) + 1 for t in texts], dtype=np.int64)
    text_of = np.searchsorted(limits, offsets[:-1][is_word], side="right")
    return (numbered.indices.to_numpy()[is_word], text_of,
            [w[:-1] for w in numbered.dictionary.to_pylist()])


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that all bits of the result depend on all bits given."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))
