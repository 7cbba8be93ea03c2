"""Whole texts as byte arrays: word bounds and 64-bit names for many documents at once.

The functions work on one Arrow column inside a task.  Texts are joined into
blocks of about a quarter megabyte, so numpy handles many short documents in one
call and the memory for a block does not depend on the batch; a longer text
is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_powers = np.ones(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse modulo 2**64."""
    global _powers
    if len(_powers[0]) < n:
        size = 1 << int(n - 1).bit_length()
        made = []
        for base in (_BASE, _INVERSE):
            row = np.full(size, base, dtype=np.uint64)
            row[0] = 1
            made.append(np.multiply.accumulate(row))
        _powers = made[0], made[1]
    return _powers[0][:n], _powers[1][:n]


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bounds, bytes) for consecutive rows; a null counts as an empty text."""
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, side="right")) - 1)
        yield row, offsets[row : end + 1] - offsets[row], data[offsets[row] : offsets[end]]
        row = end


def fold_table(fold_case: bool) -> np.ndarray:
    """A random 64-bit code for each byte; with ``fold_case`` A-Z share those of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if fold_case:
        codes[65:91] = codes[97:123]
    return codes


def word_names(
    data: np.ndarray, bounds: np.ndarray, separator: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """64-bit names of all words of a block and the bounds of each document's words.

    ``separator`` says for each byte value whether it parts words.
    """
    inside = ~separator[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    filled = np.flatnonzero(np.diff(bounds))
    begins[bounds[filled]] = inside[bounds[filled]]
    ends[bounds[filled + 1] - 1] = inside[bounds[filled + 1] - 1]
    first, last = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    power, inverse = _powers_to(len(data) + 1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(codes[data] * power[:-1], out=total[1:])
    return mix((total[last] - total[first]) * inverse[first]), np.searchsorted(first, bounds)


def sequence_names(names: np.ndarray, length: int) -> np.ndarray:
    """A name for every run of ``length`` consecutive names."""
    out = np.zeros(max(0, len(names) - length + 1), dtype=np.uint64)
    for i in range(length):
        out = mix(out + names[i : i + len(out)]) if len(out) else out
    return out
