"""Numpy views of Arrow text columns: bytes, words, word hashes and shingles.

Word and shingle hashes are 64 bits wide; two different words collide with a
chance of about 1 in 10^19, which the operators accept as equality.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WHITESPACE = b" \t\n\x0b\x0c\r"
_ODD = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    v = values.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        v ^= v >> np.uint64(shift)
        v *= np.uint64(factor)
    v ^= v >> np.uint64(31)
    return v


def place_codes(count: int) -> np.ndarray:
    """A random odd 64-bit code for each place in a string.

    Summed products of byte and place codes tell strings apart.  Powers of one
    number would not do: modulo 2^64, long strings of a regular pattern then
    get the same hash.
    """
    return mix(np.arange(count, dtype=np.uint64) + np.uint64(0xA5A5)) | np.uint64(1)


def flat_text(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts, one after the other, and the offsets between them."""
    column = pc.fill_null(column, "") if column.null_count else column
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    width = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, width)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_blocks(
    batches: Iterator[pa.RecordBatch], column: str = "text", max_bytes: int = 4 << 20
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Cut batches into blocks of whole rows with at most ``max_bytes`` of text (one row at least)."""
    for batch in batches:
        data, offsets = flat_text(batch.column(column))
        row = 0
        while row < len(batch):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
            yield batch.slice(row, end - row), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
            row = end


def byte_codes(separators: bytes, seed: int = 0) -> np.ndarray:
    """A random 64-bit code for each byte, the same for ``A`` and ``a``; 0 for separators."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) + np.uint64(seed * 1000 + 1)) | np.uint64(1)
    codes[ord("A") : ord("Z") + 1] = codes[ord("a") : ord("z") + 1]
    codes[list(separators)] = 0
    return codes


WORD_CODES = byte_codes(WHITESPACE)


def word_hashes(data: np.ndarray, offsets: np.ndarray, codes: np.ndarray = WORD_CODES) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word (ASCII letters in lower case) and the word offsets of each text."""
    coded = codes[data]
    inside = coded != 0
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = offsets[:-1][offsets[:-1] < len(data)]
    first[edges] = inside[edges]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    gaps = np.diff(starts, append=len(data))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, gaps)
    hashes = np.add.reduceat(coded[starts[0] :] * place_codes(int(gaps.max()))[place], starts - starts[0])
    return mix(hashes), np.searchsorted(starts, offsets)


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every run of ``size`` words; a text with fewer words has its whole sequence as one.

    Returns the hashes and the index of each one's text.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    owner = np.repeat(np.arange(len(counts)), runs)
    first = np.repeat(offsets[:-1], runs) + np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    length = np.minimum(counts, size)[owner]
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    total = np.zeros(len(owner), np.uint64)
    for k in range(size):
        total = total * _ODD + np.where(k < length, padded[first + k], np.uint64(0))
    return mix(total + length.astype(np.uint64)), owner


def sum_runs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum of each run of values, 0 for empty runs; wraps like all 64-bit sums."""
    totals = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return totals[offsets[1:]] - totals[offsets[:-1]]


def gather_runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of every run, one run after the other."""
    ends = np.cumsum(lengths)
    return np.arange(int(ends[-1]) if len(ends) else 0) - np.repeat(ends - lengths, lengths) + np.repeat(starts, lengths)


def binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A binary column of which row ``i`` holds the bytes of ``values[offsets[i]:offsets[i + 1]]``."""
    data = np.ascontiguousarray(values)
    return pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer((offsets * data.itemsize).astype(np.int64)), pa.py_buffer(data)]
    ).cast(pa.binary())
