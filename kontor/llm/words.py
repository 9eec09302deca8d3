"""Whole Arrow columns of text as numpy arrays: bytes, words and their hashes.

Python objects for single words would dominate the cost of every text operator. Here the words of
many documents are found and hashed together, from the column's own buffers.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
SEPARATORS = b"\x20\x09\x0a\x0b\x0c\x0d"

_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[list(SEPARATORS)] = True
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE = np.random.Generator(np.random.PCG64(20260302)).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_POWERS: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Hashes of all words of a slice in order, and where each text's words start."""

    hashes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that any of their bits can be used."""
    x = x ^ (x >> np.uint64(31))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(29)
    return x


def powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** n, modulo 2 ** 64."""
    kept = _POWERS.get(base)
    if kept is None or len(kept) <= n:
        steps = np.full(max(n, SLICE_BYTES + 1024) + 1, base, np.uint64)
        steps[0] = 1
        _POWERS[base] = kept = np.multiply.accumulate(steps)
    return kept


def text_slices(batch: pa.RecordBatch, column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each slice holds about ``limit`` bytes of text, one row at least."""
    sizes = np.diff(offsets(batch.column(column)))
    ends = np.cumsum(sizes)
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + limit, "right")))
        yield batch.slice(at, to - at)
        at = to


def offsets(texts: pa.Array) -> np.ndarray:
    """Where each text starts and ends in the array's data buffer."""
    kind = np.int64 if pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type) else np.int32
    if not len(texts):
        return np.zeros(1, np.int64)
    return np.frombuffer(texts.buffers()[1], kind)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts in a row, and the offsets at which each starts and ends (nulls are empty)."""
    if texts.null_count:
        texts = texts.fill_null(b"" if pa.types.is_binary(texts.type) or pa.types.is_large_binary(texts.type) else "")
    at = offsets(texts)
    buffer = texts.buffers()[2] if len(texts) else None
    data = np.frombuffer(buffer, np.uint8)[at[0]: at[-1]] if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    return data, at - at[0]


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` takes the hash of any span of the bytes."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE[data] * powers(_BASE, len(data))[: len(data)], out=sums[1:])
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each span: equal bytes hash alike wherever they stand."""
    return mix((sums[ends] - sums[starts]) * powers(_INVERSE, len(sums))[starts])


def words(texts: pa.Array) -> Words:
    """The white-space separated words of each text as 64-bit hashes."""
    data, at = text_bytes(texts)
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(_IS_SPACE[data], out=inside[:-1])
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[at[:-1]] = inside[at[:-1]]
    starts = np.flatnonzero(opens)
    closes = np.zeros(len(data) + 1, bool)
    closes[1:] = inside[:-1] & (~inside[1:] | opens[1:])
    closes[at[1:]] |= inside[np.maximum(at[1:], 1) - 1] & (at[1:] > 0) & (at[1:] > at[:-1])
    ends = np.flatnonzero(closes)
    first = np.searchsorted(starts, at)
    return Words(span_hashes(prefix_sums(data), starts, ends), first[:-1], np.diff(first))


def sums_by_text(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Sum of the values of each text; 0 for a text without any."""
    out = np.zeros(len(starts), values.dtype)
    if full := bool(counts.any()):
        some = counts > 0
        out[some] = np.add.reduceat(values, starts[some])
    return out if full else out
