"""Vectorised views of text columns: bytes, words and word shingles as numpy arrays.

Operators that compare texts work on 64-bit hashes of words and word runs.
The functions here compute them for many documents at once from the UTF-8
bytes of an Arrow column, in slices of bounded size, so a worker's memory
does not depend on how many rows Spark puts into a batch.

Words are runs of characters other than blank, tab, line feed, vertical tab,
form feed and carriage return.  A null text counts as an empty one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer text makes a slice of its own.
SLICE_BYTES = 500_000

_U64 = np.uint64
_GOLDEN = _U64(0x9E3779B97F4A7C15)
_BASE = 0x2545F4914F6CDD1D  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 2**64)

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over all 64-bit values, one to one."""
    x = values.astype(_U64, copy=True)
    x += _GOLDEN
    x ^= x >> _U64(30)
    x *= _U64(0xBF58476D1CE4E5B9)
    x ^= x >> _U64(27)
    x *= _U64(0x94D049BB133111EB)
    x ^= x >> _U64(31)
    return x


_BYTE_CODE = mix(np.arange(1, 257, dtype=_U64))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, _U64)
    out[0] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer slice needs them."""

    up = _powers(_BASE, 1024)
    down = _powers(_INVERSE, 1024)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            cls.up, cls.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return cls.up, cls.down


@dataclass
class Texts:
    """Consecutive texts: ``data[bounds[i]:bounds[i + 1]]`` are the bytes of row ``first + i``."""

    first: int
    data: np.ndarray
    bounds: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1


def slices(column: pa.Array | pa.ChunkedArray, limit: int = SLICE_BYTES) -> Iterator[Texts]:
    """The column's texts as byte arrays, at most ``limit`` bytes (or one text) at a time."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if not len(column):
        return
    _, offsets, values = column.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Texts(first, data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        first = last


def window_hashes(texts: Texts, size: int) -> np.ndarray:
    """Hash of the ``size`` bytes from each position (those that run past the slice are left out)."""
    n = len(texts.data)
    if n < size:
        return np.zeros(0, _U64)
    up, down = _Powers.upto(n + 1)
    total = np.zeros(n + 1, _U64)
    np.cumsum(_BYTE_CODE[texts.data] * up[:n], out=total[1:])
    return mix((total[size:] - total[:-size]) * down[:n - size + 1])


def span_hashes(codes: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of the numbers in each span ``codes[start[i]:end[i]]``."""
    up, down = _Powers.upto(len(codes) + 1)
    total = np.zeros(len(codes) + 1, _U64)
    np.cumsum((codes.astype(_U64) + _GOLDEN) * up[:len(codes)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def ranges(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The numbers from each start on, ``length`` of them, one range after the other."""
    total = np.cumsum(length)
    return np.arange(int(total[-1]) if len(total) else 0) + np.repeat(start - total + length, length)


def pack(values: np.ndarray) -> bytes:
    """Bytes of equal weight together, which compresses sorted numbers well."""
    return np.ascontiguousarray(values.view(np.uint8).reshape(len(values), -1).T).tobytes()


def unpack(packed: Iterable[bytes], kind: str) -> np.ndarray:
    """The numbers of all ``packed`` arrays, one array after the other."""
    width = np.dtype(kind).itemsize
    parts = [np.ascontiguousarray(np.frombuffer(p, np.uint8).reshape(width, -1).T).view(kind).ravel() for p in packed]
    return np.concatenate(parts) if parts else np.zeros(0, kind)


@dataclass
class Words:
    """The words of a slice: byte spans, hashes, and for text i the words ``bounds[i]:bounds[i + 1]``."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    bounds: np.ndarray


def words(texts: Texts, lower: bool = True) -> Words:
    """Split a slice into words; with ``lower``, A-Z count as a-z in the hashes."""
    data, n = texts.data, len(texts.data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = ~_SPACE[data]
    edge = np.zeros(n + 1, bool)
    edge[texts.bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    up, down = _Powers.upto(n + 1)
    total = np.zeros(n + 1, _U64)
    np.cumsum(_BYTE_CODE[_LOWER[data] if lower else data] * up[:n], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start]) if n else np.zeros(0, _U64)
    return Words(start, end, hashes, np.searchsorted(start, texts.bounds))


def shingles(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words, and each text's bounds in them.

    A text of fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    count = np.diff(found.bounds)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    bounds = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(bounds[-1]) + np.repeat(found.bounds[:-1] - bounds[:-1], runs)
    length = np.repeat(np.minimum(count, size), runs)
    out = mix(length.astype(_U64))
    padded = np.concatenate([found.hash, np.zeros(size, _U64)])
    for k in range(size):
        out = mix(out + np.where(k < length, padded[at + k], _U64(0)))
    return out, bounds


def distinct_per_text(values: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct values in ascending order, and the new bounds."""
    values = values.copy()
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        values[a:b].sort()
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    new[bounds[:-1][bounds[:-1] < len(values)]] = True
    return values[new], np.concatenate([[0], np.cumsum(new)])[bounds]
