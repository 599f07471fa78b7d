"""Texts of an Arrow column as NumPy arrays, and word hashes computed on whole blocks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 17

_rng = np.random.Generator(np.random.PCG64(20240229))
BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 2**64)
_MIX = np.uint64(0xBF58476D1CE4E5B9)

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
# Kinds of bytes: 0 parts words, and a word is a run of one other kind.
WORDS = np.ones(256, np.uint8)
WORDS[[9, 10, 11, 12, 13, 32]] = 0


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    h = h ^ (h >> np.uint64(30))
    h *= _MIX
    h ^= h >> np.uint64(29)
    return h


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its rows; null is empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets.astype(np.int64)


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Consecutive rows of about ``limit`` bytes: first row, their bytes, row offsets from 0.

    A row longer than ``limit`` makes a block of its own.
    """
    data, offsets = column_bytes(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


class Words:
    """Words of a block: byte range, row and hash of each; rows' first words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, kinds: np.ndarray = WORDS, lower: bool = False):
        kind = np.zeros(len(data) + 2, np.uint8)
        np.take(kinds, data, out=kind[1:-1])
        turn = kind[1:] != kind[:-1]
        turn[offsets] = True  # texts may meet without a separator between them
        edges = np.flatnonzero(turn)
        word = kind[edges[:-1] + 1] != 0
        starts, ends = edges[:-1][word], edges[1:][word]
        self.data = LOWER[data] if lower else data
        self.starts, self.ends = starts, ends
        self.first = np.searchsorted(starts, offsets)
        self.row = np.repeat(np.arange(len(offsets) - 1), np.diff(self.first))

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        out = np.empty(len(self), np.uint64)
        i = 0
        while i < len(self):
            base = self.starts[i]
            j = max(i + 1, int(np.searchsorted(self.ends, base + BLOCK_BYTES, "right")))
            codes = BYTE_CODES[self.data[base : self.ends[j - 1]]]
            up, back = _powers(len(codes) + 1)
            total = np.zeros(len(codes) + 1, np.uint64)
            np.cumsum(codes * up[: len(codes)], out=total[1:])
            s, e = self.starts[i:j] - base, self.ends[i:j] - base
            out[i:j] = (total[e] - total[s]) * back[s]
            i = j
        return mixed(out)


_POWERS: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's multiplier and of its inverse, at least ``n`` of each."""
    if "of" not in _POWERS or len(_POWERS["of"][0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        _POWERS["of"] = tuple(
            np.concatenate([np.ones(1, np.uint64), np.cumprod(np.full(size - 1, step, np.uint64))]) for step in (_STEP, _STEP_BACK)
        )
    return _POWERS["of"]


def doubled(h: np.ndarray, half: int) -> np.ndarray:
    """Hashes of runs of ``2 * half`` symbols from those of ``half`` symbols."""
    if len(h) <= half:
        return h[:0]
    out = h[:-half] * np.uint64(0xD6E8FEB86659FD93)
    out += h[half:]
    out ^= out >> np.uint64(32)
    return out


def sliding_min(h: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    reach = 1
    while 2 * reach <= width:
        h = np.minimum(h[:-reach], h[reach:])
        reach *= 2
    return np.minimum(h[: len(h) - (width - reach)], h[width - reach :]) if width > reach else h
