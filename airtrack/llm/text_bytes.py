"""Text columns as flat numpy byte arrays, so that work per byte or word runs without a Python loop."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at once: temporary arrays of eight bytes per byte then fit a processor's cache.
BLOCK_BYTES = 1 << 19

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)

# Bytes of words: ASCII letters and digits, and every byte of a character beyond ASCII.
WORD_BYTE = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint64)


def byte_view(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The rows' UTF-8 bytes laid end to end, and the position where each row starts (with the end added).

    A null row is empty.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    return data[starts[0] : starts[-1]], starts - starts[0]


def blocks(data: np.ndarray, starts: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Runs of whole rows of about ``size`` bytes; a longer row makes a block of its own."""
    row, rows = 0, len(starts) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + size, "right")) - 1)
        yield data[starts[row] : starts[end]], starts[row : end + 1] - starts[row]
        row = end


_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, modulo 2^64."""
    if len(_powers["up"]) < size:
        for key, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
            factors = np.full(max(size, BLOCK_BYTES + 1), base & _MASK, np.uint64)
            factors[0] = 1
            _powers[key] = np.multiply.accumulate(factors)
    return _powers["up"], _powers["down"]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


def window_hashes(data: np.ndarray, first: np.ndarray, length: int | np.ndarray) -> np.ndarray:
    """64-bit hashes of the strings of ``length`` bytes that begin at the positions ``first``."""
    up, down = _tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], out=total[1:])
    return mixed((total[first + length] - total[first]) * down[first])


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, case of A-Z ignored, and the row that each word belongs to."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = WORD_BYTE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[starts] = True
    first = np.flatnonzero(inside[1:-1] & (edge[:-1] | ~inside[:-2]))
    last = np.flatnonzero(inside[1:-1] & (edge[1:] | ~inside[2:]))
    up, down = _tables(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_LOWER[data] * up[: len(data)], out=total[1:])
    hashes = mixed((total[last + 1] - total[first]) * down[first])
    return hashes, np.searchsorted(starts, first, "right") - 1
