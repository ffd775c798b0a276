"""Numpy views of Arrow text columns, and compact coding of sorted integers."""

from __future__ import annotations

import ctypes
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard

_MIX_1, _MIX_2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string or binary column and the offsets of its values; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string()
    column = pa.concat_arrays([column.cast(kind).fill_null(b"" if kind == pa.large_binary() else "")])
    _, offsets, data = column.buffers()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def release_memory() -> None:
    """Hand freed memory back to the system, where the C library can; workers live on and would keep it."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def slices_by_size(batch: pa.RecordBatch, column: str, most_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most_bytes`` of text each (one row at least)."""
    _, offsets = utf8_column(batch.column(column))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + most_bytes, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end
    release_memory()


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> _SHIFT)) * _MIX_1
    x = (x ^ (x >> _SHIFT)) * _MIX_2
    return x ^ (x >> _SHIFT)


def random_words(n: int, seed: int) -> np.ndarray:
    """``n`` fixed odd 64-bit constants; the same seed gives the same ones in every task."""
    return np.random.default_rng(seed).integers(0, 2**63, n, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def pack_numbers(values: np.ndarray) -> bytes:
    """Code 64-bit values byte plane by byte plane, compressed; planes of small values are almost all zero."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return zstandard.ZstdCompressor(level=1).compress(planes.tobytes())


def unpack_numbers(packed: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def pack_sorted(values: np.ndarray) -> bytes:
    """Code ascending values by their gaps: one costs little more than the logarithm of the mean gap."""
    return pack_numbers(np.diff(values, prepend=np.uint64(0)))


def unpack_sorted(packed: bytes) -> np.ndarray:
    return np.cumsum(unpack_numbers(packed), dtype=np.uint64)


def runs_in_pieces(runs: re.Pattern[bytes], data: bytes, letter_run: re.Pattern[bytes] | None = None,
                   piece_bytes: int = 1 << 20) -> Iterator[list[bytes]]:
    """All matches of ``runs``, a pattern of maximal runs, in lists that each cover about ``piece_bytes``.

    Pieces end where a run does, so none is cut. If ``runs`` skips short runs, ``letter_run`` must match any of them.
    """
    start = 0
    while start < len(data):
        end = start + piece_bytes
        cut = (letter_run or runs).match(data, end - 1) if end < len(data) else None
        end = min(len(data), cut.end() if cut else end)
        yield runs.findall(data, start, end)
        start = end
