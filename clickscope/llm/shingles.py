"""Sets of hashed word shingles, computed for many texts at once with numpy."""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa

from clickscope.llm.text_arrays import mix, random_words, utf8_column

MOST_WORDS = 16
BLOCK_BYTES = 1 << 17
# A-Z lower-cased, all other bytes as they are; words end at the space and at bytes 9 to 13.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
IN_WORD = np.ones(256, bool)
IN_WORD[[9, 10, 11, 12, 13, 32]] = False


@functools.cache
def _powers() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A random number per byte value, and powers of one odd multiplier and of its inverse modulo 2^64."""
    letters, base = random_words(257, 11)[:256], int(random_words(1, 12)[0])
    up = np.multiply.accumulate(np.r_[np.uint64(1), np.full(BLOCK_BYTES, base, np.uint64)])
    down = np.multiply.accumulate(np.r_[np.uint64(1), np.full(BLOCK_BYTES, pow(base, -1, 2**64), np.uint64)])
    return letters[LOWER], up, down


def word_hashes(data: np.ndarray, offsets: np.ndarray, fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word of each text, and where each text's words start and end.

    A polynomial prefix sum over all bytes gives every word's hash by one
    subtraction; it runs in blocks, so memory beyond the words themselves is fixed.
    """
    letters, up, down = _powers()
    letters = letters if fold_case else random_words(257, 11)[:256]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = IN_WORD[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | first[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | first[1:])) + 1
    before, after, back = (np.empty(len(starts), np.uint64) for _ in range(3))
    total, scale, unscale = np.zeros(1, np.uint64), np.ones(1, np.uint64), np.ones(1, np.uint64)
    for low in range(0, len(data), BLOCK_BYTES):
        part = data[low:low + BLOCK_BYTES]
        sums = np.concatenate((total, letters[part] * up[:len(part)] * scale)).cumsum(dtype=np.uint64)
        a, b = np.searchsorted(starts, (low, low + len(part)))
        before[a:b] = sums[starts[a:b] - low]
        back[a:b] = down[starts[a:b] - low] * unscale
        a, b = np.searchsorted(ends, (low + 1, low + len(part) + 1))
        after[a:b] = sums[ends[a:b] - low]
        total, scale, unscale = sums[-1:], scale * up[len(part)], unscale * down[len(part)]
    return mix((after - before) * back), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, width: int) -> list[np.ndarray]:
    """Per text the ascending distinct hashes of its shingles of ``width`` words; a text of fewer words is one shingle, no words none."""
    words, bounds = word_hashes(*utf8_column(column))
    factors = random_words(MOST_WORDS + 1, 13)
    sums = np.zeros(max(0, len(words) - width + 1), np.uint64)
    for k in range(width):
        sums += words[k:k + len(sums)] * factors[k]
    hashes, sets = mix(sums), []
    for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        count = end - start
        if count >= width:
            own = np.sort(hashes[start:end - width + 1])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif count:
            own = mix((words[start:end] * factors[:count]).sum(keepdims=True) + factors[-1:] * np.uint64(count))
        else:
            own = np.empty(0, np.uint64)
        sets.append(own)
    return sets
