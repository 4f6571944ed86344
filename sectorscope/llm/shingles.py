"""Sets of word shingles as sorted 64-bit hashes, computed over whole buffers of text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from sectorscope.llm.workspace import SLICE_BYTES, text_slices

WORDS = 5

_SPACES = b" \t\n\v\f\r"
_random = np.random.Generator(np.random.PCG64(20240501))


def _odd(count: int) -> np.ndarray:
    return _random.integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


# A random value for each byte; A-Z share those of a-z and white space counts nothing.
_BYTE = _odd(256)
_BYTE[65:91] = _BYTE[97:123]
_BYTE[list(_SPACES)] = 0
_IS_SPACE = np.isin(np.arange(256), list(_SPACES))
_PLACE = _odd(WORDS)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _powers(base: int, count: int) -> np.ndarray:
    """The first ``count`` powers of ``base`` modulo 2**64, by doubling."""
    powers = np.ones(1, np.uint64)
    while len(powers) < count:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), 1 << 64))])
    return powers[:count]


_UP, _DOWN = _powers(_BASE, 2 * SLICE_BYTES), _powers(_INVERSE, 2 * SLICE_BYTES)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def word_hashes(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start offset of every white-space separated word, with A-Z lower-cased."""
    hashes, offsets, at = [], [], 0
    while at < len(text):
        end = len(text)
        if end - at > SLICE_BYTES:  # cut at white space; a longer word stays whole
            end = max(text.rfind(c, at, at + SLICE_BYTES) for c in _SPACES) + 1
            if end <= at:
                later = [text.find(c, at) for c in _SPACES]
                end = min((p for p in later if p >= 0), default=len(text) - 1) + 1
        data = np.frombuffer(text, np.uint8, end - at, at)
        space = _IS_SPACE[data]
        starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]]))
        if len(starts):
            up, down = _UP, _DOWN
            if len(data) > len(up):
                up, down = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
            sums = np.add.reduceat(_BYTE[data] * up[:len(data)], starts)
            hashes.append(_mix(sums * down[starts]))
            offsets.append(starts + at)
        at = end
    if not hashes:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    return np.concatenate(hashes), np.concatenate(offsets)


def shingle_sets(texts: list[bytes], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, sorted within each text, and how many each text has.

    A text of fewer than ``words`` words has its whole word sequence as one shingle; a text
    without words has none.
    """
    hashes, starts = word_hashes(b"\n".join(texts))
    begins = np.cumsum([0] + [len(t) + 1 for t in texts])
    bounds = np.searchsorted(starts, begins)
    counts = np.diff(bounds)
    full = np.zeros(max(0, len(hashes) - words + 1), np.uint64)
    for place in range(words if len(full) else 0):
        full += hashes[place:place + len(full)] * _PLACE[place]
    full = _mix(full)
    sets, sizes = [], np.zeros(len(texts), np.int64)
    for i, (first, count) in enumerate(zip(bounds[:-1], counts)):
        if count >= words:
            own = np.sort(full[first:first + count - words + 1])
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        elif count:
            parts = hashes[first:first + count] * _PLACE[:count]
            own = _mix(np.array([parts.sum() + np.uint64(count)], np.uint64))
        else:
            continue
        sets.append(own)
        sizes[i] = len(own)
    return (np.concatenate(sets) if sets else np.empty(0, np.uint64)), sizes


def shingled(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``shingle_sets`` over a column in bounded slices: first position, shingles, sizes."""
    for first, held in text_slices(texts):
        yield first, *shingle_sets(held)
