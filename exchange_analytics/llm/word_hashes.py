"""Hashes of words and word shingles for whole batches of texts at once.

A word is a run of characters other than the space and the control characters
9 to 13; letters A-Z count as a-z. A word's hash is a polynomial over its
bytes, taken from prefix sums, so the work is a few array passes per batch.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from exchange_analytics.llm.batches import text_bytes

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xC2B2AE3D27D4EB4F)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_VALUE = np.random.Generator(np.random.PCG64(20240701)).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUE[65:91] = _VALUE[97:123]

_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers
    if len(_powers[0]) < n:
        steps = np.empty(max(n, 1 << 20), np.uint64)
        tables = []
        for base in (_BASE, _INVERSE):
            steps[:] = base
            steps[0] = 1
            tables.append(np.cumprod(steps, dtype=np.uint64))
        _powers = tables[0], tables[1]
    return _powers


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = values ^ (values >> np.uint64(33))
    values *= np.uint64(0xFF51AFD7ED558CCD)
    values ^= values >> np.uint64(33)
    values *= np.uint64(0xC4CEB9FE1A85EC53)
    values ^= values >> np.uint64(33)
    return values


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, offsets of the texts, start and end byte of every word, and n + 1 offsets of words by text."""
    raw, offsets = text_bytes(texts)
    inside = ~_SPACE[raw]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < len(raw)]
    starts[edges] = inside[edges]
    last = edges[edges > 0] - 1
    ends[last] = inside[last]
    start = np.flatnonzero(starts)
    return raw, offsets, start, np.flatnonzero(ends) + 1, np.searchsorted(start, offsets)


def hash_spans(raw: np.ndarray, start: np.ndarray, end: np.ndarray, piece: int = 1 << 20) -> np.ndarray:
    """A 64-bit hash of the bytes between each start and end; the spans ascend and do not overlap.

    The bytes are taken in pieces, so that a long text needs little more room than a short one.
    """
    hashes = np.empty(len(start), np.uint64)
    first = 0
    while first < len(start):
        base = int(start[first])
        last = max(first + 1, int(np.searchsorted(end, base + piece, side="right")))
        part = raw[base : int(end[last - 1])]
        power, inverse = _powers_up_to(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_VALUE[part] * power[: len(part)], out=sums[1:])
        low = start[first:last] - base
        hashes[first:last] = mix((sums[end[first:last] - base] - sums[low]) * inverse[low])
        first = last
    return hashes


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for every word, and the n + 1 offsets of words by text."""
    raw, _, start, end, words = word_spans(texts)
    return hash_spans(raw, start, end), words


def shingle_hashes(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words of each text, and their n + 1 offsets.

    A text of fewer words gives one hash of all its words; one without words, none.
    """
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    out_offsets = np.concatenate([[0], np.cumsum(runs)])
    hashes = np.empty(out_offsets[-1], np.uint64)
    if len(words) >= size:
        rolled = np.zeros(len(words) - size + 1, np.uint64)
        for i in range(size):
            rolled *= _STEP
            rolled += words[i : len(words) - size + 1 + i]
        whole = np.flatnonzero(counts >= size)
        first = np.repeat(offsets[whole] - (np.cumsum(runs[whole]) - runs[whole]), runs[whole])
        target = np.repeat(out_offsets[whole] - (np.cumsum(runs[whole]) - runs[whole]), runs[whole])
        step = np.arange(len(first))
        hashes[target + step] = rolled[first + step]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        value = np.full(len(short), n, np.uint64)
        for i in range(n):
            value = value * _STEP + words[offsets[short] + i]
        hashes[out_offsets[short]] = value
    return mix(hashes), out_offsets
