"""Hashes of words and word shingles, for whole Arrow columns at once.

A word is a run of bytes other than space and the control characters 9-13;
A-Z count as a-z.  A word's hash is a polynomial in its bytes modulo 2**64, so
one running sum over a buffer of text gives every word's hash as a difference.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SHINGLE = 5

_BASE = 0x9E3779B97F4A7C15
_SEGMENT = 1 << 18
_BLOCK_BYTES = 1 << 20


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_POWERS = _powers(_BASE, _SEGMENT)
_INVERSES = _powers(pow(_BASE, -1, 1 << 64), _SEGMENT)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(32))


def blocks(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Row ranges of about 1 MB of text: first row, end row, bytes, row offsets.

    Nulls count as empty texts.  A longer text is a block of its own.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    n = len(texts)
    if not n:
        return
    _, ends, data = texts.buffers()
    offsets = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    first = 0
    while first < n:
        end = int(np.searchsorted(offsets, offsets[first] + _BLOCK_BYTES, "right")) - 1
        end = min(max(end, first + 1), n)
        yield first, end, data[offsets[first]:offsets[end]], offsets[first:end + 1] - offsets[first]
        first = end


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a block, and each row's range among them."""
    hashes, places = [], []
    carried = 0
    for a in range(0, len(data), _SEGMENT):
        part = data[a:a + _SEGMENT]
        text = (part != 32) & (part - np.uint8(9) > 4)
        if not text.any():
            carried = 0
            continue
        first, last = text.copy(), text.copy()
        first[1:] &= ~text[:-1]
        last[:-1] &= ~text[1:]
        cuts = offsets[np.searchsorted(offsets, a):np.searchsorted(offsets, a + len(part))] - a
        first[cuts] = text[cuts]
        inner = cuts[cuts > 0]
        last[inner - 1] = text[inner - 1]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        total = np.zeros(len(part) + 1, np.uint64)
        lower = part + ((part - np.uint8(65) < 26) * np.uint8(32))
        np.cumsum((lower + np.uint64(1)) * _POWERS[:len(part)], out=total[1:])
        h = (total[end] - total[start]) * _INVERSES[start]
        length = int(end[-1] - start[-1])
        if carried and text[0] and not (len(cuts) and cuts[0] == 0):
            shift = np.uint64(pow(_BASE, carried, 1 << 64))
            hashes[-1][-1:] += shift * h[:1]
            if len(h) == 1:
                length += carried
            h, start = h[1:], start[1:]
        carried = length if text[-1] else 0
        if len(h):
            hashes.append(h)
            places.append(start + a)
    if not hashes:
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    return mix(np.concatenate(hashes)), np.searchsorted(np.concatenate(places), offsets)


def sequence_hash(words: np.ndarray) -> np.uint64:
    """One hash of a whole sequence of words."""
    h = np.full(1, len(words) + 1, np.uint64)
    for w in words:
        h = mix(h + w)
    return h[0]


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """Hash of the ``size`` words from each position on; empty if there are fewer."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    h = words[:n].copy()
    for k in range(1, size):
        h *= np.uint64(_BASE)
        h += words[k:k + n]
    return mix(h)


def row_shingles(words: np.ndarray, ranges: np.ndarray) -> Iterator[np.ndarray]:
    """Each row's shingles in text order; a row of one to four words has one, of them all."""
    every = shingles(words)
    for a, b in zip(ranges[:-1].tolist(), ranges[1:].tolist()):
        if b - a >= SHINGLE:
            yield every[a:b - SHINGLE + 1]
        elif b > a:
            yield np.array([sequence_hash(words[a:b])], np.uint64)
        else:
            yield np.empty(0, np.uint64)
