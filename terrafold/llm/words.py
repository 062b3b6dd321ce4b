"""Hash words and word shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX = np.uint64(0xC2B2AE3D27D4EB4F)
#: Bytes of text hashed at a time; a run without white space is never cut.
_SEGMENT = 1 << 19
#: The six ASCII characters between words.
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A random number for each byte; A-Z share those of a-z.
_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 1 << 63, 256, dtype=np.uint64)
_VALUES[0x41:0x5B] = _VALUES[0x61:0x7B]


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * _MIX
    x = (x ^ (x >> np.uint64(29))) * _BASE
    return x ^ (x >> np.uint64(32))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    steps = np.full(n, base)
    steps[0] = 1
    return np.multiply.accumulate(steps)


def _utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and where each begins and the last one ends; nulls are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    return np.frombuffer(data or b"", np.uint8), bounds


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, and for each text where its words begin in that list (one more entry for the end).

    Words are runs of characters other than the six ASCII white space
    characters; A-Z count as a-z. A word is hashed as a polynomial of its bytes,
    so equal words have equal hashes wherever they stand.
    """
    data, bounds = _utf8(texts)
    hashes, firsts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    at, end = int(bounds[0]), int(bounds[-1])
    powers = inverse = np.zeros(0, np.uint64)
    while at < end:
        to = min(at + _SEGMENT, end)
        while to < end:  # go on to the next white space or end of a text
            blank = np.flatnonzero(_SPACE[data[to : to + _SEGMENT]])
            stop = int(bounds[np.searchsorted(bounds, to)])
            to = min(to + int(blank[0]) if len(blank) else to + _SEGMENT, stop, end)
            if len(blank) or to == stop:
                break
        piece = data[at:to]
        inside = ~_SPACE[piece]
        opens = inside.copy()
        opens[1:] &= ~inside[:-1]
        cuts = bounds[np.searchsorted(bounds, at) : np.searchsorted(bounds, to)] - at
        opens[cuts] = inside[cuts]
        starts = np.flatnonzero(opens)
        if len(piece) > len(powers):
            powers, inverse = _powers(_BASE, len(piece)), _powers(_INVERSE, len(piece))
        if len(starts):
            sums = np.add.reduceat(np.where(inside, _VALUES[piece] * powers[: len(piece)], np.uint64(0)), starts)
            hashes.append(mixed(sums * inverse[starts]))
            firsts.append(starts + at)
        at = to
    return np.concatenate(hashes), np.searchsorted(np.concatenate(firsts), bounds)


def run_hashes(data: np.ndarray, inside: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A 64-bit hash for each run of ``inside`` bytes, by their first bytes; A-Z count as a-z."""
    powers, inverse = _powers(_BASE, len(data)), _powers(_INVERSE, len(data))
    return mixed(np.add.reduceat(np.where(inside, _VALUES[data] * powers, np.uint64(0)), starts) * inverse[starts])


def shingle_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text the sorted hashes of its distinct runs of ``n`` words.

    A text with fewer words has one, made of all of them; one without words has none.
    """
    words, bounds = word_hashes(texts)
    runs = np.zeros(len(words), np.uint64)
    for i in range(n):
        runs[: len(words) - i or None] = mixed(runs[: len(words) - i or None] + words[i:]) if i < len(words) else 0
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= n:
            yield np.unique(runs[a : b - n + 1])
        else:
            short = np.full(min(b - a, 1), np.uint64(b - a))
            for w in words[a:b]:
                short = mixed(short + w)
            yield short
