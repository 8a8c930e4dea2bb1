"""Character shingles and MinHash signatures of many lines at once, with numpy."""

from __future__ import annotations

import numpy as np

from stormcart.llm.text import mix

#: Shingle hashes handled at once.
CACHED = 1 << 15

#: Entries of the table of lines and shingles that is filled at once.
CELLS = 1 << 21

_STEP = np.uint64(0x100000001B3)


def shingle_hashes(codes: np.ndarray, starts: np.ndarray, sizes: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of all shingles of ``width`` characters, line after line.

    ``codes`` holds code points; line k is codes[starts[k]:starts[k] + sizes[k]]. A line of
    fewer characters is one shingle, an empty one too. Returns the hashes and how many each
    line has.
    """
    padded = np.concatenate([codes, np.zeros(width, dtype=codes.dtype)]).astype(np.uint64)
    hashes = np.zeros(len(codes) + 1, dtype=np.uint64)
    for k in range(width):
        hashes = hashes * _STEP + padded[k : k + len(hashes)] + np.uint64(1)
    short = np.flatnonzero(sizes < width)
    own = np.zeros(len(short), dtype=np.uint64)
    for k in range(width):
        own = own * _STEP + np.where(k < sizes[short], padded[starts[short] + k], 0) + np.uint64(1)
    counts = np.maximum(sizes - width + 1, 1)
    change = np.zeros(len(hashes) + 1, dtype=np.int8)
    usual = sizes >= width
    np.add.at(change, starts[usual], 1)
    np.add.at(change, starts[usual] + counts[usual], -1)
    used = np.cumsum(change[:-1], dtype=np.int8).astype(bool)
    found = np.empty(int(counts.sum()), dtype=np.uint64)
    is_short = np.zeros(len(found), dtype=bool)
    is_short[np.cumsum(counts)[short] - 1] = True
    found[~is_short] = hashes[used]
    found[is_short] = own
    return mix(found), counts


def shared_shingles(hashes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many different shingles each two lines share, and how many each line has."""
    line = np.repeat(np.arange(len(counts)), counts)
    _, shingle, times = np.unique(hashes, return_inverse=True, return_counts=True)
    sizes = np.bincount(line[times[shingle] == 1], minlength=len(counts)).astype(np.float64)
    common = np.cumsum(times > 1) - 1  # shingles that occur once are shared by no two lines
    line, shingle = line[times[shingle] > 1], common[shingle[times[shingle] > 1]]
    order = np.argsort(shingle, kind="stable")
    line, shingle = line[order], shingle[order]
    shared = np.zeros((len(counts), len(counts)))
    width = max(1, CELLS // len(counts))
    for begun in range(0, int(shingle[-1]) + 1 if len(shingle) else 0, width):
        part = slice(*np.searchsorted(shingle, [begun, begun + width]))
        holds = np.zeros((len(counts), min(width, int(shingle[-1]) + 1 - begun)), dtype=np.float32)
        holds[line[part], shingle[part] - begun] = 1
        shared += holds @ holds.T
        sizes += holds.sum(axis=1)
    return shared, sizes


def min_hashes(hashes: np.ndarray, counts: np.ndarray, n: int) -> np.ndarray:
    """``n`` MinHash values for each line, from all its shingle hashes."""
    chosen = np.random.default_rng(7)
    factors = chosen.integers(0, 1 << 31, n, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = chosen.integers(0, 1 << 32, n, dtype=np.uint32)
    ends = np.cumsum(counts)
    found = np.empty((n, len(counts)), dtype=np.uint32)
    line = 0
    while line < len(counts):  # few enough lines that their hashes stay in the processor's cache
        begun = ends[line] - counts[line]
        stop = max(line + 1, int(np.searchsorted(ends, begun + CACHED, side="right")))
        own, begins = hashes[begun : ends[stop - 1]], ends[line:stop] - counts[line:stop] - begun
        work = np.empty_like(own)
        for k in range(n):
            np.multiply(own, factors[k], out=work)
            work += shifts[k]
            found[k, line:stop] = np.minimum.reduceat(work, begins)
        line = stop
    return found
