"""Word shingle sets of texts as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np

from farebox.llm.blocks import mix, prefix_hashes, substring_hashes

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_TURN = np.uint64(0xD6E8FEB86659FD93)


def word_hashes(data: np.ndarray, offsets: np.ndarray, breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """(hash of each word, first word of each row and the total): words are runs without ``breaks`` (ASCII white space), A-Z lower-cased."""
    solid = ~breaks[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edges = offsets[:-1][(offsets[:-1] < offsets[1:])]
    begins[edges] = solid[edges]
    starts = np.flatnonzero(begins)
    finishes = np.zeros(len(data) + 1, bool)
    finishes[1:] = solid
    finishes[:-1] &= ~solid
    finishes[0] = False
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    finishes[inner] |= solid[inner - 1]
    ends = np.flatnonzero(finishes)
    return substring_hashes(prefix_hashes(_LOWER[data]), starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int) -> list[np.ndarray]:
    """The sorted distinct shingles of each row: ``words`` consecutive words, or the whole sequence where there are fewer."""
    hashes, first = word_hashes(data, offsets)
    if not len(hashes):
        return [np.zeros(0, np.uint64)] * (len(offsets) - 1)
    rolled = hashes[: max(0, len(hashes) - words + 1)].copy()
    for k in range(1, words):
        rolled = mix(rolled * _TURN + hashes[k : k + len(rolled)])
    out = []
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= words:
            row = np.sort(rolled[a : b - words + 1])
            out.append(row[np.concatenate(([True], row[1:] != row[:-1]))])
        elif b > a:
            whole = np.uint64(b - a)
            for h in hashes[a:b]:
                whole = mix(np.array([whole], np.uint64) * _TURN + h)[0]
            out.append(np.array([whole], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
