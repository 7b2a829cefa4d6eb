"""Periodic runs: stretches of a text that repeat the same words over and over.

A run is a stretch of consecutive words with smallest period q (words q apart
are equal) that is at least ``LEAST_WORDS`` words and two periods long, and
that no neighbouring word extends. They are found in two steps:

1. Recursive frequency splitting. Every word of a run occurs in it twice or
   more. A word that occurs once within its segment therefore belongs to no
   run and splits the segment. Splitting leaves other words alone in their
   part, so it is repeated until nothing changes.
2. A lag scan of the segments that are left. For a lag p, only every p-th word
   is compared with the one p further on: two periods of any run hold such a
   pair. Where one agrees, hashes tell how far the agreement reaches both ways.

The scan of n words takes n log n comparisons, whatever the periods. Texts are
independent of each other, so the work needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from farebox.llm.blocks import mix, pieces

LEAST_WORDS = 12
# Splitting only spares the scan work, so a text built to split one word at a time may stop here.
MOST_ROUNDS = 200
HITS_AT_ONCE = 1 << 19

_PRIME = np.int64(2**31 - 1)
_BASES = (1_103_515_245, 1_566_083_941)


def frequent_segments(words: np.ndarray, texts: np.ndarray) -> list[tuple[int, int]]:
    """(start, end) of the stretches of ``words`` that can hold runs; ``texts`` numbers each word's text, ascending."""
    n = len(words)
    order = np.lexsort((words, texts))
    same = (words[order[1:]] == words[order[:-1]]) & (texts[order[1:]] == texts[order[:-1]])
    before, after = np.arange(n), np.arange(n)  # the nearest equal word of the text on each side, else the word itself
    before[order[1:][same]] = order[:-1][same]
    after[order[:-1][same]] = order[1:][same]
    split = np.zeros(n, bool)
    segment = texts.astype(np.int64)
    left = np.arange(n)  # words that split nothing yet
    for _ in range(MOST_ROUNDS):
        own = segment[left]
        alone = ((before[left] == left) | (segment[before[left]] != own)) & ((after[left] == left) | (segment[after[left]] != own))
        if not alone.any():
            break
        split[left[alone]] = True
        left = left[~alone]
        segment = texts + np.cumsum(split)
        segment[split] = -1
    if not len(left):
        return []
    edges = np.flatnonzero(np.diff(segment[left])) + 1
    starts = left[np.concatenate(([0], edges))]
    ends = left[np.concatenate((edges - 1, [len(left) - 1]))] + 1
    long = ends - starts >= LEAST_WORDS
    return list(zip(starts[long].tolist(), ends[long].tolist()))


class _Agreement:
    """How far two places of a sequence agree, by two polynomial hashes modulo a prime."""

    def __init__(self, values: np.ndarray):
        self.sums, self.powers = [], []
        for base in _BASES:
            powers = np.ones(1, np.int64)
            factor = base
            while len(powers) <= len(values):
                powers = np.concatenate((powers, powers * factor % _PRIME))
                factor = factor * factor % int(_PRIME)
            digits = (mix(values.astype(np.uint64) + np.uint64(base)) >> np.uint64(33)).astype(np.int64)
            self.sums.append(np.concatenate(([0], np.cumsum(digits * powers[: len(values)] % _PRIME))))
            self.powers.append(powers)

    def equal(self, low: np.ndarray, high: np.ndarray, lag: np.ndarray) -> np.ndarray:
        """Whether the places [low, high) equal those ``lag`` further."""
        same = np.ones(len(low), bool)
        for sums, powers in zip(self.sums, self.powers):
            here = (sums[high] - sums[low]) % _PRIME * powers[lag] % _PRIME
            same &= here == (sums[high + lag] - sums[low + lag]) % _PRIME
        return same

    def reach(self, first: np.ndarray, lag: np.ndarray, backwards: bool) -> np.ndarray:
        """The number of places from ``first`` on (or before it) that equal those ``lag`` further."""
        most = first if backwards else len(self.sums[0]) - 1 - first - lag
        found = np.zeros(len(first), np.int64)
        step = 1 << max(0, int(most.max(initial=0)).bit_length() - 1)
        while step:
            more = found + step
            inside = np.flatnonzero(more <= most)
            at, far = first[inside], more[inside]
            same = self.equal(at - far, at, lag[inside]) if backwards else self.equal(at, at + far, lag[inside])
            found[inside[same]] += step
            step >>= 1
        return found


def find_runs(words: np.ndarray, segments: list[tuple[int, int]]) -> np.ndarray:
    """The runs within ``segments`` as rows (start, length, period), by start and then period."""
    segments = sorted(segments, key=lambda s: s[0] - s[1])  # the longest first, so that a lag's segments lie together
    if not segments:
        return np.zeros((0, 3), np.int64)
    lengths = np.array([e - s for s, e in segments])
    begins = np.concatenate(([0], np.cumsum(lengths + 1)))
    row = np.empty(begins[-1], np.int64)
    for (start, end), at in zip(segments, begins):
        row[at : at + end - start] = words[start:end]
    row[begins[1:] - 1] = -1 - np.arange(len(segments))  # a mark between segments equals nothing
    agreement = _Agreement(row)
    found: list[np.ndarray] = []
    hits: list[tuple[np.ndarray, np.ndarray]] = []

    def settle() -> None:
        first, lag = (np.concatenate(x) for x in zip(*hits))
        hits.clear()
        near = row[first + 1] == row[first + lag + 1]
        near |= row[first - 1] == row[first + lag - 1]  # before the first place comes the last mark
        first, lag = first[near], lag[near]
        least = np.maximum(lag, LEAST_WORDS - lag)  # places in which a run agrees with itself
        half = (least + 1) // 2  # that many of them lie on one side of the pair at least
        after = np.minimum(first + half, len(row) - lag)
        near = agreement.equal(np.maximum(first - half, 0), first, lag) | agreement.equal(first, after, lag)
        first, lag, least = first[near], lag[near], least[near]
        back, on = agreement.reach(first, lag, True), agreement.reach(first, lag, False)
        whole = back + on >= least
        start, length, lag = (first - back)[whole], (back + on + lag)[whole], lag[whole]
        found.append(np.unique(np.stack((start, length, lag), axis=1), axis=0))

    waiting = 0
    for lag in range(1, int(lengths[0]) // 2 + 1):
        last = begins[np.searchsorted(-lengths, -2 * lag, side="right")]
        every = row[:last:lag]
        first = np.flatnonzero(every[1:] == every[:-1]) * lag
        if len(first):
            hits.append((first, np.full(len(first), lag)))
            waiting += len(first)
            if waiting > HITS_AT_ONCE:
                settle()
                waiting = 0
    if hits:
        settle()
    if not found:
        return np.zeros((0, 3), np.int64)
    runs = np.unique(np.concatenate(found), axis=0)
    # Multiples of a period give the same stretch; the smallest counts.
    smallest = np.ones(len(runs), bool)
    smallest[1:] = (runs[1:, :2] != runs[:-1, :2]).any(1)
    runs = runs[smallest]
    place = np.searchsorted(begins, runs[:, 0], side="right") - 1
    runs[:, 0] += np.array([s for s, _ in segments])[place] - begins[place]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text"):
        split = [text.split() for text in pc.fill_null(piece.column("text").cast(pa.large_binary()), b"").to_pylist()]
        counts = np.array([len(w) for w in split])
        ends = np.cumsum(counts)
        words = pd.factorize(np.array([w for text in split for w in text], object))[0].astype(np.int64)
        runs = find_runs(words, frequent_segments(words, np.repeat(np.arange(len(split)), counts)))
        dropped = np.zeros(len(words) + 1, np.int64)
        np.add.at(dropped, runs[:, 0] + runs[:, 2], 1)
        np.add.at(dropped, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(dropped)[:-1] == 0
        text_of = np.searchsorted(ends, runs[:, 0], side="right")
        for i in np.unique(text_of):
            split[i] = [w for w, k in zip(split[i], kept[ends[i] - counts[i] : ends[i]]) if k]
        fields = [runs[:, 0] - (ends - counts)[text_of], runs[:, 1], runs[:, 2]]
        listed = pa.ListArray.from_arrays(
            pa.array(np.concatenate(([0], np.cumsum(np.bincount(text_of, minlength=len(split))))), pa.int32()),
            pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], names=["start", "length", "period"]),
        )
        collapsed = pa.array([b" ".join(w) for w in split], pa.binary())
        yield pa.RecordBatch.from_arrays([piece.column("doc_id"), listed, collapsed], names=["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """The periodic runs of every text, and the text with each run cut down to one period.

    Returns doc_id, runs (array of start, length and period, counted in words,
    by start and then period) and collapsed (the UTF-8 bytes of the words that
    are left, joined by one space), one row per row of ``docs``, whose other
    columns are ignored. Words are split at ASCII white space and compared
    exactly. A word goes if it stands in any run after that run's first period.
    Null, empty and blank texts have no runs and collapse to nothing.
    """
    return docs.select("doc_id", "text").mapInArrow(
        _run_batches, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, runs array<struct<start:long,length:long,period:long>>, collapsed binary"
    )
