"""Token counts of byte-level BPE from a transducer instead of merging.

The tokens of a word are fixed by its bytes read left to right: after each
byte, exactly one token can end there, namely the one that BPE keeps apart
from the token before it. What follows depends only on the bytes that may
still belong to a later token and on the tokens that end among them. These
are the transducer's states, and every transition says by how much the
number of tokens changes.

A full transducer for a large vocabulary would be mostly unused, so
transitions are compiled when a text first takes them. All words of a block
advance together, one byte at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.blocks import pieces, text_bytes
from farebox.llm.word_splitter import apart, distinct_words, split_words

MOST_STATES = 150_000  # a worker's table starts anew beyond this size
_NONE = -1


def byte_letters() -> dict[str, int]:
    """The printable character that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class Transducer:
    """States and transitions of one vocabulary, compiled on demand."""

    def __init__(self, model: dict):
        letters = byte_letters()
        raw = lambda token: bytes(letters[c] for c in token)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {(raw(a), raw(b)): k for k, (a, b) in enumerate(pairs)}
        self.tokens = {bytes([b]) for b in range(256)} | {a + b for a, b in self.ranks}
        self.beginnings = {t[:k] for t in self.tokens for k in range(1, len(t))}
        self.apart: dict[tuple[bytes | None, bytes], bool] = {}
        self.clear()

    def clear(self) -> None:
        self.states = [(b"", (None,), (0,))]
        self.numbers = {self.states[0]: 0}
        self.columns = np.full(256, _NONE)
        self.next = np.full((1024, 32), _NONE, np.int32)
        self.change = np.zeros((1024, 32), np.int8)

    def merged(self, word: bytes) -> list[bytes]:
        """The tokens of a short string by the merge rules."""
        parts = [word[k : k + 1] for k in range(len(word))]
        while len(parts) > 1:
            rank, k = min((self.ranks.get((a, b), len(self.ranks)), k) for k, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank == len(self.ranks):
                break
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return parts

    def stays(self, before: bytes | None, token: bytes) -> bool:
        """Whether BPE keeps ``token`` whole and apart from ``before``."""
        if (before, token) not in self.apart:
            self.apart[before, token] = self.merged((before or b"") + token) == [t for t in (before, token) if t]
        return self.apart[before, token]

    def compile(self, state: int, byte: int) -> None:
        """Adds the transition of ``state`` by ``byte``."""
        pending, last, counts = self.states[state]
        text = pending + bytes([byte])
        size = next(n for n in range(len(text), 0, -1) if text[-n:] in self.tokens and self.stays(last[-n], text[-n:]))
        count = counts[-size] + 1
        last, counts = (*last, text[-size:]), (*counts, count)
        keep = next((n for n in range(len(text), 0, -1) if text[-n:] in self.beginnings), 0)
        target = (text[len(text) - keep :], last[-keep - 1 :], tuple(c - count for c in counts[-keep - 1 :]))
        number = self.numbers.setdefault(target, len(self.states))
        if number == len(self.states):
            self.states.append(target)
        if self.columns[byte] == _NONE:
            self.columns[byte] = self.columns.max() + 1
        rows, columns = len(self.states) > len(self.next), self.columns[byte] >= self.next.shape[1]
        if rows or columns:
            more = ((0, rows * len(self.next)), (0, columns * self.next.shape[1]))
            self.next, self.change = np.pad(self.next, more, constant_values=_NONE), np.pad(self.change, more)
        self.next[state, self.columns[byte]], self.change[state, self.columns[byte]] = number, count

    def counts(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The number of tokens of the words at ``starts``."""
        if len(self.states) > MOST_STATES:
            self.clear()
        order = np.argsort(-sizes.clip(max=32767).astype(np.int16), kind="stable") if len(sizes) and sizes.max() < 32767 else np.argsort(-sizes, kind="stable")
        at, longest = starts[order], -sizes[order]
        state, total = np.zeros(len(order), np.int32), np.zeros(len(order), np.int32)
        for k in range(sizes.max() if len(sizes) else 0):
            n = int(np.searchsorted(longest, -k))
            if n <= 4:
                self._finish(data, at[:n], -longest[:n], k, state, total)
                break
            bytes_, now = data[at[:n] + k], state[:n]
            column = self.columns[bytes_]
            to = np.where(column >= 0, self.next[now, column], _NONE)
            new = np.flatnonzero(to == _NONE)
            if len(new):
                for pair in np.unique(now[new].astype(np.int64) << 8 | bytes_[new]).tolist():
                    self.compile(pair >> 8, pair & 255)
                column = self.columns[bytes_]
                to = self.next[now, column]
            total[:n] += self.change[now, column]
            state[:n] = to
        out = np.empty(len(order), np.int32)
        out[order] = total
        return out

    def _finish(self, data: np.ndarray, at: np.ndarray, sizes: np.ndarray, done: int, state: np.ndarray, total: np.ndarray) -> None:
        """The rest of a few very long words, one after another."""
        for w, (start, size) in enumerate(zip(at.tolist(), sizes.tolist())):
            now, count = int(state[w]), int(total[w])
            for byte in data[start + done : start + size].tolist():
                column = self.columns[byte]
                if column < 0 or self.next[now, column] < 0:
                    self.compile(now, byte)
                    column = self.columns[byte]
                count += int(self.change[now, column])
                now = int(self.next[now, column])
            total[w] = count


_compiled: dict[int, Transducer] = {}


def count_tokens(docs: DataFrame, tokenizer: str, limit: int = 1024) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens), one row per row of ``docs``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file on the
    driver. Its special strings inside a text count as one token each. A null
    text counts as empty and has no tokens.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = json.load(file)
    specials = {t["content"].encode(): t["id"] for t in spec["added_tokens"]}
    known = docs.sparkSession.sparkContext.broadcast({"merges": spec["model"]["merges"]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(str(known.value["merges"][-50:]))
        machine = _compiled.get(key) or _compiled.setdefault(key, Transducer(known.value))
        for piece in pieces(batches, "text"):
            data, offsets = text_bytes(piece.column("text"))
            parts, owner, special = apart(data, offsets, specials)
            starts, first = split_words(data, parts)
            _, one, same = distinct_words(data, starts)
            counts = machine.counts(data, starts[one], starts[one + 1] - starts[one])
            sums = np.concatenate(([0], np.cumsum(counts[same], dtype=np.int64)))
            tokens = np.where(special >= 0, 1, sums[first[1:]] - sums[first[:-1]])
            n = np.bincount(owner, tokens, len(offsets) - 1).astype(np.int64)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(np.diff(offsets)), pa.array(n), pa.array(n > limit)], names=["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
