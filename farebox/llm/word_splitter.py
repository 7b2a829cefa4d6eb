"""The word boundaries of byte-level BPE tokenizers, found by a small transducer.

The tokenizer's split pattern puts contractions, letters, numbers and other
signs into words of their own, each with one blank before it, and leaves the
last of several white spaces to the next word. Read left to right, that takes
nine states; a transition says whether a word begins at this character or, in
hindsight, at the one before.

A block of texts is one array of character classes, cut into chunks of equal
length. Each chunk is first run from every state at once, which gives its map
from states to states. Composing the maps in a parallel prefix scan gives the
state at the start of each chunk, and a second run writes the boundaries. So
a very long text costs what many short ones do.
"""

from __future__ import annotations

import unicodedata

import numpy as np

from farebox.llm.blocks import prefix_hashes, substring_hashes

CHUNK = 256
_SPACES = {9, 10, 11, 12, 13, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000}
_CLASSES = ["letter", "number", "other", "blank", "space", "quote", "s", "r", "l", "e", "end"]
_STATES = ["fresh", "letter", "number", "other", "blank", "space", "quote", "quote r", "quote l"]
_UNKNOWN = 255


def _move(state: str, kind: str) -> tuple[str, bool, bool]:
    """(next state, whether a word begins here, whether one began at the character before)."""
    letter = kind in ("letter", "s", "r", "l", "e")
    home = "letter" if letter else kind
    white = kind in ("blank", "space")
    if kind == "end":
        return "fresh", False, state.startswith("quote ")
    if state == "blank":
        return (kind, False, False) if white else ("other" if kind == "quote" else home, False, True)
    if state == "space":
        return (kind, False, False) if white else (home, True, True)
    if state == "other" and kind in ("other", "quote"):
        return "other", False, False
    if state == "quote":
        if kind in ("other", "quote"):
            return "other", False, False
        if kind in ("s", "r", "l"):
            return {"s": "fresh", "r": "quote r", "l": "quote l"}[kind], False, False
    if (state, kind) in (("quote r", "e"), ("quote l", "l")):
        return "fresh", False, False
    if state.startswith("quote "):
        return home, not letter, True
    return home, state != home, False


_NEXT, _HERE, _BEFORE = (np.zeros((len(_STATES), 16), np.uint8) for _ in range(3))
for _i, _state in enumerate(_STATES):
    for _j, _kind in enumerate(_CLASSES):
        _to, _HERE[_i, _j], _BEFORE[_i, _j] = _move(_state, _kind)
        _NEXT[_i, _j] = _STATES.index(_to)
_TURN = (_NEXT << 4).ravel()  # a state's row in the flattened tables
_CUT = (_HERE | _BEFORE << 1).ravel()

_kinds = np.full(0x110000, _UNKNOWN, np.uint8)


def _classes(points: np.ndarray) -> np.ndarray:
    """The class of each code point; each is looked up in the Unicode tables once per process."""
    kinds = _kinds[points]
    for p in np.unique(points[kinds == _UNKNOWN]).tolist():
        major = unicodedata.category(chr(p))[0]
        name = "blank" if p == 32 else "space" if p in _SPACES else {"L": "letter", "N": "number"}.get(major, "other")
        _kinds[p] = _CLASSES.index({39: "quote", 101: "e", 108: "l", 114: "r", 118: "r"}.get(p, "s" if chr(p) in "stmd" else name))
    return kinds if not (kinds == _UNKNOWN).any() else _kinds[points]


def _starts(kinds: np.ndarray) -> np.ndarray:
    """Where words begin in an array of classes."""
    n = -(-len(kinds) // CHUNK)
    chunks = np.full(n * CHUNK, _CLASSES.index("end"), np.uint8)
    chunks[: len(kinds)] = kinds
    chunks = np.ascontiguousarray(chunks.reshape(n, CHUNK).T)
    maps = np.repeat(np.arange(len(_STATES), dtype=np.uint8)[:, None] << 4, n, axis=1)
    for column in chunks:
        maps = _TURN[maps | column]
    maps >>= 4
    reach = 1
    while reach < n:  # after this turn, each map covers the 2 * reach chunks that end with its own
        maps[:, reach:] = np.take_along_axis(maps[:, reach:], maps[:, :-reach], axis=0)
        reach *= 2
    state = np.concatenate(([0], maps[0, :-1])).astype(np.uint8) << 4
    cuts = np.empty((CHUNK, n), np.uint8)
    for k, column in enumerate(chunks):
        at = state | column
        cuts[k], state = _CUT[at], _TURN[at]
    cuts = cuts.T.ravel()
    begins = (cuts & 1).astype(bool)
    begins[:-1] |= cuts[1:] > 1
    return begins[: len(kinds)]


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first byte of each word and the total, first word of each text and the total) of UTF-8 texts."""
    if not len(data):
        return np.zeros(1, np.int64), np.zeros(len(offsets), np.int64)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    leads = np.flatnonzero((data & 0xC0) != 0x80)
    rows = np.searchsorted(leads, offsets)
    place = np.arange(len(points)) + np.repeat(np.arange(len(offsets) - 1), np.diff(rows))
    kinds = np.full(len(points) + len(offsets) - 1, _CLASSES.index("end"), np.uint8)
    kinds[place] = _classes(points)
    starts = leads[_starts(kinds)[place]]
    return np.append(starts, len(data)), np.searchsorted(starts, offsets)


def apart(data: np.ndarray, offsets: np.ndarray, specials: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts cut around special strings: (offsets of the parts, text of each part, its special id or -1)."""
    raw, cuts = data.tobytes(), []
    for word, number in specials.items():
        at = raw.find(word)
        while at >= 0:
            if np.searchsorted(offsets, at, "right") == np.searchsorted(offsets, at + len(word), "left"):
                cuts.append((at, at + len(word), number))
                at = raw.find(word, at + len(word))
            else:  # across two texts
                at = raw.find(word, at + 1)
    texts = np.arange(len(offsets) - 1)
    if not cuts:
        return offsets, texts, np.full(len(texts), -1)
    bounds = np.array([x for a, b, _ in cuts for x in (a, b)], np.int64)
    merged = np.sort(np.concatenate((offsets, np.setdiff1d(bounds, offsets))), kind="stable")
    owner = np.searchsorted(offsets[1:], merged[:-1], "right")
    # Empty texts share their offset with the next one: give every text at least its own part.
    same = merged[1:] == merged[:-1]
    if same.any():
        owner[same] = np.flatnonzero(np.diff(offsets) == 0)
    numbers = np.full(len(owner), -1)
    ids = {a: number for a, _, number in cuts}
    for k in np.flatnonzero(~same):
        numbers[k] = ids.get(int(merged[k]), -1)
    return merged, owner, numbers


def distinct_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ascending hashes of the spellings, a word of each, the spelling of each word)."""
    hashes = substring_hashes(prefix_hashes(data), starts[:-1], starts[1:])
    return np.unique(hashes, return_index=True, return_inverse=True)
