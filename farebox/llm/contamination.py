"""Documents that hold a benchmark item, allowing for edits.

An item with an error budget of k edits is cut into k + 1 pieces. Wherever the
item stands with at most k edits, one piece stands unchanged. So exact hits of
pieces, found through a rolling hash, show all places worth a look, and Myers'
bit-parallel edit distance decides there. Letters A-Z are compared in lower
case and white space as single blanks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.blocks import pieces, rolling_hashes, text_bytes

WIDTHS = (12, 6, 3, 1)  # of seeds, in bytes
SHORT = 12  # items below this many bytes only count as whole words
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32


def folded(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes in lower case with single blanks, where each stood)."""
    low = _FOLD[data]
    keep = np.ones(len(low), bool)
    keep[1:] = (low[1:] != 32) | (low[:-1] != 32)
    return low[keep], np.flatnonzero(keep)


def closest(item: bytes, text: bytes) -> tuple[int, int]:
    """(least edit distance of ``item`` to a substring of ``text``, where the first such substring ends)."""
    masks: dict[int, int] = {}
    for i, c in enumerate(item):
        masks[c] = masks.get(c, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    plus, minus, score, best = full, 0, len(item), (len(item), 0)
    for end, c in enumerate(text, 1):
        eq = masks.get(c, 0)
        same = eq | minus
        across = (((eq & plus) + plus) ^ plus) | eq
        up, down = minus | ~(across | plus) & full, plus & across
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(same | up) & full, up & same
        if score < best[0]:
            best = score, end
    return best


class Seeds:
    """The starts of pieces, ``width`` bytes each, and where in which item they stand."""

    def __init__(self, width: int, pieces: list[tuple[int, int, bytes]]):
        hashes = np.array([rolling_hashes(np.frombuffer(seed, np.uint8), width)[0] for _, _, seed in pieces], np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.width, self.hashes = width, hashes[order]
        self.where = np.array([(item, start) for item, start, _ in pieces], np.int64)[order]
        self.marked = np.zeros(1 << 20, bool)
        self.marked[(self.hashes >> np.uint64(44)).astype(np.int64)] = True

    def hits(self, text: np.ndarray) -> np.ndarray:
        """Rows (item, where it would begin in ``text``) of all places where a seed stands."""
        if len(text) < self.width:
            return np.zeros((0, 2), np.int64)
        h = rolling_hashes(text, self.width)
        at = np.flatnonzero(self.marked[(h >> np.uint64(44)).astype(np.int64)])
        low, high = np.searchsorted(self.hashes, h[at], "left"), np.searchsorted(self.hashes, h[at], "right")
        many = high - low
        at = np.repeat(at, many)
        index = np.repeat(low, many) + np.arange(len(at)) - np.repeat(np.cumsum(many) - many, many)
        return np.stack((self.where[index, 0], at - self.where[index, 1]), axis=1)


class Items:
    """Benchmark items and the seeds of their pieces: as wide as the pieces allow, of few different widths."""

    def __init__(self, rows: list[tuple[int, str | None]], error_share: float):
        self.ids, self.texts, self.budgets = [], [], []
        found: dict[int, list[tuple[int, int, bytes]]] = {}
        for item_id, text in rows:
            item = folded(np.frombuffer((text or "").encode(), np.uint8))[0].tobytes().strip()
            if not item:
                continue
            budget = int(len(item) * error_share)
            cuts = np.linspace(0, len(item), budget + 2).astype(int)
            width = next(w for w in WIDTHS if w <= np.diff(cuts).min())
            for start in cuts[:-1]:
                found.setdefault(width, []).append((len(self.ids), int(start), item[start : start + width]))
            self.ids.append(item_id)
            self.texts.append(item)
            self.budgets.append(budget)
        self.seeds = [Seeds(width, pieces) for width, pieces in found.items()]

    def hits(self, text: np.ndarray) -> Iterator[tuple[int, int]]:
        """(item, where it would begin in ``text``), once per item and stretch of the text."""
        for seeds in self.seeds:
            found = seeds.hits(text)
            last: dict[int, int] = {}
            for item, begin in found[np.lexsort((found[:, 1], found[:, 0]))].tolist():
                if item not in last or begin > last[item] + self.budgets[item]:
                    last[item] = begin
                    yield item, begin


def _stands_alone(text: np.ndarray, low: int, high: int, first: int, last: int) -> bool:
    """Whether no letter or digit touches the stretch [low, high) of the document [first, last)."""
    around = [int(text[at]) for at in (low - 1, high) if first <= at < last]
    return not any(c >= 128 or chr(c).isalnum() for c in around)


def _found(known: Items, piece: pa.RecordBatch) -> tuple[dict[tuple[int, int], tuple[int, int, int]], np.ndarray]:
    """(distance, end, start) in the texts' bytes by row of ``piece`` and item, and the offsets of the rows."""
    data, offsets = text_bytes(piece.column("text"))
    text, stood = folded(data)
    first = np.searchsorted(stood, offsets)
    found: dict[tuple[int, int], tuple[int, int, int]] = {}
    for item, begin in known.hits(text):
        pattern, budget = known.texts[item], known.budgets[item]
        # The document with the middle of the place; a seed may also match across two texts.
        row = int(np.searchsorted(first, min(max(begin + len(pattern) // 2, 0), len(text) - 1), "right")) - 1
        low, high = max(first[row], begin - budget), min(first[row + 1], begin + len(pattern) + 2 * budget)
        if high - low < len(pattern) - budget:
            continue
        window = text[low:high].tobytes()
        exact = window.find(pattern)
        distance, end = (0, exact + len(pattern)) if exact >= 0 else closest(pattern, window)
        if len(pattern) < SHORT and not (exact >= 0 and _stands_alone(text, low + exact, low + end, first[row], first[row + 1])):
            continue
        if distance <= budget and (distance, low + end) < found.get((row, item), (budget + 1, 0, 0))[:2]:
            start = end - closest(pattern[::-1], window[:end][::-1])[1]
            found[row, item] = distance, int(low + end), int(low + start)
    return {at: (distance, int(stood[end - 1]) + 1, int(stood[start])) for at, (distance, end, start) in found.items()}, offsets


def _search(items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            found, offsets = _found(items.value, piece)
            rows = np.array([row for row, _ in found], np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc_id").take(pa.array(rows)),
                    pa.array([items.value.ids[i] for _, i in found], pa.int64()),
                    pa.array([x[0] for x in found.values()], pa.int32()),
                    pa.array([x[2] - offsets[r] for r, x in zip(rows, found.values())], pa.int64()),
                    pa.array([x[1] - offsets[r] for r, x in zip(rows, found.values())], pa.int64()),
                ],
                names=["doc_id", "item_id", "distance", "start", "end"],
            )

    return run


def _drop(items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            clean = np.ones(piece.num_rows, bool)
            clean[[row for row, _ in _found(items.value, piece)[0]]] = False
            yield piece.filter(pa.array(clean))

    return run


def _shared_items(docs: DataFrame, benchmark: DataFrame, error_share: float):
    """The items for every task; read one after another, so that only their texts reach the driver."""
    rows = [(r["item_id"], r["text"]) for r in benchmark.select("item_id", "text").toLocalIterator()]
    return docs.sparkSession.sparkContext.broadcast(Items(rows, error_share))


def contaminated(docs: DataFrame, benchmark: DataFrame, error_share: float = 0.05) -> DataFrame:
    """The benchmark items that documents hold, with up to ``error_share`` of an item's bytes edited.

    Returns doc_id, item_id, distance (edits of the closest place) and start
    and end of that place in the text's UTF-8 bytes: one row per document and
    item found, none for clean documents. Null and empty texts hold nothing, and
    null and empty items are never found; items under 12 bytes are found where
    they stand as whole words. ``benchmark`` is a test set of at most some
    100,000 items, which every task holds.
    """
    items = _shared_items(docs, benchmark, error_share)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_search(items), "doc_id long, item_id long, distance int, start long, end long")


def without_contaminated(docs: DataFrame, benchmark: DataFrame, error_share: float = 0.05) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, by the rules of ``contaminated``.

    Each row is judged by its own text, whatever its doc_id: rows without one
    or with a repeated one don't affect others.
    """
    return docs.mapInArrow(_drop(_shared_items(docs, benchmark, error_share)), docs.schema)
