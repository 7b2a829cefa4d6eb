"""Removal of passages that already stand in an earlier document.

A byte goes when a string of ``length`` bytes that covers it also starts in a
document with a smaller id. Strings are judged on the input, so one pass says
for every document what is left.

Documents are packed into blocks of a few megabytes, which later steps join by
block number. Every window of ``length`` bytes holds an anchor: the substring
of half that length with the smallest hash. Equal windows have equal anchors,
so:

1. Anchor hashes meet, once per block, in partitions by hash range. Blocks
   learn which of their anchors occur elsewhere.
2. Those anchors go out again with the bytes that any window around them can
   cover. Contexts that repeat inside a block are settled there, so a passage
   that very many documents share counts once per block.
3. Each partition builds a Burrows-Wheeler transform over its distinct
   contexts and extends string intervals backwards, breadth first. This finds
   the places where neighbouring suffixes part after 0, 1, 2, ... common
   bytes. It stops at ``length``: suffixes that have not parted by then share
   a whole window, and the smallest document of each such run is known.
4. The covered byte ranges return to their blocks and are cut out.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.blocks import mix, pieces, prefix_hashes, rolling_hashes, staged, substring_hashes, text_bytes

BLOCK = 2 << 20
PARTITION_TEXT = 8 << 20
CHUNK = 1 << 20
_GAP = 0xFF  # no UTF-8 text holds this byte
_FAR = np.iinfo(np.int64).max
_ZSTD = {"codec": "zstd", "asbytes": True}


def _squeeze(values: np.ndarray) -> bytes:
    """Integers as compressed byte planes of their differences."""
    values = np.diff(values.astype(np.int64), prepend=0).view(np.uint64)
    return len(values).to_bytes(4, "little") + pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), **_ZSTD)


def _unsqueeze(raw: bytes) -> np.ndarray:
    n = int.from_bytes(raw[:4], "little")
    planes = np.frombuffer(pa.decompress(raw[4:], decompressed_size=8 * n, codec="zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(8, n).T).view(np.int64).ravel())


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece in pieces(batches, "text", BLOCK):
        data, offsets = text_bytes(piece.column("text"))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([uuid.uuid4().int >> 65]),
                pa.array([piece.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                pa.array([np.diff(offsets)], pa.list_(pa.int64())),
                pa.array([pa.compress(np.ascontiguousarray(data), **_ZSTD) if len(data) else b""], pa.binary()),
                pa.array([len(data)]),
                *[pa.ListArray.from_arrays(pa.array([0, piece.num_rows], pa.int32()), c) for c in piece.columns[2:]],
            ],
            names=["block", "ids", "sizes", "body", "n_bytes", *piece.schema.names[2:]],
        )


class _Block:
    """The texts of one packed row, each followed by a gap byte."""

    def __init__(self, batch: pa.RecordBatch, row: int):
        self.block = batch.column("block")[row].as_py()
        ids = batch.column("ids")[row].values
        self.ids = ids.fill_null(_FAR).to_numpy(zero_copy_only=False)  # a document without id precedes none
        self.doc_ids = ids
        sizes = batch.column("sizes")[row].values.to_numpy()
        self.starts = np.cumsum(sizes + 1) - sizes - 1
        self.ends = self.starts + sizes
        self.data = np.full(sizes.sum() + len(sizes), _GAP, np.uint8)
        n = batch.column("n_bytes")[row].as_py()
        if n:
            inside = np.ones(len(self.data), bool)
            inside[self.ends] = False
            self.data[inside] = np.frombuffer(pa.decompress(batch.column("body")[row].as_py(), decompressed_size=n, codec="zstd", asbytes=True), np.uint8)

    def anchors(self, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(position, start, end, 48-bit hash) of each anchor, with the range of the windows inside a document that have it."""
        gram = length // 2
        width, n = length - gram + 1, len(self.data) - gram + 1
        if n < width:
            return (np.zeros(0, np.int64),) * 4
        h = rolling_hashes(self.data, gram)
        low = np.uint64(0xFFFF)
        best = (h & ~low) | (np.arange(n, dtype=np.uint64) & low)
        reach = 1
        while reach < width:
            step = min(reach, width - reach)
            best = np.minimum(best[:-step], best[step:])
            reach += step
        inside = np.ones(len(best), bool)
        for start, end in zip(self.starts, self.ends):
            inside[max(start, end - length + 1) : end + 1] = False
        windows = np.flatnonzero(inside)
        if not len(windows):
            return (np.zeros(0, np.int64),) * 4
        at = windows + ((best[windows] - windows.astype(np.uint64)) & low).astype(np.int64)
        first = np.flatnonzero(np.concatenate(([True], (at[1:] != at[:-1]) | (np.diff(windows) > 1))))
        last = np.concatenate((first[1:], [len(at)])) - 1
        return at[first], windows[first], windows[last] + length, (mix(h[at[first]] | low) >> np.uint64(16)).astype(np.int64)


def _split(values: np.ndarray, parts: int) -> np.ndarray:
    """Where the ranges of ``parts`` equal parts of the 48-bit integers begin in sorted ``values``."""
    return np.searchsorted(values, [(k << 48) // parts for k in range(parts + 1)])


def _ask(length: int, parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = _Block(batch, row)
                hashes = np.unique(block.anchors(length)[3])
                cuts = _split(hashes, parts)
                full = np.flatnonzero(np.diff(cuts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full.astype(np.int32)), pa.array(np.full(len(full), block.block)), pa.array([_squeeze(hashes[cuts[k] : cuts[k + 1]]) for k in full], pa.binary())],
                    names=["part", "block", "hashes"],
                )

    return run


def _answer(table: pa.Table) -> pa.Table:
    """The hashes of each block that another block has too."""
    blocks = table.column("block").to_pylist()
    lists = [_unsqueeze(x) for x in table.column("hashes").to_pylist()]
    values = np.sort(np.concatenate(lists))
    shared = np.unique(values[1:][values[1:] == values[:-1]])
    found = []
    for x in lists:
        at = np.searchsorted(shared, x)
        found.append(x[(at < len(shared)) & (shared[np.minimum(at, len(shared) - 1)] == x)] if len(shared) else x[:0])
    keep = [k for k, x in enumerate(found) if len(x)]
    return pa.table({"block": pa.array([blocks[k] for k in keep], pa.int64()), "hashes": pa.array([_squeeze(found[k]) for k in keep], pa.binary())})


def _contexts(length: int, parts: int):
    side = length - length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = _Block(batch, row)
                at, low, high, hashes = block.anchors(length)
                if not len(at):
                    continue
                values, where, counts = np.unique(hashes, return_inverse=True, return_counts=True)
                asked = batch.column("asked")[row].as_py()
                elsewhere = np.isin(values, np.concatenate([_unsqueeze(x) for x in asked])) if asked else np.zeros(len(values), bool)
                keep = ((counts > 1) | elsewhere)[where]
                at, low, high, hashes = at[keep], low[keep], high[keep], hashes[keep]
                doc = np.searchsorted(block.ends, at)
                same = mix(substring_hashes(prefix_hashes(block.data), low, high) + (at - low).astype(np.uint64))
                order = np.lexsort((block.ids[doc], same))
                new = np.concatenate(([True], same[order][1:] != same[order][:-1]))[: len(order)]
                first = np.empty(len(order), np.int64)
                first[order] = block.ids[doc][order][np.flatnonzero(new)][np.cumsum(new) - 1]
                settled = first < block.ids[doc]
                if settled.any():
                    yield _ranges([int(block.block % parts)], [block.block], [_merged(low[settled], high[settled])])
                ask = np.flatnonzero(~settled)
                ask = ask[np.argsort(hashes[ask], kind="stable")]
                padded = np.concatenate((np.full(side, _GAP, np.uint8), block.data, np.full(length, _GAP, np.uint8)))
                views = np.lib.stride_tricks.sliding_window_view(padded, side + length)
                cuts = _split(hashes[ask], parts)
                for k in np.flatnonzero(np.diff(cuts)):
                    own = ask[cuts[k] : cuts[k + 1]]
                    columns = np.arange(-side, length)
                    rows = np.where((columns >= (low - at)[own, None]) & (columns < (high - at)[own, None]), views[at[own]], np.uint8(_GAP))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([int(k)], pa.int32()), pa.array([block.block]), pa.array([_squeeze(at[own])], pa.binary()), pa.array([_squeeze(block.ids[doc[own]])], pa.binary()), pa.array([pa.compress(rows, **_ZSTD)], pa.binary())],
                        names=["part", "block", "starts", "ends", "contexts"],
                    )

    return run


def _ranges(part: list[int], block: list[int], ranges: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    starts, ends = ([_squeeze(r[k]) for r in ranges] for k in (0, 1))
    return pa.RecordBatch.from_arrays(
        [pa.array(part, pa.int32()), pa.array(block, pa.int64()), pa.array(starts, pa.binary()), pa.array(ends, pa.binary()), pa.nulls(len(part), pa.binary())],
        names=["part", "block", "starts", "ends", "contexts"],
    )


def _merged(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of byte ranges as disjoint ranges in order."""
    if not len(starts):
        return starts, ends
    order = np.argsort(starts, kind="stable")
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    new = np.concatenate(([True], starts[1:] > reach[:-1]))
    return starts[new], reach[np.concatenate((new[1:], [True]))]


def common_windows(text: np.ndarray, length: int) -> np.ndarray:
    """For every position of ``text``, a number that positions share exactly if their next ``length`` bytes are equal.

    Suffixes are sorted by ``length`` bytes or more. Their transform is then
    read backwards: level k takes the intervals of suffixes that share k bytes,
    extends them by each byte before them, and marks where the longer strings'
    intervals end. An interval whose end is marked already brings nothing new.
    """
    n = len(text)
    padded = np.concatenate((text, np.full(8, _GAP, np.uint8)))
    key = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(padded, 8)[:n]).view(">u8").ravel().astype(np.uint64)
    reach = 8
    while True:
        order = np.argsort(key, kind="stable")
        if reach >= length:
            break
        ranks = np.empty(n, np.uint64)
        ranks[order] = np.cumsum(np.concatenate(([0], key[order][1:] != key[order][:-1]))).astype(np.uint64)
        behind = np.full(n, n, np.uint64)
        behind[: max(0, n - reach)] = ranks[reach:]
        key = ranks * np.uint64(n + 1) + behind
        reach *= 2
    before = text[order - 1]
    by_byte = np.argsort(before, kind="stable")
    step = np.empty(n, np.int64)
    step[by_byte] = np.arange(n)
    follows, leads = np.full(n, n), np.full(n, -1)
    alike = before[by_byte][1:] == before[by_byte][:-1]
    follows[by_byte[:-1][alike]] = by_byte[1:][alike]
    leads[by_byte[1:][alike]] = by_byte[:-1][alike]
    parted = np.zeros(n + 1, bool)
    low, high = np.array([0]), np.array([n])
    for _ in range(length):
        sizes = high - low
        owner = np.repeat(np.arange(len(low)), sizes)
        rows = np.arange(len(owner)) + np.repeat(low - (np.cumsum(sizes) - sizes), sizes)
        first, last = leads[rows] < low[owner], follows[rows] >= high[owner]
        a, b = np.flatnonzero(first), np.flatnonzero(last)
        b = b[~parted[step[rows[b]] + 1]]
        if not len(b):
            break
        tag_a, tag_b = owner[a] * 256 + before[rows[a]], owner[b] * 256 + before[rows[b]]
        sort = np.argsort(tag_a)
        low, high = step[rows[a[sort[np.searchsorted(tag_a, tag_b, sorter=sort)]]]], step[rows[b]] + 1
        parted[high] = True
    classes = np.empty(n, np.int64)
    classes[order] = np.cumsum(parted[:n])
    return classes


def _seen_before(rows: np.ndarray, docs: np.ndarray, gram: np.ndarray, whole: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end) of the ranges of contexts that some context of a smaller document holds.

    Contexts come sorted by anchor, content and document. Equal contexts count
    once, under their smallest document, and the transform is built over those
    whose anchor has several.
    """
    new = np.concatenate(([True], (whole[1:] != whole[:-1]) | (gram[1:] != gram[:-1])))
    heads = np.flatnonzero(new)
    offsets = rows.shape[1] - length + 1
    holders = np.repeat(docs[heads][:, None], offsets, axis=1)
    _, anchor, alike = np.unique(gram[heads], return_inverse=True, return_counts=True)
    several = np.flatnonzero(alike[anchor] > 1)
    if len(several):
        gap = np.full((len(several), 1), _GAP, np.uint8)
        classes = common_windows(np.concatenate((rows[heads[several]], gap), axis=1).ravel(), length).reshape(len(several), -1)[:, :offsets]
        first = np.full(classes.max() + 1, _FAR)
        np.minimum.at(first, classes.ravel(), np.repeat(docs[heads[several]], offsets))
        holders[several] = first[classes]
    gaps = np.cumsum(np.pad(rows == _GAP, ((0, 0), (1, 0))), axis=1, dtype=np.int16)
    gone = (holders[np.cumsum(new) - 1] < docs[:, None]) & (gaps[:, length:] == gaps[:, :-length])
    turns = np.diff(np.pad(gone, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    entry, begins = np.nonzero(turns == 1)
    return entry, begins, np.nonzero(turns == -1)[1] - 1 + length


def _judge(length: int):
    side = length - length // 2

    def run(table: pa.Table) -> pa.Table:
        asked = table.filter(table.column("contexts").is_valid())
        out = [table.filter(table.column("contexts").is_null()).select(["block", "starts", "ends"])]
        if not asked.num_rows:
            return out[0]
        at = [_unsqueeze(x) for x in asked.column("starts").to_pylist()]
        source = np.repeat(np.arange(len(at)), [len(x) for x in at])
        at = np.concatenate(at)
        docs = np.concatenate([_unsqueeze(x) for x in asked.column("ends").to_pylist()])
        rows = np.empty((len(at), side + length), np.uint8)
        done = 0
        for n, raw in zip(np.bincount(source), asked.column("contexts")):
            rows[done : done + n] = np.frombuffer(pa.decompress(raw.as_py(), decompressed_size=int(n) * rows.shape[1], codec="zstd", asbytes=True), np.uint8).reshape(n, -1)
            done += n
        weights = mix(np.arange(1, rows.shape[1] + 1, dtype=np.uint64)) | np.uint64(1)
        gram, whole = np.zeros(len(rows), np.uint64), np.zeros(len(rows), np.uint64)
        for k in range(rows.shape[1]):
            (gram if side <= k < length else whole)[:] += weights[k] * (rows[:, k].astype(np.uint64) + np.uint64(1))
        order = np.lexsort((docs, whole, gram))
        edges = np.flatnonzero(np.concatenate(([True], gram[order][1:] != gram[order][:-1], [True])))
        found, start = [], 0
        while start < len(edges) - 1:
            stop = max(start + 1, int(np.searchsorted(edges, edges[start] + CHUNK // rows.shape[1], side="right")) - 1)
            own = order[edges[start] : edges[stop]]
            entry, begins, ends = _seen_before(rows[own], docs[own], gram[own], whole[own], length)
            found.append(np.stack((source[own[entry]], at[own[entry]] - side + begins, at[own[entry]] - side + ends)))
            start = stop
        source, begins, ends = np.concatenate(found, axis=1)
        order = np.argsort(source, kind="stable")
        cuts = np.searchsorted(source[order], np.arange(asked.num_rows + 1))
        ranges = [_merged(begins[order[a:b]], ends[order[a:b]]) for a, b in zip(cuts[:-1], cuts[1:])]
        more = pa.Table.from_batches([_ranges([0] * len(ranges), asked.column("block").to_pylist(), ranges)])
        return pa.concat_tables([*out, more.select(["block", "starts", "ends"])])

    return run


def _cut(others: list[str], whole_characters: bool):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = _Block(batch, row)
                edges = np.zeros(len(block.data) + 1, np.int32)
                for r in batch.column("ranges")[row].as_py() or []:
                    np.add.at(edges, _unsqueeze(r["starts"]), 1)
                    np.add.at(edges, _unsqueeze(r["ends"]), -1)
                covered = np.cumsum(edges[:-1]) > 0
                if whole_characters:
                    leads = (block.data & 0xC0) != 0x80
                    covered = np.minimum.reduceat(covered, np.flatnonzero(leads))[np.cumsum(leads) - 1]
                begins = covered & ~np.concatenate(([False], covered[:-1]))
                removed, spans = np.concatenate(([0], np.cumsum(covered))), np.concatenate(([0], np.cumsum(begins)))
                left = ~covered
                left[block.ends] = False
                offsets = np.concatenate(([0], np.cumsum(left)))
                kept = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(block.ends), [None, pa.py_buffer(np.concatenate((offsets[block.starts], offsets[-1:]))), pa.py_buffer(block.data[left])])
                yield pa.RecordBatch.from_arrays(
                    [
                        *(block.doc_ids, pa.array(block.ends - block.starts), pa.array(removed[block.ends] - removed[block.starts])),
                        *(pa.array(spans[block.ends] - spans[block.starts]), kept.cast(pa.binary())),
                        *(batch.column(c)[row].values for c in others),
                    ],
                    names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", *others],
                )

    return run


def without_repeats(docs: DataFrame, length: int = 50, others: tuple[str, ...] = (), whole_characters: bool = False) -> DataFrame:
    """Each text without the bytes that a ``length``-byte string of an earlier document covers.

    Returns doc_id, n_bytes, n_removed, n_spans (maximal removed runs), kept
    (the remaining UTF-8 bytes, binary) and the columns ``others`` of ``docs``,
    one row per row of ``docs``. Matches never cross documents. A null text
    counts as empty. Rows that share an id keep each other's passages, and a
    row without id loses what any other row has. A cut may fall inside a
    multi-byte character, unless ``whole_characters`` keeps those it would split.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *[F.col(c).alias(f"_{c}") for c in others])
    carried = [f"_{c}" for c in others]
    kinds = {f.name: f.dataType.simpleString() for f in docs.schema.fields[2:]}
    schema = ", ".join(["block long, ids array<long>, sizes array<long>, body binary, n_bytes long", *(f"`{c}` array<{kinds[c]}>" for c in carried)])
    packed = staged(docs.mapInArrow(_pack, schema), "text-blocks")
    parts = 1 + (packed.agg(F.sum("n_bytes")).first()[0] or 0) // PARTITION_TEXT

    asked = packed.drop(*carried).mapInArrow(_ask(length, parts), "part int, block long, hashes binary")
    shared = asked.groupBy("part").applyInArrow(_answer, "block long, hashes binary").groupBy("block").agg(F.collect_list("hashes").alias("asked"))
    contexts = packed.drop(*carried).join(shared, "block", "left").mapInArrow(_contexts(length, parts), "part int, block long, starts binary, ends binary, contexts binary")
    ranges = contexts.groupBy("part").applyInArrow(_judge(length), "block long, starts binary, ends binary")
    ranges = ranges.groupBy("block").agg(F.collect_list(F.struct("starts", "ends")).alias("ranges"))
    schema = ", ".join(["doc_id long, n_bytes long, n_removed long, n_spans long, kept binary", *(f"`{c}` {kinds[c]}" for c in carried)])
    cut = packed.join(ranges, "block", "left").mapInArrow(_cut(carried, whole_characters), schema)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept", *[F.col(f"_{c}").alias(c) for c in others])
