"""Token ids of a corpus as files, with compact document boundaries.

A file row is a run of documents in ascending doc_id order: their ids one
after another as little-endian integers, and where each document ends. The
ends are an Elias-Fano code: each end's low bits stand in a packed array, its
high bits as gaps in a bit vector, about two bits a document plus the low
bits. A few sampled positions in the bit vector let a reader find any
document's place without unpacking the others.

Rows are written as Parquet by Spark, so that a lost executor leaves no half
file and any store that Spark can write to will do.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from farebox.llm.blocks import pieces, text_bytes
from farebox.llm.bpe_counts import byte_letters
from farebox.llm.word_splitter import apart, distinct_words, split_words

SAMPLE = 256
MOST_IDS = 4_000_000  # a worker forgets its words beyond this many remembered ids
RUNS = "part int, run int, doc_ids array<long>, n_tokens long, id_bytes int, ids binary, low_bits int, low binary, high binary, samples binary"


class Boundaries:
    """An ascending sequence of integers as an Elias-Fano code."""

    def __init__(self, n: int, low_bits: int, low: bytes, high: bytes, samples: bytes):
        self.n, self.low_bits, self.low, self.high = n, low_bits, low, high
        self.samples = np.frombuffer(samples, np.uint32)

    @classmethod
    def encode(cls, values: np.ndarray) -> Boundaries:
        n, top = len(values), int(values[-1]) if len(values) else 0
        low_bits = max(0, (top // max(n, 1)).bit_length() - 1)
        bits = (values[:, None] >> np.arange(low_bits) & 1).astype(np.uint8)
        ones = (values >> low_bits) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, low_bits, np.packbits(bits, bitorder="little").tobytes(), np.packbits(high, bitorder="little").tobytes(), ones[::SAMPLE].astype(np.uint32).tobytes())

    def __getitem__(self, k: int) -> int:
        """The ``k``-th value, from the nearest sampled position on."""
        at, left = int(self.samples[k // SAMPLE]), k % SAMPLE
        byte = at // 8
        left += (self.high[byte] & ((1 << at % 8) - 1)).bit_count()
        while left >= self.high[byte].bit_count():
            left -= self.high[byte].bit_count()
            byte += 1
        place = [b for b in range(8) if self.high[byte] >> b & 1][left]
        first, last = k * self.low_bits, (k + 1) * self.low_bits
        low = int.from_bytes(self.low[first // 8 : -(-last // 8)], "little") >> first % 8 & ((1 << self.low_bits) - 1)
        return (byte * 8 + place - k) << self.low_bits | low

    def values(self) -> np.ndarray:
        """All values at once."""
        ones = np.flatnonzero(np.unpackbits(np.frombuffer(self.high, np.uint8), bitorder="little"))[: self.n]
        bits = np.unpackbits(np.frombuffer(self.low, np.uint8), bitorder="little", count=self.n * self.low_bits).reshape(self.n, self.low_bits)
        return ((ones - np.arange(self.n)) << self.low_bits) | (bits.astype(np.int64) << np.arange(self.low_bits)).sum(1, dtype=np.int64)


class WordIds:
    """The token ids of words, each spelling encoded by the library once and then remembered.

    Texts come cut into words, so the library only applies its merges: it gets
    each word in the printable characters that the vocabulary writes for bytes.
    """

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        merges_only = {"normalizer": None, "pre_tokenizer": None, "post_processor": None, "added_tokens": []}
        self.tokenizer = Tokenizer.from_str(json.dumps(json.loads(spec) | merges_only))
        self.letters = np.zeros(256, np.uint32)
        for letter, byte in byte_letters().items():
            self.letters[byte] = ord(letter)
        self.clear()

    def clear(self) -> None:
        self.hashes = np.zeros(0, np.uint64)
        self.begins, self.sizes, self.ids = (np.zeros(0, np.int64) for _ in range(3))

    def find(self, data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(where each word's ids begin in ``ids``, how many they are)."""
        if len(self.ids) > MOST_IDS:
            self.clear()
        hashes, one, same = distinct_words(data, starts)
        at = np.searchsorted(self.hashes, hashes)
        new = np.append(self.hashes, np.uint64(0))[at] != hashes
        new |= at == len(self.hashes)
        if new.any():
            text = self.letters[data].tobytes().decode("utf-32-le")
            words = [text[a:b] for a, b in zip(starts[one[new]].tolist(), starts[one[new] + 1].tolist())]
            done = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
            sizes = np.bincount(np.array(done.word_ids, np.int64), minlength=len(words))
            self.hashes = np.insert(self.hashes, at[new], hashes[new])
            self.begins = np.insert(self.begins, at[new], len(self.ids) + np.cumsum(sizes) - sizes)
            self.sizes = np.insert(self.sizes, at[new], sizes)
            self.ids = np.concatenate((self.ids, np.array(done.ids, np.int64)))
            at = np.searchsorted(self.hashes, hashes)
        return self.begins[at][same], self.sizes[at][same]


_words: dict[int, WordIds] = {}


def _encoded(data: np.ndarray, offsets: np.ndarray, words: WordIds, specials: dict[bytes, int], end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """(ids of all texts, each closed by ``end_id``, where each text ends)."""
    parts, owner, special = apart(data, offsets, specials)
    starts, first = split_words(data, parts)
    begin, size = words.find(data, starts)
    marks = np.flatnonzero(special >= 0)
    for part in marks:  # a special string is one id in place of its words
        size[first[part] : first[part + 1]] = 0
    # Single ids go in after the words before them: special strings first, then the text's end.
    texts = len(offsets) - 1
    closing = first[np.searchsorted(owner, np.arange(texts), "right")]
    single = np.concatenate((special[marks], np.full(texts, end_id)))
    place = np.concatenate((first[marks + 1], closing))
    begin = np.insert(begin, place, len(words.ids) + np.arange(len(single)))
    size = np.insert(size, place, 1)
    ends = np.cumsum(size)
    ids = np.concatenate((words.ids, single))[np.arange(ends[-1] if len(ends) else 0) + np.repeat(begin - ends + size, size)]
    return ids, ends[closing + np.arange(texts) + np.searchsorted(first[marks + 1], closing, "right")]


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Writes the token ids of every text, in ascending doc_id order, to a new table at ``path``.

    ``tokenizer`` is the path of a byte-level BPE tokenizer file on the
    driver. Each text's ids end with ``end_id``; a null or empty text is that
    id alone. A null doc_id comes first.
    """
    with open(tokenizer, encoding="utf-8") as file:
        spec = file.read()
    known = docs.sparkSession.sparkContext.broadcast(spec)
    added = json.loads(spec)
    specials = {t["content"].encode(): t["id"] for t in added["added_tokens"]}
    wide = max([end_id, *specials.values(), len(added["model"]["vocab"])]) > 0xFFFF

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(known.value)
        words = _words.get(key) or _words.setdefault(key, WordIds(known.value))
        for k, piece in enumerate(pieces(batches, "text")):
            ids, ends = _encoded(*text_bytes(piece.column("text")), words, specials, end_id)
            code = Boundaries.encode(ends)
            row = [TaskContext.get().partitionId(), k, piece.column("doc_id").to_pylist(), len(ids), 4 if wide else 2, ids.astype("<u4" if wide else "<u2").tobytes(), code.low_bits, code.low, code.high, code.samples.tobytes()]
            types = [pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.binary(), pa.binary(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names=[c.split()[0] for c in RUNS.split(", ")])

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, RUNS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a token table: doc_id, start (ids of all documents before it), n_tokens and ids (little-endian, 4 bytes each)."""
    runs = spark.read.schema(RUNS).parquet(path)
    sums = runs.groupBy("part").agg(F.sum("n_tokens").alias("tokens"))
    before = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("part", F.coalesce(F.sum("tokens").over(before(Window.orderBy("part"))), F.lit(0)).alias("part_start"))
    starts = runs.select("part", "run", F.coalesce(F.sum("n_tokens").over(before(Window.partitionBy("part").orderBy("run"))), F.lit(0)).alias("run_start"))
    starts = starts.join(sums, "part").select("part", "run", (F.col("part_start") + F.col("run_start")).alias("start"))

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {name: batch.column(name)[k] for name in batch.schema.names}
                doc_ids = row["doc_ids"].values
                ends = Boundaries(len(doc_ids), *(row[c].as_py() for c in ("low_bits", "low", "high", "samples"))).values()
                ids = np.frombuffer(row["ids"].as_py(), f"<u{row['id_bytes'].as_py()}").astype("<u4")
                begins = np.concatenate(([0], ends[:-1]))
                texts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends), [None, pa.py_buffer(np.append(begins, ends[-1:]) * 4), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(begins + row["start"].as_py()), pa.array(ends - begins), texts.cast(pa.binary())], names=["doc_id", "start", "n_tokens", "ids"])

    return runs.join(starts, ["part", "run"]).mapInArrow(unpack, "doc_id long, start long, n_tokens long, ids binary")
