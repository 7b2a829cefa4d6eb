"""A convolutional text classifier for toxic documents, trained in numpy.

Words are hashed into two embedding tables, whose rows add up, so that a word
that shares one row with another still has a vector of its own. Filters over
one, two and three words run over the whole text; each filter's largest answer
counts, however long the text is. The score comes from the words alone.

The score is the same in every language. How high it must be for a document to
be rejected is calibrated for each language on all labelled documents that the
training did not use, long ones included.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.blocks import pieces, text_bytes
from farebox.llm.shingles import word_hashes

TABLE_BITS, SIZE = 17, 8
WIDTHS, FILTERS = (1, 2, 3), 6
MOST_ROWS, MOST_BYTES = 4_000, 16_384  # of the labelled sample that the model is fitted on: documents, bytes of each
EPOCHS, BATCH, RATE = 3, 32, 0.1
COMMON_LABELS = 50  # documents that the labels of all languages count for beside a language's own
STEPS = 20  # score bins per unit of log odds

_BREAKS = np.ones(256, bool)
for _first, _last in ((48, 57), (65, 90), (97, 122), (128, 255)):
    _BREAKS[_first : _last + 1] = False


def word_rows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(two table rows per word, first word of each text), every text followed by gaps that no filter crosses."""
    hashes, first = word_hashes(data, offsets, _BREAKS)
    gap = max(WIDTHS)
    rows = np.full((len(hashes) + gap * (len(offsets) - 1), 2), 1 << TABLE_BITS, np.int64)
    place = np.arange(len(hashes)) + gap * np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    rows[place, 0] = (hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    rows[place, 1] = (hashes & np.uint64((1 << TABLE_BITS) - 1)).astype(np.int64)
    return rows, first + gap * np.arange(len(offsets))


@dataclass
class Model:
    """The weights; row ``2 ** TABLE_BITS`` of each table stands for a gap and is zero."""

    tables: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float = 0.0
    thresholds: dict[str | None, float] = field(default_factory=lambda: {None: 0.5})

    @classmethod
    def new(cls, seed: int = 11) -> Model:
        rng = np.random.default_rng(seed)
        tables = rng.normal(0, 0.01, (2, (1 << TABLE_BITS) + 1, SIZE)).astype(np.float32)
        tables[:, -1] = 0
        return cls(tables, [rng.normal(0, 0.3, (w * SIZE, FILTERS)).astype(np.float32) for w in WIDTHS], np.full(len(WIDTHS) * FILTERS, 0.3, np.float32))

    def peaks(self, rows: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(vectors of all words, answers of each filter at each word), the gaps after a text included."""
        vectors = self.tables[0][rows[:, 0]] + self.tables[1][rows[:, 1]]
        answers = np.zeros((len(rows), len(WIDTHS) * FILTERS), np.float32)
        for k, width in enumerate(WIDTHS):
            part = answers[:, k * FILTERS : (k + 1) * FILTERS]
            for j in range(width):
                part[: len(rows) - j] += vectors[j:] @ self.filters[k][j * SIZE : (j + 1) * SIZE]
        return vectors, answers

    def scores(self, rows: np.ndarray, first: np.ndarray) -> np.ndarray:
        if len(first) < 2:
            return np.zeros(0)
        top = np.maximum(np.maximum.reduceat(self.peaks(rows, first)[1], first[:-1], axis=0), 0)
        return 1 / (1 + np.exp(-np.clip(top @ self.output + self.bias, -30, 30).astype(float)))

    def learn(self, rows: np.ndarray, first: np.ndarray, labels: np.ndarray, memory: list[np.ndarray]) -> None:
        """One step of gradient descent with a rate per weight (``memory`` holds the squared gradients)."""
        vectors, answers = self.peaks(rows, first)
        at = np.stack([a + answers[a:b].argmax(0) for a, b in zip(first[:-1], first[1:])])
        top = np.maximum(np.take_along_axis(answers, at, 0), 0)
        error = (1 / (1 + np.exp(-np.clip(top @ self.output + self.bias, -30, 30))) - labels) / len(labels)
        back = error[:, None] * self.output * (top > 0)

        def move(weights, gradient, kept, where=...):
            np.add.at(kept, where, gradient**2)
            np.add.at(weights, where, -RATE * gradient / np.sqrt(kept[where] + 1e-8))

        steps = []
        for k, width in enumerate(WIDTHS):
            mine, places = back[:, k * FILTERS : (k + 1) * FILTERS], at[:, k * FILTERS : (k + 1) * FILTERS]
            gradient = np.zeros_like(self.filters[k])
            for j in range(width):
                words = np.minimum(places + j, len(rows) - 1)
                gradient[j * SIZE : (j + 1) * SIZE] = np.einsum("df,dfs->sf", mine, vectors[words])
                steps.append((rows[words].reshape(-1, 2), (mine[:, :, None] * self.filters[k][j * SIZE : (j + 1) * SIZE].T).reshape(-1, SIZE)))
            move(self.filters[k], gradient, memory[2 + k])
        for words, gradient in steps:
            real = (words[:, 0] < 1 << TABLE_BITS) & (gradient != 0).any(1)
            for t in range(2):
                move(self.tables[t], gradient[real], memory[t], words[real, t])
        move(self.output, top.T @ error, memory[-1])
        self.bias -= RATE * float(error.sum())


def fit(sample: pd.DataFrame, seed: int = 11) -> Model:
    """A model of all rows of ``sample`` (text, toxic), without calibrated thresholds."""
    model, rng = Model.new(seed), np.random.default_rng(seed)
    memory = [np.zeros_like(t) for t in (*model.tables, *model.filters, model.output)]
    texts, labels = sample.text.to_numpy(), sample.toxic.to_numpy(np.float32)
    for _ in range(EPOCHS if len(sample) else 0):
        for part in np.array_split(rng.permutation(len(sample)), -(-len(sample) // BATCH)):
            model.learn(*word_rows(*text_bytes(pa.array(texts[part], pa.string()))), labels[part], memory)
    return model


def _threshold(scores: np.ndarray, toxic: np.ndarray, weights: np.ndarray | None = None) -> float:
    """The middle of the widest run of thresholds with the least weight of errors; 0.5 without labels of both kinds."""
    if not toxic.any() or toxic.all():
        return 0.5
    order = np.argsort(scores)
    edges = np.concatenate(([0.0], scores[order], [1.0]))
    toxic, weights = toxic[order], np.ones(len(order)) if weights is None else weights[order]
    errors = np.concatenate(([0], np.cumsum(weights * toxic))) + np.concatenate((np.cumsum((weights * ~toxic)[::-1])[::-1], [0]))
    widths = np.diff(edges)
    errors[widths <= 0] = np.inf  # no threshold parts equal scores
    best = int(np.where(np.isclose(errors, errors.min(), rtol=1e-9), widths, -1).argmax())
    return float((edges[best] + edges[best + 1]) / 2)


def _thresholds(counts: pd.DataFrame) -> dict[str | None, float]:
    """The threshold of each language and, under None, the common one.

    ``counts`` has lang, toxic, long, learned, score and n, the number of
    labelled documents. Those that the model learned from are stood for by the
    others of the same label and length. The two labels weigh as much as in what
    the model learned from, as its scores depend on that mix.
    """
    alike, fresh = [counts.toxic, counts.long], counts.n.where(~counts.learned, 0)
    weight = counts.n.groupby(alike).transform("sum") / fresh.groupby(alike).transform("sum")
    mix = (counts.n - fresh).groupby(counts.toxic).transform("sum") / counts.n.groupby(counts.toxic).transform("sum")
    counts = counts.assign(n=fresh * weight * mix)[~counts.learned]
    scores, toxic, common = counts.score.to_numpy(float), counts.toxic.to_numpy() == 1, counts.n.to_numpy(float)
    found: dict[str | None, float] = {None: _threshold(scores, toxic, common)}
    for lang in counts.lang.dropna().unique():
        found[lang] = _threshold(scores, toxic, np.where(counts.lang == lang, common, 0) + common * COMMON_LABELS / common.sum())
    return found


def _label_counts(labelled: DataFrame, model: Model) -> pd.DataFrame:
    """What ``_thresholds`` takes, from ``labelled`` (text, lang, toxic, learned); whole texts are scored."""
    known = labelled.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            scores = known.value.scores(*word_rows(*text_bytes(piece.column("text"))))
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in keys), pa.array(scores)], names=[*keys, "score"])

    keys = ["lang", "toxic", "long", "learned"]
    rows = labelled.select("text", "lang", "toxic", F.coalesce(F.octet_length("text") > MOST_BYTES, F.lit(False)).alias("long"), "learned")
    scored = rows.mapInArrow(run, "lang string, toxic int, long boolean, learned boolean, score double")
    # Of a bin's scores, the one next to the other label's side stands for all, so no error there is overlooked.
    outer = F.when(F.col("toxic") == 1, F.min("score")).otherwise(F.max("score"))
    odds = F.floor(F.log(F.col("score") / (1 - F.col("score"))) * STEPS)
    return scored.groupBy(*keys, odds.alias("bin")).agg(outer.alias("score"), F.count(F.lit(1)).alias("n")).toPandas()


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """A model fitted on a hashed sample of labelled documents, with thresholds from all the others.

    ``docs`` has doc_id, text and lang; ``labels`` has doc_id and toxic, and
    leaves out the documents that the model must not learn from. The sample is
    bounded by ``MOST_ROWS`` and ``MOST_BYTES`` and leaves a fifth of the labels
    alone. Half of its places go to either label; what one doesn't fill stays
    free.
    """
    docs = docs.select("doc_id", "text", "lang")
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("toxic")).where(F.col("toxic").isin(0, 1))
    parts = []
    for toxic in (0, 1):
        ids = labels.where((F.col("toxic") == toxic) & (F.pmod(F.xxhash64(F.lit("calibration"), "doc_id"), F.lit(5)) > 0))
        parts.append(ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MOST_ROWS // 2))
    texts = docs.where(F.octet_length("text").between(1, MOST_BYTES))
    sample = texts.join(F.broadcast(parts[0].union(parts[1])), "doc_id").select("doc_id", "text", "toxic").toPandas()
    if not len(sample):
        return fit(sample)
    order = pd.util.hash_array(sample.doc_id.to_numpy(np.int64)).argsort(kind="stable")
    model = fit(sample.iloc[order].reset_index(drop=True))
    learned = docs.sparkSession.createDataFrame([(int(i), True) for i in sample.doc_id.unique()], "doc_id long, learned boolean")
    labels = labels.join(F.broadcast(learned), "doc_id", "left").withColumn("learned", F.coalesce("learned", F.lit(False)))
    model.thresholds |= _thresholds(_label_counts(docs.join(labels, "doc_id"), model))
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score (0 to 1), threshold (of the document's language) and rejected, one row per row of ``docs``.

    Every whole text gets a score. Null and empty texts and texts without a
    word get that of no words. A null language and one without labels take the common threshold.
    """
    known = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            scores, least = _judged(known.value, piece)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(scores), pa.array(least), pa.array(scores >= least)], names=["doc_id", "score", "threshold", "rejected"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang").mapInArrow(run, "doc_id long, score double, threshold double, rejected boolean")


def _judged(model: Model, piece: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The score and the threshold of each row."""
    least = [model.thresholds.get(x, model.thresholds[None]) for x in piece.column("lang").to_pylist()]
    return model.scores(*word_rows(*text_bytes(piece.column("text")))), np.array(least)


def without_toxic(docs: DataFrame, model: Model) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose score stays below their language's threshold."""
    known = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, "text"):
            scores, least = _judged(known.value, piece)
            yield piece.filter(pa.array(scores < least))

    return docs.mapInArrow(run, docs.schema)
