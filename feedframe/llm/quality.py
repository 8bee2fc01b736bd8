"""Text quality scores from a factorisation machine.

A text is described by its hashed words and by structure statistics: the share of
every byte value, word and line lengths, and how much of it repeats.  The machine
gives each feature a weight and a short vector; the product of two vectors weighs
the pair of features.  All pairs are summed in linear time, since for every
dimension the sum over pairs is half of (square of the sum - sum of the squares).

Training takes a bounded sample of labelled texts and runs in one task; scoring runs
in all tasks, over whole texts.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.texts import pieces, read, use_small_batches, with_text_result
from feedframe.llm.words import LOWERED, text_bytes, words_of

WORD_BUCKETS = 1 << 15
#: Byte values, then four statistics of length and repetition, then one for every text.
FEATURES = WORD_BUCKETS + 256 + 5
DIMENSIONS = 8
#: Most labelled texts that a model learns from.
SAMPLE_TEXTS = 8000
#: Gradient steps, and texts in each; small samples are gone through more often.
STEPS = 750
BATCH = 128


@dataclass(frozen=True)
class QualityModel:
    """Bias, weights and vectors of a trained factorisation machine."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray


@dataclass(frozen=True)
class Features:
    """Sparse rows: row ``i`` has entries ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    index: np.ndarray
    value: np.ndarray


def _sum_by_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of consecutive entries; every row has at least one."""
    return np.add.reduceat(values, first[:-1], axis=0)


def features_of(texts: pa.Array) -> Features:
    """Features of every text; null and empty texts have only the constant one."""
    rows = len(texts)
    words = words_of(texts, LOWERED)
    n_words = np.diff(words.first)
    owner = np.repeat(np.arange(rows), n_words)
    places, times = np.unique(
        owner * WORD_BUCKETS + (words.hashes >> np.uint64(49)).astype(np.int64), return_counts=True
    )
    row, index = places // WORD_BUCKETS, places % WORD_BUCKETS
    amount = np.log1p(times)
    norm = np.sqrt(np.bincount(row, amount**2, minlength=rows))
    parts = [(row, index, amount / norm[row])]

    data, bounds = text_bytes(texts)
    sizes = np.diff(bounds)
    shares = np.zeros((rows, 256))
    for i in np.flatnonzero(sizes):
        shares[i] = np.bincount(data[bounds[i] : bounds[i + 1]], minlength=256) / sizes[i]
    row, value = np.nonzero(shares)
    parts.append((row, WORD_BUCKETS + value, np.sqrt(shares[row, value])))

    full = np.flatnonzero(n_words)
    distinct = np.bincount(places // WORD_BUCKETS, minlength=rows)[full]
    lines = 1 + shares[full, 10] * sizes[full]
    statistics = [
        np.log1p(n_words[full]) / 10,
        sizes[full] / n_words[full] / 20,
        distinct / n_words[full],
        np.log1p(n_words[full] / lines) / 5,
    ]
    for k, value in enumerate(statistics):
        parts.append((full, np.full(len(full), WORD_BUCKETS + 256 + k), np.minimum(value, 3)))
    parts.append((np.arange(rows), np.full(rows, FEATURES - 1), np.ones(rows)))

    row = np.concatenate([p[0] for p in parts])
    order = np.argsort(row, kind="stable")
    return Features(
        np.searchsorted(row[order], np.arange(rows + 1)),
        np.concatenate([p[1] for p in parts])[order],
        np.concatenate([p[2] for p in parts])[order],
    )


def _joined(parts: list[Features]) -> Features:
    """Rows of all parts, one after another."""
    sizes = np.concatenate([np.diff(x.first) for x in parts])
    return Features(
        np.concatenate(([0], np.cumsum(sizes))),
        np.concatenate([x.index.astype(np.int32) for x in parts]),
        np.concatenate([x.value.astype(np.float32) for x in parts]),
    )


def _margins(model: QualityModel, x: Features) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of every row, and the sums of its weighted vectors."""
    own = x.value[:, None] * model.vectors[x.index]
    sums = _sum_by_row(own, x.first)
    pairs = 0.5 * (sums**2 - _sum_by_row(own**2, x.first)).sum(axis=1)
    return model.bias + _sum_by_row(x.value * model.weights[x.index], x.first) + pairs, sums


def _chance(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def fit(x: Features, good: np.ndarray) -> QualityModel:
    """Train on labelled rows by stochastic gradients with a step size for each weight."""
    random = np.random.default_rng(7)
    rate = min(max(good.mean(), 1e-3), 1 - 1e-3) if len(good) else 0.5
    model = QualityModel(
        float(np.log(rate / (1 - rate))),
        np.zeros(FEATURES),
        random.normal(0, 0.05, (FEATURES, DIMENSIONS)),
    )
    seen = [np.full(FEATURES, 1e-2), np.full((FEATURES, DIMENSIONS), 1e-2)]
    order = np.zeros(0, dtype=np.int64)
    for _ in range(STEPS if len(good) else 0):
        if not len(order):
            order = random.permutation(len(good))
        rows, order = order[:BATCH], order[BATCH:]
        size = x.first[rows + 1] - x.first[rows]
        first = np.concatenate(([0], np.cumsum(size)))
        entry = np.arange(first[-1]) + np.repeat(x.first[rows] - first[:-1], size)
        some = Features(first, x.index[entry], x.value[entry])
        margins, sums = _margins(model, some)
        error = np.repeat((_chance(margins) - good[rows]) / len(rows), size) * some.value
        used, which = np.unique(some.index, return_inverse=True)
        steps = [np.bincount(which, error) + 1e-5 * model.weights[used]]
        pull = error[:, None] * (
            np.repeat(sums, size, axis=0) - some.value[:, None] * model.vectors[some.index]
        )
        steps.append(
            np.column_stack([np.bincount(which, pull[:, k]) for k in range(DIMENSIONS)])
            + 1e-5 * model.vectors[used]
        )
        for values, step, total in zip((model.weights, model.vectors), steps, seen):
            total[used] += step**2
            values[used] -= 0.1 * step / np.sqrt(total[used])
    return model


def train_quality_model(
    labelled: DataFrame, text_column: str = "text", label_column: str = "quality"
) -> QualityModel:
    """Learn from at most ``SAMPLE_TEXTS`` of the labelled texts (label 1: good, 0: bad).

    The sample is the texts that come first by a hash of text and label, so it does
    not change between runs.  Rows with a null label are passed over.  Without any
    labelled row every text scores 0.5.
    """
    sample = (
        labelled.select(F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label"))
        .where("label IS NOT NULL")
        .orderBy(F.xxhash64("text", "label"))
        .limit(SAMPLE_TEXTS)
    )

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, labels = [features_of(pa.array([], pa.string()))], [np.zeros(0)]
        for batch in batches:
            for piece in pieces(batch, "text"):
                found.append(features_of(piece.column("text")))
                labels.append(piece.column("label").to_numpy())
        model = fit(_joined(found), np.concatenate(labels))
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], ["model"])

    use_small_batches(labelled.sparkSession)
    # One task learns from the bounded sample, so the driver only handles the model.
    found = sample.coalesce(1).mapInArrow(learn, "model binary").first()
    return pickle.loads(found.model) if found else fit(features_of(pa.array([], pa.string())), np.zeros(0))


def with_quality_score(
    df: DataFrame, model: QualityModel, text_column: str = "text", name: str = "quality_score"
) -> DataFrame:
    """``df`` with the chance (0 to 1) that each text is good; null scores as empty."""
    shared = df.sparkSession.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(_chance(_margins(shared.value, features_of(texts))[0]))

    return with_text_result(df, text_column, name, score, "double")


def held_out(id_column: str = "doc_id") -> F.Column:
    """A third of all ids, by checksum, whose labels no model may learn from."""
    remainder = F.crc32(F.col(id_column).cast("string").cast("binary")) % 3
    return F.coalesce(remainder == 1, F.lit(False))


def labelled_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts and quality labels of the ids that are not held out.

    Only ids chosen for the sample are joined with texts, so the texts are not
    shuffled.  An id with several labels takes the lowest.
    """
    chosen = (
        labels.where(~held_out() & F.col("quality").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(SAMPLE_TEXTS)
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score and prediction of every document."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = train_quality_model(labelled_documents(documents, read(spark, tables_dir, "labels")))
    return with_quality_score(documents, model, name="score").select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )
