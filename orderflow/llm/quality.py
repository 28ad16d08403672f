"""A document quality classifier on random-indexing word vectors.

Every word has a slot of a fixed table by its hash, and so has its shape (runs
of capitals, letters, digits and each sign). A slot's vector is the sum of the
random sparse index vectors of the words around it in all documents, labelled
or not; a word's vector is that of its slot and its shape's together. A
document is the mean vector over its words, the mean over its distinct words,
its length and its share of distinct words. A two-layer network turns that
into a probability, which a temperature fitted on rows kept aside calibrates.

Null and empty texts have a zero vector and are scored like any other. With
no labelled rows every score is 0.5; with one class only, its share.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderflow.llm.vectors import drawn_by, matrix
from orderflow.llm.words import WordBatch, index_words, slices
from orderflow.session import stage

# Labelled documents that a classifier is fitted on, at most (about, as they are drawn by hash).
SAMPLE_ROWS = 8000
# Slots that words and shapes hash to.
SLOTS = 1 << 15
DIMENSIONS = 48
# Parts that the training sample is worked on in.
SAMPLE_PARTS = 16
# Text that is read into words at a time.
TEXT_BYTES = 1 << 20
# Words whose neighbours are added up at a time.
PLACES = 1 << 18
# Non-zero entries of a slot's index vector, and neighbours on each side.
INDEX_ENTRIES = 6
WINDOW = 2
HIDDEN = 32
EPOCHS = 40
LEARNING_RATE = 0.003
WEIGHT_DECAY = 1e-3
# One labelled row in so many calibrates the temperature.
CALIBRATION_FOLD = 5

# Capitals, other letters and digits as A, a and 9; signs stay themselves.
SHAPES = bytes(65 if 65 <= b <= 90 else 97 if 97 <= b <= 122 or b >= 128 else 57 if 48 <= b <= 57 else b
               for b in range(256))
RUNS = re.compile(rb"(.)\1+", re.DOTALL)


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    spread: np.ndarray
    layers: list[np.ndarray]
    temperature: float


def cased_words(text: str) -> list[bytes]:
    return text.encode().split()


def word_shape(word: bytes) -> bytes:
    # The leading mark keeps shapes apart from words.
    return b" " + RUNS.sub(rb"\1", word.translate(SHAPES))


def word_slots(words: list[bytes]) -> np.ndarray:
    """Each word's own slot and that of its shape."""
    pairs = [(crc32(word) % SLOTS, crc32(word_shape(word)) % SLOTS) for word in words]
    return np.array(pairs, dtype=np.int64).reshape(-1, 2)


def features(batch: WordBatch, vectors: np.ndarray) -> np.ndarray:
    """One row per text: pooled word vectors and two measures of the text."""
    n, width = batch.lengths(), vectors.shape[1]
    once, uses = np.unique(batch.texts() * len(batch.words) + batch.codes, return_counts=True)
    distinct = np.bincount(once // max(1, len(batch.words)), minlength=len(n))
    out = np.zeros((len(n), 2 * width + 2))
    filled = np.flatnonzero(n)
    if filled.size:
        found = vectors[word_slots(batch.words)].sum(axis=1)[once % len(batch.words)]
        starts = np.concatenate([[0], np.cumsum(distinct)])[filled]
        out[filled, :width] = np.add.reduceat(found * uses[:, None], starts) / n[filled, None]
        out[filled, width:2 * width] = np.add.reduceat(found, starts) / distinct[filled, None]
    out[:, -2] = np.log1p(n)
    out[:, -1] = distinct / np.maximum(n, 1)
    return out


def word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[WordBatch]:
    """The words of the ``text`` column, some texts at a time."""
    for batch in batches:
        for part in slices(batch, "text", TEXT_BYTES):
            yield index_words(part.column("text").to_pylist(), cased_words)


def text_features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    found = [features(batch, vectors)
             for batch in word_batches(iter([pa.RecordBatch.from_arrays([texts], ["text"])]))]
    return np.concatenate([np.zeros((0, 2 * DIMENSIONS + 2)), *found])


def index_vectors() -> np.ndarray:
    """A few entries of 1 or -1 for every slot, at random places."""
    draw = np.random.default_rng(7)
    places = np.argsort(draw.random((SLOTS, DIMENSIONS)), axis=1)[:, :INDEX_ENTRIES]
    index = np.zeros((SLOTS, DIMENSIONS), dtype=np.int8)
    np.put_along_axis(index, places, draw.choice([-1, 1], places.shape), axis=1)
    return index


def add_neighbours(batch: WordBatch, index: np.ndarray, sums: np.ndarray) -> None:
    """Add to the slots of each word the index vectors of the words around it."""
    slots, texts = word_slots(batch.words), batch.texts()
    signs = index[slots[:, 0]] + index[slots[:, 1]]
    for start in range(0, len(texts), PLACES):
        first = max(0, start - WINDOW)
        codes, text = batch.codes[first:start + PLACES + WINDOW], texts[first:start + PLACES + WINDOW]
        found = signs[codes]
        around = np.zeros_like(found)
        for step in range(1, WINDOW + 1):
            around[:-step] += found[step:]
            around[step:] += found[:-step]
            apart = np.flatnonzero(text[step:] != text[:-step])
            around[apart] -= found[apart + step]
            around[apart + step] -= found[apart]
        own, shape = slots[codes[start - first:][:PLACES]].T.copy()
        for entry, value in enumerate(around[start - first:][:PLACES].T.copy()):
            value = value.astype(np.float64)
            sums[:, entry] += np.bincount(own, value, SLOTS) + np.bincount(shape, value, SLOTS)


def _sum_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    index = index_vectors()
    sums = np.zeros((SLOTS, DIMENSIONS), order="F")
    for batch in word_batches(batches):
        add_neighbours(batch, index, sums)
    used = np.flatnonzero(sums.any(axis=1))
    yield pa.RecordBatch.from_pydict({
        "slot": pa.array(used, pa.int32()), "sums": pa.array([row.tobytes() for row in sums[used]], pa.binary())})


def _add_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for slot, sums in zip(batch.column("slot").to_pylist(), batch.column("sums").to_pylist()):
            total[slot] = total.get(slot, 0) + np.frombuffer(sums)
    yield pa.RecordBatch.from_pydict({
        "slot": pa.array(total, pa.int32()), "sums": pa.array([row.tobytes() for row in total.values()], pa.binary())})


def learn_vectors(texts: DataFrame) -> np.ndarray:
    """The vector of every slot, of length 1, from the ``text`` column; unused slots have zeros.

    Each task adds up its own texts, and the tasks' sums are added slot by
    slot. The driver gets the finished table, whose size is fixed.
    """
    found = (texts.select("text").mapInArrow(_sum_neighbours, "slot int, sums binary")
             .repartition("slot").mapInArrow(_add_slots, "slot int, sums binary").toArrow())
    vectors = np.zeros((SLOTS, DIMENSIONS))
    for slot, sums in zip(found.column("slot").to_pylist(), found.column("sums").to_pylist()):
        vectors[slot] = np.frombuffer(sums)
    return (vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def logits(rows: np.ndarray, layers: list[np.ndarray]) -> np.ndarray:
    first, bias, second, offset = layers
    return np.maximum(rows @ first + bias, 0) @ second + offset[0]


def train_network(rows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
    """Fit two layers to the labels by Adam on the logistic loss."""
    draw = np.random.default_rng(11)
    share = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    layers = [draw.normal(0, np.sqrt(2 / rows.shape[1]), (rows.shape[1], HIDDEN)), np.zeros(HIDDEN),
              draw.normal(0, 0.1, HIDDEN), np.array([np.log(share / (1 - share))])]
    mean, square, step = [np.zeros_like(x) for x in layers], [np.zeros_like(x) for x in layers], 0
    for _ in range(EPOCHS):
        for at in np.array_split(draw.permutation(len(rows)), max(1, len(rows) // 128)):
            hidden = np.maximum(rows[at] @ layers[0] + layers[1], 0)
            error = (1 / (1 + np.exp(-(hidden @ layers[2] + layers[3][0]))) - labels[at]) / len(at)
            back = np.outer(error, layers[2]) * (hidden > 0)
            slopes = [rows[at].T @ back + WEIGHT_DECAY * layers[0], back.sum(axis=0),
                      hidden.T @ error + WEIGHT_DECAY * layers[2], np.array([error.sum()])]
            step += 1
            for i, slope in enumerate(slopes):
                mean[i] = 0.9 * mean[i] + 0.1 * slope
                square[i] = 0.999 * square[i] + 0.001 * slope ** 2
                layers[i] = layers[i] - LEARNING_RATE * (mean[i] / (1 - 0.9 ** step)) / (
                    np.sqrt(square[i] / (1 - 0.999 ** step)) + 1e-8)
    return layers


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Learn word vectors from all of ``docs`` and fit the classifier on a sample of those with a label.

    The sample has about ``sample_rows`` documents, drawn by a hash of their id.
    ``labels`` has ``id_col`` and a 0/1 ``label_col``; null ids and labels are left out.
    """
    known = labels.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{label_col}`").alias("label")).dropna()
    drawn = known.filter(drawn_by("id", sample_rows, known.count())).groupBy("id").agg(F.max("label").alias("label"))
    texts = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    # The drawn labels are bounded by sample_rows, and so is all that is made of them.
    # Placed and sorted by id, so that sums are rounded alike in every run.
    sample = stage(texts.join(F.broadcast(drawn), "id").withColumn("text_hash", F.xxhash64("text"))
                   .repartition(SAMPLE_PARTS, "id").sortWithinPartitions("id", "text_hash"), "quality_sample")
    vectors = learn_vectors(texts)

    def measure(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(text_features(texts, vectors).tolist(), pa.list_(pa.float64()))

    rows = sample.select("id", "label", "text_hash",
                         F.arrow_udf(measure, "array<double>")("text").alias("features")).toArrow()
    rows = rows.sort_by([("id", "ascending"), ("text_hash", "ascending")])
    target = rows.column("label").to_numpy().astype(float)
    table = matrix(rows.column("features"))
    centre, spread = (table.mean(axis=0), table.std(axis=0) + 1e-6) if len(table) else (0.0, 1.0)
    table = (table - centre) / spread
    aside = np.arange(len(table)) % CALIBRATION_FOLD == CALIBRATION_FOLD - 1
    layers, temperature = train_network(table[~aside], target[~aside]) if (~aside).any() else [
        np.zeros((2 * DIMENSIONS + 2, HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.zeros(1)], 1.0
    if aside.any():
        raw, truth = logits(table[aside], layers), target[aside]
        tried = np.geomspace(0.5, 20, 60)
        loss = [np.mean(np.logaddexp(0, raw / t) - truth * raw / t) for t in tried]
        temperature = float(tried[int(np.argmin(loss))])
    return QualityModel(vectors, centre, spread, layers, temperature)


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text",
                  score_col: str = "quality_score") -> DataFrame:
    """Add the probability that a text is of good quality; a column of that name is replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            model = shared.value
            table = (text_features(texts, model.vectors) - model.centre) / model.spread
            yield pa.array(1 / (1 + np.exp(-logits(table, model.layers) / model.temperature)), pa.float64())

    return docs.withColumn(score_col, F.arrow_udf(score, "double")(F.col(f"`{text_col}`")))
