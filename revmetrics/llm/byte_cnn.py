"""Language identification with a convolutional network over bytes.

Every byte has a small learned vector. Filters of several widths run over
windows of ``WINDOW`` bytes, each keeps its strongest response, and a softmax
layer turns these into languages. A text is cut into windows from its first to
its last byte, and their probabilities are averaged by length. The network is
trained in numpy on a bounded sample of labelled windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revmetrics.llm.byte_words import column_bytes
from revmetrics.llm.rows import map_arrow, sliced

WINDOW = 128
WIDTHS = (2, 3, 4)
FILTERS = 12
VECTOR = 8
# Labelled windows per language that the network learns from at most.
SAMPLE_PER_LANGUAGE = 1500
# Slices of a language that are ranked apart before their best rows meet.
SLICES = 1000
EPOCHS = 6
BATCH = 64
UNKNOWN = "und"
LETTER = r"\p{L}"


@dataclass
class ByteCnn:
    """Weights of the network and the languages it tells apart."""

    languages: list[str]
    weights: list[np.ndarray]  # byte vectors; filters of each width; output layer; output bias

    @classmethod
    def fresh(cls, languages: list[str], seed: int = 5) -> ByteCnn:
        """An untrained network."""
        rng = np.random.default_rng(seed)
        shapes = [(256, VECTOR), *[(w * VECTOR, FILTERS) for w in WIDTHS], (len(WIDTHS) * FILTERS, len(languages))]
        weights = [rng.normal(0, 1 / np.sqrt(s[0] if s[0] < 256 else 4), s).astype(np.float32) for s in shapes]
        return cls(languages, [*weights, np.zeros(len(languages), dtype=np.float32)])

    def _pooled(self, windows: np.ndarray) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
        """Strongest response of every filter in every window, with what made it."""
        vectors = self.weights[0][windows]
        best, inputs, places = [], [], []
        for width, filters in zip(WIDTHS, self.weights[1:], strict=False):
            spans = np.concatenate([vectors[:, k:WINDOW - width + 1 + k] for k in range(width)], axis=2)
            inputs.append(spans)
            best.append(spans.reshape(-1, width * VECTOR) @ filters)
            best[-1] = best[-1].reshape(len(windows), -1, FILTERS)
            places.append(best[-1])
        return np.maximum(np.concatenate([b.max(axis=1) for b in best], axis=1), 0), inputs, places

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Probability of each language for each window of ``WINDOW`` bytes."""
        out = np.empty((len(windows), len(self.languages)), dtype=np.float32)
        for k in range(0, len(windows), BATCH):
            out[k:k + BATCH] = _softmax(self._pooled(windows[k:k + BATCH])[0] @ self.weights[-2] + self.weights[-1])
        return out

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Gradients of the cross entropy of a batch, in the order of ``weights``."""
        pooled, inputs, responses = self._pooled(windows)
        error = _softmax(pooled @ self.weights[-2] + self.weights[-1])
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.weights[-2].T) * (pooled > 0)
        grads = [np.zeros_like(self.weights[0])]
        rows = np.arange(len(windows))[:, None]
        for k, width in enumerate(WIDTHS):
            place = responses[k].argmax(axis=1)
            part = back[:, k * FILTERS:(k + 1) * FILTERS]
            spans = inputs[k][rows, place]  # window, filter, width * VECTOR
            grads.append(np.einsum("nf,nfd->df", part, spans))
            to_vectors = (part[:, :, None] * self.weights[1 + k].T).reshape(len(windows), FILTERS, width, VECTOR)
            read = windows[rows[:, :, None], place[:, :, None] + np.arange(width)]
            np.add.at(grads[0], read, to_vectors)
        return [*grads, pooled.T @ error, error.sum(axis=0)]

    def train(self, windows: np.ndarray, labels: np.ndarray, seed: int = 5) -> None:
        """Adam steps over shuffled batches."""
        rng, step = np.random.default_rng(seed), 0
        mean, square = ([np.zeros_like(w) for w in self.weights] for _ in range(2))
        for epoch in range(EPOCHS):
            order = rng.permutation(len(labels))
            for k in range(0, len(order), BATCH):
                step += 1
                batch = order[k:k + BATCH]
                for i, g in enumerate(self.gradients(windows[batch], labels[batch])):
                    mean[i] = 0.9 * mean[i] + 0.1 * g
                    square[i] = 0.99 * square[i] + 0.01 * g * g
                    self.weights[i] -= (0.01 / (1 + epoch)) * (mean[i] / (1 - 0.9**step)) / (
                        np.sqrt(square[i] / (1 - 0.99**step)) + 1e-6)


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=1, keepdims=True))
    return x / x.sum(axis=1, keepdims=True)


def text_windows(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All bytes of a column as rows of ``WINDOW`` bytes, each row's length, and each text's first row."""
    data, offsets = column_bytes(column)
    sizes = np.diff(offsets)
    first = np.append(0, np.cumsum(-(-sizes // WINDOW)))
    flat = np.zeros(first[-1] * WINDOW, dtype=np.uint8)
    flat[np.arange(len(data)) + np.repeat(first[:-1] * WINDOW - offsets[:-1], sizes)] = data
    ends = np.repeat(sizes - first[1:] * WINDOW, np.diff(first)) + np.repeat(first[1:], np.diff(first)) * WINDOW
    starts = (np.arange(first[-1]) - np.repeat(first[:-1], np.diff(first))) * WINDOW
    return flat.reshape(-1, WINDOW), np.minimum(WINDOW, ends - starts), first


def train_languages(docs: DataFrame, *, text_col: str = "text", lang_col: str = "lang",
                    per_language: int = SAMPLE_PER_LANGUAGE) -> ByteCnn:
    """Train on one window of each of ``per_language`` labelled texts per language, at most.

    Rows without text or language are not used. Without any labelled row the
    network knows no language, and every text is ``und``.
    """
    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text != ''")
    rows = rows.withColumn("draw", F.xxhash64("text"))
    # a window from anywhere in the text
    start = F.pmod("draw", F.greatest(F.length("text") - WINDOW, F.lit(1))).cast("int") + 1
    drawn = rows.select("lang", "draw", F.substring(F.col("text"), start, F.lit(WINDOW)).alias("text"),
                        (F.monotonically_increasing_id() % SLICES).alias("slice"))
    # the last ranking of a language sees SLICES * per_language rows at most, however common it is
    for keys in (["lang", "slice"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy("draw")
        drawn = drawn.withColumn("n", F.row_number().over(order)).where(F.col("n") <= per_language)
    sample = drawn.select("lang", "text").toArrow().to_pydict()
    languages = sorted(set(sample["lang"]))
    model = ByteCnn.fresh(languages)
    if languages:
        windows, _, first = text_windows(pa.array(sample["text"], type=pa.string()))
        model.train(windows[first[:-1]], np.array([languages.index(x) for x in sample["lang"]]))
    return model


def identify_language(docs: DataFrame, model: ByteCnn, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The most likely language of every whole text.

    Returns one row per input row: id, lang_pred and score, its probability. Null
    texts and texts without a letter get ``und`` with score 0. Repeated rows are
    judged alike. Other columns are not read.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in sliced(batches, limit=1_000_000):
            windows, lengths, first = text_windows(rows.column("text"))
            sums = np.zeros((len(windows) + 1, len(model.languages)))
            np.cumsum(model.probabilities(windows) * lengths[:, None], axis=0, out=sums[1:])
            chances = (sums[first[1:]] - sums[first[:-1]]) / np.maximum(1, np.add.reduceat(
                np.append(lengths, 0), first[:-1]))[:, None]
            best = chances.argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [rows.column("id"), pa.array([model.languages[k] for k in best]),
                 pa.array(np.clip(chances[np.arange(len(best)), best], 0, 1))], names=["id", "lang_pred", "score"])

    text = F.col(text_col)
    rows = docs.select(F.col(id_col).alias("id"), F.when(text.rlike(LETTER), text).alias("text"))
    kind = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double"
    without = rows.where("text is null") if model.languages else rows
    unknown = without.select("id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    if not model.languages:
        return unknown
    return map_arrow(rows.where("text is not null"), work, kind).unionByName(unknown)
