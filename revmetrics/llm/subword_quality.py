"""A quality classifier on learned vectors of words and character n-grams.

Words, and n-grams of a text's characters, are hashed into a table of learned
vectors. A text is the average of its vectors, and a softmax layer turns that
into the probability of good quality. Vectors and layer are trained in numpy by
stochastic gradient descent on a bounded sample of labelled texts, each read whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revmetrics.llm.byte_words import NOT_SPACE, column_words, mixed
from revmetrics.llm.rows import map_arrow, sliced, text_rows

BUCKETS = 1 << 16
VECTOR = 10
GRAM_CHARS = (3, 4)
# Labelled texts that the model learns from at most.
SAMPLE_ROWS = 6000
EPOCHS = 8
RATE = 0.5
# A word that follows itself is one feature, whichever word it is.
REPEATED = 0
# Characters whose features are made at a time.
SLICE_CHARS = 1_000_000
BAGS = "draw long, label int, buckets array<int>, shares array<float>"


def _buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(BUCKETS - 2)).astype(np.int64) + 2


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all features of a column in order, and each text's first feature.

    Every text has one feature at least, the same for all texts. An n-gram may
    span words, but not texts.
    """
    texts = column.to_pylist()
    words = column_words(column, NOT_SPACE)
    tokens = _buckets(words.hash)
    again = np.zeros(len(tokens), dtype=bool)
    again[1:] = words.hash[1:] == words.hash[:-1]
    again[words.first[:-1][words.first[:-1] < len(again)]] = False
    tokens[again] = REPEATED
    rows = np.arange(len(texts))
    features, owners = [np.ones(len(texts), dtype=np.int64), tokens], [rows, np.repeat(rows, words.counts)]
    chars = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    owner = np.repeat(rows, sizes)
    left = np.repeat(np.cumsum(sizes), sizes) - np.arange(len(chars))  # characters up to the text's end
    grams = np.zeros(len(chars), dtype=np.uint64)
    for k in range(max(GRAM_CHARS)):
        longer = grams[:max(0, len(chars) - k)]
        longer[:] = longer << np.uint64(16) ^ mixed(longer) ^ chars[k:]
        if k + 1 in GRAM_CHARS:
            features.append(_buckets(mixed(grams[left > k])))
            owners.append(owner[left > k])
    owner = np.concatenate(owners)
    return np.concatenate(features)[np.argsort(owner, kind="stable")], np.append(0, np.cumsum(np.bincount(owner, minlength=len(texts))))


class SubwordClassifier:
    """Vectors by bucket and an output layer for two classes."""

    def __init__(self, seed: int = 3) -> None:
        rng = np.random.default_rng(seed)
        self.vectors = rng.uniform(-1 / VECTOR, 1 / VECTOR, (BUCKETS, VECTOR))
        self.output = np.zeros((VECTOR, 2))

    def train(self, bags: list[tuple[np.ndarray, np.ndarray]], labels: list[int], seed: int = 3) -> None:
        """One step per text and epoch; the rate falls to zero. A bag holds a text's buckets and their shares."""
        rng = np.random.default_rng(seed)
        steps, step = EPOCHS * len(bags), 0
        for _ in range(EPOCHS):
            for i in rng.permutation(len(bags)):
                rate = RATE * (1 - step / steps)
                step += 1
                buckets, share = bags[i]
                mean = share @ self.vectors[buckets]
                error = _softmax(mean @ self.output)
                error[labels[i]] -= 1
                back = self.output @ error
                self.output -= rate * np.outer(mean, error)
                self.vectors[buckets] -= (rate * np.sqrt(share))[:, None] * back

    def scores(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of class 1 of each text.

        The output layer is linear in the average, so it is applied to the table
        once, and texts average single numbers.
        """
        table = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        return 1 / (1 + np.exp(-np.add.reduceat(table[features], first[:-1]) / np.diff(first)))


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct buckets of each text and their shares."""
    for rows, _ in sliced(batches, limit=SLICE_CHARS):
        features, first = text_features(rows.column("text"))
        bags = [np.unique(features[a:b], return_counts=True) for a, b in zip(first[:-1], first[1:], strict=True)]
        yield pa.RecordBatch.from_arrays([
            rows.column("draw"), rows.column("label"), pa.array([b.astype(np.int32) for b, _ in bags], type=pa.list_(pa.int32())),
            pa.array([(n / n.sum()).astype(np.float32) for _, n in bags], type=pa.list_(pa.float32()))],
            names=["draw", "label", "buckets", "shares"])


def _softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max())
    return x / x.sum()


def train_quality(docs: DataFrame, *, text_col: str = "text", label_col: str = "quality",
                  sample_rows: int = SAMPLE_ROWS) -> SubwordClassifier:
    """Train on ``sample_rows`` labelled texts at most, drawn by a hash of the text.

    Labels are 0 and 1; rows with another or no label are not used. Without
    labelled rows every text scores 0.5. Texts stay where they are: what comes to
    the driver is at most one number for each bucket and drawn text.
    """
    rows = docs.select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).cast("int").alias("label"))
    rows = rows.where("label in (0, 1)").select(F.xxhash64("text").alias("draw"), "label", "text")
    last = rows.select("draw").orderBy("draw").limit(sample_rows).agg(F.max("draw")).first()[0]
    model = SubwordClassifier()
    if last is not None:
        sample = map_arrow(rows.where(F.col("draw") <= last), _bags, BAGS).orderBy("draw", "label").limit(sample_rows).toArrow()
        bags = [(b.values.to_numpy(), s.values.to_numpy()) for b, s in zip(sample.column("buckets"), sample.column("shares"), strict=True)]
        model.train(bags, sample.column("label").to_pylist())
    return model


def score_quality(docs: DataFrame, model: SubwordClassifier, *, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """doc_id and score (0 to 1, higher is better) of every whole text.

    Null and empty texts score what the label's share alone suggests. Repeated
    rows score alike. Other columns are not read.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, _ in sliced(batches, limit=SLICE_CHARS):
            scores = model.scores(*text_features(rows.column("text")))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(scores)], names=["doc_id", "score"])

    rows = text_rows(docs, id_col, text_col)
    return map_arrow(rows, work, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, score double")
