"""A quality classifier on random-indexing word vectors.

Every word has a fixed sparse random vector; its context vector is the sum of those of its neighbours in all
texts of the corpus.  A document is the mean of its words' context vectors, which a network of two layers turns into a
probability, with a temperature that makes its confidence match held-back rows.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import held_out, map_arrow, read_corpus_table, texts
from panelcast.llm.labelled import FIT_ROWS, labelled_features, labelled_texts, score_texts
from panelcast.llm.trees import sigmoid

TOKEN = re.compile(r"[^\W_]+|[^\w\s]+")
#: Words share this many vectors by a hash, so the table has one size for every corpus.
VECTORS = 1 << 14
SIZE = 32
NEIGHBOURS = 2
# Words whose neighbours are summed at once.
STRETCH = 1 << 17
KNOWN_WORDS = 300_000
# Words in capitals, and a word that repeats the one before it, each count as one special word.
CAPITALS, REPEAT = 0, 1


class Words(dict):
    """Vector numbers of words, remembered."""

    def __missing__(self, word: str) -> int:
        self[word] = number = CAPITALS if len(word) > 1 and word.isupper() \
            else 2 + crc32(word.lower().encode()) % (VECTORS - 2)
        return number

    def of(self, text: str) -> np.ndarray:
        if len(self) > KNOWN_WORDS:
            self.clear()
        found = TOKEN.findall(text)
        ids = np.fromiter(map(self.__getitem__, found), np.int64, len(found))
        again = np.append(False, ids[1:] == ids[:-1]) & (ids != CAPITALS)
        return np.where(again, REPEAT, ids) if len(ids) else ids


def random_vectors() -> np.ndarray:
    """The fixed vectors: four entries of 1 or -1 each, in random places."""
    pick = np.random.default_rng(17)
    out = np.zeros((VECTORS, SIZE), np.float32)
    places = pick.permuted(np.tile(np.arange(SIZE), (VECTORS, 1)), axis=1)[:, :4]
    np.put_along_axis(out, places, pick.choice([-1, 1], (VECTORS, 4)).astype(np.float32), axis=1)
    return out


def add_contexts(total: np.ndarray, ids: np.ndarray, fixed: np.ndarray) -> None:
    """Add the random vectors of each word's neighbours to the word's row; word ``VECTORS`` parts texts."""
    apart = np.full(NEIGHBOURS, VECTORS)
    ids = np.concatenate([apart, ids, apart])
    for first in range(NEIGHBOURS, len(ids) - NEIGHBOURS, STRETCH):
        last = min(first + STRETCH, len(ids) - NEIGHBOURS)
        around = sum(fixed[ids[first + gap:last + gap]] for gap in range(-NEIGHBOURS, NEIGHBOURS + 1) if gap)
        for k in range(SIZE):
            total[:, k] += np.bincount(ids[first:last], around[:, k], VECTORS + 1)


def context_vectors(docs: DataFrame) -> np.ndarray:
    """Context vectors of unit length (or 0 for words not met), summed over all texts by Spark."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = Words(), np.zeros((VECTORS + 1, SIZE))
        fixed, apart = np.vstack([random_vectors(), np.zeros(SIZE, np.float32)]), np.full(NEIGHBOURS, VECTORS)
        held, size = [], 0
        for batch in batches:
            for text in batch["text"]:
                held += [words.of(text.as_py()), apart]
                size += len(held[-2])
                if size >= STRETCH:
                    add_contexts(total, np.concatenate(held), fixed)
                    held, size = [], 0
        if held:
            add_contexts(total, np.concatenate(held), fixed)
        met = np.flatnonzero(total[:VECTORS].any(axis=1))
        yield pa.record_batch([pa.array(met, pa.int64()), *(pa.array(total[met, k].astype(np.int64)) for k in range(SIZE))],
                              ["word", *(f"v{k}" for k in range(SIZE))])

    columns = [f"v{k}" for k in range(SIZE)]
    parts = map_arrow(texts(docs).select("text"), sums, "word long, " + ", ".join(f"{c} long" for c in columns))
    found = parts.groupBy("word").agg(*[F.sum(c).alias(c) for c in columns]).toPandas()
    out = np.zeros((VECTORS, SIZE), np.float32)
    total = found[columns].to_numpy(float)
    out[found["word"].to_numpy(int)] = total / np.maximum(np.linalg.norm(total, axis=1, keepdims=True), 1e-9)
    return out


class Network:
    """Two layers, fitted by stochastic gradient steps with adaptive rates; ``temperature`` divides the log-odds."""

    def __init__(self, features: np.ndarray, labels: np.ndarray, hidden: int = 16, rounds: int = 40, rate: float = 0.01):
        pick = np.random.default_rng(5)
        width = features.shape[1] if features.ndim == 2 else 1
        self.mean, self.spread, self.temperature = np.zeros(width), np.ones(width), 1.0
        self.weights = [pick.normal(0, width ** -0.5, (width, hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
        if not len(labels) or labels.min() == labels.max():
            share = (labels.sum() + 0.5) / (len(labels) + 1)
            self.weights[3] += np.log(share / (1 - share))
            return
        self.mean, self.spread = features.mean(axis=0), features.std(axis=0) + 1e-6
        aside = np.arange(len(labels)) % 5 == 4
        x, y = self.scaled(features[~aside]), labels[~aside]
        self.weights[2] = pick.normal(0, hidden ** -0.5, hidden)
        first, second, step = [0 * w for w in self.weights], [0 * w for w in self.weights], 0
        for _ in range(rounds):
            for rows in np.array_split(pick.permutation(len(y)), max(1, len(y) // 128)):
                step += 1
                inner = np.tanh(x[rows] @ self.weights[0] + self.weights[1])
                slope = (sigmoid(inner @ self.weights[2] + self.weights[3]) - y[rows]) / len(rows)
                back = slope[:, None] * self.weights[2] * (1 - inner ** 2)
                slopes = [x[rows].T @ back, back.sum(axis=0), inner.T @ slope, slope.sum(keepdims=True)]
                for i, g in enumerate(slopes):
                    g = g + 1e-4 * self.weights[i]
                    first[i] = 0.9 * first[i] + 0.1 * g
                    second[i] = 0.999 * second[i] + 0.001 * g * g
                    self.weights[i] = self.weights[i] - rate * first[i] / (1 - 0.9 ** step) / (
                        np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
        if aside.any():
            odds, y = self.log_odds(features[aside]), labels[aside]
            loss = {t: -np.log(np.where(y == 1, sigmoid(odds / t), sigmoid(-odds / t)) + 1e-12).mean()
                    for t in np.geomspace(0.25, 8, 41)}
            self.temperature = min(loss, key=loss.get)

    def scaled(self, features: np.ndarray) -> np.ndarray:
        return (features - self.mean) / self.spread

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        inner = np.tanh(self.scaled(features) @ self.weights[0] + self.weights[1])
        return (inner @ self.weights[2] + self.weights[3]) / self.temperature


def fit_quality(docs: DataFrame, labelled: DataFrame) -> Callable[[list[str]], np.ndarray]:
    """A function from texts to the probability that each is good; word vectors come from all ``docs``.

    ``labelled`` holds ``doc_id``, ``text`` and ``label`` (1: good).  Texts without words have the mean vector 0;
    without labelled rows every score is 0.5.
    """
    vectors, words = context_vectors(docs), Words()
    shared = labelled.sparkSession.sparkContext.broadcast(vectors)

    def pooled(text: str) -> np.ndarray:
        ids = words.of(text)
        return shared.value[ids].mean(axis=0, dtype=float) if len(ids) else np.zeros(SIZE)

    features, labels = labelled_features(labelled, pooled)
    model = Network(features.reshape(-1, SIZE), labels)
    return lambda texts: sigmoid(model.log_odds(np.stack([pooled(text) for text in texts])))


def quality(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text; null texts count as empty ones."""
    return score_texts(docs, fit_quality(docs, labelled))


def keep_good(docs: DataFrame, labelled: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``, with all their columns."""
    score = fit_quality(docs, labelled)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [text or "" for text in part["text"].to_pylist()]
                yield part.filter(pa.array(score(texts) >= threshold))

    return map_arrow(docs, work, docs.schema)


def corpus_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, with a fifth of the labels held out for measuring how good the scores are."""
    docs, labels = (read_corpus_table(spark, folder, name) for name in ("documents", "labels"))
    out = held_out(F.col("doc_id"), 5, 0)
    found = quality(docs, labelled_texts(docs, labels, "quality", ~out, FIT_ROWS))
    return found.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
