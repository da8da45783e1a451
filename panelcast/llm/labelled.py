"""Labelled rows for fitting document classifiers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.common import map_arrow, stored, texts

# Labelled documents that a classifier is fitted on; a larger set is sampled by a hash of the id.
FIT_ROWS = 20_000


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, usable: Column, rows: int = FIT_ROWS) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` (0 or 1) of at most ``rows`` labelled documents for which ``usable`` holds.

    Rows without a label are left out; of repeated labels the larger counts.
    """
    chosen = labels.filter(usable & labels[label].isNotNull()).groupBy("doc_id") \
        .agg(F.max(F.col(label).cast("int")).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
    # The limit bounds what is broadcast, so the documents themselves are not shuffled; fitting reads the few again.
    return stored(texts(docs).join(F.broadcast(chosen), "doc_id").repartition(12, "doc_id"), "labelled-texts")


def labelled_features(rows: DataFrame, measure: Callable[[str], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Features and labels of a bounded set of labelled texts, in an order that depends on neither tasks nor files."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [measure(text.as_py()).astype(float) for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], batch["label"], pa.array(found, pa.list_(pa.float64()))],
                                  ["doc_id", "label", "features"])

    found = map_arrow(rows.select(F.col("doc_id").cast("long"), "label", "text"), work,
                      "doc_id long, label int, features array<double>")
    found = found.orderBy(F.xxhash64("doc_id"), "doc_id", "features").toPandas()
    return np.array(found["features"].tolist(), float), found["label"].to_numpy(float)


def score_texts(docs: DataFrame, score: Callable[[list[str]], np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` of every whole text, worked out for lists of texts."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                yield pa.record_batch([part["doc_id"], pa.array(score(part["text"].to_pylist()), pa.float64())],
                                      ["doc_id", "score"])

    return map_arrow(texts(docs).withColumn("doc_id", F.col("doc_id").cast("long")), work, "doc_id long, score double")
