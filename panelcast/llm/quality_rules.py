"""Quality rules over document statistics, learned as boosted trees with fixed directions.

Some statistics can only speak against a text: symbols, repeated lines and repeated phrases never raise its score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import map_arrow, read_corpus_table, texts
from panelcast.llm.labelled import FIT_ROWS, labelled_features, labelled_texts
from panelcast.llm.trees import BoostedTrees, sigmoid

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_lines",
          "n_distinct"]
DIRECTIONS = [0, 0, -1, -1, -1, -1, -1, 0, 0]


def statistics(text: str) -> np.ndarray:
    """The counts named in ``COUNTS``: words and their characters, symbols, lines equal to an earlier one, words in
    phrases of three that occur more than once, words without lower-case letters, exclamation marks, lines with a word,
    and distinct words."""
    raw = text.encode()
    words = raw.split()
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
    repeated = np.zeros(len(ids) + 2, bool)
    if len(ids) > 2:
        phrase = (ids[:-2] * len(numbers) + ids[1:-1]) * len(numbers) + ids[2:]
        _, which, times = np.unique(phrase, return_inverse=True, return_counts=True)
        again = np.flatnonzero(times[which] > 1)
        for shift in range(3):
            repeated[again + shift] = True
    lines = [line for line in raw.split(b"\n") if line.split()]
    return np.array([len(words), len(text) - sum(map(raw.count, (b" ", b"\t", b"\n", b"\v", b"\f", b"\r"))),
                     sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated.sum(),
                     sum(map(bytes.isupper, words)), raw.count(b"!"), len(lines), len(numbers)], np.int64)


def features(counts: np.ndarray) -> np.ndarray:
    """Rates of each row of counts, in the order of ``DIRECTIONS``."""
    words, lines = np.maximum(counts[:, :1], 1), np.maximum(counts[:, 7:8], 1)
    return np.hstack([np.log1p(counts[:, :1]), counts[:, 1:3] / words, counts[:, 3:4] / lines, counts[:, 4:7] / words,
                      words / lines, counts[:, 8:9] / words])


def quality_rules(docs: DataFrame, labelled: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The counts of every whole text, its ``score`` for good quality and whether that ``passed`` the threshold.

    ``labelled`` holds ``doc_id``, ``text`` and ``label`` (1: good).  Null texts have no words; without labelled rows
    every score is 0.5.
    """
    counts, labels = labelled_features(labelled, statistics)
    model = BoostedTrees(features(counts.reshape(-1, len(COUNTS))), labels, DIRECTIONS)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = np.stack([statistics(text.as_py()) for text in batch["text"]])
                yield pa.record_batch([batch["doc_id"], *map(pa.array, found.T),
                                       pa.array(sigmoid(model.margin(features(found))))], ["doc_id", *COUNTS, "score"])

    scored = map_arrow(texts(docs).withColumn("doc_id", F.col("doc_id").cast("long")), work,
                       "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS) + ", score double")
    return scored.withColumn("passed", F.col("score") >= threshold)


def corpus_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics of every document and whether it is kept.

    Texts of under 50 words, or with over half their words in repeated phrases, fail whatever the learned rules say.
    """
    docs, labels = (read_corpus_table(spark, folder, name) for name in ("documents", "labels"))
    found = quality_rules(docs, labelled_texts(docs, labels, "quality", F.lit(True), FIT_ROWS))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return found.select("doc_id", *COUNTS[:5], failed.alias("base_failed"), (~failed & F.col("passed")).alias("kept"),
                        "score")
