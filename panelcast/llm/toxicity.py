"""Toxicity scores from boosted trees over a few dense measures of each text, calibrated to probabilities.

The lexicon is learned too: words and word beginnings that labelled toxic texts use far more often than others, so it
follows the languages of the corpus.  The measures are its density, how near its words stand to "you", capitals,
exclamation and question marks, and words disguised with digits or symbols.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import held_out, map_arrow, read_corpus_table
from panelcast.llm.labelled import FIT_ROWS, labelled_features, labelled_texts, score_texts
from panelcast.llm.trees import BoostedTrees, isotonic

# Words in lower case, with the symbols and digits that stand in for letters inside them.
TOKEN = re.compile(r"[^\W\d_]+(?:[\d@$*!|]+[^\W\d_]+)*")
DISGUISE = str.maketrans("013457@$!|", "oieastasil", "*")
SECOND_PERSON = {
    "you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
    "tu", "te", "toi", "ton", "ta", "vous", "votre", "ti", "usted", "ustedes", "vos", "vosotros",
}
#: Letters of the word beginnings that may enter the lexicon beside whole words.
STEMS = (4, 5, 6)
NEAR_WORDS = 5
KNOWN_WORDS = 300_000


def forms(word: str) -> list[str]:
    """The lexicon entries that a word could match: itself and its beginnings, marked by a star."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) > n)]


def learn_lexicon(rows: DataFrame) -> dict[str, int]:
    """Entries found in at least 0.5 % of the toxic texts (and 3), and at least 20 times as often there as elsewhere.

    So there are at most 200 times as many entries as an average toxic text has forms, however many texts there are.
    Those in at least 3 % have strength 1; the others have strength 2, since chance alone makes some of them.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: tuple[Counter, Counter] = Counter(), Counter()
        for batch in batches:
            for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
                found[label].update({form for word in set(TOKEN.findall(text.lower())) for form in forms(word)})
                found[label][""] += 1
        # Forms of no toxic text still count for the other side where another task finds them.
        keys = list(found[0].keys() | found[1].keys())
        yield pa.record_batch([pa.array(keys, pa.string()), *(pa.array([f[k] for k in keys], pa.int64())
                                                              for f in found)], ["form", "other", "toxic"])

    total = map_arrow(rows.select("label", "text"), counts, "form string, other long, toxic long") \
        .groupBy("form").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")).filter("toxic >= 3")
    texts = rows.groupBy("label").count().toPandas().set_index("label")["count"]
    toxic, other = int(texts.get(1, 0)), int(texts.get(0, 0))
    share = (F.col("toxic") / (toxic + 1)) / ((F.col("other") + 0.5) / (other + 1))
    chosen = total.filter((F.col("form") != "") & (F.col("toxic") >= 0.005 * toxic) & (share >= 20))
    return {row.form: 1 + (row.toxic < 0.03 * toxic) for row in chosen.collect()}


class Measures:
    """The measures of one text; ``DIRECTIONS`` says which of them can only raise the score."""

    DIRECTIONS = [1, 1, 1, 1, 1, 1, 0, 0, 0, 0, 0]

    def __init__(self, lexicon: dict[str, int]):
        self.lexicon, self.known = lexicon, {}

    def kind(self, word: str) -> int:
        """1 and 2 for lexicon words by their strength, 3 for the second person, 4 added for disguised words."""
        plain = word if word.isalpha() else word.translate(DISGUISE)
        strength = min((self.lexicon.get(form, 4) for form in forms(plain)))
        return (strength if strength < 4 else 3 * (plain in SECOND_PERSON)) + 4 * (plain != word)

    def __call__(self, text: str) -> np.ndarray:
        words = TOKEN.findall(text.lower())
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = self.kind(word)
        kinds = np.fromiter(map(self.known.__getitem__, words), np.uint8, len(words))
        hits, weak, you = (np.flatnonzero(kinds & 3 == kind) for kind in (1, 2, 3))
        near = 0
        if len(hits) and len(you):
            at = np.searchsorted(you, hits)
            gap = np.minimum(np.abs(you[np.minimum(at, len(you) - 1)] - hits), np.abs(you[np.maximum(at - 1, 0)] - hits))
            near = (gap <= NEAR_WORDS).sum()
        raw = np.frombuffer(text.encode(), np.uint8)
        size, chars = max(1, len(words)), max(1, len(raw))
        return np.array([len(hits), len(hits) / size, len({words[i] for i in hits}), len({words[i] for i in weak}),
                         len(weak) / size, near, near / size,
                         ((raw >= 65) & (raw <= 90)).sum() / chars, (raw == 33).sum() / size, (raw == 63).sum() / size,
                         (kinds & 4 > 0).sum() / size])


def toxicity(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """``doc_id`` and ``score``, the probability that a text is toxic, of every whole text.

    ``labelled`` holds ``doc_id``, ``text`` and ``label``; see :func:`panelcast.llm.labelled.labelled_texts`.  About a
    quarter of it, by a hash of the id, calibrates the trees; the lexicon and the trees are learned from the rest.  Empty and
    null texts are scored like any text without words; without rows to calibrate on every score is 0.5.
    """
    aside = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 3
    fitted, unseen = labelled.filter(~aside), labelled.filter(aside)
    measures = Measures(learn_lexicon(fitted))
    model = BoostedTrees(*labelled_features(fitted, measures), Measures.DIRECTIONS)
    features, labels = labelled_features(unseen, measures)
    knots = isotonic(model.margin(features) if len(labels) else labels, labels)

    def score(texts: list[str]) -> np.ndarray:
        return np.interp(model.margin(np.stack([measures(text) for text in texts])), *knots)

    return score_texts(docs, score)


def corpus_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with a quarter of the labels held out for measuring how good the scores are."""
    docs, labels = (read_corpus_table(spark, folder, name) for name in ("documents", "labels"))
    out = held_out(F.col("doc_id"), 4, 2)
    found = toxicity(docs, labelled_texts(docs, labels, "toxic", ~out, FIT_ROWS))
    return found.select("doc_id", out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
