"""From raw documents to tokenised training text, in five stages.

Each stage takes the documents that the one before kept and returns documents with the same columns; the last returns
token ids.  ``run`` applies them to a folder's ``documents`` table, writing every stage's result to the shared scratch
folder, so that a failure repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import held_out, read_corpus_table, stored, tokenizer_file
from panelcast.llm.decontaminate import decontaminate
from panelcast.llm.labelled import labelled_texts
from panelcast.llm.lines import dedup_lines
from panelcast.llm.pieces import encode_pieces
from panelcast.llm.quality import keep_good
from panelcast.llm.simhash import keep_one_of_each


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    return keep_good(docs, labelled_texts(docs, labels, "quality", ~held_out(F.col("doc_id"), 5, 0)))


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has."""
    return dedup_lines(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def clean_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that repeat benchmark passages."""
    return decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the texts that remain; ``decoded`` is the text that the ids give back."""
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model"), decode=True)


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", new_passages),
    ("SimHash near-dedup", distinct_documents),
    ("benchmark decontamination", clean_documents),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
