"""Subword encoding with a merge-type piece model, by a table over the prefixes of the text.

In such an encoding every prefix of a text has one last piece, whatever follows.  An automaton finds the pieces that
end at each character; the one that may stand after the last piece of the text before it is that prefix's entry.
Two pieces may stand side by side if merging their joined characters gives the same two pieces back.  The ids are then
read backwards from the entry of the whole text, in time linear in its length.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import map_arrow, read_corpus_table, texts, tokenizer_file

SPACE = "▁"
# Word encodings and pair tests that a worker remembers; it starts afresh beyond them, which bounds its memory.
REMEMBERED = 500_000


class PieceTable(dict):
    """Ids of a run of characters, worked out on first use and remembered.

    Supports models that merge by piece score, keep characters as they are, put a space before the text and fall back
    to bytes; others are refused.
    """

    def __init__(self, model: bytes):
        import ahocorasick
        from sentencepiece import SentencePieceProcessor

        self.processor = SentencePieceProcessor(model_proto=model)
        size = self.processor.get_piece_size()
        probe = "  Ａ\t é "
        if self.processor.normalize(probe) != SPACE + probe.replace(" ", SPACE) or not self.processor.is_byte(
                self.processor.piece_to_id("<0x00>")):
            raise ValueError("the model changes characters or lacks byte pieces")
        self.bytes = [self.processor.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.piece = [self.processor.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (self.processor.is_control(i) or self.processor.is_unknown(i)
                                                or self.processor.is_byte(i) or self.processor.is_unused(i))]
        self.score = {self.piece[i]: self.processor.get_score(i) for i in plain}
        self.pairs: dict[tuple[int, int], bool] = {}
        self.automaton = ahocorasick.Automaton()
        for i in plain:
            if self.merged(self.piece[i]) == [self.piece[i]]:  # others never come out of merging
                self.automaton.add_word(self.piece[i], (i, len(self.piece[i])))
        self.automaton.make_automaton()
        # Merging never crosses the start of a word, nor a line break, if no piece does.
        joined = any(SPACE in p.lstrip(SPACE) or "\n" in p for p in self.score)
        self.runs = re.compile("(?s).+" if joined else f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    def merged(self, text: str) -> list[str]:
        """The pieces left when the best-scored neighbours are joined, leftmost first, until none can be."""
        parts = list(text)
        while len(parts) > 1:
            scores = [self.score.get(a + b, -np.inf) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == -np.inf:
                break
            at = scores.index(best)
            parts[at: at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: int, right: int) -> bool:
        known = self.pairs.get((left, right))
        if known is None:
            a, b = self.piece[left], self.piece[right]
            known = self.pairs[left, right] = self.merged(a + b) == [a, b]
        return known

    def __missing__(self, run: str) -> tuple[int, ...]:
        """Fill the prefix table of one run, then follow it from the end."""
        last: list[tuple[int, int] | None] = [None] * len(run)
        open_until = 0  # prefixes up to here are settled
        for end, (piece, length) in self.automaton.iter(run):
            for at in range(open_until, end):  # characters without a piece stand alone
                last[at] = last[at] or (-1, 1)
            open_until = end
            if last[end] is None:
                before = last[end - length] if end >= length else (-1, 0)
                if before[0] < 0 or self.fits(before[0], piece):
                    last[end] = (piece, length)
        ids: list[int] = []
        at = len(run) - 1
        while at >= 0:
            piece, length = last[at] or (-1, 1)
            ids.extend([piece] if piece >= 0 else [self.bytes[b] for b in reversed(run[at].encode())])
            at -= length
        self[run] = out = tuple(reversed(ids))
        return out

    def encode(self, text: str) -> list[int]:
        if not text:
            return []
        if len(self) > REMEMBERED:
            self.clear()
        if len(self.pairs) > 2 * REMEMBERED:
            self.pairs.clear()
        return list(chain.from_iterable(map(self.__getitem__, self.runs.findall(
            SPACE + text.replace(" ", SPACE)))))


@lru_cache(maxsize=1)
def piece_table(model: bytes) -> PieceTable:
    """Python workers serve many tasks, so the table outlives one."""
    return PieceTable(model)


def encode_pieces(docs: DataFrame, model_path: str, decode: bool = False) -> DataFrame:
    """``doc_id`` and ``ids`` (array of int) of every whole text, and with ``decode`` the text that they give back.

    No begin or end ids are added.  An empty or null text has no ids and decodes to an empty one.
    """
    with open(model_path, "rb") as f:
        model = docs.sparkSession.sparkContext.broadcast(f.read())

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = piece_table(model.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids, back = [], []
                for text in part["text"].to_pylist():
                    coded = table.encode(text)
                    ids.append(np.array(coded, np.int32))
                    if decode:
                        back.append(table.processor.decode(coded))
                columns = [part["doc_id"], pa.array(ids, pa.list_(pa.int32()))]
                if decode:
                    columns.append(pa.array(back, pa.string()))
                yield pa.record_batch(columns, ["doc_id", "ids", "decoded"][: len(columns)])

    return map_arrow(texts(docs).withColumn("doc_id", F.col("doc_id").cast("long")), work,
                     "doc_id long, ids array<int>" + ", decoded string" * decode)


def corpus_piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Number of pieces of each document with digests of its ids and of the decoded text.

    Two installations that agree on these digests encode and decode the corpus alike.
    """
    coded = encode_pieces(read_corpus_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model"), True)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
