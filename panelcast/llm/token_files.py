"""Token ids of a corpus as compact binary blocks for training loaders.

Ids are replaced by their frequency rank, so that common tokens take one byte, and written in a byte-aligned
variable-length coding: a control stream holds two bits for each id (its length in bytes, less one) and a data
stream holds the bytes themselves.  Readers decode whole blocks with numpy table lookups.

A token table is a folder with two Parquet tables.  ``ranks`` maps ranks back to ids.  ``blocks`` holds runs of
documents in ascending ``doc_id`` order: ``shard`` and ``start`` (ids before the block in its shard), ``doc_ids``,
``lengths`` (ids of each document), ``control`` and ``data``.  A document is never split over blocks.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.common import map_arrow, read_corpus_table, stored, texts, tokenizer_file
from panelcast.session import scratch_path

# Unicode's White_Space characters, on which byte-level tokenizers split.
WHITE_SPACE = "\t-\r \x85\xa0  -     　"
# Such tokenizers never merge across the start of " word", so each of these pieces can be encoded alone.
# A run of common letters is a piece of its own where white space or an ASCII character other than a letter ends it, so
# that " word" and " word," share one.
PIECES = re.compile(f" ?(?:[A-Za-zÀ-ÖØ-öø-ÿ]+(?=[\x00-@[-`{{-\x7f{WHITE_SPACE}]|$)|[^{WHITE_SPACE}]+)|"
                    f"[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")
# Byte-level vocabularies spell a byte as its Latin-1 character if that is printable, else as the next one from 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
SPELLING = {byte: 256 + n for n, byte in enumerate(sorted({*range(256)} - PRINTABLE))}
# Pieces that a worker remembers; it starts afresh beyond them, which bounds its memory.
REMEMBERED = 1_200_000
BLOCK_IDS = 1 << 18
BLOCKS = ("shard int, start long, doc_ids array<long>, lengths array<int>, n_ids long, "
          "control binary, data binary")


class KnownPieces(dict):
    """Packed ids of pieces, encoded by the tokenizers library on first use and remembered."""

    def __init__(self, definition: str, width: int):
        # Spark runs one task for each core, so the library's own threads would only get in one another's way.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.code = Tokenizer.from_str(definition), {2: "H", 4: "I"}[width]
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, piece: str) -> bytes:
        if piece.removeprefix(" ").isalpha():  # a single word, which the library need not split again
            ids = [token.id for token in self.tokenizer.model.tokenize(
                piece.encode().decode("latin-1").translate(SPELLING))]
        else:
            ids = self.tokenizer.encode(piece, add_special_tokens=False).ids
        self[piece] = packed = struct.pack(f"<{len(ids)}{self.code}", *ids)
        return packed

    def encode(self, text: str) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        # A special token's string cuts the text before it is split into pieces.
        pieces = [text] if any(token in text for token in self.added) else PIECES.findall(text)
        return b"".join(map(self.__getitem__, pieces))


@lru_cache(maxsize=1)
def known_pieces(definition: str, width: int) -> KnownPieces:
    """Python workers serve many tasks, so the pieces outlive one."""
    return KnownPieces(definition, width)


def encode_ids(docs: DataFrame, tokenizer_path: str, end_id: int | None = None, width: int = 4) -> DataFrame:
    """``doc_id`` and ``ids`` (little-endian unsigned integers of ``width`` bytes) of every whole text.

    ``tokenizer_path`` is a byte-level tokenizer's JSON file.  No special tokens are added but ``end_id``,
    which closes each document if given.  An empty or null text has the end id alone.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())
    end = b"" if end_id is None else np.array([end_id], f"<u{width}").tobytes()

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_pieces(definition.value, width)
        for batch in batches:
            out = [known.encode(text.as_py()) + end for text in batch["text"]]
            yield pa.record_batch([batch["doc_id"], pa.array(out, pa.binary())], ["doc_id", "ids"])

    return map_arrow(texts(docs).withColumn("doc_id", F.col("doc_id").cast("long")), work,
                     "doc_id long, ids binary")


def pack(values: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit integers."""
    values = np.ascontiguousarray(values, "<u4")
    size = (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    padded = np.zeros(-(-len(size) // 4) * 4, np.uint8)
    padded[: len(size)] = size
    control = (padded.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    return control.tobytes(), values.view(np.uint8).reshape(-1, 4)[np.arange(4) <= size[:, None]].tobytes()


# The four lengths that each control byte stands for.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3).astype(np.uint8) + 1


def unpack(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The ``count`` integers that :func:`pack` coded."""
    size = LENGTHS[np.frombuffer(control, np.uint8)].ravel()[:count]
    out = np.zeros((count, 4), np.uint8)
    out[np.arange(4) < size[:, None]] = np.frombuffer(data, np.uint8)
    return out.view("<u4").ravel()


def _ranked(ids: DataFrame, width: int) -> DataFrame:
    """``id`` and ``rank`` of every token that occurs, 0 for the most frequent; ties go by id."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            n = np.bincount(np.frombuffer(b"".join(batch["ids"].to_pylist()), f"<u{width}"))
            if len(n) > len(total):
                total = np.pad(total, (0, len(n) - len(total)))
            total[: len(n)] += n
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found, pa.int64()), pa.array(total[found], pa.int64())], ["id", "n"])

    # One row for each vocabulary entry, so a single ordered window is small however large the corpus.
    total = map_arrow(ids.select("ids"), counts, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
    return total.select("id", (F.row_number().over(Window.orderBy(F.desc("n"), "id")) - 1).alias("rank"))


def write_token_table(docs: DataFrame, tokenizer_path: str, path: str, end_id: int | None = None) -> None:
    """Encode every whole text and write a token table to the folder ``path``, which must not exist yet."""
    spark = docs.sparkSession
    from tokenizers import Tokenizer

    # The ranks and the blocks both read these ids; two bytes hold those of vocabularies up to 65,536.
    width = 2 if max(Tokenizer.from_file(tokenizer_path).get_vocab_size(), end_id or 0) <= 1 << 16 else 4
    encoded = stored(encode_ids(docs, tokenizer_path, end_id, width), "token-ids")
    _ranked(encoded, width).coalesce(1).write.parquet(f"{path}/ranks")
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").toPandas()
    rank_of = np.zeros(int(ranks["id"].max()) + 1 if len(ranks) else 1, np.uint32)
    rank_of[ranks["id"].to_numpy()] = ranks["rank"].to_numpy()
    shared = spark.sparkContext.broadcast(rank_of)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, start, held, doc_ids, parts = TaskContext.get().partitionId(), 0, 0, [], []

        def block() -> pa.RecordBatch:
            control, data = pack(shared.value[np.concatenate(parts)])
            row = {"shard": shard, "start": start, "doc_ids": doc_ids, "lengths": [len(x) for x in parts],
                   "n_ids": held, "control": control, "data": data}
            return pa.RecordBatch.from_pylist([row], pa.schema([
                ("shard", pa.int32()), ("start", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                ("lengths", pa.list_(pa.int32())), ("n_ids", pa.int64()), ("control", pa.binary()),
                ("data", pa.binary())]))

        for batch in batches:
            for doc_id, part in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                parts.append(np.frombuffer(part.as_py(), f"<u{width}"))
                doc_ids.append(doc_id)
                held += len(parts[-1])
                if held >= BLOCK_IDS or len(parts) >= BLOCK_IDS:
                    yield block()
                    start, held, doc_ids, parts = start + held, 0, [], []
        if parts:
            yield block()

    # The ids' hash parts documents that share one doc_id, so no range holds more than its share.
    order = ["doc_id", F.xxhash64("ids"), "ids"]
    ordered = encoded.repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    map_arrow(ordered, blocks, BLOCKS).write.parquet(f"{path}/blocks")


def read_token_table(spark: SparkSession, path: str) -> DataFrame:
    """Decode a token table: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``, as in
    :func:`encode_ids`."""
    blocks = spark.read.parquet(f"{path}/blocks")
    ids = spark.read.parquet(f"{path}/ranks").orderBy("rank").toPandas()["id"].to_numpy().astype("<u4")
    shared = spark.sparkContext.broadcast(ids)
    shards = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1))
    shards = shards.select("shard", F.coalesce(before, F.lit(0)).alias("base"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                raw = shared.value[unpack(row["control"], row["data"], row["n_ids"])].tobytes()
                ends = np.cumsum(row["lengths"], dtype=np.int64)
                starts = ends - row["lengths"]
                yield pa.record_batch(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["base"] + row["start"] + starts, pa.int64()),
                     pa.array([raw[4 * a: 4 * b] for a, b in zip(starts, ends)], pa.binary())],
                    ["doc_id", "start", "ids"])

    return map_arrow(blocks.join(shards, "shard"), decode, "doc_id long, start long, ids binary")


def corpus_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the documents' token ids, each text closed by id 2, and report what the files hold.

    One row per document: where it starts, its ids with the end id, and their CRC-32, by which a loader can check
    a copy of the files.
    """
    path = scratch_path(spark, "token-table")
    write_token_table(read_corpus_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json"), path, 2)
    back = read_token_table(spark, path)
    return back.select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                       F.crc32("ids").alias("ids_crc32"))
