"""A hierarchical Pitman-Yor language model over words, fitted and applied by Spark at once.

Each word is a context with a restaurant of its own, in which the words that follow it are customers; all contexts share
one parent restaurant, whose own parent is the uniform distribution.  Tables of a restaurant are customers of its parent.
Gibbs sweeps draw how many tables each dish has, given everything else, starting from a guess by the counts.  Every
sweep leaves one whole seating, and a word's probability is the average of those that the last seatings predict.

Counts are never joined token by token.  Documents are packed into blocks; a block lists its distinct words and word
pairs with their counts, sorted by hash, and cuts the lists into parts by the leading bits of the hash.  Blocks are
grouped into cohorts: a cohort first sums its own lists for wide parts, then all cohorts' lists for narrow parts are summed
together, and the sums go back the same way to every block in its own order.  With n blocks, a block so sends about the
square root of n rows instead of n.  A frequent word is one entry in each list, so no part holds more than its share.
"""

from __future__ import annotations

import itertools
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import briefly_stored, held_out, map_arrow, read_corpus_table, stored
from panelcast.session import scratch_path, ship_package

BLOCK_TOKENS = 1_000_000
#: Discount and strength of the context restaurants, then of their shared parent.
DISCOUNT, STRENGTH = 0.8, 2.0
PARENT_DISCOUNT, PARENT_STRENGTH = 0.6, 10.0
#: Gibbs sweeps, and of how many of the last seatings the predictions are averaged.
SWEEPS, KEPT = 3, 2
#: Up to so many customers the number of tables is drawn from its exact distribution, above that from one with the same
#: mean and variance.
EXACT = 48
#: Logs of the numbers of customers and of the pulls for which these are worked out, and the steps between two sizes.
GRID, STEPS = 0.1, 4
SIZES = np.log(EXACT) + GRID * np.arange(250)
PULLS = GRID * np.arange(-120, 300)
PACKED = "cohort int, part int, block long, keys binary, amounts binary"
MERGED = "cohort int, part int, blocks array<long>, places array<binary>, keys array<binary>, amounts array<binary>"
SUMMED = "cohort int, part int, narrow int, sums binary, first binary, total array<double>"
RETURNED = "block long, part int, sums binary, first binary, total array<double>"


def squeezed(values: np.ndarray) -> bytes:
    """An array's bytes, compressed place by place: neighbours mostly differ in their last bytes alone."""
    values = np.ascontiguousarray(values)
    return zstandard.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unsqueezed(data: bytes, kind: type) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The sorted distinct keys, where each stands first, and which of them every key is, as ``np.unique`` finds them.

    Sorting numbers that hold a key's leading bits and its place is several times faster than sorting places by key.
    Only keys that agree in all leading bits can come out of order.
    """
    bits = np.uint64(len(keys).bit_length())
    places = np.sort(keys >> bits << bits | np.arange(len(keys), dtype=np.uint64))
    order = (places & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    if (keys[order[1:]] < keys[order[:-1]]).any():
        order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    new = np.append(True, ordered[1:] != ordered[:-1])[:len(keys)]
    which = np.empty(len(keys), np.int64)
    which[order] = np.cumsum(new) - 1
    return ordered[new], order[new], which


def pack_documents(docs: DataFrame, train) -> DataFrame:
    """Blocks of documents: ids, whether they are for training, lengths, tokens (places in ``hashes``), and the sorted
    hashes of the distinct words.  Every text ends with an end token, which also is the context of the next first word."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        def numbers() -> defaultdict:
            """Words by their number in the block, given out as they come; the end token is number 0."""
            return defaultdict(itertools.count(1).__next__, {b"": 0})

        count, known, ids, flags, parts, held = 0, numbers(), [], [], [], 0

        def block() -> pa.RecordBatch:
            hashes = np.fromiter((xxh64_intdigest(word) for word in known), np.uint64, len(known))
            order = np.argsort(hashes)
            place = np.empty(len(order), np.int32)
            place[order] = np.arange(len(order), dtype=np.int32)
            number = TaskContext.get().partitionId() << 32 | count
            return pa.record_batch(
                [pa.array([number]), pa.array([ids], pa.list_(pa.int64())), pa.array([flags], pa.list_(pa.bool_())),
                 pa.array([[len(x) for x in parts]], pa.list_(pa.int32())),
                 pa.array([squeezed(place[np.concatenate(parts)])]),
                 pa.array([squeezed(np.diff(hashes[order], prepend=np.uint64(0)))])],
                ["block", "doc_ids", "train", "lengths", "tokens", "hashes"])

        for batch in batches:
            for doc_id, text, flag in zip(batch["doc_id"].to_pylist(), batch["text"], batch["train"].to_pylist()):
                words = text.as_py().encode().lower().split()
                words.append(b"")
                parts.append(np.fromiter(map(known.__getitem__, words), np.int32, len(words)))
                ids.append(doc_id)
                flags.append(flag)
                held += len(words)
                if held >= BLOCK_TOKENS:
                    yield block()
                    count, known, ids, flags, parts, held = count + 1, numbers(), [], [], [], 0
        if parts:
            yield block()

    own = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), train.alias("train"))
    return map_arrow(own, work, "block long, doc_ids array<long>, train array<boolean>, lengths array<int>, "
                                "tokens binary, hashes binary")


class Block:
    """One block's arrays, with its distinct word pairs in the order of their keys."""

    def __init__(self, row: dict):
        self.number, self.doc_ids = row["block"], row["doc_ids"]
        self.lengths, self.train = np.array(row["lengths"], np.int64), np.array(row["train"], bool)
        self.tokens, self.hashes = unsqueezed(row["tokens"], np.int32), np.cumsum(unsqueezed(row["hashes"], np.uint64))
        self.learned = np.repeat(self.train, self.lengths)
        self.before = np.roll(self.tokens, 1)

    def pair(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Keys of the distinct pairs, where each stands first, and the pair of every token."""
        key = (self.hashes[self.before] * np.uint64(0x9E3779B97F4A7C15) + self.hashes[self.tokens]) \
            * np.uint64(0xD6E8FEB86659FD93)
        return distinct(key ^ key >> np.uint64(32))

    def packed(self, keys: np.ndarray, amounts: np.ndarray, bits: int) -> Iterator[pa.RecordBatch]:
        """Rows of ``PACKED``, one for each wide part; ``amounts`` has a row for each key."""
        cohort, cuts = ((self.number >> 32) + self.number) % (1 << bits // 2), places_of_parts(keys, bits // 2)
        for part, (k, a) in enumerate(zip(np.split(keys, cuts), np.split(amounts, cuts))):
            yield pa.record_batch([pa.array([cohort], pa.int32()), pa.array([part], pa.int32()), pa.array([self.number]),
                                   pa.array([squeezed(np.diff(k, prepend=np.uint64(0)))]),
                                   pa.array([squeezed(a.astype(float).T)])],
                                  ["cohort", "part", "block", "keys", "amounts"])


def places_of_parts(keys: np.ndarray, bits: int, within: int = 0, part: int = 0) -> np.ndarray:
    """Where sorted keys must be cut into parts by their leading ``bits``; all keys lie in ``part`` by the first ``within``."""
    narrow = bits - within
    starts = np.arange(1, 1 << narrow, dtype=np.uint64) + np.uint64(part << narrow)
    return np.searchsorted(keys >> np.uint64(64 - bits), starts)


class Union:
    """Sorted lists of keys with amounts, as one list of the distinct keys and their sums."""

    def __init__(self, keys: pd.Series, amounts: pd.Series, width: int):
        lists = [np.cumsum(unsqueezed(x, np.uint64)) for x in keys]
        values = np.concatenate([unsqueezed(x, float).reshape(width, -1).T for x in amounts])
        self.keys, self.first, self.which = distinct(np.concatenate(lists))
        self.sums = np.stack([np.bincount(self.which, column, len(self.keys)) for column in values.T], axis=1)
        self.cuts = np.cumsum([len(x) for x in lists])[:-1]


def summed(buckets: Buckets, packed: DataFrame, bits: int, width: int, results: int,
           finish: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """For each block and wide part the sums over all blocks of the amounts of its keys, as ``finish(keys, sums)`` leaves
    them in ``results`` columns; ``first`` marks the keys for which no other block is marked.  ``total`` adds up the results
    of all keys, spread over some of the rows.  ``buckets`` keeps the result, a block's rows in one list."""
    wide, narrow = bits // 2, bits - bits // 2

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("block")
        cohort, part = int(group["cohort"].iloc[0]), int(group["part"].iloc[0])
        union = Union(group["keys"], group["amounts"], width)
        cuts = places_of_parts(union.keys, bits, wide, part)
        return pd.DataFrame({
            "cohort": [cohort], "part": [part], "blocks": [group["block"].tolist()],
            "places": [[squeezed(np.diff(x, prepend=0).astype(np.int32)) for x in np.split(union.which, union.cuts)]],
            "keys": [[squeezed(np.diff(x, prepend=np.uint64(0))) for x in np.split(union.keys, cuts)]],
            "amounts": [[squeezed(x.T) for x in np.split(union.sums, cuts)]]})

    def add_up(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("cohort")
        union = Union(group["keys"], group["amounts"], width)
        result, mark = finish(union.keys, union.sums), np.zeros(len(union.which), bool)
        mark[union.first] = True
        return pd.DataFrame({
            "cohort": group["cohort"].to_numpy(), "part": group["narrow"].to_numpy() >> narrow,
            "narrow": group["narrow"].to_numpy(),
            "sums": [squeezed(x.T) for x in np.split(result[union.which], union.cuts)],
            "first": [squeezed(x) for x in np.split(mark, union.cuts)],
            "total": [result.sum(axis=0).tolist(), *[None] * (len(group) - 1)]})

    def hand_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                sums, first = returned(row, "found", results)
                total = np.sum([x["total"] for x in row["found"] if x["total"]] or [[0.0] * results], axis=0).tolist()
                for block, places in zip(row["blocks"], row["places"]):
                    own = np.cumsum(unsqueezed(places, np.int32))
                    yield pa.record_batch(
                        [pa.array([block]), pa.array([row["part"]], pa.int32()), pa.array([squeezed(sums[own].T)]),
                         pa.array([squeezed(first[own])]), pa.array([total], pa.list_(pa.float64()))],
                        ["block", "part", "sums", "first", "total"])
                    # A key marked for one block of the cohort is not marked for the next.
                    first[own], total = False, None

    with briefly_stored(packed.groupBy("cohort", "part").applyInPandas(merge, MERGED), "merged") as merged:
        lists = merged.select("cohort", "part", F.posexplode(F.arrays_zip("keys", "amounts")).alias("at", "x")) \
            .select("cohort", (F.shiftleft("part", narrow) + F.col("at")).alias("narrow"), "x.keys", "x.amounts")
        found = lists.groupBy("narrow").applyInPandas(add_up, SUMMED).groupBy("cohort", "part") \
            .agg(F.sort_array(F.collect_list(F.struct("narrow", "sums", "first", "total"))).alias("found"))
        places = merged.select("cohort", "part", "blocks", "places")
        return buckets.keep_sums(map_arrow(places.join(found, ["cohort", "part"]), hand_back, RETURNED))


class Buckets:
    """Tables with one row for each block, kept in buckets by block, so that joining them moves no rows."""

    def __init__(self, spark: SparkSession, count: int):
        self.spark, self.count, self.names = spark, count, []

    def keep(self, rows: DataFrame, label: str) -> DataFrame:
        self.names.append(f"{label}_{uuid.uuid4().hex}")
        rows.write.bucketBy(self.count, "block").option("path", scratch_path(self.spark, label)) \
            .option("compression", "zstd").saveAsTable(self.names[-1])
        return self.spark.table(self.names[-1])

    def keep_sums(self, sums: DataFrame) -> DataFrame:
        """Rows of ``RETURNED`` with each block's in one list, ``parts``."""
        return self.keep(sums.repartition(self.count, "block").groupBy("block").agg(
            F.sort_array(F.collect_list(F.struct("part", "sums", "first", "total"))).alias("parts")), "sums")

    def drop(self) -> None:
        for name in self.names:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def totals(sums: DataFrame, width: int) -> list[float]:
    row = sums.select(F.explode("parts.total").alias("total")).agg(*[F.sum(F.get("total", F.lit(i))) for i in range(width)]).first()
    return [x or 0.0 for x in row]


class Seating(NamedTuple):
    """How many tables customers take at one discount: exactly up to ``EXACT`` customers, by moments above that.

    ``moments`` holds, for steps of ``GRID`` in the logs of customers and pull, the log-odds that a customer other than
    the first opens a table, and the log of the variance of the number of tables.
    """

    ways: np.ndarray
    moments: np.ndarray


def table_chances(discount: float = DISCOUNT) -> Seating:
    """Log of the number of ways to seat c customers at t tables, with each table's discounted weights (rows c), and the
    moments of the number of tables for more customers.

    One more customer multiplies the sum over all seatings by pull + c - discount * mean, and the slope of that sum's log
    over the log of the pull is the mean, whose own slope is the variance.  So the means at all pulls grow together.
    """
    ways = np.full((EXACT + 1, EXACT + 1), -np.inf)
    ways[1, 1] = 0
    t = np.arange(1, EXACT + 1)
    for c in range(1, EXACT):
        stay = np.where(c > discount * t, np.log(np.maximum(c - discount * t, 1e-300)), -np.inf)
        ways[c + 1, 1:] = np.logaddexp(ways[c, :-1], ways[c, 1:] + stay)
    pull = np.exp(PULLS)
    odds = ways[EXACT, 1:] + PULLS[:, None] * t
    odds = np.exp(odds - odds.max(axis=1, keepdims=True))
    # "more" are the tables beyond the first, "fewer" the customers who open none; each is exact where it is small.
    more, fewer = (odds @ x / odds.sum(axis=1) for x in (t - 1.0, EXACT - t))
    share = np.log(more / fewer)

    def spread(share: np.ndarray, c: float) -> np.ndarray:
        return (c - 1) * np.gradient(share, GRID, edge_order=2) / (2 + np.exp(share) + np.exp(-share))

    def slope(at: float, share: np.ndarray) -> np.ndarray:
        """Change of the log-odds with the log of the number of customers."""
        c = np.exp(at)
        more, variance = (c - 1) / (1 + np.exp(-share)), spread(share, c)
        # The customer who makes c from c - 1 stands for the rate half-way between.
        gain = 0.0
        for _ in range(2):
            gain = (pull - discount * variance) / (pull + c - 0.5 - discount * (1 + more - gain / 2))
        part = more / (c - 1)
        return c * (gain - part) / (c - 1) * (2 + np.exp(share) + np.exp(-share))

    rows = []
    for at in SIZES:
        rows.append((share, np.log(spread(share, np.exp(at)))))
        for step in range(STEPS):
            now, h = at + step * GRID / STEPS, GRID / STEPS
            a = slope(now, share)
            b = slope(now + h / 2, share + h / 2 * a)
            c = slope(now + h / 2, share + h / 2 * b)
            share = share + h / 6 * (a + 2 * b + 2 * c + slope(now + h, share + h * c))
    return Seating(ways, np.array(rows))


def uniform(keys: np.ndarray, salt: int) -> np.ndarray:
    """Random numbers in [0, 1) that depend on key and salt alone."""
    mixed = (keys + np.uint64(salt + 1)) * np.uint64(0xFF51AFD7ED558CCD)
    mixed = (mixed ^ mixed >> np.uint64(33)) * np.uint64(0xC4CEB9FE1A85EC53)
    return (mixed >> np.uint64(11)) * 2.0 ** -53


def draw_many(customers: np.ndarray, pull: np.ndarray, keys: np.ndarray, moments: np.ndarray, salt: int) -> np.ndarray:
    """Tables of dishes with more than ``EXACT`` customers, by the exact distribution's mean and variance."""
    size, force = (np.log(customers) - SIZES[0]) / GRID, (np.log(pull) - PULLS[0]) / GRID
    i, j = (np.clip(x.astype(int), 0, n - 2) for x, n in ((size, len(SIZES)), (force, len(PULLS))))
    x, y = size - i, force - j
    share, variance = ((1 - x) * ((1 - y) * m[i, j] + y * m[i, j + 1]) + x * ((1 - y) * m[i + 1, j] + y * m[i + 1, j + 1])
                       for m in (moments[:, 0], moments[:, 1]))
    variance = np.exp(variance)
    # Count the rarer kind of the customers after the first: those who open a table, or those who do not.
    mean = (customers - 1) / (1 + np.exp(np.abs(share)))
    few = np.flatnonzero(mean < 30)
    # Binomial, Poisson or negative binomial: each chance is the one before times a + b / n.
    a = 1 - mean[few] / variance[few]
    a = np.where(np.abs(a) < 1e-6, 1e-6, a)
    b = mean[few] * (1 - a) - a
    none = np.exp((a + b) / a * np.log1p(-a))
    u = uniform(keys, salt)
    drawn = np.rint(mean + np.sqrt(-2 * variance * np.log1p(-u)) * np.cos(2 * np.pi * uniform(~keys, salt)))
    drawn[few], left, chance, rest, n = 0, np.arange(len(few)), none, u[few] - none, 0
    while len(left := left[keep := (rest >= 0) & (chance > 1e-18)]):
        n += 1
        chance = chance[keep] * np.maximum(a[left] + b[left] / n, 0)
        rest = rest[keep] - chance
        drawn[few[left]] = n
    drawn = np.clip(drawn, 0, customers - 1)
    return 1 + np.where(share < 0, drawn, customers - 1 - drawn)


def draw_tables(customers: np.ndarray, pull: np.ndarray, keys: np.ndarray, seating: Seating, salt: int) -> np.ndarray:
    """A draw of each dish's number of tables.

    ``pull`` is the weight of opening a table.  Random numbers come from the dish's key, so that all blocks draw alike.
    """
    out = np.minimum(customers, 1.0)
    for c in range(2, EXACT + 1):
        at = np.flatnonzero(customers == c)
        for some in np.array_split(at, len(at) // 20_000 + 1):
            if not len(some):
                continue
            odds = seating.ways[c, 1: c + 1] + np.log(pull[some])[:, None] * np.arange(1, c + 1)
            steps = np.exp(odds - odds.max(axis=1, keepdims=True)).cumsum(axis=1)
            steps /= steps[:, -1:]
            out[some] = 1 + (steps[:, :-1] < uniform(keys[some], salt)[:, None]).sum(axis=1)
    many = np.flatnonzero(customers > EXACT)
    for some in np.array_split(many, len(many) // 20_000 + 1):
        out[some] = draw_many(customers[some], pull[some], keys[some], seating.moments, salt)
    return out


def returned(row: dict, name: str, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A block's sums and marks, put together from all parts."""
    rows = row[name]
    return (np.concatenate([unsqueezed(x["sums"], float).reshape(width, -1).T for x in rows]),
            np.concatenate([unsqueezed(x["first"], bool) for x in rows]))


def score_corpus(docs: DataFrame, train) -> DataFrame:
    """Scores of every whole text by a model of those for which the condition ``train`` holds.

    Tokens are words, lower-cased in A-Z, and one end for each text; a null text has the end alone.  Returns ``doc_id``,
    ``train``, ``n_tokens``, ``n_known`` (tokens met in training), ``train_tokens``, ``base_score`` (log10 probability
    under single-word counts plus one), ``score`` (under the model) and ``perplexity``.
    """
    spark = docs.sparkSession
    ship_package(spark)
    packed = pack_documents(docs, train)
    buckets = Buckets(spark, max(4, min(4096, packed.rdd.getNumPartitions())))
    try:
        return score_blocks(buckets.keep(packed, "blocks"), buckets)
    finally:
        buckets.drop()


def score_blocks(blocks: DataFrame, buckets: Buckets) -> DataFrame:
    """:func:`score_corpus` for packed documents."""
    bits = max(2, blocks.count().bit_length())

    def each(extra: dict[str, DataFrame], work: Callable[[dict], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
        joined = blocks
        for column, sums in extra.items():
            joined = joined.join(sums.withColumnRenamed("parts", column), "block")

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(batch.num_rows):
                    yield from work(batch.slice(at, 1).to_pylist()[0])

        return map_arrow(joined, run, schema)

    def count_words(row: dict) -> Iterator[pa.RecordBatch]:
        block = Block(row)
        counts = np.bincount(block.tokens[block.learned], minlength=len(block.hashes))
        yield from block.packed(block.hashes, counts[:, None], bits)

    def count_pairs(row: dict) -> Iterator[pa.RecordBatch]:
        block = Block(row)
        keys, _, which = block.pair()
        yield from block.packed(keys, np.bincount(which[block.learned], minlength=len(keys))[:, None], bits)

    words = summed(buckets, each({}, count_words, PACKED), bits, 1, 3,
                   lambda keys, sums: np.hstack([sums, sums > 0, np.rint(sums ** DISCOUNT)]))
    pairs = summed(buckets, each({}, count_pairs, PACKED), bits, 1, 1, lambda keys, sums: sums)
    tokens, vocabulary, guess = totals(words, 3)
    seating, parent_seating = table_chances(), table_chances(PARENT_DISCOUNT)
    start = PARENT_STRENGTH + PARENT_DISCOUNT * vocabulary
    # The state after each sweep with its totals: for each word the tables in its own restaurant, its customers in the parent
    # and their tables there.  At first the two former are a power of the word's count, as tables grow with customers.
    states, whole = [words], [[guess, guess, vocabulary]]

    def backing(row: dict, name: str, sweep: int, context: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Weight of a new table for each pair: what its context leaves to the parent, times the parent's probability."""
        own, (_, guests, shared) = returned(row, name, 3)[0], whole[sweep]
        opened, customers, tables = (own if sweep else own[:, [2, 2, 1]]).T
        new = (PARENT_STRENGTH + PARENT_DISCOUNT * shared) / (vocabulary + 1)
        parent = (customers - PARENT_DISCOUNT * tables + new) / (PARENT_STRENGTH + guests)
        return (STRENGTH + DISCOUNT * opened[context]) * parent[word]

    for sweep in range(SWEEPS):

        def seat(row: dict, sweep=sweep) -> Iterator[pa.RecordBatch]:
            block = Block(row)
            keys, at, _ = block.pair()
            met, first = returned(row, "pairs", 1)
            context, word = block.before[at], block.tokens[at]
            # Random numbers depend on the pair alone, so all blocks that have it draw alike; one of them counts it.
            tables = draw_tables(met[:, 0], backing(row, "state", sweep, context, word), keys, seating, sweep) * first
            yield from block.packed(block.hashes, np.stack([np.bincount(x, tables, len(block.hashes))
                                                            for x in (context, word)], axis=1), bits)

        def seat_parent(keys: np.ndarray, sums: np.ndarray, sweep=sweep) -> np.ndarray:
            pull = np.full(len(keys), start / (vocabulary + 1))
            return np.column_stack([sums, draw_tables(sums[:, 1], pull, keys, parent_seating, SWEEPS + sweep)])

        states.append(summed(buckets, each({"pairs": pairs, "state": states[-1]}, seat, PACKED), bits, 2, 3, seat_parent))
        whole.append(totals(states[-1], 3))

    def score(row: dict) -> Iterator[pa.RecordBatch]:
        block = Block(row)
        keys, at, which = block.pair()
        counts, met = returned(row, "words", 3)[0][:, 0], returned(row, "pairs", 1)[0][:, 0]
        context, word = block.before[at], block.tokens[at]
        chance, left = np.zeros(len(keys)), backing(row, f"state{SWEEPS - KEPT}", SWEEPS - KEPT, context, word)
        for sweep in range(SWEEPS - KEPT, SWEEPS):
            # A sweep's draws come out again from the state that it began with.
            tables = draw_tables(met, left, keys, seating, sweep)
            left = backing(row, f"state{sweep + 1}", sweep + 1, context, word)
            chance += (met - DISCOUNT * tables + left) / (STRENGTH + counts[context]) / KEPT
        starts = np.cumsum(block.lengths) - block.lengths
        base = np.log10((counts + 1) / (tokens + vocabulary + 1))[block.tokens]
        sums = [np.add.reduceat(x, starts) for x in (
            (counts > 0)[block.tokens].astype(np.int64), base, np.log10(chance)[which])]
        yield pa.record_batch([pa.array(block.doc_ids, pa.int64()), pa.array(block.train), pa.array(block.lengths),
                               *map(pa.array, sums)], ["doc_id", "train", "n_tokens", "n_known", "base_score", "score"])

    used = {f"state{i}": states[i] for i in range(SWEEPS - KEPT, SWEEPS + 1)}
    found = stored(each({"words": words, "pairs": pairs} | used, score,
                        "doc_id long, train boolean, n_tokens long, n_known long, base_score double, score double"),
                   "scores")
    return found.withColumn("train_tokens", F.lit(int(tokens)).cast("long")) \
        .withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def corpus_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability of every document under a model of six sevenths of them; the others show how well it generalises."""
    found = score_corpus(read_corpus_table(spark, folder, "documents"), ~held_out(F.col("doc_id"), 7, 2))
    return found.select("doc_id", (~F.col("train")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                        "score", "perplexity")
