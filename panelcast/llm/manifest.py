"""A hash tree over a dataset, by which any document can be checked against one root.

Every document is a leaf.  Leaves of one part (say, a language) stand in key order; runs of ``fanout`` neighbours are
hashed into parents until one node remains, and the parts' top nodes are hashed into the root in the same way.  A
parent is hashed child by child, and keeps a copy of the hash state before each child.  To check a changed document,
folding goes on from the copy before its leaf with the new digest and the siblings to the right alone; those to the left
are never hashed again.

Trees are cut into blocks of at most ``BLOCK`` neighbours.  A task holds one block and the path above it, so a part of any
size is spread over many tasks.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.common import numbered, read_corpus_table, stored
from panelcast.session import ship_package

BLOCK = 4096
NODES = "part string, place long, members long, digest string"
# Of each ancestor below the top, from the lowest: the digests left and right of the path.
PATH = "path array<struct<left: string, right: string>>, top string"


def digest(values: list[Column]) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else the value's length in bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


class Block:
    """The levels of a tree over some neighbouring nodes, with the hash states before each of them."""

    def __init__(self, nodes: list[bytes], members: int, fanout: int, width: int) -> None:
        self.fanout, self.levels = fanout, [nodes]
        self.states: list[list] = []
        while members > 1 and width > 1:
            states, parents = [], []
            for i, node in enumerate(self.levels[-1]):
                if i % fanout == 0:
                    state = sha256()
                    parents.append(state)
                states.append(state.copy())
                state.update(node)
            self.states.append(states)
            self.levels.append([x.hexdigest().encode() for x in parents])
            members, width = -(-members // fanout), width // fanout

    def beside(self, level: int, i: int) -> tuple[bytes, bytes]:
        """The siblings left and right of a node."""
        start, nodes = i - i % self.fanout, self.levels[level]
        return b"".join(nodes[start:i]), b"".join(nodes[i + 1:start + self.fanout])

    def fold(self, i: int, node: bytes) -> bytes:
        """The block's top digest if leaf ``i`` were ``node``."""
        for level, states in enumerate(self.states):
            node = resumed(states[i], node, self.beside(level, i)[1])
            i //= self.fanout
        return node


def resumed(state, node: bytes, right: bytes) -> bytes:
    state = state.copy()
    state.update(node)
    state.update(right)
    return state.hexdigest().encode()


def span(fanout: int, block: int) -> int:
    """Leaves of a full block: the greatest power of ``fanout`` within ``block``, ``fanout`` at least."""
    width = fanout
    while width * fanout <= block:
        width *= fanout
    return width


def _sorted(table: pa.Table) -> pa.Table:
    return table.sort_by("place")


def _tops(nodes: DataFrame, fanout: int, width: int) -> DataFrame:
    """The top node of each block."""

    def work(table: pa.Table) -> pa.Table:
        table = _sorted(table)
        first = table.slice(0, 1).to_pylist()[0]
        block = Block([x.encode() for x in table["digest"].to_pylist()], first["members"], fanout, width)
        return pa.table({"part": pa.array([first["part"]], pa.string()), "place": pa.array([first["place"] // width], pa.int64()),
                         "members": pa.array([-(-first["members"] // width)], pa.int64()),
                         "digest": [block.levels[-1][0].decode()]})

    ship_package(nodes.sparkSession)
    return nodes.select("part", "place", "members", "digest") \
        .groupBy("part", F.floor(F.col("place") / width).alias("block")).applyInArrow(work, NODES)


def _with_paths(nodes: DataFrame, fanout: int, width: int) -> DataFrame:
    """Each node with the path above it and the digest at its tree's top."""
    if nodes.filter("members > 1").isEmpty():
        return nodes.select("part", "place", F.expr("cast(array() as array<struct<left: string, right: string>>)").alias("path"),
                            F.col("digest").alias("top"))
    above = _with_paths(stored(_tops(nodes, fanout, width), "tree-tops"), fanout, width)

    def work(table: pa.Table, above: pa.Table) -> pa.Table:
        table, (upper,) = _sorted(table), above.to_pylist()
        block = Block([x.encode() for x in table["digest"].to_pylist()], table["members"][0].as_py(), fanout, width)
        paths = []
        for i in range(table.num_rows):
            path, at = [], i
            for level in range(len(block.states)):
                left, right = block.beside(level, at)
                path.append({"left": left.decode(), "right": right.decode()})
                at //= fanout
            paths.append(path + upper["path"])
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return pa.table({"part": table["part"], "place": table["place"], "path": pa.array(paths, kind),
                         "top": pa.array([upper["top"]] * len(paths), pa.string())})

    return stored(nodes.groupBy("part", F.floor(F.col("place") / width).alias("block"))
                  .cogroup(above.groupBy("part", "place")).applyInArrow(work, f"part string, place long, {PATH}"), "tree-paths")


def proofs(leaves: DataFrame, fanout: int = 2, block: int = BLOCK) -> DataFrame:
    """Check every document against the dataset's root.

    ``leaves``: ``doc_id`` (the order within a part), ``part``, ``leaf`` (the digest on record) and ``found`` (that of
    the document as it is now).  Rows that agree in all of these are leaves of their own; a null part is a part, the first.  Returns
    ``doc_id``, ``leaf``, ``subroot`` (the part's), ``root``, ``proof_sha256`` (of the siblings on the way up),
    ``folded_root`` (the root with ``found`` in the leaf's place) and ``verified``.  No leaves give no rows.
    """
    width = span(fanout, block)
    # Null parts come first, also before an empty name.
    leaves = leaves.select("doc_id", F.coalesce(F.concat(F.lit("="), "part"), F.lit("")).alias("part"), "leaf", "found")
    leaves = numbered(leaves, ["part"], ["doc_id", "leaf", "found"], "leaves").withColumnRenamed("leaf", "digest")
    blocks = _with_paths(stored(_tops(leaves, fanout, width), "leaf-tops"), fanout, width).withColumnRenamed("top", "subroot")
    parts = blocks.filter("place = 0").select(F.lit("").alias("part"), F.col("part").alias("name"), F.col("subroot").alias("digest"))
    parts = stored(numbered(parts, ["part"], ["name"], "subroots"), "numbered-subroots")
    upper = _with_paths(parts, fanout, width).join(parts.select("place", "name"), "place") \
        .select(F.col("name").alias("part"), F.col("path").alias("rest"), "top")
    blocks = blocks.join(upper, "part").select("part", "place", F.concat("path", "rest").alias("path"), "subroot", "top")

    def work(table: pa.Table, above: pa.Table) -> pa.Table:
        table, (upper,) = _sorted(table), above.to_pylist()
        block = Block([x.encode() for x in table["digest"].to_pylist()], table["members"][0].as_py(), fanout, width)
        path = [(x["left"].encode(), x["right"].encode()) for x in upper["path"]]
        higher = [(sha256(left), right) for left, right in path]
        # The siblings from each node upwards, level by level from the top of the block.
        beside = [b"".join(left + right for left, right in path)]
        for level in reversed(range(len(block.states))):
            beside = [b"".join(block.beside(level, i)) + beside[i // fanout] for i in range(len(block.levels[level]))]
        folded = []
        for i, found in enumerate(table["found"].to_pylist()):
            node = block.fold(i, found.encode())
            for state, right in higher:
                node = resumed(state, node, right)
            folded.append(node.decode())
        n = table.num_rows
        return pa.table({"doc_id": table["doc_id"], "leaf": table["digest"], "subroot": pa.array([upper["subroot"]] * n, pa.string()),
                         "root": pa.array([upper["top"]] * n, pa.string()),
                         "proof_sha256": [sha256(x).hexdigest() for x in beside], "folded_root": folded,
                         "verified": pa.array([x == upper["top"] for x in folded], pa.bool_())})

    ids = leaves.schema["doc_id"].dataType.simpleString()
    return leaves.groupBy("part", F.floor(F.col("place") / width).alias("block")).cogroup(blocks.groupBy("part", "place")) \
        .applyInArrow(work, f"doc_id {ids}, leaf string, subroot string, root string, proof_sha256 string, "
                            "folded_root string, verified boolean")


def corpus_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' hash tree by language, and a drill of its checks: one document in seven has a changed length.

    The drill adds 1 to ``n_chars`` where 7 divides the CRC-32 of the id, so exactly those documents must fail, except for
    those without a length.
    """
    docs = read_corpus_table(spark, folder, "documents")

    def leaf(n_chars: Column) -> Column:
        return digest([docs["doc_id"], docs["source"], docs["lang"], n_chars, docs["text"]])

    drilled = F.crc32(docs["doc_id"].cast("string").cast("binary")) % 7 == 0
    return proofs(docs.select("doc_id", F.col("lang").alias("part"), leaf(docs["n_chars"]).alias("leaf"), F.when(
        drilled, leaf(docs["n_chars"] + 1)).otherwise(leaf(docs["n_chars"])).alias("found")))
