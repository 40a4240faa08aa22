"""A Merkle manifest of a dataset: one hash for all rows, and for every row a witness that ties it to that hash.

The rows of each source are the leaves of a tree in which every three consecutive nodes are hashed
into one, and the sources' roots are the leaves of a last such tree.  Trees are built by appending:
a node that joins an open run takes the hashes before it as its partial witness, and each sibling that is
completed later extends it.  Blocks of leaves that fill whole subtrees are appended to side by side;
their roots are then appended to the tree above them in the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tessera.operators.tracks import numbered
from tessera.session import cut_lineage

#: Nodes that are hashed into one.
FANOUT = 3
#: Levels that a block of leaves fills; a block then has at most 19,683 of them.
BLOCK_LEVELS = 9
#: Leaves of a source that are numbered in one task.
_STRETCH = 1 << 20
#: Stands for the node itself between the hashes of its siblings, and for null in a row.
_SELF = "-"


class _Node:
    """A hash, the hashes around it in its run so far, and the node that the run became."""

    __slots__ = ("around", "digest", "parent")

    def __init__(self, digest: str):
        self.digest, self.around, self.parent = digest, _SELF, None


class GrowingTree:
    """A hash tree that takes one leaf after another."""

    def __init__(self):
        self._runs: list[list[_Node]] = [[]]

    def append(self, digest: str) -> _Node:
        leaf = _Node(digest)
        self._append(leaf, 0)
        return leaf

    def _append(self, node: _Node, level: int) -> None:
        run = self._runs[level]
        node.around = "".join(n.digest for n in run) + _SELF
        for earlier in run:
            earlier.around += node.digest
        run.append(node)
        if len(run) == FANOUT:
            self._close(level)

    def _close(self, level: int) -> None:
        run, self._runs[level] = self._runs[level], []
        parent = _Node(sha256("".join(n.digest for n in run).encode()).hexdigest())
        for node in run:
            node.parent = parent
        if level + 1 == len(self._runs):
            self._runs.append([])
        self._append(parent, level + 1)

    def finish(self, levels: int) -> str:
        """Close all runs below the given level and return the root."""
        for level in range(levels):
            if self._runs[level]:
                self._close(level)
        return self._runs[levels][0].digest


def witness(leaf: _Node) -> list[str]:
    """For each level, the hashes of the leaf's run in order, with ``-`` in place of its own."""
    levels = []
    while leaf.parent:
        levels.append(leaf.around)
        leaf = leaf.parent
    return levels


def levels_above(leaves: int) -> int:
    """Levels of a tree above its leaves."""
    levels = 0
    while leaves > 1:
        leaves, levels = -(-leaves // FANOUT), levels + 1
    return levels


def fold(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and its witness."""
    return F.aggregate(witness, leaf, lambda node, level: F.sha2(F.replace(level, F.lit(_SELF), node), 256))


def proof(witness: Column) -> Column:
    """All hashes of a witness in one text, from the leaf to the root and from left to right."""
    return F.replace(F.array_join(witness, ""), F.lit(_SELF), F.lit(""))


def leaf_hash(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value's length in UTF-8 bytes, a colon and the value; a dash for null."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit(_SELF)) for t in texts]), 256)


class _Block:
    """A subtree that a task is growing: its nodes, and what is known of the tree above it."""

    def __init__(self, tree: str, block: int):
        self.name, self.root, self.above, self.leaves = (tree, block), None, [], 0
        self.grown: list[tuple[tuple, _Node]] = []
        self._tree = GrowingTree()

    def append(self, digest: str, leaves: int, kept: tuple) -> None:
        self.leaves = leaves
        self.grown.append((kept, self._tree.append(digest)))

    def finish(self) -> str:
        return self._tree.finish(min(BLOCK_LEVELS, levels_above(self.leaves)))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[_Block]:
    """Grow one subtree after another from ordered nodes; a row without a digest brings the witness of its root."""
    block = None
    for batch in batches:
        for tree, number, _, leaves, digest, root, above, *kept in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if block is None or block.name != (tree, number):
                if block:
                    yield block
                block = _Block(tree, number)
            if digest is None:
                block.root, block.above = root, above
            else:
                block.append(digest, leaves, tuple(kept))
    if block:
        yield block


_NODE = ["tree", "block", "place", "leaves", "digest"]


def _ordered(nodes: DataFrame) -> DataFrame:
    return nodes.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def _in_blocks(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.floor(F.col("place") / FANOUT**BLOCK_LEVELS))


def _with_witness(nodes: DataFrame, above: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every node, its tree's ``root`` and its ``witness``; ``above`` has those of the blocks."""
    headers = above.select("tree", "block", F.lit(-1).alias("place"), "root", "witness")
    rows = _in_blocks(nodes).select(*_NODE, *[F.col(c).alias(f"_{c}") for c in keep]).unionByName(headers, allowMissingColumns=True)
    rows = _ordered(rows.select(*_NODE, "root", "witness", *[f"_{c}" for c in keep]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            block.finish()
            columns = [*zip(*[kept for kept, _ in block.grown], strict=True)]
            columns += [[block.root] * len(block.grown), [witness(leaf) + block.above for _, leaf in block.grown]]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], names)

    names = [*keep, "root", "witness"]
    kinds = [to_arrow_type(nodes.schema[c].dataType) for c in keep] + [pa.string(), pa.list_(pa.string())]
    kept = "".join(f"`{c}` {nodes.schema[c].dataType.simpleString()}, " for c in keep)
    return rows.mapInArrow(run, f"{kept}root string, witness array<string>")


def _block_witnesses(nodes: DataFrame) -> DataFrame:
    """``tree``, ``block``, the tree's ``root`` and the ``witness`` of every block's own root."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            digest = block.finish()
            yield pa.RecordBatch.from_pydict({
                "tree": [block.name[0]], "place": pa.array([block.name[1]], pa.int64()),
                "leaves": pa.array([-(-block.leaves // FANOUT**BLOCK_LEVELS)], pa.int64()), "digest": [digest],
            })

    none = F.lit(None).cast("string").alias("root"), F.array().cast("array<string>").alias("witness")
    rows = _ordered(_in_blocks(nodes).select(*_NODE, *none))
    roots = cut_lineage(rows.mapInArrow(run, "tree string, place bigint, leaves bigint, digest string"))
    if roots.where("place > 0").isEmpty():
        return roots.select("tree", F.col("place").alias("block"), F.col("digest").alias("root"), none[1])
    # Block roots are the next things to append.
    return _with_witness(roots, _block_witnesses(roots), ["tree", "place"]).withColumnRenamed("place", "block")


def dataset_manifest(
    df: DataFrame, columns: list[str], key: str = "doc_id", source: str = "source", keep: list[str] | None = None
) -> DataFrame:
    """``leaf``, ``subroot``, ``root`` and ``witness`` of every row, after the key and the columns ``keep``.

    ``leaf`` is the hash of the given columns.  Leaves of a source are in order of the key, null first, and
    equal keys in order of their hashes; sources are in order of their UTF-8 bytes, null first.  ``fold`` leads from a leaf and its
    witness to the root, ``proof`` lists the witness.  Repeated rows are leaves of their own, and an empty
    table has an empty manifest.  Numbers and hashes move between tasks, texts don't.
    """
    kept = {f"kept_{i}": c for i, c in enumerate([key, *(keep or [])])}
    leaves = df.select(
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("tree"),
        leaf_hash([F.col(c) for c in columns]).alias("digest"), *[F.col(c).alias(name) for name, c in kept.items()],
    )
    leaves = numbered(leaves, ["tree", "kept_0", "digest"])
    trees = numbered(leaves.groupBy("tree").agg(F.min("pos").alias("start"), F.count("*").alias("leaves")), ["tree"])
    # A large source is joined in stretches, so that no task gets all of it.
    first, last = (F.floor(at / _STRETCH) for at in (F.col("start"), F.col("start") + F.col("leaves") - 1))
    starts = trees.select("tree", "start", "leaves", F.explode(F.sequence(first, last)).alias("stretch"))
    nodes = leaves.withColumn("stretch", F.floor(F.col("pos") / _STRETCH)).join(starts, ["tree", "stretch"])
    nodes = nodes.withColumn("place", F.col("pos") - F.col("start"))
    below = _block_witnesses(nodes)
    # The sources' roots are the leaves of the last tree.
    subroots = trees.drop("leaves").join(below.where("block = 0"), "tree").select(
        F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("pos").alias("place"), F.lit(trees.count()).alias("leaves"),
        F.col("root").alias("digest"))
    top = cut_lineage(_with_witness(subroots, _block_witnesses(subroots), ["name"]))
    root = top.first()
    above = below.join(top.select(F.col("name").alias("tree"), F.col("witness").alias("top")), "tree").select(
        "tree", "block", "root", F.concat("witness", "top").alias("witness"))
    found = _with_witness(nodes.withColumn("leaf", F.col("digest")), above, [*kept, "leaf"])
    return found.select(
        *[F.col(name).alias(c) for name, c in kept.items()], "leaf", F.col("root").alias("subroot"),
        F.lit(root and root["root"]).cast("string").alias("root"), "witness")
