"""Merkle manifest of a dataset, as a persistent tree.

Every row is a leaf, every tree (one per language, say) hashes its leaves in
pairs up to a root, and the roots of all trees are hashed to one for the whole
dataset.  A changed leaf does not alter the tree: it starts a version that
copies the ancestors of that leaf and shares all other nodes.

Leaves are handled in aligned blocks of ``2 ** BLOCK_LEVELS``.  A block holds
whole subtrees, so a task builds it, and copies paths in it, without the rest
of the tree.  The roots of the blocks are the leaves of the levels above, which
are built in the same way.  The siblings above a block are the same for all its
leaves and reach it in one row, with which its versions go on up to the root.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parline.llm.storage import materialise
from parline.operators.ordering import number_split

BLOCK_LEVELS = 12  # levels that one task builds: 4096 leaves
LEFT, RIGHT, ALONE = "L", "R", "-"  # where the sibling of a node stands


def digest(text: str) -> str:
    """Lowercase hex SHA-256."""
    return sha256(text.encode()).hexdigest()


def leaf_hash(*columns: Column | str) -> Column:
    """Hash of a row: each value with its length in bytes before it, or ``-`` for a null."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)).cast("binary"), 256)


def levels_above(nodes: list[str], whole: bool, height: int) -> list[list[str]]:
    """The nodes of a block and all levels above them.

    A block that is the whole tree ends at its root; any other goes up
    ``height`` levels, even from a single node."""
    levels = [nodes]
    while len(levels[-1]) > 1 if whole else len(levels) <= height:
        below = levels[-1]
        levels.append([digest("".join(below[i : i + 2])) for i in range(0, len(below), 2)])
    return levels


def siblings(levels: list[list[str]], position: int) -> tuple[str, str]:
    """The siblings on the way from a leaf up to the block's root, joined, and the side of each."""
    found, sides = [], []
    for level in levels[:-1]:
        other = position ^ 1
        present = other < len(level)
        found.append(level[other] if present else "")
        sides.append((LEFT if other < position else RIGHT) if present else ALONE)
        position //= 2
    return "".join(found), "".join(sides)


def copy_path(leaf: str, found: str, sides: str) -> list[str]:
    """The nodes that a version does not share: a new leaf and copies of its ancestors, up to the root."""
    copied, at = [leaf], 0
    for side in sides:
        sibling = "" if side == ALONE else found[at : at + 64]
        at += len(sibling)
        leaf = digest(sibling + leaf if side == LEFT else leaf + sibling)
        copied.append(leaf)
    return copied


def _blocks(nodes: DataFrame, height: int, *carried: str) -> DataFrame:
    """``tree, block, whole, nodes``: the nodes (``tree, place, hash``) in aligned blocks."""
    size = 1 << height
    sizes = nodes.groupBy("tree").agg((F.count("*") <= size).alias("whole"))
    packed = nodes.groupBy("tree", F.floor(F.col("place") / size).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "hash", *carried))).alias("nodes")
    )
    return packed.join(sizes, "tree")


def _block_roots(blocks: DataFrame, height: int) -> DataFrame:
    """``tree, place, hash, whole``: the root of every block, placed as a leaf of the levels above."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = (values.values.field("hash").to_pylist() for values in batch.column("nodes"))
            roots = [levels_above(n, w.as_py(), height)[-1][0] for n, w in zip(nodes, batch.column("whole"), strict=True)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("tree", "block", "whole")), pa.array(roots)], names=["tree", "place", "whole", "hash"])

    return blocks.select("tree", "block", "whole", "nodes").mapInArrow(build, "tree string, place long, whole boolean, hash string")


def _climb(nodes: DataFrame, height: int) -> tuple[DataFrame, DataFrame]:
    """The root of every tree (``tree, hash``), and for every node its siblings up to it (``tree, place, found, sides``)."""

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                levels = levels_above([n["hash"] for n in row["nodes"]], row["whole"], height)
                ways = [siblings(levels, i) for i in range(len(row["nodes"]))]
                yield pa.RecordBatch.from_pydict(
                    {
                        "tree": [row["tree"]] * len(ways),
                        "place": [n["place"] for n in row["nodes"]],
                        "block": pa.array([row["block"]] * len(ways), pa.int64()),
                        "found": [found for found, _ in ways],
                        "sides": [sides for _, sides in ways],
                    }
                )

    blocks = materialise(_blocks(nodes, height), "blocks")
    roots = materialise(_block_roots(blocks, height), "roots")
    ways = blocks.mapInArrow(trace, "tree string, place long, block long, found string, sides string")
    above = roots.filter(~F.col("whole"))
    if above.isEmpty():
        return roots.select("tree", "hash"), ways.drop("block")
    top, further = _climb(above.drop("whole"), height)
    further = further.select("tree", F.col("place").alias("block"), F.col("found").alias("further"), F.col("sides").alias("turns"))
    joined = ways.join(further, ["tree", "block"], "left").select(
        "tree", "place", F.concat("found", F.coalesce("further", F.lit(""))).alias("found"), F.concat("sides", F.coalesce("turns", F.lit(""))).alias("sides")
    )
    return roots.filter("whole").select("tree", "hash").union(top), joined


def build_manifest(leaves: DataFrame, height: int = BLOCK_LEVELS) -> DataFrame:
    """Proof and version of every leaf of a dataset.

    ``leaves`` has ``tree`` (string), ``id`` (long), ``leaf`` (its hash) and
    ``current`` (the hash of the row as it is now).  In a tree, leaves ascend by
    id; trees ascend by name, a null one first.  Returns ``tree, id, leaf,
    subroot, root``; ``siblings`` (the hashes that prove the leaf, from the leaf
    up, joined) and ``sides`` (where each stands, :data:`ALONE` for none); and
    ``copied``, the nodes that the version with ``current`` does not share, joined,
    of which the last is that version's root.

    * Null ids come first; leaves that share an id are ordered by hash, so equal
      rows are equal leaves beside each other.
    * A null ``current`` means unchanged.  A tree of one leaf has that leaf as
      its root.  An empty table gives an empty result."""
    named = leaves.select(F.coalesce(F.concat(F.lit("="), "tree"), F.lit("")).alias("tree"), "id", F.col("leaf").alias("hash"), "current")
    placed = number_split(named, ["tree"], [F.col("id").asc_nulls_first(), F.col("hash").asc()], "place", kind="long").withColumn("place", F.col("place") - 1)
    blocks = materialise(_blocks(placed, height, "id", "current"), "leaf_blocks")
    roots = materialise(_block_roots(blocks, height), "leaf_roots")
    subroots, within = _climb(roots.drop("whole"), height)
    subroots = materialise(subroots, "subroots")
    forest = number_split(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "hash"), ["tree"], [F.col("name").asc()], "place", kind="long")
    forest = materialise(forest.withColumn("place", F.col("place") - 1), "forest")
    root, across = _climb(forest, height)
    trees = forest.drop("tree").join(across.drop("tree"), "place").crossJoin(root.select(F.col("hash").alias("root"))).select(
        F.col("name").alias("tree"), F.col("hash").alias("subroot"), "root", F.col("found").alias("last"), F.col("sides").alias("turns")
    )
    above = within.join(trees, "tree").select(
        "tree", F.col("place").alias("block"), "subroot", "root", F.concat("found", "last").alias("found"), F.concat("sides", "turns").alias("sides")
    )

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                leaves = row["nodes"]
                levels = levels_above([n["hash"] for n in leaves], row["whole"], height)
                ways = [tuple(map(str.__add__, siblings(levels, i), (row["found"], row["sides"]))) for i in range(len(leaves))]
                yield pa.RecordBatch.from_pydict(
                    {
                        "tree": pa.array([row["tree"][1:] if row["tree"] else None] * len(leaves), pa.string()),
                        "id": pa.array([n["id"] for n in leaves], pa.int64()),
                        "leaf": levels[0],
                        "subroot": [row["subroot"]] * len(leaves),
                        "root": [row["root"]] * len(leaves),
                        "siblings": [found for found, _ in ways],
                        "sides": [sides for _, sides in ways],
                        "copied": ["".join(copy_path(n["current"] or n["hash"], *way)) for n, way in zip(leaves, ways, strict=True)],
                    }
                )

    columns = "tree string, id long, leaf string, subroot string, root string, siblings string, sides string, copied string"
    return blocks.join(above, ["tree", "block"]).select("tree", "whole", "nodes", "found", "sides", "subroot", "root").mapInArrow(prove, columns)
