"""Near-duplicate embeddings by a dual traversal of cover trees.

Vectors of length 1 are compared by the straight distance between them, which
the cosine fixes (0.9 is a distance of 0.447).  Spark deals the vectors out:

* Equal vectors become one, so a very common vector costs one comparison.
* Each vector belongs to the cell of its nearest pivot, and cells are split
  into blocks of bounded size, so a crowded cell is spread over many tasks.
* Every pair of blocks is one task.  A vector takes part only if it is within
  the cell's covering radius plus the threshold of the other cell's pivot.

In a task, the vectors of each block form a cover tree: nested levels of
centres whose radii halve.  Pairs of nodes are followed down from the top.  A
pair too far apart for its covering radii is dropped; one so close that all its
vectors must be linked is settled as a whole; only the rest is compared vector
by vector, in double precision.  No link is missed and no pair is listed: tasks
return the number of links of each vector and its smallest linked neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parline.llm.components import connected_components
from parline.llm.storage import materialise

BLOCK = 8192  # vectors in a block, about
SAMPLE = 4096  # vectors that pivots are chosen from, at most about this many
MAX_PIVOTS = 256
SLACK = 1e-3  # error allowed in distances that only serve as bounds
AT_ONCE = 1 << 16  # pairs compared at once


def unit_vectors(table: DataFrame) -> DataFrame:
    """``vec_id, v``: the vector at length 1 as bytes of doubles.

    Null for vectors that are null, empty or zero, or that hold a null or a
    number that is not finite."""

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.column("embedding"):
                x = row.values.to_numpy(zero_copy_only=False).astype(np.float64) if row.is_valid else np.empty(0)
                largest = np.abs(x).max() if len(x) else 0.0
                if not np.isfinite(largest) or largest == 0:
                    rows.append(None)
                    continue
                x = x / largest  # else squares of very small or large numbers are lost
                rows.append((x / np.linalg.norm(x) + 0.0).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(rows, pa.binary())], names=["vec_id", "v"])

    return table.select("vec_id", "embedding").mapInArrow(normalise, "vec_id long, v binary")


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances between all rows of two sets of unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * (a @ b.T), 0))


class CoverTree:
    """Levels of nodes over unit vectors; the radius bound halves from level to level.

    The top level's bound is the distance at which vectors link: wider nodes
    reach too far to be pruned.  A level lists for each node its centre (a row number), its covering radius,
    the copies under it and its first child in the next level; the last level
    holds the vectors themselves."""

    def __init__(self, vectors: np.ndarray, copies: np.ndarray, cosine: float) -> None:
        self.exact = vectors
        self.rough = vectors.astype(np.float32)
        n = len(vectors)
        groups = [np.arange(n)]  # members of each node of the level, the centre first
        layers, threshold = [], float(np.sqrt(2 - 2 * cosine))
        for radius in (threshold, threshold / 2, threshold / 4):
            split = [self._net(members, radius) if len(members) > 1 else [members] for members in groups]
            layers.append(([len(parts) for parts in split], [m for parts in split for m in parts]))
            groups = layers[-1][1]
        layers.append(([len(m) for m in groups], [np.array([i]) for m in groups for i in m]))
        self.members = [members for _, members in layers]
        self.centres = [np.array([m[0] for m in members]) for members in self.members]
        self.radii = [np.array([self._reach(m) for m in members]) for members in self.members]
        starts = [np.cumsum([0, *map(len, members[:-1])]) for members in self.members]
        self.copies = [np.add.reduceat(copies[np.concatenate(m)], at) for m, at in zip(self.members, starts, strict=True)]
        self.children = [np.concatenate(([0], np.cumsum(counts))) for counts, _ in layers[1:]]

    def _reach(self, members: np.ndarray) -> float:
        return float(distances(self.rough[members[:1]], self.rough[members]).max()) + SLACK if len(members) > 1 else 0.0

    def _net(self, members: np.ndarray, radius: float) -> list[np.ndarray]:
        """Members by centre; centres are farther than ``radius`` apart, the first member is one."""
        found, rest = [], members
        least = 1 - radius**2 / 2  # the cosine at that distance
        while len(rest):
            some = rest[:256]
            near = self.rough[some] @ self.rough[some].T >= least
            alone = near.sum(axis=1) <= 1
            chosen = []
            for i in range(len(some)):
                if alone[i] or not near[i, chosen].any():
                    chosen.append(i)
            alike = self.rough[rest] @ self.rough[some[chosen]].T
            owner = np.where(alike.max(axis=1) >= least, alike.argmax(axis=1), -1)
            owner[chosen] = np.arange(len(chosen))
            order = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(len(chosen) + 1))
            for k, i in enumerate(chosen):
                own = rest[order[cuts[k] : cuts[k + 1]]]
                found.append(np.concatenate(([some[i]], own[own != some[i]])))
            rest = rest[owner < 0]
        return found


def _expand(pairs: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All child pairs of node pairs; ``a`` and ``b`` hold each node's first child."""
    n_a, n_b = a[pairs[:, 0] + 1] - a[pairs[:, 0]], b[pairs[:, 1] + 1] - b[pairs[:, 1]]
    sizes = n_a * n_b
    owner = np.repeat(np.arange(len(pairs)), sizes)
    k = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return np.column_stack((a[pairs[owner, 0]] + k // n_b[owner], b[pairs[owner, 1]] + k % n_b[owner]))


class Links:
    """Link counts and groups over the vectors of one or two trees."""

    def __init__(self, n: int) -> None:
        self.counts = np.zeros(n, dtype=np.int64)
        self.group = np.arange(n)

    def unite(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.group[a], self.group[b]
            apart = x != y
            if not apart.any():
                return
            np.minimum.at(self.group, np.maximum(x, y)[apart], np.minimum(x, y)[apart])
            while (self.group[self.group] != self.group).any():
                self.group = self.group[self.group]


def traverse(left: CoverTree, right: CoverTree, cosine: float) -> Links:
    """Follow both trees down; the vectors of ``right`` are numbered after those of ``left``.

    With one tree on both sides, links are counted once, each vector's link to
    itself included."""
    same, shift = left is right, 0 if left is right else len(left.exact)
    links = Links(len(left.exact) + (0 if same else len(right.exact)))
    threshold = float(np.sqrt(2 - 2 * cosine))

    def settle(level: int, pairs: np.ndarray) -> None:
        """Link everything under each pair."""
        for tree, other, side, move in ((left, right, 0, 0), *(() if same else ((right, left, 1, shift),))):
            gained = np.bincount(pairs[:, side], other.copies[level][pairs[:, 1 - side]], len(tree.centres[level])).astype(np.int64)
            for node in np.flatnonzero(gained):
                links.counts[tree.members[level][node] + move] += gained[node]
        for tree, side, move in ((left, 0, 0), (right, 1, shift)):
            nodes = [tree.members[level][node] for node in np.unique(pairs[:, side])]
            heads = np.repeat([m[0] for m in nodes], [len(m) for m in nodes])
            links.unite(heads + move, np.concatenate(nodes) + move)
        links.unite(left.centres[level][pairs[:, 0]], right.centres[level][pairs[:, 1]] + shift)

    def descend(level: int, pairs: np.ndarray) -> None:
        last = level == len(left.centres) - 1
        for start in range(0, len(pairs), AT_ONCE):
            some = pairs[start : start + AT_ONCE]
            a, b = left.centres[level][some[:, 0]], right.centres[level][some[:, 1]]
            if last:
                linked = some[np.einsum("ij,ij->i", left.exact[a], right.exact[b]) >= cosine]
                if len(linked):
                    settle(level, linked)
                continue
            apart = np.sqrt(np.maximum(2 - 2 * np.einsum("ij,ij->i", left.rough[a], right.rough[b]), 0))
            reach = left.radii[level][some[:, 0]] + right.radii[level][some[:, 1]]
            sure = apart + reach + SLACK <= threshold
            if sure.any():
                settle(level, some[sure])
            open_pairs = some[~sure & (apart <= threshold + reach + SLACK)]
            sizes = np.diff(left.children[level])[open_pairs[:, 0]] * np.diff(right.children[level])[open_pairs[:, 1]]
            cuts = np.searchsorted(np.cumsum(sizes), np.arange(AT_ONCE, sizes.sum() + AT_ONCE, AT_ONCE))
            for part in np.split(open_pairs, np.unique(cuts)):
                if len(part):
                    descend(level + 1, _expand(part, left.children[level], right.children[level]))

    top_left, top_right = left.rough[left.centres[0]], right.rough[right.centres[0]]
    reach = np.minimum(threshold + left.radii[0] + right.radii[0].max() + SLACK, 2 + SLACK)
    for start in range(0, len(top_left), 512):
        close = top_left[start : start + 512] @ top_right.T >= 1 - reach[start : start + 512, None] ** 2 / 2
        rows, columns = np.nonzero(close)
        descend(0, np.column_stack((rows + start, columns)))
    return links


def choose_pivots(nodes: DataFrame, n_nodes: int) -> dict[int, np.ndarray]:
    """Pivots per vector length in bytes, spread out over a bounded sample; about one per block."""
    share = min(1.0, SAMPLE / max(n_nodes, 1))
    chosen = nodes.filter(F.pmod(F.xxhash64("node"), F.lit(1_000_000)) < share * 1_000_000)
    sample = chosen.toPandas().sort_values("node")
    pivots = {}
    for size, rows in sample.groupby(sample["v"].map(len)):
        points = np.array([np.frombuffer(v) for v in rows["v"]])
        picked = [0]
        nearest = distances(points, points[:1])[:, 0]
        while len(picked) < min(MAX_PIVOTS, len(points), -(-n_nodes // BLOCK)):
            picked.append(int(nearest.argmax()))
            nearest = np.minimum(nearest, distances(points, points[picked[-1:]])[:, 0])
        pivots[int(size)] = points[picked]
    return pivots


def block_pairs(nodes: DataFrame, cosine: float) -> DataFrame:
    """``pair, side, node, copies, v``: every vector once for each pair of blocks that it takes part in."""
    pivots = choose_pivots(nodes.select("node", "v"), nodes.count())
    threshold = float(np.sqrt(2 - 2 * cosine)) + SLACK

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for v in batch.column("v").to_pylist():
                x = np.frombuffer(v)
                centres = pivots.get(len(v))
                away = distances(x[None], centres)[0] if centres is not None else np.zeros(1)
                found.append((len(v), int(away.argmin()), float(away.min())))
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.int32(), pa.int32(), pa.float64()), strict=True)] if found else []
            if columns:
                yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=["node", "copies", "v", "size", "cell", "away"])

    schema = "node long, copies long, v binary, size int, cell int, away double"
    placed = materialise(nodes.select("node", "copies", "v").mapInArrow(assign, schema), "placed")
    # At most MAX_PIVOTS rows for each length of vectors.
    cells = {(r["size"], r["cell"]): (-(-r["n"] // BLOCK), r["radius"]) for r in placed.groupBy("size", "cell").agg(F.count("*").alias("n"), F.max("away").alias("radius")).collect()}
    first, total = {}, 0
    for key in sorted(cells):
        first[key] = total
        total += cells[key][0]

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, pairs, sides = [], [], []
            for i, (v, size, cell, salt) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("v", "size", "cell", "salt")), strict=True)):
                own = first[size, cell] + salt % cells[size, cell][0]
                away = distances(np.frombuffer(v)[None], pivots[size])[0] if size in pivots else [0.0]
                for (other_size, other), (blocks, radius) in cells.items():
                    if other_size != size or away[other] > radius + threshold:
                        continue
                    for block in range(first[size, other], first[size, other] + blocks):
                        at.append(i)
                        pairs.append(min(own, block) * total + max(own, block))
                        sides.append(int(own > block))
            rows = batch.select(["node", "copies", "v"]).take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(pairs, pa.int64()), pa.array(sides, pa.int32()), *rows.columns], names=["pair", "side", "node", "copies", "v"])

    salted = placed.withColumn("salt", F.pmod(F.xxhash64("node"), F.lit(1 << 30)))
    return salted.mapInArrow(spread, "pair long, side int, node long, copies long, v binary").withColumn("own", F.expr(f"pair div {total} = pair % {total}"))


def compare(table: pa.Table, cosine: float) -> pa.Table:
    """``node, linked, copies`` for the vectors of one pair of blocks that have a link."""
    table = table.sort_by([("side", "ascending"), ("node", "ascending")])
    nodes, copies = table["node"].to_numpy(), table["copies"].to_numpy()
    vectors = np.frombuffer(b"".join(table["v"].to_pylist())).reshape(len(nodes), -1)
    n_left = int((table["side"].to_numpy() == 0).sum())
    schema = pa.schema([("node", pa.int64()), ("linked", pa.int64()), ("copies", pa.int64())])
    if table["own"][0].as_py():
        tree = CoverTree(vectors, copies, cosine)
        links = traverse(tree, tree, cosine)
    elif 0 < n_left < len(nodes):
        trees = [CoverTree(vectors[part], copies[part], cosine) for part in (slice(0, n_left), slice(n_left, None))]
        links = traverse(*trees, cosine)
    else:
        return schema.empty_table()
    has = links.counts > 0
    return pa.Table.from_arrays([pa.array(nodes[has]), pa.array(nodes[links.group][has]), pa.array(links.counts[has])], schema=schema)


def near_duplicate_vectors(table: DataFrame, cosine: float = 0.9) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` of every vector.

    ``n_links`` counts the other vectors with at least the given cosine;
    ``component_id`` is the smallest ``vec_id`` that links lead to.  Vectors
    that :func:`unit_vectors` rejects link with nothing, and vectors of
    different lengths do not link.  Repeated rows are vectors of their own that
    link with each other."""
    units = materialise(unit_vectors(table), "vectors")
    valid = units.filter("v is not null and vec_id is not null")
    nodes = materialise(valid.groupBy("v").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "distinct")

    def run(group: pa.Table) -> pa.Table:
        return compare(group, cosine)

    tasks = block_pairs(nodes, cosine).groupBy("pair").applyInArrow(run, "node long, linked long, copies long")
    found = materialise(tasks, "links")
    counts = found.groupBy("node").agg((F.sum("copies") - 1).alias("n_links"))
    components = connected_components(found.select(F.col("node").alias("a"), F.col("linked").alias("b")))
    groups = nodes.join(counts, "node").join(components, "node", "left").select("v", "n_links", F.coalesce("component", "node").alias("group"))
    component = F.coalesce("group", "vec_id")
    return units.join(groups, "v", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
