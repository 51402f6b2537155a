"""The Merkle manifest against a plain tree of one list per level."""

from __future__ import annotations

from hashlib import sha256

import pytest
from parline.llm.manifest import build_manifest, leaf_hash


def joined(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([joined(*levels[-1][i : i + 2]) for i in range(0, len(levels[-1]), 2)])
    return levels


@pytest.mark.parametrize("height", [2, 12])
def test_proofs_and_versions(spark, height):
    # Made-up leaves: trees of 1, 4, 5 and 37 leaves, one without a name, some leaves changed.
    sizes = {None: 5, "b": 1, "é": 37, "a": 4}
    rows = [(tree, i, joined(str(tree), str(i)), joined("new", str(i)) if i % 3 == 0 else None) for tree, n in sizes.items() for i in range(n)]
    found = {(r.tree, r.id): r for r in build_manifest(spark.createDataFrame(rows, "tree string, id long, leaf string, current string"), height).collect()}
    trees = {tree: plain_tree([r[2] for r in rows if r[0] == tree]) for tree in (None, "a", "b", "é")}
    top = plain_tree([levels[-1][0] for levels in trees.values()])
    assert len(found) == len(rows)
    for tree, place, leaf, current in rows:
        row, siblings, version = found[tree, place], [], [current or leaf]
        for levels, at in ((trees[tree], place), (top, list(trees).index(tree))):
            for level in levels[:-1]:
                pair = [*level[at & ~1 : at | 1], *level[at | 1 : (at | 1) + 1]]
                siblings += [node for i, node in enumerate(pair) if i != at & 1]
                version.append(joined(*(version[-1] if i == at & 1 else node for i, node in enumerate(pair))))
                at //= 2
        assert (row.leaf, row.subroot, row.root) == (leaf, trees[tree][-1][0], top[-1][0])
        assert (row.siblings, row.copied) == ("".join(siblings), "".join(version))
        assert (version[-1] == row.root) == (current is None)


def test_odd_leaves(spark):
    # Made-up rows with repeated and missing ids.
    twice = [("a", None, "x" * 64, None), ("a", None, "x" * 64, None), ("a", 2, "y" * 64, None)]
    leaves = spark.createDataFrame(twice, "tree string, id long, leaf string, current string")
    assert sorted((r.id or 0, r.leaf[0]) for r in build_manifest(leaves).collect()) == [(0, "x"), (0, "x"), (2, "y")]
    assert build_manifest(leaves.limit(0)).count() == 0


def test_row_hash_tells_nulls_and_borders_apart(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "é"), ("-", "é")], "x string, y string")
    found = [r[0] for r in rows.select(leaf_hash("x", "y")).collect()]
    assert found == [joined("2:ab1:c"), joined("1:a2:bc"), joined("-2:é"), joined("1:-2:é")]
