"""Merkle manifest of a table: one root digest, and a proof for every row.

Rows are the leaves of one tree per group, in id order; the groups' roots are
the leaves of a last tree.  Two neighbouring nodes are hashed into their parent;
a last node without a neighbour is hashed alone.

Trees are stored as aligned subtrees of fixed height.  The roots of one level of
subtrees are the leaves of the next, so a task only ever holds one subtree,
however large the table or a group.  Inside a subtree the digests lie in van
Emde Boas order: the upper half of its levels first, then each lower half, each
laid out the same way.  Building and reading both find a node by arithmetic, and
the nodes of a path lie in few neighbouring stretches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escrutinio.functions.numbering import number_rows
from escrutinio.llm.rows import map_partitions, map_rows
from escrutinio.sinks import settle

# Levels of parents above the leaves of a stored subtree: 1,024 leaves, 64 KB of digests.
HEIGHT = 10

ALONE = "alone"


def record_digest(values: list[Column]) -> Column:
    """SHA-256 (hex) of a row: each value as its UTF-8 length, a colon and its text; ``-`` for null."""
    texts = [value.cast("string") for value in values]
    fields = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*fields).cast("binary"), 256)


def joined_digest(digests: list[str]) -> str:
    """SHA-256 (hex) of hex digests written one after another."""
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def address(levels: int, depth: int, index: np.ndarray) -> np.ndarray:
    """Where the nodes ``index`` of level ``depth`` (the root's is 0) lie in a subtree of that many levels."""
    if levels == 1:
        return np.zeros_like(index)
    upper = levels // 2
    if depth < upper:
        return address(upper, depth, index)
    below = depth - upper
    lower_size = (1 << (levels - upper)) - 1
    within = address(levels - upper, below, index & ((1 << below) - 1))
    return (1 << upper) - 1 + (index >> below) * lower_size + within


def subtree_height(width: int, height: int) -> int:
    """Parents' levels of a subtree whose tree has ``width`` nodes on the level of the subtree's leaves."""
    return min(height, max(0, width - 1).bit_length())


def build_subtree(leaves: list[str], levels: int) -> tuple[bytes, str]:
    """All digests over ``leaves`` in van Emde Boas order, and the root."""
    nodes = np.zeros(((1 << levels) - 1, 32), np.uint8)
    row = leaves
    for depth in range(levels - 1, -1, -1):
        found = np.frombuffer(bytes.fromhex("".join(row)), np.uint8).reshape(-1, 32)
        nodes[address(levels, depth, np.arange(len(row)))] = found
        if depth:
            row = [joined_digest(row[at : at + 2]) for at in range(0, len(row), 2)]
    return nodes.tobytes(), row[0]


def sibling_paths(stored: bytes, leaves: int, above: str) -> Iterator[str]:
    """For each leaf of a stored subtree the way to the top: its siblings level by level, then ``above``.

    A step is ``left:`` or ``right:`` with the sibling's digest, or ``alone``.
    """
    nodes = np.frombuffer(stored, np.uint8).reshape(-1, 32)
    levels = (len(nodes) + 1).bit_length() - 1
    steps, count = [], leaves
    for depth in range(levels - 1, 0, -1):
        digests = [nodes[at].tobytes().hex() for at in address(levels, depth, np.arange(count))]
        steps.append([f"{'left' if at % 2 == 0 else 'right'}:{digest}" for at, digest in enumerate(digests)])
        count = (count + 1) // 2
    for leaf in range(leaves):
        own = []
        for up, row in enumerate(steps):
            sibling = (leaf >> up) ^ 1
            own.append(row[sibling] if sibling < len(row) else ALONE)
        yield " ".join([*own, above] if above else own)


def fold(digest: str, path: str) -> tuple[str, str]:
    """The root that ``digest`` leads to along ``path``, and the digest of the siblings on it."""
    siblings = []
    for step in path.split():
        side, _, other = step.partition(":")
        if other:
            siblings.append(other)
        digest = joined_digest([other, digest] if side == "left" else [digest, other] if other else [digest])
    return digest, joined_digest(siblings)


def build_trees(nodes: DataFrame, widest: int, height: int) -> tuple[list[DataFrame], DataFrame]:
    """Stored subtrees, level by level from the leaves, and ``(tree, root)``.

    ``nodes`` has ``tree, position`` (from 0), ``width`` (nodes of the tree) and
    ``digest``; ``widest`` is the largest width.
    """
    size, levels = 1 << height, []
    columns = {"tree": "bigint", "width": "bigint", "block": "bigint", "leaves": "int", "nodes": "binary", "root": "string"}

    def start():
        def build(tree, width, block, digests):
            stored, root = build_subtree(digests, subtree_height(width, height) + 1)
            return tree, width, block, len(digests), stored, root

        return build

    while True:
        in_order = F.array_sort(F.collect_list(F.struct("position", "digest")))["digest"]
        blocks = nodes.groupBy("tree", "width", F.shiftright("position", height).alias("block")).agg(in_order)
        levels.append(settle(map_rows(blocks, columns, start), "subtrees"))
        if widest <= size:
            break
        widest = -(-widest // size)
        nodes = levels[-1].where(F.col("width") > size).select(
            "tree",
            F.col("block").alias("position"),
            F.ceil(F.col("width") / size).cast("bigint").alias("width"),
            F.col("root").alias("digest"),
        )
    roots = levels[0].where(F.col("width") <= size)
    for level in levels[1:]:
        roots = roots.unionByName(level.where(F.col("width") <= size))
    return levels, roots.select("tree", "root")


def paths_to_children(subtrees: DataFrame, ways: DataFrame, height: int) -> DataFrame:
    """``tree, position, path`` of every leaf of the subtrees whose own ways to the top ``ways`` holds."""

    def start():
        def descend(rows):
            for tree, block, stored, leaves, above in rows:
                for at, path in enumerate(sibling_paths(stored, leaves, above)):
                    yield tree, (block << height) + at, path

        return descend

    stored = subtrees.join(ways, ["tree", "block"]).select("tree", "block", "nodes", "leaves", "path")
    return map_partitions(stored, {"tree": "bigint", "position": "bigint", "path": "string"}, start)


def paths_to_blocks(levels: list[DataFrame], above: DataFrame, height: int) -> DataFrame:
    """``tree, block, path``: the way from the root of every lowest subtree to the top.

    ``above`` has ``tree, path``: the way from each tree's root on.
    """
    ways = None
    for at in range(len(levels) - 1, -1, -1):
        tops = levels[at].where(F.col("width") <= 1 << height).join(above, "tree").select("tree", "block", "path")
        if ways is None:
            ways = tops
        else:
            ways = tops.unionByName(paths_to_children(levels[at + 1], ways, height).withColumnRenamed("position", "block"))
    return ways


def prove_rows(rows: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Build the manifest of ``rows`` and check a claimed digest of every row against it.

    ``rows`` has ``doc_id, tree_name`` (the group), ``leaf`` (the row's digest)
    and ``claimed`` (the digest to check); other columns are ignored.  Returns
    ``doc_id, leaf, subroot, root, proof_sha256`` (digest of the siblings from
    the leaf to the root), ``folded_root`` (the root that the claimed digest
    leads to) and ``verified``.  Groups are ordered by name, null first; rows by
    id, null first, and rows of one id by digest, so repeated rows are leaves of
    their own.  An empty table gives no rows.
    """
    # Written first, since sorting reads its input twice and the digests cover whole texts.
    rows = settle(rows.select("tree_name", "doc_id", "leaf", "claimed"), "digests")
    placed = number_rows(rows, ["tree_name", "doc_id", "leaf", "claimed"], "place")
    trees = settle(placed.groupBy("tree_name").agg(F.min("place").alias("tree"), F.count("*").alias("width")), "trees")
    number, widest = trees.agg(F.count("*"), F.coalesce(F.max("width"), F.lit(0))).first()
    named = trees.withColumnRenamed("tree_name", "name")
    leaves = placed.join(named, F.col("tree_name").eqNullSafe(F.col("name"))).withColumn("position", F.col("place") - F.col("tree"))
    levels, subroots = build_trees(leaves.select("tree", "position", "width", F.col("leaf").alias("digest")), widest, height)

    # The groups' roots, in order, are the leaves of the last tree.
    subroots = number_rows(subroots, ["tree"], "place").withColumn("position", F.col("place") - 1)
    top = F.lit(0).cast("bigint").alias("tree")
    last, roots = build_trees(subroots.select(top, "position", F.lit(number).alias("width"), F.col("root").alias("digest")), number, height)
    root = (roots.first() or [None, None])[1]
    nothing_above = rows.sparkSession.createDataFrame([(0, "")], "tree bigint, path string")
    from_roots = paths_to_children(last[0], paths_to_blocks(last, nothing_above, height), height)
    above = settle(
        subroots.join(from_roots.select("position", "path"), "position").select("tree", "path", F.col("root").alias("subroot")),
        "paths",
    )

    members = F.array_sort(F.collect_list(F.struct("position", "doc_id", "leaf", "claimed")))
    members = leaves.groupBy("tree", F.shiftright("position", height).alias("block")).agg(members.alias("members"))
    proofs = (
        members.join(levels[0], ["tree", "block"])
        .join(paths_to_blocks(levels, above.select("tree", "path"), height), ["tree", "block"])
        .join(above.select("tree", "subroot"), "tree")
        .select(*(F.col("members")[name] for name in ("doc_id", "leaf", "claimed")), "nodes", "path", "subroot")
    )

    def start():
        def prove(blocks):
            for ids, digests, claims, nodes, above, subroot in blocks:
                for doc_id, leaf, claimed, path in zip(ids, digests, claims, sibling_paths(nodes, len(ids), above)):
                    folded, proof = fold(claimed, path)
                    yield doc_id, leaf, subroot, root, proof, folded, folded == root

        return prove

    columns = dict.fromkeys(["leaf", "subroot", "root", "proof_sha256", "folded_root"], "string")
    return map_partitions(proofs, {"doc_id": "bigint", **columns, "verified": "boolean"}, start)
