"""A hash tree over a table: which rows changed, told by one root and a short proof for each row.

Every group of rows has a tree of its own, in the order of the rows' ids, and the groups' roots
form one more tree. Neighbours are hashed in pairs, a last one without a neighbour alone.

No task holds a whole tree. Its leaves are dealt in superblocks; each is reduced to one node,
and these nodes are reduced in the same way. The nodes beside a superblock's way to the root
are then exchanged for it: they meet its leaves in one task, which finishes every leaf's proof.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions.sizing import broadcast_if_small
from tollgate.session import cut_lineage


def digest(*values: Column) -> Column:
    """SHA-256 of the values, each written as its length in bytes, a colon and itself; a null is ``-``."""
    texts = [v.cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def levels(nodes: list[str], n: int, height: int) -> list[list[str]]:
    """The nodes of a superblock, level by level, in a tree of ``n`` leaves."""
    out = [nodes]
    for _ in range(min(height, (n - 1).bit_length())):
        nodes = [_hash("".join(nodes[k: k + 2])) for k in range(0, len(nodes), 2)]
        out.append(nodes)
    return out


def _steps(tree: list[list[str]], k: int) -> list[str]:
    """What node ``k`` meets on its way up: L or R and the node at that side, or nothing."""
    out = []
    for level in tree[:-1]:
        other = k ^ 1
        out.append(("L" if other < k else "R") + level[other] if other < len(level) else "")
        k >>= 1
    return out


def fold(node: str, steps: Iterable[str]) -> str:
    """The root that a node and what it meets lead to."""
    for s in steps:
        node = _hash(s[1:] + node if s[:1] == "L" else node + s[1:])
    return node


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``i``, the place of each row in its ``tree`` by ``id`` and ``node``, and ``n``, the tree's size."""
    order = ["tree", "id", "node"]
    placed = cut_lineage(cut_lineage(rows).repartitionByRange(*order).sortWithinPartitions(*order)
                         .withColumn("place", F.monotonically_increasing_id()).withColumn("part", F.shiftright("place", 33)))
    # One row for each part of a tree that a partition holds.
    parts = placed.groupBy("tree", "part").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("held"))
    tree = Window.partitionBy("tree")
    before = F.sum("held").over(tree.orderBy("part")) - F.col("held")
    parts = cut_lineage(parts.select("tree", "part", (before - F.col("first")).alias("shift"), F.sum("held").over(tree).alias("n")))
    return placed.join(broadcast_if_small(parts), ["tree", "part"]).withColumn("i", F.col("place") + F.col("shift")).drop("part", "place", "shift")


def _reduced(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The leaves, the top of each of their superblocks, and so on until each tree has one node."""

    def top(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("i")
        tree, i, n = nodes["tree"].iloc[0], int(nodes["i"].iloc[0]), int(nodes["n"].iloc[0])
        node = levels(nodes["node"].tolist(), n, height)[-1][0]
        return pd.DataFrame({"tree": [tree], "i": [i >> height], "n": [-(-n >> height)], "node": [node]})

    out = [leaves]
    largest = leaves.agg(F.max("n")).first()[0] or 1
    for _ in range(max(1, -(-(largest - 1).bit_length() // height))):
        blocks = out[-1].select("tree", "i", "n", "node").groupBy("tree", F.shiftright("i", height))
        out.append(cut_lineage(blocks.applyInPandas(top, "tree string, i long, n long, node string")))
    return out


_OUTER = "tree string, i long, steps array<string>, subroot string, root string"


def _exchanged(nodes: DataFrame, outer: DataFrame, height: int) -> DataFrame:
    """What each node meets on its way to the root, from what its superblock meets."""

    def join(own: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("i").reset_index(drop=True)
        tree, rest = levels(own["node"].tolist(), int(own["n"].iloc[0]), height), above.iloc[0]
        steps = [_steps(tree, k) + list(rest["steps"]) for k in range(len(own))]
        return pd.DataFrame({"tree": own["tree"], "i": own["i"], "steps": steps, "subroot": rest["subroot"], "root": rest["root"]})

    blocks = nodes.select("tree", "i", "n", "node", F.shiftright("i", height).alias("block")).groupBy("tree", "block")
    return blocks.cogroup(outer.groupBy("tree", "i")).applyInPandas(join, _OUTER)


def proofs(rows: DataFrame, height: int = 10) -> DataFrame:
    """Prove each row's leaf against the root of the whole table.

    ``rows`` has ``tree`` (the group; null is one, before all others), ``id``, ``leaf`` (a hash, see
    :func:`digest`) and ``claimed``, the hash of the row as it is now said to be. Returns ``id``, ``leaf``,
    ``subroot`` (root of the group), ``root``, ``proof_sha256`` (hash of all nodes the leaf meets on
    its way), ``folded_root`` (where ``claimed`` leads to with them) and ``verified`` (whether that is
    the root). Rows that share an id follow each other by their hashes; a null id comes first.
    A superblock has 2 ** ``height`` leaves.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit(""))
    leaves = _numbered(rows.select(group.alias("tree"), "id", F.col("leaf").alias("node"), "claimed"))
    lower = _reduced(leaves, height)
    trees = _numbered(lower[-1].select(F.lit("").alias("tree"), F.col("tree").alias("id"), "node"))
    upper = _reduced(trees, height)
    outer = upper[-1].select("tree", "i", F.array().cast("array<string>").alias("steps"), F.lit("").alias("subroot"), F.col("node").alias("root"))
    for nodes in reversed(upper[:-1]):
        outer = _exchanged(nodes, outer, height)
    outer = outer.drop("tree", "subroot").join(trees.select("i", "id", "node"), "i").select(
        F.col("id").alias("tree"), F.lit(0).cast("long").alias("i"), "steps", F.col("node").alias("subroot"), "root")
    for nodes in reversed(lower[1:-1]):
        outer = _exchanged(nodes, outer, height)

    def prove(own: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("i").reset_index(drop=True)
        tree, rest = levels(own["node"].tolist(), int(own["n"].iloc[0]), height), above.iloc[0]
        met = "".join(s[1:] for s in rest["steps"])
        roots: dict[str, str] = {}  # most leaves of a superblock lead to the same top
        proof, folded = [], []
        for k, claimed in enumerate(own["claimed"]):
            steps = _steps(tree, k)
            proof.append(_hash("".join(s[1:] for s in steps) + met))
            top = fold(claimed, steps)
            if top not in roots:
                roots[top] = fold(top, rest["steps"])
            folded.append(roots[top])
        return pd.DataFrame({"id": own["id"], "leaf": own["node"], "subroot": rest["subroot"], "root": rest["root"],
                             "proof_sha256": proof, "folded_root": folded})

    kind = rows.schema["id"].dataType.simpleString()
    blocks = leaves.withColumn("block", F.shiftright("i", height)).groupBy("tree", "block")
    proven = blocks.cogroup(outer.groupBy("tree", "i")).applyInPandas(
        prove, f"id {kind}, leaf string, subroot string, root string, proof_sha256 string, folded_root string")
    return proven.withColumn("verified", F.col("folded_root") == F.col("root"))
