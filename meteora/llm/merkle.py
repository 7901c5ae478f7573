"""Merkle manifests of a table: one digest that vouches for every row, and proofs for single rows.

Rows are leaves.  Each group of rows (for example a source) has a tree of its own
over its leaves in order; the roots of these trees are the leaves of one more tree,
whose root stands for the whole table.  Up to 16 consecutive nodes, a run, are hashed
into their parent.  The proof of a leaf is made of the other nodes of each run on the
way up: with them anyone who holds the row can compute the root again.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meteora.llm.skew import lookup
from meteora.operators.sampling import with_positions
from meteora.session import drop_scratch, store

#: Nodes hashed into one parent.
RUN = 16
#: Consecutive leaves that one task proves together, about.
LEAVES_PER_PART = 40_000
#: A part starts at a multiple of this place in a tree, so few of its nodes lie in other parts.
ALIGNED = RUN**3
#: Number of the tree over the groups' roots.
TOP = -1

NODE = "tree bigint, level int, place bigint, digest string"


@dataclass(frozen=True)
class Manifest:
    """``leaves``: the kept columns, ``tree``, ``place`` in it, its ``size``, ``part`` and ``leaf``.

    ``nodes`` holds every node of every tree; ``root`` is null for a table without rows.
    """

    leaves: DataFrame
    nodes: DataFrame
    trees: int
    root: str | None


def row_digest(columns: list[str | Column]) -> Column:
    """SHA-256 of a row: ``-`` for a null, else the value's length in UTF-8 bytes, ``:`` and the value as text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def build_manifest(rows: DataFrame, group_col: str, order_col: str, columns: list[str], **kept: Column) -> Manifest:
    """Hash ``columns`` of every row into one tree for each value of ``group_col``, and these into one root.

    Leaves ascend by ``order_col``, nulls first, equal ones by their digest; repeated
    rows are leaves of their own.  Groups ascend by their text in UTF-8, null first.
    ``kept`` names columns to carry along with the leaves.
    """
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))  # '-' comes before '='
    digests = rows.select(
        group.alias("_group"), F.col(order_col).alias("_order"), row_digest(columns).alias("leaf"),
        F.monotonically_increasing_id().alias("_row"), *(c.alias(n) for n, c in kept.items()),
    )
    digests, digests_path = store(digests, "leaves")
    order = F.struct("_group", "_order", "leaf", "_row")
    placed = with_positions(digests.withColumn("_place", order), "_place", "_at").drop("_place", "_order", "_row")
    placed, placed_path = store(placed, "placed")
    groups = placed.groupBy("_group").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("size"))
    groups, _ = store(with_positions(groups, "_group", "tree"), "trees")
    place = F.col("_at") - F.col("_first")
    leaves = lookup(placed, groups, "_group").select(
        *kept, "tree", place.alias("place"), "size",
        F.expr(f"(_at - (_at - _first) % {ALIGNED}) div {LEAVES_PER_PART}").alias("part"), "leaf",
    )
    leaves, _ = store(leaves, "manifest")
    drop_scratch(rows.sparkSession, digests_path, placed_path)
    trees, largest = groups.agg(F.count(F.lit(1)), F.max("size")).first()
    if not trees:
        return Manifest(leaves, rows.sparkSession.createDataFrame([], NODE), 0, None)
    nodes, subroots = _grow(leaves.select("tree", "place", "size", F.col("leaf").alias("digest")), largest)
    tops = subroots.select(F.lit(TOP).cast("bigint").alias("tree"), F.col("tree").alias("place"), F.lit(trees).alias("size"), "digest")
    top_nodes, top = _grow(tops, trees)
    return Manifest(leaves, nodes.unionByName(top_nodes), trees, top.first()["digest"])


def _grow(level: DataFrame, largest: int) -> tuple[DataFrame, DataFrame]:
    """All nodes of the trees whose leaves are given, and each tree's last one; ``largest`` is the size of the largest tree."""
    levels = [level]
    while largest > 1:
        digests = F.transform(F.array_sort(F.collect_list(F.struct("place", "digest"))), lambda n: n["digest"])
        runs = levels[-1].filter("size > 1").groupBy("tree", F.expr(f"place div {RUN}").alias("place"))
        above = runs.agg(
            F.expr(f"(max(size) + {RUN - 1}) div {RUN}").alias("size"), F.sha2(F.concat_ws("", digests), 256).alias("digest")
        )
        levels.append(store(above, "nodes")[0])
        largest = -(-largest // RUN)
    nodes = None
    for number, rows in enumerate(levels):
        rows = rows.withColumn("level", F.lit(number))
        nodes = nodes.unionByName(rows) if nodes else rows
    return nodes.select("tree", "level", "place", "digest"), nodes.filter("size = 1").select("tree", "digest")


def missing_nodes(own: set[tuple[int, int]], sizes: dict[int, int]) -> Iterator[tuple[int, int, int]]:
    """The fewest (tree, level, place) that prove all leaves of ``own``, given as (tree, place), together.

    Nodes that follow from the leaves themselves or from other nodes are left out.
    """
    level = 0
    while own := {(tree, place) for tree, place in own if sizes[tree] > 1}:
        runs = {(tree, place // RUN) for tree, place in own}
        for tree, run in runs:
            for place in range(run * RUN, min(run * RUN + RUN, sizes[tree])):
                if (tree, place) not in own:
                    yield tree, level, place
        own, level = runs, level + 1
        sizes = {tree: -(-size // RUN) for tree, size in sizes.items()}


def shared_runs(digests: dict[tuple[int, int, int], str], own: set[tuple[int, int]], sizes: dict[int, int]) -> dict[tuple[int, int, int], str]:
    """The joined digests of every run above the leaves of ``own``, by tree, level and place of the run.

    ``digests`` holds those leaves and their missing nodes; the nodes between are added to it.
    """
    joined, level = {}, 0
    while own := {(tree, place) for tree, place in own if sizes[tree] > 1}:
        runs = {(tree, place // RUN) for tree, place in own}
        for tree, run in runs:
            text = "".join(digests[tree, level, p] for p in range(run * RUN, min(run * RUN + RUN, sizes[tree])))
            joined[tree, level, run] = text
            digests[tree, level + 1, run] = _digest(text)
        own, level = runs, level + 1
        sizes = {tree: -(-size // RUN) for tree, size in sizes.items()}
    return joined


def _digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _path(runs: dict[tuple[int, int, int], str], tree: int, place: int, size: int) -> Iterator[tuple[str, str]]:
    """What stands before and after the node on the way up, in the run of each level."""
    level, width = 0, 64
    while size > 1:
        text = runs[tree, level, place // RUN]
        at = place % RUN * width
        yield text[:at], text[at + width :]
        place, size, level = place // RUN, -(-size // RUN), level + 1


def prove_leaves(manifest: Manifest, leaves: DataFrame, claim: str, keep: str) -> DataFrame:
    """Prove rows of ``manifest.leaves`` and fold the digest in column ``claim`` of each up to the root.

    Leaves are proved in parts of consecutive ones.  A part works out which nodes it
    lacks, gets each of them once, derives the others and cuts the proofs of its
    leaves out of the runs they share.  Returns column ``keep``, ``leaf``,
    ``subroot`` (of the group's tree), ``root``, ``proof_sha256`` (of the proof's
    digests, joined), ``folded_root`` and ``verified``: whether that is the
    manifest's root.  Where the claim is null, the leaf itself is folded.
    """
    trees, root = manifest.trees, manifest.root
    key = leaves.schema[keep].dataType.simpleString()

    def lacking(table: pa.Table) -> pa.Table:
        tree, place, size = (table.column(c).to_pylist() for c in ("tree", "place", "size"))
        found = list(missing_nodes(set(zip(tree, place)), dict(zip(tree, size))))
        found += missing_nodes({(TOP, t) for t in set(tree)}, {TOP: trees})
        columns = list(zip(*found)) or [()] * 3
        part = pa.array([table.column("part")[0].as_py()] * len(found), pa.int64())
        types = (pa.int64(), pa.int32(), pa.int64())
        return pa.Table.from_arrays([part, *(pa.array(c, t) for c, t in zip(columns, types))], ["part", "tree", "level", "place"])

    def expand(own: pa.Table, others: pa.Table) -> pa.Table:
        tree, place, size, leaf, claims = (own.column(c).to_pylist() for c in ("tree", "place", "size", "leaf", "claim"))
        digests = {(t, level, p): d for t, level, p, d in zip(*(others.column(c).to_pylist() for c in ("tree", "level", "place", "digest")))}
        digests.update(((t, 0, p), d) for t, p, d in zip(tree, place, leaf))
        sizes = dict(zip(tree, size))
        runs = shared_runs(digests, set(zip(tree, place)), sizes)
        subroots = {t: digests[t, _height(s), 0] for t, s in sizes.items()}
        digests.update(((TOP, 0, t), d) for t, d in subroots.items())
        runs |= shared_runs(digests, {(TOP, t) for t in sizes}, {TOP: trees})
        ways = {t: list(_path(runs, TOP, t, trees)) for t in sizes}
        top = digests[TOP, _height(trees), 0]
        proofs, folded = [], []
        for t, p, s, digest, claimed in zip(tree, place, size, leaf, claims):
            way = [*_path(runs, t, p, s), *ways[t]]
            proofs.append(_digest("".join(x for sides in way for x in sides)))
            node = top
            if claimed not in (None, digest):
                node = claimed
                for before, after in way:
                    node = _digest(before + node + after)
            folded.append(node)
        columns = [
            own.column("kept").combine_chunks(), own.column("leaf").combine_chunks(), pa.array([subroots[t] for t in tree], pa.string()),
            pa.array([top] * len(tree), pa.string()), pa.array(proofs, pa.string()),
            pa.array(folded, pa.string()), pa.array([f == root for f in folded], pa.bool_()),
        ]
        return pa.Table.from_arrays(columns, [keep, "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    wanted = leaves.select(F.col(keep).alias("kept"), "tree", "place", "size", "part", "leaf", F.col(claim).alias("claim"))
    lacked = wanted.groupBy("part").applyInArrow(lacking, "part bigint, tree bigint, level int, place bigint")
    fetched = store(lacked.join(manifest.nodes, ["tree", "level", "place"]), "fetched")[0]
    return wanted.groupBy("part").cogroup(fetched.groupBy("part")).applyInArrow(
        expand,
        f"`{keep}` {key}, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean",
    )


def _height(size: int) -> int:
    """Levels above the leaves of a tree."""
    height = 0
    while size > 1:
        size, height = -(-size // RUN), height + 1
    return height
