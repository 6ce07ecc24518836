"""A Merkle manifest of a data set, and proofs for any number of its records.

Records are leaves of one tree per group.  The leaves of a group ascend by
key; every ``FANOUT`` consecutive nodes become their hash until one is left,
the group's subroot.  The subroots, ordered by group, are the leaves of a last
tree, whose top is the root of the manifest.

Trees are built in blocks of some consecutive leaves, several levels at a
time.  Proofs are made the same way (an octopus multiproof): a block works out
which nodes it needs and can't derive from its own leaves, fetches each of
them once, derives what its proofs share, and expands the single proofs
locally.

All digests are SHA-256; an inner node hashes its children's digests as one
text of lower-case hex digits.
"""

from __future__ import annotations

from collections.abc import Sequence
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanlake.llm.tables import settle

FANOUT = 8

#: Levels built in one go, and so the size of a block: ``FANOUT ** LEVELS`` leaves.
LEVELS = 4

#: The number of the tree over the subroots; the groups' trees count from 0.
TOP = -1

NODES = "tree long, level int, place long, width long, digest string"
PROVED = "digest string, subroot string, root string, proof binary, folded_root string"


def record_digest(*fields: str | Column) -> Column:
    """SHA-256 of some fields in lower-case hex: each ``-`` if NULL, else its length in UTF-8 bytes, ``:`` and its text."""

    def listed(field: str | Column) -> Column:
        text = (F.col(field) if isinstance(field, str) else field).cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(listed, fields)), 256)


def in_order(rows: DataFrame, tree: str, keys: Sequence[str]) -> DataFrame:
    """Add ``place``, each row's number from 0 within its ``tree`` in ascending order of ``keys``, and the tree's ``width``.

    Rows are dealt to tasks by ranges and sorted there; only the number of rows
    per tree and task is summed up."""
    sorted_rows = rows.repartitionByRange(tree, *keys).sortWithinPartitions(tree, *keys)
    numbered = settle(sorted_rows.withColumns({"at": F.monotonically_increasing_id(), "task": F.spark_partition_id()}))
    runs = numbered.groupBy(tree, "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size"))
    before = Window.partitionBy(tree).orderBy("task")
    starts = runs.select(
        tree,
        "task",
        (F.sum("size").over(before) - F.col("size") - F.col("first")).alias("shift"),
        F.sum("size").over(Window.partitionBy(tree)).alias("width"),
    )
    return numbered.join(starts, [tree, "task"]).withColumn("place", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _above(width: int) -> int:
    """Number of nodes one level above ``width`` nodes."""
    return -(-width // FANOUT)


def _height(width: int) -> int:
    levels = 0
    while width > 1:
        width, levels = _above(width), levels + 1
    return levels


def _hashed(digests: Sequence[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _build_block(nodes: pd.DataFrame, levels: int) -> pd.DataFrame:
    """All nodes above those of a block, at most ``levels`` levels up."""
    nodes = nodes.sort_values("place")
    tree, level, width, first = (int(nodes[c].iloc[0]) for c in ("tree", "level", "width", "place"))
    digests, rows = nodes["digest"].tolist(), []
    for up in range(1, levels + 1):
        if width == 1:
            break
        digests = [_hashed(digests[i : i + FANOUT]) for i in range(0, len(digests), FANOUT)]
        width, first = _above(width), first // FANOUT
        rows += [(tree, level + up, first + i, width, d) for i, d in enumerate(digests)]
    return pd.DataFrame(rows, columns=["tree", "level", "place", "width", "digest"])


def build_trees(leaves: DataFrame, levels: int = LEVELS) -> DataFrame:
    """All nodes of the trees over ``leaves`` (``tree``, ``place``, ``width``, ``digest``), leaves included.

    ``width`` is the number of nodes on a node's level of its tree.  A task
    builds ``levels`` levels over a block of ``FANOUT ** levels`` nodes."""
    current = leaves.select("tree", F.lit(0).alias("level"), "place", "width", "digest")
    nodes, widest = current, leaves.agg(F.max("width")).first()[0] or 0
    for base in range(0, _height(widest), levels):
        blocks = current.where("width > 1").groupBy("tree", F.floor(F.col("place") / FANOUT**levels).alias("block"))
        made = settle(blocks.applyInPandas(lambda nodes: _build_block(nodes, levels), NODES))
        nodes, current = nodes.union(made), made.where(F.col("level") == base + levels)
    return nodes


def missing_nodes(places: np.ndarray, width: int) -> list[tuple[int, int]]:
    """``(level, place)`` of the nodes that prove the leaves at ``places`` and don't follow from them."""
    missing, level, known = [], 0, np.unique(places)
    while width > 1:
        parents = np.unique(known // FANOUT)
        children = (parents[:, None] * FANOUT + np.arange(FANOUT)).ravel()
        missing += [(level, p) for p in np.setdiff1d(children[children < width], known).tolist()]
        level, known, width = level + 1, parents, _above(width)
    return missing


def _needed(block: pd.DataFrame) -> pd.DataFrame:
    first = block.iloc[0]
    own = [(int(first["tree"]), *node) for node in missing_nodes(block["place"].to_numpy(np.int64), int(first["width"]))]
    top = [(TOP, *node) for node in missing_nodes(np.array([first["tree"]], np.int64), int(first["trees"]))]
    rows = [(int(first["tree"]), int(first["block"]), *node) for node in own + top]
    return pd.DataFrame(rows, columns=["for_tree", "block", "tree", "level", "place"])


class _Proofs:
    """The nodes that a block knows of one tree, and the proofs that follow from them."""

    def __init__(self, leaves: dict[int, str], fetched: dict[tuple[int, int], str], width: int):
        self.levels, self.widths = [], []
        known, level = dict(leaves), 0
        while width > 1:
            known |= {place: digest for (at, place), digest in fetched.items() if at == level}
            self.levels.append(known)
            self.widths.append(width)
            parents = {p // FANOUT for p in leaves}
            runs = {p: range(p * FANOUT, min(width, (p + 1) * FANOUT)) for p in parents}
            leaves = {p: _hashed([known[c] for c in run]) for p, run in runs.items()}
            known, level, width = dict(leaves), level + 1, _above(width)
        (self.top,) = leaves.values()
        self._shared: dict[tuple[int, int], list[tuple[str, str]]] = {}

    def siblings(self, place: int, level: int = 0) -> list[tuple[str, str]]:
        """For each level upwards, the digests left and right of the node on the way, as text."""
        if level == len(self.levels):
            return []
        first = place // FANOUT * FANOUT
        run, known = range(first, min(self.widths[level], first + FANOUT)), self.levels[level]
        beside = "".join(known[c] for c in run if c < place), "".join(known[c] for c in run if c > place)
        above = (level + 1, place // FANOUT)
        if above not in self._shared:
            self._shared[above] = self.siblings(above[1], above[0])
        return [beside, *self._shared[above]]


def fold(digest: str, siblings: Sequence[tuple[str, str]]) -> str:
    """The root that a leaf's digest leads to, given what stands left and right of it on each level."""
    for left, right in siblings:
        digest = _hashed((left, digest, right))
    return digest


def _expand(wanted: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
    """One proof for each leaf of a block, and the root that the record as received leads to."""
    first, digests = wanted.iloc[0], {False: {}, True: {}}
    for tree, level, place, digest in zip(*(fetched[c] for c in ("tree", "level", "place", "digest"))):
        digests[tree == TOP][int(level), int(place)] = digest
    own = _Proofs(dict(zip(wanted["place"].tolist(), wanted["digest"])), digests[False], int(first["width"]))
    top = _Proofs({int(first["tree"]): own.top}, digests[True], int(first["trees"]))
    onward, proofs, folded = top.siblings(int(first["tree"])), [], []
    for place, received in zip(wanted["place"].tolist(), wanted["received"]):
        siblings = own.siblings(place) + onward
        proofs.append(bytes.fromhex("".join(left + right for left, right in siblings)))
        folded.append(fold(received, siblings))
    return pd.DataFrame(
        {
            "key": wanted["key"],
            "digest": wanted["digest"],
            "subroot": own.top,
            "root": top.top,
            "proof": proofs,
            "folded_root": folded,
        }
    )


def prove(wanted: DataFrame, nodes: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Proofs of some leaves against the stored ``nodes`` of a manifest.

    ``wanted`` has a ``key``, the leaf's ``tree``, ``place``, ``width`` and
    ``digest``, ``trees`` (how many there are), and ``received``, the digest of
    the record to be checked.  Returns ``key``, ``digest``, ``subroot``,
    ``root``, ``proof`` and ``folded_root``: ``proof`` holds the siblings'
    digests, 32 bytes each, from the leaf up and from left to right, and
    ``folded_root`` is the root that ``received`` leads to."""
    blocks = wanted.withColumn("block", F.floor(F.col("place") / FANOUT**levels))
    needed = blocks.select("tree", "block", "place", "width", "trees").groupBy("tree", "block")
    missing = needed.applyInPandas(_needed, "for_tree long, block long, tree long, level int, place long")
    fetched = missing.join(nodes.select("tree", "level", "place", "digest"), ["tree", "level", "place"])
    return (
        blocks.groupBy("tree", "block")
        .cogroup(fetched.groupBy("for_tree", "block"))
        .applyInPandas(_expand, f"key {wanted.schema['key'].dataType.simpleString()}, {PROVED}")
    )


def audit_records(records: DataFrame, levels: int = LEVELS) -> DataFrame:
    """Build the manifest of ``records`` and check what was received of each against it.

    ``records`` has ``key`` (the leaves' order), ``group`` (one tree each),
    ``leaf`` (digest of the record as listed) and ``received`` (digest of the
    record to check).  Returns ``key``, ``leaf``, ``subroot``, ``root``,
    ``proof``, ``folded_root`` and ``verified``, a row for each row.  A NULL
    group or key is one like any other and comes first; rows with equal keys
    are ordered by their leaves.
    """
    entries = settle(records.select("key", "group", "leaf", "received"))
    groups = entries.select(F.lit(TOP).cast("long").alias("tree"), "group").distinct()
    groups = settle(in_order(groups, "tree", ["group"]).select("group", F.col("place").alias("tree"), F.col("width").alias("trees")))
    numbered = entries.join(groups, entries["group"].eqNullSafe(groups["group"])).drop("group")
    placed = in_order(numbered, "tree", ["key", "leaf", "received"])
    leaves = settle(placed.withColumnRenamed("leaf", "digest"))
    trees = settle(build_trees(leaves, levels))
    subroots = trees.where("width = 1").select(
        F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"), "digest"
    )
    top = build_trees(subroots.join(groups.select(F.col("tree").alias("place"), F.col("trees").alias("width")), "place"), levels)
    return prove(leaves, trees.union(top), levels).select(
        "key",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        "proof",
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
