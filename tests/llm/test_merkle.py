"""Manifests and proofs against trees built in one place."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanlake.llm.merkle import audit_records, build_trees, missing_nodes, prove, record_digest

RECORDS = "key long, `group` string, text string, leaf string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def tree_levels(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        below = levels[-1]
        levels.append([digest(*below[i : i + 8]) for i in range(0, len(below), 8)])
    return levels


def siblings(levels: list[list[str]], place: int) -> list[str]:
    found = []
    for level in levels[:-1]:
        first = place // 8 * 8
        found += level[first:place] + level[place + 1 : first + 8]
        place //= 8
    return found


@pytest.mark.parametrize("levels", [1, 4])
def test_audit_matches_one_tree_per_group(spark, levels):  # with one level, even small trees take several blocks
    rng = random.Random(41)
    sizes = {None: 9, "": 1, "a": 65, "é": 8, "Z": 300, **{f"g{i}": 2 for i in range(7)}}
    rows = [(i, group) for i, group in enumerate(g for g, n in sizes.items() for _ in range(n))]
    rng.shuffle(rows)
    rows += [(None, "a"), (7, "é"), (7, "é")]  # a missing key and repeated rows
    frame = spark.createDataFrame([(k, g, None if k == 3 else f"text {k}", "clash") for k, g in rows], RECORDS)
    listed = frame.withColumn("leaf", record_digest("key", "text"))
    changed = F.when(F.col("key") % 5 == 0, F.upper("text")).otherwise(F.col("text"))
    found = audit_records(listed.withColumn("received", record_digest("key", changed)), levels).collect()

    def leaf(key):
        text = "-" if key == 3 else f"{len(f'text {key}')}:text {key}"
        return digest("-" if key is None else f"{len(str(key))}:{key}", text)

    groups = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    keys = {g: sorted((k for k, own in rows if own == g), key=lambda k: (k is not None, k)) for g in groups}
    trees = {g: tree_levels([leaf(k) for k in keys[g]]) for g in groups}
    top = tree_levels([trees[g][-1][0] for g in groups])
    expected = []
    for at, group in enumerate(groups):
        for place, key in enumerate(keys[group]):
            proof = "".join(siblings(trees[group], place) + siblings(top, at))
            expected.append((key, leaf(key), trees[group][-1][0], proof, key is None or key == 3 or key % 5 != 0))
    got = [(r.key, r.leaf, r.subroot, bytes(r.proof).hex(), r.verified) for r in found]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert {r.root for r in found} == {top[-1][0]}


def test_a_few_records_are_proved_with_few_nodes(spark):
    leaves = [digest(str(i)) for i in range(5000)]
    frame = spark.createDataFrame([(0, i, 5000, d) for i, d in enumerate(leaves)], "tree long, place long, width long, digest string")
    nodes = build_trees(frame)
    top = nodes.where("width = 1").select(F.lit(-1).alias("tree"), "level", "place", "width", "digest").withColumn("level", F.lit(0))
    wanted = frame.where("place in (0, 1, 70, 4999)").withColumns({"key": F.col("place"), "trees": F.lit(1), "received": F.col("digest")})
    levels = tree_levels(leaves)
    found = {r.key: r for r in prove(wanted, nodes.union(top)).collect()}
    assert set(found) == {0, 1, 70, 4999}
    for place, row in found.items():
        assert bytes(row.proof).hex() == "".join(siblings(levels, place))
        assert row.root == row.folded_root == levels[-1][0]


def test_missing_nodes_are_minimal():
    assert missing_nodes(np.arange(64), 64) == []
    assert missing_nodes(np.arange(8), 64) == [(1, i) for i in range(1, 8)]
    assert missing_nodes(np.array([0]), 1) == []
    assert missing_nodes(np.array([8]), 9) == [(1, 0)]


def test_manifest_of_nothing(spark):
    assert audit_records(spark.createDataFrame([], RECORDS).withColumn("received", F.col("leaf"))).count() == 0
