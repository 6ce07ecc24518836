"""Near-duplicate texts by SimHash fingerprints and vantage-point trees.

A text's fingerprint has 64 bits; texts with few differing words have few
differing bits.  All pairs within a small Hamming distance are found exactly.

Equal fingerprints are merged first.  A vantage-point tree then deals the
distinct fingerprints into shards: each inner node has a vantage point and a
radius, and sends a fingerprint inside or outside by its distance from the
point.  By the triangle inequality, two fingerprints within ``distance`` bits
of each other can only be parted if both lie that close to the border, so
fingerprints near a border also visit the other side.  Inside a shard the same
search goes on, with vantage points of the shard's own, down to blocks small
enough to compare directly.

A shard reports at most one link per fingerprint, enough to connect all that
belong together, however many pairs a group of near copies has.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.components import join_labels
from loanlake.llm.tables import join_groups, settle
from loanlake.operators.components import connected_components

HASH_SEED = 42

#: Distinct fingerprints that a shard should own.  Every level of the tree repeats those near a border,
#: so shards are as large as a task can well search: some 25 MB.
SHARD_SIZE = 1 << 20

#: Levels of the tree over small tables, so that a cluster has shards to share out.
MIN_DEPTH = 4

#: Fingerprints drawn per shard to place vantage points; they decide only how evenly shards fill.
DRAWN_PER_SHARD = 64

#: Fingerprints compared directly with all that remain in reach.
BLOCK = 256


def fingerprint(text: str | None, width: int) -> int:
    """The SimHash of a whole text over shingles of ``width`` words.

    A-Z count as a-z, words are parted by ASCII white space, and a bit is set
    if more than half of the shingle hashes have it.  A text with fewer words
    is one shingle; without words the fingerprint is zero."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, width = b" ".join(words), min(width, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    hashes = [
        xxhash.xxh64_intdigest(joined[i:j], HASH_SEED)
        for i, j in zip(begins[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    ]
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 14):
        part = np.array(hashes[start : start + (1 << 14)], np.uint64).view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, width: int) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (the 64 bits as a long) of every whole text; NULL counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = np.fromiter((fingerprint(t.as_py(), width) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(made.view(np.int64))], names=["doc_id", "fingerprint"]
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, fingerprint long")


def _bits_apart(points: np.ndarray, from_point: np.uint64) -> np.ndarray:
    return np.bitwise_count(points ^ from_point).astype(np.int16)


def _part(points: np.ndarray, own: np.ndarray, vantage: np.uint64, radius: int, distance: int):
    """Masks of the points that go inside and outside, each with those it owns.

    A point belongs to one side.  Visitors go wherever they may have a
    neighbour.  For owned points, crossing inwards is enough: each pair across
    the border then meets inside."""
    apart = _bits_apart(points, vantage)
    inside = apart <= radius
    goes_in = inside | (apart <= radius + distance)
    goes_out = np.where(own, ~inside, apart > radius - distance)
    return (goes_in, own & inside), (goes_out, own & ~inside)


def _vantage(points: np.ndarray, rng: np.random.Generator) -> tuple[np.uint64, int]:
    """Of a few points, the one whose distances spread most, with their median."""
    best = (-1.0, points[0], 0)
    for candidate in rng.choice(points, min(8, len(points)), replace=False):
        apart = _bits_apart(points[:1024], candidate)
        best = max(best, (float(apart.std()), candidate, int(np.median(apart))), key=lambda x: x[0])
    return best[1], best[2]


def grow_tree(points: np.ndarray, depth: int, rng: np.random.Generator) -> tuple | None:
    """Nested ``(vantage, radius, inside, outside)``; None is a shard."""
    if depth == 0 or len(points) < 2:
        return None
    vantage, radius = _vantage(points, rng)
    inside = _bits_apart(points, vantage) <= radius
    if inside.all():
        return None
    return vantage, radius, grow_tree(points[inside], depth - 1, rng), grow_tree(points[~inside], depth - 1, rng)


def _deal(tree: tuple | None, points: np.ndarray, own: np.ndarray, rows: np.ndarray, distance: int, path: int = 1):
    """Each shard that gets any of ``points``: its number, the rows and which of them it owns."""
    if not len(rows):
        return
    if tree is None:
        yield path, rows, own
        return
    vantage, radius, *sides = tree
    for side, (goes, owned) in enumerate(_part(points, own, vantage, radius, distance)):
        yield from _deal(sides[side], points[goes], owned[goes], rows[goes], distance, 2 * path + side)


def _pairs(points: np.ndarray, own: np.ndarray, rows: np.ndarray, distance: int, rng) -> Iterator[tuple]:
    """Row numbers of all pairs within ``distance`` that have an owned member, some twice."""
    owned = np.flatnonzero(own)
    if not len(owned):
        return
    if len(owned) > BLOCK:
        vantage, radius = _vantage(points[owned], rng)
        sides = _part(points, own, vantage, radius, distance)
        if all(owned_there.any() for _, owned_there in sides):
            for goes, owned_there in sides:
                yield from _pairs(points[goes], owned_there[goes], rows[goes], distance, rng)
            return
    for start in range(0, len(owned), BLOCK):
        mine = owned[start : start + BLOCK]
        for begin in range(0, len(points), 1 << 14):
            near = np.bitwise_count(points[mine, None] ^ points[None, begin : begin + (1 << 14)]) <= distance
            x, y = np.nonzero(near)
            yield rows[mine[x]], rows[begin + y]


def _links(shard: pd.DataFrame, distance: int) -> pd.DataFrame:
    points = shard["fingerprint"].to_numpy(np.int64).view(np.uint64)
    rows = np.arange(len(points))
    labels = rows.copy()
    for a, b in _pairs(points, shard["own"].to_numpy(bool), rows, distance, np.random.default_rng(0)):
        labels = join_labels(labels, a, b)
    linked, ids = labels != rows, shard["node"].to_numpy(np.int64)
    return pd.DataFrame({"a": ids[linked], "b": ids[labels[linked]]})


def near_links(points: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``node`` whose ``fingerprint`` lie within ``distance`` bits.

    ``fingerprint`` must be distinct.  The links connect the same nodes as all
    close pairs do, with at most one link per node and shard."""
    count = points.count()
    depth = max(MIN_DEPTH, int(np.ceil(np.log2(max(1, count) / SHARD_SIZE))))
    wanted = DRAWN_PER_SHARD << depth
    drawn = points.select("fingerprint").sample(min(1.0, 1.2 * wanted / max(1, count)), seed=1).limit(2 * wanted)
    sample = np.array([r[0] for r in drawn.collect()], np.int64).view(np.uint64)
    tree = grow_tree(sample, depth, np.random.default_rng(0))

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["fingerprint"].to_numpy(np.int64).view(np.uint64)
            everything = np.arange(len(values))
            for shard, rows, own in _deal(tree, values, np.ones(len(values), bool), everything, distance):
                yield frame.iloc[rows].assign(shard=shard, own=own)

    dealt = points.select("node", "fingerprint").mapInPandas(deal, "node long, fingerprint long, shard long, own boolean")
    return dealt.groupBy("shard").applyInPandas(lambda shard: _links(shard, distance), "a long, b long")


def simhash_groups(documents: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` that can be reached over
    fingerprints at most ``distance`` bits apart.  Texts without words have
    fingerprint zero and link like any other.  Rows without ``doc_id`` keep
    their fingerprint, and join the component of an equal one if there is any."""
    marked = settle(fingerprints(documents, width))
    same = settle(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("copies")))
    found = connected_components(near_links(same.where("node is not null"), distance))
    component = F.coalesce("component", "node").alias("component_id")
    classes = settle(same.join(found, "node", "left").select("fingerprint", "copies", component))
    return join_groups(marked, classes, "fingerprint", "copies").select("doc_id", "fingerprint", "component_id")
