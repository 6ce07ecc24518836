"""Near-duplicate vectors: an exact metric range join over pivots.

Vectors of unit length with a cosine of at least ``c`` lie at most
``r = sqrt(2 - 2c)`` apart.  Pivots cut the space into cells, and each vector
belongs to the cell of its nearest pivot.  By the triangle inequality, a
vector can only have neighbours in another cell if it lies within ``r`` of the
border between the two pivots; it is then replicated into that cell.  So each
cell finds all neighbours of its own vectors without looking elsewhere.

Cells are joined in blocks of bounded size, so neither a crowded cell nor one
that attracts many replicas has to fit into a task.  A block counts the links
of each vector and reports at most one link per vector, enough to connect all
that belong together.  Identical vectors are merged beforehand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanlake.llm.components import join_labels
from loanlake.llm.tables import join_groups, settle
from loanlake.operators.components import connected_components

#: Vectors per pivot, and at most about so many on each side of a block.
CELL_SIZE = 1 << 13

#: Pivots at most: each vector is compared with all of them, and every task holds them.  Beyond that,
#: cells grow, and are joined in more blocks.
MAX_PIVOTS = 1 << 12

#: Far beyond the rounding error of a single-precision cosine; closer calls are computed in double precision.
CLOSE_CALL = 1e-4

POINTS = "node long, copies long, vector array<double>, home long, cells array<long>"


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaling by the largest component first keeps squares of extreme values finite.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cells(units: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's own cell, and a mask of all cells in which it may have neighbours."""
    squares = 2 - 2 * units @ pivots.T
    home = squares.argmin(axis=1)
    homes, home_of = np.unique(home, return_inverse=True)
    between = np.sqrt(np.maximum(2 - 2 * pivots[homes] @ pivots.T, 0))[home_of]
    # The distance from the border between two pivots is the difference of
    # squares over twice the distance between them; rounding is on the safe side.
    beyond = squares - squares[np.arange(len(units)), home][:, None]
    return home, beyond <= 2 * reach * between + 1e-9


def place_vectors(distinct: DataFrame, pivots: dict[int, np.ndarray], reach: float) -> DataFrame:
    """Add the own cell (``home``) and all cells to visit.  Cells of different dimensions never meet."""
    first = dict(zip(pivots, np.cumsum([0, *map(len, pivots.values())]).tolist()))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for size, rows in frame.groupby(frame["vector"].map(len)):
                for start in range(0, len(rows), 1024):
                    part = rows.iloc[start : start + 1024]
                    home, visits = _cells(_unit(np.stack(part["vector"])), pivots[size], reach)
                    yield part.assign(
                        home=home + first[size], cells=[np.flatnonzero(v) + first[size] for v in visits]
                    )

    return distinct.mapInPandas(run, POINTS)


def _join_block(block: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links of the block's own vectors: how many each has, and one that connects it."""
    ids, copies, own = block["node"].to_numpy(np.int64), block["copies"].to_numpy(np.int64), block["own"].to_numpy(bool)
    # A vector may come both as its own cell's and as a candidate; its rows stand for one node.
    nodes, node_of = np.unique(ids, return_inverse=True)
    exact = _unit(np.stack(block["vector"]))
    mine, others = np.flatnonzero(own), np.flatnonzero(~own)
    single, links = exact[others].astype(np.float32), np.zeros(len(nodes), np.int64)
    labels = np.arange(len(nodes))
    for start in range(0, len(mine), 512):
        rows = mine[start : start + 512]
        cosines = exact[rows].astype(np.float32) @ single.T
        x, y = np.nonzero(cosines >= cosine - CLOSE_CALL)
        close = np.flatnonzero(cosines[x, y] < cosine + CLOSE_CALL)
        a, b = rows[x], others[y]
        linked = np.ones(len(x), bool)
        linked[close] = np.einsum("ij,ij->i", exact[a[close]], exact[b[close]]) >= cosine
        linked &= ids[a] != ids[b]
        a, b = a[linked], b[linked]
        np.add.at(links, node_of[a], copies[b])
        labels = join_labels(labels, node_of[a], node_of[b])
    shown = np.zeros(len(nodes), bool)
    shown[node_of[mine]] = True
    shown |= labels != np.arange(len(nodes))
    return pd.DataFrame({"node": nodes[shown], "links": links[shown], "connects": nodes[labels[shown]]})


def _sample_pivots(distinct: DataFrame, cell_size: int) -> dict[int, np.ndarray]:
    """Random vectors as pivots, by dimension: one for every ``cell_size`` vectors, from 1 to ``MAX_PIVOTS``."""
    sizes = {d: n for d, n in distinct.groupBy(F.size("vector")).count().collect()}
    pivots = {}
    for size, count in sizes.items():
        wanted = min(-(-count // cell_size), MAX_PIVOTS)
        rows = distinct.where(F.size("vector") == size).orderBy(F.xxhash64("node")).select("vector").limit(wanted).collect()
        pivots[size] = np.unique(_unit(np.array([r[0] for r in rows], np.float64)), axis=0)
    return pivots


def similar_vectors(vectors: DataFrame, cosine: float = 0.9, cell_size: int = CELL_SIZE) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row of ``vectors``.

    ``vectors`` has ``vec_id`` and ``embedding``.  Two rows link if the cosine
    of their vectors, in double precision, is at least ``cosine``.  A vector
    that is NULL, empty, zero or has a NULL or non-finite component links with
    nothing, and vectors of different dimensions never link.  ``component_id``
    is the smallest ``vec_id`` that links lead to; the row that has it is kept.
    """
    if not 0 < cosine <= 1:
        raise ValueError("cosine must be above 0 and at most 1")
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    rows = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector"))
    usable = F.coalesce(finite, F.lit(False)) & F.col("vec_id").isNotNull()
    distinct = settle(
        rows.where(usable).groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
    )
    pivots = _sample_pivots(distinct, cell_size)
    placed = settle(place_vectors(distinct.select("node", "copies", "vector"), pivots, float(np.sqrt(2 - 2 * cosine))))

    # How many pieces each cell's own vectors and its candidates are cut into.
    visits = placed.select("home", F.explode("cells").alias("cell"))
    pieces = visits.groupBy("cell").agg(
        F.ceil(F.count_if(F.col("home") == F.col("cell")) / cell_size).alias("own_pieces"),
        F.ceil(F.count(F.lit(1)) / cell_size).alias("pieces"),
    )
    piece = F.xxhash64("node", F.lit("piece"))
    members = placed.withColumn("cell", F.explode("cells")).join(pieces, "cell")
    others = members.select(
        "cell",
        F.pmod(piece, F.col("pieces")).alias("piece"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.greatest("own_pieces", F.lit(1)) - 1)).alias("own_piece"),
        F.lit(False).alias("own"), "node", "copies", "vector",
    )
    own = members.where("home = cell").select(
        "cell",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("pieces") - 1)).alias("piece"),
        F.pmod(piece, F.col("own_pieces")).alias("own_piece"),
        F.lit(True).alias("own"), "node", "copies", "vector",
    )
    joined = settle(
        own.union(others)
        .groupBy("cell", "own_piece", "piece")
        .applyInPandas(lambda block: _join_block(block, cosine), "node long, links long, connects long")
    )
    links = joined.groupBy("node").agg(F.sum("links").alias("links"))
    found = connected_components(joined.select(F.col("node").alias("a"), F.col("connects").alias("b")))
    classes = settle(
        distinct.join(links, "node", "left")
        .join(found, "node", "left")
        .select(
            "vector",
            "copies",
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "node").alias("component_id"),
        )
    )
    linked = join_groups(rows.where(usable), classes, "vector", "copies").select("vec_id", "n_links", "component_id")
    alone = rows.where(~usable).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
