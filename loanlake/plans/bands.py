"""Features cut by rank: bands with a monotone default rate, and the order in which features add to each other."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.operators.ranks import totals_below

BANDS_SCHEMA = "Feature string, band int, low double, high double, row_count long, defaults long, default_rate double"
ORDER_SCHEMA = "position int, Feature string, relevance double, redundancy double, score double"

#: Scores this close count as equal when features are ordered.
EQUAL_SCORES = 1e-9


def ranked_parts(rows: DataFrame, features: Sequence[str], parts: int, target: str = "default") -> DataFrame:
    """Cut each feature into up to ``parts`` parts of about equal size: its ``low``, ``high``, ``row_count`` and ``defaults``.

    A value with r of the feature's n rows below it belongs to part
    ``floor(parts * r / n)``, so equal values stay together.  NULLs make up a
    part of their own, numbered NULL.  At most ``parts + 1`` rows a feature."""
    pairs = [F.struct(F.lit(c).alias("Feature"), F.col(c).cast("double").alias("value")) for c in features]
    counts = (
        rows.select(target, F.explode(F.array(*pairs)).alias("p"))
        .groupBy("p.Feature", "p.value")
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum(target).cast("long").alias("defaults"))
    )
    ranked = totals_below(counts.where("value is not null"), "Feature", "value", ["row_count"])
    part = F.expr(f"{int(parts)} * row_count_below div row_count_total").alias("part")
    placed = ranked.select("Feature", "value", "row_count", "defaults", part)
    missing = counts.where("value is null").withColumn("part", F.lit(None).cast("long"))
    return (
        placed.unionByName(missing)
        .groupBy("Feature", "part")
        .agg(
            F.min("value").alias("low"), F.max("value").alias("high"),
            F.sum("row_count").alias("row_count"), F.sum("defaults").alias("defaults"),
        )
    )


# ---------------------------------------------------------------- monotone bands


def rising_bands(parts: Sequence[tuple[int, int]]) -> list[int]:
    """Sizes of the runs of ``parts`` (rows, defaults) that share a rate in the best fit that never falls.

    Neighbours are pooled as long as the rate would not rise between them."""
    pooled: list[tuple[int, int, int]] = []
    for rows, defaults in parts:
        run = (1, rows, defaults)
        while pooled and pooled[-1][2] * run[1] >= run[2] * pooled[-1][1]:
            before = pooled.pop()
            run = tuple(a + b for a, b in zip(before, run))
        pooled.append(run)
    return [size for size, _, _ in pooled]


def best_bands(parts: Sequence[tuple[int, int]]) -> list[int]:
    """``rising_bands`` in the direction that fits better; rising if both fit equally well."""

    def explained(sizes: list[int]) -> Fraction:
        # The squared error is the number of defaults less this sum.
        total, start = Fraction(0), 0
        for size in sizes:
            rows, defaults = (sum(p[i] for p in parts[start : start + size]) for i in (0, 1))
            total, start = total + Fraction(defaults * defaults, rows), start + size
        return total

    rising = rising_bands(parts)
    falling = rising_bands(parts[::-1])[::-1]
    return falling if explained(falling) > explained(rising) else rising


def monotone_bands(rows: DataFrame, features: Sequence[str], parts: int = 20) -> DataFrame:
    """Bands of each feature along which the default rate only rises or only falls.

    Each feature is cut into ``parts`` parts by rank; neighbours are then
    joined until the rate is monotone, with the least squared error.  Rows
    without the feature make up band 0.  Only the parts, a few numbers each,
    reach the driver."""
    cut: dict[str, list] = {}
    for row in ranked_parts(rows, features, parts).collect():
        cut.setdefault(row["Feature"], []).append(row)
    bands = []
    for feature, found in cut.items():
        known = sorted((r for r in found if r["part"] is not None), key=lambda r: r["part"])
        runs, start = [(0, [r for r in found if r["part"] is None])], 0
        for band, size in enumerate(best_bands([(r["row_count"], r["defaults"]) for r in known]), start=1):
            runs.append((band, known[start : start + size]))
            start += size
        for band, run in runs:
            if run:
                n, bad = sum(r["row_count"] for r in run), sum(r["defaults"] for r in run)
                bands.append((feature, band, run[0]["low"], run[-1]["high"], n, bad, bad / n))
    return rows.sparkSession.createDataFrame(bands, BANDS_SCHEMA)


# ---------------------------------------------------------------- what a feature adds


def joint_counts(classes: DataFrame, width: int) -> np.ndarray:
    """How often each class of one column meets each class of another, for all pairs of columns at once.

    Every column of ``classes`` holds numbers from 0 to ``width - 1``.  Returns
    an array indexed by column, class, column and class.  A task counts a batch
    by one matrix product and sends only its totals."""
    columns = len(classes.columns)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((columns * width, columns * width))
        for batch in batches:
            member = np.zeros((batch.num_rows, columns, width), np.float32)
            for i, column in enumerate(batch.columns):
                member[np.arange(batch.num_rows), i, column.to_numpy()] = 1
            member = member.reshape(batch.num_rows, -1)
            total += member.T @ member
        a, b = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), pa.array(total[a, b].astype(np.int64))], names=["a", "b", "n"])

    found = classes.mapInArrow(count, "a long, b long, n long").groupBy("a", "b").agg(F.sum("n").alias("n")).toArrow()
    joint = np.zeros((columns * width, columns * width))
    joint[found["a"].to_numpy(), found["b"].to_numpy()] = found["n"].to_numpy()
    return joint.reshape(columns, width, columns, width)


def shared_information(joint: np.ndarray) -> float:
    """Mutual information in nats of two columns from their joint counts."""
    n = joint.sum()
    if not n:
        return 0.0
    expected = joint.sum(axis=1, keepdims=True) * joint.sum(axis=0, keepdims=True) / n
    met = joint > 0
    return float((joint[met] * np.log(joint[met] / expected[met])).sum() / n)


def selection_order(rows: DataFrame, features: Sequence[str], classes: int = 10, target: str = "default") -> DataFrame:
    """Order ``features`` by what each adds to predicting ``target`` (0 or 1) beyond those before it.

    Each is cut into ``classes`` classes by rank, NULL being one more.  The next
    feature is the one whose information about the target (``relevance``)
    exceeds its mean information about those already chosen (``redundancy``)
    the most, the first by name among equals."""
    edges: dict[str, list] = {c: [] for c in features}
    for row in ranked_parts(rows, features, classes, target).where("part is not null").collect():
        edges[row["Feature"]].append(row["low"])

    def class_of(feature: str) -> Column:
        value = F.col(feature).cast("double")
        reached = [F.when(value >= F.lit(low), 1).otherwise(0) for low in edges[feature]]
        return F.when(value.isNull(), 0).otherwise(sum(reached, F.lit(0))).alias(feature)

    joint = joint_counts(rows.select(*map(class_of, features), F.col(target).cast("int").alias(target)), classes + 1)

    def information(i: int, j: int) -> float:
        return shared_information(joint[i, :, j, :])

    relevance = {c: information(i, len(features)) for i, c in enumerate(features)}
    shared = {c: [] for c in features}
    order, left = [], sorted(features, key=str.encode)
    while left:
        redundancy = {c: float(np.mean(shared[c])) if shared[c] else 0.0 for c in left}
        best = max(relevance[c] - redundancy[c] for c in left)
        chosen = next(c for c in left if relevance[c] - redundancy[c] >= best - EQUAL_SCORES)
        order.append((len(order) + 1, chosen, relevance[chosen], redundancy[chosen], relevance[chosen] - redundancy[chosen]))
        left.remove(chosen)
        for c in left:
            shared[c].append(information(features.index(c), features.index(chosen)))
    return rows.sparkSession.createDataFrame(order, ORDER_SCHEMA)
