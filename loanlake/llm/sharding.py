"""Weighted rendezvous sharding: a record's key alone decides its shard.

Every shard draws a score from the hash of (key, shard) and its weight, and
the highest score wins.  Adding a shard changes no other score, so records
move only into the new shard; removing one moves only its own records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanlake.llm.tables import running_total


def rendezvous_shard(key: str, weights: Sequence[float]) -> Column:
    """The shard, 0 to ``len(weights) - 1``, that wins ``key``.

    A shard's share of the keys is its share of the weights; a weight of
    zero takes nothing.  A NULL key is one key like any other.
    """
    if not weights or min(weights) < 0 or max(weights) <= 0:
        raise ValueError("weights must be non-negative, with one above zero")

    def score(shard: int, weight: float) -> Column:
        drawn = F.shiftrightunsigned(F.xxhash64(F.col(key), F.lit(shard)), 11)
        uniform = (drawn + F.lit(0.5)) / F.lit(float(2**53))
        return F.struct((F.lit(-float(weight)) / F.log(uniform)).alias("score"), F.lit(shard).alias("shard"))

    scores = [score(s, w) for s, w in enumerate(weights) if w > 0]
    best = F.greatest(*scores) if len(scores) > 1 else scores[0]
    return best["shard"]


def shard_records(records: DataFrame, key: str, weights: Sequence[float]) -> DataFrame:
    """``records`` as a struct column ``record``, with ``shard`` and ``slot``.

    ``slot`` numbers the records of a shard from 0 without gaps, in an order
    hashed from the key.  Records with the same key share a shard and take
    neighbouring slots.
    """
    placed = records.select(
        F.struct("*").alias("record"),
        rendezvous_shard(key, weights).alias("shard"),
        F.xxhash64(F.col(key)).alias("place"),
        F.lit(1).cast("long").alias("one"),
    )
    counted = running_total(placed, group="shard", order="place", value="one", out="count")
    return counted.select("record", "shard", (F.col("count") - 1).alias("slot"))
